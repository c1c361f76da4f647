"""Reports over planned outings: access restrictions by area and month, plans to plan again, and the health of outside services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import iso_instant, utc_date
from ..functions.geo import is_unresolved
from .audit import plan_status
from .responses import valid_json
from .weather import FORECAST_MAX_LEAD


def access_notes_by_area(requests: DataFrame, notes: DataFrame, areas: DataFrame) -> DataFrame:
    """Per month, area and note: the outings that meet it, their share, and its change since the month before.

    A note that no outing meets any more has a row with 0 in the month after. The change is null where the
    area had no outing in the month before.
    """
    keys = ["month", "area", "kind", "value"]
    month = F.trunc("activity_date", "month")
    plans = (requests.filter(F.col("activity_date").isNotNull() & ~is_unresolved(F.col("activity_start")))
             .join(areas, "plan_id", "left").select("plan_id", month.alias("month"), F.coalesce("admin", F.lit("")).alias("area")))
    totals = plans.groupBy("month", "area").agg(F.count(F.lit(1)).alias("requests"))
    met = notes.filter(F.col("kind").isin("access", "barrier")).select("plan_id", "kind", "value").distinct()
    counts = plans.join(met, "plan_id").groupBy(*keys).agg(F.count(F.lit(1)).alias("plans"))

    def month_later(rows: DataFrame) -> DataFrame:
        return rows.withColumn("month", F.add_months("month", 1))

    shares = counts.join(totals, ["month", "area"]).withColumn("share", F.col("plans") / F.col("requests"))
    before = month_later(shares).select(*keys, F.col("share").alias("share_before"))
    asked_before = month_later(totals).select("month", "area", F.lit(True).alias("asked_before"))
    rows = (counts.select(*keys).unionByName(before.select(*keys)).distinct().join(totals, ["month", "area"])
            .join(counts, keys, "left").join(before, keys, "left").join(asked_before, ["month", "area"], "left"))
    found = F.coalesce("plans", F.lit(0))
    share = found / F.col("requests")
    return rows.select(*keys, found.alias("plans"), share.alias("share"),
                       F.when(F.col("asked_before"), share - F.coalesce("share_before", F.lit(0.0))).alias("change"))


def replan_queue(requests: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Plans to plan again: a reviewer wants changes, or a forecast can replace last year's weather.

    ``due`` is the day of the decision, or the first day with a forecast for the outing. Repeated rows count once.
    """
    at, action = iso_instant(F.col("ts")), F.col("action")
    asks, closes = ("modify", "regenerate_section"), ("approve", "reject")
    decided = (F.col("actor") == "reviewer") & action.isin(*asks, *closes)
    latest = F.max(F.when(decided, F.struct(at.alias("at"), "event_id", "action", "payload")))
    drafted = F.max(F.when(action == "draft_ready", at))
    trail = audit_log.groupBy("plan_id").agg(latest.alias("last"), drafted.alias("drafted"))
    note = F.try_variant_get(F.try_parse_json("last.payload"), "$.note", "string")
    changes = trail.filter(F.col("last.action").isin(*asks) & ~F.coalesce(F.col("drafted") > F.col("last.at"), F.lit(False))).select(
        "plan_id", F.lit("changes").alias("reason"), utc_date(F.col("last.at")).alias("due"), note.alias("note"))

    due = F.date_sub("activity_date", FORECAST_MAX_LEAD)
    rejected = plan_status(audit_log).filter(F.col("status") == "rejected").select("plan_id")
    far = requests.filter(F.datediff("activity_date", utc_date(F.col("submitted_at"))) > FORECAST_MAX_LEAD)
    weather = (far.select("plan_id", due.alias("due")).join(rejected, "plan_id", "left_anti").join(trail.select("plan_id", "drafted"), "plan_id", "left")
               .filter(~F.coalesce(utc_date(F.col("drafted")) >= F.col("due"), F.lit(False))))
    return changes.unionByName(weather.select("plan_id", F.lit("weather").alias("reason"), "due", F.lit(None).cast("string").alias("note")))


def service_health_daily(plan_responses: DataFrame) -> DataFrame:
    """Per UTC day and service: calls, failed and unusable answers, plans, and plans that never got a usable answer.

    A later successful retry clears a plan on every day. Copies of a call count once.
    """
    answered = F.col("status") == 200
    calls = plan_responses.groupBy("plan_id", "service", "fetched_at").agg(
        F.max(answered).alias("answered"), F.max(answered & valid_json(F.col("payload"))).alias("usable"))
    days = calls.groupBy("plan_id", "service", utc_date(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(~F.col("answered")).alias("failed"),
        F.count_if(F.col("answered") & ~F.col("usable")).alias("unusable"))
    served = calls.filter("usable").select("plan_id", "service", F.lit(True).alias("served")).distinct()
    return days.join(served, ["plan_id", "service"], "left").groupBy("day", "service").agg(
        *(F.sum(c).alias(c) for c in ("calls", "failed", "unusable")),
        F.count(F.lit(1)).alias("plans"), F.count_if(F.col("served").isNull()).alias("unserved"))
