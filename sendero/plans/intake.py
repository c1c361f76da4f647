"""Intake: read model replies, geocode place names and type every request.

A submission is either a form (typed fields) or free text whose language
model reply must be parsed. Each plan keeps its latest submission. The
output ``requests`` table is the input of every planning stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import parse_clock, parse_iso_date, utc_date
from ..functions.geo import is_unresolved, make_point, zero_point
from ..functions.names import match_key
from ..functions.text import is_blank, is_empty, py_strip
from .responses import valid_json

# The ten supported activities, in catalogue order.
ACTIVITIES = (
    "cycling_road", "cycling_gravel", "cycling_mtb", "hiking", "trail_running",
    "tennis", "padel", "climbing", "kayaking", "cultural",
)
DEFAULT_ACTIVITY = "hiking"
DEFAULT_START = "09:00"
DEFAULT_END = "14:00"

# Keys of the intake reply, in the order the model is asked to give them.
REPLY_FIELDS = (
    "activity_type", "departure_origin", "activity_start", "activity_end",
    "activity_date", "start_time", "end_time", "other_characteristics",
)
POINT_FIELDS = ("departure_origin", "activity_start", "activity_end")

_REPLY_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in REPLY_FIELDS])


def without(text: Column, prefix: str) -> Column:
    """The text after one leading ``prefix``, if it has one."""
    return F.when(text.startswith(prefix), F.substring(text, len(prefix) + 1, 1 << 30)).otherwise(text)


def parse_replies(outing_requests: DataFrame) -> DataFrame:
    """One row per free-text submission with the eight reply fields as text."""
    rows = (outing_requests.filter(F.col("mode") == "freetext")
            .select("plan_id", "submitted_at", "reply")
            .dropDuplicates(["plan_id", "submitted_at"]))
    return read_replies(rows).select("plan_id", "submitted_at", "parsed", *REPLY_FIELDS)


def read_replies(rows: DataFrame) -> DataFrame:
    """Adds ``parsed`` and the reply fields that the column ``reply`` holds.

    Each step is its own column so the cleaning and the JSON parse run once
    per row (Spark does not inline a costly column that is used twice).
    """
    s = rows.withColumn("_s", py_strip(F.col("reply")))
    s = s.withColumn("_s", without(F.col("_s"), "```json")).withColumn("_s", without(F.col("_s"), "```"))
    s = s.withColumn("_s", F.when(F.col("_s").endswith("```"), F.substring(F.col("_s"), F.lit(1), F.length("_s") - 3))
                     .otherwise(F.col("_s")))
    s = s.withColumn("_text", py_strip(F.col("_s")))
    s = s.withColumn("_ok", F.coalesce(F.col("_text").startswith("{") & valid_json(F.col("_text")),
                                       F.lit(False)))
    s = s.withColumn("_doc", F.when(F.col("_ok"), F.from_json("_text", _REPLY_SCHEMA)))
    return s.select(*rows.columns, F.col("_ok").alias("parsed"), *[F.col("_doc")[k].alias(k) for k in REPLY_FIELDS])


def best_gazetteer_matches(gazetteer: DataFrame) -> DataFrame:
    """Per match key, the entry with the highest importance (ties: smallest id)."""
    g = gazetteer.select("entry_id", "lat", "lon", "importance", match_key(F.col("name")).alias("key"))
    best = F.min_by(F.struct("entry_id", "lat", "lon"), F.struct((-F.col("importance")).alias("i"), "entry_id"))
    return g.groupBy("key").agg(best.alias("m")).select("key", "m.*")


def geocode(names: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Resolve a column ``name`` of place texts against the gazetteer.

    A miss or a blank name gives (0, 0) with a null ``entry_id``; the label
    is always the name as queried.
    """
    q = names.select("name").distinct().withColumn("key", match_key(F.col("name")))
    hits = best_gazetteer_matches(gazetteer)
    j = q.join(hits, "key", "left")
    found = j["entry_id"].isNotNull() & ~is_blank(F.col("name"))
    return j.select(
        "name",
        F.when(found, F.col("lat")).otherwise(F.lit(0.0)).alias("lat"),
        F.when(found, F.col("lon")).otherwise(F.lit(0.0)).alias("lon"),
        F.col("name").alias("label"),
        F.when(found, F.col("entry_id")).alias("entry_id"),
        found.alias("resolved"),
    )


def reply_names(replies: DataFrame) -> DataFrame:
    """Every distinct place name the replies mention."""
    cols = [F.col(c) for c in POINT_FIELDS]
    return replies.select(F.explode(F.array(*cols)).alias("name")).filter(
        F.col("name").isNotNull()).distinct()


def latest_submissions(outing_requests: DataFrame) -> DataFrame:
    """Each plan's latest submission (rows equal in plan and time are copies)."""
    cols = [c for c in outing_requests.columns if c != "plan_id"]
    latest = F.max_by(F.struct(*cols), F.col("submitted_at"))
    return outing_requests.groupBy("plan_id").agg(latest.alias("r")).select("plan_id", "r.*")


def reply_points(replies: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per free-text plan, a map from point field to its geocoded point (one geocode join)."""
    named = replies.select("plan_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("name")) for c in POINT_FIELDS])).alias("x")
    ).select("plan_id", "x.field", "x.name").filter(F.col("name").isNotNull())
    geo = geocode(named.select("name").distinct(), gazetteer)
    pts = named.join(geo, "name").select("plan_id", "field", F.struct("lat", "lon", "label").alias("pt"))
    return pts.groupBy("plan_id").agg(F.map_from_entries(F.collect_list(F.struct("field", "pt"))).alias("geo"))


def normalize_requests(outing_requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One typed request per plan with intake defaults, geocoded points and an error field."""
    kept = latest_submissions(outing_requests)
    replies = parse_replies(kept)
    pts = reply_points(replies, gazetteer)
    r = (kept.join(replies.drop("submitted_at").select(
            "plan_id", "parsed", *[F.col(c).alias(f"r_{c}") for c in REPLY_FIELDS]), "plan_id", "left")
         .join(pts, "plan_id", "left"))

    free = F.col("mode") == "freetext"

    def point(c):
        name = F.col(f"r_{c}")
        g = F.try_element_at(F.col("geo"), F.lit(c))
        from_text = F.when(name.isNull(), zero_point()).when(
            is_blank(name), zero_point(F.lit(""))).otherwise(make_point(g["lat"], g["lon"], name))
        typed = F.coalesce(F.col(c), zero_point())
        return F.when(free, from_text).otherwise(typed)

    raw_activity = F.when(free, F.col("r_activity_type")).otherwise(F.col("activity_type"))
    activity = F.when(raw_activity.isin(*ACTIVITIES), raw_activity).otherwise(F.lit(DEFAULT_ACTIVITY))

    date_text = F.col("r_activity_date")
    submitted_day = utc_date(F.col("submitted_at"))
    free_date = F.when(is_empty(date_text), submitted_day).otherwise(parse_iso_date(date_text))
    r = r.withColumn("_free_date", free_date)
    date_bad = free & ~is_empty(date_text) & F.col("_free_date").isNull()
    activity_date = F.when(free, F.col("_free_date")).otherwise(F.coalesce(F.col("activity_date"), submitted_day))

    def clock(c, default):
        text = F.when(free, F.col(f"r_{c}")).otherwise(F.col(c))
        text = F.when(is_empty(text), F.lit(default)).otherwise(text)
        return parse_clock(text)

    r = r.withColumn("_start_s", clock("start_time", DEFAULT_START)).withColumn("_end_s", clock("end_time", DEFAULT_END))
    start_s, end_s = F.col("_start_s"), F.col("_end_s")
    error = (F.when(date_bad, F.lit("activity_date"))
             .when(start_s.isNull(), F.lit("start_time"))
             .when(end_s.isNull(), F.lit("end_time")))
    other = F.when(free, F.col("r_other_characteristics")).otherwise(F.col("other_characteristics"))

    out = r.select(
        "plan_id",
        F.coalesce(F.col("lang"), F.lit("en")).alias("lang"),
        "mode",
        activity.alias("activity_type"),
        raw_activity.alias("raw_activity"),
        *[point(c).alias(c) for c in POINT_FIELDS],
        activity_date.alias("activity_date"),
        start_s.cast("int").alias("start_s"),
        end_s.cast("int").alias("end_s"),
        other.alias("other_characteristics"),
        "track_id",
        "submitted_at",
        F.coalesce(F.col("parsed"), F.lit(True)).alias("parsed"),
        error.alias("error"),
    )
    resolved = ~(is_unresolved(F.col("departure_origin")) | is_unresolved(F.col("activity_start"))
                 | is_unresolved(F.col("activity_end")))
    return out.withColumn("resolved", F.coalesce(resolved, F.lit(False)))


REQUEST_COLUMNS = (
    "plan_id", "lang", "mode", "activity_type", "departure_origin", "activity_start",
    "activity_end", "activity_date", "start_s", "end_s", "other_characteristics",
    "track_id", "resolved", "error",
)


def _issue(issue: str, detail) -> "F.Column":
    return F.struct(F.lit(issue).alias("issue"), detail.cast("string").alias("detail"))


def request_quarantine(requests: DataFrame) -> DataFrame:
    """Issues per kept submission: unparsed reply, bad field, unknown activity, unresolved point."""
    issues = F.array_compact(F.array(
        F.when(~F.col("parsed"), _issue("unparsed_reply", F.lit(""))),
        F.when(F.col("error").isNotNull(), _issue("bad_field", F.col("error"))),
        F.when(~F.coalesce(F.col("raw_activity").isin(*ACTIVITIES), F.lit(False)),
               _issue("unknown_activity", F.coalesce(F.col("raw_activity"), F.lit("")))),
        *[F.when(is_unresolved(F.col(c)), _issue("unresolved_point", F.lit(c))) for c in POINT_FIELDS],
    ))
    return requests.select("plan_id", F.explode(issues).alias("i")).select(
        "plan_id", F.col("i.issue").alias("issue"), F.col("i.detail").alias("detail"))
