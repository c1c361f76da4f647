"""Explainable outing rules: hydration, eleven risk flags and the kit list.

All rules are native expressions over one row per plan (request, route and
weather joined on ``plan_id``), so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import fmt_fixed, py_round

CYCLING = ("cycling_road", "cycling_gravel", "cycling_mtb")
ON_FOOT = ("hiking", "trail_running")
RACKET = ("tennis", "padel")
# Router profile per activity; activities not listed use the default.
ROUTING_PROFILES = {
    "cycling_road": "cycling-road",
    "cycling_gravel": "cycling-regular",
    "cycling_mtb": "cycling-mountain",
    "hiking": "foot-hiking",
    "trail_running": "foot-hiking",
    "cultural": "foot-walking",
}
DEFAULT_PROFILE = "foot-hiking"
DEFAULT_TEMP_MAX = 18.0
DEFAULT_TEMP_MIN = 10.0


def _num(c: str) -> Column:
    """A measurement with NaN read as missing."""
    x = F.col(c)
    return F.when(~F.isnan(x), x)


def activity_family(a: Column) -> Column:
    """'cycling', 'foot', 'racket' or 'other' for an activity column."""
    return (F.when(a.isin(*CYCLING), F.lit("cycling")).when(a.isin(*ON_FOOT), F.lit("foot"))
            .when(a.isin(*RACKET), F.lit("racket")).otherwise(F.lit("other")))


def routing_profile(a: Column) -> Column:
    """The router profile used to request a route for an activity."""
    m = F.create_map(*[F.lit(x) for kv in ROUTING_PROFILES.items() for x in kv])
    return F.coalesce(F.try_element_at(m, a), F.lit(DEFAULT_PROFILE))


def duration_hours(start_s: Column, end_s: Column) -> Column:
    """Same-day duration in hours; zero or negative (overnight) counts as one hour."""
    h = (end_s - start_s) / 3600.0
    return F.when(h > 0, h).otherwise(F.lit(1.0))


def with_rule_inputs(plans: DataFrame) -> DataFrame:
    """Adds the defaulted measurements, duration, water and food columns."""
    return (plans
            .withColumn("hours", duration_hours(F.col("start_s"), F.col("end_s")))
            .withColumn("t_max", F.coalesce(_num("temp_max_c"), F.lit(DEFAULT_TEMP_MAX)))
            .withColumn("t_min", F.coalesce(_num("temp_min_c"), F.lit(DEFAULT_TEMP_MIN)))
            .withColumn("wind", F.coalesce(_num("wind_kmh"), F.lit(0.0)))
            .withColumn("rain", F.coalesce(_num("rain_prob_pct"), F.lit(0.0)))
            .withColumn("water_litres", py_round(
                0.5 * F.col("hours") + F.when(F.col("t_max") >= 28, 0.3).otherwise(0.0), 1))
            .withColumn("food", F.col("hours") >= 3))


def hydration_plan(plans: DataFrame) -> DataFrame:
    """Duration, water estimate and food line per plan."""
    return with_rule_inputs(plans).select("plan_id", "hours", "water_litres", "food")


def _flag(key: str, level: str, cond: Column, arg: Column | None = None) -> Column:
    return F.when(cond, F.struct(
        F.lit(f"risk_{key}").alias("key"), F.lit(level).alias("level"),
        (fmt_fixed(arg, 0) if arg is not None else F.lit("")).alias("arg")))


def flag_array(p: DataFrame) -> Column:
    """The raised flags of a row prepared by ``with_rule_inputs``, in rule order."""
    a = F.col("activity_type")
    cycling, on_foot = a.isin(*CYCLING), a.isin(*ON_FOOT)
    t_max, t_min, wind, rain = F.col("t_max"), F.col("t_min"), F.col("wind"), F.col("rain")
    km = F.coalesce(F.col("distance_km"), F.lit(0.0))
    ascent = F.coalesce(F.col("ascent_m"), F.lit(0.0))
    wind_cycling = cycling & (wind >= 40)
    return F.array_compact(F.array(
        _flag("heat_warning", "warning", t_max >= 30, t_max),
        _flag("heat_caution", "caution", (t_max >= 26) & (t_max < 30), t_max),
        _flag("cold", "caution", t_min <= 3, t_min),
        _flag("rain", "caution", rain >= 50, rain),
        _flag("snow", "warning", F.coalesce(F.col("snow"), F.lit(False))),
        _flag("wind_cycling", "warning", wind_cycling, wind),
        _flag("wind_exposed", "caution", ~wind_cycling & (wind >= 50), wind),
        _flag("long_foot", "caution", on_foot & (km != 0) & (km >= 18)),
        _flag("climbing", "caution", cycling & (km != 0) & (ascent >= 1200)),
        _flag("hot_long", "warning", (t_max >= 30) & (km >= 15) & (F.col("water_litres") < 2)),
        _flag("no_forecast", "info", ~F.coalesce(F.col("is_forecast"), F.lit(True))),
    ))


def risk_flags(plans: DataFrame) -> DataFrame:
    """One row per raised flag: ``plan_id, pos, key, level, arg``."""
    p = with_rule_inputs(plans)
    return p.select("plan_id", F.posexplode(flag_array(p)).alias("pos", "f")).select(
        "plan_id", F.col("pos").cast("int").alias("pos"), "f.key", "f.level", "f.arg")


def risky_outings(plans: DataFrame) -> DataFrame:
    """Raised flags with the plan's water estimate: ``plan_id, pos, flag_key, level, water_litres``."""
    p = with_rule_inputs(plans)
    return p.select("plan_id", "water_litres", F.posexplode(flag_array(p)).alias("pos", "f")).select(
        "plan_id", F.col("pos").cast("int").alias("pos"), F.col("f.key").alias("flag_key"),
        F.col("f.level").alias("level"), "water_litres")


def base_checklist(kit_items: DataFrame) -> DataFrame:
    """Ordered personal and activity-specific kit keys per activity."""
    k = kit_items.dropDuplicates(["activity_type", "section", "pos"])

    def section(name):
        items = F.collect_list(F.when(F.col("section") == name, F.struct("pos", "key")))
        return F.transform(F.array_sort(items), lambda x: x["key"]).alias(name)

    return k.groupBy("activity_type").agg(section("personal"), section("activity_specific"))


def equipment_checklist(plans: DataFrame, base: DataFrame) -> DataFrame:
    """Base kit plus weather and timing additions, and the nutrition lines."""
    p = with_rule_inputs(plans).join(base, "activity_type", "left")
    late = F.col("activity_type").isin(*ON_FOOT) & (F.floor(F.col("end_s") / 3600) >= 19)
    extra = F.array_compact(F.array(
        F.when(F.col("t_max") >= 30, F.lit("eq_sun_protection")),
        F.when(F.col("t_min") <= 3, F.lit("eq_warm_layers")),
        F.when(F.col("rain") >= 50, F.lit("eq_waterproof")),
        F.when(late, F.lit("eq_headtorch_late")),
    ))
    empty = F.array().cast("array<string>")
    return p.select(
        "plan_id",
        F.concat(F.coalesce(F.col("personal"), empty), extra).alias("personal"),
        F.coalesce(F.col("activity_specific"), empty).alias("activity_specific"),
        F.concat(F.array(F.lit("eq_water_template")),
                 F.when(F.col("food"), F.array(F.lit("eq_food_long"))).otherwise(empty)).alias("nutrition"),
        "water_litres",
    )
