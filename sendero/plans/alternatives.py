"""Known tracks for outings whose route is only a straight line, and the risks that the line hides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import haversine_km, is_unresolved
from ..operators.spatial import within_radius
from .routes import LOOP_KM
from .rules import flag_array, with_rule_inputs

ESTIMATED = ("straight-line-estimate", "router_error")
LINE = ["from_lat", "from_lon", "to_lat", "to_lon"]


def _risk_keys(plans: DataFrame, name: str) -> DataFrame:
    """Adds the keys of the raised flags, in the order of the rules, as an array column."""
    p = with_rule_inputs(plans)
    return p.withColumn(name, F.transform(flag_array(p), lambda f: f["key"])).select(*plans.columns, name)


def known_tracks(requests: DataFrame, routes: DataFrame, tracks: DataFrame, rule_plans: DataFrame) -> DataFrame:
    """Every valid track that runs from an estimated plan's start to its end, with the risk flags it would add.

    Both ends must be closer than the distance at which a route counts as a loop. Plans with the same start and
    end are searched once. Points at (0, 0) are unresolved and fit nothing; plans without rule inputs have no flags.
    """
    start, end = F.col("activity_start"), F.col("activity_end")
    estimated = routes.filter(F.col("source").isin(*ESTIMATED)).select("plan_id", F.col("distance_km").alias("estimate_km"))
    plans = (requests.filter(~is_unresolved(start) & ~is_unresolved(end))
             .select("plan_id", *(p[c].alias(f"{side}_{c}") for side, p in (("from", start), ("to", end)) for c in ("lat", "lon")))
             .join(estimated, "plan_id"))
    known = (tracks.filter("valid and not (start_lat = 0 and start_lon = 0) and not (end_lat = 0 and end_lon = 0)")
             .select("track_id", F.struct("distance_km", "ascent_m", "descent_m").alias("track"), "start_lat", "start_lon", "end_lat", "end_lon"))
    near = within_radius(plans.select(*LINE).distinct(), known, LOOP_KM, "from_lat", "from_lon", "start_lat", "start_lon")
    to_end = haversine_km(F.col("to_lat"), F.col("to_lon"), F.col("end_lat"), F.col("end_lon"))
    fits = near.filter((F.col("distance_km") < LOOP_KM) & (to_end < LOOP_KM)).select(*LINE, "track_id", "track")
    found = plans.join(fits, LINE).select("plan_id", "track_id", "track", "estimate_km")

    now = _risk_keys(rule_plans.drop("track_id"), "flags_now")
    with_track = now.join(found.select("plan_id", "track_id", "track"), "plan_id").withColumns(
        {"distance_km": F.col("track.distance_km"), "ascent_m": F.col("track.ascent_m")})
    hidden = _risk_keys(with_track, "flags_then").select("plan_id", "track_id", F.array_except("flags_then", "flags_now").alias("hidden_flags"))
    none = F.array().cast("array<string>")
    return found.join(hidden, ["plan_id", "track_id"], "left").select(
        "plan_id", "track_id", "track.*", "estimate_km", F.coalesce("hidden_flags", none).alias("hidden_flags"))
