"""Routes: uploaded tracks, recorded router answers and straight-line estimates.

A plan's route is its valid uploaded track, else the router's recorded
answer, else the straight line between start and end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geo import haversine_km, is_unresolved, make_point, point_distance_km
from ..functions.numbers import fmt_fixed, py_round
from ..session import cut_lineage
from ..sources.gpx import POINT_TYPE, parse_uploads
from .responses import latest_usable

LOOP_KM = 0.3


def _with_steps(points: DataFrame, prev_lat: Column, prev_lon: Column, prev_ele: Column) -> DataFrame:
    """Adds ``flat_m, dh_m, step_m``: the step to each point from the one before it."""
    steps = points.withColumns({
        "flat_m": haversine_km(prev_lat, prev_lon, F.col("lat"), F.col("lon")) * 1000.0,
        "dh_m": F.col("ele") - prev_ele})
    slope = F.sqrt(F.col("flat_m") * F.col("flat_m") + F.col("dh_m") * F.col("dh_m"))
    return steps.withColumn("step_m", F.when(F.col("dh_m").isNotNull(), slope).otherwise(F.col("flat_m")))


def track_step_metrics(track_points: DataFrame) -> DataFrame:
    """Distance and height change from each point's predecessor in its segment."""
    w = Window.partitionBy("track_id", "trk", "seg").orderBy("seq")
    before = track_points.withColumns({f"prev_{c}": F.lag(c).over(w) for c in ("lat", "lon", "ele")})
    steps = _with_steps(before.filter(F.col("prev_lat").isNotNull()), *(F.col(f"prev_{c}") for c in ("lat", "lon", "ele")))
    return steps.select("track_id", "trk", "seg", "seq", "flat_m", "dh_m", "step_m")


def track_summary(gpx_uploads: DataFrame) -> DataFrame:
    """Length, climb, point count, ends and loop test for each track's latest upload.

    A file's points come in their order, so each is paired with the one before it where the file is parsed,
    and only sums are shuffled. The summary is written once, as every reader would parse the files again.
    """
    points = F.col("points")
    before = F.concat(F.array(F.lit(None).cast(POINT_TYPE)), F.slice(points, 1, F.greatest(F.size(points) - 1, F.lit(0))))
    steps = parse_uploads(gpx_uploads).select("track_id", "valid", F.explode_outer(F.arrays_zip(points.alias("p"), before.alias("q"))).alias("x"))
    steps = steps.select("track_id", "valid", "x.p.*", F.when(
        (F.col("x.p.trk") == F.col("x.q.trk")) & (F.col("x.p.seg") == F.col("x.q.seg")) & F.col("x.q.lat").isNotNull(), F.col("x.q")).alias("q"))
    order, place = F.struct("trk", "seg", "seq"), F.struct("lat", "lon")
    found = _with_steps(steps, *(F.col(f"q.{c}") for c in ("lat", "lon", "ele"))).groupBy("track_id", "valid").agg(
        F.sum("step_m").alias("len_m"),
        F.sum(F.when(F.col("dh_m") > 0, F.col("dh_m"))).alias("up"),
        F.sum(F.when(F.col("dh_m") < 0, -F.col("dh_m"))).alias("down"),
        F.count("seq").alias("points"),
        F.min_by(place, order).alias("s"),
        F.max_by(place, order).alias("e"))

    def known(value: Column) -> Column:
        return F.when(F.col("valid"), value)

    return cut_lineage(found.select(
        "track_id", "valid",
        known(py_round(F.coalesce(F.col("len_m"), F.lit(0.0)) / 1000.0, 2)).alias("distance_km"),
        known(py_round(F.coalesce(F.col("up"), F.lit(0.0)), 0)).alias("ascent_m"),
        known(py_round(F.coalesce(F.col("down"), F.lit(0.0)), 0)).alias("descent_m"),
        known(F.col("points")).alias("points"),
        known(F.col("s.lat")).alias("start_lat"), known(F.col("s.lon")).alias("start_lon"),
        known(F.col("e.lat")).alias("end_lat"), known(F.col("e.lon")).alias("end_lon"),
        known(haversine_km(F.col("s.lat"), F.col("s.lon"), F.col("e.lat"), F.col("e.lon")) < LOOP_KM).alias("is_loop")))


_ROUTE_SCHEMA = T.StructType([T.StructField("features", T.ArrayType(T.StructType([
    T.StructField("properties", T.StructType([
        T.StructField("summary", T.StructType([T.StructField("distance", T.DoubleType())])),
        T.StructField("ascent", T.DoubleType()),
        T.StructField("descent", T.DoubleType()),
    ])),
    T.StructField("geometry", T.StructType([
        T.StructField("coordinates", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ])),
])))])


def routed_metrics(plan_responses: DataFrame, requests: DataFrame) -> DataFrame:
    """The router's recorded answer per plan: km, climb, coordinate count, loop test."""
    first = F.get(F.col("doc.features"), 0)
    answer = F.struct(first["properties"]["summary"]["distance"].alias("m"), first["properties"]["ascent"].alias("up"),
                      first["properties"]["descent"].alias("down"), F.size(first["geometry"]["coordinates"]).alias("coords"))
    parsed = plan_responses.filter(F.col("service") == "route").withColumn("doc", F.from_json("payload", _ROUTE_SCHEMA))
    # coordinates are counted here, as a route's whole line is far too long to shuffle
    parsed = parsed.select("plan_id", "fetched_at", "status", "payload", (F.size("doc.features") > 0).alias("routed"), answer.alias("answer"))
    r = latest_usable(parsed, extra=F.col("routed"), keep=["answer"]).select(
        "plan_id",
        py_round(F.coalesce(F.col("answer.m"), F.lit(0.0)) / 1000.0, 2).alias("distance_km"),
        py_round(F.coalesce(F.col("answer.up"), F.lit(0.0)), 0).alias("ascent_m"),
        py_round(F.coalesce(F.col("answer.down"), F.lit(0.0)), 0).alias("descent_m"),
        F.coalesce(F.col("answer.coords"), F.lit(0)).cast("int").alias("coords"),
    )
    ends = requests.select("plan_id", "activity_start", "activity_end")
    loop = point_distance_km(F.col("activity_start"), F.col("activity_end")) < LOOP_KM
    return r.join(ends, "plan_id", "left").select(
        "plan_id", "distance_km", "ascent_m", "descent_m", "coords",
        loop.alias("is_loop"))


def _straight_line() -> list[Column]:
    """Route columns of the straight line from a request's start to its end."""
    d = point_distance_km(F.col("activity_start"), F.col("activity_end"))
    return [py_round(d, 2).alias("distance_km"), F.lit(0.0).alias("ascent_m"), F.lit(0.0).alias("descent_m"),
            (d < LOOP_KM).alias("is_loop")]


def estimate_routes(requests: DataFrame) -> DataFrame:
    """Straight line from start to end for every request."""
    return requests.select("plan_id", *_straight_line(), F.lit("straight-line-estimate").alias("source"))


def _join_tracks(requests: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add each request's track. Most requests have none; keys of their own keep those spread over all tasks."""
    key = F.coalesce("track_id", F.concat(F.lit("\0"), "plan_id"))
    return (requests.withColumn("_track", key)
            .join(tracks.withColumnRenamed("track_id", "_track"), "_track", "left").drop("_track"))


def resolve_route(requests: DataFrame, tracks: DataFrame, routed: DataFrame,
                  plan_responses: DataFrame) -> DataFrame:
    """Valid track, else routed answer, else estimate; ``source`` says which."""
    trk = tracks.filter("valid").select(
        F.col("track_id"), F.struct("distance_km", "ascent_m", "descent_m", "is_loop",
                                    F.col("points").alias("track_points")).alias("t"))
    rt = routed.select("plan_id", F.struct("distance_km", "ascent_m", "descent_m", "is_loop",
                                           F.col("coords").cast("long").alias("track_points")).alias("o"))
    tried = plan_responses.filter(F.col("service") == "route").select("plan_id").distinct() \
        .withColumn("tried", F.lit(True))
    j = (_join_tracks(requests.select("plan_id", "track_id", *_straight_line()), trk)
         .join(rt, "plan_id", "left")
         .join(tried, "plan_id", "left"))
    est_s = F.struct("distance_km", "ascent_m", "descent_m", "is_loop",
                     F.lit(0).cast("long").alias("track_points"))
    err_s = F.struct("distance_km", "ascent_m", "descent_m", F.lit(False).alias("is_loop"),
                     F.lit(0).cast("long").alias("track_points"))
    chosen = (F.when(F.col("t").isNotNull(), F.struct(F.col("t").alias("v"), F.lit("user_gpx").alias("s")))
              .when(F.col("o").isNotNull(), F.struct(F.col("o").alias("v"), F.lit("openrouteservice").alias("s")))
              .when(F.col("tried").isNotNull(), F.struct(err_s.alias("v"), F.lit("router_error").alias("s")))
              .otherwise(F.struct(est_s.alias("v"), F.lit("straight-line-estimate").alias("s"))))
    return j.select("plan_id", chosen.alias("c")).select(
        "plan_id", "c.v.distance_km", "c.v.ascent_m", "c.v.descent_m", "c.v.is_loop",
        "c.v.track_points", F.col("c.s").alias("source"))


def _track_label(typed, lat, lon):
    text = F.concat(fmt_fixed(lat, 4), F.lit(", "), fmt_fixed(lon, 4))
    return F.when(typed.isNotNull() & (typed != ""), typed).otherwise(text)


def resolve_endpoints(requests: DataFrame, tracks: DataFrame) -> DataFrame:
    """Start and end points from the typed places and any valid uploaded track."""
    trk = tracks.filter("valid").select("track_id", "start_lat", "start_lon", "end_lat", "end_lon")
    j = _join_tracks(requests.select("plan_id", "mode", "track_id", "activity_start", "activity_end"), trk)
    has_track = F.col("start_lat").isNotNull()
    free = F.col("mode") == "freetext"

    def choose(col, lat, lon):
        p = F.col(col)
        typed_ok = (F.coalesce(p["label"], F.lit("")) != "") & ~is_unresolved(p)
        from_track = make_point(F.col(lat), F.col(lon), _track_label(p["label"], F.col(lat), F.col(lon)))
        none_pt = make_point(F.lit(0.0), F.lit(0.0), F.coalesce(p["label"], F.lit("")))
        form_pick = (F.when(typed_ok, F.struct(p.alias("p"), F.lit("typed").alias("s")))
                     .when(has_track, F.struct(from_track.alias("p"), F.lit("track").alias("s")))
                     .otherwise(F.struct(none_pt.alias("p"), F.lit("none").alias("s"))))
        free_pick = F.when(has_track, F.struct(from_track.alias("p"), F.lit("track").alias("s")))
        return F.when(free & has_track, free_pick).otherwise(form_pick)

    return j.select("plan_id", choose("activity_start", "start_lat", "start_lon").alias("a"),
                    choose("activity_end", "end_lat", "end_lon").alias("b")).select(
        "plan_id", F.col("a.p").alias("start"), F.col("b.p").alias("end"),
        F.col("a.s").alias("start_source"), F.col("b.s").alias("end_source"))
