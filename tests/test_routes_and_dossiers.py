"""Routes, crowded places and exported documents."""

import os

from pyspark.sql import functions as F

from sendero.operators.spatial import split_hot_cells
from sendero.plans import outing_jobs, routes

POINT = "struct<lat:double,lon:double,label:string>"


def test_requests_without_a_track_keep_their_own_route(spark):
    here, there = (40.0, -3.0, "a"), (40.1, -3.0, "b")
    requests = spark.createDataFrame(
        [("p1", "form", "t1", here, there), ("p2", "form", None, here, there), ("p3", "form", None, here, here),
         ("p4", "form", "gone", here, there), ("p5", "form", None, here, there)],
        f"plan_id string, mode string, track_id string, activity_start {POINT}, activity_end {POINT}")
    tracks = spark.createDataFrame(
        [("t1", True, 7.5, 100.0, 90.0, 42, 40.0, -3.0, 40.2, -3.0, False)],
        "track_id string, valid boolean, distance_km double, ascent_m double, descent_m double, points long, "
        "start_lat double, start_lon double, end_lat double, end_lon double, is_loop boolean")
    routed = spark.createDataFrame(
        [("p2", 12.0, 5.0, 6.0, 9, False)],
        "plan_id string, distance_km double, ascent_m double, descent_m double, coords int, is_loop boolean")
    responses = spark.createDataFrame([("p2", "route"), ("p5", "route"), ("p4", "forecast")], "plan_id string, service string")
    found = {r.plan_id: (r.source, r.distance_km, r.is_loop, r.track_points)
             for r in routes.resolve_route(requests, tracks, routed, responses).collect()}
    assert found == {
        "p1": ("user_gpx", 7.5, False, 42), "p2": ("openrouteservice", 12.0, False, 9),
        "p3": ("straight-line-estimate", 0.0, True, 0), "p4": ("straight-line-estimate", 11.12, False, 0),
        "p5": ("router_error", 11.12, False, 0)}
    ends = {r.plan_id: r.start_source for r in routes.resolve_endpoints(requests, tracks).collect()}
    assert ends == dict.fromkeys(["p1", "p2", "p3", "p4", "p5"], "typed")


def test_features_at_one_position_spread_over_all_pieces(spark):
    features = spark.range(1000).select(F.col("id").alias("fid"), F.lit(1.0).alias("f_lat"), F.lit(2.0).alias("f_lon"),
                                        F.lit(3).alias("cell"), F.create_map(F.lit("k"), F.lit("v")).alias("tags"))
    points = spark.range(2).select(F.col("id").alias("pid"), F.lit(3).alias("cell"))
    p, f, keys = split_hot_cells(points, features, ["cell"], rows_per_task=50)
    assert keys == ["cell", "_piece"]
    sizes = [r["count"] for r in f.groupBy("_piece").count().collect()]
    assert len(sizes) == 20 and max(sizes) < 100
    assert p.join(f, keys).select("pid", "fid").distinct().count() == 2000


def test_exported_documents_hold_narrative_and_route(spark, data_root):
    def made_up_model():
        return lambda system, prompt, max_tokens, temperature: " A quiet valley walk. "  # invented for the test

    documents = [r.document for r in outing_jobs.run_dossier_export(
        spark, os.path.join(data_root, "sf0.001"), providers=[made_up_model]).collect()]
    assert documents
    for text in documents:
        assert "## Narrative\nA quiet valley walk." in text
        assert "\nDistance: " in text and "\nRoute: " in text
