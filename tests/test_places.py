import os
import tempfile

from sendero.plans import places
from sendero.sources.layers import BRONZE


def bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE)


def test_geosearch_titles_keep_repeats_and_blanks(spark):
    b = bronze(spark, [("P", 1.0, 2.0, "wikipedia_geosearch", 200,
                        '{"query":{"geosearch":[{"title":"A"},{"title":"A"},{}]}}', "r1")])
    got = sorted((r.pos, r.title) for r in places.geosearch_pois(b).collect())
    assert got == [(0, "A"), (1, "A"), (2, "")]
    assert sorted(r.poi for r in places.silver_pairs(b).collect()) == ["", "A"]


def test_observation_and_occurrence_names(spark):
    b = bronze(spark, [
        ("P", 1.0, 2.0, "inaturalist", 200, '{"results":[{"taxon":{"preferred_common_name":"","name":"N"}},'
                                            '{"taxon":null},{"taxon":{"preferred_common_name":" "}}]}', "r1"),
        ("P", 1.0, 2.0, "gbif", 200, '{"results":[{"species":"","scientificName":"S (L.)"},{"species":null}]}', "r1"),
        ("P", 1.0, 2.0, "gbif", 500, "error page", "r1"),
        ("P", 1.0, 2.0, "gbif", 200, '{"results": [', "r1"),
    ])
    assert sorted((r.pos, r.name) for r in places.observation_pois(b).collect()) == [(0, "N"), (2, " ")]
    assert [(r.pos, r.name) for r in places.occurrence_pois(b).collect()] == [(0, "S (L.)")]
    reasons = sorted(r.reason for r in places.bronze_quarantine(b).collect())
    assert reasons == ["bad_json", "status"]


def test_weekly_refresh_replay_adds_nothing(spark):
    b = bronze(spark, [("P", 1.0, 2.0, "wikipedia_geosearch", 200, '{"query":{"geosearch":[{"title":"B"},{"title":"A"}]}}', "r1"),
                       ("P", 1.0, 2.0, "gbif", 200, '{"results":[{"species":"A"}]}', "r2"),
                       ("Q", 3.0, 4.0, "gbif", -1, "timeout", "r2")])
    store = tempfile.mkdtemp(prefix="places-")
    gold = places.weekly_refresh(b, store).collect()
    first = spark.read.parquet(os.path.join(store, "silver")).count()
    places.weekly_refresh(b, store)
    assert spark.read.parquet(os.path.join(store, "silver")).count() == first == 3
    assert [(g.place, g.pois) for g in gold] == [("P", ["A", "B"])]


def test_seed_merge_prefers_static_then_earliest(spark):
    static = spark.createDataFrame([("S", 1.0, 1.0)], "place string, lat double, lon double")
    demand = spark.createDataFrame(
        [("S", 5.0, 5.0, "2025-01-02 00:00:00", "e1"), ("D", 2.0, 2.0, "2025-01-03 00:00:00", "e3"),
         ("D", 3.0, 3.0, "2025-01-01 00:00:00", "e2")],
        "place string, lat double, lon double, _ts string, event_id string").selectExpr(
        "place", "lat", "lon", "cast(_ts as timestamp) as _ts", "event_id")
    got = {r.place: (r.lat, r.kind) for r in places.merge_seeds(static, demand).collect()}
    assert got == {"S": (1.0, "static"), "D": (3.0, "demand")}
