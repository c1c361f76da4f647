"""Access along tracks and localised transport texts. All rows are made up for the tests."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from sendero.plans.enrich import track_access

TEMPLATES = "key string, lang string, template string"


def unit(lat, lon):
    lat, lon = math.radians(lat), math.radians(lon)
    return np.array([math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)])


def walked_km(point, a, b):
    """Distance to an arc by a search over many places on it."""
    p, a, b = unit(*point), unit(*a), unit(*b)
    angle = math.acos(min(1.0, float(a @ b)))
    low, high = 0.0, 1.0
    for _ in range(6):
        shares = np.linspace(low, high, 201)
        places = (a[None] if angle < 1e-12 else (np.sin((1 - shares) * angle)[:, None] * a + np.sin(shares * angle)[:, None] * b) / math.sin(angle))
        apart = 2 * np.arcsin(np.minimum(1.0, np.linalg.norm(places - p, axis=1) / 2))
        best = int(apart.argmin())
        low, high = shares[max(0, best - 1)], shares[min(200, best + 1)]
    return 6371.0 * float(apart.min())


def test_track_access_equals_brute_force(spark):
    rng = random.Random(4)
    tracks = [(t, 0, 0, i, lat + i * 0.01, lon + rng.uniform(-.02, .02)) for t, lat, lon in (("n", 60.0, 10.0), ("d", -17.0, 179.98), ("p", 89.9, 5.0)) for i in range(12)]
    tracks = [(*t[:4], min(t[4], 90.0), (t[5] + 180) % 360 - 180) for t in tracks]
    tags = [{"access": "private"}, {"access": "no", "barrier": "gate"}, {"barrier": "bollard"}, {"access": "yes", "barrier": "gate"}, {"access": "Private"}]
    features = []
    for i in range(260):
        _, _, _, _, lat, lon = rng.choice(tracks)
        kind, tag = rng.choice(["node", "way", "way", "relation"]), rng.choice(tags)
        reach = rng.choice([0.02, 0.3, 3.0])  # degrees; long edges have both ends far from the track
        for vertex in range(1 if kind == "node" else rng.choice([1, 2, 4])):
            at = (max(-90.0, min(90.0, lat + rng.uniform(-reach, reach))), (lon + rng.uniform(-reach, reach) + 180) % 360 - 180)
            features.append((i, vertex, "osm", kind, *(at if rng.random() > .1 else (None, None)), tag))
    features += [(900, 0, "osm", "way", 60.05, 7.0, tags[0]), (900, 1, "osm", "way", 60.05, 13.0, tags[0]), (901, 0, "wikidata", "node", 60.0, 10.0, tags[0])]
    want = {}
    for track in "ndp":
        points = [t[4:] for t in tracks if t[0] == track]
        for i in {f[0] for f in features}:
            rows = [f for f in features if f[0] == i]
            tag, kind = rows[0][6], rows[0][3]
            line = [f[4:6] for f in rows if f[4] is not None]
            if rows[0][2] != "osm" or kind == "relation" or (kind == "way" and "access" not in tag) or not line:
                continue
            km = min(walked_km(p, a, b) for p in points for a, b in zip(line, line[1:] or line))
            for k, allowed in (("access", ("private", "no", "permit")), ("barrier", ("gate", "lift_gate", "bollard"))):
                if km <= 1.5 and tag.get(k) in allowed:
                    want.setdefault((track, k, tag[k]), []).append((km, i))
    points = spark.createDataFrame(tracks, "track_id string, trk int, seg int, seq long, lat double, lon double")
    table = spark.createDataFrame(features, "feature_id long, vertex int, source string, element_type string, lat double, lon double, tags map<string,string>")
    got = {(r.track_id, r.kind, r.value): r for r in track_access(points, table.unionByName(table)).collect()}
    assert got.keys() == want.keys() and len(want) > 6
    for key, near in want.items():
        least = min(near)[0]  # at the pole, several lines are equally near
        assert got[key].elements == len(near) and abs(got[key].nearest_km - least) < 1e-6
        assert got[key].nearest_id in {i for km, i in near if km - least < 1e-6}
    assert any(i == 900 for near in want.values() for _, i in near)


def test_parsed_tracks_are_handed_on_a_few_files_at_a_time():
    import pyarrow as pa

    from sendero.sources.gpx import FILES_AT_ONCE, _parse_files
    made_up = '<gpx><trk><trkseg><trkpt lat="1" lon="2"/></trkseg></trk></gpx>'
    files = pa.RecordBatch.from_pylist([{"track_id": str(i), "content": made_up if i else None} for i in range(2 * FILES_AT_ONCE + 1)])
    parts = list(_parse_files(iter([files])))
    assert [x.num_rows for x in parts] == [FILES_AT_ONCE, FILES_AT_ONCE, 1]
    rows = [r for x in parts for r in x.to_pylist()]
    assert [r["track_id"] for r in rows] == files["track_id"].to_pylist()
    assert rows[0]["reason"] == "empty" and rows[-1]["points"][0]["lon"] == 2.0


def test_tracks_are_parsed_by_tasks_of_few_files(spark):
    from sendero.sources.gpx import FILES_PER_TASK, parse_uploads
    made_up = '<gpx><trk><trkseg><trkpt lat="1" lon="2"/></trkseg></trk></gpx>'
    rows = spark.range(4 * FILES_PER_TASK).select(
        F.col("id").cast("string").alias("track_id"), F.current_timestamp().alias("uploaded_at"), F.lit("a.gpx").alias("file_name"), F.lit(made_up).alias("content"))
    parsed = parse_uploads(rows).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in parsed) == 4 * FILES_PER_TASK
    assert max(r["count"] for r in parsed) < 2 * FILES_PER_TASK


def test_pairs_along_tracks_need_no_angles(spark):
    points = spark.createDataFrame([("t", 40.0, 5.0)], "track_id string, lat double, lon double")
    features = spark.createDataFrame([(1, 0, "osm", "node", 40.0, 5.0, {"barrier": "gate"})],
                                     "feature_id long, vertex int, source string, element_type string, lat double, lon double, tags map<string, string>")
    plan = track_access(points, features)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not any("asin" in line.lower() for line in joins)
