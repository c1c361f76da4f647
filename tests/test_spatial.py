import random

from pyspark.sql import functions as F

from sendero.functions.geo import haversine_km
from sendero.operators.spatial import FINEST, features_within, in_box, most_voted, nearest_features, within_radius


def _points(spark, rows, a, b):
    return spark.createDataFrame(rows, f"pid long, {a} double, {b} double")


def _random_rows(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        kind = i % 4
        if kind == 0:
            lat, lon = rnd.uniform(-90, 90), rnd.uniform(-180, 180)
        elif kind == 1:  # near the date line
            lat, lon = rnd.uniform(-60, 60), rnd.choice([-1, 1]) * rnd.uniform(179.9, 180.0)
        elif kind == 2:  # near a pole
            lat, lon = rnd.choice([-1, 1]) * rnd.uniform(89.9, 90.0), rnd.uniform(-180, 180)
        else:  # a dense area
            lat, lon = 40.8 + rnd.uniform(-0.05, 0.05), -3.9 + rnd.uniform(-0.05, 0.05)
        rows.append((i, lat, lon))
    return rows


def test_grid_join_equals_brute_force(spark):
    pts = _points(spark, _random_rows(300, 1), "lat", "lon")
    feats = _points(spark, _random_rows(600, 2), "f_lat", "f_lon").withColumnRenamed("pid", "fid")
    for radius in (1.5, 8.0, 25.0):
        grid = {(r.pid, r.fid) for r in within_radius(pts, feats, radius).select("pid", "fid").collect()}
        d = haversine_km(F.col("lat"), F.col("lon"), F.col("f_lat"), F.col("f_lon"))
        brute = {(r.pid, r.fid) for r in pts.crossJoin(feats).filter(d <= radius).select("pid", "fid").collect()}
        assert grid == brute
        assert len(brute) > 0


def test_pair_across_the_date_line(spark):
    pts = _points(spark, [(1, 0.0, 179.99)], "lat", "lon")
    feats = _points(spark, [(2, 0.0, -179.99)], "f_lat", "f_lon").withColumnRenamed("pid", "fid")
    rows = within_radius(pts, feats, 5.0).collect()
    assert len(rows) == 1 and abs(rows[0].distance_km - 2.223899) < 1e-6


def test_grid_join_plan_has_no_nested_loop(spark):
    pts = _points(spark, [(1, 0.0, 0.0)], "lat", "lon")
    feats = _points(spark, [(2, 0.0, 0.01)], "f_lat", "f_lon").withColumnRenamed("pid", "fid")
    plan = within_radius(pts, feats, 8.0)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_box_join_equals_brute_force(spark):
    pts = _points(spark, _random_rows(200, 3), "lat", "lon")
    feats = _points(spark, _random_rows(400, 4), "f_lat", "f_lon").withColumnRenamed("pid", "fid")
    box = {(r.pid, r.fid) for r in in_box(pts, feats, 0.1).select("pid", "fid").collect()}
    cond = (F.col("f_lat").between(F.col("lat") - 0.1, F.col("lat") + 0.1)
            & F.col("f_lon").between(F.col("lon") - 0.1, F.col("lon") + 0.1))
    brute = {(r.pid, r.fid) for r in pts.crossJoin(feats).filter(cond).select("pid", "fid").collect()}
    assert box == brute and brute


def test_split_hot_cells_give_the_same_pairs(spark):
    pts = _points(spark, _random_rows(200, 5), "lat", "lon")
    feats = _points(spark, _random_rows(800, 6), "f_lat", "f_lon").withColumnRenamed("pid", "fid")
    plain = {(r.pid, r.fid) for r in within_radius(pts, feats, 8.0, rows_per_task=None).select("pid", "fid").collect()}
    split = {(r.pid, r.fid) for r in within_radius(pts, feats, 8.0, rows_per_task=5).select("pid", "fid").collect()}
    assert split == plain and plain


def test_split_hot_box_cells_give_the_same_pairs(spark):
    pts = _points(spark, _random_rows(200, 7), "lat", "lon")
    feats = _points(spark, _random_rows(800, 8), "f_lat", "f_lon").withColumnRenamed("pid", "fid")
    plain = {(r.pid, r.fid) for r in in_box(pts, feats, 0.1, rows_per_task=None).select("pid", "fid").collect()}
    split = {(r.pid, r.fid) for r in in_box(pts, feats, 0.1, rows_per_task=5).select("pid", "fid").collect()}
    assert split == plain and plain


def _points_and_features(spark):
    """Made-up points and features, most of them in one dense area; every third feature has a second row."""
    points = _points(spark, _random_rows(160, 9), "plat", "plon").drop("pid")
    rows = [(i % 600, lat, lon, "osm", f"n{i % 50}", float(i % 4)) for i, lat, lon in _random_rows(800, 10)]
    return points, spark.createDataFrame(rows, "feature_id long, f_lat double, f_lon double, source string, name string, votes double")


def _brute(points, features, near):
    km = haversine_km(F.col("plat"), F.col("plon"), F.col("f_lat"), F.col("f_lon"))
    return points.crossJoin(features).withColumn("km", km).filter(near).collect()


def test_nearest_features_equal_brute_force(spark):
    points, features = _points_and_features(spark)
    box = F.col("f_lat").between(F.col("plat") - 0.1, F.col("plat") + 0.1) & F.col("f_lon").between(F.col("plon") - 0.1, F.col("plon") + 0.1)
    for group, radius, half in (("feature_id", 8.0, None), ("name", 8.0, None), ("feature_id", 15.8, 0.1)):
        best = {}
        for r in _brute(points, features, F.col("km") <= radius if half is None else box):
            groups = best.setdefault((r.plat, r.plon), {})
            groups[r[group]] = min(groups.get(r[group], (1e9, 0)), (r.km, r.feature_id))
        want = {(*at, n + 1, g) for at, groups in best.items() for n, g in enumerate(sorted(groups, key=groups.get)[:5])}
        found = nearest_features(points, features, radius, 5, group, half_deg=half)
        assert {(r.plat, r.plon, r._rn, r[group]) for r in found.collect()} == want and want


def test_most_voted_features_equal_brute_force(spark):
    points, features = _points_and_features(spark)
    features = features.dropDuplicates(["feature_id"])
    best = {}
    for r in _brute(points, features, F.col("km") <= 8.0):
        best.setdefault((r.plat, r.plon), []).append((-r.votes, r.km, r.feature_id))
    want = {(*at, n + 1, x[2]) for at, found in best.items() for n, x in enumerate(sorted(found)[:6])}
    assert {(r.plat, r.plon, r._rn, r.feature_id) for r in most_voted(points, features, 8.0, 6).collect()} == want and want


def test_pairs_of_points_and_features_are_not_shuffled(spark):
    points, features = _points_and_features(spark)
    for near, how in ((F.col("km") <= 8.0, {"radius_km": 8.0}), (F.abs(F.col("f_lat") - F.col("plat")) <= 0.1, {"half_deg": 0.1})):
        pairs = features_within(points, features, **how)
        plan = pairs._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate" not in plan.split("Join")[0]
        rows = pairs.collect()
        assert len(rows) == len({(r.plat, r.plon, r.feature_id) for r in rows})
        want = {(r.plat, r.plon, r.feature_id) for r in _brute(points, features, near) if "radius_km" in how or abs(r.f_lon - r.plon) <= 0.1}
        assert {(r.plat, r.plon, r.feature_id) for r in rows} == want and want


def test_pairs_are_made_in_several_tasks_however_small_the_tables(spark):
    points, features = _points_and_features(spark)
    pairs = within_radius(points, features, 8.0, "plat", "plon")
    assert pairs.select(F.spark_partition_id()).distinct().count() > 1
    assert nearest_features(points, features, 8.0, 5)._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") == 3


def _records_shuffled(node):
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _records_shuffled(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _records_shuffled(node.plan())
    own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    children = node.children()
    return own + sum(_records_shuffled(children.apply(i)) for i in range(children.size()))


def test_nearest_features_copies_no_feature_to_every_grid_size(spark):
    rnd = random.Random(5)
    at = [(i, 40.8 + rnd.uniform(-0.05, 0.05), -3.9 + rnd.uniform(-0.05, 0.05)) for i in range(4000)]
    feats = spark.createDataFrame(at, "feature_id long, f_lat double, f_lon double")
    pts = spark.createDataFrame([p[1:] for p in at[:50]], "plat double, plon double")
    found = nearest_features(pts, feats, 8.0, 5)
    assert len(found.collect()) == 250
    assert _records_shuffled(found._jdf.queryExecution().executedPlan()) < (FINEST + 1) * len(at)


def test_most_voted_features_are_picked_before_pairs_are_shuffled(spark):
    points = spark.createDataFrame([(40.0, 5.0)], "plat double, plon double")
    features = spark.createDataFrame([(1, 40.0, 5.0, 3.0)], "feature_id long, f_lat double, f_lon double, votes double")
    plan = most_voted(points, features, 8.0, 6)._jdf.queryExecution().optimizedPlan().toString()
    made = plan[plan.index("Union"):]
    assert 0 < made.find("WindowGroupLimit") < made.index("Join")
