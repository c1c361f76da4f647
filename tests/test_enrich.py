from pyspark.sql import functions as F

from sendero.plans import enrich

PT = "struct<lat:double,lon:double,label:string>"


def requests(spark, rows):
    return spark.createDataFrame(rows, f"plan_id string, activity_start {PT}")


FEATURES = ("feature_id long, vertex int, source string, element_type string, lat double, lon double, "
            "name string, tags map<string,string>, votes int")


def test_merge_pois_keeps_repeats_inside_a_list(spark):
    df = spark.createDataFrame([(["A", "B"], ["B", "C", "C"], ["C", "D"])], "a array<string>, b array<string>, c array<string>")
    got = df.select(enrich.merged_pois(F.col("a"), F.col("b"), F.col("c"))).first()[0]
    assert got == ["A", "B", "C", "C", "D"]


def test_occurrences_take_forty_records_before_names(spark):
    req = requests(spark, [("p", (40.0, -4.0, "x"))])
    rows = [(i, 0, "gbif", None, 40.0 + i * 1e-5, -4.0, "Same species", {"basisOfRecord": "HUMAN_OBSERVATION"}, None)
            for i in range(40)]
    rows.append((99, 0, "gbif", None, 40.0009, -4.0, "Other species", {"basisOfRecord": "HUMAN_OBSERVATION"}, None))
    got = enrich.nearby_occurrences(req, spark.createDataFrame(rows, FEATURES)).collect()
    assert [r.name for r in got] == ["Same species"]


def test_access_cap_applies_before_values(spark):
    req = requests(spark, [("p", (40.0, -4.0, "x")), ("z", (0.0, 0.0, ""))])
    rows = [(i, 0, "osm", "node", 40.0 + i * 1e-5, -4.0, None, {"access": "yes"}, None) for i in range(30)]
    rows.append((99, 0, "osm", "node", 40.001, -4.0, None, {"access": "private"}, None))
    notes = enrich.access_notes(req, spark.createDataFrame(rows, FEATURES)).collect()
    assert sorted((r.plan_id, r.kind, r.certainty) for r in notes) == [("p", "none", "uncertain"), ("z", "none", "uncertain")]


def test_access_notes_first_of_each_value(spark):
    req = requests(spark, [("p", (40.0, -4.0, "x"))])
    rows = [(1, 0, "osm", "node", 40.0001, -4.0, None, {"barrier": "gate", "access": "private"}, None),
            (2, 0, "osm", "way", 40.0002, -4.0, None, {"access": "private"}, None),
            (3, 0, "osm", "node", 40.0003, -4.0, None, {"barrier": "bollard"}, None),
            (4, 0, "osm", "way", 40.0004, -4.0, None, {"barrier": "gate"}, None)]
    notes = enrich.access_notes(req, spark.createDataFrame(rows, FEATURES)).orderBy("pos").collect()
    assert [(r.pos, r.kind, r.value) for r in notes] == [(0, "access", "private"), (1, "barrier", "gate"),
                                                         (2, "barrier", "bollard")]


def test_feature_distance_is_nearest_vertex(spark):
    req = requests(spark, [("p", (40.0, -4.0, "x"))])
    rows = [(7, 0, "osm", "way", 40.2, -4.0, "w", {}, None), (7, 1, "osm", "way", 40.01, -4.0, "w", {}, None),
            (7, 1, "osm", "way", 40.01, -4.0, "w", {}, None)]
    got = enrich.radius_join(req, spark.createDataFrame(rows, FEATURES), 8.0).collect()
    assert len(got) == 1 and abs(got[0].distance_km - 1.111949) < 1e-5


def test_nearest_entry_looks_only_as_far_as_it_can_lie(spark):
    """Made-up entries 10 m apart, two of them at one place: each point finds its nearest, ties to the smaller id."""
    entries = spark.range(400).selectExpr("id as entry_id", "concat('e', id) as name", "map('city', 'x') as address",
                                          "40.0 + 0.0001 * int(id / 2) as lat", "-4.0D as lon")
    points = spark.createDataFrame([(40.00501, -4.0), (40.01, -4.0), (50.0, 3.0)], "plat double, plon double")
    found = enrich.nearest_entry(points, entries, 10.0)
    assert {(r.plat, r.entry_id, r.g_name) for r in found.collect()} == {(40.00501, 100, "e100"), (40.01, 200, "e200")}
    assert "_level" in found._jdf.queryExecution().optimizedPlan().toString()
