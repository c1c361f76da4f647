"""Late messages, second batches, long graphs and odd payloads."""

import json

from pyspark.sql import functions as F
from sendero.plans import audit, places
from sendero.plans.graph import place_graph_components
from sendero.plans.responses import valid_json
from sendero.session import cut_lineage
from sendero.sources.layers import append_new, ensure_tables, read_layer, write_layer
from sendero.streaming import stages


def test_long_chain_of_places_is_one_component(spark):
    edges = [(f"p{i + d:03}", "HAS_POI", f"x{i}") for i in range(129) for d in (0, 1)] + [("q", "HAS_POI", "p000")]
    nodes = [("Place", f"p{i:03}") for i in range(130)] + [("Place", "q"), ("Place", "alone")]
    found = place_graph_components(spark.createDataFrame(nodes, "label string, name string"),
                                   spark.createDataFrame(edges, "src string, rel string, dst string")).collect()
    assert {(r.component, r.places) for r in found} == {("p000", 130), ("q", 1), ("alone", 1)} and len(found) == 132


def test_late_and_repeated_messages_are_kept_once(spark, tmp_path):
    def deliver(name, rows):
        table = spark.createDataFrame([(f"outings/plan/{p}/route", '{"n": 1}', t) for p, t in rows], "topic string, value string, ts string")
        table.withColumn("ts", F.to_timestamp("ts")).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stages.stage_events_clean_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    deliver("new", [("a", "2026-01-09 10:00:00"), ("b", "2026-01-09 11:00:00")])
    deliver("late", [("c", "2026-01-01 10:00:00"), ("a", "2026-01-09 10:00:00"), ("a", "2026-01-09 10:00:00")])
    deliver("later", [("c", "2026-01-01 10:00:00")])
    assert sorted(r.plan_id for r in stages.read_clean(spark, str(tmp_path / "out")).collect()) == ["a", "b", "c"]


def pending(spark, *events):
    rows = [("w", e, ts, "system", "draft_ready", "p", "{}", None, None) for e, ts in events]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in audit.AUDIT_COLUMNS))


def test_second_batch_goes_on_after_the_stored_chain(spark, tmp_path):
    store = str(tmp_path)
    ensure_tables(spark, store, ("audit",))
    batches = [[("e1", "2026-01-05T00:00:00+00:00"), ("e2", "2026-01-06T00:00:00+00:00")],
               [("e3", "2026-01-01T00:00:00+00:00"), ("e1", "2026-01-05T00:00:00+00:00")], [("e4", "2026-01-02T00:00:00+00:00")]]
    for events in batches:
        new = audit.chain_pending(pending(spark, *events), read_layer(spark, store, "audit"))
        append_new(cut_lineage(new), store, "audit", ["event_id"])
    log = read_layer(spark, store, "audit")
    links = {r.prev_hash: r for r in log.collect()}
    order, at = [], ""
    while at in links:
        order.append(links[at].event_id)
        at = links[at].hash
    assert order == ["e1", "e2", "e3", "e4"] and audit.audit_chain_verify(log).count() == 0


def test_only_one_json_value_is_valid(spark):
    texts = ['{"a": 1}', ' [1, 2] ', '{"a": 1} Enjoy your day!', '{"a": 1}] more', '1, 2', "", None, '{"a": 1, "a": 2}', "{", '"x"']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.i for r in rows.filter(valid_json(F.col("t"))).orderBy("i").collect()] == [0, 1, 7, 9]


def test_full_rebuild_replaces_silver(spark, tmp_path):
    store = str(tmp_path)
    old = spark.createDataFrame([("2025", "old", "gone", 0.0, 0.0, "gbif")], "ingested_at string, place string, poi string, lat double, lon double, source string")
    write_layer(old, store, "silver", "append")
    bronze = spark.createDataFrame([("new", 1.0, 2.0, "wikipedia_geosearch", 200, '{"query": {"geosearch": [{"title": "T"}]}}', "2026")],
                                   "place string, lat double, lon double, source string, status int, payload string, ingested_at string")
    places.full_rebuild(bronze, store)
    assert [(r.place, r.poi) for r in read_layer(spark, store, "silver").collect()] == [("new", "T")]
    assert [r.place for r in read_layer(spark, store, "gold").collect()] == ["new"]
