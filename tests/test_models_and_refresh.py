"""Model ladders, free-text intake and place refreshes. Texts, replies and services are made up for the tests."""

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from sendero.plans import refresh
from sendero.plans.freetext import freetext_intake
from sendero.plans.intake import REPLY_FIELDS

NOON = datetime(2025, 6, 1, 12)


def counted(path, line):
    """Workers append a line for every call, so the test can count the calls."""
    with open(path, "a") as file:
        file.write(line.replace("\n", " ") + "\n")


def calls(path):
    return open(path).read().splitlines() if os.path.exists(path) else []


def test_descriptions_go_down_the_ladder_and_nothing_is_invented(spark, tmp_path):
    log = str(tmp_path / "calls")

    def hasty():
        def call(system, prompt, max_tokens, temperature):
            text = json.loads(prompt)["text"]
            counted(log, text)
            if "slow" in text:
                raise TimeoutError
            return "I would say hiking!" if "prose" in text else '```json\n{"activity_type": "hiking", "activity_start": "Lago  Azul"}\n```'
        return call

    def careful():
        def call(system, prompt, max_tokens, temperature):
            if "nobody" in prompt:
                return '{"activity_type": '
            return json.dumps({"activity_type": "Swimming", "activity_start": "Mont Blanc", "activity_date": "2025-06-31",
                               "start_time": "9:00", "end_time": "14:00", "other_characteristics": "dog"})
        return call

    texts = ["We hike at LAGO AZUL.", "We hike at LAGO AZUL.", "slow", "prose", "nobody prose", " \n", "far away"]
    rows = [(f"p{i}", NOON, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows + rows[:2], "plan_id string, submitted_at timestamp, text string")
    gazetteer = spark.createDataFrame([(1, "lago  azul", 4.0, 5.0, 0.5), (2, "", 1.0, 1.0, 0.9)],
                                      "entry_id long, name string, lat double, lon double, importance double")
    found, unread = freetext_intake(table, gazetteer, [hasty, careful])
    got = {r.plan_id: r for r in found.collect()}
    second = ("", "", "", "", "", "", "14:00", "dog")
    want = {"p0": ("hiking", "", "Lago  Azul", *[""] * 5), "p2": second, "p3": second, "p4": ("",) * 8, "p5": ("",) * 8, "p6": ("hiking", *[""] * 7)}
    want["p1"] = want["p0"]
    assert {p: tuple(r[f] for f in REPLY_FIELDS) for p, r in got.items()} == want and found.count() == 7
    assert (got["p0"].start_lat, got["p0"].start_lon, got["p6"].start_lat) == (4.0, 5.0, 0.0)
    assert [r.plan_id for r in unread.collect()] == ["p4"]
    assert sorted(calls(log)) == sorted({*texts} - {" \n"})  # equal texts of a day are read once


def encoder_at(log):
    def factory():
        def encode(texts):
            for text in texts:
                counted(log, text)
            return [[float(len(t)), 1.0] + [0.0] * 766 for t in texts]
        return encode
    return factory


def bronze(spark, *places):
    rows = [(p, lat, 1.0, "wikipedia_geosearch", 500, json.dumps({"query": {"geosearch": [{"title": t} for t in titles]}}), "r1")
            for p, lat, titles in places]
    return spark.createDataFrame(rows, "place string, lat double, lon double, source string, status int, payload string, ingested_at string")


def test_full_rebuild_encodes_only_new_texts(spark, tmp_path):
    log, store = str(tmp_path / "calls"), str(tmp_path / "store")

    def rebuild(run, *places):
        return {(r.place, r.lat): r for r in refresh.full_rebuild_vectors(bronze(spark, *places), store, encoder_at(log), run, "lengths").collect()}

    first = rebuild("2025-01-01T00:00:00", ("A", 1.0, ["x", "ä", "Z"]), ("B", 2.0, ["y"]))
    assert [first["A", 1.0].pois, first["A", 1.0].text] == [["Z", "x", "ä"], "A: Z, x, ä"]
    assert sorted(calls(log)) == ["search_document: A: Z, x, ä", "search_document: B: y"]
    assert abs(sum(x * x for x in first["B", 2.0].vector) - 1) < 1e-6
    again = rebuild("2025-01-02T00:00:00", ("A", 1.0, ["x", "ä", "Z"]), ("B", 2.0, ["y"]))
    assert again["A", 1.0].id == first["A", 1.0].id and len(calls(log)) == 2
    rebuild("2025-01-03T00:00:00", ("A", 1.0, ["x", "new"]))
    assert calls(log)[2:] == ["search_document: A: new, x"]
    kept = {(r.place, r.text) for r in refresh.vectors.latest_snapshot(spark, store).collect()}
    assert kept == {("A", "A: new, x"), ("B", "B: y")}  # a place without a gold row stays in the store


def test_refresh_calls_each_service_and_model_once(spark, tmp_path):
    fetched, encoded = str(tmp_path / "fetched"), str(tmp_path / "encoded")

    def fetcher():
        def fetch(source, place, lat, lon):
            counted(fetched, f"{source} {place}")
            return 200, json.dumps({"query": {"geosearch": [{"title": f"{place} hut"}]}, "results": []})
        return fetch

    log = spark.createDataFrame([], "event_id string, ts string, actor string, action string, plan_id string, payload string, "
                                    "prev_hash string, hash string, chain_id string")
    run = ("2025-06-01T00:00:00", "2025-06-01 00:00:00")
    counts = refresh.refresh_places(spark, str(tmp_path / "store"), log, fetcher, encoder_at(encoded), *run, pause_s=0).first()
    assert len(calls(fetched)) == len(set(calls(fetched))) == counts.bronze_rows == 3 * counts.seeds
    assert len(calls(encoded)) == len(set(calls(encoded))) == counts.gold_places == counts.vectors
    titles = spark.read.parquet(str(tmp_path / "store" / "silver")).filter(F.col("poi").endswith(" hut")).count()
    assert titles == counts.seeds
