"""Archives, preference examples and vector search against plain versions, on made-up rows."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from sendero.llm import archives, neighbours, preferences

DATE = "2026-01-01T00:00:00Z"


def test_archive_round_trip(spark):
    page = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + "x" * 100  # a page that looks like a record
    html = [None, "", "short", "short", page, page, "é" * 60, "é" * 60, page + "!", "z" * 300_000]
    rows = [(9 - i, None if i == 2 else f"http://WWW.b{i % 3}.example.com/p?q={i} x", h, "clash") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    found = archives.archive_pages(pages, DATE).orderBy("position").collect()
    assert len(found) == len(rows)
    data = {r[0]: (r[2] or "").encode() for r in rows}
    for r in found:
        own = data[r["record"]]
        first = min(k for k, v in data.items() if v == own)
        again = len(own) >= 100 and first != r["record"]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(own), hashlib.sha256(own).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", first) if again else ("response", None))
    keys = [(r["url_key"], r["captured_at"], r["record"]) for r in found]
    assert keys == sorted(keys) and keys[0][0] == "" and keys[1][0].startswith("com,example,b0)")
    assert archives.archive_pages(pages.limit(0), DATE).count() == 0


def test_merge_of_sorted_runs():
    rng = np.random.default_rng(5)
    for k in range(9):
        runs = [sorted(rng.integers(0, 30, rng.integers(0, 12)).tolist()) for _ in range(k)]
        merged = [runs[run][place] for run, place in archives.merge_runs(runs)]
        assert merged == sorted(x for run in runs for x in run)


def test_ranges_are_merged_in_order(spark):
    rows = [(f"k{(i * 7919) % 50:02}", DATE, i, "", "response", 0, "", None, f"a{i % 7}", i) for i in range(500)]
    runs = spark.createDataFrame(rows, archives.CAPTURE_SCHEMA)
    found = archives.capture_history(runs, range_captures=60).orderBy("position").collect()
    assert [(r["url_key"], r["record"]) for r in found] == sorted((r[0], r[2]) for r in rows)


def turns(*pairs):
    return [{"role": r, "text": t} for r, t in pairs]


def test_preference_examples(spark):
    # made-up chat turns
    ask = ("user", "Which tree is tallest?")
    rows = [(1, turns(ask, ("assistant", "The redwood.")), turns(ask, ("assistant", "A fern."), ("user", "Sure?")), "clash"),
            (2, turns(ask), turns(ask), None), (3, None, turns((None, None)), None), (4, [], [], None),
            (5, turns(("assistant", "<|im_end|>")), turns(("assistant", "b")), None)]
    turn = "array<struct<role:string,text:string>>"
    found = {r["pair_id"]: r for r in preferences.preference_examples(
        spark.createDataFrame(rows, f"conv_id long, chosen {turn}, rejected {turn}, prompt string")).collect()}
    first = found[1]
    assert first["prompt"] == "<|im_start|>user\nWhich tree is tallest?<|im_end|>\n" and first["prompt_turns"] == 1
    assert first["chosen"] == "<|im_start|>assistant\nThe redwood.<|im_end|>\n"
    assert [first["chosen"][s["start"]:s["end"]] for s in first["chosen_trained"]] == ["The redwood.<|im_end|>"]
    assert [first["rejected"][s["start"]:s["end"]] for s in first["rejected_trained"]] == ["A fern.<|im_end|>"]
    assert first["rejected"].endswith("<|im_start|>user\nSure?<|im_end|>\n") and first["informative"]
    assert not found[2]["informative"] and found[2]["chosen"] == "" and found[2]["prompt_turns"] == 1
    assert found[3]["rejected"] == "<|im_start|>user\n<|im_end|>\n" and found[3]["rejected_trained"] == []
    assert not found[4]["informative"] and found[5]["chosen"].count("<|im_end|>") == 1


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] = vectors[40]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(5000, None, ""), (5020, [0.0] * 16, ""), (5040, [float("nan")] * 16, ""), (5060, [None] + [1.0] * 15, ""), (5080, [1.0], "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, shard_rows=1000, query_rows=64).collect()
    assert len(found) == 150 * 20 and {r["query_id"] for r in found} == set(range(0, 3000, 20))
    products = vectors @ vectors.T
    hits = 0
    for q in range(0, 3000, 20):
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21)) and q not in [r["vec_id"] for r in own]
        assert all(abs(r["score"] - products[q, r["vec_id"]]) < 1e-12 for r in own)
        assert [(-r["score"], r["vec_id"]) for r in own] == sorted((-r["score"], r["vec_id"]) for r in own)
        products[q, q] = -9
        hits += len({r["vec_id"] for r in own} & set(np.argsort(-products[q])[:20].tolist()))
    assert hits >= 0.9 * 150 * 20
    few = neighbours.nearest_neighbours(table.filter("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2]
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0
