"""Hard negatives, conversation trees and repeated passages against brute-force versions. All rows are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sendero.llm.conversation_tree import conversation_tree
from sendero.llm.hard_negatives import bit_planes, mine_hard_negatives, plane_values, subset_sums, table_scores
from sendero.llm.passages import repeated_passages


def test_table_scores_are_inner_products():
    rng = np.random.default_rng(1)
    rows, anchors = rng.integers(-300, 300, (50, 24)), rng.integers(-300, 300, (7, 24))
    packed = bit_planes(rows, 10)
    assert (plane_values(packed) == rows).all()
    assert (table_scores(subset_sums(anchors), packed) == rows @ anchors.T).all()


def brute_negatives(rows, every):
    rows = [(i, label, v) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)]
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    width = max(len(r[2]) for r in rows)
    values = np.floor(256 * np.array([list(r[2]) + [0.0] * (width - len(r[2])) for r in rows])).astype(int)
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        score = values @ values[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(ids[a], ids[p], k + 1, ids[n], score[p], score[n]) for k, n in enumerate(fit[:3])}
    return out


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=20)
    rows = [(i, int(rng.integers(3)), (centre + rng.normal(size=20)).round(1).tolist()) for i in range(300)]  # many ties
    rows += [(1000, None, [1.0] * 20), (1001, 1, None), (1002, 1, [1.0, None] * 10), (1005, 1, [float("nan")] * 20),
             (1010, 1, [float("inf")] * 20), (1015, 1, [2.0, 3.0]), (1020, 2, [0.0] * 20)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("rank", F.lit("extra"))
    got = mine_hard_negatives(table, F.col("vec_id") % 5 == 0, shard_rows=90, anchor_rows=25).collect()
    rows = [(i, label, v and [x and float(np.float32(x)) for x in v]) for i, label, v in rows]
    want = brute_negatives(rows, 5)
    assert len(got) == len(want) > 100 and set(map(tuple, got)) == want
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0
    twice = mine_hard_negatives(table.unionByName(table), F.col("vec_id") % 5 == 0).collect()
    assert set(map(tuple, twice)) == want


def brute_tree(turns, ids):
    """Turns are given in order; conversation ids may repeat and have no turns."""
    talks = {c: tuple((role or "", text or "") for i, _, role, text in turns if i == c) for c in {*ids, *(t[0] for t in turns)} - {None}}
    members, total = defaultdict(list), defaultdict(lambda: [0, 0, 0])
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members[talk[:d]].append(c)
    for path in members:
        if path:
            total[path[:-1]][0] += 1
    for path, own in members.items():
        for d in range(len(path) + 1):
            total[path[:d]][1] += total[path][0] == 0
            total[path[:d]][2] += (len(own) - 1) * len(path[-1][1]) if path else 0
    return {(min(own), len(path), min(members[path[:-1]]) if path else None, len(own), *total[path],
             hashlib.sha256(",".join(str(c) for c in sorted(own) if talks[c] == path).encode()).hexdigest())
            for path, own in members.items()}


@pytest.mark.parametrize("band", [2, 16])
def test_conversation_tree_equals_brute_force(spark, band):
    rng = random.Random(band)
    turns = []
    for c in range(60):
        for n in range(rng.choice([1, 3, 5, 19])):
            turns.append((c, None if n == 0 else n * 700, rng.choice(["user", None]), rng.choice(["a", "bé", None]) if n < 3 else "x"))
    turns += [(c, n, "user", "the same") for c in range(9000, 9040) for n in range(3)]
    table = spark.createDataFrame(turns + [(None, 1, "user", "no id")], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in (3, 3, 77, None)], "conv_id long")
    got = conversation_tree(table.withColumn("node", F.lit(1)), ids, band=band).collect()
    want = brute_tree(turns, [3, 77])
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert conversation_tree(table.limit(0)).count() == 0


def brute_passages(rows, window):
    low, out = {}, set()
    for i, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        hit = [False] * len(words)
        for k in range(len(words) - window + 1):
            if low.setdefault(tuple(words[k:k + window]), i) < i:
                hit[k:k + window] = [True] * window
        out.add((i, len(words), sum(hit), hashlib.sha256(b" ".join(w for w, h in zip(words, hit) if not h)).hexdigest()))
    return out


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(9)

    def prose(n, letters="abcdefgh"):
        return [rng.choice(letters) + rng.choice(letters) for _ in range(n)]

    shared, rows = prose(70), []
    for i in range(40):
        words = prose(rng.choice([10, 60, 200]))
        at = rng.randrange(len(words))
        if i % 3:
            words[at:at] = shared[rng.randrange(12):rng.randrange(49, 71)]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(words)))
    rows += [(50, rows[5][1]), (51, rows[5][1].replace(" ", "\n")), (52, "na " * 300), (53, "x " + "na " * 80), (54, "na na no " * 40),
             (55, "no na na " * 30), (56, None), (57, ""), (58, " ".join(shared[:50])), (59, " ".join(shared[:49])),
             (60, " ".join(prose(30_000))), (61, " ".join([*prose(5), *rows[1][1].split() * 40]))]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"keys": F.lit(1), "removed": F.lit("extra")})
    columns = ["doc_id", "n_words", "n_removed", "kept_sha256"]
    got = repeated_passages(table).select(columns).collect()
    want = brute_passages(rows, 50)
    assert len(got) == len(rows) and set(map(tuple, got)) == want
    assert sum(r[2] > 0 for r in want) > 20

    nameless = spark.createDataFrame([(None, rows[5][1])], "doc_id long, text string").select("doc_id", "text", F.lit(1).alias("keys"), F.lit("").alias("removed"))
    odd = repeated_passages(table.unionByName(table).unionByName(nameless)).select(columns).collect()
    assert len(odd) == 2 * len(rows) + 1 and {tuple(r) for r in odd if r["doc_id"] is not None} == want
    assert [r["n_removed"] for r in odd if r["doc_id"] is None] == [0]
    assert repeated_passages(table.limit(0)).count() == 0
