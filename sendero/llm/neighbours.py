"""Approximate nearest neighbours by a forest of hash prefixes.

Every tree gives each vector a long string of bits, one for each side of a random
plane, and keeps the strings sorted. A query descends in all trees to the longest
prefix that any vector shares with it, then ascends in all trees at once, one bit at
a time, until enough candidates share its prefix. Those are scored exactly.

Vectors are dealt to shards and queries to blocks; a task holds one shard's forest and
one block of queries, so memory is bounded and no group grows with the table. Vectors
that are null, zero, of another length than most or hold null or non-finite components
take no part. Equal scores are ranked by the smaller id; repeated rows each count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package

NEIGHBOURS = 20
TREES = 64
BITS = 24
SHARD_ROWS = 1 << 15
QUERY_ROWS = 1 << 12
CANDIDATE_SHARE = 0.5  # of a shard; a higher share finds more of the true neighbours
LEAST_FINDS = 4096  # over all trees, so that small tables are searched well too


class PrefixForest:
    """Sorted bit strings of some vectors under several sets of random planes."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 7):
        self.vectors, self.bits = vectors, bits
        rng = np.random.default_rng(seed)
        width = vectors.shape[1]
        # planes at right angles to each other split a neighbourhood more evenly than free ones
        stacks = [np.linalg.qr(rng.normal(size=(width, width)))[0] for _ in range(-(-trees * bits // width))]
        self.planes = np.concatenate(stacks, axis=1)[:, :trees * bits].astype(np.float32)
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bit strings for each tree."""
        sides = (vectors.astype(np.float32) @ self.planes > 0).reshape(len(vectors), -1, self.bits)
        weights = (1 << np.arange(self.bits - 1, -1, -1)).astype(np.float32)
        return np.ascontiguousarray((sides.astype(np.float32) @ weights).astype(np.int32).T)

    def candidates(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """For each query, the vectors sharing the longest prefixes with it, ``wanted`` or more over all trees."""
        strings = self.strings(queries)
        low, high = np.zeros_like(strings), np.full_like(strings, self.order.shape[1])
        open_ = np.ones(len(queries), dtype=bool)
        for free in range(self.bits + 1):  # the last bits, which need not agree any more
            at = np.flatnonzero(open_)
            if not len(at):
                break
            first = strings[:, at] >> free << free
            for t, own in enumerate(self.sorted):
                low[t, at] = np.searchsorted(own, first[t])
                high[t, at] = np.searchsorted(own, first[t] + (1 << free))
            open_[at] = (high[:, at] - low[:, at]).sum(axis=0) < wanted
        out = []
        for q in range(len(queries)):
            seen = np.zeros(self.order.shape[1], dtype=bool)
            for t in range(len(self.order)):
                seen[self.order[t, low[t, q]:high[t, q]]] = True
            out.append(np.flatnonzero(seen))
        return out


def search_forest(forest: PrefixForest, ids: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                  share: float = CANDIDATE_SHARE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and inner product of each query's best ``k`` candidates."""
    # the trees' finds overlap; so many together hold about the wanted share of the vectors
    wanted = int(np.ceil(max(k + 1, LEAST_FINDS, -np.log1p(-share) * len(ids))))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for q, near in enumerate(forest.candidates(queries, wanted)):
        near = near[ids[near] != query_ids[q]]
        score = forest.vectors[near] @ queries[q]
        if len(near) > k:
            best = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
            near, score = near[best], score[best]
        best = np.lexsort((ids[near], -score))[:k]
        found.append((np.full(len(best), query_ids[q]), ids[near[best]], score[best]))
    return tuple(map(np.concatenate, zip(*found)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Ids and vectors that can be compared: complete, finite, not zero, of the most common length."""
    value = F.col("vector")
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.filter(F.col("vec_id").isNotNull() & value.isNotNull() & ~bad & F.exists(value, lambda x: x != 0))
    width = rows.groupBy(F.size(value).alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.filter(F.size(value) == (width["width"] if width else 0))


def nearest_neighbours(table: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding",
                       k: int = NEIGHBOURS, shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products found for each query row.

    ``is_query`` is a condition on ``vec_id``. Inner products rank like angles for vectors of about
    equal length; for others the planes pass by the long vectors, and recall has to be measured anew.
    """
    ship_package()
    rows = usable_vectors(table, vec_id, vector)
    queries = rows.filter(is_query)
    shards = max(1, -(-rows.count() // shard_rows))
    blocks = max(1, -(-queries.count() // query_rows))

    def dealt(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    held = rows.withColumn("shard", dealt(shards, 1)).withColumn("block", every(blocks))
    asked = queries.withColumn("block", dealt(blocks, 2)).withColumn("shard", every(shards))

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(vectors) and len(queries):
            forest = PrefixForest(_matrix(vectors["vector"]))
            columns = search_forest(forest, vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy(),
                                    _matrix(queries["vector"]), k)
        return pa.table(list(columns), names=["query_id", "vec_id", "score"])

    found = (held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
