"""Hard negatives for contrastive training, from exact integer scores of anchors against all rows.

Components are scaled to integers and each row is stored as bit planes: the bits of equal
weight of eight components make one byte. For a block of anchors, the sums of all 256
subsets of each group of eight components are tabulated once; a candidate's bytes then look
up its score, plane by plane, with shifts and additions only.

Anchors are dealt to blocks and all rows to shards, so a task holds one block and one shard
however large the table is. Anchors first meet the rows of their own label, which gives
their positives, then all others.

Rows whose id, label or vector is null, or whose vector holds a null or non-finite component or one
beyond ``LARGEST``, take no part. Shorter vectors count as filled up with zeros. Equal scores are
ranked by the smaller id. Of rows that share an id, the one with the least label and bits counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package

SCALE = 256
LARGEST = 4096.0  # keeps scores of vectors with up to a million components inside 64 bits
POSITIVES = 5
NEGATIVES = 3
LEAST_SHARE = 50  # per cent of the positive's score
MOST_SHARE = 95
SHARD_ROWS = 1 << 12
ANCHOR_ROWS = 1 << 12
AT_ONCE = 64  # anchors whose tables fit the processor's cache together


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Bytes by row, plane and group of eight components; the sign's plane comes first."""
    shifts = np.arange(planes - 1, -1, -1)
    bits = (values[:, None, :] >> shifts[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def plane_values(packed: np.ndarray) -> np.ndarray:
    """The integers that were packed."""
    bits = np.unpackbits(packed, axis=2, bitorder="little").astype(np.int64)
    weights = 1 << np.arange(packed.shape[1] - 1, -1, -1)
    weights[0] = -weights[0]
    return np.einsum("npd,p->nd", bits, weights)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight components, the sums over all of its 256 subsets, one column an anchor."""
    parts = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(parts), 256, len(anchors)), anchors.dtype)
    for k in range(8):
        sums[:, 1 << k:2 << k] = sums[:, :1 << k] + parts[:, k, None]
    return sums


def table_scores(sums: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Exact inner products of the tabulated anchors (columns) with packed rows."""
    total = np.zeros((len(packed), sums.shape[2]), sums.dtype)
    for plane in range(packed.shape[1]):
        total <<= 1
        for group, table in enumerate(sums):
            part = table[packed[:, plane, group]]
            if plane:
                total += part
            else:
                total -= part
    return total


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


class Packed:
    """Ids, labels and bit planes of the rows of one Arrow table."""

    def __init__(self, rows: pa.Table, planes: int):
        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        data = rows["planes"].combine_chunks()
        size = len(data[0].as_py()) if len(data) else planes
        flat = np.frombuffer(b"".join(data.to_pylist()), np.uint8)
        self.planes = flat.reshape(len(data), planes, size // planes)

    def scored(self, anchors: Packed, own_label: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each anchor's place, with the rows of its own label or of all others and their scores."""
        values = plane_values(anchors.planes)
        largest = np.int64(1) << (2 * (anchors.planes.shape[1] - 1))
        values = values.astype(np.int32 if values.shape[1] * largest < 1 << 31 else np.int64)
        order = np.argsort(anchors.labels, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(anchors.labels[order])) + 1) if own_label else [order]
        for group in groups:
            rows = np.flatnonzero(self.labels == anchors.labels[group[0]]) if own_label else np.arange(len(self.ids))
            for first in range(0, len(group), AT_ONCE):
                some = group[first:first + AT_ONCE]
                scores = np.ascontiguousarray(table_scores(subset_sums(values[some]), self.planes[rows]).T)
                for place, score in zip(some, scores):
                    keep = self.ids[rows] != anchors.ids[place] if own_label else self.labels != anchors.labels[place]
                    yield place, rows[keep], score[keep].astype(np.int64)


def packed_vectors(table: DataFrame, vec_id: str, label: str, vector: str) -> tuple[DataFrame, int]:
    """A written table of ``vec_id, label, planes`` of the usable rows, and the number of planes."""
    value = F.col("vector")
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
                        F.col(vector).cast("array<double>").alias("vector"))
    fits = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    rows = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & value.isNotNull() & fits)
    most = rows.agg(F.max(F.size(value)), F.max(F.array_max(F.transform(value, F.abs)))).first()
    width = -(-max(most[0] or 0, 1) // 8) * 8
    planes = int(np.floor(SCALE * (most[1] or 0.0)) + 1).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            values = np.zeros((batch.num_rows, width), np.int64)
            values[np.arange(width) < lengths[:, None]] = np.floor(
                SCALE * batch.column("vector").flatten().to_numpy(zero_copy_only=False))
            packed = [row.tobytes() for row in bit_planes(values, planes)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(packed, pa.binary())],
                                             names=["vec_id", "label", "planes"])

    packed = rows.mapInArrow(pack, "vec_id long, label long, planes binary")
    one = packed.groupBy("vec_id").agg(F.min(F.struct("label", "planes")).alias("row"))
    return cut_lineage(one.select("vec_id", "row.label", "row.planes")), planes


def _meet(rows: DataFrame, anchors: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
          shard_rows: int, anchor_rows: int) -> DataFrame:
    """Run ``search`` on every shard of the rows with every block of the anchors."""
    shards = max(1, -(-rows.count() // shard_rows))
    blocks = max(1, -(-anchors.count() // anchor_rows))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(n)), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    held = rows.withColumn("shard", dealt(shards)).withColumn("block", every(blocks))
    asked = anchors.withColumn("block", dealt(blocks)).withColumn("shard", every(shards))
    return held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, schema)


def _first(rows: DataFrame, keys: list[str], score: str, row_id: str, k: int) -> DataFrame:
    """Rank each key's rows by score, ties to the smaller id, and keep ``k``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), row_id))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def mine_hard_negatives(table: DataFrame, is_anchor: Column, vec_id: str = "vec_id", label: str = "label",
                        vector: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least_share: int = LEAST_SHARE, most_share: int = MOST_SHARE,
                        shard_rows: int = SHARD_ROWS, anchor_rows: int = ANCHOR_ROWS) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``is_anchor`` is a condition on ``vec_id``. An anchor's positives are the rows of its label that
    score highest with it. For each of them come the highest-scoring rows of other labels whose score
    lies between ``least_share`` and ``most_share`` per cent of the positive's.
    """
    ship_package()
    rows, planes = packed_vectors(table, vec_id, label, vector)
    anchors = rows.filter(is_anchor)

    def near(held: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(held) and len(asked):
            some, anchor = Packed(held, planes), Packed(asked, planes)
            for place, at, score in some.scored(anchor, own_label=True):
                found += [(anchor.ids[place], some.ids[at[i]], score[i]) for i in best_rows(score, some.ids[at], positives)]
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table(list(columns), names=["anchor_id", "positive_id", "score"])

    pairs = _meet(rows, anchors, near, "anchor_id long, positive_id long, score long", shard_rows, anchor_rows)
    pairs = _first(pairs, ["anchor_id"], "score", "positive_id", positives)
    wanted = pairs.groupBy("anchor_id").agg(F.collect_list("positive_id").alias("positive_ids"),
                                            F.collect_list("score").alias("scores"))
    asked = cut_lineage(anchors.join(wanted, anchors["vec_id"] == wanted["anchor_id"]).drop("anchor_id"))

    def far(held: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(held) and len(asked):
            some, anchor = Packed(held, planes), Packed(asked, planes)
            positive_ids, scores = asked["positive_ids"].to_pylist(), asked["scores"].to_pylist()
            for place, at, score in some.scored(anchor, own_label=False):
                for positive, top in zip(positive_ids[place], scores[place]):
                    inside = np.flatnonzero((100 * score >= least_share * top) & (100 * score <= most_share * top))
                    best = inside[best_rows(score[inside], some.ids[at[inside]], negatives)]
                    found += [(anchor.ids[place], positive, some.ids[at[i]], top, score[i]) for i in best]
        columns = np.array(found, np.int64).reshape(-1, 5).T
        return pa.table(list(columns), names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    found = _meet(rows, asked, far, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
                  shard_rows, anchor_rows)
    found = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
