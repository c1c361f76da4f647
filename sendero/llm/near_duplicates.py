"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole shingle sets.

A document's set holds the hashes of its distinct word shingles. Its sketch deals them to
buckets and keeps, for the smallest hash of each, the count of leading zeros and a few
more bits. Runs of registers form bands, and documents that agree on a band are candidates.
Registers agree by chance now and then; the estimate corrects for that before a candidate
pair is compared on its whole sets. A second sketch with more but shorter registers rules out
most pairs just below the wanted similarity, whose whole sets would cost far more to bring together.

Equal sets are folded to one document first. Then each band's members are compared with
its leader, which finds the large groups in a number of pairs that grows with the rows. The
leader is the member that shares most bands with others: in a group of edited copies that is
a text close to the original, which is nearer to each copy than the copies are to each other.
Members of a band that are not connected after that are compared with each other.

Null texts and texts without words have an empty set and are linked with nothing. Document
ids must be unique; rows with a null id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import component_roots
from ..session import cut_lineage, ship_package
from . import textscan as ts

SIMILARITY = 80  # per cent of the union
SHINGLE_WORDS = 4
REGISTERS = 256
MANTISSA_BITS = 10
BAND_REGISTERS = 6
BANDS = REGISTERS // BAND_REGISTERS
CHANCE = 2.0 ** -MANTISSA_BITS * 0.7  # of two different smallest hashes giving the same register
FINE_REGISTERS = 1024  # of one byte
FINE_CHANCE = 1 / 255
DEVIATIONS = 4.0
BLOCK_MEMBERS = 1024
HASH_BITS = 54  # beside those that choose the bucket
NO_HASH = np.uint64(1 << HASH_BITS)

SKETCH_SCHEMA = "doc_id long, n_shingles long, sum_key long, xor_key long, registers binary, fine binary, bands array<long>"


def shingle_sets(texts: ts.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle, ordered by row; a shorter text is one shingle."""
    words = ts.words_of(texts, fold_case=True)
    hashes, first = ts.windows_of(words, size)
    row = words.row[first]
    counts = ts.per_row(words.row, texts.rows)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        starts = np.searchsorted(words.row, short)
        whole = [ts.mix((words.hashes[s:s + c] * ts.powers(c + 8)[8:]).sum(keepdims=True)) for s, c in zip(starts, counts[short])]
        hashes, row = np.concatenate([hashes, *whole]), np.concatenate([row, short])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(row) > 0) | (hashes[1:] != hashes[:-1])
    return row[new], hashes[new]


def smallest_hashes(row: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """The smallest hash in each of the fine buckets of each row's set; ``NO_HASH`` marks an empty one."""
    spread = ts.mix(hashes + np.uint64(0x5851F42D4C957F2D))
    bucket = (spread & np.uint64(FINE_REGISTERS - 1)).astype(np.int64)
    least = np.full(rows * FINE_REGISTERS, NO_HASH)
    np.minimum.at(least, row * FINE_REGISTERS + bucket, spread >> np.uint64(64 - HASH_BITS))
    return least.reshape(rows, FINE_REGISTERS)


def sketch_registers(least: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa of the smallest hashes, with the fine buckets joined; 0 is empty."""
    least = least.reshape(len(least), -1, REGISTERS).min(axis=1)
    exponent = np.frexp(least.astype(np.float64))[1].clip(MANTISSA_BITS + 1, HASH_BITS + 1)
    zeros = HASH_BITS - exponent + 1
    mantissa = (least >> (exponent - 1 - MANTISSA_BITS).astype(np.uint64)) & np.uint64((1 << MANTISSA_BITS) - 1)
    register = ((zeros << MANTISSA_BITS) | mantissa.astype(np.int64)).astype(np.uint16)
    register[least == NO_HASH] = 0
    return register


def fine_registers(least: np.ndarray) -> np.ndarray:
    """One byte of each fine bucket's smallest hash; 0 is empty."""
    return np.where(least == NO_HASH, 0, least % np.uint64(255) + np.uint64(1)).astype(np.uint8)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key for each band; an empty register stands for the next one that is not."""
    at = np.where(registers > 0, np.arange(REGISTERS), 2 * REGISTERS)
    at = np.concatenate([at, at + REGISTERS], axis=1)
    at = np.minimum.accumulate(at[:, ::-1], axis=1)[:, ::-1][:, :REGISTERS] % REGISTERS
    filled = np.take_along_axis(registers, at, axis=1)[:, :BANDS * BAND_REGISTERS].astype(np.uint64)
    parts = filled.reshape(len(registers), BANDS, BAND_REGISTERS) * ts.powers(BAND_REGISTERS + 1)[1:]
    return ts.mix(parts.sum(axis=2, dtype=np.uint64) + ts.mix(np.arange(1, BANDS + 1, dtype=np.uint64)))


def may_be_similar(equal: np.ndarray, used: np.ndarray, size_a: np.ndarray, size_b: np.ndarray,
                   chance: float = CHANCE) -> np.ndarray:
    """Whether sets may reach the wanted similarity, by how many of the ``used`` registers are equal.

    The share of equal registers, less the agreement by chance, estimates the similarity. Registers
    are a sample of the union without repeats, so small sets, of which they hold nearly everything,
    have little error. Sets of too different sizes cannot be similar.
    """
    share, used = SIMILARITY / 100, np.maximum(used, 1)
    estimate = (equal / used - chance) / (1 - chance)
    union = (size_a + size_b) / (1 + share)
    deviation = np.sqrt(share * (1 - share) / used * np.maximum(1 - used / union, 0))
    sizes_fit = 100 * np.minimum(size_a, size_b) >= SIMILARITY * np.maximum(size_a, size_b)
    return sizes_fit & (estimate >= share - DEVIATIONS * deviation - 1 / used)


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ts.text_chunks(batch.column(1), 1 << 20):
                n = texts.rows
                row, hashes = shingle_sets(texts, size)
                least = smallest_hashes(row, hashes, n)
                registers = sketch_registers(least)
                counts = ts.per_row(row, n)
                total, parity = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
                if len(row):
                    starts = np.flatnonzero(np.diff(row, prepend=-1))
                    total[row[starts]] = np.add.reduceat(hashes, starts)
                    parity[row[starts]] = np.bitwise_xor.reduceat(ts.mix(hashes), starts)
                keys = band_keys(registers)
                keys = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(keys.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, n), pa.array(counts), pa.array(total.view(np.int64)),
                     pa.array(parity.view(np.int64)), pa.array([r.tobytes() for r in registers], pa.binary()),
                     pa.array([r.tobytes() for r in fine_registers(least)], pa.binary()), keys],
                    names=["doc_id", "n_shingles", "sum_key", "xor_key", "registers", "fine", "bands"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ts.text_chunks(batch.column(1)):
                row, hashes = shingle_sets(texts, size)
                ends = pa.array(np.searchsorted(row, np.arange(texts.rows + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, texts.rows),
                                                  pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64)))], names=["id", "shingles"])
    return run


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose estimate does not rule out the wanted similarity."""
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, FINE_REGISTERS) for c in ("ra", "rb"))
            equal, used = ((a == b) & (a > 0)).sum(axis=1), ((a > 0) | (b > 0)).sum(axis=1)
            sizes = (batch.column(c).to_numpy() for c in ("na", "nb"))
            yield batch.select(["a", "b"]).filter(pa.array(may_be_similar(equal, used, *sizes, FINE_CHANCE)))


def likely_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Drop the candidate pairs ``(a, b)`` that their fine sketches rule out."""
    s = sketches.select("id", "fine", "n_shingles")
    both = pairs.join(s.toDF("b", "rb", "nb"), "b").join(s.toDF("a", "ra", "na"), "a")
    return both.select("a", "b", "ra", "rb", "na", "nb").mapInArrow(_likely, "a long, b long")


def confirmed_pairs(pairs: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    pairs = cut_lineage(pairs)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = cut_lineage(docs.join(wanted, "id", "left_semi").mapInArrow(_sets(size), "id long, shingles array<long>"))
    both = pairs.join(sets.toDF("b", "sb"), "b").join(sets.toDF("a", "sa"), "a")
    shared = F.size(F.array_intersect("sa", "sb"))
    return (both.select("a", "b", shared.alias("shared"), (F.size("sa") + F.size("sb")).alias("both"))
            .filter(100 * F.col("shared") >= SIMILARITY * (F.col("both") - F.col("shared"))).select("a", "b"))


def _compare(key: int, ids: np.ndarray, roots: np.ndarray, blocks: np.ndarray, sizes: np.ndarray,
             registers: np.ndarray) -> list[np.ndarray]:
    """Pairs inside one group that are not connected yet and look similar enough.

    Documents may share several bands; the first of those is the one that compares them.
    """
    found, used, keys = [], registers > 0, band_keys(registers).view(np.int64)
    band = int(np.argmax(keys[0] == key))
    two_blocks = blocks.min() != blocks.max()
    for i in range(len(ids)):
        others = np.flatnonzero((roots != roots[i]) & (ids > ids[i]) & ((blocks != blocks[i]) | (not two_blocks)))
        others = others[(keys[others] == keys[i]).argmax(axis=1) == band]
        if len(others):
            equal = ((registers[others] == registers[i]) & used[i]).sum(axis=1)
            either = (used[others] | used[i]).sum(axis=1)
            near = ids[others[may_be_similar(equal, either, sizes[i], sizes[others])]]
            if len(near):
                found.append(np.stack([np.full(len(near), ids[i]), near]))
    return found


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the members of each group; rows come sorted by group, and a group may span batches."""
    rest: list[pa.RecordBatch] = []

    def pairs(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        keys = np.stack([table[c].to_numpy() for c in ("key", "low", "high")])
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(keys) != 0).any(axis=0)]))
        ids, roots, blocks, sizes = (table[c].to_numpy() for c in ("id", "root", "block", "n_shingles"))
        registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        found = [np.zeros((2, 0), np.int64)]
        for start, end in zip(starts, [*starts[1:], len(ids)]):
            own = slice(start, end)
            if end - start > 1:
                found += _compare(keys[0, start], ids[own], roots[own], blocks[own], sizes[own], registers[own])
        return pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(np.concatenate(found, axis=1), axis=1))), names=["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in ("key", "low", "high")])
        last = int(np.flatnonzero((keys != keys[:, -1:]).any(axis=0)).max(initial=-1)) + 1
        if last:  # everything before the last group is complete
            yield pairs([*rest, batch.slice(0, last)])
            rest = []
        elif rest and not all(rest[0].column(c)[0] == batch.column(c)[0] for c in ("key", "low", "high")):
            yield pairs(rest)
            rest = []
        rest.append(batch.slice(last))
    if rest:
        yield pairs(rest)


def leader_pairs(members: DataFrame) -> DataFrame:
    """Each member ``id`` of a band ``key`` with the band's leader, each pair once.

    A document leads where it meets more documents over all its bands than the others do; ties go to the smallest id.
    """
    reach = members.groupBy("id").agg(F.sum("members").alias("reach"))
    leaders = members.join(reach, "id").groupBy("key").agg(F.max_by("id", F.struct("reach", -F.col("id"))).alias("leader"))
    return (members.join(leaders, "key").filter("id != leader")
            .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct())


def unconnected_candidates(members: DataFrame, roots: DataFrame, sketches: DataFrame) -> DataFrame:
    """Likely pairs among members of a band that belong to different components so far.

    A large band is cut into blocks, and each task compares one block with one other.
    """
    members = (members.join(roots.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("root", F.coalesce("root", "id")))
    members = cut_lineage(members)
    mixed = members.groupBy("key").agg(F.min("root").alias("first"), F.max("root").alias("last")).filter("first < last")
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    members = (members.join(cut_lineage(mixed.select("key")), "key").join(sketches.select("id", "registers", "n_shingles"), "id")
               .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                       "block", "id", "root", "n_shingles", "registers"))
    group = ["key", "low", "high"]
    return (members.repartition(*group).sortWithinPartitions(*group)
            .mapInArrow(_compare_groups, "a long, b long").distinct())


def duplicate_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    ``component_id`` is the smallest id that near-duplicate links reach, and that document is kept.
    """
    ship_package()
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).filter("id is not null")
    sketches = cut_lineage(docs.mapInArrow(_sketches(shingle_words), SKETCH_SCHEMA))
    same = ["n_shingles", "sum_key", "xor_key"]
    classes = cut_lineage(sketches.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id")))
    firsts = cut_lineage(sketches.withColumnRenamed("doc_id", "id").join(classes.select("id"), "id")
                         .select("id", "n_shingles", "registers", "fine", "bands"))
    bands = firsts.select("id", F.explode("bands").alias("key"))
    sizes = cut_lineage(bands.groupBy("key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1"))
    members = cut_lineage(bands.join(sizes, "key"))

    links = cut_lineage(confirmed_pairs(likely_pairs(leader_pairs(members), firsts), docs, shingle_words))
    roots = component_roots(links, "a", "b")
    more = unconnected_candidates(members, roots, firsts)
    links = links.unionByName(confirmed_pairs(likely_pairs(more, firsts), docs, shingle_words))
    roots = component_roots(links, "a", "b")

    classes = cut_lineage(classes.join(roots.withColumnRenamed("node", "id"), "id", "left")
                          .select(*same, F.coalesce("root", "id").alias("component_id")))
    found = sketches.select("doc_id", *same).join(classes, same, "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def first_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents without all but one row of each group of near-duplicates, the one with the smallest id.

    Every row counts as a document of its own here, so ids may be null or repeated.
    """
    rows = cut_lineage(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("document_row")))
    groups = duplicate_components(rows, "document_row", "doc.text", shingle_words=shingle_words)
    groups = (groups.select(F.col("doc_id").alias("document_row"), "component_id")
              .join(rows.select("document_row", "doc.doc_id"), "document_row"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "document_row")
    kept = groups.groupBy("component_id").agg(F.min_by("document_row", order).alias("document_row"))
    return rows.join(kept, "document_row", "left_semi").select("doc.*")
