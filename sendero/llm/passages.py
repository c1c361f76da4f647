"""Passages that repeat across documents, found through a hierarchical naming of word runs and pairs.

Each document's words are shortened in rounds: neighbouring words or symbols are joined to a pair when
the first one's name falls into the left half of all names and the second's into the right half, then
runs of one symbol become one. A name is a hash of its parts, so all tasks give equal parts the same name, and what
lies well inside equal passages gets equal symbols, whatever surrounds them. Every symbol knows the
words that its making depended on.

Each window of ``WINDOW`` words is represented by one symbol made from words inside the window. Only windows
whose symbol, with the words around it, stands in several documents are compared in full. A window in which no
symbol lies, as in text that repeats a few words, stands for itself. So no repeat is missed.

Null texts are empty. Rows that share an id count as one document; without an id, a text neither loses
words nor takes any from others. Repeated rows share one result. Very long texts are treated like all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package
from . import textscan as ts

WINDOW = 50
ROUNDS = 3
REACH = 24  # words; symbols that depend on more of them represent no window

_FAR = 1 << 40
_PAIR, _RUN = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)
_STEP = np.uint64(0xD1342543DE82EF95)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_NONE = np.uint64((1 << 64) - 1)


class Symbols(NamedTuple):
    """Names of consecutive runs of words, their rows, and the words that each depends on."""

    names: np.ndarray
    row: np.ndarray
    first: np.ndarray
    end: np.ndarray


def _joined(symbols: Symbols, starts: np.ndarray, names: np.ndarray, first: np.ndarray, end: np.ndarray) -> Symbols:
    return Symbols(names, symbols.row[starts], np.minimum.reduceat(first, starts), np.maximum.reduceat(end, starts))


def _with_neighbours(symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """What each symbol depends on together with the one before and the one after it in its text."""
    same = symbols.row[1:] == symbols.row[:-1]
    before = np.full(len(symbols.row), -_FAR)
    after = np.full(len(symbols.row), _FAR)
    before[1:][same] = symbols.first[:-1][same]
    after[:-1][same] = symbols.end[1:][same]
    return np.minimum(before, symbols.first), np.maximum(after, symbols.end)


def name_pairs(symbols: Symbols, turn: int) -> Symbols:
    """Join each left symbol with a right one behind it; a new bit of the names chooses the sides in every round."""
    names, n = symbols.names, len(symbols.names)
    left = (names >> np.uint64(turn)) & np.uint64(1) == 0
    pair = np.zeros(n, bool)
    pair[:-1] = left[:-1] & ~left[1:] & (symbols.row[1:] == symbols.row[:-1])
    second = np.concatenate([[False], pair[:-1]])
    first, end = _with_neighbours(symbols)
    # a left symbol stays alone because of the one behind it, a right one because of the one before
    alone = ~pair & ~second
    first = np.where(alone & ~left, first, symbols.first)
    end = np.where(alone & left, end, symbols.end)
    starts = np.flatnonzero(~second)
    joined = names[starts].copy()
    both = np.flatnonzero(pair[starts])
    joined[both] = ts.mix(names[starts[both]] * _PAIR + names[starts[both] + 1])
    return _joined(symbols, starts, joined, first, end)


def name_runs(symbols: Symbols) -> Symbols:
    """Make one symbol of each run of a repeated one."""
    names = symbols.names
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (symbols.row[1:] != symbols.row[:-1])
    starts = np.flatnonzero(new)
    lengths = np.diff(starts, append=len(names)).astype(np.uint64)
    joined = np.where(lengths > 1, ts.mix(names[starts] * _RUN + lengths), names[starts])
    first, end = _with_neighbours(symbols)
    return _joined(symbols, starts, joined, first, end)


def word_symbols(words: ts.Words, rounds: int = ROUNDS) -> Symbols:
    at = np.arange(len(words.hashes))
    symbols = Symbols(words.hashes, words.row, at, at + 1)
    for turn in range(rounds):
        symbols = name_runs(name_pairs(symbols, turn))
    return symbols


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on, by differences of running sums."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * ts.powers(len(hashes), _STEP), dtype=np.uint64)])
    return ts.mix((sums[size:] - sums[:n]) * ts.powers(n, _BACK))


def window_keys(words: ts.Words, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every window inside one text, and the key of the symbol, with its surroundings, that represents it."""
    n = len(words.hashes) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    symbols = word_symbols(words)
    near = np.flatnonzero((symbols.end - symbols.first <= REACH) & (symbols.first <= len(words.hashes) - REACH))
    least = np.full(len(words.hashes) - REACH + 1, _NONE)
    place = symbols.first[near].astype(np.uint64)
    np.minimum.at(least, symbols.first[near], (ts.mix(symbols.names[near]) >> np.uint64(32) << np.uint64(32)) | place)
    width, reached = window - REACH + 1, 1
    while reached < width:  # the least of ever longer runs of places
        step = min(reached, width - reached)
        least = np.minimum(least[:-step], least[step:])
        reached += step
    starts = np.flatnonzero(words.row[:n] == words.row[window - 1:])
    least = least[starts]
    around = run_hashes(words.hashes, REACH)
    keys = around[np.where(least == _NONE, np.uint64(0), least & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    alone = np.flatnonzero(least == _NONE)
    if len(alone):
        keys[alone] = ts.mix(run_hashes(words.hashes, window)[starts[alone]])
    return starts, keys


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _words(texts: ts.Texts, row: int) -> list[bytes]:
    return texts.data[texts.offsets[row]:texts.offsets[row + 1]].tobytes().split()


def _lists(rows: int, row: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum(ts.per_row(row, rows))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))


SCAN_SCHEMA = "doc_id long, text_key long, n_words long, words_sha256 string, keys array<long>"
WINDOW_SCHEMA = "doc_id long, text_key long, start int, a long, b int"
CUT_SCHEMA = "doc_id long, text_key long, removed array<struct<first:int,end:int>>, kept_sha256 string"


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per row: ``doc_id, text_key, n_words, n_removed, kept_sha256, removed``.

    ``removed`` lists the runs of words that are covered by a window of ``window`` words that also stands in a document
    with a smaller id. ``kept_sha256`` is a digest of the other words with single spaces between them.
    """
    ship_package()
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ts.text_chunks(batch.column("text")):
                own, words = batch.slice(texts.first, texts.rows), ts.words_of(texts)
                starts, keys = window_keys(words, window)
                row = words.row[starts]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
                digests = [_digest(_words(texts, i)) for i in range(texts.rows)]
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("text_key"), pa.array(ts.per_row(words.row, texts.rows)), pa.array(digests),
                     _lists(texts.rows, row[new], keys[new].view(np.int64), pa.int64())],
                    names=["doc_id", "text_key", "n_words", "words_sha256", "keys"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Full hashes of the windows whose keys are in the row's list."""
        for batch in batches:
            lists = batch.column("keys")
            for texts in ts.text_chunks(batch.column("text")):
                words = ts.words_of(texts)
                starts, keys = window_keys(words, window)
                wanted = lists.slice(texts.first, texts.rows)
                listed = np.repeat(np.arange(texts.rows), wanted.value_lengths().to_numpy(zero_copy_only=False))
                shared = ts.keyed(wanted.flatten().to_numpy(zero_copy_only=False).view(np.uint64), listed)
                starts = starts[np.isin(ts.keyed(keys, words.row[starts]), shared)]
                row = words.row[starts]
                again = run_hashes(ts.mix(words.hashes + _RUN), window)[starts] >> np.uint64(33)
                at = pa.array(row + texts.first)
                first_word = np.searchsorted(words.row, row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(at), batch.column("text_key").take(at), pa.array((starts - first_word).astype(np.int32)),
                     pa.array(run_hashes(words.hashes, window)[starts].view(np.int64)), pa.array(again.astype(np.int32))],
                    names=["doc_id", "text_key", "start", "a", "b"])

    scanned = cut_lineage(docs.mapInArrow(scan, SCAN_SCHEMA))
    # copies of all words of a smaller document need no comparison
    first = (scanned.filter(F.col("doc_id").isNotNull()).groupBy("words_sha256").agg(F.min("doc_id").alias("doc_id"))
             .withColumn("is_first", F.lit(True)))
    keys = (scanned.join(first, ["words_sha256", "doc_id"], "left_semi").select("doc_id", "text_key", F.explode("keys").alias("key")))
    shared = cut_lineage(keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                         .filter("low < high").select("key"))
    suspects = keys.join(shared, "key").groupBy("doc_id", "text_key").agg(F.collect_set("key").alias("keys"))
    suspects = cut_lineage(docs.join(suspects, ["doc_id", "text_key"]))

    windows = suspects.mapInArrow(compare, WINDOW_SCHEMA)
    earliest = cut_lineage(windows.groupBy("a", "b").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                           .filter("low < high").select("a", "b", "low"))
    hits = (windows.join(earliest, ["a", "b"]).filter(F.col("doc_id") > F.col("low"))
            .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("start")).alias("starts")))
    cut = (suspects.select("doc_id", "text_key", "text").join(hits, ["doc_id", "text_key"])
           .mapInArrow(lambda batches: _cut(batches, window), CUT_SCHEMA).dropDuplicates(["doc_id", "text_key"]))

    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull() & (F.col("n_words") >= window)
    whole = F.array(F.struct(F.lit(0).alias("first"), F.col("n_words").cast("int").alias("end")))
    removed = F.when(copy, whole).otherwise(F.coalesce("removed", F.array().cast("array<struct<first:int,end:int>>")))
    found = (scanned.drop("keys").join(first, ["words_sha256", "doc_id"], "left").join(cut, ["doc_id", "text_key"], "left")
             .withColumn("kept_sha256", F.when(copy, _digest([])).otherwise(F.coalesce("kept_sha256", "words_sha256")))
             .withColumn("removed", removed))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["first"])
    return found.select("doc_id", "text_key", "n_words", n_removed.alias("n_removed"), "kept_sha256", "removed")


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The runs of words under repeated windows, and a digest of what is left."""
    for batch in batches:
        spans, digests = [], []
        for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts")):
            first = starts.values.to_numpy()
            ends = np.flatnonzero(np.diff(first, append=_FAR) > window)
            begins = np.concatenate([[0], ends[:-1] + 1])
            own = list(zip(first[begins].tolist(), (first[ends] + window).tolist()))
            spans.append([{"first": a, "end": b} for a, b in own])
            digests.append(_digest(words_outside(text.encode().split(), own)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"),
             pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))), pa.array(digests, pa.string())],
            names=["doc_id", "text_key", "removed", "kept_sha256"])


def words_outside(words: list[bytes], spans: list[tuple[int, int]]) -> list[bytes]:
    """The words that no span covers; spans are in order and apart."""
    kept, at = [], 0
    for first, end in spans:
        kept += words[at:first]
        at = end
    return kept + words[at:]
