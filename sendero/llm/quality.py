"""Quality rules: base text measures and lines that too many documents of a host share.

A line counts as boilerplate of its host when more distinct documents hold it than
a share of the host's distinct documents. That limit is never above a fixed number,
so it does not grow with large hosts, and never below a few documents.
Documents are told apart by all their words in order, whatever case and white space,
so a text that was posted many times does not make its own lines boilerplate, and
different texts count each, however much they share. A document is depleted when
hardly any words remain outside such lines.

Null texts count as empty and fail the base rules; a null host is a host of its
own. Repeated rows each get their own result, and extra columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, ship_package
from . import textscan as ts

MIN_WORDS = 20
MAX_REPEATED_SHARE = 30  # per cent of the words
REPEAT_WINDOW = 8
FEW_DOCUMENTS = 5
MANY_DOCUMENTS = 50
LINE_HOST_SHARE = 0.05
MIN_REMAINING_SHARE = 0.2

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
PROFILE_SCHEMA = ("doc_id long, host string, text_key long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                  "n_repeat_words long, identity long, lines array<long>, line_words array<int>")


def _lines(texts: ts.Texts, words: ts.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each line that holds a word, the line of each word, and each line's row."""
    breaks = np.union1d(np.flatnonzero(texts.data == 10) + 1, texts.offsets[:-1])
    line = np.searchsorted(breaks, words.starts, side="right") - 1
    used, line_of_word = np.unique(line, return_inverse=True)
    first = np.searchsorted(line, used)
    return breaks, line_of_word, np.stack([used, words.row[first]])


def _in_order(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for the words from each start to the next."""
    lengths = np.diff(starts, append=len(hashes))
    place = np.arange(len(hashes)) - np.repeat(starts, lengths)
    return ts.mix(np.add.reduceat(hashes * ts.powers(int(lengths.max()))[place], starts))


def _profile(texts: ts.Texts) -> list[np.ndarray | pa.Array]:
    n, data = texts.rows, texts.data
    words = ts.words_of(texts)
    byte_row = np.repeat(np.arange(n), np.diff(texts.offsets))
    in_word = ~ts.SPACE[data] & ((data & 0xC0) != 0x80)
    n_words = ts.per_row(words.row, n)

    window, first = ts.windows_of(words, REPEAT_WINDOW)
    again = first[ts.repeated(ts.keyed(window, words.row[first]))] if len(first) else first
    cover = np.zeros(len(words.row) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + REPEAT_WINDOW, -1)
    repeat = ts.per_row(words.row[np.cumsum(cover[:-1]) > 0], n)

    identity = np.zeros(n, np.uint64)
    breaks, line_of_word, (used, line_row) = _lines(texts, words)
    if len(used):
        exact = ts.hash_spans(ts.LINE_SALT[data], breaks[breaks < len(data)])[used]
        kept = np.unique(ts.keyed(exact, line_row), return_index=True)[1]
        dup = ts.per_row(line_row, n) - ts.per_row(line_row[kept], n)
        # the normalised line: its words in order, whatever case and white space
        folded = ts.words_of(texts, fold_case=True).hashes
        starts = np.searchsorted(line_of_word, np.arange(len(used)))
        lengths = np.diff(starts, append=len(folded))
        normal = _in_order(folded, starts)
        worded, starts = np.unique(words.row, return_index=True)
        identity[worded] = _in_order(folded, starts)
        _, firsts, which = np.unique(ts.keyed(normal, line_row), return_index=True, return_inverse=True)
        held = np.bincount(which, weights=lengths).astype(np.int32)
        order = np.argsort(firsts, kind="stable")
        lines, line_words = normal[firsts[order]].view(np.int64), held[order]
        ends = np.concatenate([[0], np.cumsum(ts.per_row(line_row[firsts[order]], n))])
    else:
        dup, lines, line_words, ends = np.zeros(n, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(n + 1)
    ends = pa.array(ends.astype(np.int32))
    return [n_words, ts.per_row(byte_row[in_word], n), ts.per_row(byte_row[_SYMBOL[data]], n), dup, repeat,
            identity.view(np.int64), pa.ListArray.from_arrays(ends, pa.array(lines)),
            pa.ListArray.from_arrays(ends, pa.array(line_words))]


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in PROFILE_SCHEMA.split(", ")]
    for batch in batches:
        for texts in ts.text_chunks(batch.column(2)):
            own = batch.slice(texts.first, texts.rows)
            columns = [own.column(0), own.column(1).cast(pa.string()), own.column(3),
                           *map(pa.array, _profile(texts))]
            yield pa.RecordBatch.from_arrays(columns, names=names)


def document_profiles(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Base measures of every row, with the hashes and word counts of its distinct normalised lines.

    The result is written once to the shared checkpoint folder; ``row`` tells repeated rows apart.
    """
    ship_package()
    profiles = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"),
                           F.col(text).alias("text"), F.xxhash64(text).alias("text_key")).mapInArrow(_profiles, PROFILE_SCHEMA)
    return cut_lineage(profiles.withColumn("row", F.monotonically_increasing_id()))


def frequent_lines(profiles: DataFrame, few: int = FEW_DOCUMENTS, many: int = MANY_DOCUMENTS,
                   host_share: float = LINE_HOST_SHARE) -> DataFrame:
    """``(host, line, documents)`` of lines in more distinct documents of a host than its limit allows."""
    host = F.coalesce("host", F.lit(""))
    hosts = profiles.groupBy(host.alias("host")).agg(F.count_distinct("identity").alias("host_documents"))
    lines = profiles.select(host.alias("host"), "identity", F.explode("lines").alias("line"))
    counts = lines.groupBy("host", "line").agg(F.count_distinct("identity").alias("documents"))
    limit = F.greatest(F.lit(few), F.least(F.lit(many), host_share * F.col("host_documents")))
    return (counts.filter(F.col("documents") > few).join(hosts, "host")
            .filter(F.col("documents") > limit).select("host", "line", "documents"))


def quality_verdicts(profiles: DataFrame, frequent: DataFrame,
                     min_remaining_share: float = MIN_REMAINING_SHARE) -> DataFrame:
    """Per row: base measures, the frequent lines it holds, their words, and whether it is kept."""
    lines = profiles.select("row", F.coalesce("host", F.lit("")).alias("host"),
                            F.explode(F.arrays_zip("lines", "line_words")).alias("z"))
    lines = lines.select("row", "host", F.col("z.lines").alias("line"), F.col("z.line_words").alias("words"))
    found = (lines.join(frequent.select("host", "line"), ["host", "line"]).groupBy("row")
             .agg(F.sum("words").alias("boilerplate_words"), F.collect_list("line").alias("boilerplate")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    removed = F.coalesce("boilerplate_words", F.lit(0))
    depleted = F.col("n_words") - removed < min_remaining_share * F.col("n_words")
    return (profiles.drop("lines", "line_words", "identity").join(found, "row", "left")
            .withColumn("boilerplate_words", removed.cast("long"))
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~depleted))


def judge_documents(docs: DataFrame, **columns: str) -> DataFrame:
    """The whole rule: profiles, line frequencies over all documents, and one verdict per row."""
    profiles = document_profiles(docs, **columns)
    return quality_verdicts(profiles, frequent_lines(profiles))


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the lines whose normalised hash is in the row's list; other text stays as it is."""
    for batch in batches:
        texts, lists = batch.column("text").to_pylist(), batch.column("boilerplate").to_pylist()
        for i, (text, drop) in enumerate(zip(texts, lists)):
            if text and drop:
                lines, dropped = text.split("\n"), set(drop)
                hashes = line_hashes(lines)
                texts[i] = "\n".join(line for line, h in zip(lines, hashes) if h not in dropped)
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))


def line_hashes(lines: list[str]) -> list[int | None]:
    """Normalised hashes of single lines, null for a line without words."""
    out: list[int | None] = [None] * len(lines)
    for texts in ts.text_chunks(pa.array(lines, pa.string())):
        words = ts.words_of(texts, fold_case=True)
        if len(words.row):
            used, starts = np.unique(words.row, return_index=True)
            lengths = np.diff(starts, append=len(words.row))
            place = np.arange(len(words.row)) - np.repeat(starts, lengths)
            hashes = ts.mix(np.add.reduceat(words.hashes * ts.powers(int(lengths.max()))[place], starts)).view(np.int64)
            for i, h in zip(used.tolist(), hashes.tolist()):
                out[texts.first + i] = h
    return out


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their host's boilerplate lines; columns as they came.

    A verdict follows from the text and its host, so rows are matched by these and ``doc_id``: repeated
    rows share one verdict, and ids may be null or occur with several texts.
    """
    ship_package()
    key = ["verdict_id", "host", "text_key"]
    verdicts = (judge_documents(docs).filter("kept").withColumnRenamed("doc_id", "verdict_id")
                .select(*key, "boilerplate").dropDuplicates(key))
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    same = (F.col("verdict_id").eqNullSafe(F.col("doc.doc_id").cast("long")) & F.col("host").eqNullSafe(F.col("doc.source").cast("string"))
            & (F.col("text_key") == F.xxhash64("doc.text")))
    joined = rows.join(verdicts, same).select("doc", F.col("doc.text").alias("text"), "boilerplate")
    joined = joined.withColumn("doc", F.col("doc").dropFields("text"))
    cleaned = joined.mapInArrow(_strip, joined.schema)
    changed = {"text": F.col("text"), "n_chars": F.length("text")}
    return cleaned.select(*((changed[c] if c in changed else F.col("doc")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))
