"""Language identification for documents that may mix languages.

A text is seen as n-grams that are each drawn from one of the learned languages.
Expectation-maximisation estimates the languages' proportions. A language is only
added to a text's set while the gain in likelihood exceeds a penalty that grows
with the text's length, so most texts come out with one language.

A background model knows the same letters without their order. A text that it explains better than the
languages do, by more than that penalty, is in none of them: chance letters, code or a language not learned.

Null texts and texts without a letter are ``und`` with score 0. Rows with a null
language are not learned from; repeated rows each get their own result. Without any
labelled text there is nothing to learn, and every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from . import textscan as ts

UNKNOWN = "und"
GRAM_BYTES = 4
BUCKETS = 1 << 16
TRAINING_TEXTS = 4000  # about so many labelled texts of each language are learned from, at most
MOST_LANGUAGES = 100  # the most frequent values of the language column; a model takes about a megabyte for each
ROUNDS = 12
PENALTY = 2.0  # times the logarithm of the number of n-grams, for each further language
NEAR_ONE = 0.02

_LETTER = np.zeros(256, dtype=np.uint8)  # lower-case letters and bytes of other alphabets; the rest is a gap
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def gram_counts(texts: ts.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, n-gram bucket and count of every distinct n-gram of each text; gaps alone do not count."""
    size = GRAM_BYTES
    data = _LETTER[texts.data]
    n = len(data) - size + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none
    value = np.zeros(n, np.uint32)
    letters = np.zeros(n, np.uint8)
    for k in range(size):
        value = (value << np.uint32(8)) | data[k:k + n]
        letters += data[k:k + n] > 0
    row = np.repeat(np.arange(texts.rows), np.diff(texts.offsets))
    use = np.flatnonzero((letters > 1) & (row[:n] == row[size - 1:]))
    bucket = (value[use] * np.uint32(0x9E3779B1)) >> np.uint32(16)
    key = np.sort(row[use] * BUCKETS + bucket)
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    return key[starts] // BUCKETS, key[starts] % BUCKETS, np.diff(starts, append=len(key))


def _without_order(texts: ts.Texts) -> ts.Texts:
    """The texts with their bytes in an order that only depends on their places, so the same wherever it is worked out."""
    lengths = np.diff(texts.offsets)
    place = np.arange(len(texts.data)) - np.repeat(texts.offsets[:-1], lengths)
    order = np.lexsort((ts.mix(place.astype(np.uint64) + np.uint64(1)), np.repeat(np.arange(texts.rows), lengths)))
    return texts._replace(data=texts.data[order])


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts by language, summed over the whole partition; those of unordered letters have no language."""
    totals: dict[str | None, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for texts in ts.text_chunks(batch.column("text")):
            own = langs[texts.first:texts.first + texts.rows]
            row, bucket, count = gram_counts(texts)
            for lang in set(own.tolist()):
                mine = (own == lang)[row]
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                total += np.bincount(bucket[mine], weights=count[mine], minlength=BUCKETS).astype(np.int64)
            _, bucket, count = gram_counts(_without_order(texts))
            total = totals.setdefault(None, np.zeros(BUCKETS, np.int64))
            total += np.bincount(bucket, weights=count, minlength=BUCKETS).astype(np.int64)
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)),
                                              pa.array(total[used])],
                                         names=["lang", "bucket", "n"])


class LanguageModel:
    """Smoothed n-gram probabilities of each language, and of their letters without order."""

    def __init__(self, langs: list[str], counts: np.ndarray, unordered: np.ndarray):
        self.langs = langs
        self.log_background = np.log((unordered + 0.5) / (unordered + 0.5).sum())
        share = (counts + 0.5) / (counts + 0.5).sum(axis=0)
        self.probability = share
        self.log_probability = np.log(share)


def learn_languages(labelled: DataFrame, training_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit n-gram models on at most about ``training_texts`` texts a language, chosen by a hash of the text."""
    ship_package()
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    frequent = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES)
    sizes = {r["lang"]: r["count"] for r in frequent.collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(BUCKETS))
    limit = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, training_texts / n))])
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    grams = (known.filter(chance < limit[F.col("lang")]).mapInArrow(_learn, "lang string, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = grams["lang"].to_pylist()
    langs = sorted({*names} - {None})
    place = {lang: i for i, lang in enumerate([*langs, None])}
    counts = np.zeros((BUCKETS, len(place)))
    counts[grams["bucket"].to_numpy(), [place[name] for name in names]] = grams["n"].to_numpy()
    return LanguageModel(langs, counts[:, :-1], counts[:, -1])


def _mixture(p: np.ndarray, count: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each text, and the texts' log-likelihoods."""
    which = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(p)))
    total = np.add.reduceat(count, starts)[:, None]
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        part = p * share[which]
        part *= (count / np.maximum(part.sum(axis=1), 1e-300))[:, None]
        share = np.add.reduceat(part, starts) / total
    fit = np.add.reduceat(count * np.log(np.maximum((p * share[which]).sum(axis=1), 1e-300)), starts)
    return share, fit


def language_shares(texts: ts.Texts, model: LanguageModel) -> np.ndarray:
    """Each text's proportions over its selected set of languages; zeros for a text without n-grams."""
    out = np.zeros((texts.rows, len(model.langs)))
    row, bucket, count = gram_counts(texts)
    if not len(row) or not model.langs:
        return out
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    rows, p, count = row[starts], model.probability[bucket], count.astype(np.float64)
    penalty = PENALTY * np.log(np.add.reduceat(count, starts) + 1)

    alone = np.add.reduceat(count[:, None] * model.log_probability[bucket], starts)
    best, fit = alone.argmax(axis=1), alone.max(axis=1)
    chosen = np.eye(len(model.langs))[best]
    out[rows] = chosen
    # The likelihood is concave in the proportions, so its slope at one point bounds it everywhere:
    # where even that bound gains too little on the best single language, one language is enough.
    sizes = np.diff(starts, append=len(row))
    near = chosen * (1 - NEAR_ONE) + NEAR_ONE / len(model.langs)
    here = np.einsum("ij,ij->i", p, np.repeat(near, sizes, axis=0))
    slope = np.add.reduceat(p * (count / here)[:, None], starts).max(axis=1) - np.add.reduceat(count, starts)
    bound = np.add.reduceat(count * np.log(here), starts) + slope
    open_ = np.flatnonzero(bound - fit > penalty)
    while len(open_):
        take = np.repeat(np.isin(np.arange(len(starts)), open_), sizes)
        inner = np.concatenate([[0], np.cumsum(sizes[open_])[:-1]])
        full, _ = _mixture(p[take], count[take], inner, np.ones((len(open_), len(model.langs))))
        full[chosen[open_] > 0] = -1
        wider = chosen[open_].copy()
        wider[np.arange(len(open_)), full.argmax(axis=1)] = 1
        share, gained = _mixture(p[take], count[take], inner, wider)
        better = gained - fit[open_] > penalty[open_]
        open_, share, wider, gained = open_[better], share[better], wider[better], gained[better]
        chosen[open_], fit[open_], out[rows[open_]] = wider, gained, share
        open_ = open_[wider.sum(axis=1) < len(model.langs)]
    return out


def recognised(texts: ts.Texts, shares: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Which texts their languages explain about as well as the unordered letters, or better."""
    row, bucket, count = gram_counts(texts)
    spoken = np.log(np.maximum((model.probability[bucket] * shares[row]).sum(axis=1), 1e-300))
    gain = np.bincount(row, weights=count * (spoken - model.log_background[bucket]), minlength=texts.rows)
    return shares.any(axis=1) & (gain > -PENALTY * np.log(np.bincount(row, weights=count, minlength=texts.rows) + 1))


def _has_letter(texts: ts.Texts, row: int) -> bool:
    """Exact for texts of any alphabet."""
    return any(map(str.isalpha, texts.data[texts.offsets[row]:texts.offsets[row + 1]].tobytes().decode("utf-8")))


def _lettered(texts: ts.Texts) -> np.ndarray:
    """Which texts hold a letter."""
    plain = (texts.data >= 65) & (_LETTER[texts.data] > 0) & (texts.data < 128)
    found = ts.per_row(np.searchsorted(texts.offsets, np.flatnonzero(plain), side="right") - 1, texts.rows) > 0
    for i in np.flatnonzero(~found):
        found[i] = _has_letter(texts, i)
    return found


def predict_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, languages``: the main language, its share, and the shares of all selected ones."""
    ship_package()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages times a fixed number of buckets

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for texts in ts.text_chunks(batch.column(1)):
                shares = language_shares(texts, model)
                lettered = _lettered(texts)
                pred, score, sets = [], [], []
                for i in range(texts.rows):
                    if model.langs and lettered[i]:
                        own = shares[i] if shares[i].any() else np.full(len(model.langs), 1 / len(model.langs))
                        pred.append(model.langs[int(own.argmax())])
                        score.append(min(1.0, float(own.max())))
                        sets.append([(lang, float(s)) for lang, s in zip(model.langs, own) if s > 0])
                    else:
                        pred.append(UNKNOWN)
                        score.append(0.0)
                        sets.append([])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, texts.rows), pa.array(pred), pa.array(score, pa.float64()),
                     pa.array(sets, pa.map_(pa.string(), pa.float64()))],
                    names=["doc_id", "lang_pred", "score", "languages"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double, languages map<string,double>"))


def held_out(doc_id: str = "doc_id") -> F.col:
    """A fifth of the documents, by a checksum of their id, that models are tested on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the documents outside the held-out fifth and predict the language of all."""
    model = learn_languages(docs.filter(~held_out()))
    found = predict_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents that one or more learned languages account for; all of them when there is nothing to learn from.

    A document without a language is given its main one. Other columns stay as they are.
    """
    model = learn_languages(docs.filter(~held_out()))
    if not model.langs:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            main = np.zeros(batch.num_rows, np.int64)
            for texts in ts.text_chunks(batch.column("text")):
                own, shares = slice(texts.first, texts.first + texts.rows), language_shares(texts, shared.value)
                keep[own] = _lettered(texts) & recognised(texts, shares, shared.value)
                main[own] = shares.argmax(axis=1)
            at = batch.schema.get_field_index("lang")
            known = pa.array(shared.value.langs, batch.schema.field(at).type).take(pa.array(main))
            yield batch.set_column(at, batch.schema.field(at), pc.coalesce(batch.column(at), known)).filter(pa.array(keep))

    return docs.mapInArrow(run, docs.schema)
