"""Licence scan: short phrases at exact places, and notices found by token-set similarity.

A block of text carries a notice when it contains at least 80 per cent of the notice's
distinct words, among them those that set the licence apart from others. Blocks are runs
of words, wherever lines break, that are a quarter longer than the notice, so words that
are scattered over a text are no notice. The similarity join is exact: words are ordered by
how rare they are in the whole corpus, so a block that qualifies must share one of a notice's
few rarest words (the prefix). Only the words around those are looked at; their number and the
place of the shared word in both orders rule out most notices, and the rest are counted in full.

Null texts are empty. Repeated rows each get their own result. All steps are DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

# Everything that does not belong to a word, for lower-case text.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Wording of common notices and the label of each.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "free and unencumbered software released into the public domain": "unlicense",
}
CONTAINMENT = 0.8
LONGEST = ceil(max(len(notice.split()) for notice in NOTICES) / CONTAINMENT)  # words in a block
# Words that set a licence apart: a notice with one of them is only found where that word stands.
DECISIVE = {"apache", "3", "lesser", "nc", "sa", "attribution", "mit", "mozilla", "unencumbered"}


def words_of(text: Column) -> Column:
    """The words of lower-case text."""
    return F.array_remove(F.split(text, GAP), "")


def lowered(text: str) -> Column:
    """Lower-case text, empty for null. Other letters than A-Z change only into word characters, too."""
    return F.lower(F.coalesce(F.col(text), F.lit("")))


def phrase_places(words: Column, text: Column) -> Column:
    """Start (in words) and label of every phrase, as an array of structs."""
    def label(i: Column) -> Column:
        found = F.lit(None).cast("string")
        for phrase, name in PHRASES.items():
            here = [F.get(words, i + k) == word for k, word in enumerate(phrase.split())]
            found = F.when(reduce(lambda a, b: a & b, here), name).otherwise(found)
        return found

    anywhere = text.rlike("|".join(p.replace(" ", GAP) for p in PHRASES))
    places = F.transform(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.struct(i.cast("long").alias("at"), label(i).alias("label")))
    none = F.array().cast("array<struct<at:bigint,label:string>>")
    return F.when(anywhere & (F.size(words) > 0), F.filter(places, lambda p: p["label"].isNotNull())).otherwise(none)


def notice_words(docs: DataFrame, text: str = "text") -> list[str]:
    """The notices' words, rarest in the corpus first; ties by spelling."""
    vocabulary = sorted({w for notice in NOTICES for w in notice.split()})
    words = docs.select(F.explode(words_of(lowered(text))).alias("word")).filter(F.col("word").isin(vocabulary))
    found = {r["word"]: r["count"] for r in words.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (found.get(w, 0), w))


def notice_index(docs: DataFrame, order: list[str]) -> DataFrame:
    """One row for each notice and prefix word, with the word's place in the notice's own order."""
    rows = []
    for number, (notice, label) in enumerate(NOTICES.items()):
        tokens = sorted(set(notice.split()), key=order.index)
        least = ceil(CONTAINMENT * len(tokens))
        decisive = [word for word in tokens if word in DECISIVE]
        length = ceil(len(notice.split()) / CONTAINMENT)
        rows += [(number, label, tokens, decisive, least, length, place, word) for place, word in enumerate(tokens[:len(tokens) - least + 1])]
    return docs.sparkSession.createDataFrame(
        rows, "notice int, label string, tokens array<string>, decisive array<string>, least int, length int, place int, word string")


def matching_notices(blocks: DataFrame, index: DataFrame, order: list[str]) -> DataFrame:
    """``row, label, share``: notices that a run of words in ``(row, words)`` contains to the wanted extent."""
    # a block's words outside all notices cannot be shared; the rest stand in the corpus order
    ranked = F.array(*map(F.lit, order))
    words = blocks.select("row", "words", F.filter(ranked, lambda w: F.array_contains("words", w)).alias("held"))
    placed = words.select("row", "words", "held", F.posexplode("held").alias("held_place", "word"))
    left = F.least(F.size("tokens") - F.col("place"), F.size("held") - F.col("held_place"))
    pairs = (placed.join(F.broadcast(index), "word")  # a few words for each of a fixed list of notices
             .filter((F.size("held") >= F.col("least")) & (F.col("place") + left >= F.col("least"))))

    def held_from(start: Column) -> Column:
        """How many of the notice's words stand in its length from a word on; none without the decisive ones."""
        run = F.slice("words", start, F.col("length"))
        return F.when(F.size(F.array_except("decisive", run)) == 0, F.size(F.array_intersect("tokens", run))).otherwise(0)

    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - F.col("length") + 1, F.lit(1)))
    counted = pairs.select("row", "label", "least", "tokens", F.array_max(F.transform(starts, held_from)).alias("shared"))
    return counted.filter("shared >= least").select("row", "label", (F.col("shared") / F.size("tokens")).alias("share"))


def runs_around(words: Column, rare: Column) -> Column:
    """The words around each rare one, as far as a block of the longest notice can reach to either side."""
    places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.array_contains(rare, F.get(words, i)))
    return F.transform(places, lambda i: F.slice(words, F.greatest(i - LONGEST + 2, F.lit(1)), F.least(i, F.lit(LONGEST - 1)) + LONGEST))


def scan_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Word count, phrase places, labels and the best containment of every document."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    order = notice_words(docs)
    index = notice_index(docs, order)
    prefix = sorted({w for notice in NOTICES for w in sorted(set(notice.split()), key=order.index)
                     [:len(set(notice.split())) - ceil(CONTAINMENT * len(set(notice.split()))) + 1]})
    rare = F.array(*map(F.lit, prefix))
    body = docs.select("doc_id", lowered("text").alias("body"))
    body = body.select("doc_id", "body", words_of(F.col("body")).alias("words"))
    scanned = cut_lineage(body.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"),
        phrase_places(F.col("words"), F.col("body")).alias("places"),
        F.when(F.arrays_overlap("words", rare), F.array_distinct(runs_around(F.col("words"), rare))).alias("blocks")))

    found = matching_notices(scanned.select("row", F.explode("blocks").alias("words")), index, order)
    found = found.groupBy("row").agg(F.collect_set("label").alias("notices"), F.max("share").alias("share"))
    base = F.array_distinct(F.transform("places", lambda p: p["label"]))
    labels = F.array_union(base, F.coalesce("notices", F.array().cast("array<string>")))
    starts = F.transform("places", lambda p: p["at"])
    return scanned.join(found, "row", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
