"""Document operators against plain versions of the same rules, on small made-up rows."""

import hashlib
import math
import os
import random
import re
import time
import zlib
from array import array
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sendero.llm import languages, licences, near_duplicates, packing, quality, subwords, token_counts

WORDS = "ash birch cedar dogwood elm fir gum hazel iris juniper kapok larch maple nutmeg oak pine quince rowan".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, id long, registers string"


def prose(seed, n):
    """Made-up text of ``n`` words."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(13)) for _ in range(n))


# Made-up texts with nulls, odd spaces, other alphabets, repeats, near copies and one long row.
TEXTS = [
    None, "", " \n\t ", "one", "One two THREE", prose(1, 60), prose(1, 60), prose(1, 60) + " extra", prose(2, 9000),
    "a  b\n\n c\t\x0bd  ", "'s it's    x", "\x1c a\x1f\x1fb", "\U0001f642\U0001f642 naïve ﬁ 中文字 \x00x", "a" * 3000,
    " ▁▁ x▁y", "١٢ ²³½ _a__b", "same line here\nsame line here\nother\nsame line here",
    "Licensed under the Apache License, Version 2.0.\nAll rights reserved. (CC-BY 4.0) all  RIGHTS\nreserved",
    "GNU General\nPublic License", "123 456 !", " ".join(["spam ham eggs tea jam fig nut rye"] * 9),
    "one  <|endoftext|>  two<|endoftext|><|endoftext|>three <|endoftext |>",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 3 else "en", None if i % 7 == 0 else f"host{i % 2}", None, i, i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    rows = {r["doc_id"]: r for r in df.collect()}
    assert len(rows) == len(TEXTS)
    return rows


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs, empty):
    for i, r in by_id(quality.judge_documents(docs)).items():
        text, own = TEXTS[i] or "", words(TEXTS[i])
        windows = Counter(tuple(own[k:k + 8]) for k in range(len(own) - 7))
        covered = {k + j for k in range(len(own) - 7) if windows[tuple(own[k:k + 8])] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"]) == (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(covered))
        assert r["base_failed"] == (len(own) < 20 or 100 * len(covered) > 30 * len(own))
        assert not (r["kept"] and r["base_failed"])
    assert quality.judge_documents(empty).count() == 0


def test_boilerplate_lines_are_found_and_cut(spark):
    menu = "home about contact imprint privacy terms help search login register"
    rows = [(i, prose(i, 40) + f"\n{menu}", "en", "shop", 0) for i in range(80)]
    rows += [(100 + i, prose(999, 50), "en", "news", 0) for i in range(80)]  # one text, posted often
    rows += [(200, menu + "\n" + menu.upper() + "\nHOME  about", "en", "shop", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {r["doc_id"]: r for r in quality.clean_documents(docs).collect()}
    assert set(kept) == {r[0] for r in rows} - {200}
    assert all(kept[i]["text"] == prose(i, 40) for i in range(80)) and kept[100]["text"] == prose(999, 50)
    assert kept[5]["n_chars"] == len(prose(5, 40))


def test_lines_count_in_every_different_document(spark):
    passage = prose(7, 200)  # most of each document, so that the documents share nearly all their word windows
    rows = [(i, f"{passage}\n{prose(1000 + i, 10)}", "shop") for i in range(120)]
    rows += [(500 + i, prose(8, 60) + " " * (i % 3), "shop") for i in range(120)]  # one text, with other white space
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = quality.frequent_lines(quality.document_profiles(docs)).collect()
    assert [(r["line"], r["documents"]) for r in found] == [(quality.line_hashes([passage])[0], 120)]


def test_line_limit_does_not_grow_with_the_host(spark):
    rows = [(f"{size} documents", i, [1] if i < holders else []) for size, holders in ((3000, 60), (3001, 50), (40, 8), (41, 5))
            for i in range(size)]
    rows += [("40 documents", 0, [1])] * 2000  # copies count neither for the line nor for the host
    profiles = spark.createDataFrame(rows, "host string, identity long, lines array<long>")
    found = {r["host"]: r["documents"] for r in quality.frequent_lines(profiles).collect()}
    assert found == {"3000 documents": 60, "40 documents": 8}


def test_stages_keep_repeated_rows_and_rows_without_id(spark):
    texts = [(1, prose(20, 60))] * 3 + [(None, prose(21, 60)), (None, prose(22, 60)), (5, prose(23, 60)), (5, prose(24, 60))]
    rows = [(i, text, "en", "shop", len(text)) for i, text in texts] + [(k, prose(k, 60), "en", None, 0) for k in range(100, 120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for stage, want in ((quality.clean_documents, Counter(r[:2] for r in rows)), (languages.keep_identified, Counter(r[:2] for r in rows)),
                        (near_duplicates.first_of_each, Counter({r[:2] for r in rows}))):
        assert Counter((r["doc_id"], r["text"]) for r in stage(docs).collect()) == want


def brute_components(texts):
    sets = {}
    for i, text in enumerate(texts):
        own = words((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(own[k:k + 4]) for k in range(max(1, len(own) - 3))} if own else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return sets, root


def test_near_duplicates(docs, empty):
    sets, root = brute_components(TEXTS)
    for i, r in by_id(near_duplicates.duplicate_components(docs)).items():
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[i]), root[i], root[i] == i)
    assert near_duplicates.duplicate_components(empty).count() == 0


@pytest.mark.parametrize("size", [30, 165, 3000])
def test_sketches_tell_similar_sets(size):
    """Sets at the wanted similarity always pass both estimates, and clearly different ones never do."""
    rng = np.random.default_rng(size)
    for share, wanted in ((0.8, True), (0.4, False)):
        for _ in range(100):
            union = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            common = int(np.ceil(share * size))
            middle = (common + size) // 2
            a, b = union[:middle], np.concatenate([union[:common], union[middle:]])
            least = near_duplicates.smallest_hashes(np.repeat([0, 1], [len(a), len(b)]), np.concatenate([a, b]), 2)
            for registers, chance in ((near_duplicates.sketch_registers(least), near_duplicates.CHANCE),
                                      (near_duplicates.fine_registers(least), near_duplicates.FINE_CHANCE)):
                equal = ((registers[0] == registers[1]) & (registers[0] > 0)).sum()
                used = (registers > 0).any(axis=0).sum()
                assert near_duplicates.may_be_similar(equal, used, len(a), len(b), chance) == wanted


def test_near_duplicate_chains(spark):
    base = prose(3, 400).split()
    chain = [" ".join(base[k * 12:k * 12 + 180]) for k in range(12)]  # neighbours are similar, the ends are not
    texts = [chain[k] for k in (7, 0, 3, 11, 5, 1, 9, 2, 10, 4, 8, 6)] + [prose(50 + k, 100) for k in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    _, root = brute_components(texts)
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.duplicate_components(docs).collect()} == root
    assert {root[i] for i in range(12)} == {0}


def test_subword_round_trip(docs, empty):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for i, r in by_id(subwords.encoding_digests(docs)).items():
        ids = model.encode(TEXTS[i] or "", add_bos=True, add_eos=True)
        assert r["n_tokens"] == len(ids) and r["ids_sha256"] == hashlib.sha256(array("I", ids).tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(model.decode(ids).encode()).hexdigest()
    assert subwords.encoding_digests(empty).count() == 0


def test_packing(docs, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs).collect()
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert [r["start"] for r in own] == list(range(0, len(ids), 1024)) and {r["doc_tokens"] for r in own} == {len(ids)}
        for r in own:
            part = ids[r["start"]:r["start"] + r["length"]]
            assert len(part) == r["length"] and zlib.crc32(array("I", part).tobytes()) == r["ids_crc32"]
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 1024 and packing.pack_documents(empty).count() == 0


def test_first_fit_decreasing_against_plain_search():
    sizes = [(k * k * 37 + k * 11) % 1000 + 1 for k in range(300)]
    room, want = [], [None] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        at = next((b for b, free in enumerate(room) if free >= sizes[i]), len(room))
        if at == len(room):
            room.append(1024)
        want[i] = (at, 1024 - room[at])
        room[at] -= sizes[i]
    assert packing.first_fit_decreasing(sizes, 1024) == want and packing.first_fit_decreasing([], 1024) == []


def test_token_counts(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    byte = {b: c for c, b in token_counts.printable_bytes().items()}
    vocabulary = set(Tokenizer.from_file(path).get_vocab(with_added_tokens=False))

    def greedy(word):
        symbols, n = [byte[b] for b in word.encode()], 0
        symbols[-1] += "</w>"
        while symbols:
            k = next((k for k in range(min(len(symbols), 40), 0, -1) if "".join(symbols[:k]) in vocabulary), 0)
            if not k:
                return 1
            symbols, n = symbols[k:], n + 1
        return n

    for i, r in by_id(token_counts.count_tokens(docs)).items():
        found = token_counts.WORD.findall((TEXTS[i] or "").lower())
        assert (r["n_words"], r["n_tokens"]) == (len(found), sum(map(greedy, found)))
    assert token_counts.count_tokens(empty).count() == 0


def test_licences(docs, empty):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    for i, r in by_id(licences.scan_licences(docs)).items():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (TEXTS[i] or "").translate({c: c + 32 for c in range(65, 91)}))
        places = [(k, name) for k in range(len(own)) for p, name in phrases.items() if tuple(own[k:k + len(p)]) == p]
        assert (r["n_words"], r["n_base"]) == (len(own), len(places))
        assert r["first_word"] == min((k for k, _ in places), default=None) and r["last_word"] == max((k for k, _ in places), default=None)
        assert r["base_labels"] == ",".join(sorted({n for _, n in places}))
        extra = set()
        for notice, label in licences.NOTICES.items():
            tokens, length = set(notice.split()), math.ceil(len(notice.split()) / 0.8)
            runs = [set(own[k:k + length]) for k in range(max(1, len(own) - length + 1))]
            if any(len(run & tokens) >= math.ceil(0.8 * len(tokens)) and tokens & licences.DECISIVE <= run for run in runs):
                extra.add(label)
        assert set(filter(None, r["labels"].split(","))) == extra | {n for _, n in places} and 0 <= r["score"] <= 1
    assert by_id(licences.scan_licences(docs))[17]["labels"] == "apache-2.0,cc-by,reserved"
    assert licences.scan_licences(empty).count() == 0


def licence_labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["labels"] for r in licences.scan_licences(docs).orderBy("doc_id").collect()]


def test_similar_licences_are_told_apart(spark):
    texts = ["This work is licensed under the GNU General Public License, version 3.", "GNU Lesser General Public License",
             "Licensed under CC BY-NC 4.0", "Licensed under CC BY-SA 4.0", "Released under the BSD License", "Released under the MIT License"]
    assert licence_labels(spark, texts) == ["gpl,gpl-3.0", "gpl,lgpl", "cc-by,cc-by-nc-4.0", "cc-by,cc-by-sa-4.0", "", "mit"]


def test_notices_that_wrap_are_found(spark):
    texts = ["Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
             "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of it",
             "# Permission is\n# hereby granted,\n# free of charge,\n# to any person\n# obtaining a copy\n# of this software"]
    assert licence_labels(spark, texts) == ["bsd", "mpl-2.0", "mit"]


def test_scattered_words_are_no_notice(spark):
    story = ("the film was released {0} under the name of a {0} professor at MIT who kept the license " * 3).format("and shown all over the country")
    notice = "Some words. Released under\nthe MIT license. More words."
    texts = [story, story.replace(" ", "\n", 5), story + notice, notice.replace("\n", " "), notice + story.replace(" ", "\n")]
    assert licence_labels(spark, texts) == ["", "", "mit", "mit", "mit"]


def test_long_runs_of_spaces_have_the_library_s_pieces():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    table, model = subwords.piece_table(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in [" " * 1_000_000, "a" + " " * 16_001 + "b", *("x" + " " * n + "the  y" for n in range(40))]:
        begun = time.time()
        ids = table.encode(text)
        assert time.time() - begun < 30 and ids == array("I", model.encode(text, add_bos=True, add_eos=True)).tobytes()


def test_languages(spark, docs, empty, data_root):
    found = by_id(languages.identify_languages(docs))
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (0, 1, 2, 19))
    assert found[5]["lang_pred"] == "en" and languages.identify_languages(empty).count() == 0
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    result = languages.identify_languages(table).join(table.select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in result) >= 0.98 * len(result) > 100


def test_mixed_text_gets_both_languages(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).filter("n_chars > 1500")
    model = languages.learn_languages(table)
    parts = {lang: table.filter(f"lang = '{lang}'").first()["text"][:1500] for lang in ("de", "es")}
    mixed = spark.createDataFrame([(1, parts["de"] + "\n" + parts["es"])], "doc_id long, text string")
    shares = languages.predict_languages(mixed, model).first()["languages"]
    assert set(shares) == {"de", "es"} and all(0.3 < s < 0.7 for s in shares.values())


def test_texts_in_several_languages_are_kept(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).filter("n_chars > 1500")
    parts = [table.filter(f"lang = '{lang}'").first()["text"][:1500] for lang in ("de", "es", "fr")]
    added = spark.createDataFrame([(-1, "\n".join(parts)), (-2, "12 345 !")], "doc_id long, text string")
    docs = table.select("doc_id", "text", "lang").unionByName(added, allowMissingColumns=True)
    assert {r["doc_id"] for r in languages.keep_identified(docs).filter("doc_id < 0").collect()} == {-1}
    assert languages.keep_identified(added.withColumn("lang", F.lit(None).cast("string"))).count() == 2
