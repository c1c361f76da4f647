"""The stages of a corpus run on odd tables: clashing columns, nulls, repeated rows, no rows. All texts are made up."""

import os
import random
import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sendero.llm.languages import keep_identified
from sendero.llm.near_duplicates import first_of_each
from sendero.llm.packing import byte_level_encoder, pack_documents, pack_pieces, tokenized_pieces
from sendero.llm.quality import clean_documents

CLASHES = ["host", "boilerplate", "document_row", "verdict_id", "text_key", "doc", "row", "packing_row"]
STEMS = {"en": "the and ing tion that with house river walk over", "de": "der und ein sch ung mit haus fluss ueber geht",
         "es": "el los que con casa camino rio sobre anda para"}


def sentence(lang, n, seed):
    pick = random.Random(f"{lang}{seed}")
    return " ".join(pick.choice(STEMS[lang].split()) + pick.choice(["", pick.choice(STEMS[lang].split())]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, sentence(lang, 60, i), lang, f"host{i % 3}") for lang, first in (("en", 0), ("de", 200), ("es", 400)) for i in range(first, first + 60)]
    rows += [(None, sentence("en", 50, -1), None, None), (None, None, None, None), (900, "", "en", "host1"), (1, rows[1][1], "en", "host1")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return table.withColumns({c: F.lit(7) for c in CLASHES})


@pytest.mark.parametrize("stage", [clean_documents, keep_identified, first_of_each])
def test_stage_keeps_columns_and_takes_any_row(docs, stage):
    kept = stage(docs)
    assert kept.columns == docs.columns and [f.dataType for f in kept.schema] == [f.dataType for f in docs.schema]
    rows = kept.collect()
    assert all(r[c] == 7 for r in rows for c in CLASHES)
    assert {r.doc_id for r in rows} >= {None, *range(60), *range(200, 260), *range(400, 460)}
    assert sum(r.doc_id == 1 for r in rows) == (1 if stage is first_of_each else 2)
    assert stage(docs.limit(0)).count() == 0


def test_only_learned_languages_pass(spark, docs):
    letters = random.Random(3)
    strange = {"chance": "".join(letters.choice("abcdefghijklmnopqrstuvwxyz  ") for _ in range(400)),
               "code": "for (int i = 0; i < n; ++i) { buf[i] = x[i] * k; if (!buf[i]) return NULL; } " * 4,
               "unlearned": sentence("es", 80, 1), "greek": "Η γρήγορη αλεπού πηδάει πάνω από το σκυλί " * 5}
    fine = {"mixed": " ".join([sentence("en", 60, 2), sentence("de", 60, 3)]), "short": "walking over the river", "en": sentence("en", 80, 4)}
    rows = spark.createDataFrame([(1000 + i, text, None, name) for i, (name, text) in enumerate({**strange, **fine}.items())],
                                 "doc_id long, text string, lang string, source string")
    kept = keep_identified(docs.select(rows.columns).filter(F.col("lang").isin("en", "de")).unionByName(rows)).filter("doc_id >= 1000").collect()
    assert {r.source for r in kept} == set(fine)
    assert {r.source: r.lang for r in kept}["en"] == "en"


def test_long_white_space_is_encoded_in_seconds():
    folder = os.environ["TOKENIZER_DIR"]
    encode, library = byte_level_encoder(f"{folder}/byte_bpe_50k.tiktoken"), Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for text in (" " * 1_000_000, "a" + "\n" * 300_000 + "b c", "x" + " \t" * 20_000 + " y", " " * 9_999 + "z", " " * 10_001 + "z"):
        begun = time.time()
        ids = memoryview(encode(text)).cast("I").tolist()
        assert time.time() - begun < 20 and ids == library.encode(text, add_special_tokens=False).ids


def test_documents_without_ids_are_packed_in_many_groups(spark):
    docs = spark.range(300).select(F.lit(None).cast("long").alias("doc_id"), F.repeat(F.lit("tree "), 10 + F.col("id").cast("int")).alias("text"))
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed = pack_pieces(tokenized_pieces(docs, vocabulary), group_pieces=30).collect()
    groups = [r.sequence_id >> 32 for r in packed]
    assert len(packed) == 300 and max(map(groups.count, groups)) < 60
    assert pack_documents(docs.limit(0)).count() == 0
