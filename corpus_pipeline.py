"""From raw documents to packed training sequences, one written table after each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sendero.llm.languages import keep_identified
from sendero.llm.near_duplicates import first_of_each
from sendero.llm.packing import pack_documents
from sendero.llm.quality import clean_documents
from sendero.session import cut_lineage
from sendero.tables import read_table

NEAR_DUPLICATE_WORDS = 5


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop repetitive, short and depleted documents, and cut their hosts' boilerplate lines."""
    return clean_documents(docs)


def language_filter(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that no language accounts for."""
    return keep_identified(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return first_of_each(docs, shingle_words=NEAR_DUPLICATE_WORDS)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language", language_filter),
    ("near-duplicates", near_duplicates),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
