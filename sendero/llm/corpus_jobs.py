"""Jobs over the corpus tables in one folder; each returns one row per document, page or query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from . import (archives, languages, licences, near_duplicates, neighbours, packing, passages, quality, subwords,
               token_counts)

# The pages table does not say when a page was fetched, so its archives carry the date of the crawl.
CRAWL_DATE = "2026-03-02T00:00:00Z"


def run_page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and list their captures: payload size and digest, response or revisit."""
    history = archives.archive_pages(read_table(spark, root, "pages"), CRAWL_DATE)
    return history.select(F.col("record").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to",
                          "url_key", "captured_at", "position")


def run_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every document, its share, and the shares of all languages in it."""
    return languages.identify_languages(read_table(spark, root, "documents"))


def run_subword_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Subword ids of every document, counted and digested, with a digest of the text they decode to."""
    return subwords.encoding_digests(read_table(spark, root, "documents"))


def run_licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.scan_licences(read_table(spark, root, "documents"))


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def run_packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and the one that is kept."""
    return near_duplicates.duplicate_components(read_table(spark, root, "documents"))


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition and symbol measures of every document, boilerplate words, and whether it is kept."""
    verdicts = quality.judge_documents(read_table(spark, root, "documents"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "boilerplate_words")


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and word-piece tokens of every document."""
    return token_counts.count_tokens(read_table(spark, root, "documents"))


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages of an earlier one, and a digest of the words that are left."""
    found = passages.repeated_passages(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256", "removed")
