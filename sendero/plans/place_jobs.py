"""Place layer and audit jobs over one data folder (``run_*(spark, root)``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import iso_instant
from ..session import cut_lineage, scratch_path
from ..sources.layers import append_new, ensure_tables, read_layer
from ..tables import Tables
from . import audit, places


def run_geosearch_pois(spark: SparkSession, root: str) -> DataFrame:
    return places.geosearch_pois(Tables(spark, root).place_raw)


def run_observation_pois(spark: SparkSession, root: str) -> DataFrame:
    return places.observation_pois(Tables(spark, root).place_raw)


def run_occurrence_pois(spark: SparkSession, root: str) -> DataFrame:
    return places.occurrence_pois(Tables(spark, root).place_raw)


def run_silver_curate_run(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Curate every run and append its pairs to silver; a replayed run adds nothing."""
    store = store or scratch_path(spark, "places")
    pairs = cut_lineage(places.silver_pairs(Tables(spark, root).place_raw))
    append_new(pairs, store, "silver", ["ingested_at", "place", "poi"])
    return read_layer(spark, store, "silver").select(*pairs.columns)


def run_weekly_place_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    store = store or scratch_path(spark, "places")
    return places.weekly_refresh(Tables(spark, root).place_raw, store)


def run_full_place_rebuild(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    store = store or scratch_path(spark, "places")
    return places.full_rebuild(Tables(spark, root).place_raw, store)


def run_ingest_health_by_run(spark: SparkSession, root: str) -> DataFrame:
    return places.ingest_health_by_run(Tables(spark, root).place_raw)


def run_bronze_quarantine(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    store = store or scratch_path(spark, "quarantine")
    places.bronze_quarantine(Tables(spark, root).place_raw).write.mode("overwrite").parquet(f"{store}/bronze_quarantine")
    return spark.read.parquet(f"{store}/bronze_quarantine")


def run_place_poi_coverage(spark: SparkSession, root: str) -> DataFrame:
    return places.place_poi_coverage(Tables(spark, root).place_raw)


def run_demand_seed_merge(spark: SparkSession, root: str, as_of: str | None = None, days: int = 7) -> DataFrame:
    """Seeds for a run at ``as_of`` (ISO instant; default: the latest audit event).

    The number of demand candidates before merging is reported through the
    ``demand_candidates`` observation attached to the result.
    """
    from pyspark.sql import Observation

    log = Tables(spark, root).audit_log
    if as_of is None:
        as_of_ts = log.agg(F.max(iso_instant(F.col("ts")))).first()[0]
        as_of_col = F.lit(as_of_ts)
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    obs = Observation("demand_candidates")
    cands = places.demand_candidates(log, as_of_col, days).observe(
        obs, F.count(F.lit(1)).alias("demand_candidates"))
    seeds = places.merge_seeds(places.static_seeds(spark), cands)
    seeds.demand_observation = obs
    return seeds


def run_event_canonical_body(spark: SparkSession, root: str) -> DataFrame:
    return audit.event_canonical_body(Tables(spark, root).audit_log)


def run_chain_head(spark: SparkSession, root: str) -> DataFrame:
    return audit.chain_head(Tables(spark, root).audit_log)


def run_audit_chain_append(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Chain pending events and append them to an audit layer in ``store``."""
    store = store or scratch_path(spark, "audit")
    log = Tables(spark, root).audit_log
    ensure_tables(spark, store, ("audit",))
    stored = audit.append_audit(cut_lineage(audit.chain_pending(log, read_layer(spark, store, "audit"))), store)
    pending = log.filter(F.col("hash").isNull()).select("event_id").distinct()
    return stored.join(pending, "event_id", "left_semi").select(*audit.AUDIT_COLUMNS)


def run_audit_chain_verify(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    store = store or scratch_path(spark, "audit")
    audit.audit_chain_verify(Tables(spark, root).audit_log).write.mode("overwrite").parquet(f"{store}/findings")
    return spark.read.parquet(f"{store}/findings")


def run_approval_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Whether each approved plan has a whole and untampered trail."""
    return audit.approval_evidence(Tables(spark, root).audit_log)


def run_audit_chain_order(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_chain_order(Tables(spark, root).audit_log)


def run_audit_jsonl_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    path = path or scratch_path(spark, "audit-jsonl")
    lines = audit.audit_jsonl_lines(Tables(spark, root).audit_log)
    staged = f"{path}/lines"
    lines.write.mode("overwrite").parquet(staged)
    lines = spark.read.parquet(staged)
    audit.write_jsonl(lines, f"{path}/chains")
    return lines


def run_plan_status(spark: SparkSession, root: str) -> DataFrame:
    return audit.plan_status(Tables(spark, root).audit_log)


def run_plan_status_history(spark: SparkSession, root: str) -> DataFrame:
    return audit.plan_status_history(Tables(spark, root).audit_log)


def run_review_turnaround(spark: SparkSession, root: str) -> DataFrame:
    return audit.review_turnaround(Tables(spark, root).audit_log)


def run_audit_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_activity_daily(Tables(spark, root).audit_log)
