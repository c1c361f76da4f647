"""The place refresh job: seeds → bronze → silver → gold → place vectors, with a run summary.

One call runs a whole refresh: demand seeds from recent submissions merged
with the static seeds, one raw response per seed and source from the
caller's fetcher (appended to bronze), this run's curated pairs appended to
silver, gold rebuilt from all silver, and gold places embedded and upserted
into the vector store as a new snapshot. Every step is a Spark job; the
only driver-side values are the counts of the summary.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.fetch import ingest_raw
from ..sources.layers import append_new, ensure_tables, read_layer, write_layer
from . import places, vectors


def gold_points(gold: DataFrame, store: str, encoder_factory: Callable, encoder: str, refreshed_at: str) -> DataFrame:
    """One point a gold place, with the vector of its text; the id is a hash of (place, lat, lon), so re-runs replace."""
    places_ = gold.withColumn("text", F.concat(F.col("place"), F.lit(": "), F.array_join("pois", ", ")))
    key = F.sha2(F.concat_ws("|", "place", F.col("lat").cast("string"), F.col("lon").cast("string")), 256)
    found = vectors.text_vectors(places_, store, encoder_factory, encoder)
    return places_.join(found, "text").select(key.alias("id"), "vector", "place", "lat", "lon", "pois", "text",
                                              F.lit(refreshed_at).alias("refreshed_at"))


def store_points(points: DataFrame, store: str, run_ts: str, base: DataFrame | None) -> DataFrame:
    """Upsert points into ``base``, or else into the newest snapshot, and write the snapshot of this run."""
    spark = points.sparkSession
    base = base if base is not None else vectors.latest_snapshot(spark, store)
    merged = vectors.upsert_vectors(base, points) if base is not None else points
    path = f"{store}/vectors/run={run_ts.replace(':', '')}"
    cut_lineage(merged).write.mode("overwrite").parquet(path)  # a run that is repeated reads its own snapshot
    return spark.read.parquet(path)


def full_rebuild_vectors(bronze: DataFrame, store: str, encoder_factory: Callable, run_ts: str, encoder: str = "default",
                         vector_store: DataFrame | None = None) -> DataFrame:
    """Rebuild silver and gold from all geosearch responses and embed every gold place; returns its points.

    Points of places without a gold row stay in the store.
    """
    spark = bronze.sparkSession
    places.full_rebuild(bronze, store)
    points = cut_lineage(gold_points(read_layer(spark, store, "gold"), store, encoder_factory, encoder, run_ts))
    store_points(points, store, run_ts, vector_store)
    return points


def refresh_summary(spark: SparkSession, seeds: DataFrame, demand_candidates: int, bronze: DataFrame,
                    gold: DataFrame, store: DataFrame) -> DataFrame:
    """One row of counts: seeds, demand candidates, bronze rows of the run, gold places, vectors."""
    return spark.createDataFrame(
        [(seeds.count(), demand_candidates, bronze.count(), gold.count(), store.count())],
        "seeds long, demand_candidates long, bronze_rows long, gold_places long, vectors long")


def refresh_places(spark: SparkSession, store: str, audit_log: DataFrame, fetch_factory: Callable,
                   encoder_factory: Callable, run_ts: str, as_of: str, vector_store: DataFrame | None = None,
                   pause_s: float = 1.0, encoder: str = "default") -> DataFrame:
    """Run one incremental refresh into the layers under ``store``; returns the run summary."""
    from pyspark.sql import Observation

    ensure_tables(spark, store, ("bronze", "silver", "gold"))
    obs = Observation("demand")
    cands = places.demand_candidates(audit_log, F.lit(as_of).cast("timestamp")).observe(
        obs, F.count(F.lit(1)).alias("n"))
    seeds = places.merge_seeds(places.static_seeds(spark), cands)
    run_dir = run_ts.replace(":", "")
    seeds.write.mode("overwrite").parquet(f"{store}/seeds/run={run_dir}")
    seeds = spark.read.parquet(f"{store}/seeds/run={run_dir}")
    demand = obs.get.get("n", 0)
    raw = ingest_raw(seeds, fetch_factory, run_ts, pause_s=pause_s)
    append_new(raw, store, "bronze", ["ingested_at", "place", "source"])
    run = read_layer(spark, store, "bronze").filter(F.col("ingested_at") == run_ts)
    append_new(places.silver_pairs(run), store, "silver", ["ingested_at", "place", "poi"])
    gold = places.gold_places(read_layer(spark, store, "silver"))
    write_layer(gold, store, "gold", "overwrite")
    gold = read_layer(spark, store, "gold")
    points = gold_points(gold, store, encoder_factory, encoder, run_ts)
    snapshot = store_points(points, store, run_ts, vector_store)
    return refresh_summary(spark, seeds, demand, run, gold, snapshot)
