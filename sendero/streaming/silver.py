"""Curate bronze responses into silver pairs as they land, and keep gold current."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..plans.places import gold_places, silver_pairs
from ..sources.layers import BRONZE, append_new, ensure_tables, read_layer, write_layer
from ..session import cut_lineage
from .common import read_stream, run_available


def silver_stream(spark: SparkSession, source: str, store: str) -> None:
    """Stream job: per micro-batch, append unseen (run, place, poi) pairs and rebuild gold.

    Pairs already in silver are skipped, so rows of one run split over
    several batches, or delivered again, still give one pair; the checkpoint
    makes a restart resume after the last committed batch.
    """
    ensure_tables(spark, store, ("silver", "gold"))
    bronze = read_stream(spark, source, BRONZE)

    def sink(batch: DataFrame, batch_id: int) -> None:
        pairs = cut_lineage(silver_pairs(batch))
        append_new(pairs, store, "silver", ["ingested_at", "place", "poi"])
        # also when nothing was new: an earlier try may have stopped between the two tables
        write_layer(cut_lineage(gold_places(read_layer(spark, store, "silver"))), store, "gold", "overwrite")

    run_available(bronze.writeStream.foreachBatch(sink), os.path.join(store, "_checkpoint"))
