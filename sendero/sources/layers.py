"""Layered Parquet tables (bronze, silver, gold, audit) kept under one folder.

Tables are addressed by path so the same code runs against any shared file
system; a missing table is created empty with its declared schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage, path_exists

BRONZE = T.StructType([
    T.StructField("place", T.StringType()), T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()), T.StructField("source", T.StringType()),
    T.StructField("status", T.IntegerType()), T.StructField("payload", T.StringType()),
    T.StructField("ingested_at", T.StringType()),
])
SILVER = T.StructType([
    T.StructField("ingested_at", T.StringType()), T.StructField("place", T.StringType()),
    T.StructField("poi", T.StringType()), T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()), T.StructField("source", T.StringType()),
])
GOLD = T.StructType([
    T.StructField("place", T.StringType()), T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()), T.StructField("pois", T.ArrayType(T.StringType())),
])
AUDIT = T.StructType([T.StructField(c, T.StringType()) for c in (
    "event_id", "ts", "actor", "action", "plan_id", "payload", "prev_hash", "hash", "chain_id")])
LAYER_SCHEMAS = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD, "audit": AUDIT}


def layer_path(base: str, name: str) -> str:
    return os.path.join(base, name)


def ensure_tables(spark: SparkSession, base: str, names=("bronze", "silver", "gold", "audit")) -> list[str]:
    """Create each missing layer as an empty Parquet table; return the layer names present."""
    for name in names:
        path = layer_path(base, name)
        if not path_exists(spark, path):
            spark.createDataFrame([], LAYER_SCHEMAS[name]).write.mode("ignore").parquet(path)
    return [n for n in names if path_exists(spark, layer_path(base, n))]


def read_layer(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.schema(LAYER_SCHEMAS[name]).parquet(layer_path(base, name))


def write_layer(df: DataFrame, base: str, name: str, mode: str, partition_by=None) -> bool:
    """Write ``df`` to a layer and return whether it had rows; without any, nothing is overwritten.

    The rows are computed once, so remote calls behind them are made once. A table that replaces a
    layer is written aside first, so it may be made from that layer.
    """
    rows = df.select(*LAYER_SCHEMAS[name].fieldNames())
    if mode == "overwrite":
        rows = cut_lineage(rows)
        if rows.isEmpty():
            return False
    seen = Observation()
    w = rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(layer_path(base, name))
    return seen.get["rows"] > 0


def append_new(df: DataFrame, base: str, name: str, keys) -> bool:
    """Append only rows whose ``keys`` are not yet in the layer, so a replay adds nothing."""
    spark = df.sparkSession
    ensure_tables(spark, base, (name,))
    existing = read_layer(spark, base, name).select(*keys)
    fresh = df.join(existing, list(keys), "left_anti")
    return write_layer(fresh, base, name, "append")
