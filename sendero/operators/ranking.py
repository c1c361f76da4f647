"""Per-key top-k and ordered first-distinct lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
          rank: str = "_rn") -> DataFrame:
    """The first ``k`` rows per key in ``order`` (a total order), numbered from 1.

    A ``row_number() <= k`` filter is planned as a window group limit, so
    each task keeps only k rows per key before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def first_distinct(df: DataFrame, keys: Sequence[str], value: str, order: str, n: int,
                   pos: str = "pos") -> DataFrame:
    """First ``n`` distinct values per key in ``order``, numbered from 0 as ``pos``."""
    firsts = df.groupBy(*keys, value).agg(F.min(order).alias("_first"))
    ranked = top_k(firsts, keys, [F.col("_first")], n, "_r")
    return ranked.select(*keys, (F.col("_r") - 1).cast("int").alias(pos), value)


def ordered_list(df: DataFrame, keys: Sequence[str], value: str, order: str, name: str) -> DataFrame:
    """Per key, the values as an array sorted by ``order``."""
    return df.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))),
                    lambda x: x["v"]).alias(name))
