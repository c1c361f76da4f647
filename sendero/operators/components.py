"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.filter(F.col("node") != F.col("root")).distinct()


def _join_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """Join written tables, so that a node with very many links can be split over tasks."""
    return links.join(cut_lineage(least), "node")


def component_roots(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)``: the smallest node reachable from each linked node; roots have no row.

    Links alternate between two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are tied to its smallest neighbour. That flattens paths of any
    length in a number of rounds that grows with the logarithm of the size. Null ends are ignored.
    """
    low, high = F.least(a, b), F.greatest(a, b)
    links = links.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    links = cut_lineage(_distinct_links(links.select(high.alias("node"), low.alias("root"))))
    before = None
    while True:
        both = cut_lineage(links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root"))))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        larger = _join_least(both.filter(F.col("root") > F.col("node")), least)
        links = cut_lineage(_distinct_links(larger.select(F.col("root").alias("node"), F.col("least").alias("root"))))
        least = links.groupBy("node").agg(F.min("root").alias("least"))
        smaller = _join_least(links, least)
        links = cut_lineage(_distinct_links(
            smaller.select(F.col("root").alias("node"), F.col("least").alias("root"))
            .unionByName(smaller.select("node", F.col("least").alias("root")))))
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now
