"""Place graph: places linked to points of interest and observed species.

Node identity is the name. Edges come from the curated names of every run;
merging the same names twice gives the same sets, so the graph is rebuilt
idempotently with ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import component_roots
from ..operators.ranking import top_k
from .places import GEOSEARCH, extracted_names


def place_graph_edges(bronze: DataFrame) -> DataFrame:
    """Distinct ``(place, HAS_POI | OBSERVED, name)`` edges; '' names give none."""
    n = extracted_names(bronze).filter(F.col("name") != "")
    rel = F.when(F.col("source") == GEOSEARCH, F.lit("HAS_POI")).otherwise(F.lit("OBSERVED"))
    return n.select(F.col("place").alias("src"), rel.alias("rel"), F.col("name").alias("dst")).distinct()


def place_graph_nodes(bronze: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Place, POI and Species nodes, one per (label, name)."""
    e = edges if edges is not None else place_graph_edges(bronze)
    places = bronze.filter(F.col("status") == 200).select(F.lit("Place").alias("label"), F.col("place").alias("name"))
    others = e.select(F.when(F.col("rel") == "HAS_POI", F.lit("POI")).otherwise(F.lit("Species")).alias("label"),
                      F.col("dst").alias("name"))
    return places.unionByName(others).distinct()


def related_pois(nodes: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    """Up to k HAS_POI neighbours per place, by name."""
    places = nodes.filter(F.col("label") == "Place").select(F.col("name").alias("src"))
    hp = edges.filter(F.col("rel") == "HAS_POI").join(places, "src", "left_semi")
    ranked = top_k(hp, ["src"], [F.col("dst")], k, "rank")
    return ranked.select(F.col("src").alias("place"), F.col("rank").cast("int").alias("rank"), F.col("dst").alias("poi"))


def place_graph_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components of places through shared names, labelled by their smallest place.

    Places and names are told apart by a prefix, so that a place and a point of interest
    of one name are two nodes, and a component's smallest node is a place.
    """
    places = nodes.filter(F.col("label") == "Place").select(F.col("name").alias("place")).distinct()
    linked = edges.join(places, edges["src"] == places["place"], "left_semi")
    links = linked.select(F.concat(F.lit("0"), "src").alias("a"), F.concat(F.lit("1"), "dst").alias("b"))
    roots = component_roots(links, "a", "b").filter(F.col("node").startswith("0"))
    roots = roots.select(F.expr("substring(node, 2)").alias("place"), F.expr("substring(root, 2)").alias("root"))
    labels = places.join(roots, "place", "left").select("place", F.coalesce("root", "place").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("places"))
    return labels.join(sizes, "component").select("place", "component", "places")
