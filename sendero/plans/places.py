"""Place enrichment layers: bronze responses, silver place/POI pairs, gold places.

Bronze holds raw service bodies per place, source and run. Silver holds one
row per run, place and point-of-interest name; gold holds, per place and
position, the sorted set of all its names over the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import iso_instant
from ..session import cut_lineage, path_exists
from ..sources.layers import append_new, ensure_tables, read_layer, write_layer
from .responses import valid_json

GEOSEARCH, OBSERVATIONS, OCCURRENCES = "wikipedia_geosearch", "inaturalist", "gbif"
SOURCES = (GEOSEARCH, OBSERVATIONS, OCCURRENCES)
SILVER_SOURCE = {GEOSEARCH: "wikipedia", OBSERVATIONS: OBSERVATIONS, OCCURRENCES: OCCURRENCES}

# Places that every weekly refresh enriches, whatever the recent demand.
STATIC_SEEDS = (
    ("Sierra de Guadarrama", 40.78, -3.96),
    ("Cercedilla", 40.74, -4.05),
    ("El Escorial", 40.58, -4.14),
    ("Valle de Lozoya", 40.93, -3.78),
    ("Navacerrada", 40.77, -4.01),
    ("Rascafría", 40.89, -3.86),
    ("La Pedriza", 40.70, -3.87),
    ("Puerto de Cotos", 40.84, -3.97),
    ("Manzanares el Real", 40.72, -3.87),
    ("Somosierra", 41.13, -3.58),
)

_BODY = T.StructType([
    T.StructField("query", T.StructType([T.StructField("geosearch", T.ArrayType(
        T.StructType([T.StructField("title", T.StringType())])))])),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("taxon", T.StructType([
            T.StructField("preferred_common_name", T.StringType()),
            T.StructField("name", T.StringType())])),
        T.StructField("species", T.StringType()),
        T.StructField("scientificName", T.StringType()),
    ]))),
])


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def usable_rows(bronze: DataFrame) -> DataFrame:
    """Rows with status 200 and a valid JSON body."""
    return bronze.filter((F.col("status") == 200) & valid_json(F.col("payload")))


def _items(rows: DataFrame) -> DataFrame:
    """Every list element of each usable row with its position and extracted name (null = none)."""
    doc = F.from_json("payload", _BODY)
    src = F.col("source")
    items = (F.when(src == GEOSEARCH, F.transform(doc["query"]["geosearch"], lambda x: F.coalesce(x["title"], F.lit(""))))
             .when(src == OBSERVATIONS, F.transform(doc["results"], lambda x: F.coalesce(
                 _nonempty(x["taxon"]["preferred_common_name"]), _nonempty(x["taxon"]["name"]))))
             .when(src == OCCURRENCES, F.transform(doc["results"], lambda x: F.coalesce(
                 _nonempty(x["species"]), _nonempty(x["scientificName"])))))
    return rows.select("place", "lat", "lon", "source", "ingested_at",
                       F.posexplode(items).alias("pos", "name"))


def extracted_names(bronze: DataFrame) -> DataFrame:
    """All names the silver rules extract, before any dedupe: ``place, lat, lon, source, ingested_at, pos, name``."""
    return _items(usable_rows(bronze).filter(F.col("source").isin(*SOURCES))).filter(F.col("name").isNotNull())


def source_pois(bronze: DataFrame, source: str, value: str) -> DataFrame:
    rows = usable_rows(bronze.filter(F.col("source") == source))
    return _items(rows).filter(F.col("name").isNotNull()).select(
        "place", "lat", "lon", "ingested_at", F.col("pos").cast("int").alias("pos"), F.col("name").alias(value))


def geosearch_pois(bronze: DataFrame) -> DataFrame:
    return source_pois(bronze, GEOSEARCH, "title")


def observation_pois(bronze: DataFrame) -> DataFrame:
    return source_pois(bronze, OBSERVATIONS, "name")


def occurrence_pois(bronze: DataFrame) -> DataFrame:
    return source_pois(bronze, OCCURRENCES, "name")


def silver_pairs(bronze: DataFrame) -> DataFrame:
    """One silver row per (run, place, poi) over every run in ``bronze``."""
    names = extracted_names(bronze)
    src = F.create_map(*[F.lit(x) for kv in SILVER_SOURCE.items() for x in kv])
    keep = F.min(F.struct(F.try_element_at(src, F.col("source")).alias("source"), "lat", "lon"))
    return (names.withColumnRenamed("name", "poi").groupBy("ingested_at", "place", "poi")
            .agg(keep.alias("k")).select("ingested_at", "place", "poi", "k.lat", "k.lon", "k.source"))


def silver_curate_run(bronze: DataFrame, run_ts: str) -> DataFrame:
    """Silver pairs of one run (``ingested_at == run_ts``)."""
    return silver_pairs(bronze.filter(F.col("ingested_at") == run_ts))


def gold_places(silver: DataFrame) -> DataFrame:
    """Sorted distinct POIs per (place, lat, lon) over all silver history."""
    return silver.groupBy("place", "lat", "lon").agg(F.sort_array(F.collect_set("poi")).alias("pois"))


def full_rebuild_silver(bronze: DataFrame) -> DataFrame:
    """Silver from every geosearch body, whatever its status: one row per (place, poi)."""
    rows = bronze.filter((F.col("source") == GEOSEARCH) & valid_json(F.col("payload")))
    names = _items(rows).filter(F.col("name").isNotNull())
    keep = F.min(F.struct("lat", "lon", "ingested_at"))
    return names.groupBy("place", F.col("name").alias("poi")).agg(keep.alias("k")).select(
        "place", "k.lat", "k.lon", "poi", F.lit("wikipedia").alias("source"), "k.ingested_at")


def run_counts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per run: bronze rows and silver pairs."""
    b = bronze.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("bronze_rows"))
    s = silver.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("silver_pairs"))
    return b.join(s, "ingested_at", "left").fillna(0, ["silver_pairs"])


def weekly_refresh(bronze: DataFrame, store: str) -> DataFrame:
    """Incremental refresh into ``store``: append new silver pairs, rebuild gold, record run counts.

    Replaying runs adds no silver rows, because pairs already stored (by run,
    place and POI) are left out of the append.
    """
    spark = bronze.sparkSession
    ensure_tables(spark, store, ("silver", "gold"))
    pairs = cut_lineage(silver_pairs(bronze))
    append_new(pairs, store, "silver", ["ingested_at", "place", "poi"])
    silver = read_layer(spark, store, "silver")
    gold = gold_places(silver)
    write_layer(gold, store, "gold", "overwrite")
    counts = run_counts(bronze, pairs)
    if path_exists(spark, f"{store}/run_counts"):  # a replayed run is counted already
        counts = counts.join(spark.read.parquet(f"{store}/run_counts").select("ingested_at"), "ingested_at", "left_anti")
    counts.write.mode("append").parquet(f"{store}/run_counts")
    return read_layer(spark, store, "gold")


def full_rebuild(bronze: DataFrame, store: str) -> DataFrame:
    """Replace silver with the full geosearch rebuild and rebuild gold from it."""
    spark = bronze.sparkSession
    ensure_tables(spark, store, ("silver", "gold"))
    silver = cut_lineage(full_rebuild_silver(bronze))
    if write_layer(silver, store, "silver", "overwrite"):
        write_layer(cut_lineage(gold_places(read_layer(spark, store, "silver"))), store, "gold", "overwrite")
    return silver


def ingest_health_by_run(bronze: DataFrame) -> DataFrame:
    """Per run and source: calls, successes, failures, unusable bodies, names and places."""
    ok = F.col("status") == 200
    counts = bronze.groupBy("ingested_at", "source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ok).alias("ok_rows"),
        F.count_if(~ok).alias("failed_rows"),
        F.count_if(ok & ~valid_json(F.col("payload"))).alias("bad_body_rows"),
        F.countDistinct("place").alias("places"),
    )
    records = extracted_names(bronze).groupBy("ingested_at", "source").agg(F.count(F.lit(1)).alias("records"))
    return counts.join(records, ["ingested_at", "source"], "left").select(
        "ingested_at", "source", "rows", "ok_rows", "failed_rows", "bad_body_rows",
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"), "places")


def bronze_quarantine(bronze: DataFrame) -> DataFrame:
    """Rows that cannot be curated, with the reason and the body length."""
    v = F.try_parse_json(F.col("payload"))
    shape = F.when(F.col("source") == GEOSEARCH,
                   F.expr("schema_of_variant(try_variant_get(_v, '$.query.geosearch', 'variant'))")
                   ).otherwise(F.expr("schema_of_variant(try_variant_get(_v, '$.results', 'variant'))"))
    b = bronze.withColumn("_v", v)
    is_array = F.coalesce(shape.startswith("ARRAY"), F.lit(False))
    reason = (F.when(F.col("status") != 200, "status")
              .when(~valid_json(F.col("payload")), "bad_json")
              .when(~is_array, "shape"))
    return b.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "place", "source", "status", "ingested_at", "reason",
        F.char_length("payload").cast("int").alias("payload_chars"))


def place_poi_coverage(bronze: DataFrame) -> DataFrame:
    """Distinct names per source and runs per gold place."""
    names = extracted_names(bronze)
    src = F.col("source")
    cov = names.groupBy("place", "lat", "lon").agg(
        F.countDistinct(F.when(src == GEOSEARCH, F.col("name"))).alias("articles"),
        F.countDistinct(F.when(src == OBSERVATIONS, F.col("name"))).alias("observed"),
        F.countDistinct(F.when(src == OCCURRENCES, F.col("name"))).alias("occurrences"),
        F.countDistinct("name").alias("pois"),
        F.countDistinct("ingested_at").alias("runs"),
    )
    gold_keys = gold_places(silver_pairs(bronze)).select("place", "lat", "lon")
    return cov.join(gold_keys, ["place", "lat", "lon"], "left_semi")


def demand_candidates(audit_log: DataFrame, as_of: Column, days: int = 7) -> DataFrame:
    """Start places of submissions in the ``days`` before ``as_of`` that can seed a refresh."""
    start = T.StructType([T.StructField("activity_start", T.StructType([
        T.StructField("label", T.StringType()), T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType())]))])
    ts = iso_instant(F.col("ts"))
    rows = audit_log.filter(F.col("action") == "submit_inputs").distinct().withColumn("_ts", ts)
    rows = rows.filter((F.col("_ts") >= as_of - F.expr(f"INTERVAL {days} DAYS")) & (F.col("_ts") <= as_of))
    p = F.from_json("payload", start)["activity_start"]
    c = rows.filter(valid_json(F.col("payload"))).select(
        p["label"].alias("place"), p["lat"].alias("lat"), p["lon"].alias("lon"), "_ts", "event_id")
    return c.filter((F.col("place").isNotNull()) & (F.col("place") != "") & F.col("lat").isNotNull()
                    & F.col("lon").isNotNull() & (F.col("lat") != 0) & (F.col("lon") != 0)
                    & (F.abs(F.col("lat")) > 0.001))


def merge_seeds(static: DataFrame, demand: DataFrame) -> DataFrame:
    """One seed per label: a static seed wins, else the earliest demand candidate."""
    s = static.select("place", "lat", "lon", F.lit(0).alias("_k"), F.lit(None).cast("timestamp").alias("_ts"),
                      F.lit(None).cast("string").alias("event_id"))
    d = demand.select("place", "lat", "lon", F.lit(1).alias("_k"), "_ts", "event_id")
    best = F.min_by(F.struct("lat", "lon", "_k"), F.struct("_k", "_ts", "event_id"))
    return s.unionByName(d).groupBy("place").agg(best.alias("b")).select(
        "place", "b.lat", "b.lon", F.when(F.col("b._k") == 0, "static").otherwise("demand").alias("kind"))


def static_seeds(spark) -> DataFrame:
    return spark.createDataFrame(list(STATIC_SEEDS), "place string, lat double, lon double")
