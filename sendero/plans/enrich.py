"""Place enrichment around each request's start point.

Lookups run once per distinct start point, then join back to plans, so a
popular start place is searched once however many plans use it. A lookup
that lists the first few features (``operators.spatial.nearest_features``)
reads only as far around a point as those can lie, and fetches names and tags
for them alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import haversine_km, is_unresolved
from ..functions.text import is_blank, py_strip
from ..operators.lines import line_edges, nearest_edges
from ..operators.ranking import first_distinct, ordered_list, top_k
from ..operators.spatial import features_within, most_voted, nearest_features
from ..session import cut_lineage

PT = ["plat", "plon"]
KM_PER_DEGREE = 111.2

# Wikidata classes that count as heritage sites.
HERITAGE_TYPES = ("Q839954", "Q747074", "Q23442", "Q1194038", "Q5588651",
                  "Q4022", "Q179049", "Q11292", "Q3947")
ACCESS_VALUES = ("private", "no", "permit")
BARRIER_VALUES = ("gate", "lift_gate", "bollard")
LABEL_KEYS = ("tourism", "leisure", "natural", "road", "hamlet", "village", "town", "city")
ADMIN_KEYS = ("municipality", "county", "state", "country")


def plan_points(requests: DataFrame) -> DataFrame:
    """``plan_id, plat, plon`` for requests whose start point is resolved."""
    s = F.col("activity_start")
    return requests.filter(~is_unresolved(s) & s["lat"].isNotNull() & s["lon"].isNotNull()).select(
        "plan_id", s["lat"].alias("plat"), s["lon"].alias("plon"))


def distinct_points(plan_pts: DataFrame) -> DataFrame:
    return plan_pts.select(*PT).distinct()


def feature_rows(geo_features: DataFrame, condition: Column | None = None) -> DataFrame:
    f = geo_features if condition is None else geo_features.filter(condition)
    return f.select("feature_id", "source", "element_type", "name", "tags", "votes",
                    F.col("lat").alias("f_lat"), F.col("lon").alias("f_lon"))


def article_rows() -> Column:
    return F.col("source") == "wikipedia"


def heritage_rows() -> Column:
    return (F.col("source") == "wikidata") & F.try_element_at(F.col("tags"), F.lit("type_id")).isin(*HERITAGE_TYPES) \
        & F.col("name").isNotNull() & (F.col("name") != "")


def observation_rows() -> Column:
    return (F.col("source") == "inaturalist") & (F.try_element_at(F.col("tags"), F.lit("quality_grade")) == "research")


def protected_rows() -> Column:
    et, tags = F.col("element_type"), F.col("tags")
    return (F.col("source") == "osm") & (
        (et.isin("node", "way") & (F.try_element_at(tags, F.lit("leisure")) == "nature_reserve"))
        | ((et == "relation") & F.try_element_at(tags, F.lit("boundary")).isin("protected_area", "national_park")))


def access_rows() -> Column:
    et, tags = F.col("element_type"), F.col("tags")
    return (F.col("source") == "osm") & (
        (et.isin("node", "way") & F.map_contains_key(tags, "access"))
        | ((et == "node") & F.map_contains_key(tags, "barrier")))


def _details(found: DataFrame, features: DataFrame, *columns: Column) -> DataFrame:
    """The ranked features of each point with ``columns`` of the feature's row nearest to it."""
    row = F.struct("f_lat", "f_lon", F.struct(*columns).alias("x"))
    placed = features.filter(F.col("f_lat").isNotNull() & F.col("f_lon").isNotNull())
    rows = placed.groupBy("feature_id").agg(F.collect_list(row).alias("_rows"))
    km = F.transform("_rows", lambda r, i: F.struct(haversine_km(F.col("plat"), F.col("plon"), r["f_lat"], r["f_lon"]).alias("km"), i.alias("i")))
    return found.join(rows, "feature_id").select(*PT, "_rn", "feature_id", F.get("_rows", F.array_min(km)["i"])["x"].alias("_x")).select(
        *PT, "_rn", "feature_id", "_x.*")


def radius_join(requests: DataFrame, geo_features: DataFrame, radius_km: float = 8.0,
                condition: Column | None = None) -> DataFrame:
    """``plan_id, feature_id, source, distance_km`` for features within the radius."""
    return features_within(plan_points(requests), feature_rows(geo_features, condition), radius_km).drop(*PT)


def _per_plan(requests: DataFrame, per_point: DataFrame) -> DataFrame:
    return plan_points(requests).join(per_point, PT).drop(*PT)


def bbox_join(requests: DataFrame, geo_features: DataFrame, half_deg: float = 0.1) -> DataFrame:
    """``plan_id, feature_id, distance_km`` for occurrence records in the box around the start."""
    f = feature_rows(geo_features, F.col("source") == "gbif")
    return features_within(plan_points(requests), f, half_deg=half_deg).drop(*PT, "source")


def _tag(name: str) -> Column:
    return F.coalesce(F.try_element_at(F.col("tags"), F.lit(name)), F.lit(""))


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def _first_names(first: DataFrame, n: int) -> DataFrame:
    """The first ``n`` distinct names of each point's ranked features; features without a name are skipped."""
    named = first.filter(F.col("nm").isNotNull())
    return first_distinct(named, PT, "nm", "_rn", n).withColumnRenamed("nm", "name")


def articles_at(points: DataFrame, geo_features: DataFrame, radius_km: float = 8.0, k: int = 5) -> DataFrame:
    f = feature_rows(geo_features, article_rows())
    near = _details(nearest_features(points, f, radius_km, k), f, F.col("name").alias("title"), _tag("extract").alias("extract"),
                    _tag("description").alias("description"), _tag("url").alias("url")).filter(~is_blank(F.col("title")))
    near = top_k(near, PT, [F.col("_rn")], k, "_pos")
    return near.select(*PT, (F.col("_pos") - 1).cast("int").alias("pos"), "feature_id", "title", "extract", "description", "url")


def nearby_articles(requests, geo_features, radius_km=8.0, k=5):
    """The k nearest encyclopedia articles per plan with extract, description and link."""
    pts = distinct_points(plan_points(requests))
    return _per_plan(requests, articles_at(pts, geo_features, radius_km, k))


def heritage_at(points, geo_features, radius_km=8.0, k=10):
    found = nearest_features(points, feature_rows(geo_features, heritage_rows()), radius_km, k, "name")
    return found.select(*PT, (F.col("_rn") - 1).cast("int").alias("pos"), "name")


def nearby_heritage(requests, geo_features, radius_km=8.0, k=10):
    """Up to k distinct heritage names per plan, nearest first."""
    pts = distinct_points(plan_points(requests))
    return _per_plan(requests, heritage_at(pts, geo_features, radius_km, k))


def occurrences_at(points, geo_features, half_deg=0.1, records=40, n=12):
    f = feature_rows(geo_features, (F.col("source") == "gbif") & (_tag("basisOfRecord") == "HUMAN_OBSERVATION"))
    first = nearest_features(points, f, 1.4143 * KM_PER_DEGREE * half_deg, records, half_deg=half_deg)
    name = F.coalesce(_nonempty(F.col("name")), _nonempty(_tag("scientificName")))
    return _first_names(_details(first, f, name.alias("nm")), n)


def nearby_occurrences(requests, geo_features, half_deg=0.1, records=40, n=12):
    """Species names from the first 40 human occurrence records in the box, first 12 distinct."""
    pts = distinct_points(plan_points(requests))
    return _per_plan(requests, occurrences_at(pts, geo_features, half_deg, records, n))


def observations_at(points, geo_features, radius_km=10.0, records=30, n=10):
    f = feature_rows(geo_features, observation_rows()).withColumn("votes", F.coalesce(F.col("votes").cast("double"), F.lit(-math.inf)))
    name = F.coalesce(_nonempty(F.col("name")), _nonempty(_tag("taxon_name")))
    return _first_names(_details(most_voted(points, f, radius_km, records), f, name.alias("nm")), n)


def nearby_observations(requests, geo_features, radius_km=10.0, records=30, n=10):
    """Species from the 30 most voted research-grade observations, first 10 distinct."""
    pts = distinct_points(plan_points(requests))
    return _per_plan(requests, observations_at(pts, geo_features, radius_km, records, n))


def protected_at(points, geo_features, radius_km=8.0, records=15):
    f = feature_rows(geo_features, protected_rows())
    name = F.coalesce(_nonempty(_tag("name")), _nonempty(F.col("name")))
    return _first_names(_details(nearest_features(points, f, radius_km, records), f, name.alias("nm")), records)


def nearby_protected_areas(requests, geo_features, radius_km=8.0, records=15):
    """Distinct names of protected areas and nature reserves among the 15 nearest."""
    pts = distinct_points(plan_points(requests))
    return _per_plan(requests, protected_at(pts, geo_features, radius_km, records))


def access_at(points, geo_features, radius_km=1.5, records=30):
    f, tags = feature_rows(geo_features, access_rows()), F.col("tags")
    first = _details(nearest_features(points, f, radius_km, records), f, F.try_element_at(tags, F.lit("access")).alias("acc"),
                     F.try_element_at(tags, F.lit("barrier")).alias("bar"))
    acc, bar = F.col("acc"), F.col("bar")
    notes = F.array_compact(F.array(
        F.when(acc.isin(*ACCESS_VALUES), F.struct(F.lit(0).alias("o"), F.lit("access").alias("kind"), acc.alias("value"))),
        F.when(bar.isin(*BARRIER_VALUES), F.struct(F.lit(1).alias("o"), F.lit("barrier").alias("kind"), bar.alias("value"))),
    ))
    exploded = first.select(*PT, "_rn", F.explode(notes).alias("n")).select(
        *PT, F.struct(F.col("_rn"), F.col("n.o")).alias("_ord"),
        F.concat_ws("=", "n.kind", "n.value").alias("kv"), "n.kind", "n.value")
    firsts = exploded.groupBy(*PT, "kind", "value").agg(F.min("_ord").alias("_first"))
    return top_k(firsts, PT, [F.col("_first")], 1 << 30, "_r").select(
        *PT, (F.col("_r") - 1).cast("int").alias("pos"), "kind", "value", F.lit("likely").alias("certainty"))


def access_notes(requests, geo_features, radius_km=1.5, records=30):
    """Likely access restrictions and barriers per plan, or one 'none found' note."""
    pts = distinct_points(plan_points(requests))
    notes = _per_plan(requests, access_at(pts, geo_features, radius_km, records))
    has = notes.select("plan_id").distinct()
    none = requests.select("plan_id").join(has, "plan_id", "left_anti").select(
        "plan_id", F.lit(0).alias("pos"), F.lit("none").alias("kind"), F.lit("").alias("value"),
        F.lit("uncertain").alias("certainty"))
    return notes.unionByName(none)


def track_access(track_points: DataFrame, geo_features: DataFrame, radius_km: float = 1.5) -> DataFrame:
    """Access restrictions and barriers along each track: how many elements, and the nearest one.

    Elements are map nodes, and ways with an access tag as lines through all their vertices.
    """
    kind, tags = F.col("element_type"), F.col("tags")
    access, barrier = (F.try_element_at(tags, F.lit(tag)) for tag in ("access", "barrier"))
    notes = F.array_compact(F.array(
        F.when(access.isin(*ACCESS_VALUES), F.struct(F.lit("access").alias("kind"), access.alias("value"))),
        F.when(barrier.isin(*BARRIER_VALUES), F.struct(F.lit("barrier").alias("kind"), barrier.alias("value")))))
    elements = geo_features.filter((F.col("source") == "osm") & ((kind == "node") | ((kind == "way") & access.isNotNull())))
    elements = elements.withColumn("notes", notes).filter(F.size("notes") > 0)
    edges = line_edges(elements.select("feature_id", "vertex", "lat", "lon", "notes"), "feature_id", "vertex")
    points = track_points.select("track_id", "lat", "lon").distinct()
    nearest = nearest_edges(points, edges, radius_km, ["track_id", "feature_id", "notes"]).withColumnRenamed("distance_km", "km")
    found = nearest.select("track_id", "feature_id", "km", F.explode("notes").alias("n"))
    best = F.min(F.struct("km", "feature_id"))
    return found.groupBy("track_id", "n.kind", "n.value").agg(
        F.count_distinct("feature_id").alias("elements"), best.alias("b")).select(
        "track_id", "kind", "value", "elements", F.col("b.feature_id").alias("nearest_id"), F.col("b.km").alias("nearest_km"))


def _lists(points: DataFrame, parts: dict[str, DataFrame]) -> DataFrame:
    """One row per start point with each part, whose last column holds the values, collapsed into an ordered array."""
    out = points
    for name, df in parts.items():
        out = out.join(ordered_list(df, PT, df.columns[-1], "pos", name), PT, "left")
    empty = F.array().cast("array<string>")
    return out.select(*PT, *[F.coalesce(F.col(n), empty).alias(n) for n in parts])


def likely_species_lists(occ: DataFrame, obs: DataFrame, limit: int = 15) -> Column:
    return F.slice(F.array_distinct(F.concat(occ, obs)), 1, limit)


def merged_pois(a: Column, b: Column, c: Column) -> Column:
    """a, then b not in a, then c not in a or the kept b; repeats inside a list stay."""
    kept_b = F.filter(b, lambda x: ~F.array_contains(a, x))
    ab = F.concat(a, kept_b)
    return F.concat(ab, F.filter(c, lambda x: ~F.array_contains(ab, x)))


def likely_species(requests, geo_features):
    """Occurrence names then observation names, first 15 distinct."""
    pts = distinct_points(plan_points(requests))
    found = _lists(pts, {"occ": occurrences_at(pts, geo_features).select(*PT, "pos", "name"),
                         "obs": observations_at(pts, geo_features).select(*PT, "pos", "name")})
    return _per_plan(requests, found.select(*PT, likely_species_lists(F.col("occ"), F.col("obs")).alias("species")))


def _poi_parts(points: DataFrame, geo_features: DataFrame, articles: DataFrame) -> dict[str, DataFrame]:
    return {"a": articles.select(*PT, "pos", "title"),
            "b": heritage_at(points, geo_features).select(*PT, "pos", "name"),
            "c": protected_at(points, geo_features).select(*PT, "pos", "name")}


def merge_pois(requests, geo_features):
    """Article titles, then heritage names, then protected areas not yet listed."""
    pts = distinct_points(plan_points(requests))
    found = _lists(pts, _poi_parts(pts, geo_features, articles_at(pts, geo_features)))
    return _per_plan(requests, found.select(*PT, merged_pois(F.col("a"), F.col("b"), F.col("c")).alias("pois")))


def nearest_entry(points: DataFrame, gazetteer: DataFrame, max_km: float) -> DataFrame:
    """Per point, the nearest gazetteer entry within ``max_km`` (ties: smallest id)."""
    g = gazetteer.select(F.col("entry_id").alias("feature_id"), F.col("name").alias("g_name"), "address",
                         F.col("lat").alias("f_lat"), F.col("lon").alias("f_lon"))
    found = _details(nearest_features(points, g, max_km, 1), g, F.col("g_name"), F.col("address"))
    return found.select(*PT, F.col("feature_id").alias("entry_id"), "g_name", "address")


def address_label(name: Column, address: Column) -> Column:
    """First non-empty of the entry name and its address parts, else ''."""
    parts = [_nonempty(name)] + [_nonempty(F.try_element_at(address, F.lit(k))) for k in LABEL_KEYS]
    return F.coalesce(*parts, F.lit(""))


def admin_text(address: Column) -> Column:
    """Non-empty municipality, county, state and country in the address's own order."""
    keep = F.filter(F.map_entries(address), lambda e: e["key"].isin(*ADMIN_KEYS) & (e["value"] != ""))
    return F.coalesce(F.array_join(F.transform(keep, lambda e: e["value"]), ", "), F.lit(""))


def reverse_geocode_labels(requests, gazetteer, max_km=2.0):
    """Label of each start point from the nearest gazetteer address within ``max_km``."""
    pp = plan_points(requests)
    near = nearest_entry(distinct_points(pp), gazetteer, max_km)
    return pp.join(near, PT, "left").select(
        "plan_id", "entry_id",
        F.when(F.col("entry_id").isNotNull(), address_label(F.col("g_name"), F.col("address")))
        .otherwise(F.lit("")).alias("label"))


def admin_at(points: DataFrame, gazetteer: DataFrame, max_km: float = 10.0) -> DataFrame:
    """Administrative area of each point from the nearest address within ``max_km``, else ''."""
    near = nearest_entry(points, gazetteer, max_km)
    return points.join(near, PT, "left").select(
        *PT, F.when(F.col("entry_id").isNotNull(), admin_text(F.col("address"))).otherwise(F.lit("")).alias("admin"))


def admin_context(requests, gazetteer, max_km=10.0):
    """Administrative area of each request's start point."""
    return _per_plan(requests, admin_at(distinct_points(plan_points(requests)), gazetteer, max_km))


def place_facts(requests: DataFrame, geo_features: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """History, landscape, points of interest, species and citations per located plan.

    Facts are put together once per start point.
    """
    pts = distinct_points(plan_points(requests))
    arts = cut_lineage(articles_at(pts, geo_features))
    found = _lists(pts, _poi_parts(pts, geo_features, arts) | {
        "occ": occurrences_at(pts, geo_features).select(*PT, "pos", "name"),
        "obs": observations_at(pts, geo_features).select(*PT, "pos", "name"),
        "snip": arts.filter(F.col("extract") != "").select(*PT, "pos", "extract"),
        "cite": arts.filter(F.col("url") != "").select(*PT, "pos", "url"),
    }).join(admin_at(pts, gazetteer), PT, "left")
    third = F.coalesce(F.get(F.col("snip"), 2), F.lit(""))
    landscape = py_strip(F.when(F.col("admin") != "", F.concat("admin", F.lit(". "), third)).otherwise(third))
    return _per_plan(requests, found.select(
        *PT,
        F.array_join(F.slice(F.col("snip"), 1, 2), " ").alias("history"),
        landscape.alias("landscape"),
        merged_pois(F.col("a"), F.col("b"), F.col("c")).alias("points_of_interest"),
        likely_species_lists(F.col("occ"), F.col("obs")).alias("flora_fauna"),
        F.col("cite").alias("citations")))
