"""Distance and box joins written as grid equi-joins.

Catalyst plans a distance predicate as a nested loop, so the joins here put
both sides on a grid first and join on the cell. Latitude bands are one
search radius high; each band has its own number of longitude cells, so a
cell is never much narrower than the radius, whatever the latitude. A point
is copied to every cell its search circle can touch (with wrap at ±180° and
the whole ring when the circle holds a pole); a feature row lives in exactly
one cell. The exact great-circle test runs after the equi-join, so results
equal a brute-force cross product with a filter.

``features_within`` turns this round to list every feature near a point without
shuffling the pairs, and ``nearest_features`` looks only as far as a point's
first few features can lie, so dense areas cost no more than sparse ones.

Dense cells are split into pieces before the join (points are copied to
each piece), adaptive execution splits any remaining skewed partition at
run time, and points are deduplicated before the join so a popular start
place is searched once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, haversine_km, radius_degrees
from ..session import cut_lineage
from .ranking import top_k

ROWS_PER_TASK = 2_000_000
PAIRS_PER_TASK = 500_000_000
FINEST = 10  # halvings of the search radius, to less than 10 m for the lookups around a start point


def _band_cells(band: Column, h: float) -> Column:
    """Number of longitude cells in latitude band ``band`` of height ``h`` degrees."""
    lo = F.lit(-90.0) + band * h
    hi = lo + h
    edge = F.least(F.lit(90.0), F.greatest(F.abs(lo), F.abs(hi)))
    return F.greatest(F.lit(1), F.floor(F.lit(360.0) * F.cos(F.radians(edge)) / h).cast("int"))


def _halved_cells(band: Column, level: Column, top: float) -> Column:
    """Number of longitude cells in a band of the grid that halves the cells of ``top`` degrees ``level`` times."""
    whole = F.floor(band / F.pow(F.lit(2), level))
    return (_band_cells(whole, top) * F.pow(F.lit(2), level)).cast("int")


def _own_cell(rows: DataFrame, lat: str, lon: str, h: Column, cells: Callable[[Column], Column] | None = None) -> DataFrame:
    """Adds ``_band, _cell``: the one cell holding each row, in a grid with bands of ``h`` degrees.

    ``cells`` gives the number of longitude cells in a band, if the grid is not the plain one of that height.
    """
    band = F.least(F.ceil(180.0 / h).cast("int") - 1, F.greatest(F.lit(0), F.floor((F.col(lat) + 90.0) / h).cast("int")))
    f = rows.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull()).withColumn("_band", band)
    n = cells(F.col("_band")) if cells else _band_cells(F.col("_band"), h)
    cell = F.pmod(F.floor((F.col(lon) + 180.0) / (F.lit(360.0) / n)).cast("int"), n)
    return f.withColumn("_cell", cell)


def _touched_cells(rows: DataFrame, lat: str, lon: str, h: Column, cells: Callable[[Column], Column] | None = None,
                   reach: Column | None = None) -> DataFrame:
    """Adds ``_band, _cell`` rows: every cell that a circle of ``reach`` degrees (else ``h``) around each row touches."""
    r = h if reach is None else reach
    la, lo = F.col(lat), F.col(lon)
    b_lo = F.greatest(F.lit(0), F.floor((la - r + 90.0) / h).cast("int"))
    b_hi = F.least(F.ceil(180.0 / h).cast("int") - 1, F.floor((la + r + 90.0) / h).cast("int"))
    p = rows.filter(la.isNotNull() & lo.isNotNull()).withColumn(
        "_band", F.explode(F.sequence(b_lo, b_hi)))
    n = cells(F.col("_band")) if cells else _band_cells(F.col("_band"), h)
    width = F.lit(360.0) / n
    polar = F.abs(la) + r >= 90.0
    ratio = F.sin(F.radians(r)) / F.cos(F.radians(la))
    dlon = F.when(polar | (ratio >= 1.0), F.lit(360.0)).otherwise(
        F.degrees(F.asin(ratio)) * 1.000001 + 1e-9)
    c_lo = F.floor((lo - dlon + 180.0) / width).cast("int")
    c_hi = F.floor((lo + dlon + 180.0) / width).cast("int")
    touched = F.when(c_hi - c_lo + 1 >= n, F.sequence(F.lit(0), n - 1)).otherwise(
        F.transform(F.sequence(c_lo, c_hi), lambda x: F.pmod(x, n)))
    return p.withColumn("_cell", F.explode(touched))


def spread(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` dealt out by ``keys`` over as many tasks as a shuffle has.

    Points and features are small, so adaptive execution would leave them in a task or two, which then make all pairs.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def feature_cells(features: DataFrame, radius_km: float, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Adds ``_band, _cell``: the one grid cell holding each feature row."""
    return _own_cell(features, lat, lon, F.lit(radius_degrees(radius_km)))


def point_cells(points: DataFrame, radius_km: float, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Adds ``_band, _cell`` rows: every grid cell a point's search circle touches."""
    return _touched_cells(points, lat, lon, F.lit(radius_degrees(radius_km)))


def _hot_cells(p: DataFrame, f: DataFrame, keys: list[str], rows_per_task: int) -> DataFrame:
    """Cells with too much work for one task, and into how many pieces to split their features.

    Both the feature rows and the pairs of point and feature count as work. The cells are
    written once, so that the planner knows the size of the table when it joins it.
    """
    held = f.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    asked = p.groupBy(*keys).agg(F.count(F.lit(1)).alias("_p"))
    wanted = F.greatest(F.col("_n") / rows_per_task, F.col("_n") * F.col("_p") / PAIRS_PER_TASK)
    pieces = F.least(F.col("_n"), F.ceil(wanted)).cast("int")
    return cut_lineage(held.join(asked, keys).select(*keys, pieces.alias("_pieces")).filter("_pieces > 1"))


def split_hot_cells(p: DataFrame, f: DataFrame, keys: list[str],
                    rows_per_task: int | None) -> tuple[DataFrame, DataFrame, list[str]]:
    """Split cells with too much work into pieces; points are copied to every piece.

    A feature's piece follows from the whole row, so features at one position spread too.
    """
    hot = _hot_cells(p, f, keys, rows_per_task) if rows_per_task else None
    if hot is None or hot.isEmpty():
        return p, f, keys
    hashable = [c for c, kind in f.dtypes if "map<" not in kind]
    f = f.join(hot, keys, "left").withColumn(
        "_piece", F.pmod(F.xxhash64(*hashable), F.coalesce(F.col("_pieces"), F.lit(1))).cast("int")).drop("_pieces")
    p = p.join(hot, keys, "left").withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_pieces"), F.lit(1)) - 1))).drop("_pieces")
    return p, f, keys + ["_piece"]


def within_radius(points: DataFrame, features: DataFrame, radius_km: float,
                  p_lat: str = "lat", p_lon: str = "lon",
                  f_lat: str = "f_lat", f_lon: str = "f_lon",
                  rows_per_task: int | None = ROWS_PER_TASK) -> DataFrame:
    """All (point row, feature row) pairs within ``radius_km``, with ``distance_km``.

    Column names of the two sides must not clash apart from the grid keys.
    A cell with more than ``rows_per_task`` feature rows, or too many pairs, is
    split into pieces by a hash of the feature; the points of that cell are copied
    to every piece, so a dense area is spread over several tasks.
    """
    p = point_cells(points, radius_km, p_lat, p_lon)
    f = feature_cells(features, radius_km, f_lat, f_lon)
    p, f, keys = split_hot_cells(p, f, ["_band", "_cell"], rows_per_task)
    d = haversine_km(F.col(p_lat), F.col(p_lon), F.col(f_lat), F.col(f_lon))
    return (spread(p, keys).join(spread(f, keys), keys).withColumn("distance_km", d)
            .filter(F.col("distance_km") <= radius_km).drop(*keys))


def in_box(points: DataFrame, features: DataFrame, half_deg: float,
           p_lat: str = "lat", p_lon: str = "lon",
           f_lat: str = "f_lat", f_lon: str = "f_lon",
           rows_per_task: int | None = ROWS_PER_TASK) -> DataFrame:
    """Pairs whose feature lies within ±``half_deg`` of the point on both axes (no wrap)."""
    c = 2.0 * half_deg
    la, lo = F.col(p_lat), F.col(p_lon)

    def span(x):
        return F.sequence(F.floor((x - half_deg) / c).cast("int"), F.floor((x + half_deg) / c).cast("int"))

    p = (points.filter(la.isNotNull() & lo.isNotNull())
         .withColumn("_gy", F.explode(span(la))).withColumn("_gx", F.explode(span(lo))))
    f = (features.filter(F.col(f_lat).isNotNull() & F.col(f_lon).isNotNull())
         .withColumn("_gy", F.floor(F.col(f_lat) / c).cast("int"))
         .withColumn("_gx", F.floor(F.col(f_lon) / c).cast("int")))
    inside = (F.col(f_lat).between(la - half_deg, la + half_deg)
              & F.col(f_lon).between(lo - half_deg, lo + half_deg))
    p, f, keys = split_hot_cells(p, f, ["_gy", "_gx"], rows_per_task)
    return p.join(f, keys).filter(inside).drop(*keys)


def _spans(a: Column, b: Column, half_deg: float) -> Column:
    return F.sequence(F.floor((a - half_deg) / (2.0 * half_deg)).cast("int"), F.floor((b + half_deg) / (2.0 * half_deg)).cast("int"))


def features_within(points: DataFrame, features: DataFrame, radius_km: float | None = None, half_deg: float | None = None,
                    p_lat: str = "plat", p_lon: str = "plon", f_lat: str = "f_lat", f_lon: str = "f_lon",
                    rows_per_task: int | None = ROWS_PER_TASK) -> DataFrame:
    """Each point row with each feature near it, once: ``feature_id, source, distance_km`` of the feature's nearest row.

    Near is within ``radius_km``, or within ±``half_deg`` on both axes (no wrap). Features are copied to every cell
    from which a point can see them, with their rows together. So a pair is complete where it is made, and pairs,
    which can be far more than points and features, are never shuffled or sorted.
    """
    if half_deg is None:
        f, p, keys = point_cells(features, radius_km, f_lat, f_lon), feature_cells(points, radius_km, p_lat, p_lon), ["_band", "_cell"]
    else:
        keys, side = ["_gy", "_gx"], 2.0 * half_deg
        f = features.filter(F.col(f_lat).isNotNull() & F.col(f_lon).isNotNull())
        p = points.filter(F.col(p_lat).isNotNull() & F.col(p_lon).isNotNull())
        for key, of_f, of_p in zip(keys, (f_lat, f_lon), (p_lat, p_lon)):
            f = f.withColumn(key, F.explode(_spans(F.col(of_f), F.col(of_f), half_deg)))
            p = p.withColumn(key, F.floor(F.col(of_p) / side).cast("int"))
    at = F.struct(F.col(f_lat).alias("lat"), F.col(f_lon).alias("lon"), "source")
    f = f.groupBy(*keys, "feature_id").agg(F.collect_set(at).alias("_rows"))
    p, f, keys = split_hot_cells(p, f, keys, rows_per_task)
    la, lo = F.col(p_lat), F.col(p_lon)

    def near(row: Column) -> Column:
        km = haversine_km(la, lo, row["lat"], row["lon"])
        inside = km <= radius_km if half_deg is None else (
            row["lat"].between(la - half_deg, la + half_deg) & row["lon"].between(lo - half_deg, lo + half_deg))
        return F.when(inside, F.struct(km.alias("km"), row["source"].alias("source")))

    nearest = F.when(F.size("_rows") == 1, near(F.get("_rows", F.lit(0)))).otherwise(F.array_min(F.transform("_rows", near)))
    pairs = p.join(f, keys).withColumn("_near", nearest).filter(F.col("_near").isNotNull())
    return pairs.select(*points.columns, "feature_id", F.col("_near.source").alias("source"), F.col("_near.km").alias("distance_km"))


def nearest_features(points: DataFrame, features: DataFrame, radius_km: float, k: int, group: str = "feature_id",
                     by: Sequence[str] = (), half_deg: float | None = None) -> DataFrame:
    """Per point, the ``k`` nearest distinct values of ``group`` within the radius, ranked from 1 as ``_rn``.

    ``points`` has ``plat, plon`` and ``features`` has ``feature_id, f_lat, f_lon``; only rows equal in the ``by`` columns
    of both are paired. Ties go to the smaller ``feature_id``. With ``half_deg``, features also lie within that many
    degrees on both axes (no wrap), and ``radius_km`` must reach the corners of that box.

    Grids of halving size tell how far to look: if a point's own cell holds ``k`` values, none farther away than the
    cell is wide can be among the first ``k``. So the pairs per point depend on ``k``, not on how dense the area is.
    Each cell lies within one of the widest grid. Features are dealt out by those once, counted there at every size, and
    copied only to the sizes at which a point near them looks.
    """
    pt, by = ["plat", "plon"], list(by)
    place = ["f_lat", "f_lon", *by]
    top = radius_degrees(radius_km)
    h = F.lit(top) / F.pow(F.lit(2.0), F.col("_level"))
    grid, whole = ["_level", "_band", "_cell", *by], ["_top_band", "_top_cell", *by]

    def cells(band: Column) -> Column:
        return _halved_cells(band, F.col("_level"), top)

    def on_globe(lat: str, lon: str) -> Column:
        return F.col(lat).between(-90, 90) & (F.col(lon) >= -180) & (F.col(lon) < 180)

    f = _own_cell(features.select(*dict.fromkeys([*place, group, "feature_id"])), "f_lat", "f_lon", F.lit(top))
    f = spread(f.withColumnsRenamed({"_band": "_top_band", "_cell": "_top_cell"}), whole)
    # of the features at one position, only the first k can be among a point's first k
    f = f.groupBy(*dict.fromkeys([*whole, *place, group])).agg(F.min("feature_id").alias("_id"))
    f = top_k(f, list(dict.fromkeys([*whole, *place])), [F.col("_id"), F.col(group)], k).drop("_rn")
    sized = f.filter(on_globe("f_lat", "f_lon")).withColumn("_level", F.explode(F.sequence(F.lit(1), F.lit(FINEST))))
    inside = list(dict.fromkeys([*whole, *grid]))
    full = (_own_cell(sized, "f_lat", "f_lon", h, cells).select(*inside, group).distinct()
            .groupBy(*inside).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= k).select(*grid))

    # the widest distance inside a cell, from its height and its width at the edge nearer to the equator
    width = F.lit(360.0) / cells(F.col("_band"))
    south = F.lit(-90.0) + F.col("_band") * h
    inner = F.when((south <= 0) & (south + h >= 0), F.lit(0.0)).otherwise(F.least(F.abs(south), F.abs(south + h)))
    across = F.pow(F.sin(F.radians(h / 2)), 2) + F.pow(F.cos(F.radians(inner)) * F.sin(F.radians(F.least(width, F.lit(180.0)) / 2)), 2)
    reach = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), across))) * 1.000001 + 1e-6
    fits = F.col("_reach") <= F.lit(2.0 * radius_km) / F.pow(F.lit(2.0), F.col("_level"))
    if half_deg is not None:
        fits = fits & (h <= half_deg) & (width <= half_deg)
    points = points.select(*pt, *by).repartition(int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    own = points.filter(on_globe("plat", "plon")).withColumn("_level", F.explode(F.sequence(F.lit(1), F.lit(FINEST))))
    near = (_own_cell(own, "plat", "plon", h, cells).join(full, grid).withColumn("_reach", reach).filter(fits)
            .groupBy(*pt, *by).agg((F.max("_level") - 1).alias("_level"), F.min("_reach").alias("_reach")))
    # written once, as all that follows asks how far each point looks
    p = cut_lineage(points.join(near, [*pt, *by], "left").withColumns(
        {"_level": F.coalesce("_level", F.lit(0)), "_reach": F.least(F.coalesce("_reach", F.lit(radius_km)), F.lit(radius_km))}))

    def near_pairs(p: DataFrame) -> DataFrame:
        found = spread(p, grid).join(f, grid).withColumn(
            "distance_km", haversine_km(F.col("plat"), F.col("plon"), F.col("f_lat"), F.col("f_lon"))).filter(F.col("distance_km") <= F.col("_reach"))
        if half_deg is None:
            return found
        return found.filter(F.col("f_lat").between(F.col("plat") - half_deg, F.col("plat") + half_deg)
                            & F.col("f_lon").between(F.col("plon") - half_deg, F.col("plon") + half_deg))

    half = F.pow(F.lit(2), F.col("_level"))
    looked = _touched_cells(p, "plat", "plon", h, cells).select(
        F.floor(F.col("_band") / half).cast("int").alias("_top_band"), F.floor(F.col("_cell") / half).cast("int").alias("_top_cell"), *by, "_level").distinct()
    # written once, as both searches below read it
    f = spread(cut_lineage(_own_cell(f.join(looked, whole), "f_lat", "f_lon", h, cells).drop("_top_band", "_top_cell")), grid)
    # the k-th distance within a point's own cell is a closer limit, found where the cell is, so few pairs are left to shuffle
    held = near_pairs(_own_cell(p, "plat", "plon", h, cells)).groupBy(*dict.fromkeys([*grid, *pt, group])).agg(F.min("distance_km").alias("_km"))
    kth = top_k(held, list(dict.fromkeys([*grid, *pt])), [F.col("_km")], k).filter(F.col("_rn") == k).select(*pt, *by, "_km")
    p = cut_lineage(p.join(kth, [*pt, *by], "left").withColumn("_reach", F.least("_reach", F.col("_km") + 1e-9)).drop("_km"))
    reach_degrees = F.least(h, F.degrees(F.col("_reach") / EARTH_RADIUS_KM) * 1.000001 + 1e-9)
    pairs = near_pairs(_touched_cells(p, "plat", "plon", h, cells, reach_degrees))
    pairs = spread(pairs.select(*dict.fromkeys([*pt, group, "_id", "distance_km"])), pt)  # one shuffle serves both steps below
    first = pairs.groupBy(*pt, group).agg(F.min(F.struct("distance_km", F.col("_id").alias("feature_id"))).alias("_first"))
    columns = dict.fromkeys([*pt, group, "feature_id", "distance_km", "_rn"])
    return top_k(first, pt, [F.col("_first")], k).withColumns(
        {"feature_id": F.col("_first.feature_id"), "distance_km": F.col("_first.distance_km")}).select(*columns)


def most_voted(points: DataFrame, features: DataFrame, radius_km: float, k: int) -> DataFrame:
    """Per point, the ``k`` features within the radius with the most ``votes``, ranked from 1 as ``_rn``.

    Ties go to the nearer feature, then to the smaller ``feature_id``. The votes of the ``k``-th feature in a point's own cell
    are a bar that its result must reach: features above the bar are few, and of those at it only the nearest count.
    """
    pt = ["plat", "plon"]
    half = radius_km / 3.2  # a cell of this height is nowhere wider than the radius, also next to a pole
    cell = ["_band", "_cell"]
    f = features.groupBy("feature_id", "f_lat", "f_lon").agg(F.max("votes").alias("votes"))
    held = feature_cells(f.filter(F.col("f_lat").between(-90, 90)), half, "f_lat", "f_lon").groupBy(*cell, "feature_id").agg(F.max("votes").alias("votes"))
    bars = top_k(held, cell, [F.col("votes").desc(), F.col("feature_id")], k).filter(F.col("_rn") == k).select(*cell, F.col("votes").alias("_bar"))
    own = feature_cells(points.filter(F.col("plat").between(-90, 90)), half, "plat", "plon").join(bars, cell).select(*pt, "_bar")
    p = points.select(*pt).join(own, pt, "left")
    # features are copied to the cells from which they can be seen, so a point's first k are found where its pairs are made
    seen, placed, keys = split_hot_cells(point_cells(f, radius_km, "f_lat", "f_lon"), feature_cells(p, radius_km, *pt), cell, ROWS_PER_TASK)
    km = haversine_km(F.col("plat"), F.col("plon"), F.col("f_lat"), F.col("f_lon"))
    above = (spread(placed, keys).join(spread(seen, keys), keys).filter(F.col("_bar").isNull() | (F.col("votes") > F.col("_bar")))
             .withColumn("distance_km", km).filter(F.col("distance_km") <= radius_km))
    above = above.groupBy(*keys, *pt, "feature_id").agg(F.min(F.struct("distance_km", (-F.col("votes")).alias("v"))).alias("_x"))
    above = top_k(above, [*keys, *pt], [F.col("_x.v"), F.col("_x.distance_km"), F.col("feature_id")], k).select(
        *pt, "feature_id", (-F.col("_x.v")).alias("votes"), F.col("_x.distance_km").alias("distance_km"))
    level = nearest_features(p.filter(F.col("_bar").isNotNull()).withColumnRenamed("_bar", "votes"), f, radius_km, k, by=["votes"])
    level = level.join(own, pt).select(*pt, "feature_id", F.col("_bar").alias("votes"), "distance_km")
    found = spread(above.unionByName(level), pt)
    first = found.groupBy(*pt, "feature_id").agg(F.min(F.struct("distance_km", (-F.col("votes")).alias("v"))).alias("_x"))
    return top_k(first.select(*pt, "feature_id", "_x.*"), pt, [F.col("v"), F.col("distance_km"), F.col("feature_id")], k).drop("v")
