"""Distances from points to lines on the sphere, and a join of points with the lines they are close to.

Lines are joined through the grid of points: every edge is cut into short pieces, and a point near an edge is
near the middle of one of its pieces. So an edge of any length is found wherever it passes, and the number of
pieces grows with the length of the lines alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, haversine_km
from .spatial import ROWS_PER_TASK, spread, feature_cells, point_cells, split_hot_cells

EDGE = ("a_lat", "a_lon", "b_lat", "b_lon")


def _vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    lat, lon = F.radians(lat), F.radians(lon)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def _cross(a, b):
    return a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0]


def _dot(a, b):
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def line_edges(vertices: DataFrame, line: str, order: str, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """One row for each edge of each line; a line with a single vertex is an edge without length."""
    known = vertices.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull()).dropDuplicates([line, order])
    along = Window.partitionBy(line).orderBy(order)
    ends = {"b_lat": F.lead(lat).over(along), "b_lon": F.lead(lon).over(along), "_first": F.lag(order).over(along).isNull()}
    edges = known.withColumns(ends).withColumnsRenamed({lat: "a_lat", lon: "a_lon"})
    edges = edges.filter(F.col("b_lat").isNotNull() | F.col("_first")).drop("_first")
    return edges.withColumns({"b_lat": F.coalesce("b_lat", "a_lat"), "b_lon": F.coalesce("b_lon", "a_lon")})


def edge_pieces(edges: DataFrame, piece_km: float) -> DataFrame:
    """Each edge once for every piece of at most ``piece_km``, with the piece's middle as ``f_lat, f_lon``."""
    ends = [F.col(c) for c in EDGE]
    angle = haversine_km(*ends) / EARTH_RADIUS_KM
    pieces = edges.withColumn("_angle", angle).withColumn(
        "_n", F.greatest(F.lit(1), F.ceil(F.col("_angle") * EARTH_RADIUS_KM / piece_km)).cast("int"))
    pieces = pieces.withColumn("_at", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    share = (F.col("_at") + 0.5) / F.col("_n")
    a, b = _vector(*ends[:2]), _vector(*ends[2:])
    curved = F.sin(F.col("_angle")) > 1e-12
    back = F.when(curved, F.sin((1 - share) * F.col("_angle"))).otherwise(1 - share)
    forth = F.when(curved, F.sin(share * F.col("_angle"))).otherwise(share)
    x, y, z = (back * a[i] + forth * b[i] for i in range(3))
    return pieces.withColumn("f_lat", F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))).withColumn(
        "f_lon", F.degrees(F.atan2(y, x))).drop("_angle", "_n", "_at")


def nearest_edges(points: DataFrame, edges: DataFrame, radius_km: float, by: Sequence[str], lat: str = "lat", lon: str = "lon") -> DataFrame:
    """For each group ``by`` of pairs of a point and an edge within ``radius_km``, their smallest ``distance_km``.

    Edges are copied to the cells from which they can be seen, so each point is in one cell only. Places are vectors,
    made once for each row, and pairs compare squared chords: an angle is worked out for each group, not for each pair.
    """
    reach, cell = radius_km * 1.5 + 0.001, ["_band", "_cell"]
    e = point_cells(edge_pieces(edges, radius_km), reach, "f_lat", "f_lon").drop("f_lat", "f_lon")
    e, p, keys = split_hot_cells(e, feature_cells(points, reach, lat, lon), cell, ROWS_PER_TASK)

    def vectors(**named) -> dict[str, Column]:
        return {f"_{name}{i}": part for name, vector in named.items() for i, part in enumerate(vector)}

    def named(name: str) -> tuple[Column, ...]:
        return tuple(F.col(f"_{name}{i}") for i in range(3))

    place, a, b, normal = named("p"), named("a"), named("b"), named("n")
    p = spread(p, keys).withColumns(vectors(p=_vector(F.col(lat), F.col(lon)))).drop(lat, lon)
    e = spread(e, keys).distinct().withColumns(vectors(a=_vector(F.col("a_lat"), F.col("a_lon")), b=_vector(F.col("b_lat"), F.col("b_lon"))))
    e = e.drop(*EDGE).withColumns(vectors(n=_cross(a, b)))
    e = e.withColumns({"_length": F.sqrt(_dot(normal, normal)), **vectors(s=_cross(normal, a), t=_cross(normal, b))})

    def chord(end: tuple[Column, ...]) -> Column:
        apart = tuple(x - y for x, y in zip(place, end))
        return _dot(apart, apart)

    sine = F.least(F.lit(1.0), F.abs(_dot(normal, place)) / F.col("_length"))
    beside = (F.col("_length") > 0) & (_dot(named("s"), place) >= 0) & (_dot(named("t"), place) <= 0)
    across = 2 * sine * sine / (1 + F.sqrt(1 - sine * sine))
    squared = F.when(beside, across).otherwise(F.least(chord(a), chord(b)))
    most = (2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)) ** 2 * 1.000001
    found = p.join(e, keys).withColumn("_squared", squared).filter(F.col("_squared") <= most).groupBy(*by).agg(F.min("_squared").alias("_squared"))
    km = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt("_squared") / 2))
    return found.select(*by, km.alias("distance_km")).filter(F.col("distance_km") <= radius_km)
