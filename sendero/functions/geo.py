"""Great-circle geometry as native Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km (R = 6371.0); null when any coordinate is null.

    ``h`` is clamped to 1 with ``when`` rather than ``least`` so a null input
    stays null instead of turning into the clamp value.
    """
    rlat1 = F.radians(lat1)
    rlat2 = F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(rlat1) * F.cos(rlat2) * F.pow(F.sin(dlon / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def point_distance_km(a: Column, b: Column) -> Column:
    """Distance between two ``struct<lat, lon, ...>`` columns."""
    return haversine_km(a["lat"], a["lon"], b["lat"], b["lon"])


def is_unresolved(p: Column) -> Column:
    """A point at exactly (0, 0) is a failed geocode."""
    return (p["lat"] == 0.0) & (p["lon"] == 0.0)


def make_point(lat: Column, lon: Column, label: Column) -> Column:
    return F.struct(
        lat.cast("double").alias("lat"),
        lon.cast("double").alias("lon"),
        label.cast("string").alias("label"),
    )


def zero_point(label: Column | None = None) -> Column:
    return make_point(F.lit(0.0), F.lit(0.0), label if label is not None else F.lit(""))


def radius_degrees(radius_km: float) -> float:
    """Angular radius in degrees of a great-circle distance, with a safety margin."""
    return math.degrees(radius_km / EARTH_RADIUS_KM) * 1.000001 + 1e-9
