"""GPX track uploads as ordered track points.

Each upload is one XML document; parsing it is a per-file step, so a small
Arrow-batched helper turns the text into an array of points and Spark
explodes, partitions and aggregates the points like any other table.
"""

from __future__ import annotations

import math
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage, ship_package

POINT_TYPE = T.StructType([
    T.StructField("trk", T.IntegerType()),
    T.StructField("seg", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("ele", T.DoubleType()),
    T.StructField("time", T.StringType()),
])
FILES_AT_ONCE = 100  # parsed points take many times the room of their text, so they are handed on early
FILES_PER_TASK = 250  # a Python worker gets up to 10,000 rows of its task at once, which for whole files is several hundred MB
ARROW_POINT = pa.struct([("trk", pa.int32()), ("seg", pa.int32()), ("seq", pa.int64()), ("lat", pa.float64()),
                         ("lon", pa.float64()), ("ele", pa.float64()), ("time", pa.string())])


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _children(el, name):
    return [c for c in el if _local(c.tag) == name]


def _float(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def parse_gpx_text(content):
    """(valid, reason, points) for one GPX document."""
    if content is None:
        return {"valid": False, "reason": "empty", "points": None}
    try:
        root = ET.fromstring(content)
    except ET.ParseError:
        return {"valid": False, "reason": "not_well_formed", "points": None}
    if _local(root.tag) != "gpx":
        return {"valid": False, "reason": "not_gpx", "points": None}
    tracks = _children(root, "trk")
    segments = [_children(t, "trkseg") for t in tracks]
    if not tracks or not any(segments):
        return {"valid": False, "reason": "no_segment", "points": None}
    first = segments[0][0] if segments[0] else None
    last = segments[-1][-1] if segments[-1] else None
    if first is None or last is None or not _children(first, "trkpt") or not _children(last, "trkpt"):
        return {"valid": False, "reason": "empty_end_segment", "points": None}
    points = []
    for ti, segs in enumerate(segments):
        for si, seg in enumerate(segs):
            for qi, pt in enumerate(_children(seg, "trkpt")):
                ele = _children(pt, "ele")
                tm = _children(pt, "time")
                points.append({
                    "trk": ti, "seg": si, "seq": qi,
                    "lat": _float(pt.get("lat")), "lon": _float(pt.get("lon")),
                    "ele": _float(ele[0].text) if ele else None,
                    "time": ((tm[0].text or "").strip() or None) if tm else None,
                })
    return {"valid": True, "reason": None, "points": points}


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``track_id, valid, reason, points`` for batches of ``track_id, content``, a few files at a time."""
    for batch in batches:
        schema = pa.schema([batch.schema.field("track_id"), ("valid", pa.bool_()), ("reason", pa.string()), ("points", pa.list_(ARROW_POINT))])
        for start in range(0, batch.num_rows, FILES_AT_ONCE):
            files = batch.slice(start, FILES_AT_ONCE).to_pylist()
            rows = [{"track_id": f["track_id"], **parse_gpx_text(f["content"])} for f in files]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def latest_uploads(gpx_uploads: DataFrame) -> DataFrame:
    """Each track's latest upload."""
    latest = F.max_by(F.struct("uploaded_at", "file_name", "content"), F.col("uploaded_at"))
    return gpx_uploads.groupBy("track_id").agg(latest.alias("u")).select("track_id", "u.*")


def parse_uploads(gpx_uploads: DataFrame) -> DataFrame:
    """``track_id, valid, reason, points`` for each track's latest upload."""
    ship_package()
    tasks = max(1, math.ceil(gpx_uploads.count() / FILES_PER_TASK))
    latest = latest_uploads(gpx_uploads.repartition(tasks, "track_id")).select("track_id", "content")
    columns = [latest.schema["track_id"], T.StructField("valid", T.BooleanType()), T.StructField("reason", T.StringType()),
               T.StructField("points", T.ArrayType(POINT_TYPE))]
    return latest.mapInArrow(_parse_files, T.StructType(columns))


def read_tracks(gpx_uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(track_points, invalid_uploads) from the upload table.

    The parsed uploads are materialised once, so each file is parsed once
    however many times the points are used downstream.
    """
    parsed = cut_lineage(parse_uploads(gpx_uploads))
    points = parsed.filter("valid").select("track_id", F.explode("points").alias("p")).select(
        "track_id", "p.trk", "p.seg", "p.seq", "p.lat", "p.lon", "p.ele",
        F.col("p.time").try_cast("timestamp").alias("time"))
    invalid = parsed.filter(~F.col("valid")).select("track_id", "reason")
    return points, invalid


def read_gpx_files(spark, path: str) -> DataFrame:
    """A folder of ``.gpx`` files as an upload table (file name as track id)."""
    files = spark.read.text(path, wholetext=True).withColumn("file_name", F.input_file_name())
    return files.select(
        F.regexp_extract("file_name", r"([^/]+?)(\.gpx)?$", 1).alias("track_id"),
        F.current_timestamp().alias("uploaded_at"),
        "file_name",
        F.col("value").alias("content"),
    )
