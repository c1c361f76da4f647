"""Web archives: writing WARC records, reading them back, and one ordered index of all captures.

Pages whose payload was seen before are written as revisits that refer to the first page,
so each payload is stored once. Spark's text writer puts the records into gzip files, which
makes the files appear whole or not at all, on any file system, whichever executor is lost.

Each archive read back gives a run of captures sorted by URL key, time and record. Runs are
dealt to ranges of that order, and each range merges its runs with a loser tree, so the
captures of one address follow each other in time across all archives.

Null payloads are empty and null addresses sort first. Page ids must be unique; a repeated
row repeats its captures. An empty table gives an empty index.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, scratch_path, ship_package

LEAST_REVISIT_BYTES = 100
ARCHIVE_RECORDS = 4096
RANGE_CAPTURES = 16384
END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_SCHEMA = ("url_key string, captured_at string, record long, url string, record_type string, payload_bytes long, "
                  "payload_digest string, refers_to long, archive string, archive_offset long")
ORDER = ["url_key", "captured_at", "record"]


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add ``digest``, ``bytes`` and ``refers_to``, the smallest page with the same payload if it is another one."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    slim = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("bytes"))
    large = cut_lineage(slim.filter(F.col("bytes") >= LEAST_REVISIT_BYTES))
    firsts = cut_lineage(large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
                         .filter("n > 1").select("digest", "refers_to"))
    again = large.select("page_id", "digest").join(firsts, "digest").filter("page_id <> refers_to").select("page_id", "refers_to")
    return (pages.withColumn("digest", F.sha2(payload, 256)).withColumn("bytes", F.octet_length(payload).cast("long"))
            .join(again.distinct(), "page_id", "left"))


def record_text(captured_at: str) -> Column:
    """One WARC record: headers, the stored HTTP headers and, for a response, the payload."""
    def header(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(END))

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK" + END), header("Content-Type", "text/html; charset=utf-8"),
                    header("Content-Length", F.col("bytes").cast("string")), F.lit(END))
    body = F.when(revisit, F.lit("")).otherwise(F.coalesce("html", F.lit("")))
    length = F.octet_length(http) + F.octet_length(body)
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")
    return F.concat(
        F.lit("WARC/1.1" + END), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        header("WARC-Date", captured_at), F.when(url != "", header("WARC-Target-URI", url)).otherwise(""),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(header("WARC-Profile", REVISIT_PROFILE), header(
            "WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))))).otherwise(""),
        header("Content-Type", "application/http; msgtype=response"), header("Content-Length", length.cast("string")),
        F.lit(END), http, body)


def write_archives(pages: DataFrame, path: str, captured_at: str, archive_records: int = ARCHIVE_RECORDS) -> None:
    """Write ``page_id, url, html`` rows as gzip WARC files of at most ``archive_records`` records."""
    records = with_revisits(pages.select("page_id", "url", "html")).select(record_text(captured_at).alias("value"))
    records.write.option("maxRecordsPerFile", archive_records).text(path, compression="gzip", lineSep=END + END)


def url_key(url: str) -> str:
    """Host labels from the last to the first, then the path, so that a site's addresses sort together."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){(parts.path or '/').lower()}{query.lower()}"


def read_records(stream: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of each record, by the lengths that the headers state."""
    at = 0
    while line := stream.readline():
        offset, headers = at, {}
        at += len(line)
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {offset}")
        while (line := stream.readline()).strip():
            at += len(line)
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.lower()] = value.strip()
        length = int(headers["content-length"])
        at += len(line) + length
        yield offset, headers, stream.read(length)


def _number(urn: str) -> int:
    return int(urn.strip("<>").rpartition(":")[2])


def _capture(archive: str, offset: int, headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    url, kind = headers.get("warc-target-uri", ""), headers["warc-type"]
    if kind == "revisit":
        size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
        digest, refers_to = headers["warc-payload-digest"].partition(":")[2], _number(headers["warc-refers-to"])
    else:
        size, digest, refers_to = len(payload), hashlib.sha256(payload).hexdigest(), None
    return (url_key(url) if url else "", headers["warc-date"], _number(headers["warc-record-id"]), url, kind, size, digest,
            refers_to, archive, offset)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


_ARROW = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (c.split() for c in CAPTURE_SCHEMA.split(", "))])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The captures of each archive, sorted."""
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                rows = sorted(_capture(path.as_py(), *record) for record in read_records(stream))
            if rows:
                yield _table(rows, _ARROW)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Sorted runs of captures, one for each archive under ``path``, written to the shared folder."""
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return cut_lineage(files.select("path", "content").mapInArrow(_runs, CAPTURE_SCHEMA))


def merge_runs(runs: list[list]) -> Iterator[tuple[int, int]]:
    """Run and position of each entry in the joint order of sorted runs.

    Every inner node of the tree remembers the run that lost there, so the next smallest
    entry takes one comparison a level, along the path of the run that won last.
    """
    k = len(runs)
    at, lost = [0] * k, [-1] * k

    def head(run: int) -> tuple:
        return (0, runs[run][at[run]], run) if at[run] < len(runs[run]) else (1, run)

    heads, winner = [head(run) for run in range(k)], 0
    for run in range(k):
        winner, node = run, (run + k) // 2
        while node:
            if lost[node] < 0:  # the first to arrive waits for the other side
                lost[node] = winner
                break
            if heads[lost[node]] < heads[winner]:
                lost[node], winner = winner, lost[node]
            node //= 2
    while k and heads[winner][0] == 0:
        yield winner, at[winner]
        at[winner] += 1
        heads[winner] = head(winner)
        node = (winner + k) // 2
        while node:
            if heads[lost[node]] < heads[winner]:
                lost[node], winner = winner, lost[node]
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge what arrives in one range. Rows of one archive arrive in order, so a run ends where order breaks."""
    table = pa.Table.from_batches(batches, schema=_ARROW).combine_chunks()
    keys = list(zip(*(table[c].to_pylist() for c in ORDER)))
    cuts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
    runs = [keys[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]
    yield from table.take(pa.array([cuts[run] + place for run, place in merge_runs(runs)], pa.int64())).to_batches(8192)


def capture_history(captures: DataFrame, range_captures: int = RANGE_CAPTURES) -> DataFrame:
    """All captures in the order of URL key, time and record; ``position`` grows along it."""
    ranges = max(1, -(-captures.count() // range_captures))
    merged = captures.repartitionByRange(ranges, *ORDER).mapInArrow(_merge, CAPTURE_SCHEMA)
    return merged.withColumn("position", F.monotonically_increasing_id())


def archive_pages(pages: DataFrame, captured_at: str, path: str | None = None) -> DataFrame:
    """Write pages to archives, read those back, and return the ordered index of their captures."""
    path = path or scratch_path(pages.sparkSession, "archives")
    write_archives(pages, path, captured_at)
    return capture_history(read_captures(pages.sparkSession, path))
