"""Bronze ingest: call the open-data services for every seed, one raw row per seed and source.

The fetch function is supplied by the caller (a factory called once per
task, so clients and sessions are created once per worker). Calls run in
executor tasks with a pause between seeds, which throttles each task; the
number of partitions bounds the concurrent load on the services. A failed
call is recorded with status -1 and its error text as the payload.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from ..session import ship_package
from .layers import BRONZE

Fetch = Callable[[str, str, float, float], tuple[int, str]]
DEFAULT_SOURCES = ("wikipedia_geosearch", "inaturalist", "gbif")


def ingest_raw(seeds: DataFrame, fetch_factory: Callable[[], Fetch], run_ts: str,
               sources: Sequence[str] = DEFAULT_SOURCES, pause_s: float = 1.0,
               partitions: int | None = None) -> DataFrame:
    """Bronze rows ``place, lat, lon, source, status, payload, ingested_at`` for every seed.

    The result is computed by remote calls, so write or checkpoint it before
    using it twice.
    """
    ship_package()
    srcs = list(sources)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = fetch_factory()
        first = True
        for b in batches:
            rows = []
            for place, lat, lon in zip(b["place"], b["lat"], b["lon"]):
                if not first and pause_s > 0:
                    time.sleep(pause_s)
                first = False
                for src in srcs:
                    try:
                        status, payload = fetch(src, place, float(lat), float(lon))
                    except Exception as exc:  # recorded as a failed call, as the service gave no answer
                        status, payload = -1, f"{type(exc).__name__}: {exc}"
                    rows.append((place, float(lat), float(lon), src, int(status), payload, run_ts))
            yield pd.DataFrame(rows, columns=BRONZE.fieldNames())

    s = seeds.select("place", "lat", "lon")
    if partitions:
        s = s.repartition(partitions)
    return s.mapInPandas(run, BRONZE)
