"""Recorded service calls: pick each plan's latest usable response per service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARK = "~end of text~"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def valid_json(payload: Column) -> Column:
    """Whether a text is one JSON value and nothing else.

    The parser stops after the first value, so the text is put into a list before a mark:
    only if the mark is the second item did the text end where its first value does.
    """
    items = F.from_json(F.concat(F.lit("["), payload, F.lit(f', "{_MARK}"]')), "array<string>", _STRICT)
    return F.coalesce((F.size(items) == 2) & (F.get(items, 1) == _MARK), F.lit(False))


def json_object(payload: Column) -> Column:
    """Whether a text is one JSON object and nothing else."""
    return valid_json(payload) & payload.rlike(r"^[ \t\r\n]*\{")


def latest_usable(responses: DataFrame, extra: Column | None = None, keep=("payload",),
                  by=("plan_id",)) -> DataFrame:
    """Per key, the latest ``fetched_at`` row with status 200, valid JSON and ``extra``.

    Rows equal in plan, service and fetch time are copies, so the latest row
    is well defined; ``max_by`` keeps it with a partial aggregation before
    the shuffle, so a plan with many retries costs no more than one row.
    """
    ok = (F.col("status") == 200) & valid_json(F.col("payload"))
    if extra is not None:
        ok = ok & F.coalesce(extra, F.lit(False))
    cols = list(keep)
    latest = F.max_by(F.struct(*cols), F.col("fetched_at"))
    return (responses.filter(ok).groupBy(*by).agg(latest.alias("_r"))
            .select(*by, *[F.col(f"_r.{c}").alias(c) for c in cols]))
