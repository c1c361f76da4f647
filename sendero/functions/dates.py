"""Session-time-zone independent date and time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def iso_instant(text: Column) -> Column:
    """An ISO-8601 text with an explicit offset read as an instant."""
    return text.try_cast("timestamp")


def parse_iso_date(text: Column) -> Column:
    """A strict ``YYYY-MM-DD`` text as a date; anything else gives null."""
    ok = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def parse_clock(text: Column) -> Column:
    """``HH:MM`` or ``HH:MM:SS`` as seconds since midnight; anything else gives null."""
    m = r"^([01][0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?$"
    h = F.regexp_extract(text, m, 1).cast("int")
    mi = F.regexp_extract(text, m, 2).cast("int")
    s = F.coalesce(F.nullif(F.regexp_extract(text, m, 4), F.lit("")).cast("int"), F.lit(0))
    return F.when(text.rlike(m), h * 3600 + mi * 60 + s)


def monday_of(d: Column) -> Column:
    """The Monday on or before ``d``."""
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))
