"""Request fields from users' own descriptions of their outings, read by language models.

Each description goes through a ladder of models until one gives a reply that can be read. A model's
word is not enough: a place counts only if its name stands in the description, and activities, days and
times only in the form asked for. Anything else is an empty field, so nothing is invented.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_clock, parse_iso_date, utc_date
from ..functions.text import is_blank
from ..session import cut_lineage
from .inference import complete_prompts
from .intake import ACTIVITIES, POINT_FIELDS, REPLY_FIELDS, geocode, read_replies

EXTRACTION_TASK = (
    "Read the outing described in the message's text, in whatever language, and answer with one JSON object and nothing else. "
    f"Its keys, all with text values: {', '.join(REPLY_FIELDS)}. activity_type is one of {', '.join(ACTIVITIES)}. "
    "departure_origin is where the group sets off. Copy place names as written. activity_date is YYYY-MM-DD; the message's day is today, "
    "and days in digits put the day before the month. Times are HH:MM in 24 hours. other_characteristics holds further wishes. "
    "Leave empty what the text does not say.")


def readable_reply(reply: str) -> bool:
    """Whether a reply is one JSON object, with or without a code fence."""
    text = reply.strip().removeprefix("```json").removeprefix("```").removesuffix("```").strip()
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def _stated(field: str, value: Column, text: Column) -> Column:
    """The value if it is in order, else an empty text."""
    def bare(c: Column) -> Column:
        return F.lower(F.regexp_replace(c, r"[\s\p{Z}]+", ""))

    if field in POINT_FIELDS:
        good = F.contains(bare(text), bare(value))
    elif field == "activity_type":
        good = value.isin(*ACTIVITIES)
    elif field == "activity_date":
        good = parse_iso_date(value).isNotNull()
    elif field in ("start_time", "end_time"):
        good = parse_clock(value).isNotNull() & (F.length(value) == 5)
    else:
        good = value.isNotNull()
    return F.when(F.coalesce(good, F.lit(False)), value).otherwise(F.lit(""))


def freetext_intake(intake_texts: DataFrame, gazetteer: DataFrame,
                    providers: Sequence[Callable]) -> tuple[DataFrame, DataFrame]:
    """The fields of each description with the position of its start, and the descriptions that no model could read.

    Equal texts of one day are read once. Blank texts are not sent to any model.
    """
    rows = intake_texts.dropDuplicates(["plan_id", "submitted_at"]).select("plan_id", "submitted_at", "text")
    day = utc_date(F.col("submitted_at")).cast("string")
    asked = rows.filter(~is_blank(F.col("text"))).withColumn("system", F.lit(EXTRACTION_TASK)).withColumn(
        "prompt", F.to_json(F.struct(day.alias("day"), "text")))
    answered = complete_prompts(asked, providers, readable=readable_reply)
    answered = cut_lineage(answered.select("plan_id", "submitted_at", "text", "provider",
                                           F.when(F.col("provider").isNotNull(), F.col("completion")).alias("reply")))
    replies = read_replies(answered)
    fields = replies.select("plan_id", "submitted_at", *(_stated(f, F.col(f), F.col("text")).alias(f) for f in REPLY_FIELDS))
    whole = rows.drop("text").join(fields, ["plan_id", "submitted_at"], "left").fillna("", list(REPLY_FIELDS))
    places = geocode(whole.select(F.col("activity_start").alias("name")), gazetteer)
    places = places.select(F.col("name").alias("activity_start"), F.col("lat").alias("start_lat"), F.col("lon").alias("start_lon"))
    found = whole.join(places, "activity_start", "left").fillna(0.0, ["start_lat", "start_lon"])
    unread = replies.filter(~F.col("parsed")).select("plan_id", "submitted_at", "text")
    return found.select("plan_id", "submitted_at", *REPLY_FIELDS, "start_lat", "start_lon"), unread
