"""The stage-event stream: cleaning, readiness of plan inputs, windowed counts, latency.

Messages arrive as ``(topic, value, ts)`` with topic
``outings/plan/<plan_id>/<stage>``. Redeliveries are identical rows; the
event-time watermark (default six hours) bounds the state that dedupe,
first-arrival tracking and window counts keep.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ..plans.responses import json_object
from ..session import cut_lineage, ship_package
from .common import read_batches, read_stream, run_available, write_batch

# Stages the planning service publishes, in pipeline order.
STAGES = ("route", "weather", "access", "culture", "transport", "transport_error", "recommend",
          "recommend_error", "compose_warning", "compose", "hitl_decision")
RAW = T.StructType([T.StructField("topic", T.StringType()), T.StructField("value", T.StringType()),
                    T.StructField("ts", T.TimestampType())])
CLEAN = T.StructType([T.StructField("plan_id", T.StringType()), T.StructField("stage", T.StringType()),
                      T.StructField("ts", T.TimestampType()), T.StructField("value", T.StringType())])
QUARANTINE = T.StructType(RAW.fields + [T.StructField("reason", T.StringType())])
LATE = "6 hours"


def parse_topic(df: DataFrame) -> DataFrame:
    """Adds ``plan_id, stage`` and ``reason`` (null for a valid message)."""
    parts = F.split(F.col("topic"), "/", -1)
    shape_ok = (F.size(parts) == 4) & (F.get(parts, 0) == "outings") & (F.get(parts, 1) == "plan")
    reason = (F.when(~F.coalesce(shape_ok, F.lit(False)), F.lit("bad_topic"))
              .when(F.get(parts, 2) == "", F.lit("empty_plan_id"))
              .when(~F.get(parts, 3).isin(*STAGES), F.lit("unknown_stage"))
              .when(~F.coalesce(json_object(F.col("value")), F.lit(False)), F.lit("bad_value")))
    return df.select("topic", "value", "ts", F.get(parts, 2).alias("plan_id"),
                     F.get(parts, 3).alias("stage"), reason.alias("reason"))


def clean_events(stage_events: DataFrame) -> DataFrame:
    """Batch form: one row per distinct valid message."""
    p = parse_topic(stage_events.dropDuplicates(["topic", "value", "ts"]))
    return p.filter(F.col("reason").isNull()).select("plan_id", "stage", "ts", "value")


def _unseen(batch: DataFrame, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows of a batch that no earlier batch wrote, looked up in the stored rows of the batch's own days."""
    days = [r.day for r in batch.select("day").distinct().collect()]
    if not days:
        return batch
    stored = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("day", T.StringType())])
    known = read_batches(batch.sparkSession, path, stored).filter(F.col("day").isin(days) & (F.col("batch_id") != batch_id))
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in ("day", *schema.fieldNames())]
    return batch.alias("new").join(known.alias("old"), same, "left_anti")


def stage_events_clean_stream(spark: SparkSession, source: str, out: str) -> None:
    """Stream job: drop redeliveries, split valid and quarantined rows, write both.

    A message may arrive any time late. Redeliveries are recognised in the stored rows of
    the same day, so nothing is kept in memory between batches and no late message is lost.
    Each micro-batch is written under its batch id, so a batch replayed after a failure
    overwrites its own output and restarts neither lose nor repeat rows.
    """
    parsed = parse_topic(read_stream(spark, source, RAW))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = cut_lineage(batch.dropDuplicates(["topic", "value", "ts"])
                           .withColumn("day", F.coalesce(F.date_format("ts", "yyyyMMdd"), F.lit("none"))))
        for name, schema, part in (("clean", CLEAN, F.col("reason").isNull()), ("quarantine", QUARANTINE, F.col("reason").isNotNull())):
            path = os.path.join(out, name)
            new = _unseen(rows.filter(part).select("day", *schema.fieldNames()), path, schema, batch_id)
            write_batch(new, path, batch_id, "day")

    run_available(parsed.writeStream.foreachBatch(sink), os.path.join(out, "_checkpoint"))


def read_clean(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, os.path.join(out, "clean"), CLEAN).select(*CLEAN.fieldNames())


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, os.path.join(out, "quarantine"), QUARANTINE).select(*QUARANTINE.fieldNames())


READY_STAGES = ("route", "weather", "recommend", "access", "culture")
READY = T.StructType([T.StructField("plan_id", T.StringType()), T.StructField("route_weather_at", T.TimestampType()),
                      T.StructField("draft_inputs_at", T.TimestampType()), T.StructField("version", T.LongType())])
_STEPS = (("route", "weather"), ("recommend", "access", "culture"))
_UNSEEN = (1 << 63) - 1


def readiness(firsts: DataFrame, within_s: int = 600) -> DataFrame:
    """Per plan, when the recommendation inputs and the draft inputs were all present."""
    f = firsts.groupBy("plan_id").agg(*[
        F.min(F.when(F.col("stage") == s, F.col("first_ts"))).alias(s) for s in READY_STAGES])

    def ready(cols):
        ts = [F.col(c) for c in cols]
        span = F.unix_micros(F.greatest(*ts)) - F.unix_micros(F.least(*ts))
        ok = F.lit(True)
        for t in ts:
            ok = ok & t.isNotNull()
        return F.when(ok & (span <= within_s * 1_000_000), F.greatest(*ts))

    out = f.select("plan_id", ready(["route", "weather"]).alias("route_weather_at"),
                   ready(["recommend", "access", "culture"]).alias("draft_inputs_at"))
    return out.filter(F.col("route_weather_at").isNotNull() | F.col("draft_inputs_at").isNotNull())


def _ready_at(firsts: dict[str, int], within_us: int) -> list[int | None]:
    """For each step, when the last of its inputs came, if all came close enough together."""
    times = [[firsts[stage] for stage in step] for step in _STEPS]
    return [max(t) if max(t) < _UNSEEN and max(t) - min(t) <= within_us else None for t in times]


def _follow_plan(within_us: int) -> Callable[[tuple, Iterator[pd.DataFrame], Any], Iterator[pd.DataFrame]]:
    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: Any) -> Iterator[pd.DataFrame]:
        """Keep the first time of each stage of one plan; give a row only when its readiness changes."""
        *known, version = state.get if state.exists else (*[_UNSEEN] * len(READY_STAGES), 0)
        firsts = dict(zip(READY_STAGES, known))
        before = _ready_at(firsts, within_us)
        for frame in frames:
            for stage, time in frame.groupby("stage")["at_us"].min().items():
                firsts[stage] = min(firsts[stage], int(time))
        now = _ready_at(firsts, within_us)
        version += now != before
        state.update((*firsts.values(), version))
        if now != before:
            yield pd.DataFrame({"plan_id": [key[0]], "route_weather_us": pd.array(now[:1], "Int64"),
                                "draft_inputs_us": pd.array(now[1:], "Int64"), "version": [version]})
    return follow


def join_stages_stream(spark: SparkSession, clean_dir: str, out: str, within_s: int = 600) -> None:
    """Stream job: tell when the inputs of each plan's recommendation and draft are all there.

    The state store holds one time for each of five stages of a plan, however many messages come, so no batch
    reads earlier ones. A first message counts for good, so late ones may still change a plan's row. Rows are only
    added, each with its version.
    """
    ship_package()
    clean = read_stream(spark, clean_dir, CLEAN).filter(F.col("stage").isin(*READY_STAGES) & F.col("ts").isNotNull())
    state = ", ".join(f"{stage} long" for stage in (*READY_STAGES, "version"))
    ready = clean.select("plan_id", "stage", F.unix_micros("ts").alias("at_us")).groupBy("plan_id").applyInPandasWithState(
        _follow_plan(within_s * 1_000_000), "plan_id string, route_weather_us long, draft_inputs_us long, version long",
        state, "update", GroupStateTimeout.NoTimeout)
    rows = ready.select("plan_id", F.timestamp_micros("route_weather_us").alias("route_weather_at"),
                        F.timestamp_micros("draft_inputs_us").alias("draft_inputs_at"), "version")
    run_available(rows.writeStream.outputMode("update").foreachBatch(
        lambda batch, i: write_batch(batch, os.path.join(out, "ready"), i)), os.path.join(out, "_checkpoint"))


def read_ready(spark: SparkSession, out: str) -> DataFrame:
    """The newest row of each plan that has a step with all inputs."""
    rows = read_batches(spark, os.path.join(out, "ready"), READY)
    times = READY.fieldNames()[1:3]
    newest = rows.groupBy("plan_id").agg(F.max_by(F.struct(*times), "version").alias("r")).select("plan_id", "r.*")
    return newest.filter(F.coalesce(*times).isNotNull())


def stage_counts_stream(spark: SparkSession, clean_dir: str, out: str, late: str = LATE) -> None:
    """Stream job: per ten-minute window, stage and plan, message counts, emitted once closed."""
    clean = read_stream(spark, clean_dir, CLEAN)
    counts = (clean.withWatermark("ts", late)
              .groupBy(F.window("ts", "10 minutes"), "stage", "plan_id").agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("window.start").alias("window_start"), "stage", "plan_id", "n"))
    run_available(counts.writeStream.outputMode("append").foreachBatch(
        lambda b, i: write_batch(b, os.path.join(out, "windows"), i)), os.path.join(out, "_checkpoint"))


WINDOW_ROWS = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("stage", T.StringType()),
                            T.StructField("plan_id", T.StringType()), T.StructField("n", T.LongType())])


def window_rows(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.window("ts", "10 minutes").start.alias("window_start"), "stage", "plan_id").agg(
        F.count(F.lit(1)).alias("n"))


def stage_counts(emitted: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Windows, stages, events and plans from the emitted rows.

    With ``clean`` given, windows still open when the input ended are added
    from the clean table (an end-of-input flush).
    """
    rows = emitted
    if clean is not None:
        keys = ["window_start", "stage", "plan_id"]
        rows = rows.unionByName(window_rows(clean).join(emitted.select(*keys), keys, "left_anti"))
    return rows.groupBy("window_start", "stage").agg(
        F.sum("n").cast("long").alias("events"), F.countDistinct("plan_id").alias("plans"))


def stage_latency_by_plan(clean: DataFrame) -> DataFrame:
    """Planning time per plan, stages seen and failed or warned stages."""
    e = clean.filter(F.col("stage") != "hitl_decision")
    problem = F.col("stage").endswith("_error") | F.col("stage").endswith("_warning")
    msg = F.struct("stage", "ts", "value")
    out = e.groupBy("plan_id").agg(
        F.min("ts").alias("first_at"),
        F.min(F.when(F.col("stage") == "compose", F.col("ts"))).alias("compose_at"),
        F.countDistinct("stage").cast("int").alias("stages"),
        F.countDistinct(F.when(problem, msg)).cast("int").alias("problems"))
    secs = (F.unix_micros("compose_at") - F.unix_micros("first_at")) / 1e6
    return out.select("plan_id", "first_at", "compose_at", secs.alias("seconds"), "stages", "problems")
