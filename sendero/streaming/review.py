"""Review decisions from the stream: a per-plan status table and chained audit events.

Each micro-batch (1) turns decisions not seen before into audit events chained
after each workspace's current head and appends those, (2) recomputes the status
of the plans it touched and rewrites their bucket partitions of the status table,
and (3) appends the decisions to a log that is partitioned by plan bucket, so a
batch reads only the buckets it touches. Event ids
are derived from the message itself, so a redelivered decision is
recognised and adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.audit import AUDIT_COLUMNS, chain_pending
from ..sources.layers import append_new, ensure_tables, read_layer
from ..session import cut_lineage
from .common import bucket, read_batches, read_stream, run_available
from .stages import CLEAN

DECISION = T.StructType([T.StructField("decision", T.StringType()), T.StructField("note", T.StringType())])
LOG = T.StructType([
    T.StructField("event_id", T.StringType()), T.StructField("plan_id", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("value", T.StringType()),
    T.StructField("decision", T.StringType()), T.StructField("note", T.StringType()),
])
LOG_STORED = T.StructType(LOG.fields + [T.StructField("bucket", T.IntegerType())])
FINAL = {"approve": "approved", "reject": "rejected"}
DEFAULT_CHAIN = "stream"


def decision_events(clean: DataFrame) -> DataFrame:
    """hitl_decision messages with a message-derived event id."""
    d = clean.filter(F.col("stage") == "hitl_decision")
    v = F.from_json("value", DECISION)
    eid = F.sha2(F.concat_ws("\u0001", F.col("plan_id"), F.col("value"), F.col("ts").cast("string")), 256)
    return d.select(eid.alias("event_id"), "plan_id", "ts", "value",
                    v["decision"].alias("decision"), v["note"].alias("note"))


def review_status(log: DataFrame) -> DataFrame:
    """Final status per plan from its distinct decision events."""
    one = log.dropDuplicates(["event_id"])
    final = one.filter(F.col("decision").isin(*FINAL))
    last = F.max_by(F.struct("decision", "ts"), F.struct("ts", "value"))
    status = F.create_map(*[F.lit(x) for kv in FINAL.items() for x in kv])
    counts = one.groupBy("plan_id").agg(F.count(F.lit(1)).alias("decisions"))
    fin = final.groupBy("plan_id").agg(last.alias("l"))
    return counts.join(fin, "plan_id", "left").select(
        "plan_id", F.coalesce(F.try_element_at(status, F.col("l.decision")), F.lit("draft")).alias("status"),
        F.col("l.ts").alias("decided_at"), F.col("decisions").cast("long").alias("decisions"))


def as_audit_events(new: DataFrame, plan_chains: DataFrame) -> DataFrame:
    """Pending audit rows (no hash yet) for new decisions, in each plan's workspace chain."""
    utc_wall = F.to_utc_timestamp(F.col("ts"), F.current_timezone())  # rendered below as UTC wall time
    ts_text = F.concat(F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
    payload = F.to_json(F.struct(F.coalesce(F.col("note"), F.lit("")).alias("note")))
    return new.join(plan_chains, "plan_id", "left").select(
        F.coalesce(F.col("chain_id"), F.lit(DEFAULT_CHAIN)).alias("chain_id"), "event_id",
        ts_text.alias("ts"), F.lit("reviewer").alias("actor"),
        F.coalesce(F.col("decision"), F.lit("")).alias("action"), "plan_id", payload.alias("payload"),
        F.lit(None).cast("string").alias("prev_hash"), F.lit(None).cast("string").alias("hash"))


def review_status_stream(spark: SparkSession, clean_dir: str, audit_log: DataFrame, out: str,
                         buckets: int = 16) -> None:
    """Stream job maintaining ``status`` and appending chained decisions to ``audit``."""
    ensure_tables(spark, out, ("audit",))
    log_dir, status_dir = os.path.join(out, "decisions"), os.path.join(out, "status")
    plan_chains = audit_log.groupBy("plan_id").agg(F.min("chain_id").alias("chain_id"))
    decisions = decision_events(read_stream(spark, clean_dir, CLEAN))  # however late; the log tells repeats

    def sink(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.dropDuplicates(["event_id"]).withColumn("bucket", bucket("plan_id", buckets))
        # at most ``buckets`` small integers: the plan buckets this batch touches
        hit = [r.bucket for r in keyed.select("bucket").distinct().collect()]
        if not hit:
            return

        def log_of_hit():
            return read_batches(spark, log_dir, LOG_STORED).filter(F.col("bucket").isin(hit))

        new = cut_lineage(keyed.join(log_of_hit().select("event_id"), "event_id", "left_anti"))
        if new.isEmpty():
            return
        # The log is written last: a batch that stopped on the way is taken as new again, and its
        # audit events and status rows, found in place, change nothing.
        stored = read_layer(spark, out, "audit").select(*AUDIT_COLUMNS)
        pending = as_audit_events(new.drop("bucket"), plan_chains)
        hashed = audit_log.select(*AUDIT_COLUMNS).filter(F.col("hash").isNotNull())
        append_new(cut_lineage(chain_pending(hashed.unionByName(pending), stored)), out, "audit", ["event_id"])
        fields = LOG.fieldNames()
        fresh = review_status(log_of_hit().select(*fields).unionByName(new.select(*fields)))
        fresh = cut_lineage(fresh.withColumn("bucket", bucket("plan_id", buckets)))
        fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket") \
            .parquet(status_dir)
        new.write.mode("append").partitionBy("bucket").parquet(log_dir)

    run_available(decisions.writeStream.foreachBatch(sink), os.path.join(out, "_checkpoint"))


def read_status(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "status")).drop("bucket")
