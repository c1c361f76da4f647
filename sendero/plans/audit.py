"""Hash-chained audit log: canonical bodies, heads, appends, verification, order.

Each workspace (``chain_id``) has its own chain: ``hash = sha256(prev_hash +
body)`` where ``body`` is the canonical JSON of the event. Chains are
independent, so many chains are processed in parallel; within one chain the
append is a running fold, streamed in order through one task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.canonical_json import canonical_body, chain_hash, export_line
from ..functions.dates import iso_instant, utc_date
from ..session import cut_lineage, ship_package

AUDIT_COLUMNS = ("chain_id", "event_id", "ts", "actor", "action", "plan_id", "payload", "prev_hash", "hash")
# Steps that the trail of an approved plan must hold, each with who records it.
EVIDENCE_STEPS = (("submit_inputs", "user"), ("draft_ready", "system"), ("approve", "reviewer"), ("pdf_generated", "system"))
# Review decisions a reviewer can record, in the order the app offers them.
DECISIONS = ("approve", "modify", "regenerate_section", "save_draft", "reject",
             "acknowledge", "share", "schedule_reminder")
FINAL_DECISIONS = {"approve": "approved", "reject": "rejected"}


def body_of(df: DataFrame) -> Column:
    return canonical_body(F.col("action"), F.col("actor"), F.col("event_id"), F.col("payload"),
                          F.col("plan_id"), F.col("ts"))


def hashed_rows(audit: DataFrame) -> DataFrame:
    """Distinct rows that carry a hash."""
    return audit.filter(F.col("hash").isNotNull()).select(*AUDIT_COLUMNS).distinct()


def event_canonical_body(audit: DataFrame) -> DataFrame:
    """The canonical text each event's hash covers, and its own SHA-256."""
    rows = audit.select(*AUDIT_COLUMNS).distinct()
    return rows.select("event_id", "chain_id", body_of(rows).alias("body")).withColumn(
        "body_sha256", F.sha2(F.col("body"), 256))


def chain_head(audit: DataFrame) -> DataFrame:
    """Per chain: the hashed row with the latest instant (ties: greatest event id)."""
    chains = audit.select("chain_id").distinct()
    h = audit.filter(F.col("hash").isNotNull()).withColumn("_t", iso_instant(F.col("ts")))
    latest = F.max_by(F.struct("event_id", "_t", "hash"), F.struct("_t", "event_id"))
    heads = h.groupBy("chain_id").agg(latest.alias("h"))
    return chains.join(heads, "chain_id", "left").select(
        "chain_id", F.col("h.event_id").alias("head_event_id"), F.col("h._t").alias("head_ts"),
        F.coalesce(F.col("h.hash"), F.lit("")).alias("head_hash"))


_CHAINED = T.StructType([T.StructField(c, T.StringType()) for c in AUDIT_COLUMNS])


def _fold_chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Running hash over rows sorted by chain, instant and event id."""
    chain, last = None, None
    for b in batches:
        prevs, hashes = [], []
        for c, head, body in zip(b["chain_id"], b["head_hash"], b["body"]):
            prev = head if c != chain else last
            h = hashlib.sha256((prev + body).encode("utf-8")).hexdigest()
            prevs.append(prev)
            hashes.append(h)
            chain, last = c, h
        out = b[[c for c in AUDIT_COLUMNS if c not in ("prev_hash", "hash")]].copy()
        out["prev_hash"] = prevs
        out["hash"] = hashes
        yield out[list(AUDIT_COLUMNS)]


def appended_tips(stored: DataFrame) -> DataFrame:
    """Last row of each chain in the rows that earlier appends stored: no other row links to it."""
    linked = stored.select("chain_id", F.col("prev_hash").alias("hash")).distinct()
    tips = stored.join(linked, ["chain_id", "hash"], "left_anti")
    return tips.groupBy("chain_id").agg(F.max("hash").alias("tip"))


def chain_pending(audit: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Hash the not-yet-chained events of each chain after its current head.

    ``stored`` holds what earlier appends added to the log. A chain goes on after its last
    stored row, whatever the times of later events, and events stored already are left out.
    """
    ship_package()
    pending = audit.filter(F.col("hash").isNull()).groupBy("event_id").agg(
        F.min(F.struct(*[c for c in AUDIT_COLUMNS if c not in ("event_id", "prev_hash", "hash")])).alias("r")
    ).select("event_id", "r.*")
    heads = chain_head(audit).select("chain_id", "head_hash")
    if stored is not None:
        pending = pending.join(stored.select("event_id"), "event_id", "left_anti")
        heads = heads.join(appended_tips(stored), "chain_id", "left").select(
            "chain_id", F.coalesce("tip", "head_hash").alias("head_hash"))
    rows = pending.join(heads, "chain_id", "left").withColumn(
        "head_hash", F.coalesce(F.col("head_hash"), F.lit("")))
    rows = rows.withColumn("body", body_of(rows)).withColumn("_t", iso_instant(F.col("ts")))
    ordered = rows.repartition("chain_id").sortWithinPartitions("chain_id", "_t", "event_id")
    cols = ["chain_id", "event_id", "ts", "actor", "action", "plan_id", "payload", "head_hash", "body"]
    return ordered.select(*cols).mapInPandas(_fold_chain, _CHAINED)


def append_audit(chained: DataFrame, store: str) -> DataFrame:
    """Append chained rows to the audit layer by column name; events already there are skipped."""
    from ..sources.layers import append_new, read_layer
    append_new(chained.select(*AUDIT_COLUMNS), store, "audit", ["event_id"])
    return read_layer(chained.sparkSession, store, "audit")


def audit_chain_verify(audit: DataFrame) -> DataFrame:
    """Findings per hashed row: altered, broken_link, fork, duplicate_id."""
    rows = hashed_rows(audit)
    rows = rows.withColumn("_rid", F.sha2(F.to_json(F.struct(*AUDIT_COLUMNS)), 256))
    rows = rows.withColumn("_calc", chain_hash(F.col("prev_hash"), body_of(rows)))
    altered = rows.filter(F.col("_calc") != F.col("hash")).select("chain_id", "event_id", "hash", F.lit("altered").alias("finding"))
    hashes = rows.select("chain_id", F.col("hash").alias("prev_hash")).distinct()
    broken = rows.filter(F.col("prev_hash") != "").join(hashes, ["chain_id", "prev_hash"], "left_anti").select(
        "chain_id", "event_id", "hash", F.lit("broken_link").alias("finding"))
    forks = rows.groupBy("chain_id", "prev_hash").agg(F.countDistinct("event_id").alias("_n")).filter("_n > 1")
    fork = rows.join(forks, ["chain_id", "prev_hash"], "left_semi").select(
        "chain_id", "event_id", "hash", F.lit("fork").alias("finding"))
    dups = rows.groupBy("chain_id", "event_id").agg(F.countDistinct("_rid").alias("_n")).filter("_n > 1")
    dup = rows.join(dups, ["chain_id", "event_id"], "left_semi").select(
        "chain_id", "event_id", "hash", F.lit("duplicate_id").alias("finding"))
    return altered.unionByName(broken).unionByName(fork).unionByName(dup).distinct()


def approval_evidence(audit: DataFrame) -> DataFrame:
    """Whether each approved plan has a whole and untampered trail from submission to document.

    ``missing`` lists steps without any row, ``unsound`` those whose rows are all unhashed or have a finding.
    """
    step = F.concat_ws("/", "action", "actor")
    steps = audit.filter(step.isin(*(f"{action}/{actor}" for action, actor in EVIDENCE_STEPS)))
    findings = audit_chain_verify(audit).select("event_id", "hash", F.lit(True).alias("found")).distinct()
    sound = F.col("hash").isNotNull() & F.col("found").isNull()
    trail = steps.join(findings, ["event_id", "hash"], "left").groupBy("plan_id").agg(
        F.collect_set("action").alias("present"), F.collect_set(F.when(sound, F.col("action"))).alias("sound"))
    approved = plan_status(audit).filter(F.col("status") == "approved").select("plan_id", F.col("decided_at").alias("approved_at"))
    wanted = F.array(*(F.lit(action) for action, _ in EVIDENCE_STEPS))
    none = F.array().cast("array<string>")
    missing = F.array_except(wanted, F.coalesce("present", none))
    unsound = F.array_except(F.array_except(wanted, missing), F.coalesce("sound", none))
    return approved.join(trail, "plan_id", "left").select(
        "plan_id", "approved_at", missing.alias("missing"), unsound.alias("unsound"),
        ((F.size(missing) == 0) & (F.size(unsound) == 0)).alias("complete"))


def audit_chain_order(audit: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Root and depth of every hashed row, from hash links only (pointer jumping).

    Each round replaces a row's ancestor pointer by its ancestor's pointer
    and adds the distances, so a chain of length n needs about log2(n)
    rounds. Lineage is cut every few rounds in the shared checkpoint folder.
    """
    rows = hashed_rows(audit).withColumn("_rid", F.sha2(F.to_json(F.struct(*AUDIT_COLUMNS)), 256))
    parents = rows.groupBy("chain_id", F.col("hash").alias("prev_hash")).agg(F.min("_rid").alias("_parent"))
    nodes = rows.join(parents, ["chain_id", "prev_hash"], "left")
    is_root = (F.col("prev_hash") == "") | F.col("_parent").isNull()
    state = nodes.select(
        "_rid", "chain_id", "event_id",
        F.when(is_root, F.col("_rid")).otherwise(F.col("_parent")).alias("anc"),
        F.when(is_root, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        is_root.alias("root"))
    roots_now = state.filter("root").select(F.col("_rid").alias("anc"), F.lit(True).alias("done"))
    state = cut_lineage(state.join(roots_now, "anc", "left").withColumn(
        "done", F.coalesce(F.col("done"), F.lit(False))))
    # Depth never exceeds the size of the largest chain, so log2 of that size
    # bounds the rounds; no convergence check is needed between rounds.
    largest = state.groupBy("chain_id").count().agg(F.max("count")).first()[0] or 1
    rounds = min(max_rounds, max(1, math.ceil(math.log2(largest + 1))))
    for i in range(rounds):
        # Rows that already point at their root are settled and stay out of the
        # join, so the root never becomes one hot join key holding its chain.
        up = state.select(F.col("_rid").alias("anc"), F.col("anc").alias("anc2"),
                          F.col("dist").alias("dist2"), F.col("done").alias("anc_done"))
        moved = state.filter(~F.col("done")).join(up, "anc").select(
            "_rid", "chain_id", "event_id", F.col("anc2").alias("anc"),
            (F.col("dist") + F.col("dist2")).alias("dist"), "root", F.col("anc_done").alias("done"))
        state = state.filter(F.col("done")).unionByName(moved)
        if i % 3 == 2 or i == rounds - 1:
            # both join sides share one subplan, so exchange reuse computes each
            # round once; lineage is cut every third round
            state = cut_lineage(state)
    roots = state.filter("root").select(F.col("_rid").alias("anc"), F.col("event_id").alias("root_event_id"))
    out = state.join(roots, "anc", "left")
    best = F.min_by(F.struct("chain_id", "root_event_id", "dist"), F.struct("dist", "root_event_id", "chain_id"))
    return out.groupBy("event_id").agg(best.alias("b")).select(
        "b.chain_id", "event_id", "b.root_event_id", F.col("b.dist").alias("depth"))


def audit_jsonl_lines(audit: DataFrame) -> DataFrame:
    """``chain_id, pos, event_id, line`` in link order, payload nested."""
    rows = hashed_rows(audit)
    order = audit_chain_order(audit).select("event_id", "root_event_id", "depth")
    r = rows.join(order, "event_id", "left").withColumn("line", export_line(
        F.col("event_id"), F.col("ts"), F.col("actor"), F.col("action"), F.col("plan_id"),
        F.col("payload"), F.col("prev_hash"), F.col("hash")))
    w = Window.partitionBy("chain_id").orderBy("depth", "root_event_id", "event_id", "line")
    return r.select("chain_id", (F.row_number().over(w) - 1).cast("long").alias("pos"), "event_id", "line")


def write_jsonl(lines: DataFrame, path: str) -> None:
    """One text file per chain (``chain_id=<id>/part-*.txt``), lines in ``pos`` order."""
    (lines.repartition("chain_id").sortWithinPartitions("chain_id", "pos")
     .select("chain_id", "line").write.mode("overwrite").partitionBy("chain_id").text(path))


def read_jsonl(spark, path: str) -> DataFrame:
    """Read exported chains back as ``chain_id, event_id, line``."""
    df = spark.read.text(path).withColumnRenamed("value", "line")
    return df.select("chain_id", F.get_json_object("line", "$.event_id").alias("event_id"), "line")


def decision_rows(audit: DataFrame) -> DataFrame:
    d = audit.filter((F.col("actor") == "reviewer") & F.col("action").isin(*DECISIONS))
    one = d.groupBy("event_id").agg(F.min(F.struct("plan_id", "ts", "action")).alias("r"))
    return one.select("event_id", "r.plan_id", "r.action", iso_instant(F.col("r.ts")).alias("_t"))


def plan_status(audit: DataFrame) -> DataFrame:
    """Review status per plan: the latest approve or reject decides."""
    plans = audit.select("plan_id").distinct()
    d = decision_rows(audit)
    final = d.filter(F.col("action").isin(*FINAL_DECISIONS))
    last = F.max_by(F.struct("action", "_t"), F.struct("_t", "event_id"))
    agg = d.groupBy("plan_id").agg(F.count(F.lit(1)).alias("decisions"))
    fin = final.groupBy("plan_id").agg(last.alias("l"))
    status = F.create_map(*[F.lit(x) for kv in FINAL_DECISIONS.items() for x in kv])
    return plans.join(agg, "plan_id", "left").join(fin, "plan_id", "left").select(
        "plan_id",
        F.coalesce(F.try_element_at(status, F.col("l.action")), F.lit("draft")).alias("status"),
        F.col("l._t").alias("decided_at"),
        F.coalesce(F.col("decisions"), F.lit(0)).cast("long").alias("decisions"))


def plan_status_history(audit: DataFrame) -> DataFrame:
    """Every decision with the plan's status right after it."""
    d = decision_rows(audit)
    status = F.create_map(*[F.lit(x) for kv in FINAL_DECISIONS.items() for x in kv])
    w = Window.partitionBy("plan_id").orderBy("_t", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    after = F.last(F.try_element_at(status, F.col("action")), ignorenulls=True).over(w)
    return d.select("plan_id", "event_id", F.col("_t").alias("ts"), F.col("action").alias("decision"),
                    F.coalesce(after, F.lit("draft")).alias("status_after"))


def review_turnaround(audit: DataFrame) -> DataFrame:
    """Submission, draft, first decision, approval and document times per plan."""
    one = audit.groupBy("event_id").agg(F.min(F.struct("plan_id", "actor", "action", "ts")).alias("r")).select(
        "event_id", "r.plan_id", "r.actor", "r.action", iso_instant(F.col("r.ts")).alias("_t"))
    a = F.col("action")

    def first(cond):
        return F.min(F.when(cond, F.col("_t")))

    t = one.groupBy("plan_id").agg(
        first(a == "submit_inputs").alias("submitted_at"),
        first(a == "draft_ready").alias("draft_at"),
        first((F.col("actor") == "reviewer") & a.isin(*DECISIONS)).alias("first_decision_at"),
        first(a == "approve").alias("approved_at"),
        first(a == "pdf_generated").alias("pdf_at"),
    )

    def secs(x, y):
        return (F.unix_micros(F.col(x)) - F.unix_micros(F.col(y))) / 1e6

    return t.select("*", secs("draft_at", "submitted_at").alias("draft_seconds"),
                    secs("first_decision_at", "draft_at").alias("review_seconds"))


def audit_activity_daily(audit: DataFrame) -> DataFrame:
    """Events, plans and pending events per UTC day, chain and action."""
    pick = F.min_by(F.struct("chain_id", "action", "plan_id", "ts", "hash"),
                    F.struct(F.col("hash").isNull().alias("n"), F.col("hash")))
    one = audit.groupBy("event_id").agg(pick.alias("r")).select("event_id", "r.*")
    return one.withColumn("day", utc_date(iso_instant(F.col("ts")))).groupBy("day", "chain_id", "action").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("plan_id").alias("plans"),
        F.count_if(F.col("hash").isNull()).alias("pending"))
