import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from sendero.plans import places
from sendero.streaming import stages
from sendero.tables import read_table, table_path


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_stream_equals_batch_and_survives_restart(spark, sf001):
    out = tempfile.mkdtemp(prefix="clean-")
    stages.stage_events_clean_stream(spark, table_path(sf001, "stage_events"), out)
    first = rows(stages.read_clean(spark, out))
    stages.stage_events_clean_stream(spark, table_path(sf001, "stage_events"), out)  # restart: nothing new
    assert rows(stages.read_clean(spark, out)) == first
    assert first == rows(stages.clean_events(read_table(spark, sf001, "stage_events")))
    assert stages.read_quarantine(spark, out).count() > 0


def test_clean_stream_in_two_deliveries_drops_redeliveries(spark, sf001):
    src = tempfile.mkdtemp(prefix="landing-")
    events = read_table(spark, sf001, "stage_events")
    half = events.orderBy("ts").limit(500)
    half.write.mode("overwrite").parquet(os.path.join(src, "part1"))
    out = tempfile.mkdtemp(prefix="clean-")
    stages.stage_events_clean_stream(spark, os.path.join(src, "*"), out)
    events.write.mode("overwrite").parquet(os.path.join(src, "part2"))  # everything again, redelivered
    stages.stage_events_clean_stream(spark, os.path.join(src, "*"), out)
    assert rows(stages.read_clean(spark, out)) == rows(stages.clean_events(events))


def test_review_stream_matches_batch_and_chains_decisions(spark, sf001):
    from sendero.plans.audit import audit_chain_verify
    from sendero.sources.layers import read_layer
    from sendero.streaming import review
    out = tempfile.mkdtemp(prefix="review-")
    clean_dir = os.path.join(out, "events")
    stages.stage_events_clean_stream(spark, table_path(sf001, "stage_events"), clean_dir)
    log = read_table(spark, sf001, "audit_log")
    review.review_status_stream(spark, os.path.join(clean_dir, "clean"), log, os.path.join(out, "review"))
    got = rows(review.read_status(spark, os.path.join(out, "review")))
    clean = stages.clean_events(read_table(spark, sf001, "stage_events"))
    assert got == rows(review.review_status(review.decision_events(clean)))
    appended = read_layer(spark, os.path.join(out, "review"), "audit")
    n = appended.count()
    assert n == review.decision_events(clean).select("event_id").distinct().count()
    # a restart over the same input adds no audit event
    review.review_status_stream(spark, os.path.join(clean_dir, "clean"), log, os.path.join(out, "review"))
    assert read_layer(spark, os.path.join(out, "review"), "audit").count() == n
    hashed = log.filter("hash is not null").unionByName(appended)
    found = {r.event_id for r in audit_chain_verify(hashed).filter("finding = 'altered'").collect()}
    assert not (found & {r.event_id for r in appended.collect()})


def test_readiness_follows_late_messages_without_rereading(spark, tmp_path):
    """Made-up messages in three deliveries; the last one brings an earlier first route."""
    clean, out = str(tmp_path / "clean"), str(tmp_path / "out")

    def at(hour, minute=0):
        return datetime(2025, 6, 1, hour, minute)

    deliveries = [
        [("a", "route", at(9)), ("a", "weather", at(9, 5)), ("b", "recommend", at(9)), ("b", "access", at(9, 1)), ("c", "route", at(9))],
        [("b", "culture", at(9, 10)), ("c", "weather", at(12)), ("c", "route", at(12)), ("a", "route", at(10))],
        [("a", "route", at(8)), ("d", "route", at(7)), ("d", "weather", at(7))],
    ]
    seen = []
    for n, rows in enumerate(deliveries):
        spark.createDataFrame([(p, s, t, "{}") for p, s, t in rows], stages.CLEAN).write.mode("append").parquet(clean)
        stages.join_stages_stream(spark, clean, out)
        seen.append({tuple(r) for r in stages.read_ready(spark, out).collect()})
        firsts = spark.read.parquet(clean).groupBy("plan_id", "stage").agg(F.min("ts").alias("first_ts"))
        assert seen[n] == {tuple(r) for r in stages.readiness(firsts).collect()}
    assert seen[1] == {("a", at(9, 5), None), ("b", None, at(9, 10))} and {r[0] for r in seen[2]} == {"b", "d"}
    assert spark.read.parquet(str(tmp_path / "out" / "ready")).count() == 4
