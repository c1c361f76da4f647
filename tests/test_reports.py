"""Reports on small tables that are made up for the tests."""

import json
from datetime import date, datetime

from sendero.plans.reports import access_notes_by_area, replan_queue

POINT = "struct<lat:double,lon:double,label:string>"
AUDIT = "event_id string, ts string, actor string, action string, plan_id string, payload string, prev_hash string, hash string, chain_id string"


def test_vanished_notes_have_a_row_with_zero(spark):
    def plan(name, month, lat=1.0):
        return (name, date(2025, month, 9) if month else None, (lat, 0.0, ""))

    requests = spark.createDataFrame([plan("a", 1), plan("b", 1), plan("c", 2), plan("d", 3), plan("e", 5), plan("f", None), plan("g", 1, 0.0), plan("h", 2)],
                                     f"plan_id string, activity_date date, activity_start {POINT}")
    areas = spark.createDataFrame([(p, "North") for p in "abcdefg"] + [("h", None)], "plan_id string, admin string")
    notes = spark.createDataFrame([("a", "access", "no"), ("a", "access", "no"), ("d", "barrier", "gate"), ("e", "barrier", "gate"), ("f", "access", "no"),
                                   ("g", "access", "no"), ("h", "access", "no"), ("b", "none", "")], "plan_id string, kind string, value string")
    got = {(r.month.month, r.area, r.kind, r.value, r.plans, r.share, r.change) for r in access_notes_by_area(requests, notes, areas).collect()}
    assert got == {(1, "North", "access", "no", 1, 0.5, None), (2, "North", "access", "no", 0, 0.0, -0.5), (3, "North", "barrier", "gate", 1, 1.0, 1.0),
                   (5, "North", "barrier", "gate", 1, 1.0, None), (2, "", "access", "no", 1, 1.0, None)}


def test_replan_queue_reasons(spark):
    def event(plan, day, actor, action, payload="{}"):
        return (f"{plan}{day}{action}", f"2025-06-{day:02d}T10:00:00+00:00", actor, action, plan, payload, None, None, "w")

    log = [event("a", 2, "reviewer", "approve"), event("a", 3, "reviewer", "modify", json.dumps({"note": "shorter"})),
           event("b", 3, "reviewer", "modify", "not json"), event("c", 3, "reviewer", "modify"), event("c", 4, "system", "draft_ready"),
           event("d", 3, "reviewer", "modify"), event("d", 5, "reviewer", "reject"), event("e", 19, "system", "draft_ready"), event("f", 20, "system", "draft_ready")]
    audit = spark.createDataFrame(log + log[:2], AUDIT)
    requests = spark.createDataFrame([(p, datetime(2025, 6, 1), day) for p, day in (("a", date(2025, 6, 11)), ("d", date(2025, 6, 30)), ("e", date(2025, 6, 30)),
                                                                                     ("f", date(2025, 6, 30)), ("g", date(2025, 6, 12)), ("h", None))],
                                     "plan_id string, submitted_at timestamp, activity_date date")
    got = {tuple(r) for r in replan_queue(requests, audit).collect()}
    assert got == {("a", "changes", date(2025, 6, 3), "shorter"), ("b", "changes", date(2025, 6, 3), None),
                   ("e", "weather", date(2025, 6, 20), None), ("g", "weather", date(2025, 6, 2), None)}
