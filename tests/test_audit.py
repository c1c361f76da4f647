import hashlib
from sendero.plans import audit

SCHEMA = ", ".join(f"{c} string" for c in audit.AUDIT_COLUMNS)


EVENTS = [("c", f"e{i}", f"2025-01-06T07:00:0{i}+00:00", '{"n": %d}' % i) for i in range(6)]


def test_status_latest_final_decision(spark):
    def d(eid, plan, action, sec):
        return ("c", eid, f"2025-01-06T07:00:0{sec}+00:00", "reviewer", action, plan, "{}", None, None)
    log = spark.createDataFrame([d("1", "a", "approve", 1), d("2", "a", "share", 2), d("3", "b", "approve", 1),
                                 d("4", "b", "reject", 2), d("5", "c", "modify", 1)], SCHEMA)
    got = {r.plan_id: (r.status, r.decisions) for r in audit.plan_status(log).collect()}
    assert got == {"a": ("approved", 2), "b": ("rejected", 2), "c": ("draft", 1)}
    hist = {r.event_id: r.status_after for r in audit.plan_status_history(log).collect()}
    assert hist == {"1": "approved", "2": "approved", "3": "approved", "4": "rejected", "5": "draft"}
