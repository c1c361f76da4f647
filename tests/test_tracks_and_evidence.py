"""Known tracks, approval trails, document headers, faults and service health on small tables made up for the tests."""

import math
import os
from datetime import date, datetime

from pyspark.sql import functions as F

from sendero.plans import alternatives, audit, dossiers, reports
from sendero.plans.context import PlanInputs

POINT = "struct<lat:double,lon:double,label:string>"
ROUTE = "plan_id string, distance_km double, ascent_m double, descent_m double, is_loop boolean, track_points long, source string"
TRACK = ("track_id string, valid boolean, distance_km double, ascent_m double, descent_m double, points long, "
         "start_lat double, start_lon double, end_lat double, end_lon double, is_loop boolean")
RULES = ("plan_id string, track_id string, activity_type string, start_s int, end_s int, temp_max_c double, temp_min_c double, wind_kmh double, "
         "rain_prob_pct double, snow boolean, is_forecast boolean, distance_km double, ascent_m double")


def km(a, b):
    (la, lo), (lb, lob) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lob - lo) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def test_known_tracks_fit_both_ends_in_order_and_show_hidden_risks(spark):
    a, b, c = (40.0, -3.0, "a"), (40.05, -3.0, "b"), (0.0, 0.0, "")
    requests = spark.createDataFrame([("walk", a, b), ("ride", a, b), ("back", b, a), ("routed", a, b), ("lost", c, c), ("bad", a, b)],
                                     f"plan_id string, activity_start {POINT}, activity_end {POINT}")
    routes = spark.createDataFrame([(p, 5.56, 0.0, 0.0, False, 0, source) for p, source in (
        ("walk", "straight-line-estimate"), ("ride", "router_error"), ("back", "router_error"), ("routed", "openrouteservice"),
        ("lost", "straight-line-estimate"), ("bad", "straight-line-estimate"))], ROUTE)
    tracks = spark.createDataFrame([
        ("long", True, 19.0, 1300.0, 1290.0, 9, 40.001, -3.0, 40.05, -3.001, False), ("short", True, 6.0, 20.0, 10.0, 9, 40.0, -3.0, 40.05, -3.0, False),
        ("wide", True, 6.0, 20.0, 10.0, 9, 40.004, -3.0, 40.05, -3.0, False), ("zero", True, 1.0, 0.0, 0.0, 9, 0.0, 0.0, 0.0, 0.0, True),
        ("broken", False, None, None, None, None, None, None, None, None, None)], TRACK)
    plans = spark.createDataFrame([(p, None, kind, 0, 14400, 31.0, 10.0, 0.0, 0.0, False, True, 5.56, 0.0) for p, kind in (
        ("walk", "hiking"), ("ride", "cycling_road"), ("back", "hiking"), ("routed", "hiking"))], RULES)
    got = {(r.plan_id, r.track_id): (r.distance_km, r.estimate_km, r.hidden_flags) for r in alternatives.known_tracks(requests, routes, tracks, plans).collect()}
    assert got == {("walk", "long"): (19.0, 5.56, ["risk_long_foot"]), ("ride", "long"): (19.0, 5.56, ["risk_climbing"]), ("bad", "long"): (19.0, 5.56, []),
                   **{(p, "short"): (6.0, 5.56, []) for p in ("walk", "ride", "bad")}}


def test_known_tracks_equal_a_search_of_all_pairs(spark, data_root):
    tracks = PlanInputs(spark, os.path.join(data_root, "sf0.1")).tracks.filter("valid").collect()
    known = spark.createDataFrame(tracks, TRACK)
    lines = {f"{t.track_id}{i}": ((t.start_lat + move, t.start_lon), (t.end_lat, t.end_lon - move))  # made up: ends moved by up to 0.4 km
             for t in tracks for i, move in enumerate((0.0, 0.0015, 0.0026, 0.0036))}
    requests = spark.createDataFrame([(p, (*s, ""), (*e, "")) for p, (s, e) in lines.items()], f"plan_id string, activity_start {POINT}, activity_end {POINT}")
    routes = requests.select("plan_id", F.lit(1.0).alias("distance_km"), F.lit("router_error").alias("source"))
    want = {(p, t.track_id) for p, (s, e) in lines.items() for t in tracks
            if km(s, (t.start_lat, t.start_lon)) < 0.3 and km(e, (t.end_lat, t.end_lon)) < 0.3}
    found = [(r.plan_id, r.track_id) for r in alternatives.known_tracks(requests, routes, known, spark.createDataFrame([], RULES)).collect()]
    assert len(tracks) < len(want) < len(lines) * len(tracks)
    assert len(found) == len(set(found)) and set(found) == want


def test_approval_evidence_names_missing_and_unsound_steps(spark):
    steps = audit.EVIDENCE_STEPS

    def trail(plan, names, pending=()):
        return [(f"{plan}{i}", f"2025-06-01T1{i}:00:00+00:00", actor, action, plan, "{}", None, None, plan)
                for i, (action, actor) in enumerate(steps) if action in names and action not in pending]

    everything = [action for action, _ in steps]
    schema = "event_id string, ts string, actor string, action string, plan_id string, payload string, prev_hash string, hash string, chain_id string"
    rows = trail("whole", everything) + trail("short", ["approve", "draft_ready"]) + trail("forged", everything) + trail("draft", ["draft_ready"])
    log = audit.chain_pending(spark.createDataFrame(rows, schema)).select(*schema.replace(" string", "").split(", "))
    forged = (F.col("plan_id") == "forged") & (F.col("action") == "pdf_generated")
    log = log.withColumn("payload", F.when(forged, '{"made": "up"}').otherwise(F.col("payload")))
    pending = spark.createDataFrame([("late0", "2025-06-02T10:00:00+00:00", "reviewer", "approve", "late", "{}", None, None, "late")], schema)
    got = {r.plan_id: (r.missing, r.unsound, r.complete) for r in audit.approval_evidence(log.unionByName(log).unionByName(pending)).collect()}
    assert got == {"whole": ([], [], True), "short": (["submit_inputs", "pdf_generated"], [], False), "forged": ([], ["pdf_generated"], False),
                   "late": (["submit_inputs", "draft_ready", "pdf_generated"], ["approve"], False)}


def test_document_headers_name_places_and_meeting_points(spark):
    requests = spark.createDataFrame([("p", "hiking", date(2025, 6, 1), 30600, 45296), ("q", "chess", None, None, None), ("r", "hiking", None, 0, 0)],
                                     "plan_id string, activity_type string, activity_date date, start_s int, end_s int")
    ends = spark.createDataFrame([("p", (40.5, -3.0, "Gate"), (41.0, -3.25, "")), ("q", (0.0, 0.0, None), (1.0, 2.0, "End"))], f"plan_id string, start {POINT}, end {POINT}")
    routes = spark.createDataFrame([("p", 7.5, 90.0, 80.0, True, 5, "user_gpx"), ("q", 1.0, 0.0, 0.0, False, 0, "router_error")], ROUTE)
    texts = spark.createDataFrame([("activity_hiking", "en", "Hiking"), ("activity_hiking", "de", "Wandern")], "key string, lang string, template string")
    approved = spark.createDataFrame([("p",), ("q",), ("gone",)], "plan_id string")
    got = {r.plan_id: tuple(r)[1:-1] + (r.meeting_points[1],) for r in dossiers.dossier_headers(requests, ends, routes, texts, approved).collect()}
    assert got == {"p": ("Hiking", date(2025, 6, 1), "08:30:00", "12:34:56", "Gate", "41.0, -3.25", 7.5, 90.0, "Loop", "user_gpx", "Gate"),
                   "q": ("activity_chess", None, None, None, "0.0, 0.0", "End", 1.0, 0.0, "Point to point", "router_error", "Start point")}


CALLS = "plan_id string, service string, fetched_at timestamp, status int, payload string"
LEG = '{"routes": [{"distance": 1000.0, "duration": 60.0}]}'


def test_each_fault_has_its_message(spark):
    home, away = (1.0, 1.0, ""), (0.0, 0.0, "")
    requests = spark.createDataFrame([("ok", home), ("down", home), ("junk", home), ("none", away), ("skipped", home)], f"plan_id string, departure_origin {POINT}")
    weather = spark.createDataFrame([(p, "none" if p == "junk" else "panel") for p in ("ok", "down", "junk", "none", "skipped")], "plan_id string, source string")
    advice = spark.createDataFrame([(p, ["No date"] if p == "skipped" else []) for p in ("ok", "down", "junk", "none", "skipped")], "plan_id string, rationale array<string>")
    t1, t2 = datetime(2025, 6, 1), datetime(2025, 6, 2)
    calls = spark.createDataFrame([("ok", "car_leg_open", t1, 500, ""), ("ok", "car_leg_open", t2, 200, LEG), ("down", "car_leg_open", t1, 200, "{}"),
                                   ("down", "car_leg_keyed", t2, 503, ""), ("junk", "car_leg_open", t1, 200, "{"), ("none", "car_leg_open", t1, 500, "")], CALLS)
    got = {(r.topic.removeprefix("outings/plan/"), r.value) for r in dossiers.fault_messages(requests, weather, advice, calls).collect()}
    assert got == {("down/transport_error", '{"error":"No car route: status 503"}'), ("junk/transport_error", '{"error":"No car route: an unusable answer"}'),
                   ("skipped/recommend_error", '{"reason":"No date"}'), ("junk/compose_warning", '{"reason":"Draft without weather"}'),
                   ("skipped/compose_warning", '{"reason":"Draft without recommendation"}')}


def test_a_later_retry_clears_a_plan_on_every_day(spark):
    one, two = datetime(2025, 6, 1, 9), datetime(2025, 6, 2, 9)
    calls = spark.createDataFrame([("a", "route", one, 500, ""), ("a", "route", one, 500, ""), ("a", "route", two, 200, "{}"), ("b", "route", one, 200, "{"),
                                   ("b", "forecast", one, 200, "[]")], CALLS)
    got = {(r.day.day, r.service, r.calls, r.failed, r.unusable, r.plans, r.unserved) for r in reports.service_health_daily(calls).collect()}
    assert got == {(1, "route", 2, 1, 1, 2, 1), (2, "route", 1, 0, 0, 1, 0), (1, "forecast", 1, 0, 0, 1, 0)}
