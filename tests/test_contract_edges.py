"""Edges of the input rules: fences, white space, trailing text, late decisions. All rows are made up for the tests."""

import json
import os
import tempfile
from datetime import date, datetime

from sendero.plans import intake, places
from sendero.plans.weather import resolve_weather
from sendero.streaming import review, stages

NOON = datetime(2025, 6, 1, 12)
POINT = "struct<lat:double,lon:double,label:string>"
REQUEST = (f"plan_id string, submitted_at timestamp, lang string, mode string, reply string, activity_type string, departure_origin {POINT}, "
           f"activity_start {POINT}, activity_end {POINT}, activity_date date, start_time string, end_time string, "
           "other_characteristics string, track_id string")


def free_text(plan, reply):
    return (plan, NOON, "en", "freetext", reply, *[None] * 9)


def test_replies_lose_both_fences(spark):
    body = '{"activity_type": "hiking"}'
    replies = [f"```json\n{body}\n```", f" {body}\n", f"```{body}```", f"```json```{body}```", f"```json\n```{body}", f"Sure: {body}", f"{body} ok", None]
    df = spark.createDataFrame([free_text(f"p{i}", r) for i, r in enumerate(replies)], REQUEST)
    got = {r.plan_id: (r.parsed, r.activity_type) for r in intake.parse_replies(df).collect()}
    assert [got[f"p{i}"][0] for i in range(8)] == [True, True, True, True, False, False, False, False]
    assert got["p3"][1] == "hiking"


def test_white_space_is_a_bad_date_or_time(spark):
    replies = [{"activity_date": " "}, {"activity_date": ""}, {"start_time": "\t"}, {"end_time": " "}, {}]
    df = spark.createDataFrame([free_text(f"p{i}", json.dumps(r)) for i, r in enumerate(replies)], REQUEST)
    gazetteer = spark.createDataFrame([], "entry_id long, name string, lat double, lon double, importance double")
    got = {r.plan_id: r for r in intake.normalize_requests(df, gazetteer).collect()}
    assert [got[f"p{i}"].error for i in range(5)] == ["activity_date", None, "start_time", "end_time", None]
    assert got["p1"].activity_date == date(2025, 6, 1) and got["p0"].activity_date is None


def test_weather_takes_each_of_its_four_ways(spark):
    def request(plan, lat, day):
        return (plan, NOON, date(2025, 6, day) if day else None, (lat, 0.0, ""))

    requests = spark.createDataFrame([request("national", 40.0, 3), request("global", 50.0, 3), request("late", 50.0, 20),
                                      request("nothing", 50.0, 3), request("undated", 50.0, None)],
                                     f"plan_id string, submitted_at timestamp, activity_date date, activity_start {POINT}")
    daily = json.dumps({"daily": {"time": ["2024-06-20"], "temperature_2m_min": [1.5], "temperature_2m_max": [9.0]}})
    nation = json.dumps([{"prediccion": {"dia": [{"temperatura": {"maxima": 30, "minima": 20}, "probPrecipitacion": [{"value": 5}]}]}}])
    high = json.dumps({"results": [{"elevation": 2100.7}]})
    answers = [("national", "national", nation), ("global", "forecast", daily), ("late", "archive", daily),
               *((p, "elevation", high) for p in ("national", "global", "late", "nothing"))]
    answers = spark.createDataFrame([(p, s, NOON, 200, body) for p, s, body in answers],
                                    "plan_id string, service string, fetched_at timestamp, status int, payload string")
    got = {r.plan_id: r for r in resolve_weather(requests, answers).collect()}
    assert {p: r.source for p, r in got.items()} == {"national": "AEMET OpenData", "global": "open-meteo (forecast)",
                                                     "late": "open-meteo (ERA5)", "nothing": "none", "undated": "none"}
    assert {p: r.altitude_warning_m for p, r in got.items()} == {"national": None, "global": 2100, "late": None, "nothing": None, "undated": None}
    assert [p for p, r in got.items() if not r.weather_available] == ["nothing", "undated"] and got["national"].temp_max_c == 30.0


def test_text_behind_a_json_value_is_set_aside(spark):
    topic = "outings/plan/p/route"
    rows = spark.createDataFrame([(topic, v, NOON) for v in ('{"n": 1}', ' {"n": 1, "n": 2}', '{"n": 1} junk', "[1]", "{'n': 1}", "3")],
                                 "topic string, value string, ts timestamp")
    assert {r.value for r in stages.clean_events(rows).collect()} == {'{"n": 1}', ' {"n": 1, "n": 2}'}
    bronze = spark.createDataFrame([("P", 1.0, 2.0, "gbif", 200, p, "r1") for p in ('{"results": []}', '{"results": []} junk', '{"results": 3}')],
                                   "place string, lat double, lon double, source string, status int, payload string, ingested_at string")
    assert sorted(r.reason for r in places.bronze_quarantine(bronze).collect()) == ["bad_json", "shape"]
    store = tempfile.mkdtemp(prefix="places-")
    for _ in range(2):
        places.weekly_refresh(bronze, store)
    assert spark.read.parquet(os.path.join(store, "run_counts")).count() == 1


def test_decision_that_comes_a_day_late_counts(spark, tmp_path):
    clean, out = str(tmp_path / "clean"), str(tmp_path / "out")
    log = spark.createDataFrame([], "event_id string, ts string, actor string, action string, plan_id string, payload string, "
                                    "prev_hash string, hash string, chain_id string")
    for day, hour, plan, decision in ((2, 12, "a", "approve"), (1, 9, "b", "reject"), (1, 9, "b", "reject")):
        row = (plan, "hitl_decision", datetime(2025, 6, day, hour), json.dumps({"decision": decision}))
        spark.createDataFrame([row], stages.CLEAN).write.mode("append").parquet(clean)
        review.review_status_stream(spark, clean, log, out)
    assert {(r.plan_id, r.status, r.decisions) for r in review.read_status(spark, out).collect()} == {("a", "approved", 1), ("b", "rejected", 1)}
    assert spark.read.parquet(os.path.join(out, "audit")).count() == 2
