import pytest

from sendero.plans import rules

COLS = ("plan_id string, activity_type string, start_s int, end_s int, temp_max_c double, temp_min_c double, "
        "wind_kmh double, rain_prob_pct double, snow boolean, is_forecast boolean, distance_km double, ascent_m double")


def plan(pid, activity="hiking", start="09:00", end="14:00", tmax=None, tmin=None, wind=None, rain=None,
         snow=False, forecast=True, km=0.0, ascent=0.0):
    def s(t):
        h, m = map(int, t.split(":"))
        return h * 3600 + m * 60
    return (pid, activity, s(start), s(end), tmax, tmin, wind, rain, snow, forecast, km, ascent)


def flags(spark, rows):
    df = spark.createDataFrame(rows, COLS)
    out = {}
    for r in rules.risk_flags(df).collect():
        out.setdefault(r.plan_id, []).append(r.key)
    return out


def water(spark, rows):
    df = spark.createDataFrame(rows, COLS)
    return {r.plan_id: (r.hours, r.water_litres, r.food) for r in rules.hydration_plan(df).collect()}


def test_defaults_give_no_flag_and_water(spark):
    assert water(spark, [plan("a")])["a"] == (5.0, 2.5, True)
    assert flags(spark, [plan("a")]) == {}


def test_overnight_counts_one_hour(spark):
    assert water(spark, [plan("a", start="22:00", end="02:00")])["a"] == (1.0, 0.5, False)


@pytest.mark.parametrize("end,litres", [("09:30", 0.2), ("11:06", 1.1)])
def test_water_rounding(spark, end, litres):
    assert water(spark, [plan("a", end=end, tmax=18.0)])["a"][1] == litres


def test_hot_long_reads_the_rounded_water(spark):
    rows = [plan("a", end="12:18", tmax=30.0, km=15.0), plan("b", end="12:19", tmax=30.0, km=15.0)]
    f = flags(spark, rows)
    w = water(spark, rows)
    assert w["a"][1] == 1.9 and w["b"][1] == 2.0
    assert f["a"] == ["risk_heat_warning", "risk_hot_long"]
    assert f["b"] == ["risk_heat_warning"]


def test_wind_rules(spark):
    f = flags(spark, [plan("c", activity="cycling_road", wind=55.0), plan("h", wind=55.0), plan("n", wind=45.0)])
    assert f["c"] == ["risk_wind_cycling"] and f["h"] == ["risk_wind_exposed"] and "n" not in f


def test_climbing_needs_a_distance(spark):
    f = flags(spark, [plan("a", activity="cycling_mtb", km=0.0, ascent=1500.0),
                      plan("b", activity="cycling_mtb", km=10.0, ascent=1500.0)])
    assert "a" not in f and f["b"] == ["risk_climbing"]


def test_thresholds_and_order(spark):
    f = flags(spark, [plan("a", tmax=29.9, tmin=3.0, rain=50.0, snow=True, forecast=False, km=18.0)])
    assert f["a"] == ["risk_heat_caution", "risk_cold", "risk_rain", "risk_snow", "risk_long_foot", "risk_no_forecast"]


def test_message_arguments_round_half_even(spark):
    df = spark.createDataFrame([plan("a", tmax=30.5, tmin=2.5)], COLS)
    args = [r.arg for r in rules.risk_flags(df).orderBy("pos").collect()]
    assert args == ["30", "2"]


def test_late_headtorch_only_on_foot(spark):
    kit = spark.createDataFrame([("hiking", "personal", 0, "kit_boots"), ("tennis", "personal", 0, "kit_racket")],
                                "activity_type string, section string, pos int, key string")
    df = spark.createDataFrame([plan("a", end="19:00"), plan("b", activity="tennis", end="19:30"),
                                plan("c", end="18:59")], COLS)
    got = {r.plan_id: r.personal for r in rules.equipment_checklist(df, rules.base_checklist(kit)).collect()}
    assert got == {"a": ["kit_boots", "eq_headtorch_late"], "b": ["kit_racket"], "c": ["kit_boots"]}


def test_activity_family_and_routing_profile(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(a,) for a in ("cycling_gravel", "trail_running", "padel", "cultural", "kayaking")], "a string")
    got = [(r[0], r[1]) for r in df.select(rules.activity_family(F.col("a")), rules.routing_profile(F.col("a"))).collect()]
    assert got == [("cycling", "cycling-regular"), ("foot", "foot-hiking"), ("racket", "foot-hiking"),
                   ("other", "foot-walking"), ("other", "foot-hiking")]
