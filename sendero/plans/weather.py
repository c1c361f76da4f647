"""Weather panels from recorded forecast, archive and national-service responses.

``resolve_weather`` picks one panel per plan by area and lead time: the
national service inside its box for the next week, else the global forecast
for the next ten days, else last year's same-day baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import utc_date
from ..session import cut_lineage
from .responses import latest_usable

FORECAST_SOURCE = "open-meteo (forecast)"
BASELINE_SOURCE = "open-meteo (ERA5)"
NATIONAL_SOURCE = "AEMET OpenData"
UNAVAILABLE_SOURCE = "none"
ALTITUDE_WARN_M = 1500
NATIONAL_BOX = {"lat": (27.0, 44.0), "lon": (-18.0, 5.0)}
NATIONAL_MAX_LEAD = 6
FORECAST_MAX_LEAD = 10

_D = T.ArrayType(T.DoubleType())
_S = T.ArrayType(T.StringType())
_FORECAST = T.StructType([T.StructField("daily", T.StructType([
    T.StructField("time", _S),
    T.StructField("temperature_2m_max", _D), T.StructField("temperature_2m_min", _D),
    T.StructField("precipitation_probability_max", _D), T.StructField("wind_speed_10m_max", _D),
    T.StructField("wind_gusts_10m_max", _D), T.StructField("uv_index_max", _D),
    T.StructField("snowfall_sum", _D), T.StructField("sunrise", _S), T.StructField("sunset", _S),
]))])
_VALUE = T.ArrayType(T.StructType([T.StructField("value", T.DoubleType())]))
_NATIONAL = T.ArrayType(T.StructType([T.StructField("prediccion", T.StructType([
    T.StructField("dia", T.ArrayType(T.StructType([
        T.StructField("temperatura", T.StructType([
            T.StructField("maxima", T.DoubleType()), T.StructField("minima", T.DoubleType())])),
        T.StructField("viento", T.ArrayType(T.StructType([T.StructField("velocidad", T.DoubleType())]))),
        T.StructField("probPrecipitacion", _VALUE),
        T.StructField("probNieve", _VALUE),
    ]))),
]))]))
_ELEVATION = T.StructType([T.StructField("results", T.ArrayType(
    T.StructType([T.StructField("elevation", T.DoubleType())])))])


def _first(arr):
    return F.get(arr, 0)


WEATHER_SERVICES = ("national", "forecast", "archive", "elevation")


def latest_weather_responses(plan_responses: DataFrame) -> DataFrame:
    """Latest usable response per plan and weather service, in one aggregation.

    ``resolve_weather`` materialises it once and every panel filters it, so
    the four panels share one scan and one shuffle of the responses.
    """
    return latest_usable(plan_responses.filter(F.col("service").isin(*WEATHER_SERVICES)),
                         keep=("payload",), by=("plan_id", "service"))


def _service(plan_responses: DataFrame, name: str, schema, latest: DataFrame | None = None) -> DataFrame:
    rows = (latest if latest is not None else latest_weather_responses(plan_responses)).filter(
        F.col("service") == name)
    return rows.select("plan_id", F.from_json("payload", schema).alias("doc"))


def forecast_panels(plan_responses: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Day-0 values of each plan's latest usable global forecast."""
    d = F.col("doc.daily")
    sunrise, sunset = _first(d["sunrise"]), _first(d["sunset"])
    return _service(plan_responses, "forecast", _FORECAST, latest).select(
        "plan_id",
        _first(d["temperature_2m_min"]).alias("temp_min_c"),
        _first(d["temperature_2m_max"]).alias("temp_max_c"),
        _first(d["wind_speed_10m_max"]).alias("wind_kmh"),
        _first(d["wind_gusts_10m_max"]).alias("gust_kmh"),
        _first(d["precipitation_probability_max"]).alias("rain_prob_pct"),
        _first(d["uv_index_max"]).alias("uv_index"),
        F.coalesce(_first(d["snowfall_sum"]) > 0, F.lit(False)).alias("snow"),
        F.substring(sunrise, 12, 1 << 20).alias("sunrise"),
        F.substring(sunset, 12, 1 << 20).alias("sunset"),
        F.lit(True).alias("is_forecast"),
        F.lit(FORECAST_SOURCE).alias("source"),
    )


def baseline_panels(plan_responses: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Same-day-last-year archive values; not a forecast."""
    d = F.col("doc.daily")
    return _service(plan_responses, "archive", _FORECAST, latest).select(
        "plan_id",
        F.try_to_date(_first(d["time"])).alias("baseline_day"),
        _first(d["temperature_2m_min"]).alias("temp_min_c"),
        _first(d["temperature_2m_max"]).alias("temp_max_c"),
        _first(d["wind_speed_10m_max"]).alias("wind_kmh"),
        F.lit(None).cast("double").alias("gust_kmh"),
        F.lit(None).cast("double").alias("rain_prob_pct"),
        F.lit(None).cast("double").alias("uv_index"),
        F.lit(False).alias("snow"),
        F.lit(False).alias("is_forecast"),
        F.lit(BASELINE_SOURCE).alias("source"),
    )


def national_panels(plan_responses: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Day 0 of the national service forecast; a body without day 0 or rain chance gives no row."""
    day = F.get(F.get(F.col("doc"), 0)["prediccion"]["dia"], 0)
    winds = F.transform(day["viento"], lambda w: F.coalesce(w["velocidad"], F.lit(0.0)))
    top = F.array_max(winds)
    rain = day["probPrecipitacion"]
    return _service(plan_responses, "national", _NATIONAL, latest).filter(
        day.isNotNull() & (F.coalesce(F.size(rain), F.lit(0)) > 0)
    ).select(
        "plan_id",
        day["temperatura"]["minima"].alias("temp_min_c"),
        day["temperatura"]["maxima"].alias("temp_max_c"),
        F.when(top != 0, top).alias("wind_kmh"),
        _first(rain)["value"].alias("rain_prob_pct"),
        F.coalesce(F.exists(day["probNieve"], lambda p: F.coalesce(p["value"], F.lit(0.0)) > 0),
                   F.lit(False)).alias("snow"),
        F.lit(True).alias("is_forecast"),
        F.lit(NATIONAL_SOURCE).alias("source"),
    )


def altitude_warnings(plan_responses: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Plans whose start is above 1,500 m, with the height in whole metres."""
    e = _first(F.col("doc.results"))["elevation"]
    return _service(plan_responses, "elevation", _ELEVATION, latest).filter(e > ALTITUDE_WARN_M).select(
        "plan_id", e.cast("int").alias("elevation_m"))


_PANEL_COLS = ("temp_min_c", "temp_max_c", "wind_kmh", "rain_prob_pct", "snow", "is_forecast", "source")


def resolve_weather(requests: DataFrame, plan_responses: DataFrame,
                    national_enabled: bool = True) -> DataFrame:
    """One weather panel per plan chosen by area and lead time."""
    def panel(df, tag):
        return df.select("plan_id", F.struct(*[F.col(c) for c in _PANEL_COLS]).alias(tag))

    latest = cut_lineage(latest_weather_responses(plan_responses))
    nat = panel(national_panels(plan_responses, latest), "nat")
    fc = panel(forecast_panels(plan_responses, latest), "fc")
    base = panel(baseline_panels(plan_responses, latest), "base")
    alt = altitude_warnings(plan_responses, latest)
    lead = F.datediff(F.col("activity_date"), utc_date(F.col("submitted_at")))
    req = requests.select("plan_id", "activity_date", "submitted_at",
                          F.col("activity_start.lat").alias("lat"),
                          F.col("activity_start.lon").alias("lon"))
    j = (req.withColumn("lead_days", lead)
         .join(nat, "plan_id", "left").join(fc, "plan_id", "left")
         .join(base, "plan_id", "left").join(alt, "plan_id", "left"))
    (la, lb), (oa, ob) = NATIONAL_BOX["lat"], NATIONAL_BOX["lon"]
    lead_c = F.col("lead_days")
    in_box = F.col("lat").between(la, lb) & F.col("lon").between(oa, ob)
    use_nat = F.lit(national_enabled) & in_box & lead_c.between(0, NATIONAL_MAX_LEAD) & F.col("nat").isNotNull()
    use_fc = lead_c.between(0, FORECAST_MAX_LEAD)
    unavailable = F.struct(
        *[F.lit(None).cast("double").alias(c) for c in ("temp_min_c", "temp_max_c", "wind_kmh", "rain_prob_pct")],
        F.lit(False).alias("snow"), F.lit(True).alias("is_forecast"), F.lit(UNAVAILABLE_SOURCE).alias("source"))
    chosen = (F.when(F.col("activity_date").isNull(), unavailable)
              .when(use_nat, F.col("nat"))
              .when(use_fc, F.coalesce(F.col("fc"), unavailable))
              .otherwise(F.coalesce(F.col("base"), unavailable)))
    path2 = F.col("activity_date").isNotNull() & ~use_nat & use_fc & F.col("fc").isNotNull()
    return j.select(
        "plan_id", lead_c.cast("int").alias("lead_days"), chosen.alias("w"),
        F.when(path2, F.col("elevation_m")).alias("altitude_warning_m"),
    ).select(
        "plan_id", "lead_days", *[F.col(f"w.{c}").alias(c) for c in _PANEL_COLS],
        "altitude_warning_m", (F.col("w.source") != UNAVAILABLE_SOURCE).alias("weather_available"))
