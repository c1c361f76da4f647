"""Draft dossiers: every planning result for a plan in one nested row.

``plan_bundle`` runs the whole planning flow for a table of requests: routes,
weather, access notes, place facts, transport options and the localised
recommendation, all joined on ``plan_id``. Access notes and place facts are
materialised once. Dossiers, stage events, narrative prompts and exported
documents are built from the bundle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import is_unresolved
from ..functions.numbers import float_text
from ..session import cut_lineage
from . import enrich, transport
from .context import PlanInputs
from .messages import localize_messages
from .recommend import recommend

# English names of the interface languages, used in the narrative language instruction.
LANGUAGE_NAMES = {"en": "English", "de": "German", "fr": "French", "es": "Spanish", "it": "Italian",
                  "pl": "Polish", "ro": "Romanian", "nl": "Dutch", "pt": "Portuguese", "el": "Greek"}
LEAFLET_TASK = ("Task: the scenery text of a printed outing leaflet, 90 to 140 words, plain prose without headings. "
                "Source: the JSON record in the message; leave out whatever it does not state, and omit empty entries. "
                "Output language: ")
DISCLAIMER = ("Planning aid only: check conditions, access rules and forecasts on the day; "
              "the organiser remains responsible for safety.")

MEETING_HINT = "Car park or public transport stop closest to the start"


@dataclass
class PlanBundle:
    requests: DataFrame
    routes: DataFrame
    weather: DataFrame
    access: DataFrame
    facts: DataFrame
    transport: DataFrame
    recommendation: DataFrame


def plan_bundle(p: PlanInputs) -> PlanBundle:
    t = p.t
    req = p.requests
    p.share_routes()
    access = cut_lineage(enrich.access_notes(req, t.geo_features))
    facts = cut_lineage(enrich.place_facts(req, t.geo_features, t.gazetteer))
    legs = transport.travel_legs(t.plan_responses)
    opts = transport.transport_options(req, legs)
    links = transport.directions_links(req, opts)
    trans = opts.join(links, ["plan_id", "pos"], "left")
    recs = recommend(req, p.shared_rule_plans, t.kit_items, t.message_texts)
    return PlanBundle(req, p.routes, p.weather, access, facts, trans, recs)


def _weather_warnings(p: PlanInputs) -> DataFrame:
    from .weather import forecast_panels
    fc = forecast_panels(p.t.plan_responses).select("plan_id", "sunrise", "sunset")
    w = p.weather.join(fc, "plan_id", "left")
    sun = F.when(F.col("source").startswith("open-meteo (forecast)") & (F.col("sunrise").isNotNull() | F.col("sunset").isNotNull()),
                 F.concat(F.lit("Sunrise "), F.coalesce("sunrise", F.lit("n/a")), F.lit(", sunset "),
                          F.coalesce("sunset", F.lit("n/a"))))
    alt = F.when(F.col("altitude_warning_m").isNotNull(),
                 F.concat(F.lit("Altitude: "), F.col("altitude_warning_m").cast("string"),
                          F.lit(" m; expect colder, windier conditions than the valley forecast.")))
    base = F.when(~F.col("is_forecast"), F.lit("Seasonal baseline from last year, not a forecast."))
    return w.select("plan_id", F.array_compact(F.array(sun, alt, base)).alias("warnings"))


def compose_dossiers(p: PlanInputs, b: PlanBundle, narratives: DataFrame | None = None) -> DataFrame:
    """One nested draft dossier per request."""
    inputs = b.requests.select("plan_id", F.struct(
        "lang", "mode", "activity_type", "departure_origin", "activity_start", "activity_end",
        "activity_date", "start_s", "end_s", "other_characteristics", "track_id", "resolved", "error"
    ).alias("inputs"))
    route = b.routes.select("plan_id", F.struct(*[c for c in b.routes.columns if c != "plan_id"]).alias("route"))
    warn = _weather_warnings(p)
    weather = b.weather.join(warn, "plan_id", "left").select("plan_id", F.struct(
        *[c for c in b.weather.columns if c != "plan_id"], "warnings").alias("weather"))
    access = b.access.groupBy("plan_id").agg(F.transform(F.array_sort(F.collect_list(
        F.struct("pos", "kind", "value", "certainty"))), lambda x: F.struct(
        x["kind"].alias("kind"), x["value"].alias("value"), x["certainty"].alias("certainty"),
        F.when(x["kind"] == "none", F.lit("")).otherwise(F.lit("OpenStreetMap")).alias("source"))).alias("access_notes"))
    facts = b.facts.select("plan_id", F.struct(*[c for c in b.facts.columns if c != "plan_id"]).alias("place_facts"))
    rec = b.recommendation.select("plan_id", F.struct(*[c for c in b.recommendation.columns if c != "plan_id"]).alias("recommendation"))
    d = (inputs.join(route, "plan_id", "left").join(weather, "plan_id", "left")
         .join(access, "plan_id", "left").join(facts, "plan_id", "left").join(rec, "plan_id", "left"))
    if narratives is not None:
        d = d.join(narratives.select("plan_id", "narrative"), "plan_id", "left")
    else:
        d = d.withColumn("narrative", F.lit(None).cast("string"))
    return d.withColumn("status", F.lit("draft")).withColumn("export_path", F.lit(None).cast("string"))


def stage_events(b: PlanBundle, decisions: DataFrame | None = None) -> DataFrame:
    """Topic and JSON message per plan and stage, from the planning results."""
    def topic(stage):
        return F.concat(F.lit("outings/plan/"), F.col("plan_id"), F.lit("/" + stage))

    def msg(stage, df, value):
        return df.select(topic(stage).alias("topic"), value.alias("value"))

    def size(names):
        return F.when(F.col(names).isNull(), 0).otherwise(F.size(names))

    access_n = b.access.groupBy("plan_id").agg(F.count_if(F.col("kind") != "none").alias("n"))
    modes = b.transport.groupBy("plan_id").agg(F.array_sort(F.collect_list(F.struct("pos", "mode"))).alias("m"))
    rec = b.recommendation
    parts = [
        msg("route", b.routes, F.to_json(F.struct("distance_km", "source"))),
        msg("weather", b.weather, F.to_json(F.struct("source", "is_forecast"))),
        msg("access", access_n, F.to_json(F.struct(F.col("n").alias("count")))),
        msg("culture", b.requests.select("plan_id").join(b.facts, "plan_id", "left"),
            F.to_json(F.struct(size("points_of_interest").alias("pois"), size("flora_fauna").alias("species")))),
        msg("transport", modes, F.to_json(F.struct(F.transform("m", lambda x: x["mode"]).alias("modes")))),
        msg("recommend", rec, F.to_json(F.struct(F.size("flags").alias("flags")))),
        msg("recommend_error", rec.filter(F.size("rationale") > 0),
            F.to_json(F.struct(F.get(F.col("rationale"), 0).alias("reason")))),
        msg("compose", b.requests, F.to_json(F.struct(F.lit("draft").alias("status")))),
    ]
    if decisions is not None:
        parts.append(msg("hitl_decision", decisions, F.to_json(F.struct("decision", "note"))))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def fault_messages(requests: DataFrame, weather: DataFrame, recommendation: DataFrame, plan_responses: DataFrame) -> DataFrame:
    """Messages on planning steps that fell short, so that no fault goes unseen: ``plan_id, topic, value``.

    ``transport_error``: car routes were asked for and no answer was usable, so distances are estimates.
    ``recommend_error``: the plan has no recommendation, with the reason.
    ``compose_warning``: the draft lacks its weather or its recommendation. A plan without faults has no row.
    """
    car = F.col("service").startswith("car_leg")
    latest = plan_responses.filter(car).groupBy("plan_id").agg(F.max_by("status", F.struct("fetched_at", "service")).alias("status"))
    legs = transport.travel_legs(plan_responses).filter(car).select("plan_id").distinct()
    travels = requests.filter(~is_unresolved(F.col("departure_origin"))).select("plan_id")
    unrouted = latest.join(travels, "plan_id", "left_semi").join(legs, "plan_id", "left_anti")
    answer = F.when(F.col("status") == 200, F.lit("an unusable answer")).otherwise(F.concat(F.lit("status "), F.col("status").cast("string")))

    reason = F.get("rationale", 0)
    parts = requests.select("plan_id").join(weather.select("plan_id", "source"), "plan_id", "left").join(
        recommendation.select("plan_id", reason.alias("reason"), F.lit(True).alias("made")), "plan_id", "left")
    lacking = F.array_compact(F.array(F.when(F.coalesce("source", F.lit("none")) == "none", F.lit("weather")),
                                      F.when(F.col("made").isNull() | F.col("reason").isNotNull(), F.lit("recommendation"))))
    stages = {
        "transport_error": (unrouted, F.struct(F.concat(F.lit("No car route: "), answer).alias("error"))),
        "recommend_error": (parts.filter("reason is not null"), F.struct("reason")),
        "compose_warning": (parts.withColumn("lacking", lacking).filter(F.size("lacking") > 0),
                            F.struct(F.concat(F.lit("Draft without "), F.array_join("lacking", " and ")).alias("reason"))),
    }
    found = [rows.select("plan_id", F.concat_ws("/", F.lit("outings/plan"), "plan_id", F.lit(stage)).alias("topic"), F.to_json(value).alias("value"))
             for stage, (rows, value) in stages.items()]
    return found[0].unionByName(found[1]).unionByName(found[2])


def dossier_headers(requests: DataFrame, endpoints: DataFrame, routes: DataFrame, message_texts: DataFrame, approved: DataFrame) -> DataFrame:
    """Header fields of each approved plan's document, with where to meet: near the start, and at the start."""
    english = localize_messages(message_texts).filter(F.col("lang") == "en").select(F.col("key").alias("activity_key"), "text")

    def clock(seconds: str) -> Column:
        s = F.col(seconds)
        text = F.format_string("%02d:%02d:%02d", *(F.floor(x).cast("int") for x in (s / 3600, s / 60 % 60, s % 60)))
        return F.when(s.isNotNull(), text)

    def place(point: str) -> Column:
        at = F.concat(float_text(F.col(f"{point}.lat")), F.lit(", "), float_text(F.col(f"{point}.lon")))
        return F.coalesce(F.nullif(F.col(f"{point}.label"), F.lit("")), at)

    meet = F.coalesce(F.nullif(F.col("start.label"), F.lit("")), F.lit("Start point"))
    return (requests.join(approved.select("plan_id"), "plan_id", "left_semi")
            .select("plan_id", F.concat(F.lit("activity_"), "activity_type").alias("activity_key"), "activity_date", "start_s", "end_s")
            .join(english, "activity_key", "left").join(endpoints, "plan_id", "left").join(routes, "plan_id", "left")
            .select("plan_id", F.coalesce("text", "activity_key").alias("activity"), "activity_date",
                    clock("start_s").alias("start_time"), clock("end_s").alias("end_time"),
                    place("start").alias("start"), place("end").alias("end"), "distance_km", "ascent_m",
                    F.when(F.col("is_loop"), "Loop").otherwise("Point to point").alias("route_type"), F.col("source").alias("track_source"),
                    F.array(F.lit(MEETING_HINT), meet).alias("meeting_points")))


def grounding_prompts(b: PlanBundle) -> DataFrame:
    """Leaflet prompt per plan: the task with its output language, and a JSON record of what is known."""
    f = b.requests.select("plan_id", "lang", "activity_type", "activity_start").join(b.facts, "plan_id", "left")
    names = F.create_map(*[F.lit(x) for kv in LANGUAGE_NAMES.items() for x in kv])
    language = F.coalesce(F.try_element_at(names, F.col("lang")), F.lit("English"))
    record = F.to_json(F.struct(
        F.col("activity_start.label").alias("start"), F.col("activity_type").alias("outing"),
        F.nullif("history", F.lit("")).alias("past"), F.nullif("landscape", F.lit("")).alias("terrain"),
        F.slice("points_of_interest", 1, 8).alias("sights"), F.slice("flora_fauna", 1, 8).alias("wildlife")))
    return f.select("plan_id", "lang", F.concat(F.lit(LEAFLET_TASK), language).alias("system"), record.alias("prompt"))


def dossier_documents(dossiers: DataFrame, approved: DataFrame) -> DataFrame:
    """Text document per approved plan; empty safety, access, narrative and source sections are dropped."""
    d = dossiers.join(approved.select("plan_id"), "plan_id", "left_semi")
    i, w, r, f, route = (F.col(c) for c in ("inputs", "weather", "recommendation", "place_facts", "route"))

    def num(c):
        return F.coalesce(float_text(c), F.lit("n/a"))

    def clock(seconds):
        return F.format_string("%02d:%02d", F.floor(seconds / 3600), F.floor(seconds / 60) % 60)

    header = F.concat_ws("\n", F.concat(F.lit("# Outing plan "), F.col("plan_id")),
                         F.concat(F.lit("Activity: "), i["activity_type"]),
                         F.concat(F.lit("Date: "), i["activity_date"].cast("string")),
                         F.when(i["start_s"].isNotNull() & i["end_s"].isNotNull(),
                                F.concat(F.lit("Time: "), clock(i["start_s"]), F.lit(" to "), clock(i["end_s"]))),
                         F.concat(F.lit("Start: "), i["activity_start"]["label"]),
                         F.concat(F.lit("End: "), i["activity_end"]["label"]),
                         F.concat(F.lit("Distance: "), num(route["distance_km"]), F.lit(" km, ascent "),
                                  num(route["ascent_m"]), F.lit(" m")),
                         F.concat(F.lit("Route: "), F.when(route["is_loop"], "loop").otherwise("one way"),
                                  F.lit(", from "), route["source"]))

    weather = F.concat_ws("\n", F.lit("## Weather"), F.concat(F.lit("Source: "), w["source"]),
                          F.concat(F.lit("Temperature: "), num(w["temp_min_c"]), F.lit(" to "), num(w["temp_max_c"]), F.lit(" °C")),
                          F.concat(F.lit("Wind: "), num(w["wind_kmh"]), F.lit(" km/h")),
                          F.array_join(w["warnings"], "\n"))
    items = F.concat(r["personal"], r["activity_specific"], r["nutrition"])
    checklist = F.concat_ws("\n", F.lit("## Checklist"),
                            F.array_join(F.transform(items, lambda x: F.concat(F.lit("- "), x)), "\n"))
    flags = F.transform(r["flags"], lambda x: F.concat(F.lit("- ["), x["level"], F.lit("] "), x["message"]))
    safety = F.when(F.size(flags) > 0, F.concat_ws("\n", F.lit("## Safety"), F.array_join(flags, "\n")))
    notes = F.filter(F.col("access_notes"), lambda x: x["kind"] != "none")
    access = F.when(F.size(notes) > 0, F.concat_ws("\n", F.lit("## Access"), F.array_join(
        F.transform(notes, lambda x: F.concat(F.lit("- "), x["kind"], F.lit("="), x["value"], F.lit(" ("), x["certainty"], F.lit(")"))), "\n")))
    narrative = F.when(F.coalesce(F.col("narrative"), F.lit("")) != "", F.concat(F.lit("## Narrative\n"), F.col("narrative")))
    sources = F.when(F.size(f["citations"]) > 0, F.concat(F.lit("## Sources\n"), F.array_join(f["citations"], "\n")))
    doc = F.concat_ws("\n\n", header, weather, checklist, safety, access, narrative, sources,
                      F.concat(F.lit("## Disclaimer\n"), F.lit(DISCLAIMER)))
    return d.select("plan_id", doc.alias("document"))
