"""Outing planning jobs over one data folder.

Each ``run_*`` function takes a session and the folder holding the raw
tables and returns a lazy DataFrame with the job's result. ``providers`` are
factories of language models, tried in order; without one that answers, the
narrative is a fixed sentence saying so.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import monday_of
from . import alternatives, enrich, intake, recommend as rec, reports, routes, rules, transport, weather
from .context import PlanInputs
from .intake import REQUEST_COLUMNS
from .messages import localize_messages


def run_parse_replies(spark: SparkSession, root: str) -> DataFrame:
    return intake.parse_replies(PlanInputs(spark, root).t.outing_requests)


def run_freetext_intake(spark: SparkSession, root: str, providers: Sequence[Callable] = (), out: str | None = None) -> DataFrame:
    """Fields of users' own descriptions; those that no model could read are listed under ``out``."""
    from ..session import scratch_path
    from .freetext import freetext_intake
    out = out or scratch_path(spark, "freetext-intake")
    t = PlanInputs(spark, root).t
    found, unread = freetext_intake(t.intake_texts, t.gazetteer, providers)
    unread.write.mode("overwrite").parquet(f"{out}/unread")
    return found


def run_geocode(spark: SparkSession, root: str) -> DataFrame:
    t = PlanInputs(spark, root).t
    names = intake.reply_names(intake.parse_replies(t.outing_requests))
    return intake.geocode(names, t.gazetteer)


def run_normalize_requests(spark: SparkSession, root: str) -> DataFrame:
    return PlanInputs(spark, root).requests.select(*REQUEST_COLUMNS)


def run_request_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Intake issues, written to their own table under ``out``."""
    from ..session import scratch_path
    out = out or scratch_path(spark, "request-quarantine")
    intake.request_quarantine(PlanInputs(spark, root).requests).write.mode("overwrite").parquet(f"{out}/issues")
    return spark.read.parquet(f"{out}/issues")


def run_gpx_track_points(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Track points of valid uploads; invalid uploads go to a side table under ``out``."""
    from ..session import cut_lineage, scratch_path
    from ..sources.gpx import parse_uploads
    out = out or scratch_path(spark, "gpx")
    parsed = cut_lineage(parse_uploads(PlanInputs(spark, root).t.gpx_uploads))
    parsed.filter(~F.col("valid")).select("track_id", "reason").write.mode("overwrite").parquet(f"{out}/invalid_uploads")
    return parsed.filter("valid").select("track_id", F.explode("points").alias("p")).select(
        "track_id", "p.trk", "p.seg", "p.seq", "p.lat", "p.lon", "p.ele",
        F.col("p.time").try_cast("timestamp").alias("time"))


def run_gpx_invalid_uploads(spark: SparkSession, root: str) -> DataFrame:
    from ..sources.gpx import read_tracks
    _, invalid = read_tracks(PlanInputs(spark, root).t.gpx_uploads)
    return invalid


def run_track_step_metrics(spark: SparkSession, root: str) -> DataFrame:
    return routes.track_step_metrics(run_gpx_track_points(spark, root))


def run_track_summary(spark: SparkSession, root: str) -> DataFrame:
    return PlanInputs(spark, root).tracks


def run_resolve_endpoints(spark: SparkSession, root: str) -> DataFrame:
    p = PlanInputs(spark, root)
    return routes.resolve_endpoints(p.requests, p.tracks)


def run_routed_metrics(spark: SparkSession, root: str) -> DataFrame:
    return PlanInputs(spark, root).routed


def run_estimate_routes(spark: SparkSession, root: str) -> DataFrame:
    return routes.estimate_routes(PlanInputs(spark, root).requests)


def run_resolve_route(spark: SparkSession, root: str) -> DataFrame:
    return PlanInputs(spark, root).routes


def run_forecast_panels(spark: SparkSession, root: str) -> DataFrame:
    return weather.forecast_panels(PlanInputs(spark, root).t.plan_responses)


def run_baseline_panels(spark: SparkSession, root: str) -> DataFrame:
    return weather.baseline_panels(PlanInputs(spark, root).t.plan_responses)


def run_national_panels(spark: SparkSession, root: str) -> DataFrame:
    return weather.national_panels(PlanInputs(spark, root).t.plan_responses)


def run_altitude_warnings(spark: SparkSession, root: str) -> DataFrame:
    return weather.altitude_warnings(PlanInputs(spark, root).t.plan_responses)


def run_resolve_weather(spark: SparkSession, root: str) -> DataFrame:
    return PlanInputs(spark, root).weather


def run_travel_legs(spark: SparkSession, root: str) -> DataFrame:
    return transport.travel_legs(PlanInputs(spark, root).t.plan_responses)


def run_transport_options(spark: SparkSession, root: str) -> DataFrame:
    p = PlanInputs(spark, root)
    return transport.transport_options(p.requests, transport.travel_legs(p.t.plan_responses)).drop("bike_km")


def run_transport_texts(spark: SparkSession, root: str) -> DataFrame:
    """Labels and notes of the transport options in each request's language."""
    p = PlanInputs(spark, root)
    options = transport.transport_options(p.requests, transport.travel_legs(p.t.plan_responses))
    return transport.transport_texts(p.requests, options, p.t.message_texts)


def run_track_access(spark: SparkSession, root: str) -> DataFrame:
    """Access restrictions and barriers along each uploaded track."""
    return enrich.track_access(run_gpx_track_points(spark, root), PlanInputs(spark, root).t.geo_features)


def run_directions_links(spark: SparkSession, root: str,
                         base: str = transport.DEFAULT_MAPS_BASE) -> DataFrame:
    p = PlanInputs(spark, root)
    opts = transport.transport_options(p.requests, transport.travel_legs(p.t.plan_responses))
    return transport.directions_links(p.requests, opts, base)


def run_risky_outings(spark: SparkSession, root: str) -> DataFrame:
    return rules.risky_outings(PlanInputs(spark, root).rule_plans())


def run_hydration_plan(spark: SparkSession, root: str) -> DataFrame:
    p = PlanInputs(spark, root)
    return rules.hydration_plan(p.rule_plans(with_route=False))


def run_risk_flags(spark: SparkSession, root: str) -> DataFrame:
    return rules.risk_flags(PlanInputs(spark, root).rule_plans())


def run_base_checklist(spark: SparkSession, root: str) -> DataFrame:
    return rules.base_checklist(PlanInputs(spark, root).t.kit_items)


def run_equipment_checklist(spark: SparkSession, root: str) -> DataFrame:
    p = PlanInputs(spark, root)
    return rules.equipment_checklist(p.rule_plans(with_route=False), rules.base_checklist(p.t.kit_items))


def run_localize_messages(spark: SparkSession, root: str) -> DataFrame:
    return localize_messages(PlanInputs(spark, root).t.message_texts)


def run_recommend(spark: SparkSession, root: str) -> DataFrame:
    p = PlanInputs(spark, root)
    return rec.recommend(p.requests, p.shared_rule_plans, p.t.kit_items, p.t.message_texts)


def run_flag_counts_by_activity_week(spark: SparkSession, root: str) -> DataFrame:
    p = PlanInputs(spark, root)
    plans = p.shared_rule_plans
    wk = plans.select("plan_id", "activity_type", monday_of(F.col("activity_date")).alias("week"))
    flags = rules.risk_flags(plans).join(wk, "plan_id")
    counted = flags.groupBy("week", "activity_type", "key").agg(F.countDistinct("plan_id").alias("plans"))
    totals = wk.groupBy("week", "activity_type").agg(F.count(F.lit(1)).alias("_all"))
    return counted.join(totals, ["week", "activity_type"]).select(
        "week", "activity_type", "key", "plans", (F.col("plans") / F.col("_all")).alias("share"))


def run_radius_join(spark: SparkSession, root: str, radius_km: float = 8.0) -> DataFrame:
    p = PlanInputs(spark, root)
    return enrich.radius_join(p.requests, p.t.geo_features, radius_km)


def run_bbox_join(spark: SparkSession, root: str, half_deg: float = 0.1) -> DataFrame:
    p = PlanInputs(spark, root)
    return enrich.bbox_join(p.requests, p.t.geo_features, half_deg)


def run_nearby_articles(spark: SparkSession, root: str) -> DataFrame:
    p = PlanInputs(spark, root)
    return enrich.nearby_articles(p.requests, p.t.geo_features)


def run_nearby_heritage(spark: SparkSession, root: str) -> DataFrame:
    p = PlanInputs(spark, root)
    return enrich.nearby_heritage(p.requests, p.t.geo_features)


def run_nearby_occurrences(spark: SparkSession, root: str) -> DataFrame:
    p = PlanInputs(spark, root)
    return enrich.nearby_occurrences(p.requests, p.t.geo_features)


def run_nearby_observations(spark: SparkSession, root: str) -> DataFrame:
    p = PlanInputs(spark, root)
    return enrich.nearby_observations(p.requests, p.t.geo_features)


def run_nearby_protected_areas(spark: SparkSession, root: str) -> DataFrame:
    p = PlanInputs(spark, root)
    return enrich.nearby_protected_areas(p.requests, p.t.geo_features)


def run_access_notes(spark: SparkSession, root: str) -> DataFrame:
    p = PlanInputs(spark, root)
    return enrich.access_notes(p.requests, p.t.geo_features)


def run_access_notes_by_area(spark: SparkSession, root: str) -> DataFrame:
    """How many outings of each area and month meet each access restriction or barrier."""
    p = PlanInputs(spark, root)
    notes = enrich.access_notes(p.requests, p.t.geo_features)
    return reports.access_notes_by_area(p.requests, notes, enrich.admin_context(p.requests, p.t.gazetteer))


def run_replan_queue(spark: SparkSession, root: str) -> DataFrame:
    """Plans to plan again, and why."""
    p = PlanInputs(spark, root)
    return reports.replan_queue(p.requests, p.t.audit_log)


def run_service_health_daily(spark: SparkSession, root: str) -> DataFrame:
    """Calls, faults and unserved plans of each outside service per day."""
    return reports.service_health_daily(PlanInputs(spark, root).t.plan_responses)


def run_known_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Known tracks for plans whose route is a straight line, with the risks that the line hides."""
    p = PlanInputs(spark, root)
    p.share_routes()
    return alternatives.known_tracks(p.requests, p.routes, p.tracks, p.shared_rule_plans)


def run_likely_species(spark: SparkSession, root: str) -> DataFrame:
    p = PlanInputs(spark, root)
    return enrich.likely_species(p.requests, p.t.geo_features)


def run_merge_pois(spark: SparkSession, root: str) -> DataFrame:
    p = PlanInputs(spark, root)
    return enrich.merge_pois(p.requests, p.t.geo_features)


def run_place_facts(spark: SparkSession, root: str) -> DataFrame:
    p = PlanInputs(spark, root)
    return enrich.place_facts(p.requests, p.t.geo_features, p.t.gazetteer)


def run_reverse_geocode_labels(spark: SparkSession, root: str) -> DataFrame:
    p = PlanInputs(spark, root)
    return enrich.reverse_geocode_labels(p.requests, p.t.gazetteer)


def run_admin_context(spark: SparkSession, root: str) -> DataFrame:
    p = PlanInputs(spark, root)
    return enrich.admin_context(p.requests, p.t.gazetteer)


def _decisions(p: PlanInputs) -> DataFrame:
    from .audit import DECISIONS
    a = p.t.audit_log.filter((F.col("actor") == "reviewer") & F.col("action").isin(*DECISIONS))
    note = F.get_json_object(F.col("payload"), "$.note")
    return a.dropDuplicates(["event_id"]).select("plan_id", F.col("action").alias("decision"), note.alias("note"))


def draft_dossiers(p: PlanInputs, bundle, providers: Sequence[Callable]) -> DataFrame:
    """Draft dossiers with the narrative that the first answering language model writes."""
    from .dossiers import compose_dossiers, grounding_prompts
    from .inference import complete_prompts
    written = complete_prompts(grounding_prompts(bundle), providers)
    return compose_dossiers(p, bundle, written.select("plan_id", F.col("completion").alias("narrative")))


def run_compose_dossiers(spark: SparkSession, root: str, providers: Sequence[Callable] = ()) -> DataFrame:
    from .dossiers import plan_bundle
    p = PlanInputs(spark, root)
    return draft_dossiers(p, plan_bundle(p), providers)


def run_plan_outings(spark: SparkSession, root: str, out: str | None = None,
                     providers: Sequence[Callable] = ()) -> DataFrame:
    """Dossiers with their transport options; stage events are published to ``out``."""
    from ..session import scratch_path
    from .dossiers import plan_bundle, stage_events
    p = PlanInputs(spark, root)
    b = plan_bundle(p)
    out = out or scratch_path(spark, "plan-outings")
    stage_events(b).write.mode("overwrite").json(f"{out}/stage_events")
    opts = b.transport.groupBy("plan_id").agg(F.transform(F.array_sort(F.collect_list(F.struct(
        "pos", "mode", "distance_km", "duration_min", "note_keys", F.col("link").alias("map_link")))),
        lambda x: x.dropFields("pos")).alias("transport"))
    return draft_dossiers(p, b, providers).join(opts, "plan_id", "left")


def run_stage_event_publish(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from ..session import scratch_path
    from .dossiers import plan_bundle, stage_events
    p = PlanInputs(spark, root)
    events = stage_events(plan_bundle(p), _decisions(p))
    out = out or scratch_path(spark, "stage-events-out")
    events.write.mode("overwrite").json(f"{out}/events")
    return spark.read.schema("topic string, value string").json(f"{out}/events")


def run_planning_fault_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Error and warning messages of the planning steps, published as JSON lines under ``out``."""
    from ..session import scratch_path
    from .dossiers import fault_messages
    p = PlanInputs(spark, root)
    recommended = rec.recommend(p.requests, p.shared_rule_plans, p.t.kit_items, p.t.message_texts)
    out = out or scratch_path(spark, "planning-faults")
    fault_messages(p.requests, p.weather, recommended, p.t.plan_responses).write.mode("overwrite").json(f"{out}/faults")
    return spark.read.schema("plan_id string, topic string, value string").json(f"{out}/faults")


def run_dossier_headers(spark: SparkSession, root: str) -> DataFrame:
    """Header fields and meeting points of each approved plan's document."""
    from .audit import plan_status
    from .dossiers import dossier_headers
    p = PlanInputs(spark, root)
    approved = plan_status(p.t.audit_log).filter(F.col("status") == "approved")
    return dossier_headers(p.requests, routes.resolve_endpoints(p.requests, p.tracks), p.routes, p.t.message_texts, approved)


def run_grounding_prompts(spark: SparkSession, root: str) -> DataFrame:
    from .dossiers import grounding_prompts, plan_bundle
    return grounding_prompts(plan_bundle(PlanInputs(spark, root)))


def run_dossier_export(spark: SparkSession, root: str, out: str | None = None,
                       providers: Sequence[Callable] = ()) -> DataFrame:
    """Documents of approved plans, written as JSON lines ``{plan_id, document}``."""
    from ..session import cut_lineage, scratch_path
    from .audit import plan_status
    from .dossiers import dossier_documents, plan_bundle
    p = PlanInputs(spark, root)
    approved = cut_lineage(plan_status(p.t.audit_log).filter(F.col("status") == "approved"))
    p.keep_plans(approved)
    docs = dossier_documents(draft_dossiers(p, plan_bundle(p), providers), approved)
    out = out or scratch_path(spark, "dossiers")
    docs.write.mode("overwrite").json(f"{out}/documents")
    return spark.read.schema("plan_id string, document string").json(f"{out}/documents")
