"""Shared inputs of the planning jobs, derived lazily from one data folder.

Accessors return lazy DataFrames, except the typed requests, which every
stage reuses and which are therefore materialised once per job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..tables import Tables
from .intake import normalize_requests
from .routes import resolve_route, routed_metrics, track_summary
from .weather import resolve_weather


class PlanInputs:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.t = Tables(spark, root)

    @cached_property
    def requests(self) -> DataFrame:
        """Typed requests, materialised once in the checkpoint folder.

        Every planning stage joins back to this table, so it is computed once
        (including the geocoding step) instead of once per use in the plan.
        """
        return cut_lineage(normalize_requests(self.t.outing_requests, self.t.gazetteer))

    def keep_plans(self, plans: DataFrame) -> None:
        """Leave out all requests but those of ``plans`` from every later step."""
        self.__dict__["requests"] = cut_lineage(self.requests.join(plans.select("plan_id"), "plan_id", "left_semi"))

    def take(self, submissions: DataFrame) -> None:
        """Plan these submissions instead of the whole table, with their own recorded answers and tracks."""
        self.t.outing_requests = submissions
        for name, key in (("plan_responses", "plan_id"), ("gpx_uploads", "track_id")):
            setattr(self.t, name, getattr(self.t, name).join(submissions.select(key).distinct(), key, "left_semi"))

    @cached_property
    def tracks(self) -> DataFrame:
        return track_summary(self.t.gpx_uploads)

    @cached_property
    def routed(self) -> DataFrame:
        return routed_metrics(self.t.plan_responses, self.requests)

    @cached_property
    def routes(self) -> DataFrame:
        return resolve_route(self.requests, self.tracks, self.routed, self.t.plan_responses)

    def share_routes(self) -> None:
        """Materialise the routes once, for jobs that read them in several places."""
        self.__dict__["routes"] = cut_lineage(self.routes)

    @cached_property
    def weather(self) -> DataFrame:
        return resolve_weather(self.requests, self.t.plan_responses)

    def rule_plans(self, with_route: bool = True) -> DataFrame:
        """Requests without an intake error, with their weather (and route)."""
        r = self.requests.filter(F.col("error").isNull() & F.col("activity_date").isNotNull())
        r = r.join(self.weather.drop("lead_days"), "plan_id", "left")
        if with_route:
            r = r.join(self.routes.select("plan_id", "distance_km", "ascent_m"), "plan_id", "left")
        return r

    @cached_property
    def shared_rule_plans(self) -> DataFrame:
        """``rule_plans()`` materialised once, for jobs that read it more than once."""
        return cut_lineage(self.rule_plans())

    @cached_property
    def located(self) -> DataFrame:
        """Requests whose start point is resolved, the input of the spatial lookups."""
        s = F.col("activity_start")
        return self.requests.filter(~((s["lat"] == 0.0) & (s["lon"] == 0.0)))
