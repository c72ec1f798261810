"""The model graph: raw tables -> staging -> per-user models -> marts.

``ModelGraph`` wires every model lazily from a set of raw (or stored) tables.
Members are built once and shared, so when several outputs are derived in one
job Spark sees the same sub-plans and reuses their exchanges.  Nothing here
runs a Spark job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shipcheck.operators import marts, quality, staging, user_models
from shipcheck.operators import evidence as ev
from shipcheck.sources import files
from shipcheck.sources.schemas import RAW_TABLES
from shipcheck.sources.tables import require_tables

STAGING_TABLES = ["stg_users", "stg_events", "stg_sessions", "stg_experiments", "stg_payments"]
INTERMEDIATE_TABLES = ["int_user_activation", "int_user_retention", "int_user_monetization",
                       "int_session_funnel", "int_experiment_user_metrics"]
MART_TABLES = ["mart_experiment_result", "mart_segment_performance", "mart_retention_cohort",
               "mart_decision_summary"]
MODEL_TABLES = STAGING_TABLES + INTERMEDIATE_TABLES + MART_TABLES


class ModelGraph:
    """Lazy models over five raw tables.

    ``overrides`` replaces any model by a stored copy (for example the staged
    tables read back from storage); everything downstream then reads it.
    """

    def __init__(self, raw: dict[str, DataFrame], overrides: dict[str, DataFrame] | None = None):
        self.raw = raw
        self.overrides = dict(overrides or {})

    @classmethod
    def from_source(cls, spark: SparkSession, source_dir: str, names=RAW_TABLES) -> ModelGraph:
        return cls(require_tables(spark, source_dir, names))

    def _model(self, name: str, build) -> DataFrame:
        return self.overrides[name] if name in self.overrides else build()

    def table(self, name: str) -> DataFrame:
        if name in self.raw:
            return self.raw[name]
        return getattr(self, name)

    # staging
    @cached_property
    def stg_users(self) -> DataFrame:
        return self._model("stg_users", lambda: staging.stg_users(self.raw["raw_users"]))

    @cached_property
    def stg_events(self) -> DataFrame:
        return self._model("stg_events", lambda: staging.stg_events(self.raw["raw_events"]))

    @cached_property
    def stg_sessions(self) -> DataFrame:
        return self._model("stg_sessions", lambda: staging.stg_sessions(self.raw["raw_sessions"]))

    @cached_property
    def stg_experiments(self) -> DataFrame:
        return self._model("stg_experiments", lambda: staging.stg_experiments(self.raw["raw_experiments"]))

    @cached_property
    def stg_payments(self) -> DataFrame:
        return self._model("stg_payments", lambda: staging.stg_payments(self.raw["raw_payments"]))

    # Per-user event facts feed both activation and retention.  Left lazy, the
    # optimizer prunes them differently for each consumer and scans the events
    # once per consumer; jobs that build both store them first (see
    # ``with_stored``) so the event log is scanned once.
    @cached_property
    def user_event_facts(self) -> DataFrame:
        return self._model("user_event_facts",
                           lambda: user_models.user_event_facts(self.stg_users, self.stg_events))

    def with_stored(self, spark: SparkSession, folder: str, names) -> ModelGraph:
        """A graph in which the named models are stored below ``folder`` and read back."""
        stored = dict(self.overrides)
        graph: ModelGraph = self
        for name in names:
            stored[name] = files.store_and_reload(getattr(graph, name), f"{folder}/{name}")
            graph = ModelGraph(self.raw, stored)
        return graph

    # intermediate
    @cached_property
    def int_user_activation(self) -> DataFrame:
        return self._model("int_user_activation", lambda: user_models.user_activation(
            self.stg_users, self.stg_experiments, self.user_event_facts))

    @cached_property
    def int_user_retention(self) -> DataFrame:
        return self._model("int_user_retention", lambda: user_models.user_retention(
            self.stg_users, self.user_event_facts))

    @cached_property
    def int_user_monetization(self) -> DataFrame:
        return self._model("int_user_monetization", lambda: user_models.user_monetization(self.stg_payments))

    @cached_property
    def session_summary(self) -> DataFrame:
        return user_models.session_summary(self.stg_sessions)

    @cached_property
    def int_session_funnel(self) -> DataFrame:
        return self._model("int_session_funnel", lambda: user_models.session_funnel(self.stg_events))

    @cached_property
    def int_experiment_user_metrics(self) -> DataFrame:
        return self._model("int_experiment_user_metrics", self._build_user_metrics)

    def _build_user_metrics(self) -> DataFrame:
        """From stored activation and retention when both exist; otherwise in
        one plan that reads the per-user event facts once."""
        if "int_user_activation" in self.overrides and "int_user_retention" in self.overrides:
            return user_models.experiment_user_metrics(
                self.int_user_activation, self.int_user_retention, self.session_summary,
                self.int_user_monetization)
        return user_models.experiment_user_metrics_from_facts(
            self.stg_users, self.stg_experiments, self.user_event_facts, self.session_summary,
            self.int_user_monetization)

    # marts
    @cached_property
    def mart_experiment_result(self) -> DataFrame:
        return self._model("mart_experiment_result",
                           lambda: marts.mart_experiment_result(self.int_experiment_user_metrics))

    @cached_property
    def mart_segment_performance(self) -> DataFrame:
        return self._model("mart_segment_performance",
                           lambda: marts.mart_segment_performance(self.int_experiment_user_metrics))

    @cached_property
    def mart_retention_cohort(self) -> DataFrame:
        return self._model("mart_retention_cohort",
                           lambda: marts.mart_retention_cohort(self.int_user_retention))

    @cached_property
    def mart_decision_summary(self) -> DataFrame:
        return self._model("mart_decision_summary",
                           lambda: marts.mart_decision_summary(self.mart_experiment_result))

    # analysis inputs
    @cached_property
    def variant_summary(self) -> DataFrame:
        return marts.variant_summary(self.int_experiment_user_metrics)

    @cached_property
    def evidence(self) -> DataFrame:
        return ev.with_evidence(ev.paired_arms(self.variant_summary))

    @cached_property
    def experiments(self) -> DataFrame:
        return ev.experiments(self.int_experiment_user_metrics)

    # quality
    def _with_staged_count(self, name: str, checks: list[quality.TableCheck]) -> list[DataFrame]:
        """Checks of a raw table and the row count of its staged copy.

        Staging keeps every row, so one scan counts both unless the copy is stored.
        """
        raw, staged = self.raw[f"raw_{name}"], quality.row_count(f"stg_{name}")
        if f"stg_{name}" in self.overrides:
            return [quality.run_table_checks(raw, checks), quality.run_table_checks(self.overrides[f"stg_{name}"], [staged])]
        return [quality.run_table_checks(raw, [*checks, staged])]

    @cached_property
    def quality_checks(self) -> DataFrame:
        """The default suite: 22 fixed checks plus one balance check per experiment."""
        q = quality
        frames = [
            *self._with_staged_count("users", [
                q.row_count("raw_users"), q.not_null("raw_users", "user_id"),
                q.accepted_values("raw_users", "device_type", q.ALLOWED_DEVICES),
                q.accepted_values("raw_users", "acquisition_channel", q.ALLOWED_CHANNELS)]),
            *self._with_staged_count("events", [
                q.row_count("raw_events"), q.not_null("raw_events", "event_id"),
                q.not_null("raw_events", "user_id"), q.not_null("raw_events", "event_name")]),
            q.run_table_checks(self.raw["raw_experiments"], [
                q.row_count("raw_experiments"), q.not_null("raw_experiments", "variant"),
                q.accepted_values("raw_experiments", "variant", q.ALLOWED_VARIANTS)]),
            q.run_table_checks(self.raw["raw_sessions"], [q.row_count("raw_sessions")]),
            q.run_table_checks(self.raw["raw_payments"], [q.row_count("raw_payments")]),
            q.run_table_checks(self.int_user_activation, [
                q.row_count("int_user_activation"),
                q.metric_range("activation_rate", "activated_24h")]),
            q.check_keys(self.raw, [*q.UNIQUE_KEYS, *q.USER_RELATIONS]),
            q.check_experiment_balance(self.stg_experiments),
        ]
        return q.union_checks(frames)

    @cached_property
    def quality_report(self) -> DataFrame:
        return quality.quality_report(self.quality_checks)

    @cached_property
    def decisions(self) -> DataFrame:
        return ev.final_decision(self.experiments, self.evidence, self.quality_report)
