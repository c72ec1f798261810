"""Comparison of stacked what-if data sets, each behind its own quality gate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcheck.functions.stats import round6
from shipcheck.operators import quality as q
from shipcheck.operators import scenario_checks as by_scenario
from shipcheck.operators.evidence import suggest
from shipcheck.plans.decisions import STORED_FOR_DECISIONS
from shipcheck.plans.models import ModelGraph
from shipcheck.session import scratch_path
from shipcheck.sources import files
from shipcheck.sources.tables import table_path

#: The columns of each table that hold ids.
ID_COLUMNS = {"users": ["user_id"], "events": ["event_id", "user_id", "session_id"], "sessions": ["session_id", "user_id"],
              "experiments": ["user_id"], "payments": ["payment_id", "user_id"]}


def stacked_graph(spark: SparkSession, source_dir: str, folder: str) -> ModelGraph:
    """The models of all scenarios together, stored where several outputs need them."""
    raw = {f"raw_{name}": by_scenario.with_own_ids(spark.read.parquet(table_path(source_dir, f"scenario_{name}")), ids)
           for name, ids in ID_COLUMNS.items()}
    return ModelGraph(raw).with_stored(spark, folder, STORED_FOR_DECISIONS)


def scenario_quality_checks(graph: ModelGraph, scenarios: DataFrame) -> DataFrame:
    """Every default check for every scenario."""
    users, events, sessions, assignments, payments = (graph.raw[f"raw_{name}"] for name in ID_COLUMNS)
    activation = graph.int_user_activation.withColumn("scenario", by_scenario.scenario_of(F.col("user_id")))
    table_checks = [
        (users, [q.row_count("raw_users"), q.row_count("stg_users"), q.not_null("raw_users", "user_id"),
                 q.accepted_values("raw_users", "device_type", q.ALLOWED_DEVICES),
                 q.accepted_values("raw_users", "acquisition_channel", q.ALLOWED_CHANNELS)]),
        (events, [q.row_count("raw_events"), q.row_count("stg_events"), q.not_null("raw_events", "event_id"),
                  q.not_null("raw_events", "user_id"), q.not_null("raw_events", "event_name")]),
        (assignments, [q.row_count("raw_experiments"), q.not_null("raw_experiments", "variant"),
                       q.accepted_values("raw_experiments", "variant", q.ALLOWED_VARIANTS)]),
        (sessions, [q.row_count("raw_sessions")]),
        (payments, [q.row_count("raw_payments")]),
        (activation, [q.row_count("int_user_activation"), q.metric_range("activation_rate", "activated_24h")]),
    ]
    frames = [by_scenario.run_table_checks(table, scenarios, checks) for table, checks in table_checks]
    frames += [by_scenario.check_unique_key(users, scenarios, "raw_users", "user_id"),
               by_scenario.check_unique_key(events, scenarios, "raw_events", "event_id"),
               by_scenario.check_unique_key(sessions, scenarios, "raw_sessions", "session_id"),
               by_scenario.check_relation(events, users, scenarios, "raw_events", "raw_users"),
               by_scenario.check_relation(assignments, users, scenarios, "raw_experiments", "raw_users"),
               by_scenario.check_experiment_balance(assignments)]
    return reduce(DataFrame.unionByName, (frame.select(*by_scenario.CHECK_COLUMNS) for frame in frames))


def scenario_quality_matrix(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quality, evidence and decision of every experiment of every scenario.

    A scenario's failed checks turn its own decisions into Investigate and no
    other's.  Saves the checks of all scenarios as ``quality_checks``.
    """
    out = output_dir or scratch_path(spark, "scenario-quality")
    graph = stacked_graph(spark, source_dir, f"{out}/models")
    scenarios = files.store_and_reload(
        reduce(DataFrame.unionAll, (table.select("scenario").distinct() for table in graph.raw.values())).distinct(), f"{out}/scenarios")
    checks = files.store_and_reload(scenario_quality_checks(graph, scenarios), f"{out}/quality_checks")
    experiments = graph.experiments.where(F.col("scenario").isNotNull())
    evidence = graph.evidence.select("scenario", "experiment_name", "lift_raw", "p_raw", "guardrail_status", "suggested_decision")
    rows = (by_scenario.quality_reports(checks).join(experiments, "scenario", "left").join(evidence, ["scenario", "experiment_name"], "left"))
    blocked = (F.col("quality_status") == "FAIL") | F.col("suggested_decision").isNull()
    decision = F.when(blocked, "Investigate").otherwise(suggest(F.col("lift_raw"), F.col("p_raw"), F.col("guardrail_status")))
    return rows.select("scenario", "experiment_name", "quality_status", "pass_count", "warn_count", "fail_count",
                       round6(F.col("lift_raw")).alias("absolute_lift"), round6(F.col("p_raw")).alias("p_value"), "guardrail_status",
                       "suggested_decision", decision.alias("decision"))
