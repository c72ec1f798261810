"""Decision jobs: the gated decision run, scenario matrix, scorecard and memos.

The wide jobs store the per-user fact table once (``stored_graph``) and derive
evidence, marts and quality from the stored copy, so the fact table is built
once per run and a lost executor recomputes from stored files, not from the
raw event log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcheck.operators import evidence as ev
from shipcheck.operators import reporting
from shipcheck.operators.quality import quality_report
from shipcheck.operators.marts import EXPERIMENT_KEYS, SEGMENT_DIMENSIONS
from shipcheck.functions.ids import stable_id
from shipcheck.functions.time import utc_now_text
from shipcheck.plans.models import STAGING_TABLES, ModelGraph
from shipcheck.plans.storage import build_and_store_models, store_layer
from shipcheck.session import scratch_path
from shipcheck.sources import files
from shipcheck.sources.schemas import RAW_SCHEMAS, RAW_TABLES

# Stored in order: the shared event facts, the activation rows (read by the
# quality checks) and the fact table, which is built from the stored facts.
STORED_FOR_DECISIONS = ("user_event_facts", "int_user_activation", "int_experiment_user_metrics")


def stored_graph(spark: SparkSession, source_dir: str, folder: str | None = None,
                 names=STORED_FOR_DECISIONS) -> ModelGraph:
    """The model graph with the named models stored and read back, in order."""
    target = folder or scratch_path(spark, "facts")
    return ModelGraph.from_source(spark, source_dir).with_stored(spark, target, names)


def _null_safe_left(left: DataFrame, right: DataFrame, right_cols) -> DataFrame:
    cond = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in EXPERIMENT_KEYS]
    return left.alias("l").join(right.alias("r"), cond, "left").select(
        "l.*", *[F.col(f"r.{c}") for c in right_cols])


def _matrix(graph: ModelGraph) -> DataFrame:
    evidence = graph.evidence.select(
        *EXPERIMENT_KEYS,
        F.col("activation_rate_a").alias("variant_a_activation"),
        F.col("activation_rate_b").alias("variant_b_activation"),
        F.round(F.col("lift_raw"), 6).alias("absolute_lift"),
        F.round(F.col("relative_lift_raw"), 6).alias("relative_lift"),
        F.round(F.col("p_raw"), 6).alias("p_value"),
        F.round(F.col("d7_delta_raw"), 6).alias("d7_revisit_delta"),
        F.round(F.col("refund_delta_raw"), 6).alias("refund_rate_delta"),
        F.round(F.col("sessions_relative_raw"), 6).alias("avg_sessions_relative_delta"),
        "session_activity_status", "guardrail_status")
    measures = [c for c in evidence.columns if c not in EXPERIMENT_KEYS]
    return _null_safe_left(graph.decisions, evidence, measures)


def scenario_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """One comparison row per scenario and experiment, all in one job."""
    graph = stored_graph(spark, source_dir)
    return _matrix(graph).select(
        *EXPERIMENT_KEYS, "quality_status", "decision",
        F.col("suggested_decision").alias("experiment_suggested_decision"),
        "variant_a_activation", "variant_b_activation", "absolute_lift", "relative_lift", "p_value",
        "d7_revisit_delta", "refund_rate_delta", "avg_sessions_relative_delta",
        "session_activity_status", "guardrail_status")


def review_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per experiment: the figures behind the review page."""
    graph = stored_graph(spark, source_dir)
    report = graph.quality_report.select("pass_count", "warn_count", "fail_count", "total_checks")
    sizes = None
    for name, col in (("mart_experiment_result", "experiment_mart_rows"),
                      ("mart_segment_performance", "segment_mart_rows"),
                      ("mart_retention_cohort", "cohort_mart_rows"),
                      ("mart_decision_summary", "decision_mart_rows")):
        count = getattr(graph, name).agg(F.count(F.lit(1)).alias(col))
        sizes = count if sizes is None else sizes.crossJoin(count)
    one_row = F.broadcast(report.crossJoin(sizes))
    return _matrix(graph).crossJoin(one_row).select(
        *EXPERIMENT_KEYS, "decision", "quality_status", "pass_count", "warn_count", "fail_count",
        "total_checks", "guardrail_status", "experiment_mart_rows", "segment_mart_rows",
        "cohort_mart_rows", "decision_mart_rows", "variant_a_activation", "variant_b_activation",
        "absolute_lift", "refund_rate_delta", "p_value")


def _records(graph: ModelGraph) -> DataFrame:
    segments = ev.segment_diagnostics(graph.int_experiment_user_metrics, SEGMENT_DIMENSIONS)
    return reporting.experiment_records(graph.evidence, graph.variant_summary, segments)


def experiment_result(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole nested evidence record per experiment with both arms."""
    return _records(stored_graph(spark, source_dir))


def decision_memo(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """One readable memo per experiment with its gated decision, also written as one document each."""
    graph = stored_graph(spark, source_dir)
    out = output_dir or scratch_path(spark, "decision-memos")
    memos = files.store_and_reload(reporting.decision_memo(graph.decisions, graph.evidence), f"{out}/rows")
    write_memos(memos, f"{out}/decision_memo")
    return memos


def format_evidence_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Printable labels for each experiment's headline evidence."""
    return reporting.evidence_labels(ModelGraph.from_source(spark, source_dir).evidence)


def quality_document(checks: DataFrame) -> DataFrame:
    """The saved quality report: summary, every check row and a UTC time."""
    status = F.col("status")
    fails, warns = F.count_if(status == "FAIL"), F.count_if(status == "WARN")
    return checks.agg(
        F.when(fails > 0, F.lit("FAIL")).when(warns > 0, F.lit("WARN")).otherwise(F.lit("PASS")).alias("status"),
        utc_now_text().alias("generated_at"),
        F.struct(F.count_if(status == "PASS").alias("pass"), warns.alias("warn"), fails.alias("fail"),
                 F.count(F.lit(1)).alias("total")).alias("summary"),
        F.sort_array(F.collect_list(F.struct("check_name", "check_type", "status", "observed"))).alias("checks"),
    )


def write_memos(memos: DataFrame, path: str) -> None:
    """One memo text file per experiment, in a folder ``memo_id=<id>``.

    The id is a stable hash of the NULL-aware keys, so an empty and a NULL
    scenario get different folders; the memo's first line names the experiment.
    """
    def tagged(c: str):
        return F.coalesce(F.concat(F.lit("value:"), F.col(c)), F.lit("null"))

    memo_id = stable_id("memo", *[tagged(k) for k in EXPERIMENT_KEYS])
    (memos.select(memo_id.alias("memo_id"), "memo_text").repartition("memo_id")
     .write.mode("overwrite").partitionBy("memo_id").text(path))


def decision_run(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Builds the models, runs every check, gates every experiment's evidence
    with data quality and saves the results.

    Saves below ``output_dir``: the stored models, ``quality_checks`` and
    ``quality_report`` (JSON), ``experiment_result`` (one nested JSON record
    per experiment), ``decisions`` and ``decision_memo`` (one text per
    experiment).  No failed check or missing arm stops the run.  Returns the
    decision of every experiment, read from the saved decisions.
    """
    return decide(spark, ModelGraph.from_source(spark, source_dir), output_dir or scratch_path(spark, "decision-run"))


def decide(spark: SparkSession, graph: ModelGraph, out: str) -> DataFrame:
    """``decision_run`` over the tables of ``graph``; models that it holds as stored copies are not stored again."""
    graph, _ = build_and_store_models(spark, graph, f"{out}/models")

    checks = files.store_and_reload(graph.quality_checks, f"{out}/quality_checks")
    files.write_json(quality_document(checks), f"{out}/quality_report")

    evidence = files.store_and_reload(graph.evidence, f"{out}/evidence")
    segments = ev.segment_diagnostics(graph.int_experiment_user_metrics, SEGMENT_DIMENSIONS)
    records = reporting.experiment_records(evidence, graph.variant_summary, segments)
    files.write_json(records.withColumn("generated_at", utc_now_text()), f"{out}/experiment_result")

    decisions = ev.final_decision(graph.experiments, evidence, quality_report(checks))
    stored = files.store_and_reload(decisions, f"{out}/decisions")
    write_memos(reporting.decision_memo(stored, evidence), f"{out}/decision_memo")
    return stored.select(*EXPERIMENT_KEYS, "quality_status", "suggested_decision", "decision")


def csv_decision_run(spark: SparkSession, csv_dir: str, output_dir: str | None = None) -> DataFrame:
    """``decision_run`` from raw tables delivered as CSV, one file or folder per table.

    Columns are matched by header name.  The text is parsed once, into the staged
    tables.  These keep every row and column, so the raw tables are read from
    them and need no copy of their own.  Returns each decision with the arm counts.
    """
    out = output_dir or scratch_path(spark, "csv-decision-run")
    delivered = files.read_csv_tables(spark, csv_dir, {t: RAW_SCHEMAS[t] for t in RAW_TABLES})
    staged, _ = store_layer(spark, ModelGraph(delivered), STAGING_TABLES, f"{out}/models")
    raw = {name: staged.table(name.replace("raw_", "stg_")).select(*table.columns) for name, table in delivered.items()}
    decided = decide(spark, ModelGraph(raw, staged.overrides), out)
    arms = files.read_stored(spark, f"{out}/evidence").withColumnsRenamed(
        {"activated_users_a": "activated_a", "activated_users_b": "activated_b"})
    counts = ["users_a", "activated_a", "users_b", "activated_b"]
    return _null_safe_left(decided, arms, counts).select(
        *EXPERIMENT_KEYS, *counts, "quality_status", "suggested_decision", "decision")
