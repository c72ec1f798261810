"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from shipcheck.plans import analysis, audits


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", ["int_experiment_user_metrics", "mart_experiment_result",
                                  "mart_segment_performance", "variant_summary", "experiment_lift",
                                  "segment_diagnostics", "cohort_diagnostics", "guardrail_review"])
def test_fact_table_reads_events_once(spark, sf_tiny, name):
    text = plan_text(getattr(analysis, name)(spark, sf_tiny))
    scans = [line for line in text.splitlines() if line.startswith("Location:") and "raw_events" in line]
    assert len(scans) == 1, text


@pytest.mark.parametrize("job, most", [(analysis.quality_suite, 3), (analysis.check_unique_key, 1), (analysis.check_relation, 1),
                                       (analysis.funnel_rates, 1), (analysis.orphan_events, 1), (analysis.check_time_order, 1)])
def test_checks_share_scans_of_the_events(spark, sf_tiny, job, most):
    """Jobs that look for hot keys first scan the events once more, before this plan."""
    text = plan_text(job(spark, sf_tiny))
    scans = [line for line in text.splitlines() if line.startswith("Location:") and "raw_events" in line]
    assert len(scans) <= most, text


def test_event_filter_reaches_the_scan(spark, sf_tiny):
    text = plan_text(analysis.int_user_activation(spark, sf_tiny))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters:") and "event_name" in line]
    assert pushed and "create_routine" in pushed[0]


@pytest.mark.parametrize("job", [analysis.int_experiment_user_metrics, analysis.quality_suite,
                                 analysis.final_decision, analysis.funnel_rates, audits.sequence_events,
                                 analysis.orphan_events, analysis.check_time_order])
def test_no_python_in_the_plan(spark, sf_tiny, job):
    text = plan_text(job(spark, sf_tiny))
    assert "PythonUDF" not in text and "EvalPython" not in text and "ArrowEvalPython" not in text


def test_scans_read_only_needed_columns(spark, sf_tiny):
    text = plan_text(analysis.mart_funnel_daily(spark, sf_tiny))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    assert len(schemas) == 1
    assert "session_id" not in schemas[0] and "event_sequence" not in schemas[0]


def test_fact_table_joins_share_one_user_partitioning(spark, sf_tiny):
    # Without broadcasts, as on a large cluster: every join of the fact table
    # is keyed on the user alone, so the rows are never re-shuffled between joins.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(analysis.int_experiment_user_metrics(spark, sf_tiny))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in text.splitlines() if line.startswith("Left keys")]
    assert joins and all("signup_date" not in line and "_date" not in line for line in joins), joins
