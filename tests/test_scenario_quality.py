from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shipcheck.plans import analysis, decisions
from shipcheck.plans.scenarios import ID_COLUMNS, scenario_quality_matrix
from shipcheck.sources.schemas import RAW_SCHEMAS
from shipcheck.sources.tables import table_path


def tables_of(spark, source_dir):
    return {name: spark.read.parquet(table_path(source_dir, f"scenario_{name}")) for name in ID_COLUMNS}


def matrix(spark, folder):
    return {(r.scenario, r.experiment_name): r for r in scenario_quality_matrix(spark, folder).collect()}


@pytest.fixture(scope="module")
def stacked(spark, sf_tiny):
    return matrix(spark, sf_tiny)


@pytest.mark.parametrize("scenario", ["strong_positive", "quality_failure", "lost_payments"])
def test_equals_the_scenario_evaluated_alone(spark, sf_tiny, stacked, scenario, tmp_path):
    for name, table in tables_of(spark, sf_tiny).items():
        alone = table.where(F.col("scenario") == scenario).select(*(f.name for f in RAW_SCHEMAS[f"raw_{name}"]))
        alone.write.parquet(table_path(str(tmp_path), f"raw_{name}"))
    report = analysis.quality_report(spark, str(tmp_path)).first()
    decided = {r.experiment_name: r for r in decisions.decision_run(spark, str(tmp_path)).collect()}
    figures = {r.experiment_name: r for r in analysis.suggested_decision(spark, str(tmp_path)).collect()}
    own = {experiment: row for (s, experiment), row in stacked.items() if s == scenario}
    assert own.keys() == decided.keys() and own
    for experiment, row in own.items():
        assert (row.quality_status, row.pass_count, row.warn_count, row.fail_count) == (report.status, report.pass_count, report.warn_count, report.fail_count)
        assert (row.suggested_decision, row.decision) == (decided[experiment].suggested_decision, decided[experiment].decision)
        expected = figures[experiment]
        assert (row.absolute_lift, row.p_value, row.guardrail_status) == (expected.absolute_lift, expected.p_value, expected.guardrail_status)


def test_damage_stays_within_its_scenario(spark, sf_tiny, stacked, tmp_path):
    """Damage made up for the test: one scenario loses its users' devices, another all tables but one."""
    for name, table in tables_of(spark, sf_tiny).items():
        if name == "users":
            table = table.withColumn("device_type", F.when(F.col("scenario") == "neutral", "fridge").otherwise(F.col("device_type")))
        if name != "sessions":
            table = table.where("scenario != 'refund_risk'")
        table.write.parquet(table_path(str(tmp_path), f"scenario_{name}"))
    damaged = matrix(spark, str(tmp_path))
    others = lambda rows: {key: row for key, row in rows.items() if key[0] not in ("neutral", "refund_risk")}
    assert others(damaged) == others(stacked) and others(stacked)
    neutral = damaged["neutral", "onboarding_v2"]
    assert (neutral.decision, neutral.quality_status) == ("Investigate", "FAIL")
    lost = damaged["refund_risk", None]
    assert (lost.decision, lost.suggested_decision, lost.absolute_lift) == ("Investigate", None, None) and lost.fail_count >= 7
