"""Small made-up inputs with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from shipcheck.functions.stats import upper_normal_tail
from shipcheck.operators import evidence, marts, quality, staging, user_models
from shipcheck.plans import analysis, decisions, streams
from shipcheck.sources import files
from shipcheck.sources.schemas import RAW_EVENTS, RAW_USERS
from shipcheck.sources.tables import require_tables

MONDAY = dt.datetime(2026, 1, 5, 9)


def users(spark, *ids):
    return staging.stg_users(spark.createDataFrame([(i, MONDAY, "organic", "mobile", "20s") for i in ids], RAW_USERS))


def events(spark, *rows):
    return staging.stg_events(spark.createDataFrame(
        [(event_id, user, "s", name, MONDAY + dt.timedelta(hours=hour), 1) for event_id, user, name, hour in rows], RAW_EVENTS))


def test_normal_tail_keeps_its_digits(spark):
    z = [i / 4 for i in range(-40, 121)]
    found = spark.createDataFrame([(x,) for x in z], "z double").select("z", upper_normal_tail(F.col("z")).alias("p")).collect()
    for row in found:
        assert row.p == pytest.approx(math.erfc(row.z / math.sqrt(2)) / 2, rel=1e-9)


def test_event_id_of_two_users_counts_once_in_their_week(spark):
    log = events(spark, ("e1", "a", "create_routine", 1), ("e1", "b", "create_routine", 2), ("e2", "b", "complete_routine", 3),
                 ("e3", "a", "onboarding_start", 1), ("e4", "stranger", "create_routine", 1), (None, "a", "create_routine", 4))
    found = marts.funnel_rates(users(spark, "a", "b", "c", None), log).collect()
    assert [tuple(row) for row in found] == [(dt.date(2026, 1, 5), 3, 1, 0, 1, 1, 1 / 3, 0.0, 1.0)]


def test_secondary_metrics_of_both_arms(spark):
    log = events(spark, ("1", "a", "onboarding_start", 1), ("2", "a", "onboarding_complete", 2), ("3", "b", "onboarding_start", 1),
                 ("r", "a", "create_routine", 3), ("r", "b", "create_routine", 3), ("s", "b", "create_routine", 4),
                 ("t", "b", "complete_routine", 5), ("4", "c", "onboarding_start", 1))
    pairs = [("a", "A"), ("a", "A"), ("b", "A"), ("b", "B"), ("c", "B"), ("stranger", "B"), ("c", "X"), (None, "A")]
    rows = [(user, "test", variant, None) for user, variant in pairs] + [("a", "one arm", "A", None), ("a", None, "B", None)]
    assigned = spark.createDataFrame(rows, "user_id string, experiment_name string, variant string, scenario string")
    paying = spark.createDataFrame([("a", 1, 0), ("b", 1, 1), (None, 1, 1)], "user_id string, trial_started int, paid_converted int")
    found = marts.secondary_metrics(users(spark, "a", "b", "c", "c", None), assigned, log, paying).collect()
    assert {row.metric: tuple(row) for row in found} == {metric: (None, "test", metric, *figures) for metric, figures in {
        "onboarding_completion_rate": (1, 2, 0.5, 0, 2, 0.0, -0.5), "routine_completion_rate": (1, 2, 0.5, 1, 2, 0.5, 0.0),
        "trial_start_rate": (2, 2, 1.0, 1, 2, 0.5, -0.5), "paid_conversion_rate": (1, 2, 0.5, 1, 2, 0.5, 0.0)}.items()}
    assert len(found) == 4


def test_daily_funnel_counts_users_once_a_day_and_step(spark):
    log = events(spark, ("1", "a", "signup", 0), ("2", "a", "signup", 1), ("3", "b", "signup", 2), ("4", "a", "signup", 30), ("5", None, "signup", 1))
    found = marts.mart_funnel_daily(log).where("users > 0")
    assert {(str(row.event_date), row.step, row.users) for row in found.collect()} == {("2026-01-05", "signup", 2), ("2026-01-06", "signup", 1)}


def test_first_routine_is_the_earliest(spark):
    log = events(spark, ("1", "a", "create_routine", 5), ("2", "a", "create_routine", 3), ("3", "a", "signup", 1), ("4", "b", "signup", 1))
    assert [tuple(row) for row in user_models.first_event(log, "create_routine").collect()] == [("a", MONDAY + dt.timedelta(hours=3))]


def test_csv_keeps_strings_that_look_like_null(spark, tmp_path):
    values = ["\\N", "\\\\N", None, "", "\\", "N", "\\Nx", "a\\N"]
    table = spark.createDataFrame([(str(i), value) for i, value in enumerate(values)], "id string, value string")
    files.write_csv(table, f"{tmp_path}/t")
    back = files.read_csv_by_header(spark, f"{tmp_path}/t", table.schema)
    assert {int(row.id): row.value for row in back.collect()} == dict(enumerate(values))


def test_stream_reads_the_same_files_as_a_batch(spark, sf_tiny, tmp_path):
    one, many = tmp_path / "one", tmp_path / "many"
    one.mkdir()
    for name in ("raw_events.parquet", "raw_events_old.parquet"):
        shutil.copy(f"{sf_tiny}/raw_events.parquet", one / name)
    (many / "raw_events.parquet").mkdir(parents=True)
    for name in ("part-0.parquet", "part-1"):
        shutil.copy(f"{sf_tiny}/raw_events.parquet", many / "raw_events.parquet" / name)
    rows = spark.read.parquet(f"{sf_tiny}/raw_events.parquet").count()
    assert streams.stream_event_ingest(spark, str(one)).count() == rows
    assert streams.stream_event_ingest(spark, str(many)).count() == 2 * rows


def test_quality_report_and_memos_are_saved(spark, sf_tiny, tmp_path):
    summary = analysis.quality_report(spark, sf_tiny, f"{tmp_path}/quality").first()
    part = next(name for name in os.listdir(tmp_path / "quality/quality_report") if name.startswith("part"))
    saved = json.loads((tmp_path / "quality/quality_report" / part).read_text())
    assert len(saved["checks"]) == saved["summary"]["total"] == summary.total_checks and saved["generated_at"]
    memos = decisions.decision_memo(spark, sf_tiny, f"{tmp_path}/memos").count()
    assert memos == sum(name.startswith("memo_id=") for name in os.listdir(tmp_path / "memos/decision_memo"))


def test_sample_ratio_counts_users_of_one_arm(spark):
    rows = [(f"u{i}", "A" if i < 60 else "B") for i in range(100)] + [("u1", "A"), ("x", "A"), ("x", "B"), ("y", "C"), ("z", None)]
    table = spark.createDataFrame([(None, "test", user, arm) for user, arm in rows], "scenario string, experiment_name string, user_id string, variant string")
    assert [tuple(row) for row in quality.sample_ratio_test(table).collect()] == [(None, "test", 60, 40, 1, 4.0, 0.0455, "PASS")]


def test_guardrail_interval_takes_the_status_of_the_review(spark):
    """637 of 2,008 and 769 of 2,503 differ by a bit less than the limit, and by more once both are rounded."""
    rows = [(f"{arm}{i}", arm, int(i < revisits)) for arm, revisits, size in (("A", 637, 2008), ("B", 769, 2503)) for i in range(size)]
    facts = spark.createDataFrame(rows, "user_id string, variant string, revisited_d7 int").select(
        "*", F.lit("s").alias("scenario"), F.lit("x").alias("experiment_name"), F.lit(0).alias("refunded"), F.lit(1).alias("session_count"))
    found = {row.guardrail: row for row in evidence.guardrail_intervals(facts).collect()}
    a, b = round(637 / 2008, 6), round(769 / 2503, 6)
    assert found["d7_revisit"].status == ("WARN" if b - a < -0.01 else "PASS") == "WARN" and 769 / 2503 - 637 / 2008 >= -0.01


def test_guardrail_intervals(spark):
    # D7 revisits fall from 80 to 20 of 100; refunds stay at none; sessions stay at 2 for everyone.
    rows = [("s", "test", arm, int(i < seen), 0, 2) for arm, seen in (("A", 80), ("B", 20)) for i in range(100)]
    table = spark.createDataFrame(rows, "scenario string, experiment_name string, variant string, revisited_d7 int, refunded int, session_count long")
    found = {row.guardrail: tuple(row)[3:] for row in evidence.guardrail_intervals(table).collect()}
    assert found == {"d7_revisit": (-0.6, -0.710872, -0.489128, -0.01, "WARN", "clear_warn"),
                     "refund_rate": (0.0, 0.0, 0.0, 0.01, "PASS", "clear_pass"),
                     "session_activity": (0.0, 0.0, 0.0, -0.1, "PASS", "clear_pass")}


def test_holm_correction_of_segments(spark):
    # In ascending order w counts 4-fold, x and y 3-fold; z has equal arms and p = 0.5.
    rows = [("s", "test", "d", name, 50, 100, b, 100, (b - 50) / 100) for name, b in (("x", 65), ("y", 65), ("z", 50), ("w", 80))]
    rows += [("s", "test", "d", "none", 0, 10, 0, 10, 0.0), ("s", "other", "d", "x", 50, 100, 65, 100, 0.15)]
    table = spark.createDataFrame(rows, "scenario string, experiment_name string, dimension string, segment string, activated_a long, "
                                        "users_a long, activated_b long, users_b long, absolute_lift double")
    found = {(row.experiment_name, row.segment): tuple(row)[4:] for row in evidence.segment_rollout_adjusted(table).collect()}
    p = math.erfc(0.15 / math.sqrt(0.575 * 0.425 * 0.02) / math.sqrt(2)) / 2
    assert found["other", "x"] == (pytest.approx(p, abs=1e-6), found["other", "x"][0], "include")
    assert found["test", "x"] == found["test", "y"] == (found["other", "x"][0], pytest.approx(3 * p, abs=1e-6), "include")
    assert found["test", "z"] == (0.5, 0.5, "follow_up") and found["test", "none"] == (None, None, "follow_up")


def test_power_analysis(spark):
    columns = "scenario string, experiment_name string, users_a long, users_b long, rate_a double, rate_b double, absolute_lift double"
    rows = [(None, "up", 200, 200, 0.5, 0.6, 0.1), (None, "down", 800, 800, 0.5, 0.4, -0.1), (None, "none", 10, 10, 0.0, 0.5, 0.5)]
    found = {row.experiment_name: tuple(row)[6:] for row in evidence.power_analysis(spark.createDataFrame(rows, columns)).collect()}
    k = 2.486474860524386
    assert found["up"] == pytest.approx((k * 0.05, k * k * 49))
    assert found["down"] == (pytest.approx(k * 0.025), None)
    assert found["none"] == (None, pytest.approx(k * k))


def test_sequential_monitor(spark):
    day = [dt.date(2026, 1, i) for i in range(1, 5)]
    rows = [(None, "test", "A", day[0], 0)] * 100 + [(None, "test", "B", day[1], int(i < 50)) for i in range(100)]
    rows += [(None, "test", "A", day[2], 1)] * 50 + [(None, "test", "C", day[3], 1), (None, None, "A", day[3], 1), (None, "test", "A", None, 1)]
    table = spark.createDataFrame(rows, "scenario string, experiment_name string, variant string, signup_date date, activated_24h int")
    looks = evidence.sequential_lift_monitor(table).orderBy("look_date").collect()
    v, t, d = 0.25 * 0.75 * 0.02, 0.0025, 0.5
    p = 1 / (math.sqrt(v / (v + t)) * math.exp(t * d * d / (2 * v * (v + t))))
    assert [tuple(row)[2:8] for row in looks] == [(day[1], 100, 0, 100, 50, 0.5), (day[2], 150, 50, 100, 50, 0.166667)]
    assert [row.always_valid_p for row in looks] == [pytest.approx(p, abs=1e-6)] * 2 and all(row.significant for row in looks)


def test_decisions_from_csv_equal_those_from_parquet(spark, odd_dir, tmp_path):
    for name, table in require_tables(spark, odd_dir).items():
        files.write_csv(table.select(*reversed(table.columns)), f"{tmp_path}/csv/{name}")
    found = decisions.csv_decision_run(spark, f"{tmp_path}/csv", f"{tmp_path}/out")
    arms = analysis.proportion_ztest(spark, odd_dir).collect()
    assert {tuple(row)[:6] for row in found.where("users_a is not null").collect()} == {tuple(row)[:6] for row in arms}
    expected = {tuple(row) for row in analysis.final_decision(spark, odd_dir).collect()}
    assert {tuple(row) for row in found.select("scenario", "experiment_name", "quality_status", "decision").collect()} == expected


def test_delivered_rows_are_stored_once(spark, odd_dir, tmp_path):
    for name, table in require_tables(spark, odd_dir).items():
        files.write_csv(table, f"{tmp_path}/csv/{name}")
    decisions.csv_decision_run(spark, f"{tmp_path}/csv", f"{tmp_path}/out")
    parts = [part.parent for part in (tmp_path / "out").rglob("*.parquet") if part.is_file()]
    tables = {folder.parent if "=" in folder.name else folder for folder in parts}
    assert [t.name for t in tables if "event_id" in spark.read.parquet(str(t)).columns] == ["stg_events"]
