"""Edge cases of the metric definitions, on small hand-built tables.

Every user, event, payment and arm count here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shipcheck.operators import evidence as ev
from shipcheck.operators import marts, quality, staging, user_models
from shipcheck.sources import schemas

T = dt.datetime


def users_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_USERS)


def events_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_EVENTS)


def exps_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_EXPERIMENTS)


def activation_of(spark, signup, routines):
    users = staging.stg_users(users_df(spark, [("u1", signup, "organic", "mobile", "20s")]))
    events = staging.stg_events(events_df(spark, [
        (f"e{i}", "u1", "s1", "create_routine", t, i) for i, t in enumerate(routines)]))
    assignments = staging.stg_experiments(exps_df(spark, [("u1", "x", "A", signup, "obs")]))
    per_user = user_models.user_activation(users, assignments, user_models.first_event(events))
    shared = user_models.user_activation(users, assignments, user_models.user_event_facts(users, events))
    flags = {per_user.first().activated_24h, shared.first().activated_24h}
    assert len(flags) == 1
    return flags.pop()


def test_activation_counts_hour_boundaries(spark):
    assert activation_of(spark, T(2026, 1, 1, 10, 0, 0), [T(2026, 1, 2, 10, 59, 59)]) == 1
    assert activation_of(spark, T(2026, 1, 1, 10, 59, 59), [T(2026, 1, 2, 11, 0, 0)]) == 0


def test_activation_has_no_lower_bound(spark):
    assert activation_of(spark, T(2026, 1, 5, 10, 0), [T(2026, 1, 1, 9, 0)]) == 1
    assert activation_of(spark, T(2026, 1, 5, 10, 0), []) == 0


def test_activation_uses_first_routine_only(spark):
    # The first routine is two days late; a later one cannot rescue it.
    assert activation_of(spark, T(2026, 1, 1, 10, 0), [T(2026, 1, 3, 10, 0), T(2026, 1, 1, 12, 0)]) == 1
    assert activation_of(spark, T(2026, 1, 1, 10, 0), [T(2026, 1, 3, 10, 0)]) == 0


def retention_of(spark, signup, visits):
    users = staging.stg_users(users_df(spark, [("u1", signup, "organic", "mobile", "20s")]))
    events = staging.stg_events(events_df(spark, [
        (f"e{i}", "u1", "s1", "return_visit", t, 1) for i, t in enumerate(visits)]))
    ret = user_models.user_retention(users, user_models.retention_flags(users, user_models.visit_days(events)))
    row = ret.first()
    return row.revisited_d1, row.revisited_d3, row.revisited_d7


def test_retention_windows(spark):
    signup = T(2026, 1, 1, 23, 59)
    assert retention_of(spark, signup, [T(2026, 1, 2, 0, 1)]) == (1, 1, 1)
    base = T(2026, 1, 10, 12, 0)
    assert retention_of(spark, base, [base]) == (0, 0, 0)
    assert retention_of(spark, base, [base + dt.timedelta(days=3)]) == (0, 1, 1)
    assert retention_of(spark, base, [base + dt.timedelta(days=7)]) == (0, 0, 1)
    assert retention_of(spark, base, [base + dt.timedelta(days=8)]) == (0, 0, 0)
    assert retention_of(spark, base, [None]) == (0, 0, 0)


def test_signup_week_starts_on_monday(spark):
    users = staging.stg_users(users_df(spark, [("u1", T(2026, 1, 4, 9, 0), None, None, None),
                                               ("u2", None, None, None, None)]))
    weeks = {r.user_id: r.signup_week for r in users.collect()}
    assert weeks == {"u1": dt.date(2025, 12, 29), "u2": None}


def test_refund_amount_is_absolute_sum(spark):
    payments = spark.createDataFrame([
        ("p1", "u1", "refund", T(2026, 1, 1), -100), ("p2", "u1", "refund", T(2026, 1, 2), 30),
        ("p3", "u1", "Refund", T(2026, 1, 3), -999), ("p4", "u2", "paid_conversion", T(2026, 1, 1), None),
    ], schemas.RAW_PAYMENTS)
    rows = {r.user_id: r for r in user_models.user_monetization(payments).collect()}
    assert rows["u1"].refund_amount == 70 and rows["u1"].refunded == 1
    assert rows["u2"].paid_amount is None and rows["u2"].paid_converted == 1


def test_session_means_include_users_without_sessions(spark):
    facts = spark.createDataFrame(
        [("obs", "x", "A", 0, 0, 0, 0, 2, 200.0, 0, 0, 0, 0, 0),
         ("obs", "x", "A", 0, 0, 0, 0, 0, 0.0, 0, 0, 0, 0, 0)],
        "scenario string, experiment_name string, variant string, activated_24h int, revisited_d1 int, "
        "revisited_d3 int, revisited_d7 int, session_count long, avg_session_seconds double, "
        "trial_started int, paid_converted int, refunded int, paid_amount long, refund_amount long")
    row = marts.mart_experiment_result(facts).first()
    assert row.avg_sessions == 1.0 and row.avg_session_seconds == 100.0


def test_assignment_join_keeps_unassigned_and_multiplies_repeats(spark):
    users = staging.stg_users(users_df(spark, [("u1", T(2026, 1, 1), "organic", "mobile", "20s"),
                                               ("u2", T(2026, 1, 1), "organic", "mobile", "20s"),
                                               (None, T(2026, 1, 1), "organic", "mobile", "20s")]))
    exps = exps_df(spark, [("u2", "x", "A", T(2026, 1, 1), "obs"), ("u2", "x", "B", T(2026, 1, 2), "obs")])
    rows = user_models.attach_assignment(users, exps).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r.variant)
    assert by_user["u1"] == [None] and sorted(by_user["u2"]) == ["A", "B"] and by_user[None] == [None]


def check_rows(frame):
    return {r.check_name: (r.status, r.observed) for r in frame.collect()}


def test_unique_key_counts_groups_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,), ("b",)], "k string")
    assert check_rows(quality.check_unique_key(df, "t", "k")) == {"unique_t_k": ("FAIL", 2.0)}


def test_accepted_values_ignore_null(spark):
    df = spark.createDataFrame([("A",), ("C",), (None,), ("b",), (" B",)], "variant string")
    out = check_rows(quality.run_table_checks(df, [quality.accepted_values("t", "variant", ("A", "B"))]))
    assert out == {"accepted_values_t_variant": ("FAIL", 3.0)}


def test_relation_counts_child_rows_including_null(spark):
    child = spark.createDataFrame([("x",), ("x",), (None,), ("p",)], "user_id string")
    parent = spark.createDataFrame([("p",), (None,)], "user_id string")
    out = check_rows(quality.check_relation(child, parent, "c", "p"))
    assert out == {"relation_c_p_user_id": ("FAIL", 3.0)}


def test_keys_of_several_tables_are_checked_together(spark):
    tables = {
        "users": spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "user_id string"),
        "visits": spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, None), (None, "x"), (None, "x")], "day int, user_id string"),
        "empty": spark.createDataFrame([], "user_id string")}
    checks = [quality.UniqueKey("users", ("user_id",)), quality.UniqueKey("visits", ("day", "user_id"), "one_visit_a_day"),
              quality.UniqueKey("empty", ("user_id",)), quality.Relation("visits", "users"),
              quality.Relation("visits", "users", null_counts=False), quality.Relation("users", "empty"), quality.Relation("empty", "users")]
    assert [tuple(row) for row in quality.check_keys(tables, checks).collect()] == [
        ("unique_users_user_id", "unique", "FAIL", 1.0), ("one_visit_a_day", "unique", "FAIL", 2.0), ("unique_empty_user_id", "unique", "PASS", 0.0),
        ("relation_visits_users_user_id", "relation", "FAIL", 3.0), ("relation_visits_users_user_id", "relation", "FAIL", 2.0),
        ("relation_users_empty_user_id", "relation", "FAIL", 4.0), ("relation_empty_users_user_id", "relation", "PASS", 0.0)]


def test_damaged_copy_changes_only_as_many_equal_rows_as_chosen(spark):
    from shipcheck.operators.assignment import inject_invalid_values

    rows = [("a", "A", 1)] * 3 + [("b", "A", 2)] * 4 + [("c", None, 3), (None, "B", None)]
    table = spark.createDataFrame(rows, "user_id string, variant string, day int").repartition(5)
    damaged = inject_invalid_values(table, "variant", "C", 5, ["day"])
    expected = [("a", "C", 1)] * 3 + [("b", "C", 2)] * 2 + [("b", "A", 2)] * 2 + rows[-2:]
    assert sorted(map(tuple, damaged.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("b_rows,total,status", [(45, 100, "PASS"), (55, 100, "PASS"), (56, 100, "WARN")])
def test_balance_bounds(spark, b_rows, total, status):
    rows = [("u", "x", "B", None, "obs")] * b_rows + [("u", "x", "A", None, "obs")] * (total - b_rows)
    out = check_rows(quality.check_experiment_balance(exps_df(spark, rows)))
    assert out == {"experiment_balance_x": (status, round(b_rows / total, 4))}


def paired_frame(spark, a, b):
    """Arm measures (users, activated, activation, d7, refund, sessions) of A and B."""
    cols = ["users", "activated_users", "activation_rate", "d7_revisit_rate", "refund_rate", "avg_sessions"]
    def typed(arm):
        return (arm[0], arm[1], *[float(v) for v in arm[2:]])
    rows = [("obs", "x", "A", *typed(a)), ("obs", "x", "B", *typed(b))]
    schema = ("scenario string, experiment_name string, variant string, users long, activated_users long, "
              "activation_rate double, d7_revisit_rate double, refund_rate double, avg_sessions double")
    return ev.with_evidence(ev.paired_arms(spark.createDataFrame(rows, schema), measures=cols))


def test_published_statistics(spark):
    # Arm counts published for the default scenario and their published results.
    a = (4982, 1502, round(1502 / 4982, 6), round(2400 / 4982, 6), round(11 / 4982, 6), round(9036 / 4982, 6))
    b = (5018, 1712, round(1712 / 5018, 6), round(2466 / 5018, 6), round(10 / 5018, 6), round(9277 / 5018, 6))
    evidence = paired_frame(spark, a, b)
    z = ev.proportion_ztest(evidence).first()
    ci = ev.lift_confidence_interval(evidence).first()
    lift = ev.experiment_lift(evidence).first()
    assert (z.z_stat, z.p_value) == (4.248928, 0.000011)
    assert (ci.ci_low, ci.ci_high) == (0.021398, 0.057974)
    assert (lift.absolute_lift, lift.relative_lift) == (0.039687, 0.131638)
    assert ev.suggested_decision(evidence).first().suggested_decision == "Ship"


def test_swapping_arms_negates_z(spark):
    e1 = ev.proportion_ztest(paired_frame(spark, (400, 100, 0.25, 0, 0, 1), (500, 150, 0.3, 0, 0, 1))).first()
    e2 = ev.proportion_ztest(paired_frame(spark, (500, 150, 0.3, 0, 0, 1), (400, 100, 0.25, 0, 0, 1))).first()
    assert e1.z_stat == -e2.z_stat


def test_zero_variance_gives_null_test_and_no_ship(spark):
    evidence = paired_frame(spark, (10, 0, 0.0, 0, 0, 1), (10, 0, 0.0, 0, 0, 1))
    z = ev.proportion_ztest(evidence).first()
    assert z.z_stat is None and z.p_value is None
    assert ev.experiment_lift(evidence).first().relative_lift is None
    assert ev.suggested_decision(evidence).first().suggested_decision == "Hold"


def test_d7_guardrail_compares_doubles(spark):
    evidence = paired_frame(spark, (100, 10, 0.1, 0.50, 0, 1), (100, 20, 0.2, 0.49, 0, 1))
    row = ev.guardrail_rows(evidence, ev.D7_REVISIT).first()
    assert row.status == "WARN" and row.delta == -0.01


def test_session_guardrail_passes_when_control_has_no_sessions(spark):
    evidence = paired_frame(spark, (100, 10, 0.1, 0.5, 0, 0.0), (100, 20, 0.2, 0.5, 0, 0.0))
    row = ev.guardrail_rows(evidence, ev.SESSION_ACTIVITY).first()
    assert row.status == "PASS" and row.relative_delta is None


@pytest.mark.parametrize("quality_status,expected", [("WARN", "Ship"), ("FAIL", "Investigate"), (None, "Investigate")])
def test_quality_gate(spark, quality_status, expected):
    evidence = paired_frame(spark, (4982, 1502, 0.301485, 0.5, 0, 1), (5018, 1712, 0.341172, 0.5, 0, 1))
    experiments = evidence.select("scenario", "experiment_name")
    quality_frame = spark.createDataFrame([(quality_status,)], "status string")
    if quality_status is None:
        quality_frame = quality_frame.where(F.lit(False))
    assert ev.final_decision(experiments, evidence, quality_frame).first().decision == expected


def test_missing_arm_is_investigated(spark):
    evidence = paired_frame(spark, (100, 10, 0.1, 0.5, 0, 1), (100, 20, 0.2, 0.5, 0, 1))
    experiments = spark.createDataFrame([("obs", "x"), ("obs", "only_a")], "scenario string, experiment_name string")
    quality_frame = spark.createDataFrame([("PASS",)], "status string")
    rows = {r.experiment_name: r for r in ev.final_decision(experiments, evidence, quality_frame).collect()}
    assert rows["only_a"].decision == "Investigate" and rows["only_a"].suggested_decision is None
    assert rows["x"].decision in ("Ship", "Retest")


def test_segment_present_in_one_arm_gives_no_row(spark):
    facts = spark.createDataFrame(
        [("obs", "x", "A", "organic", "mobile", "20s", 1, 1), ("obs", "x", "B", "organic", "tablet", "20s", 0, 1)],
        "scenario string, experiment_name string, variant string, acquisition_channel string, "
        "device_type string, age_group string, activated_24h int, revisited_d7 int")
    rows = ev.segment_diagnostics(facts, marts.SEGMENT_DIMENSIONS).collect()
    assert sorted((r.dimension, r.segment) for r in rows) == [("acquisition_channel", "organic"), ("age_group", "20s")]


def test_salted_lookup_join_equals_plain_join(spark):
    from shipcheck.operators.joins import lookup_join, rows_without_parent

    # One hot key with many rows (including identical copies), a few cold keys,
    # NULL keys and keys without a lookup row.
    facts = spark.createDataFrame(
        [("hot", i % 7) for i in range(500)] + [("cold", 1), ("cold", 2), (None, 3), ("gone", 4)] * 3 + [(None, i) for i in range(90)],
        "k string, v int")
    lookup = spark.createDataFrame([("hot", "H"), ("cold", "C"), ("spare", "S")], "k string, label string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        salted = lookup_join(facts, lookup, "k", how, hot_rows=40)
        plain = facts.join(lookup, "k", how)
        cols = plain.columns
        assert salted.select(*cols).exceptAll(plain).count() == 0, how
        assert plain.exceptAll(salted.select(*cols)).count() == 0, how
    orphans = rows_without_parent(facts, lookup, "k", hot_rows=40)
    assert sorted((r.k or "", r.v) for r in orphans.collect()) == sorted([("", 3), ("gone", 4)] * 3 + [("", i) for i in range(90)])


def test_day_and_hour_boundaries(spark):
    from shipcheck.functions.time import day_boundaries, elapsed_seconds, hour_boundaries

    df = spark.createDataFrame([(T(2026, 1, 1, 23, 59), T(2026, 1, 2, 0, 1)),
                                (T(2026, 1, 1, 10, 59, 59), T(2026, 1, 2, 11, 0, 0)),
                                (T(2026, 1, 2, 0, 0, 30), T(2026, 1, 1, 23, 59, 59, 500000))],
                               "a timestamp_ntz, b timestamp_ntz")
    rows = df.select(day_boundaries(F.col("a"), F.col("b")).alias("d"),
                     hour_boundaries(F.col("a"), F.col("b")).alias("h"),
                     elapsed_seconds(F.col("a"), F.col("b")).alias("s")).collect()
    assert [(r.d, r.h, r.s) for r in rows] == [(1, 1, 120), (1, 25, 86401), (-1, -1, -30)]
