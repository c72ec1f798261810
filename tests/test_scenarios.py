"""Seven decision scenarios built from exact counts, evaluated in one plan.

Every scenario has 5,000 users per arm.  A user has a trait when their index
in the arm is below the trait's count, so the arm aggregates are exact and the
expected decisions do not depend on random draws.  The users and their
traits are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from shipcheck.operators import evidence as ev
from shipcheck.operators import marts, quality

ARM_A = {"activated": 1500, "d7": 2400, "sessions": 9000, "trials": 370, "paid": 160, "refunded": 10}
SCENARIOS = {
    "strong_positive": ({"activated": 1750}, "Ship"),
    "guardrail_risk": ({"activated": 1750, "d7": 2000}, "Retest"),
    "refund_risk": ({"activated": 1750, "refunded": 100}, "Retest"),
    "session_activity_risk": ({"activated": 1750, "sessions": 8000}, "Retest"),
    "weak_evidence": ({"activated": 1530}, "Retest"),
    "neutral": ({"activated": 1480}, "Hold"),
    "quality_failure": ({"activated": 1750}, "Investigate"),
}
USERS_PER_ARM = 5000


def arm_rows(spark, scenario: str, variant: str, counts: dict):
    i = F.col("id")
    extra = counts["sessions"] - USERS_PER_ARM   # users with a second session
    return spark.range(USERS_PER_ARM).select(
        F.lit(scenario).alias("scenario"), F.lit("onboarding_v2").alias("experiment_name"),
        F.lit(variant).alias("variant"),
        F.concat(F.lit(f"{scenario}_{variant}_"), i.cast("string")).alias("user_id"),
        (i < counts["activated"]).cast("int").alias("activated_24h"),
        F.lit(0).alias("revisited_d1"), F.lit(0).alias("revisited_d3"),
        (i < counts["d7"]).cast("int").alias("revisited_d7"),
        F.when(i < extra, 2).otherwise(1).cast("long").alias("session_count"),
        F.lit(600.0).alias("avg_session_seconds"),
        (i < counts["trials"]).cast("int").alias("trial_started"),
        (i < counts["paid"]).cast("int").alias("paid_converted"),
        (i < counts["refunded"]).cast("int").alias("refunded"),
        F.lit(0).cast("long").alias("paid_amount"), F.lit(0).cast("long").alias("refund_amount"))


def stacked_metrics(spark):
    frames = []
    for scenario, (shift, _) in SCENARIOS.items():
        frames.append(arm_rows(spark, scenario, "A", ARM_A))
        frames.append(arm_rows(spark, scenario, "B", {**ARM_A, **shift}))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def test_each_scenario_gets_its_expected_suggestion(spark):
    metrics = stacked_metrics(spark)
    evidence = ev.with_evidence(ev.paired_arms(marts.variant_summary(metrics)))
    got = {r.scenario: r for r in ev.suggested_decision(evidence).collect()}
    for scenario, (_, expected) in SCENARIOS.items():
        want = "Ship" if expected == "Investigate" else expected
        assert got[scenario].suggested_decision == want, scenario
    tests = {r.scenario: r for r in ev.proportion_ztest(evidence).collect()}
    assert tests["strong_positive"].z_stat == 5.337605
    assert tests["weak_evidence"].p_value == 0.256941
    assert tests["neutral"].p_value == 0.669044


def test_each_guardrail_fires_alone(spark):
    evidence = ev.with_evidence(ev.paired_arms(marts.variant_summary(stacked_metrics(spark))))
    rows = {r.scenario: r for r in evidence.collect()}
    assert rows["guardrail_risk"].d7_revisit_status == "WARN"
    assert rows["guardrail_risk"].refund_rate_status == "PASS"
    assert rows["refund_risk"].refund_rate_status == "WARN"
    assert rows["refund_risk"].session_activity_status == "PASS"
    assert rows["session_activity_risk"].session_activity_status == "WARN"
    assert rows["session_activity_risk"].d7_revisit_status == "PASS"
    assert rows["strong_positive"].guardrail_status == "PASS"


def test_stacked_scenarios_equal_separate_runs(spark):
    metrics = stacked_metrics(spark)
    stacked = {r.scenario: r.asDict() for r in
               ev.experiment_lift(ev.with_evidence(ev.paired_arms(marts.variant_summary(metrics)))).collect()}
    for scenario in ("refund_risk", "neutral"):
        alone = metrics.where(F.col("scenario") == scenario)
        single = ev.experiment_lift(ev.with_evidence(ev.paired_arms(marts.variant_summary(alone)))).first()
        assert single.asDict() == stacked[scenario]


def test_damaged_assignments_fail_the_quality_gate(spark):
    from shipcheck.operators.assignment import inject_invalid_values

    assignments = (stacked_metrics(spark).where(F.col("scenario") == "quality_failure")
                   .select("user_id", "experiment_name", "variant",
                           F.lit(None).cast("timestamp_ntz").alias("assigned_at"), "scenario"))
    damaged = inject_invalid_values(assignments, "variant", "C", 25, ["assigned_at", "user_id", "variant", "scenario"])
    assert damaged.where(F.col("variant") == "C").count() == 25
    assert damaged.count() == assignments.count()
    checks = quality.run_table_checks(damaged, [quality.accepted_values("raw_experiments", "variant", ("A", "B"))])
    report = quality.quality_report(checks)
    evidence = ev.with_evidence(ev.paired_arms(marts.variant_summary(
        stacked_metrics(spark).where(F.col("scenario") == "quality_failure"))))
    decision = ev.final_decision(evidence.select("scenario", "experiment_name"), evidence, report).first()
    assert decision.quality_status == "FAIL" and decision.decision == "Investigate"
    assert decision.suggested_decision == "Ship"


def raw_tables(spark, scenarios):
    """Raw tables whose per-arm aggregates equal the scenario counts exactly.

    Activated users create a routine 2 hours after signup; D7 returners come
    back on day 3; a user's sessions, trial, purchase and refund follow the
    same index rule.  All rows are made up for the test.
    """
    from datetime import datetime

    from shipcheck.sources import schemas

    base = datetime(2026, 1, 5, 9, 0, 0)
    users, exps, events, sessions, payments = [], [], [], [], []
    for scenario, (shift, _) in scenarios.items():
        for variant, counts in (("A", ARM_A), ("B", {**ARM_A, **shift})):
            i = F.col("id")
            uid = F.concat(F.lit(f"{scenario}_{variant}_"), i.cast("string"))
            frame = spark.range(USERS_PER_ARM).select(i, uid.alias("user_id"),
                                                      F.lit(base).cast("timestamp_ntz").alias("signup_at"))
            users.append(frame.select("user_id", "signup_at", F.lit("organic").alias("acquisition_channel"),
                                      F.lit("mobile").alias("device_type"), F.lit("20s").alias("age_group")))
            exps.append(frame.select("user_id", F.lit("onboarding_v2").alias("experiment_name"),
                                     F.lit(variant).alias("variant"), F.col("signup_at").alias("assigned_at"),
                                     F.lit(scenario).alias("scenario")))
            ev_rows = [("create_routine", counts["activated"], 2 * 3600), ("return_visit", counts["d7"], 3 * 86400)]
            for name, n, offset in ev_rows:
                events.append(frame.where(i < n).select(
                    F.concat(F.lit(f"{name}_"), F.col("user_id")).alias("event_id"), "user_id",
                    F.lit(None).cast("string").alias("session_id"), F.lit(name).alias("event_name"),
                    (F.col("signup_at") + F.expr(f"INTERVAL {offset} SECONDS")).alias("event_time"),
                    F.lit(1).alias("event_sequence")))
            extra = counts["sessions"] - USERS_PER_ARM
            sessions.append(frame.select(
                F.explode(F.when(i < extra, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))).alias("k"),
                "user_id", "signup_at").select(
                F.concat(F.lit("s"), F.col("k").cast("string"), F.lit("_"), F.col("user_id")).alias("session_id"),
                "user_id", F.col("signup_at").alias("session_start"), F.col("signup_at").alias("session_end"),
                F.lit(600).alias("duration_seconds"), F.lit("mobile").alias("device_type"),
                F.lit("signup").alias("session_type")))
            for status, n, amount in (("trial_start", counts["trials"], 0), ("paid_conversion", counts["paid"], 5900),
                                      ("refund", counts["refunded"], -5900)):
                payments.append(frame.where(i < n).select(
                    F.concat(F.lit(f"{status}_"), F.col("user_id")).alias("payment_id"), "user_id",
                    F.lit(status).alias("payment_status"), F.col("signup_at").alias("payment_time"),
                    F.lit(amount).alias("amount")))

    def stack(frames, schema):
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.select(*[F.col(s.name).cast(s.dataType).alias(s.name) for s in schema.fields])

    return {"raw_users": stack(users, schemas.RAW_USERS), "raw_experiments": stack(exps, schemas.RAW_EXPERIMENTS),
            "raw_events": stack(events, schemas.RAW_EVENTS), "raw_sessions": stack(sessions, schemas.RAW_SESSIONS),
            "raw_payments": stack(payments, schemas.RAW_PAYMENTS)}


def test_scenarios_from_raw_tables(spark):
    from shipcheck.plans.models import ModelGraph

    graph = ModelGraph(raw_tables(spark, SCENARIOS))
    got = {r.scenario: r for r in ev.suggested_decision(graph.evidence).collect()}
    for scenario, (_, expected) in SCENARIOS.items():
        assert got[scenario].suggested_decision == ("Ship" if expected == "Investigate" else expected), scenario
    z = {r.scenario: r.z_stat for r in ev.proportion_ztest(graph.evidence).collect()}
    assert z["strong_positive"] == 5.337605
    assert graph.quality_report.first().status == "PASS"


def test_ship_implies_significant_lift_and_passing_guardrails(spark):
    evidence = ev.with_evidence(ev.paired_arms(marts.variant_summary(stacked_metrics(spark))))
    review = {}
    for r in ev.guardrail_review(evidence).collect():
        review.setdefault(r.scenario, []).append(r.status)
    for row in ev.suggested_decision(evidence).collect():
        if row.suggested_decision == "Ship":
            assert row.absolute_lift > 0 and row.p_value < 0.05 and row.guardrail_status == "PASS"
            assert review[row.scenario] == ["PASS", "PASS", "PASS"]
        else:
            assert row.absolute_lift <= 0 or row.p_value >= 0.05 or "WARN" in review[row.scenario]
