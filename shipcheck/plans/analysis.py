"""Runnable jobs for models, marts, evidence and quality.

Each job takes ``(spark, source_dir)``, reads the raw tables it needs from
``source_dir`` and returns a lazy DataFrame.  Wide jobs that feed several
outputs from one fact table store it first (see ``shipcheck.plans.decisions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcheck.operators import evidence as ev
from shipcheck.operators import marts, quality, user_models
from shipcheck.operators.joins import rows_without_parent
from shipcheck.operators.marts import SEGMENT_DIMENSIONS
from shipcheck.plans.decisions import quality_document
from shipcheck.plans.models import ModelGraph
from shipcheck.session import scratch_path
from shipcheck.sources import files
from shipcheck.sources.schemas import RAW_TABLES

USERS_EVENTS = ("raw_users", "raw_events")
ACTIVATION_INPUTS = ("raw_users", "raw_events", "raw_experiments")


def _graph(spark: SparkSession, source_dir: str, names=RAW_TABLES) -> ModelGraph:
    """The model graph over the named raw tables (all five by default)."""
    return ModelGraph.from_source(spark, source_dir, names)


# staging
def stg_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed user profiles with signup date and Monday-based signup week."""
    return _graph(spark, source_dir, ["raw_users"]).stg_users


def stg_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed product events with their calendar event date."""
    return _graph(spark, source_dir, ["raw_events"]).stg_events


def stg_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed sessions with their start date; reported durations kept as given."""
    return _graph(spark, source_dir, ["raw_sessions"]).stg_sessions


def stg_experiments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed assignments; invalid variants pass through for the checks to find."""
    return _graph(spark, source_dir, ["raw_experiments"]).stg_experiments


def stg_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed billing events with signed integer amounts and payment date."""
    return _graph(spark, source_dir, ["raw_payments"]).stg_payments


# per-user models
def first_routine_created(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest routine-creation time per user, the anchor of activation."""
    return user_models.first_event(_graph(spark, source_dir, ["raw_events"]).stg_events)


def int_user_activation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user row and assignment: activated within 24 hour boundaries of signup."""
    return _graph(spark, source_dir, ACTIVATION_INPUTS).int_user_activation


def int_user_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user row: returned on day 1, within days 1-3 and within days 1-7."""
    return _graph(spark, source_dir, USERS_EVENTS).int_user_retention


def int_user_monetization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per paying user: trial, paid and refund flags and amounts."""
    return _graph(spark, source_dir, ["raw_payments"]).int_user_monetization


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session count and mean reported duration per user."""
    return _graph(spark, source_dir, ["raw_sessions"]).session_summary


def int_session_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user and session: first and last event time and funnel step flags."""
    return _graph(spark, source_dir, ["raw_events"]).int_session_funnel


def int_experiment_user_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-user, per-assignment fact table with zero defaults."""
    return _graph(spark, source_dir).int_experiment_user_metrics


def user_first_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """First event per user and the first time of each onboarding step."""
    return user_models.user_first_events(_graph(spark, source_dir, ["raw_events"]).stg_events)


# marts
def mart_experiment_result(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen measures per scenario, experiment and variant, unrounded."""
    return _graph(spark, source_dir).mart_experiment_result


def mart_segment_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users, activation and D7 rates per arm within each segment value."""
    return _graph(spark, source_dir).mart_segment_performance


def mart_retention_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users and D1/D3/D7 revisit rates per weekly signup cohort."""
    return _graph(spark, source_dir, USERS_EVENTS).mart_retention_cohort


def mart_decision_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arm comparison and evidence status per experiment, without a p-value."""
    return _graph(spark, source_dir).mart_decision_summary


def mart_user_activation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users, activated users and rate per arm and signup date."""
    return marts.mart_user_activation(_graph(spark, source_dir, ACTIVATION_INPUTS).int_user_activation)


def variant_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The arm measures with rates rounded to six places, as the analysis uses them."""
    return _graph(spark, source_dir).variant_summary


def scenario_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """The single scenario label of the data set ('unknown' when empty or missing)."""
    g = _graph(spark, source_dir, ["raw_users", "raw_experiments"])
    # Only the scenario column matters, so the label is taken from users
    # joined to their assignments; the event-derived columns are not needed.
    rows = g.stg_users.select("user_id").join(g.stg_experiments.select("user_id", "scenario"), "user_id")
    return marts.scenario_label(rows)


def mart_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users reaching each onboarding step per event date."""
    return marts.mart_funnel_daily(_graph(spark, source_dir, ["raw_events"]).stg_events)


def funnel_daily_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily funnel with approximate distinct counts for very large logs."""
    return marts.funnel_daily_approx(_graph(spark, source_dir, ["raw_events"]).stg_events)


def funnel_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Onboarding funnel rates per weekly signup cohort."""
    g = _graph(spark, source_dir, USERS_EVENTS)
    return marts.funnel_rates(g.stg_users, g.stg_events)


def experiment_secondary_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Onboarding and routine completion, trial starts and paid conversion per experiment and arm."""
    g = _graph(spark, source_dir, [*USERS_EVENTS, "raw_experiments", "raw_payments"])
    return marts.secondary_metrics(g.stg_users, g.stg_experiments, g.stg_events, g.int_user_monetization)


# evidence
def activation_ab_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Does treatment raise 24-hour activation?  Unrounded arm comparison,
    one-sided z-test and 95% interval per experiment."""
    g = _graph(spark, source_dir, ACTIVATION_INPUTS)
    arms = (g.int_user_activation.where(F.col("experiment_name").isNotNull())
            .groupBy("scenario", "experiment_name", "variant")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.sum("activated_24h").cast("long").alias("activated_users")))
    paired = ev.paired_arms(arms, measures=["users", "activated_users"])
    return ev.activation_ab_test(paired)


def experiment_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activation lift and D7, refund and session deltas per experiment."""
    return ev.experiment_lift(_graph(spark, source_dir).evidence)


def proportion_ztest(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-sided pooled two-proportion z-test of activation per experiment."""
    return ev.proportion_ztest(_graph(spark, source_dir).evidence)


def lift_confidence_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two-sided 95% Wald interval for the activation difference."""
    return ev.lift_confidence_interval(_graph(spark, source_dir).evidence)


def guardrail_d7_revisit(spark: SparkSession, source_dir: str) -> DataFrame:
    """WARN when treatment lowers the D7 revisit rate by over one point."""
    return ev.guardrail_rows(_graph(spark, source_dir).evidence, ev.D7_REVISIT)


def guardrail_refund_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """WARN when treatment raises the refund rate by over one point."""
    return ev.guardrail_rows(_graph(spark, source_dir).evidence, ev.REFUND_RATE)


def guardrail_session_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """WARN when treatment cuts sessions per user by over five percent."""
    return ev.guardrail_rows(_graph(spark, source_dir).evidence, ev.SESSION_ACTIVITY)


def guardrail_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per experiment and guardrail with the overall status."""
    return ev.guardrail_review(_graph(spark, source_dir).evidence)


def guardrail_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """How certain each guardrail status is, by a 95% interval of its delta."""
    return ev.guardrail_intervals(_graph(spark, source_dir).int_experiment_user_metrics)


def sample_ratio_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each experiment's users really split evenly between the arms."""
    return quality.sample_ratio_test(_graph(spark, source_dir, ["raw_experiments"]).stg_experiments)


def suggested_decision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evidence-only Ship, Retest or Hold per experiment."""
    return ev.suggested_decision(_graph(spark, source_dir).evidence)


def evidence_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evidence graded strong, weak, none or inconclusive."""
    return ev.evidence_strength(_graph(spark, source_dir).evidence)


def segment_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-segment arm comparison of activation and D7 rates."""
    return ev.segment_diagnostics(_graph(spark, source_dir).int_experiment_user_metrics, SEGMENT_DIMENSIONS)


def segment_rollout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Advisory include / caution / follow-up per segment from a per-segment test."""
    segments = ev.segment_diagnostics(_graph(spark, source_dir).int_experiment_user_metrics,
                                      SEGMENT_DIMENSIONS)
    return ev.segment_rollout(segments)


def segment_rollout_adjusted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rollout advice per segment that allows for testing many segments at once."""
    return ev.segment_rollout_adjusted(segment_diagnostics(spark, source_dir))


def power_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which lift each experiment could detect, and how many users its own lift would need."""
    return ev.power_analysis(activation_ab_test(spark, source_dir))


def sequential_lift_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each experiment's lift day by day, with a p-value that may be read every day."""
    return ev.sequential_lift_monitor(_graph(spark, source_dir, ACTIVATION_INPUTS).int_user_activation)


def cohort_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activation lift and D7 delta per weekly signup cohort."""
    return ev.cohort_diagnostics(_graph(spark, source_dir).int_experiment_user_metrics)


def final_decision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality-gated decision per experiment: Investigate on failed quality or a missing arm."""
    return _graph(spark, source_dir).decisions.select(
        "scenario", "experiment_name", "quality_status", "decision")


# quality
def quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every default check's row, continuing past failures."""
    return _graph(spark, source_dir).quality_checks


def _checks_of(spark: SparkSession, source_dir: str, check_type: str) -> DataFrame:
    checks = quality_suite(spark, source_dir)
    return checks.where(F.col("check_type") == check_type).select("check_name", "status", "observed")


def check_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fails any expected table that is empty."""
    g = _graph(spark, source_dir)
    frames = [quality.run_table_checks(g.table(t), [quality.row_count(t)])
              for t in ("raw_users", "raw_events", "raw_sessions", "raw_experiments", "raw_payments",
                        "stg_users", "stg_events", "int_user_activation")]
    return quality.union_checks(frames).select("check_name", "status", "observed")


def check_unique_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts key values occurring more than once in the keyed raw tables."""
    g = _graph(spark, source_dir, ["raw_users", "raw_events", "raw_sessions"])
    return quality.check_keys(g.raw, quality.UNIQUE_KEYS).select("check_name", "status", "observed")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts NULLs in critical raw columns."""
    g = _graph(spark, source_dir, ACTIVATION_INPUTS)
    frames = [quality.run_table_checks(g.raw["raw_users"], [quality.not_null("raw_users", "user_id")]),
              quality.run_table_checks(g.raw["raw_events"], [
                  quality.not_null("raw_events", c) for c in ("event_id", "user_id", "event_name")]),
              quality.run_table_checks(g.raw["raw_experiments"], [
                  quality.not_null("raw_experiments", "variant")])]
    return quality.union_checks(frames).select("check_name", "status", "observed")


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts categorical values outside their allowed lists."""
    g = _graph(spark, source_dir, ["raw_users", "raw_experiments"])
    frames = [quality.run_table_checks(g.raw["raw_experiments"], [
                  quality.accepted_values("raw_experiments", "variant", quality.ALLOWED_VARIANTS)]),
              quality.run_table_checks(g.raw["raw_users"], [
                  quality.accepted_values("raw_users", "device_type", quality.ALLOWED_DEVICES),
                  quality.accepted_values("raw_users", "acquisition_channel", quality.ALLOWED_CHANNELS)])]
    return quality.union_checks(frames).select("check_name", "status", "observed")


def check_relation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts child rows whose user is missing from the user table."""
    g = _graph(spark, source_dir, ACTIVATION_INPUTS)
    return quality.check_keys(g.raw, quality.USER_RELATIONS).select("check_name", "status", "observed")


def check_experiment_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warns when an experiment's treatment share strays from 50%."""
    g = _graph(spark, source_dir, ["raw_experiments"])
    return quality.check_experiment_balance(g.stg_experiments).select("check_name", "status", "observed")


def check_metric_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fails when the overall activation rate is not a proportion."""
    g = _graph(spark, source_dir, ACTIVATION_INPUTS)
    return quality.run_table_checks(g.int_user_activation, [
        quality.metric_range("activation_rate", "activated_24h")]).select("check_name", "status", "observed")


def quality_report(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Overall status and counts of all default checks.

    Saves the checks as ``quality_checks`` and, with their summary and the time,
    as the JSON document ``quality_report``.
    """
    out = output_dir or scratch_path(spark, "quality-report")
    checks = files.store_and_reload(_graph(spark, source_dir).quality_checks, f"{out}/quality_checks")
    files.write_json(quality_document(checks), f"{out}/quality_report")
    return quality.quality_report(checks)


# Default end of the expected event window for the freshness check.
FRESHNESS_END = "2026-04-27 00:00:00"


def check_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks that events reach the end of the expected window."""
    g = _graph(spark, source_dir, ["raw_events"])
    return quality.check_freshness(g.raw["raw_events"], FRESHNESS_END)


def check_time_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts events before signup and sessions ending before they start."""
    g = _graph(spark, source_dir, ["raw_users", "raw_events", "raw_sessions"])
    return quality.check_time_order(g.raw["raw_events"], g.raw["raw_users"], g.raw["raw_sessions"])


def quality_suite_extended(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full documented check list beyond the default suite."""
    g = _graph(spark, source_dir)
    r = g.raw
    q = quality
    null_checks = {
        "raw_users": ["user_id", "signup_at"],
        "raw_events": ["event_id", "user_id", "event_name", "event_time"],
        "raw_sessions": ["session_id", "user_id", "session_start"],
        "raw_experiments": ["user_id", "experiment_name", "variant"],
        "raw_payments": ["user_id", "payment_status", "payment_time"],
    }
    frames = []
    for table, columns in null_checks.items():
        checks = [q.not_null(table, c) for c in columns]
        if table == "raw_events":
            checks.append(q.accepted_values("raw_events", "event_name", q.ALLOWED_EVENT_NAMES))
        frames.append(q.run_table_checks(r[table], checks))
    frames.append(q.mart_range_check(g.mart_experiment_result,
                                     ["activation_rate", "d7_revisit_rate", "refund_rate",
                                      "paid_conversion_rate"]))
    frames.append(q.check_unique_key(g.mart_experiment_result, "mart_experiment_result",
                                     ["scenario", "experiment_name", "variant"],
                                     "unique_mart_experiment_result_grain"))
    frames.append(q.check_keys(r, [
        q.UniqueKey("raw_experiments", ("user_id", "experiment_name"), "unique_raw_experiments_user_experiment"),
        q.Relation("raw_events", "raw_sessions", "session_id", null_counts=False),
        q.Relation("raw_sessions", "raw_users")]))
    return q.union_checks(frames).select("check_name", "status", "observed")


def orphan_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event rows whose user is unknown to the user table."""
    g = _graph(spark, source_dir, USERS_EVENTS)
    return rows_without_parent(g.raw["raw_events"], g.raw["raw_users"], "user_id")
