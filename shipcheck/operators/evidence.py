"""Experiment evidence: lifts, tests, guardrails and decisions.

An experiment is a (scenario, experiment_name) pair of the fact table with a
non-NULL experiment name; a NULL scenario is a value of its own.  Arm ``A`` is
control and ``B`` treatment, matched exactly.  All statistics run on one
paired row per experiment after the arm aggregates, so any number of
experiments is evaluated in one plan with no collect in between.

Rounding follows the published analysis: arm rates are rounded to 6 places
before deltas are taken; thresholds compare the unrounded deltas of those
rounded rates as doubles; outputs are rounded again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipcheck.functions.stats import Z_975, pooled_ztest, ratio, round6, wald_interval
from shipcheck.operators.marts import EXPERIMENT_KEYS, pair_arms, unpivot_dimensions

CONTROL = "A"
TREATMENT = "B"
ALPHA = 0.05
PAIRED_MEASURES = ["users", "activated_users", "activation_rate", "d7_revisit_rate",
                   "refund_rate", "avg_sessions"]


def paired_arms(summary: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS,
                measures: Sequence[str] = PAIRED_MEASURES) -> DataFrame:
    """Rounded arm measures of ``variant_summary`` side by side per experiment."""
    return pair_arms(summary, keys, measures, CONTROL, TREATMENT)


def _delta(metric: str) -> Column:
    return F.col(f"{metric}_b") - F.col(f"{metric}_a")


@dataclass(frozen=True)
class Guardrail:
    """A guardrail on the treatment-minus-control change of one arm measure.

    ``relative`` compares the change relative to control; ``direction`` is
    ``"floor"`` (change must be >= threshold) or ``"ceiling"`` (<= threshold).
    A relative guardrail passes when control is 0.
    """

    name: str
    metric: str
    threshold: float
    direction: str
    relative: bool
    statement: str

    def relative_change(self) -> Column:
        return ratio(_delta(self.metric), F.col(f"{self.metric}_a"))

    def status(self) -> Column:
        change = self.relative_change() if self.relative else _delta(self.metric)
        ok = change >= F.lit(self.threshold) if self.direction == "floor" else change <= F.lit(self.threshold)
        if self.relative:
            ok = (F.col(f"{self.metric}_a") == 0) | ok
        return F.when(ok, F.lit("PASS")).otherwise(F.lit("WARN"))


# The three guardrails of the decision rule.
D7_REVISIT = Guardrail("d7_revisit", "d7_revisit_rate", -0.01, "floor", False,
                       "WARN when treatment D7 revisit rate is more than 1 percentage point below control")
REFUND_RATE = Guardrail("refund_rate", "refund_rate", 0.01, "ceiling", False,
                        "WARN when treatment refund rate is more than 1 percentage point above control")
SESSION_ACTIVITY = Guardrail("session_activity", "avg_sessions", -0.05, "floor", True,
                             "WARN when treatment average sessions per user fall more than 5% below control")
GUARDRAILS = (D7_REVISIT, REFUND_RATE, SESSION_ACTIVITY)


def with_evidence(paired: DataFrame, guardrails: Sequence[Guardrail] = GUARDRAILS,
                  alpha: float = ALPHA) -> DataFrame:
    """Adds unrounded lifts, test, interval, guardrail statuses and suggestion."""
    z, p = pooled_ztest(F.col("activated_users_a"), F.col("users_a"),
                        F.col("activated_users_b"), F.col("users_b"))
    lo, hi = wald_interval(F.col("activated_users_a"), F.col("users_a"),
                           F.col("activated_users_b"), F.col("users_b"))
    out = paired.select(
        "*",
        _delta("activation_rate").alias("lift_raw"),
        ratio(_delta("activation_rate"), F.col("activation_rate_a")).alias("relative_lift_raw"),
        _delta("d7_revisit_rate").alias("d7_delta_raw"),
        _delta("refund_rate").alias("refund_delta_raw"),
        _delta("avg_sessions").alias("sessions_delta_raw"),
        ratio(_delta("avg_sessions"), F.col("avg_sessions_a")).alias("sessions_relative_raw"),
        z.alias("z_raw"), p.alias("p_raw"), lo.alias("ci_low_raw"), hi.alias("ci_high_raw"),
        *[g.status().alias(f"{g.name}_status") for g in guardrails],
    )
    any_warn = F.array_contains(F.array(*[F.col(f"{g.name}_status") for g in guardrails]), "WARN")
    out = out.withColumn("guardrail_status", F.when(any_warn, F.lit("WARN")).otherwise(F.lit("PASS")))
    return out.withColumn("suggested_decision", suggest(F.col("lift_raw"), F.col("p_raw"),
                                                        F.col("guardrail_status"), alpha))


def suggest(lift: Column, p_value: Column, guardrail_status: Column, alpha: float = ALPHA) -> Column:
    """Ship on positive, significant lift with passing guardrails; Retest on any
    other positive lift; else Hold.  A NULL p-value never ships."""
    return (F.when((lift > 0) & (p_value < alpha) & (guardrail_status == "PASS"), F.lit("Ship"))
            .when(lift > 0, F.lit("Retest"))
            .otherwise(F.lit("Hold")))


def experiment_lift(evidence: DataFrame) -> DataFrame:
    return evidence.select(
        *EXPERIMENT_KEYS,
        F.col("activation_rate_a").alias("variant_a_activation"),
        F.col("activation_rate_b").alias("variant_b_activation"),
        round6(F.col("lift_raw")).alias("absolute_lift"),
        round6(F.col("relative_lift_raw")).alias("relative_lift"),
        round6(F.col("d7_delta_raw")).alias("d7_revisit_delta"),
        round6(F.col("refund_delta_raw")).alias("refund_rate_delta"),
        round6(F.col("sessions_delta_raw")).alias("avg_sessions_delta"),
        round6(F.col("sessions_relative_raw")).alias("avg_sessions_relative_delta"),
    )


def proportion_ztest(evidence: DataFrame) -> DataFrame:
    return evidence.select(
        *EXPERIMENT_KEYS,
        F.col("users_a"), F.col("activated_users_a").alias("activated_a"),
        F.col("users_b"), F.col("activated_users_b").alias("activated_b"),
        round6(F.col("z_raw")).alias("z_stat"),
        round6(F.col("p_raw")).alias("p_value"),
    )


def lift_confidence_interval(evidence: DataFrame) -> DataFrame:
    return evidence.select(*EXPERIMENT_KEYS, round6(F.col("ci_low_raw")).alias("ci_low"),
                           round6(F.col("ci_high_raw")).alias("ci_high"))


def guardrail_rows(evidence: DataFrame, guardrail: Guardrail) -> DataFrame:
    """One guardrail's arms, rounded delta, status (and relative change)."""
    cols = [*EXPERIMENT_KEYS,
            F.col(f"{guardrail.metric}_a").alias("variant_a"),
            F.col(f"{guardrail.metric}_b").alias("variant_b"),
            round6(_delta(guardrail.metric)).alias("delta"),
            F.col(f"{guardrail.name}_status").alias("status")]
    if guardrail.relative:
        cols.append(round6(guardrail.relative_change()).alias("relative_delta"))
    return evidence.select(*cols)


def guardrail_review(evidence: DataFrame, guardrails: Sequence[Guardrail] = GUARDRAILS) -> DataFrame:
    """One record per experiment and guardrail, plus the overall status."""
    records = F.array(*[
        F.struct(
            F.lit(g.name).alias("guardrail"),
            F.lit(g.metric).alias("metric"),
            F.col(f"{g.metric}_a").alias("variant_a"),
            F.col(f"{g.metric}_b").alias("variant_b"),
            round6(_delta(g.metric)).alias("delta"),
            (round6(g.relative_change()) if g.relative else F.lit(None).cast("double")).alias("relative_delta"),
            F.col(f"{g.name}_status").alias("status"),
            F.lit(g.statement).alias("threshold"),
        ) for g in guardrails])
    return evidence.select(*EXPERIMENT_KEYS, F.inline(records), "guardrail_status")


#: The fact table's column that each guardrail averages per arm.
GUARDRAIL_VALUES = {"d7_revisit": "revisited_d7", "refund_rate": "refunded", "session_activity": "session_count"}


def guardrail_intervals(facts: DataFrame, guardrails: Sequence[Guardrail] = GUARDRAILS) -> DataFrame:
    """95% Wald interval of each guardrail's delta, and whether it settles the status.

    The status is clear if the whole interval lies on one side of the delta at
    which it turns.
    """
    own = {arm: F.col("variant") == arm.upper() for arm in ("a", "b")}
    measures = [F.count_if(is_own).alias(f"n_{arm}") for arm, is_own in own.items()]
    for g in guardrails:
        for arm, is_own in own.items():
            value = F.when(is_own, F.col(GUARDRAIL_VALUES[g.name]).cast("double"))
            measures += [F.avg(value).alias(f"{g.metric}_{arm}"), F.var_pop(value).alias(f"{g.metric}_var_{arm}")]
    arms = (facts.where(F.col("experiment_name").isNotNull()).groupBy(*EXPERIMENT_KEYS).agg(*measures)
            .where("n_a > 0 and n_b > 0"))
    # The status is that of the review, which judges rounded means; the interval takes the exact ones.
    means = [f"{g.metric}_{arm}" for g in guardrails for arm in own]
    arms = (arms.withColumns({f"exact_{c}": F.col(c) for c in means}).withColumns({c: round6(F.col(c)) for c in means})
            .withColumns({f"{g.name}_status": g.status() for g in guardrails}).withColumns({c: F.col(f"exact_{c}") for c in means}))

    def record(g: Guardrail) -> Column:
        half = F.lit(Z_975) * F.sqrt(F.col(f"{g.metric}_var_a") / F.col("n_a") + F.col(f"{g.metric}_var_b") / F.col("n_b"))
        low, high = _delta(g.metric) - half, _delta(g.metric) + half
        limit = F.lit(g.threshold) * (F.col(f"{g.metric}_a") if g.relative else F.lit(1.0))
        passes, warns = (low >= limit, high < limit) if g.direction == "floor" else (high <= limit, low > limit)
        return F.struct(F.lit(g.name).alias("guardrail"), round6(_delta(g.metric)).alias("delta"), round6(low).alias("ci_low"),
                        round6(high).alias("ci_high"), round6(limit).alias("limit_delta"), F.col(f"{g.name}_status").alias("status"),
                        F.when(passes, "clear_pass").when(warns, "clear_warn").otherwise("unclear").alias("certainty"))

    return arms.select(*EXPERIMENT_KEYS, F.inline(F.array(*map(record, guardrails))))


def suggested_decision(evidence: DataFrame) -> DataFrame:
    return evidence.select(*EXPERIMENT_KEYS, round6(F.col("lift_raw")).alias("absolute_lift"),
                           round6(F.col("p_raw")).alias("p_value"), "guardrail_status",
                           "suggested_decision")


def evidence_strength(evidence: DataFrame) -> DataFrame:
    """strong / weak / none / inconclusive from lift, p-value and guardrails."""
    lift, p = F.col("lift_raw"), F.col("p_raw")
    strength = (F.when(lift <= 0, F.lit("none"))
                .when((p < ALPHA) & (F.col("guardrail_status") == "PASS"), F.lit("strong"))
                .when((p >= 0.05) & (p <= 0.10), F.lit("weak"))
                .otherwise(F.lit("inconclusive")))
    return evidence.select(*EXPERIMENT_KEYS, strength.alias("strength"))


def activation_ab_test(paired_counts: DataFrame) -> DataFrame:
    """Unrounded activation comparison from arm user and activation counts."""
    n_a, n_b = F.col("users_a"), F.col("users_b")
    x_a, x_b = F.col("activated_users_a"), F.col("activated_users_b")
    rate_a, rate_b = ratio(x_a, n_a), ratio(x_b, n_b)
    z, p = pooled_ztest(x_a, n_a, x_b, n_b)
    lo, hi = wald_interval(x_a, n_a, x_b, n_b)
    return paired_counts.select(
        *EXPERIMENT_KEYS, n_a.alias("users_a"), n_b.alias("users_b"),
        x_a.alias("activated_a"), x_b.alias("activated_b"),
        rate_a.alias("rate_a"), rate_b.alias("rate_b"),
        (rate_b - rate_a).alias("absolute_lift"),
        ratio(rate_b - rate_a, rate_a).alias("relative_lift"),
        z.alias("z_stat"), p.alias("p_value"), lo.alias("ci_low"), hi.alias("ci_high"),
    )


def experiments(user_metrics: DataFrame) -> DataFrame:
    """Every experiment of the fact table, whether or not it has both arms."""
    return (user_metrics.where(F.col("experiment_name").isNotNull())
            .select(*EXPERIMENT_KEYS).distinct())


def final_decision(experiment_list: DataFrame, evidence: DataFrame, quality: DataFrame) -> DataFrame:
    """Gate evidence with data quality.

    ``quality`` is a one-row frame with the overall ``status``; it is joined as
    a broadcast literal row.  Missing evidence defaults to lift 0, p-value 1
    and guardrail WARN; a missing arm or failed or missing quality gives
    Investigate.  Quality WARN does not block.
    """
    ev = evidence.select(*EXPERIMENT_KEYS, "lift_raw", "p_raw", "guardrail_status",
                         "suggested_decision", F.lit(True).alias("_has_arms"))
    keyed = experiment_list.alias("x").join(
        ev.alias("e"),
        [F.col(f"x.{k}").eqNullSafe(F.col(f"e.{k}")) for k in EXPERIMENT_KEYS], "left")
    keyed = keyed.select(*[F.col(f"x.{k}").alias(k) for k in EXPERIMENT_KEYS],
                         "e.lift_raw", "e.p_raw", "e.guardrail_status", "e.suggested_decision",
                         "e._has_arms")
    status = F.broadcast(quality.select(F.col("status").alias("quality_status")).limit(1))
    gated = keyed.join(status, F.lit(True), "left")
    lift = F.coalesce(F.col("lift_raw"), F.lit(0.0))
    p = F.coalesce(F.col("p_raw"), F.lit(1.0))
    guard = F.coalesce(F.col("guardrail_status"), F.lit("WARN"))
    quality_status = F.col("quality_status")
    decision = (F.when(quality_status.isNull() | (quality_status == "FAIL") | F.col("_has_arms").isNull(),
                       F.lit("Investigate"))
                .otherwise(suggest(lift, p, guard)))
    return gated.select(*EXPERIMENT_KEYS, quality_status, "suggested_decision",
                        decision.alias("decision"))


def segment_diagnostics(user_metrics: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Per experiment, dimension and segment with both arms: arm counts, rounded
    rates, lifts and D7 delta.  No test is run."""
    long = unpivot_dimensions(
        user_metrics.where(F.col("experiment_name").isNotNull()
                           & F.col("variant").isin(CONTROL, TREATMENT))
        .select(*EXPERIMENT_KEYS, "variant", *dimensions, "activated_24h", "revisited_d7"),
        dimensions, "dimension", "segment")
    arms = (long.groupBy(*EXPERIMENT_KEYS, "dimension", "segment", "variant")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.sum("activated_24h").cast("long").alias("activated_users"),
                 round6(F.avg("activated_24h")).alias("activation_rate"),
                 round6(F.avg("revisited_d7")).alias("d7_revisit_rate")))
    return _compare_groups(arms, [*EXPERIMENT_KEYS, "dimension", "segment"])


def cohort_diagnostics(user_metrics: DataFrame, cohort: str = "signup_week") -> DataFrame:
    """Activation lift and D7 delta per signup cohort where both arms have rows."""
    arms = (user_metrics.where(F.col("experiment_name").isNotNull()
                               & F.col("variant").isin(CONTROL, TREATMENT))
            .groupBy(*EXPERIMENT_KEYS, cohort, "variant")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.sum("activated_24h").cast("long").alias("activated_users"),
                 round6(F.avg("activated_24h")).alias("activation_rate"),
                 round6(F.avg("revisited_d7")).alias("d7_revisit_rate")))
    compared = _compare_groups(arms, [*EXPERIMENT_KEYS, cohort])
    return compared.select(*EXPERIMENT_KEYS, cohort, "users_a", "users_b",
                           "activation_rate_a", "activation_rate_b",
                           "d7_revisit_rate_a", "d7_revisit_rate_b",
                           "absolute_lift", "relative_lift", "d7_revisit_delta")


def _compare_groups(arms: DataFrame, keys: Sequence[str]) -> DataFrame:
    paired = pair_arms(arms, keys, ["users", "activated_users", "activation_rate", "d7_revisit_rate"],
                       CONTROL, TREATMENT)
    lift = _delta("activation_rate")
    return paired.select(
        *keys,
        "users_a", F.col("activated_users_a").alias("activated_a"),
        "activation_rate_a", "d7_revisit_rate_a",
        "users_b", F.col("activated_users_b").alias("activated_b"),
        "activation_rate_b", "d7_revisit_rate_b",
        round6(lift).alias("absolute_lift"),
        round6(ratio(lift, F.col("activation_rate_a"))).alias("relative_lift"),
        round6(_delta("d7_revisit_rate")).alias("d7_revisit_delta"),
    )


def segment_rollout(segments: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Partial-rollout advice per segment from a per-segment one-sided test.

    Advisory only: it never changes the experiment decision.
    """
    z, p = _segment_test()
    return segments.select(*EXPERIMENT_KEYS, "dimension", "segment",
                           round6(z).alias("segment_z"), round6(p).alias("segment_p"),
                           _rollout_advice(p, alpha).alias("advice"))


def segment_rollout_adjusted(segments: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """The same advice after Holm's correction for testing many segments of an experiment.

    The i-th smallest of m p-values counts (m - i + 1)-fold, and never less than
    a smaller one.  Segments without p-value take no part.
    """
    own = Window.partitionBy(*EXPERIMENT_KEYS)
    ascending = own.orderBy(F.col("p").asc_nulls_last())
    tests = segments.withColumn("p", _segment_test()[1])
    left = F.count("p").over(own) - F.row_number().over(ascending) + 1
    tests = tests.withColumn("scaled", F.when(F.col("p").isNotNull(), F.least(F.lit(1.0), left * F.col("p"))))
    highest = F.max("scaled").over(ascending.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tests = tests.withColumn("adjusted", F.when(F.col("p").isNotNull(), highest))
    return tests.select(*EXPERIMENT_KEYS, "dimension", "segment", round6(F.col("p")).alias("segment_p"),
                        round6(F.col("adjusted")).alias("adjusted_p"), _rollout_advice(F.col("adjusted"), alpha).alias("advice"))


def _segment_test() -> tuple[Column, Column]:
    return pooled_ztest(F.col("activated_a"), F.col("users_a"), F.col("activated_b"), F.col("users_b"))


def _rollout_advice(p: Column, alpha: float) -> Column:
    return (F.when(F.col("absolute_lift") <= 0, F.lit("follow_up"))
            .when(p < alpha, F.lit("include"))
            .otherwise(F.lit("caution")))


#: Normal quantiles of a one-sided test at level 0.05 and of a power of 0.8.
Z_LEVEL, Z_POWER = 1.644853626951472, 0.841621233572914


def power_analysis(ab_test: DataFrame) -> DataFrame:
    """The smallest activation lift that an experiment of this size would detect, and
    the users per arm that its observed lift would need."""
    k = Z_LEVEL + Z_POWER
    rate_a, rate_b, lift = F.col("rate_a"), F.col("rate_b"), F.col("absolute_lift")
    spread_a, spread_b = rate_a * (1 - rate_a), rate_b * (1 - rate_b)
    detectable = F.when((rate_a > 0) & (rate_a < 1), k * F.sqrt(spread_a * (1 / F.col("users_a") + 1 / F.col("users_b"))))
    needed = F.when(lift > 0, k * k * (spread_a + spread_b) / (lift * lift))
    return ab_test.select(*EXPERIMENT_KEYS, "users_a", "users_b", "rate_a", "absolute_lift",
                          detectable.alias("minimum_detectable_lift"), needed.alias("users_needed_per_arm"))


def sequential_lift_monitor(activation: DataFrame, prior_variance: float = 0.0025, alpha: float = ALPHA) -> DataFrame:
    """Activation lift by signup day, with a p-value that holds at every look.

    It is the running minimum of the inverse likelihood ratio of a normal lift
    with ``prior_variance`` against no lift (mixture sequential test).
    """
    in_a, in_b = (F.col("variant") == arm for arm in (CONTROL, TREATMENT))
    daily = (activation.where(F.col("experiment_name").isNotNull() & F.col("signup_date").isNotNull() & (in_a | in_b))
             .groupBy(*EXPERIMENT_KEYS, F.col("signup_date").alias("look_date"))
             .agg(F.count_if(in_a).alias("users_a"), F.count_if(in_a & (F.col("activated_24h") == 1)).alias("activated_a"),
                  F.count_if(in_b).alias("users_b"), F.count_if(in_b & (F.col("activated_24h") == 1)).alias("activated_b")))
    so_far = (Window.partitionBy(*EXPERIMENT_KEYS).orderBy("look_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counts = ("users_a", "activated_a", "users_b", "activated_b")
    looks = daily.withColumns({c: F.sum(c).over(so_far) for c in counts}).where("users_a > 0 and users_b > 0")
    n_a, x_a, n_b, x_b = (F.col(c) for c in counts)
    pooled = (x_a + x_b) / (n_a + n_b)
    looks = looks.withColumns({"d": x_b / n_b - x_a / n_a, "v": pooled * (1 - pooled) * (1 / n_a + 1 / n_b)})
    d, v, t = F.col("d"), F.col("v"), F.lit(prior_variance)
    inverse = F.when(v > 0, F.sqrt((v + t) / v) * F.exp(-t * d * d / (2 * v * (v + t)))).otherwise(1.0)
    looks = looks.withColumn("inverse", inverse).withColumn("p", F.least(F.lit(1.0), F.min("inverse").over(so_far)))
    return looks.select(*EXPERIMENT_KEYS, "look_date", *counts, round6(d).alias("absolute_lift"),
                        round6(F.col("p")).alias("always_valid_p"), (F.col("p") < alpha).alias("significant"))
