"""Marts: small aggregates of the per-user fact table.

Each mart is one ``groupBy`` over the fact table, so Spark computes it as a
partial aggregate in every map task and a final aggregate over a handful of
groups.  The segment mart unpivots the dimensions with ``inline`` before one
aggregate, so the fact table is scanned once rather than once per dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipcheck.functions.stats import ratio, round6
from shipcheck.operators.joins import lookup_join
from shipcheck.operators.user_models import FUNNEL_STEPS, flag

EXPERIMENT_KEYS = ["scenario", "experiment_name"]
ARM_KEYS = ["scenario", "experiment_name", "variant"]
SEGMENT_DIMENSIONS = ("acquisition_channel", "device_type", "age_group")

# The sixteen arm measures: (output name, aggregate, per-user column).
ARM_MEASURES = [
    ("activated_users", "sum", "activated_24h"),
    ("activation_rate", "avg", "activated_24h"),
    ("d1_revisit_rate", "avg", "revisited_d1"),
    ("d3_revisit_rate", "avg", "revisited_d3"),
    ("d7_revisit_rate", "avg", "revisited_d7"),
    ("avg_sessions", "avg", "session_count"),
    ("avg_session_seconds", "avg", "avg_session_seconds"),
    ("trial_users", "sum", "trial_started"),
    ("trial_start_rate", "avg", "trial_started"),
    ("paid_users", "sum", "paid_converted"),
    ("paid_conversion_rate", "avg", "paid_converted"),
    ("refunded_users", "sum", "refunded"),
    ("refund_rate", "avg", "refunded"),
    ("total_paid_amount", "sum", "paid_amount"),
    ("total_refund_amount", "sum", "refund_amount"),
]
ARM_COLUMNS = ["users"] + [name for name, _, _ in ARM_MEASURES]


def _arm_aggregates(rounded: bool):
    aggs = [F.count(F.lit(1)).alias("users")]
    for name, kind, source in ARM_MEASURES:
        if kind == "sum":
            aggs.append(F.coalesce(F.sum(source), F.lit(0)).cast("long").alias(name))
        else:
            value = F.avg(source)
            aggs.append((round6(value) if rounded else value).alias(name))
    return aggs


def mart_experiment_result(user_metrics: DataFrame, keys: Sequence[str] = ARM_KEYS) -> DataFrame:
    """The sixteen measures per scenario, experiment and variant, unrounded.

    NULL is a group of its own in every key, so unassigned users and invalid
    variants get rows of their own.
    """
    return user_metrics.groupBy(*keys).agg(*_arm_aggregates(rounded=False))


def variant_summary(user_metrics: DataFrame, keys: Sequence[str] = ARM_KEYS) -> DataFrame:
    """The same measures for assigned rows, averages rounded to 6 places.

    This is what the statistical analysis consumes.
    """
    return (user_metrics.where(F.col("experiment_name").isNotNull())
            .groupBy(*keys).agg(*_arm_aggregates(rounded=True)))


def unpivot_dimensions(df: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
                       name_col: str = "segment_dimension",
                       value_col: str = "segment_value") -> DataFrame:
    """One row per input row and dimension, with the dimension's name and value."""
    pairs = F.array(*[F.struct(F.lit(d).alias(name_col), F.col(d).cast("string").alias(value_col))
                      for d in dimensions])
    return df.select("*", F.inline(pairs))


def mart_segment_performance(user_metrics: DataFrame,
                             dimensions: Sequence[str] = SEGMENT_DIMENSIONS) -> DataFrame:
    """Users, activation rate and D7 rate per arm within each dimension value."""
    long = unpivot_dimensions(
        user_metrics.select(*ARM_KEYS, *dimensions, "activated_24h", "revisited_d7"), dimensions)
    return (long.groupBy("scenario", "experiment_name", "segment_dimension", "segment_value", "variant")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.avg("activated_24h").alias("activation_rate"),
                 F.avg("revisited_d7").alias("d7_revisit_rate")))


def mart_retention_cohort(retention: DataFrame, cohort: str = "signup_week") -> DataFrame:
    """Users and D1/D3/D7 revisit rates per signup cohort, all variants together."""
    return retention.groupBy(cohort).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("revisited_d1").alias("d1_revisit_rate"),
        F.avg("revisited_d3").alias("d3_revisit_rate"),
        F.avg("revisited_d7").alias("d7_revisit_rate"),
    )


def mart_user_activation(activation: DataFrame) -> DataFrame:
    """Users, activated users and rate per arm and signup date."""
    return (activation.groupBy(*ARM_KEYS, "signup_date")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.sum("activated_24h").cast("long").alias("activated_users"))
            .withColumn("activation_rate", ratio(F.col("activated_users"), F.col("users"))))


def pair_arms(arms: DataFrame, keys: Sequence[str], measures: Sequence[str],
              control: str = "A", treatment: str = "B", arm_col: str = "variant") -> DataFrame:
    """Control and treatment measures side by side, one row per key.

    Written as one conditional aggregate rather than a self-join: ``arms`` has
    one row per key and arm, so ``max(when(arm, m))`` picks that row's value.
    Keys lacking either arm give no row.  NULL keys group together.
    """
    arm = F.col(arm_col)
    aggs = [F.max(flag(arm == control)).alias("_has_a"), F.max(flag(arm == treatment)).alias("_has_b")]
    for m in measures:
        aggs.append(F.max(F.when(arm == control, F.col(m))).alias(f"{m}_a"))
        aggs.append(F.max(F.when(arm == treatment, F.col(m))).alias(f"{m}_b"))
    return (arms.where(arm.isin(control, treatment))
            .groupBy(*keys).agg(*aggs)
            .where((F.col("_has_a") == 1) & (F.col("_has_b") == 1))
            .drop("_has_a", "_has_b"))


def mart_decision_summary(experiment_mart: DataFrame, ready_floor: float = -0.01) -> DataFrame:
    """Unrounded arm comparison and an evidence status that uses no p-value."""
    paired = pair_arms(
        experiment_mart.where(F.col("scenario").isNotNull() & F.col("experiment_name").isNotNull()),
        EXPERIMENT_KEYS, ["users", "activation_rate", "d7_revisit_rate"])
    lift = F.col("activation_rate_b") - F.col("activation_rate_a")
    d7 = F.col("d7_revisit_rate_b") - F.col("d7_revisit_rate_a")
    status = (F.when((lift > 0) & (d7 >= F.lit(ready_floor)), F.lit("ready_for_review"))
              .when(lift > 0, F.lit("needs_follow_up"))
              .otherwise(F.lit("not_supported")))
    return paired.select(
        *EXPERIMENT_KEYS,
        F.col("users_a").alias("variant_a_users"),
        F.col("users_b").alias("variant_b_users"),
        F.col("activation_rate_a").alias("variant_a_activation_rate"),
        F.col("activation_rate_b").alias("variant_b_activation_rate"),
        lift.alias("activation_absolute_lift"),
        ratio(lift, F.col("activation_rate_a")).alias("activation_relative_lift"),
        F.col("d7_revisit_rate_a").alias("variant_a_d7_revisit_rate"),
        F.col("d7_revisit_rate_b").alias("variant_b_d7_revisit_rate"),
        d7.alias("d7_revisit_delta"),
        status.alias("evidence_status"),
    )


def scenario_label(user_metrics: DataFrame) -> DataFrame:
    """The smallest scenario; 'unknown' when it is empty or there is none."""
    smallest = F.min("scenario")
    return user_metrics.agg(
        F.when(smallest.isNull() | (smallest == ""), F.lit("unknown")).otherwise(smallest)
        .alias("scenario_label"))


def mart_funnel_daily(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Distinct users reaching each onboarding step per event date.

    Deduplicating (date, step, user) first is a partial aggregate, so repeated
    rows and hot users shrink before the shuffle; the count is then exact.
    """
    return (events.where(F.col("event_name").isin(*steps) & F.col("user_id").isNotNull()
                         & F.col("event_time").isNotNull())
            .select("event_date", F.col("event_name").alias("step"), "user_id")
            .distinct()
            .groupBy("event_date", "step")
            .agg(F.count(F.lit(1)).alias("users")))


def funnel_daily_approx(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS,
                        relative_sd: float = 0.01) -> DataFrame:
    """The daily funnel with HyperLogLog++ distinct counts (no per-user shuffle)."""
    return (events.where(F.col("event_name").isin(*steps) & F.col("user_id").isNotNull()
                         & F.col("event_time").isNotNull())
            .groupBy("event_date", F.col("event_name").alias("step"))
            .agg(F.approx_count_distinct("user_id", relative_sd).alias("users")))


#: Events that are counted once per user, and those counted by their ids.
USER_STEPS = ("onboarding_start", "onboarding_complete")
ROUTINE_STEPS = ("create_routine", "complete_routine")
FUNNEL_COUNTS = dict(zip(("starters", "completers", "created_routines", "completed_routines"), USER_STEPS + ROUTINE_STEPS))


def onboarding_steps(events: DataFrame) -> DataFrame:
    """Whether each user ever ``started`` and ``completed`` the onboarding."""
    name = F.col("event_name")
    return (events.where(name.isin(*USER_STEPS) & F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.max(flag(name == "onboarding_start")).alias("started"),
                 F.max(flag(name == "onboarding_complete")).alias("completed")))


def routine_ids(events: DataFrame) -> DataFrame:
    """Distinct ids of each user's created and completed routines."""
    return (events.where(F.col("event_name").isin(*ROUTINE_STEPS)
                         & F.col("user_id").isNotNull() & F.col("event_id").isNotNull())
            .select("user_id", "event_name", "event_id").distinct())


def funnel_rates(users: DataFrame, events: DataFrame) -> DataFrame:
    """Onboarding funnel per weekly signup cohort.

    Each distinct user counts in their earliest signup week.  Starters and
    completers are users with the step; routines are distinct event ids, so an
    id that two users of a week share counts once.
    """
    cohort = (users.where(F.col("user_id").isNotNull() & F.col("signup_week").isNotNull())
              .groupBy("user_id").agg(F.min("signup_week").alias("signup_week")))
    # What a step counts: users for the onboarding, event ids for the routines.
    name = F.col("event_name")
    counted = F.when(name.isin(*USER_STEPS), F.col("user_id")).when(name.isin(*ROUTINE_STEPS), F.col("event_id"))
    steps = (events.where(name.isin(*USER_STEPS, *ROUTINE_STEPS) & F.col("user_id").isNotNull())
             .select("user_id", "event_name", counted.alias("counted")).where(F.col("counted").isNotNull()).distinct())
    per_week = (lookup_join(steps, cohort, "user_id").select("signup_week", "event_name", "counted").distinct()
                .groupBy("signup_week").agg(*[F.count_if(name == step).alias(column) for column, step in FUNNEL_COUNTS.items()]))
    return (cohort.groupBy("signup_week").agg(F.count(F.lit(1)).alias("signups"))
            .join(per_week, "signup_week", "left")
            .withColumns({column: F.coalesce(column, F.lit(0).cast("long")) for column in FUNNEL_COUNTS})
            .withColumn("onboarding_start_rate", ratio(F.col("starters"), F.col("signups")))
            .withColumn("onboarding_completion_rate", ratio(F.col("completers"), F.col("starters")))
            .withColumn("routine_completion_rate",
                        ratio(F.col("completed_routines"), F.col("created_routines"))))


#: Secondary metrics of an experiment by what they divide.
SECONDARY_METRICS = {
    "onboarding_completion_rate": ("completers", "starters"),
    "routine_completion_rate": ("completed_routines", "created_routines"),
    "trial_start_rate": ("trials", "users"),
    "paid_conversion_rate": ("payers", "users"),
}


def secondary_metrics(users: DataFrame, assignments: DataFrame, events: DataFrame, monetization: DataFrame) -> DataFrame:
    """Four further rates per experiment, for both arms, with treatment's lift.

    An arm's users are those with a profile, each once; whoever was assigned to
    both arms counts in both.  Routines are distinct event ids, as in the
    funnel.  An experiment without users in one of the arms has no rows.
    """
    members = (assignments.where(F.col("experiment_name").isNotNull() & F.col("variant").isin("A", "B"))
               .select(*ARM_KEYS, "user_id").distinct().join(users.select("user_id"), "user_id", "left_semi"))
    people = (members.join(onboarding_steps(events), "user_id", "left").join(monetization, "user_id", "left").groupBy(*ARM_KEYS)
              .agg(F.count(F.lit(1)).alias("users"), F.sum("started").alias("starters"), F.sum("completed").alias("completers"),
                   F.sum("trial_started").alias("trials"), F.sum("paid_converted").alias("payers")))
    name = F.col("event_name")
    arms = members.groupBy("user_id").agg(F.collect_list(F.struct(*ARM_KEYS)).alias("arms"))
    routines = (lookup_join(routine_ids(events), arms, "user_id").select("event_name", "event_id", F.inline("arms")).distinct()
                .groupBy(*ARM_KEYS).agg(F.count_if(name == "create_routine").alias("created_routines"),
                                   F.count_if(name == "complete_routine").alias("completed_routines")))
    # Grouping the union, unlike a join, brings rows of a NULL scenario together.
    counted = sorted({count for pair in SECONDARY_METRICS.values() for count in pair})
    both = (people.unionByName(routines, allowMissingColumns=True).groupBy(*EXPERIMENT_KEYS)
            .agg(*[F.coalesce(F.sum(F.when(F.col("variant") == v, F.col(c))), F.lit(0)).cast("long").alias(f"{c}_{v.lower()}")
                   for c in counted for v in ("A", "B")])
            .where("users_a > 0 AND users_b > 0"))

    def row(metric: str, numerator: str, denominator: str) -> Column:
        rates = {v: ratio(F.col(f"{numerator}_{v}"), F.col(f"{denominator}_{v}")) for v in "ab"}
        figures = [column for v in "ab" for column in (F.col(f"{numerator}_{v}").alias(f"numerator_{v}"),
                                                       F.col(f"{denominator}_{v}").alias(f"denominator_{v}"), rates[v].alias(f"rate_{v}"))]
        return F.struct(F.lit(metric).alias("metric"), *figures, round6(rates["b"] - rates["a"]).alias("absolute_lift"))

    return both.select(*EXPERIMENT_KEYS, F.inline(F.array(*[row(metric, *parts) for metric, parts in SECONDARY_METRICS.items()])))
