"""Experiment assignment, propensity scores, surrogate ids and damaged copies.

All draws are hashes of the row's own values, so results do not depend on
partitioning, task order or retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipcheck.functions.ids import stable_id, unit_draw


def assign_variants(users: DataFrame, experiment: str, weights: dict[str, float],
                    seed: int | str) -> DataFrame:
    """Repeatable weighted assignment of every distinct user to an arm.

    ``u`` in [0, 1) is drawn from MD5 of ``seed|experiment|user_id``; the arm is
    the first whose cumulative weight exceeds ``u``.  ``assigned_at`` is the
    user's earliest signup time.
    """
    per_user = (users.where(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.min("signup_at").alias("assigned_at")))
    u = unit_draw(seed, experiment, F.col("user_id"))
    arms = list(weights.items())
    cumulative, variant = 0.0, None
    for name, weight in arms[:-1]:
        cumulative += weight
        variant = F.when(u < cumulative, F.lit(name)) if variant is None else variant.when(u < cumulative, F.lit(name))
    last = F.lit(arms[-1][0])
    variant = last if variant is None else variant.otherwise(last)
    return per_user.select("user_id", F.lit(experiment).alias("experiment_name"),
                           variant.alias("variant"), "assigned_at")


# Baseline activation propensity: base rate, additive attribute effects, the
# treatment shift of the onboarding change, and the clipping bounds.
PROPENSITY_BASE = 0.34
PROPENSITY_EFFECTS = {
    "device_type": {"mobile": 0.03, "desktop": 0.01},
    "acquisition_channel": {"organic": 0.04, "referral": 0.05, "paid_search": -0.03},
    "age_group": {"20s": 0.02, "40s+": -0.02},
}
TREATMENT_SHIFT = 0.055
PROPENSITY_BOUNDS = (0.05, 0.85)


def _effect(column: str, effects: dict[str, float]) -> Column:
    expr = None
    for value, delta in effects.items():
        cond = F.col(column) == value
        expr = F.when(cond, F.lit(delta)) if expr is None else expr.when(cond, F.lit(delta))
    return expr.otherwise(F.lit(0.0))


def propensity_score(users: DataFrame, base: float = PROPENSITY_BASE,
                     effects: dict[str, dict[str, float]] | None = None,
                     shift: float = TREATMENT_SHIFT,
                     bounds: tuple[float, float] = PROPENSITY_BOUNDS) -> DataFrame:
    """Per user row: clipped propensity under control and under treatment."""
    effects = effects or PROPENSITY_EFFECTS
    raw = F.lit(base)
    for column, table in effects.items():
        raw = raw + _effect(column, table)
    low, high = bounds

    def clip(c: Column) -> Column:
        return F.least(F.greatest(c, F.lit(low)), F.lit(high))

    return users.select("user_id", "acquisition_channel", "device_type", "age_group",
                        clip(raw).alias("score_control"), clip(raw + F.lit(shift)).alias("score_treatment"))


def stable_session_ids(users: DataFrame, label: str = "signup") -> DataFrame:
    """Repeatable surrogate id of each user's session with the given label."""
    return (users.where(F.col("user_id").isNotNull())
            .select("user_id", stable_id("session", F.col("user_id"), F.lit(label)).alias("signup_session_id")))


def inject_invalid_values(df: DataFrame, column: str, value: str, n: int,
                          order: Sequence[str], where: Column | None = None) -> DataFrame:
    """A copy with ``column`` set to ``value`` in the first ``n`` rows by ``order``
    (NULLs last) among rows matching ``where``; every other row is unchanged.

    The first ``n`` rows come from a distributed top-n that all columns order,
    so only equal rows can tie and every run changes the same ones.  They are
    taken out by their values; of equal copies only as many as were chosen.
    """
    by = [*order, *(c for c in df.columns if c not in order)]
    pool = df.where(where) if where is not None else df
    chosen = pool.orderBy(*[F.col(c).asc_nulls_last() for c in by]).limit(n)
    values = F.broadcast(chosen.distinct().select(*[F.col(c).alias(f"_{c}") for c in df.columns]))
    equal = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in df.columns])
    others, copies = df.join(values, equal, "left_anti"), df.join(values, equal, "left_semi")
    damaged = chosen.withColumn(column, F.lit(value))
    return others.unionByName(copies.exceptAll(chosen)).unionByName(damaged)
