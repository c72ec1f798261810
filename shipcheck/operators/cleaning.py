"""Routing of raw rows: every row is kept, repeated, or rejected for one reason.

A row takes the first outcome that applies: ``missing_value``, ``unlisted_value``,
``unknown_user``, ``repeated``, ``kept``.  Listed values are compared without
case and outer spaces, and written as their list has them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipcheck.operators.quality import ALLOWED_CHANNELS, ALLOWED_DEVICES, ALLOWED_EVENT_NAMES, ALLOWED_VARIANTS


@dataclass(frozen=True)
class RowRules:
    """What a table's rows must have, and which of several rows with the same key survives: the earliest by ``time``."""

    required: tuple[str, ...]
    key: tuple[str, ...]
    time: str
    listed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)


RULES = {
    "raw_users": RowRules(("user_id", "signup_at"), ("user_id",), "signup_at",
                          {"device_type": ALLOWED_DEVICES, "acquisition_channel": ALLOWED_CHANNELS}),
    "raw_events": RowRules(("event_id", "user_id", "event_name", "event_time"), ("event_id",), "event_time",
                           {"event_name": ALLOWED_EVENT_NAMES}),
    "raw_sessions": RowRules(("session_id", "user_id", "session_start"), ("session_id",), "session_start"),
    "raw_experiments": RowRules(("user_id", "experiment_name", "variant"), ("user_id", "experiment_name"), "assigned_at",
                                {"variant": ALLOWED_VARIANTS}),
    "raw_payments": RowRules(("user_id", "payment_status", "payment_time"), ("payment_id",), "payment_time"),
}


def as_listed(value: Column, allowed: tuple[str, ...]) -> Column:
    """The listed value that equals ``value`` but for case and outer spaces, else NULL."""
    plain = F.lower(F.trim(value))
    return F.coalesce(*(F.when(plain == one.lower(), one) for one in allowed))


def judge_values(table: DataFrame, rules: RowRules) -> DataFrame:
    """The rows with listed values as listed, and ``outcome``, which is NULL if nothing is wrong with the values."""
    missing = reduce(Column.__or__, (F.col(c).isNull() for c in rules.required))
    unlisted = reduce(Column.__or__, (F.col(c).isNotNull() & as_listed(F.col(c), allowed).isNull() for c, allowed in rules.listed.items()),
                      F.lit(False))
    outcome = F.when(missing, "missing_value").when(unlisted, "unlisted_value")
    listed = {c: F.coalesce(as_listed(F.col(c), allowed), F.col(c)) for c, allowed in rules.listed.items()}
    return table.withColumn("outcome", outcome).withColumns(listed)


def unknown_users(judged: DataFrame, known_users: DataFrame) -> DataFrame:
    """The distinct users of rows not yet rejected that are not among ``known_users``."""
    return judged.where(F.col("outcome").isNull()).select("user_id").distinct().join(known_users, "user_id", "left_anti")


def judge_users(judged: DataFrame, unknown: DataFrame) -> DataFrame:
    """Also rejects rows of the users in ``unknown`` (distinct ``user_id``).

    Rows that are rejected already stay out of the join, so rows without a user
    don't meet in one task.
    """
    columns = [c for c in judged.columns if c != "outcome"]
    left = judged.where(F.col("outcome").isNull()).drop("outcome").join(unknown.withColumn("outcome", F.lit("unknown_user")), "user_id", "left")
    return judged.where(F.col("outcome").isNotNull()).unionByName(left.select(*columns, "outcome"))


def key_hash(rules: RowRules) -> Column:
    return F.xxhash64(*rules.key).alias("key_hash")


def repeated_keys(judged: DataFrame, rules: RowRules) -> DataFrame:
    """Hashes of all keys that several rows with right values share; seldom also of keys that only share the hash."""
    return judged.where(F.col("outcome").isNull()).groupBy(key_hash(rules)).agg(F.count("*").alias("rows")).where("rows > 1").select("key_hash")


def surviving_rows(rows: DataFrame, rules: RowRules) -> DataFrame:
    """One row for every key: the earliest, and of equally early ones that with the smallest other columns, NULL last.

    Only each task's best row of a key is shuffled, however often the key occurs.
    """
    others = [c for c in rows.columns if c not in (*rules.key, rules.time)]
    order = [F.struct(F.col(c).isNull().alias("none"), F.col(c).alias("value")).alias(c) for c in (rules.time, *others)]
    best = rows.groupBy(*rules.key).agg(F.min(F.struct(*order)).alias("best"), F.count("*").alias("rows"))
    return best.select(*(F.col(c) if c in rules.key else F.col(f"best.{c}.value").alias(c) for c in rows.columns), "rows")


def repeated_rows(rows: DataFrame, survivors: DataFrame, rules: RowRules) -> DataFrame:
    """All rows but the surviving one of every key, equal copies included."""
    several = survivors.where("rows > 1").drop("rows")
    kept = several.select(*rules.key, F.struct(*rows.columns).alias("_kept"))
    on_key = [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) for c in rules.key]
    copies = (rows.alias("r").join(several.select(*rules.key).alias("k"), on_key, "left_semi")
              .groupBy(*rows.columns).agg(F.count("*").alias("_copies")))
    left = F.col("_copies") - F.struct(*(F.col(f"r.{c}").alias(c) for c in rows.columns)).eqNullSafe(F.col("_kept")).cast("int")
    return (copies.alias("r").join(kept.alias("k"), on_key).select(*(F.col(f"r.{c}").alias(c) for c in rows.columns), left.alias("_left"))
            .where("_left > 0").withColumn("_left", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_left")))).drop("_left"))
