"""Staging: typed copies of the raw tables with date buckets.

Staging only casts and derives columns.  It never drops, deduplicates, trims
or case-folds anything: repeated rows stay repeated and invalid values pass
through for the quality checks to find.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipcheck.functions.time import calendar_date, week_start


def stg_users(raw_users: DataFrame) -> DataFrame:
    """Users with ``signup_date`` and the Monday-based ``signup_week``."""
    signup_date = calendar_date(F.col("signup_at"))
    return raw_users.select(
        F.col("user_id").cast("string").alias("user_id"),
        F.col("signup_at").cast("timestamp_ntz").alias("signup_at"),
        F.col("acquisition_channel").cast("string").alias("acquisition_channel"),
        F.col("device_type").cast("string").alias("device_type"),
        F.col("age_group").cast("string").alias("age_group"),
        signup_date.alias("signup_date"),
        week_start(signup_date).alias("signup_week"),
    )


def stg_events(raw_events: DataFrame) -> DataFrame:
    """Events with their calendar ``event_date``; fractions of a second kept."""
    return raw_events.select(
        "event_id", "user_id", "session_id", "event_name",
        F.col("event_time").cast("timestamp_ntz").alias("event_time"),
        F.col("event_sequence").cast("int").alias("event_sequence"),
        calendar_date(F.col("event_time")).alias("event_date"),
    )


def stg_sessions(raw_sessions: DataFrame) -> DataFrame:
    """Sessions with ``session_date`` from the start; duration kept as reported."""
    return raw_sessions.select(
        "session_id", "user_id",
        F.col("session_start").cast("timestamp_ntz").alias("session_start"),
        F.col("session_end").cast("timestamp_ntz").alias("session_end"),
        F.col("duration_seconds").cast("int").alias("duration_seconds"),
        "device_type", "session_type",
        calendar_date(F.col("session_start")).alias("session_date"),
    )


def stg_experiments(raw_experiments: DataFrame) -> DataFrame:
    """Assignments; invalid or repeated variants pass through unchanged."""
    return raw_experiments.select(
        "user_id", "experiment_name", "variant",
        F.col("assigned_at").cast("timestamp_ntz").alias("assigned_at"),
        "scenario",
    )


def stg_payments(raw_payments: DataFrame) -> DataFrame:
    """Billing events with signed integer amounts and ``payment_date``."""
    return raw_payments.select(
        "payment_id", "user_id", "payment_status",
        F.col("payment_time").cast("timestamp_ntz").alias("payment_time"),
        F.col("amount").cast("int").alias("amount"),
        calendar_date(F.col("payment_time")).alias("payment_date"),
    )


def cast_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Selects ``schema``'s columns by name, each cast strictly to its type.

    With ANSI mode on, a value that does not fit its type fails the job
    instead of silently becoming NULL.  Doubles bound for integer columns are
    rounded half to even first, so 2.5 becomes 2 and 2.7 becomes 3.
    """
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        source = dict(df.dtypes).get(field.name)
        if isinstance(field.dataType, (T.IntegerType, T.LongType)) and source in ("double", "float"):
            c = F.rint(c)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def sort_rows(df: DataFrame, keys) -> DataFrame:
    """Ascending sort on ``keys`` with NULLs last (Spark puts them first by default).

    A sort is a range shuffle; use it for final, small outputs such as cohort
    and segment listings, not between operators.
    """
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])
