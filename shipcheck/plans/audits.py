"""Jobs for assignment, ids, sequencing and row-level audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcheck.functions.time import elapsed_seconds
from shipcheck.operators import assignment, sequencing
from shipcheck.sources.tables import read_table

# Parameters of the reminder-copy experiment assignment.
REMINDER_EXPERIMENT = "reminder_copy"
REMINDER_SEED = 7
REMINDER_WEIGHTS = {"A": 0.5, "B": 0.5}

# The damaged copy used to prove that the quality gate fires.
DAMAGED_EXPERIMENT = "onboarding_v2"
DAMAGED_VARIANT = "C"
DAMAGED_ROWS = 25


def assign_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeatable 50/50 assignment of every user to the reminder-copy experiment."""
    users = read_table(spark, source_dir, "raw_users")
    return assignment.assign_variants(users, REMINDER_EXPERIMENT, REMINDER_WEIGHTS, REMINDER_SEED)


def propensity_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Baseline activation propensity per user row, with and without treatment."""
    return assignment.propensity_score(read_table(spark, source_dir, "raw_users"))


def stable_session_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeatable surrogate id of each user's signup session."""
    return assignment.stable_session_ids(read_table(spark, source_dir, "raw_users"))


def inject_invalid_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """A copy of the assignments with 25 onboarding rows set to variant C."""
    exps = read_table(spark, source_dir, "raw_experiments")
    return assignment.inject_invalid_values(
        exps, "variant", DAMAGED_VARIANT, DAMAGED_ROWS,
        ["assigned_at", "user_id", "variant", "scenario"],
        where=F.col("experiment_name") == DAMAGED_EXPERIMENT)


def sequence_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each session's events numbered from 1 in time order."""
    return sequencing.sequence_events(read_table(spark, source_dir, "raw_events"))


def session_duration_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions whose reported duration disagrees with their start and end."""
    sessions = read_table(spark, source_dir, "raw_sessions")
    elapsed = elapsed_seconds(F.col("session_start"), F.col("session_end"))
    return (sessions.where(F.col("session_start").isNotNull() & F.col("session_end").isNotNull())
            .select("session_id", "user_id", "duration_seconds", elapsed.alias("elapsed_seconds"))
            .where(F.col("duration_seconds").isNull()
                   | (F.col("duration_seconds").cast("long") != F.col("elapsed_seconds"))))
