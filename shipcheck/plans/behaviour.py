"""Jobs on behaviour over time: effects after assignment, cohort value, interactions and billing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcheck.operators import behaviour, billing
from shipcheck.plans.models import ModelGraph
from shipcheck.session import scratch_path


def effect_after_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which behaviours each experiment changes in the four weeks after assignment, and whether the change fades."""
    g = ModelGraph.from_source(spark, source_dir, ["raw_experiments", "raw_events"])
    return behaviour.effect_after_assignment(g.stg_experiments, g.stg_events)


def cohort_value_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returning users and net income of every signup week and channel over twelve weeks."""
    g = ModelGraph.from_source(spark, source_dir, ["raw_users", "raw_events", "raw_payments"])
    return behaviour.cohort_value_curve(g.stg_users, g.stg_events, g.stg_payments)


def experiment_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether experiments that share users disturb each other's activation or first-week return."""
    g = ModelGraph.from_source(spark, source_dir, ["raw_users", "raw_events", "raw_experiments"])
    # Both outcomes come from one pass over the events.
    g = g.with_stored(spark, scratch_path(spark, "interactions"), ["user_event_facts"])
    activated = g.int_user_activation.select("user_id", F.col("activated_24h").alias("activation"), F.lit(0).alias("d7_revisit"))
    returned = g.int_user_retention.select("user_id", F.lit(0).alias("activation"), F.col("revisited_d7").alias("d7_revisit"))
    outcomes = (activated.unionByName(returned).where(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.max("activation").alias("activation"), F.max("d7_revisit").alias("d7_revisit")))
    return behaviour.experiment_interactions(g.stg_experiments, outcomes)


def billing_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the billing log and the product's payment events disagree, and who was refunded more than they paid."""
    g = ModelGraph.from_source(spark, source_dir, ["raw_payments", "raw_events"])
    return billing.billing_reconciliation(g.stg_payments, g.stg_events)
