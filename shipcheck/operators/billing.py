"""Agreement of the billing log with the product's own payment events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipcheck.operators.cleaning import as_listed

# Kinds of payment that both logs record.
PAYMENT_KINDS = ("trial_start", "paid_conversion", "refund")


def billing_reconciliation(payments: DataFrame, events: DataFrame) -> DataFrame:
    """Payments and payment events of every user and kind, what is missing where, and refunds above what was paid.

    Kinds are compared without case and outer spaces.  Ids count once, so copied
    rows change nothing; both logs are reduced to distinct ids before a user's
    rows come together.
    """
    paid = payments.select("user_id", as_listed(F.col("payment_status"), PAYMENT_KINDS).alias("kind"), F.lit(True).alias("billed"),
                           F.col("payment_id").alias("id"), F.abs(F.col("amount").cast("bigint")).alias("amount"))
    reported = events.select("user_id", as_listed(F.col("event_name"), PAYMENT_KINDS).alias("kind"), F.lit(False).alias("billed"),
                             F.col("event_id").alias("id"), F.lit(0).cast("bigint").alias("amount"))
    ids = (paid.unionByName(reported).where(F.col("user_id").isNotNull() & F.col("kind").isNotNull())
           .groupBy("user_id", "kind", "billed", "id").agg(F.max("amount").alias("amount")))
    amount = F.when(F.count_if(F.col("amount").isNull()) == 0, F.sum("amount"))
    totals = ids.groupBy("user_id", "kind").agg(F.count_if("billed").alias("payments"), F.count_if(~F.col("billed")).alias("events"), amount.alias("amount"))
    log_status = (F.when(F.col("events") > F.col("payments"), "missing_payment")
                  .when(F.col("payments") > F.col("events"), "missing_event").otherwise("agrees"))
    # At most three rows, one of each kind, make a window.
    user, is_paid = Window.partitionBy("user_id"), F.col("kind") == "paid_conversion"
    bought = F.when(F.max(is_paid).over(user), F.max(F.when(is_paid, F.col("amount"))).over(user)).otherwise(0)
    excess = F.when(F.col("kind") == "refund", F.col("amount") > bought).otherwise(False)
    return totals.select("user_id", "kind", "payments", "events", log_status.alias("log_status"), "amount", excess.alias("excess_refund"))
