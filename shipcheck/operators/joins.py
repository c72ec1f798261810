"""Joins of a large, skewed fact table to a table with at most one row per key.

A shuffle join sends every row of a key to one task, so a key holding a large
share of the fact rows (one account with a third of all events) would stall
one executor.  ``lookup_join`` salts such keys:

1. a sketch of frequent items finds the keys with more than ``hot_rows`` rows
   in one pass without a shuffle; it names at most ``MOST_HOT_KEYS``, a bound
   that makes this list safe to fetch and to broadcast;
2. each hot key gets ``ceil(rows / hot_rows)`` salt buckets: a fact row of a
   hot key picks a bucket by hashing its own values, every other row uses
   bucket 0, and rows without a key, which match nothing, spread freely;
3. each hot key's lookup row is copied once per bucket, and the join is on
   (key, bucket).

Every fact row meets exactly one copy of its lookup row, so the result equals
the plain join, while a hot key is spread over many tasks of about
``hot_rows`` rows each.  Without hot keys the join stays the plain one.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more fact rows than this is spread over several join tasks.
DEFAULT_HOT_ROWS = 1_000_000
# The sketch follows ten times as many keys as it may name.  Any key with more
# than about one row in 75,000 is certain to be followed; a rarer one fits a task.
MOST_HOT_KEYS = 10_000


def hot_keys(facts: DataFrame, key: str, hot_rows: int = DEFAULT_HOT_ROWS) -> dict[object, int]:
    """Salt buckets of every key with more than ``hot_rows`` rows, NULL included."""
    frequent = F.expr(f"approx_top_k(`{key}`, {MOST_HOT_KEYS}, {10 * MOST_HOT_KEYS})")
    items = facts.select(frequent.alias("items")).first()["items"] or []
    return {item["item"]: ceil(item["count"] / hot_rows) for item in items if item["count"] > hot_rows}


def lookup_join(facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner",
                hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``facts.join(lookup, key, how)`` with hot keys of ``facts`` salted.

    ``lookup`` must hold at most one row per key; ``how`` is inner, left,
    left_semi or left_anti.  NULL keys match nothing, as in the plain join.
    """
    buckets = hot_keys(facts, key, hot_rows)
    if not buckets:
        return facts.join(lookup, key, how)
    named = [(value, count) for value, count in buckets.items() if value is not None]
    kind = facts.schema[key].dataType.simpleString()
    hot = F.broadcast(facts.sparkSession.createDataFrame(named, f"`{key}` {kind}, _buckets int"))
    spread = F.xxhash64(*facts.columns)
    bucket = (F.when(F.col(key).isNull(), spread).when(F.col("_buckets").isNull(), F.lit(0))
              .otherwise(F.pmod(spread, F.col("_buckets"))).cast("bigint"))
    salted_facts = facts.join(hot, key, "left").withColumn("_salt", bucket).drop("_buckets")
    copies = F.sequence(F.lit(0).cast("bigint"), F.coalesce("_buckets", F.lit(1)).cast("bigint") - 1)
    salted_lookup = (lookup.join(hot, key, "left")
                     .withColumn("_salt", F.explode(copies)).drop("_buckets"))
    return salted_facts.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def rows_without_parent(child: DataFrame, parent: DataFrame, key: str,
                        hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Child rows whose key is NULL or equals no non-NULL parent key (repeats kept)."""
    parents = parent.where(F.col(key).isNotNull()).select(key).distinct()
    return lookup_join(child, parents, key, "left_anti", hot_rows).select(*child.columns)
