"""Numbering rows within groups without sorting a whole hot group in one task.

A plain ``row_number`` window sorts each group inside one task, so a single
hot group (one account holding a third of all events) would land on one
executor.  Here each group is first cut into buckets that are a coarsening of
the sort order (the hour of the timestamp; for rows without a time, a prefix of
the id).  Rows are numbered inside their bucket, bucket sizes give each bucket
an offset within its group, and number = offset + local number.  Every step
on rows works on (group, bucket), so a hot group spreads over many tasks, and
the result is exactly the group-wide ``row_number``.

Group and bucket columns are replaced by non-NULL surrogates (value plus a
NULL flag), so the final equi-join reuses the partitioning of the bucket
window: the rows are shuffled once, and only per-bucket counts move besides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipcheck.functions.time import hour_index


def _surrogates(name: str, value: Column, empty: Column) -> list[Column]:
    """A NULL-free pair (value or ``empty``, is-NULL flag) standing for ``value``."""
    return [F.coalesce(value, empty).alias(f"_{name}_v"), value.isNull().alias(f"_{name}_n")]


def number_by_time(df: DataFrame, groups: Sequence[str], time_col: str, id_col: str,
                   out_col: str = "row_number", id_prefix: int = 10) -> DataFrame:
    """Numbers each group's rows 1, 2, 3... by (time, id), NULLs last in both.

    Rows tied on both get consecutive numbers in arbitrary order.
    """
    time = F.col(time_col)
    keys = []
    for i, g in enumerate(groups):
        keys += _surrogates(f"g{i}", F.col(g).cast("string"), F.lit(""))
    keys += _surrogates("bt", hour_index(time), F.lit(0).cast("long"))
    keys += _surrogates("bi", F.when(time.isNull(), F.substring(F.col(id_col), 1, id_prefix)), F.lit(""))
    keyed = df.select("*", *keys)
    part = [c for c in keyed.columns if c.startswith("_g") or c.startswith("_bt") or c.startswith("_bi")]
    group_part = [c for c in part if c.startswith("_g")]

    local = keyed.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*part).orderBy(
            time.asc_nulls_last(), F.col(id_col).asc_nulls_last())))
    # Bucket sizes are a partial aggregate over the key columns: each map task
    # sends one count per bucket, not its rows.
    sizes = keyed.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col("_bt_n").asc(), F.col("_bt_v").asc(), F.col("_bi_n").asc(), F.col("_bi_v").asc()]
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.partitionBy(*group_part).orderBy(*order)
                                               .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = local.join(offsets.select(*part, "_offset"), part, "inner")
    number = (F.col("_offset") + F.col("_local")).cast("int")
    return joined.select(*df.columns, number.alias(out_col))


def sequence_events(events: DataFrame) -> DataFrame:
    """Numbers each (user, session)'s events from 1 in time order, then by id."""
    numbered = number_by_time(events.select("event_id", "user_id", "session_id", "event_time"),
                              ["user_id", "session_id"], "event_time", "event_id", "event_sequence")
    return numbered.select("event_id", "user_id", "session_id", "event_time", "event_sequence")
