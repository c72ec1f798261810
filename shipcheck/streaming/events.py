"""Structured Streaming over arriving event files.

* ``ingest_events`` appends staged events to a date-partitioned Parquet store
  through the file sink, whose commit log makes every file count exactly once
  across stops and restarts; progress lives in the checkpoint folder.
* The monitors keep small running aggregates current: the daily onboarding
  funnel, per-day quality counters and each user's first routine, from which
  activation per arm follows.  Their state sits in the state store (keyed,
  spread over executors, checkpointed).  Each micro-batch overwrites a small
  result table, or a part of its own if the result has a row per user, so a
  restarted batch simply rewrites it.  No watermark is set: late events still count, which keeps the
  state bounded only by the number of distinct keys, not by rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shipcheck.functions.time import hour_boundaries
from shipcheck.operators.quality import ALLOWED_EVENT_NAMES
from shipcheck.operators.staging import stg_events
from shipcheck.operators.user_models import ACTIVATION_HOURS, FUNNEL_STEPS, attach_assignment, first_event
from shipcheck.sources.schemas import RAW_EVENTS


def read_event_stream(spark: SparkSession, folder: str, pattern: str = "raw_events*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Event files arriving in ``folder`` (matching ``pattern``), in arrival order,
    read with the declared schema so malformed rows are kept, not dropped."""
    reader = (spark.readStream.schema(RAW_EVENTS).option("pathGlobFilter", pattern)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def ingest_events(stream: DataFrame, store_path: str, checkpoint: str, files_per_date: int = 8) -> StreamingQuery:
    """Appends staged events to ``store_path`` partitioned by ``event_date``.

    Processes what has arrived and stops (``availableNow``); rerun it to pick
    up new files.  Nothing is deduplicated: repeated input rows stay repeated.
    A date's rows are gathered before they are written, in ``files_per_date``
    parts at most, so a batch of many tasks leaves few files.
    """
    part = F.pmod(F.xxhash64("event_id", "user_id", "event_time"), F.lit(files_per_date))
    return (stg_events(stream).repartition("event_date", part).writeStream.format("parquet")
            .option("path", store_path).option("checkpointLocation", checkpoint)
            .partitionBy("event_date").outputMode("append")
            .trigger(availableNow=True).start())


def _overwrite_result(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _overwrite_part(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def run_to_parts(changes: DataFrame, result_path: str, checkpoint: str) -> StreamingQuery:
    """Runs a streaming aggregate over what has arrived, storing the rows that
    each batch changed.  A key's rows of several batches lie side by side."""
    return (changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(_overwrite_part(result_path))
            .trigger(availableNow=True).start())


def run_to_table(result: DataFrame, result_path: str, checkpoint: str,
                 mode: str = "complete") -> StreamingQuery:
    """Runs a streaming aggregate over what has arrived, keeping ``result_path``
    equal to its current complete result."""
    return (result.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .foreachBatch(_overwrite_result(result_path))
            .trigger(availableNow=True).start())


def funnel_daily_stream(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Distinct users per (event date, step), kept exact with a dedup state."""
    staged = stg_events(events)
    seen = (staged.where(F.col("event_name").isin(*steps) & F.col("user_id").isNotNull()
                         & F.col("event_time").isNotNull())
            .select("event_date", F.col("event_name").alias("step"), "user_id")
            .dropDuplicates(["event_date", "step", "user_id"]))
    return seen.groupBy("event_date", "step").agg(F.count(F.lit(1)).alias("users"))


def quality_counts_stream(events: DataFrame, accepted: Sequence[str] = ALLOWED_EVENT_NAMES) -> DataFrame:
    """Per event date: rows and NULL / unaccepted counters."""
    staged = stg_events(events)
    name = F.col("event_name")
    return staged.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_id").isNull()).alias("null_event_id"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(name.isNull()).alias("null_event_name"),
        F.count_if(name.isNotNull() & ~name.isin(*accepted)).alias("unaccepted_event_name"),
    )


ARM = ["scenario", "experiment_name", "variant"]
ASSIGNMENT_ROW = ["user_id", "signup_at", *ARM]


def activation_base(users: DataFrame, assignments: DataFrame) -> DataFrame:
    """Distinct (user row, assignment) keys with their number of copies."""
    rows = attach_assignment(users.select("user_id", "signup_at"), assignments)
    return rows.groupBy(*ASSIGNMENT_ROW).agg(F.count(F.lit(1)).alias("copies"))


def first_routines_stream(events: DataFrame) -> DataFrame:
    """Each user's first routine so far: one row of state per user.

    A hot account shrinks to one row per task before it is shuffled.
    """
    timed = F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    return first_event(stg_events(events).where(timed))


def activated_arms(base: DataFrame, first_routines: DataFrame, hours: int = ACTIVATION_HOURS) -> DataFrame:
    """Per arm: user rows whose first routine lies within ``hours`` hour boundaries of signup.

    ``first_routines`` may hold several rows per user; the earliest counts.
    """
    first = first_routines.groupBy("user_id").agg(F.min("first_routine_created_at").alias("first_at"))
    hits = base.join(first, "user_id").where(hour_boundaries(F.col("signup_at"), F.col("first_at")) <= hours)
    return hits.groupBy(*ARM).agg(F.sum("copies").alias("activated_users"))


def activation_monitor_view(base: DataFrame, activated: DataFrame) -> DataFrame:
    """All arms with their user totals and activated counts."""
    totals = base.groupBy(*ARM).agg(F.sum("copies").alias("users"))
    cond = [F.col(f"t.{k}").eqNullSafe(F.col(f"a.{k}")) for k in ARM]
    joined = totals.alias("t").join(activated.alias("a"), cond, "left")
    activated_users = F.coalesce(F.col("a.activated_users"), F.lit(0)).cast("long")
    return joined.select(*[F.col(f"t.{k}").alias(k) for k in ARM], F.col("t.users").cast("long").alias("users"),
                         activated_users.alias("activated_users"),
                         (activated_users / F.col("t.users")).alias("activation_rate"))
