"""Streaming jobs over the event files of a source folder.

Each job runs its stream over every file that has arrived (``availableNow``)
and returns the stored result.  Checkpoints and outputs live below
``work_folder`` (by default a fresh folder in the shared working folder);
rerunning with the same ``work_folder`` resumes from recorded progress, so
files already processed are never counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipcheck.session import scratch_path
from shipcheck.operators.staging import stg_events
from shipcheck.sources import files
from shipcheck.sources.files import read_stored
from shipcheck.sources.tables import require_tables, table_path
from shipcheck.streaming import events as st


def event_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The event table of ``source_dir`` as a stream of arriving files.

    A table stored as a folder is watched as that folder; a table stored as a
    single file is picked out of ``source_dir`` by name, since a stream needs a
    folder to watch.
    """
    path = table_path(source_dir, "raw_events")
    require_tables(spark, source_dir, ["raw_events"])
    first = spark.read.format("binaryFile").load(path).select("path").first()
    if first and first.path.endswith("/raw_events.parquet") and not first.path.endswith("/raw_events.parquet/raw_events.parquet"):
        return st.read_event_stream(spark, source_dir, "raw_events.parquet")
    return st.read_event_stream(spark, path, "*")


def stream_event_ingest(spark: SparkSession, source_dir: str, work_folder: str | None = None) -> DataFrame:
    """Ingests arriving event files into the date-partitioned event store."""
    work = work_folder or scratch_path(spark, "event-ingest")
    stream = event_stream(spark, source_dir)
    query = st.ingest_events(stream, f"{work}/store", f"{work}/checkpoint")
    query.awaitTermination()
    staged = stg_events(stream)
    # The sink's commit log lists exactly the committed files; with the schema
    # given, a store that received no rows reads as empty.
    return read_stored(spark, f"{work}/store", staged.schema).select(*staged.columns)


def _run(spark: SparkSession, result: DataFrame, work: str) -> DataFrame:
    # Seed an empty result (kept if one exists) so that a stream with nothing
    # to process still leaves a readable, empty table.
    spark.createDataFrame([], result.schema).write.mode("ignore").parquet(f"{work}/result")
    query = st.run_to_table(result, f"{work}/result", f"{work}/checkpoint")
    query.awaitTermination()
    return read_stored(spark, f"{work}/result", result.schema)


def stream_funnel_daily(spark: SparkSession, source_dir: str, work_folder: str | None = None) -> DataFrame:
    """The daily onboarding funnel maintained as events stream in."""
    work = work_folder or scratch_path(spark, "funnel-stream")
    return _run(spark, st.funnel_daily_stream(event_stream(spark, source_dir)), work)


def stream_quality_counts(spark: SparkSession, source_dir: str, work_folder: str | None = None) -> DataFrame:
    """Running per-day data-quality counters over the event stream."""
    work = work_folder or scratch_path(spark, "quality-stream")
    return _run(spark, st.quality_counts_stream(event_stream(spark, source_dir)), work)


def stream_activation_monitor(spark: SparkSession, source_dir: str, work_folder: str | None = None) -> DataFrame:
    """Per-arm activation of every experiment, kept current as events arrive."""
    tables = require_tables(spark, source_dir, ["raw_users", "raw_experiments", "raw_events"])
    work = work_folder or scratch_path(spark, "activation-stream")
    first = st.first_routines_stream(event_stream(spark, source_dir))
    spark.createDataFrame([], first.schema).write.mode("ignore").parquet(f"{work}/first-routines/batch=-1")
    st.run_to_parts(first, f"{work}/first-routines", f"{work}/checkpoint").awaitTermination()
    base = files.store_and_reload(st.activation_base(tables["raw_users"], tables["raw_experiments"]),
                                  f"{work}/base")
    first_routines = read_stored(spark, f"{work}/first-routines", first.schema)
    return st.activation_monitor_view(base, st.activated_arms(base, first_routines))
