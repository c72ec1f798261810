"""Sources, sinks, ids, sequencing, streaming restarts and incremental merges."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from shipcheck.operators import assignment, sequencing, staging
from shipcheck.operators.quality import ALLOWED_EVENT_NAMES
from shipcheck.plans import analysis, streams
from shipcheck.sources import files, schemas
from shipcheck.sources.tables import MissingInputError, require_tables
from shipcheck.streaming import events as st

T = dt.datetime


def fresh_dir(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"shipcheck-{prefix}-")


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_missing_inputs_are_all_named(spark, sf_tiny):
    with pytest.raises(MissingInputError) as err:
        require_tables(spark, sf_tiny, ["raw_users", "raw_nothing", "raw_missing_too"])
    assert err.value.missing == ["raw_nothing", "raw_missing_too"]


def test_csv_of_one_task_is_split_into_files(spark, monkeypatch):
    monkeypatch.setattr(files, "CSV_FILE_ROWS", 40)
    folder = fresh_dir("csv-files")
    df = spark.range(100).select(F.col("id").cast("string").alias("text")).coalesce(1)
    files.write_csv(df, folder)
    back = files.read_csv_by_header(spark, folder, df.schema)
    assert sorted(r["count"] for r in back.groupBy(F.input_file_name()).count().collect()) == [20, 40, 40]
    assert files.same_multiset(df, back).first().identical


def test_csv_reads_by_header_name_and_rejects_missing_columns(spark):
    folder = fresh_dir("csv-order")
    # Columns written in another order than the declared schema; values made up for the test.
    df = spark.createDataFrame([("free", "u1", T(2026, 1, 1, 1, 2, 3, 456789), "", None)],
                               "device_type string, user_id string, signup_at timestamp_ntz, "
                               "acquisition_channel string, age_group string")
    files.write_csv(df, f"{folder}/users")
    back = files.read_csv_by_header(spark, f"{folder}/users", schemas.RAW_USERS).first()
    assert (back.user_id, back.device_type, back.acquisition_channel, back.age_group) == ("u1", "free", "", None)
    assert back.signup_at == T(2026, 1, 1, 1, 2, 3, 456789)
    files.write_csv(df.drop("age_group"), f"{folder}/short")
    with pytest.raises(files.SchemaMismatchError):
        files.read_csv_by_header(spark, f"{folder}/short", schemas.RAW_USERS)


def test_assignment_is_repeatable_and_matches_md5(spark, sf_small):
    users = require_tables(spark, sf_small, ["raw_users"])["raw_users"]
    a = assignment.assign_variants(users, "reminder_copy", {"A": 0.5, "B": 0.5}, 7)
    b = assignment.assign_variants(users.repartition(13), "reminder_copy", {"A": 0.5, "B": 0.5}, 7)
    assert same_rows(a, b)
    for row in a.limit(50).collect():
        u = int(hashlib.md5(f"7|reminder_copy|{row.user_id}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert row.variant == ("A" if u < 0.5 else "B")


def brute_force_sequence(events):
    w = Window.partitionBy("user_id", "session_id").orderBy(F.col("event_time").asc_nulls_last(),
                                                           F.col("event_id").asc_nulls_last())
    return events.select("event_id", "user_id", "session_id", "event_time",
                         F.row_number().over(w).cast("int").alias("event_sequence"))


def test_sequence_matches_window_numbering(spark, odd_dir):
    events = require_tables(spark, odd_dir, ["raw_events"])["raw_events"]
    fast = sequencing.sequence_events(events)
    assert fast.count() == events.count()
    # Ties on (time, id) may be numbered in either order; compare without them.
    tie_free = events.groupBy("user_id", "session_id", "event_time", "event_id").count().where("count = 1")
    keys = ["user_id", "session_id", "event_time", "event_id"]
    cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    fast_u = fast.alias("a").join(tie_free.alias("b"), cond, "left_semi")
    slow_u = brute_force_sequence(events).alias("a").join(tie_free.alias("b"), cond, "left_semi")
    assert same_rows(fast_u, slow_u)


def test_sequence_spans_many_hour_buckets_in_one_group(spark):
    # One hot session over many hours, plus undated rows that sort last by id.
    rows = [(f"e{i:05d}", "hot", "s", "app_open", T(2026, 1, 1) + dt.timedelta(minutes=17 * i), 0)
            for i in range(2000)]
    rows += [(f"z{i:03d}", "hot", "s", "app_open", None, 0) for i in range(30)]
    events = spark.createDataFrame(rows, schemas.RAW_EVENTS)
    assert same_rows(sequencing.sequence_events(events), brute_force_sequence(events))


def test_ingest_restart_never_repeats_rows(spark, sf_tiny):
    # Arriving files: the event table cut into three files in arrival order.
    events = require_tables(spark, sf_tiny, ["raw_events"])["raw_events"].withColumn(
        "_part", F.monotonically_increasing_id() % 3)
    landing, work = fresh_dir("landing"), fresh_dir("ingest")
    parts = [events.where(F.col("_part") == p).drop("_part") for p in range(3)]
    for p in (0, 1):
        parts[p].coalesce(1).write.parquet(f"{landing}/tmp{p}")
        src = [f for f in os.listdir(f"{landing}/tmp{p}") if f.endswith(".parquet")][0]
        os.rename(f"{landing}/tmp{p}/{src}", f"{landing}/raw_events_{p}.parquet")
    st.ingest_events(st.read_event_stream(spark, landing), f"{work}/store", f"{work}/ckpt").awaitTermination()
    st.ingest_events(st.read_event_stream(spark, landing), f"{work}/store", f"{work}/ckpt").awaitTermination()
    parts[2].coalesce(1).write.parquet(f"{landing}/tmp2")
    src = [f for f in os.listdir(f"{landing}/tmp2") if f.endswith(".parquet")][0]
    os.rename(f"{landing}/tmp2/{src}", f"{landing}/raw_events_2.parquet")
    st.ingest_events(st.read_event_stream(spark, landing), f"{work}/store", f"{work}/ckpt").awaitTermination()
    stored = spark.read.parquet(f"{work}/store").select(*staging.stg_events(events).columns)
    assert same_rows(stored, analysis.stg_events(spark, sf_tiny))


def test_streamed_funnel_and_activation_equal_batch(spark, sf_small):
    funnel = streams.stream_funnel_daily(spark, sf_small, fresh_dir("funnel"))
    assert same_rows(funnel, analysis.mart_funnel_daily(spark, sf_small))
    monitor = streams.stream_activation_monitor(spark, sf_small, fresh_dir("monitor"))
    act = analysis.int_user_activation(spark, sf_small)
    batch = act.groupBy("scenario", "experiment_name", "variant").agg(
        F.count(F.lit(1)).alias("users"), F.sum("activated_24h").cast("long").alias("activated_users"),
        F.avg("activated_24h").alias("activation_rate"))
    assert same_rows(monitor, batch)


def activation_by_arm(spark, source):
    return analysis.int_user_activation(spark, source).groupBy("scenario", "experiment_name", "variant").agg(
        F.count(F.lit(1)).alias("users"), F.sum("activated_24h").cast("long").alias("activated_users"),
        F.avg("activated_24h").alias("activation_rate"))


def quality_by_date(spark, source):
    missing = lambda c: F.sum(F.col(c).isNull().cast("long"))
    unlisted = F.sum((~F.coalesce(F.col("event_name").isin(*ALLOWED_EVENT_NAMES), F.lit(True))).cast("long"))
    return analysis.stg_events(spark, source).groupBy("event_date").agg(
        F.count("*"), missing("event_id"), missing("user_id"), missing("event_name"), unlisted)


@pytest.mark.parametrize("job, batch", [
    (streams.stream_activation_monitor, activation_by_arm), (streams.stream_funnel_daily, analysis.mart_funnel_daily),
    (streams.stream_quality_counts, quality_by_date)])
def test_monitors_resume_when_new_files_arrive(spark, odd_dir, job, batch):
    """Files hold events of mixed days, so later ones bring earlier routines of known users."""
    source, work = fresh_dir("arrivals"), fresh_dir("resumed")
    for name in ("raw_users", "raw_experiments"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    events = require_tables(spark, odd_dir, ["raw_events"])["raw_events"]
    part = F.coalesce(2 - F.dayofyear("event_time") % 3, F.lit(0))
    for arrival in range(3):
        events.where(part == arrival).coalesce(1).write.mode("append").parquet(f"{source}/raw_events.parquet")
        found = job(spark, source, work)
        assert same_rows(found, batch(spark, source))
    assert same_rows(job(spark, source, work), batch(spark, odd_dir))


def test_ingest_gathers_a_date_before_writing(spark, sf_tiny):
    source, store = fresh_dir("tasks"), fresh_dir("gathered")
    require_tables(spark, sf_tiny, ["raw_events"])["raw_events"].repartition(20).write.parquet(f"{source}/landed")
    st.ingest_events(st.read_event_stream(spark, f"{source}/landed", "*"), f"{store}/store", f"{store}/progress", files_per_date=2).awaitTermination()
    files_of_dates = [len([f for f in names if f.endswith(".parquet")]) for folder, _, names in os.walk(f"{store}/store") if "event_date=" in folder]
    assert files_of_dates and max(files_of_dates) <= 2


def test_quality_counts_stream_equals_batch(spark, odd_dir):
    counts = streams.stream_quality_counts(spark, odd_dir, fresh_dir("qc"))
    events = analysis.stg_events(spark, odd_dir)
    assert counts.agg(F.sum("rows")).first()[0] == events.count()
    assert counts.agg(F.sum("null_user_id")).first()[0] == events.where(F.col("user_id").isNull()).count()


def test_approximate_funnel_is_within_five_percent(spark, sf_small):
    approx = analysis.funnel_daily_approx(spark, sf_small).alias("a")
    exact = analysis.mart_funnel_daily(spark, sf_small).alias("e")
    joined = approx.join(exact, ["event_date", "step"], "full_outer")
    assert joined.count() == exact.count() == approx.count()
    worst = joined.select(F.max(F.abs(F.col("a.users") - F.col("e.users")) / F.col("e.users"))).first()[0]
    assert worst <= 0.05


def test_csv_tables_name_every_missing_input(spark):
    folder = fresh_dir("csv-missing")
    users = spark.createDataFrame([("u1", None, None, None, None)], schemas.RAW_USERS)
    files.write_csv(users, f"{folder}/raw_users")
    wanted = {n: schemas.RAW_SCHEMAS[n] for n in ("raw_users", "raw_events", "raw_payments")}
    with pytest.raises(MissingInputError) as err:
        files.read_csv_tables(spark, folder, wanted)
    assert err.value.missing == ["raw_events", "raw_payments"]
    assert files.read_csv_tables(spark, folder, {"raw_users": schemas.RAW_USERS})["raw_users"].count() == 1


def test_cast_columns_is_strict_and_rounds_doubles(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([(2.5, "7"), (2.7, "8")], "amount double, n string")
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("amount", T.IntegerType())])
    rows = staging.cast_columns(df, schema).collect()
    assert [(r.n, r.amount) for r in rows] == [(7, 2), (8, 3)]
    bad = spark.createDataFrame([("x",)], "n string")
    with pytest.raises(Exception):
        staging.cast_columns(bad, T.StructType([T.StructField("n", T.IntegerType())])).collect()


def test_sort_rows_puts_nulls_last(spark):
    df = spark.createDataFrame([(None,), (dt.date(2026, 1, 5),), (dt.date(2025, 12, 29),)], "w date")
    assert [r.w for r in staging.sort_rows(df, ["w"]).collect()] == [dt.date(2025, 12, 29), dt.date(2026, 1, 5), None]


def test_same_multiset_counts_repeats(spark):
    a = spark.createDataFrame([("x", 1), ("x", 1), (None, 2)], "k string, v int")
    b = spark.createDataFrame([("x", 1), (None, 2), ("x", 1)], "k string, v int")
    c = spark.createDataFrame([("x", 1), (None, 2), (None, 2)], "k string, v int")
    assert files.same_multiset(a, b).first().identical is True
    assert files.same_multiset(a, c).first().identical is False


def test_decision_run_saves_every_output(spark, sf_small):
    import glob
    import json

    from shipcheck.plans import decisions

    out = fresh_dir("decision-run")
    result = decisions.decision_run(spark, sf_small, out)
    rows = result.collect()
    experiments = analysis.int_experiment_user_metrics(spark, sf_small).where(
        F.col("experiment_name").isNotNull()).select("scenario", "experiment_name").distinct().count()
    assert len(rows) == experiments
    report = [json.loads(line) for f in glob.glob(f"{out}/quality_report/*.json") for line in open(f)]
    assert len(report) == 1 and report[0]["generated_at"].endswith("Z")
    assert report[0]["summary"]["total"] == len(report[0]["checks"])
    assert all(r.quality_status == report[0]["status"] for r in rows)
    records = spark.read.json(f"{out}/experiment_result")
    assert records.count() == sum(1 for r in rows if r.suggested_decision is not None)
    memos = glob.glob(f"{out}/decision_memo/memo_id=*/*.txt")
    assert len(memos) == len(rows)
    for row in rows:
        assert row.decision == ("Investigate" if row.quality_status == "FAIL" or row.suggested_decision is None
                                else row.suggested_decision)


def test_memo_carries_the_required_content(spark, sf_small):
    from shipcheck.plans import decisions

    memos = {(r.scenario, r.experiment_name): r for r in decisions.decision_memo(spark, sf_small).collect()}
    final = {(r.scenario, r.experiment_name): r for r in analysis.final_decision(spark, sf_small).collect()}
    labels = {(r.scenario, r.experiment_name): r
              for r in decisions.format_evidence_labels(spark, sf_small).collect()}
    assert memos.keys() == final.keys()
    for key, memo in memos.items():
        text = memo.memo_text
        assert memo.decision == final[key].decision and f"Decision: {memo.decision}" in text
        assert f"Data quality: {final[key].quality_status}" in text
        for line in ("D7 revisit: ", "Refund rate: ", "Session activity: "):
            assert line in text
        assert all(f"{n}. " in text for n in (1, 2, 3))
        if key in labels:
            assert labels[key].activation_a_label in text and labels[key].activation_b_label in text
            assert labels[key].lift_label in text
        else:
            assert "n/a" in text


def test_nested_result_agrees_with_flat_queries(spark, sf_small):
    from shipcheck.plans import decisions

    records = decisions.experiment_result(spark, sf_small).collect()
    lifts = {(r.scenario, r.experiment_name): r for r in analysis.experiment_lift(spark, sf_small).collect()}
    tests = {(r.scenario, r.experiment_name): r for r in analysis.proportion_ztest(spark, sf_small).collect()}
    segments = analysis.segment_diagnostics(spark, sf_small).groupBy("scenario", "experiment_name").count()
    segment_counts = {(r.scenario, r.experiment_name): r["count"] for r in segments.collect()}
    assert len(records) == len(lifts)
    for rec in records:
        key = (rec.scenario, rec.experiment_name)
        assert rec.absolute_lift == lifts[key].absolute_lift
        assert rec.variant_a.activation_rate == lifts[key].variant_a_activation
        assert rec.p_value == tests[key].p_value and rec.variant_b.users == tests[key].users_b
        assert len(rec.segment_diagnostics) == segment_counts.get(key, 0)
        assert [g.guardrail for g in rec.guardrails] == ["d7_revisit", "refund_rate", "session_activity"]


@pytest.fixture(scope="module")
def empty_tables(spark):
    folder = fresh_dir("empty")
    for name, schema in schemas.RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
