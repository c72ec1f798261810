"""Jobs on cleaned tables: sort out raw rows, and decide experiments on what is kept."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcheck.functions.stats import round6
from shipcheck.operators.cleaning import (RULES, judge_users, judge_values, key_hash, repeated_keys, repeated_rows,
                                          surviving_rows, unknown_users)
from shipcheck.operators.marts import EXPERIMENT_KEYS
from shipcheck.plans.decisions import decision_run
from shipcheck.session import scratch_path
from shipcheck.sources import files
from shipcheck.sources.tables import require_tables, table_path


def store_cleaned_tables(spark: SparkSession, source_dir: str, output_dir: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Stores the kept rows of every raw table in ``cleaned``, and all others by ``outcome`` in ``rejected``.

    Returns both stored parts of each table.  ``cleaned`` is laid out like the
    raw tables, so any job runs on it.  Only keys are shuffled to find unknown
    users and repeated keys; whole rows are compared where a key is repeated.
    """
    known_users, result = None, {}
    for name, table in require_tables(spark, source_dir, RULES).items():
        rules = RULES[name]
        judged = judge_values(table, rules)
        keys = files.store_keys(repeated_keys(judged, rules), f"{output_dir}/repeated_keys/{name}")
        if known_users is not None:
            judged = judge_users(judged, files.store_keys(unknown_users(judged, known_users), f"{output_dir}/unknown_users/{name}"))
        passed = judged.where(F.col("outcome").isNull()).select(*table.columns, key_hash(rules))
        several = files.store_and_reload(passed.join(keys, "key_hash", "left_semi").select(*table.columns), f"{output_dir}/several/{name}")
        survivors = files.store_and_reload(surviving_rows(several, rules), f"{output_dir}/survivors/{name}")
        single = passed.join(keys, "key_hash", "left_anti").select(*table.columns)
        kept = files.store_and_reload(single.unionByName(survivors.drop("rows")), table_path(f"{output_dir}/cleaned", name))
        if known_users is None:  # the users come first
            known_users = kept.select("user_id")
        repeated = repeated_rows(several, survivors, rules).withColumn("outcome", F.lit("repeated"))
        rejected = judged.where(F.col("outcome").isNotNull()).unionByName(repeated)
        result[name] = kept, files.store_and_reload(rejected, f"{output_dir}/rejected/{name}", ["outcome"])
    return result


def clean_raw_tables(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Sorts every raw row into kept, repeated or rejected with a reason; stores them all and counts each outcome."""
    out = output_dir or scratch_path(spark, "clean-tables")
    counts = [part.groupBy(F.lit(name).alias("table_name"), outcome.alias("outcome")).agg(F.count("*").alias("row_count"))
              for name, (kept, rejected) in store_cleaned_tables(spark, source_dir, out).items()
              for part, outcome in ((kept, F.lit("kept")), (rejected, F.col("outcome")))]
    return reduce(DataFrame.unionByName, counts)


def cleaned_decision_run(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The decision of every experiment on the kept rows alone, with the figures behind it.

    Saves the cleaned and the rejected rows and everything that ``decision_run``
    saves, the quality report of the cleaned tables included.
    """
    out = output_dir or scratch_path(spark, "cleaned-decision-run")
    store_cleaned_tables(spark, source_dir, out)
    decided = decision_run(spark, f"{out}/cleaned", out)
    evidence = files.read_stored(spark, f"{out}/evidence").select(
        *EXPERIMENT_KEYS, "users_a", F.col("activated_users_a").alias("activated_a"), "users_b", F.col("activated_users_b").alias("activated_b"),
        round6(F.col("lift_raw")).alias("absolute_lift"), round6(F.col("p_raw")).alias("p_value"), "guardrail_status")
    same = [F.col(f"d.{k}").eqNullSafe(F.col(f"e.{k}")) for k in EXPERIMENT_KEYS]
    figures = [c for c in evidence.columns if c not in EXPERIMENT_KEYS]
    return decided.alias("d").join(evidence.alias("e"), same, "left").select(
        *(f"d.{k}" for k in EXPERIMENT_KEYS), *figures, "quality_status", "suggested_decision", "decision")
