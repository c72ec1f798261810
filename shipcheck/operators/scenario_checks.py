"""The default data-quality checks for many stacked data sets at once.

The rows of a data set are told apart by a ``scenario`` column in every table.
Checks are grouped by it over a given list of all scenarios, so a scenario that
has no row in a table still gets the result of an empty table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipcheck.operators import quality
from shipcheck.operators.quality import TableCheck

#: Stands between scenario and id, in ids that are unique over all scenarios.
SEPARATOR = "\x1f"
CHECK_COLUMNS = ["scenario", "check_name", "check_type", "status", "observed"]


def with_own_ids(table: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """The table with ids that no two scenarios share; NULL ids stay NULL."""
    return table.withColumns({c: F.concat("scenario", F.lit(SEPARATOR), c) for c in id_columns})


def scenario_of(own_id: Column) -> Column:
    return F.substring_index(own_id, SEPARATOR, 1)


def run_table_checks(table: DataFrame, scenarios: DataFrame, checks: Sequence[TableCheck]) -> DataFrame:
    """Several checks over one table, in one aggregate by scenario."""
    measured = table.groupBy("scenario").agg(*(c.aggregate.alias(f"_c{i}") for i, c in enumerate(checks)))
    rows = []
    for i, check in enumerate(checks):
        # Counts of no rows are 0, other aggregates NULL, as without groups.
        value = F.col(f"_c{i}") if check.check_type == "metric_range" else F.coalesce(f"_c{i}", F.lit(0))
        value = value.cast("double")
        observed = value if check.observed_places is None else F.round(value, check.observed_places)
        rows.append(F.struct(F.lit(check.name).alias("check_name"), F.lit(check.check_type).alias("check_type"),
                             check.status_rule(value).alias("status"), observed.alias("observed")))
    return scenarios.join(measured, "scenario", "left").select("scenario", F.inline(F.array(*rows)))


def _counted(found: DataFrame, scenarios: DataFrame, name: str, check_type: str) -> DataFrame:
    """A check that fails where ``found`` has a positive ``observed`` for the scenario."""
    observed = F.coalesce("observed", F.lit(0)).cast("double")
    return scenarios.join(found, "scenario", "left").select(
        "scenario", F.lit(name).alias("check_name"), F.lit(check_type).alias("check_type"),
        quality.fail_if_positive(observed).alias("status"), observed.alias("observed"))


def check_unique_key(table: DataFrame, scenarios: DataFrame, name: str, key: str) -> DataFrame:
    """Key values, NULL included, that occur more than once within a scenario."""
    repeated = quality.duplicate_key_groups(table, ["scenario", key]).groupBy("scenario").agg(F.count("*").alias("observed"))
    return _counted(repeated, scenarios, f"unique_{name}_{key}", "unique")


def check_relation(child: DataFrame, parent: DataFrame, scenarios: DataFrame, child_name: str, parent_name: str, key: str = "user_id") -> DataFrame:
    """Child rows whose key is NULL or has no parent row in the same scenario."""
    counts = child.groupBy("scenario", key).agg(F.count("*").alias("rows"))
    parents = parent.where(F.col(key).isNotNull()).select("scenario", key).distinct()
    orphans = counts.join(parents, ["scenario", key], "left_anti").groupBy("scenario").agg(F.sum("rows").alias("observed"))
    return _counted(orphans, scenarios, f"relation_{child_name}_{parent_name}_{key}", "relation")


def check_experiment_balance(assignments: DataFrame) -> DataFrame:
    """Share of treatment rows of every experiment; the name tells the experiment, not the scenario."""
    named = assignments.where(F.col("experiment_name").isNotNull())
    share = F.count_if(F.col("variant") == "B") / F.count("*")
    return named.groupBy("scenario", "experiment_name").agg(share.alias("share")).select(
        "scenario", F.concat(F.lit("experiment_balance_"), "experiment_name").alias("check_name"), F.lit("balance").alias("check_type"),
        F.when(F.col("share").between(0.45, 0.55), "PASS").otherwise("WARN").alias("status"), F.round("share", 4).alias("observed"))


def quality_reports(checks: DataFrame) -> DataFrame:
    """Worst status and counts by status of every scenario."""
    count = lambda status: F.count_if(F.col("status") == status)
    overall = F.when(count("FAIL") > 0, "FAIL").when(count("WARN") > 0, "WARN").otherwise("PASS")
    return checks.groupBy("scenario").agg(overall.alias("quality_status"), count("PASS").alias("pass_count"), count("WARN").alias("warn_count"),
                                          count("FAIL").alias("fail_count"))
