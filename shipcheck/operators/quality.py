"""Data-quality checks as aggregates.

Every check yields rows of ``(check_name, check_type, status, observed)``.
Checks over the same table are fused into one aggregate and unpivoted with
``inline``, so a table is scanned once no matter how many column checks run on
it.  Key checks of all tables share one count of keys (``check_keys``).  A
failing check never stops the others: they are independent branches of one
union.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipcheck.functions.stats import upper_normal_tail
from shipcheck.operators.joins import lookup_join

CHECK_COLUMNS = ["check_name", "check_type", "status", "observed"]

# Allowed values of the categorical columns.
ALLOWED_VARIANTS = ("A", "B")
ALLOWED_DEVICES = ("mobile", "desktop", "tablet")
ALLOWED_CHANNELS = ("organic", "paid_search", "social", "referral")
ALLOWED_EVENT_NAMES = ("signup", "onboarding_start", "onboarding_complete", "create_routine",
                       "complete_routine", "return_visit", "trial_start", "paid_conversion", "refund")


def fail_if_positive(observed: Column) -> Column:
    return F.when(observed > 0, F.lit("FAIL")).otherwise(F.lit("PASS"))


def fail_if_empty(observed: Column) -> Column:
    return F.when(observed > 0, F.lit("PASS")).otherwise(F.lit("FAIL"))


@dataclass(frozen=True)
class TableCheck:
    """One aggregate check: a name, a kind, an aggregate and a status rule."""

    name: str
    check_type: str
    aggregate: Column
    status_rule: object = fail_if_positive
    observed_places: int | None = None


def row_count(table: str) -> TableCheck:
    return TableCheck(f"row_count_{table}", "row_count", F.count(F.lit(1)), fail_if_empty)


def not_null(table: str, column: str) -> TableCheck:
    return TableCheck(f"null_{table}_{column}", "not_null", F.count_if(F.col(column).isNull()))


def accepted_values(table: str, column: str, allowed: Sequence[str]) -> TableCheck:
    """Counts non-NULL values not exactly in the list (case and spaces count)."""
    c = F.col(column)
    return TableCheck(f"accepted_values_{table}_{column}", "accepted_values",
                      F.count_if(c.isNotNull() & ~c.isin(*allowed)))


def metric_range(metric: str, column: str, low: float = 0.0, high: float = 1.0) -> TableCheck:
    """FAIL unless the mean of ``column`` lies in [low, high]; NULL mean fails."""
    def rule(mean: Column) -> Column:
        return F.when(mean.between(low, high), F.lit("PASS")).otherwise(F.lit("FAIL"))
    return TableCheck(f"metric_range_{metric}", "metric_range", F.avg(column), rule, observed_places=4)


def run_table_checks(df: DataFrame, checks: Sequence[TableCheck]) -> DataFrame:
    """Evaluates several checks over one table in a single aggregate."""
    agg = df.agg(*[c.aggregate.alias(f"_c{i}") for i, c in enumerate(checks)])
    rows = []
    for i, c in enumerate(checks):
        raw = F.col(f"_c{i}").cast("double")
        observed = F.round(raw, c.observed_places) if c.observed_places is not None else raw
        rows.append(F.struct(F.lit(c.name).alias("check_name"), F.lit(c.check_type).alias("check_type"),
                             c.status_rule(raw).alias("status"), observed.alias("observed")))
    return agg.select(F.inline(F.array(*rows)))


def duplicate_key_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key groups (NULL is a group) that occur in more than one row, exactly.

    Mostly-unique keys such as event ids gain nothing from partial
    aggregation, so grouping them directly would shuffle every full key.
    Instead, 64-bit hashes of the keys are counted first (8 bytes per row);
    only rows whose hash repeats -- true repeats and rare collisions, a small
    set that adaptive execution broadcasts after measuring it -- are then
    grouped by their real keys.
    """
    hashed = df.select(*keys, F.xxhash64(*[F.col(k) for k in keys]).alias("_h"))
    repeated = (hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("_h"))
    candidates = hashed.join(repeated, "_h", "left_semi")
    return (candidates.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


@dataclass(frozen=True)
class UniqueKey:
    """No value of ``columns`` (NULL is a value) may occur in more than one row of ``table``."""

    table: str
    columns: tuple[str, ...]
    check_name: str | None = None

    check_type = "unique"

    @property
    def name(self) -> str:
        return self.check_name or f"unique_{self.table}_{'_'.join(self.columns)}"

    def uses(self) -> list[tuple[str, tuple[str, ...], bool]]:
        return [(self.table, self.columns, True)]

    def observed(self, key: Column, own: Column, foreign: Column) -> Column:
        """Number of keys with several rows, not of the rows."""
        return (own > 1).cast("long")


@dataclass(frozen=True)
class Relation:
    """Every row of ``child`` must have the key of some row of ``parent``; a NULL key has none."""

    child: str
    parent: str
    key: str = "user_id"
    null_counts: bool = True

    check_type = "relation"

    @property
    def name(self) -> str:
        return f"relation_{self.child}_{self.parent}_{self.key}"

    def uses(self) -> list[tuple[str, tuple[str, ...], bool]]:
        return [(self.parent, (self.key,), True), (self.child, (self.key,), False)]

    def observed(self, key: Column, own: Column, foreign: Column) -> Column:
        """Number of child rows without a parent."""
        null = key[0].isNull()
        return F.when(null, foreign if self.null_counts else F.lit(0)).when(own == 0, foreign).otherwise(0)


# Keys of the raw tables, and the tables whose rows belong to a user.
UNIQUE_KEYS = (UniqueKey("raw_users", ("user_id",)), UniqueKey("raw_events", ("event_id",)), UniqueKey("raw_sessions", ("session_id",)))
USER_RELATIONS = (Relation("raw_events", "raw_users"), Relation("raw_experiments", "raw_users"))


def check_keys(tables: Mapping[str, DataFrame], checks: Sequence[UniqueKey | Relation]) -> DataFrame:
    """Checks any number of keys in one scan of each table and one shuffle.

    Every row yields its key once for each check that it matters to, and keys
    are counted per check, apart for rows that own the key and rows that refer
    to it.  Nothing is joined: counts are added up before the shuffle, so
    neither a hot key nor the rows without one meet in a task.
    """
    found: dict[str, list[Column]] = {}
    for number, check in enumerate(checks):
        for table, columns, owns in check.uses():
            found.setdefault(table, []).append(F.struct(
                F.lit(number).alias("check"), F.array(*[F.col(c).cast("string") for c in columns]).alias("key"),
                F.lit(int(owns)).alias("own"), F.lit(int(not owns)).alias("foreign")))
    rows = reduce(DataFrame.unionByName, [tables[name].select(F.inline(F.array(*keys))) for name, keys in found.items()])
    counts = rows.groupBy("check", "key").agg(F.sum("own").alias("own"), F.sum("foreign").alias("foreign"))
    return run_table_checks(counts, [
        TableCheck(check.name, check.check_type, F.coalesce(F.sum(F.when(
            F.col("check") == number, check.observed(F.col("key"), F.col("own"), F.col("foreign")))), F.lit(0)))
        for number, check in enumerate(checks)])


def check_unique_key(df: DataFrame, table: str, key: str | Sequence[str],
                     check_name: str | None = None) -> DataFrame:
    """Counts key *groups* (NULL is a group) that occur in more than one row."""
    return check_keys({table: df}, [UniqueKey(table, (key,) if isinstance(key, str) else tuple(key), check_name)])


def check_relation(child: DataFrame, parent: DataFrame, child_name: str, parent_name: str,
                   key: str = "user_id", only_non_null: bool = False) -> DataFrame:
    """Counts child rows whose key is NULL or equals no parent key."""
    return check_keys({child_name: child, parent_name: parent}, [Relation(child_name, parent_name, key, not only_non_null)])


def sample_ratio_test(experiments: DataFrame, alpha: float = 0.001) -> DataFrame:
    """Chi-square test that each experiment's users split evenly between the arms.

    Users seen in both arms are counted apart and stay out of the test.
    """
    in_a, in_b = (F.col("variant") == arm for arm in ("A", "B"))
    users = (experiments.where(F.col("experiment_name").isNotNull() & F.col("user_id").isNotNull() & (in_a | in_b))
             .groupBy("scenario", "experiment_name", "user_id").agg(F.bool_or(in_a).alias("a"), F.bool_or(in_b).alias("b")))
    sizes = (users.groupBy("scenario", "experiment_name")
             .agg(F.count_if(F.expr("a and not b")).alias("users_a"), F.count_if(F.expr("b and not a")).alias("users_b"),
                  F.count_if(F.expr("a and b")).alias("users_both")).where("users_a + users_b > 0"))
    chi = F.pow(F.col("users_a") - F.col("users_b"), 2) / (F.col("users_a") + F.col("users_b"))
    p = upper_normal_tail(F.sqrt(chi)) * 2  # one degree of freedom: the square of a normal variable
    return sizes.select("*", F.round(chi, 6).alias("chi_square"), F.round(p, 6).alias("p_value"),
                        F.when(p < alpha, "WARN").otherwise("PASS").alias("status"))


def check_experiment_balance(assignments: DataFrame, low: float = 0.45, high: float = 0.55,
                             treatment: str = "B") -> DataFrame:
    """Per experiment: share of treatment rows among all rows (invalid variants
    included).  PASS inside [low, high], else WARN; never FAIL."""
    share = F.try_divide(F.count_if(F.col("variant") == treatment).cast("double"),
                         F.count(F.lit(1)).cast("double"))
    per = (assignments.where(F.col("experiment_name").isNotNull())
           .groupBy("experiment_name").agg(share.alias("b_share")))
    return per.select(
        F.concat(F.lit("experiment_balance_"), F.col("experiment_name")).alias("check_name"),
        F.lit("balance").alias("check_type"),
        F.when(F.col("b_share").between(low, high), F.lit("PASS")).otherwise(F.lit("WARN")).alias("status"),
        F.round(F.coalesce(F.col("b_share"), F.lit(0.0)), 4).alias("observed"))


def quality_report(check_rows: DataFrame) -> DataFrame:
    """Counts by status and the worst status overall (FAIL, then WARN, then PASS)."""
    status = F.col("status")
    fails = F.count_if(status == "FAIL")
    warns = F.count_if(status == "WARN")
    return check_rows.agg(
        F.when(fails > 0, F.lit("FAIL")).when(warns > 0, F.lit("WARN")).otherwise(F.lit("PASS")).alias("status"),
        F.count_if(status == "PASS").alias("pass_count"),
        warns.alias("warn_count"),
        fails.alias("fail_count"),
        F.count(F.lit(1)).alias("total_checks"),
    )


def check_freshness(events: DataFrame, end_date: str, column: str = "event_time",
                    check_name: str = "freshness_raw_events_event_time") -> DataFrame:
    """PASS when the latest time is within a day of ``end_date``, WARN within
    three days, else FAIL (also when there is no timed row)."""
    end = F.lit(end_date).cast("timestamp_ntz")
    latest = F.max(column)
    status = (F.when(latest >= end - F.expr("INTERVAL 1 DAY"), F.lit("PASS"))
              .when(latest >= end - F.expr("INTERVAL 3 DAYS"), F.lit("WARN"))
              .otherwise(F.lit("FAIL")))
    return events.agg(F.lit(check_name).alias("check_name"), latest.alias("latest_event_at"),
                      status.alias("status"))


def events_before_signup(events: DataFrame, users: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """Count of event rows earlier than their user's earliest signup time.

    The user side is reduced to one row per user before the join; the event
    side keeps only the two columns the comparison needs, and users with more
    than ``hot_rows`` events are salted across several join tasks.
    """
    signup = (users.where(F.col("user_id").isNotNull() & F.col("signup_at").isNotNull())
              .groupBy("user_id").agg(F.min("signup_at").alias("first_signup_at")))
    timed = (events.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
             .select("user_id", "event_time"))
    early = lookup_join(timed, signup, "user_id", "inner", hot_rows).where(
        F.col("event_time") < F.col("first_signup_at"))
    return early.agg(F.count(F.lit(1)).cast("double").alias("observed"))


def check_time_order(events: DataFrame, users: DataFrame, sessions: DataFrame) -> DataFrame:
    before = events_before_signup(events, users).select(
        F.lit("time_order_raw_events_signup_at").alias("check_name"), "observed")
    backwards = sessions.agg(
        F.count_if(F.col("session_end") < F.col("session_start")).cast("double").alias("observed")
    ).select(F.lit("time_order_raw_sessions_session_start").alias("check_name"), "observed")
    both = before.unionByName(backwards)
    return both.select("check_name", fail_if_positive(F.col("observed")).alias("status"), "observed")


def mart_range_check(mart: DataFrame, metrics: Sequence[str], low: float = 0.0,
                     high: float = 1.0) -> DataFrame:
    """Per metric: number of mart rows with the metric outside [low, high]."""
    checks = [TableCheck(f"metric_range_{m}", "metric_range",
                         F.count_if(F.col(m).isNotNull() & ~F.col(m).between(low, high)))
              for m in metrics]
    return run_table_checks(mart, checks)


def union_checks(frames: Sequence[DataFrame], columns: Sequence[str] = CHECK_COLUMNS) -> DataFrame:
    out = frames[0].select(*columns)
    for f in frames[1:]:
        out = out.unionByName(f.select(*columns))
    return out
