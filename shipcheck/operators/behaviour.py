"""What users do after signup or assignment, week by week.

Events and payments are reduced to one row per user and day before they meet
the users, so an account that holds much of the log joins as a few rows per day.
Counts of groups and counts of what happened are stacked and added up instead of
joined, which also brings the rows of a NULL scenario or channel together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipcheck.functions.stats import ratio, round6, upper_normal_tail, wald_interval
from shipcheck.functions.time import week_start
from shipcheck.operators.marts import EXPERIMENT_KEYS
from shipcheck.operators.user_models import VISIT_EVENT, visit_days

# Behaviours that an experiment may change.
BEHAVIOURS = ("create_routine", "complete_routine", "return_visit", "trial_start", "paid_conversion", "refund")
EFFECT_WEEKS = 4
CURVE_WEEKS = 12


def week_after(day: Column, start: Column) -> Column:
    """Week of ``day`` after ``start``: 1 for the first seven days after it, 0 or less before."""
    return F.ceil(F.datediff(day, start) / 7).cast("int")


def with_last_date(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Adds the date of the latest event, ``last_date``, to every row."""
    return rows.crossJoin(F.broadcast(events.agg(F.to_date(F.max("event_time")).alias("last_date"))))


def clear_arms(assignments: DataFrame) -> DataFrame:
    """Users of each experiment who saw one arm only, with the time of their first assignment."""
    in_b = F.col("variant") == "B"
    return (assignments.where(F.col("experiment_name").isNotNull() & F.col("variant").isin("A", "B") & F.col("user_id").isNotNull())
            .groupBy(*EXPERIMENT_KEYS, "user_id").agg(F.min(in_b).alias("in_b"), F.max(in_b).alias("ever_b"), F.min("assigned_at").alias("assigned_at"))
            .where("in_b = ever_b").drop("ever_b"))


def effect_after_assignment(assignments: DataFrame, events: DataFrame) -> DataFrame:
    """Share of each arm's users who showed a behaviour in a week after assignment, and treatment's lift.

    A user counts for a week that the log covers in full.
    """
    members = clear_arms(assignments).withColumn("start", F.to_date("assigned_at")).where(F.col("start").isNotNull())
    covered = F.filter(F.sequence(F.lit(1), F.lit(EFFECT_WEEKS)), lambda week: F.date_add("start", week * 7) < F.col("last_date"))
    members = with_last_date(members, events).select(*EXPERIMENT_KEYS, "user_id", "in_b", "start", F.size(covered).alias("weeks"))
    days = (events.where(F.col("event_name").isin(*BEHAVIOURS) & F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
            .select("user_id", "event_name", "event_date").distinct())
    week = week_after(F.col("event_date"), F.col("start"))
    active = (members.join(days, "user_id").where(week.between(1, F.col("weeks")))
              .select(*EXPERIMENT_KEYS, "user_id", "in_b", "event_name", week.alias("week")).distinct())

    def count(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*EXPERIMENT_KEYS, "week", "event_name").agg(
            F.count_if(~F.col("in_b")).alias(f"{name}_a"), F.count_if("in_b").alias(f"{name}_b"))

    # Counted once for each week, then listed under every behaviour.
    exposed = count(members.where("weeks > 0").withColumns({"week": F.explode(F.sequence(F.lit(1), "weeks")), "event_name": F.lit(None).cast("string")}), "users")
    exposed = exposed.withColumn("event_name", F.explode(F.array(*map(F.lit, BEHAVIOURS))))
    counts = ["users_a", "active_a", "users_b", "active_b"]
    both = (exposed.unionByName(count(active, "active"), allowMissingColumns=True).groupBy(*EXPERIMENT_KEYS, "week", "event_name")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]).where("users_a > 0 AND users_b > 0"))
    low, high = wald_interval(*(F.col(c) for c in ("active_a", "users_a", "active_b", "users_b")))
    lift = ratio(F.col("active_b"), F.col("users_b")) - ratio(F.col("active_a"), F.col("users_a"))
    return both.select("*", lift.alias("absolute_lift"), low.alias("ci_low"), high.alias("ci_high"))


def cohort_value_curve(users: DataFrame, events: DataFrame, payments: DataFrame) -> DataFrame:
    """How many users of a signup week and channel still return in each week, and what they have paid by its end.

    Users belong to their earliest profile.  A week is listed once the log
    covers it for the whole cohort.  Copies of a payment count once.
    """
    channel = F.col("acquisition_channel")
    first = F.min(F.struct("signup_at", channel.isNull().alias("unknown"), channel.alias("channel")))
    people = (users.where(F.col("user_id").isNotNull() & F.col("signup_at").isNotNull()).groupBy("user_id").agg(first.alias("first"))
              .select("user_id", F.to_date("first.signup_at").alias("start"), F.col("first.channel").alias("acquisition_channel"))
              .withColumn("signup_week", week_start(F.col("start"))))
    cohort = ["signup_week", "acquisition_channel"]
    sizes = people.groupBy(*cohort).agg(F.count("*").alias("users")).withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(CURVE_WEEKS))))

    seen = week_after(F.col("event_date"), F.col("start"))
    returning = (people.join(visit_days(events, VISIT_EVENT), "user_id").where(seen.between(1, CURVE_WEEKS))
                 .select(*cohort, "user_id", seen.alias("week")).distinct().groupBy(*cohort, "week").agg(F.count("*").alias("returning_users")))

    status, amount = F.col("payment_status"), F.coalesce(F.col("amount").cast("bigint"), F.lit(0))
    net = F.when(status == "paid_conversion", amount).otherwise(-F.abs(amount))
    daily = (payments.where(status.isin("paid_conversion", "refund") & F.col("payment_time").isNotNull()).dropDuplicates(["payment_id"])
             .groupBy("user_id", F.to_date("payment_time").alias("day")).agg(F.sum(net).alias("net_amount")))
    paid = F.greatest(week_after(F.col("day"), F.col("start")), F.lit(1))
    # What was paid in a week counts for all later ones as well.
    income = (people.join(daily, "user_id").where(paid <= CURVE_WEEKS).groupBy(*cohort, paid.alias("paid")).agg(F.sum("net_amount").alias("net_amount"))
              .withColumn("week", F.explode(F.sequence("paid", F.lit(CURVE_WEEKS)))).drop("paid"))

    stacked = sizes.unionByName(returning, allowMissingColumns=True).unionByName(income, allowMissingColumns=True)
    curve = stacked.groupBy(*cohort, "week").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("users", "returning_users", "net_amount")])
    return with_last_date(curve, events).where(F.date_add("signup_week", F.col("week") * 7 + 6) < F.col("last_date")).drop("last_date")


def experiment_interactions(assignments: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Whether treatment in one experiment changes the effect of another on the same users.

    ``outcomes`` has one row per known user and a 0/1 column for each metric.  A
    user's experiments are paired within the user's own row, so the work grows
    with users and with the few experiments that each takes part in.
    """
    metrics = [c for c in outcomes.columns if c != "user_id"]
    own = F.array_sort(F.collect_list(F.struct("experiment_name", "in_b")))
    tests = clear_arms(assignments).groupBy("scenario", "user_id").agg(own.alias("tests")).where(F.size("tests") > 1)
    first = tests.join(outcomes, "user_id").select("*", F.posexplode("tests").alias("place", "first"))
    pairs = first.withColumn("second", F.explode(F.expr("slice(tests, place + 2, size(tests))")))
    names = ["scenario", F.col("first.experiment_name").alias("experiment_1"), F.col("second.experiment_name").alias("experiment_2")]
    cells = {one + two: (F.col("first.in_b") == F.lit(one == "b")) & (F.col("second.in_b") == F.lit(two == "b")) for one in "ab" for two in "ab"}
    sums = pairs.groupBy(*names).agg(*[F.count_if(cell).alias(f"users_{name}") for name, cell in cells.items()],
                                     *[F.avg(F.when(cell, F.col(m))).alias(f"{m}_{name}") for name, cell in cells.items() for m in metrics])

    def row(metric: str) -> Column:
        rate = {name: F.col(f"{metric}_{name}") for name in cells}
        change = rate["bb"] - rate["ab"] - rate["ba"] + rate["aa"]
        error = F.sqrt(sum((rate[name] * (1 - rate[name]) / F.col(f"users_{name}") for name in cells), F.lit(0.0)))
        p = F.when(error > 0, 2 * upper_normal_tail(F.abs(change) / F.nullif(error, F.lit(0.0))))
        figures = [column for name in cells for column in (F.col(f"users_{name}"), rate[name].alias(f"rate_{name}"))]
        return F.struct(F.lit(metric).alias("metric"), *figures, round6(change).alias("interaction"), round6(p).alias("p_value"))

    return (sums.where(" AND ".join(f"users_{name} > 0" for name in cells))
            .select("scenario", "experiment_1", "experiment_2", F.inline(F.array(*map(row, metrics)))))
