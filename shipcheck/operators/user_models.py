"""Per-user models: activation, retention, monetization, sessions, funnel.

Everything that reads the large, skewed event log is aggregated *before* it
is joined: per user (first routine), per user and day (return visits) or per
user and session (funnel).  Partial aggregation collapses a hot user to one row
per map task before the shuffle, so a single account holding a large share of
all events cannot overload one task.  The joins that follow are equi-joins on
``user_id`` between tables with at most a few rows per user, and they share one
hash partitioning on ``user_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipcheck.functions.time import hour_boundaries

ROUTINE_EVENT = "create_routine"
VISIT_EVENT = "return_visit"
# Onboarding funnel steps, in product order.
FUNNEL_STEPS = ("signup", "onboarding_start", "onboarding_complete", "create_routine", "complete_routine")
RETENTION_WINDOWS = (1, 3, 7)
ACTIVATION_HOURS = 24

USER_COLUMNS = ["user_id", "signup_at", "signup_date", "signup_week",
                "acquisition_channel", "device_type", "age_group"]
ASSIGNMENT_COLUMNS = ["experiment_name", "variant", "scenario"]


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0 (a NULL condition gives 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def first_event(events: DataFrame, event: str = ROUTINE_EVENT,
                alias: str = "first_routine_created_at") -> DataFrame:
    """Earliest time of one named event per user (exact name match)."""
    return (events.where(F.col("event_name") == F.lit(event))
            .groupBy("user_id")
            .agg(F.min("event_time").alias(alias)))


def event_day_facts(events: DataFrame, routine_event: str = ROUTINE_EVENT,
                    visit_event: str = VISIT_EVENT) -> DataFrame:
    """One row per user and event date with the facts activation and retention need.

    A single pass over the events feeds both models: the earliest routine time
    of the day and whether the user came back that day.
    """
    name = F.col("event_name")
    return (events
            .where(name.isin(routine_event, visit_event) & F.col("user_id").isNotNull())
            .groupBy("user_id", "event_date")
            .agg(F.min(F.when(name == routine_event, F.col("event_time"))).alias("first_routine_at"),
                 F.max(flag(name == routine_event)).alias("has_routine"),
                 F.max(flag((name == visit_event) & F.col("event_time").isNotNull())).alias("has_visit")))


def signup_keys(users: DataFrame) -> DataFrame:
    """Distinct (user, signup date) pairs of the profile rows; a NULL date is kept."""
    return users.where(F.col("user_id").isNotNull()).select("user_id", "signup_date").distinct()


def user_event_facts(users: DataFrame, events: DataFrame, routine_event: str = ROUTINE_EVENT,
                     visit_event: str = VISIT_EVENT, windows: Sequence[int] = RETENTION_WINDOWS) -> DataFrame:
    """Per (user, signup date): first routine time and the revisit flags.

    One aggregate of the events (per user and day) feeds both activation and
    retention, so the event log is scanned and shuffled once.  The day-level
    rows are then joined to the few signup dates of each user; a hot user has
    at most one row per calendar day at this point.
    """
    return facts_of_days(users, event_day_facts(events, routine_event, visit_event), windows)


def facts_of_days(users: DataFrame, days: DataFrame, windows: Sequence[int] = RETENTION_WINDOWS) -> DataFrame:
    """``user_event_facts`` from the rows of ``event_day_facts``."""
    distance = F.datediff(F.col("event_date"), F.col("signup_date"))
    visited = F.col("has_visit") == 1
    aggs = [F.min(F.when(F.col("has_routine") == 1, F.col("first_routine_at"))).alias("first_routine_created_at")]
    for n in windows:
        in_window = (distance == 1) if n == 1 else distance.between(1, n)
        aggs.append(F.max(flag(visited & in_window)).alias(f"revisited_d{n}"))
    return signup_keys(users).join(days, "user_id").groupBy("user_id", "signup_date").agg(*aggs)


def same_date(a: Column, b: Column) -> Column:
    """NULL-safe date equality written as a plain condition.

    Spark turns ``<=>`` (or an equivalent OR of equalities) into an extra join
    key and then partitions by (user, date).  A day difference of zero is not
    a key, so it is checked within each user's matches and the joins on
    ``user_id`` keep sharing one partitioning.
    """
    return F.coalesce(F.datediff(a, b) == 0, a.isNull() & b.isNull())


def _join_facts(rows: DataFrame, facts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Left join on equal user_id (NULL matches nothing) and NULL-safe signup date."""
    f = facts.select(F.col("user_id").alias("_f_user"), F.col("signup_date").alias("_f_date"), *columns)
    cond = (F.col("user_id") == F.col("_f_user")) & same_date(F.col("signup_date"), F.col("_f_date"))
    return rows.join(f, cond, "left").drop("_f_user", "_f_date")


def visit_days(events: DataFrame, visit_event: str = VISIT_EVENT) -> DataFrame:
    """Distinct (user, date) pairs with a timed visit event."""
    return (events.where((F.col("event_name") == F.lit(visit_event))
                         & F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
            .select("user_id", "event_date").distinct())


def attach_assignment(users: DataFrame, assignments: DataFrame) -> DataFrame:
    """Left join of users to their assignments on ``user_id``.

    Unassigned users keep one row with NULL experiment columns; repeated
    assignments (or repeated user rows) multiply rows; NULL ids match nothing.
    """
    return users.join(assignments.select("user_id", *ASSIGNMENT_COLUMNS), "user_id", "left")


def user_activation(users: DataFrame, assignments: DataFrame, facts: DataFrame,
                    hours: int = ACTIVATION_HOURS) -> DataFrame:
    """Per user row and assignment: 1 when the first routine is within ``hours``
    hour boundaries of signup (no lower bound: a routine before signup counts).

    ``facts`` holds ``first_routine_created_at`` per user (from ``first_event``)
    or per user and signup date (from ``user_event_facts``).
    """
    base = attach_assignment(users.select(*USER_COLUMNS), assignments)
    if "signup_date" in facts.columns:
        joined = _join_facts(base, facts, ["first_routine_created_at"])
    else:
        joined = base.join(facts.select("user_id", "first_routine_created_at"), "user_id", "left")
    first = F.col("first_routine_created_at")
    activated = flag(first.isNotNull() & (hour_boundaries(F.col("signup_at"), first) <= hours))
    return joined.select(*USER_COLUMNS, *ASSIGNMENT_COLUMNS, first, activated.alias("activated_24h"))


def user_retention(users: DataFrame, facts: DataFrame,
                   windows: Sequence[int] = RETENTION_WINDOWS) -> DataFrame:
    """One row per user row (repeats kept) with cumulative revisit flags.

    The day distance is the event date minus the row's own signup date; day 0
    never counts; users too new for a full window keep 0.  ``facts`` comes from
    ``user_event_facts`` (or ``retention_flags`` over distinct visit days).
    """
    names = [f"revisited_d{n}" for n in windows]
    joined = _join_facts(users.select(*USER_COLUMNS), facts, names)
    return joined.select(*USER_COLUMNS, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in names])


def retention_flags(users: DataFrame, visits: DataFrame,
                    windows: Sequence[int] = RETENTION_WINDOWS) -> DataFrame:
    """Per (user, signup date) revisit flags from distinct (user, visit date) pairs."""
    distance = F.datediff(F.col("event_date"), F.col("signup_date"))
    aggs = []
    for n in windows:
        in_window = (distance == 1) if n == 1 else distance.between(1, n)
        aggs.append(F.max(flag(in_window)).alias(f"revisited_d{n}"))
    return signup_keys(users).join(visits, "user_id").groupBy("user_id", "signup_date").agg(*aggs)


def user_monetization(payments: DataFrame) -> DataFrame:
    """Per paying user: trial / paid / refund flags, paid amount and refunded amount.

    The refunded amount is the absolute value of the *sum* of refund amounts,
    so refunds of -100 and +30 give 70.
    """
    status = F.col("payment_status")
    amount = F.col("amount")
    return payments.groupBy("user_id").agg(
        F.max(flag(status == "trial_start")).alias("trial_started"),
        F.max(flag(status == "paid_conversion")).alias("paid_converted"),
        F.max(flag(status == "refund")).alias("refunded"),
        F.sum(F.when(status == "paid_conversion", amount).otherwise(F.lit(0))).alias("paid_amount"),
        F.abs(F.sum(F.when(status == "refund", amount).otherwise(F.lit(0)))).alias("refund_amount"),
    )


def session_summary(sessions: DataFrame) -> DataFrame:
    """Session count and mean reported duration per user."""
    return sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.avg("duration_seconds").alias("avg_session_seconds"),
    )


def session_funnel(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Per user and session: first and last event time and a flag per step."""
    name = F.col("event_name")
    return events.groupBy("user_id", "session_id").agg(
        F.min("event_time").alias("first_event_at"),
        F.max("event_time").alias("last_event_at"),
        *[F.max(flag(name == step)).alias(f"has_{step}") for step in steps],
    )


METRIC_DEFAULTS = ["revisited_d1", "revisited_d3", "revisited_d7", "session_count",
                   "avg_session_seconds", "trial_started", "paid_converted", "refunded",
                   "paid_amount", "refund_amount"]


def experiment_user_metrics(activation: DataFrame, retention: DataFrame,
                            sessions_per_user: DataFrame, monetization: DataFrame,
                            carry: Sequence[str] = ()) -> DataFrame:
    """The central per-user, per-assignment fact table.

    Activation rows left-joined on ``user_id`` to retention, session summary and
    monetization; the ten added measures default to 0.  A right-side user
    present k times multiplies the row k times.  ``carry`` names extra
    retention columns to keep (the incremental merge keeps the retention row's
    signup date).
    """
    joined = (activation
              .join(retention.select("user_id", "revisited_d1", "revisited_d3", "revisited_d7", *carry),
                    "user_id", "left")
              .join(sessions_per_user, "user_id", "left")
              .join(monetization, "user_id", "left"))
    return joined.select(
        *USER_COLUMNS, *ASSIGNMENT_COLUMNS, "first_routine_created_at", "activated_24h",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in METRIC_DEFAULTS], *carry,
    )


def experiment_user_metrics_from_facts(users: DataFrame, assignments: DataFrame, facts: DataFrame,
                                       sessions_per_user: DataFrame, monetization: DataFrame,
                                       hours: int = ACTIVATION_HOURS,
                                       windows: Sequence[int] = RETENTION_WINDOWS) -> DataFrame:
    """The fact table in one plan that reads the per-user event facts once.

    Equal to ``experiment_user_metrics`` over ``user_activation`` and
    ``user_retention``: each assignment row is first paired with every profile
    row of its user (the retention multiplicity), then the event facts are
    attached once, through the profile row.  The first routine time is a
    per-user value, so the profile row carries it as well as its own revisit
    flags.  Reading the facts through a single join keeps Catalyst from
    pruning them into two different aggregates, which would scan the event log
    twice.
    """
    flags = [f"revisited_d{n}" for n in windows]
    rows = attach_assignment(users.select(*USER_COLUMNS), assignments)
    profiles = users.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("_r_user"), F.col("signup_date").alias("_r_date"))
    paired = rows.join(profiles, F.col("user_id") == F.col("_r_user"), "left")
    f = facts.select(F.col("user_id").alias("_f_user"), F.col("signup_date").alias("_f_date"),
                     "first_routine_created_at", *flags)
    # A paired row's profile has the row's own user_id (NULL ids pair with
    # nothing), so joining on user_id keeps the partitioning of the joins above.
    with_facts = paired.join(f, (F.col("user_id") == F.col("_f_user"))
                             & same_date(F.col("_r_date"), F.col("_f_date")), "left")
    joined = (with_facts.join(sessions_per_user, "user_id", "left")
              .join(monetization, "user_id", "left"))
    first = F.col("first_routine_created_at")
    activated = flag(first.isNotNull() & (hour_boundaries(F.col("signup_at"), first) <= hours))
    return joined.select(
        *USER_COLUMNS, *ASSIGNMENT_COLUMNS, first, activated.alias("activated_24h"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in METRIC_DEFAULTS],
    )


def user_first_events(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Per user: first event time and name, and the first time of each step.

    The name at the earliest time is the smallest in binary order on ties.
    """
    name = F.col("event_name")
    time = F.col("event_time")
    # Earliest time first; on ties a named event before an unnamed one, then
    # the smallest name.
    timed = F.when(time.isNotNull(), F.struct(time.alias("t"), name.isNull().alias("u"), name.alias("n")))
    first = F.min(timed)
    return (events.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(first.alias("_first"),
                 *[F.min(F.when(name == step, time)).alias(f"first_{step}_at") for step in steps])
            .select("user_id",
                    F.col("_first.t").alias("first_event_at"),
                    F.col("_first.n").alias("first_event_name"),
                    *[f"first_{step}_at" for step in steps]))
