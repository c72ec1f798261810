"""Weekly behaviour and billing jobs against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from itertools import combinations, product

import pytest

from shipcheck.operators.behaviour import BEHAVIOURS
from shipcheck.operators.billing import PAYMENT_KINDS
from shipcheck.plans import analysis, behaviour
from shipcheck.sources.schemas import RAW_SCHEMAS
from shipcheck.sources.tables import table_path

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def source(request, data_root):
    return f"{data_root}/{request.param}"


def rows(spark, source, name):
    return spark.read.parquet(table_path(source, f"raw_{name}")).distinct().collect()


def last_date(events):
    return max(e.event_time for e in events if e.event_time).date()


def same(found, expected, keys):
    """Equal rows, figures to nine places."""
    found = {tuple(row[:keys]): tuple(row[keys:]) for row in found}
    assert found.keys() == expected.keys() and found
    for key, figures in expected.items():
        assert found[key] == pytest.approx(figures, abs=1e-9), key


def arms_of(assignments):
    """For every experiment, its users of one arm only, with their first assignment."""
    seen = defaultdict(lambda: (set(), []))
    for a in assignments:
        if a.experiment_name is not None and a.variant in ("A", "B") and a.user_id is not None:
            arms, times = seen[a.scenario, a.experiment_name, a.user_id]
            arms.add(a.variant)
            times += [a.assigned_at] if a.assigned_at else []
    return {key: (min(arms), min(times, default=None)) for key, (arms, times) in seen.items() if len(arms) == 1}


def test_effect_after_assignment(spark, source):
    events, done = rows(spark, source, "events"), defaultdict(set)
    for e in events:
        if e.event_time:
            done[e.user_id, e.event_name].add(e.event_time.date())
    users, active, end = defaultdict(int), defaultdict(int), last_date(events)
    for (scenario, test, user), (arm, time) in arms_of(rows(spark, source, "experiments")).items():
        for week in range(1, 5) if time else ():
            if time.date() + 7 * week * DAY < end:
                for name in BEHAVIOURS:
                    users[scenario, test, week, name, arm] += 1
                    active[scenario, test, week, name, arm] += any(
                        time.date() + (7 * week - 6) * DAY <= day <= time.date() + 7 * week * DAY for day in done[user, name])
    expected = {}
    for *key, _ in list(users):
        (na, xa), (nb, xb) = ((users[*key, arm], active[*key, arm]) for arm in "AB")
        if na and nb:
            half = 1.959963984540054 * math.sqrt(xa / na * (1 - xa / na) / na + xb / nb * (1 - xb / nb) / nb)
            lift = xb / nb - xa / na
            expected[tuple(key)] = (na, xa, nb, xb, lift, lift - half, lift + half)
    same(behaviour.effect_after_assignment(spark, source).collect(), expected, 4)


def test_cohort_value_curve(spark, source):
    events, first = rows(spark, source, "events"), {}
    for u in rows(spark, source, "users"):
        if u.user_id is not None and u.signup_at:
            profile = (u.signup_at, u.acquisition_channel is None, u.acquisition_channel or "", u.acquisition_channel)
            first[u.user_id] = min(first.get(u.user_id, profile), profile, key=lambda p: p[:3])
    visits, paid = defaultdict(set), defaultdict(list)
    for e in events:
        if e.event_name == "return_visit" and e.event_time:
            visits[e.user_id].add(e.event_time.date())
    for p in {p.payment_id: p for p in rows(spark, source, "payments")}.values():
        if p.payment_time and p.payment_status in ("paid_conversion", "refund"):
            amount = p.amount or 0
            paid[p.user_id].append((p.payment_time.date(), amount if p.payment_status == "paid_conversion" else -abs(amount)))
    expected, latest = defaultdict(lambda: (0, 0, 0)), last_date(events)
    for user, (time, *_, channel) in first.items():
        start = time.date()
        monday = start - start.weekday() * DAY
        for week in range(1, 13):
            if monday + (7 * week + 6) * DAY < latest:
                end = start + 7 * week * DAY
                users, back, net = expected[monday, channel, week]
                expected[monday, channel, week] = (users + 1, back + any(end - 7 * DAY < day <= end for day in visits[user]),
                                                   net + sum(amount for day, amount in paid[user] if day <= end))
    same(behaviour.cohort_value_curve(spark, source).collect(), dict(expected), 3)


def test_experiment_interactions(spark, source):
    flags = defaultdict(lambda: [0, 0])
    for row in analysis.int_user_activation(spark, source).select("user_id", "activated_24h").collect():
        flags[row.user_id][0] |= row.activated_24h
    for row in analysis.int_user_retention(spark, source).select("user_id", "revisited_d7").collect():
        flags[row.user_id][1] |= row.revisited_d7
    tests, cells = defaultdict(list), defaultdict(list)
    for (scenario, test, user), (arm, _) in arms_of(rows(spark, source, "experiments")).items():
        if user in flags:
            tests[scenario, user].append((test, arm))
    for (scenario, user), own in tests.items():
        for (one, arm_1), (two, arm_2) in combinations(sorted(own), 2):
            for metric, value in zip(("activation", "d7_revisit"), flags[user]):
                cells[scenario, one, two, metric, arm_1 + arm_2].append(value)
    expected = {}
    for *key, _ in list(cells):
        four = [cells.get((*key, a + b)) for a, b in product("AB", repeat=2)]
        if all(four):
            rates = [sum(c) / len(c) for c in four]
            change = rates[3] - rates[1] - rates[2] + rates[0]
            error = math.sqrt(sum(r * (1 - r) / len(c) for r, c in zip(rates, four)))
            p = round(math.erfc(abs(change) / error / math.sqrt(2)), 6) if error else None
            expected[tuple(key)] = (*(x for c, r in zip(four, rates) for x in (len(c), r)), round(change, 6), p)
    found = behaviour.experiment_interactions(spark, source).collect()
    assert {tuple(r[:4]) for r in found} == expected.keys()
    for row in found:
        for value, wanted in zip(row[4:], expected[tuple(row[:4])]):
            assert value == (wanted if wanted is None else pytest.approx(wanted, abs=1.1e-6))


def test_billing_reconciliation(spark, source):
    kind = lambda text: next((k for k in PAYMENT_KINDS if text is not None and text.strip(" ").lower() == k), None)
    payments, events = defaultdict(dict), defaultdict(set)
    for p in rows(spark, source, "payments"):
        payments[p.user_id, kind(p.payment_status)][p.payment_id] = p.amount
    for e in rows(spark, source, "events"):
        events[e.user_id, kind(e.event_name)].add(e.event_id)
    total = lambda key: None if None in payments.get(key, {}).values() else sum(map(abs, payments.get(key, {}).values()))
    expected = {}
    for user, name in payments.keys() | events.keys():
        if user is not None and name is not None:
            billed, reported, amount, bought = len(payments.get((user, name), ())), len(events.get((user, name), ())), total((user, name)), total((user, "paid_conversion"))
            status = "missing_payment" if reported > billed else "missing_event" if billed > reported else "agrees"
            excess = name == "refund" and (None if amount is None or bought is None else amount > bought)
            expected[user, name] = (billed, reported, status, amount, excess)
    assert {tuple(r[:2]): tuple(r[2:]) for r in behaviour.billing_reconciliation(spark, source).collect()} == expected


def test_refund_above_what_was_paid(spark, tmp_path):
    time = dt.datetime(2026, 1, 5)
    payments = [("1", "a", "paid_conversion", 10), ("2", "a", "refund", -11), ("3", "b", " Refund ", -5), ("4", "c", "refund", None),
                ("5", "d", "paid_conversion", 10), ("6", "d", "refund", 10), ("6", "d", "refund", 10)]
    columns = [f.name for f in RAW_SCHEMAS["raw_payments"]]
    table = [{"payment_id": i, "user_id": u, "payment_status": s, "amount": a, "payment_time": time} for i, u, s, a in payments]
    spark.createDataFrame([tuple(r.get(c) for c in columns) for r in table], RAW_SCHEMAS["raw_payments"]).write.parquet(table_path(str(tmp_path), "raw_payments"))
    spark.createDataFrame([], RAW_SCHEMAS["raw_events"]).write.parquet(table_path(str(tmp_path), "raw_events"))
    found = behaviour.billing_reconciliation(spark, str(tmp_path)).where("kind = 'refund'").collect()
    assert {r.user_id: (r.amount, r.excess_refund) for r in found} == {"a": (11, True), "b": (5, True), "c": (None, None), "d": (10, False)}


@pytest.mark.parametrize("job", [behaviour.effect_after_assignment, behaviour.cohort_value_curve,
                                 behaviour.experiment_interactions, behaviour.billing_reconciliation])
def test_empty_tables(spark, tmp_path, job):
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(str(tmp_path), name))
    assert job(spark, str(tmp_path)).count() == 0
