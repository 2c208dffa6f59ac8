"""Subscription periods against a sequential fold, with one pair that has most of all events."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from recoflow.operators import subscriptions as subs

START = dt.datetime(2025, 1, 1)
DAY = dt.timedelta(days=1)


def fold(events) -> dict[tuple, list]:
    """Periods of each pair by going through its events one after the other."""
    periods: dict[tuple, list] = {}
    for client, service, kind, time in sorted(set(events), key=lambda e: (e[:2], e[3], e[2])):
        of_pair = periods.setdefault((client, service), [])
        is_open = bool(of_pair) and of_pair[-1][1] is None
        if kind == "START" and not is_open:
            of_pair.append([time, None])
        elif kind == "END" and is_open:
            of_pair[-1][1] = time
    return periods


@pytest.fixture(scope="module")
def events():
    rng = random.Random(11)
    pairs = [(f"c{rng.randrange(9)}", f"s{rng.randrange(4)}") for _ in range(600)] + [("hot", "s0")] * 3_000
    rows = [(*pair, rng.choice(["START", "END"]), START + rng.randrange(2_000) * DAY / 4) for pair in pairs]
    return rows + rng.choices(rows, k=200)


@pytest.fixture(scope="module")
def log(spark, events):
    odd = [(None, "s0", "START", START), ("c1", None, "END", START), ("c1", "s1", None, START), ("c1", "s1", "START", None),
           ("c1", "s1", "start", START)]
    return spark.createDataFrame(events + odd, "client string, service string, update_type string, update_time timestamp")


def test_periods_equal_a_sequential_fold(log, events):
    found = sorted(map(tuple, subs.subscription_periods(log).collect()), key=repr)
    expected = fold(events)
    assert found == sorted(((*pair, *period) for pair, some in expected.items() for period in some), key=repr)
    assert len(expected["hot", "s0"]) > 500


def test_open_periods_are_the_active_pairs(log):
    periods = subs.subscription_periods(log)
    still_open = {(r.client, r.service) for r in periods.where("end_time is null").collect()}
    assert still_open == {(r.client, r.service) for r in subs.active_subscriptions(log).collect()}
    assert periods.where("end_time <= start_time").count() == 0


def test_retention_equals_a_sequential_count(spark, log, events):
    service = spark.createDataFrame([(s, s) for s in ("s0", "s1", "s2", "unused")], "id string, code string")
    now, periods = max(time for *_, time in events), fold(events)
    expected = []
    for name in ("s0", "s1", "s2", "unused"):
        for days in subs.RETENTION_DAYS:
            old = [p for (_, s), some in periods.items() if s == name for p in some if now - p[0] >= days * DAY]
            kept = sum(end is None or end - start >= days * DAY for start, end in old)
            expected.append((name, days, len(old), kept, kept / len(old) if old else None))
    assert sorted(map(tuple, subs.service_retention(log, service).collect())) == sorted(expected)


def test_no_events(log, spark):
    assert subs.subscription_periods(log.limit(0)).count() == 0


def test_sampled_client_counts_stay_near_the_exact_ones(spark):
    rng = random.Random(12)
    rows = [(f"c{i}", "big", "START", START) for i in range(40_000)] + [(f"c{i}", "small", "START", START) for i in range(77)]
    # Many events, of which hardly any leave a client subscribed.
    rows += [(f"c{i % 9_000}", "idle", "END" if i % 9_000 > 20 else "START", START + DAY) for i in range(30_000)]
    rng.shuffle(rows)
    log = spark.createDataFrame(rows, "client string, service string, update_type string, update_time timestamp")
    service = spark.createDataFrame([(s, s) for s in ("big", "small", "idle", "unused")], "id string, code string")
    found = subs.approx_active_clients_per_service(log, service, sampled_events=8_000, sampled_clients=1_000).collect()
    found = {r.service: r.estimate for r in found}
    assert abs(found.pop("big") - 40_000) < 2_000
    assert found == {"small": 77, "idle": 21, "unused": 0}
