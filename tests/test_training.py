"""Model producers: client and service vectors, the Markov matrix and publishing."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from recoflow.plans import training_jobs

EPS, MIN_SAMPLES = 1.5, 2


def test_publishing_twice_at_one_time_adds_nothing(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/sf0.001"
    when = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    first = training_jobs.publish_model_snapshot(spark, tables_dir, str(tmp_path), when).collect()
    second = training_jobs.publish_model_snapshot(spark, tables_dir, str(tmp_path), when).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    keys = [(r["target"], r["key"], r["cluster"]) for r in second]
    assert len(keys) == len(set(keys))
    totals = defaultdict(float)
    for r in second:
        if r["target"] != "label":
            totals[(r["target"], r["key"])] += r["weight"]
    assert all(abs(t - 1) < 1e-9 for t in totals.values())
    assert {r["update_date"] for r in second} == {when.replace(tzinfo=None)}
