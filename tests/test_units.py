"""Hand-worked cases and properties of the operators, on rows built here."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from recoflow.functions.vectors import (dense_distance, dense_over, sparse_distance, text_to_vector,
                                        values_by_key)
from recoflow.operators import snapshots, tables
from recoflow.operators.sequences import consecutive_pairs
from recoflow.operators.similarity import pair_distances, pair_distances_as_written, service_sizes, shared_clients
from recoflow.operators.subscriptions import active_catalog_pairs, active_subscriptions
from recoflow.operators.vectors import multi_step, stationary_distribution
from recoflow.plans.recommend_jobs import parsed_requests
from recoflow.sources import schemas
from recoflow.sources.points_csv import read_points_csv

BASE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def at(hours: float) -> dt.datetime:
    return BASE + dt.timedelta(hours=hours)


SUBSCRIPTION_EVENTS = [
    ("c1", "s1", "START", 1), ("c1", "s2", "START", 2), ("c1", "s2", "END", 3),
    ("c2", "s1", "START", 1), ("c2", "s1", "END", 2), ("c2", "s1", "START", 4),
    ("c2", "s2", "START", 5), ("c2", "s2", "END", 5), ("c3", "s2", "START", 2),
    ("c3", "s3", "END", 1), ("c3", "sX", "START", 3), ("c4", "s3", "START", 1),
    ("c4", "s3", "start", 9), (None, "s3", "START", 9), ("c4", "s4", " START", 9),
]


@pytest.fixture()
def log(spark):
    history = spark.createDataFrame([(c, s, t, at(h), at(h)) for c, s, t, h in SUBSCRIPTION_EVENTS],
                                    schemas.HISTORY)
    service = spark.createDataFrame([(s, s.upper()) for s in ["s1", "s2", "s3", "s4"]], schemas.SERVICE)
    return history, service


def test_active_pairs_cover_ties_and_resubscriptions(log):
    history, _ = log
    got = {(r["client"], r["service"]) for r in active_subscriptions(history).collect()}
    assert got == {("c1", "s1"), ("c2", "s1"), ("c2", "s2"), ("c3", "s2"), ("c3", "sX"), ("c4", "s3")}


def test_squared_distances_intended_and_as_written(log):
    history, service = log
    active = active_catalog_pairs(history, service)
    sizes = service_sizes(active, service)
    intended = {(r["service"], r["other"]): round(r["distance"] ** 2, 9)
                for r in pair_distances(sizes, shared_clients(active)).collect()}
    written = {(r["service"], r["other"]): round(r["distance"] ** 2, 9)
               for r in pair_distances_as_written(sizes).collect()}
    ids = ["s1", "s2", "s3", "s4"]
    assert [[intended[(a, b)] for b in ids] for a in ids] == [[0, 2, 3, 2], [2, 0, 3, 2], [3, 3, 0, 1], [2, 2, 1, 0]]
    assert [[written[(a, b)] for b in ids] for a in ids] == [[4, 4, 2, 0]] * 4


def _model(spark, extra_versions: bool):
    sv_rows = [("s1", {0: 1.0, 1: 0.0}, at(10)), ("s2", {1: 1.0}, at(10)), ("s3", {1: 0.5, 0: 0.5}, at(10))]
    if extra_versions:
        sv_rows += [("s1", {0: 0.2, 1: 0.9}, at(5)), ("s2", {0: 3.0}, at(1))]
    services = snapshots.latest_service_vectors(spark.createDataFrame(sv_rows, schemas.SERVICE_VECTOR))
    markov = spark.createDataFrame([(0, {0: 0.2, 1: 0.8}, at(10)), (1, {1: 0.4, 0: 0.6}, at(10))], schemas.MARKOV)
    entries = snapshots.markov_entries(markov)
    clients = snapshots.latest_client_vectors(spark.createDataFrame(
        [("c1", {0: 1.0}, at(10)), ("c9", {0: 1.0, 1: 0.0}, at(10))], schemas.CLIENT_VECTOR))
    return services, clients, entries


@pytest.fixture
def few_pairs(monkeypatch):
    """Tasks that make few pairs, as if the tables were large."""
    monkeypatch.setattr(tables, "_TASK_PAIRS", 500, raising=False)


def assert_shared_out(scores, n: int):
    tasks = [r["count"] for r in scores.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == n and max(tasks) <= n / 4


def _clients_of_few_services(spark):
    services = spark.createDataFrame([(f"s{k}", {k % 3: 1.0}) for k in range(20)], "service string, clusters map<int,double>")
    entries = spark.createDataFrame([(k, k, 1.0) for k in range(3)], "src int, dst int, p double")
    # Nearly all clients started the same service last.
    last = spark.createDataFrame([(f"c{i}", "s1" if i % 50 else "s2") for i in range(300)], "client string, service string")
    return services, entries, last


def test_request_bodies_hold_one_object(spark):
    bodies = {'{"user_id": "a"} ': "ok", '{"user_id": "a"} trailing': "malformed", '{"user_id":"a"}{"x":1}': "malformed",
              '{"user_id":"a","q":1,"q":2}': "ok", '{"user_id":"a"},{"x":1}': "malformed", '[{"user_id":"a"}]': "malformed"}
    rows = spark.createDataFrame([(i, b, None) for i, b in enumerate(bodies)], "request_id int, body string, received_at timestamp")
    got = {r["request_id"]: r["status"] for r in parsed_requests(rows).collect()}
    assert [got[i] for i in range(len(bodies))] == list(bodies.values())


def test_vector_functions(spark):
    row = spark.range(1).select(
        values_by_key(F.create_map(F.lit(2), F.lit(0.1), F.lit(0), F.lit(0.9))).alias("x1"),
        dense_over(F.create_map(F.lit(2), F.lit(0.1), F.lit(0), F.lit(0.9)), [0, 1, 2]).alias("x1k"),
        text_to_vector(F.lit("[0.5,1,2e-3]")).alias("a"), text_to_vector(F.lit("[]")).alias("b"),
        text_to_vector(F.lit("[a]")).alias("c"), text_to_vector(F.lit("[1.0E-5,3]")).alias("d"),
        sparse_distance(F.create_map(F.lit(1), F.lit(3.0), F.lit(3), F.lit(1.0)),
                        F.create_map(F.lit(2), F.lit(4.0), F.lit(3), F.lit(1.0))).alias("x5"),
        dense_distance(F.array(F.lit(0.0), F.lit(0.0)), F.array(F.lit(3.0), F.lit(4.0))).alias("x6"),
    ).first()
    assert row["x1"] == [0.9, 0.1] and row["x1k"] == [0.9, 0.0, 0.1]
    assert row["a"] == [0.5, 1.0, 0.002] and row["b"] == [] and row["c"] is None and row["d"] == [1e-05, 3.0]
    assert row["x5"] == 5.0 and row["x6"] == 5.0
    with pytest.raises(Exception):
        spark.range(1).select(dense_distance(F.array(F.lit(0.0)), F.array(F.lit(3.0), F.lit(4.0)))).collect()


def test_points_csv_reader(spark, tmp_path):
    good = tmp_path / "good"
    good.mkdir()
    (good / "part-0.csv").write_text("P1,P2\n0.5,0.25\n1e-05,0.99999\n0.1,0.2\n")
    rows = [(r["line"], r["P1"], r["P2"]) for r in read_points_csv(spark, str(good)).collect()]
    assert sorted(rows) == [(1, 0.5, 0.25), (2, 1e-05, 0.99999), (3, 0.1, 0.2)]
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "part-0.csv").write_text("P1,P2\n0.5,0.25\n0.5,abc\n")
    with pytest.raises(Exception):
        read_points_csv(spark, str(bad)).collect()
    short = tmp_path / "short"
    short.mkdir()
    (short / "part-0.csv").write_text("P1,P2\n0.5\n")
    with pytest.raises(Exception):
        read_points_csv(spark, str(short)).collect()


def test_consecutive_pairs_match_sorting(spark):
    rnd = random.Random(3)
    rows = []
    for c in range(12):
        times = rnd.sample(range(0, 24 * 20), rnd.randint(0, 30))
        for t in times:
            rows.append((f"c{c}", f"s{rnd.randint(0, 5)}", at(t)))
        rows.append((f"c{c}", "s9", at(times[0])) if times else (f"c{c}", "s9", at(1)))
    df = spark.createDataFrame(rows, "client string, service string, update_time timestamp").distinct()
    got = sorted((r["client"], r["from_time"], r["from_service"], r["to_time"], r["to_service"])
                 for r in consecutive_pairs(df, "client", "update_time", "service").collect())
    expected = []
    by_client = {}
    for r in df.collect():
        by_client.setdefault(r["client"], []).append((r["update_time"], r["service"]))
    for c, events in by_client.items():
        events.sort()
        expected += [(c, a[0], a[1], b[0], b[1]) for a, b in zip(events, events[1:])]
    assert got == sorted(expected)


def _matrix(spark):
    rows = [(0, {0: 0.2, 1: 0.8}, at(1)), (1, {0: 0.6, 1: 0.3, 2: 0.1}, at(1)), (2, {}, at(1)),
            (1, {0: 0.0, 1: 1.0}, at(0))]
    return snapshots.markov_entries(spark.createDataFrame(rows, schemas.MARKOV))


def test_multi_step_matches_matrix_power(spark):
    m = np.array([[0.2, 0.8, 0], [0.6, 0.3, 0.1], [0, 0, 0]])
    got = {(r["src"], r["dst"]): r["weight"] for r in multi_step(_matrix(spark), 5).collect()}
    power = np.linalg.matrix_power(m, 5)
    for s in (0, 1):
        for d in range(3):
            assert abs(got.get((s, d), 0.0) - power[s, d]) < 1e-12


def test_stationary_distribution_matches_power_iteration(spark):
    m = np.array([[0.2, 0.8, 0], [0.6, 0.3, 0.1], [0, 0, 1.0]])
    v = np.full(3, 1 / 3)
    for _ in range(10_000):
        nxt = v @ m
        if np.max(np.abs(nxt - v)) <= 1e-12:
            v = nxt
            break
        v = nxt
    got = {r["cluster"]: r["weight"] for r in stationary_distribution(_matrix(spark)).collect()}
    assert all(abs(got[i] - v[i]) < 1e-9 for i in range(3))


def test_stationary_distribution_of_periodic_chain(spark):
    entries = spark.createDataFrame([(0, 1, 1.0), (1, 0, 1.0)], "src int, dst int, p double")
    got = {r["cluster"]: r["weight"] for r in stationary_distribution(entries).collect()}
    assert got == {0: 0.5, 1: 0.5}


def test_approximate_lists_keep_most_of_the_exact_top_k(spark, data_root):
    from recoflow.plans import recommend_jobs
    tables_dir = f"{data_root}/sf0.001"
    approx = recommend_jobs.approx_recommend(spark, tables_dir).collect()
    exact = {}
    for r in recommend_jobs.recommend_all_clients(spark, tables_dir).collect():
        exact.setdefault(r["client"], {})[r["service"]] = r["rate"]
    scores = {(r["client"], r["service"]): r["rate"]
              for r in recommend_jobs.recommend_short_term(spark, tables_dir).collect()}
    long = {(r["client"], r["service"]): r["rate"]
            for r in recommend_jobs.recommend_long_term(spark, tables_dir).collect()}
    recalls = {}
    for r in approx:
        true_rate = scores.get((r["client"], r["service"]), long.get((r["client"], r["service"])))
        assert abs(r["rate"] - true_rate) < 1e-12
        cutoff = round(max(exact[r["client"]].values()), 6)
        hit = r["service"] in exact[r["client"]] or round(r["rate"], 6) <= cutoff
        recalls.setdefault(r["client"], []).append(hit)
    assert set(recalls) == set(exact)
    assert sum(sum(v) / len(v) for v in recalls.values()) / len(recalls) >= 0.9


@pytest.mark.parametrize("scale", ["odd"])
def test_stationary_distribution_of_the_markov_table(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    from recoflow.sources.tables import read_table
    entries = snapshots.markov_entries(read_table(spark, tables_dir, "markov"))
    rows = entries.collect()
    ids = sorted({r["src"] for r in rows} | {r["dst"] for r in rows})
    ix = {c: i for i, c in enumerate(ids)}
    m = np.zeros((len(ids), len(ids)))
    for r in rows:
        m[ix[r["src"]], ix[r["dst"]]] += r["p"]
    for i in range(len(ids)):
        total = m[i].sum()
        if total > 0:
            m[i] /= total
        else:
            m[i, i] = 1.0
    v = np.full(len(ids), 1 / len(ids))
    for _ in range(10_000):
        nxt = v @ m
        done = np.max(np.abs(nxt - v)) <= 1e-12
        v = nxt
        if done:
            break
    got = {r["cluster"]: r["weight"] for r in stationary_distribution(entries).collect()}
    assert set(got) == set(ids)
    assert all(abs(got[c] - v[ix[c]]) < 1e-9 for c in ids)
    assert abs(sum(got.values()) - 1) < 1e-9


def _python_request_status(body):
    import json
    if body is None:
        return None, "null_body"
    try:
        parsed = json.loads(body)
    except ValueError:
        return None, "malformed"
    if not isinstance(parsed, dict):
        return None, "malformed"
    if "user_id" not in parsed:
        return None, "missing"
    if not isinstance(parsed["user_id"], str):
        return None, "not_string"
    return parsed["user_id"], "ok"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_request_parsing_agrees_with_python_json(spark, data_root, scale):
    from recoflow.plans import recommend_jobs
    from recoflow.sources.tables import read_table
    tables_dir = f"{data_root}/{scale}"
    bodies = {r["request_id"]: r["body"] for r in read_table(spark, tables_dir, "requests").collect()}
    got = {r["request_id"]: (r["client"], r["status"])
           for r in recommend_jobs.parse_recommendation_requests(spark, tables_dir).collect()}
    assert got == {rid: _python_request_status(body) for rid, body in bodies.items()}


def test_consecutive_pairs_of_one_hot_key(spark):
    rnd = random.Random(9)
    rows = [("hot", f"s{i % 7}", at(i * 0.5)) for i in range(3000)]
    rows += [(f"c{i}", "s1", at(rnd.randint(0, 100))) for i in range(50)]
    df = spark.createDataFrame(rows, "client string, service string, update_time timestamp").repartition(5)
    got = sorted((r["client"], r["from_time"], r["to_time"])
                 for r in consecutive_pairs(df, "client", "update_time", "service").collect())
    by_client = {}
    for c, _, t in rows:
        by_client.setdefault(c, []).append(t.replace(tzinfo=None))
    expected = sorted((c, a, b) for c, ts in by_client.items() for a, b in zip(sorted(ts), sorted(ts)[1:]))
    assert got == expected
