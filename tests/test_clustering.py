"""DBSCAN and connected components against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from recoflow.operators.clustering import connected_components, dbscan_points, point_roles
from recoflow.operators.similarity import service_sizes, shared_clients, sum_overlaps
from recoflow.operators.clustering import dbscan_services
from recoflow.operators.subscriptions import active_catalog_pairs
from recoflow.plans import similarity_jobs
from recoflow.sources import schemas
from tests.brute_force import components, point_distances, sequential_dbscan, set_distances
from tests.conftest import duck_views


def _labels(df, key):
    return {r[key]: r["cluster"] for r in df.collect()}


def test_border_point_between_two_clusters(spark):
    xs = [0, 0.25, 0.5, 1, 2, 3, 3.5, 3.75, 4, 10]
    points = spark.createDataFrame([(i, float(x), 0.0) for i, x in enumerate(xs)], schemas.POINTS)
    labels, status = dbscan_points(points, eps=1.0, min_samples=4), point_roles(points, eps=1.0, min_samples=4)
    assert [_labels(labels, "point_id")[i] for i in range(10)] == [0, 0, 0, 0, 0, 1, 1, 1, 1, -1]
    counts = {r["point_id"]: r["neighbours"] for r in status.collect()}
    assert [counts[i] for i in range(10)] == [4, 4, 4, 5, 3, 5, 4, 4, 4, 1]


def _history_rows(events):
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return [(c, s, t, base + dt.timedelta(hours=h), base) for c, s, t, h in events]


def test_services_sharing_no_client_are_still_neighbours(spark):
    events = [("c1", "s1", "START", 1), ("c1", "s2", "START", 2), ("c1", "s2", "END", 3),
              ("c2", "s1", "START", 1), ("c2", "s1", "END", 2), ("c2", "s1", "START", 4),
              ("c2", "s2", "START", 5), ("c2", "s2", "END", 5), ("c3", "s2", "START", 2),
              ("c3", "s3", "END", 1), ("c3", "sX", "START", 3), ("c4", "s3", "START", 1)]
    history = spark.createDataFrame(_history_rows(events), schemas.HISTORY)
    service = spark.createDataFrame([(s, s.upper()) for s in ["s1", "s2", "s3", "s4"]], schemas.SERVICE)
    active = active_catalog_pairs(history, service)
    labels, _ = dbscan_services(service_sizes(active, service), shared_clients(active), 1.0, 2)
    assert _labels(labels, "service") == {"s1": -1, "s2": -1, "s3": 0, "s4": 0}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_points_match_sequential_dbscan(spark, seed):
    rng = np.random.default_rng(seed)
    blobs = np.concatenate([rng.normal(c, 0.04, size=(60, 2)) for c in [(0.2, 0.2), (0.5, 0.6), (0.8, 0.3)]])
    noise = rng.uniform(0, 1, size=(40, 2))
    xy = np.round(np.concatenate([blobs, noise, blobs[:10]]), 3)
    ids = rng.permutation(len(xy)) * 3 + 7
    rows = [(int(i), float(x), float(y)) for i, (x, y) in zip(ids, xy)]
    rows.append((10_000, None, 0.5))
    points = spark.createDataFrame(rows, schemas.POINTS)
    for eps, min_samples in [(0.05, 8), (0.03, 4), (0.08, 12)]:
        labels = dbscan_points(points, eps, min_samples)
        expected = sequential_dbscan(list(map(int, ids)), point_distances(xy), eps, min_samples)
        assert _labels(labels, "point_id") == expected


@pytest.mark.parametrize("seed", [11, 12])
def test_point_roles_match_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    blob = rng.normal((0.4, 0.4), 0.03, size=(80, 2))
    xy = np.round(np.concatenate([blob, rng.uniform(0, 1, size=(30, 2)), blob[:15]]), 3)
    ids = rng.permutation(len(xy)) * 2 + 1
    rows = [(int(i), float(x), float(y)) for i, (x, y) in zip(ids, xy)]
    rows.append((9_999, 0.5, None))
    points = spark.createDataFrame(rows, schemas.POINTS)
    eps, min_samples = 0.04, 6
    within = point_distances(xy) <= eps
    counts = within.sum(axis=1)
    core = counts >= min_samples
    expected = {}
    for pos, pid in enumerate(ids):
        role = "core" if core[pos] else ("border" if (within[pos] & core).any() else "noise")
        expected[int(pid)] = (int(counts[pos]), role)
    got = {r["point_id"]: (r["neighbours"], r["role"]) for r in point_roles(points, eps, min_samples).collect()}
    assert got == expected


def _crowd(seed: int) -> list[tuple]:
    """Thousands of distinct points within one radius, two crowds that nearly touch, and lone points around them."""
    rng = np.random.default_rng(seed)
    crowd = rng.uniform(0, 0.04, (3_000, 2))
    beside = rng.uniform(0, 0.03, (400, 2)) + [0.0895, 0.0]
    apart = rng.uniform(0, 0.03, (300, 2)) + [0.3, 0.3]
    around = rng.uniform(-0.3, 0.6, (300, 2))
    repeated = crowd[:50]
    xy = np.concatenate([crowd, beside, apart, around, repeated])
    return [(int(i), float(x), float(y)) for i, (x, y) in zip(rng.permutation(len(xy)), xy)]


@pytest.mark.parametrize("seed,eps", [(1, 0.05), (2, 0.0496), (3, 0.01)])
def test_crowded_points_match_sequential_dbscan(spark, seed, eps):
    rows = _crowd(seed)
    points = spark.createDataFrame(rows + [(90_000, None, 0.1), (90_001, float("nan"), 0.01)], schemas.POINTS)
    expected = sequential_dbscan([r[0] for r in rows], point_distances(np.array([r[1:] for r in rows])), eps, 8)
    assert _labels(dbscan_points(points, eps, 8), "point_id") == expected | {90_001: -1}
    assert len(set(expected.values())) > 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_point_table_matches_sequential_dbscan(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    pdf = duck_views(tables_dir).execute(
        "SELECT point_id, p1, p2 FROM points WHERE p1 IS NOT NULL AND p2 IS NOT NULL").fetchall()
    ids = [r[0] for r in pdf]
    xy = np.array([(r[1], r[2]) for r in pdf])
    points = spark.read.schema(schemas.POINTS).parquet(f"{tables_dir}/points.parquet")
    for eps, min_samples in [(0.05, 8), (0.025, 8)]:
        labels = dbscan_points(points, eps, min_samples)
        assert _labels(labels, "point_id") == sequential_dbscan(ids, point_distances(xy), eps, min_samples)


@pytest.mark.parametrize("eps,min_samples", [(27.5, 3), (5.5, 3), (1.2, 3), (3.0, 2), (2.0, 5)])
def test_service_table_matches_sequential_dbscan(spark, data_root, eps, min_samples):
    tables_dir = f"{data_root}/sf0.001"
    con = duck_views(tables_dir)
    catalog = sorted(r[0] for r in con.execute("SELECT id FROM service").fetchall())
    pairs = con.execute(similarity_jobs.CATALOG_ACTIVE_SQL).fetchall()
    sets = {s: set() for s in catalog}
    for client, svc in pairs:
        sets[svc].add(client)
    expected = sequential_dbscan(catalog, set_distances([sets[s] for s in catalog]), eps, min_samples)
    labels, _ = similarity_jobs.service_dbscan(spark, tables_dir, eps, min_samples)
    assert _labels(labels, "service") == expected


@pytest.mark.parametrize("seed", [5, 6, 7, 8])
def test_random_service_sets_match_sequential_dbscan(spark, seed):
    rnd = random.Random(seed)
    catalog = [f"s{i:02d}" for i in range(30)]
    events = []
    for c in range(60):
        for s in rnd.sample(catalog[:25], rnd.randint(0, 4)):
            events.append((f"c{c}", s, "START", rnd.randint(0, 5)))
            if rnd.random() < 0.3:
                events.append((f"c{c}", s, "END", rnd.randint(0, 6)))
    history = spark.createDataFrame(_history_rows(events), schemas.HISTORY)
    service = spark.createDataFrame([(s, s) for s in catalog], schemas.SERVICE)
    active = active_catalog_pairs(history, service)
    pairs = active.collect()
    sets = {s: set() for s in catalog}
    for r in pairs:
        sets[r["service"]].add(r["client"])
    for eps, min_samples in [(2.0, 3), (2.5, 4), (3.0, 6), (1.5, 2)]:
        labels, _ = dbscan_services(service_sizes(active, service), shared_clients(active), eps, min_samples)
        expected = sequential_dbscan(catalog, set_distances([sets[s] for s in catalog]), eps, min_samples)
        assert _labels(labels, "service") == expected


@pytest.mark.parametrize("seed", [11, 12])
def test_connected_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    vertices = list(range(200))
    edges = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(150)]
    edges += [(i, i + 1) for i in range(50, 120)]
    v = spark.createDataFrame([(x,) for x in vertices], "vertex long")
    e = spark.createDataFrame(edges, "u long, v long")
    got = {r["vertex"]: r["component"] for r in connected_components(v, e).collect()}
    assert got == components(vertices, edges)


@pytest.mark.parametrize("edges", [
    [(1, 2), (1, 3), (1, 4)],
    [(5, 1), (5, 2)],
    [(3, 1), (4, 2), (4, 1)],
    [(2, 9), (9, 7), (7, 8)],
])
def test_connected_components_of_stars_and_chains(spark, edges):
    vertices = sorted({x for e in edges for x in e} | {42})
    v = spark.createDataFrame([(x,) for x in vertices], "vertex long")
    e = spark.createDataFrame(edges, "u long, v long")
    got = {r["vertex"]: r["component"] for r in connected_components(v, e).collect()}
    assert got == components(vertices, edges)


def _catalog_sets(con, active_sql):
    catalog = sorted(r[0] for r in con.execute("SELECT id FROM service").fetchall())
    sets = {s: set() for s in catalog}
    for client, svc in con.execute(
            f"SELECT a.client, a.service FROM ({active_sql}) a JOIN service s ON s.id = a.service").fetchall():
        sets[svc].add(client)
    return catalog, sets


def test_membership_changes_match_two_sequential_runs(spark, data_root):
    from recoflow.plans import subscription_jobs, training_jobs
    tables_dir = f"{data_root}/sf0.001"
    con = duck_views(tables_dir)
    catalog, before_sets = _catalog_sets(con, subscription_jobs.ACTIVE_AS_OF_SQL)
    _, after_sets = _catalog_sets(con, subscription_jobs.ACTIVE_PAIRS_SQL)
    before = sequential_dbscan(catalog, set_distances([before_sets[s] for s in catalog]), 27.5, 3)
    after = sequential_dbscan(catalog, set_distances([after_sets[s] for s in catalog]), 27.5, 3)
    got = {r["service"]: (r["before"], r["after"], r["changed"])
           for r in training_jobs.cluster_membership_changes(spark, tables_dir).collect()}
    assert got == {s: (before[s], after[s], before[s] != after[s]) for s in catalog}


def test_cluster_summary_matches_sequential_run(spark, data_root):
    from recoflow.plans import subscription_jobs, training_jobs
    tables_dir = f"{data_root}/sf0.001"
    con = duck_views(tables_dir)
    catalog, sets = _catalog_sets(con, subscription_jobs.ACTIVE_PAIRS_SQL)
    distances = set_distances([sets[s] for s in catalog])
    labels = sequential_dbscan(catalog, distances, 27.5, 3)
    core = {s: int((distances[i] <= 27.5).sum()) >= 3 for i, s in enumerate(catalog)}
    expected = {}
    for c in set(labels.values()):
        members = [s for s in catalog if labels[s] == c]
        n_core = sum(core[s] for s in members)
        border = 0 if c == -1 else len(members) - n_core
        expected[c] = (len(members), n_core if c != -1 else 0, border,
                       len(set().union(*[sets[s] for s in members])))
    got = {r["cluster"]: (r["services"], r["core"], r["border"], r["clients"])
           for r in training_jobs.service_cluster_summary(spark, tables_dir).collect()}
    assert got == expected


def test_overlaps_are_summed_under_one_number_for_two_services(spark):
    """Ids are far larger than their sums, which every task may have for every two services."""
    rows = [(f"client {c}", f"service {s}", c % 2 == 0) for c in range(40) for s in range(30) if (c * s) % 7 < 3]
    pairs = spark.createDataFrame([*rows, (None, "service 1", True)], "client string, service string, even boolean")
    sums = sum_overlaps(pairs, (F.col("s.even") & F.col("o.even")).cast("int"))
    held = defaultdict(set)
    for client, service, even in rows:
        held[client, even].add(service)
    expected = Counter()
    for (_, even), services in held.items():
        expected.update({(a, b): int(even) for a in services for b in services if a <= b})
    assert {(r.service, r.other): r.shared for r in sums.collect()} == dict(expected)
    plan = shared_clients(pairs)._jdf.queryExecution().toString()
    assert "hashpartitioning(" in plan and "hashpartitioning(service#" not in plan
