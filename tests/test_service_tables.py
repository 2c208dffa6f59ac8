"""Service-level tables and point legends against direct computations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from recoflow.plans import point_jobs, similarity_jobs, subscription_jobs
from tests.conftest import duck_views


@pytest.fixture(scope="module")
def distances(spark, data_root):
    tables_dir = f"{data_root}/odd"
    con = duck_views(tables_dir)
    expected = {(a, b): d for a, b, d in con.execute(similarity_jobs.SERVICE_PAIR_DISTANCES_SQL).fetchall()}
    return tables_dir, expected


def test_distance_maps_hold_every_catalog_service(spark, distances):
    tables_dir, expected = distances
    maps = {r["service"]: r["distances"] for r in similarity_jobs.service_distance_maps(spark, tables_dir).collect()}
    services = {a for a, _ in expected}
    assert set(maps) == services
    for s, m in maps.items():
        assert set(m) == services
        assert all(math.isclose(m[o], expected[(s, o)], abs_tol=1e-12) for o in services)


def test_distance_matrix_rows_follow_id_order(spark, distances):
    tables_dir, expected = distances
    rows = similarity_jobs.distance_matrix_rows(spark, tables_dir).collect()
    ids = sorted({a for a, _ in expected})
    assert sorted(r["row_index"] for r in rows) == list(range(len(ids)))
    for r in rows:
        assert ids[r["row_index"]] == r["service"]
        assert r["row"][r["row_index"]] == 0
        assert np.allclose(r["row"], [expected[(r["service"], o)] for o in ids])


def test_distance_quantiles_are_within_rank_error(spark, distances):
    tables_dir, expected = distances
    population = sorted(d for (a, b), d in expected.items() if a != b)
    n = len(population)
    for r in similarity_jobs.service_distance_quantiles(spark, tables_dir).collect():
        assert r["pairs"] == n
        lo = population[max(0, math.floor((r["q"] - 0.01) * n))]
        hi = population[min(n - 1, math.ceil((r["q"] + 0.01) * n))]
        assert lo <= r["distance"] <= hi


def test_estimated_active_clients_are_close(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    exact = {r["service"]: r["active_clients"]
             for r in subscription_jobs.active_clients_per_service(spark, tables_dir).collect()}
    estimates = {r["service"]: r["estimate"]
                 for r in subscription_jobs.approx_active_clients_per_service(spark, tables_dir).collect()}
    assert estimates.keys() == exact.keys()
    within = [abs(estimates[s] - exact[s]) <= 0.05 * exact[s] + 2 for s in exact]
    assert sum(within) >= 0.95 * len(exact)
    assert all(abs(estimates[s] - exact[s]) <= 0.15 * exact[s] + 2 for s in exact)
    assert all(estimates[s] == 0 for s in exact if exact[s] == 0)


def test_point_legend_names_and_colours(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    labels = {r["point_id"]: r["cluster"] for r in point_jobs.dbscan_points(spark, tables_dir, 0.025, 8).collect()}
    from recoflow.operators.clustering import cluster_legend
    legend = cluster_legend(spark.createDataFrame(list(labels.items()), "point_id long, cluster int")).collect()
    first = {}
    for pid, c in labels.items():
        first[c] = min(first.get(c, pid), pid)
    order = sorted(first, key=first.get)
    assert {r["cluster"]: r["name"] for r in legend} == {c: f"Кластер {i + 1}" for i, c in enumerate(order)}
    colours = [r["colour"] for r in legend]
    assert len(set(colours)) == len(colours)
    assert all(len(c) == 7 and c[0] == "#" and c[1:] == c[1:].upper() for c in colours)
    assert {r["cluster"]: r["points"] for r in legend} == {c: list(labels.values()).count(c) for c in first}
