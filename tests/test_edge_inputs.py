"""Empty and degenerate inputs give empty or trivial results, not errors."""

from __future__ import annotations

import datetime as dt
from recoflow.operators.clustering import connected_components, dbscan_points, dbscan_services, point_roles
from recoflow.operators.similarity import service_sizes, shared_clients
from recoflow.operators.subscriptions import active_catalog_pairs, daily_active_pairs
from recoflow.sources import schemas

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_empty_log_gives_all_noise(spark):
    history = spark.createDataFrame([], schemas.HISTORY)
    service = spark.createDataFrame([("a", "A"), ("b", "B")], schemas.SERVICE)
    active = active_catalog_pairs(history, service)
    labels, status = dbscan_services(service_sizes(active, service), shared_clients(active), 1.0, 3)
    assert {r["service"]: r["cluster"] for r in labels.collect()} == {"a": -1, "b": -1}
    assert {r["service"]: r["neighbours"] for r in status.collect()} == {"a": 2, "b": 2}
    assert daily_active_pairs(history).count() == 0


def test_points_without_core_are_noise(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0), (2, 5.0, 5.0), (3, None, 1.0)], schemas.POINTS)
    labels, status = dbscan_points(points, 0.1, 2), point_roles(points, 0.1, 2)
    assert sorted(tuple(r) for r in labels.collect()) == [(1, -1), (2, -1)]
    assert sorted(tuple(r) for r in status.collect()) == [(1, 1, "noise"), (2, 1, "noise")]


def test_components_without_edges(spark):
    vertices = spark.createDataFrame([(1,), (2,)], "vertex long")
    edges = spark.createDataFrame([], "u long, v long")
    assert sorted(tuple(r) for r in connected_components(vertices, edges).collect()) == [(1, 1), (2, 2)]
