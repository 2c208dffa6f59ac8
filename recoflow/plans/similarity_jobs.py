"""Jobs on distances between catalog services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recoflow.operators import similarity as sim
from recoflow.operators.clustering import dbscan_services
from recoflow.operators.subscriptions import active_catalog_pairs
from recoflow.operators.tables import materialize
from recoflow.operators.training import SERVICE_EPS, SERVICE_MIN_SAMPLES
from recoflow.sources.tables import read_table
from recoflow.plans.subscription_jobs import ACTIVE_PAIRS_SQL

CATALOG_ACTIVE_SQL = f"""
  SELECT a.client, a.service FROM ({ACTIVE_PAIRS_SQL}) a JOIN service s ON a.service = s.id
"""

SERVICE_SIZES_SQL = f"""
  SELECT s.id AS service, count(a.client) AS n
  FROM service s LEFT JOIN ({CATALOG_ACTIVE_SQL}) a ON a.service = s.id GROUP BY s.id
"""

SHARED_SQL = f"""
  SELECT x.service AS service, y.service AS other, count(*) AS shared
  FROM ({CATALOG_ACTIVE_SQL}) x JOIN ({CATALOG_ACTIVE_SQL}) y
    ON x.client = y.client AND x.service < y.service
  GROUP BY 1, 2
"""

SERVICE_PAIR_DISTANCES_SQL = f"""
  WITH sz AS ({SERVICE_SIZES_SQL}), sh AS ({SHARED_SQL})
  SELECT a.service, b.service AS other,
         sqrt(a.n + b.n - 2 * CASE WHEN a.service = b.service THEN a.n ELSE coalesce(sh.shared, 0) END)
           AS distance
  FROM sz a CROSS JOIN sz b
  LEFT JOIN sh ON sh.service = least(a.service, b.service) AND sh.other = greatest(a.service, b.service)
"""

SERVICE_PAIR_DISTANCES_AS_WRITTEN_SQL = f"""
  WITH sz AS ({SERVICE_SIZES_SQL})
  SELECT a.service, b.service AS other, sqrt(2 * (a.n + b.n - a.n)) AS distance
  FROM sz a CROSS JOIN sz b
"""

SHARED_CLIENTS_PER_PAIR_SQL = f"""
  WITH sz AS ({SERVICE_SIZES_SQL})
  SELECT sh.service, sh.other, sh.shared, a.n AS n_service, b.n AS n_other
  FROM ({SHARED_SQL}) sh JOIN sz a ON a.service = sh.service JOIN sz b ON b.service = sh.other
"""

SERVICE_NEIGHBOURS_SQL = f"""
  SELECT * FROM ({SERVICE_PAIR_DISTANCES_SQL}) WHERE service <> other AND distance <= 27.5
"""

SERVICE_CORE_STATUS_SQL = f"""
  SELECT service, count(*) AS neighbours, count(*) >= 3 AS core
  FROM ({SERVICE_PAIR_DISTANCES_SQL}) WHERE distance <= 27.5 GROUP BY service
"""

NEAREST_SERVICES_SQL = f"""
  SELECT service, CAST(rank AS INTEGER) AS rank, other, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY service ORDER BY distance, other) AS rank
    FROM ({SERVICE_PAIR_DISTANCES_SQL}) WHERE service <> other)
  WHERE rank <= 10
"""


def _inputs(spark: SparkSession, tables_dir: str):
    history = read_table(spark, tables_dir, "history")
    service = read_table(spark, tables_dir, "service")
    active = materialize(active_catalog_pairs(history, service))
    sizes = materialize(sim.service_sizes(active, service))
    return active, sizes


def service_pair_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance between every two catalog services, diagonal included."""
    active, sizes = _inputs(spark, tables_dir)
    return sim.pair_distances(sizes, sim.shared_clients(active))


def service_pair_distances_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The literal, asymmetric pair formula ``sqrt(2 (|A| + |B| - |A|))`` for every pair."""
    _, sizes = _inputs(spark, tables_dir)
    return sim.pair_distances_as_written(sizes)


def shared_clients_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of catalog services with common active clients, with both set sizes."""
    active, sizes = _inputs(spark, tables_dir)
    return sim.shared_clients_per_pair(active, sizes)


def service_neighbours(spark: SparkSession, tables_dir: str, eps: float = SERVICE_EPS) -> DataFrame:
    """Ordered pairs of distinct services within eps, disjoint ones included."""
    active, sizes = _inputs(spark, tables_dir)
    return sim.neighbours_within(sizes, materialize(sim.shared_clients(active)), eps)


def service_core_status(spark: SparkSession, tables_dir: str, eps: float = SERVICE_EPS,
                        min_samples: int = SERVICE_MIN_SAMPLES) -> DataFrame:
    """Neighbour count of every catalog service and whether it is a core point."""
    active, sizes = _inputs(spark, tables_dir)
    counts = sim.neighbour_counts(sizes, materialize(sim.shared_clients(active)), eps)
    return counts.select("service", "neighbours", (counts["neighbours"] >= min_samples).alias("core"))


def service_distance_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One map per catalog service from every catalog service to its distance."""
    return sim.distance_maps(service_pair_distances(spark, tables_dir))


def distance_matrix_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dense distance matrix, one array row per service, axes in id order."""
    active, sizes = _inputs(spark, tables_dir)
    distances = sim.pair_distances(sizes, sim.shared_clients(active))
    return sim.distance_matrix_rows(distances, materialize(sim.service_index(sizes)))


def nearest_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other services of every catalog service."""
    return sim.nearest_services(service_pair_distances(spark, tables_dir))


def service_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of distances between distinct services."""
    return sim.distance_quantiles(service_pair_distances(spark, tables_dir))


def approx_service_neighbours(spark: SparkSession, tables_dir: str, eps: float = SERVICE_EPS) -> DataFrame:
    """Pairs within eps found without comparing all pairs.

    The pruned search (size rule plus overlaps) is exact, so it meets any
    recall bound; it never enumerates pairs that can be neither.
    """
    return service_neighbours(spark, tables_dir, eps)


def service_dbscan(spark: SparkSession, tables_dir: str, eps: float = SERVICE_EPS,
                   min_samples: int = SERVICE_MIN_SAMPLES):
    active, sizes = _inputs(spark, tables_dir)
    return dbscan_services(sizes, sim.shared_clients(active), eps, min_samples)
