"""Density clustering of 2-D points and the exploration legend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recoflow.operators import clustering, core_radius
from recoflow.sources.tables import read_table

# Parameters of the exploration clustering.
POINTS_EPS = 0.05
POINTS_MIN_SAMPLES = 8

POINT_CORE_STATUS_SQL = """
  WITH p AS (SELECT * FROM points WHERE p1 IS NOT NULL AND p2 IS NOT NULL),
  c AS (SELECT a.point_id, count(*) AS neighbours FROM p a JOIN p b
          ON sqrt((a.p1 - b.p1) ** 2 + (a.p2 - b.p2) ** 2) <= 0.05 GROUP BY a.point_id)
  SELECT c.point_id, c.neighbours,
         CASE WHEN c.neighbours >= 8 THEN 'core'
              WHEN EXISTS (SELECT 1 FROM p a JOIN p b ON sqrt((a.p1 - b.p1) ** 2 + (a.p2 - b.p2) ** 2) <= 0.05
                           JOIN c cb ON cb.point_id = b.point_id
                           WHERE a.point_id = c.point_id AND cb.neighbours >= 8) THEN 'border'
              ELSE 'noise' END AS role
  FROM c
"""


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "points")


def dbscan_points(spark: SparkSession, tables_dir: str, eps: float = POINTS_EPS,
                  min_samples: int = POINTS_MIN_SAMPLES) -> DataFrame:
    """DBSCAN labels of every point with both coordinates; noise is -1."""
    return clustering.dbscan_points(_points(spark, tables_dir), eps, min_samples)


def point_core_status(spark: SparkSession, tables_dir: str, eps: float = POINTS_EPS,
                      min_samples: int = POINTS_MIN_SAMPLES) -> DataFrame:
    """Neighbour count and core, border or noise role of every point."""
    return clustering.point_roles(_points(spark, tables_dir), eps, min_samples)


def point_cluster_legend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One named, coloured legend entry per label with its number of points."""
    return clustering.cluster_legend(dbscan_points(spark, tables_dir))


def explore_point_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point with its label, legend name and colour."""
    labels = dbscan_points(spark, tables_dir)
    legend = clustering.cluster_legend(labels)
    return labels.join(legend.select("cluster", "name", "colour"), "cluster").select(
        "point_id", "cluster", "name", "colour")


POINT_CORE_RADIUS_SQL = """
  WITH p AS (SELECT * FROM points WHERE isfinite(p1) AND isfinite(p2)),
  d AS (SELECT a.point_id, sqrt((a.p1 - b.p1) ** 2 + (a.p2 - b.p2) ** 2) AS distance,
               row_number() OVER (PARTITION BY a.point_id ORDER BY sqrt((a.p1 - b.p1) ** 2 + (a.p2 - b.p2) ** 2)) AS n
        FROM p a CROSS JOIN p b)
  SELECT p.point_id, d.distance AS core_radius FROM p LEFT JOIN d ON d.point_id = p.point_id AND d.n = 8
"""


def point_core_radius(spark: SparkSession, tables_dir: str, min_samples: int = POINTS_MIN_SAMPLES) -> DataFrame:
    """For every point, the smallest clustering radius that makes it a core point."""
    return core_radius.core_radii(_points(spark, tables_dir), min_samples)
