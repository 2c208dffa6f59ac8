"""Jobs over the versioned model tables: current versions, checks and Markov steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recoflow.operators import snapshots, vectors
from recoflow.sources.tables import read_table

# Steps of the multi-step Markov report.
MULTI_STEPS = 5

# DuckDB: a map's entries sorted by key, the tie-break order of versions.
_ENTRIES = "list_sort(map_entries(coalesce({m}, MAP {{}})))"


def _latest_sql(table: str, key: str, map_col: str) -> str:
    entries = _ENTRIES.format(m=map_col)
    return f"""
  SELECT {key}, coalesce({map_col}, MAP {{}}) AS {map_col}, update_date FROM (
    SELECT *, row_number() OVER (PARTITION BY {key}
                                 ORDER BY update_date DESC, {entries} DESC) AS rn
    FROM {table} WHERE {key} IS NOT NULL AND update_date IS NOT NULL)
  WHERE rn = 1
"""


LATEST_SERVICE_VECTORS_SQL = _latest_sql("service_vector", "service", "clusters")
LATEST_CLIENT_VECTORS_SQL = _latest_sql("client_vector", "client", "clusters")
LATEST_MARKOV_SQL = _latest_sql("markov", "cluster", "value")

LATEST_MARKOV_ROWS_SQL = f"""
  SELECT cluster AS src, e.key AS dst, e.value AS p, update_date
  FROM (SELECT cluster, unnest(map_entries(value)) AS e, update_date FROM ({LATEST_MARKOV_SQL}))
"""

MARKOV_ROW_SUMS_SQL = f"""
  SELECT cluster, CAST(cardinality(value) AS INTEGER) AS entries,
         coalesce(list_sum(map_values(value)), 0.0) AS total,
         coalesce(list_bool_and(list_transform(map_values(value), lambda w: w >= 0 AND w <= 1)), true)
           AND abs(coalesce(list_sum(map_values(value)), 0.0) - 1) <= 1e-5 AS valid
  FROM ({LATEST_MARKOV_SQL})
"""

DENSE_CLIENT_VECTORS_SQL = f"""
  SELECT client, [coalesce(clusters[k], 0.0) FOR k IN range(-1, 8)] AS vector
  FROM ({LATEST_CLIENT_VECTORS_SQL})
"""

HISTORY_VECTOR_JOIN_SQL = f"""
  SELECT h.client, h.service, h.update_time, v.clusters
  FROM history h JOIN ({LATEST_SERVICE_VECTORS_SQL}) v ON v.service = h.service
  WHERE h.update_type = 'START' AND h.client IS NOT NULL AND h.update_time IS NOT NULL
"""

LAST_STARTED_SERVICE_VECTOR_SQL = f"""
  SELECT client, service, update_time, clusters FROM (
    SELECT h.client, h.service, h.update_time, v.clusters,
           row_number() OVER (PARTITION BY h.client ORDER BY h.update_time DESC, h.service) AS rn
    FROM history h JOIN ({LATEST_SERVICE_VECTORS_SQL}) v ON v.service = h.service
    WHERE h.update_type = 'START' AND h.client IS NOT NULL AND h.update_time IS NOT NULL)
  WHERE rn = 1
"""

MARKOV_STEP_VECTORS_SQL = f"""
  SELECT l.client, m.dst AS cluster, sum(e.value * m.p) AS weight
  FROM (SELECT client, unnest(map_entries(clusters)) AS e FROM ({LAST_STARTED_SERVICE_VECTOR_SQL})) l
  JOIN ({LATEST_MARKOV_ROWS_SQL}) m ON m.src = l.e.key
  GROUP BY l.client, m.dst
"""


MODEL_VERSION_TIES_SQL = """
  WITH rows AS (
    SELECT 'service_vector' AS model, service AS key, update_date, clusters AS m FROM service_vector
    UNION ALL SELECT 'client_vector', client, update_date, clusters FROM client_vector
    UNION ALL SELECT 'markov', CAST(cluster AS VARCHAR), update_date, value FROM markov),
  newest AS (SELECT model, key, max(update_date) AS update_date FROM rows GROUP BY model, key)
  SELECT r.model, r.key, r.update_date,
         count(DISTINCT list_sort(map_entries(coalesce(r.m, MAP {})))) AS versions
  FROM rows r JOIN newest n USING (model, key, update_date)
  GROUP BY r.model, r.key, r.update_date HAVING versions >= 2
"""


def _service_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "service_vector")


def latest_service_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current vector of every service in the service_vector table."""
    return snapshots.latest_service_vectors(_service_vector(spark, tables_dir))


def latest_client_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current vector of every client in the client_vector table."""
    return snapshots.latest_client_vectors(read_table(spark, tables_dir, "client_vector"))


def latest_markov_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current transition matrix as (src, dst, p, update_date) entries."""
    return snapshots.markov_entries(read_table(spark, tables_dir, "markov"))


def model_version_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose newest update_date holds two or more different maps."""
    return (snapshots.model_version_ties(_service_vector(spark, tables_dir), "service_vector",
                                         "service", "clusters")
            .unionByName(snapshots.model_version_ties(read_table(spark, tables_dir, "client_vector"),
                                                      "client_vector", "client", "clusters"))
            .unionByName(snapshots.model_version_ties(read_table(spark, tables_dir, "markov"),
                                                      "markov", "cluster", "value")))


def markov_row_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each current transition row is a probability distribution."""
    return snapshots.markov_row_sums(read_table(spark, tables_dir, "markov"))


def client_vector_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance each client vector moved between consecutive versions."""
    return snapshots.client_vector_drift(read_table(spark, tables_dir, "client_vector"))


def service_vector_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from each service's oldest to its current vector."""
    return snapshots.service_vector_drift(_service_vector(spark, tables_dir))


def dense_client_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's current map as a dense array over clusters -1 to 7."""
    current = snapshots.latest_client_vectors(read_table(spark, tables_dir, "client_vector"))
    return vectors.dense_vectors(current, "client")


def history_vector_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every START event with the current vector of its service."""
    current = snapshots.latest_service_vectors(_service_vector(spark, tables_dir))
    return snapshots.history_vector_join(read_table(spark, tables_dir, "history"), current)


def last_started_service_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client, the vector of the service with a vector it started last."""
    current = snapshots.latest_service_vectors(_service_vector(spark, tables_dir))
    return snapshots.last_started_service_vector(read_table(spark, tables_dir, "history"), current)


def markov_step_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's last started service vector advanced one Markov step.

    The step is computed once per service and joined to the clients whose
    last started service it is.
    """
    current = snapshots.latest_service_vectors(_service_vector(spark, tables_dir))
    entries = snapshots.markov_entries(read_table(spark, tables_dir, "markov"))
    last = snapshots.last_started_services(read_table(spark, tables_dir, "history"), current)
    stepped = vectors.markov_step(vectors.explode_vectors(current, "service"), "service", entries)
    return (last.select("client", "service").join(stepped, "service")
            .select("client", "cluster", "weight"))


def markov_multi_step(spark: SparkSession, tables_dir: str, steps: int = MULTI_STEPS) -> DataFrame:
    """Where the unit vector on each source cluster lands after several steps."""
    return vectors.multi_step(snapshots.markov_entries(read_table(spark, tables_dir, "markov")), steps)


def markov_stationary_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-run share of each cluster under the current transition matrix."""
    return vectors.stationary_distribution(snapshots.markov_entries(read_table(spark, tables_dir, "markov")))


def _multi_step_sql(steps: int) -> str:
    parts = [f"m AS ({LATEST_MARKOV_ROWS_SQL})",
             "s0 AS (SELECT DISTINCT src, src AS dst, 1.0 AS weight FROM m)"]
    for n in range(1, steps + 1):
        parts.append(f"s{n} AS (SELECT w.src, m.dst, sum(w.weight * m.p) AS weight "
                     f"FROM s{n - 1} w JOIN m ON m.src = w.dst GROUP BY w.src, m.dst)")
    return "WITH " + ",\n  ".join(parts) + f"\nSELECT src, dst, weight FROM s{steps} WHERE weight <> 0"


MARKOV_MULTI_STEP_SQL = _multi_step_sql(MULTI_STEPS)


def _drift_sql(table: str, key: str) -> str:
    return f"""
  WITH versions AS (
    SELECT DISTINCT {key}, update_date, list_sort(map_entries(coalesce(clusters, MAP {{}}))) AS entries
    FROM {table} WHERE {key} IS NOT NULL AND update_date IS NOT NULL),
  numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY update_date, entries) AS version,
           count(*) OVER (PARTITION BY {key}) AS versions
    FROM versions),
  cells AS (
    SELECT {key}, version, versions, update_date, e.key AS k, e.value AS w
    FROM (SELECT *, unnest(CASE WHEN len(entries) = 0 THEN [NULL] ELSE entries END) AS e FROM numbered))
"""


SERVICE_VECTOR_DRIFT_SQL = f"""
  {_drift_sql("service_vector", "service")},
  oldest AS (SELECT service, k, w FROM cells WHERE version = 1 AND k IS NOT NULL),
  newest AS (SELECT service, k, w FROM cells WHERE version = versions AND k IS NOT NULL)
  SELECT n.service, n.versions,
         coalesce((SELECT sqrt(sum((coalesce(o.w, 0) - coalesce(c.w, 0)) ** 2))
                   FROM oldest o FULL JOIN newest c ON o.service = c.service AND o.k = c.k
                   WHERE coalesce(o.service, c.service) = n.service), 0) AS drift
  FROM (SELECT DISTINCT service, versions FROM numbered) n
"""

CLIENT_VECTOR_DRIFT_SQL = f"""
  {_drift_sql("client_vector", "client")},
  pairs AS (
    SELECT cur.client, cur.version, cur.update_date, prev.update_date AS previous_date
    FROM numbered cur JOIN numbered prev ON prev.client = cur.client AND prev.version = cur.version - 1)
  SELECT p.client, p.update_date, p.previous_date, CAST(p.version AS INTEGER) AS version,
         coalesce((SELECT sqrt(sum((coalesce(a.w, 0) - coalesce(b.w, 0)) ** 2))
                   FROM (SELECT k, w FROM cells WHERE client = p.client AND version = p.version
                         AND k IS NOT NULL) a
                   FULL JOIN (SELECT k, w FROM cells WHERE client = p.client AND version = p.version - 1
                              AND k IS NOT NULL) b ON a.k = b.k), 0) AS drift
  FROM pairs p
"""
