"""Newest-version reads of the versioned model tables.

``service_vector``, ``client_vector`` and ``markov`` are versioned per key: a
reader takes each key's row with the newest ``update_date``. Rows tied at
that date are ordered by their key-sorted entry list, compared by (key,
weight), and the greatest wins, so the choice does not depend on storage
order. The pick is a ``max_by`` aggregate, which combines map-side and so
tolerates a key with very many versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoflow.functions.vectors import or_empty, sorted_entries, sparse_distance, weight_sum
from recoflow.operators.sequences import global_positions
from recoflow.operators.subscriptions import START


def _version_order(map_col: str):
    return F.struct(F.col("update_date").alias("d"), sorted_entries(F.col(map_col)).alias("e"))


def latest_versions(df: DataFrame, key: str, map_col: str) -> DataFrame:
    """(key, map_col, update_date): each key's current row, a null map read as empty."""
    picked = (df.where(F.col(key).isNotNull() & F.col("update_date").isNotNull())
              .groupBy(key)
              .agg(F.max_by(F.struct(or_empty(F.col(map_col)).alias("m"), F.col("update_date").alias("d")),
                            _version_order(map_col)).alias("v")))
    return picked.select(key, F.col("v.m").alias(map_col), F.col("v.d").alias("update_date"))


def latest_service_vectors(service_vector: DataFrame) -> DataFrame:
    return latest_versions(service_vector, "service", "clusters")


def latest_client_vectors(client_vector: DataFrame) -> DataFrame:
    return latest_versions(client_vector, "client", "clusters")


def latest_markov(markov: DataFrame) -> DataFrame:
    """(cluster, value, update_date): the current row of each source cluster."""
    return latest_versions(markov, "cluster", "value")


def markov_entries(markov: DataFrame) -> DataFrame:
    """The current transition matrix as (src, dst, p, update_date), p as stored."""
    current = latest_markov(markov)
    return current.select(F.col("cluster").alias("src"), F.explode("value").alias("dst", "p"),
                          "update_date")


def markov_row_sums(markov: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    current = latest_markov(markov)
    weights = F.map_values("value")
    in_range = F.forall(weights, lambda w: (w >= 0) & (w <= 1))
    return current.select(
        "cluster",
        F.size("value").cast("int").alias("entries"),
        weight_sum(F.col("value")).alias("total"),
        (in_range & (F.abs(weight_sum(F.col("value")) - 1) <= tolerance)).alias("valid"))


def model_version_ties(df: DataFrame, model: str, key: str, map_col: str) -> DataFrame:
    """Keys whose newest update_date holds two or more different maps."""
    rows = df.where(F.col(key).isNotNull() & F.col("update_date").isNotNull())
    newest = rows.groupBy(key).agg(F.max("update_date").alias("update_date"))
    at_newest = rows.join(newest, [key, "update_date"], "left_semi")
    return (at_newest.select(key, "update_date", sorted_entries(F.col(map_col)).alias("entries"))
            .groupBy(key, "update_date")
            .agg(F.countDistinct("entries").alias("versions"))
            .where(F.col("versions") >= 2)
            .select(F.lit(model).alias("model"), F.col(key).cast("string").alias("key"),
                    "update_date", "versions"))


def _distinct_versions(df: DataFrame, key: str, map_col: str) -> DataFrame:
    return (df.where(F.col(key).isNotNull() & F.col("update_date").isNotNull())
            .select(key, "update_date", sorted_entries(F.col(map_col)).alias("entries"))
            .dropDuplicates([key, "update_date", "entries"])
            .withColumn("m", F.map_from_entries("entries")))


def client_vector_drift(client_vector: DataFrame) -> DataFrame:
    """Distance moved by each client vector from one version to the next.

    Versions are numbered through their global position in (client,
    update_date, entries) order, so a client with very many versions is
    spread over many partitions rather than sorted in one task.
    """
    versions = _distinct_versions(client_vector, "client", "clusters")
    placed = global_positions(versions, ["client", "update_date", "entries"], ["m"])
    first = placed.groupBy("client").agg(F.min("_g").alias("_first"))
    following = placed.select((F.col("_g") - 1).alias("_g"), F.col("client").alias("_next_client"),
                              F.col("update_date").alias("_next_date"), F.col("m").alias("_next_m"))
    steps = (placed.join(following, "_g").where(F.col("client") == F.col("_next_client"))
             .join(first, "client"))
    return steps.select(
        "client", F.col("_next_date").alias("update_date"), F.col("update_date").alias("previous_date"),
        sparse_distance(F.col("_next_m"), F.col("m")).alias("drift"),
        (F.col("_g") - F.col("_first") + 2).cast("int").alias("version"))


def service_vector_drift(service_vector: DataFrame) -> DataFrame:
    """Versions of each service and the distance from its oldest to its current map."""
    versions = _distinct_versions(service_vector, "service", "clusters")
    order = F.struct("update_date", "entries")
    summary = versions.groupBy("service").agg(
        F.count("*").alias("versions"),
        F.min_by("m", order).alias("oldest"),
        F.max_by("m", order).alias("current"))
    return summary.select("service", "versions",
                          sparse_distance(F.col("oldest"), F.col("current")).alias("drift"))


def start_events(history: DataFrame) -> DataFrame:
    """Exact START rows with client, service and update_time set."""
    return history.where((F.col("update_type") == START) & F.col("client").isNotNull()
                         & F.col("service").isNotNull() & F.col("update_time").isNotNull())


def history_vector_join(history: DataFrame, current_service_vectors: DataFrame) -> DataFrame:
    """Every START event with the current vector of its service (inner join)."""
    return (start_events(history).select("client", "service", "update_time")
            .join(current_service_vectors.select("service", "clusters"), "service", "inner")
            .select("client", "service", "update_time", "clusters"))


def last_started_services(history: DataFrame, services_with_vector: DataFrame) -> DataFrame:
    """(client, service, update_time) of each client's newest START on a service
    in ``services_with_vector``, ties to the smallest service id.

    Starts are first reduced to one row per (client, service), then to one row
    per client with ``min_by``; both are aggregates, so a client with a very
    long history is combined map-side instead of sorted in one task.
    """
    starts = (start_events(history)
              .join(services_with_vector.select("service"), "service", "left_semi")
              .groupBy("client", "service").agg(F.max("update_time").alias("update_time")))
    newest_first = F.struct((-F.unix_micros("update_time")).alias("t"), F.col("service").alias("s"))
    picked = starts.groupBy("client").agg(
        F.min_by(F.struct("service", "update_time"), newest_first).alias("last"))
    return picked.select("client", "last.service", "last.update_time")


def last_started_service_vector(history: DataFrame, current_service_vectors: DataFrame) -> DataFrame:
    last = last_started_services(history, current_service_vectors)
    return (last.join(current_service_vectors.select("service", "clusters"), "service", "inner")
            .select("client", "service", "update_time", "clusters"))
