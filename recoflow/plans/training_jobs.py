"""Training jobs: service clusters, the model tables built from them, and the
whole flow from log to recommendations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoflow.operators import training as tr
from recoflow.operators.backtest import evaluate_lists
from recoflow.operators.recommend import recommend_lists, score_all, top_k
from recoflow.operators.similarity import service_sizes, shared_clients
from recoflow.operators.snapshots import last_started_services, start_events
from recoflow.operators.subscriptions import active_catalog_pairs, in_catalog
from recoflow.operators.tables import materialize
from recoflow.operators.tuning import tune_clustering
from recoflow.session import work_dir
from recoflow.sources.sinks import read_model_table, write_model_version
from recoflow.sources.tables import read_table

# The moment the membership comparison trains its "before" model at.
MEMBERSHIP_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _log(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "history"), read_table(spark, tables_dir, "service")


def _run_time() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def train_service_clusters(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           run_time: dt.datetime | None = None, eps: float = tr.SERVICE_EPS,
                           min_samples: int = tr.SERVICE_MIN_SAMPLES) -> DataFrame:
    """Label every catalog service by DBSCAN over shared active clients and
    write the labels as a new version dated ``run_time``."""
    out_dir = out_dir or work_dir(spark, "train_service_clusters")
    run_time = run_time or _run_time()
    history, service = _log(spark, tables_dir)
    labels, _, _ = tr.train_service_clusters(history, service, eps, min_samples)
    write_model_version(labels.withColumn("update_date", F.lit(run_time)), out_dir, "labels", run_time)
    return (read_model_table(spark, out_dir, "labels")
            .where(F.col("update_date") == F.lit(run_time)).select("service", "cluster"))


def service_cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and make-up of every service cluster."""
    history, service = _log(spark, tables_dir)
    labels, status, active = tr.train_service_clusters(history, service)
    return tr.cluster_summary(labels, status, active)


def cluster_membership_changes(spark: SparkSession, tables_dir: str,
                               cutoff: dt.datetime = MEMBERSHIP_CUTOFF) -> DataFrame:
    """Labels trained on the log up to ``cutoff`` next to labels trained on all of it."""
    history, service = _log(spark, tables_dir)
    before, _, _ = tr.train_service_clusters(history, service, as_of=cutoff)
    after, _, _ = tr.train_service_clusters(history, service)
    return (before.withColumnRenamed("cluster", "before")
            .join(after.withColumnRenamed("cluster", "after"), "service")
            .withColumn("changed", F.col("before") != F.col("after")))


def _trained(spark: SparkSession, tables_dir: str):
    history, service = _log(spark, tables_dir)
    labels, _, active = tr.train_service_clusters(history, service)
    client_rows = materialize(tr.build_client_vectors(active, labels))
    return history, service, labels, active, client_rows


def build_client_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's share of active catalog services per trained cluster."""
    return _trained(spark, tables_dir)[4]


def build_service_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog service's mean client vector over its active clients."""
    _, _, labels, active, client_rows = _trained(spark, tables_dir)
    return tr.build_service_vectors(active, client_rows, labels)


def build_markov(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster transition probabilities from consecutive starts of each client."""
    history, service = _log(spark, tables_dir)
    labels, _, _ = tr.train_service_clusters(history, service)
    return tr.build_markov(history, service, labels)


def start_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often clients start one service right after another."""
    return tr.start_transitions(read_table(spark, tables_dir, "history"))


def model_tables(history: DataFrame, service: DataFrame, eps: float = tr.SERVICE_EPS,
                 min_samples: int = tr.SERVICE_MIN_SAMPLES):
    """Labels and the three model tables as rows, all from one training run."""
    return _tables_and_active(history, service, eps, min_samples)[0]


def _tables_and_active(history: DataFrame, service: DataFrame, eps: float, min_samples: int):
    """The result of ``model_tables``, and the active catalog pairs it was trained on."""
    labels, _, active = tr.train_service_clusters(history, service, eps, min_samples)
    client_rows = materialize(tr.build_client_vectors(active, labels))
    service_rows = materialize(tr.build_service_vectors(active, client_rows, labels))
    markov_rows = materialize(tr.build_markov(history, service, labels))
    return (labels, client_rows, service_rows, markov_rows), active


def publish_model_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           run_time: dt.datetime | None = None) -> DataFrame:
    """Train, then append labels, client vectors, service vectors and the Markov
    matrix, all dated ``run_time``; publishing the same date again keeps the
    committed version and adds no rows.

    Returns one row per written entry: (target, key, cluster, weight, update_date).
    """
    out_dir = out_dir or work_dir(spark, "publish_model_snapshot")
    run_time = run_time or _run_time()
    history, service = _log(spark, tables_dir)
    labels, client_rows, service_rows, markov_rows = model_tables(history, service)
    stamp = F.lit(run_time).alias("update_date")
    write_model_version(labels.select("service", "cluster", stamp), out_dir, "labels", run_time)
    write_model_version(tr.to_maps(client_rows, "client", "clusters").select("client", "clusters", stamp),
                        out_dir, "client_vector", run_time)
    write_model_version(tr.to_maps(service_rows, "service", "clusters").select("service", "clusters", stamp),
                        out_dir, "service_vector", run_time)
    write_model_version(tr.to_maps(markov_rows.select("src", F.col("dst").alias("cluster"),
                                                      F.col("p").alias("weight")), "src", "value")
                        .select(F.col("src").alias("cluster"), "value", stamp),
                        out_dir, "markov", run_time)
    return published_entries(spark, out_dir, run_time)


def published_entries(spark: SparkSession, model_dir: str, run_time: dt.datetime) -> DataFrame:
    """The entries of one published model version, as (target, key, cluster, weight, update_date)."""
    at = F.col("update_date") == F.lit(run_time)
    labels = read_model_table(spark, model_dir, "labels").where(at).select(
        F.lit("label").alias("target"), F.col("service").alias("key"), "cluster",
        F.lit(1.0).alias("weight"), "update_date")

    def entries(table: str, key: str, map_col: str) -> DataFrame:
        df = read_model_table(spark, model_dir, table).where(at)
        return df.select(F.lit(table).alias("target"), F.col(key).cast("string").alias("key"),
                         F.explode(map_col).alias("cluster", "weight"), "update_date")

    return (labels.unionByName(entries("client_vector", "client", "clusters"))
            .unionByName(entries("service_vector", "service", "clusters"))
            .unionByName(entries("markov", "cluster", "value"))
            .where(F.col("weight") > 0))


def retrain_and_recommend(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """From the log to fresh model tables to top-k lists for every client, in one job."""
    history, service = _log(spark, tables_dir)
    _, client_rows, service_rows, markov_rows = model_tables(history, service)
    clients = tr.to_maps(client_rows, "client", "clusters")
    services = materialize(tr.to_maps(service_rows, "service", "clusters"))
    last = materialize(last_started_services(history, services))
    return recommend_lists(clients, services, markov_rows.select("src", "dst", "p"), last, k)


START_TRANSITIONS_SQL = """
  WITH starts AS (
    SELECT DISTINCT client, service, update_time FROM history
    WHERE update_type = 'START' AND client IS NOT NULL AND service IS NOT NULL AND update_time IS NOT NULL),
  moves AS (
    SELECT client, service AS from_service,
           lead(service) OVER (PARTITION BY client ORDER BY update_time, service) AS to_service
    FROM starts)
  SELECT from_service, to_service, count(*) AS moves, count(DISTINCT client) AS clients
  FROM moves WHERE to_service IS NOT NULL GROUP BY 1, 2
"""


def tune_service_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clusters, core and noise services the training would give for a grid of its parameters."""
    history, service = _log(spark, tables_dir)
    active = materialize(active_catalog_pairs(history, service))
    return tune_clustering(materialize(service_sizes(active, service)), shared_clients(active))


# The moment up to which the backtest trains.
BACKTEST_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def backtest_recommender(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = BACKTEST_CUTOFF, k: int = 10,
                         eps: float = tr.SERVICE_EPS, min_samples: int = tr.SERVICE_MIN_SAMPLES) -> DataFrame:
    """Train on the log up to ``cutoff`` and compare the lists with what clients started afterwards.

    Judged are clients with an active catalog subscription at that moment who
    started a catalog service later. short: the services nearest to the client's
    Markov prediction; long: those nearest to its own vector; popular: those
    with most active clients, the same for everyone.
    """
    history, service = _log(spark, tables_dir)
    before = history.where(F.col("update_time") <= F.lit(cutoff))
    (_, client_rows, service_rows, markov_rows), active = _tables_and_active(before, service, eps, min_samples)
    later = materialize(in_catalog(start_events(history), service).where(F.col("update_time") > F.lit(cutoff))
                        .select("client", "service").distinct().join(active.select("client").distinct(), "client", "left_semi"))
    judged = materialize(later.select("client").distinct())
    services = materialize(tr.to_maps(service_rows, "service", "clusters"))
    clients = tr.to_maps(client_rows.join(judged, "client", "left_semi"), "client", "clusters")
    last = last_started_services(before.join(judged, "client", "left_semi"), services)
    popular = (service_sizes(active, service).orderBy(F.desc("n"), "service").limit(k)
               .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), "service"))).select("service", "rank"))
    return evaluate_lists({
        "short": recommend_lists(clients.limit(0), services, markov_rows.select("src", "dst", "p"), materialize(last), k),
        "long": top_k(score_all(clients, "client", services), "client", k),
        "popular": popular,
    }, later)
