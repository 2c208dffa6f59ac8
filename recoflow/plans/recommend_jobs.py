"""Recommendation jobs: scores, ranked lists, JSON documents and request serving."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.functions.text import allow_repeated_fields, request_client
from recoflow.operators import recommend as rec
from recoflow.operators import snapshots
from recoflow.operators.audiences import nearest_clients
from recoflow.operators.subscriptions import active_subscriptions, in_catalog
from recoflow.operators.tables import materialize
from recoflow.session import work_dir
from recoflow.sources.sinks import write_table
from recoflow.sources.tables import read_table

# Cut-off of the offline hit-rate check.
HIT_RATE_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
TOP_K = 10


def _model(spark: SparkSession, tables_dir: str, history: DataFrame | None = None):
    """Current service and client vectors, Markov entries and last started services."""
    services = snapshots.latest_service_vectors(read_table(spark, tables_dir, "service_vector"))
    clients = snapshots.latest_client_vectors(read_table(spark, tables_dir, "client_vector"))
    entries = snapshots.markov_entries(read_table(spark, tables_dir, "markov"))
    history = history if history is not None else read_table(spark, tables_dir, "history")
    last = snapshots.last_started_services(history, services)
    return services, clients, entries, last


def recommend_long_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from every client's current vector to every service vector."""
    services, clients, _, _ = _model(spark, tables_dir)
    return rec.long_term_scores(clients, services)


def recommend_short_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from every client's Markov prediction to every service vector."""
    services, _, entries, last = _model(spark, tables_dir)
    return rec.short_term_scores(last, services, entries)


def merge_scores_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-term and short-term scores merged, the short-term rate winning."""
    services, clients, entries, last = _model(spark, tables_dir)
    return rec.merged_scores(clients, services, entries, materialize(last))


def recommend_all_clients(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """The k nearest services for every client: short-term prediction if it has a
    last started service with a vector, else its own vector."""
    services, clients, entries, last = _model(spark, tables_dir)
    return rec.recommend_lists(clients, services, entries, materialize(last), k)


def recommendation_json_documents(spark: SparkSession, tables_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Every client's ranked list as ``{"result": [...]}``, written one per line."""
    out_dir = out_dir or work_dir(spark, "recommendation_json_documents")
    docs = rec.result_documents(recommend_all_clients(spark, tables_dir))
    docs.write.mode("errorifexists").json(f"{out_dir}/documents")
    return spark.read.schema("client string, document string").json(f"{out_dir}/documents")


def recommendation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each service is recommended, ranked first, and its mean rank."""
    services, clients, entries, last = _model(spark, tables_dir)
    return rec.coverage(rec.recommend_lists(clients, services, entries, materialize(last)), services)


def recommendation_hit_rate(spark: SparkSession, tables_dir: str,
                            cutoff: dt.datetime = HIT_RATE_CUTOFF) -> DataFrame:
    """Whether clients later started a service from their list at the cut-off."""
    history = read_table(spark, tables_dir, "history")
    before = history.where(F.col("update_time") <= F.lit(cutoff))
    services, clients, entries, last = _model(spark, tables_dir, before)
    lists = materialize(rec.recommend_lists(clients, services, entries, materialize(last)))
    later = snapshots.start_events(history).where(F.col("update_time") > F.lit(cutoff))
    return rec.hit_rate(lists, later)


def parsed_requests(requests: DataFrame) -> DataFrame:
    allow_repeated_fields(requests.sparkSession)
    client, status = request_client(F.col("body"))
    return requests.select("request_id", client.alias("client"), status.alias("status"), "received_at")


def parse_recommendation_requests(spark: SparkSession, tables_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Client id and status of every request; requests without an id are quarantined."""
    out_dir = out_dir or work_dir(spark, "parse_recommendation_requests")
    parsed = parsed_requests(read_table(spark, tables_dir, "requests"))
    raw = read_table(spark, tables_dir, "requests")
    write_table(raw.join(parsed.where(F.col("status") != "ok").select("request_id", "status"), "request_id"),
                f"{out_dir}/quarantine")
    return parsed.select("request_id", "client", "status")


def requests_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per client with the first and last arrival."""
    parsed = parsed_requests(read_table(spark, tables_dir, "requests")).where(F.col("status") == "ok")
    return parsed.groupBy("client").agg(F.count("*").alias("requests"),
                                        F.min("received_at").alias("first_at"),
                                        F.max("received_at").alias("last_at"))


def _requested_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (parsed_requests(read_table(spark, tables_dir, "requests"))
            .where(F.col("status") == "ok").select("client").distinct())


def requested_client_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model inputs restricted to requested clients: vector and last started service."""
    requested = _requested_clients(spark, tables_dir)
    history = read_table(spark, tables_dir, "history").join(requested, "client", "left_semi")
    client_vector = read_table(spark, tables_dir, "client_vector").join(requested, "client", "left_semi")
    clients = snapshots.latest_client_vectors(client_vector)
    with_vector = read_table(spark, tables_dir, "service_vector").select("service").distinct()
    last = snapshots.last_started_services(history, with_vector)
    return (requested.join(clients.select("client", "clusters"), "client", "left")
            .join(last.select("client", F.col("service").alias("last_service")), "client", "left")
            .select("client", "clusters", "last_service"))


def cold_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients seen in the log or in requests that can get no recommendation."""
    history = read_table(spark, tables_dir, "history")
    seen_log = history.where(F.col("client").isNotNull()).select("client").distinct()
    seen_req = _requested_clients(spark, tables_dir)
    candidates = (seen_log.withColumn("in_history", F.lit(True))
                  .join(seen_req.withColumn("in_requests", F.lit(True)), "client", "full")
                  .select("client", F.coalesce("in_history", F.lit(False)).alias("in_history"),
                          F.coalesce("in_requests", F.lit(False)).alias("in_requests")))
    with_vector = read_table(spark, tables_dir, "client_vector").select("client").distinct()
    services = read_table(spark, tables_dir, "service_vector").select("service").distinct()
    warm_starts = (history.where((F.col("update_type") == "START") & F.col("update_time").isNotNull()
                                 & F.col("client").isNotNull())
                   .join(services, "service", "left_semi").select("client").distinct())
    return (candidates.join(with_vector, "client", "left_anti")
            .join(warm_starts, "client", "left_anti"))


def serve_recommendation_requests(spark: SparkSession, tables_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """One JSON response per valid request; invalid requests are quarantined with the reason.

    Lists are built once per distinct requested client and joined back to
    the requests, so a client asking many times costs one list.
    """
    out_dir = out_dir or work_dir(spark, "serve_recommendation_requests")
    requests = read_table(spark, tables_dir, "requests")
    parsed = parsed_requests(requests)
    write_table(requests.join(parsed.where(F.col("status") != "ok").select("request_id", "status"),
                              "request_id"), f"{out_dir}/quarantine")
    valid = materialize(parsed.where(F.col("status") == "ok").select("request_id", "client"))
    responses = respond(valid, lists_for_clients(spark, tables_dir, valid.select("client").distinct()))
    responses.write.mode("errorifexists").json(f"{out_dir}/responses")
    return spark.read.schema("request_id bigint, client string, response string").json(f"{out_dir}/responses")


def lists_for_clients(spark: SparkSession, tables_dir: str, wanted: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ranked lists of the clients in ``wanted`` (column ``client``) only.

    The log and the client vectors are cut to those clients before the
    newest versions, last starts and scores are computed, so the work grows
    with the requested clients, not with every client.
    """
    history = read_table(spark, tables_dir, "history").join(wanted, "client", "left_semi")
    client_vector = read_table(spark, tables_dir, "client_vector").join(wanted, "client", "left_semi")
    services = snapshots.latest_service_vectors(read_table(spark, tables_dir, "service_vector"))
    clients = snapshots.latest_client_vectors(client_vector)
    entries = snapshots.markov_entries(read_table(spark, tables_dir, "markov"))
    last = snapshots.last_started_services(history, services)
    return rec.recommend_lists(clients, services, entries, last, k)


def respond(valid_requests: DataFrame, lists: DataFrame) -> DataFrame:
    """(request_id, client, response) for requests with a client id."""
    docs = rec.result_documents(lists.join(valid_requests.select("client").distinct(), "client", "left_semi"))
    return (valid_requests.join(docs, "client", "left")
            .select("request_id", "client",
                    F.coalesce(F.col("document"), F.lit(rec.EMPTY_RESULT)).alias("response")))


def _scores_sql(history: str = "history") -> str:
    from recoflow.plans.model_jobs import (LAST_STARTED_SERVICE_VECTOR_SQL, LATEST_CLIENT_VECTORS_SQL,
                                           LATEST_MARKOV_ROWS_SQL, LATEST_SERVICE_VECTORS_SQL)
    return f"""
  sv AS ({LATEST_SERVICE_VECTORS_SQL}),
  cv AS ({LATEST_CLIENT_VECTORS_SQL}),
  mk AS ({LATEST_MARKOV_ROWS_SQL}),
  last AS (SELECT client, service FROM ({LAST_STARTED_SERVICE_VECTOR_SQL.replace("FROM history h", f"FROM {history} h")})),
  svrows AS (SELECT service, e.key AS k, e.value AS w
             FROM (SELECT service, unnest(map_entries(clusters)) AS e FROM sv)),
  svnorm AS (SELECT sv.service, coalesce(sum(r.w * r.w), 0) AS nn
             FROM sv LEFT JOIN svrows r USING (service) GROUP BY sv.service),
  pred AS (SELECT l.client, m.dst AS k, sum(r.w * m.p) AS w
           FROM last l JOIN svrows r ON r.service = l.service JOIN mk m ON m.src = r.k
           GROUP BY l.client, m.dst),
  cvrows AS (SELECT client, e.key AS k, e.value AS w
             FROM (SELECT client, unnest(map_entries(clusters)) AS e FROM cv)),
  long_t AS (SELECT cv.client, r.k, r.w FROM cv JOIN cvrows r USING (client)),
  short_scores AS (
    SELECT l.client, s.service,
           sqrt(greatest(0, coalesce((SELECT sum(w * w) FROM pred p WHERE p.client = l.client), 0) + s.nn
                - 2 * coalesce((SELECT sum(p.w * r.w) FROM pred p JOIN svrows r ON r.k = p.k
                                WHERE p.client = l.client AND r.service = s.service), 0))) AS rate
    FROM last l CROSS JOIN svnorm s),
  long_scores AS (
    SELECT c.client, s.service,
           sqrt(greatest(0, coalesce((SELECT sum(w * w) FROM long_t t WHERE t.client = c.client), 0) + s.nn
                - 2 * coalesce((SELECT sum(t.w * r.w) FROM long_t t JOIN svrows r ON r.k = t.k
                                WHERE t.client = c.client AND r.service = s.service), 0))) AS rate
    FROM cv c CROSS JOIN svnorm s)
"""


RECOMMEND_LONG_TERM_SQL = f"WITH {_scores_sql()} SELECT client, service, rate FROM long_scores"

RECOMMEND_SHORT_TERM_SQL = f"WITH {_scores_sql()} SELECT client, service, rate FROM short_scores"

MERGE_SCORES_OVERRIDE_SQL = f"""
  WITH {_scores_sql()}
  SELECT client, service, rate, 'short' AS source FROM short_scores
  UNION ALL
  SELECT client, service, rate, 'long' AS source FROM long_scores
  WHERE client NOT IN (SELECT client FROM last)
"""

RECOMMEND_ALL_CLIENTS_SQL = f"""
  WITH {_scores_sql()},
  merged AS (SELECT client, service, rate FROM short_scores
             UNION ALL
             SELECT client, service, rate FROM long_scores WHERE client NOT IN (SELECT client FROM last))
  SELECT client, CAST(rank AS INTEGER) AS rank, service, rate FROM (
    SELECT *, row_number() OVER (PARTITION BY client ORDER BY round(rate, 6), service) AS rank FROM merged)
  WHERE rank <= 10
"""

RECOMMENDATION_COVERAGE_SQL = f"""
  WITH lists AS ({RECOMMEND_ALL_CLIENTS_SQL}),
  service_vector_current AS (SELECT DISTINCT service FROM service_vector WHERE update_date IS NOT NULL)
  SELECT s.service, count(l.client) AS clients, count(l.client) FILTER (WHERE l.rank = 1) AS top1,
         avg(l.rank) AS mean_rank
  FROM service_vector_current s LEFT JOIN lists l USING (service)
  GROUP BY s.service
"""


def approx_recommend(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    """Top-k lists like ``recommend_all_clients``, searching an inverted-file
    index of the service vectors instead of scoring every service."""
    services, clients, entries, last = _model(spark, tables_dir)
    return rec.approximate_recommend_lists(clients, services, entries, last, k)


PARSE_RECOMMENDATION_REQUESTS_SQL = """
  SELECT request_id, received_at,
         CASE WHEN body IS NULL OR NOT json_valid(body) THEN NULL
              WHEN json_type(body) <> 'OBJECT' THEN NULL
              WHEN json_type(body, '$.user_id') = 'VARCHAR' THEN json_extract_string(body, '$.user_id')
         END AS client,
         CASE WHEN body IS NULL THEN 'null_body'
              WHEN NOT json_valid(body) THEN 'malformed'
              WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
              WHEN json_type(body, '$.user_id') IS NULL THEN 'missing'
              WHEN json_type(body, '$.user_id') <> 'VARCHAR' THEN 'not_string'
              ELSE 'ok' END AS status
  FROM requests
"""

REQUESTS_PER_CLIENT_SQL = f"""
  SELECT client, count(*) AS requests, min(received_at) AS first_at, max(received_at) AS last_at
  FROM ({PARSE_RECOMMENDATION_REQUESTS_SQL}) WHERE status = 'ok' GROUP BY client
"""


def _profile_sql() -> str:
    from recoflow.plans.model_jobs import LATEST_CLIENT_VECTORS_SQL
    return f"""
  WITH requested AS (SELECT DISTINCT client FROM ({PARSE_RECOMMENDATION_REQUESTS_SQL}) WHERE status = 'ok'),
  cv AS ({LATEST_CLIENT_VECTORS_SQL}),
  last AS (
    SELECT client, service FROM (
      SELECT h.client, h.service,
             row_number() OVER (PARTITION BY h.client ORDER BY h.update_time DESC, h.service) AS rn
      FROM history h
      WHERE h.update_type = 'START' AND h.update_time IS NOT NULL AND h.client IS NOT NULL
        AND h.service IN (SELECT service FROM service_vector))
    WHERE rn = 1)
  SELECT r.client, cv.clusters, last.service AS last_service
  FROM requested r LEFT JOIN cv USING (client) LEFT JOIN last USING (client)
"""


REQUESTED_CLIENT_PROFILES_SQL = _profile_sql()

COLD_CLIENTS_SQL = f"""
  WITH seen_log AS (SELECT DISTINCT client FROM history WHERE client IS NOT NULL),
  seen_req AS (SELECT DISTINCT client FROM ({PARSE_RECOMMENDATION_REQUESTS_SQL}) WHERE status = 'ok'),
  candidates AS (
    SELECT coalesce(l.client, r.client) AS client, l.client IS NOT NULL AS in_history,
           r.client IS NOT NULL AS in_requests
    FROM seen_log l FULL JOIN seen_req r ON l.client = r.client)
  SELECT * FROM candidates c
  WHERE c.client NOT IN (SELECT client FROM client_vector)
    AND c.client NOT IN (SELECT client FROM history
                         WHERE update_type = 'START' AND update_time IS NOT NULL AND client IS NOT NULL
                           AND service IN (SELECT service FROM service_vector))
"""


RECOMMENDATION_HIT_RATE_SQL = f"""
  WITH history_before AS (
    SELECT * FROM history WHERE update_time <= TIMESTAMPTZ '2026-04-01 00:00:00+00'),
  {_scores_sql("history_before")},
  merged AS (SELECT client, service, rate FROM short_scores
             UNION ALL
             SELECT client, service, rate FROM long_scores WHERE client NOT IN (SELECT client FROM last)),
  lists AS (
    SELECT client, rank, service FROM (
      SELECT *, row_number() OVER (PARTITION BY client ORDER BY round(rate, 6), service) AS rank FROM merged)
    WHERE rank <= 10),
  later AS (
    SELECT DISTINCT client, service FROM history
    WHERE update_type = 'START' AND client IS NOT NULL AND service IS NOT NULL
      AND update_time > TIMESTAMPTZ '2026-04-01 00:00:00+00')
  SELECT l.client, count(*) AS later_starts, count(li.rank) AS hits, CAST(min(li.rank) AS INTEGER) AS best_rank
  FROM later l LEFT JOIN lists li USING (client, service)
  WHERE l.client IN (SELECT client FROM lists)
  GROUP BY l.client
"""


def campaign_audiences(spark: SparkSession, tables_dir: str, size: int = 100) -> DataFrame:
    """For every catalog service, the clients nearest to it among those not subscribed to it."""
    history, service = read_table(spark, tables_dir, "history"), read_table(spark, tables_dir, "service")
    services = in_catalog(snapshots.latest_service_vectors(read_table(spark, tables_dir, "service_vector")), service)
    clients = snapshots.latest_client_vectors(read_table(spark, tables_dir, "client_vector"))
    return nearest_clients(materialize(clients), materialize(services), active_subscriptions(history), size)


def _audiences_sql() -> str:
    from recoflow.plans.model_jobs import LATEST_CLIENT_VECTORS_SQL, LATEST_SERVICE_VECTORS_SQL
    from recoflow.plans.subscription_jobs import ACTIVE_PAIRS_SQL
    return f"""
  WITH weights AS (
    SELECT owner, id, e.key AS k, e.value AS w FROM (
      SELECT 's' AS owner, service AS id, unnest(map_entries(clusters)) AS e FROM ({LATEST_SERVICE_VECTORS_SQL})
      UNION ALL SELECT 'c', client, unnest(map_entries(clusters)) FROM ({LATEST_CLIENT_VECTORS_SQL}))),
  keys AS (SELECT DISTINCT k FROM weights),
  rates AS (
    SELECT s.service, c.client, round(sqrt(coalesce(sum((coalesce(a.w, 0) - coalesce(b.w, 0)) ** 2), 0)), 6) AS rate
    FROM ({LATEST_SERVICE_VECTORS_SQL}) s JOIN service ON service.id = s.service
    CROSS JOIN ({LATEST_CLIENT_VECTORS_SQL}) c CROSS JOIN keys
    LEFT JOIN weights a ON a.owner = 's' AND a.id = s.service AND a.k = keys.k
    LEFT JOIN weights b ON b.owner = 'c' AND b.id = c.client AND b.k = keys.k
    GROUP BY s.service, c.client)
  SELECT service, row_number() OVER (PARTITION BY service ORDER BY rate, client) AS rank, client, rate
  FROM rates WHERE (client, service) NOT IN (SELECT (client, service) FROM ({ACTIVE_PAIRS_SQL}))
  QUALIFY rank <= 100
"""


CAMPAIGN_AUDIENCES_SQL = _audiences_sql()
