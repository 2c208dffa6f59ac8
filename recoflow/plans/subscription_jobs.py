"""Jobs over the subscription log: event filters, pair state and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from recoflow.operators import subscriptions as subs
from recoflow.sources.tables import read_table

# The moment the as-of report looks back to.
AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

USABLE_EVENTS_SQL = """
  SELECT * FROM history
  WHERE update_type IN ('START', 'END') AND client IS NOT NULL
    AND service IS NOT NULL AND update_time IS NOT NULL
"""

PAIR_STATE_SQL = f"""
  SELECT client, service,
         max(CASE WHEN update_type = 'START' THEN update_time END) AS last_start,
         max(CASE WHEN update_type = 'END' THEN update_time END) AS last_end
  FROM ({USABLE_EVENTS_SQL}) GROUP BY client, service
"""

ACTIVE_PAIRS_SQL = f"""
  SELECT client, service, last_start AS start_time FROM ({PAIR_STATE_SQL})
  WHERE last_start IS NOT NULL AND (last_end IS NULL OR last_start >= last_end)
"""

FILTER_START_END_EVENTS_SQL = "SELECT * FROM history WHERE update_type IN ('START', 'END')"

LATEST_EVENT_TIMES_SQL = f"""
  SELECT client, service, update_type, max(update_time) AS last_time
  FROM ({USABLE_EVENTS_SQL}) GROUP BY client, service, update_type
"""

START_END_OUTER_JOIN_SQL = f"""
  SELECT client, service, last_start AS start_time, last_end AS end_time
  FROM ({PAIR_STATE_SQL}) WHERE last_start IS NOT NULL
"""

CLOSED_SUBSCRIPTIONS_SQL = f"""
  SELECT client, service, last_start AS start_time, last_end AS end_time
  FROM ({PAIR_STATE_SQL}) WHERE last_start IS NOT NULL AND last_end > last_start
"""

END_ONLY_PAIRS_SQL = f"""
  SELECT client, service, max(update_time) AS end_time, count(*) AS ends
  FROM ({USABLE_EVENTS_SQL}) GROUP BY client, service
  HAVING count(*) FILTER (WHERE update_type = 'START') = 0
"""

ACTIVE_AS_OF_SQL = f"""
  SELECT client, service, last_start AS start_time FROM (
    SELECT client, service,
           max(CASE WHEN update_type = 'START' THEN update_time END) AS last_start,
           max(CASE WHEN update_type = 'END' THEN update_time END) AS last_end
    FROM ({USABLE_EVENTS_SQL}) WHERE update_time <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
    GROUP BY client, service)
  WHERE last_start IS NOT NULL AND (last_end IS NULL OR last_start >= last_end)
"""

SERVICE_CLIENT_SETS_SQL = f"""
  SELECT s.id AS service, coalesce(list_sort(list(a.client) FILTER (WHERE a.client IS NOT NULL)), [])
         AS clients,
         count(a.client) AS n_clients
  FROM service s LEFT JOIN ({ACTIVE_PAIRS_SQL}) a ON a.service = s.id
  GROUP BY s.id
"""

CLIENT_SERVICE_SETS_SQL = f"""
  SELECT a.client, list_sort(list(a.service)) AS services, count(*) AS n_services
  FROM ({ACTIVE_PAIRS_SQL}) a JOIN service s ON a.service = s.id
  GROUP BY a.client
"""

ACTIVE_CLIENTS_PER_SERVICE_SQL = f"""
  SELECT s.id AS service, s.code, count(a.client) AS active_clients
  FROM service s LEFT JOIN ({ACTIVE_PAIRS_SQL}) a ON a.service = s.id
  GROUP BY s.id, s.code
"""

SERVICES_WITHOUT_CLIENTS_SQL = f"""
  SELECT s.id AS service, s.code,
         (SELECT max(h.update_time) FROM history h WHERE h.service = s.id) AS last_event
  FROM service s
  WHERE s.id NOT IN (SELECT service FROM ({ACTIVE_PAIRS_SQL}))
"""

DAILY_ACTIVE_SUBSCRIPTIONS_SQL = f"""
  WITH ev AS ({USABLE_EVENTS_SQL}),
  days AS (
    SELECT unnest(generate_series(min(CAST(update_time AS DATE)), max(CAST(update_time AS DATE)),
                                  INTERVAL 1 DAY))::DATE AS day FROM ev),
  pairs AS (SELECT DISTINCT client, service FROM ev)
  SELECT d.day, count(st.client) AS active_pairs
  FROM days d LEFT JOIN (
    SELECT d2.day, ev.client, ev.service,
           max(CASE WHEN update_type = 'START' THEN update_time END) AS ls,
           max(CASE WHEN update_type = 'END' THEN update_time END) AS le
    FROM days d2 JOIN ev ON CAST(ev.update_time AS DATE) <= d2.day
    GROUP BY d2.day, ev.client, ev.service) st
    ON st.day = d.day AND st.ls IS NOT NULL AND (st.le IS NULL OR st.ls >= st.le)
  GROUP BY d.day
"""


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "history")


def _service(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "service")


def filter_start_end_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row whose type is exactly START or END, other columns unchecked."""
    return subs.start_end_events(_history(spark, tables_dir))


def latest_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest START and latest END time of each client-service pair."""
    return subs.latest_event_times(_history(spark, tables_dir))


def start_end_outer_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair with a START, with its latest START and latest END (or null)."""
    return subs.start_end_outer_join(_history(spark, tables_dir))


def active_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs subscribed now: latest START not followed by a later END."""
    return subs.active_subscriptions(_history(spark, tables_dir))


def active_subscriptions_as_of(spark: SparkSession, tables_dir: str,
                               as_of: dt.datetime = AS_OF) -> DataFrame:
    """Pairs that were subscribed at ``as_of``, judged by event time."""
    return subs.active_subscriptions(_history(spark, tables_dir), as_of)


def closed_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose latest END is after their latest START."""
    return subs.closed_subscriptions(_history(spark, tables_dir))


def end_only_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs with END events and no START."""
    return subs.end_only_pairs(_history(spark, tables_dir))


def service_client_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog service with the sorted set of its active clients."""
    history, service = _history(spark, tables_dir), _service(spark, tables_dir)
    return subs.service_client_sets(subs.active_subscriptions(history).select("client", "service"), service)


def client_service_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client with the sorted set of its active catalog services."""
    history, service = _history(spark, tables_dir), _service(spark, tables_dir)
    return subs.client_service_sets(subs.active_catalog_pairs(history, service))


def active_clients_per_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of active clients of every catalog service, with its code."""
    history, service = _history(spark, tables_dir), _service(spark, tables_dir)
    return subs.active_clients_per_service(subs.active_catalog_pairs(history, service), service)


def approx_active_clients_per_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated active clients of every catalog service, from a sample of clients where there are many."""
    return subs.approx_active_clients_per_service(_history(spark, tables_dir), _service(spark, tables_dir))


def services_without_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog services with no active client and the time of their latest event."""
    history, service = _history(spark, tables_dir), _service(spark, tables_dir)
    return subs.services_without_clients(history, subs.active_subscriptions(history), service)


def daily_active_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active pairs at the end of each day of the log's span."""
    return subs.daily_active_pairs(_history(spark, tables_dir))


MONTHLY_SERVICE_ACTIVITY_SQL = f"""
  SELECT e.service, CAST(date_trunc('month', e.update_time) AS DATE) AS month,
         count(*) FILTER (WHERE e.update_type = 'START') AS starts,
         count(*) FILTER (WHERE e.update_type = 'END') AS ends,
         count(DISTINCT e.client) FILTER (WHERE e.update_type = 'START') AS starting_clients
  FROM ({USABLE_EVENTS_SQL}) e JOIN service s ON s.id = e.service
  GROUP BY 1, 2
"""


def monthly_service_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starts, ends and distinct starting clients of each catalog service per month."""
    return subs.monthly_service_activity(_history(spark, tables_dir), _service(spark, tables_dir))


SUBSCRIPTION_PERIODS_SQL = f"""
  WITH e AS (SELECT DISTINCT client, service, update_time, update_type = 'START' AS opens FROM ({USABLE_EVENTS_SQL})),
  p AS (SELECT *, lag(opens, 1, false) OVER (PARTITION BY client, service ORDER BY update_time, opens) AS was_open
        FROM e),
  c AS (SELECT *, lead(update_time) OVER (PARTITION BY client, service ORDER BY update_time, opens) AS end_time
        FROM p WHERE opens <> was_open)
  SELECT client, service, update_time AS start_time, end_time FROM c WHERE opens
"""

SERVICE_RETENTION_SQL = f"""
  WITH p AS ({SUBSCRIPTION_PERIODS_SQL}), n AS (SELECT max(update_time) AS latest FROM ({USABLE_EVENTS_SQL})),
  r AS (SELECT s.id AS service, d.days, count(start_time) AS periods,
               count(start_time) FILTER (WHERE end_time IS NULL OR end_time - start_time >= to_days(d.days)) AS kept
        FROM service s CROSS JOIN (VALUES (30), (90), (180), (365)) d(days) CROSS JOIN n
        LEFT JOIN p ON p.service = s.id AND latest - start_time >= to_days(d.days)
        GROUP BY 1, 2)
  SELECT *, kept / nullif(periods, 0) AS retention FROM r
"""


def subscription_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start and end of every period in which a client was subscribed to a service."""
    return subs.subscription_periods(_history(spark, tables_dir))


def service_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each catalog service's subscriptions that lasted 30, 90, 180 and 365 days."""
    return subs.service_retention(_history(spark, tables_dir), _service(spark, tables_dir))
