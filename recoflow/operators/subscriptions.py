"""Active subscriptions from the START/END event log.

The state of a (client, service) pair is its latest START and latest END
time. One ``groupBy`` with two conditional ``max`` aggregates computes it;
the partial aggregate runs before the shuffle, and ``max`` is insensitive to
row order, repeated rows and late arrivals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recoflow.operators.sequences import with_previous
from recoflow.operators.tables import materialize

START = "START"
END = "END"
KEY = ["client", "service"]


def start_end_events(history: DataFrame) -> DataFrame:
    """Rows whose update_type is exactly START or END; nothing else is checked."""
    return history.where(F.col("update_type").isin(START, END))


def usable_events(history: DataFrame) -> DataFrame:
    """START/END rows with client, service, update_type and update_time all set."""
    return start_end_events(history).where(
        F.col("client").isNotNull() & F.col("service").isNotNull()
        & F.col("update_time").isNotNull())


def latest_event_times(history: DataFrame) -> DataFrame:
    """Latest time of each (client, service, update_type)."""
    return (usable_events(history)
            .groupBy("client", "service", "update_type")
            .agg(F.max("update_time").alias("last_time")))


def is_active(last_start: Column, last_end: Column) -> Column:
    """A pair is active if it has a START not before its latest END (a tie is active)."""
    return last_start.isNotNull() & (last_end.isNull() | (last_start >= last_end))


def pair_state(history: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """(client, service, last_start, last_end, active) for every pair with an event.

    With ``as_of``, only events with ``update_time <= as_of`` count, so the
    state is the one that held at that moment by event time.
    """
    events = usable_events(history)
    if as_of is not None:
        events = events.where(F.col("update_time") <= F.lit(as_of))
    state = events.groupBy(*KEY).agg(
        F.max(F.when(F.col("update_type") == START, F.col("update_time"))).alias("last_start"),
        F.max(F.when(F.col("update_type") == END, F.col("update_time"))).alias("last_end"))
    return state.withColumn("active", is_active(F.col("last_start"), F.col("last_end")))


def active_subscriptions(history: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """(client, service, start_time) of the pairs subscribed now (or at ``as_of``)."""
    return (pair_state(history, as_of)
            .where("active")
            .select("client", "service", F.col("last_start").alias("start_time")))


def start_end_outer_join(history: DataFrame) -> DataFrame:
    """Every pair with a START, its latest START and its latest END (or null)."""
    return (pair_state(history)
            .where(F.col("last_start").isNotNull())
            .select("client", "service", F.col("last_start").alias("start_time"),
                    F.col("last_end").alias("end_time")))


def closed_subscriptions(history: DataFrame) -> DataFrame:
    """Pairs whose latest END is strictly after their latest START."""
    return (pair_state(history)
            .where(F.col("last_start").isNotNull() & F.col("last_end").isNotNull()
                   & (F.col("last_end") > F.col("last_start")))
            .select("client", "service", F.col("last_start").alias("start_time"),
                    F.col("last_end").alias("end_time")))


def end_only_pairs(history: DataFrame) -> DataFrame:
    """Pairs with END events and no START, which the training join drops."""
    return (usable_events(history)
            .groupBy(*KEY)
            .agg(F.max(F.when(F.col("update_type") == END, F.col("update_time"))).alias("end_time"),
                 F.count(F.when(F.col("update_type") == END, True)).alias("ends"),
                 F.count(F.when(F.col("update_type") == START, True)).alias("starts"))
            .where(F.col("starts") == 0)
            .drop("starts"))


def catalog_ids(service: DataFrame) -> DataFrame:
    return service.select(F.col("id").alias("service")).where(F.col("service").isNotNull())


def in_catalog(df: DataFrame, service: DataFrame, column: str = "service") -> DataFrame:
    """Keep rows whose ``column`` equals a catalog id exactly."""
    ids = catalog_ids(service).withColumnRenamed("service", column)
    return df.join(ids, column, "left_semi")


def active_catalog_pairs(history: DataFrame, service: DataFrame,
                         as_of: dt.datetime | None = None) -> DataFrame:
    """Active (client, service) pairs restricted to catalog services."""
    return in_catalog(active_subscriptions(history, as_of).select(*KEY), service)


def service_client_sets(active_pairs: DataFrame, service: DataFrame) -> DataFrame:
    """Each catalog service with the sorted array of its active clients.

    The array holds every client of the service in one row, as the output
    requires; operators that scale with the data work on the pair rows.
    """
    sets = (active_pairs.groupBy("service")
            .agg(F.array_sort(F.collect_list("client")).alias("clients")))
    return (catalog_ids(service).join(sets, "service", "left")
            .select("service",
                    F.coalesce(F.col("clients"), F.array().cast("array<string>")).alias("clients"))
            .withColumn("n_clients", F.size("clients").cast("bigint")))


def client_service_sets(active_pairs: DataFrame) -> DataFrame:
    """Each client with the sorted array of its active catalog services.

    A client's array is bounded by the catalog, however many rows it has.
    """
    return (active_pairs.groupBy("client")
            .agg(F.array_sort(F.collect_list("service")).alias("services"))
            .withColumn("n_services", F.size("services").cast("bigint")))


def active_clients_per_service(active_pairs: DataFrame, service: DataFrame) -> DataFrame:
    counts = active_pairs.groupBy("service").agg(F.count("*").alias("active_clients"))
    return (service.select(F.col("id").alias("service"), "code")
            .where(F.col("service").isNotNull())
            .join(counts, "service", "left")
            .select("service", "code",
                    F.coalesce(F.col("active_clients"), F.lit(0)).cast("bigint").alias("active_clients")))


# Events of a service from which its clients are sampled, and active clients a sample must show to be trusted.
SAMPLED_EVENTS = 200_000
SAMPLED_CLIENTS = 5_000


def approx_active_clients_per_service(history: DataFrame, service: DataFrame, sampled_events: int = SAMPLED_EVENTS,
                                      sampled_clients: int = SAMPLED_CLIENTS) -> DataFrame:
    """(service, estimate): about how many active clients every catalog service has.

    Of a service with many events only those of a share of its clients are
    looked at, chosen by a hash of the client, so that about
    ``sampled_events`` remain before anything is grouped. With 5,000 active
    clients in the sample the standard error is at most 1.4 %. Services with fewer events, or too few active
    clients in their sample, are counted exactly.
    """
    events = in_catalog(usable_events(history).select("client", "service", "update_type", "update_time"), service)
    shares = materialize(events.groupBy("service").agg(
        F.greatest(F.lit(1), F.floor(F.count("*") / sampled_events)).cast("int").alias("one_in")))

    def counts(some: DataFrame) -> DataFrame:
        return (active_subscriptions(some).groupBy("service").agg(F.count("*").alias("n")))

    chosen = events.join(shares, "service").where(F.pmod(F.xxhash64("client"), F.col("one_in")) == 0)
    estimates = materialize(shares.join(counts(chosen), "service", "left").withColumn("n", F.coalesce("n", F.lit(0))))
    doubtful = estimates.where((F.col("one_in") > 1) & (F.col("n") < sampled_clients)).select("service")
    exact = counts(events.join(doubtful, "service", "left_semi")).withColumnRenamed("n", "exact")
    known = estimates.join(doubtful.withColumn("doubtful", F.lit(True)), "service", "left").join(exact, "service", "left")
    estimate = F.when(F.col("doubtful"), F.col("exact")).otherwise(F.col("n") * F.col("one_in"))
    return (catalog_ids(service).join(known.select("service", estimate.alias("estimate")), "service", "left")
            .select("service", F.coalesce("estimate", F.lit(0)).cast("long").alias("estimate")))


def services_without_clients(history: DataFrame, active_pairs: DataFrame,
                             service: DataFrame) -> DataFrame:
    """Catalog services with no active pair, with their latest event of any type."""
    last_event = (history.where(F.col("service").isNotNull() & F.col("update_time").isNotNull())
                  .groupBy("service").agg(F.max("update_time").alias("last_event")))
    idle = (service.select(F.col("id").alias("service"), "code")
            .where(F.col("service").isNotNull())
            .join(active_pairs.select("service").distinct(), "service", "left_anti"))
    return idle.join(last_event, "service", "left").select("service", "code", "last_event")


def daily_active_pairs(history: DataFrame) -> DataFrame:
    """Number of active pairs at the end of every UTC day of the log's span.

    Each pair's status can only change on a day it has an event, so the job
    reduces the log to one row per pair and event day, turns status changes
    into +1/-1 deltas, and runs a cumulative sum over the days of the span
    (a table bounded by the span, not by the data).
    """
    events = usable_events(history).withColumn("day", F.to_date("update_time"))
    per_day = events.groupBy("client", "service", "day").agg(
        F.max(F.when(F.col("update_type") == START, F.col("update_time"))).alias("day_start"),
        F.max(F.when(F.col("update_type") == END, F.col("update_time"))).alias("day_end"))
    upto = Window.partitionBy("client", "service").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    status = (per_day
              .withColumn("cum_start", F.max("day_start").over(upto))
              .withColumn("cum_end", F.max("day_end").over(upto))
              .withColumn("on", is_active(F.col("cum_start"), F.col("cum_end")).cast("int")))
    prev = Window.partitionBy("client", "service").orderBy("day")
    deltas = (status.withColumn("delta", F.col("on") - F.coalesce(F.lag("on").over(prev), F.lit(0)))
              .where(F.col("delta") != 0)
              .groupBy("day").agg(F.sum("delta").alias("delta")))
    bounds = events.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.join(deltas, "day", "left")
            .select("day", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running)
                    .cast("bigint").alias("active_pairs")))


def monthly_service_activity(history: DataFrame, service: DataFrame) -> DataFrame:
    """Per catalog service and UTC month: START and END events and distinct starting clients."""
    events = in_catalog(usable_events(history), service)
    return (events.groupBy("service", F.date_trunc("month", "update_time").cast("date").alias("month"))
            .agg(F.count(F.when(F.col("update_type") == START, True)).alias("starts"),
                 F.count(F.when(F.col("update_type") == END, True)).alias("ends"),
                 F.countDistinct(F.when(F.col("update_type") == START, F.col("client"))).alias("starting_clients")))


def subscription_periods(history: DataFrame) -> DataFrame:
    """(client, service, start_time, end_time) of every period in which a pair was subscribed.

    A START opens a period unless one is open, an END closes the open one; at
    one instant the END comes first. end_time is null while a period is open.
    An event changes something only if it differs in kind from the pair's event
    before it, so the log is reduced to such changes, which alternate, and every
    closing END finds its START right before it.
    """
    events = usable_events(history).select(
        *KEY, "update_time", (F.col("update_type") == START).alias("opens")).distinct()
    changes = (with_previous(events, KEY, ["update_time", "opens"], ["opens"])
               .where(F.col("opens") != F.coalesce("previous_opens", F.lit(False))).drop("previous_opens"))
    paired = with_previous(changes, KEY, ["update_time", "opens"], ["update_time"])
    closed = paired.where(~F.col("opens")).select(
        *KEY, F.col("previous_update_time").alias("start_time"), F.col("update_time").alias("end_time"))
    latest = paired.groupBy(*KEY).agg(F.max(F.struct("update_time", "opens")).alias("latest"))
    still_open = latest.where("latest.opens").select(
        *KEY, F.col("latest.update_time").alias("start_time"), F.lit(None).cast("timestamp").alias("end_time"))
    return closed.unionByName(still_open)


RETENTION_DAYS = (30, 90, 180, 365)


def service_retention(history: DataFrame, service: DataFrame, days: tuple[int, ...] = RETENTION_DAYS) -> DataFrame:
    """(service, days, periods, kept, retention): how many subscriptions last that many days of 24 hours.

    Only periods count that started early enough to have lasted so long by the
    time of the latest event; one that is still open has lasted. Every
    catalog service has a row for each number of days, with null retention if no period counts.
    """
    now = usable_events(history).agg(F.unix_micros(F.max("update_time")).alias("now"))
    lasting = (in_catalog(subscription_periods(history), service).crossJoin(F.broadcast(now))
               .select("service", (F.col("now") - F.unix_micros("start_time")).alias("age"),
                       (F.unix_micros("end_time") - F.unix_micros("start_time")).alias("length")))
    limit = {d: F.lit(d * 24 * 3600 * 1_000_000) for d in days}
    old = {d: F.col("age") >= limit[d] for d in days}
    counts = lasting.groupBy("service").agg(
        *(F.count_if(old[d]).alias(f"periods_{d}") for d in days),
        *(F.count_if(old[d] & (F.col("length").isNull() | (F.col("length") >= limit[d]))).alias(f"kept_{d}")
          for d in days))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    rows = F.explode(F.array(*(F.struct(F.lit(d).alias("days"), count(f"periods_{d}").alias("periods"),
                                        count(f"kept_{d}").alias("kept")) for d in days))).alias("r")
    return (catalog_ids(service).join(counts, "service", "left").select("service", rows)
            .select("service", "r.*", (F.col("r.kept") / F.nullif("r.periods", F.lit(0))).alias("retention")))
