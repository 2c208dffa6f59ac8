"""For every service, the clients nearest to it who are not subscribed to it.

Clients outnumber services by far, so every client is scored where it lies
against the services' vectors, whose number the catalog bounds. The lists of a small
share of the clients are made first. The last entry of each is a limit that
no client on the final list can exceed, so only few of all client-service pairs
are ever ranked or shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recoflow.functions.vectors import unrolled_distance, weight_columns
from recoflow.operators.recommend import candidate_keys
from recoflow.operators.tables import materialize, pair_with_all

# One client in so many gives the limits.
_SHARE = 64


def nearest_clients(clients: DataFrame, services: DataFrame, active: DataFrame, size: int = 100) -> DataFrame:
    """(service, rank, client, rate): up to ``size`` clients per service by ascending rate, ties by client id.

    ``clients`` (client, clusters) and ``services`` (service, clusters) have
    one weight map each; ``active`` (client, service) are the subscriptions.
    rate is the Euclidean distance over all cluster keys, a missing weight being
    0, rounded to 6 decimals.
    """
    keys = sorted({*candidate_keys(clients), *candidate_keys(services)})
    # A client's services are bounded by the catalog.
    held = (active.join(services.select("service"), "service", "left_semi")
            .groupBy("client").agg(F.collect_set("service").alias("held")))
    targets = materialize(clients.join(held, "client", "left").select(
        "client", F.coalesce("held", F.array().cast("array<string>")).alias("held"),
        *weight_columns(F.col("clusters"), keys, "_t")))
    candidates = services.select("service", *weight_columns(F.col("clusters"), keys, "_s"))
    distance = unrolled_distance([f"_t{i}" for i in range(len(keys))], [f"_s{i}" for i in range(len(keys))])
    order = Window.partitionBy("service").orderBy("rate", "client")

    def lists(some: DataFrame, limited: DataFrame) -> DataFrame:
        near = (pair_with_all(some, limited, "client")
                # Rounding takes far longer than the distance, so only pairs about as near as the limit get there.
                .where((F.col("limit").isNull() | (distance <= F.col("limit") + 1e-6)) & ~F.array_contains("held", F.col("service")))
                .select("service", "client", F.round(distance, 6).alias("rate")))
        return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).select(
            "service", "rank", "client", "rate")

    first = lists(targets.where(F.pmod(F.xxhash64("client"), F.lit(_SHARE)) == 0),
                  materialize(candidates.withColumn("limit", F.lit(None).cast("double"))))
    limits = first.where(F.col("rank") == size).select("service", F.col("rate").alias("limit"))
    return lists(targets, materialize(candidates.join(limits, "service", "left")))
