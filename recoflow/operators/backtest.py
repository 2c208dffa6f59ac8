"""How well recommendation lists foretell what clients start next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_lists(lists: dict[str, DataFrame], later: DataFrame) -> DataFrame:
    """(method, clients, later_starts, hits, hit_rate, mean_reciprocal_rank) of each method's lists.

    ``later`` has the distinct (client, service) pairs started later; its
    clients are the ones judged. A method's list has (client, service, rank), or
    (service, rank) if it is the same for everyone. A client without a hit
    counts 0 in the mean reciprocal rank.
    """
    hits = reduce(DataFrame.unionByName, (
        later.join(ranks, [c for c in ("client", "service") if c in ranks.columns])
        .select(F.lit(method).alias("method"), "client", "rank") for method, ranks in lists.items()))
    per_client = hits.groupBy("method", "client").agg(F.count("*").alias("hits"), F.min("rank").alias("best"))
    found = per_client.groupBy("method").agg(
        F.sum("hits").alias("hits"), F.count("*").alias("lucky"), F.sum(1 / F.col("best")).alias("reciprocal"))
    judged = later.agg(F.countDistinct("client").alias("clients"), F.count("*").alias("later_starts"))
    methods = later.sparkSession.createDataFrame([(m,) for m in lists], "method string")
    share = lambda name: F.coalesce(name, F.lit(0.0)) / F.nullif("clients", F.lit(0))
    return (methods.join(found, "method", "left").crossJoin(F.broadcast(judged))
            .select("method", "clients", "later_starts", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
                    share("lucky").alias("hit_rate"), share("reciprocal").alias("mean_reciprocal_rank")))
