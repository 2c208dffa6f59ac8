"""Distances between catalog services by the clients they share.

A(s) is the set of distinct active clients of catalog service s. Two
services are compared as 0/1 vectors over clients:
``distance = sqrt(|A| + |B| - 2 |A & B|)``. For the overlaps, each client's
services are paired with each other; a client's pairs are bounded by
the catalog (it pairs its own distinct services), not by its row count, and
the pair counts are combined map-side before the shuffle. Service-level
tables have at most (catalog x catalog) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recoflow.operators.ranking import dense_index
from recoflow.operators.subscriptions import catalog_ids
from recoflow.operators.tables import materialize


def service_sizes(active_pairs: DataFrame, service: DataFrame) -> DataFrame:
    """(service, n): the number of active clients of every catalog service, 0 if none."""
    counts = active_pairs.groupBy("service").agg(F.count("*").alias("n"))
    return (catalog_ids(service).dropDuplicates(["service"]).join(counts, "service", "left")
            .select("service", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def shared_clients(active_pairs: DataFrame) -> DataFrame:
    """(service, other, shared) for unordered pairs, service < other, sharing a client."""
    return sum_overlaps(active_pairs.select("client", "service"), F.lit(1)).where("service < other")


def sum_overlaps(pairs: DataFrame, change: Column) -> DataFrame:
    """(service, other, shared): ``change`` summed over the clients that have both services, service <= other.

    ``pairs`` has (client, service) and further columns, which ``change`` knows as
    ``s.<column>`` for the service and ``o.<column>`` for the other one. Every task
    may meet every two services, so their sums are shuffled under one number that
    stands for both ids, which takes far less space.
    """
    numbers = materialize(dense_index(pairs, "service", "number"))
    rest = [c for c in pairs.columns if c not in ("client", "service")]
    held = (pairs.where("client is not null").join(numbers, "service").groupBy("client")
            .agg(F.collect_list(F.struct("number", *rest)).alias("held")))
    both = (held.select(F.explode("held").alias("s"), "held").select("s", F.explode("held").alias("o"))
            .where("s.number <= o.number"))
    two = F.shiftleft(F.col("s.number").cast("long"), 32).bitwiseOR(F.col("o.number").cast("long"))
    sums = both.groupBy(two.alias("two")).agg(F.sum(change).alias("shared"))
    own, other = (numbers.select(F.col("service").alias(name), F.col("number").alias(f"{name}_number"))
                  for name in ("service", "other"))
    return (sums.join(own, F.shiftright("two", 32) == F.col("service_number"))
            .join(other, F.col("two").bitwiseAND(F.lit(0xFFFFFFFF)) == F.col("other_number"))
            .select("service", "other", "shared"))


def shared_clients_per_pair(active_pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    shared = shared_clients(active_pairs)
    left = sizes.select("service", F.col("n").alias("n_service"))
    right = sizes.select(F.col("service").alias("other"), F.col("n").alias("n_other"))
    return (shared.join(left, "service").join(right, "other")
            .select("service", "other", "shared", "n_service", "n_other"))


def _both_orientations(shared: DataFrame) -> DataFrame:
    return shared.unionByName(shared.select(F.col("other").alias("service"),
                                            F.col("service").alias("other"), "shared"))


def all_pairs(sizes: DataFrame) -> DataFrame:
    """Every ordered pair of catalog services with both sizes; N x N rows by definition."""
    left = sizes.select("service", F.col("n").alias("n_a"))
    right = sizes.select(F.col("service").alias("other"), F.col("n").alias("n_b"))
    return left.crossJoin(right)


def pair_distances(sizes: DataFrame, shared: DataFrame) -> DataFrame:
    """(service, other, distance) for all ordered pairs, diagonal included."""
    pairs = all_pairs(sizes).join(_both_orientations(shared), ["service", "other"], "left")
    overlap = F.when(F.col("service") == F.col("other"), F.col("n_a")).otherwise(
        F.coalesce(F.col("shared"), F.lit(0)))
    return pairs.select("service", "other",
                        F.sqrt((F.col("n_a") + F.col("n_b") - 2 * overlap).cast("double")).alias("distance"))


def pair_distances_as_written(sizes: DataFrame) -> DataFrame:
    """The literal pair formula ``sqrt(2 * (|A| + |B| - |A|))``, kept beside the symmetric distance.

    It reduces to ``sqrt(2 |B|)``: asymmetric, with a non-zero diagonal.
    """
    return all_pairs(sizes).select(
        "service", "other",
        F.sqrt((2 * (F.col("n_a") + F.col("n_b") - F.col("n_a"))).cast("double")).alias("distance"))


def neighbours_within(sizes: DataFrame, shared: DataFrame, eps: float) -> DataFrame:
    """Ordered pairs of distinct services within ``eps``, including disjoint ones.

    Two services are within eps without sharing a client whenever
    ``|A| + |B| <= eps^2``; those pairs come from a join on that size
    condition over the services small enough to qualify, and the rest from
    the overlap table.
    """
    r = float(eps) * float(eps)
    small = sizes.where(F.col("n") <= r)
    a = small.select("service", F.col("n").alias("n_a"))
    b = small.select(F.col("service").alias("other"), F.col("n").alias("n_b"))
    by_size = (a.join(b, (F.col("n_a") + F.col("n_b") <= r) & (F.col("service") != F.col("other")))
               .select("service", "other", "n_a", "n_b"))
    two_way = _both_orientations(shared)
    by_overlap = (two_way
                  .join(sizes.select("service", F.col("n").alias("n_a")), "service")
                  .join(sizes.select(F.col("service").alias("other"), F.col("n").alias("n_b")), "other")
                  .where((F.col("n_a") + F.col("n_b") > r)
                         & (F.col("n_a") + F.col("n_b") - 2 * F.col("shared") <= r))
                  .select("service", "other", "n_a", "n_b", "shared"))
    from_size = by_size.join(two_way, ["service", "other"], "left")
    both = from_size.unionByName(by_overlap)
    return both.select("service", "other",
                       F.sqrt((F.col("n_a") + F.col("n_b")
                               - 2 * F.coalesce(F.col("shared"), F.lit(0))).cast("double")).alias("distance"))


def neighbour_counts(sizes: DataFrame, shared: DataFrame, eps: float) -> DataFrame:
    """(service, neighbours): services within eps, itself included, without listing pairs.

    ``#{t != s : n_s + n_t <= eps^2}`` comes from a histogram of set sizes
    (at most one row per distinct size); pairs that fail that size rule but
    are within eps thanks to shared clients are counted from the overlaps.
    """
    r = float(eps) * float(eps)
    hist = (sizes.where(F.col("n") <= r).groupBy("n").agg(F.count("*").alias("cnt"))
            .select(F.col("n").alias("h_n"), "cnt"))
    by_size = (sizes.join(hist, F.col("h_n") <= F.lit(r) - F.col("n"), "left")
               .groupBy("service", "n")
               .agg(F.coalesce(F.sum("cnt"), F.lit(0)).alias("le")))
    by_size = by_size.select("service", "n",
                             (F.col("le") - F.when(2 * F.col("n") <= r, 1).otherwise(0)).alias("size_rule"))
    extra = (_both_orientations(shared)
             .join(sizes.select("service", F.col("n").alias("n_a")), "service")
             .join(sizes.select(F.col("service").alias("other"), F.col("n").alias("n_b")), "other")
             .where((F.col("n_a") + F.col("n_b") > r)
                    & (F.col("n_a") + F.col("n_b") - 2 * F.col("shared") <= r))
             .groupBy("service").agg(F.count("*").alias("extra")))
    return (by_size.join(extra, "service", "left")
            .select("service", "n",
                    (1 + F.col("size_rule") + F.coalesce(F.col("extra"), F.lit(0))).cast("bigint")
                    .alias("neighbours")))


def distance_maps(distances: DataFrame) -> DataFrame:
    """One map per catalog service from every catalog service to its distance.

    A row holds one entry per catalog service, so its size is bounded by the catalog.
    """
    return (distances.groupBy("service")
            .agg(F.map_from_entries(F.collect_list(F.struct("other", "distance"))).alias("distances")))


def service_index(sizes: DataFrame) -> DataFrame:
    """(service, row_index): catalog ids numbered from 0 in ascending text order."""
    return dense_index(sizes, "service", "row_index")


def distance_matrix_rows(distances: DataFrame, index: DataFrame) -> DataFrame:
    """The dense matrix: for each service, its distances to services 0..N-1."""
    cells = (distances.join(index, "service")
             .join(index.select(F.col("service").alias("other"), F.col("row_index").alias("col")), "other"))
    return (cells.groupBy("service", "row_index")
            .agg(F.array_sort(F.collect_list(F.struct("col", "distance"))).alias("cells"))
            .select("service", "row_index", F.transform("cells", lambda c: c["distance"]).alias("row")))


def nearest_services(distances: DataFrame, k: int = 10) -> DataFrame:
    """For each service, the k nearest other services, ties by id."""
    order = Window.partitionBy("service").orderBy("distance", "other")
    return (distances.where(F.col("service") != F.col("other"))
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("service", F.col("rank").cast("int"), "other", "distance"))


def distance_quantiles(distances: DataFrame, qs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the distances between distinct services."""
    off_diagonal = distances.where(F.col("service") != F.col("other"))
    summary = off_diagonal.agg(
        F.percentile_approx("distance", list(qs), accuracy).alias("values"),
        F.count("*").alias("pairs"))
    return summary.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                               F.col("values").alias("distance"))).alias("z"), "pairs"
    ).select(F.col("z.q").alias("q"), F.col("z.distance").alias("distance"), "pairs")
