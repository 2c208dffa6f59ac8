"""Sparse vectors, dense arrays and Markov steps.

Vectors are kept as ``(key, cluster, weight)`` rows wherever they meet a
join, so that multiplying by the transition matrix is an equi-join on the
source cluster followed by a ``groupBy`` sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoflow.functions.vectors import dense_over, text_to_vector
from recoflow.operators.tables import materialize

# Cluster ids of the model tables: noise (-1) and clusters 0 to 7.
MODEL_CLUSTERS = (-1, 0, 1, 2, 3, 4, 5, 6, 7)


def explode_vectors(df: DataFrame, key: str, map_col: str = "clusters") -> DataFrame:
    """(key, cluster, weight) rows of a map column."""
    return df.select(key, F.explode(map_col).alias("cluster", "weight"))


def fold_vectors(rows: DataFrame, key: str, map_col: str = "clusters") -> DataFrame:
    """(key, map) from (key, cluster, weight) rows; one entry per cluster."""
    return (rows.groupBy(key)
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("cluster", "weight"))))
                 .alias(map_col)))


def dense_vectors(df: DataFrame, key: str, keys: Sequence[int] = MODEL_CLUSTERS,
                  map_col: str = "clusters") -> DataFrame:
    return df.select(key, dense_over(F.col(map_col), keys).alias("vector"))


def markov_step(vector_rows: DataFrame, key: str, entries: DataFrame) -> DataFrame:
    """One step ``next[j] = sum_i v[i] * M[i][j]`` for every key, no renormalising.

    ``vector_rows`` is (key, cluster, weight); ``entries`` is (src, dst, p). A
    cluster without a matrix row contributes nothing. The matrix has at most
    (clusters x clusters) entries.
    """
    matrix = entries.select("src", "dst", "p")
    return (vector_rows.join(matrix, vector_rows["cluster"] == matrix["src"], "inner")
            .groupBy(key, F.col("dst").alias("cluster"))
            .agg(F.sum(F.col("weight") * F.col("p")).alias("weight")))


def multi_step(entries: DataFrame, steps: int) -> DataFrame:
    """(src, dst, weight): where the unit vector on each source lands after ``steps`` steps."""
    sources = entries.select("src").distinct()
    state = sources.select(F.col("src").alias("origin"), F.col("src").alias("cluster"),
                           F.lit(1.0).alias("weight"))
    for _ in range(steps):
        state = markov_step(state, "origin", entries)
    return (state.where(F.col("weight") != 0)
            .select(F.col("origin").alias("src"), F.col("cluster").alias("dst"), "weight"))


def stationary_distribution(entries: DataFrame, tolerance: float = 1e-12,
                            max_steps: int = 10_000) -> DataFrame:
    """Long-run share of each cluster under the row-normalised matrix.

    Starts from the uniform vector over all clusters seen as sources or
    targets; a cluster without a row, or with an all-zero row, stays put.
    The walk ``v = v M`` stops once a step moves no weight by more than
    ``tolerance``, or after ``max_steps`` steps.

    Steps are taken in doubling strides with squared matrices: after the
    vector reaches step 2^j (j joins of the matrix with itself), one more
    single step measures the change there. When it is within tolerance
    that next vector is returned; the walk's changes shrink geometrically
    from then on, so it lies within a vanishing margin of the first vector
    that meets the rule. A chain that never settles (a periodic one) is
    taken exactly to step ``max_steps`` through the binary digits of
    ``max_steps``.
    """
    clusters = (entries.select(F.col("src").alias("c"))
                .union(entries.select(F.col("dst").alias("c"))).distinct())
    totals = entries.groupBy("src").agg(F.sum("p").alias("total"))
    rows = (entries.join(totals, "src")
            .where(F.col("total") > 0)
            .select("src", "dst", (F.col("p") / F.col("total")).alias("p")))
    have_row = rows.select("src").distinct()
    loops = (clusters.join(have_row, clusters["c"] == have_row["src"], "left_anti")
             .select(F.col("c").alias("src"), F.col("c").alias("dst"), F.lit(1.0).alias("p")))
    matrix = materialize(rows.union(loops))
    n = clusters.count()
    start = materialize(clusters.select(F.lit(0).alias("k"), F.col("c").alias("cluster"),
                                        F.lit(1.0 / max(n, 1)).alias("weight")))

    def finish(v: DataFrame) -> DataFrame:
        return (clusters.join(v.select(F.col("cluster").alias("c"), "weight"), "c", "left")
                .select(F.col("c").alias("cluster"),
                        F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight")))

    def step(v: DataFrame, m: DataFrame) -> DataFrame:
        return materialize(markov_step(v, "k", m))

    def square(m: DataFrame) -> DataFrame:
        return materialize(m.alias("x").join(m.alias("y"), F.col("x.dst") == F.col("y.src"))
                           .groupBy(F.col("x.src").alias("src"), F.col("y.dst").alias("dst"))
                           .agg(F.sum(F.col("x.p") * F.col("y.p")).alias("p")))

    def max_change(a: DataFrame, b: DataFrame) -> float:
        joined = a.alias("a").join(b.alias("b"), ["k", "cluster"], "full")
        diff = F.abs(F.coalesce(F.col("a.weight"), F.lit(0.0)) - F.coalesce(F.col("b.weight"), F.lit(0.0)))
        return joined.agg(F.max(diff)).first()[0] or 0.0

    powers = [matrix]          # powers[j] = M^(2^j)
    state, reached = start, 0  # state = v at step ``reached``
    while reached < max_steps:
        following = step(state, matrix)
        if max_change(state, following) <= tolerance:
            return finish(following)
        stride = 1 << (len(powers) - 1)
        if reached + stride > max_steps:
            break
        state, reached = step(state, powers[-1]), reached + stride
        powers.append(square(powers[-1]))
    remaining = max_steps - reached
    bit = 0
    while remaining > 0:
        if remaining & 1:
            while bit >= len(powers):
                powers.append(square(powers[-1]))
            state = step(state, powers[bit])
        remaining >>= 1
        bit += 1
    return finish(state)


def vectors_from_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``vector``: the bracketed text parsed into doubles (NULL if malformed)."""
    return df.withColumn("vector", text_to_vector(F.col(text_col)))
