"""Service clusters for a whole grid of parameters at once, to choose the training parameters by.

A pair of services becomes linked at the first radius that covers its distance
and makes both of them core. Clusters only grow with the radius, so the links
are added in this order, as a minimum spanning forest is built, and the
clusters of every radius can be read off the same forest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoflow.operators.similarity import all_pairs
from recoflow.operators.tables import materialize

RADII = tuple(27.5 * 2.0 ** k for k in range(-4, 5))
MIN_SAMPLES = (2, 3, 5)


def _find(parent: dict, vertex):
    while parent.setdefault(vertex, vertex) != vertex:
        parent[vertex] = parent[parent[vertex]]
        vertex = parent[vertex]
    return vertex


def _join(parent: dict, u, v) -> bool:
    """Join two vertices' groups under their smaller root; false if they are together already."""
    u, v = sorted((_find(parent, u), _find(parent, v)))
    parent[v] = u
    return u != v


def _forest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep only the links that connect something when they are added by ascending step."""
    kept = None
    for part in parts:
        links = part if kept is None else pd.concat([kept, part])
        links = links.sort_values("step", kind="stable")
        parent: dict = {}
        kept = links[[_join(parent, (m, u), (m, v)) for m, u, v in zip(links["min_samples"], links["u"], links["v"])]]
    if kept is not None:
        yield kept


def _components(links: pd.DataFrame, steps: int) -> pd.DataFrame:
    """(min_samples, step, service, component) of all linked services after each step."""
    parent: dict = {}
    links, out = links.sort_values("step", kind="stable"), []
    for step in range(steps):
        for u, v in links.loc[links["step"] == step, ["u", "v"]].itertuples(index=False):
            _join(parent, u, v)
        out += [(int(links["min_samples"].iloc[0]), step, s, _find(parent, s)) for s in list(parent)]
    return pd.DataFrame(out, columns=["min_samples", "step", "service", "component"])


def tune_clustering(sizes: DataFrame, shared: DataFrame, radii: Sequence[float] = RADII,
                    min_samples: Sequence[int] = MIN_SAMPLES) -> DataFrame:
    """(eps, min_samples, clusters, core, noise, largest) for every combination of the parameters.

    ``sizes`` and ``shared`` are those of the training: active clients of each
    catalog service, and of each pair. largest counts the services of the
    biggest cluster, border services included.

    Tasks reduce their pairs to spanning forests, which have fewer links than
    the catalog has services for each of ``min_samples``, before these are merged.
    """
    radii = sorted(float(r) for r in radii)
    overlap = shared.unionByName(shared.select(F.col("other").alias("service"), F.col("service").alias("other"), "shared"))
    square = F.when(F.col("service") == F.col("other"), 0).otherwise(
        F.col("n_a") + F.col("n_b") - 2 * F.coalesce("shared", F.lit(0)))
    step = F.coalesce(*(F.when(F.col("square") <= r * r, k) for k, r in enumerate(radii)))
    near = materialize(all_pairs(sizes).join(overlap, ["service", "other"], "left").withColumn("square", square)
                       .select("service", "other", step.alias("near")).where("near is not null"))
    counts = near.groupBy("service").agg(*(F.count_if(F.col("near") <= k).alias(f"n{k}") for k in range(len(radii))))
    first = lambda m: F.coalesce(*(F.when(F.col(f"n{k}") >= m, k) for k in range(len(radii))), F.lit(len(radii)))
    # The step from which on a service is core, for each of min_samples; one past the last if never.
    core = materialize(counts.select("service", F.explode(F.array(*(
        F.struct(F.lit(m).alias("min_samples"), first(m).alias("core")) for m in min_samples))).alias("c"))
        .select("service", "c.*"))
    other = core.select(F.col("service").alias("other"), "min_samples", F.col("core").alias("other_core"))
    pairs = near.where("service <> other").join(core, "service").join(other, ["other", "min_samples"])
    links = (pairs.where("service < other")
             .select("min_samples", F.greatest("near", "core", "other_core").alias("step"),
                     F.col("service").alias("u"), F.col("other").alias("v")).where(F.col("step") < len(radii)))
    links = materialize(links.mapInPandas(_forest, links.schema))
    linked = links.groupBy("min_samples").applyInPandas(
        lambda some: _components(some, len(radii)), "min_samples int, step int, service string, component string")
    steps = F.explode(F.sequence(F.lit(0), F.lit(len(radii) - 1))).alias("step")
    cores = materialize(
        core.select("service", "min_samples", "core", steps).where("step >= core")
        .join(linked, ["min_samples", "step", "service"], "left")
        .select("min_samples", "step", "service", F.coalesce("component", "service").alias("component")))
    # A service that is not core yet has fewer neighbours than min_samples.
    touching = (pairs.where("near < core").select("min_samples", F.col("service").alias("border"),
                                                  F.col("other").alias("service"), "near", "core", steps)
                .where("step >= near and step < core"))
    borders = (touching.join(cores, ["min_samples", "step", "service"])
               .groupBy("min_samples", "step", "border").agg(F.min("component").alias("component")))
    members = (cores.select("min_samples", "step", "component", F.lit(1).alias("core"))
               .unionByName(borders.select("min_samples", "step", "component", F.lit(0).alias("core")))
               .groupBy("min_samples", "step", "component").agg(F.count("*").alias("n"), F.sum("core").alias("core")))
    found = members.groupBy("min_samples", "step").agg(
        F.count("*").alias("clusters"), F.sum("core").alias("core"), F.sum("n").alias("placed"), F.max("n").alias("largest"))
    grid = sizes.sparkSession.createDataFrame(
        [(eps, m, k) for k, eps in enumerate(radii) for m in min_samples], "eps double, min_samples int, step int")
    total = sizes.agg(F.count("*").alias("total"))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return (grid.join(found, ["min_samples", "step"], "left").crossJoin(F.broadcast(total))
            .select("eps", "min_samples", number("clusters").alias("clusters"), number("core").alias("core"),
                    (F.col("total") - number("placed")).alias("noise"), number("largest").alias("largest")))
