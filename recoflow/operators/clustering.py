"""Exact distributed DBSCAN and connected components.

The labelling rule is that of a sequential DBSCAN visiting points in id
order:

1. neighbours are within ``eps`` (a point is its own neighbour);
2. a core point has at least ``min_samples`` neighbours;
3. clusters are the connected components of core points, numbered from 0
   in ascending order of their smallest core id;
4. a non-core point joins the lowest-numbered cluster holding a core
   neighbour of it, otherwise it is noise (-1). Border points never merge
   clusters.

Components use the alternating large-star / small-star contraction of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is a pair of joins and aggregates, and each round's edge table is
written under the checkpoint folder and read back to keep lineage short.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recoflow.operators.ranking import dense_index
from recoflow.operators.similarity import neighbour_counts
from recoflow.operators.tables import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = both.groupBy("u").agg(F.min("v").alias("mv"))
    m = F.least(F.col("u"), F.col("mv"))
    return (both.join(mins, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), m.alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    mins = oriented.groupBy("u").agg(F.min("v").alias("m"))
    joined = oriented.join(mins, "u")
    to_min = joined.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_min = joined.select("u", F.col("m").alias("v")).where(F.col("u") != F.col("v"))
    return to_min.unionByName(self_min).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every vertex has at most one edge and no edge ends at a vertex that has one.

    One aggregate over both ends of every edge, combined map-side, so a
    vertex with many edges is counted before the shuffle.
    """
    ends = (edges.select(F.col("u").alias("x"), F.lit(1).alias("out"), F.lit(0).alias("into"))
            .unionByName(edges.select(F.col("v").alias("x"), F.lit(0).alias("out"), F.lit(1).alias("into"))))
    degrees = ends.groupBy("x").agg(F.sum("out").alias("out"), F.sum("into").alias("into"))
    broken = degrees.where((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("into") > 0)))
    return broken.limit(1).count() == 0


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(vertex, component): component is the smallest vertex id of its component.

    ``vertices`` has column ``vertex``; ``edges`` has ``u`` and ``v`` of the
    same type. Raises if the contraction has not converged in ``max_rounds``.
    """
    current = materialize(edges.where(F.col("u") != F.col("v"))
                          .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                          .distinct())
    # Edges always run from a larger to a smaller id. Once every vertex has at
    # most one edge and no edge ends at a vertex that has one, every component
    # is a star around its smallest vertex and the contraction has converged.
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = materialize(_small_star(_large_star(current)))
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    roots = current.groupBy(F.col("u").alias("vertex")).agg(F.min("v").alias("component"))
    return (vertices.select("vertex").distinct().join(roots, "vertex", "left")
            .select("vertex", F.coalesce(F.col("component"), F.col("vertex")).alias("component")))


def label_from_components(core_components: DataFrame) -> DataFrame:
    """(vertex, cluster): components numbered 0, 1, ... by their smallest id."""
    numbers = dense_index(core_components, "component", "cluster")
    return core_components.join(numbers, "component").select("vertex", "cluster")


def assign_labels(core: DataFrame, core_edges: DataFrame, border_links: DataFrame,
                  all_ids: DataFrame) -> DataFrame:
    """Full DBSCAN labelling from the core set and its edges.

    ``core``: (vertex) of core points; ``core_edges``: (u, v) neighbour pairs
    of core points whose union connects the same components as all of them;
    ``border_links``: (vertex, core) for non-core points and their core
    neighbours; ``all_ids``: (vertex) of every point. Returns (vertex, cluster).
    """
    return labels_from_core_components(connected_components(core, core_edges), border_links, all_ids)


def labels_from_core_components(components: DataFrame, border_links: DataFrame,
                                all_ids: DataFrame) -> DataFrame:
    """(vertex, cluster) from (vertex, component) of every core point.

    Clusters are numbered by their smallest core id; a non-core point takes
    the lowest cluster among its core neighbours, else -1.
    """
    core_labels = materialize(label_from_components(components))
    border = (border_links.join(core_labels.select(F.col("vertex").alias("core"), "cluster"), "core")
              .groupBy("vertex").agg(F.min("cluster").alias("cluster")))
    labelled = core_labels.unionByName(border.join(core_labels.select("vertex"), "vertex", "left_anti"))
    return (all_ids.select("vertex").distinct().join(labelled, "vertex", "left")
            .select("vertex", F.coalesce(F.col("cluster"), F.lit(-1)).cast("int").alias("cluster")))


def dbscan_services(sizes: DataFrame, shared: DataFrame, eps: float, min_samples: int) -> tuple[DataFrame, DataFrame]:
    """DBSCAN of catalog services under ``sqrt(|A| + |B| - 2|A & B|)``.

    ``sizes`` is (service, n) for every catalog service and ``shared`` the
    (service, other, shared) overlaps with service < other. Returns
    ``(labels, status)``: labels (service, cluster) and status (service, n,
    neighbours, core).

    No all-pairs table is built. Services with ``n_a + n_b <= eps^2`` are
    neighbours whatever they share. Neighbour counts come from a histogram of
    sizes plus the overlaps. Among core services, every one that meets the
    size rule with the smallest core service m is linked to m: a star in
    place of a clique with the same components. A non-core service has fewer
    than min_samples neighbours, so its size-rule partners lie among the
    min_samples - 1 smallest services.
    """
    r = float(eps) * float(eps)
    sizes = materialize(sizes)
    shared = materialize(shared)
    counts = materialize(neighbour_counts(sizes, shared, eps)
                         .withColumn("core", F.col("neighbours") >= min_samples))
    two_way = shared.unionByName(shared.select(F.col("other").alias("service"),
                                               F.col("service").alias("other"), "shared"))
    close_shared = (two_way
                    .join(sizes.select("service", F.col("n").alias("n_a")), "service")
                    .join(sizes.select(F.col("service").alias("other"), F.col("n").alias("n_b")), "other")
                    .where(F.col("n_a") + F.col("n_b") - 2 * F.col("shared") <= r)
                    .select("service", "other"))
    core = counts.where("core").select(F.col("service").alias("vertex"), "n")
    core_ids = core.select(F.col("vertex").alias("service"))
    shared_core_edges = (close_shared.join(core_ids, "service", "left_semi")
                         .join(core_ids.withColumnRenamed("service", "other"), "other", "left_semi")
                         .select(F.col("service").alias("u"), F.col("other").alias("v")))
    smallest = core.orderBy("n", "vertex").limit(1).select(F.col("vertex").alias("m"), F.col("n").alias("n_m"))
    star_edges = (core.crossJoin(F.broadcast(smallest))
                  .where((F.col("n") + F.col("n_m") <= r) & (F.col("vertex") != F.col("m")))
                  .select(F.col("vertex").alias("u"), F.col("m").alias("v")))
    core_edges = shared_core_edges.unionByName(star_edges)

    non_core = counts.where(~F.col("core")).select(F.col("service").alias("vertex"), "n")
    tiny = max(0, min_samples - 1)
    few_smallest = F.broadcast(sizes.orderBy("n", "service").limit(tiny)
                               .select(F.col("service").alias("core"), F.col("n").alias("n_t")))
    size_links = (non_core.crossJoin(few_smallest)
                  .where((F.col("n") + F.col("n_t") <= r) & (F.col("vertex") != F.col("core")))
                  .select("vertex", "core"))
    shared_links = (close_shared.join(non_core.select(F.col("vertex").alias("service")), "service", "left_semi")
                    .select(F.col("service").alias("vertex"), F.col("other").alias("core")))
    border_links = (size_links.unionByName(shared_links)
                    .join(core_ids.withColumnRenamed("service", "core"), "core", "left_semi"))
    labels = assign_labels(core.select("vertex"), core_edges, border_links,
                           sizes.select(F.col("service").alias("vertex")))
    return (labels.select(F.col("vertex").alias("service"), "cluster"),
            counts.select("service", "n", "neighbours", "core"))


# Pairs of locations that two groups may have before their cells are split further.
_PAIRS_AT_ONCE = 4096


def _distance(a1: Column, a2: Column, b1: Column, b2: Column) -> Column:
    return F.sqrt(F.pow(a1 - b1, 2) + F.pow(a2 - b2, 2))


def is_finite(column: str) -> Column:
    """True for numbers other than NaN and the infinities; false for null."""
    return F.coalesce(F.abs(F.col(column)) < float("inf"), F.lit(False))


def locations_of(points: DataFrame) -> DataFrame:
    """(loc, p1, p2, weight): distinct coordinates, named by their smallest point_id, with their number of points."""
    return (points.where(F.col("p1").isNotNull() & F.col("p2").isNotNull()).groupBy("p1", "p2")
            .agg(F.min("point_id").alias("loc"), F.count("*").alias("weight")))


def cells_around(reach: int) -> Column:
    """Offsets of the grid cells up to ``reach`` cells away in each direction, to be exploded."""
    steps = range(-reach, reach + 1)
    return F.explode(F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in steps for y in steps)))


def point_neighbours(points: DataFrame, eps: float) -> tuple[DataFrame, DataFrame]:
    """Neighbour pairs of 2-D locations by a grid equi-join.

    Points with equal coordinates are folded into one location first, so
    repeated coordinates cannot skew the join. Each location is matched against
    the 3 x 3 block of grid cells of side ``eps`` around it, then filtered by
    exact distance. Returns ``(locations, pairs)``: locations (loc, p1, p2,
    weight); pairs (a, b, weight) of distinct locations within eps, both
    orientations, with the weight of b.
    """
    cell = {"cx": F.floor(F.col("p1") / F.lit(eps)), "cy": F.floor(F.col("p2") / F.lit(eps))}
    locations = materialize(locations_of(points).withColumns(cell))
    probes = (locations.select(F.col("loc").alias("a"), F.col("p1").alias("a1"), F.col("p2").alias("a2"),
                               "cx", "cy", cells_around(1).alias("o"))
              .select("a", "a1", "a2", (F.col("cx") + F.col("o.x")).alias("cx"), (F.col("cy") + F.col("o.y")).alias("cy")))
    targets = locations.select(F.col("loc").alias("b"), F.col("p1").alias("b1"), F.col("p2").alias("b2"),
                               "weight", "cx", "cy")
    pairs = (probes.join(targets, ["cx", "cy"])
             .where((F.col("a") != F.col("b"))
                    & (_distance(F.col("a1"), F.col("a2"), F.col("b1"), F.col("b2")) <= F.lit(eps)))
             .select("a", "b", "weight"))
    return locations.select("loc", "p1", "p2", "weight"), pairs


def _per_point(points: DataFrame, locations: DataFrame, by_location: DataFrame) -> DataFrame:
    """Spread per-location rows (keyed by ``loc``) back to every point at that location."""
    located = (points.where(F.col("p1").isNotNull() & F.col("p2").isNotNull())
               .join(locations.select("loc", "p1", "p2"), ["p1", "p2"]))
    return located.join(by_location, "loc")


def point_roles(points: DataFrame, eps: float, min_samples: int) -> DataFrame:
    """(point_id, neighbours, role) of every point with both coordinates.

    Role is core, border (not core, with a core neighbour) or noise. Pairs are
    counted as they are found; only those of non-core points, which have few, are
    looked at again.
    """
    locations, pairs = point_neighbours(points, eps)
    counts = pairs.groupBy(F.col("a").alias("loc")).agg(F.sum("weight").alias("others"))
    status = materialize(
        locations.join(counts, "loc", "left")
        .select("loc", (F.col("weight") + F.coalesce("others", F.lit(0))).alias("neighbours"))
        .withColumn("core", F.col("neighbours") >= min_samples))
    core = status.where("core").select(F.col("loc").alias("b"))
    # The few neighbours of a non-core location are found from its own side.
    touched = (pairs.join(status.where("not core").select(F.col("loc").alias("a")), "a", "left_semi")
               .join(core, "b", "left_semi").select(F.col("a").alias("loc")).distinct().withColumn("touch", F.lit(True)))
    role = F.when(F.col("core"), "core").when(F.col("touch"), "border").otherwise("noise")
    return _per_point(points, locations, status.join(touched, "loc", "left").select(
        "loc", "neighbours", role.alias("role"))).select("point_id", "neighbours", "role")


def _cells(locations: DataFrame, side: float) -> DataFrame:
    """(square, cx, cy, n, box): the locations of each square by grid cells of ``side``, with their bounding box."""
    return (locations.groupBy("square", F.floor(F.col("p1") / side).alias("cx"), F.floor(F.col("p2") / side).alias("cy"))
            .agg(F.count("*").alias("n"), F.struct(
                F.min("p1").alias("x0"), F.max("p1").alias("x1"),
                F.min("p2").alias("y0"), F.max("p2").alias("y1")).alias("box")))


def box_distances(a: Column, b: Column) -> tuple[Column, Column]:
    """Least and greatest distance that a location in box ``a`` can have to one in box ``b``."""
    zero = F.lit(0.0)
    gap = lambda low, high: F.greatest(a[low] - b[high], b[low] - a[high], zero)
    span = lambda low, high: F.greatest(a[high] - b[low], b[high] - a[low])
    return (_distance(gap("x0", "x1"), gap("y0", "y1"), zero, zero),
            _distance(span("x0", "x1"), span("y0", "y1"), zero, zero))


def _linked_squares(crowded: DataFrame, side: float, eps: float) -> DataFrame:
    """(u, v): pairs of squares that hold locations within eps of each other.

    ``crowded`` has square, sx, sy, p1, p2. Bounding boxes decide most pairs: all or none of their locations are
    within eps. Where they don't and the pair has many pairs of locations, both
    squares are split into 4 x 4 cells and the cells are compared in the same way, as
    deep as it takes. A pair is dropped as soon as one of its cells' pairs is linked.
    """
    def named(cells: DataFrame, to: str) -> DataFrame:
        return cells.select(*(F.col(c).alias(f"{c}_{to}") for c in cells.columns))

    squares = materialize(_cells(crowded, side))
    reached = squares.withColumn("o", cells_around(2)).where("o.x > 0 or (o.x = 0 and o.y > 0)").withColumns(
        {"cx_b": F.col("cx") + F.col("o.x"), "cy_b": F.col("cy") + F.col("o.y")}).drop("o")
    pairs = reached.withColumnsRenamed({c: f"{c}_a" for c in squares.columns}).join(named(squares, "b"), ["cx_b", "cy_b"])
    links = []
    while True:
        nearest, farthest = box_distances(F.col("box_a"), F.col("box_b"))
        pairs = materialize(pairs.select("*", nearest.alias("nearest"), farthest.alias("farthest"))
                            .where(F.col("nearest") <= eps))
        linked = pairs.where(F.col("farthest") <= eps).select("square_a", "square_b").distinct()
        links.append(linked)
        open_pairs = pairs.join(linked, ["square_a", "square_b"], "left_anti").drop("nearest", "farthest")
        few = F.col("n_a") * F.col("n_b") <= _PAIRS_AT_ONCE
        cell = [F.floor(F.col("p1") / side).alias("cx"), F.floor(F.col("p2") / side).alias("cy")]
        members = crowded.select("square", *cell, "p1", "p2")
        compared = (open_pairs.where(few).join(named(members, "a"), ["square_a", "cx_a", "cy_a"])
                    .join(named(members, "b"), ["square_b", "cx_b", "cy_b"])
                    .where(_distance(F.col("p1_a"), F.col("p2_a"), F.col("p1_b"), F.col("p2_b")) <= eps))
        links.append(materialize(compared.select("square_a", "square_b").distinct()))
        open_pairs = materialize(open_pairs.where(~few).join(links[-1], ["square_a", "square_b"], "left_anti"))
        if open_pairs.isEmpty():
            break
        side /= 4
        finer = materialize(_cells(crowded, side))
        parents = finer.withColumns({"px": F.shiftright("cx", 2), "py": F.shiftright("cy", 2)})
        pairs = open_pairs.select("square_a", F.col("cx_a").alias("px_a"), F.col("cy_a").alias("py_a"),
                                  "square_b", F.col("cx_b").alias("px_b"), F.col("cy_b").alias("py_b"))
        for to in "ab":
            pairs = pairs.join(named(parents, to), [f"square_{to}", f"px_{to}", f"py_{to}"])
        pairs = pairs.drop("px_a", "py_a", "px_b", "py_b")
    return reduce(DataFrame.unionByName, links).select(F.col("square_a").alias("u"), F.col("square_b").alias("v")).distinct()


def dbscan_points(points: DataFrame, eps: float, min_samples: int) -> DataFrame:
    """(point_id, cluster): DBSCAN of (point_id, p1, p2) with the Euclidean metric.

    The plane is cut into squares whose locations are all within eps of each
    other. A square with ``min_samples`` points or more is crowded: its points
    are core and lie in one cluster, so it takes part as one vertex, named by its
    smallest location, and its points need not be compared with each other. Only
    the few points of other squares look for their neighbours. Work and
    written rows therefore grow with the number of points, however dense they lie.
    A point at infinity or with a NaN coordinate is noise.
    """
    side = float(eps) / math.sqrt(2.0) * (1.0 - 1e-9)
    located = materialize(locations_of(points.where(is_finite("p1") & is_finite("p2"))).withColumns(
        {"sx": F.floor(F.col("p1") / side), "sy": F.floor(F.col("p2") / side)}))
    squares = located.groupBy("sx", "sy").agg(F.min("loc").alias("square"),
                                              (F.sum("weight") >= min_samples).alias("crowded"))
    # A crowded location's vertex is its square, any other is a vertex itself.
    located = materialize(located.join(squares, ["sx", "sy"]).withColumn(
        "vertex", F.when(F.col("crowded"), F.col("square")).otherwise(F.col("loc"))))
    lone = located.where("not crowded").select(F.col("loc").alias("a"), F.col("p1").alias("a1"), F.col("p2").alias("a2"),
                                               "sx", "sy", cells_around(2).alias("o"))
    lone = lone.select("a", "a1", "a2", (F.col("sx") + F.col("o.x")).alias("sx"), (F.col("sy") + F.col("o.y")).alias("sy"))
    near = materialize(
        lone.join(located.select("sx", "sy", "p1", "p2", "weight", "vertex", "crowded"), ["sx", "sy"])
        .where(_distance(F.col("a1"), F.col("a2"), F.col("p1"), F.col("p2")) <= eps)
        .groupBy("a", "vertex", "crowded").agg(F.sum("weight").alias("weight")))
    lone_core = near.groupBy(F.col("a").alias("vertex")).agg(F.sum("weight").alias("n")).where(F.col("n") >= min_samples)
    crowded = located.where("crowded")
    core = materialize(crowded.select("vertex").distinct().unionByName(lone_core.select("vertex")))
    links = materialize(near.join(core, "vertex", "left_semi").select("a", "vertex").where("a <> vertex"))
    own = core.withColumnRenamed("vertex", "a")
    edges = links.join(own, "a", "left_semi").select(F.col("a").alias("u"), F.col("vertex").alias("v")).unionByName(
        _linked_squares(crowded, side, eps))
    border = links.join(own, "a", "left_anti").select(F.col("a").alias("vertex"), F.col("vertex").alias("core"))
    labels = assign_labels(core, edges, border, located.select("vertex"))
    return (points.where("p1 is not null and p2 is not null")
            .join(located.join(labels, "vertex").select("p1", "p2", "cluster"), ["p1", "p2"], "left")
            .select("point_id", F.coalesce("cluster", F.lit(-1)).alias("cluster")))


def cluster_legend(labels: DataFrame, id_col: str = "point_id") -> DataFrame:
    """(cluster, name, points, colour) for every distinct label, noise included.

    Labels are ordered by their smallest id and named ``'Кластер i'`` from 1
    in that order. Colours are derived from the position, so they are
    distinct between labels and stable between runs.
    """
    per_label = labels.groupBy("cluster").agg(F.min(id_col).alias("first_id"), F.count("*").alias("points"))
    order = dense_index(per_label, "first_id", "pos")
    # Spread successive positions over the 24-bit colour space.
    colour_value = F.pmod((F.col("pos") + 1) * F.lit(2654435761), F.lit(1 << 24))
    return (per_label.join(order, "first_id")
            .select("cluster",
                    F.concat(F.lit("Кластер "), (F.col("pos") + 1).cast("string")).alias("name"),
                    "points",
                    F.concat(F.lit("#"), F.upper(F.lpad(F.hex(colour_value), 6, "0"))).alias("colour")))
