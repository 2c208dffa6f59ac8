"""The radius at which each point becomes a core point, to choose a clustering radius by."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recoflow.operators.clustering import box_distances, cells_around, is_finite, locations_of
from recoflow.operators.tables import materialize

# Cells with more locations are split before their locations are looked at.
_CELL_LOCATIONS = 32


def _on_grid(rows: DataFrame, side: float) -> DataFrame:
    return rows.withColumns({"cx": F.floor(F.col("p1") / side), "cy": F.floor(F.col("p2") / side)})


def _grid(located: DataFrame, side: float) -> DataFrame:
    """(cx, cy, n, weight, box) of every cell that has locations."""
    return _on_grid(located, side).groupBy("cx", "cy").agg(
        F.count("*").alias("n"), F.sum("weight").alias("weight"),
        F.struct(F.min("p1").alias("x0"), F.max("p1").alias("x1"), F.min("p2").alias("y0"), F.max("p2").alias("y1"))
        .alias("box"))


def _finest_side(located: DataFrame) -> float:
    """A cell side at which even the densest region has only a few locations a cell."""
    row = located.agg(F.count("*").alias("n"), *(F.percentile_approx(c, [0.05, 0.95]).alias(c) for c in ("p1", "p2"))).first()
    width, height = (row[c][1] - row[c][0] for c in ("p1", "p2"))
    side = math.sqrt(width * height / row["n"]) or max(width, height) / row["n"] or 1.0
    while (most := _grid(located, side).agg(F.max("n")).first()[0]) > _CELL_LOCATIONS:
        side /= 2 ** max(1, math.ceil(math.log(most / _CELL_LOCATIONS, 4)))
    return side


def _reachable(candidates: DataFrame, min_samples: int) -> DataFrame:
    """Drop cells that are farther away than cells with enough points together."""
    here = F.struct(F.col("p1").alias("x0"), F.col("p1").alias("x1"), F.col("p2").alias("y0"), F.col("p2").alias("y1"))
    nearest, farthest = box_distances(here, F.col("box"))
    outwards = Window.partitionBy("loc").orderBy("farthest").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    enough = F.when(F.sum("weight").over(outwards) >= min_samples, F.col("farthest"))
    return (candidates.withColumns({"nearest": nearest, "farthest": farthest}).withColumn("enough", enough)
            .withColumn("limit", F.min("enough").over(Window.partitionBy("loc")))
            .where("nearest <= limit").drop("nearest", "farthest", "enough", "limit"))


def core_radii(points: DataFrame, min_samples: int) -> DataFrame:
    """(point_id, core_radius): the least radius within which a point has ``min_samples`` points, itself included.

    Points without two finite coordinates are left out, also as neighbours.
    core_radius is null if there are fewer than ``min_samples`` points.

    Locations are laid on a fine grid. One whose own and eight surrounding
    cells hold enough points needs to look no farther than three cells; all
    others are tried again on a grid twice as coarse, until none is left. Of the
    cells in reach only those stay that can hold one of the nearest points,
    judged by their bounding boxes and numbers of points; crowded ones are split
    first. Isolated points and crowded regions therefore cost about as
    much as any other.
    """
    points = points.where(is_finite("p1") & is_finite("p2"))
    located = materialize(locations_of(points))
    if (located.agg(F.sum("weight")).first()[0] or 0) < min_samples:
        return points.select("point_id", F.lit(None).cast("double").alias("core_radius"))
    side, rest, found = _finest_side(located), located.select("loc", "p1", "p2"), []
    while not rest.isEmpty():
        grid, placed = materialize(_grid(located, side)), _on_grid(rest, side)
        shift = {c: F.col(c) + F.col(f"o.{d}") for c, d in (("cx", "x"), ("cy", "y"))}
        own = placed.select("cx", "cy", F.col("cx").alias("of_x"), F.col("cy").alias("of_y")).distinct()
        full = materialize(own.withColumn("o", cells_around(1)).withColumns(shift).join(grid, ["cx", "cy"])
                           .groupBy(F.col("of_x").alias("cx"), F.col("of_y").alias("cy")).agg(F.sum("weight").alias("total"))
                           .where(F.col("total") >= min_samples).drop("total"))
        near = (placed.join(full, ["cx", "cy"]).withColumn("o", cells_around(3)).withColumns(shift).drop("o")
                .join(grid, ["cx", "cy"]).withColumn("side", F.lit(side)))
        found.append(materialize(_reachable(near, min_samples)))
        rest = materialize(placed.join(full, ["cx", "cy"], "left_anti").select("loc", "p1", "p2"))
        # Points that are still alone after many steps are far away from all others.
        side *= 2 if len(found) < 8 else 16
    candidates = reduce(DataFrame.unionByName, found)
    while crowded := [r["side"] for r in candidates.where(F.col("n") > _CELL_LOCATIONS).select("side").distinct().collect()]:
        split = []
        for side in crowded:
            finer = _grid(located, side / 4).withColumns({"px": F.shiftright("cx", 2), "py": F.shiftright("cy", 2)})
            split.append(candidates.where((F.col("side") == side) & (F.col("n") > _CELL_LOCATIONS))
                         .select("loc", "p1", "p2", F.col("cx").alias("px"), F.col("cy").alias("py"))
                         .join(finer, ["px", "py"]).drop("px", "py").withColumn("side", F.lit(side / 4)))
        kept = candidates.where(F.col("n") <= _CELL_LOCATIONS)
        candidates = materialize(_reachable(reduce(DataFrame.unionByName, split, kept), min_samples))
    sides = [r["side"] for r in candidates.select("side").distinct().collect()]
    members = reduce(DataFrame.unionByName, (
        _on_grid(located, side).select("cx", "cy", F.lit(side).alias("side"), F.col("p1").alias("q1"),
                                       F.col("p2").alias("q2"), F.col("weight").alias("points")) for side in sides))
    distance = F.sqrt(F.pow(F.col("p1") - F.col("q1"), 2) + F.pow(F.col("p2") - F.col("q2"), 2))
    outwards = Window.partitionBy("loc").orderBy("distance").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    radii = (candidates.join(members, ["side", "cx", "cy"]).select("loc", "points", distance.alias("distance"))
             .withColumn("reached", F.sum("points").over(outwards)).where(F.col("reached") >= min_samples)
             .groupBy("loc").agg(F.min("distance").alias("core_radius")))
    return points.join(located.join(radii, "loc").select("p1", "p2", "core_radius"), ["p1", "p2"]).select(
        "point_id", "core_radius")
