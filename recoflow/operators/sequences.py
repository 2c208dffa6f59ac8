"""Consecutive events per key, however many events one key has."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recoflow.operators.tables import materialize


def global_positions(events: DataFrame, order: list[str], payload: list[str] | tuple = ()) -> DataFrame:
    """(_g, *order, *payload): every row with its position 0, 1, ... in ``order``.

    Rows are range-partitioned on ``order``, so a key with a third of all
    rows is cut into many partitions; each partition numbers its own rows
    and adds the row counts of the partitions before it (a table of one row
    per partition).
    """
    spark = events.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (events.select(*order, *payload).repartitionByRange(parts, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = materialize(ordered.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)))
    counts = ordered.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .select((F.col("_offset") + F.col("_local")).alias("_g"), *order, *payload))


def consecutive_pairs(events: DataFrame, key: str, time_col: str, tie_col: str,
                      payload: list[str] | tuple = ()) -> DataFrame:
    """(key, from_time, from_<tie>, to_time, to_<tie>) for consecutive events of each key.

    Columns of ``payload`` follow as from_<column> and to_<column>. Events are
    ordered by (key, time_col, tie_col), which must be unique.
    With every event at its global position (see ``global_positions``), an
    equi-join of position g with g + 1 pairs neighbours, across partition
    boundaries too.
    """
    placed = global_positions(events, [key, time_col, tie_col], payload)
    columns = [tie_col, *payload]
    current = placed.select("_g", key, F.col(time_col).alias("from_time"),
                            *(F.col(c).alias(f"from_{c}") for c in columns))
    following = placed.select((F.col("_g") - 1).alias("_g"), F.col(key).alias("_next_key"),
                              F.col(time_col).alias("to_time"), *(F.col(c).alias(f"to_{c}") for c in columns))
    return (current.join(following, "_g").where(F.col(key) == F.col("_next_key"))
            .select(key, "from_time", f"from_{tie_col}", "to_time", f"to_{tie_col}",
                    *(f"{way}_{c}" for c in payload for way in ("from", "to"))))


def with_previous(rows: DataFrame, key: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """``rows`` with ``previous_<column>`` of the row before it of the same key, null for the first.

    Rows are range-partitioned on key and order, which together must be
    unique, so a key with a third of all rows is cut into many parts. Each part looks
    back within itself; its first row looks at the last row of the part before (a
    table of one row per part).
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(rows.repartitionByRange(parts, *key, *order).withColumn("_part", F.spark_partition_id()))
    last = ordered.groupBy("_part").agg(F.max(F.struct(*key, *order, *(F.col(c).alias(f"_{c}") for c in columns)))
                                        .alias("_last"))
    carried = last.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_last"))
    within = Window.partitionBy("_part", *key).orderBy(*order)
    same_key = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_last.{k}")) for k in key))
    previous = {f"previous_{c}": F.when(F.col("_place") > 1, F.lag(c).over(within))
                .when(same_key, F.col(f"_last._{c}")) for c in columns}
    return (ordered.join(F.broadcast(carried), "_part").withColumn("_place", F.row_number().over(within))
            .withColumns(previous).drop("_part", "_last", "_place"))
