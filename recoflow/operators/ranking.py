"""Global ranks without moving a table into one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recoflow.operators.tables import materialize


def dense_index(df: DataFrame, column: str, name: str = "index") -> DataFrame:
    """(column, name): distinct values of ``column`` numbered 0, 1, ... in ascending order.

    The values are range-partitioned and sorted; each partition numbers its
    own rows and adds the count of all earlier partitions, as
    ``zipWithIndex`` does. Only one count per partition reaches a window.
    """
    values = df.select(column).distinct()
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ordered = (values.repartitionByRange(parts, column).sortWithinPartitions(column)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = materialize(
        ordered.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)))
    counts = ordered.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .select(column, (F.col("_offset") + F.col("_local")).cast("int").alias(name)))
