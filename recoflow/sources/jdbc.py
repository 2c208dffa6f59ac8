"""Parallel reads of a table or subquery from a JDBC database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_ranges(spark: SparkSession, url: str, query: str, partition_column: str,
                     lower_bound, upper_bound, num_partitions: int,
                     driver: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``(query)`` through JDBC in ``num_partitions`` parallel ranges of a column.

    The subquery runs in the database, so filters written into it are pushed
    down; Spark adds a range predicate on ``partition_column`` per partition.
    Bounds only shape the ranges: rows outside them are still read by the
    first and last partition.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", f"({query}) source_rows")
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound))
              .option("upperBound", str(upper_bound))
              .option("numPartitions", str(num_partitions)))
    if driver:
        reader = reader.option("driver", driver)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
