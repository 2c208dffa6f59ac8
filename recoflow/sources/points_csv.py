"""Reading 2-D points from CSV text with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoflow.operators.tables import materialize

POINTS_HEADER = "P1,P2"


def read_points_csv(spark: SparkSession, path: str) -> DataFrame:
    """(line, P1, P2) from headed ``P1,P2`` CSV files; a malformed line fails the read.

    Lines are numbered from 1 after each file's header, continuing across
    files in name order. Each input split numbers its own lines and adds the
    line count of the splits before it, so no single task sees every line.
    """
    raw = spark.read.text(path).select(
        F.col("value"), F.input_file_name().alias("_file"),
        F.input_file_block_start().alias("_block"), F.monotonically_increasing_id().alias("_mid"))
    raw = materialize(raw)
    splits = raw.groupBy("_file", "_block").agg(F.min("_mid").alias("_first"), F.count("*").alias("_n"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    file_before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.coalesce(F.sum("_n").over(file_before), F.lit(0)).alias("_in_file"))
    files_before = (splits.groupBy("_file").agg(F.lit(1).alias("_one"))
                    .select("_file", F.count("*").over(Window.orderBy("_file")).alias("_files_upto")))
    numbered = (raw.join(F.broadcast(offsets), ["_file", "_block"])
                .join(F.broadcast(files_before), "_file")
                .withColumn("_pos", F.col("_mid") - F.col("_first"))
                .withColumn("_is_header", (F.col("_in_file") + F.col("_pos")) == 0)
                .withColumn("line", F.col("_offset") + F.col("_pos") - F.col("_files_upto") + 1))
    header_ok = F.when(F.col("_is_header") & (F.trim("value") != POINTS_HEADER),
                       F.raise_error(F.concat(F.lit("unexpected CSV header: "), F.col("value"))))
    data = numbered.where(~F.col("_is_header") | header_ok.isNotNull())
    parsed = F.from_csv(F.col("value"), "P1 DOUBLE, P2 DOUBLE", {"mode": "FAILFAST"})
    fields = F.size(F.split(F.col("value"), ","))
    checked = F.when((fields == 2) & parsed["P1"].isNotNull() & parsed["P2"].isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("malformed CSV line: "), F.coalesce(F.col("value"), F.lit("")))))
    return (data.select(F.col("line").cast("bigint").alias("line"), checked.alias("_p"))
            .select("line", F.col("_p.P1").alias("P1"), F.col("_p.P2").alias("P2")))
