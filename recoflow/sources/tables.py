"""Readers for the Parquet tables, always with an explicit schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from recoflow.sources import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """Lazy handles on every table of one folder."""

    spark: SparkSession
    tables_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.BY_NAME:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)
