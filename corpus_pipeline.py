"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All stages but
the last return the columns they got, whatever the names of those they don't use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.llm.decontamination import leaked_items
from recoflow.llm.language_model import text_quality, trusted_documents
from recoflow.llm.line_dedup import drop_repeated_lines
from recoflow.llm.near_dedup import near_duplicates
from recoflow.llm.packing import pack_documents
from recoflow.llm.rows import fold, match_documents, unfold
from recoflow.operators.tables import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are unlikely under a model of trusted text."""
    used = ["doc_id", "lang", "text"]
    folded = fold(docs, used)
    judged = text_quality(folded, trusted_documents(spark, sf_dir), folded.columns)
    return unfold(judged.where("accepted"), docs.columns, used)


def drop_repeated_runs(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete lines that repeat a run of lines of an earlier document, and documents of which nothing is left."""
    used = ["doc_id", "text", "n_chars"]
    left = drop_repeated_lines(fold(docs, used)).where("lines_dropped = 0 or trim(text) <> ''")
    n_chars = F.when(F.col("lines_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return unfold(left.withColumn("n_chars", n_chars), docs.columns, used)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return match_documents(docs, near_duplicates(docs).where("kept"), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return match_documents(docs, leaked_items(docs, items), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("good text", keep_good_text),
    ("repeated lines", drop_repeated_runs),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packed sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
