"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A load of new
documents is reduced to one row per digest, anti-joined with the index by a
sort-merge join that leaves the index where it lies, and what remains is
appended. Everything is built-in Spark SQL.

Texts are equal when they are the same after each run of ASCII white space has
become one space; null counts as empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.operators.tables import materialize
from recoflow.session import work_dir

INDEX_BUCKETS = 32
INDEX_SCHEMA = "digest string, keep_id long, keep_row long"


def text_digest(text) -> F.Column:
    """SHA-256, in lower-case hex, of a text with normalised white space."""
    # Single spaces, by far the most runs, need no replacement.
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")),
                                   r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "), 256)


class DigestIndex:
    """Digests of all texts kept so far, with the document that stays for each.

    ``table`` is the name in the session's catalog, ``path`` the folder of its
    files. Opening the same path again continues the index. Digests are only
    ever appended; a load that fails before its append leaves nothing behind.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int = INDEX_BUCKETS):
        self.spark, self.table = spark, table
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({INDEX_SCHEMA}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'")
        self.buckets = buckets

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Append the digests that the index lacks; of equal ones the smallest id stays.

        ``digests`` has digest, doc_id and a unique number ``row``, which
        decides between rows of one id. A null id comes after all others.
        """
        first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
        candidates = digests.groupBy("digest").agg(first.alias("first"))
        new = candidates.join(self.read().select("digest").hint("merge"), "digest", "left_anti")
        (new.select("digest", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"))
         .repartition(self.buckets, "digest").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))


def digest_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, row) of every document, stored: texts are read and hashed once."""
    return materialize(docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("digest"),
                                   F.monotonically_increasing_id().alias("row")))


def exact_duplicates(digests: DataFrame, index: DigestIndex, loads: int = 2) -> DataFrame:
    """Add documents to the index and tell for each which document stays.

    The documents are added in ``loads`` steps in ascending order of their
    ids, as data arrives, so the smallest id of equal texts is the one that
    stays. One row per document, repeated rows included: doc_id, keep_id,
    group_size, kept, text_sha256. Exactly one row of equal texts is kept.
    """
    cuts = digests.approxQuantile("doc_id", [i / loads for i in range(1, loads)], 0.01)
    edges = [None, *sorted(set(cuts)), None]
    for low, high in zip(edges[:-1], edges[1:]):
        load = digests if low is None else digests.where((F.col("doc_id") > low) | F.col("doc_id").isNull())
        index.add(load if high is None else load.where(F.col("doc_id") <= high))
    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    # Stored, so that both sides of the last join are plain shuffles and Spark can split a digest that many share.
    groups = materialize(sizes.join(index.read(), "digest"))
    return digests.join(groups.hint("merge"), "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document with the same text that stays."""
    digests = digest_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    index = DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}", work_dir(spark, "text-digests"))
    return exact_duplicates(digests, index)


EXACT_DUPLICATES_SQL = r"""
WITH d AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
