"""Place rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns, each claiming its most preferred free slot, until
the table is full. All shards get the same number of slots, give or take one,
and when a shard is added or removed few slots change hands. A row's key is
hashed to a slot, so placing it is one lookup.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
SHARDS = 64


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[str]:
    """The shard of every slot. ``size`` must be prime and at least the number of shards."""
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shards must be distinct, at least one, and no more than the slots")
    if size < 2 or not all(size % n for n in range(2, math.isqrt(size) + 1)):
        raise ValueError("the number of slots must be prime, or a shard's order would miss some of them")
    steps = []
    for shard in shards:
        digest = hashlib.sha256(shard.encode()).digest()
        steps.append([int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:16], "big") % (size - 1) + 1])
    table: list[str | None] = [None] * size
    for turn in range(size):
        step = steps[turn % len(shards)]
        while table[step[0]] is not None:
            step[0] = (step[0] + step[1]) % size
        table[step[0]] = shards[turn % len(shards)]
    return table


def place(rows: DataFrame, shards: list[str], key: str, otherwise: str, size: int = TABLE_SIZE) -> DataFrame:
    """Add columns slot and shard to ``rows``.

    Rows with equal keys share a shard. Rows without a key are spread by the
    column ``otherwise``. The broadcast table always has ``size`` rows.
    """
    table = rows.sparkSession.createDataFrame(list(enumerate(lookup_table(shards, size))), "slot long, shard string")
    slot = F.pmod(F.when(F.col(key).isNull(), F.xxhash64(otherwise)).otherwise(F.xxhash64(key)), F.lit(size))
    return rows.drop("slot", "shard").withColumn("slot", slot).join(F.broadcast(table), "slot", "left")


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write placed rows to one folder per shard, each in up to ``files_per_shard`` files."""
    part = F.pmod(F.xxhash64("slot"), F.lit(files_per_shard))
    placed.repartition("shard", part).write.partitionBy("shard").parquet(path)


def shard_names(n: int = SHARDS) -> list[str]:
    return [f"shard-{i:05d}-of-{n:05d}" for i in range(n)]


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, with the size of its text in bytes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return place(docs, shard_names(), "doc_id", "text").select(
        "doc_id", "slot", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("text_bytes"))
