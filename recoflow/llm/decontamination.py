"""Find benchmark items inside training documents.

An item counts as leaked when a document holds at least ``percent`` of its word
shingles, however long the document is. Items are partitioned by size, and each
partition takes as many MinHash samples (the smallest shingle hashes of an item)
as its largest items need: one more than the shingles that may be missing. So
every document that holds enough of an item holds one of its samples, and the
search loses nothing. What a sample finds is confirmed by counting the item's
shingles in the document.

Items are sent to all tasks in blocks of a fixed size. Documents stay where they
are, so neither a hot item nor a long document gathers rows in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.llm.rows import text_hash
from recoflow.llm.words import chunks, shingle_sets
from recoflow.operators.tables import materialize

SHINGLE_WORDS = 5
HELD_PERCENT = 80
# Item shingles sent to the tasks at a time: 16 MB.
BLOCK_SHINGLES = 2_000_000
_FILTER_BITS = 22


def _item_sets(items: DataFrame, shingle_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column("text")):
                hashes, first = shingle_sets(batch.column("text").slice(a, b - a), shingle_words)
                yield pa.record_batch(
                    [batch.column("item_id").slice(a, b - a),
                     pa.ListArray.from_arrays(pa.array(first, pa.int32()), hashes.view(np.int64))],
                    names=["item_id", "shingles"])

    return (items.select(F.col("item_id").cast("long"), "text")
            .mapInArrow(run, "item_id long, shingles array<long>").where(F.size("shingles") > 0))


class ItemSearch:
    """The shingle sets of a block of items, ready to be looked for in documents."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        samples = []
        for item, shingles in enumerate(sets):
            largest = (1 << len(shingles).bit_length()) - 1
            samples += [(h, item) for h in shingles[:largest * (100 - percent) // 100 + 1].tolist()]
        samples.sort()
        self.hashes = np.array([h for h, _ in samples], dtype=np.uint64)
        self.items = np.array([i for _, i in samples], dtype=np.int64)
        self.seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.seen[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, shingles held) for every item that a text holds enough of."""
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
        low, high = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        at, low, high = at[high > low], low[high > low], high[high > low]
        text = np.searchsorted(first, at, side="right") - 1
        found = {(t, item) for t, a, b in zip(text.tolist(), low.tolist(), high.tolist())
                 for item in self.items[a:b].tolist()}
        for t, item in sorted(found):
            wanted = self.sets[item]
            held = int(np.isin(wanted, hashes[first[t]:first[t + 1]], assume_unique=True).sum())
            if held * 100 >= len(wanted) * self.percent:
                yield t, item, held


def leaked_items(docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS,
                 percent: int = HELD_PERCENT) -> DataFrame:
    """One row per document and item it holds: doc_id, text_hash, item_id, shingles_held, item_shingles.

    Null and empty texts hold nothing and are found nowhere. An item of fewer
    than ``shingle_words`` words is found only where it is the whole document.
    Repeated documents or items give a row each.
    """
    spark = docs.sparkSession
    sets = materialize(_item_sets(items, shingle_words))
    blocks = (sets.agg(F.sum(F.size("shingles"))).first()[0] or 0) // BLOCK_SHINGLES + 1
    found = []
    for block in range(blocks):
        rows = sets.where(F.pmod(F.xxhash64("shingles"), F.lit(blocks)) == block).toArrow().combine_chunks()
        ids = rows.column("item_id").to_pylist()
        shared = spark.sparkContext.broadcast(
            [np.asarray(s, dtype=np.int64).view(np.uint64) for s in rows.column("shingles").to_pylist()])

        def run(batches: Iterator[pa.RecordBatch], shared=shared, ids=ids) -> Iterator[pa.RecordBatch]:
            search = ItemSearch(shared.value, percent)
            for batch in batches:
                for a, b in chunks(batch.column("text")):
                    hits = list(search.find(*shingle_sets(batch.column("text").slice(a, b - a), shingle_words)))
                    yield pa.record_batch(
                        [*(batch.column(name).take(pa.array([a + t for t, _, _ in hits], pa.int64()))
                           for name in ("doc_id", "text_hash")),
                         pa.array([ids[i] for _, i, _ in hits], pa.int64()),
                         pa.array([n for _, _, n in hits], pa.int64()),
                         pa.array([len(shared.value[i]) for _, i, _ in hits], pa.int64())],
                        names=["doc_id", "text_hash", "item_id", "shingles_held", "item_shingles"])

        found.append(docs.select(F.col("doc_id").cast("long"), text_hash().alias("text_hash"), "text").mapInArrow(
            run, "doc_id long, text_hash long, item_id long, shingles_held long, item_shingles long"))
    return reduce(DataFrame.unionByName, found)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the items."""
    return leaked_items(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                        spark.read.parquet(f"{tables_dir}/benchmark.parquet")).drop("text_hash")
