"""Delete runs of lines, and single long lines, that an earlier document, or the same one, already has.

A document is the row of its line hashes. From every window of ``window`` lines
the smallest hash is selected as a fingerprint (winnowing), so two documents
that share a run of at least that many lines always share a fingerprint. Only
around fingerprints that occur more than once are the windows themselves
compared. A window is deleted where it occurred before; overlapping windows
extend a match both ways to the whole repeated run. A long line is a passage of
its own, so it is also compared alone, whatever stands around it.

"Before" means in a document with a smaller id, or further up in the same one.
Lines are compared as they are; empty lines are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.llm.rows import fold, text_hash, unfold
from recoflow.llm.words import LINE_BREAK, SPACE, Words, chunks, mix, split_words, text_buffers
from recoflow.operators.tables import materialize

WINDOW_LINES = 2
# A line is long from so many words on, or from so many bytes where a script has no spaces between words.
LONG_LINE_WORDS, LONG_LINE_BYTES = 50, 600


def _long_lines(lines: Words) -> np.ndarray:
    """Which lines are long."""
    inside = ~SPACE[lines.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begun = np.concatenate([[0], np.cumsum(begins)])
    # A line's first word may follow the text before it without a space.
    words = begun[lines.ends] - begun[np.minimum(lines.starts + 1, lines.ends)] + inside[lines.starts]
    return (words >= LONG_LINE_WORDS) | (lines.ends - lines.starts >= LONG_LINE_BYTES)


def line_windows(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """One row per window of lines, and per long line: doc_id, text_hash, at, lines (their numbers), fingerprint, content."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column("text")):
                rows = batch.slice(a, b - a)
                lines = split_words(rows.column("text"), keep_case=True, gaps=LINE_BREAK)
                breaks = np.concatenate([[0], np.cumsum(lines.data == 10)])
                text = np.repeat(np.arange(b - a), np.diff(lines.first))
                _, offsets = text_buffers(rows.column("text"))
                number = breaks[lines.starts] - breaks[offsets[:-1]][text]
                at = np.flatnonzero(text[window - 1:] == text[:len(text) - window + 1]) if len(text) >= window else text[:0]
                spread = at[:, None] + np.arange(window)
                hashes = lines.hashes[spread]
                content = np.zeros(len(at), dtype=np.uint64)
                for place in range(window):
                    content = mix(content * np.uint64(31) + hashes[:, place])
                fingerprint = hashes.min(axis=1) if len(at) else content
                long = np.flatnonzero(_long_lines(lines))
                alone = mix(lines.hashes[long] + np.uint64(1))
                ends = np.concatenate([np.arange(len(at) + 1) * window, len(at) * window + np.arange(1, len(long) + 1)])
                at = np.concatenate([at, long])
                yield pa.record_batch(
                    [rows.column("doc_id").take(pa.array(text[at])), rows.column("text_hash").take(pa.array(text[at])),
                     pa.array(number[at], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                              np.concatenate([number[spread].ravel(), number[long]]).astype(np.int32)),
                     pa.array(np.concatenate([fingerprint, alone]).view(np.int64)),
                     pa.array(np.concatenate([content, alone]).view(np.int64))],
                    names=["doc_id", "text_hash", "at", "lines", "fingerprint", "content"])

    return docs.select("doc_id", "text_hash", "text").mapInArrow(
        run, "doc_id long, text_hash long, at long, lines array<int>, fingerprint long, content long")


def repeated_lines(keyed: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """(doc_id, text_hash, repeated): the numbers of each document's lines that lie in repeated runs or are long and repeated."""
    windows = materialize(line_windows(keyed, window))
    shared = windows.groupBy("fingerprint").agg(F.count("*").alias("n")).where("n > 1").select("fingerprint")
    windows = materialize(windows.join(materialize(shared).hint("merge"), "fingerprint", "left_semi"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "at")
    first = materialize(windows.groupBy("content").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                        .where("n > 1").drop("n"))
    later = windows.join(first.hint("merge"), "content").where(place > F.col("first"))
    return later.select("doc_id", "text_hash", F.explode("lines").alias("line")).groupBy("doc_id", "text_hash").agg(
        F.collect_set("line").alias("repeated"))


def _without(text: str, numbers: str) -> Column:
    """The text without the lines of these numbers, in time linear in its lines."""
    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(numbers))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # As the argument of a function, the text is split once and not for every line.
    return F.transform(F.array(F.split(text, "\n")), rest)[0]


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """``docs`` without the lines of repeated runs and repeated long lines, with column lines_dropped added.

    A document whose lines are all repeated keeps an empty text. Null texts stay
    null. Documents of fewer lines than a window lose only long lines. Rows that
    repeat an id and a text count as one document. Other columns stay as they
    are, whatever their names, but for an earlier lines_dropped.
    """
    keep, columns = ["doc_id", "text"], [c for c in docs.columns if c != "lines_dropped"]
    keyed = fold(docs.drop("lines_dropped"), keep).withColumn("text_hash", text_hash())
    found = repeated_lines(keyed.select(F.col("doc_id").cast("long"), "text_hash", "text"), window).select(
        F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"), "repeated")
    joined = keyed.join(found, keyed["doc_id"].eqNullSafe(found["of_id"]) & (keyed["text_hash"] == found["of_hash"]), "left")
    left = joined.withColumn("text", F.when(F.col("repeated").isNull(), F.col("text")).otherwise(_without("text", "repeated")))
    return unfold(left, columns, keep, F.coalesce(F.size("repeated"), F.lit(0)).alias("lines_dropped"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the runs of lines and the long lines that earlier ones have."""
    return drop_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
