"""Toxicity scores by a sparse linear model over hashed word patterns.

Features are words, pairs of neighbours and pairs with one word between them,
hashed to a table of fixed size. The model is logistic regression trained by
FTRL-proximal: every weight has its own learning rate, and L1 keeps all weights
at zero that the examples do not clearly support. The few that remain are sent
to all tasks, which score every document where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoflow.llm.words import SIGNS, chunks, distinct_per_text, mix, split_words

HASH_BITS = 20
# Labelled documents to learn from, at most; which ones is decided by a hash of their ids.
MAX_EXAMPLES = 20_000
EPOCHS = 4
TOXIC_FROM = 0.7


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(indices, first): the feature indices of each text, repeats included."""
    words = split_words(texts, gaps=SIGNS)
    w, n = words.hashes, len(words.hashes)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    found, owner = [w], [text]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap] if n > gap else np.zeros(0, dtype=bool)
        found.append(mix(w[:n - gap][same] * np.uint64(2 * gap + 1) + w[gap:][same]) if n > gap else w[:0])
        owner.append(text[gap:][same] if n > gap else text[:0])
    index = np.concatenate(found) >> np.uint64(64 - HASH_BITS)
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return index[order].astype(np.int64), np.searchsorted(owner[order], np.arange(len(texts) + 1))


class Ftrl:
    """Logistic regression by FTRL-proximal; the last weight is the bias.

    alpha, beta: learning rate. l1: what a weight must gather to leave zero.
    emphasis: how much more a toxic example counts, as they are rare.
    """

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 20.0, emphasis: float = 8.0):
        self.alpha, self.beta, self.l1, self.emphasis = alpha, beta, l1, emphasis
        self.z = np.zeros((1 << HASH_BITS) + 1)
        self.n = np.zeros((1 << HASH_BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, shrunk / (self.beta + np.sqrt(n)) * self.alpha)

    def learn(self, at: np.ndarray, label: int) -> None:
        """One step on an example with the given features set to 1."""
        w = self.weights(at)
        error = (1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label) * (self.emphasis if label else 1.0)
        n = self.n[at]
        self.z[at] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + error * error


def train(documents: DataFrame, max_examples: int = MAX_EXAMPLES) -> tuple[np.ndarray, np.ndarray]:
    """(indices, weights) that are not zero, learnt from rows (doc_id, text, toxic).

    FTRL learns from one example after another, so one task trains, on the
    features of at most ``max_examples`` documents.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column("text")):
                index, first = features(batch.column("text").slice(a, b - a))
                index, first = distinct_per_text(index, first)
                yield pa.record_batch(
                    [batch.column("order").slice(a, b - a), batch.column("toxic").slice(a, b - a),
                     pa.ListArray.from_arrays(pa.array(first, pa.int32()), index.astype(np.int32))],
                    names=["order", "toxic", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, examples = Ftrl(), []
        for batch in batches:
            examples += [(np.append(f.values.to_numpy(), 1 << HASH_BITS), label)
                         for f, label in zip(batch.column("features"), batch.column("toxic").to_pylist())]
        for _ in range(EPOCHS):
            for at, label in examples:
                model.learn(at, label)
        weights = model.weights()
        at = np.flatnonzero(weights)
        yield pa.record_batch([pa.array(at), pa.array(weights[at])], names=["at", "weight"])

    examples = documents.select(F.xxhash64("doc_id", "text").alias("order"), F.col("toxic").cast("int"), "text")
    rows = (examples.mapInArrow(extract, "order long, toxic int, features array<int>")
            .orderBy("order").limit(max_examples).coalesce(1).mapInArrow(fit, "at long, weight double").toPandas())
    return rows["at"].to_numpy(), rows["weight"].to_numpy()


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(doc_id, score) of every document, from 0 to 1, over its whole text; null counts as empty."""
    weights = np.zeros((1 << HASH_BITS) + 1)
    weights[model[0]] = model[1]
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            for a, b in chunks(batch.column("text")):
                index, first = features(batch.column("text").slice(a, b - a))
                known = np.flatnonzero(weights[index])
                index, first = distinct_per_text(index[known], np.searchsorted(known, first))
                totals = np.concatenate([[0], np.cumsum(weights[index])])
                total = weights[-1] + totals[first[1:]] - totals[first[:-1]]
                yield pa.record_batch([batch.column("doc_id").slice(a, b - a),
                                       pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def is_held_out(doc_id: str) -> F.Column:
    """A third of the documents, by a checksum of their ids, from which nothing is learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from labelled documents that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where("toxic is not null and doc_id is not null")
    # The hash that orders examples picks their labels first, so at most MAX_EXAMPLES rows are broadcast.
    chosen = labels.where(~is_held_out("doc_id")).select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "toxic").limit(MAX_EXAMPLES)
    model = train(docs.join(F.broadcast(chosen), "doc_id"))
    return score(docs, model).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
