"""All stages from documents to packed sequences, on tables with columns whose names the stages use themselves."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from recoflow.operators.tables import materialize

EXTRA = ["common", "highest", "accepted", "perplexity", "text_hash", "of_id", "of_hash", "of_text", "repeated",
         "lines_dropped", "others", "ref", "node", "a.b"]


def test_stages_keep_other_columns_and_lose_no_token(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.select("*", *[F.concat(F.lit(f"{name} "), F.col("doc_id").cast("string")).alias(name) for name in EXTRA])
    n = docs.count()
    for title, stage in STAGES[:-1]:
        left = materialize(stage(spark, docs, folder))
        assert left.columns == docs.columns, title
        rows = left.select("doc_id", *[f"`{name}`" for name in EXTRA]).collect()
        assert 0 < len(rows) <= n, title
        assert all(row[name] == f"{name} {row.doc_id}" for row in rows for name in EXTRA), title
        docs, n = left, len(rows)
    pieces = STAGES[-1][1](spark, docs, folder).collect()
    tokens = Counter()
    for piece in pieces:
        tokens[piece.doc_id, piece.doc_tokens] += len(piece.ids)
    assert sum(count // size for (_, size), count in tokens.items()) == n
    assert all(count % size == 0 for (_, size), count in tokens.items())


def test_good_text_is_told_by_its_words_not_its_letters(spark, tmp_path):
    """The same letters in words that trusted text doesn't have are no good text."""
    rng = random.Random(14)
    known = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(40)]
    rows = [(i, " ".join(rng.choices(known, k=80)), "en") for i in range(200)]
    rows += [(1000 + i, " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80)), "en") for i in range(50)]
    spark.createDataFrame([(i, 1) for i in range(100)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = {row.doc_id for row in STAGES[0][1](spark, docs, str(tmp_path)).collect()}
    assert left == set(range(200))
