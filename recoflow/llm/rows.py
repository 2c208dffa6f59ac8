"""Keep or drop documents by a result that names them, and carry their other columns along."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_hash() -> Column:
    """Tells documents of one id apart."""
    return F.xxhash64("text")


def match_documents(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` with ("left_semi") or without ("left_anti") the rows of ``found``, which has doc_id and text_hash."""
    found = found.select(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_text")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["of_id"]) & (text_hash() == found["of_text"]), how)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def fold(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs``, and all others in one struct, where their names clash with nothing."""
    others = [_quoted(c) for c in docs.columns if c not in keep]
    return docs.select(*keep, *([F.struct(*others).alias("others")] if others else []))


def unfold(folded: DataFrame, columns: list[str], keep: list[str], *more: Column) -> DataFrame:
    """Undo ``fold``: ``columns`` are those the documents had, ``more`` are new ones."""
    return folded.select(*[F.col(c) if c in keep else F.col("others")[c].alias(c) for c in columns], *more)
