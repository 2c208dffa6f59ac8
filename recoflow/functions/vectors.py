"""Expressions over cluster-weight maps and dense vectors.

A weight map is ``MAP<INT, DOUBLE>``; a key missing from a map weighs 0. All
functions here are built-in column expressions, so they stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MAP_TYPE = "map<int,double>"


def empty_map() -> Column:
    return F.expr("map()").cast(MAP_TYPE)


def or_empty(m: Column) -> Column:
    """A null map counts as an empty one."""
    return F.coalesce(m, empty_map())


def sorted_entries(m: Column) -> Column:
    """Entries of ``m`` sorted by key, as ``ARRAY<STRUCT<key, value>>``.

    Arrays of structs order element by element by (key, value) and a longer
    list beats its own prefix, so this column ranks versions that tie on
    time. A null map gives an empty list.
    """
    return F.array_sort(F.map_entries(or_empty(m)))


def sparse_distance(a: Column, b: Column) -> Column:
    """Euclidean distance of two maps over the union of their keys."""
    squares = F.map_zip_with(
        or_empty(a), or_empty(b),
        lambda _k, x, y: F.pow(F.coalesce(x, F.lit(0.0)) - F.coalesce(y, F.lit(0.0)), 2))
    return F.sqrt(F.aggregate(F.map_values(squares), F.lit(0.0), lambda acc, x: acc + x))


def weight_sum(m: Column) -> Column:
    return F.aggregate(F.map_values(or_empty(m)), F.lit(0.0), lambda acc, x: acc + x)


def dense_distance(a: Column, b: Column) -> Column:
    """Euclidean distance of two arrays of equal length; unequal lengths raise."""
    checked = F.when(F.size(a) == F.size(b), a).otherwise(
        F.raise_error(F.lit("vectors of unequal length")))
    squares = F.zip_with(checked, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x))


def dense_over(m: Column, keys: Sequence[int]) -> Column:
    """The weights of ``m`` at ``keys`` in that order, a missing key giving 0."""
    key_array = F.array(*[F.lit(int(k)) for k in keys])
    return F.transform(key_array, lambda k: F.coalesce(or_empty(m)[k], F.lit(0.0)))


def values_by_key(m: Column) -> Column:
    """The weights of ``m`` in ascending key order (map order carries no meaning)."""
    return F.transform(sorted_entries(m), lambda e: e["value"])


def weight_columns(m: Column, keys: Sequence[int], prefix: str) -> list[Column]:
    """One plain column per cluster key, for distance arithmetic in generated code."""
    return [F.coalesce(or_empty(m)[F.lit(int(k))], F.lit(0.0)).alias(f"{prefix}{i}")
            for i, k in enumerate(keys)]


def unrolled_distance(a_cols: Sequence[str], b_cols: Sequence[str]) -> Column:
    """sqrt(sum((a_i - b_i)^2)) written out term by term."""
    total = F.lit(0.0)
    for a, b in zip(a_cols, b_cols):
        diff = F.col(a) - F.col(b)
        total = total + diff * diff
    return F.sqrt(total)


# A number as written by JSON or by Java's Double.toString.
_NUMBER = r"\s*-?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"
VECTOR_TEXT_PATTERN = rf"^\[({_NUMBER}(,{_NUMBER})*)?\]\z"


def text_to_vector(text: Column) -> Column:
    """Parse ``[w1,w2,...]`` into ``ARRAY<DOUBLE>``; anything else gives NULL."""
    return F.when(text.rlike(VECTOR_TEXT_PATTERN), F.from_json(text, "array<double>"))


def vector_to_text(values: Column) -> Column:
    """Render an array of doubles as ``[w1,w2,...]`` with no spaces."""
    return F.concat(F.lit("["), F.array_join(F.transform(values, lambda x: x.cast("string")), ","),
                    F.lit("]"))
