"""Small relational helpers: projections by name or position, equality
filters, unions and repeatable previews."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: dict[str, str | Column]) -> DataFrame:
    """Pick, order, rename and derive columns: {new name: source column or expression}."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def project_positions(df: DataFrame, positions: Sequence[int], names: Sequence[str]) -> DataFrame:
    """Pick columns by position (0-based) under new names."""
    if len(positions) != len(names):
        raise ValueError("one name per position")
    return df.select(*[df[df.columns[p]].alias(n) for p, n in zip(positions, names)])


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """AND of column = literal conditions (a NULL value matches nothing)."""
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in values.items()], F.lit(True))
    return df.where(cond)


def filter_non_empty(df: DataFrame, col: str) -> DataFrame:
    """Rows whose text column is neither NULL nor empty."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != ""))


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def preview(df: DataFrame, n: int = 5, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order`` the same rows on every run (a top-n)."""
    return (df.orderBy(*order) if order else df).limit(n)
