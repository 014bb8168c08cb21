"""Keep one row per key by an explicit arrival order.

``row_number() = 1`` over a key lets Spark plan a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most
one row per key and a hot key does not flood one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The first row of each key in ``order`` (ascending)."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The last row of each key in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*[c.desc() for c in _cols(order)])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``SELECT DISTINCT`` over the projected row (NULL equals NULL)."""
    return (df.select(*cols) if cols else df).distinct()


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))
