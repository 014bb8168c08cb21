"""Change points of a value along each key's ordered rows.

A plain ``lag`` over ``partitionBy(key)`` sorts all rows of a key in one
task. Here rows are first compared inside (key, bucket) groups, where the
bucket is a coarse prefix of the order (e.g. the day). Only changes and the
first row of each bucket go on; that first row is compared with the last value
of the key's previous non-empty bucket. A heavy key is thus spread over as many
tasks as it has buckets, and the rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def change_points(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                  bucket: Column) -> DataFrame:
    """Rows whose ``value`` differs from the key's previous row, plus each key's first row.

    Adds ``prev_value`` (NULL on a key's first row) and ``is_first``. ``bucket``
    must be non-decreasing along ``order`` within a key (e.g. the date of the
    leading timestamp). Values compare null-safely.
    """
    keys, order = list(keys), list(order)
    in_bucket = Window.partitionBy(*keys, "_bk").orderBy(*order)
    whole_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (df.withColumn("_bk", bucket)
            .withColumns({"_prev": F.lag(value).over(in_bucket), "_rn": F.row_number().over(in_bucket),
                          "_last": F.last(value).over(whole_bucket)})
            .where((F.col("_rn") == 1) | ~F.col("_prev").eqNullSafe(F.col(value))))
    across = Window.partitionBy(*keys).orderBy("_bk", "_rn")
    opens = F.col("_rn") == 1
    rows = rows.withColumns({"prev_value": F.when(opens, F.lag("_last").over(across)).otherwise(F.col("_prev")),
                             "is_first": F.row_number().over(across) == 1})
    return (rows.where(F.col("is_first") | ~F.col("prev_value").eqNullSafe(F.col(value)))
            .drop("_bk", "_rn", "_prev", "_last"))
