"""Writers and read-backs: quoted CSV, Parquet (plain, partitioned,
clustered), appends to catalog tables and JDBC delivery."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# CSV options that keep every string intact on a round trip: all fields
# quoted, quotes escaped by doubling, no trimming of outer spaces, UTF-8.
QUOTED_CSV_WRITE = {
    "header": "true", "quoteAll": "true", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "emptyValue": '""', "nullValue": "",
}
QUOTED_CSV_READ = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST", "multiLine": "true",
}
# Values may hold line breaks, so a file is read by one task; this bounds it.
CSV_ROWS_PER_FILE = 1_000_000


def write_csv_quoted(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """UTF-8 CSV with a header, every field quoted, inner quotes doubled."""
    (df.write.mode(mode).options(**QUOTED_CSV_WRITE)
     .option("maxRecordsPerFile", CSV_ROWS_PER_FILE).csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a quoted CSV back with every column as text; empty fields stay ''."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    df = spark.read.options(**QUOTED_CSV_READ).schema(schema).csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def write_together(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Write each frame to its path at the same time; returns the row counts."""
    def write(item: tuple[str, DataFrame]) -> int:
        path, df = item
        seen = Observation()
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        return seen.get.get("rows") or 0

    with ThreadPoolExecutor(len(frames)) as pool:
        return dict(zip(frames, pool.map(write, frames.items())))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Replace an unpartitioned Parquet table."""
    df.write.mode(mode).parquet(path)


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str],
                      mode: str = "overwrite", tasks: int | None = None) -> None:
    """Replace a directory-partitioned Parquet table.

    The rebalance hint groups rows by partition values so each directory gets
    few files, while AQE still splits a skewed partition value. It balances
    bytes; a table of very many small folders costs by folder instead, so it
    is dealt out to a stated number of ``tasks``.
    """
    df = df.repartition(tasks, *cols) if tasks else df.hint("rebalance", *cols)
    df.write.mode(mode).partitionBy(*cols).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Read a written table back; the schema restores partition column types."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def write_clustered(df: DataFrame, path: str, partition_keys: Sequence[str],
                    clustering_keys: Sequence[str], mode: str = "overwrite") -> None:
    """Store rows of one partition key together, sorted by the clustering key.

    Range partitioning on the partition key keeps each key in one file and
    balances distinct keys across files; rows inside a file are sorted by
    (partition key, clustering key), so Parquet min/max statistics let a
    point lookup skip other files and row groups.
    """
    (df.repartitionByRange(*partition_keys)
     .sortWithinPartitions(*partition_keys, *clustering_keys)
     .write.mode(mode).parquet(path))


def append_rows(df: DataFrame, table: str) -> None:
    """INSERT INTO a catalog table, matching columns by name."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        target_cols = spark.table(table).columns
        df.select(*target_cols).write.mode("append").insertInto(table)
    else:
        df.write.mode("append").format("parquet").saveAsTable(table)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Deliver rows to a relational table; each Spark partition inserts in batches."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              split_column: str | None = None, tasks: int = 8) -> DataFrame:
    """Read a relational table; with an integer ``split_column``, in several
    tasks that each take a range of its values."""
    props = dict(properties or {})
    if split_column:
        low, high = spark.read.jdbc(url, f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi "
                                         f"FROM {table}) bounds", properties=props).first()
        if low is not None:
            return spark.read.jdbc(url, table, column=split_column, lowerBound=low, upperBound=high + 1,
                                   numPartitions=tasks, properties=props)
    return spark.read.jdbc(url, table, properties=props)
