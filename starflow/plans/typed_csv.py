"""Typing the all-text CSV export, with a report of values that are not numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.text import blank_to_null, number_or_null
from starflow.plans.common import ARRIVAL
from starflow.sources.tables import CSV_COLUMNS

# Target type of each numeric CSV column; the rest stay text.
CSV_NUMERIC_TYPES = {
    "itemInSession": "int", "length": "double", "registration": "double",
    "sessionId": "bigint", "status": "int", "ts": "bigint", "userId": "bigint",
}


def _typed(c: str):
    t = CSV_NUMERIC_TYPES.get(c)
    if t is None:
        return blank_to_null(c).alias(c)
    return number_or_null(blank_to_null(c), t).alias(c)


def csv_events_typed(listen_csv: DataFrame) -> DataFrame:
    """One typed row per CSV row; no row is dropped."""
    return listen_csv.select(*[_typed(c) for c in CSV_COLUMNS], *ARRIVAL)


def csv_parse_errors(listen_csv: DataFrame) -> DataFrame:
    """(src_file, src_line, column, value) for each non-empty field that does not
    parse into its numeric type."""
    checks = []
    for c, t in CSV_NUMERIC_TYPES.items():
        raw = blank_to_null(c)
        bad = raw.isNotNull() & number_or_null(raw, t).isNull()
        checks.append(F.when(bad, F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))))
    errs = F.array_compact(F.array(*checks))
    return (listen_csv.select(*ARRIVAL, errs.alias("_e")).where(F.size("_e") > 0)
            .select(*ARRIVAL, F.inline("_e")))


CSV_EVENTS_TYPED_SQL = """
SELECT nullif(artist, '') AS artist, nullif(auth, '') AS auth, nullif(firstName, '') AS firstName,
       nullif(gender, '') AS gender,
       TRY_CAST(round(TRY_CAST(trim(itemInSession) AS DECIMAL(38,6))) AS INTEGER) AS itemInSession,
       nullif(lastName, '') AS lastName, TRY_CAST(trim(length) AS DOUBLE) AS length,
       nullif(level, '') AS level, nullif(location, '') AS location, nullif(method, '') AS method,
       nullif(page, '') AS page, TRY_CAST(trim(registration) AS DOUBLE) AS registration,
       TRY_CAST(round(TRY_CAST(trim(sessionId) AS DECIMAL(38,6))) AS BIGINT) AS sessionId,
       nullif(song, '') AS song,
       TRY_CAST(round(TRY_CAST(trim(status) AS DECIMAL(38,6))) AS INTEGER) AS status,
       TRY_CAST(round(TRY_CAST(trim(ts) AS DECIMAL(38,6))) AS BIGINT) AS ts,
       TRY_CAST(round(TRY_CAST(trim(userId) AS DECIMAL(38,6))) AS BIGINT) AS userId,
       src_file, src_line
FROM listen_csv
"""
