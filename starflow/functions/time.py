"""Epoch conversion and calendar parts, all built-in (codegen) expressions.

Calendar parts follow the session time zone; jobs pin it to UTC
(:func:`starflow.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday numbering conventions of the three star profiles.
MONDAY_ZERO = "monday0"        # keyed: Monday 0 .. Sunday 6
SUNDAY_ZERO_TEXT = "sunday0"   # warehouse: '0' for Sunday .. '6' for Saturday
SUNDAY_ONE = "sunday1"         # lake: Sunday 1 .. Saturday 7


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_millis(c) -> Column:
    """Epoch milliseconds (integral or a whole double) to a timestamp, ms kept."""
    return F.timestamp_millis(_col(c).cast("bigint"))


def from_epoch_seconds(c) -> Column:
    """Fractional epoch seconds to a timestamp."""
    return F.timestamp_seconds(_col(c))


def event_date(c) -> Column:
    return F.to_date(_col(c))


def iso_week(c) -> Column:
    """ISO-8601 week number (2018-12-31 is week 1)."""
    return F.weekofyear(_col(c))


def week_start(c) -> Column:
    """Monday that starts the ISO week of a timestamp or date, as a date."""
    d = F.to_date(_col(c))
    return F.date_sub(d, F.weekday(d))


def weekday_number(c, convention: str) -> Column:
    c = _col(c)
    if convention == MONDAY_ZERO:
        return F.weekday(c)
    if convention == SUNDAY_ZERO_TEXT:
        return (F.dayofweek(c) - 1).cast("string")
    if convention == SUNDAY_ONE:
        return F.dayofweek(c)
    raise ValueError(f"unknown weekday convention {convention!r}")


def calendar_parts(c, convention: str) -> dict[str, Column]:
    """hour, day, week, month, year and weekday of a timestamp column."""
    c = _col(c)
    return {
        "hour": F.hour(c),
        "day": F.dayofmonth(c),
        "week": iso_week(c),
        "month": F.month(c),
        "year": F.year(c),
        "weekday": weekday_number(c, convention),
    }


def with_calendar(df, ts_col: str, convention: str):
    """Append the six calendar parts of ``ts_col`` to ``df``."""
    return df.withColumns(calendar_parts(ts_col, convention))
