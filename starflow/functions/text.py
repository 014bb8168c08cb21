"""Text cleanup and text-to-number casts that never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A decimal integer: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """The empty string becomes NULL; other text is unchanged."""
    c = _col(c)
    return F.when(c != "", c)


def null_to_blank(c) -> Column:
    return F.coalesce(_col(c), F.lit(""))


def is_number(c) -> Column:
    return _col(c).rlike(NUMBER_PATTERN)


def is_integer_text(c) -> Column:
    return F.coalesce(_col(c).rlike(INTEGER_PATTERN), F.lit(False))


def number_or_null(c, spark_type: str) -> Column:
    """Parse number text into ``spark_type``; NULL when it is not a number.

    Integral targets go through a wide decimal and are rounded half up, so
    ``'1.54111E+12'`` becomes 1541110000000 exactly. Out-of-range values are
    NULL.
    """
    c = F.trim(_col(c))
    ok = c.rlike(NUMBER_PATTERN)
    if spark_type in ("int", "bigint", "smallint", "tinyint"):
        value = F.round(c.try_cast("decimal(38,18)"), 0).try_cast(spark_type)
    else:
        value = c.try_cast(spark_type)
    return F.when(ok, value)


def integer_key(c, spark_type: str = "bigint") -> Column:
    """Decimal-integer text to an integer; anything else (or overflow) is NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(spark_type))


def user_id_of(c) -> Column:
    """Listener id text (digits) to bigint; NULL or empty text gives NULL."""
    return blank_to_null(c).try_cast("bigint")


def has_user(c) -> Column:
    """True when a user id text is neither NULL nor empty."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def fill_default(c, default) -> Column:
    return F.coalesce(_col(c), F.lit(default))


def region_code(location) -> Column:
    """Text after the last ', ' of a location; NULL when there is none."""
    loc = _col(location)
    tail = F.substring_index(loc, ", ", -1)
    return F.when(F.instr(loc, ", ") > 0, tail)
