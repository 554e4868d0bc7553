"""Column expressions shared by the warehouse build and the analyses.

Money stays in decimal until the very end so that rounding "half away from
zero" is applied to exact values; only the final projection turns results
into doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact ratios: the numerator is cast to NUM_TYPE and the divisor to DEN_TYPE,
# which makes Spark's decimal division keep 16 digits after the point (a
# wider pair would be cut back to six, and a later rounding to two places
# could then be a cent out).
NUM_TYPE = "decimal(24,4)"
DEN_TYPE = "decimal(22,2)"

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ts(c: Column | str) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` (no zone) to timestamp_ntz; NULL or empty gives NULL.

    Malformed text fails the query under ANSI mode rather than turning into NULL.
    """
    return F.to_timestamp_ntz(F.nullif(col_(c), F.lit("")), F.lit(TS_FORMAT))


def date_key(c: Column | str) -> Column:
    """yyyymmdd of a date or timestamp as int; NULL stays NULL."""
    c = col_(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", col_(start), col_(end)).cast("int")


def ratio(num: Column, den: Column) -> Column:
    """Exact ``num / den`` in decimal; NULL when the divisor is 0 or NULL."""
    return F.try_divide(num.cast(NUM_TYPE), den.cast(DEN_TYPE))


def pct(num: Column, den: Column) -> Column:
    """Exact ``100 * num / den``; NULL when the divisor is 0 or NULL."""
    return F.try_divide(num.cast(NUM_TYPE) * 100, den.cast(DEN_TYPE))


def mean_of(total: Column, n: Column) -> Column:
    """Exact mean from a sum and a count (NULL when the count is 0)."""
    return ratio(total, n)


def rnd(c: Column, places: int) -> Column:
    """Round half away from zero (Spark's ``round`` on decimals)."""
    return F.round(c, places)


def as_double(c: Column) -> Column:
    return c.cast("double")


def keep(c: Column) -> Column:
    """Identity: used where a caller asks for exact decimal results."""
    return c


def count_true(c: Column) -> Column:
    """Number of rows where ``c`` is true (0, never NULL)."""
    return F.count_if(c)


def trim_lower(c: Column | str) -> Column:
    """Trim spaces at both ends, then lower-case; accents and inner spaces stay."""
    return F.lower(F.trim(col_(c)))


def trim_upper(c: Column | str) -> Column:
    return F.upper(F.trim(col_(c)))


def month_name(c: Column | str) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(col_(c), "MMMM")


def day_name(c: Column | str) -> Column:
    """Full English day name, e.g. 'Monday'."""
    return F.date_format(col_(c), "EEEE")


def packed_id(c: Column) -> Column:
    """An id as bytes for joins and groupings: half as long if it is lower-case hexadecimal, any other text as it is.

    Different ids stay different. :func:`unpacked_id` gives the text back.
    """
    return F.when(c.rlike(r"\A([0-9a-f]{2})+\z"), F.concat(F.lit(b"\0"), F.unhex(c))) \
        .otherwise(F.concat(F.lit(b"\1"), c.cast("binary")))


def unpacked_id(c: Column) -> Column:
    """The text of a :func:`packed_id`."""
    rest = F.substring(c, 2, 2**31 - 1)
    return F.when(F.substring(c, 1, 1) == F.lit(b"\0"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def with_packed_ids(df: DataFrame, *ids: str) -> DataFrame:
    return df.withColumns({c: packed_id(F.col(c)) for c in ids})


def with_unpacked_ids(df: DataFrame, *ids: str) -> DataFrame:
    return df.withColumns({c: unpacked_id(F.col(c)) for c in ids})


def count_ids(column: str) -> Column:
    """Exact number of distinct ids, which are shuffled packed."""
    return F.count_distinct(packed_id(F.col(column)))
