"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.settings import VALID_DATE

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. ``lit`` would interpret it in the system time zone."""
    return F.expr(
        f"TIMESTAMP_NTZ '{timestamp}'" if timestamp else "CAST(NULL AS TIMESTAMP_NTZ)"
    )


def filter_time_range(
    df: DataFrame,
    start: datetime | None,
    end: datetime | None = datetime.max,
    time_col: str = "valid_time",
) -> DataFrame:
    """Return the rows from ``start`` to ``end`` inclusive, or no rows if either is ``None``.

    Date-partitioned tables are also filtered by date to enable partition pruning.
    """
    bounds = timestamp_literal(start), timestamp_literal(end)
    if time_col == "valid_time" and VALID_DATE in df.columns:
        df = df.filter(
            F.col(VALID_DATE).between(*(bound.cast("date") for bound in bounds))
        )
    return df.filter(F.col(time_col).between(*bounds))


def as_utc(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to the UTC ``TIMESTAMP_NTZ`` that the tables use."""
    return timestamp_literal(EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(
        timestamp
    )


def hour_interval(hours: Column | int) -> Column:
    """Return an interval of the given number of hours."""
    return F.expr("INTERVAL 1 HOUR") * hours


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours from ``start`` to ``end``."""
    return F.call_function("div", end - start, hour_interval(1))


def truncate_to_minute(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the minute, rounding towards the epoch."""
    minute = F.expr("INTERVAL 1 MINUTE")
    return timestamp_literal(EPOCH) + minute * F.call_function(
        "div", timestamp - timestamp_literal(EPOCH), minute
    )


def descending_time_key(timestamp: Column) -> Column:
    """Return a sort key that puts later timestamps first, for use in a struct sorted ascending."""
    return timestamp_literal(EPOCH) - timestamp


def month_number(timestamp: Column) -> Column:
    """Return a month index that increases by one with every calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp)
