"""Timestamp parsing and date arithmetic.

Timestamps have no time zone and are stored as ``timestamp_ntz``, so the session time zone never shifts them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    datediff,
    dayofmonth,
    lit,
    month,
    quarter,
    raise_error,
    rlike,
    weekday,
    when,
    year,
)

# yyyy-MM-dd HH:mm:ss, or yyyy-MM-dd for midnight. Spark's cast alone would accept many more formats.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}+-\d{2}+-\d{2}+(?: \d{2}+:\d{2}+:\d{2}+)?+\z"

SATURDAY = 5


def parse_timestamp(text: Column, *, strict: bool = False) -> Column:
    """Parse a timestamp string. Invalid values become null; with ``strict``, non-empty invalid values fail the job."""
    timestamp = when(
        rlike(text, lit(TIMESTAMP_PATTERN)), text.try_cast("timestamp_ntz")
    )
    if not strict:
        return timestamp
    return coalesce(
        timestamp, when(text != "", raise_error(concat(lit("Unreadable time: "), text)))
    )


def date_key(timestamp: Column | str) -> Column:
    """Return the date as an integer key in yyyyMMdd format."""
    return year(timestamp) * 10_000 + month(timestamp) * 100 + dayofmonth(timestamp)


def date_parts(date: Column | str) -> dict[str, Column]:
    """Return the calendar attributes that reports group and sort by."""
    return {
        "date_key": date_key(date),
        "year": year(date),
        "month": month(date),
        "month_name": date_format(date, "MMMM"),
        "quarter": quarter(date),
        "weekday_name": date_format(date, "EEEE"),
        "is_weekend": (weekday(date) >= SATURDAY).cast("int"),
        "day_of_month": dayofmonth(date),
    }


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``; 23:59 to 00:01 counts as one day."""
    return datediff(end, start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, unaffected by daylight saving time."""
    return (end - start).cast("bigint")
