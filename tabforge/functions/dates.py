"""Day-first sale dates: strict validation, parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# day.month.year with one or two digit day and month, four digit year, dots, nothing else
DAY_FIRST_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"
DAY_FIRST_FORMAT = "d.M.yyyy"


def parse_day_first(c: str | Column, strict: bool = False) -> Column:
    """Parse ``d.M.yyyy`` text to a DATE.

    Text of any other shape, or naming a day the calendar lacks, gives NULL;
    with ``strict=True`` the job fails on the first such value instead.
    """
    col = F.col(c) if isinstance(c, str) else c
    parsed = F.when(col.rlike(DAY_FIRST_PATTERN), F.try_to_date(col, DAY_FIRST_FORMAT))
    if strict:
        return F.when(parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit("malformed sale date: "), F.coalesce(col, F.lit("NULL"))))
        )
    return parsed


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight_micros(d: str | Column) -> Column:
    """Microseconds since the epoch of a date's first instant in UTC."""
    col = F.col(d) if isinstance(d, str) else d
    return F.unix_date(col).cast("long") * F.lit(86_400_000_000)
