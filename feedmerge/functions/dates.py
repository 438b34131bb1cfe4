"""Date helpers that do not depend on the session time zone.

Arrival times are instants; their calendar day is always taken in UTC, from
the epoch microseconds, so a job gives the same days whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# A date written as YYYY-MM-DD inside a delivered file's name.
FILE_NAME_DATE = r"(\d{4}-\d{2}-\d{2})\.[A-Za-z]+$"


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_micros(date: str | Column) -> Column:
    """Epoch microseconds of 00:00 UTC on a date."""
    c = F.col(date) if isinstance(date, str) else date
    return F.unix_date(c).cast("long") * F.lit(MICROS_PER_DAY)


def days_between(start_date: str | Column, end_date: str | Column) -> Column:
    """Whole days from ``start_date`` to ``end_date`` (both dates)."""
    s = F.col(start_date) if isinstance(start_date, str) else start_date
    e = F.col(end_date) if isinstance(end_date, str) else end_date
    return F.unix_date(e) - F.unix_date(s)


def period_from_file_name(file_name: str | Column) -> Column:
    """The period date a delivered file names, e.g. ``critic/scores_2025-03-10.csv``.

    NULL when the name holds no valid date.
    """
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    text = F.regexp_extract(c, FILE_NAME_DATE, 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))
