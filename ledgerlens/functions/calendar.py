"""UTC calendar buckets for epoch-second timestamps, and month labels.

All buckets are derived arithmetically from epoch seconds, so they never depend
on the session time zone: formatting a Spark timestamp would follow
``spark.sql.session.timeZone`` and move rows near midnight into the wrong day
or month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.columns import as_column

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z; outside this
# range a timestamp has no calendar date and buckets to NULL.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

SECONDS_PER_DAY = 86400


def _in_range(seconds: Column) -> Column:
    return seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def has_calendar_time(seconds) -> Column:
    """True when epoch seconds are present and within the calendar range.

    A plain range predicate on the column, so it is pushed into the Parquet
    scan (row groups outside the range are skipped).
    """
    return _in_range(as_column(seconds))


def utc_day(seconds) -> Column:
    """UTC calendar date of epoch seconds, as ``date``."""
    s = as_column(seconds)
    days = F.floor(s / SECONDS_PER_DAY).cast("int")
    return F.when(_in_range(s), F.date_from_unix_date(days))


def utc_month(seconds) -> Column:
    """First day of the UTC calendar month of epoch seconds, as ``date``."""
    return F.trunc(utc_day(seconds), "month")


def utc_timestamp(seconds) -> Column:
    """Epoch seconds as a ``timestamp`` (an instant, shown in any zone)."""
    s = as_column(seconds)
    return F.when(_in_range(s), F.timestamp_seconds(s))


def utc_hour_start(seconds) -> Column:
    """Start of the UTC hour holding epoch seconds, as ``timestamp``."""
    s = as_column(seconds)
    return F.when(_in_range(s), F.timestamp_seconds(F.floor(s / 3600) * 3600))


def month_index(month, origin: str = "2015-08-01") -> Column:
    """Whole calendar months from ``origin`` to ``month`` (both first days)."""
    m = as_column(month)
    o = F.lit(origin).cast("date")
    return ((F.year(m) - F.year(o)) * 12 + (F.month(m) - F.month(o))).cast("int")


def months_between_firsts(later, earlier) -> Column:
    """Calendar months from ``earlier`` to ``later``, two first-of-month dates."""
    a, b = as_column(later), as_column(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")


def month_label(month) -> Column:
    """The two-digit-year label ``MM-yy`` of a month, as the result files use."""
    return F.date_format(as_column(month), "MM-yy")


def parse_month_label(label) -> Column:
    """Inverse of :func:`month_label`.

    Two-digit years 69 to 99 mean 19yy and 00 to 68 mean 20yy, the usual
    POSIX/pandas pivot. Malformed labels give NULL.
    """
    lab = as_column(label)
    ok = lab.rlike(r"^(0[1-9]|1[0-2])-[0-9]{2}$")
    mm = F.substring(lab, 1, 2).cast("int")
    yy = F.substring(lab, 4, 2).cast("int")
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    return F.when(ok, F.make_date(year, mm, F.lit(1)))


# DuckDB forms of the same buckets, for the SQL cross-checks.
def sql_utc_month(column: str) -> str:
    return f"CAST(date_trunc('month', make_timestamp({column} * 1000000)) AS DATE)"


def sql_utc_day(column: str) -> str:
    return f"CAST(make_timestamp({column} * 1000000) AS DATE)"
