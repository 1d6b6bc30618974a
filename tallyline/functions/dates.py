"""Date helpers: strict datetime parsing, report weeks and day differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of a feed datetime; anything else (n/a, a bare date, blank) is not a datetime.
DATETIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_datetime(col: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` into timestamp_ntz; any other text (or an invalid date) gives NULL."""
    return F.when(col.rlike(DATETIME_SHAPE), col.try_cast("timestamp_ntz"))


def week_start_thursday(d: Column) -> Column:
    """Latest Thursday on or before ``d`` (report weeks run Thursday to Wednesday)."""
    return F.next_day(F.date_sub(d, 7), "Thu")


def days_between(later: Column, earlier: Column) -> Column:
    """Calendar days from ``earlier`` to ``later`` (dates or timestamps); NULL if either is NULL."""
    return F.datediff(F.to_date(later), F.to_date(earlier))


def year_month(col: Column) -> Column:
    return F.date_format(col, "yyyy-MM")
