"""Calendar bucketing for dates and local timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.functions.columns import ColumnOrName, as_column

DAYS_PER_WEEK = 7
# Retail compares a week with the one 52 weeks earlier, so that weekdays line up.
DAYS_PER_RETAIL_YEAR = 52 * DAYS_PER_WEEK


def calendar_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(calendar_date(timestamp), "month")


def quarter_label(timestamp: ColumnOrName) -> Column:
    """Return the calendar quarter as a label such as ``2025-Q3``."""
    date_col = calendar_date(timestamp)
    return F.concat(
        F.year(date_col).cast("string"), F.lit("-Q"), F.quarter(date_col).cast("string")
    )


def week_end_date(timestamp: ColumnOrName) -> Column:
    """Return the Saturday that ends the reporting week."""
    return F.next_day(F.date_sub(calendar_date(timestamp), 1), "Sat")
