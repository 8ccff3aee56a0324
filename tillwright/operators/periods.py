"""The reporting periods of a table: the dates that actually occur in it, whatever their gaps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tillwright.functions.columns import named
from tillwright.operators.rows import drop_missing

PERIOD = "week_end"


class RecentPeriods(NamedTuple):
    """The two greatest periods of a table. Either is None if the table has too few."""

    latest: date | None = None
    prior: date | None = None


def collect_latest_periods(
    rows: DataFrame, count: int, period: str = PERIOD
) -> list[date]:
    """Up to ``count`` of the greatest periods, latest first. This runs a job.

    They come back as plain values, so filters on them prune partitions and row groups.
    """
    periods = drop_missing(rows, [period]).select(named(period)).distinct()
    greatest = periods.orderBy(named(period).desc()).take(count)
    return [row[0] for row in greatest]


def get_recent_periods(rows: DataFrame, period: str = PERIOD) -> RecentPeriods:
    """The latest period and the one before it."""
    return RecentPeriods(*collect_latest_periods(rows, 2, period))


def is_period(value: date | None, period: str = PERIOD) -> Column:
    """Whether a row belongs to a period. No row belongs to the period None."""
    return named(period) == F.lit(value)


def filter_to_periods(
    rows: DataFrame, *values: date | None, period: str = PERIOD
) -> DataFrame:
    """The rows of the given periods."""
    return rows.filter(
        named(period).isin([value for value in values if value is not None])
    )


def filter_before_period(
    rows: DataFrame, value: date | None, period: str = PERIOD
) -> DataFrame:
    """The rows dated strictly before a period."""
    return rows.filter(named(period) < F.lit(value))


def build_period_calendar(rows: DataFrame, period: str = PERIOD) -> DataFrame:
    """Each period with its ``period_no``, counted from 1, ``prior_period`` and ``next_period``.

    A century of daily periods is 36,525 rows of 16 bytes, so the calendar is sorted as one list
    and broadcast to whatever joins it. That bound holds only for dates, so other types are refused.
    """
    if not isinstance(rows.schema[period].dataType, DateType):
        raise TypeError(f"The period column {period!r} must hold dates.")
    in_order = rows.agg(F.sort_array(F.collect_set(named(period))).alias("_periods"))
    index = F.col("_index")
    calendar = in_order.select(
        "_periods", F.posexplode("_periods").alias("_index", period)
    ).select(
        named(period),
        (index + 1).alias("period_no"),
        F.get("_periods", index - 1).alias("prior_period"),
        F.get("_periods", index + 1).alias("next_period"),
    )
    return F.broadcast(calendar)


def prior_period_value(value: str, series: Sequence[str]) -> Column:
    """The series' value in the table's preceding period, null if the series skipped that period.

    For one row per series and period, joined to the ``period_calendar``.
    """
    in_order = Window.partitionBy(*series).orderBy("period_no")
    return F.when(
        F.lag("period_no").over(in_order) == F.col("period_no") - 1,
        F.lag(value).over(in_order),
    )
