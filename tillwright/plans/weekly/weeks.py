"""Week coverage and missing-week detection for the weekly sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.dates import DAYS_PER_WEEK
from tillwright.operators.grouping import group_by_non_null_keys, group_totals
from tillwright.operators.periods import (
    RecentPeriods,
    filter_to_periods,
    is_period,
    get_recent_periods,
)
from tillwright.plans.weekly.cleaning import read_clean_weekly, read_clean_with_weeks
from tillwright.workspace import materialize

MAX_DATE_RANGES = 5


def period_overview(clean: DataFrame, weeks: RecentPeriods | None = None) -> DataFrame:
    """Return row and column counts for the ``latest`` and ``prior`` weeks. The result always has two rows."""
    weeks = weeks or get_recent_periods(clean)
    period_stats = [
        F.struct(
            F.lit(period).alias("period"),
            F.lit(week).cast("date").alias("week_end"),
            F.count_if(is_period(week)).alias("n_rows"),
            F.lit(len(clean.columns)).alias("n_cols"),
        )
        for period, week in weeks._asdict().items()
    ]
    return (
        filter_to_periods(clean, *weeks)
        .agg(F.array(*period_stats).alias("shapes"))
        .select(F.inline("shapes"))
    )


def latest_week_ranges(
    clean: DataFrame, weeks: RecentPeriods | None = None, limit: int = MAX_DATE_RANGES
) -> DataFrame:
    """Return the earliest distinct date ranges in the latest week. More than one indicates invalid dates."""
    weeks = weeks or get_recent_periods(clean)
    ranges = (
        filter_to_periods(clean, weeks.latest)
        .select("week_start", "week_end")
        .distinct()
    )
    return ranges.orderBy(F.asc_nulls_last("week_start")).limit(limit)


def expected_weeks(clean: DataFrame) -> DataFrame:
    """Generate seven-day weeks covering the table's date range, counting back from the latest week."""
    earliest, latest = clean.agg(F.min("week_end"), F.max("week_end")).first()
    n_days = (latest - earliest).days + 1 if latest else 0
    day_offsets = clean.sparkSession.range(0, n_days, DAYS_PER_WEEK, numPartitions=1)
    week_end = F.date_sub(F.lit(latest).cast("date"), F.col("id").cast("int"))
    return day_offsets.select(
        F.floor(F.col("id") / DAYS_PER_WEEK).alias("weeks_back"),
        F.date_sub(week_end, DAYS_PER_WEEK - 1).alias("week_start"),
        week_end.alias("week_end"),
    )


def week_calendar(clean: DataFrame) -> DataFrame:
    """Count the rows dated within each expected week and flag missing weeks."""
    row_counts = materialize(group_by_non_null_keys(clean, ["week_end"]).count())
    weeks = expected_weeks(row_counts)
    days = weeks.withColumn("day", F.explode(F.sequence("week_start", "week_end")))
    weekly_counts = group_totals(
        days.join(row_counts.toDF("day", "n_rows"), "day", "left"),
        weeks.columns,
        "n_rows",
    )
    return weekly_counts.withColumn("is_missing", F.col("n_rows") == 0)


def period_overview_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the latest and prior reporting weeks."""
    return period_overview(*read_clean_with_weeks(spark, data_dir))


def latest_week_ranges_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five distinct date ranges in the latest week, to validate its dates."""
    return latest_week_ranges(*read_clean_with_weeks(spark, data_dir))


def expected_weeks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day weeks from the latest reporting week back to the earliest."""
    return expected_weeks(read_clean_weekly(spark, data_dir))


def week_calendar_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every expected week with its row count, flagging missing weeks."""
    return week_calendar(read_clean_weekly(spark, data_dir))
