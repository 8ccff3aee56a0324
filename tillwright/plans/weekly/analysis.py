"""End-to-end weekly pipeline that builds category and top item reports from workbooks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators.periods import RecentPeriods, get_recent_periods
from tillwright.operators.ranking import TOP_TEN
from tillwright.plans.weekly.categories import (
    category_latest_yoy,
    category_summary,
    category_summary_yoy,
    category_wow,
)
from tillwright.plans.weekly.cleaning import clean_weekly
from tillwright.plans.weekly.items import top_items, top_items_latest
from tillwright.plans.weekly.weeks import latest_week_ranges, period_overview
from tillwright.sources import workbooks
from tillwright.sources.folders import WORKBOOKS, read_folder
from tillwright.sources.tables import read_workbooks
from tillwright.workspace import materialize


@dataclass(frozen=True)
class WeeklyAnalysis:
    """Reports for one set of workbooks, built from the same cleaned data and reporting weeks."""

    clean: DataFrame
    weeks: RecentPeriods
    skipped_workbooks: DataFrame

    def week_over_week(self) -> DataFrame:
        """Return the main report: latest-week category totals with year-over-year and week-over-week changes."""
        return category_wow(self.clean, self.weeks)

    def reports(self) -> dict[str, DataFrame]:
        """Return all reports by name, in presentation order. Reports with net sales list the highest first."""
        return {
            "skipped_workbooks": self.skipped_workbooks,
            "period_overview": period_overview(self.clean, self.weeks),
            "latest_week_ranges": latest_week_ranges(self.clean, self.weeks),
            "category_latest_yoy": category_latest_yoy(self.clean, self.weeks),
            "category_summary": category_summary(self.clean),
            "category_summary_yoy": category_summary_yoy(self.clean),
            "category_wow": self.week_over_week(),
            "top_items_latest": top_items_latest(self.clean, self.weeks),
            "top_items": top_items(self.clean),
        }

    def previews(self, num_rows: int = TOP_TEN) -> dict[str, DataFrame]:
        """Return the first ``num_rows`` rows of each report. Spark computes these without a full sort."""
        return {
            name: report_df.limit(num_rows)
            for name, report_df in self.reports().items()
        }


def analyse_workbooks(files_df: DataFrame) -> WeeklyAnalysis:
    """Combine the rows of all valid workbooks, including redelivered ones, and prepare the reports.

    Workbooks are decoded once and materialized as Parquet, so each report reads only the data it needs.
    """
    decoded_df = materialize(workbooks.decode(files_df))
    clean_df = clean_weekly(
        workbooks.sheet_rows(decoded_df).select(*workbooks.WEEKLY_COLUMNS)
    )
    return WeeklyAnalysis(
        clean_df, get_recent_periods(clean_df), workbooks.rejects(decoded_df)
    )


def analyse_workbook_folder(spark: SparkSession, path: str) -> WeeklyAnalysis:
    """Run ``analyse_workbooks`` on a folder of XLSX files or on a single file."""
    return analyse_workbooks(read_folder(spark, path, WORKBOOKS))


def weekly_revenue_analysis_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the week-over-week category report directly from the source workbooks."""
    return analyse_workbooks(read_workbooks(spark, data_dir)).week_over_week()
