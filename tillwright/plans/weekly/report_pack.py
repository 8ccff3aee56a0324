"""Publish the weekly analysis as an edition of CSV reports for consumers outside Spark."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.grouping import group_totals
from tillwright.operators.periods import filter_to_periods
from tillwright.operators.ranking import descending_sort_keys, top_k
from tillwright.operators.rows import cast_decimals_to_double
from tillwright.operators.running import add_running_totals
from tillwright.plans.weekly.analysis import (
    WeeklyAnalysis,
    analyse_workbook_folder,
    analyse_workbooks,
)
from tillwright.plans.weekly.categories import (
    category_totals,
    week_over_week_totals,
    with_yoy,
)
from tillwright.plans.weekly.cleaning import CATEGORY_KEYS, ITEM_KEYS
from tillwright.sources import exports
from tillwright.sources.tables import read_workbooks
from tillwright.workspace import materialize, new_scratch_path

WEEKS = "weeks"
SKIPPED_WORKBOOKS = "skipped_workbooks"

_METRIC_COLUMNS = (
    "dtc_netsales",
    "dtc_netsales_ly",
    "dtc_demand",
    "sku_count",
    "sales_yoy_pct",
    "dtc_netsales_pw",
    "wow_pct",
)


def publish_report_pack(analysis: WeeklyAnalysis, path: str) -> DataFrame:
    """Publish a new edition under ``path``, then read back and return the rows of all its reports.

    An edition has one folder per report, with exact sums sorted by ``position``, plus the
    ``WEEKS`` and ``SKIPPED_WORKBOOKS`` folders. It becomes current only after all are written.
    """
    spark = analysis.clean.sparkSession
    reports = _build_exact_reports(analysis)
    sort_keys = descending_sort_keys("dtc_netsales", [*CATEGORY_KEYS, *ITEM_KEYS])
    ranked = add_running_totals(
        materialize(_union_reports(reports)), ["report"], sort_keys, {"rows": F.lit(1)}
    )
    ranked = materialize(ranked.withColumnRenamed("running_rows", "position"))

    published = {}
    with exports.new_edition(spark, path) as edition_path:
        for name, report in reports.items():
            report_columns = [
                F.col(field.name).cast(field.dataType) for field in report.schema
            ]
            rows = ranked.filter(F.col("report") == name).select(
                "position", *report_columns
            )
            exports.write_csv(rows.orderBy("position"), f"{edition_path}/{name}")
            published[name] = exports.read_written_csv(
                spark, f"{edition_path}/{name}", rows.schema
            )
        week_columns = [
            F.lit(week).cast("date").alias(f"{name}_week")
            for name, week in analysis.weeks._asdict().items()
        ]
        exports.write_csv(
            spark.range(1, numPartitions=1).select(*week_columns),
            f"{edition_path}/{WEEKS}",
        )
        exports.write_csv(
            analysis.skipped_workbooks.orderBy("received_at"),
            f"{edition_path}/{SKIPPED_WORKBOOKS}",
        )
    return cast_decimals_to_double(_union_reports(published)).select(
        "report", "position", *CATEGORY_KEYS, *ITEM_KEYS, *_METRIC_COLUMNS
    )


def publish_folder_pack(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Run ``publish_report_pack`` on all XLSX files currently under ``folder``."""
    return publish_report_pack(analyse_workbook_folder(spark, folder), path)


def _build_exact_reports(analysis: WeeklyAnalysis) -> dict[str, DataFrame]:
    def get_top_items(rows: DataFrame) -> DataFrame:
        return top_k(
            group_totals(rows, ITEM_KEYS, dtc_netsales="netsales"),
            "dtc_netsales",
            ITEM_KEYS,
        )

    wow_totals = week_over_week_totals(analysis.clean, analysis.weeks)
    all_time_totals = category_totals(analysis.clean)
    return {
        "category_latest_yoy": wow_totals.drop("dtc_netsales_pw", "wow_pct"),
        "category_summary": all_time_totals,
        "category_summary_yoy": with_yoy(all_time_totals),
        "category_wow": wow_totals,
        "top_items_latest": get_top_items(
            filter_to_periods(analysis.clean, analysis.weeks.latest)
        ),
        "top_items": get_top_items(analysis.clean),
    }


def _union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    tagged_reports = [
        report.withColumn("report", F.lit(name)) for name, report in reports.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_reports
    )


def weekly_report_pack_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the six reports of the weekly analysis as the current edition at ``output``, and read them back."""
    analysis = analyse_workbooks(read_workbooks(spark, data_dir))
    return publish_report_pack(
        analysis, output or new_scratch_path(spark, "report-pack")
    )
