"""End-to-end revenue report that computes line totals, product totals and the grand total from sales files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.measures import line_revenue, total
from tillwright.operators.grouping import group_totals
from tillwright.operators.rows import cast_decimals_to_double
from tillwright.operators.skew import SaltingPlan, salted_join
from tillwright.sources import sales_files
from tillwright.sources.folders import CSV_FILES, read_folder
from tillwright.sources.sales_files import LINE_COLUMNS
from tillwright.sources.tables import read_csv_files
from tillwright.workspace import materialize


@dataclass(frozen=True)
class RevenueReport:
    """Revenue results for a set of sales files. ``lines`` holds each valid record with its exact ``total``."""

    lines: DataFrame
    skipped: DataFrame

    def total_revenue(self) -> DataFrame:
        """Return a single row with the total revenue, including lines without a product."""
        return cast_decimals_to_double(
            self.lines.agg(total("total").alias("total_revenue"))
        )

    def revenue_by_product(self) -> DataFrame:
        """Return one row per product with its revenue across all files."""
        return cast_decimals_to_double(
            group_totals(self.lines, ["product"], product_total="total")
        )

    def lines_with_totals(self) -> DataFrame:
        """Return every line with its product total and the grand total, both derived from one aggregation."""
        aggregated_df = materialize(
            self.lines.groupBy("product").agg(
                total("total").alias("sum"), F.count("*").alias("lines")
            )
        )
        product_totals_df = aggregated_df.select(
            "product", F.col("sum").alias("product_total")
        )
        salting_plan = SaltingPlan(aggregated_df, ["product"], counted_in="lines")
        joined_df = salted_join(
            self.lines,
            product_totals_df,
            ["product"],
            "left",
            spread_by=["file_id", "record_no"],
            salts=salting_plan,
        )
        amount_cols = [
            F.col(name).cast("double")
            for name in ("total", "product_total", "total_revenue")
        ]
        return joined_df.withColumn(
            "total_revenue", aggregated_df.agg(total("sum")).scalar()
        ).select(*LINE_COLUMNS, *amount_cols)

    def reports(self) -> dict[str, DataFrame]:
        """Return the individual results keyed by name, in display order."""
        return {
            "skipped": self.skipped,
            "lines": self.lines,
            "total_revenue": self.total_revenue(),
            "revenue_by_product": self.revenue_by_product(),
        }


def report_revenue(files: DataFrame) -> RevenueReport:
    """Validate and cast the files' records once, and build the report from the valid ones."""
    records_df = materialize(sales_files.check_records(files))
    valid_df = sales_files.select_valid_lines(records_df).withColumn(
        "total", line_revenue()
    )
    return RevenueReport(valid_df, sales_files.rejects(records_df))


def report_folder_revenue(spark: SparkSession, folder: str) -> RevenueReport:
    """Run ``report_revenue`` on the CSV files under a folder, or on a single file."""
    return report_revenue(read_folder(spark, folder, CSV_FILES))


def sales_revenue_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid line of the sales files with its line total, product total and the grand total."""
    return report_revenue(read_csv_files(spark, data_dir)).lines_with_totals()
