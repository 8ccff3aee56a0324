"""Revenue and units per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tillwright.functions.dates import month_start
from tillwright.functions.labels import REVENUE_BAND
from tillwright.functions.measures import line_revenue, total
from tillwright.operators.grouping import group_by_non_null_keys, group_totals
from tillwright.operators.ranking import descending_sort_keys, sort_descending
from tillwright.operators.rows import cast_decimals_to_double, nan_to_null
from tillwright.sources import sales_files
from tillwright.sources.exports import export_csv, read_csv_export
from tillwright.sources.tables import read_csv_files, read_table
from tillwright.workspace import new_scratch_path

# Column headers for the exported summary.
EXPORT_HEADERS = {"revenue": "Revenue", "units_sold": "Units Sold"}


def revenue_and_units() -> list[Column]:
    """Return aggregate expressions for exact ``revenue`` and ``units_sold``. Units include lines without a price."""
    return [
        total(line_revenue()).alias("revenue"),
        total("quantity").alias("units_sold"),
    ]


def product_totals(lines_df: DataFrame) -> DataFrame:
    """Compute exact ``revenue_and_units`` for each non-null product. The result is unordered."""
    return group_by_non_null_keys(nan_to_null(lines_df), ["product"]).agg(
        *revenue_and_units()
    )


def sales_summary(lines_df: DataFrame) -> DataFrame:
    """Return revenue and units sold per product, highest revenue first."""
    return cast_decimals_to_double(
        sort_descending(product_totals(lines_df), "revenue", ["product"])
    )


def export_sales_summary(lines_df: DataFrame, path: str) -> DataFrame:
    """Write the sales summary as CSV with ``EXPORT_HEADERS``, then read it back and return it sorted."""
    summary_df = product_totals(lines_df).withColumnsRenamed(EXPORT_HEADERS)
    sort_keys = descending_sort_keys(EXPORT_HEADERS["revenue"], ["product"])
    export_csv(summary_df, path, sort_keys)
    return cast_decimals_to_double(
        read_csv_export(lines_df.sparkSession, path, summary_df.schema).orderBy(
            *sort_keys
        )
    )


def revenue_band(lines_df: DataFrame) -> DataFrame:
    """Compute each product's revenue per month of sale, banded as High, Medium or Low."""
    with_month_df = nan_to_null(lines_df).withColumn("month", month_start("sold_at"))
    monthly_df = group_totals(
        with_month_df, ["product", "month"], revenue=line_revenue()
    )
    return cast_decimals_to_double(
        monthly_df.withColumn("band", REVENUE_BAND.label("revenue"))
    )


def sales_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units sold per product from the till lines, highest revenue first."""
    return sales_summary(read_table(spark, data_dir, "till_lines"))


def till_summary_export_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the till lines' sales summary as CSV to ``output``, and read it back."""
    return export_sales_summary(
        read_table(spark, data_dir, "till_lines"),
        output or new_scratch_path(spark, "summary"),
    )


def sales_summary_export_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise the valid sales file records, export the summary as CSV to ``output``, and read it back."""
    valid_df = sales_files.select_valid_lines(
        sales_files.check_records(read_csv_files(spark, data_dir))
    )
    return export_sales_summary(valid_df, output or new_scratch_path(spark, "summary"))


def revenue_band_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly revenue, banded as High, Medium or Low."""
    return revenue_band(read_table(spark, data_dir, "till_lines"))
