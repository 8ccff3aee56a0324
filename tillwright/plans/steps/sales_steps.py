"""Intermediate steps that turn sales lines and tallies into the product reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright.functions.formatting import format_label
from tillwright.functions.labels import PERFORMER
from tillwright.functions.measures import line_revenue, mean, total
from tillwright.operators.grouping import group_totals
from tillwright.operators.ranking import top_k
from tillwright.operators.rows import cast_decimals_to_double
from tillwright.plans.sales.summary import EXPORT_HEADERS, product_totals
from tillwright.sources.mappings import explode_entries
from tillwright.sources.tables import read_table


def line_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every till line with its total (price times quantity)."""
    return read_table(spark, data_dir, "till_lines").withColumn(
        "total", line_revenue().cast("double")
    )


def total_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the total revenue of all till lines, or 0 if there are none."""
    lines_df = read_table(spark, data_dir, "till_lines")
    return cast_decimals_to_double(
        lines_df.agg(total(line_revenue()).alias("total_revenue"))
    )


def product_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per product."""
    lines_df = read_table(spark, data_dir, "till_lines")
    return cast_decimals_to_double(
        group_totals(lines_df, ["product"], total=line_revenue())
    )


def product_revenue_and_units_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and units sold per product. The result is unordered."""
    return cast_decimals_to_double(
        product_totals(read_table(spark, data_dir, "till_lines"))
    )


def product_totals_under_headings_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return revenue and units sold per product, with columns renamed to the export headers."""
    return product_revenue_and_units_query(spark, data_dir).withColumnsRenamed(
        EXPORT_HEADERS
    )


def top_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return cast_decimals_to_double(
        top_k(
            product_totals(read_table(spark, data_dir, "till_lines")),
            "revenue",
            ["product"],
        )
    )


def average_tallied_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the mean sales of all tallied products, or null if there are none."""
    return _read_product_tallies(spark, data_dir).agg(
        mean("sales").alias("average_sales")
    )


def tallied_sales_labels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each tallied product and its sales as a label, such as ``Crib: 1200``."""
    return _read_product_tallies(spark, data_dir).select(
        "tally_id", "product", format_label("product", "sales").alias("label")
    )


def performer_flags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tallied product as a top or a low performer."""
    return _read_product_tallies(spark, data_dir).select(
        "tally_id", "product", "sales", PERFORMER.label("sales").alias("flag")
    )


def _read_product_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_entries(read_table(spark, data_dir, "product_tallies"))
