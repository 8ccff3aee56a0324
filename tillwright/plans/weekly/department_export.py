"""CSV export of the all-time category report, partitioned by department and formatted for display."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright.functions.formatting import format_amount, format_pct_change
from tillwright.operators.ranking import descending_sort_keys
from tillwright.plans.weekly.categories import category_totals
from tillwright.plans.weekly.cleaning import CATEGORY_KEYS, read_clean_weekly
from tillwright.sources.exports import export_csv, read_csv_export
from tillwright.workspace import new_scratch_path


def export_department_reports(clean_df: DataFrame, path: str) -> DataFrame:
    """Write each department's category totals, sorted by net sales descending, and read the export back.

    Rows are sorted on exact amounts before those amounts are rounded for display.
    """
    totals_df = category_totals(clean_df)
    output_columns = [
        *CATEGORY_KEYS,
        format_amount("dtc_netsales").alias("dtc_netsales"),
        format_amount("dtc_netsales_ly").alias("dtc_netsales_ly"),
        format_pct_change("dtc_netsales", "dtc_netsales_ly").alias("sales_yoy_pct"),
        "sku_count",
    ]
    export_csv(
        totals_df,
        path,
        order=descending_sort_keys("dtc_netsales", CATEGORY_KEYS),
        columns=output_columns,
        split_by="dept",
    )
    return read_csv_export(
        clean_df.sparkSession, path, totals_df.select(*output_columns).schema
    )


def department_report_export_query(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Export each department's all-time category report as CSV to ``output_path`` and read it back."""
    return export_department_reports(
        read_clean_weekly(spark, data_dir),
        output_path or new_scratch_path(spark, "departments"),
    )
