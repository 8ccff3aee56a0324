"""Query registry for running queries by name from the command line or a scheduler."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwright import models, plans, streaming

_SUFFIX = "_query"
# Queries that demonstrate a single step are registered under the name of that step.
_STEP_NAMES = {
    "till_summary_export": "sink_csv",
    "tier_message_export": "sink_text",
    "expected_weeks": "sequence_source",
    "week_dates": "select_columns",
    "sheet_without_metrics": "drop_columns",
    "product_totals_under_headings": "rename_columns",
    "line_totals": "line_revenue",
    "rows_with_keys": "drop_missing_keys",
    "latest_week_rows": "filter_latest_period",
    "rows_before_latest_week": "filter_before_period",
    "prior_week_rows": "filter_prior_period",
    "latest_beside_prior_week": "left_join",
    "total_revenue": "global_sum",
    "average_tallied_sales": "global_mean",
    "latest_week": "latest_period",
    "prior_week": "prior_period",
    "clean_shape": "table_shape",
    "product_revenue": "group_sum",
    "product_revenue_and_units": "group_multi_sum",
    "category_dollar_totals": "group_named_agg",
    "category_sku_counts": "group_count_distinct",
    "distinct_week_dates": "distinct_rows",
    "items_by_netsales": "sort_desc",
    "category_summary_preview": "limit_rows",
    "top_products": "top_k",
    "usable_last_year_bases": "zero_to_null",
    "row_yoy": "pct_change",
    "sku_week_tiers": "performance_tier",
    "tallied_sales_labels": "format_label",
    "row_display_amounts": "format_amount",
    "performer_flags": "threshold_flag",
    "row_signs": "sign_label",
}


def query_name(query: Callable) -> str:
    """Return the query function's name without the ``_query`` suffix."""
    return query.__name__.removesuffix(_SUFFIX)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover all ``<name>_query(spark, data_dir)`` functions, keyed by name in module order."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming, models)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        _STEP_NAMES.get(query_name(func), query_name(func)): func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if name.endswith(_SUFFIX) and func.__module__ == module.__name__
    }
