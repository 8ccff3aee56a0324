"""A like-for-like weekly demand index, adjusted for SKUs entering and leaving the assortment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.operators.grouping import group_totals
from tillwright.operators.periods import build_period_calendar
from tillwright.operators.skew import SaltingPlan, salted_join
from tillwright.plans.weekly.cleaning import SKU_WEEK_KEYS, read_clean_weekly
from tillwright.workspace import materialize

ITERATIONS = 10


def like_for_like_index(clean: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Compute a ``demand_index`` per dept and week, normalised to a mean of 1, with SKU counts and total units.

    A SKU's positive weekly units are modelled as its level times its dept's index for the week.
    Indexes start at 1, and each iteration refits all levels and then all indexes. Each SKU is one row
    with an array of its weeks, so an iteration shuffles only partial sums per dept and week.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    sku_weeks = group_totals(clean, ["dept", *SKU_WEEK_KEYS], "demand_units").filter(
        F.col("demand_units") > 0
    )
    skus = materialize(
        sku_weeks.join(build_period_calendar(clean), "week_end")
        .groupBy("dept", "sku")
        .agg(
            F.sum("demand_units").alias("sku_units"),
            F.collect_list(F.struct("period_no", "week_end", "demand_units")).alias(
                "cells"
            ),
        )
    )
    salts = SaltingPlan(skus, ["dept"])

    exposure = F.aggregate(
        "cells.period_no", F.lit(0.0), lambda acc, week: acc + F.get("indexes", week)
    )
    weeks = _fit_weekly_indexes(
        skus.withColumn("level", F.col("sku_units") / F.size("cells"))
    )
    for _ in range(iterations - 1):
        indexed = salted_join(
            skus,
            materialize(_collect_index_arrays(weeks)),
            ["dept"],
            spread_by=["sku"],
            salts=salts,
        )
        weeks = _fit_weekly_indexes(
            indexed.withColumn("level", F.col("sku_units") / exposure)
        )

    demand_index = F.col("index") / F.avg("index").over(Window.partitionBy("dept"))
    return weeks.select(
        "dept", "week_end", "n_skus", "demand_units", demand_index.alias("demand_index")
    )


def _fit_weekly_indexes(skus: DataFrame) -> DataFrame:
    return (
        skus.select("dept", "level", F.inline("cells"))
        .groupBy("dept", "period_no", "week_end")
        .agg(
            F.count("*").alias("n_skus"),
            F.sum("demand_units").alias("demand_units"),
            (F.sum("demand_units") / F.sum("level")).alias("index"),
        )
    )


def _collect_index_arrays(weeks: DataFrame) -> DataFrame:
    """Collect each dept's weekly values into an ``indexes`` array indexed by ``period_no``."""
    depts = weeks.groupBy("dept").agg(
        F.map_from_entries(F.collect_list(F.struct("period_no", "index"))).alias(
            "by_week"
        ),
        F.max("period_no").alias("last_week"),
    )
    indexes = F.transform(
        F.sequence(F.lit(0), "last_week"),
        lambda week: F.try_element_at("by_week", week),
    )
    return depts.select("dept", indexes.alias("indexes"))


def like_for_like_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly demand index per department, adjusted for assortment changes."""
    return like_for_like_index(read_clean_weekly(spark, data_dir))
