"""Predict which SKUs will be Top Sellers in the next reporting week.

A logistic regression is trained on all past week-to-week transitions. Features are rounded, so
the full history aggregates to a few thousand weighted examples in one pass, and the solver
doesn't rescan the source rows on each iteration.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.labels import PERFORMANCE_TIER, TOP_SELLER
from tillwright.functions.measures import ratio, total, total_if
from tillwright.models.results import store_with_evaluation
from tillwright.operators.grouping import group_totals
from tillwright.operators.periods import (
    RecentPeriods,
    filter_before_period,
    filter_to_periods,
    collect_latest_periods,
    build_period_calendar,
)
from tillwright.operators.running import add_running_totals
from tillwright.plans.weekly.cleaning import SKU_WEEK_KEYS, read_clean_weekly
from tillwright.workspace import materialize

RECENT_WEEKS = 4


def top_seller_outlook(clean: DataFrame) -> DataFrame:
    """Predict the ``probability`` that each SKU in the latest week is a Top Seller the following week."""
    weeks = collect_latest_periods(clean, RECENT_WEEKS)
    latest = max(weeks, default=None)
    probability = _fit_classifier(filter_before_period(_build_examples(clean), latest))
    return filter_to_periods(
        _build_examples(filter_to_periods(clean, *weeks)), latest
    ).select(
        "sku",
        F.col("netsales").cast("double").alias("netsales_latest"),
        probability.alias("probability"),
    )


def top_seller_backtest(clean: DataFrame) -> DataFrame:
    """Backtest ``top_seller_outlook`` as of the prior week, with the latest week's outcome in ``is_top_seller``."""
    weeks = collect_latest_periods(clean, RECENT_WEEKS + 1)
    latest, prior = RecentPeriods(*weeks[:2])
    probability = _fit_classifier(
        filter_before_period(
            _build_examples(filter_before_period(clean, latest)), prior
        )
    )
    return filter_to_periods(
        _build_examples(filter_to_periods(clean, *weeks)), prior
    ).select(
        "sku",
        F.col("netsales").cast("double").alias("netsales_prior"),
        "is_top_seller",
        probability.alias("probability"),
    )


def holdout_scores(backtest: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and the mean squared errors of the model and a base-rate baseline.

    SKUs are counted per distinct probability, and the probabilities are ranked using range partitioning.
    """
    is_positive = F.col("is_top_seller")
    score_counts = backtest.groupBy("probability").agg(
        F.count_if(is_positive).cast("double").alias("tops"),
        F.count_if(~is_positive).cast("double").alias("others"),
        F.sum(F.pow(F.col("probability") - is_positive.cast("int"), 2)).alias(
            "squared_error"
        ),
    )
    score_counts = add_running_totals(
        score_counts, [], ["probability"], {"others": F.col("others")}
    )
    negatives_below = F.col("running_others") - F.col("others") / 2
    n_positives = total("tops")
    n_negatives = total("others")
    return score_counts.withColumn("others_beaten", negatives_below).agg(
        (n_positives + n_negatives).cast("bigint").alias("n_skus"),
        ratio(
            F.sum(F.col("tops") * F.col("others_beaten")), n_positives * n_negatives
        ).alias("roc_auc"),
        ratio(F.sum("squared_error"), n_positives + n_negatives).alias(
            "mean_squared_error"
        ),
        ratio(n_positives * n_negatives, F.pow(n_positives + n_negatives, 2)).alias(
            "baseline_squared_error"
        ),
    )


def _build_examples(clean: DataFrame) -> DataFrame:
    """Build point-in-time ``features`` per SKU and week, with the next week's outcome as the ``is_top_seller`` label."""

    def log_ratio_to_threshold(sales: Column) -> Column:
        # Clip to between 0.25x and 4x the threshold; more extreme values add no signal.
        sales_ratio = ratio(sales, F.lit(PERFORMANCE_TIER.cut_offs[TOP_SELLER]))
        return F.round(
            F.log(F.least(F.greatest(sales_ratio, F.lit(0.25)), F.lit(4.0))), 1
        )

    sku_window = Window.partitionBy("sku").orderBy("period_no")
    rolling_window = sku_window.rangeBetween(1 - RECENT_WEEKS, 0)
    sales = F.col("netsales").cast("double")
    features = F.array(
        log_ratio_to_threshold(sales),
        log_ratio_to_threshold(F.avg(sales).over(rolling_window)),
        F.count("*").over(rolling_window) / RECENT_WEEKS,
    )
    next_sales = F.when(
        F.lead("period_no").over(sku_window) == F.col("period_no") + 1,
        F.lead("netsales").over(sku_window),
    )
    is_top_seller = F.coalesce(
        PERFORMANCE_TIER.reaches(next_sales, TOP_SELLER), F.lit(False)
    )
    sku_weeks = group_totals(clean, SKU_WEEK_KEYS, "netsales").join(
        build_period_calendar(clean), "week_end"
    )
    return sku_weeks.withColumns({"features": features, "is_top_seller": is_top_seller})


def _fit_classifier(examples: DataFrame) -> Column:
    """Fit the classifier and return its predicted probability as a column expression over ``features``."""
    weighted_examples = materialize(
        examples.groupBy("features", "is_top_seller").agg(F.count("*").alias("weight"))
    )
    n_positives, n_examples = weighted_examples.agg(
        total_if(F.col("is_top_seller"), "weight"), total("weight")
    ).first()
    if n_positives in (0, n_examples):
        # With fewer than two classes, fall back to the base rate. Laplace smoothing avoids exactly 0 or 1.
        return F.lit((n_positives + 1) / (n_examples + 2))
    train_df = weighted_examples.withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": F.col("is_top_seller").cast("double"),
        }
    )
    model = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4).fit(
        train_df
    )
    terms = [
        float(coefficient) * F.col("features")[index]
        for index, coefficient in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def top_seller_outlook_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next week's Top Seller probability for each SKU in the latest week."""
    return top_seller_outlook(read_clean_weekly(spark, data_dir))


def top_seller_prediction_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest Top Seller predictions on the latest week and write results and metrics to ``output``."""
    return store_with_evaluation(
        top_seller_backtest(read_clean_weekly(spark, data_dir)), holdout_scores, output
    )
