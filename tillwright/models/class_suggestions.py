"""Predict a class from dept and item name, so unclassified SKUs can be included in category reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.measures import ratio
from tillwright.models.results import store_with_evaluation
from tillwright.operators.grouping import group_by_non_null_keys
from tillwright.operators.ranking import top_k_per_group
from tillwright.operators.skew import salted_join
from tillwright.plans.weekly.cleaning import read_clean_weekly
from tillwright.workspace import materialize

# A vote is weighted by the feature's confidence to this power, so one strong feature outweighs many weak ones.
VOTE_SHARPNESS = 4


def suggest_classes(clean: DataFrame) -> DataFrame:
    """Return each SKU with its latest dept, item and ``known_class``, plus a ``predicted_class``.

    A SKU's features are the words of its name (alone and crossed with its dept), the dept itself, and
    a constant feature shared by all SKUs. Each feature votes for the most common class among the *other*
    SKUs that have it. Excluding a SKU's own label can only promote the runner-up, so the top two classes
    per feature give exact leave-one-out predictions, and the accuracy is free of label leakage.
    """
    # ``max_by`` on string columns requires a sort, so reduce the rows with a hash aggregation first.
    listings = clean.groupBy("sku", "dept", "item", "class").agg(
        F.max("row_id").alias("row_id")
    )
    skus = materialize(
        listings.groupBy("sku").agg(
            F.max_by("dept", "row_id").alias("dept"),
            F.max_by("item", "row_id").alias("item"),
            F.max_by("class", F.when(F.isnotnull("class"), F.col("row_id"))).alias(
                "known_class"
            ),
        )
    )
    features = skus.select(
        "sku", "known_class", F.explode(_extract_features()).alias("clue")
    )
    feature_stats = salted_join(
        features, _top_classes_per_feature(features), ["clue"], spread_by=["sku"]
    )

    def exclude_own_label(candidate: Column) -> Column:
        support = candidate["n_skus"] - candidate["known_class"].eqNullSafe(
            F.col("known_class")
        ).cast("int")
        return F.struct(
            (-support).alias("shortfall"), candidate["known_class"].alias("choice")
        )

    top_class = F.array_min(F.transform("leaders", exclude_own_label))
    n_others = F.col("n_classed") - F.isnotnull("known_class").cast("int")
    # Decimal sums are order-independent, which keeps near-ties deterministic.
    vote = F.pow(-top_class["shortfall"] / (n_others + 1), VOTE_SHARPNESS).cast(
        "decimal(18,17)"
    )
    predictions = (
        feature_stats.filter(n_others > 0)
        .groupBy("sku", top_class["choice"].alias("choice"))
        .agg(F.sum(vote).alias("votes"))
        .groupBy("sku")
        .agg(
            F.min_by("choice", F.struct(-F.col("votes"), "choice")).alias(
                "predicted_class"
            )
        )
    )
    return skus.join(predictions, "sku", "left")


def suggestion_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled SKUs, the number predicted correctly and the accuracy."""
    counts = suggestions.agg(
        F.count("known_class").alias("n_known"),
        F.count_if(F.col("predicted_class") == F.col("known_class")).alias("n_correct"),
    )
    return counts.withColumn("accuracy", ratio("n_correct", "n_known"))


def _extract_features() -> Column:
    words = F.array_union(
        F.regexp_extract_all(F.lower("item"), F.lit(r"[\p{L}\p{M}\p{N}]++"), 0),
        F.array(F.lit("")),
    )
    dept = F.lower(F.trim("dept"))
    return F.concat(
        words, F.transform(words, lambda word: F.concat(word, F.lit(" in "), dept))
    )


def _top_classes_per_feature(features: DataFrame) -> DataFrame:
    """Return each feature's labelled SKU count and its two most common classes."""
    counts = group_by_non_null_keys(features, ["clue", "known_class"]).agg(
        F.count("*").alias("n_skus")
    )
    top_classes = top_k_per_group(counts, ["clue"], "n_skus", ["known_class"], k=2)
    top_class_lists = top_classes.groupBy("clue").agg(
        F.collect_list(F.struct("known_class", "n_skus")).alias("leaders")
    )
    return top_class_lists.join(
        counts.groupBy("clue").agg(F.sum("n_skus").alias("n_classed")), "clue"
    )


def missing_class_prediction_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Suggest a class for every SKU and store the result at ``output`` with the accuracy on known classes."""
    return store_with_evaluation(
        suggest_classes(read_clean_weekly(spark, data_dir)), suggestion_accuracy, output
    )
