"""Cluster SKUs by their seasonal demand profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.measures import mean
from tillwright.models.results import store_with_evaluation
from tillwright.operators.grouping import group_totals
from tillwright.plans.weekly.cleaning import SKU_WEEK_KEYS, read_clean_weekly
from tillwright.workspace import materialize

NUM_CLUSTERS = 5
MONTHS = range(1, 13)


def build_season_profiles(clean: DataFrame) -> DataFrame:
    """Return each SKU's ``peak_month`` and ``profile``: mean weekly units per calendar month, normalised to sum to 1.

    Only SKUs with data in all twelve months and positive overall demand are included.
    """
    weekly_demand = group_totals(clean, SKU_WEEK_KEYS, "demand_units").withColumn(
        "month", F.month("week_end")
    )
    monthly_means = F.array(
        *[
            mean(F.when(F.col("month") == month, F.col("demand_units")))
            for month in MONTHS
        ]
    )
    sum_of_means = F.aggregate("averages", F.lit(0.0), lambda acc, x: acc + x)
    skus = (
        weekly_demand.groupBy("sku")
        .agg(monthly_means.alias("averages"))
        .withColumn("year", sum_of_means)
        .filter(F.col("year") > 0)
    )
    return skus.select(
        "sku",
        F.array_position("averages", F.array_max("averages"))
        .cast("int")
        .alias("peak_month"),
        F.transform("averages", lambda average: average / F.col("year")).alias(
            "profile"
        ),
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 1
) -> DataFrame:
    """Assign each profile a ``cluster`` using k-means with at most ``num_clusters`` clusters."""
    features_df = materialize(profiles).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    # K-means fails with fewer than two distinct points.
    if not features_df.agg(F.min("profile") < F.max("profile")).first()[0]:
        return features_df.drop("features").withColumn("cluster", F.lit(0))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-5, predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def cluster_means(clustered: DataFrame) -> DataFrame:
    """Return each cluster's SKU count and mean profile, ordered January to December."""
    mean_profile = F.array(*[F.avg(F.element_at("profile", month)) for month in MONTHS])
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("n_skus"), mean_profile.alias("mean_profile")
    )


def sku_season_clusters_query(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each SKU's peak month and cluster, and write them to ``output`` with the ``cluster_means``."""
    clustered = cluster_profiles(
        build_season_profiles(read_clean_weekly(spark, data_dir))
    )
    return store_with_evaluation(clustered, cluster_means, output).drop("profile")
