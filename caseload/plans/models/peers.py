"""Cluster countries into peer groups with a similar age structure."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, count, lit, sqrt

from caseload.indicators import AGE_BANDS
from caseload.operators.reshape import pivot_sum
from caseload.plans.dimensions import get_age_shares
from caseload.plans.models.linear import assemble_features
from caseload.session import run_concurrently
from caseload.sources.tables import read_table
from caseload.storage import materialize

BANDS = list(AGE_BANDS)

_POINTS_PER_TASK = 200_000
_STARTS_AT_ONCE = 3
_MAX_STARTS = 30


def build_age_profiles(population: DataFrame) -> DataFrame:
    """Pivot age shares to one row per country_code, keeping countries with all six bands."""
    shares = get_age_shares(population)
    return pivot_sum(
        shares, ["country_code"], "share", AGE_BANDS, on="age_group"
    ).dropna()


def _fit_best_kmeans(profiles: DataFrame, num_clusters: int) -> KMeansModel | None:
    """Return the lowest-cost fit with no empty clusters, or None if under two distinct points."""
    points = materialize(profiles.groupBy(*BANDS).agg(count("*").alias("countries")))
    point_count = points.count()
    if point_count < 2:
        return None
    num_clusters = min(num_clusters, point_count)
    # K-means initialization samples within partitions. Partitioning and sorting by value makes
    # the result independent of input order and Spark cluster size.
    partitioned = points.repartition(math.ceil(point_count / _POINTS_PER_TASK), *BANDS)
    vectors = assemble_features(
        partitioned.sortWithinPartitions(*BANDS), BANDS
    ).persist()

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, weightCol="countries", seed=seed, maxIter=100
        ).fit(vectors)

    try:
        for first_seed in range(0, _MAX_STARTS, _STARTS_AT_ONCE):
            seeds = range(first_seed, first_seed + _STARTS_AT_ONCE)
            valid_models = [
                model
                for model in run_concurrently(points.sparkSession, fit, seeds)
                if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters
            ]
            if valid_models:
                return min(
                    valid_models,
                    key=lambda model: float(f"{model.summary.trainingCost:.9g}"),
                )
    finally:
        vectors.unpersist()
    raise RuntimeError(
        f"k-means left one of {num_clusters} groups empty in {_MAX_STARTS} starts"
    )


def cluster_countries(profiles: DataFrame, groups: int = 5) -> DataFrame:
    """Return each country's `cluster_id` and its Euclidean `distance` to the cluster centroid."""
    profiles = materialize(profiles)
    model = _fit_best_kmeans(profiles, groups)
    if model is None:
        assignments = profiles.withColumn("cluster_id", lit(0))
    else:
        assignments = model.setPredictionCol("cluster_id").transform(
            assemble_features(profiles, BANDS)
        )
    centroids = assignments.groupBy("cluster_id").agg(
        *(avg(band).alias(f"mean_{band}") for band in BANDS)
    )
    squared_distance = sum((col(band) - col(f"mean_{band}")) ** 2 for band in BANDS)
    # Safe to broadcast: one row per cluster.
    return assignments.join(broadcast(centroids), "cluster_id").select(
        "country_code", "cluster_id", sqrt(squared_distance).alias("distance")
    )


def cluster_countries_by_age(
    spark: SparkSession, data_dir: str, *, groups: int = 5
) -> DataFrame:
    """Cluster countries by age structure so that their outcomes can be compared fairly."""
    return cluster_countries(
        build_age_profiles(read_table(spark, data_dir, "population_by_age")), groups
    )
