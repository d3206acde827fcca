"""Clustering of cases into handling patterns by time spent in each stage."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    count,
    lit,
    log1p,
    sqrt,
    struct,
)

from casetally.functions.columns import sum_if
from casetally.functions.durations import MICROS_PER_HOUR
from casetally.operators.steps import build_step_timeline, get_step_durations
from casetally.process import WORKING_STAGES
from casetally.sources.workspace import materialise


def build_handling_profiles(steps: DataFrame) -> DataFrame:
    """Return one row per case with `n_steps` and log1p of the hours in each working stage."""
    stage_features = [
        log1p(sum_if(col("stage") == stage, "micros") / MICROS_PER_HOUR).alias(stage)
        for stage in WORKING_STAGES
    ]
    durations = get_step_durations(build_step_timeline(steps))
    return durations.groupBy("case_id").agg(
        count("*").alias("n_steps"), *stage_features
    )


def cluster_case_handling(
    steps: DataFrame, n_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Return each case's k-means cluster (fastest first) and distance from the cluster mean."""
    profiles = materialise(build_handling_profiles(steps))
    assigned = profiles.withColumn(
        "cluster_no", _nearest_centroid(_fit_centroids(profiles, n_clusters, seed))
    )
    means = assigned.groupBy("cluster_no").agg(
        array(*map(avg, WORKING_STAGES)).alias("mean")
    )
    diffs = [
        col(stage) - col("mean")[index] for index, stage in enumerate(WORKING_STAGES)
    ]
    return assigned.join(broadcast(means), "cluster_no", "left").select(
        "case_id",
        "n_steps",
        "cluster_no",
        sqrt(sum(diff * diff for diff in diffs)).alias("distance"),
    )


def _fit_centroids(
    profiles: DataFrame, n_clusters: int, seed: int
) -> list[list[float]]:
    """Fit distributed k-means on all profiles and return the centroids sorted by coordinate sum."""
    if profiles.isEmpty():
        return [[0.0] * len(WORKING_STAGES)]
    features = profiles.select(
        array_to_vector(array(*WORKING_STAGES)).alias("features")
    )
    # The default solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(k=n_clusters, seed=seed, solver="row").fit(features)
    return sorted((centroid.tolist() for centroid in model.clusterCenters()), key=sum)


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the index of the nearest centroid.

    The profile's squared norm is the same for every centroid, so it is omitted from the distance.
    """
    candidates = []
    for index, centroid in enumerate(centroids):
        dot_product = sum(
            col(stage) * value for stage, value in zip(WORKING_STAGES, centroid)
        )
        distance_score = sum(value * value for value in centroid) / 2 - dot_product
        candidates.append(
            struct(distance_score.alias("remoteness"), lit(index).alias("index"))
        )
    return array_min(array(*candidates))["index"].cast("long")
