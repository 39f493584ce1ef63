"""Identify operating regimes by k-means clustering of the standardised readings.

A single initialisation often converges to a poor local optimum, so MLlib fits several on all runs and the best is kept.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.analysis.failures import outcome_counts
from yieldloom.functions.readings import constant_array
from yieldloom.functions.stats import percentage
from yieldloom.models.features import (
    NotConvergedError,
    TrainingSet,
    repartition_for_training,
)
from yieldloom.schema import get_sensor_columns
from yieldloom.session import run_concurrently
from yieldloom.sources.tables import write_table

MAX_STEPS = 500
# A fit has converged once no centroid moves by more than this many standard deviations.
SETTLED_SHIFT = 0.003
# Use more initialisation steps than MLlib's default of two, so that small clusters of outliers are not missed.
SEEDING_ROUNDS = 4


def find_regimes(
    runs: DataFrame, summary_path: str, num_regimes: int = 4, starts: int = 8
) -> DataFrame:
    """Assign each run a `regime`, numbered by descending size, and its `squared_distance` to that regime's mean.

    Each regime's size, failure rate and mean readings are written to `summary_path`.
    """
    sensors = get_sensor_columns(runs)
    training_set = TrainingSet.of(runs, sensors)
    scaled_cols = training_set.scaling.axes
    clustered_df = (
        training_set.scaling.with_axes(runs)
        .withColumn(
            "_distances",
            _squared_distances(
                scaled_cols, _fit_best_centroids(training_set, num_regimes, starts)
            ),
        )
        .withColumn(
            "cluster", F.array_position("_distances", F.array_min("_distances"))
        )
    )
    clusters = clustered_df.groupBy("cluster").agg(
        F.count("*").alias("size"), F.array(*map(F.avg, scaled_cols)).alias("mean")
    )
    clusters = clusters.orderBy(F.desc("size"), "cluster").take(num_regimes)
    regime = F.array_position(
        constant_array([row.cluster for row in clusters], "long"), F.col("cluster")
    )
    labelled_df = clustered_df.withColumn("regime", regime.cast("int"))

    summary_df = labelled_df.groupBy("regime").agg(
        *outcome_counts(), *(F.avg(sensor).alias(sensor) for sensor in sensors)
    )
    write_table(
        summary_df.withColumn(
            "failure_rate_pct", percentage(F.col("failures"), F.col("runs"))
        ),
        summary_path,
    )
    distance = F.get(
        _squared_distances(scaled_cols, [row.mean for row in clusters]),
        F.col("regime") - 1,
    )
    return labelled_df.select("run_id", "regime", distance.alias("squared_distance"))


def _fit_best_centroids(
    training_set: TrainingSet, num_regimes: int, starts: int
) -> list[list[float]]:
    """Fit k-means with `starts` different seeds and return the centroids with the lowest sum of squared distances."""
    num_values = (training_set.passes + training_set.failures) * len(
        training_set.scaling.features
    )
    if not num_values:
        return []
    features_df = training_set.scaling.with_vector(
        repartition_for_training(training_set.runs, "run_id", num_values)
    ).persist()
    build_estimator = partial(
        KMeans,
        k=num_regimes,
        initSteps=SEEDING_ROUNDS,
        tol=SETTLED_SHIFT,
        maxIter=MAX_STEPS,
    )
    try:
        fit_jobs = [
            partial(build_estimator(seed=seed).fit, features_df)
            for seed in range(starts)
        ]
        best_model = min(
            run_concurrently(features_df.sparkSession, fit_jobs),
            key=lambda model: model.summary.trainingCost,
        )
    finally:
        features_df.unpersist()
    if best_model.summary.numIter >= MAX_STEPS:
        raise NotConvergedError(f"the regimes did not settle in {MAX_STEPS} steps")
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _squared_distances(
    scaled_cols: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    """Return an array column with a run's squared Euclidean distance to each cluster centre."""
    distance_exprs = (
        " + ".join(
            f"pow({col_name} - ({coord!r}D), 2)"
            for col_name, coord in zip(scaled_cols, centre, strict=True)
        )
        for centre in centres
    )
    return F.expr(f"CAST(array({', '.join(distance_exprs)}) AS ARRAY<DOUBLE>)")
