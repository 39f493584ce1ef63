"""Rank all raw sensors by random forest feature importance for pass/fail classification."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from yieldloom.config import DEFAULTS, Settings
from yieldloom.functions.readings import nan_to_null_sql, passed
from yieldloom.functions.stats import round_for_ranking
from yieldloom.models.evaluation import compute_classification_metrics
from yieldloom.models.features import (
    balanced_class_weight,
    hash_to_unit_interval,
    repartition_for_training,
    with_reusable_shuffle,
)
from yieldloom.models.forest import failure_score, build_forest_estimator
from yieldloom.operators.selection import profile_sensors, with_sensor_ids
from yieldloom.session import run_concurrently, create_small_dataframe

# Few of the hundreds of sensors are informative. Sampling this fraction per split usually includes at least one.
FEATURE_SUBSET_FRACTION = "0.15"

_IMPORTANCE_SCHEMA = (
    "column_name string, importance double, importance_rank int, missing_fraction double, sensor_id string, "
    "held_out_auc double"
)


def compute_sensor_importance(
    raw_df: DataFrame, settings: Settings = DEFAULTS, held_out_share: float = 0.2
) -> DataFrame:
    """Return one row per raw sensor with its normalised impurity-based importance and its rank.

    Missing readings are mean-imputed, and constant or all-missing sensors have importance 0. `sensor_id` is assigned
    by variance-based feature selection, so an important sensor without an ID is one that the selection drops.

    The ranking comes from a forest trained on all runs, which ranks sensors even if none is informative. A second
    forest is therefore trained with `held_out_share` of the runs held out. `held_out_auc`, identical in every row, is
    its AUC on those runs: a value near 0.5 means the ranking is noise.
    """
    profile = with_sensor_ids(
        profile_sensors(raw_df, settings=settings), settings=settings
    )
    profile = sorted(
        profile.withColumn("mean", round_for_ranking(F.col("mean"))).collect(),
        key=lambda row: row.column_name,
    )
    fitted_importances, auc = _fit_and_evaluate(
        raw_df,
        [sensor for sensor in profile if sensor.variance],
        settings,
        held_out_share,
    )
    importances = {sensor.column_name: 0.0 for sensor in profile} | fitted_importances

    ranked_sensors = sorted(
        profile, key=lambda sensor: -importances[sensor.column_name]
    )
    rows = [
        (
            sensor.column_name,
            importances[sensor.column_name],
            rank,
            sensor.missing_fraction,
            sensor.sensor_id,
            auc,
        )
        for rank, sensor in enumerate(ranked_sensors, start=1)
    ]
    return create_small_dataframe(raw_df.sparkSession, rows, _IMPORTANCE_SCHEMA)


def _fit_forest(
    runs: DataFrame, num_features: int
) -> RandomForestClassificationModel | None:
    """Train a class-weighted random forest, or return None if either class is missing."""
    passes, failures = runs.agg(
        F.count_if(F.col("passed") == 1), F.count_if(F.col("passed") == 0)
    ).first()
    if not (passes and failures):
        return None
    training_cols = {
        "label": 1.0 - F.col("passed"),
        "weight": balanced_class_weight(passes, failures),
    }
    train_df = repartition_for_training(
        runs, "content", (passes + failures) * num_features
    ).withColumns(training_cols)
    return build_forest_estimator(FEATURE_SUBSET_FRACTION).fit(
        with_reusable_shuffle(train_df)
    )


def _fit_and_evaluate(
    raw_df: DataFrame, sensors: Sequence[Row], settings: Settings, held_out_share: float
) -> tuple[dict[str, float], float | None]:
    """Return each profiled sensor's importance and the held-out AUC, or `({}, None)` if no model can be trained."""
    if not sensors:
        return {}, None
    imputed_sql = ", ".join(
        f"coalesce({nan_to_null_sql(sensor.column_name)}, {sensor.mean!r}D)"
        for sensor in sensors
    )
    runs = raw_df.select(
        "run_time",
        F.expr(f"array({imputed_sql}) AS readings"),
        passed(settings).alias("passed"),
    ).select(
        array_to_vector(F.col("readings")).alias("features"),
        "passed",
        F.xxhash64("run_time", "readings", "passed").alias("content"),
        # Split by timestamp so that duplicate runs cannot leak between the training and held-out sets.
        (hash_to_unit_interval("run_time") < held_out_share).alias("held_out"),
    )
    fit_jobs = [
        lambda: _fit_forest(runs, len(sensors)),
        lambda: _fit_forest(runs.filter("NOT held_out"), len(sensors)),
    ]
    full_model, eval_model = run_concurrently(raw_df.sparkSession, fit_jobs)
    if full_model is None:
        return {}, None
    importances = np.nan_to_num(full_model.featureImportances.toArray()).tolist()
    auc = (
        eval_model
        and compute_classification_metrics(
            eval_model.transform(runs.filter("held_out")).select(
                "passed", failure_score()
            )
        )
        .first()
        .auc
    )
    return (
        dict(zip((sensor.column_name for sensor in sensors), importances, strict=True)),
        auc,
    )
