"""Anomaly detection by Mahalanobis distance from the joint distribution of readings in passed runs."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.functions.readings import missing_readings
from yieldloom.models.features import Scaling, TrainingSet
from yieldloom.operators.covariance import compute_scatter_matrix, to_correlation
from yieldloom.schema import get_sensor_columns
from yieldloom.session import create_small_dataframe
from yieldloom.sources.tables import write_table

# The 99.9th percentile of the chi-square distribution with 12 degrees of freedom.
TWELVE_SENSOR_LIMIT = 32.909
# A correlation matrix with an eigenvalue below this threshold is numerically singular.
SINGULARITY_TOLERANCE = 1e-12

_TABLE_SCHEMA = "position int, sensor_id string, mean double, covariance array<double>"


@dataclass(frozen=True)
class NormalOperation:
    """The mean vector and sample covariance matrix of the readings of passed runs."""

    sensors: tuple[str, ...]
    means: tuple[float, ...]
    covariance: np.ndarray

    @classmethod
    def fit(cls, history_df: DataFrame) -> "NormalOperation":
        """Estimate the means and covariance from the passed runs in an imputed run history."""
        training_set = TrainingSet.of(
            history_df.filter(F.col("passed") == 1), get_sensor_columns(history_df)
        )
        scaling = training_set.scaling
        has_variance = np.array(scaling.scales) > 0
        scatter = compute_scatter_matrix(
            training_set.runs, scaling.features, scaling.means
        ) * np.outer(has_variance, has_variance)
        return cls(
            scaling.features, scaling.means, scatter / max(1, training_set.passes - 1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NormalOperation":
        """Load a model written by `save`."""
        rows = sorted(spark.read.schema(_TABLE_SCHEMA).parquet(path).collect())
        _, sensors, means, covariance = zip(*rows, strict=True)
        return cls(sensors, means, np.array(covariance))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per sensor with its mean and its row of the covariance matrix."""
        rows = zip(
            range(len(self.sensors)),
            self.sensors,
            self.means,
            self.covariance.tolist(),
            strict=True,
        )
        write_table(
            create_small_dataframe(spark, rows, _TABLE_SCHEMA).coalesce(1), path
        )

    def score(
        self, runs: DataFrame, threshold: float = TWELVE_SENSOR_LIMIT
    ) -> DataFrame:
        """Return each run's squared Mahalanobis distance as `score`, with `flagged` set if it exceeds `threshold`.

        Missing readings are imputed with the training mean. Scores are null if the covariance matrix is singular.
        """
        runs = runs.withColumn("missing_readings", missing_readings(self.sensors))
        whitening_matrix = self._whitening()
        if whitening_matrix is None:
            scores_df = runs.withColumn("score", F.lit(None).cast("double"))
        else:
            scaling = Scaling(
                self.sensors,
                self.means,
                tuple(np.sqrt(np.diag(self.covariance)).tolist()),
            )
            whitened_exprs = (
                " + ".join(
                    f"({weight!r}D) * {col_name}"
                    for weight, col_name in zip(row, scaling.axes, strict=True)
                    if weight
                )
                for row in whitening_matrix.tolist()
            )
            score = F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))
            scores_df = scaling.with_axes(runs).withColumn("score", score)
        flagged = F.coalesce(F.col("score") > threshold, F.lit(False))
        return scores_df.select(
            "run_id", "missing_readings", "score", flagged.alias("flagged")
        )

    def _whitening(self) -> np.ndarray | None:
        """Return the triangular whitening matrix, or None if the covariance matrix is singular.

        It applies to standardised readings, so it is independent of sensor units.
        """
        if not np.diag(self.covariance).all():
            return None
        correlation = to_correlation(self.covariance)
        if np.linalg.eigvalsh(correlation)[0] < SINGULARITY_TOLERANCE:
            return None
        return np.tril(np.linalg.inv(np.linalg.cholesky(correlation)))
