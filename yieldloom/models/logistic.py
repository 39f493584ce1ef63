"""Class-balanced ridge (L2) logistic regression for failure prediction."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.models.features import WEIGHTING, NotConvergedError, Scaling, TrainingSet
from yieldloom.session import create_small_dataframe
from yieldloom.sources.tables import write_table

# The loss is the class-balanced mean log loss plus this factor times the sum of squared coefficients.
RIDGE_PENALTY = 0.005
CONVERGENCE_TOLERANCE = 1e-10
MAX_ITERATIONS = 300

_TABLE_SCHEMA = "position int, feature string, mean double, scale double, coefficient double, intercept double"


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression over standardised features. `intercept` is None unless the training data has both classes."""

    scaling: Scaling
    coefficients: tuple[float, ...]
    intercept: float | None

    @classmethod
    def fit(
        cls, training_set: TrainingSet, balancing: str = WEIGHTING
    ) -> "LogisticModel":
        """Train the model with MLlib by minimising the regularised loss."""
        if not training_set.has_both_outcomes:
            return cls(
                training_set.scaling, (0.0,) * len(training_set.scaling.features), None
            )
        # MLlib halves the L2 penalty term, so double regParam to compensate.
        model = LogisticRegression(
            weightCol="weight",
            regParam=2 * RIDGE_PENALTY,
            standardization=False,
            tol=CONVERGENCE_TOLERANCE,
            maxIter=MAX_ITERATIONS,
        ).fit(training_set.examples(balancing))
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise NotConvergedError(
                f"the logistic model did not settle in {MAX_ITERATIONS} iterations"
            )
        return cls(
            training_set.scaling,
            tuple(model.coefficients.toArray().tolist()),
            model.intercept,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        """Load a model written by `save`."""
        rows = sorted(spark.read.schema(_TABLE_SCHEMA).parquet(path).collect())
        _, features, means, scales, coefficients, intercepts = zip(*rows, strict=True)
        return cls(Scaling(features, means, scales), coefficients, intercepts[0])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new table with each feature's scaling parameters and coefficient."""
        feature_params = zip(
            self.scaling.features,
            self.scaling.means,
            self.scaling.scales,
            self.coefficients,
            strict=True,
        )
        rows = [
            (position, *row, self.intercept)
            for position, row in enumerate(feature_params)
        ]
        write_table(
            create_small_dataframe(spark, rows, _TABLE_SCHEMA).coalesce(1), path
        )

    @property
    def log_odds(self) -> Column:
        """The log odds of failure as a native Spark expression, usable in both batch and streaming queries."""
        if self.intercept is None:
            return F.lit(None).cast("double")
        terms = zip(self.coefficients, self.scaling.standardised_sql(), strict=True)
        return (
            F.expr(" + ".join(f"({weight!r}D) * {sql}" for weight, sql in terms))
            + self.intercept
        )

    def score(self, runs: DataFrame, *keep: str) -> DataFrame:
        """Return the `keep` columns and the failure probability as `score`."""
        return runs.select(*keep, (1 / (1 + F.exp(-self.log_odds))).alias("score"))
