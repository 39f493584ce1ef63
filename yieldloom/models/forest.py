"""Class-balanced random forest for failure prediction."""

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.models.features import WEIGHTING, Scaling, TrainingSet
from yieldloom.session import create_small_dataframe
from yieldloom.sources.tables import write_table

NUM_TREES = 40
SUBSAMPLING_RATE = 0.7
MAX_DEPTH = 6
# Failures are rare and heavily weighted. A minimum weight fraction stops a leaf from overfitting to a single one.
MIN_LEAF_WEIGHT_FRACTION = 0.01

_SCALING_SCHEMA = (
    "position int, feature string, mean double, scale double, trained boolean"
)


def build_forest_estimator(feature_subset: str = "sqrt") -> RandomForestClassifier:
    """Build an estimator over the `features`, `label` and `weight` columns, with a fixed seed for reproducibility."""
    return RandomForestClassifier(
        weightCol="weight",
        numTrees=NUM_TREES,
        subsamplingRate=SUBSAMPLING_RATE,
        maxDepth=MAX_DEPTH,
        minWeightFractionPerNode=MIN_LEAF_WEIGHT_FRACTION,
        featureSubsetStrategy=feature_subset,
        seed=0,
    )


def failure_score() -> Column:
    """Extract the failure probability from the forest's predictions as `score`."""
    return vector_to_array(F.col("probability"))[1].alias("score")


@dataclass(frozen=True)
class ForestModel:
    """A random forest over standardised features. `trees` is None unless the training data has both classes."""

    scaling: Scaling
    trees: RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls, training_set: TrainingSet, balancing: str = WEIGHTING
    ) -> "ForestModel":
        """Train the random forest with MLlib."""
        trees = (
            build_forest_estimator().fit(training_set.examples(balancing))
            if training_set.has_both_outcomes
            else None
        )
        return cls(training_set.scaling, trees)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestModel":
        """Load a model written by `save`."""
        rows = sorted(
            spark.read.schema(_SCALING_SCHEMA).parquet(f"{path}/scaling").collect()
        )
        _, features, means, scales, trained = zip(*rows, strict=True)
        trees = (
            RandomForestClassificationModel.load(f"{path}/trees")
            if trained[0]
            else None
        )
        return cls(Scaling(features, means, scales), trees)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the forest and its feature scaling parameters to a new directory."""
        if self.trees:
            self.trees.save(f"{path}/trees")
        feature_params = zip(
            self.scaling.features, self.scaling.means, self.scaling.scales, strict=True
        )
        rows = [
            (position, *row, self.trees is not None)
            for position, row in enumerate(feature_params)
        ]
        write_table(
            create_small_dataframe(spark, rows, _SCALING_SCHEMA).coalesce(1),
            f"{path}/scaling",
        )

    def score(self, runs: DataFrame, *keep: str) -> DataFrame:
        """Return the `keep` columns and a `score` from 0 to 1, where higher means a greater risk of failure."""
        if self.trees is None:
            return runs.select(*keep, F.lit(None).cast("double").alias("score"))
        return self.trees.transform(self.scaling.with_vector(runs, *keep)).select(
            *keep, failure_score()
        )
