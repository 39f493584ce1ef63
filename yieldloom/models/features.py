"""Model input preparation: feature engineering, time-based splits, scaling and class balancing."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, time

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.config import DEFAULTS, Settings
from yieldloom.functions.readings import SLOT, nan_to_null_sql, unpivot_readings
from yieldloom.functions.stats import round_for_ranking, sample_variance
from yieldloom.functions.times import month_start, timestamp_ntz_literal
from yieldloom.operators.rolling import (
    add_rolling_features,
    change_column,
    feature_columns,
)
from yieldloom.schema import RUN_ORDER, get_sensor_columns
from yieldloom.sources.scratch import stage

WEIGHTING = "class_weighting"
UNDERSAMPLING = "undersampling"

MIN_FITTING_TASKS = 8
VALUES_PER_FITTING_TASK = 10_000_000


class NotConvergedError(RuntimeError):
    """Raised when training reaches the iteration limit without converging."""


@dataclass(frozen=True)
class Scaling:
    """The mean and sample standard deviation of each feature. A constant or all-missing feature has scale 0."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def standardised_sql(self) -> list[str]:
        """Return a z-score SQL expression per feature. Missing readings and constant features evaluate to 0."""
        return [
            (
                f"coalesce(({nan_to_null_sql(feature)} - ({mean!r}D)) * {1 / scale!r}D, 0D)"
                if scale
                else "0D"
            )
            for feature, mean, scale in zip(
                self.features, self.means, self.scales, strict=True
            )
        ]

    @property
    def axes(self) -> list[str]:
        """The names of the standardised feature columns added by `with_axes`."""
        return [f"_z{index}" for index in range(len(self.features))]

    def with_axes(self, runs: DataFrame) -> DataFrame:
        """Add the standardised features as the columns listed in `axes`."""
        z_score_exprs = (
            f"{sql} AS {col_name}"
            for sql, col_name in zip(self.standardised_sql(), self.axes, strict=True)
        )
        return runs.selectExpr("*", *z_score_exprs)

    def with_vector(self, runs: DataFrame, *keep: str) -> DataFrame:
        """Return the `keep` columns and the standardised features assembled into the MLlib vector `features`."""
        assembler = VectorAssembler(inputCols=self.axes, outputCol="features")
        return assembler.transform(self.with_axes(runs)).select(*keep, "features")


@dataclass(frozen=True)
class TrainingSet:
    """Training runs (`run_id`, `passed` and features) with their class counts and scaling parameters."""

    runs: DataFrame
    passes: int
    failures: int
    scaling: Scaling
    _examples: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def of(cls, runs: DataFrame, features: Sequence[str]) -> "TrainingSet":
        """Compute class counts and scaling in one pass. Scaling is rounded so summation order cannot affect a model."""
        reading = F.col("reading")
        outcome = F.col("passed")
        feature_stats_df = (
            unpivot_readings(runs, features, ["passed"])
            .groupBy(SLOT)
            .agg(
                F.count_if(outcome == 1),
                F.count_if(outcome == 0),
                F.zeroifnull(round_for_ranking(F.avg(reading))),
                F.zeroifnull(round_for_ranking(F.sqrt(sample_variance(reading)))),
            )
        )
        rows = sorted(feature_stats_df.collect()) or [
            (index, 0, 0, 0.0, 0.0) for index in range(len(features))
        ]
        _, passes, failures, means, scales = zip(*rows, strict=True)
        return cls(
            runs, passes[0], failures[0], Scaling(tuple(features), means, scales)
        )

    @property
    def has_both_outcomes(self) -> bool:
        """Whether both classes are present, which is required to train a classifier."""
        return self.passes > 0 and self.failures > 0

    def examples(self, balancing: str = WEIGHTING) -> DataFrame:
        """Return class-balanced MLlib training examples (`features`, `label`, `weight`). Label 1 is a failure.

        `WEIGHTING` keeps all runs and gives each class half of the total weight. `UNDERSAMPLING` keeps the minority
        class and about as many majority-class runs, sampled by hash so that task retries select the same rows.
        The first call for a strategy shuffles the rows, and every model trained on them reuses that shuffle output.
        """
        if balancing not in self._examples:
            self._examples[balancing] = with_reusable_shuffle(self._balanced(balancing))
        return self._examples[balancing]

    def _balanced(self, balancing: str) -> DataFrame:
        runs = self.runs.withColumn("label", 1.0 - F.col("passed"))
        if balancing == WEIGHTING:
            runs = runs.withColumn(
                "weight", balanced_class_weight(self.passes, self.failures)
            )
        elif balancing == UNDERSAMPLING:
            sample_fraction = min(self.passes, self.failures) / _class_count(
                self.passes, self.failures
            )
            runs = runs.filter(
                hash_to_unit_interval("run_id") < sample_fraction
            ).withColumn("weight", F.lit(1.0))
        else:
            raise ValueError(
                f"balancing must be {WEIGHTING!r} or {UNDERSAMPLING!r}, not {balancing!r}"
            )
        partitioned_df = repartition_for_training(
            runs, "run_id", (self.passes + self.failures) * len(self.scaling.features)
        )
        return self.scaling.with_vector(partitioned_df, "label", "weight")


def repartition_for_training(
    df: DataFrame, partition_key: str, num_values: int
) -> DataFrame:
    """Repartition and sort deterministically, based only on `partition_key` and `num_values` (rows times features).

    MLlib samples by partition and row position, so a model would otherwise depend on the file layout, the core count
    and the held-out rows.
    """
    num_partitions = max(MIN_FITTING_TASKS, -(-num_values // VALUES_PER_FITTING_TASK))
    return df.repartition(num_partitions, partition_key).sortWithinPartitions(
        partition_key
    )


def with_reusable_shuffle(df: DataFrame) -> DataFrame:
    """Rebuild `df` from its RDD so that later queries reuse its shuffle output. Rows and partitioning are unchanged.

    MLlib runs several queries over its input, and each would otherwise repeat the full shuffle. Queries over the same
    RDD share its shuffle files. Using the JVM RDD avoids serialising rows through Python.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def balanced_class_weight(passes: int, failures: int) -> Column:
    """Return a sample weight that averages 1 and gives each class half of the total weight."""
    return (passes + failures) / 2 / _class_count(passes, failures)


def hash_to_unit_interval(column: str) -> Column:
    """Hash each value of `column` to a deterministic pseudo-random number in [0, 1)."""
    return F.pmod(F.xxhash64(column), F.lit(2**52)) / 2**52


def build_feature_table(
    runs: DataFrame, settings: Settings = DEFAULTS
) -> tuple[DataFrame, list[str]]:
    """Add rolling features to imputed runs, and return the staged table and the names of all model features."""
    sensors = get_sensor_columns(runs)
    top_sensors = sensors[: settings.n_feature_sensors]
    features_df = add_rolling_features(
        runs.select(*RUN_ORDER, "passed", *sensors), top_sensors, settings=settings
    )
    filled_df = features_df.fillna(
        0.0, [change_column(sensor) for sensor in top_sensors]
    )
    return stage(filled_df, "features"), sensors + feature_columns(
        top_sensors, settings
    )


def get_active_months(runs: DataFrame) -> list[date]:
    """Return the start date of each month that has runs, in ascending order."""
    return sorted(
        row[0]
        for row in runs.select(month_start(F.col("run_time"))).distinct().collect()
    )


def is_before(cutoff_date: date) -> Column:
    """Return a filter for runs before `cutoff_date`. A plain comparison allows Parquet predicate pushdown."""
    return F.col("run_time") < timestamp_ntz_literal(
        datetime.combine(cutoff_date, time.min)
    )


def hold_out_last_months(
    runs: DataFrame, months: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Split runs into (train, test) by time to mirror production, holding out the last `months` months with runs."""
    is_train = is_before(min(get_active_months(runs)[-months:], default=date.min))
    return runs.filter(is_train), runs.filter(~is_train)


def _class_count(passes: int, failures: int) -> Column:
    return F.when(F.col("passed") == 1, passes).otherwise(failures)
