"""IQR fences for extreme outliers. Anonymous sensors have no physical limits, so limits come from their quartiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.config import DEFAULTS, Settings
from yieldloom.functions.readings import SLOT, known, unpivot_readings, slot_name
from yieldloom.operators.quantiles import (
    QUARTILES,
    compute_exact_quantiles,
    join_sensor_table,
    sketch_quantile,
    sketch_readings,
)
from yieldloom.session import create_small_dataframe
from yieldloom.sources.scratch import checkpoint

FENCE_COLUMNS = ("q1", "q3", "lower_fence", "upper_fence")

# This k keeps the sketch's rank error within 0.04% at 99% confidence.
APPROXIMATE_SKETCH_K = 8000

# Above this many sensors, the per-sensor aggregates exceed Spark's code generation limits.
_MAX_WIDE_AGG_SENSORS = 40

_OUTER_QUARTILES = {name: QUARTILES[name] for name in ("q1", "q3")}


def fence_limits(q1, q3, settings: Settings = DEFAULTS) -> tuple:
    """Return the lower and upper fences for two quartiles, given as numbers or Columns."""
    margin = settings.iqr_multiplier * (q3 - q1)
    return q1 - margin, q3 + margin


def compute_exact_fences(
    runs: DataFrame,
    sensors: Sequence[str],
    group_cols: Sequence[str] = (),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute exact quartiles and fences per group and sensor slot. They are null if all readings are missing."""
    fences = _with_fence_limits(
        compute_exact_quantiles(runs, sensors, _OUTER_QUARTILES, group_cols),
        group_cols,
        settings,
    )
    return checkpoint(fences) if group_cols else fences


def compute_approximate_fences(
    runs: DataFrame, sensors: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate fences from quantile sketches in one pass. Sketches are randomised, so the result is checkpointed."""
    sketches = sketch_readings(runs, sensors, APPROXIMATE_SKETCH_K)
    quartiles = sketches.withColumns(
        {name: sketch_quantile(fraction) for name, fraction in _OUTER_QUARTILES.items()}
    )
    return checkpoint(_with_fence_limits(quartiles, (), settings))


def classify_readings(
    runs: DataFrame,
    sensors: Sequence[str],
    fences: DataFrame,
    group_cols: Sequence[str] = (),
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Return long-format readings with their fences and a `state`: missing, low, high or inside."""
    reading = F.col("reading")
    state = (
        F.when(reading.isNull(), "missing")
        .when(reading < F.col("lower_fence"), "low")
        .when(reading > F.col("upper_fence"), "high")
        .otherwise("inside")
    )
    return join_sensor_table(
        unpivot_readings(runs, sensors, [*group_cols, *keep]), fences, group_cols
    ).withColumn("state", state)


def count_outliers(
    runs: DataFrame,
    sensors: Sequence[str],
    fences: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the fences, `known_count`, `null_count` and `outlier_count` per group and `sensor_id`."""
    if not group_cols and len(sensors) <= _MAX_WIDE_AGG_SENSORS:
        return _count_outliers_wide(runs, sensors, fences)
    reading = F.col("reading")
    counts = (
        classify_readings(runs, sensors, fences, group_cols)
        .groupBy(*group_cols, SLOT)
        .agg(
            F.count(reading).alias("known_count"),
            F.count_if(reading.isNull()).alias("null_count"),
            *(F.first(column).alias(column) for column in FENCE_COLUMNS),
            F.count_if(
                ~reading.between(F.col("lower_fence"), F.col("upper_fence"))
            ).alias("outlier_count"),
        )
    )
    return counts.withColumn("sensor_id", slot_name(sensors)).drop(SLOT)


def build_outlier_conditions(
    fences: DataFrame, sensors: Sequence[str]
) -> dict[str, Column]:
    """Collect plant-wide fences and build one predicate per sensor that is true for readings outside them."""
    limits = {
        sensors[row[SLOT]]: (row.lower_fence, row.upper_fence)
        for row in fences.collect()
    }
    return {
        sensor: ~known(sensor).between(*limits.get(sensor, (None, None)))
        for sensor in sensors
    }


def _count_outliers_wide(
    runs: DataFrame, sensors: Sequence[str], fences: DataFrame
) -> DataFrame:
    """Compute `count_outliers` for plant-wide fences in a single aggregation, without unpivoting."""
    fence_rows = fences.select(SLOT, *FENCE_COLUMNS).collect()
    count_exprs = [F.count("*")]
    for row in fence_rows:
        reading = known(sensors[row[SLOT]])
        count_exprs += [
            F.count(reading),
            F.count_if(~reading.between(row.lower_fence, row.upper_fence)),
        ]
    total, *sensor_counts = runs.agg(*count_exprs).first()
    result_rows = [
        (known_count, total - known_count, *limits, outlier_count, sensors[slot])
        for (slot, *limits), known_count, outlier_count in zip(
            fence_rows, sensor_counts[0::2], sensor_counts[1::2], strict=True
        )
    ]
    fence_fields = ", ".join(f"{name} double" for name in FENCE_COLUMNS)
    schema = f"known_count long, null_count long, {fence_fields}, outlier_count long, sensor_id string"
    return create_small_dataframe(runs.sparkSession, result_rows, schema)


def _with_fence_limits(
    quartiles: DataFrame, group_cols: Sequence[str], settings: Settings
) -> DataFrame:
    lower, upper = fence_limits(F.col("q1"), F.col("q3"), settings)
    return quartiles.select(
        *group_cols,
        SLOT,
        "q1",
        "q3",
        lower.alias("lower_fence"),
        upper.alias("upper_fence"),
    )
