"""Expressions over sensor readings and run outcomes."""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.config import DEFAULTS, Settings
from yieldloom.schema import quoted

# Long-format column holding the sensor's index in the list of unpivoted sensors.
SLOT = "slot"

# Leaves room for a few key columns under `spark.sql.codegen.maxFields`, which is 100.
SENSORS_PER_SCAN = 90

# Bits in a 64-bit integer, excluding the sign bit.
SENSORS_PER_MASK = 63


def nan_to_null_sql(column: str) -> str:
    """Return the SQL equivalent of `known`, for expressions that span hundreds of columns."""
    return f"nanvl(CAST({quoted(column)} AS DOUBLE), NULL)"


def known(column: str) -> Column:
    """Return a reading with NaN replaced by null. Spark would otherwise treat NaN as the largest number."""
    return F.expr(nan_to_null_sql(column))


def replace_nans_with_null(runs_df: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Replace NaN with null in the given sensor columns."""
    return runs_df.withColumns({sensor: known(sensor) for sensor in sensors})


def all_not_null(*columns: str) -> Column:
    """Return whether all the columns are non-null. Unlike `dropna`, this filter is pushed down to Parquet."""
    return F.expr(
        " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns) or "true"
    )


def count_true(conditions: Sequence[Column]) -> Column:
    """Count the conditions that are true in each row, treating null as false."""
    return sum(
        (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
    )


def missing_readings(sensors: Sequence[str]) -> Column:
    """Count the null or NaN readings in each run."""
    return count_true([known(sensor).isNull() for sensor in sensors])


def missing_masks(
    sensors: Sequence[str], width: int = SENSORS_PER_MASK
) -> list[Column]:
    """Return one bitmask per batch of `width` sensors, with bit i set if the batch's i-th reading is null."""

    def build_mask(batch: Sequence[str]) -> Column:
        return F.expr(
            " | ".join(
                f"nvl2({quoted(sensor)}, 0L, {1 << bit}L)"
                for bit, sensor in enumerate(batch)
            )
        )

    return [
        build_mask(sensors[start : start + width])
        for start in range(0, len(sensors), width)
    ]


def passed(settings: Settings = DEFAULTS) -> Column:
    """Return 1 if `pass_fail` equals the pass code, else 0. A null or unknown code counts as a failure."""
    return F.col("pass_fail").eqNullSafe(settings.pass_code).cast("int")


def is_unknown_outcome(settings: Settings = DEFAULTS) -> Column:
    """Return whether `pass_fail` is null or neither the pass nor the fail code."""
    return F.coalesce(
        ~F.col("pass_fail").isin(settings.pass_code, settings.fail_code), F.lit(True)
    )


def outcome_label() -> Column:
    """Map the `passed` column to the label `Passed` or `Failed`."""
    return F.when(F.col("passed") == 1, "Passed").otherwise("Failed")


def readings_array(sensors: Sequence[str]) -> Column:
    """Pack a run's readings into an array of doubles. Missing values are left as is and may be null or NaN."""
    return F.expr(f"CAST(array({', '.join(map(quoted, sensors))}) AS ARRAY<DOUBLE>)")


def unpivot_readings(
    runs_df: DataFrame,
    sensors: Sequence[str],
    id_columns: Sequence[str | Column] = (),
    columnar: bool = True,
) -> DataFrame:
    """Unpivot to one row per run and sensor, with the `id_columns`, `slot` and `reading` (null if missing).

    Aggregating the long format by the integer slot keeps whole-stage code generation, which Spark disables
    for hundreds of separate aggregates. Use `slot_name` on the aggregated rows to recover the sensor names.
    Pass `columnar=False` for a source such as CSV, which would be fully parsed for each batch in `map_sensor_batches`.
    """

    def unpivot(batch: Sequence[str]) -> DataFrame:
        packed_df = runs_df.select(
            *id_columns, readings_array(batch).alias("_readings")
        )
        # Plain posexplode would add a non-empty filter that builds every row's array a second time.
        explode_fn = "posexplode_outer" if batch else "posexplode"
        return packed_df.selectExpr(
            *map(quoted, packed_df.columns[:-1]),
            f"{explode_fn}(_readings) AS ({SLOT}, reading)",
        )

    long_df = map_sensor_batches(sensors, unpivot) if columnar else unpivot(sensors)
    return long_df.withColumn("reading", known("reading"))


def map_sensor_batches(
    sensors: Sequence[str], batch_fn: Callable[[Sequence[str]], DataFrame]
) -> DataFrame:
    """Apply `batch_fn` to batches of sensors and union the results, offsetting slots to index the full list.

    Each batch reads only its own Parquet columns, so no sensor data is read twice. Batches run in parallel even
    within one row group, and each is narrow enough for Spark's vectorised scan.
    """
    if len(sensors) <= SENSORS_PER_SCAN:
        return batch_fn(sensors)
    batch_dfs = (
        batch_fn(sensors[start : start + SENSORS_PER_SCAN]).withColumn(
            SLOT, F.expr(f"{SLOT} + {start}")
        )
        for start in range(0, len(sensors), SENSORS_PER_SCAN)
    )
    return reduce(DataFrame.union, batch_dfs)


def aggregate_per_sensor(
    runs_df: DataFrame,
    sensors: Sequence[str],
    aggregates: Mapping[str, str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate a dozen or so sensors in wide format, and return one row per `sensor_id` and group.

    `aggregates` maps output names to SQL aggregate templates, where `{}` is the reading with NaN replaced by null.
    """

    def build_stats_sql(sensor: str) -> str:
        fields = ", ".join(
            f"{sql.replace('{}', nan_to_null_sql(sensor))} AS {name}"
            for name, sql in aggregates.items()
        )
        return f"struct({fields})"

    wide_df = runs_df.groupBy(*group_by).agg(
        F.expr(f"array({', '.join(map(build_stats_sql, sensors))})").alias("_figures")
    )
    long_df = wide_df.select(
        *group_by, F.posexplode_outer("_figures").alias(SLOT, "_figure")
    )
    return long_df.select(slot_name(sensors).alias("sensor_id"), *group_by, "_figure.*")


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a list. `lit` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def slot_name(sensors: Sequence[str], slot_column: str = SLOT) -> Column:
    """Look up the sensor name for the index in `slot_column`."""
    return F.get(constant_array(sensors, "string"), F.col(slot_column))
