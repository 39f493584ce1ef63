"""Compute exact quantiles without sorting the readings or buffering a whole group in one task.

Spark's `percentile` keeps every distinct value of a group in one buffer. Here, a first pass builds mergeable
KLL sketches, which bracket each target rank to within about one percent of the readings. A second pass counts
the readings: per value inside a bracket, and as a single bucket between brackets. The running total of those few
counts then locates the exact order statistics. The sketches affect only the shuffle size, never the result.

A sketch cannot narrow down a group that fits in it entirely. If all groups are that small, each is sorted directly.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.functions.readings import (
    SLOT,
    map_sensor_batches,
    nan_to_null_sql,
    unpivot_readings,
)
from yieldloom.operators.joins import join_lookup
from yieldloom.operators.ordering import with_running_totals
from yieldloom.session import coalesce_large_input, rows_per_task
from yieldloom.sources.scratch import checkpoint

QUARTILES = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "q3": Fraction(3, 4)}
FIVE_NUMBER_SUMMARY = {"lowest": Fraction(0), **QUARTILES, "highest": Fraction(1)}

# This k keeps the sketch's rank error within 0.14% at 99% confidence. The margin is over three times that.
BRACKET_SKETCH_K = 2000
BRACKET_MARGIN = 0.005

# Task-level sketches are first merged in this many groups, so that no task receives one from every input split.
MERGE_GROUPS = 256


def sketch_readings(
    runs: DataFrame, sensors: Sequence[str], k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a KLL `sketch` of the non-missing readings, with their exact `known_count`, per group and sensor slot."""
    grouped = (
        coalesce_large_input(runs)
        .withColumn("_merge", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy(*group_cols, "_merge")
    )

    def sketch_sensor_batch(sensor_batch: Sequence[str]) -> DataFrame:
        sketches_sql = ", ".join(
            f"kll_sketch_agg_double({nan_to_null_sql(sensor)}, {k})"
            for sensor in sensor_batch
        )
        wide = grouped.agg(F.expr(f"array({sketches_sql}) AS _sketches"))
        return wide.select(
            *group_cols, F.posexplode_outer("_sketches").alias(SLOT, "sketch")
        )

    return merge_sketches(
        map_sensor_batches(sensors, sketch_sensor_batch), [*group_cols, SLOT], k
    )


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    """Merge the `sketch` column within each group and count its readings."""
    merged = sketches.groupBy(*group_cols).agg(
        F.kll_merge_agg_double("sketch", k).alias("sketch")
    )
    return merged.withColumn("known_count", F.kll_sketch_get_n_double("sketch"))


def sketch_quantile(fraction: float) -> Column:
    """Return the approximate quantile from `sketch`, or null if the sketch is empty."""
    return F.when(
        F.col("known_count") > 0,
        F.kll_sketch_get_quantile_double("sketch", F.lit(float(fraction))),
    )


def join_sensor_table(
    readings: DataFrame, lookup: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join long-format readings to a lookup table with one row per group and slot.

    Without groups the lookup has one row per sensor and is broadcast. With groups it grows with the data, so it
    should be checkpointed, and its size is checked before broadcasting.
    """
    return (
        join_lookup(readings, lookup, [*group_cols, SLOT])
        if group_cols
        else readings.join(F.broadcast(lookup), SLOT)
    )


def compute_order_statistics(
    runs: DataFrame,
    sensors: Sequence[str],
    ranks: Mapping[str, Column],
    fractions: Sequence[Fraction],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return `known_count` and the readings at the given ranks, per group and sensor slot.

    Args:
        runs: A stored table or a cheap, deterministic view of one. It is scanned more than once.
        sensors: The columns to summarise. Null and NaN are ignored.
        ranks: Maps each output column to a zero-based ascending rank, as an expression over `known_count`.
        fractions: Fractions of `known_count` to bracket. Every rank must lie within one position of one of them.
        group_cols: Grouping columns.
    """
    small_group_limit = min(BRACKET_SKETCH_K, rows_per_task(runs.sparkSession))
    if (
        group_cols
        and runs.groupBy(*group_cols)
        .agg(F.count("*").alias("_runs"))
        .filter(F.col("_runs") > small_group_limit)
        .isEmpty()
    ):
        return _compute_small_group_order_statistics(runs, sensors, ranks, group_cols)

    key_cols = [*group_cols, SLOT]
    brackets = checkpoint(_compute_brackets(runs, sensors, fractions, group_cols))
    readings = join_sensor_table(
        unpivot_readings(runs, sensors, group_cols), brackets, group_cols
    )
    counts = (
        readings.withColumn("_value", _bracketed_value(len(fractions)))
        .groupBy(
            *key_cols,
            "known_count",
            "_value",
            (F.col("_value") != F.col("reading")).alias("_lumped"),
        )
        .agg(F.count("reading").alias("_count"))
    )

    # A bracket spans at most its two margins plus the sketch's rank error at both ends.
    order_cols = ["_value", "_lumped"]
    max_group_size = brackets.agg(F.max("known_count")).first()[0] or 0
    if max_group_size * 4 * BRACKET_MARGIN * len(fractions) <= rows_per_task(
        runs.sparkSession
    ):
        totals = counts.withColumn(
            "_through",
            F.sum("_count").over(Window.partitionBy(*key_cols).orderBy(*order_cols)),
        )
    else:
        totals = with_running_totals(
            checkpoint(counts), order_cols, {"_through": F.col("_count")}, key_cols
        )

    out_of_bracket_error = F.raise_error(
        "a quantile sketch exceeded its error margin; running the job again draws a new one"
    )
    value = F.when(F.col("_lumped"), out_of_bracket_error).otherwise(F.col("_value"))
    first_rank = F.col("_through") - F.col("_count")
    last_rank = F.col("_through") - 1
    stat_exprs = (
        F.max(F.when(rank.between(first_rank, last_rank), value)).alias(name)
        for name, rank in ranks.items()
    )
    return totals.groupBy(*key_cols, "known_count").agg(*stat_exprs)


def compute_exact_quantiles(
    runs: DataFrame,
    sensors: Sequence[str],
    fractions: Mapping[str, Fraction],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute `known_count` and each named quantile per group and sensor slot.

    Quantile p is linearly interpolated at zero-based position p * (n - 1) of the n sorted non-missing readings.
    It is null if all readings are missing.
    """
    ranks, quantiles = {}, []
    for name, fraction in fractions.items():
        scaled_rank = (F.col("known_count") - 1) * fraction.numerator
        lower_rank = F.call_function("div", scaled_rank, F.lit(fraction.denominator))
        weight = scaled_rank % fraction.denominator / fraction.denominator
        lower_col = f"_{name}_below"
        upper_col = f"_{name}_above"
        ranks |= {lower_col: lower_rank, upper_col: lower_rank + F.ceil(weight)}
        quantiles.append(
            (F.col(lower_col) + (F.col(upper_col) - F.col(lower_col)) * weight).alias(
                name
            )
        )
    statistics = compute_order_statistics(
        runs, sensors, ranks, list(fractions.values()), group_cols
    )
    return statistics.select(*group_cols, SLOT, "known_count", *quantiles)


def _compute_small_group_order_statistics(
    runs: DataFrame,
    sensors: Sequence[str],
    ranks: Mapping[str, Column],
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute order statistics for small groups by sorting each one, in one shuffle of at most one row per run."""

    def sort_sensor_batch(sensor_batch: Sequence[str]) -> DataFrame:
        arrays_sql = ", ".join(
            f"sort_array(collect_list({nan_to_null_sql(sensor)}))"
            for sensor in sensor_batch
        )
        wide = runs.groupBy(*group_cols).agg(F.expr(f"array({arrays_sql}) AS _lists"))
        return wide.select(
            *group_cols, F.posexplode_outer("_lists").alias(SLOT, "_sorted")
        )

    sorted_groups = map_sensor_batches(sensors, sort_sensor_batch).withColumn(
        "known_count", F.size("_sorted").cast("long")
    )
    stat_exprs = (
        F.get("_sorted", rank.cast("int")).alias(name) for name, rank in ranks.items()
    )
    return sorted_groups.select(*group_cols, SLOT, "known_count", *stat_exprs)


def _compute_brackets(
    runs: DataFrame,
    sensors: Sequence[str],
    fractions: Sequence[Fraction],
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute the value range around each quantile, in ascending order. Small groups get unbounded ranges."""

    def build_bound(fraction: float, unbounded: float) -> Column:
        if not 0 < fraction < 1:
            return F.lit(unbounded)
        return F.when(
            F.col("known_count") > BRACKET_SKETCH_K, sketch_quantile(fraction)
        ).otherwise(unbounded)

    bounds = {}
    for index, fraction in enumerate(sorted(fractions)):
        bounds[f"_low_{index}"] = build_bound(fraction - BRACKET_MARGIN, float("-inf"))
        bounds[f"_high_{index}"] = build_bound(fraction + BRACKET_MARGIN, float("inf"))
    return (
        sketch_readings(runs, sensors, BRACKET_SKETCH_K, group_cols)
        .withColumns(bounds)
        .drop("sketch")
    )


def _bracketed_value(num_brackets: int) -> Column:
    """Return the reading if it is in a bracket, else the upper bound of the bracket below. Preserves sort order."""
    cases = (
        f"WHEN reading > _high_{index} THEN _high_{index} WHEN reading >= _low_{index} THEN reading"
        for index in reversed(range(num_brackets))
    )
    return F.expr(
        f"CASE {' '.join(cases)} WHEN reading IS NOT NULL THEN double('-inf') END"
    )
