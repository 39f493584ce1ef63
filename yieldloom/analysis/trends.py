"""Sensor trends in production order. Expects runs whose missing readings have already been imputed."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yieldloom.config import DEFAULTS, Settings
from yieldloom.functions.readings import (
    all_not_null,
    outcome_label,
    aggregate_per_sensor,
    slot_name,
)
from yieldloom.functions.stats import STDDEV_SQL
from yieldloom.operators.blocks import partition_into_blocks, drop_overlap_rows
from yieldloom.operators.ordering import with_position
from yieldloom.operators.quantiles import FIVE_NUMBER_SUMMARY, compute_exact_quantiles
from yieldloom.operators.rolling import mean_column
from yieldloom.schema import LEADING_SENSOR, RUN_ORDER, get_sensor_columns

AGREEMENT_TOLERANCE = 1e-9


def run_over_run_change(runs: DataFrame, sensor: str = LEADING_SENSOR) -> DataFrame:
    """Return each run with the previous run's reading and the delta from it."""
    blocks = partition_into_blocks(
        runs.select("run_id", "run_time", "passed", sensor), RUN_ORDER, lookback=1
    )
    return drop_overlap_rows(
        blocks.gather().withColumns(_change(sensor, blocks.window))
    )


def run_over_run_change_single_partition(
    runs: DataFrame, sensor: str = LEADING_SENSOR
) -> DataFrame:
    """Compute `run_over_run_change` in a single partition. Only suitable for small inputs."""
    return runs.select("run_id", "run_time", "passed", sensor).withColumns(
        _change(sensor, Window.orderBy(*RUN_ORDER))
    )


def rolling_average_single_partition(
    runs: DataFrame, sensor: str = LEADING_SENSOR, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute the rolling average from the readings in a single partition. Only suitable for small inputs."""
    recomputed_col, rolling_mean = _recomputed_mean(
        sensor, Window.orderBy(*RUN_ORDER), settings
    )
    return runs.select("run_id", "run_time", sensor, rolling_mean.alias(recomputed_col))


def crosscheck_rolling_mean(
    fact: DataFrame, sensor: str = LEADING_SENSOR, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute the rolling mean from a fact table's readings, and flag whether each run's stored value `agrees`."""
    stored_col = mean_column(sensor, settings)
    blocks = partition_into_blocks(
        fact.select("run_id", "run_time", sensor, stored_col),
        RUN_ORDER,
        lookback=settings.lookback,
    )
    recomputed_col, rolling_mean = _recomputed_mean(sensor, blocks.window, settings)
    is_close = F.abs(
        F.col(stored_col) - F.col(recomputed_col)
    ) <= AGREEMENT_TOLERANCE * F.greatest(F.lit(1.0), F.abs(recomputed_col))
    is_match = F.coalesce(is_close, F.col(stored_col).eqNullSafe(F.col(recomputed_col)))
    return drop_overlap_rows(
        blocks.gather().withColumn(recomputed_col, rolling_mean)
    ).withColumn("agrees", is_match)


def trend_points(runs: DataFrame, sensor: str = LEADING_SENSOR) -> DataFrame:
    """Return a sensor's full time series, with each point labelled as passed or failed."""
    return runs.select("run_id", outcome_label().alias("outcome"), "run_time", sensor)


def trend_by_outcome(runs: DataFrame, sensor: str = LEADING_SENSOR) -> DataFrame:
    """Return the `trend_points`, numbered chronologically within each outcome."""
    numbered = with_position(trend_points(runs, sensor), RUN_ORDER, ["outcome"])
    return numbered.select("run_id", "outcome", "position", "run_time", sensor)


def downsample_trend(
    runs: DataFrame, max_points: int = 2000, sensor: str = LEADING_SENSOR
) -> DataFrame:
    """Downsample `trend_by_outcome` evenly to at most `max_points` per outcome, so rare failures stay visible."""
    # Small enough to broadcast: one row for each of the two outcomes.
    run_counts = F.broadcast(
        runs.groupBy(outcome_label().alias("outcome")).agg(F.count("*").alias("n"))
    )
    # Position p equals 1 + floor(k * n / max_points) for some k if and only if the next multiple of n at or above
    # (p - 1) * max_points is less than `max_points` away.
    is_sampled = F.pmod((1 - F.col("position")) * max_points, F.col("n")) < max_points
    trend = trend_by_outcome(runs, sensor)
    return trend.join(run_counts, "outcome").filter(is_sampled).select(*trend.columns)


def daily_quartiles(runs: DataFrame) -> DataFrame:
    """Return the exact five-number summary of the readings per sensor, day and outcome."""
    sensors = get_sensor_columns(runs)
    with_day = runs.select(
        F.col("run_time").cast("date").alias("run_day"), "passed", *sensors
    )
    return compute_exact_quantiles(
        with_day, sensors, FIVE_NUMBER_SUMMARY, ["run_day", "passed"]
    ).select(
        slot_name(sensors).alias("sensor_id"),
        "run_day",
        outcome_label().alias("outcome"),
        F.col("known_count").alias("runs"),
        *FIVE_NUMBER_SUMMARY,
    )


def readings_before_outcome(runs: DataFrame, max_lag: int = 10) -> DataFrame:
    """Return each sensor's mean and standard deviation by outcome, at lags of 0 to `max_lag` runs on the same tool.

    Applying `lead` to the outcome instead of `lag` to every sensor means only one column is windowed.
    """
    sensors = get_sensor_columns(runs)
    tool_runs = runs.filter(all_not_null("tool_id")).select(
        "tool_id", *RUN_ORDER, "passed", *sensors
    )
    blocks = partition_into_blocks(tool_runs, RUN_ORDER, ["tool_id"], lookahead=max_lag)
    outcomes = F.array(
        *(F.lead("passed", offset).over(blocks.window) for offset in range(max_lag + 1))
    )
    pairs = (
        drop_overlap_rows(blocks.gather().withColumn("outcomes", outcomes))
        .select(*sensors, F.posexplode("outcomes").alias("runs_before", "passed"))
        .filter(all_not_null("passed"))
    )
    aggregates = {
        "pairs": "count(*)",
        "mean_reading": "avg({})",
        "std_reading": STDDEV_SQL,
    }
    return aggregate_per_sensor(pairs, sensors, aggregates, ["passed", "runs_before"])


def _change(sensor: str, window: WindowSpec) -> dict[str, Column]:
    previous = F.lag(sensor).over(window)
    return {f"prev_{sensor}": previous, f"{sensor}_delta": F.col(sensor) - previous}


def _recomputed_mean(
    sensor: str, window: WindowSpec, settings: Settings
) -> tuple[str, Column]:
    frame = window.rowsBetween(1 - settings.window_rows, 0)
    reading_count = F.count(sensor).over(frame)
    mean = F.when(
        reading_count >= settings.min_periods, F.sum(sensor).over(frame) / reading_count
    )
    return f"{sensor}_rolling_{settings.window_rows}_sql", mean
