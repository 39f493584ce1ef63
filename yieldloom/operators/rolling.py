"""Rolling features. Window frames are row-based rather than time-based, and do not reset after a production gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from yieldloom.config import DEFAULTS, Settings
from yieldloom.operators.blocks import partition_into_blocks, drop_overlap_rows
from yieldloom.schema import RUN_ORDER


def mean_column(sensor: str, settings: Settings = DEFAULTS) -> str:
    """Return the column name for a sensor's rolling mean."""
    return f"{sensor}_roll_mean_{settings.window_rows}"


def std_column(sensor: str, settings: Settings = DEFAULTS) -> str:
    """Return the column name for a sensor's rolling sample standard deviation."""
    return f"{sensor}_roll_std_{settings.window_rows}"


def change_column(sensor: str) -> str:
    """Return the column name for a sensor's difference from the previous run (not divided by elapsed time)."""
    return f"{sensor}_rate_of_change"


def feature_columns(sensors: Sequence[str], settings: Settings = DEFAULTS) -> list[str]:
    """Return the rolling mean and change column names for each sensor."""
    return [
        name
        for sensor in sensors
        for name in (mean_column(sensor, settings), change_column(sensor))
    ]


def feature_expressions(
    sensors: Sequence[str],
    window: WindowSpec,
    settings: Settings = DEFAULTS,
    with_std: bool = False,
) -> dict[str, Column]:
    """Build each sensor's rolling feature expressions over an ordered `window`, keyed by column name."""
    frame = window.rowsBetween(1 - settings.window_rows, 0)
    features = {}
    for sensor in sensors:
        statistics = {mean_column(sensor, settings): F.avg(sensor).over(frame)}
        if with_std:
            statistics[std_column(sensor, settings)] = F.stddev_samp(sensor).over(frame)
        if settings.min_periods > 1:
            has_min_periods = F.count(sensor).over(frame) >= settings.min_periods
            statistics = {
                name: F.when(has_min_periods, value)
                for name, value in statistics.items()
            }
        features |= statistics
        features[change_column(sensor)] = F.col(sensor) - F.lag(sensor).over(window)
    return features


def add_rolling_features(
    runs: DataFrame,
    sensors: Sequence[str],
    series: Sequence[str] = (),
    settings: Settings = DEFAULTS,
    with_std: bool = False,
) -> DataFrame:
    """Add the rolling features of `sensors` in one shuffle. Expects missing readings to be filled already."""
    blocks = partition_into_blocks(runs, RUN_ORDER, series, lookback=settings.lookback)
    return drop_overlap_rows(
        blocks.gather().withColumns(
            feature_expressions(sensors, blocks.window, settings, with_std)
        )
    )
