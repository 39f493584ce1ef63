"""The transform stage: sort the runs, interpolate missing readings and derive rolling features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.config import DEFAULTS, Settings
from yieldloom.functions.readings import all_not_null, passed, replace_nans_with_null
from yieldloom.operators.blocks import partition_into_blocks, drop_overlap_rows
from yieldloom.operators.fill import FILLED_SLOTS, interpolate
from yieldloom.operators.neighbours import gather_with_boundary_readings
from yieldloom.operators.rolling import feature_expressions
from yieldloom.schema import RUN_ORDER, get_sensor_columns


def split_valid_and_rejected(
    runs_df: DataFrame, series_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the valid and rejected runs. Runs with a null series key or `run_time` are rejected with a `reason`."""
    required_cols = [*series_cols, "run_time"]
    reason = F.coalesce(
        *(
            F.when(F.col(column).isNull(), f"missing {column}")
            for column in required_cols
        )
    )
    return runs_df.filter(all_not_null(*required_cols)), runs_df.filter(
        ~all_not_null(*required_cols)
    ).withColumn("reason", reason)


def recode_feed(
    feed_df: DataFrame, series_cols: Sequence[str] = (), settings: Settings = DEFAULTS
) -> DataFrame:
    """Map the raw feed to the fact table schema: `run_id`, `series_cols`, `run_time`, readings and `passed`."""
    return feed_df.select(
        "run_id",
        *series_cols,
        "run_time",
        *get_sensor_columns(feed_df),
        passed(settings).alias("passed"),
    )


def interpolate_and_add_features(
    runs_df: DataFrame, series_cols: Sequence[str] = (), settings: Settings = DEFAULTS
) -> DataFrame:
    """Interpolate missing readings by time, then add rolling features for the top-ranked sensors.

    Both steps share one shuffle. The overlap rows needed for a block's first window frames are interpolated
    along with the block's own rows. Each output partition is a sorted time range of its series.

    Args:
        runs_df: Runs with non-null timestamps and series keys. Non-sensor columns pass through unchanged.
        series_cols: Key columns that identify independent series, such as the tool ID.
        settings: Window size, number of feature sensors, and whether to add `FILLED_SLOTS`.
    """
    sensor_cols = get_sensor_columns(runs_df)
    blocks = partition_into_blocks(
        replace_nans_with_null(runs_df, sensor_cols),
        RUN_ORDER,
        series_cols,
        lookback=settings.lookback,
    )
    features = feature_expressions(
        sensor_cols[: settings.n_feature_sensors], blocks.window, settings
    )
    features_df = interpolate(
        gather_with_boundary_readings(blocks, sensor_cols), blocks, sensor_cols
    ).withColumns(features)
    audit_cols = [FILLED_SLOTS] if settings.record_fills else []
    return drop_overlap_rows(features_df).select(
        *runs_df.columns, *features, *audit_cols
    )
