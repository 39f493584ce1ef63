"""Detect sensors stuck at a constant value. These readings are neither missing nor outliers, so other checks miss them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.functions.readings import (
    SLOT,
    all_not_null,
    readings_array,
    slot_name,
    replace_nans_with_null,
)
from yieldloom.operators.blocks import partition_into_blocks, drop_overlap_rows
from yieldloom.operators.ordering import gather_with_running_totals
from yieldloom.schema import RUN_ORDER, get_sensor_columns
from yieldloom.sources.scratch import stage


def detect_flatlines(feed: DataFrame, min_runs: int = 5) -> DataFrame:
    """Find flatlines: at least `min_runs` consecutive runs on a tool in which a sensor reports the same value.

    A missing reading ends a flatline. Only its first and last rows are retained and paired, so a flatline never
    has to fit in a single partition, regardless of its length.
    """
    if min_runs < 2:
        raise ValueError("min_runs must be at least 2")
    blocks = partition_into_blocks(
        stage(_flatline_boundaries(feed), "stretch-ends"),
        ["position"],
        ["tool_id", SLOT],
        lookahead=1,
    )
    end_cols = {
        "last_time": F.lead("run_time").over(blocks.window),
        "runs": F.lead("position").over(blocks.window) - F.col("position") + 1,
    }
    flatlines = drop_overlap_rows(blocks.gather().withColumns(end_cols)).filter(
        F.col("opens") & (F.col("runs") >= min_runs)
    )
    return flatlines.select(
        slot_name(get_sensor_columns(feed)).alias("sensor_id"),
        F.col("run_id").alias("first_run_id"),
        "tool_id",
        F.col("run_time").alias("first_time"),
        *end_cols,
        "reading",
    )


def _flatline_boundaries(feed: DataFrame) -> DataFrame:
    """Return the readings that equal exactly one adjacent reading, with the run's `position` within its tool."""
    sensors = get_sensor_columns(feed)
    tool_runs = replace_nans_with_null(
        feed.filter(all_not_null("tool_id", "run_time")), sensors
    )
    reading_arrays = tool_runs.select(
        "tool_id", *RUN_ORDER, readings_array(sensors).alias("readings")
    )
    blocks = partition_into_blocks(
        reading_arrays, RUN_ORDER, ["tool_id"], lookback=1, lookahead=1
    )
    window_cols = {
        "before": F.lag("readings").over(blocks.window),
        "after": F.lead("readings").over(blocks.window),
    }
    runs = drop_overlap_rows(
        gather_with_running_totals(blocks, {"position": F.lit(1)}).withColumns(
            window_cols
        )
    )

    equals_previous, equals_next = (
        F.get(name, F.col(SLOT)).eqNullSafe(F.col("reading")) for name in window_cols
    )
    return (
        runs.select("*", F.posexplode_outer("readings").alias(SLOT, "reading"))
        .filter(all_not_null("reading") & (equals_previous != equals_next))
        .select(
            "tool_id",
            SLOT,
            "position",
            *RUN_ORDER,
            "reading",
            equals_next.alias("opens"),
        )
    )
