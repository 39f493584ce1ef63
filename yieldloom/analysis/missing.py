"""Find missing readings in the raw feed and evaluate imputation methods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.functions.readings import (
    SLOT,
    all_not_null,
    known,
    aggregate_per_sensor,
    slot_name,
    replace_nans_with_null,
)
from yieldloom.functions.times import MICROS_PER_HOUR, hour_start, time_bucket
from yieldloom.operators.blocks import Blocks, partition_into_blocks, drop_overlap_rows
from yieldloom.operators.fill import interpolate_missing_readings
from yieldloom.operators.neighbours import (
    Neighbours,
    add_neighbours,
    gather_with_boundary_readings,
)
from yieldloom.operators.ordering import gather_with_running_totals
from yieldloom.schema import RUN_ORDER, get_sensor_columns


def carried_readings(feed: DataFrame) -> DataFrame:
    """Return the forward-filled and backward-filled readings for each run and sensor."""
    sensors, blocks, block_rows = _prepare_plant_series(feed)
    fill_cols = []
    for sensor in sensors:
        neighbours = Neighbours(sensor)
        fill_cols += [
            neighbours.forward.alias(f"{sensor}_forward"),
            neighbours.backward.alias(f"{sensor}_backward"),
        ]
    return drop_overlap_rows(add_neighbours(block_rows, blocks, sensors)).select(
        "run_id", "run_time", *fill_cols
    )


def audit_imputation(feed: DataFrame) -> DataFrame:
    """Return one row per missing reading with the value the transform imputes, the fill rule and the gap duration."""
    sensors, blocks, block_rows = _prepare_plant_series(feed)
    imputed = drop_overlap_rows(
        interpolate_missing_readings(block_rows, blocks, sensors)
    ).withColumn("sensor_id", slot_name(sensors))
    return imputed.select(
        "run_id", "sensor_id", "run_time", "fill_rule", "filled", "span_seconds"
    )


def interpolation_errors(feed: DataFrame) -> DataFrame:
    """Return each sensor's leave-one-out mean absolute error for linear interpolation and forward fill."""
    sensors, blocks, block_rows = _prepare_plant_series(feed)
    template = "if({t0} < {t} AND {t} < {t1}, struct(abs({v} - {line}) AS linear, abs({v} - {v0}) AS carry), NULL)"
    errors_sql = ", ".join(Neighbours(sensor).sql(template) for sensor in sensors)
    return (
        drop_overlap_rows(add_neighbours(block_rows, blocks, sensors))
        .selectExpr(f"posexplode(array({errors_sql})) AS ({SLOT}, error)")
        .groupBy(SLOT)
        .agg(
            F.count("error.carry").alias("tested"),
            F.avg("error.linear").alias("linear_error"),
            F.avg("error.carry").alias("carry_error"),
        )
        .select(
            slot_name(sensors).alias("sensor_id"),
            "tested",
            "linear_error",
            "carry_error",
        )
    )


def detect_dropouts(feed: DataFrame) -> DataFrame:
    """Find dropouts (consecutive runs on a tool with no reading for a sensor) and their recovery times.

    Missing readings are in the same dropout if and only if they share a running count of non-missing readings.
    Grouping by that count allows partial aggregation, so a dropout never has to fit in a single partition.
    """
    sensors = get_sensor_columns(feed)
    presence_flags = (known(sensor).isNotNull().alias(sensor) for sensor in sensors)
    tool_runs = feed.filter(all_not_null("tool_id", "run_time")).select(
        "tool_id", *RUN_ORDER, *presence_flags
    )
    blocks = partition_into_blocks(tool_runs, RUN_ORDER, ["tool_id"], lookahead=1)
    running_counts = gather_with_running_totals(
        blocks, {f"{sensor}_known": F.col(sensor).cast("int") for sensor in sensors}
    )
    runs = drop_overlap_rows(
        running_counts.withColumn("next_time", F.lead("run_time").over(blocks.window))
    )

    structs_sql = ", ".join(
        f"struct('{sensor}' AS sensor_id, {sensor} AS is_known, {sensor}_known AS stretch)"
        for sensor in sensors
    )
    missing = runs.selectExpr(
        "tool_id", *RUN_ORDER, "next_time", f"inline(array({structs_sql}))"
    ).filter(~F.col("is_known"))
    dropouts = missing.groupBy("tool_id", "sensor_id", "stretch").agg(
        F.min(F.struct(*RUN_ORDER)).alias("first"),
        F.max(F.struct(*RUN_ORDER, "next_time")).alias("last"),
        F.count("*").alias("runs"),
    )
    return dropouts.selectExpr(
        "sensor_id",
        "first.run_id AS first_run_id",
        "tool_id",
        "first.run_time AS first_time",
        "last.run_time AS last_time",
        "runs",
        "last.next_time AS recovered_at",
    )


def hourly_means(feed: DataFrame) -> DataFrame:
    """Resample each sensor to hourly means over the feed's time range, interpolating hours without readings.

    Runs are aggregated first, so each window partition has at most one row per calendar hour.
    """
    timestamped = feed.filter(all_not_null("run_time")).withColumn(
        "hour", time_bucket(F.col("run_time"), MICROS_PER_HOUR)
    )
    hourly_stats = aggregate_per_sensor(
        timestamped,
        get_sensor_columns(feed),
        {"readings": "count({})", "level": "avg({})"},
        ["hour"],
    )

    asc_window = Window.partitionBy("sensor_id").orderBy("hour")
    desc_window = Window.partitionBy("sensor_id").orderBy(F.desc("hour"))
    all_hours = (
        hourly_stats.withColumn(
            "idle_hours",
            F.coalesce(F.lead("hour").over(asc_window) - F.col("hour") - 1, F.lit(0)),
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "idle_hours")))
        .selectExpr(
            "sensor_id",
            "hour + offset AS hour",
            "if(offset = 0, readings, 0) AS readings",
            "if(offset = 0, level, NULL) AS level",
        )
    )
    point = F.when(F.col("readings") > 0, F.struct("hour", "level"))
    with_neighbours = all_hours.withColumns(
        {
            "a": F.last(point, True).over(asc_window),
            "b": F.last(point, True).over(desc_window),
        }
    )
    interpolated = F.expr(
        "a.level + try_divide((b.level - a.level) * (hour - a.hour), b.hour - a.hour)"
    )
    level = F.coalesce("level", interpolated, "a.level", "b.level").alias("level")
    return with_neighbours.select(
        "sensor_id", hour_start(F.col("hour")).alias("hour_start"), "readings", level
    )


def _prepare_plant_series(feed: DataFrame) -> tuple[list[str], Blocks, DataFrame]:
    """Return the sensor columns, blocks and block rows for imputing timestamped runs as one plant-wide series."""
    sensors = get_sensor_columns(feed)
    blocks = partition_into_blocks(
        replace_nans_with_null(feed.filter(all_not_null("run_time")), sensors),
        RUN_ORDER,
    )
    return sensors, blocks, gather_with_boundary_readings(blocks, sensors)
