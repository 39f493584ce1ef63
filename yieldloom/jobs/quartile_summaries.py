"""Mergeable monthly sketches for estimating quartiles over longer periods without rescanning the runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.functions.readings import all_not_null, slot_name
from yieldloom.functions.times import month_start, period_label
from yieldloom.operators.quantiles import (
    QUARTILES,
    merge_sketches,
    sketch_quantile,
    sketch_readings,
)
from yieldloom.schema import get_sensor_columns
from yieldloom.sources.tables import write_table

# With this k, a sketch is about 20 KB and its rank error is within 0.35% at 99% confidence, even after merging.
SUMMARY_SKETCH_K = 800


def write_monthly_sketches(feed: DataFrame, path: str) -> DataFrame:
    """Write one quantile sketch per sensor and month with non-missing readings, and return the stored table."""
    sensors = get_sensor_columns(feed)
    valid_runs = feed.filter(all_not_null("run_time")).withColumn(
        "month", month_start(F.col("run_time"))
    )
    sketches = sketch_readings(valid_runs, sensors, SUMMARY_SKETCH_K, ["month"]).filter(
        F.col("known_count") > 0
    )
    return write_table(
        sketches.select(slot_name(sensors).alias("sensor_id"), "month", "sketch"), path
    )


def quartiles_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate quartiles per sensor for each month, each year and `all`, using only the stored sketches."""
    month = F.col("month")
    period = F.explode(
        F.array(period_label(month), period_label(month, "yyyy"), F.lit("all"))
    )
    merged = merge_sketches(
        sketches.withColumn("period", period), ["sensor_id", "period"], SUMMARY_SKETCH_K
    )
    return merged.withColumns(
        {name: sketch_quantile(probability) for name, probability in QUARTILES.items()}
    ).drop("sketch")
