"""Data-quality checks on the raw feed, and reports over the quality log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.analysis import extremes, findings, frozen, timeline
from yieldloom.jobs import stages
from yieldloom.jobs.quartile_summaries import (
    quartiles_by_period,
    write_monthly_sketches,
)
from yieldloom.operators.outliers import (
    FENCE_COLUMNS,
    compute_approximate_fences,
    count_outliers,
    compute_exact_fences,
)
from yieldloom.operators.validate import quality_log
from yieldloom.schema import get_raw_sensor_columns, get_sensor_columns
from yieldloom.sources.scratch import new_scratch_path
from yieldloom.sources.tables import read_table


def validate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a quality log of duplicate timestamps, missing readings, extreme outliers and freshness gaps."""
    return stages.validate_feed(
        read_table(spark, data_dir, "tool_runs"), new_scratch_path(spark, "validation")
    )


def validate_per_tool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four quality checks per tool, using each tool's own outlier fences and timeline."""
    feed_df = read_table(spark, data_dir, "tool_runs")
    return quality_log(feed_df, get_sensor_columns(feed_df), ["tool_id"]).select(
        "tool_id", "check_name", "finding_count"
    )


def duplicate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps shared by multiple runs, distinguishing distinct runs from duplicate records."""
    return timeline.find_duplicate_timestamps(read_table(spark, data_dir, "tool_runs"))


def approx_duplicate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duplicate timestamps per tool and month as a cheap check for stuck or low-resolution clocks."""
    return timeline.estimate_duplicate_timestamps(
        read_table(spark, data_dir, "tool_runs")
    )


def freshness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plant-wide gaps of more than six hours between runs and flag the longest."""
    return timeline.find_freshness_gaps(read_table(spark, data_dir, "tool_runs"))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise arrival latency per tool to determine how long a period must stay open for late data."""
    return timeline.delays_by_tool(read_table(spark, data_dir, "tool_runs"))


def out_of_order_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that arrived after a later run of the same tool, which sorting before imputation would hide."""
    return timeline.find_out_of_order_runs(read_table(spark, data_dir, "tool_runs"))


def frozen_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect flatlines, where a tool's sensor reports the same value for five or more consecutive runs."""
    return frozen.detect_flatlines(read_table(spark, data_dir, "tool_runs"))


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's exact quartiles, IQR fences, null count and outlier count."""
    feed_df = read_table(spark, data_dir, "tool_runs")
    sensor_cols = get_sensor_columns(feed_df)
    counts_df = count_outliers(
        feed_df, sensor_cols, compute_exact_fences(feed_df, sensor_cols)
    )
    return counts_df.select("sensor_id", "null_count", *FENCE_COLUMNS, "outlier_count")


def outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual readings counted as outliers in the quality log, for inspection."""
    return extremes.outlier_readings(read_table(spark, data_dir, "tool_runs"))


def iterative_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers and recompute fences until convergence to find outliers masked by larger ones."""
    return extremes.compute_iterative_fences(read_table(spark, data_dir, "tool_runs"))


def approx_sensor_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw sensor's approximate quartiles and fences, with an exact count of readings outside the fences."""
    raw_df = read_table(spark, data_dir, "wide_runs")
    sensor_cols = get_raw_sensor_columns(raw_df)
    counts_df = count_outliers(
        raw_df, sensor_cols, compute_approximate_fences(raw_df, sensor_cols)
    )
    return counts_df.select(
        F.col("sensor_id").alias("column_name"),
        "known_count",
        *FENCE_COLUMNS,
        "outlier_count"
    )


def approx_quartile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a quantile sketch per month and sensor, then roll them up into monthly, yearly and all-time quartiles."""
    feed_df = read_table(spark, data_dir, "tool_runs")
    return quartiles_by_period(
        write_monthly_sketches(feed_df, new_scratch_path(spark, "quartile-summaries"))
    )


def run_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each run's quality issues, including unknown outcome codes that silently count as failures."""
    return extremes.flag_runs(read_table(spark, data_dir, "tool_runs"))


def quality_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full quality log, ranked by severity and check name."""
    log_df = read_table(spark, data_dir, "quality_findings")
    return findings.rank_findings(
        log_df.select(
            "load_id", "check_name", "severity", "finding_count", "action_text"
        )
    )


def quality_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the logged finding counts by check category."""
    return findings.totals_by_category(read_table(spark, data_dir, "quality_findings"))


def quality_load_over_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings that are new, worse, better or gone compared with the tool's previous load."""
    return findings.changes_between_loads(
        read_table(spark, data_dir, "quality_findings")
    )
