"""Queries for failure rates and rankings, and for the standard reports and charts."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from yieldloom.analysis import failures
from yieldloom.analysis.periods import Period, comparison_sql
from yieldloom.jobs import etl, publish
from yieldloom.plans.workspace import create_scratch_store, build_star_schema
from yieldloom.schema import get_sensor_columns
from yieldloom.sources.scratch import new_scratch_path
from yieldloom.sources.tables import repartition_by_time_range, read_table


def sql_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six standard reports from the stored tables and return their combined rows."""
    return publish.combine_reports(
        publish.publish_reports(
            build_star_schema(spark, data_dir), new_scratch_path(spark, "reports")
        )
    )


def chart_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trend, correlation, timeline and quality chart datasets and return their combined data points."""
    return publish.combine_charts(
        publish.publish_charts(
            build_star_schema(spark, data_dir), new_scratch_path(spark, "charts")
        )
    )


def export_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide runs, publish all reports and charts from the stored tables, and return the failure summary."""
    raw_df = read_table(spark, data_dir, "wide_runs")
    return publish.failure_summary(
        *etl.load_and_analyse(
            raw_df, create_scratch_store(spark), new_scratch_path(spark, "analyses")
        )
    )


def sql_period_comparison(
    spark: SparkSession,
    data_dir: str,
    baseline: Period = Period(datetime(2023, 3, 1), datetime(2023, 4, 10, 12)),
    suspect: Period = Period(datetime(2023, 11, 27, 6), datetime(2023, 12, 5)),
) -> DataFrame:
    """Load the history and compare a suspect period with a baseline, using ad hoc SQL with month partition pruning."""
    store = create_scratch_store(spark)
    tables = build_star_schema(spark, data_dir)
    store.load(replace(tables, fact=repartition_by_time_range(tables.fact)))
    return store.sql(
        comparison_sql(
            {"baseline": baseline, "suspect": suspect}, get_sensor_columns(tables.fact)
        )
    )


def monthly_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run count, failure count and failure rate for each production month."""
    return failures.monthly_failure_rate(
        read_table(spark, data_dir, "stored_runs")
    ).orderBy("month")


def failure_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly failure timeline, including months with no runs."""
    return failures.failure_timeline(read_table(spark, data_dir, "stored_runs"))


def failure_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the monthly failure rate at tool, site and plant level."""
    feed_df = read_table(spark, data_dir, "tool_runs")
    tools_df = read_table(spark, data_dir, "fab_tools")
    return failures.failure_rate_rollup(feed_df, tools_df)


def failure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen failed runs with the highest readings on the top-ranked sensor."""
    return failures.highest_failures(read_table(spark, data_dir, "stored_runs"))


def failure_extremity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all failed runs by their most extreme reading, high or low, and include the corresponding sensor."""
    return failures.failures_by_extremity(read_table(spark, data_dir, "stored_runs"))


def failure_rate_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure rate by decile for each sensor, to reveal U-shaped effects that correlation misses."""
    return failures.failure_rate_by_decile(read_table(spark, data_dir, "stored_runs"))


def outlier_failure_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure lift for extreme and missing readings, to test the rationale for retaining outliers."""
    return failures.failure_lift_by_state(read_table(spark, data_dir, "tool_runs"))


def time_between_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tool's time between failures and longest failure streak, for maintenance planning."""
    return failures.time_between_failures(read_table(spark, data_dir, "stored_runs"))
