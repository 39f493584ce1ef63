"""Statistical process control queries for process shifts, tool-to-fleet offsets and yield excursions."""

from pyspark.sql import DataFrame, SparkSession

from yieldloom.analysis import control
from yieldloom.sources.tables import read_table


def ewma_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-ranked sensor's EWMA per tool to flag sustained shifts too small for the outlier fences."""
    return control.ewma_chart(read_table(spark, data_dir, "stored_runs"))


def control_rule_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming runs whose top-ranked sensor violates a control chart zone rule, based on the tool's history."""
    feed_df = read_table(spark, data_dir, "tool_runs")
    history_df = read_table(spark, data_dir, "stored_runs")
    return control.zone_rule_signals(feed_df, history_df)


def weekly_yield_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tool's weekly failure rate and flag rates significantly above that of the other tools."""
    return control.yield_excursions(read_table(spark, data_dir, "tool_runs"))


def tool_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tool's offset from the fleet mean per sensor, to find tools that need recalibration."""
    return control.tool_offsets(read_table(spark, data_dir, "tool_runs"))
