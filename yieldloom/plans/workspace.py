"""Helpers for loading stored tables and creating scratch storage for the named queries."""

from pyspark.sql import SparkSession

from yieldloom.operators.selection import Selection
from yieldloom.schema import get_sensor_columns
from yieldloom.sources.scratch import new_scratch_path
from yieldloom.sources.store import StarSchema, Store
from yieldloom.sources.tables import read_table


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the cluster's shared scratch directory."""
    return Store(spark, new_scratch_path(spark, "store"))


def build_star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    """Build a star schema from the stored run history and the quality log."""
    runs_df = read_table(spark, data_dir, "stored_runs")
    sensor_dim_df = Selection.made_earlier(get_sensor_columns(runs_df)).dimension(spark)
    return StarSchema(
        runs_df, sensor_dim_df, read_table(spark, data_dir, "quality_findings")
    )
