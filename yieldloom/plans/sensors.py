"""Sensor queries: profiling, selection, correlation and drift."""

from pyspark.sql import DataFrame, SparkSession

from yieldloom.analysis import change_points, drift, sensors
from yieldloom.jobs import stages
from yieldloom.operators.selection import profile_sensors
from yieldloom.sources.scratch import new_scratch_path
from yieldloom.sources.tables import read_table


def sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sensor's missing fraction, variance and eligibility for selection."""
    profile_df = profile_sensors(read_table(spark, data_dir, "wide_runs"))
    return profile_df.select(
        "column_name", "missing_count", "missing_fraction", "variance", "eligible"
    )


def sensor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the twelve highest-variance, nearly complete sensors and write the dimension table with the selection rule."""
    return stages.catalog_sensors(
        read_table(spark, data_dir, "wide_runs"), new_scratch_path(spark, "catalog")
    )


def monthly_sensor_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run sensor selection per month to check whether sensor IDs map to the same source columns across loads."""
    return sensors.selection_by_month(read_table(spark, data_dir, "wide_runs"))


def outcome_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each stored sensor with the outcome and flag the strongest correlation."""
    return sensors.outcome_correlation(read_table(spark, data_dir, "stored_runs"))


def wide_outcome_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all raw sensors against the outcome to find failure signals that variance-based selection drops."""
    return sensors.screen_against_outcome(read_table(spark, data_dir, "wide_runs"))


def sensor_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between all usable raw sensors."""
    return sensors.correlation_matrix(read_table(spark, data_dir, "wide_runs"))


def redundant_sensor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated raw sensors and select a representative for each group."""
    return sensors.group_correlated_sensors(read_table(spark, data_dir, "wide_runs"))


def monthly_sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's incoming readings with the stored history to detect drift in mean or variance."""
    return drift.monthly_drift(
        read_table(spark, data_dir, "tool_runs"),
        read_table(spark, data_dir, "stored_runs"),
    )


def monthly_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's monthly population stability index (PSI) against the history to signal when to retrain."""
    return drift.monthly_psi(
        read_table(spark, data_dir, "tool_runs"),
        read_table(spark, data_dir, "stored_runs"),
    )


def sensor_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days with each sensor's largest level shifts, such as after maintenance or recalibration."""
    return change_points.detect_level_shifts(read_table(spark, data_dir, "stored_runs"))
