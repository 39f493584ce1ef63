"""Time-series queries: run ordering, imputation, rolling features and trends."""

from pyspark.sql import DataFrame, SparkSession

from yieldloom.analysis import missing, timeline, trends
from yieldloom.config import DEFAULTS
from yieldloom.operators.rolling import add_rolling_features
from yieldloom.schema import LEADING_SENSOR, make_sensor_names
from yieldloom.sources.scratch import new_scratch_path
from yieldloom.sources.tables import MonthPartitionedTable, read_table


def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all runs in the feed by event time, regardless of arrival order."""
    return timeline.number_runs_by_time(read_table(spark, data_dir, "tool_runs"))


def production_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each tool's runs into campaigns, with their yield and preceding idle time."""
    return timeline.sessionize_runs(read_table(spark, data_dir, "tool_runs"))


def forward_backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's forward-filled and backward-filled readings, using observed values only."""
    return missing.carried_readings(read_table(spark, data_dir, "tool_runs"))


def interpolated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail with the value, fill rule and interpolation span of each imputed reading."""
    return missing.audit_imputation(read_table(spark, data_dir, "tool_runs"))


def interpolation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of linear interpolation and forward fill on observed readings."""
    return missing.interpolation_errors(read_table(spark, data_dir, "tool_runs"))


def sensor_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of missing readings per tool and sensor, which imputation would otherwise hide."""
    return missing.detect_dropouts(read_table(spark, data_dir, "tool_runs"))


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the irregular feed to a regular hourly series."""
    return missing.hourly_means(read_table(spark, data_dir, "tool_runs"))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, rolling standard deviation and run-over-run change of the four leading sensors."""
    sensor_cols = make_sensor_names(DEFAULTS.n_feature_sensors)
    runs_df = read_table(spark, data_dir, "stored_runs").select(
        "run_id", "run_time", *sensor_cols
    )
    return add_rolling_features(runs_df, sensor_cols, with_std=True).drop(*sensor_cols)


def run_over_run_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leading sensor's change between consecutive runs over the full history."""
    return trends.run_over_run_change(read_table(spark, data_dir, "stored_runs"))


def rolling_average_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history with its rolling mean, then validate that feature against the stored readings."""
    fact_table = MonthPartitionedTable(spark, new_scratch_path(spark, "fact"))
    fact_table.write(
        add_rolling_features(
            read_table(spark, data_dir, "stored_runs"), [LEADING_SENSOR]
        )
    )
    return trends.crosscheck_rolling_mean(fact_table.read())


def sensor_trend_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading sensor's full time series, split into passed and failed runs."""
    return trends.trend_by_outcome(read_table(spark, data_dir, "stored_runs"))


def trend_plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the trend evenly to at most 2000 points per outcome for plotting."""
    return trends.downsample_trend(read_table(spark, data_dir, "stored_runs"))


def daily_trend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings into daily quartile bands per sensor and outcome."""
    return trends.daily_quartiles(read_table(spark, data_dir, "stored_runs"))


def pre_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sensor trends over the ten runs before a failure with those before a pass."""
    return trends.readings_before_outcome(read_table(spark, data_dir, "stored_runs"))
