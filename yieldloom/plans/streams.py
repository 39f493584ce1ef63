"""Streaming queries. Each backfills a streaming job from a stored table and returns its final stored result."""

from pyspark.sql import DataFrame, SparkSession

from yieldloom.models.features import TrainingSet
from yieldloom.models.logistic import LogisticModel
from yieldloom.schema import get_sensor_columns
from yieldloom.sources.scratch import new_scratch_path
from yieldloom.sources.tables import read_table
from yieldloom.streaming.aggregates import (
    DailyFailureRate,
    QualityCounters,
    SensorSelection,
    ToolPauses,
)
from yieldloom.streaming.corrections import RunUpsert
from yieldloom.streaming.features import LiveFeatures
from yieldloom.streaming.feed import backfill
from yieldloom.streaming.job import StreamJob
from yieldloom.streaming.per_run import FailureScoring, OutlierAlerts, RunIngest

# The column that defines arrival order for each table.
_RECEIPT_ORDER = {
    "tool_runs": "arrived_at",
    "wide_runs": "run_id",
    "run_updates": "update_id",
}


def stream_ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed exactly once into a table partitioned by month."""
    return _backfill_and_read(
        RunIngest(spark, new_scratch_path(spark, "ingest")), data_dir, "tool_runs"
    )


def stream_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tool's daily failure rate, including late-arriving runs."""
    return _backfill_and_read(
        DailyFailureRate(spark, new_scratch_path(spark, "failure-rate")),
        data_dir,
        "tool_runs",
    )


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate timestamps and missing readings per day."""
    return _backfill_and_read(
        QualityCounters(spark, new_scratch_path(spark, "quality-counters")),
        data_dir,
        "tool_runs",
    )


def stream_freshness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each tool's gaps of more than six hours, updating them when late-arriving runs fall inside."""
    return _backfill_and_read(
        ToolPauses(spark, new_scratch_path(spark, "pauses")), data_dir, "tool_runs"
    )


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling features per tool, using only the data available when each run arrived."""
    return _backfill_and_read(
        LiveFeatures(spark, new_scratch_path(spark, "live-features")),
        data_dir,
        "tool_runs",
    )


def stream_sensor_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the raw sensor profile and the twelve selected sensors as exports arrive."""
    profile_df = _backfill_and_read(
        SensorSelection(spark, new_scratch_path(spark, "selection")),
        data_dir,
        "wide_runs",
    )
    return profile_df.select("column_name", "missing_count", "variance", "sensor_id")


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming run with readings outside the fences computed from the stored history."""
    job = OutlierAlerts(spark, new_scratch_path(spark, "alerts"))
    job.fix_fences(read_table(spark, data_dir, "stored_runs"))
    return _backfill_and_read(job, data_dir, "tool_runs")


def stream_failure_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each incoming run's failure probability with a logistic regression trained on the stored history."""
    history_df = read_table(spark, data_dir, "stored_runs")
    model_path = new_scratch_path(spark, "scoring-model")
    LogisticModel.fit(TrainingSet.of(history_df, get_sensor_columns(history_df))).save(
        spark, model_path
    )
    return _backfill_and_read(
        FailureScoring(spark, new_scratch_path(spark, "scores"), model_path),
        data_dir,
        "tool_runs",
    )


def stream_upsert_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of corrections into the stored feed and return the resulting monthly counts."""
    job = RunUpsert(spark, new_scratch_path(spark, "corrections"))
    job.target.initialise(read_table(spark, data_dir, "tool_runs").drop("arrived_at"))
    _run_backfill(job, data_dir, "run_updates")
    return job.monthly_counts()


def _run_backfill(job: StreamJob, data_dir: str, table: str) -> None:
    backfill(read_table(job.spark, data_dir, table), _RECEIPT_ORDER[table], job)


def _backfill_and_read(job: StreamJob, data_dir: str, table: str) -> DataFrame:
    _run_backfill(job, data_dir, table)
    return job.read()
