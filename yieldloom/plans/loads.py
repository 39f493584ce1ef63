"""Queries for the batch ETL job and its stages, CSV ingestion, upserts and incremental loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.config import Settings
from yieldloom.functions.fields import ISO_SECONDS
from yieldloom.jobs import elt, etl, stages
from yieldloom.jobs.extract import extract, summarise_export
from yieldloom.jobs.incremental import IncrementalFactTable
from yieldloom.jobs.upsert import CorrectableRuns, preview_monthly_restatement
from yieldloom.plans.workspace import create_scratch_store, build_star_schema
from yieldloom.schema import get_sensor_columns
from yieldloom.session import repartition_small_input
from yieldloom.sources.csv_export import ExportFormat, write_export
from yieldloom.sources.csv_lines import parse_delivery
from yieldloom.sources.scratch import new_scratch_path
from yieldloom.sources.store import StarSchema
from yieldloom.sources.tables import (
    MonthPartitionedTable,
    repartition_by_time_range,
    read_table,
)

# The plant's CSV deliveries use one agreed timestamp format. Lines in any other format are rejected.
_DELIVERED = ExportFormat(time_pattern=ISO_SECONDS)


def etl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the wide runs as CSV, run the full ETL job on the export, and return the stored fact table."""
    export_dir = new_scratch_path(spark, "export")
    store = create_scratch_store(spark)
    export_format = ExportFormat(
        id_column="run_id", time_pattern="yyyy-MM-dd HH:mm:ss.SSSSSS", multiline=True
    )
    schema = write_export(
        repartition_small_input(read_table(spark, data_dir, "wide_runs")),
        export_dir,
        export_format,
    )
    etl.load_export(export_dir, store, export_format, schema)
    return store.read().fact


def etl_quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL job on the wide runs and return the stored data quality log."""
    store = create_scratch_store(spark)
    etl.load_table(
        read_table(spark, data_dir, "wide_runs"), store, Settings(min_sensors=0)
    )
    return store.read().quality_log.orderBy("severity", "check_name")


def etl_all_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL job on all eligible raw sensors and summarise stored and imputed readings per sensor."""
    store = create_scratch_store(spark)
    etl.load_table(
        read_table(spark, data_dir, "wide_runs"),
        store,
        Settings(n_sensors=None, record_fills=True),
    )
    return etl.audit_imputed_counts(store.read())


def etl_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL job on the dirty CSV files and return each stored reading with its source column."""
    store = create_scratch_store(spark)
    etl.load_csv_lines(
        read_table(spark, data_dir, "csv_lines"),
        store,
        _DELIVERED,
        Settings(min_sensors=0),
    )
    tables = store.read()
    sensor_cols = get_sensor_columns(tables.fact)
    readings_df = tables.fact.unpivot(
        ["run_id", "run_time", "passed"], sensor_cols, "sensor_id", "reading"
    )
    # Broadcast the dimension table, which has only one row per selected sensor.
    joined_df = readings_df.join(F.broadcast(tables.sensors), "sensor_id")
    return joined_df.select(
        F.col("run_id").alias("line_id"),
        "sensor_id",
        "source_column",
        "run_time",
        "reading",
        "passed",
    )


def extract_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the timestamp, twelve selected sensors (renamed by rank) and recoded outcome from the wide export."""
    extracted = extract(read_table(spark, data_dir, "wide_runs"))
    extracted.report()
    return extracted.runs


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary counts for the wide export."""
    return summarise_export(read_table(spark, data_dir, "wide_runs"))


def transform_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the feed as one plant-wide series and add rolling features. Quarantine runs with no timestamp."""
    return stages.transform_feed(
        read_table(spark, data_dir, "tool_runs"), new_scratch_path(spark, "transform")
    )


def transform_per_tool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the `transform_runs` logic per tool, so readings are never interpolated across tools."""
    return stages.transform_feed(
        read_table(spark, data_dir, "tool_runs"),
        new_scratch_path(spark, "transform"),
        ["tool_id"],
    )


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history twice into one store and return reconciliation counts. Each load overwrites the previous one."""
    store = create_scratch_store(spark)
    tables = build_star_schema(spark, data_dir)
    for _ in range(2):
        store.load(
            StarSchema(
                repartition_by_time_range(tables.fact),
                tables.sensors,
                tables.quality_log,
            )
        )
    return store.reconcile()


def time_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2023, 5, 15, 12),
    end: datetime = datetime(2023, 8, 10),
) -> DataFrame:
    """Write the history partitioned by month and read the runs in [`start`, `end`) with partition pruning."""
    fact_table = MonthPartitionedTable(spark, new_scratch_path(spark, "fact"))
    fact_table.write(
        repartition_by_time_range(read_table(spark, data_dir, "stored_runs"))
    )
    return fact_table.between(start, end)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dirty CSV files as typed readings, quarantine malformed lines, and return the readings."""
    return stages.ingest_readings(
        read_table(spark, data_dir, "csv_lines"),
        new_scratch_path(spark, "ingest"),
        _DELIVERED,
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text and rejection reason of each CSV line a load would reject, to report to its supplier."""
    return parse_delivery(
        read_table(spark, data_dir, "csv_lines"), _DELIVERED
    ).quarantine


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each delivered file by parse status before loading."""
    return parse_delivery(read_table(spark, data_dir, "csv_lines"), _DELIVERED).audit()


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one schema across all delivered files, showing columns excluded as sensors due to non-numeric values."""
    return parse_delivery(
        read_table(spark, data_dir, "csv_lines"), _DELIVERED
    ).column_types()


def upsert_run_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed, upsert its corrections, verify that the merge is idempotent, and return the runs."""
    target = CorrectableRuns(spark, new_scratch_path(spark, "runs"))
    updates_df = read_table(spark, data_dir, "run_updates")
    target.initialise(read_table(spark, data_dir, "tool_runs").drop("arrived_at"))
    target.merge(updates_df)
    if any(replay_counts := target.merge(updates_df)):
        raise RuntimeError(
            f"merging the same updates again changed the stored runs: {replay_counts}"
        )
    return target.read()


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly failure rates before and after pending corrections, to find reports that need restating."""
    return preview_monthly_restatement(
        read_table(spark, data_dir, "tool_runs"),
        read_table(spark, data_dir, "run_updates"),
    )


def incremental_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table incrementally by arrival quarter, updating rows affected by late-arriving runs."""
    fact_table = IncrementalFactTable(spark, new_scratch_path(spark, "incremental"))
    fact_table.load_by_arrival_quarter(read_table(spark, data_dir, "tool_runs"))
    return fact_table.read()


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a fact table, apply the corrections, and return all changed rows."""
    fact_table = IncrementalFactTable(spark, new_scratch_path(spark, "corrected-facts"))
    fact_table.load_batch(0, read_table(spark, data_dir, "tool_runs"))
    return fact_table.correct(1, read_table(spark, data_dir, "run_updates"))


def elt_monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw feed, clean it in the store, and return monthly metrics showing the effect of imputation."""
    return elt.build_layers(
        read_table(spark, data_dir, "tool_runs"), new_scratch_path(spark, "layers")
    )
