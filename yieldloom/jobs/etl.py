"""Batch ETL job: extract, validate, transform and load raw exports into a star schema store."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldloom.config import DEFAULTS, Settings
from yieldloom.functions.readings import (
    SLOT,
    unpivot_readings,
    aggregate_per_sensor,
    slot_name,
)
from yieldloom.jobs.extract import (
    ExtractResult,
    extract,
    extract_csv_files,
    extract_untyped,
)
from yieldloom.jobs.publish import publish_analyses
from yieldloom.operators.fill import FILLED_SLOTS
from yieldloom.operators.selection import Selection
from yieldloom.operators.transform import (
    interpolate_and_add_features,
    split_valid_and_rejected,
)
from yieldloom.operators.validate import NULL_CHECK_PREFIX, quality_log
from yieldloom.schema import get_sensor_columns
from yieldloom.session import run_concurrently
from yieldloom.sources.csv_export import (
    OVERLONG_LINE,
    DEFAULT_EXPORT_FORMAT,
    ExportFormat,
    UnreadableTimesError,
    read_records,
    infer_string_schema,
    drop_overlong_records,
)
from yieldloom.sources.csv_lines import parse_delivery
from yieldloom.sources.scratch import checkpoint, stage
from yieldloom.sources.store import StarSchema, Store

log = logging.getLogger(__name__)


class TooFewSensorsError(ValueError):
    """Raised when too few export columns are numeric, non-constant and below the missing rate threshold."""


@dataclass(frozen=True)
class LoadSummary:
    """Load results: selected sensors, pass/fail counts, finding counts per check and the quarantined row count."""

    selection: Selection
    passes: int
    failures: int
    findings: dict[str, int]
    quarantined: int


def load_export(
    path: str,
    store: Store,
    export_format: ExportFormat = DEFAULT_EXPORT_FORMAT,
    schema: StructType | None = None,
    settings: Settings = DEFAULTS,
) -> LoadSummary:
    """Load the CSV file or directory at `path`, replacing the store's tables.

    Without a `schema`, a column is numeric if it contains only numbers and missing-value tokens. Lines with too many
    fields or no parseable timestamp are quarantined. If that leaves no runs, the load fails and the store is unchanged.
    """
    raw_df = read_records(
        store.spark,
        path,
        export_format,
        schema or infer_string_schema(store.spark, path, export_format),
    )
    extracted = (
        extract(raw_df, settings, columnar=False)
        if schema
        else extract_untyped(raw_df, settings)
    )
    return _load(extracted, store, settings)


def load_table(
    raw_df: DataFrame, store: Store, settings: Settings = DEFAULTS
) -> LoadSummary:
    """Load a wide, typed table, replacing the store's tables."""
    return _load(extract(raw_df, settings), store, settings)


def load_and_analyse(
    raw_df: DataFrame, store: Store, output_dir: str, settings: Settings = DEFAULTS
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Load a wide table, then publish reports and charts from the store. Nothing is published if the load fails."""
    load_table(raw_df, store, settings)
    return publish_analyses(store.read(), output_dir)


def load_csv_lines(
    lines_df: DataFrame,
    store: Store,
    export_format: ExportFormat = DEFAULT_EXPORT_FORMAT,
    settings: Settings = DEFAULTS,
) -> LoadSummary:
    """Load raw CSV lines, replacing the store's tables. Malformed lines are quarantined."""
    delivery = parse_delivery(lines_df, export_format)
    rejected_df = stage(delivery.quarantine, "rejected-lines")
    # Fail early if every line was rejected. Otherwise TooFewSensorsError would mask the root cause.
    _count_quarantined(rejected_df, delivery.runs)
    return _load(extract_csv_files(delivery, settings), store, settings, rejected_df)


def audit_sensors(tables: StarSchema) -> DataFrame:
    """Reconcile the fact table, sensor dimension and quality log, returning one row per sensor."""
    aggregates = {
        "fact_rows": "count(*)",
        "stored_nulls": "count_if({} IS NULL)",
        "lowest": "min({})",
        "highest": "max({})",
    }
    audit_df = _join_dimension_and_log(
        tables,
        aggregate_per_sensor(tables.fact, get_sensor_columns(tables.fact), aggregates),
    )
    return audit_df.select(
        "sensor_id",
        "source_column",
        "fact_rows",
        "logged_nulls",
        "stored_nulls",
        "lowest",
        "highest",
    )


def audit_imputed_counts(tables: StarSchema) -> DataFrame:
    """Compare each sensor's stored readings with the imputed subset. Requires a load with `Settings.record_fills`."""
    sensors = get_sensor_columns(tables.fact)
    imputed_reading = F.when(
        F.array_contains(FILLED_SLOTS, F.col(SLOT)), F.col("reading")
    )
    stats_df = (
        unpivot_readings(tables.fact, sensors, [FILLED_SLOTS])
        .groupBy(SLOT)
        .agg(
            F.count("reading").alias("stored_readings"),
            F.avg("reading").alias("stored_mean"),
            F.avg(imputed_reading).alias("supplied_mean"),
        )
    )
    return _join_dimension_and_log(
        tables, stats_df.withColumn("sensor_id", slot_name(sensors))
    ).select(
        "source_column",
        "sensor_id",
        "stored_readings",
        "stored_mean",
        "logged_nulls",
        "supplied_mean",
    )


def _join_dimension_and_log(tables: StarSchema, stats_df: DataFrame) -> DataFrame:
    """Join statistics to the sensor dimension on `sensor_id`, and add `logged_nulls` from the quality log."""
    is_null_check = F.col("check_name") == F.concat(
        F.lit(NULL_CHECK_PREFIX), "sensor_id"
    )
    joined_df = tables.sensors.join(stats_df, "sensor_id").join(
        tables.quality_log, is_null_check, "left"
    )
    return joined_df.withColumn("logged_nulls", F.zeroifnull("finding_count"))


def _require_sensors(selection: Selection, settings: Settings) -> None:
    if len(selection.sensors) < settings.min_sensors:
        raise TooFewSensorsError(
            f"{len(selection.sensors)} sensors qualify, but the load needs {settings.min_sensors}: a sensor must be "
            f"numeric, not constant and under {settings.max_missing:.1%} missing"
        )


def _count_quarantined(quarantine_df: DataFrame, valid_df: DataFrame) -> int:
    """Return the quarantined row count, raising `UnreadableTimesError` if every row was quarantined."""
    quarantined_count = quarantine_df.count()
    if quarantined_count and valid_df.isEmpty():
        raise UnreadableTimesError(
            "no run has a readable time, so nothing was loaded; declare the time pattern"
        )
    return quarantined_count


def _split_valid_and_quarantined(staged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into runs with a valid timestamp and quarantined rows with a `reason`, including overlong lines."""
    valid_df, quarantine_df = split_valid_and_rejected(drop_overlong_records(staged_df))
    if OVERLONG_LINE in staged_df.columns:
        lines_df = staged_df.select(
            "run_id",
            F.lit(OVERLONG_LINE).alias("reason"),
            F.col(OVERLONG_LINE).alias("line_text"),
        )
        quarantine_df = quarantine_df.unionByName(
            lines_df.filter(F.col("line_text").isNotNull()), allowMissingColumns=True
        )
    return valid_df, quarantine_df


def _load(
    extracted: ExtractResult,
    store: Store,
    settings: Settings,
    rejected_df: DataFrame | None = None,
) -> LoadSummary:
    """Validate, transform and store an extract. Quarantine `rejected_df` if given, otherwise the invalid runs."""
    _require_sensors(extracted.selection, settings)
    # Staging the narrow extract makes its run ids stable and avoids re-parsing the wide source in later passes.
    staged_df = stage(extracted.runs, "extract")
    extracted = replace(extracted, runs=drop_overlong_records(staged_df))
    valid_df, invalid_df = _split_valid_and_quarantined(staged_df)
    quarantine_df = invalid_df if rejected_df is None else rejected_df
    quarantined_count, (passes, failures), findings_df, fact_df = run_concurrently(
        store.spark,
        [
            lambda: _count_quarantined(quarantine_df, valid_df),
            extracted.report,
            lambda: checkpoint(
                quality_log(
                    extracted.runs, extracted.selection.sensor_ids, settings=settings
                )
            ),
            lambda: interpolate_and_add_features(valid_df, settings=settings),
        ],
    )
    store.load(
        StarSchema(fact_df, extracted.selection.dimension(store.spark), findings_df),
        quarantine_df,
    )

    finding_counts = {}
    # Safe to collect: the quality log has at most two rows per sensor, plus two.
    for finding in sorted(findings_df.collect()):
        log.info(
            "[%s] %s: %d, %s",
            finding.severity,
            finding.check_name,
            finding.finding_count,
            finding.action_text,
        )
        finding_counts[finding.check_name] = finding.finding_count
    log.log(
        logging.WARNING if quarantined_count else logging.INFO,
        "Quarantined %d rows",
        quarantined_count,
    )
    return LoadSummary(
        extracted.selection, passes, failures, finding_counts, quarantined_count
    )
