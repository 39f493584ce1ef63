"""Standalone stages of the batch job. Each stage replaces its previous output under `folder`."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from yieldloom.config import DEFAULTS, Settings
from yieldloom.operators.selection import profile_sensors, select_sensors
from yieldloom.operators.transform import (
    interpolate_and_add_features,
    recode_feed,
    split_valid_and_rejected,
)
from yieldloom.operators.validate import quality_log
from yieldloom.schema import get_sensor_columns
from yieldloom.session import run_concurrently
from yieldloom.sources.csv_export import (
    DEFAULT_EXPORT_FORMAT,
    ExportFormat,
    UnreadableTimesError,
)
from yieldloom.sources.csv_lines import parse_delivery
from yieldloom.sources.publication import Publication
from yieldloom.sources.store import QUALITY_TABLE, QUARANTINE_TABLE, SENSOR_TABLE

log = logging.getLogger(__name__)

READINGS_TABLE = "readings"
RUNS_TABLE = "runs"
FILES_TABLE = "files"


def ingest_readings(
    lines: DataFrame,
    folder: str,
    export_format: ExportFormat = DEFAULT_EXPORT_FORMAT,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse raw CSV lines into typed readings, quarantining malformed lines. Write and return the readings."""
    parsed = parse_delivery(lines, export_format)
    tables = {
        READINGS_TABLE: parsed.readings(settings),
        QUARANTINE_TABLE: parsed.quarantine,
    }
    return Publication(lines.sparkSession, folder).replace(tables)[READINGS_TABLE]


def ingest_runs(
    lines: DataFrame,
    folder: str,
    export_format: ExportFormat = DEFAULT_EXPORT_FORMAT,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse raw CSV lines, write the typed runs, quarantine and file metadata tables, and return the runs.

    Raises `UnreadableTimesError` if no line has a parseable timestamp, leaving the previous output in place.
    """
    parsed = parse_delivery(lines, export_format)
    if parsed.runs.isEmpty():
        raise UnreadableTimesError(
            "no line of the delivery has a readable time; the previous load is kept"
        )
    tables = {
        RUNS_TABLE: parsed.typed_runs(settings),
        QUARANTINE_TABLE: parsed.quarantine,
    }
    published = Publication(lines.sparkSession, folder).replace(
        tables | {FILES_TABLE: parsed.headers}
    )
    log.info("Quarantined %d lines", published[QUARANTINE_TABLE].count())
    if not export_format.time_pattern:
        for (file_name,) in (
            published[FILES_TABLE]
            .filter("is_ambiguous")
            .select("file_name")
            .toLocalIterator()
        ):
            log.warning("The times of %s fit more than one format", file_name)
    return published[RUNS_TABLE]


def catalog_sensors(
    raw: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select sensors from a wide export, then write and return the sensor dimension with the selection reasons."""
    selection = select_sensors(profile_sensors(raw, settings=settings), settings)
    return _publish(folder, SENSOR_TABLE, selection.dimension(raw.sparkSession))


def validate_feed(
    feed: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the four data quality checks, then write and return the quality log, even if it is empty."""
    return _publish(
        folder,
        QUALITY_TABLE,
        quality_log(feed, get_sensor_columns(feed), settings=settings),
    )


def transform_feed(
    feed: DataFrame,
    folder: str,
    series_keys: Sequence[str] = (),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Quarantine runs missing a timestamp or series key, and return the rest interpolated with rolling features."""
    valid, rejected = split_valid_and_rejected(feed, series_keys)
    _, fact = run_concurrently(
        feed.sparkSession,
        [
            lambda: _publish(folder, QUARANTINE_TABLE, rejected),
            lambda: interpolate_and_add_features(
                recode_feed(valid, series_keys, settings), series_keys, settings
            ),
        ],
    )
    return fact


def _publish(folder: str, name: str, df: DataFrame) -> DataFrame:
    return Publication(df.sparkSession, folder).replace({name: df})[name]
