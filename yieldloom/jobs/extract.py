"""Extract stage: project a raw export to the timestamp, the selected sensors renamed by rank, and the outcome."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.config import DEFAULTS, Settings
from yieldloom.functions.fields import is_missing, to_number
from yieldloom.functions.readings import (
    SLOT,
    constant_array,
    known,
    passed,
    slot_name,
    is_unknown_outcome,
)
from yieldloom.operators.selection import (
    Selection,
    profile_sensors,
    reading_moments,
    select_sensors,
    with_eligibility,
)
from yieldloom.schema import RUN_COLUMNS, quoted, make_sensor_names
from yieldloom.sources.csv_export import (
    OVERLONG_LINE,
    is_missing_token,
    drop_overlong_records,
)
from yieldloom.sources.csv_lines import ParsedDelivery, get_field_by_name
from yieldloom.sources.scratch import checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractResult:
    """Extracted runs (`run_id`, `run_time`, one column per sensor slot, `passed`) and the sensor selection used.

    Unused slots are null, so the schema is stable across loads. Overlong CSV lines (too many fields) are excluded
    from sensor selection, but remain in `runs`, flagged by the `OVERLONG_LINE` column, until the runs are stored.
    """

    runs: DataFrame
    selection: Selection

    def report(self) -> tuple[int, int]:
        """Log a summary of the extract and return the passed and failed run counts."""
        passes, failures = self.runs.agg(
            F.count_if(F.col("passed") == 1), F.count_if(F.col("passed") == 0)
        ).first()
        log.info(
            "Selected %d sensors; %d runs passed and %d failed",
            len(self.selection.sensors),
            passes,
            failures,
        )
        return passes, failures


def extract(
    raw_df: DataFrame, settings: Settings = DEFAULTS, columnar: bool = True
) -> ExtractResult:
    """Extract from a wide table, treating numeric columns outside `RUN_COLUMNS` as candidate sensors."""
    selection = select_sensors(
        profile_sensors(
            drop_overlong_records(raw_df), settings=settings, columnar=columnar
        ),
        settings,
    )
    return _build_extract_result(
        raw_df, selection, map(known, selection.source_columns), settings
    )


def extract_untyped(raw_df: DataFrame, settings: Settings = DEFAULTS) -> ExtractResult:
    """Extract from a wide export whose candidate sensor columns are unparsed strings.

    Parsing is the main cost of a load, so numeric columns are detected and profiled in a single pass.
    """
    well_formed_df = drop_overlong_records(raw_df)
    candidate_columns = [
        name for name in well_formed_df.columns if name not in RUN_COLUMNS
    ]
    fields_sql = (
        f"CAST(array({', '.join(map(quoted, candidate_columns))}) AS ARRAY<STRING>)"
    )
    long_df = well_formed_df.selectExpr(
        f"posexplode_outer({fields_sql}) AS ({SLOT}, field)"
    ).withColumn("field", F.trim("field"))
    profile_df = _field_moments(
        long_df, SLOT, is_missing_token(F.col("field"))
    ).withColumn("column_name", slot_name(candidate_columns))
    numeric_df = profile_df.filter("is_numeric").withColumnRenamed("fields", "runs")
    selection = select_sensors(with_eligibility(numeric_df, settings), settings)
    readings = (to_number(F.trim(quoted(name))) for name in selection.source_columns)
    return _build_extract_result(raw_df, selection, readings, settings)


def extract_csv_files(
    delivery: ParsedDelivery, settings: Settings = DEFAULTS
) -> ExtractResult:
    """Extract from CSV files with different headers, using `line_id` as the run id.

    A column absent from a file counts as missing for all of that file's runs. A single non-numeric value
    disqualifies a column as a sensor.
    """
    runs_df = delivery.runs.withColumnRenamed("line_id", "run_id")
    profile_df = checkpoint(
        _field_moments(delivery.cells(), "column_name", is_missing(F.col("field")))
    )
    # Every run has a timestamp, so the maximum field count equals the run count.
    run_count = profile_df.agg(F.max("fields")).scalar()
    numeric_df = profile_df.filter(
        delivery.is_measured & F.col("is_numeric")
    ).withColumn("runs", run_count)
    selection = select_sensors(with_eligibility(numeric_df, settings), settings)
    source_columns = selection.source_columns
    selected_readings = F.transform(
        constant_array(source_columns, "string"),
        lambda name: to_number(get_field_by_name(name)),
    )
    readings = (F.col("picked")[slot] for slot in range(len(source_columns)))
    return _build_extract_result(
        runs_df.withColumn("picked", selected_readings), selection, readings, settings
    )


def summarise_export(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row of summary counts, including failures caused by null or unknown outcome codes."""
    selection = select_sensors(profile_sensors(raw_df, settings=settings), settings)
    return raw_df.agg(
        F.count("*").alias("runs"),
        F.count_if(passed(settings) == 1).alias("passes"),
        F.count_if(passed(settings) == 0).alias("failures"),
        F.count_if(is_unknown_outcome(settings)).alias("unlabelled_failures"),
        F.lit(len(set(raw_df.columns) - set(RUN_COLUMNS))).alias("candidate_columns"),
        F.lit(len(selection.sensors)).alias("selected_sensors"),
    )


def _field_moments(
    long_df: DataFrame, group_column: str, missing_condition: Column
) -> DataFrame:
    """Profile trimmed string fields by `group_column`: `reading_moments`, a `fields` count and an `is_numeric` flag."""
    is_numeric = (F.count_if(~missing_condition) == F.count("reading")).alias(
        "is_numeric"
    )
    readings_df = long_df.withColumn("reading", to_number(F.col("field")))
    return readings_df.groupBy(group_column).agg(
        *reading_moments(), F.count("*").alias("fields"), is_numeric
    )


def _build_extract_result(
    raw_df: DataFrame,
    selection: Selection,
    readings: Iterable[Column],
    settings: Settings,
) -> ExtractResult:
    readings_by_sensor = dict.fromkeys(
        make_sensor_names(settings.n_sensors or 1), F.lit(None).cast("double")
    )
    readings_by_sensor |= zip(selection.sensor_ids, readings, strict=True)
    sensor_columns = (
        reading.alias(name) for name, reading in readings_by_sensor.items()
    )
    error_columns = [name for name in raw_df.columns if name == OVERLONG_LINE]
    return ExtractResult(
        raw_df.select(
            "run_id",
            "run_time",
            *sensor_columns,
            passed(settings).alias("passed"),
            *error_columns,
        ),
        selection,
    )
