"""Read and write well-formed CSV exports: files sharing one header, with time, outcome and sensor columns.

For deliveries with inconsistent headers or malformed lines, see `csv_lines`.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from yieldloom.functions.fields import is_missing, is_number, to_timestamp_ntz
from yieldloom.schema import RUN_COLUMNS, quoted

log = logging.getLogger(__name__)

# Keeps output files small enough for one task, since a file with quoted line breaks is not splittable.
ROWS_PER_FILE = 50_000

# Additional missing-value tokens written by spreadsheets and dataframe libraries.
OTHER_MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "n/a",
    "None",
    "-NaN",
    "-nan",
)

# Candidate timestamp patterns for exports that declare none, in priority order. None matches any ISO-like timestamp.
COMMON_TIME_PATTERNS = (
    None,
    "M/d/yyyy[ H:mm[:ss[.SSSSSS]]]",
    "yyyy/M/d[ H:mm[:ss[.SSSSSS]]]",
    "d/M/yyyy[ H:mm[:ss[.SSSSSS]]]",
    "d.M.yyyy[ H:mm[:ss[.SSSSSS]]]",
    "M/d/yyyy h:mm[:ss] a",
)

# Column added by `read_records`: the raw line if it has more fields than the header, otherwise null.
OVERLONG_LINE = "overlong_line"

_CSV_OPTIONS = {"header": True, "escape": '"'}
_QUOTED_FIELD_PATTERN = '(?<=^|,)"(?:[^"]++|"")*+"'


class UnreadableTimesError(ValueError):
    """Raised when no run in a source has a parseable timestamp."""


@dataclass(frozen=True)
class ExportFormat:
    """Metadata column names and parsing options for a CSV export.

    Attributes:
        time_column: Name of the run timestamp column.
        outcome_column: Name of the raw outcome code column.
        id_column: Name of a unique integer run id column. If unset, ids are generated on read.
        time_pattern: A Spark datetime pattern. Inferred by default, which costs an extra scan.
        multiline: Whether quoted fields may contain line breaks. Spark cannot split such files across tasks.
    """

    time_column: str = "Time"
    outcome_column: str = "Pass/Fail"
    id_column: str | None = None
    time_pattern: str | None = None
    multiline: bool = False

    @property
    def headers(self) -> dict[str, str]:
        """Mapping from each run metadata column present in the export to its CSV header."""
        mapping = {
            "run_id": self.id_column,
            "run_time": self.time_column,
            "pass_fail": self.outcome_column,
        }
        return {column: header for column, header in mapping.items() if header}


DEFAULT_EXPORT_FORMAT = ExportFormat()


def read_export(
    spark: SparkSession,
    path: str,
    fmt: ExportFormat = DEFAULT_EXPORT_FORMAT,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a file or directory as raw runs: `run_id`, `run_time`, the remaining columns and `pass_fail`.

    Unparseable timestamps become null, and lines with too many fields are dropped. Mismatched headers across files
    raise an error. Passing the `schema` from `write_export`, `infer_schema` or `infer_string_schema` avoids an extra
    scan of the files.

    Generated ids are nondeterministic, so write the runs to storage before relying on them.
    """
    return drop_overlong_records(read_records(spark, path, fmt, schema))


def drop_overlong_records(df: DataFrame) -> DataFrame:
    """Drop rows that `read_records` flagged as having too many fields, since their values may be misaligned."""
    if OVERLONG_LINE not in df.columns:
        return df
    return df.filter(F.col(OVERLONG_LINE).isNull()).drop(OVERLONG_LINE)


def read_records(
    spark: SparkSession,
    path: str,
    fmt: ExportFormat = DEFAULT_EXPORT_FORMAT,
    schema: StructType | None = None,
) -> DataFrame:
    """Read an export like `read_export`, but keep all rows and include the `OVERLONG_LINE` column."""
    schema = schema or infer_schema(spark, path, fmt)
    data_columns = [name for name in schema.names if name not in fmt.headers.values()]
    if conflicts := set(data_columns) & {*RUN_COLUMNS, OVERLONG_LINE}:
        raise ValueError(
            f"the export's columns {sorted(conflicts)} have reserved names; declare them in ExportFormat"
        )
    pattern = fmt.time_pattern or infer_time_pattern(spark, path, fmt)
    return (
        _parse_csv_records(spark, path, fmt, schema)
        .selectExpr(
            f"{quoted(fmt.id_column) if fmt.id_column else 'monotonically_increasing_id()'} AS run_id",
            f"{quoted(fmt.time_column)} AS run_time",
            *map(quoted, data_columns),
            f"{quoted(fmt.outcome_column)} AS pass_fail",
            OVERLONG_LINE,
        )
        .withColumn("run_time", to_timestamp_ntz(F.trim("run_time"), pattern))
    )


def infer_time_pattern(
    spark: SparkSession, path: str, fmt: ExportFormat = DEFAULT_EXPORT_FORMAT
) -> str | None:
    """Return the pattern in `COMMON_TIME_PATTERNS` that parses the most timestamps. Ties prefer month-first."""
    time_col = F.trim(quoted(fmt.time_column))
    counts = _read_as_strings(spark, path, fmt).agg(
        *(
            F.count(to_timestamp_ntz(time_col, candidate))
            for candidate in COMMON_TIME_PATTERNS
        )
    )
    counts = counts.first()
    pattern, *ties = (
        candidate
        for candidate, count in zip(COMMON_TIME_PATTERNS, counts)
        if count == max(counts)
    )
    if ties and max(counts):
        log.warning(
            "The times in %s are read as %s, but would also fit %s",
            path,
            pattern,
            ties[0],
        )
    return pattern


def infer_schema(
    spark: SparkSession, path: str, fmt: ExportFormat = DEFAULT_EXPORT_FORMAT
) -> StructType:
    """Infer column types from all rows: double if every value is numeric or missing, otherwise string.

    Spark's built-in inference supports only one null token, so a sensor that is empty or has an `NA` would be a string.
    """
    raw_df = drop_overlong_records(
        _parse_csv_records(spark, path, fmt, _read_as_strings(spark, path, fmt).schema)
    )
    columns = raw_df.columns
    cells_df = raw_df.selectExpr(
        f"posexplode_outer(array({', '.join(map(quoted, columns))})) AS (position, field)"
    )
    field = F.trim("field")
    non_numeric_df = (
        cells_df.filter(~(is_missing_token(field) | is_number(field)))
        .select("position")
        .distinct()
    )
    return _build_file_schema(
        columns, {columns[row.position] for row in non_numeric_df.collect()}, fmt
    )


def infer_string_schema(
    spark: SparkSession, path: str, fmt: ExportFormat = DEFAULT_EXPORT_FORMAT
) -> StructType:
    """Build a schema from the header alone, typing all non-metadata columns as strings."""
    columns = _read_as_strings(spark, path, fmt).columns
    return _build_file_schema(columns, set(columns), fmt)


def is_missing_token(field: Column) -> Column:
    """Return whether a trimmed CSV field represents a missing value."""
    return is_missing(field) | field.isin(*OTHER_MISSING_TOKENS)


def write_export(
    raw_df: DataFrame, path: str, fmt: ExportFormat = DEFAULT_EXPORT_FORMAT
) -> StructType:
    """Write raw runs as CSV files in a new directory and return the schema for reading them back."""
    export_df = (raw_df if fmt.id_column else raw_df.drop("run_id")).withColumnsRenamed(
        fmt.headers
    )
    time_pattern = fmt.time_pattern or "yyyy-MM-dd HH:mm:ss.SSSSSS"
    export_df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat=time_pattern, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)
    string_columns = {
        field.name
        for field in export_df.schema
        if not isinstance(field.dataType, NumericType)
    }
    return _build_file_schema(export_df.columns, string_columns, fmt)


def _create_csv_reader(spark: SparkSession, fmt: ExportFormat) -> DataFrameReader:
    return spark.read.options(**_CSV_OPTIONS, multiLine=fmt.multiline)


def _parse_csv_records(
    spark: SparkSession, path: str, fmt: ExportFormat, schema: StructType
) -> DataFrame:
    """Read the CSV columns plus `OVERLONG_LINE`. Column pruning is disabled so the parser detects extra fields."""
    options = {
        "enforceSchema": False,
        "columnPruning": False,
        "columnNameOfCorruptRecord": OVERLONG_LINE,
    }
    read_schema = StructType([*schema, StructField(OVERLONG_LINE, StringType())])
    df = _create_csv_reader(spark, fmt).options(**options).schema(read_schema).csv(path)
    # Spark also populates the corrupt record column for lines with too few fields or an unparseable number.
    field_count = F.size(
        F.split(F.regexp_replace(OVERLONG_LINE, _QUOTED_FIELD_PATTERN, ""), ",")
    )
    return df.withColumn(
        OVERLONG_LINE, F.when(field_count > len(schema), F.col(OVERLONG_LINE))
    )


def _read_as_strings(spark: SparkSession, path: str, fmt: ExportFormat) -> DataFrame:
    df = _create_csv_reader(spark, fmt).csv(path)
    if missing_columns := [
        header for header in fmt.headers.values() if header not in df.columns
    ]:
        raise ValueError(f"the export at {path} lacks the columns {missing_columns}")
    return df


def _build_file_schema(
    columns: list[str], string_columns: set[str], fmt: ExportFormat
) -> StructType:
    types = dict.fromkeys(string_columns, StringType())
    types |= {
        fmt.id_column: LongType(),
        fmt.time_column: StringType(),
        fmt.outcome_column: DoubleType(),
    }
    return StructType(
        [StructField(name, types.get(name, DoubleType())) for name in columns]
    )
