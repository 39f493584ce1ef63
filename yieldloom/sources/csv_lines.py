"""Parse dirty CSV deliveries: many files, each with its own header and possibly malformed lines.

Spark's CSV reader applies one header to all files and does not report why it rejected a line. These files are
therefore read as text, one row per line (`line_id`, `file_name`, `line_text`), and each line is joined to its
file's header. Lines are never partitioned by file, so a very large file is still distributed across tasks.

Fields are comma-delimited and unquoted, and surrounding spaces are trimmed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yieldloom.config import DEFAULTS, Settings
from yieldloom.functions.fields import (
    FIXED_TIME_PATTERNS,
    is_missing,
    is_number,
    to_number,
    to_timestamp_ntz,
)
from yieldloom.functions.readings import passed
from yieldloom.operators.joins import join_lookup
from yieldloom.session import repartition_small_input
from yieldloom.sources.csv_export import DEFAULT_EXPORT_FORMAT, ExportFormat
from yieldloom.sources.scratch import checkpoint, stage

# Possible statuses of a non-header line. The first matching status applies.
REJECTED_LINE_TYPES = ("blank_line", "overlong_line", "bad_time_line")
ACCEPTED_LINE_TYPES = ("short_run", "whole_run")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as lines, with a unique `line_id` ordered by file name and then position in the file."""
    split_keys = ["file_name", "split_start"]
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_id"),
        F.col("value").alias("line_text"),
    )
    # Read ids are consecutive within a split, but Spark assigns splits to tasks in arbitrary order.
    lines_df = stage(lines_df, "csv-lines")
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.max("read_id").alias("last_id"), F.count("*").alias("lines")
    )
    # The unpartitioned window has only one row per split, and Spark already holds that list in memory to plan the scan.
    running_count = F.sum("lines").over(Window.orderBy(*split_keys))
    offsets_df = checkpoint(
        splits_df.select(*split_keys, (running_count - F.col("last_id")).alias("shift"))
    )
    joined_df = join_lookup(lines_df, offsets_df, split_keys)
    return joined_df.select(
        (F.col("read_id") + F.col("shift")).alias("line_id"), "file_name", "line_text"
    )


def get_field_by_name(name: str | Column) -> Column:
    """Return a parsed line's trimmed field by header name, or null if it is missing from the header or the line."""
    return F.trim(F.get("fields", (F.array_position("header", name) - 1).cast("int")))


@dataclass(frozen=True)
class ParsedDelivery:
    """The parsed files of one delivery, as returned by `parse_delivery`.

    Attributes:
        headers: One row per `file_name`, with its `header` as an array of names. If the time pattern was inferred, also
            includes `time_format` (an index into `FIXED_TIME_PATTERNS`) and an `is_ambiguous` flag.
        lines: All non-header lines, with `header`, `fields`, `run_time`, `pass_fail` and `status`.
        export: The export format, which names the time and outcome columns.
    """

    headers: DataFrame
    lines: DataFrame
    export: ExportFormat

    @property
    def runs(self) -> DataFrame:
        """The lines accepted as valid runs."""
        return self.lines.filter(F.col("run_time").isNotNull())

    @property
    def quarantine(self) -> DataFrame:
        """The non-blank rejected lines, with their file name and rejection `reason`."""
        rejected_df = self.lines.filter(
            F.col("run_time").isNull() & (F.col("status") != "blank_line")
        )
        return rejected_df.select(
            "line_id", "file_name", F.col("status").alias("reason"), "line_text"
        )

    @property
    def is_measured(self) -> Column:
        """Whether `column_name` is a measurement column, meaning neither the time nor the outcome."""
        return ~F.col("column_name").isin(
            self.export.time_column, self.export.outcome_column
        )

    def cells(self, *id_columns: str | Column) -> DataFrame:
        """Unpivot to one row per run and header column, with `id_columns`, `column_name` and the trimmed `field`."""
        runs_df = self.runs.select(*id_columns, "header", "fields")
        id_names = runs_df.columns[:-2]
        cells_df = runs_df.select(
            *id_names,
            "fields",
            F.posexplode_outer("header").alias("position", "column_name"),
        )
        field = F.trim(F.get("fields", F.col("position"))).alias("field")
        return cells_df.select(*id_names, "column_name", field)

    def readings(self, settings: Settings = DEFAULTS) -> DataFrame:
        """Return typed readings in long format. Fields that are not decimal numbers become null."""
        cells_df = self.cells(
            "line_id", "file_name", "run_time", passed(settings).alias("passed")
        )
        reading = to_number(F.col("field")).alias("reading")
        measurements_df = cells_df.filter(self.is_measured)
        return measurements_df.select(
            "line_id", "column_name", "file_name", "run_time", reading, "passed"
        )

    def typed_runs(self, settings: Settings = DEFAULTS) -> DataFrame:
        """Return one row per run, with any inferred `time_format` and `readings` as (`column_name`, `reading`)."""
        metadata_columns = (self.export.time_column, self.export.outcome_column)

        def parse_cell(name: Column, field: Column) -> Column:
            return F.struct(
                name.alias("column_name"), to_number(F.trim(field)).alias("reading")
            )

        readings = F.filter(
            F.zip_with("header", "fields", parse_cell),
            lambda cell: ~cell["column_name"].isin(*metadata_columns),
        )
        base_columns = [
            "line_id",
            "file_name",
            *(() if self.export.time_pattern else ["time_format"]),
            "run_time",
        ]
        return self.runs.select(
            *base_columns, passed(settings).alias("passed"), readings.alias("readings")
        )

    def audit(self) -> DataFrame:
        """Summarize each file: header field count, line counts by status, and the time range of its runs."""
        counts = {
            f"{status}s": F.count_if(F.col("status") == status)
            for status in REJECTED_LINE_TYPES + ACCEPTED_LINE_TYPES
        }
        file_stats_df = self.lines.groupBy("file_name").agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min("run_time").alias("first_time"),
            F.max("run_time").alias("last_time"),
        )
        header_sizes_df = self.headers.select(
            "file_name", F.size("header").alias("header_fields")
        )
        return header_sizes_df.join(file_stats_df, "file_name", "left").fillna(
            0, list(counts)
        )

    def column_types(self) -> DataFrame:
        """Profile each measurement column: file count, missing/numeric/text field counts, and inferred type."""
        field = F.col("field")
        field_counts_df = (
            self.cells()
            .groupBy("column_name")
            .agg(
                F.count_if(is_missing(field)).alias("missing_fields"),
                F.count_if(is_number(field)).alias("numeric_fields"),
                F.count("*").alias("fields"),
            )
        )
        header_columns_df = self.headers.select(
            F.explode("header").alias("column_name")
        ).filter(self.is_measured)
        file_counts_df = header_columns_df.groupBy("column_name").agg(
            F.count("*").alias("files")
        )
        profile_df = file_counts_df.join(field_counts_df, "column_name", "left").fillna(
            0
        )
        text_fields = (
            F.col("fields") - F.col("missing_fields") - F.col("numeric_fields")
        )
        inferred_type = F.when(text_fields > 0, "string").otherwise("double")
        return profile_df.withColumns(
            {"text_fields": text_fields, "inferred_type": inferred_type}
        ).drop("fields")


def parse_delivery(
    lines_df: DataFrame, fmt: ExportFormat = DEFAULT_EXPORT_FORMAT
) -> ParsedDelivery:
    """Parse each line using its file's header, which is the line with the lowest id in that file.

    Lines with more fields than the header or no valid timestamp are rejected. Short lines are accepted with their
    trailing fields missing. Unless `fmt` declares a time pattern, each file uses the entry in `FIXED_TIME_PATTERNS`
    that parses the most timestamps, preferring the first on a tie.
    """
    first_lines_df = lines_df.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        F.min_by("line_text", "line_id").alias("text"),
    )
    header_names = F.transform(F.split("text", ","), lambda name: F.trim(name))
    headers_df = checkpoint(
        first_lines_df.select("file_name", "header_id", header_names.alias("header"))
    )

    field_count_diff = F.size("fields") - F.size("header")
    time_field = get_field_by_name(fmt.time_column)
    if fmt.time_pattern:
        run_time = to_timestamp_ntz(time_field, fmt.time_pattern)
    else:
        candidates = [
            to_timestamp_ntz(time_field, pattern) for pattern in FIXED_TIME_PATTERNS
        ]
        formats_df = _infer_time_formats(
            _split_lines(lines_df, headers_df).filter(field_count_diff <= 0), candidates
        )
        headers_df = checkpoint(headers_df.join(formats_df, "file_name", "left"))
        run_time = F.coalesce(
            *(
                F.when(F.col("time_format") == i, candidate)
                for i, candidate in enumerate(candidates)
            )
        )

    status = (
        F.when(F.trim("line_text") == "", "blank_line")
        .when(field_count_diff > 0, "overlong_line")
        .when(F.col("run_time").isNull(), "bad_time_line")
        .when(field_count_diff < 0, "short_run")
        .otherwise("whole_run")
    )
    parsed_df = (
        _split_lines(lines_df, headers_df)
        .withColumn("run_time", F.when(field_count_diff <= 0, run_time))
        .withColumn("pass_fail", to_number(get_field_by_name(fmt.outcome_column)))
        .withColumn("status", status)
    )
    return ParsedDelivery(headers_df, parsed_df, fmt)


def _split_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    body_df = join_lookup(
        repartition_small_input(lines_df), headers_df, ["file_name"]
    ).filter(F.col("line_id") != F.col("header_id"))
    # Wrap the split in a generator so it is evaluated once. A plain column would be inlined into every filter.
    return body_df.withColumn("fields", F.explode(F.array(F.split("line_text", ","))))


def _infer_time_formats(lines_df: DataFrame, candidates: Sequence[Column]) -> DataFrame:
    counts_df = lines_df.groupBy("file_name").agg(
        F.array(*map(F.count, candidates)).alias("counts")
    )
    max_count = F.array_max("counts")
    return counts_df.select(
        "file_name",
        (F.array_position("counts", max_count) - 1).cast("int").alias("time_format"),
        (
            (max_count > 0)
            & (F.size(F.filter("counts", lambda count: count == max_count)) > 1)
        ).alias("is_ambiguous"),
    )
