"""File source for the streaming jobs, with support for backfilling from an existing table."""

from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldloom.config import DEFAULTS
from yieldloom.schema import make_sensor_names
from yieldloom.session import clone_session, run_concurrently
from yieldloom.sources import files
from yieldloom.sources.scratch import new_scratch_path
from yieldloom.streaming.job import StreamJob


def build_feed_schema(n_sensors: int = DEFAULTS.n_sensors) -> str:
    """Return the schema of the streaming run feed as a DDL string."""
    sensor_fields = ", ".join(
        f"{sensor} double" for sensor in make_sensor_names(n_sensors)
    )
    return f"run_id long, tool_id long, run_time timestamp_ntz, {sensor_fields}, pass_fail int, arrived_at timestamp_ntz"


def read_feed(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files with the given schema from `input_dir` and its subdirectories.

    The stream uses a cloned session, so a job can change its configuration without affecting other queries.
    """
    options = {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
    return (
        clone_session(spark)
        .readStream.schema(schema)
        .options(recursiveFileLookup=True, **options)
        .parquet(input_dir)
    )


def backfill(df: DataFrame, order_col: str, job: StreamJob, n_chunks: int = 3) -> None:
    """Replay a table through a streaming job, in chunks that cover equal-width ranges of `order_col`.

    The job stops after each chunk and resumes from its checkpoint for the next. This processes chunks strictly
    in order, which a file source does not guarantee for files that arrive together.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "backfill")
    staging_dir = f"{scratch_dir}/pending"
    input_dir = f"{scratch_dir}/inbox"
    # Rows are stored roughly in arrival order, so each range filter skips most of the table's row groups.
    filters = _equal_width_range_filters(df, order_col, n_chunks)
    writes = (
        partial(df.filter(condition).write.parquet, f"{staging_dir}/{i}")
        for i, condition in enumerate(filters)
    )
    run_concurrently(spark, writes)
    for i in range(len(filters)):
        files.rename_path(spark, f"{staging_dir}/{i}", f"{input_dir}/{i}")
        job.catch_up(read_feed(spark, input_dir, df.schema))


def _equal_width_range_filters(
    df: DataFrame, order_col: str, n_ranges: int
) -> list[Column]:
    """Build filters that split a timestamp or integer column into equal-width ranges. The first includes nulls."""
    min_value, max_value = df.agg(F.min(order_col), F.max(order_col)).first()
    if min_value is None or n_ranges == 1:
        return [F.lit(True)]
    split_points = (
        min_value + (max_value - min_value) * i // n_ranges for i in range(1, n_ranges)
    )
    bounds = [
        F.lit(str(value)).cast(df.schema[order_col].dataType) for value in split_points
    ]
    col = F.col(order_col)
    return [
        col.isNull() | (col <= bounds[0]),
        *((col > low) & (col <= high) for low, high in pairwise(bounds)),
        col > bounds[-1],
    ]
