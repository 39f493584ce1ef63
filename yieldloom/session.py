"""SparkSession setup for the CLI, and utilities for an active session."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

ROWS_PER_TASK_KEY = "spark.yieldloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000
VALUES_PER_TASK_KEY = "spark.yieldloom.valuesPerTask"
DEFAULT_VALUES_PER_TASK = 4_000_000
BROADCAST_BYTES_KEY = "spark.yieldloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_CONCURRENT_JOBS = 8
MIN_SUMMARY_TASKS = 8192


def build_session(
    app_name: str = "yieldloom", options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master, memory and checkpoint directory come from spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # One transform generates more classes than the default cache size of 100, so each batch would recompile them.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Capturing the Python call site of every column expression makes plan building several times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (options or {}))
        .getOrCreate()
    )


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a new session with an independent copy of the configuration of `spark`."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-level configs cannot be set on a session and do not need to be copied.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task for sorting and windowing an ordered series."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK)))


def get_values_per_task(spark: SparkSession) -> int:
    """Return the target number of values (rows times columns) per task for sorting and windowing an ordered series."""
    return int(spark.conf.get(VALUES_PER_TASK_KEY, str(DEFAULT_VALUES_PER_TASK)))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, for broadcasting a lookup table that grows with the data."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def is_small_file_input(df: DataFrame) -> bool:
    """Return whether the input is only a few small files, so that a scan may not use all cores.

    The split count alone is not enough: a Parquet file yields at most one non-empty split per row group.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        len(df.inputFiles()) * 2 <= parallelism
        and df.rdd.getNumPartitions() <= parallelism
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if `is_small_file_input` is true. Larger inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if is_small_file_input(df) else df


def coalesce_large_input(df: DataFrame) -> DataFrame:
    """Cap the partition count of a very large input, for operations that emit a large summary per task."""
    return df.coalesce(
        max(MIN_SUMMARY_TASKS, 4 * df.sparkSession.sparkContext.defaultParallelism)
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that their small stages overlap."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
