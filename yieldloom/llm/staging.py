"""Stage intermediate tables in shared cluster storage to truncate lineage and survive executor loss."""

import itertools
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from yieldloom.session import clone_session
from yieldloom.sources import files
from yieldloom.sources.scratch import new_scratch_path

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def with_session_conf(df: DataFrame, settings: dict[str, int]) -> DataFrame:
    """Return the DataFrame bound to a cloned session with `settings` applied."""
    session = clone_session(df.sparkSession)
    view_name = f"yieldloom_{uuid.uuid4().hex}"
    for key, value in settings.items():
        session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def with_small_batches(df: DataFrame) -> DataFrame:
    """Return the DataFrame bound to a cloned session that limits Arrow batches to a few megabytes.

    The JVM and Python hold several copies of each batch in memory, and the default batch is 10,000 documents.
    """
    return with_session_conf(df, {_BATCH_BYTES_KEY: _BATCH_BYTES})


def _write(df: DataFrame, path: str, **options: int) -> DataFrame:
    configured = with_small_batches(df)
    # Delete shuffle files as soon as the write finishes instead of waiting for garbage collection.
    configured.sparkSession.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    configured.write.options(**options).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back. Use this for tables that a returned result depends on."""
    return _write(df, new_scratch_path(df.sparkSession, label))


class ScratchSpace:
    """Context manager that stages temporary tables in a new directory and deletes it on exit."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, label)
        self._numbers = itertools.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, hadoop_path = files.resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)

    def stage(self, df: DataFrame, **options: int) -> DataFrame:
        """Write the DataFrame to a temporary table with the given Spark writer `options` and read it back."""
        return _write(df, f"{self._folder}/{next(self._numbers)}", **options)
