"""Versioned, idempotent Parquet output for incremental jobs that may be interrupted at any time."""

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from yieldloom.session import rows_per_task
from yieldloom.sources import files

VERSION_COLUMN = "version"

_SUCCESS_MARKER_PATTERN = re.compile(
    rf"(?P<folder>.*/{VERSION_COLUMN}=(?P<version>\d+)/attempt=(?P<attempt>[^/]+))/_SUCCESS"
)
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_LAYOUT_SUFFIX = ".layout.json"


@dataclass(frozen=True)
class VersionedTable:
    """A table with one directory per batch, `<path>/version=<n>/attempt=<id>`, committed by Spark's `_SUCCESS` file.

    An interrupted attempt is invisible to readers, and its retry writes to a new directory. Replaying a committed
    batch is a no-op. The table is append-only, so a batch can safely read earlier versions. Only a single writer
    is supported.

    To commit several tables atomically, point `committed_by` on all but one at the remaining table. The dependent
    tables are written first, with the same `attempt`, and become visible only once that table commits the same attempt.
    """

    spark: SparkSession
    path: str
    committed_by: "VersionedTable | None" = None

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted(self._folders())

    def write(
        self,
        version: int,
        df: DataFrame,
        partition_by: str | None = None,
        attempt: str = "",
    ) -> bool:
        """Write a batch unless its version is already committed. Return whether it was written."""
        if self._folders(str(version)):
            return False
        df.write.options(**_WRITE_OPTIONS).parquet(
            self._new_folder(version, attempt), partitionBy=partition_by
        )
        return True

    def write_bucketed(self, version: int, df: DataFrame, key: str) -> None:
        """Like `write`, but bucket and sort by `key` so `read_bucketed` output joins on it without a shuffle."""
        if self._folders(str(version)):
            return
        path = self._new_folder(version)
        num_buckets = max(
            df.count() // rows_per_task(self.spark) + 1,
            self.spark.sparkContext.defaultParallelism,
        )
        files.write_text(
            self.spark,
            f"{path}{_LAYOUT_SUFFIX}",
            json.dumps([df.schema.toDDL(), key, num_buckets]),
        )
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        with self._catalog_name() as table_name:
            writer.options(**_WRITE_OPTIONS, path=path).saveAsTable(
                table_name, "parquet"
            )

    def read_bucketed(self, version: int) -> DataFrame:
        """Read a version written by `write_bucketed`, exposing its bucketing to the query planner."""
        if not (path := self._folders(str(version)).get(version)):
            raise FileNotFoundError(f"{self.path} holds no finished version {version}")
        schema_ddl, key, num_buckets = json.loads(
            files.read_text(self.spark, f"{path}{_LAYOUT_SUFFIX}")
        )
        bucket_spec = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
        )
        with self._catalog_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_spec} LOCATION {path!r}"
            )
            return self.spark.table(table_name)

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the given committed versions (all by default), including the `version` column."""
        paths = self._folders()
        return self._read(
            [paths[version] for version in (paths if versions is None else versions)]
        )

    def read_one(self, version: int) -> DataFrame:
        """Read a single committed version without listing the others."""
        return self._read(list(self._folders(str(version)).values())).drop(
            VERSION_COLUMN
        )

    def latest(self) -> DataFrame:
        """Read the latest version, for tables where each version is a full snapshot."""
        return self.read(self.versions()[-1:]).drop(VERSION_COLUMN)

    def latest_partitions(
        self, column: str, values: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the latest version of each partition, for tables where versions contain only changed partitions."""
        version_by_path = {path: version for version, path in self._folders().items()}
        partitions = (
            path.rsplit("/", 1)
            for path in files.glob_paths(self.spark, f"{self.path}/*/*/{column}=*")
        )
        committed = sorted(
            (version_by_path[path], name, path)
            for path, name in partitions
            if path in version_by_path
        )
        latest_paths = {name: f"{path}/{name}" for _, name, path in committed}
        if not latest_paths:
            return self.latest().drop(column)
        selected = (
            latest_paths.keys()
            if values is None
            else latest_paths.keys() & {f"{column}={value}" for value in values}
        )
        return self._read([latest_paths[name] for name in sorted(selected)]).drop(
            VERSION_COLUMN, column
        )

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(
                f"{self.path} holds no finished batch with such rows"
            )
        return (
            self.spark.read.option("basePath", self.path)
            .parquet(*paths)
            .drop("attempt")
        )

    def _new_folder(self, version: int, attempt: str = "") -> str:
        return (
            f"{self.path}/{VERSION_COLUMN}={version}/attempt={attempt or uuid.uuid4()}"
        )

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary external table name, as bucketing needs the catalog. The drop on exit keeps the files."""
        table_name = f"yieldloom_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _finished(self, version_pattern: str) -> dict[tuple[int, str], str]:
        markers = files.glob_paths(
            self.spark,
            f"{self.path}/{VERSION_COLUMN}={version_pattern}/attempt=*/_SUCCESS",
        )
        matches = filter(None, map(_SUCCESS_MARKER_PATTERN.fullmatch, markers))
        return {
            (int(match["version"]), match["attempt"]): match["folder"]
            for match in matches
        }

    def _folders(self, version_pattern: str = "*") -> dict[int, str]:
        """Map each committed version to its directory."""
        completed = self._finished(version_pattern)
        committed = (
            self.committed_by._finished(version_pattern)
            if self.committed_by
            else completed
        )
        return {
            version: path
            for (version, attempt), path in completed.items()
            if (version, attempt) in committed
        }
