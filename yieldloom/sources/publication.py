"""Atomically replace a set of Parquet tables using immutable snapshots.

Overwriting in place would delete the old tables before the new ones exist, and an interrupted job would
leave a mix of both. Instead, each job run writes a snapshot, `<root>/edition-<n>-<id>/<table>`, and publishes it
by writing a marker file last. Readers use the latest published snapshot, so they see either all of the old tables
or all of the new ones, and in-flight queries keep their files.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from yieldloom.session import run_concurrently
from yieldloom.sources import files
from yieldloom.sources.tables import MonthPartitionedTable, write_table

_SNAPSHOT_NAME_PATTERN = re.compile(r"edition-(?P<number>\d{8})-[0-9a-f]{8}")
_PUBLISHED_MARKER = "_PUBLISHED"


class PublicationError(RuntimeError):
    """Raised when a directory has no published snapshot or contains another job's output."""


@dataclass(frozen=True)
class Snapshot:
    """The tables written by one job run, each in a subdirectory named after the table."""

    spark: SparkSession
    folder: str

    @property
    def table_names(self) -> set[str]:
        """The names of the tables written so far."""
        return set(files.list_directory(self.spark, self.folder)) - {_PUBLISHED_MARKER}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write an unpartitioned table and return a DataFrame that reads it back."""
        return write_table(df, f"{self.folder}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read an unpartitioned table."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def monthly(self, name: str) -> MonthPartitionedTable:
        """Return a handle to a table of runs partitioned by month."""
        return MonthPartitionedTable(self.spark, f"{self.folder}/{name}")


@dataclass(frozen=True)
class Publication:
    """A job's output directory, whose tables are replaced atomically on each job run."""

    spark: SparkSession
    root: str
    _own_folders: list[str] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    # Tables that a new snapshot may omit even if the previous one included them.
    optional_tables: ClassVar[frozenset[str]] = frozenset()

    @contextmanager
    def new_edition(self) -> Iterator[Snapshot]:
        """Yield an empty snapshot and publish it if the `with` block exits without an error."""
        version = 1 + max(
            (
                int(_SNAPSHOT_NAME_PATTERN.fullmatch(name)["number"])
                for name in self._edition_names()
            ),
            default=0,
        )
        # The random suffix prevents concurrent job runs from writing to the same directory.
        snapshot = Snapshot(
            self.spark, f"{self.root}/edition-{version:08d}-{uuid.uuid4().hex[:8]}"
        )
        self._own_folders.append(snapshot.folder)
        yield snapshot
        self._refuse_to_drop_tables(snapshot)
        files.write_text(self.spark, f"{snapshot.folder}/{_PUBLISHED_MARKER}", "")

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write the given tables concurrently, publish them as a new snapshot, and return the stored tables."""
        with self.new_edition() as snapshot:
            stored_dfs = run_concurrently(
                self.spark,
                [partial(snapshot.write, *table) for table in tables.items()],
            )
        return dict(zip(tables, stored_dfs, strict=True))

    def current(self) -> Snapshot:
        """Return the latest published snapshot."""
        if snapshot := self._newest_published():
            return snapshot
        raise PublicationError(f"no job has finished writing to {self.root}")

    def superseded(self) -> list[str]:
        """Return the paths of snapshots older than the current one, published or not. Retention may delete these."""
        current_path = self.current().folder
        return [
            path
            for name in self._edition_names()
            if (path := f"{self.root}/{name}") < current_path
        ]

    def retire_own_editions(self) -> None:
        """Delete superseded snapshots created by this instance. Paths found only by listing are never deleted."""
        current_path = self.current().folder
        for path in [path for path in self._own_folders if path < current_path]:
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, path)
            fs.delete(hadoop_path, True)
            self._own_folders.remove(path)

    def _refuse_to_drop_tables(self, snapshot: Snapshot) -> None:
        """Raise if required tables are dropped, so a mistyped root cannot expose another job's tables to retention."""
        previous = self._newest_published()
        if previous and (
            dropped := previous.table_names
            - snapshot.table_names
            - self.optional_tables
        ):
            raise PublicationError(
                f"{self.root} holds another job's tables {sorted(dropped)}; use a different folder"
            )

    def _newest_published(self) -> Snapshot | None:
        for name in reversed(self._edition_names()):
            if files.exists(self.spark, f"{self.root}/{name}/{_PUBLISHED_MARKER}"):
                return Snapshot(self.spark, f"{self.root}/{name}")
        return None

    def _edition_names(self) -> list[str]:
        return sorted(
            filter(
                _SNAPSHOT_NAME_PATTERN.fullmatch,
                files.list_directory(self.spark, self.root),
            )
        )
