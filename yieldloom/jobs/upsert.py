"""Merge corrections, withdrawals and late-arriving records into the stored raw runs."""

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.config import DEFAULTS, Settings
from yieldloom.functions.readings import all_not_null, passed, replace_nans_with_null
from yieldloom.functions.stats import rounded_percentage
from yieldloom.functions.times import month_start, period_label
from yieldloom.operators.joins import get_latest_per_key
from yieldloom.schema import get_sensor_columns
from yieldloom.sources.scratch import checkpoint, stage
from yieldloom.sources.versioned import VERSION_COLUMN, VersionedTable

log = logging.getLogger(__name__)

# The latest version of a run sorts highest on these columns. The original record has nulls and sorts lowest.
PRECEDENCE_COLUMNS = ("issued_at", "update_id")

MERGES_PER_DIGEST = 32
# Compact once the change log reaches this fraction of the snapshot's rows, which bounds the amortised cost per change.
COMPACTION_RATIO = 0.1


class MergeCounts(NamedTuple):
    """The number of runs inserted, replaced and removed by a merge."""

    inserted: int = 0
    replaced: int = 0
    removed: int = 0


class CorrectableRuns:
    """A merge-on-read table of raw runs, stored as a snapshot plus a change log.

    Corrections are sparse and spread across the full history, so copy-on-write would rewrite nearly every file.
    Instead, a merge writes only the updates that take effect, and these are applied to the snapshot at read
    time. Withdrawn runs are kept as tombstones so that a stale update cannot restore them.

    The snapshot is bucketed and sorted by `run_id`, so it is never shuffled, regardless of the change log's size.

    Every `merges_per_digest` merges, all changes since the snapshot are compacted into a single digest. This
    bounds the number of files each merge opens when processing a stream of small batches.
    """

    def __init__(
        self, spark: SparkSession, root: str, merges_per_digest: int = MERGES_PER_DIGEST
    ):
        self._merges_per_digest = merges_per_digest
        self._snapshots = VersionedTable(spark, f"{root}/snapshots")
        self._digests = VersionedTable(spark, f"{root}/digests")
        self._changes = VersionedTable(spark, f"{root}/changes")

    def initialise(self, runs: DataFrame) -> None:
        """Write `runs` as the initial snapshot, unless the table already exists."""
        metadata_columns = {
            "issued_at": F.lit(None).cast("timestamp_ntz"),
            "update_id": F.lit(None).cast("long"),
            "withdrawn": F.lit(False),
        }
        self._snapshots.write_bucketed(
            0,
            replace_nans_with_null(runs, get_sensor_columns(runs)).withColumns(
                metadata_columns
            ),
            "run_id",
        )

    def read(self) -> DataFrame:
        """Return the current runs, each with its last applied `update_id` (null if never updated)."""
        return (
            self._current().filter(~F.col("withdrawn")).drop("issued_at", "withdrawn")
        )

    def merge(self, updates: DataFrame) -> MergeCounts:
        """Apply the latest update for each run if it is newer than the stored version. The merge is idempotent.

        Updates must include all run columns, `withdrawn` and `PRECEDENCE_COLUMNS`.
        """
        snapshot = self._snapshot()
        candidates = replace_nans_with_null(
            updates, get_sensor_columns(updates)
        ).select(*snapshot.columns)
        # Staging gives Spark the size of the deduplicated updates, so it can broadcast them when they are small.
        latest_updates = stage(
            get_latest_per_key(candidates, ["run_id"], PRECEDENCE_COLUMNS),
            "winning-updates",
        )
        stored = self._stored_versions(
            snapshot, latest_updates.select("run_id")
        ).select(
            "run_id",
            F.struct(*PRECEDENCE_COLUMNS).alias("stored_version"),
            (~F.col("withdrawn")).alias("was_present"),
        )
        is_newer = F.coalesce(
            F.struct(*PRECEDENCE_COLUMNS) > F.col("stored_version"), F.lit(True)
        )
        change_type = (
            F.when(F.col("withdrawn"), F.when(F.col("was_present"), "removed"))
            .when(F.col("was_present"), "replaced")
            .otherwise("inserted")
        )
        changes = checkpoint(
            latest_updates.join(stored, "run_id", "left")
            .filter(is_newer)
            .withColumn("effect", change_type)
        )

        counts_by_type = dict(changes.groupBy("effect").count().collect())
        if counts_by_type:
            self._append(changes.select(*snapshot.columns))
        counts = MergeCounts(
            **{name: count for name, count in counts_by_type.items() if name}
        )
        log.info("Merged updates: %d inserted, %d replaced, %d removed", *counts)
        return counts

    def compact(self) -> None:
        """Compact the change log into a new snapshot so that reads no longer need a join."""
        self._snapshots.write_bucketed(self._last_version(), self._current(), "run_id")

    def compact_if_due(self) -> None:
        """Run `compact` if the change log has reached `COMPACTION_RATIO` of the snapshot's row count."""
        changes = self._changes_since_snapshot()
        if (
            changes is not None
            and changes.count() >= COMPACTION_RATIO * self._snapshot().count()
        ):
            self.compact()

    def _stored_versions(self, snapshot: DataFrame, run_ids: DataFrame) -> DataFrame:
        """Return the current stored version, if any, of each run in `run_ids`.

        The change log takes precedence, so only runs missing from it are looked up in the snapshot. Run IDs increase
        in arrival order, so filtering on their range lets recent corrections skip the row groups of older runs.
        """
        version_columns = ["run_id", *PRECEDENCE_COLUMNS, "withdrawn"]
        logged_versions = []
        if (changes := self._changes_since_snapshot()) is not None:
            logged_versions = [
                get_latest_per_key(
                    changes.select(version_columns).join(
                        run_ids, "run_id", "left_semi"
                    ),
                    ["run_id"],
                    PRECEDENCE_COLUMNS,
                )
            ]
            run_ids = run_ids.join(changes, "run_id", "left_anti")
        pruned_snapshot = snapshot.filter(
            F.col("run_id").between(
                *run_ids.agg(F.min("run_id"), F.max("run_id")).first()
            )
        )
        return reduce(
            DataFrame.union,
            logged_versions,
            pruned_snapshot.select(version_columns).join(
                run_ids, "run_id", "left_semi"
            ),
        )

    def _snapshot(self) -> DataFrame:
        return self._snapshots.read_bucketed(self._snapshot_version())

    def _append(self, changes: DataFrame) -> None:
        version = self._last_version() + 1
        self._changes.write(version, changes)
        if version % self._merges_per_digest == 0:
            self._digests.write(
                version,
                get_latest_per_key(
                    self._changes_since_snapshot(), ["run_id"], PRECEDENCE_COLUMNS
                ),
            )

    def _snapshot_version(self) -> int:
        return max(self._snapshots.versions(), default=0)

    def _last_version(self) -> int:
        return max(self._changes.versions(), default=0)

    def _changes_since_snapshot(self) -> DataFrame | None:
        """Return the union of the latest digest and subsequent changes, or None if the snapshot is up to date."""
        compacted_version, change_dfs = self._snapshot_version(), []
        if (
            digest_version := max(self._digests.versions(), default=0)
        ) > compacted_version:
            compacted_version, change_dfs = digest_version, [
                self._digests.read_one(digest_version)
            ]
        if newer_versions := [
            version
            for version in self._changes.versions()
            if version > compacted_version
        ]:
            change_dfs.append(self._changes.read(newer_versions).drop(VERSION_COLUMN))
        return reduce(DataFrame.unionByName, change_dfs) if change_dfs else None

    def _current(self) -> DataFrame:
        snapshot = self._snapshot()
        changes = self._changes_since_snapshot()
        if changes is None:
            return snapshot
        unchanged = snapshot.join(changes.select("run_id"), "run_id", "left_anti")
        return unchanged.unionByName(
            get_latest_per_key(changes, ["run_id"], PRECEDENCE_COLUMNS)
        )


def preview_monthly_restatement(
    runs: DataFrame, updates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview monthly run counts, failure counts and rounded failure rates before and after merging `updates`."""
    outcome_columns = ["run_time", "pass_fail"]
    versions = updates.select(
        "run_id", *outcome_columns, "withdrawn", *PRECEDENCE_COLUMNS
    )
    latest_updates = stage(
        get_latest_per_key(versions, ["run_id"], PRECEDENCE_COLUMNS), "winning-updates"
    )
    originals = runs.select("run_id", *outcome_columns).join(
        latest_updates.select("run_id", "update_id"), "run_id", "left"
    )
    combined = originals.selectExpr(
        *outcome_columns, "true AS before", "update_id IS NULL AS after"
    ).unionByName(
        latest_updates.filter(~F.col("withdrawn")).selectExpr(
            *outcome_columns, "false AS before", "true AS after"
        )
    )

    counts, rates = [], {}
    for state in ("before", "after"):
        is_failure = F.col(state) & (passed(settings) == 0)
        counts += [
            F.count_if(state).alias(f"runs_{state}"),
            F.count_if(is_failure).alias(f"failures_{state}"),
        ]
        rates[f"failure_rate_pct_{state}"] = rounded_percentage(
            F.col(f"failures_{state}"), F.col(f"runs_{state}")
        )
    monthly_counts = (
        combined.filter(all_not_null("run_time"))
        .groupBy(month_start(F.col("run_time")).alias("month"))
        .agg(*counts)
    )
    return monthly_counts.withColumns({"month": period_label(F.col("month")), **rates})
