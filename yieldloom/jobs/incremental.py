"""Incrementally update the fact table, producing the same result as a full load.

A late-arriving run affects more than its own row: it can become an interpolation endpoint for stored readings,
and it shifts subsequent rolling windows. Each batch therefore recomputes every period it could affect and
rewrites only the partitions that changed. Corrections and withdrawals are propagated the same way.
"""

import logging
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.config import DEFAULTS, Settings
from yieldloom.functions.readings import nan_to_null_sql
from yieldloom.jobs.upsert import PRECEDENCE_COLUMNS
from yieldloom.operators.fill import FILLED_SLOTS
from yieldloom.operators.joins import get_latest_per_key
from yieldloom.operators.rolling import feature_columns
from yieldloom.operators.transform import (
    interpolate_and_add_features,
    recode_feed,
    split_valid_and_rejected,
)
from yieldloom.schema import RUN_ORDER, get_sensor_columns
from yieldloom.session import run_concurrently, create_small_dataframe
from yieldloom.sources.scratch import stage
from yieldloom.sources.versioned import VERSION_COLUMN, VersionedTable

log = logging.getLogger(__name__)

# A reading or feature is reported as revised only if its absolute difference exceeds this tolerance.
CHANGE_TOLERANCE = 1e-6

_COVERAGE_SCHEMA = "period string, runs long, known array<string>"


@dataclass(frozen=True)
class Coverage:
    """Statistics for one period: its run count and the sensors with at least one non-missing reading."""

    runs: int = 0
    known: frozenset[str] = frozenset()

    def __add__(self, other: "Coverage") -> "Coverage":
        return Coverage(self.runs + other.runs, self.known | other.known)


def get_required_periods(
    period: str, coverage: Mapping[str, Coverage], lookback: int
) -> set[str]:
    """Return the periods whose raw readings are needed to compute the imputed values and features of `period`.

    These are the period itself, the periods containing the preceding `lookback` runs and, on each side of that
    range, the nearest period with a non-missing reading for each sensor.
    """
    earlier = sorted((other for other in coverage if other < period), reverse=True)
    later = sorted(other for other in coverage if other > period)
    required = {period}
    while earlier and lookback > 0:
        lookback -= coverage[earlier[0]].runs
        required.add(earlier.pop(0))
    for neighbours in (earlier, later):
        seen_sensors: set[str] = set()
        for other in neighbours:
            if not coverage[other].known <= seen_sensors:
                seen_sensors |= coverage[other].known
                required.add(other)
    return required


def plan_refresh(
    before: Mapping[str, Coverage],
    after: Mapping[str, Coverage],
    modified: set[str],
    lookback: int,
    unchanged_through: str = "",
) -> tuple[set[str], set[str]]:
    """Return the periods that changes in the `modified` periods could affect, and the stored periods they depend on.

    Periods up to and including `unchanged_through` are known to be unaffected.
    """
    dependencies = {
        period: get_required_periods(period, after, lookback) for period in after
    }
    affected = {
        period for period, required in dependencies.items() if required & modified
    }
    affected |= {
        period
        for period in before.keys() & after.keys()
        if get_required_periods(period, before, lookback) & modified
    }
    affected = {period for period in affected if period > unchanged_through}
    return (
        affected,
        set().union(*(dependencies[period] for period in affected)) & before.keys(),
    )


def diff_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows `inserted`, `deleted` or `revised` between two fact table versions, with their new values."""
    old, new = before.alias("old"), after.alias("new")
    value_columns = [column for column in after.columns if column not in RUN_ORDER]
    change_conditions = (
        f"coalesce(abs(new.{name} - old.{name}) > {CHANGE_TOLERANCE}D, NOT new.{name} <=> old.{name})"
        for name in value_columns
    )
    change_type = f"""CASE WHEN old.run_time IS NULL THEN 'inserted'
                           WHEN new.run_time IS NULL THEN 'deleted'
                           WHEN new.run_time <> old.run_time OR {" OR ".join(change_conditions)} THEN 'revised' END"""
    compared = old.join(new, "run_id", "full").withColumn(
        "change_type", F.expr(change_type)
    )
    changed = compared.filter(F.col("change_type").isNotNull())
    return changed.select(
        "run_id",
        "change_type",
        *(f"new.{name}" for name in ("run_time", *value_columns)),
    )


class IncrementalFactTable:
    """A fact table partitioned by period and loaded from the raw feed in numbered batches.

    Args:
        spark: The Spark session.
        root: The table's root directory.
        period_days: Days per partition. A partition is the smallest unit rewritten for a late-arriving run. This
            value must not change once the table is created.
        settings: Outcome codes and feature rules.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period_days: int = 7,
        settings: Settings = DEFAULTS,
    ):
        self._spark = spark
        self._settings = settings
        run_date = F.col("run_time").cast("date")
        self._period = F.date_sub(
            run_date, F.pmod(F.unix_date(run_date), F.lit(period_days))
        ).cast("string")
        self._facts = VersionedTable(spark, f"{root}/fact_process_readings")
        self._coverage, self._quarantine, self._applied, self._changes = (
            VersionedTable(spark, f"{root}/{name}", committed_by=self._facts)
            for name in ("coverage", "quarantine", "applied_updates", "changes")
        )

    def read(self) -> DataFrame:
        """Return the current fact table."""
        return self._stored(self._stored_coverage().keys()).drop(FILLED_SLOTS)

    def quarantined(self) -> DataFrame:
        """Return the runs quarantined for a missing timestamp, with their source `batch`."""
        return self._quarantine.read().withColumnRenamed(VERSION_COLUMN, "batch")

    def load_by_arrival_quarter(self, feed: DataFrame) -> None:
        """Load one batch per `arrived_at` quarter, oldest first. Raise if an already loaded quarter has new runs."""
        batched_feed = feed.withColumn(
            "batch", F.expr("year(date(arrived_at)) * 10 + quarter(date(arrived_at))")
        )
        loaded = self._facts.versions()
        if loaded:
            existing_ids = (
                self.read().select("run_id").union(self.quarantined().select("run_id"))
            )
            if (
                late_count := batched_feed.filter(F.col("batch").isin(loaded))
                .join(existing_ids, "run_id", "left_anti")
                .count()
            ):
                raise ValueError(
                    f"{late_count} new runs arrived in quarters that are loaded; add them with load_batch"
                )
        # Partition the feed once up front so that each batch scans only its own runs.
        batches = stage(
            batched_feed.filter(~F.col("batch").isin(loaded)),
            "arrivals",
            partition_by="batch",
        )
        for (batch_id,) in sorted(batches.select("batch").distinct().collect()):
            self.load_batch(
                batch_id, batches.filter(F.col("batch") == batch_id).drop("batch")
            )
        if not self._facts.versions():
            self.load_batch(0, feed.limit(0))

    def load_batch(self, batch_id: int, feed: DataFrame) -> list[str]:
        """Load a batch of new runs and return the start dates of the periods written. Skip already loaded batch IDs.

        All writes are committed atomically. An interrupted batch can be retried, even with different runs.
        """
        return self._apply(batch_id, feed) if self._is_due(batch_id) else []

    def correct(self, batch_id: int, updates: DataFrame) -> DataFrame:
        """Apply the latest update for each run, skipping stale updates, and return the stored `diff_facts` output.

        Updates must include all run columns, `withdrawn` and `PRECEDENCE_COLUMNS`. The table must already exist.
        """
        if self._is_due(batch_id):
            latest_updates = get_latest_per_key(updates, ["run_id"], PRECEDENCE_COLUMNS)
            if self._applied.versions():
                applied = self._applied.read().select(
                    F.col("run_id").alias("run"),
                    F.struct(*PRECEDENCE_COLUMNS).alias("was"),
                )
                is_stale = (F.col("run") == F.col("run_id")) & (
                    F.col("was") >= F.struct(*PRECEDENCE_COLUMNS)
                )
                latest_updates = latest_updates.join(applied, is_stale, "left_anti")
            latest_updates = stage(latest_updates, "winning-updates")
            self._apply(
                batch_id,
                latest_updates.filter("NOT withdrawn").drop(
                    "withdrawn", *PRECEDENCE_COLUMNS
                ),
                latest_updates,
            )
        return self._changes.read_one(batch_id)

    def _is_due(self, batch_id: int) -> bool:
        loaded = self._facts.versions()
        if loaded and batch_id < loaded[-1] and batch_id not in loaded:
            raise ValueError(
                f"batch {batch_id} is older than batch {loaded[-1]}, which is loaded already"
            )
        return batch_id not in loaded

    def _apply(
        self, batch_id: int, feed: DataFrame, updates: DataFrame | None = None
    ) -> list[str]:
        """Remove stored runs that match `updates`, insert the runs in `feed`, and commit the changed periods."""
        attempt = str(uuid.uuid4())
        before = self._stored_coverage()
        valid, rejected = split_valid_and_rejected(feed)
        runs = recode_feed(valid, settings=self._settings)
        added, (removal_periods, remaining), _ = run_concurrently(
            self._spark,
            [
                lambda: self._measure(runs),
                lambda: self._coverage_without(before, updates),
                lambda: self._quarantine.write(batch_id, rejected, attempt=attempt),
            ],
        )
        after = {
            period: remaining.get(period, Coverage()) + added.get(period, Coverage())
            for period in remaining | added
        }
        modified = removal_periods | added.keys()
        affected_periods, input_periods = plan_refresh(
            before,
            after,
            modified,
            self._settings.lookback,
            self._settled(before, modified),
        )
        rows = [
            (period, stats.runs, sorted(stats.known)) for period, stats in after.items()
        ]
        coverage = create_small_dataframe(self._spark, rows, _COVERAGE_SCHEMA).coalesce(
            1
        )
        recomputed, _ = run_concurrently(
            self._spark,
            [
                lambda: self._recompute(runs, input_periods, updates, affected_periods),
                lambda: self._coverage.write(batch_id, coverage, attempt=attempt),
            ],
        )
        # Periods with new runs always change. Scan twice only if other periods are affected or a change feed is needed.
        revised_periods = affected_periods
        if updates is not None or affected_periods != added.keys():
            recomputed = stage(recomputed, "revised", partition_by="period")
            revised_periods = {
                row.period
                for row in recomputed.filter("changed")
                .select("period")
                .distinct()
                .collect()
            }
        changed_periods = sorted(revised_periods | removal_periods & after.keys())
        rows_to_write = recomputed.filter(F.col("period").isin(changed_periods))
        if updates is not None:
            self._record_changes(
                batch_id,
                attempt,
                rows_to_write,
                (revised_periods | removal_periods) & before.keys(),
                updates,
            )
        # Write an empty batch unpartitioned so that it still records the table schema.
        sorted_rows = rows_to_write.drop("changed").sortWithinPartitions(
            "period", *RUN_ORDER
        )
        self._facts.write(
            batch_id, sorted_rows, "period" if changed_periods else None, attempt
        )
        log.info(
            "Batch %d wrote %d of %d periods",
            batch_id,
            len(changed_periods),
            len(after),
        )
        return changed_periods

    def _settled(self, stored_periods: Collection[str], modified: set[str]) -> str:
        """Return the last stored period before all `modified` ones if its final run has no missing readings, else "".

        Interpolation never crosses a complete run and features only look back, so rows up to that run cannot change.
        """
        first_modified = min(modified, default="")
        period = max(
            (other for other in stored_periods if other < first_modified), default=""
        )
        if not period:
            return ""
        missing_counts = self._stored([period]).select(
            *RUN_ORDER, F.size(FILLED_SLOTS).alias("missing")
        )
        return (
            ""
            if missing_counts.orderBy(missing_counts.columns, ascending=False)
            .first()
            .missing
            else period
        )

    def _record_changes(
        self,
        batch_id: int,
        attempt: str,
        facts: DataFrame,
        periods: set[str],
        updates: DataFrame,
    ) -> None:
        """Write the change feed and the applied updates. Only rows that may have changed are compared."""
        after = facts.filter("changed").drop("changed", "period", FILLED_SLOTS)
        affected_ids = after.select("run_id").union(updates.select("run_id"))
        before = self._stored(periods).join(affected_ids, "run_id", "left_semi")
        self._changes.write(batch_id, diff_facts(before, after), attempt=attempt)
        self._applied.write(
            batch_id, updates.select("run_id", *PRECEDENCE_COLUMNS), attempt=attempt
        )

    def _stored(self, periods: Collection[str]) -> DataFrame:
        if not periods:
            return self._facts.latest().drop("period").limit(0)
        return self._facts.latest_partitions("period", periods)

    def _stored_coverage(self) -> dict[str, Coverage]:
        return _coverage_by_period(
            self._coverage.latest().collect() if self._facts.versions() else []
        )

    def _measure(self, runs: DataFrame) -> dict[str, Coverage]:
        known_sensors_sql = ", ".join(
            f"if(count({nan_to_null_sql(sensor)}) > 0, '{sensor}', NULL)"
            for sensor in get_sensor_columns(runs)
        )
        period_stats = runs.groupBy(self._period).agg(
            F.count("*"), F.expr(f"array_compact(array({known_sensors_sql}))")
        )
        return _coverage_by_period(period_stats.collect())

    def _coverage_without(
        self, coverage: dict[str, Coverage], updates: DataFrame | None
    ) -> tuple[set[str], dict[str, Coverage]]:
        """Return the stored periods containing updated runs, and the table's coverage excluding those runs."""
        if updates is None:
            return set(), coverage
        matched_periods = (
            self._stored(coverage)
            .join(updates, "run_id", "left_semi")
            .select(self._period)
            .distinct()
        )
        removal_periods = {period for (period,) in matched_periods.collect()}
        remaining = self._measure(
            _revert_imputation(self._stored(removal_periods)).join(
                updates, "run_id", "left_anti"
            )
        )
        return (
            removal_periods,
            {period: coverage[period] for period in coverage.keys() - removal_periods}
            | remaining,
        )

    def _recompute(
        self,
        new_runs: DataFrame,
        input_periods: set[str],
        updates: DataFrame | None,
        affected_periods: set[str],
    ) -> DataFrame:
        """Recompute `affected_periods` from the new runs and the stored `input_periods`, flagging `changed` rows."""
        row_hash = self._fingerprint(get_sensor_columns(new_runs))
        runs = new_runs.withColumn("stored_as", F.lit(None).cast("long"))
        if input_periods:
            stored = _revert_imputation(
                self._stored(input_periods).withColumn("stored_as", row_hash)
            ).select(*runs.columns)
            runs = runs.union(
                stored
                if updates is None
                else stage(stored.join(updates, "run_id", "left_anti"), "kept")
            )
        facts = interpolate_and_add_features(
            runs, settings=replace(self._settings, record_fills=True)
        )
        metadata_columns = {
            "changed": ~row_hash.eqNullSafe(F.col("stored_as")),
            "period": self._period,
        }
        return (
            facts.withColumns(metadata_columns)
            .drop("stored_as")
            .filter(F.col("period").isin(sorted(affected_periods)))
        )

    def _fingerprint(self, sensors: Sequence[str]) -> Column:
        """Return a 64-bit hash of a row's sensor and feature columns for change detection."""
        return F.xxhash64(
            *sensors,
            *feature_columns(
                sensors[: self._settings.n_feature_sensors], self._settings
            ),
        )


def _revert_imputation(facts: DataFrame) -> DataFrame:
    """Reset the imputed readings in stored rows to null."""
    raw_columns = {
        sensor: F.expr(f"if(array_contains({FILLED_SLOTS}, {slot}), NULL, {sensor})")
        for slot, sensor in enumerate(get_sensor_columns(facts))
    }
    return facts.withColumns(raw_columns)


def _coverage_by_period(rows: Iterable[Sequence]) -> dict[str, Coverage]:
    return {
        period: Coverage(run_count, frozenset(known_sensors))
        for period, run_count, known_sensors in rows
    }
