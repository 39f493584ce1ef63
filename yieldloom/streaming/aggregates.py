"""Streaming aggregation jobs that handle late and out-of-order runs."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from yieldloom.analysis.failures import outcome_counts
from yieldloom.functions.readings import SLOT, all_not_null, known, passed, slot_name
from yieldloom.functions.stats import rounded_percentage
from yieldloom.operators.gaps import compute_activity_spans, find_gaps
from yieldloom.operators.joins import get_latest_per_key
from yieldloom.operators.selection import profile_sensors, with_sensor_ids
from yieldloom.operators.validate import DUPLICATE_CHECK, NULL_CHECK_PREFIX, SEVERITY
from yieldloom.schema import get_sensor_columns
from yieldloom.sources import files
from yieldloom.sources.scratch import stage
from yieldloom.sources.versioned import VERSION_COLUMN
from yieldloom.streaming.job import StreamJob


class DailyFailureRate(StreamJob):
    """Computes the daily failure rate per tool. Each micro-batch writes only the days it updated."""

    keeps_state = True

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        daily_rates = (
            stream.filter(all_not_null("tool_id", "run_time"))
            .withColumn("passed", passed(self.settings))
            .groupBy("tool_id", F.col("run_time").cast("date").alias("run_day"))
            .agg(*outcome_counts())
            .withColumn(
                "failure_rate_pct", rounded_percentage(F.col("failures"), F.col("runs"))
            )
        )
        return self._checkpointed(daily_rates, "update").foreachBatch(
            partial(self._store_aggregate, "days")
        )

    def read(self) -> DataFrame:
        return get_latest_per_key(
            self._table("days").read(), ["tool_id", "run_day"], [VERSION_COLUMN]
        ).drop(VERSION_COLUMN)


class ToolPauses(StreamJob):
    """Detects freshness gaps per tool. Gaps are recomputed from activity spans, so late runs can close them."""

    keeps_state = True

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        spans = compute_activity_spans(stream, ["tool_id"], self.settings)
        return self._checkpointed(spans, "complete").foreachBatch(self._store)

    def read(self) -> DataFrame:
        return self._table("gaps").latest()

    def _store(self, spans: DataFrame, batch_id: int) -> None:
        self._store_aggregate(
            "gaps",
            find_gaps(spans, ["tool_id"], self.settings).drop("gap_micros"),
            batch_id,
        )


class SensorSelection(StreamJob):
    """Profiles all raw sensors and updates the selection. State is limited to a few statistical moments per sensor."""

    keeps_state = True

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._checkpointed(
            profile_sensors(stream, settings=self.settings), "complete"
        ).foreachBatch(self._store)

    def read(self) -> DataFrame:
        return self._table("profile").latest()

    def _store(self, profile: DataFrame, batch_id: int) -> None:
        self._store_aggregate(
            "profile", with_sensor_ids(profile, settings=self.settings), batch_id
        )


class QualityCounters(StreamJob):
    """Counts duplicate timestamps and missing readings per day.

    Duplicate detection needs every timestamp seen so far, which is too much for streaming state. Timestamps are stored
    in a table instead, and each micro-batch reads only the day partitions it touches and writes incremental counts.
    """

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._checkpointed(stream.filter(all_not_null("run_time"))).foreachBatch(
            self.process_batch
        )

    def read(self) -> DataFrame:
        grouped = (
            self._table("increments")
            .read()
            .groupBy("run_day", "check_name", F.lit(SEVERITY).alias("severity"))
        )
        return grouped.agg(F.sum("cases").alias("finding_count")).filter(
            F.col("finding_count") > 0
        )

    def process_batch(self, runs: DataFrame, batch_id: int) -> None:
        """Count findings in a micro-batch of timestamped runs. Duplicates are total runs minus new timestamps."""
        sensors = get_sensor_columns(runs)
        checks = [DUPLICATE_CHECK, *(NULL_CHECK_PREFIX + sensor for sensor in sensors)]
        counts = F.array(
            F.count("*"), *(F.count_if(known(sensor).isNull()) for sensor in sensors)
        ).alias("cases")
        # Staging gives Spark size statistics, so it can broadcast a small batch instead of shuffling the history.
        batch_times = stage(runs.groupBy("run_time").agg(counts), "batch-times")
        batch_times = batch_times.withColumn("run_day", F.col("run_time").cast("date"))
        history = self.seen_times(
            [day for (day,) in batch_times.select("run_day").distinct().collect()],
            batch_id,
        )
        new_times = batch_times.drop("cases").join(
            history.join(batch_times, "run_time", "left_semi"), "run_time", "left_anti"
        )
        new_times = stage(new_times, "new-times")

        deltas = batch_times.select(
            "run_day", F.posexplode("cases").alias(SLOT, "cases")
        )
        deltas = deltas.union(new_times.select("run_day", F.lit(0), F.lit(-1)))
        totals = (
            deltas.groupBy("run_day", SLOT)
            .agg(F.sum("cases").alias("cases"))
            .filter(F.col("cases") > 0)
        )
        self._table("increments").write(
            batch_id, totals.withColumn("check_name", slot_name(checks)).drop(SLOT)
        )
        # The table is only used for existence checks, so duplicate rows from a replayed batch are harmless.
        sorted_times = new_times.repartitionByRange("run_time").sortWithinPartitions(
            "run_day", "run_time"
        )
        sorted_times.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(
            self._seen_path, mode="append", partitionBy="run_day"
        )

    def seen_times(self, days: Iterable[date], batch_id: int) -> DataFrame:
        """Return the timestamps seen in batches before `batch_id`, reading only the partitions for `days`."""
        partitions = {f"run_day={day}" for day in days}.intersection(
            files.list_directory(self.spark, self._seen_path)
        )
        reader = self.spark.read.schema("run_time timestamp_ntz, batch_id long")
        history = reader.parquet(
            *(f"{self._seen_path}/{partition}" for partition in sorted(partitions))
        )
        return history.filter(F.col("batch_id") < batch_id)

    @property
    def _seen_path(self) -> str:
        return f"{self.root}/seen_times"
