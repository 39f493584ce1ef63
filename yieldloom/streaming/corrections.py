"""Upsert a stream of corrections into the runs table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from yieldloom.analysis.failures import outcome_counts
from yieldloom.functions.readings import passed
from yieldloom.functions.times import month_start, period_label
from yieldloom.jobs.upsert import CorrectableRuns
from yieldloom.streaming.job import StreamJob


class RunUpsert(StreamJob):
    """Merges each micro-batch of updates into `target`. Only newer versions are applied, so replays are idempotent."""

    @property
    def target(self) -> CorrectableRuns:
        """The target runs table, which must be initialised before the job starts."""
        return CorrectableRuns(self.spark, f"{self.root}/runs")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._checkpointed(stream).foreachBatch(self._merge)

    def _merge(self, updates: DataFrame, _batch_id: int) -> None:
        if any(self.target.merge(updates)):
            self.target.compact_if_due()

    def read(self) -> DataFrame:
        return self.target.read()

    def monthly_counts(self) -> DataFrame:
        """Count runs, failures and corrected runs per month. Runs with a null timestamp are grouped under `none`."""
        return (
            self.read()
            .withColumn("passed", passed(self.settings))
            .groupBy(month_start(F.col("run_time")).alias("month"))
            .agg(*outcome_counts(), F.count("update_id").alias("updated_runs"))
            .withColumn(
                "month", F.coalesce(period_label(F.col("month")), F.lit("none"))
            )
        )
