"""Stateless jobs that process each run independently: ingestion, outlier alerts and failure scoring."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from yieldloom.config import DEFAULTS, Settings
from yieldloom.functions.readings import (
    count_true,
    missing_readings,
    replace_nans_with_null,
)
from yieldloom.functions.times import period_label
from yieldloom.models.logistic import LogisticModel
from yieldloom.operators.outliers import compute_exact_fences, build_outlier_conditions
from yieldloom.operators.transform import recode_feed
from yieldloom.schema import get_sensor_columns
from yieldloom.sources.tables import read_with_saved_schema, save_schema
from yieldloom.streaming.job import StreamJob


class AppendStreamJob(StreamJob):
    """Appends `output` to a Parquet table. The file sink's metadata log hides uncommitted files from readers."""

    partition_columns: tuple[str, ...] = ()

    @abstractmethod
    def output(self, runs: DataFrame) -> DataFrame:
        """Transform `runs` into the rows to append."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        output = self.output(stream)
        save_schema(output, self._path)
        sink = self._checkpointed(output).format("parquet").option("path", self._path)
        return sink.partitionBy(*self.partition_columns)

    def read(self) -> DataFrame:
        return read_with_saved_schema(self.spark, self._path)

    @property
    def _path(self) -> str:
        return f"{self.root}/table"


class RunIngest(AppendStreamJob):
    """Ingests the feed into monthly partitions.

    Runs with a null timestamp are written to a quarantine partition in the same atomic commit.
    """

    partition_columns = ("zone", "month")

    def output(self, runs: DataFrame) -> DataFrame:
        recoded = replace_nans_with_null(
            recode_feed(runs, ["tool_id"], self.settings), get_sensor_columns(runs)
        )
        zone = F.when(F.col("run_time").isNull(), "quarantine").otherwise("landed")
        return recoded.withColumns(
            {"zone": zone, "month": period_label(F.col("run_time"))}
        )

    def read(self) -> DataFrame:
        landed = super().read().filter(F.col("zone") == "landed")
        return landed.select(
            "run_id",
            "tool_id",
            "run_time",
            "month",
            *get_sensor_columns(landed),
            "passed",
        )

    def quarantined(self) -> DataFrame:
        """Return the runs quarantined for having a null timestamp."""
        return (
            super()
            .read()
            .filter(F.col("zone") == "quarantine")
            .drop(*self.partition_columns)
        )


class OutlierAlerts(AppendStreamJob):
    """Emits one alert for each run with readings outside the outlier fences computed from historical data."""

    def fix_fences(self, history: DataFrame) -> None:
        """Compute and save outlier fences from `history` only once, so that restarts use the same thresholds."""
        fences_table = self._table("fences")
        if not fences_table.versions():
            fences_table.write(
                0,
                compute_exact_fences(
                    history, sorted(get_sensor_columns(history)), settings=self.settings
                ),
            )

    def output(self, runs: DataFrame) -> DataFrame:
        is_outlier = build_outlier_conditions(
            self._table("fences").latest(), sorted(get_sensor_columns(runs))
        )
        outlier_count = count_true(list(is_outlier.values()))
        sensor_names = F.concat_ws(
            ",",
            *(F.when(condition, sensor) for sensor, condition in is_outlier.items()),
        )
        alerts = runs.filter(outlier_count > 0)
        return alerts.select(
            "run_id",
            "tool_id",
            "run_time",
            outlier_count.alias("outliers"),
            sensor_names.alias("sensors"),
        )


class FailureScoring(AppendStreamJob):
    """Scores every run with a saved logistic regression model."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model_path: str,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(spark, root, settings)
        self._model = LogisticModel.load(spark, model_path)

    def output(self, runs: DataFrame) -> DataFrame:
        with_missing_count = runs.withColumn(
            "missing_readings", missing_readings(self._model.scaling.features)
        )
        scores = self._model.score(with_missing_count, "run_id", "missing_readings")
        return scores.withColumnRenamed("score", "failure_probability")
