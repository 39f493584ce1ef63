"""Point-in-time rolling features, computed on a stream from only the data available when each run arrived."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from yieldloom.functions.readings import all_not_null, replace_nans_with_null
from yieldloom.operators.blocks import partition_into_blocks, drop_overlap_rows
from yieldloom.operators.neighbours import (
    Neighbours,
    add_neighbours,
    gather_with_boundary_readings,
)
from yieldloom.operators.rolling import feature_expressions
from yieldloom.schema import ARRIVAL_ORDER, get_sensor_columns
from yieldloom.sources.versioned import VERSION_COLUMN
from yieldloom.streaming.job import StreamJob


class LiveFeatures(StreamJob):
    """Computes forward-filled readings and rolling features per tool, in arrival order. The output is append-only.

    A per-key stateful function would send all of a hot key's rows to one task. Instead, each tool's last few
    output rows are saved in a table and prepended to the next micro-batch, which is partitioned into blocks as usual.

    A run that sorts before one already emitted for its tool would require updating existing rows.
    These out-of-order runs are quarantined, as are runs with a null arrival timestamp.
    """

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        sensors = get_sensor_columns(stream)[: self.settings.n_feature_sensors]
        runs = stream.filter(all_not_null("tool_id")).select(
            "run_id", "tool_id", "arrived_at", *sensors
        )
        return self._checkpointed(replace_nans_with_null(runs, sensors)).foreachBatch(
            self.process_batch
        )

    def read(self) -> DataFrame:
        return self._table("features").read().drop(VERSION_COLUMN)

    def quarantined(self) -> DataFrame:
        """Return the runs that arrived out of order or have a null arrival timestamp."""
        return self._table("quarantine").read().drop(VERSION_COLUMN)

    def process_batch(self, runs: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's features, then save the lookback rows for the next one."""
        features_table = self._table("features")
        lookback_table = self._table("recent_runs")
        sensors = get_sensor_columns(runs)
        lookback = self.settings.lookback
        prior_runs = (
            lookback_table.read_one(batch_id - 1) if batch_id else runs.limit(0)
        )
        runs = self._in_order(runs, prior_runs, batch_id)

        series = runs.withColumn("is_new", F.lit(True)).unionByName(
            prior_runs.withColumn("is_new", F.lit(False))
        )
        blocks = partition_into_blocks(
            series, ARRIVAL_ORDER, ["tool_id"], lookback=lookback
        )
        with_neighbours = add_neighbours(
            gather_with_boundary_readings(blocks, sensors), blocks, sensors
        )
        filled = with_neighbours.withColumns(
            {sensor: Neighbours(sensor).forward for sensor in sensors}
        )
        features = feature_expressions(sensors, blocks.window, self.settings)
        features_table.write(
            batch_id,
            drop_overlap_rows(filled.withColumns(features))
            .filter("is_new")
            .select(*runs.columns, *features),
        )

        # Spark pushes the row-number limit below the shuffle, so each task shuffles only a few rows, even for hot keys.
        row_num = F.row_number().over(
            Window.partitionBy("tool_id").orderBy(*map(F.desc, ARRIVAL_ORDER))
        )
        emitted = (
            features_table.read_one(batch_id)
            .select(*runs.columns)
            .unionByName(prior_runs)
        )
        lookback_table.write(
            batch_id,
            emitted.withColumn("age", row_num)
            .filter(F.col("age") <= lookback)
            .drop("age"),
        )

    def _in_order(
        self, runs: DataFrame, prior_runs: DataFrame, batch_id: int
    ) -> DataFrame:
        """Quarantine runs that lack an arrival time or do not sort after their tool's `prior_runs`; return the rest."""
        sort_key = F.struct(*ARRIVAL_ORDER)
        quarantine_table = self._table("quarantine")
        latest = prior_runs.groupBy("tool_id").agg(F.max(sort_key).alias("latest"))
        invalid = runs.join(latest, "tool_id", "left").filter(
            ~all_not_null("arrived_at") | (sort_key <= F.col("latest"))
        )
        quarantine_table.write(batch_id, invalid.select(*runs.columns))
        quarantined_runs = quarantine_table.read_one(batch_id)
        return (
            runs
            if quarantined_runs.isEmpty()
            else runs.join(quarantined_runs, "run_id", "left_anti")
        )
