"""Base class for streaming jobs, each of which stores its checkpoint and tables under a root directory."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from yieldloom.config import DEFAULTS, Settings
from yieldloom.sources.versioned import VersionedTable

# The state is small, but Spark writes a state file per shuffle partition in every batch and never coalesces partitions.
MAX_STATE_PARTITIONS = 16

_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A streaming job with exactly-once output, through Spark's file sink or a `VersionedTable`.

    Runs can arrive weeks late and must not be dropped, so no job uses a watermark. Streaming state is bounded
    by the number of tools, sensors and time periods. Anything that grows with the run count is stored in tables.
    """

    keeps_state = False

    def __init__(self, spark: SparkSession, root: str, settings: Settings = DEFAULTS):
        self.spark = spark
        self.root = root
        self.settings = settings

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query from its checkpoint, passing `trigger` to `DataStreamWriter.trigger`.

        Stateful jobs cap shuffle partitions if the stream has its own session, as it does from `read_feed`.
        The job's session is never modified.
        """
        session = stream.sparkSession
        if self.keeps_state and session is not self.spark:
            session.conf.set(
                _PARTITIONS_KEY,
                min(int(session.conf.get(_PARTITIONS_KEY)), MAX_STATE_PARTITIONS),
            )
        return self._writer(stream).trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result of all committed micro-batches."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the writer for `stream`, fully configured except for the trigger."""

    def _checkpointed(
        self, output: DataFrame, mode: str = "append"
    ) -> DataStreamWriter:
        return output.writeStream.outputMode(mode).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )

    def _store_aggregate(self, table_name: str, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of a streaming aggregation."""
        if not self._table(table_name).write(batch_id, df):
            # Force evaluation of the replayed batch, because Spark only commits aggregation state once it is computed.
            df.write.format("noop").mode("append").save()

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")
