"""Parquet storage for the star schema: a month-partitioned fact table, a sensor dimension and a quality log."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.session import run_concurrently
from yieldloom.sources.publication import Publication

FACT_TABLE = "fact_process_readings"
SENSOR_TABLE = "dim_sensor"
QUALITY_TABLE = "data_quality_log"
QUARANTINE_TABLE = "quarantine"


@dataclass(frozen=True)
class StarSchema:
    """The three tables of one load. `monthly_fact` is the fact table with its `month` partition column."""

    fact: DataFrame
    sensors: DataFrame
    quality_log: DataFrame
    monthly_fact: DataFrame | None = None

    def register_views(self) -> None:
        """Register temp views under the stored table names. The fact view includes `month` when available."""
        (
            self.fact if self.monthly_fact is None else self.monthly_fact
        ).createOrReplaceTempView(FACT_TABLE)
        self.sensors.createOrReplaceTempView(SENSOR_TABLE)
        self.quality_log.createOrReplaceTempView(QUALITY_TABLE)


class Store(Publication):
    """A snapshot store holding the star schema from the latest successful load.

    An interrupted load is invisible to readers and can be retried without cleanup. A successful load deletes earlier
    snapshots written by this instance, whether complete or partial. Snapshots from other processes are left to a
    retention job.
    """

    optional_tables = frozenset([QUARANTINE_TABLE])

    def load(self, tables: StarSchema, quarantine_df: DataFrame | None = None) -> None:
        """Atomically replace the three tables, also storing the rejected rows in `quarantine_df` if given."""
        with self.new_edition() as snapshot:
            writes = [
                partial(snapshot.monthly(FACT_TABLE).write, tables.fact),
                partial(snapshot.write, SENSOR_TABLE, tables.sensors),
                partial(snapshot.write, QUALITY_TABLE, tables.quality_log),
            ]
            if quarantine_df is not None:
                writes.append(partial(snapshot.write, QUARANTINE_TABLE, quarantine_df))
            run_concurrently(self.spark, writes)
        self.retire_own_editions()

    def read(self) -> StarSchema:
        """Read the tables from the latest successful load."""
        snapshot = self.current()
        fact_df = snapshot.monthly(FACT_TABLE).read_with_month()
        return StarSchema(
            fact_df.drop("month"),
            snapshot.read(SENSOR_TABLE),
            snapshot.read(QUALITY_TABLE),
            fact_df,
        )

    def sql(self, query: str) -> DataFrame:
        """Run ad hoc SQL against the tables. Filtering on the fact table's `month` (yyyy-MM) prunes partitions."""
        self.read().register_views()
        return self.spark.sql(query)

    def quarantined(self) -> DataFrame:
        """Read the rows quarantined by the latest successful load, each with a `reason`."""
        return self.current().read(QUARANTINE_TABLE)

    def reconcile(self) -> DataFrame:
        """Return monthly row counts, time ranges and failures for the fact table, and total counts for the others."""
        snapshot = self.current()
        fact_df = (
            snapshot.monthly(FACT_TABLE)
            .read_with_month()
            .withColumn("table_name", F.lit(FACT_TABLE))
        )
        summary_df = fact_df.groupBy("table_name", F.col("month").alias("slice")).agg(
            F.count("*").alias("row_count"),
            F.min("run_time").alias("first_time"),
            F.max("run_time").alias("last_time"),
            F.count_if(F.col("passed") == 0).alias("failures"),
        )
        for name in (SENSOR_TABLE, QUALITY_TABLE):
            count_df = snapshot.read(name).selectExpr(
                f"'{name}' AS table_name", "'all' AS slice", "count(*) AS row_count"
            )
            summary_df = summary_df.unionByName(count_df, allowMissingColumns=True)
        return summary_df
