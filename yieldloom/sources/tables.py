"""Readers and writers for the plant's Parquet input tables and for write-once Parquet outputs."""

import json
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldloom.functions.times import period_label, timestamp_ntz_literal
from yieldloom.schema import RUN_ORDER
from yieldloom.sources import files

_SCHEMA_FILE = "_schema.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new table and return a DataFrame that reads it back. Fails if the path already exists."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_schema(df: DataFrame, path: str) -> None:
    """Save the schema in the table directory, since an empty partitioned table has no files to infer it from."""
    files.write_text(df.sparkSession, f"{path}/{_SCHEMA_FILE}", df.schema.json())


def read_with_saved_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a table using the schema written by `save_schema`, preserving partition column types."""
    schema_json = files.read_text(spark, f"{path}/{_SCHEMA_FILE}")
    if not schema_json:
        raise FileNotFoundError(f"{path} holds no completely written table")
    return spark.read.schema(StructType.fromJson(json.loads(schema_json))).parquet(path)


def repartition_by_time_range(runs: DataFrame) -> DataFrame:
    """Range-partition runs by time. Including the id in the key spreads a skewed month or timestamp across tasks."""
    return runs.repartitionByRange(*RUN_ORDER)


@dataclass(frozen=True)
class MonthPartitionedTable:
    """A table of runs partitioned by month and sorted by time within each file.

    Time-range reads skip other months through partition pruning and other days through Parquet row-group statistics.
    """

    spark: SparkSession
    path: str

    def write(self, runs: DataFrame) -> None:
        """Write the runs as a new table.

        The input should be range-partitioned by time, like the output of `interpolate_and_add_features` or
        `repartition_by_time_range`. Otherwise every task writes a file for every month.
        """
        sorted_df = runs.withColumn(
            "month", period_label(F.col("run_time"))
        ).sortWithinPartitions("month", *RUN_ORDER)
        sorted_df.write.parquet(self.path, partitionBy="month")
        save_schema(sorted_df, self.path)

    def read(self) -> DataFrame:
        """Read all runs."""
        return self.read_with_month().drop("month")

    def read_with_month(self) -> DataFrame:
        """Read all runs, including the `month` partition column (yyyy-MM)."""
        return read_with_saved_schema(self.spark, self.path)

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Read the runs from `start` (inclusive) to `end` (exclusive)."""
        end_inclusive = end - timedelta(microseconds=1)
        month_filter = F.col("month").between(
            period_label(timestamp_ntz_literal(start)),
            period_label(timestamp_ntz_literal(end_inclusive)),
        )
        time_filter = F.col("run_time").between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end_inclusive)
        )
        return self.read_with_month().filter(month_filter & time_filter).drop("month")
