"""Helpers for building small inputs and comparing results."""

import json
import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

TABLES = (
    "wide_runs",
    "csv_lines",
    "tool_runs",
    "run_updates",
    "stored_runs",
    "quality_findings",
    "fab_tools",
)


def data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    if not (root_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(root_dir, scale_factor))


def parse_time(text: str) -> datetime:
    """Parse an ISO 8601 string into a wall-clock datetime."""
    return datetime.fromisoformat(text)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def read_pandas(input_dir: str, table_name: str) -> pd.DataFrame:
    """Read a Parquet input table into a pandas DataFrame."""
    return pd.read_parquet(f"{input_dir}/{table_name}.parquet")


def usable_readings(input_dir: str) -> pd.DataFrame:
    """Return the non-constant raw sensor columns of `wide_runs` with less than 2% missing values."""
    readings = read_pandas(input_dir, "wide_runs").filter(regex=r"^s\d")
    return readings.loc[
        :, (readings.count() * 50 > len(readings) * 49) & (readings.nunique() > 1)
    ]


@contextmanager
def stop_at(table_name: str) -> Iterator[None]:
    """Inject a failure just before the given table is written, and assert that the enclosed job raises it."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer: DataFrameWriter, path: str, **options) -> None:
        if table_name in Path(path).parts:
            raise InterruptedError("stopped by the test")
        original_write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_or_fail)
        yield


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `input_dir`."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            path = Path(input_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: pa.Table, expected: pa.Table, rtol: float = 1e-7, atol: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared within a tolerance, but null and NaN are treated as distinct.
    """
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        if name in float_columns:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"the nulls of {name} differ"
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol,
                atol,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            first_mismatch = next(
                (row, expected_row)
                for row, expected_row in row_pairs
                if row[name] != expected_row[name]
            )
            raise AssertionError(f"{name} differs, first in {first_mismatch}")


@contextmanager
def task_metrics(spark: SparkSession) -> Iterator[list[dict]]:
    """Capture the block's task metrics from the Spark event log. The yielded list is populated on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = []
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        context.addSparkListener(listener)
        try:
            yield metrics
            context.listenerBus().waitUntilEmpty(60_000)
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        metrics.extend(
            event["Task Metrics"] for event in events if "Task Metrics" in event
        )
    assert metrics


def shuffle_write_bytes(metrics: list[dict]) -> int:
    """Return the total shuffle bytes written by the tasks captured with `task_metrics`."""
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in metrics
    )
