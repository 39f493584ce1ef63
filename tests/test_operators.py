"""Tests for the distributed operators: results must not depend on partitioning, and partitions must be balanced."""

from datetime import timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import parse_time, rows, to_pandas
from yieldloom.operators.blocks import (
    HOME_BLOCK,
    partition_into_blocks,
    drop_overlap_rows,
)
from yieldloom.operators.joins import join_lookup, get_latest_per_key
from yieldloom.operators.ordering import with_position, with_rank
from yieldloom.operators.outliers import count_outliers, compute_exact_fences
from yieldloom.operators.quantiles import (
    FIVE_NUMBER_SUMMARY,
    compute_exact_quantiles,
    compute_order_statistics,
)
from yieldloom.operators.selection import profile_sensors, select_sensors
from yieldloom.operators.smoothing import with_ewma
from yieldloom.operators.transform import interpolate_and_add_features
from yieldloom.session import (
    BROADCAST_BYTES_KEY,
    ROWS_PER_TASK_KEY,
    create_small_dataframe,
)

READINGS = st.none() | st.integers(-50, 50)
SERIES = st.lists(
    st.tuples(st.integers(0, 9), READINGS, READINGS), min_size=12, max_size=45
)


def fill_with_numpy(minutes: np.ndarray, readings: np.ndarray) -> np.ndarray:
    observed = ~np.isnan(readings)
    if not observed.any():
        return readings
    filled = np.where(
        observed, readings, np.interp(minutes, minutes[observed], readings[observed])
    )
    filled[: observed.argmax()] = readings[observed][0]
    return filled


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(series=SERIES, rows_per_task=st.integers(2, 14))
def test_transform_matches_sequential_numpy_reference(
    spark, configure, series, rows_per_task
):
    configure({ROWS_PER_TASK_KEY: rows_per_task})
    runs = [
        (n, parse_time("2024-03-10 02:00") + timedelta(minutes=minute), a, b)
        for n, (minute, a, b) in enumerate(series)
    ]
    runs_df = create_small_dataframe(
        spark,
        runs,
        "run_id long, run_time timestamp_ntz, sensor_01 double, sensor_02 double",
    )
    result = to_pandas(interpolate_and_add_features(runs_df)).sort_values(
        ["run_time", "run_id"]
    )

    sorted_series = np.array(sorted(series, key=lambda run: run[0]), dtype=float)
    for column_index, sensor in ((1, "sensor_01"), (2, "sensor_02")):
        expected = fill_with_numpy(sorted_series[:, 0], sorted_series[:, column_index])
        rolling_means = [
            expected[max(0, n - 9) : n + 1].mean() for n in range(len(expected))
        ]
        np.testing.assert_allclose(result[sensor], expected, atol=1e-9)
        np.testing.assert_allclose(
            result[f"{sensor}_roll_mean_10"], rolling_means, atol=1e-9
        )
        np.testing.assert_allclose(
            result[f"{sensor}_rate_of_change"],
            np.diff(expected, prepend=np.nan),
            atol=1e-9,
        )


def test_blocks_are_balanced_with_skewed_tool_and_timestamp_keys(spark, configure):
    configure({ROWS_PER_TASK_KEY: 3000})
    runs_df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 50) AS tool", "if(id % 3 = 0, 0, id) AS time"
    )
    blocks = partition_into_blocks(
        runs_df, ["time", "id"], ["tool"], lookback=9, lookahead=2
    )
    partition_sizes = [
        size
        for _, size in rows(blocks.gather().groupBy(F.spark_partition_id()).count())
    ]
    assert len(partition_sizes) == 30 and max(partition_sizes) < 1.4 * 3000
    assert sum(partition_sizes) < 1.1 * 90_000
    assert drop_overlap_rows(blocks.gather()).count() == 90_000


def test_block_size_is_bounded_with_thousands_of_blocks(spark, configure):
    configure({ROWS_PER_TASK_KEY: 500})
    blocks = partition_into_blocks(spark.range(2_000_000), ["id"])
    stats = (
        blocks.rows.groupBy(HOME_BLOCK)
        .count()
        .agg(F.count("*").alias("blocks"), F.max("count").alias("largest"))
        .first()
    )
    assert stats.blocks == blocks.count == 4000 and stats.largest < 1.5 * 500


def test_positions_and_ranks_order_nulls_first_and_strings_by_code_point(
    spark, configure
):
    configure({ROWS_PER_TASK_KEY: 2})
    names = [None, None, "", 'B"', "a", "a", "a", "é", "ｚ", "😀"]
    df = create_small_dataframe(
        spark, reversed(list(enumerate(names))), "id long, name string"
    )
    assert rows(with_position(df, ["name", "id"]), "id", "position") == [
        (n, n + 1) for n in range(10)
    ]
    assert rows(with_rank(df, ["name"], "rank"), "id", "rank") == list(
        enumerate([1, 1, 3, 4, 5, 5, 5, 8, 9, 10])
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {ROWS_PER_TASK_KEY: 900, BROADCAST_BYTES_KEY: 500}],
    ids=["small", "large"],
)
def test_quantiles_are_exact_when_sketches_are_approximate(spark, configure, limits):
    configure(limits)
    rng = np.random.default_rng(1)
    n = 60_001
    data = pd.DataFrame(
        {
            "tool": rng.choice(3, n, p=[0.95, 0.04, 0.01]),
            "smooth": rng.lognormal(size=n),
            "a_third_tied": np.where(rng.random(n) < 1 / 3, 0.0, rng.normal(size=n)),
            "rising": np.where(rng.random(n) < 0.3, np.nan, np.arange(n)),
        }
    )
    columns = list(data.columns[1:])
    result = compute_exact_quantiles(
        spark.createDataFrame(data), columns, FIVE_NUMBER_SUMMARY, ["tool"]
    ).collect()
    assert len(result) == 9
    for row in result:
        observed = data.loc[data.tool == row.tool, columns[row.slot]].dropna()
        assert row[2:] == pytest.approx(
            (len(observed), *np.percentile(observed, [0, 25, 50, 75, 100])), rel=1e-12
        )


def test_small_group_quantiles_are_unaffected_by_a_large_group(spark):
    readings_by_tool = {
        None: [2.0, 1.0],
        1: [None, float("nan")],
        2: [7.0],
        3: [4.0, 4.0, None, -1.0, 0.5, 9.0, 4.0],
    }
    records = [
        (tool, value) for tool, values in readings_by_tool.items() for value in values
    ]
    small_df = create_small_dataframe(spark, records, "tool long, level double")
    mixed_df = small_df.union(
        spark.range(3000).selectExpr("9L AS tool", "double(id) AS level")
    )
    small_result, mixed_result = (
        rows(compute_exact_quantiles(df, ["level"], FIVE_NUMBER_SUMMARY, ["tool"]))
        for df in (small_df, mixed_df)
    )
    assert small_result == mixed_result[:-1]
    assert small_result == [
        (None, 0, 2, 1.0, 1.25, 1.5, 1.75, 2.0),
        (1, 0, 0, None, None, None, None, None),
        (2, 0, 1, 7.0, 7.0, 7.0, 7.0, 7.0),
        (3, 0, 6, -1.0, 1.375, 4.0, 4.0, 9.0),
    ]


def test_order_statistics_raise_when_rank_is_outside_error_margin(spark):
    result_df = compute_order_statistics(
        spark.range(20_000), ["id"], {"stray": F.lit(100)}, [Fraction(1, 2)]
    )
    with pytest.raises(Exception, match="error margin"):
        result_df.collect()


@pytest.mark.parametrize(
    ("readings", "outliers"),
    [([1, 2, 3, 4, 10], 0), ([5, 5, 5, 5, 6], 1), ([float("nan")], 0)],
)
def test_outliers_lie_strictly_outside_iqr_fences(spark, readings, outliers):
    runs_df = create_small_dataframe(spark, zip(readings), "reading_a double")
    assert (
        count_outliers(
            runs_df, ["reading_a"], compute_exact_fences(runs_df, ["reading_a"])
        )
        .first()
        .outlier_count
        == outliers
    )


@pytest.mark.parametrize("budget", [1, 60, 10_000])
def test_lookup_join_preserves_all_rows_at_any_broadcast_threshold(
    spark, configure, budget
):
    configure({ROWS_PER_TASK_KEY: 5, BROADCAST_BYTES_KEY: budget})
    join_keys = [None] * 8 + [1] * 20 + list(range(2, 12))
    lookup_df = create_small_dataframe(
        spark, [(key, str(key)) for key in set(join_keys)], "key long, name string"
    )
    joined_df = join_lookup(
        create_small_dataframe(spark, enumerate(join_keys), "id long, key long"),
        lookup_df,
        ["key"],
    )
    assert rows(joined_df) == [(n, key, str(key)) for n, key in enumerate(join_keys)]


def test_latest_per_key_prefers_non_null_versions(spark):
    versions_df = create_small_dataframe(
        spark,
        [(1, None, "a"), (1, -5, "b"), (2, None, "c")],
        "key int, version int, value string",
    )
    assert rows(get_latest_per_key(versions_df, ["key"], ["version"])) == [
        (1, -5, "b"),
        (2, None, "c"),
    ]


def test_ewma_with_small_alpha_propagates_state_across_all_blocks(spark, configure):
    configure({ROWS_PER_TASK_KEY: 7})
    runs = [(n, parse_time("2024-01-01"), 1000.0 if n == 0 else 0.0) for n in range(60)]
    smoothed_df = with_ewma(
        create_small_dataframe(
            spark, runs, "run_id long, run_time timestamp_ntz, x double"
        ),
        "x",
        0.01,
    )
    assert rows(smoothed_df, "run_id", "smoothed") == [
        (n, pytest.approx(1000 * 0.99**n)) for n in range(60)
    ]


def test_sensor_selection_edge_cases(spark):
    raw_df = spark.range(100).selectExpr(
        "id AS run_id",
        "id AS `a.1`",
        "id + 1e9D AS a_copy",
        "if(id = 0, double('NaN'), 10 * id) AS one_percent_missing",
        "if(id < 2, NULL, 1000 * id) AS two_percent_missing",
        "100.3D AS constant",
        "double(NULL) AS empty",
        "if(id = 0, double('inf'), id) AS infinite",
        "string(id * 5000) AS text",
    )
    selection = select_sensors(profile_sensors(raw_df))
    assert (
        selection.source_columns[0] == "one_percent_missing"
        and len(selection.sensors) == 3
    )
    assert [sensor.variance for sensor in selection.sensors] == pytest.approx(
        [82_500, 2525 / 3, 2525 / 3]
    )
    assert (
        selection.rule
        == "lowest missing % (<2%) among 7 raw sensors, then highest variance"
    )


def test_sensor_selection_breaks_variance_ties_by_column_name(spark):
    raw_df = spark.range(1000, numPartitions=7).selectExpr(
        "sqrt(id) AS c", "sqrt(999 - id) AS b", "-sqrt(id) AS a"
    )
    assert select_sensors(profile_sensors(raw_df)).source_columns == ["a", "b", "c"]
