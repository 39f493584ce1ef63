"""Compare the iterative, approximate and matrix queries with pandas and NumPy reference implementations."""

import math
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from tests.support import data_dir, read_pandas, to_pandas, usable_readings
from yieldloom.analysis.extremes import compute_iterative_fences
from yieldloom.plans import control, quality, sensors
from yieldloom.schema import make_sensor_names

SENSORS = make_sensor_names(12)


def assert_near_rank(
    value: float, readings: pd.Series, quantile: float, rank_tolerance: float
) -> None:
    sorted_readings = np.sort(readings.dropna())
    n = len(sorted_readings)
    low, high = np.clip(
        [
            math.floor((quantile - rank_tolerance) * n),
            math.ceil((quantile + rank_tolerance) * n) + 1,
        ],
        1,
        n,
    )
    assert sorted_readings[low - 1] <= value <= sorted_readings[high - 1]


def test_ewma_matches_recursive_formula(spark, plant_dir):
    runs = (
        read_pandas(plant_dir, "stored_runs")
        .dropna(subset="tool_id")
        .sort_values(["run_time", "run_id"])
    )
    result = to_pandas(control.ewma_control_chart(spark, plant_dir)).set_index("run_id")
    assert len(result) == len(runs)
    for _, tool_runs in runs.groupby("tool_id"):
        smoothed = [tool_runs.sensor_01.iloc[0]]
        for reading in tool_runs.sensor_01.iloc[1:]:
            smoothed.append(0.2 * reading + 0.8 * smoothed[-1])
        np.testing.assert_allclose(
            result.smoothed[tool_runs.run_id], smoothed, rtol=1e-11, atol=1e-11
        )
        out_of_control = (
            np.abs(smoothed - tool_runs.sensor_01.mean()) > tool_runs.sensor_01.std()
        )
        assert list(result.out_of_control[tool_runs.run_id]) == list(out_of_control)


def test_iterative_fences_match_repeated_trimming(spark, plant_dir):
    assert_fences_converged(
        quality.iterative_outlier_fences(spark, plant_dir),
        read_pandas(plant_dir, "tool_runs"),
    )


def test_iterative_fences_widen_margins_for_heavy_tails(spark):
    rng = np.random.default_rng(0)
    feed = pd.DataFrame(
        {
            sensor: rng.standard_t(0.25 * i, 3000)
            for i, sensor in enumerate(SENSORS, start=1)
        }
    )
    assert_fences_converged(compute_iterative_fences(spark.createDataFrame(feed)), feed)


def assert_fences_converged(fences_df, feed: pd.DataFrame) -> None:
    result = {row.sensor_id: tuple(row[1:]) for row in fences_df.collect()}
    for sensor in SENSORS:
        inliers = feed[sensor].dropna()
        iterations = 0
        fences = (None, None)
        while len(inliers):
            q1, q3 = np.percentile(inliers, [25, 75])
            fences = (q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1))
            if inliers.between(*fences).all():
                break
            inliers = inliers[inliers.between(*fences)]
            iterations = iterations + 1
        assert result[sensor] == pytest.approx(
            (iterations, len(inliers), feed[sensor].count() - len(inliers), *fences)
        )


def test_change_points_minimise_squared_error_at_each_step(spark, plant_dir):
    runs = read_pandas(plant_dir, "stored_runs").sort_values("run_time")
    days = runs.run_time.dt.date.to_numpy()
    candidates = np.flatnonzero(days[1:] != days[:-1]) + 1
    result = to_pandas(sensors.sensor_change_points(spark, plant_dir)).sort_values(
        "step"
    )

    def sum_squared_errors(values: np.ndarray, bounds: list[int]) -> float:
        return sum(
            values[start:stop].var() * (stop - start)
            for start, stop in pairwise(sorted(set(bounds)))
        )

    for sensor in SENSORS:
        values, bounds = runs[sensor].to_numpy(), [0, len(runs)]
        steps = result[result.sensor_id == sensor]
        assert list(steps.step) == ([1, 2, 3, 4, 5] if np.ptp(values) else [])
        for step in steps.itertuples():
            split = candidates[
                np.argmin(
                    [
                        sum_squared_errors(values, [*bounds, split])
                        for split in candidates
                    ]
                )
            ]
            start, stop = max(b for b in bounds if b < split), min(
                b for b in bounds if b > split
            )
            assert step.change_day == days[split]
            assert step.mean_before == pytest.approx(values[start:split].mean())
            assert step.mean_after == pytest.approx(values[split:stop].mean())
            bounds.append(split)


def test_correlation_matrix_is_pairwise_complete(spark, plant_dir):
    readings = usable_readings(plant_dir)
    result = to_pandas(sensors.sensor_correlation_matrix(spark, plant_dir)).sort_values(
        ["column_a", "column_b"]
    )
    a, b = np.triu_indices(readings.shape[1], 1)
    non_null_mask = readings.notna().to_numpy(int)
    assert list(result.column_a) == list(readings.columns[a]) and list(
        result.column_b
    ) == list(readings.columns[b])
    assert list(result.shared_runs) == list((non_null_mask.T @ non_null_mask)[a, b])
    np.testing.assert_allclose(
        result.r, (readings - readings.median()).corr().to_numpy()[a, b], atol=1e-9
    )


def test_redundant_groups_match_connected_components(spark, plant_dir):
    readings = usable_readings(plant_dir)
    connected = (readings.corr().abs() >= 0.95).to_numpy(float)
    for _ in range(10):
        connected = np.sign(connected @ connected)
    variance = readings.var()
    expected = [
        (name, variance[group > 0].idxmax(), group.sum())
        for name, group in zip(readings.columns, connected, strict=True)
    ]
    assert (
        sorted(map(tuple, sensors.redundant_sensor_groups(spark, plant_dir).collect()))
        == expected
    )
    assert max(size for _, _, size in expected) >= 3


@pytest.fixture(params=["large", "odd"])
def sketch_dir(request, odd_dir) -> str:
    """Return the directory of a dataset large enough to make sketches lossy, or of the edge-case dataset."""
    return data_dir("sf0.1") if request.param == "large" else odd_dir


def test_approx_fences_are_within_tolerance_with_exact_counts(spark, sketch_dir):
    readings = read_pandas(sketch_dir, "wide_runs").filter(regex=r"^s\d")
    result = quality.approx_sensor_fences(spark, sketch_dir).collect()
    assert sorted(row.column_name for row in result) == list(readings.columns)
    for row in result:
        non_null = readings[row.column_name].dropna()
        if non_null.empty:
            assert tuple(row[1:]) == (0, None, None, None, None, 0)
            continue
        assert_near_rank(row.q1, non_null, 0.25, 0.001)
        assert_near_rank(row.q3, non_null, 0.75, 0.001)
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - 3 * (row.q3 - row.q1),
            row.q3 + 3 * (row.q3 - row.q1),
        )
        assert row.known_count == len(non_null)
        assert (
            row.outlier_count
            == (~non_null.between(row.lower_fence, row.upper_fence)).sum()
        )


def test_approx_quartile_rollup_is_within_tolerance(spark, sketch_dir):
    feed = read_pandas(sketch_dir, "tool_runs").dropna(subset="run_time")
    runs_by_period = {"all": feed}
    for period_format in ("%Y", "%Y-%m"):
        runs_by_period |= list(feed.groupby(feed.run_time.dt.strftime(period_format)))
    result = quality.approx_quartile_rollup(spark, sketch_dir).collect()
    assert len(result) == sum(
        runs[SENSORS].notna().any().sum() for runs in runs_by_period.values()
    )
    for row in result:
        readings = runs_by_period[row.period][row.sensor_id]
        assert row.known_count == readings.count()
        assert row.q1 <= row.median <= row.q3
        for value, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_near_rank(value, readings, quantile, 0.02)


def test_approx_distinct_timestamp_counts_are_within_tolerance(spark, sketch_dir):
    feed = read_pandas(sketch_dir, "tool_runs").dropna(subset=["tool_id", "run_time"])
    rollup_input = pd.concat(
        [
            feed.assign(period="all"),
            feed.assign(period=feed.run_time.dt.strftime("%Y-%m")),
        ]
    )
    exact = (
        rollup_input.groupby(["tool_id", "period"])
        .run_time.agg(["count", "nunique"])
        .reset_index()
    )
    result = to_pandas(quality.approx_duplicate_timestamps(spark, sketch_dir))
    result = result.sort_values(["tool_id", "period"], ignore_index=True)
    assert list(result.runs) == list(exact["count"])
    assert (
        (result.distinct_times - exact["nunique"]).abs()
        <= np.maximum(2, 0.05 * exact["nunique"])
    ).all()
    assert result.distinct_times.between(1, result.runs).all()
    assert (result.duplicates == result.runs - result.distinct_times).all()
