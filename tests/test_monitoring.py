"""Tests for control charts, tool comparisons, sensor flatlines and arrival delays, using hand-computed results."""

import math
from datetime import date, timedelta

import pytest

from tests.support import parse_time, rows
from yieldloom.analysis import control, drift, frozen, timeline
from yieldloom.jobs.upsert import preview_monthly_restatement
from yieldloom.session import ROWS_PER_TASK_KEY, create_small_dataframe

MONDAY = parse_time("2024-01-01")
SERIES_SCHEMA = "run_id long, tool_id long, run_time timestamp_ntz, sensor_01 double"


def hourly_runs(spark, readings_by_tool: dict[int, list], start=MONDAY):
    runs = [
        (1000 * tool + n, tool, start + timedelta(hours=n), reading)
        for tool, readings in readings_by_tool.items()
        for n, reading in enumerate(readings)
    ]
    return create_small_dataframe(spark, runs, SERIES_SCHEMA)


def test_each_zone_rule_flags_the_run_that_completes_its_pattern(spark, configure):
    configure({ROWS_PER_TASK_KEY: 4})
    history_df = hourly_runs(spark, {1: [-1, 0, 1], 2: [5, 5, 5]})
    readings = [
        3,
        -3.5,
        2.5,
        0,
        -1.5,
        -1.5,
        -0.5,
        None,
        -1.5,
        -1.5,
        -0.1,
        -0.1,
        -0.1,
        0,
    ]
    signals_df = control.zone_rule_signals(
        hourly_runs(spark, {1: readings, 2: [900], 3: [900]}), history_df
    )
    assert rows(signals_df, "run_id", "rule") == [
        (1001, "one_beyond_3_sigma"),
        (1002, "two_of_three_beyond_2_sigma"),
        (1009, "four_of_five_beyond_1_sigma"),
        (1012, "eight_on_one_side"),
    ]


def test_yield_excursions_flag_tool_specific_but_not_plant_wide_drops(spark):
    failures_by_tool_week = {(1, 0): 30, (2, 0): 10, (1, 1): 60, (2, 1): 60, (1, 2): 90}
    runs = [
        (tool, MONDAY + timedelta(weeks=week, hours=n), 1 if n < failure_count else -1)
        for (tool, week), failure_count in failures_by_tool_week.items()
        for n in range(100)
    ]
    weekly_df = control.yield_excursions(
        create_small_dataframe(
            spark, runs, "tool_id long, run_time timestamp_ntz, pass_fail int"
        )
    )
    assert rows(
        weekly_df.filter("tool_id = 1"), "week_start", "z_score", "excursion"
    ) == [
        (date(2024, 1, 1), pytest.approx(0.2 / math.sqrt(0.2 * 0.8 * 0.02)), True),
        (date(2024, 1, 8), 0, False),
        (date(2024, 1, 15), None, False),
    ]


def test_tool_offsets_are_scaled_by_within_tool_stddev(spark):
    offsets_df = control.tool_offsets(
        hourly_runs(spark, {1: [8, 10, 12], 2: [18, 20, 22], 3: [None]})
    )
    assert rows(offsets_df, "tool_id", "offset_sigmas") == [
        (1, -2.5),
        (2, 2.5),
        (3, None),
    ]


def test_psi_detects_distribution_shift_with_unchanged_mean(spark):
    history_df = hourly_runs(spark, {1: list(range(100))})
    feed_df = history_df.union(
        hourly_runs(spark, {1: [20, 79] * 50}, parse_time("2024-02-01"))
    )
    assert rows(drift.monthly_drift(feed_df, history_df), "shift") == [(0,), (0,)]
    psi_rows = rows(
        drift.monthly_psi(feed_df, history_df), "month", "shift", "stability_index"
    )
    expected_psi = sum(
        (share - 0.1) * math.log(share / 0.1)
        for share in [50.5 / 105] * 2 + [0.5 / 105] * 8
    )
    assert psi_rows == [
        ("2024-01", "none", 0),
        ("2024-02", "major", pytest.approx(expected_psi)),
    ]


def test_flatlines_span_blocks_but_not_tools_or_missing_readings(spark, configure):
    configure({ROWS_PER_TASK_KEY: 3})
    nan = float("nan")
    feed_df = hourly_runs(
        spark, {1: [1, *[7] * 14, 2, 2, 2, None, 2, 2, nan, nan, nan, 4, 4], 2: [4, 4]}
    )
    flatlines_df = frozen.detect_flatlines(feed_df, min_runs=3)
    assert rows(flatlines_df, "first_run_id", "runs", "reading") == [
        (1001, 14, 7),
        (1015, 3, 2),
    ]


def test_delays_ignore_daylight_saving_and_can_be_negative_with_clock_skew(spark):
    start = parse_time("2024-03-10 01:30")
    runs = [(1, start, start + timedelta(seconds=delay)) for delay in (-5, 200, 7200)]
    feed_df = create_small_dataframe(
        spark, runs, "tool_id long, run_time timestamp_ntz, arrived_at timestamp_ntz"
    )
    assert rows(timeline.delays_by_tool(feed_df)) == [
        pytest.approx((1, 3, -5, 200, 7060, 7200))
    ]


def test_restatement_preview_includes_emptied_and_new_months(spark):
    run_schema = "run_id long, run_time timestamp_ntz, pass_fail int"
    runs_df = create_small_dataframe(
        spark, [(1, MONDAY, 1), (2, MONDAY, -1)], run_schema
    )
    versions = [
        (1, parse_time("2024-02-01"), -1, 10, False, MONDAY),
        (2, MONDAY, -1, 11, True, MONDAY),
    ]
    updates_df = create_small_dataframe(
        spark,
        versions,
        f"{run_schema}, update_id long, withdrawn boolean, issued_at timestamp_ntz",
    )
    assert rows(preview_monthly_restatement(runs_df, updates_df)) == [
        ("2024-01", 2, 1, 0, 0, 50, None),
        ("2024-02", 0, 0, 1, 0, None, 0),
    ]
