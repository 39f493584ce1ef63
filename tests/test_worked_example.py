"""Tests on a short time series with hand-calculated expected results.

The series covers leading and trailing nulls, irregular intervals, a null reading with the same timestamp as a later
non-null one, an interval of exactly six hours, runs late on the last day of a month and a month with no runs.
"""

from datetime import date, timedelta

import pytest

from tests.support import parse_time, rows
from yieldloom import Settings
from yieldloom.analysis import failures, findings, missing, sensors, timeline
from yieldloom.operators.outliers import FENCE_COLUMNS, compute_exact_fences
from yieldloom.operators.transform import interpolate_and_add_features
from yieldloom.operators.validate import quality_log
from yieldloom.session import ROWS_PER_TASK_KEY, create_small_dataframe

# Inputs: run_time, reading, passed. Expected outputs: imputed reading, rolling mean, rate of change.
SERIES = [
    ("2008-01-31 00:00", None, 1, 10, 10, None),
    ("2008-01-31 01:00", 10, 1, 10, 10, 0),
    ("2008-01-31 02:00", None, 0, 20, 40 / 3, 10),
    ("2008-01-31 04:00", None, 1, 40, 20, 20),
    ("2008-01-31 05:00", 50, 0, 50, 26, 10),
    ("2008-01-31 11:00", None, 1, 30, 160 / 6, -20),
    ("2008-01-31 11:00", 30, 1, 30, 190 / 7, 0),
    ("2008-01-31 18:00", 50, 0, 50, 30, 20),
    ("2008-03-01 00:00", 20, 1, 20, 260 / 9, -30),
    ("2008-03-01 01:00", 1000, 0, 1000, 126, 980),
    ("2008-03-01 02:00", 40, 1, 40, 129, -960),
    ("2008-03-01 03:00", None, 1, 40, 132, 0),
]
SCHEMA = "run_id long, run_time timestamp_ntz, sensor_01 double, passed int"


@pytest.fixture
def runs(spark):
    return create_small_dataframe(
        spark,
        [(n, parse_time(row[0]), row[1], row[2]) for n, row in enumerate(SERIES, 1)],
        SCHEMA,
    )


@pytest.fixture
def fact(spark):
    return create_small_dataframe(
        spark,
        [(n, parse_time(row[0]), row[3], row[2]) for n, row in enumerate(SERIES, 1)],
        SCHEMA,
    )


@pytest.mark.parametrize("rows_per_task", [1, 3, 100])
def test_interpolate_and_add_features(runs, configure, rows_per_task):
    configure({ROWS_PER_TASK_KEY: rows_per_task})
    result = rows(
        interpolate_and_add_features(runs),
        "run_id",
        "sensor_01",
        "sensor_01_roll_mean_10",
        "sensor_01_rate_of_change",
    )
    assert result == [pytest.approx((n, *row[3:])) for n, row in enumerate(SERIES, 1)]


def test_window_size_and_min_periods_are_configurable(runs):
    fact_df = interpolate_and_add_features(
        runs, settings=Settings(window_rows=3, min_periods=2)
    )
    result = rows(fact_df, "run_id", "sensor_01_roll_mean_3")
    assert [mean for _, mean in result[:4]] == pytest.approx([None, 10, 40 / 3, 70 / 3])


def test_imputation_audit_reports_each_fill_rule(runs):
    assert rows(
        missing.audit_imputation(runs), "run_id", "fill_rule", "filled", "span_seconds"
    ) == [
        (1, "leading", 10, None),
        (3, "linear", 20, 4 * 3600),
        (4, "linear", 40, 4 * 3600),
        (6, "same_time", 30, None),
        (12, "trailing", 40, None),
    ]


def test_compute_exact_fences(runs):
    assert rows(compute_exact_fences(runs, ["sensor_01"]), *FENCE_COLUMNS) == [
        (25, 50, -50, 125)
    ]


def test_quality_log_and_category_totals(runs):
    log_df = quality_log(runs, ["sensor_01"])
    expected_counts = [
        ("duplicate_timestamps", 1),
        ("freshness_gaps", 2),
        ("null_sensor_01", 5),
        ("outlier_sensor_01", 1),
    ]
    assert rows(log_df, "check_name", "finding_count") == expected_counts
    assert ("largest real gap: 29 days 06:00:00",) in rows(log_df, "action_text")
    expected_totals = [
        (1, "duplicate", 1),
        (2, "outlier", 1),
        (3, "freshness", 2),
        (4, "null", 5),
    ]
    assert (
        rows(findings.totals_by_category(log_df), "position", "category", "total")
        == expected_totals
    )


def test_freshness_gap_threshold_is_exclusive(runs):
    def find_gaps(threshold: timedelta) -> list[tuple]:
        return rows(
            timeline.find_freshness_gaps(runs, Settings(gap_threshold=threshold)),
            "gap_text",
            "is_largest",
        )

    longer_gaps = [("0 days 07:00:00", False), ("29 days 06:00:00", True)]
    assert find_gaps(timedelta(hours=6)) == longer_gaps
    assert find_gaps(timedelta(hours=6, microseconds=-1)) == [
        ("0 days 06:00:00", False),
        *longer_gaps,
    ]


def test_empty_month_is_omitted_from_monthly_rate_but_included_in_timeline(fact):
    assert rows(failures.monthly_failure_rate(fact)) == [
        ("2008-01", 8, 3, 37.5),
        ("2008-03", 4, 1, 25.0),
    ]
    assert rows(failures.failure_timeline(fact)) == [
        (date(2008, 1, 31), 8, 5, 37.5),
        (date(2008, 2, 29), 0, 0, None),
        (date(2008, 3, 31), 4, 3, 25.0),
    ]


def test_tied_failures_share_rank_and_limit_applies_to_rows(fact):
    columns = ("run_id", "sensor_01_rank_among_failures")
    assert rows(failures.highest_failures(fact), *columns) == [
        (3, 4),
        (5, 2),
        (8, 2),
        (10, 1),
    ]
    assert rows(failures.highest_failures(fact, limit=2), *columns) == [(5, 2), (10, 1)]


def test_correlation_ignores_derived_features(runs):
    correlations = sensors.outcome_correlation(interpolate_and_add_features(runs))
    assert rows(correlations) == [("sensor_01", pytest.approx(-0.443863), True, 1)]


def test_correlation_is_null_if_every_run_passed(fact):
    assert rows(sensors.outcome_correlation(fact.filter("passed = 1"))) == [
        ("sensor_01", None, False, 1)
    ]
