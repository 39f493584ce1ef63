"""Query tests on small synthetic inputs with hand-computed expected results."""

import pytest

from tests.support import parse_time, rows
from yieldloom.analysis.missing import interpolation_errors
from yieldloom.analysis.trends import crosscheck_rolling_mean
from yieldloom.plans import outcomes, quality, series
from yieldloom.session import create_small_dataframe


def time_on_test_day(time_of_day: str):
    return parse_time(f"2024-01-01 {time_of_day}")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("hand-worked")
    tool_runs = [
        (1, 7, time_on_test_day("00:10"), 1.0, -1),
        (2, 7, time_on_test_day("00:50"), 3.0, 1),
        (3, 7, time_on_test_day("01:00"), None, -1),
        (4, 7, time_on_test_day("07:00"), float("nan"), None),
        (5, 7, time_on_test_day("13:00:01"), 8.0, -1),
        (6, 8, time_on_test_day("03:30"), 8.0, -1),
        (7, 8, time_on_test_day("04:00"), None, -1),
        (8, None, None, None, 1),
    ]
    stored_runs = [
        (hour, 7, time_on_test_day(f"{hour:02d}:00"), passed)
        for hour, passed in ((0, 0), (1, 0), (2, 1), (3, 0), (12, 0))
    ]
    findings = [
        (1, "gone", 2),
        (1, "worse", 1),
        (1, "same", 4),
        (1, "better", 5),
        (1, "better", 5),
        (2, "worse", 1),
        (2, "worse", 2),
        (2, "same", 4),
        (2, "better", 4),
        (2, "new", 1),
        (2, None, 9),
    ]
    tables = {
        "tool_runs": (
            tool_runs,
            "run_id long, tool_id long, run_time timestamp_ntz, sensor_01 double, pass_fail int",
        ),
        "stored_runs": (
            [*stored_runs, (20, 8, time_on_test_day("05:00"), 1)],
            "run_id long, tool_id long, run_time timestamp_ntz, passed int",
        ),
        "quality_findings": (
            [
                (*finding, 7, time_on_test_day("09:00"), "warning", "kept")
                for finding in findings
            ],
            "load_id long, check_name string, finding_count long, tool_id long, loaded_at timestamp_ntz,"
            " severity string, action_text string",
        ),
    }
    for name, data_and_schema in tables.items():
        create_small_dataframe(spark, *data_and_schema).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def test_dropouts_span_time_gaps_and_can_be_open_ended(spark, folder):
    assert rows(
        series.sensor_dropouts(spark, folder),
        "first_run_id",
        "last_time",
        "runs",
        "recovered_at",
    ) == [
        (3, time_on_test_day("07:00"), 2, time_on_test_day("13:00:01")),
        (7, time_on_test_day("04:00"), 1, None),
    ]


def test_hourly_resample_linearly_interpolates_missing_hours(spark, folder):
    hourly_rows = rows(
        series.hourly_resample(spark, folder), "hour_start", "readings", "level"
    )
    assert [row[1:] for row in hourly_rows] == [
        (2, 2),
        (0, 4),
        (0, 6),
        (1, 8),
        *[(0, 8)] * 9,
        (1, 8),
    ]


def test_new_campaign_starts_only_after_gap_over_six_hours(spark, folder):
    campaigns_df = series.production_campaigns(spark, folder)
    assert rows(
        campaigns_df, "tool_id", "campaign_no", "runs", "failures", "idle_seconds"
    ) == [
        (7, 1, 4, 2, None),
        (7, 2, 1, 0, 21_601),
        (8, 1, 2, 0, None),
    ]


def test_time_between_failures_ignores_passed_runs(spark, folder):
    assert rows(outcomes.time_between_failures(spark, folder)) == [
        (7, 5, 4, 4, 2, 2),
        (8, 1, 0, None, None, 0),
    ]


def test_findings_are_compared_with_previous_load(spark, folder):
    assert rows(
        quality.quality_load_over_load(spark, folder),
        "check_name",
        "previous_total",
        "total",
        "trend",
    ) == [
        ("better", 5, 4, "better"),
        ("gone", 2, 0, "gone"),
        ("new", 0, 1, "new"),
        ("worse", 1, 3, "worse"),
    ]


def test_crosscheck_flags_incorrect_and_missing_rolling_means(spark):
    runs = [(1, 2, 2), (2, 4, 3.001), (3, 6, None), (4, 8, 5)]
    schema = "run_id long, sensor_01 double, sensor_01_roll_mean_10 double, run_time timestamp_ntz"
    fact_df = create_small_dataframe(
        spark, [(*run, time_on_test_day("08:00")) for run in runs], schema
    )
    assert rows(crosscheck_rolling_mean(fact_df), "run_id", "agrees") == [
        (1, True),
        (2, False),
        (3, False),
        (4, True),
    ]


def test_interpolation_backtest_does_not_score_duplicated_runs(spark):
    runs = [(1, 0.0), (2, 10.0), (2, 10.0), (3, 4.0), (4, 6.0)]
    schema = "run_id long, run_time timestamp_ntz, sensor_01 double"
    runs_df = create_small_dataframe(
        spark,
        [
            (run_id, time_on_test_day(f"{run_id:02d}:00"), reading)
            for run_id, reading in runs
        ],
        schema,
    )
    assert rows(interpolation_errors(runs_df)) == [("sensor_01", 1, 4, 6)]
