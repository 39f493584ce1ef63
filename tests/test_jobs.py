"""Tests for batch job output, failure recovery and idempotent reruns."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_table,
    parse_time,
    rows,
    run_sql,
    stop_at,
    to_pandas,
)
from yieldloom import Settings, cli
from yieldloom.jobs import etl
from yieldloom.jobs.incremental import (
    Coverage,
    IncrementalFactTable,
    get_required_periods,
)
from yieldloom.jobs.stages import ingest_runs, transform_feed
from yieldloom.jobs.upsert import CorrectableRuns, MergeCounts
from yieldloom.operators.transform import interpolate_and_add_features, recode_feed
from yieldloom.plans import loads_sql
from yieldloom.session import ROWS_PER_TASK_KEY, create_small_dataframe
from yieldloom.sources.csv_export import (
    ExportFormat,
    UnreadableTimesError,
    write_export,
)
from yieldloom.sources.publication import Publication
from yieldloom.sources.store import Store
from yieldloom.sources.tables import read_table

RAW_SCHEMA = "run_id long, run_time timestamp_ntz, pressure double, pass_fail int"
FEED_SCHEMA = "run_id long, run_time timestamp_ntz, sensor_01 double, pass_fail int"


def hourly_runs(spark, start: str, readings: list):
    return create_small_dataframe(
        spark,
        [
            (n, parse_time(start) + timedelta(hours=n), x, -1)
            for n, x in enumerate(readings)
        ],
        RAW_SCHEMA,
    )


def test_clean_load_has_empty_quality_log_and_null_unused_sensor_columns(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    null_time_df = create_small_dataframe(spark, [(99, None, 2.0, 1)], RAW_SCHEMA)
    summary = etl.load_table(
        hourly_runs(spark, "2024-01-31 23:00", [1, 2, 3]).union(null_time_df), store
    )
    tables = store.read()
    assert (summary.passes, summary.failures, summary.findings) == (3, 1, {})
    assert tables.quality_log.columns == [
        "check_name",
        "severity",
        "finding_count",
        "action_text",
    ]
    assert rows(tables.sensors, "sensor_id", "source_column") == [
        ("sensor_01", "pressure")
    ]
    assert rows(tables.fact, "sensor_01", "sensor_12") == [
        (1, None),
        (2, None),
        (3, None),
    ]
    assert rows(store.quarantined(), "run_id", "reason") == [(99, "missing run_time")]
    assert sorted(path.name for path in tmp_path.glob("*/fact*/month=*")) == [
        "month=2024-01",
        "month=2024-02",
    ]


def test_csv_load_skips_non_numeric_columns_and_treats_na_markers_as_missing(
    spark, tmp_path
):
    # The non-numeric text is synthetic test data.
    fields = ["1,100, 5 ", "#N/A,OVER,6", "3,900,7", "NaN,500,8e0"]
    lines = [
        f"2024-01-01 0{hour}:00:00,{readings},-1"
        for hour, readings in enumerate(fields)
    ]
    (tmp_path / "runs.csv").write_text(
        "\n".join(["Time,a.b,loud,padded,Pass/Fail", *lines])
    )
    store = Store(spark, f"{tmp_path}/store")
    summary = etl.load_export(
        f"{tmp_path}/runs.csv", store, settings=Settings(max_missing=0.6)
    )
    assert (summary.selection.source_columns, summary.findings) == (
        ["a.b", "padded"],
        {"null_sensor_01": 2},
    )
    assert rows(store.read().fact, "sensor_02", "sensor_01") == [
        (5, 1),
        (6, 2),
        (7, 3),
        (8, 3),
    ]


@pytest.mark.parametrize(
    "times",
    [
        ("07/19/2008 11:55", "7/2/2008 9:05:00"),
        ("19/07/2008 11:55", "02/07/2008 09:05"),
        ("2008/07/19 11:55:00", "2008/07/02 09:05:00"),
        ("19.7.2008 11:55", "2.7.2008 9:05"),
    ],
)
def test_csv_load_infers_timestamp_format(spark, tmp_path, times):
    (tmp_path / "runs.csv").write_text(
        f"Time,0,Pass/Fail\n{times[0]},1,-1\n{times[1]},2,1\n"
    )
    store = Store(spark, f"{tmp_path}/store")
    assert etl.load_export(f"{tmp_path}/runs.csv", store).quarantined == 0
    assert rows(store.read().fact, "run_time") == [
        (parse_time("2008-07-02 09:05"),),
        (parse_time("2008-07-19 11:55"),),
    ]


@pytest.mark.parametrize("source_format", ["csv", "mixed-csv"])
def test_load_fails_and_preserves_previous_snapshot_when_no_timestamp_parses(
    spark, tmp_path, source_format
):
    store = Store(spark, f"{tmp_path}/store")
    etl.load_table(hourly_runs(spark, "2024-01-01", [4, 5, 6]), store)
    (tmp_path / "runs.csv").write_text("Time,0,Pass/Fail\nMonday,1,-1\nTuesday,2,1\n")
    assert (
        cli.main(
            ["load", f"{tmp_path}/runs.csv", store.root, "--format", source_format]
        )
        == 1
    )
    assert store.read().fact.count() == 3


@pytest.mark.parametrize("multiline", [False, True])
def test_lines_with_extra_fields_are_quarantined_verbatim_and_excluded_from_inference(
    spark, tmp_path, multiline
):
    # The malformed lines are synthetic test data.
    valid_lines = [
        '2008-07-24 11:55:00,1,"a, b",-1',
        '2008-07-25 11:55:00,2,"short, but, fine"',
    ]
    overlong_lines = ["2008-07-26 11:55:00,3,5,26,-1", "2008-07-27 11:55:00,OVER,x,-1,"]
    (tmp_path / "runs.csv").write_text(
        "\n".join(
            ["Time,0,Note,Pass/Fail", *overlong_lines, *valid_lines, "never,4,x,1"]
        )
    )
    store = Store(spark, f"{tmp_path}/store")
    assert (
        etl.load_export(
            f"{tmp_path}/runs.csv", store, ExportFormat(multiline=multiline)
        ).quarantined
        == 3
    )
    assert rows(store.read().fact, "sensor_01", "passed") == [(1, 1), (2, 0)]
    expected_quarantine = [
        ("missing run_time", None),
        *(("overlong_line", line) for line in overlong_lines),
    ]
    assert rows(store.quarantined(), "reason", "line_text") == expected_quarantine


def test_timestamp_format_is_inferred_per_file(spark, tmp_path, caplog):
    def make_lines_df(**files: list[str]):
        lines = [
            (name, text) for name, times in files.items() for text in ["Time,0", *times]
        ]
        numbered_lines = [(line_id, *line) for line_id, line in enumerate(lines)]
        return create_small_dataframe(
            spark, numbered_lines, "line_id long, file_name string, line_text string"
        )

    lines_df = make_lines_df(
        a=["03/04/2024 10:00,1", "13/04/2024 10:00,1,2"],
        b=["03/04/2024 10:00,x", "13/04/2024 10:00"],
    )
    assert rows(
        ingest_runs(lines_df, str(tmp_path)),
        "file_name",
        "time_format",
        "run_time",
        "readings",
    ) == [
        ("a", 1, parse_time("2024-03-04 10:00"), [("0", 1)]),
        ("b", 3, parse_time("2024-04-03 10:00"), [("0", None)]),
        ("b", 3, parse_time("2024-04-13 10:00"), [("0", None)]),
    ]
    assert "times of a fit" in caplog.text and "times of b" not in caplog.text
    with pytest.raises(UnreadableTimesError):
        ingest_runs(make_lines_df(c=["soon,1"]), str(tmp_path))
    assert Publication(spark, str(tmp_path)).current().read("runs").count() == 3


def test_load_interpolates_100_sensors_across_blocks(spark, tmp_path, configure):
    configure({ROWS_PER_TASK_KEY: 20})
    rng = np.random.default_rng(0)
    times = pd.Timestamp("2024-01-01") + pd.to_timedelta(
        rng.integers(1, 90, 60).cumsum(), "min"
    )
    readings = (
        pd.DataFrame(rng.normal(size=(60, 110)), times)
        .add_prefix("s")
        .mask(rng.random((60, 110)) < 0.2)
    )
    records = [(run_id, *row, -1) for run_id, row in enumerate(readings.itertuples())]
    sensor_schema = ", ".join(f"{name} double" for name in readings)
    raw_df = create_small_dataframe(
        spark,
        records,
        f"run_id long, run_time timestamp_ntz, {sensor_schema}, pass_fail int",
    )
    store = Store(spark, str(tmp_path))
    selection = etl.load_table(
        raw_df, store, Settings(n_sensors=100, max_missing=0.9)
    ).selection
    stored = to_pandas(store.read().fact.orderBy("run_id"))[selection.sensor_ids]
    assert stored.shape == (60, 100)
    np.testing.assert_allclose(
        stored,
        readings[selection.source_columns].interpolate("time").bfill(),
        atol=1e-9,
    )


@pytest.mark.parametrize("series", [(), ("tool_id",)])
def test_transform_quarantines_runs_with_null_timestamp_or_series_key(
    spark, tmp_path, series
):
    runs = [
        (1, parse_time("2024-01-01"), 1, -1, 7),
        (2, None, 2, -1, 7),
        (3, parse_time("2024-01-02"), 3, -1, None),
    ]
    fact_df = transform_feed(
        create_small_dataframe(spark, runs, f"{FEED_SCHEMA}, tool_id long"),
        str(tmp_path),
        series,
    )
    quarantined = rows(
        Publication(spark, str(tmp_path)).current().read("quarantine"),
        "run_id",
        "reason",
    )
    assert (
        quarantined
        == [(2, "missing run_time"), (3, "missing tool_id")][: 1 + len(series)]
    )
    assert fact_df.count() == 3 - len(quarantined)


def test_failed_load_publishes_no_analyses(spark, tmp_path):
    with pytest.raises(etl.TooFewSensorsError):
        etl.load_and_analyse(
            hourly_runs(spark, "2024-01-01", [7, 7]),
            Store(spark, f"{tmp_path}/s"),
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


def test_store_deletes_only_its_own_superseded_snapshots(spark, tmp_path):
    other_store = Store(spark, str(tmp_path))
    store = Store(spark, str(tmp_path))
    etl.load_table(hourly_runs(spark, "2020-05-01", [1, 2]), other_store)
    other_snapshot_dir = other_store.current().folder
    tables = other_store.read()
    (tmp_path / "notes.txt").write_text("someone else's")
    store.load(tables)
    with stop_at("dim_sensor"):
        store.load(tables)
    store.load(tables)
    assert set(map(str, tmp_path.iterdir())) == {
        other_snapshot_dir,
        store.current().folder,
        f"{tmp_path}/notes.txt",
    }


def test_csv_load_with_inferred_schema_matches_reference_sql(spark, odd_dir, tmp_path):
    export_format = ExportFormat(id_column="run_id", multiline=True)
    store = Store(spark, f"{tmp_path}/store")
    # Recipe values are all digits, so without a schema the column would be inferred as a sensor.
    write_export(
        read_table(spark, odd_dir, "wide_runs").drop("recipe"),
        f"{tmp_path}/export",
        export_format,
    )
    etl.load_export(f"{tmp_path}/export", store, export_format)
    assert_same_table(
        store.read().fact.toArrow(), run_sql(loads_sql.ETL_END_TO_END, odd_dir)
    )


def test_load_without_usable_sensors_fails_before_writing(spark, tmp_path):
    with pytest.raises(etl.TooFewSensorsError, match="0 sensors qualify"):
        etl.load_table(
            hourly_runs(spark, "2024-01-01", [7, 7, 7]), Store(spark, str(tmp_path))
        )
    assert not list(tmp_path.iterdir())


def test_load_without_usable_sensors_succeeds_when_min_sensors_is_zero(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    etl.load_table(
        hourly_runs(spark, "2024-01-01", [7, 7, 7]), store, Settings(min_sensors=0)
    )
    assert (store.read().fact.count(), store.read().sensors.count()) == (3, 0)


def test_interrupted_load_preserves_previous_snapshot_and_rerun_fully_replaces_it(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    store = Store(spark, str(tmp_path))
    etl.load_table(hourly_runs(spark, "2020-05-01", [1, 1, 1, 1, 500]), store)
    new_df = hourly_runs(spark, "2024-01-01", [4, 5]).withColumnRenamed(
        "pressure", "flow"
    )
    with stop_at("dim_sensor"):
        etl.load_table(new_df, store)
    assert rows(etl.audit_sensors(store.read())) == [
        ("sensor_01", "pressure", 5, 0, 0, 1, 500)
    ]
    assert rows(store.read().quality_log, "check_name") == [("outlier_sensor_01",)]
    etl.load_table(new_df, store)
    assert rows(etl.audit_sensors(store.read())) == [
        ("sensor_01", "flow", 2, 0, 0, 4, 5)
    ]
    assert store.read().quality_log.isEmpty()


@pytest.mark.parametrize("merges_per_digest", [1, 2, 32])
def test_merge_reports_counts_and_tombstones_survive_compaction(
    spark, tmp_path, merges_per_digest
):
    def make_updates(*versions: tuple):
        schema = "update_id long, run_id long, sensor_01 double, withdrawn boolean, issued_at timestamp_ntz"
        return create_small_dataframe(
            spark,
            [
                (*version[:4], parse_time(f"2024-01-0{version[4]}"))
                for version in versions
            ],
            schema,
        )

    target = CorrectableRuns(spark, str(tmp_path), merges_per_digest)
    target.initialise(
        create_small_dataframe(
            spark,
            [(1, 1.0), (2, 2.0), (3, float("nan"))],
            "run_id long, sensor_01 double",
        )
    )
    first_batch_df = make_updates(
        (11, 1, 1.1, False, 2),
        (12, 1, None, False, 2),
        (13, 2, 0, True, 5),
        (14, 4, 4, False, 1),
        (15, 9, 0, True, 5),
    )
    assert target.merge(first_batch_df) == MergeCounts(
        inserted=1, replaced=1, removed=1
    )
    assert target.merge(first_batch_df) == MergeCounts()
    target.compact()
    assert (
        target.merge(make_updates((16, 2, 2.2, False, 4), (17, 9, 9.9, False, 4)))
        == MergeCounts()
    )
    assert rows(target.read()) == [(1, None, 12), (3, None, None), (4, 4.0, 14)]
    assert target.merge(make_updates((10, 2, 2.3, False, 6))) == MergeCounts(inserted=1)
    assert (2, 2.3, 10) in rows(target.read())
    assert target.merge(
        make_updates((18, 4, 0, True, 7), (19, 2, 2.4, False, 5))
    ) == MergeCounts(removed=1)
    assert rows(target.read()) == [(1, None, 12), (2, 2.3, 10), (3, None, None)]
    assert len(list(tmp_path.glob("digests/version=*"))) == 3 // merges_per_digest


def test_late_arriving_run_rewrites_only_affected_periods(spark, tmp_path):
    """The input has 12 runs per day for six days, with null readings from noon on day 2 to noon on day 4."""
    start = parse_time("2024-01-01")
    initial_runs = [
        (n, start + timedelta(hours=2 * n), None if 18 <= n < 42 else n % 7, -1)
        for n in range(72)
    ]
    initial_df = create_small_dataframe(spark, initial_runs, FEED_SCHEMA)
    late_df = create_small_dataframe(
        spark,
        [(100, parse_time("2024-01-03 09:00"), 50, 1), (101, None, 1, 1)],
        FEED_SCHEMA,
    )
    fact_table = IncrementalFactTable(spark, str(tmp_path), period_days=1)
    assert len(fact_table.load_batch(1, initial_df)) == 6
    with stop_at("fact_process_readings"):
        fact_table.load_batch(2, late_df)
    assert fact_table.read().count() == 72 and fact_table.quarantined().isEmpty()

    assert fact_table.load_batch(2, late_df) == [
        "2024-01-02",
        "2024-01-03",
        "2024-01-04",
        "2024-01-05",
    ]
    assert fact_table.load_batch(2, late_df) == []
    assert rows(fact_table.quarantined(), "run_id", "batch") == [(101, 2)]
    full_load_df = interpolate_and_add_features(
        recode_feed(initial_df.union(late_df).where(F.col("run_time").isNotNull()))
    )
    assert_same_table(fact_table.read().toArrow(), full_load_df.toArrow())
    with pytest.raises(ValueError, match="older"):
        fact_table.load_batch(0, late_df)


def test_retry_with_more_runs_discards_partial_output_of_interrupted_attempt(
    spark, tmp_path
):
    def make_runs(first_id: int, start: str, count: int) -> list[tuple]:
        return [
            (first_id + n, parse_time(start) + timedelta(hours=n), n, -1)
            for n in range(count)
        ]

    fact_table = IncrementalFactTable(spark, str(tmp_path))
    initial_runs = make_runs(0, "2024-01-05", 12)
    with stop_at("fact_process_readings"):
        fact_table.load_batch(
            1, create_small_dataframe(spark, initial_runs, FEED_SCHEMA)
        )
    fact_table.load_batch(
        1,
        create_small_dataframe(
            spark,
            [*initial_runs, *make_runs(100, "2024-03-01", 20), (200, None, 1, 1)],
            FEED_SCHEMA,
        ),
    )
    fact_table.load_batch(
        2, create_small_dataframe(spark, make_runs(300, "2024-03-02", 1), FEED_SCHEMA)
    )
    assert (fact_table.read().count(), rows(fact_table.quarantined(), "run_id")) == (
        33,
        [(200,)],
    )


def test_rejects_new_runs_for_already_loaded_quarter(spark, tmp_path):
    runs = [
        (n, parse_time("2024-01-05"), n, -1, parse_time("2024-01-06")) for n in range(3)
    ]
    feed_df = create_small_dataframe(
        spark, runs, f"{FEED_SCHEMA}, arrived_at timestamp_ntz"
    )
    fact_table = IncrementalFactTable(spark, str(tmp_path))
    for _ in range(2):
        fact_table.load_by_arrival_quarter(feed_df.where("run_id < 2"))
    with pytest.raises(ValueError, match="1 new runs"):
        fact_table.load_by_arrival_quarter(feed_df)


def test_corrections_recompute_adjacent_runs_and_can_empty_a_period(spark, tmp_path):
    def make_updates(*versions: tuple):
        schema = (
            f"{FEED_SCHEMA}, withdrawn boolean, update_id long, issued_at timestamp_ntz"
        )
        return create_small_dataframe(
            spark,
            [(*version, parse_time("2024-06-01")) for version in versions],
            schema,
        )

    runs = [
        (day, parse_time(f"2024-01-0{day}"), reading, -1)
        for day, reading in enumerate([0, None, 10, 6, 8], start=1)
    ]
    fact_table = IncrementalFactTable(
        spark, str(tmp_path), period_days=1, settings=Settings(window_rows=1)
    )
    fact_table.load_batch(0, create_small_dataframe(spark, runs, FEED_SCHEMA))
    updates_df = make_updates(
        (3, None, None, None, True, 20),
        (9, parse_time("2024-01-09"), 1, 1, False, 21),
        (*runs[4], False, 22),
    )
    assert rows(
        fact_table.correct(1, updates_df),
        "run_id",
        "change_type",
        "sensor_01",
        "sensor_01_rate_of_change",
    ) == [
        (2, "revised", 2, 2),
        (3, "deleted", None, None),
        (4, "revised", 6, 4),
        (9, "inserted", 1, -7),
    ]
    assert (
        fact_table.correct(2, updates_df).isEmpty()
        and fact_table.correct(3, make_updates((*runs[2], False, 19))).isEmpty()
    )
    assert rows(fact_table.read(), "run_id", "sensor_01") == [
        (1, 0),
        (2, 2),
        (4, 6),
        (5, 8),
        (9, 1),
    ]


def test_required_periods_include_lookback_and_nearest_reading_per_sensor():
    sensors_by_period = ["xy", "xy", "x", "x", "xy", "x", "", "y", "x", "xy"]
    coverage = {
        str(period): Coverage(5, frozenset(sensors))
        for period, sensors in enumerate(sensors_by_period)
    }
    assert get_required_periods("5", coverage, lookback=9) == set("1234578")
