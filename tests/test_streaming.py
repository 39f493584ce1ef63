"""Check that streaming jobs recover from mid-batch failures and update their results for late-arriving runs."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import assert_same_table, parse_time, rows, run_sql, stop_at
from yieldloom.models.features import Scaling
from yieldloom.models.logistic import LogisticModel
from yieldloom.plans import loads_sql, streams_sql
from yieldloom.session import create_small_dataframe
from yieldloom.sources.tables import read_table
from yieldloom.streaming.aggregates import (
    DailyFailureRate,
    QualityCounters,
    SensorSelection,
    ToolPauses,
)
from yieldloom.streaming.corrections import RunUpsert
from yieldloom.streaming.features import LiveFeatures
from yieldloom.streaming.feed import read_feed
from yieldloom.streaming.job import MAX_STATE_PARTITIONS, StreamJob
from yieldloom.streaming.per_run import FailureScoring, OutlierAlerts, RunIngest

EARLY_ARRIVAL_FILTER = "arrived_at < TIMESTAMP_NTZ '2024-03-12'"


def resume(job: StreamJob, schema) -> None:
    job.catch_up(read_feed(job.spark, f"{job.root}/inbox", schema))


def ingest_batch(job: StreamJob, runs: DataFrame) -> None:
    runs.write.mode("append").parquet(f"{job.root}/inbox")
    resume(job, runs.schema)


def delete_checkpoint_commit(tmp_path, batch_id: int) -> None:
    """Delete a batch's commit files to simulate a failure between writing its output and committing it."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (tmp_path / "checkpoint" / "commits" / name).unlink()


@pytest.mark.parametrize(
    ("job_type", "last_table", "statement"),
    [
        (DailyFailureRate, "days", streams_sql.STREAM_FAILURE_RATE),
        (ToolPauses, "gaps", streams_sql.STREAM_FRESHNESS_GAPS),
        (QualityCounters, "increments", streams_sql.STREAM_QUALITY_COUNTERS),
        (QualityCounters, "seen_times", streams_sql.STREAM_QUALITY_COUNTERS),
        (LiveFeatures, "recent_runs", streams_sql.STREAM_ROLLING_FEATURES),
    ],
    ids=["rate", "pauses", "counters", "seen-times", "features"],
)
def test_replaying_interrupted_batch_is_idempotent(
    spark, odd_dir, tmp_path, job_type, last_table, statement
):
    job = job_type(spark, str(tmp_path))
    feed = read_table(spark, odd_dir, "tool_runs")
    ingest_batch(job, feed.filter(EARLY_ARRIVAL_FILTER))
    with stop_at(last_table):
        ingest_batch(job, feed.filter(f"NOT {EARLY_ARRIVAL_FILTER}"))
    resume(job, feed.schema)
    delete_checkpoint_commit(tmp_path, 1)
    resume(job, feed.schema)
    assert_same_table(job.read().toArrow(), run_sql(statement, odd_dir))


def test_ingest_is_idempotent_on_replay_and_quarantines_null_timestamps(
    spark, odd_dir, tmp_path
):
    job = RunIngest(spark, str(tmp_path))
    feed = read_table(spark, odd_dir, "tool_runs")
    ingest_batch(job, feed.filter(f"NOT {EARLY_ARRIVAL_FILTER}"))
    delete_checkpoint_commit(tmp_path, 0)
    ingest_batch(job, feed.filter(EARLY_ARRIVAL_FILTER))
    assert_same_table(
        job.read().toArrow(), run_sql(streams_sql.STREAM_INGEST_RUNS, odd_dir)
    )
    assert rows(job.quarantined(), "run_id") == rows(
        feed.filter("run_time IS NULL"), "run_id"
    )


def replay_first_of_two(job: StreamJob, runs: DataFrame, tmp_path) -> DataFrame:
    ingest_batch(job, runs.filter("run_id < 100"))
    delete_checkpoint_commit(tmp_path, 0)
    ingest_batch(job, runs.filter("run_id >= 100"))
    return job.read()


def test_sensor_selection_is_idempotent_on_replay(spark, odd_dir, tmp_path):
    job = SensorSelection(spark, str(tmp_path))
    profile = replay_first_of_two(
        job, read_table(spark, odd_dir, "wide_runs"), tmp_path
    )
    expected = run_sql(streams_sql.STREAM_SENSOR_SELECTION, odd_dir)
    assert_same_table(profile.select(expected.column_names).toArrow(), expected)


def test_outlier_alerts_are_idempotent_on_replay(spark, odd_dir, tmp_path):
    job = OutlierAlerts(spark, str(tmp_path))
    job.fix_fences(read_table(spark, odd_dir, "stored_runs"))
    alerts = replay_first_of_two(job, read_table(spark, odd_dir, "tool_runs"), tmp_path)
    assert_same_table(
        alerts.toArrow(), run_sql(streams_sql.STREAM_OUTLIER_ALERTS, odd_dir)
    )


def test_failure_scoring_is_idempotent_on_replay(spark, odd_dir, tmp_path):
    LogisticModel(Scaling(("sensor_01",), (0.0,), (1.0,)), (0.0,), 0.0).save(
        spark, f"{tmp_path}/model"
    )
    feed = read_table(spark, odd_dir, "tool_runs")
    scores = replay_first_of_two(
        FailureScoring(spark, str(tmp_path), f"{tmp_path}/model"), feed, tmp_path
    )
    assert rows(scores, "run_id", "failure_probability") == rows(
        feed.select("run_id", F.lit(0.5))
    )


def test_quality_counters_prune_day_partitions_and_deduplicate_timestamps(
    spark, tmp_path
):
    job = QualityCounters(spark, str(tmp_path))
    schema = "run_time timestamp_ntz, sensor_01 double"
    ingest_batch(
        job,
        create_small_dataframe(
            spark,
            [(parse_time(f"2024-01-0{day} 08:00"), 1) for day in (1, 2, 3)],
            schema,
        ),
    )
    for pruned_file in tmp_path.glob("seen_times/run_day=2024-01-0[13]/*.parquet"):
        pruned_file.write_text("made up for the test: opening this file fails")
    ingest_batch(
        job,
        create_small_dataframe(
            spark,
            [
                (parse_time("2024-01-02 08:00"), None),
                (parse_time("2024-01-02 09:00"), 1),
            ],
            schema,
        ),
    )
    assert rows(job.read(), "check_name", "finding_count") == [
        ("duplicate_timestamps", 1),
        ("null_sensor_01", 1),
    ]
    assert job.seen_times([parse_time("2024-01-02").date()], 2).count() == 2


def test_streaming_features_quarantine_out_of_order_runs(spark, tmp_path):
    job = LiveFeatures(spark, str(tmp_path))
    schema = "run_id long, tool_id long, arrived_at timestamp_ntz, sensor_01 double"
    ingest_batch(
        job,
        create_small_dataframe(spark, [(1, 7, parse_time("2024-01-05"), 4)], schema),
    )
    second_batch = [
        (2, 7, parse_time("2024-01-04"), 100),
        (3, 7, parse_time("2024-01-06"), None),
        (4, 8, parse_time("2024-01-01"), 9),
    ]
    ingest_batch(job, create_small_dataframe(spark, second_batch, schema))
    assert rows(job.read(), "run_id", "sensor_01_roll_mean_10") == [
        (1, 4),
        (3, 4),
        (4, 9),
    ]
    assert rows(job.quarantined(), "run_id") == [(2,)]


def test_upsert_handles_out_of_order_and_duplicate_updates(spark, odd_dir, tmp_path):
    job = RunUpsert(spark, str(tmp_path))
    updates = read_table(spark, odd_dir, "run_updates")
    job.target.initialise(read_table(spark, odd_dir, "tool_runs").drop("arrived_at"))
    ingest_batch(job, updates.filter(F.hour("issued_at") > 3))
    ingest_batch(job, updates)
    assert_same_table(
        job.read().toArrow(), run_sql(loads_sql.UPSERT_RUN_UPDATES, odd_dir)
    )
    assert len(list(tmp_path.glob("runs/snapshots/version=*"))) > 1


def test_state_partitions_are_capped_and_session_config_is_preserved(
    spark, odd_dir, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": 5000})
    ingest_batch(
        DailyFailureRate(spark, str(tmp_path)), read_table(spark, odd_dir, "tool_runs")
    )
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == MAX_STATE_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_late_runs_split_and_then_close_a_gap(spark, tmp_path):
    job = ToolPauses(spark, str(tmp_path))

    def ingest_and_get_gap_hours(*hours: int) -> list[float]:
        runs = [(1, parse_time(f"2024-01-01 {hour:02d}:00")) for hour in hours]
        ingest_batch(
            job,
            create_small_dataframe(spark, runs, "tool_id long, run_time timestamp_ntz"),
        )
        return [
            seconds / 3600
            for _, seconds in rows(job.read(), "gap_start", "gap_seconds")
        ]

    assert ingest_and_get_gap_hours(0, 20) == [20]
    assert ingest_and_get_gap_hours(12) == [12, 8]
    assert ingest_and_get_gap_hours(6, 15) == []
