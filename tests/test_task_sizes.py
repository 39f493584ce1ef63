"""Tests for task input size, peak memory and write amplification in order-dependent jobs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import rows, task_metrics
from yieldloom.analysis.missing import carried_readings, interpolation_errors
from yieldloom.jobs import elt, incremental
from yieldloom.operators.blocks import HOME_BLOCK, partition_into_blocks
from yieldloom.operators.neighbours import gather_with_boundary_readings
from yieldloom.schema import RUN_ORDER, make_sensor_names
from yieldloom.session import VALUES_PER_TASK_KEY
from yieldloom.sources.publication import Publication
from yieldloom.sources.scratch import stage


def make_ramp_feed(spark, num_runs: int, null_condition: str = "false") -> DataFrame:
    """Build a feed with one run per minute, where `sensor_01` is the run ID, or null if `null_condition` is true."""
    return spark.range(num_runs).selectExpr(
        "id AS run_id",
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2024-01-01') AS run_time",
        f"if({null_condition}, NULL, double(id)) AS sensor_01",
        "-1 AS pass_fail",
    )


def test_wide_rows_are_partitioned_into_bounded_blocks(spark):
    wide_df = spark.range(200_000).selectExpr(
        "id", *(f"0D AS reading_{i}" for i in range(199))
    )
    block_sizes = (
        partition_into_blocks(wide_df, ["id"]).rows.groupBy(HOME_BLOCK).count()
    )
    total_rows, max_block_rows = block_sizes.agg(F.sum("count"), F.max("count")).first()
    assert total_rows == 200_000 and max_block_rows * 200 < 6_000_000


def test_cleaned_layer_is_built_in_bounded_blocks(spark, configure, tmp_path):
    configure({VALUES_PER_TASK_KEY: 400})
    mart = elt.build_layers(make_ramp_feed(spark, 601, "id % 10 = 5"), str(tmp_path))
    assert rows(mart) == [("sensor_01", "2024-01", 601, 60, 300, 300)]
    cleaned_df = (
        Publication(spark, str(tmp_path)).current().monthly(elt.CLEANED_TABLE).read()
    )
    assert (
        cleaned_df.select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .filter("count > 100")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("missing", "written", "copies"),
    [
        ("id = 1438", ["2024-01-02"], []),
        ("id = 1439", ["2024-01-01", "2024-01-02"], ["revised"]),
    ],
    ids=["complete", "incomplete"],
)
def test_batch_is_written_once_unless_previous_run_has_nulls(
    spark, tmp_path, monkeypatch, missing, written, copies
):
    staged_labels = []

    def stage_spy(df, label, **options):
        staged_labels.append(label)
        return stage(df, label, **options)

    monkeypatch.setattr(incremental, "stage", stage_spy)
    feed = make_ramp_feed(spark, 1450, missing).filter("run_id >= 1430")
    fact_table = incremental.IncrementalFactTable(spark, str(tmp_path), period_days=1)
    fact_table.load_batch(1, feed.filter("run_id < 1440"))
    assert (fact_table.load_batch(2, feed.filter("run_id >= 1440")), staged_labels) == (
        written,
        copies,
    )
    expected = [
        (run_id, run_id, (max(run_id - 9, 1430) + run_id) / 2)
        for run_id in range(1430, 1450)
    ]
    assert (
        rows(fact_table.read(), "run_id", "sensor_01", "sensor_01_roll_mean_10")
        == expected
    )


def test_block_overlap_has_one_row_per_run_regardless_of_sensor_count(spark, configure):
    configure({VALUES_PER_TASK_KEY: 2300})
    sensors = make_sensor_names(20)
    blocks = partition_into_blocks(
        make_ramp_feed(spark, 600).withColumns(
            dict.fromkeys(sensors, F.col("sensor_01"))
        ),
        RUN_ORDER,
    )
    overlap_rows = (
        gather_with_boundary_readings(blocks, sensors)
        .filter(F.col(HOME_BLOCK).isNull())
        .collect()
    )
    assert (blocks.count, len(overlap_rows)) == (6, 10)
    assert all(run[sensor] == run.run_id for run in overlap_rows for sensor in sensors)


def test_interpolation_backtest_runs_in_bounded_blocks(spark, configure):
    configure({VALUES_PER_TASK_KEY: 400})
    errors = interpolation_errors(make_ramp_feed(spark, 600))
    plan = errors._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange shufflepartitionidpassthrough\(.*, (\d+)\)", plan) == [
        "6"
    ]
    assert rows(errors) == [("sensor_01", 598, 0, 1)]


def peak_scan_memory(tasks: list[dict], num_runs: int) -> int:
    """Return the peak execution memory among tasks that read at least `num_runs` input records."""
    return max(
        task["Peak Execution Memory"]
        for task in tasks
        if task["Input Metrics"]["Records Read"] >= num_runs
    )


def test_cleaned_layer_memory_does_not_grow_with_file_size(spark, tmp_path):
    peak_memory = []
    for num_runs in (4001, 40_001):
        with task_metrics(spark) as tasks:
            mart = elt.build_layers(
                make_ramp_feed(spark, num_runs, "id % 10 = 5").coalesce(1),
                str(tmp_path),
            )
        assert rows(mart) == [
            (
                "sensor_01",
                "2024-01",
                num_runs,
                num_runs // 10,
                num_runs // 2,
                num_runs // 2,
            )
        ]
        peak_memory.append(peak_scan_memory(tasks, num_runs))
    assert peak_memory[1] <= peak_memory[0]


@pytest.mark.parametrize("stuck", [False, True], ids=["running clock", "stuck clock"])
def test_interpolation_backtest_memory_does_not_grow_with_file_size(spark, stuck):
    peak_memory = []
    for num_runs in (4000, 40_000):
        feed = make_ramp_feed(spark, num_runs).coalesce(1)
        if stuck:
            feed = feed.withColumn(
                "run_time",
                F.expr("least(run_time, TIMESTAMP_NTZ '2024-01-01 00:10:00')"),
            )
        with task_metrics(spark) as tasks:
            assert rows(interpolation_errors(stage(feed, "feed"))) == [
                ("sensor_01", 9 if stuck else num_runs - 2, 0, 1)
            ]
        peak_memory.append(peak_scan_memory(tasks, num_runs))
    assert peak_memory[1] <= peak_memory[0]


def peak_window_memory(spark, df: DataFrame) -> int:
    """Evaluate `df` and return the peak execution memory among tasks that read a whole block from the shuffle."""
    with task_metrics(spark) as tasks:
        df.write.format("noop").mode("append").save()
    block_tasks = [
        task
        for task in tasks
        if task["Shuffle Read Metrics"]["Total Records Read"] > 1000
    ]
    return max(task["Peak Execution Memory"] for task in block_tasks)


@pytest.mark.parametrize("analysis", [interpolation_errors, carried_readings])
def test_bidirectional_window_memory_is_comparable_to_single_block_sort(
    spark, analysis
):
    feed = make_ramp_feed(spark, 8000, "id % 10 = 5").withColumns(
        dict.fromkeys(make_sensor_names(12), F.col("sensor_01"))
    )
    sorted_df = (
        partition_into_blocks(feed, RUN_ORDER).gather().sortWithinPartitions(*RUN_ORDER)
    )
    assert peak_window_memory(spark, analysis(feed)) < 1.1 * peak_window_memory(
        spark, sorted_df
    )
