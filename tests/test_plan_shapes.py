"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.support import data_dir
from yieldloom.analysis.trends import trend_points
from yieldloom.plans import loads, outcomes, sensors, series
from yieldloom.sources.tables import read_table


def executed_plan(df: DataFrame) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


@pytest.mark.parametrize(
    "query",
    [
        loads.transform_runs,
        loads.transform_per_tool,
        series.forward_backward_fill,
        series.interpolated_readings,
        series.rolling_features,
        series.run_over_run_change,
    ],
)
def test_ordered_queries_shuffle_once_into_multiple_partitions_without_python_udfs(
    spark, query
):
    plan = executed_plan(query(spark, data_dir("sf0.01")))
    assert re.findall(r"- Exchange (\w+)\(.*, (\d+)\)", plan) == [
        ("shufflepartitionidpassthrough", "4")
    ]
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_time_range_scan_uses_partition_pruning_and_predicate_pushdown(spark):
    plan = executed_plan(loads.time_range_scan(spark, data_dir("sf0.001")))
    assert re.search(r"PartitionFilters: \[.*>= 2023-05.*<= 2023-08", plan)
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(run_time", plan)


def test_ad_hoc_sql_prunes_month_partitions(spark):
    plan = executed_plan(outcomes.sql_period_comparison(spark, data_dir("sf0.001")))
    assert re.search(
        r"PartitionFilters: \[.*>= 2023-03.*<= 2023-04.* OR .*>= 2023-11.*<= 2023-12",
        plan,
    )


def test_upsert_does_not_shuffle_bucketed_snapshot_when_broadcast_is_disabled(
    spark, configure
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 30}
    )
    plan = executed_plan(loads.upsert_run_updates(spark, data_dir("sf0.001")))
    snapshot_side = plan[plan.index("LeftAnti") : plan.index("Bucketed: true")]
    assert "Exchange" not in snapshot_side and "Broadcast" not in plan


def test_trend_points_require_no_shuffle(spark):
    assert "Exchange" not in executed_plan(
        trend_points(read_table(spark, data_dir("sf0.001"), "stored_runs"))
    )


def test_daily_trend_bands_use_one_shuffle_and_no_join_for_small_groups(spark):
    plan = executed_plan(series.daily_trend_bands(spark, data_dir("sf0.001")))
    assert plan.count("- Exchange") == 1 and "Join" not in plan


def test_monthly_failure_rate_prunes_unused_columns(spark):
    plan = executed_plan(outcomes.monthly_failure_rate(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<run_time:timestamp_ntz,passed:int>" in plan


def test_failure_ranking_applies_limit_before_window(spark):
    plan = executed_plan(outcomes.failure_ranking(spark, data_dir("sf0.001")))
    assert (
        plan.index("Window") < plan.index("TakeOrderedAndProject")
        and "EqualTo(passed,0)" in plan
    )


def test_profiling_reads_each_sensor_once_and_partially_aggregates_before_single_shuffle(
    spark, configure
):
    configure({"spark.sql.debug.maxToStringFields": 1000})
    plan = executed_plan(sensors.sensor_profile(spark, data_dir("sf0.001")))
    assert sorted(re.findall(r"(s\d{3}):double", plan)) == [
        f"s{index:03d}" for index in range(590)
    ]
    assert (
        plan.count("- Exchange") == 1
        and "partial_var_samp" in plan
        and "Batched: false" not in plan
    )
