"""Tests for scalar expressions and settings validation."""

from datetime import timedelta

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.support import parse_time
from yieldloom import Settings
from yieldloom.functions import fields, readings, stats, times
from yieldloom.session import create_small_dataframe


def evaluate_expression(spark, expression: Column, values: list, schema: str) -> list:
    return [
        row[0]
        for row in create_small_dataframe(spark, zip(values), schema)
        .select(expression)
        .collect()
    ]


def test_only_pass_code_counts_as_passed(spark):
    codes = [-1, 1, 0, None]
    assert evaluate_expression(spark, readings.passed(), codes, "pass_fail int") == [
        1,
        0,
        0,
        0,
    ]
    assert evaluate_expression(
        spark, readings.passed(Settings(pass_code=0)), codes, "pass_fail int"
    ) == [0, 0, 1, 0]
    assert evaluate_expression(
        spark, readings.is_unknown_outcome(), codes, "pass_fail int"
    ) == [False, False, True, True]


def test_format_duration_omits_zero_fractional_seconds(spark):
    formatted = evaluate_expression(
        spark,
        times.format_duration(F.col("x")),
        [21_601_000_000, 93_600_250_000, 1, None],
        "x long",
    )
    assert formatted == [
        "0 days 06:00:01",
        "1 days 02:00:00.250000",
        "0 days 00:00:00.000001",
        None,
    ]


def test_time_arithmetic_ignores_daylight_saving(spark):
    timestamps = [
        parse_time("2024-03-10 02:30:00.000001"),
        parse_time("2024-03-10 03:30"),
        parse_time("1969-12-31 23:59"),
    ]
    elapsed_seconds = times.seconds_between(
        times.timestamp_ntz_literal(parse_time("2024-03-10 01:30")), F.col("x")
    )
    assert evaluate_expression(
        spark, elapsed_seconds, timestamps[:2], "x timestamp_ntz"
    ) == [3600.000001, 7200]
    hour_start = times.hour_start(times.time_bucket(F.col("x"), times.MICROS_PER_HOUR))
    hours = evaluate_expression(spark, hour_start, timestamps, "x timestamp_ntz")
    assert hours == [
        parse_time("2024-03-10 02:00"),
        parse_time("2024-03-10 03:00"),
        parse_time("1969-12-31 23:00"),
    ]


def test_percentage_rounds_half_up_and_is_null_for_zero_denominator(spark):
    rates = evaluate_expression(
        spark,
        stats.rounded_percentage(F.lit(201), F.col("x")),
        [20_000, 603, 0],
        "x long",
    )
    assert rates == [1.01, 33.33, None]


@pytest.mark.parametrize("tasks", [3, 7, 13])
def test_constant_has_zero_variance_and_null_correlation_for_any_partitioning(
    spark, tasks
):
    constant_col, id_col = F.col("level"), F.col("id")
    df = spark.range(1009, numPartitions=tasks).withColumn("level", F.lit(100.3))
    assert tuple(
        df.agg(
            stats.sample_variance(constant_col), stats.correlation(constant_col, id_col)
        ).first()
    ) == (0, None)


def test_to_number_parses_only_decimal_numbers(spark):
    valid_cases = {"-1.0": -1, "+1.5E+2": 150, ".5": 0.5, "3.": 3, "007": 7}
    invalid_inputs = [
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1.2.3",
        "--",
        "1e",
        ".",
        "",
        None,
    ]
    parsed = evaluate_expression(
        spark, fields.to_number(F.col("x")), [*valid_cases, *invalid_inputs], "x string"
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_to_timestamp_ntz_parses_only_valid_timestamps_in_exact_format(spark):
    invalid_inputs = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "0000-01-01 00:00:00",
        "2024-01-01",
        "2024-01-01T00:00:00",
    ]
    parsed = evaluate_expression(
        spark,
        fields.to_timestamp_ntz(F.col("x")),
        ["2024-02-29 23:59:59", *invalid_inputs],
        "x string",
    )
    assert parsed == [parse_time("2024-02-29 23:59:59"), *[None] * len(invalid_inputs)]


@pytest.mark.parametrize(
    "option",
    [
        {"n_sensors": 0},
        {"min_sensors": 13},
        {"max_missing": 2},
        {"gap_threshold": timedelta(0)},
        {"min_periods": 11},
    ],
)
def test_rejects_invalid_settings(option):
    with pytest.raises(ValueError, match=next(iter(option))):
        Settings(**option)
