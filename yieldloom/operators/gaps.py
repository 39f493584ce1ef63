"""Detect production gaps without sorting the runs.

Runs are grouped into time buckets as wide as the gap threshold. A longer gap cannot fit inside one bucket, so it
must lie between the last run of a bucket and the first run of the next non-empty bucket. Only the bucket
aggregates are sorted, and their number depends on the time range (four per day by default), not on the run count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yieldloom.config import DEFAULTS, Settings
from yieldloom.functions.readings import all_not_null
from yieldloom.functions.times import MICROS_PER_SECOND, micros_between, time_bucket


def compute_activity_spans(
    runs: DataFrame,
    series: Sequence[str] = (),
    settings: Settings = DEFAULTS,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate `first_time`, `last_time` and any additional `measures` per series and non-empty time bucket."""
    bucket = time_bucket(F.col("run_time"), settings.gap_micros).alias("bucket")
    return (
        runs.filter(all_not_null(*series, "run_time"))
        .groupBy(*series, bucket)
        .agg(
            F.min("run_time").alias("first_time"),
            F.max("run_time").alias("last_time"),
            *measures,
        )
    )


def span_window(series: Sequence[str] = ()) -> WindowSpec:
    """Return a window over activity spans, partitioned by series and ordered by bucket."""
    return Window.partitionBy(*series).orderBy("bucket")


def with_idle_time(
    spans: DataFrame, series: Sequence[str] = (), settings: Settings = DEFAULTS
) -> DataFrame:
    """Add `idle_since` (the end of the previous span), `idle_micros` (the time since then) and an `is_gap` flag."""
    return (
        spans.withColumn("idle_since", F.lag("last_time").over(span_window(series)))
        .withColumn(
            "idle_micros", micros_between(F.col("idle_since"), F.col("first_time"))
        )
        .withColumn(
            "is_gap",
            F.coalesce(F.col("idle_micros") > settings.gap_micros, F.lit(False)),
        )
    )


def find_gaps(
    spans: DataFrame, series: Sequence[str] = (), settings: Settings = DEFAULTS
) -> DataFrame:
    """Return `gap_start`, `gap_end`, `gap_seconds` and `gap_micros` for gaps strictly longer than the threshold."""
    return (
        with_idle_time(spans, series, settings)
        .filter("is_gap")
        .select(
            *series,
            F.col("idle_since").alias("gap_start"),
            F.col("first_time").alias("gap_end"),
            (F.col("idle_micros") / MICROS_PER_SECOND).alias("gap_seconds"),
            F.col("idle_micros").alias("gap_micros"),
        )
    )
