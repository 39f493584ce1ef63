"""Event-time analysis of the raw feed: ordering, arrival delays, duplicate timestamps, gaps and sessionization."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.analysis.failures import outcome_counts
from yieldloom.config import DEFAULTS, Settings
from yieldloom.functions.readings import all_not_null, passed, replace_nans_with_null
from yieldloom.functions.times import (
    MICROS_PER_SECOND,
    format_duration,
    month_start,
    period_label,
    seconds_between,
)
from yieldloom.operators.blocks import partition_into_blocks, drop_overlap_rows
from yieldloom.operators.gaps import (
    compute_activity_spans,
    find_gaps,
    span_window,
    with_idle_time,
)
from yieldloom.operators.ordering import gather_with_running_totals, with_running_maxima
from yieldloom.operators.quantiles import compute_exact_quantiles
from yieldloom.schema import ARRIVAL_ORDER, RUN_ORDER, get_sensor_columns

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14

DELAY_QUANTILES = {
    "shortest_seconds": Fraction(0),
    "median_seconds": Fraction(1, 2),
    "p99_seconds": Fraction(99, 100),
    "longest_seconds": Fraction(1),
}


def number_runs_by_time(feed: DataFrame) -> DataFrame:
    """Number all runs by timestamp, nulls last, and add the seconds since the previous run."""
    timestamps = feed.select(
        "run_id", "run_time", F.col("run_time").isNull().alias("untimed")
    )
    blocks = partition_into_blocks(timestamps, ["untimed", *RUN_ORDER], lookback=1)
    elapsed = seconds_between(F.lag("run_time").over(blocks.window), F.col("run_time"))
    numbered = gather_with_running_totals(blocks, {"position": F.lit(1)}).withColumn(
        "seconds_since_previous", elapsed
    )
    return drop_overlap_rows(numbered).drop("untimed")


def find_out_of_order_runs(feed: DataFrame) -> DataFrame:
    """Return runs that arrived after a later run on the same tool, with the high-water mark `latest_time` on arrival."""
    runs = feed.filter(all_not_null("tool_id", "run_time")).select(
        "run_id", "tool_id", "run_time", "arrived_at"
    )
    run_time = F.col("run_time")
    latest_time = F.col("latest_time")
    with_latest = with_running_maxima(
        runs, ARRIVAL_ORDER, {"latest_time": run_time}, ["tool_id"]
    )
    return with_latest.filter(run_time < latest_time).withColumn(
        "behind_seconds", seconds_between(run_time, latest_time)
    )


def delays_by_tool(feed: DataFrame) -> DataFrame:
    """Return each tool's exact `DELAY_QUANTILES` of the delay between run time and arrival time.

    The upper quantiles show how long late data can change a period's metrics. A negative delay indicates clock skew,
    with the tool's clock running ahead.
    """
    delay = seconds_between(F.col("run_time"), F.col("arrived_at")).alias("delay")
    delays = feed.filter(all_not_null("tool_id", "run_time")).select("tool_id", delay)
    quantiles = compute_exact_quantiles(delays, ["delay"], DELAY_QUANTILES, ["tool_id"])
    return quantiles.select(
        "tool_id", F.col("known_count").alias("runs"), *DELAY_QUANTILES
    )


def find_duplicate_timestamps(feed: DataFrame) -> DataFrame:
    """Return timestamps shared by multiple runs. `distinct_runs` < `runs` means a run was delivered more than once."""
    sensors = get_sensor_columns(feed)
    timestamped = replace_nans_with_null(feed.filter(all_not_null("run_time")), sensors)
    record_counts = timestamped.groupBy(
        "run_time", "tool_id", "pass_fail", *sensors
    ).count()
    timestamp_counts = record_counts.groupBy("run_time").agg(
        F.sum("count").alias("runs"), F.count("*").alias("distinct_runs")
    )
    return timestamp_counts.filter("runs > 1").selectExpr(
        "run_time", "runs", "runs - 1 AS extra_runs", "distinct_runs"
    )


def estimate_duplicate_timestamps(feed: DataFrame) -> DataFrame:
    """Estimate duplicate timestamps per tool, by month and overall (`all`). HLL sketches avoid shuffling timestamps."""
    monthly_sketches = (
        feed.filter(all_not_null("tool_id", "run_time"))
        .groupBy("tool_id", month_start(F.col("run_time")).alias("month"))
        .agg(
            F.count("*").alias("runs"),
            F.hll_sketch_agg(F.xxhash64("run_time"), DISTINCT_SKETCH_BITS).alias(
                "times"
            ),
        )
    )
    estimates = (
        monthly_sketches.withColumn(
            "period", F.explode(F.array(period_label(F.col("month")), F.lit("all")))
        )
        .groupBy("tool_id", "period")
        .agg(
            F.sum("runs").alias("runs"),
            F.hll_sketch_estimate(F.hll_union_agg("times")).alias("estimate"),
        )
    )
    distinct_count = F.greatest(F.lit(1), F.least("estimate", "runs"))
    return estimates.withColumns(
        {"distinct_times": distinct_count, "duplicates": F.col("runs") - distinct_count}
    ).drop("estimate")


def find_freshness_gaps(feed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return all plant-wide freshness gaps and flag the longest."""
    gaps = find_gaps(compute_activity_spans(feed, settings=settings), settings=settings)
    duration = F.col("gap_micros")
    is_largest = duration == F.max(duration).over(Window.partitionBy())
    return gaps.withColumns(
        {"gap_text": format_duration(duration), "is_largest": is_largest}
    ).drop("gap_micros")


def sessionize_runs(feed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Split each tool's runs into sessions at freshness gaps, with outcome counts and the idle time before each."""
    tool_key = ["tool_id"]
    spans = compute_activity_spans(
        feed.withColumn("passed", passed(settings)),
        tool_key,
        settings,
        outcome_counts(),
    )
    return (
        with_idle_time(spans, tool_key, settings)
        .withColumn("campaign_no", 1 + F.count_if("is_gap").over(span_window(tool_key)))
        .groupBy(*tool_key, "campaign_no")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("runs").alias("runs"),
            F.sum("failures").alias("failures"),
            F.max(
                F.when(F.col("is_gap"), F.col("idle_micros") / MICROS_PER_SECOND)
            ).alias("idle_seconds"),
        )
    )
