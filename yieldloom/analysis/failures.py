"""Failure analysis by month, tool, site and sensor reading."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.config import DEFAULTS, Settings
from yieldloom.functions.readings import SLOT, all_not_null, passed, slot_name
from yieldloom.functions.stats import percentage, rounded_percentage
from yieldloom.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    month_start,
    period_label,
)
from yieldloom.operators.blocks import partition_into_blocks, drop_overlap_rows
from yieldloom.operators.deciles import compute_decile_boundaries, assign_deciles
from yieldloom.operators.ordering import with_running_totals, with_rank
from yieldloom.operators.outliers import classify_readings, compute_exact_fences
from yieldloom.operators.quantiles import QUARTILES, compute_exact_quantiles
from yieldloom.schema import LEADING_SENSOR, RUN_ORDER, get_sensor_columns
from yieldloom.sources.scratch import stage


def outcome_counts() -> list[Column]:
    """Return the `runs` and `failures` aggregate expressions, based on the `passed` column."""
    return [
        F.count("*").alias("runs"),
        F.count_if(F.col("passed") == 0).alias("failures"),
    ]


def monthly_failure_rate(runs: DataFrame) -> DataFrame:
    """Return the run count, failure count and rounded failure rate for each month that has runs."""
    return _count_outcomes_by_month(runs).select(
        period_label(F.col("month")).alias("month"),
        F.col("runs").alias("total_runs"),
        F.col("failures").alias("real_failures"),
        rounded_percentage(F.col("failures"), F.col("runs")).alias("failure_rate_pct"),
    )


def failure_timeline(runs: DataFrame) -> DataFrame:
    """Return a gap-filled monthly failure rate series. Months without runs have zero counts and a null rate."""
    # The unpartitioned window has only one row per month. Each row also generates the empty months that follow it.
    next_active_month = F.lead("month").over(Window.orderBy("month"))
    months = (
        _count_outcomes_by_month(runs)
        .withColumn("through", F.coalesce(F.add_months(next_active_month, -1), "month"))
        .withColumn(
            "calendar_month",
            F.explode(F.sequence("month", "through", F.expr("INTERVAL 1 MONTH"))),
        )
    )
    has_runs = F.col("calendar_month") == F.col("month")
    return months.select(
        F.last_day("calendar_month").alias("month_end"),
        F.when(has_runs, F.col("runs")).otherwise(0).alias("runs"),
        F.when(has_runs, F.col("runs") - F.col("failures"))
        .otherwise(0)
        .alias("passes"),
        F.when(has_runs, percentage(F.col("failures"), F.col("runs"))).alias(
            "failure_rate_pct"
        ),
    )


def failure_rate_rollup(
    feed: DataFrame, tools: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up the raw feed's monthly failure rate at three grains: tool, site and plant.

    Runs are pre-aggregated by tool and month before the join to `tools`, so high-volume tools do not skew the join.
    """
    timestamped = feed.filter(all_not_null("run_time")).withColumn(
        "passed", passed(settings)
    )
    tool_counts = _count_outcomes_by_month(timestamped, "tool_id").join(
        tools.select("tool_id", "site"), "tool_id", "left"
    )
    grain = (
        F.when(F.grouping("site") == 1, "plant")
        .when(F.grouping("tool_id") == 1, "site")
        .otherwise("tool")
    )
    group_cols = ["month", "site", "tool_id"]
    totals = tool_counts.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        grain.alias("grain"),
        F.sum("runs").alias("runs"),
        F.sum("failures").alias("failures"),
    )
    rate = rounded_percentage(F.col("failures"), F.col("runs")).alias(
        "failure_rate_pct"
    )
    month = period_label(F.col("month")).alias("month")
    return totals.select(month, "grain", "site", "tool_id", "runs", "failures", rate)


def highest_failures(
    runs: DataFrame, limit: int = 15, sensor: str = LEADING_SENSOR
) -> DataFrame:
    """Return the top `limit` failed runs by `sensor` reading. Ties share a rank and leave a gap, as in SQL RANK."""
    output_sensors = dict.fromkeys([*get_sensor_columns(runs)[:3], sensor])
    top_failures = (
        runs.filter(F.col("passed") == 0).orderBy(F.desc(sensor), "run_id").limit(limit)
    )
    # The top rows include every higher reading, so ranking after the limit matches ranking all failures.
    rank = F.rank().over(Window.orderBy(F.desc(sensor))).cast("long")
    return top_failures.select(
        "run_id",
        "run_time",
        *output_sensors,
        rank.alias(f"{sensor}_rank_among_failures"),
    )


def failures_by_extremity(runs: DataFrame) -> DataFrame:
    """Rank failed runs by their largest absolute deviation from a sensor's median, scaled by that sensor's IQR."""
    sensors = get_sensor_columns(runs)
    quartiles = {
        row[SLOT]: row
        for row in compute_exact_quantiles(runs, sensors, QUARTILES)
        .filter("q3 > q1")
        .collect()
    }

    def build_extremity_struct(slot: int) -> Column:
        reading = F.col(sensors[slot])
        row = quartiles.get(slot)
        extremity = (
            F.abs(reading - row["median"]) / (row.q3 - row.q1)
            if row
            else F.lit(None).cast("double")
        )
        return F.struct(
            extremity.alias("extremity"),
            F.lit(-slot).alias("preference"),
            reading.alias("reading"),
        )

    most_extreme = F.array_max(
        F.array(*map(build_extremity_struct, range(len(sensors))))
    )
    extremes = (
        runs.filter(F.col("passed") == 0)
        .select("run_id", "run_time", F.inline(F.array(most_extreme)))
        .filter(all_not_null("extremity"))
        .withColumns({SLOT: -F.col("preference"), "descending": -F.col("extremity")})
    )
    ranked = with_rank(
        stage(extremes, "extreme-failures"), ["descending"], "extremity_rank"
    )
    sensor_id = slot_name(sensors).alias("sensor_id")
    return ranked.select(
        "run_id", "run_time", sensor_id, "reading", "extremity", "extremity_rank"
    )


def failure_rate_by_decile(runs: DataFrame) -> DataFrame:
    """Return the failure rate per sensor and reading decile. Equal readings share a decile."""
    sensors = get_sensor_columns(runs)
    deciles = (
        assign_deciles(
            runs, sensors, compute_decile_boundaries(runs, sensors), ["passed"]
        )
        .groupBy(SLOT, "decile")
        .agg(
            F.min("reading").alias("lowest"),
            F.max("reading").alias("highest"),
            *outcome_counts(),
        )
    )
    return _with_failure_rate(
        deciles.select(slot_name(sensors).alias("sensor_id"), *deciles.columns[1:])
    )


def failure_lift_by_state(feed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the failure rate lift per sensor and reading state: missing, low, high or within the fences."""
    sensors = get_sensor_columns(feed)
    fences = compute_exact_fences(feed, sensors, settings=settings)
    readings = classify_readings(
        feed, sensors, fences, keep=[passed(settings).alias("passed")]
    )
    state_rates = _with_failure_rate(
        readings.groupBy(SLOT, "state").agg(*outcome_counts())
    )
    # Each run is in exactly one of a sensor's four states, so summing over them gives the table totals.
    sensor_window = Window.partitionBy(SLOT)
    baseline_rate = percentage(
        F.sum("failures").over(sensor_window), F.sum("runs").over(sensor_window)
    )
    lift = F.try_divide("failure_rate_pct", baseline_rate).alias("lift")
    return state_rates.select(
        slot_name(sensors).alias("sensor_id"), *state_rates.columns[1:], lift
    )


def time_between_failures(runs: DataFrame) -> DataFrame:
    """Return each tool's mean and exact median hours between failures, and its longest failure streak."""
    tool_key = ["tool_id"]
    tool_runs = runs.filter(all_not_null(*tool_key)).select(
        *tool_key, *RUN_ORDER, "passed"
    )
    # Gaps and islands: failures are in the same streak if and only if they share a running pass count.
    with_pass_counts = with_running_totals(
        tool_runs, RUN_ORDER, {"passes_before": F.col("passed")}, tool_key
    )
    streaks = (
        with_pass_counts.filter(F.col("passed") == 0)
        .groupBy(*tool_key, "passes_before")
        .count()
    )
    longest_streaks = streaks.groupBy(*tool_key).agg(
        F.max("count").alias("longest_failure_streak")
    )

    blocks = partition_into_blocks(
        tool_runs.filter(F.col("passed") == 0), RUN_ORDER, tool_key, lookback=1
    )
    hours = (
        micros_between(F.lag("run_time").over(blocks.window), F.col("run_time"))
        / MICROS_PER_HOUR
    )
    intervals = stage(
        drop_overlap_rows(blocks.gather().withColumn("hours", hours)).select(
            *tool_key, "hours"
        ),
        "failure-intervals",
    )
    means = intervals.groupBy(*tool_key).agg(F.avg("hours").alias("mean_hours"))
    medians = compute_exact_quantiles(
        intervals, ["hours"], {"median_hours": QUARTILES["median"]}, tool_key
    )

    return (
        tool_runs.groupBy(*tool_key)
        .agg(*outcome_counts())
        .join(means, tool_key, "left")
        .join(medians.select(*tool_key, "median_hours"), tool_key, "left")
        .join(longest_streaks, tool_key, "left")
        .fillna(0, ["longest_failure_streak"])
    )


def _count_outcomes_by_month(runs: DataFrame, *keys: str) -> DataFrame:
    return runs.groupBy(month_start(F.col("run_time")).alias("month"), *keys).agg(
        *outcome_counts()
    )


def _with_failure_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "failure_rate_pct", percentage(F.col("failures"), F.col("runs"))
    )
