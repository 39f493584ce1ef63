"""Statistical process control: distinguish shifts in a tool's readings or yield from normal variation."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.analysis.failures import outcome_counts
from yieldloom.config import DEFAULTS, Settings
from yieldloom.functions.readings import (
    all_not_null,
    known,
    passed,
    aggregate_per_sensor,
)
from yieldloom.functions.stats import STDDEV_SQL, percentage, sample_variance
from yieldloom.operators.blocks import partition_into_blocks, drop_overlap_rows
from yieldloom.operators.joins import join_lookup
from yieldloom.operators.smoothing import with_ewma
from yieldloom.schema import LEADING_SENSOR, RUN_ORDER, get_sensor_columns
from yieldloom.sources.scratch import checkpoint


class ZoneRule(NamedTuple):
    """Rule that flags a run if it is one of at least `hits` of the last `runs` beyond `sigmas` on the same side."""

    hits: int
    runs: int
    sigmas: float


# The four Western Electric zone rules for a control chart of individual readings.
ZONE_RULES = {
    "one_beyond_3_sigma": ZoneRule(hits=1, runs=1, sigmas=3),
    "two_of_three_beyond_2_sigma": ZoneRule(hits=2, runs=3, sigmas=2),
    "four_of_five_beyond_1_sigma": ZoneRule(hits=4, runs=5, sigmas=1),
    "eight_on_one_side": ZoneRule(hits=8, runs=8, sigmas=0),
}


def ewma_chart(
    runs: DataFrame,
    sensor: str = LEADING_SENSOR,
    alpha: float = 0.2,
    num_sigmas: float = 3.0,
) -> DataFrame:
    """Compute a sensor's EWMA per tool and flag runs where it falls outside the tool's control limits."""
    tool_runs = runs.filter(all_not_null("tool_id")).select(
        "run_id", "tool_id", "run_time", sensor
    )
    ewma_df = join_lookup(
        with_ewma(tool_runs, sensor, alpha, ["tool_id"]),
        _tool_baselines(runs, sensor),
        ["tool_id"],
    )
    control_limit = F.sqrt(F.col("variance") * (num_sigmas**2 * alpha / (2 - alpha)))
    out_of_control = F.when(
        control_limit > 0, F.abs(F.col("smoothed") - F.col("centre")) > control_limit
    ).otherwise(False)
    return ewma_df.select(
        "run_id",
        "tool_id",
        "run_time",
        "smoothed",
        out_of_control.alias("out_of_control"),
    )


def zone_rule_signals(
    feed: DataFrame, history: DataFrame, sensor: str = LEADING_SENSOR
) -> DataFrame:
    """Return one row per run and violated rule in `ZONE_RULES`, with the run's z-score in the `sigmas` column.

    Each tool's non-missing readings form a series, standardised by that tool's historical mean and standard deviation.
    Tools with zero historical variance produce no signals.
    """
    readings = feed.select(
        "run_id", "tool_id", "run_time", known(sensor).alias("reading")
    )
    valid_df = readings.filter(all_not_null("tool_id", "run_time", "reading"))
    z_score = F.try_divide(
        F.col("reading") - F.col("centre"), F.sqrt("variance")
    ).alias("sigmas")
    scored_df = join_lookup(
        valid_df, _tool_baselines(history, sensor), ["tool_id"]
    ).select(*valid_df.columns, z_score)

    blocks = partition_into_blocks(
        scored_df,
        RUN_ORDER,
        ["tool_id"],
        lookback=max(rule.runs for rule in ZONE_RULES.values()),
    )
    violations = {}
    for name, rule in ZONE_RULES.items():
        window = blocks.window.rowsBetween(1 - rule.runs, 0)
        is_high = F.col("sigmas") > rule.sigmas
        is_low = F.col("sigmas") < -rule.sigmas
        violations[name] = (
            F.when(is_high, F.count_if(is_high).over(window)).when(
                is_low, F.count_if(is_low).over(window)
            )
            >= rule.hits
        )
    flagged_df = drop_overlap_rows(blocks.gather().withColumns(violations))
    return (
        flagged_df.unpivot(scored_df.columns, list(violations), "rule", "is_broken")
        .filter("is_broken")
        .drop("is_broken")
    )


def yield_excursions(
    feed: DataFrame, z_threshold: float = 3.0, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each tool's weekly failure rate with that of all other tools in the same week.

    Comparing within a week avoids attributing a plant-wide problem to every tool. `z_score` is the two-proportion test
    statistic, null if only one tool ran or all outcomes are identical. `excursion` flags scores above `z_threshold`.
    """
    valid_df = feed.filter(all_not_null("tool_id", "run_time")).withColumn(
        "passed", passed(settings)
    )
    week = F.trunc(F.col("run_time").cast("date"), "week").alias("week_start")
    tool_counts = checkpoint(valid_df.groupBy("tool_id", week).agg(*outcome_counts()))
    plant_totals = tool_counts.groupBy("week_start").agg(
        F.sum("runs").alias("all_runs"), F.sum("failures").alias("all_failures")
    )

    run_count = F.col("runs")
    other_run_count = F.col("all_runs") - F.col("runs")
    tool_rate = percentage(F.col("failures"), run_count)
    other_rate = percentage(F.col("all_failures") - F.col("failures"), other_run_count)
    pooled_rate = percentage(F.col("all_failures"), F.col("all_runs"))
    z_score = F.try_divide(
        tool_rate - other_rate,
        F.sqrt(
            pooled_rate
            * (100 - pooled_rate)
            * F.try_divide("all_runs", other_run_count)
            / run_count
        ),
    )
    # Broadcast the plant totals, which have only one row per week.
    return tool_counts.join(F.broadcast(plant_totals), "week_start").select(
        *tool_counts.columns,
        tool_rate.alias("failure_rate_pct"),
        other_rate.alias("other_tools_rate_pct"),
        z_score.alias("z_score"),
        F.coalesce(z_score > z_threshold, F.lit(False)).alias("excursion"),
    )


def tool_offsets(runs: DataFrame) -> DataFrame:
    """Compute each tool's mean offset from the fleet mean per sensor, in pooled within-tool standard deviations.

    Interchangeable tools should have offsets near 0. `offset_sigmas` is null if no tool's readings vary.
    """
    aggregations = {
        "readings": "count({})",
        "mean_reading": "avg({})",
        "spread": STDDEV_SQL,
    }
    tool_stats = checkpoint(
        aggregate_per_sensor(
            runs.filter(all_not_null("tool_id")),
            get_sensor_columns(runs),
            aggregations,
            ["tool_id"],
        )
    )
    count = F.col("readings")
    degrees_of_freedom = F.greatest(F.col("readings") - 1, F.lit(0))
    fleet_stats = tool_stats.groupBy("sensor_id").agg(
        F.try_divide(F.sum(count * F.col("mean_reading")), F.sum(count)).alias(
            "fleet_mean"
        ),
        F.sqrt(
            F.try_divide(
                F.sum(degrees_of_freedom * F.col("spread") ** 2),
                F.sum(degrees_of_freedom),
            )
        ).alias("within_tool_std"),
    )
    offset = F.try_divide(
        F.col("mean_reading") - F.col("fleet_mean"), "within_tool_std"
    )
    # Broadcast the fleet statistics, which have only one row per sensor.
    return (
        tool_stats.join(F.broadcast(fleet_stats), "sensor_id")
        .withColumn("offset_sigmas", offset)
        .drop("spread")
    )


def _tool_baselines(runs: DataFrame, sensor: str) -> DataFrame:
    """Return a checkpointed lookup table of a sensor's mean (`centre`) and `variance` per tool."""
    runs_by_tool = runs.filter(all_not_null("tool_id")).groupBy("tool_id")
    reading = known(sensor)
    return checkpoint(
        runs_by_tool.agg(
            F.avg(reading).alias("centre"), sample_variance(reading).alias("variance")
        )
    )
