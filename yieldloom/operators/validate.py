"""The validate stage: four data quality checks that report on the input runs without modifying them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.config import DEFAULTS, Settings
from yieldloom.functions.readings import all_not_null
from yieldloom.functions.times import format_duration
from yieldloom.operators.gaps import compute_activity_spans, with_idle_time
from yieldloom.operators.outliers import count_outliers, compute_exact_fences

# Values written to the quality log: check names (the two prefixes are followed by a sensor ID), severity and
# the action recorded for each check. Dashboards match on these exact strings.
DUPLICATE_CHECK = "duplicate_timestamps"
NULL_CHECK_PREFIX = "null_"
OUTLIER_CHECK_PREFIX = "outlier_"
GAP_CHECK = "freshness_gaps"
SEVERITY = "warning"
DUPLICATE_ACTION = "kept, both are real distinct runs"
NULL_ACTION = "flagged for interpolation"
OUTLIER_ACTION = "flagged (kept, not removed -- real process extremes can be meaningful for failure prediction)"
GAP_ACTION_PREFIX = "largest real gap: "


def quality_log(
    runs_df: DataFrame,
    sensor_cols: Sequence[str],
    series_cols: Sequence[str] = (),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count duplicate timestamps, missing readings, extreme outliers and freshness gaps.

    Each series is checked against its own outlier fences and timeline. Runs with a null series key are
    excluded. The result has `series_cols`, `check_name`, `severity`, `finding_count` and `action_text`.
    Checks with no findings are omitted.
    """
    runs_df = runs_df.filter(all_not_null(*series_cols))
    findings_df = _check_timestamps(runs_df, series_cols, settings)
    if sensor_cols:
        findings_df = findings_df.unionByName(
            _check_readings(runs_df, sensor_cols, series_cols, settings)
        )
    return findings_df.filter(F.col("finding_count") > 0)


def _check_timestamps(
    runs_df: DataFrame, series_cols: Sequence[str], settings: Settings
) -> DataFrame:
    timestamp_counts_df = runs_df.groupBy(*series_cols, "run_time").count()
    spans_df = compute_activity_spans(
        timestamp_counts_df,
        series_cols,
        settings,
        [F.sum(F.col("count") - 1).alias("extra_runs")],
    )
    totals_df = (
        with_idle_time(spans_df, series_cols, settings)
        .groupBy(*series_cols)
        .agg(
            F.sum("extra_runs").alias("extra_runs"),
            F.count_if("is_gap").alias("gaps"),
            F.max("idle_micros").alias("longest"),
        )
    )
    gap_action = F.concat(F.lit(GAP_ACTION_PREFIX), format_duration(F.col("longest")))
    findings = F.array(
        _finding_struct(F.lit(DUPLICATE_CHECK), "extra_runs", F.lit(DUPLICATE_ACTION)),
        _finding_struct(F.lit(GAP_CHECK), "gaps", gap_action),
    )
    return totals_df.select(*series_cols, F.inline(findings))


def _check_readings(
    runs_df: DataFrame,
    sensor_cols: Sequence[str],
    series_cols: Sequence[str],
    settings: Settings,
) -> DataFrame:
    counts_df = count_outliers(
        runs_df,
        sensor_cols,
        compute_exact_fences(runs_df, sensor_cols, series_cols, settings),
        series_cols,
    )
    findings = F.array(
        _finding_struct(
            F.concat(F.lit(NULL_CHECK_PREFIX), "sensor_id"),
            "null_count",
            F.lit(NULL_ACTION),
        ),
        _finding_struct(
            F.concat(F.lit(OUTLIER_CHECK_PREFIX), "sensor_id"),
            "outlier_count",
            F.lit(OUTLIER_ACTION),
        ),
    )
    return counts_df.select(*series_cols, F.inline(findings))


def _finding_struct(check_name: Column, count_col: str, action: Column) -> Column:
    return F.struct(
        check_name.alias("check_name"),
        F.lit(SEVERITY).alias("severity"),
        F.col(count_col).alias("finding_count"),
        action.alias("action_text"),
    )
