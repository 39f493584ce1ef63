"""Publish a store's standard reports and chart datasets as separate tables."""

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.analysis import failures, findings, sensors, trends
from yieldloom.functions.times import period_label
from yieldloom.operators.ordering import with_position_single_partition
from yieldloom.schema import RUN_ORDER
from yieldloom.session import run_concurrently
from yieldloom.sources.publication import Publication
from yieldloom.sources.store import StarSchema

log = logging.getLogger(__name__)

OPENING_RUNS = 20


def publish_reports(tables: StarSchema, folder: str) -> dict[str, DataFrame]:
    """Replace the six standard reports under `folder`, each with a `position` row number column.

    Also registers the input tables as views for ad hoc SQL. Returns the stored reports, keyed by name.
    """
    tables.register_views()
    # The change and rolling average use only preceding rows, so the input can be limited to the first runs.
    first_runs = tables.fact.orderBy(*RUN_ORDER).limit(OPENING_RUNS)
    reports = {
        "sensors": lambda: with_position_single_partition(tables.sensors, "sensor_id"),
        "change": lambda: with_position_single_partition(
            trends.run_over_run_change_single_partition(first_runs), *RUN_ORDER
        ),
        "rolling": lambda: with_position_single_partition(
            trends.rolling_average_single_partition(first_runs), *RUN_ORDER
        ),
        "monthly": lambda: with_position_single_partition(
            failures.monthly_failure_rate(tables.fact), "month"
        ),
        "ranking": lambda: with_position_single_partition(
            failures.highest_failures(tables.fact), F.desc("sensor_01"), "run_id"
        ),
        "quality": lambda: findings.number_findings(tables.quality_log),
    }
    return _publish(tables, reports, folder)


def publish_charts(tables: StarSchema, folder: str) -> dict[str, DataFrame]:
    """Replace the trend, correlation, timeline and quality chart datasets under `folder`.

    Returns the stored datasets, keyed by name.
    """
    charts = {
        "trend": lambda: trends.trend_points(tables.fact),
        "correlation": lambda: sensors.outcome_correlation(tables.fact),
        "timeline": lambda: failures.failure_timeline(tables.fact),
        "quality": lambda: findings.totals_by_category(tables.quality_log),
    }
    published = _publish(tables, charts, folder)
    run_count, pass_count = (
        published["timeline"]
        .agg(F.zeroifnull(F.sum("runs")), F.zeroifnull(F.sum("passes")))
        .first()
    )
    log.info("Charted %d runs, of which %d failed", run_count, run_count - pass_count)
    return published


def publish_analyses(
    tables: StarSchema, folder: str
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Replace the reports under `<folder>/reports` and the chart datasets under `<folder>/charts`, and return both."""
    jobs = [
        partial(publish_reports, tables, f"{folder}/reports"),
        partial(publish_charts, tables, f"{folder}/charts"),
    ]
    return tuple(run_concurrently(tables.fact.sparkSession, jobs))


def failure_summary(
    reports: Mapping[str, DataFrame], charts: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the failure-related outputs of `publish_analyses`: trend, ranking, correlation and timeline."""
    correlations = charts["correlation"].join(
        reports["sensors"], "sensor_id", "left_semi"
    )
    report_specs = {
        "trend": (charts["trend"], F.col("run_id"), "sensor_01"),
        "ranking": (
            reports["ranking"],
            F.col("run_id"),
            "sensor_01_rank_among_failures",
        ),
        "correlation": (correlations, F.col("sensor_id"), "r"),
        "timeline": (
            charts["timeline"],
            period_label(F.col("month_end")),
            "failure_rate_pct",
        ),
    }
    projections = (
        df.select(
            F.lit(name), item.cast("string"), _cast_or_null(measure, "double")
        ).toDF("report", "item", "measure")
        for name, (df, item, measure) in report_specs.items()
    )
    return reduce(DataFrame.unionByName, projections)


def combine_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the outputs of `publish_reports`, keeping each row's run ID or label and its primary measure."""
    report_specs = {
        "sensors": (None, "sensor_id", None),
        "change": ("run_id", None, "sensor_01_delta"),
        "rolling": ("run_id", None, "sensor_01_rolling_10_sql"),
        "monthly": (None, "month", "failure_rate_pct"),
        "ranking": ("run_id", None, "sensor_01_rank_among_failures"),
        "quality": (None, "check_name", "finding_count"),
    }
    projections = (
        reports[name].select(
            F.lit(name).alias("report"),
            _cast_or_null("position", "long").alias("position"),
            _cast_or_null(run_id, "long").alias("run_id"),
            _cast_or_null(label, "string").alias("label"),
            _cast_or_null(measure, "double").alias("measure"),
        )
        for name, (run_id, label, measure) in report_specs.items()
    )
    return reduce(DataFrame.unionByName, projections)


def combine_charts(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the outputs of `publish_charts`, splitting the trend into one chart per outcome."""
    chart_specs = {
        "trend": (
            F.concat(F.lit("trend_"), F.lower("outcome")),
            "run_id",
            "run_time",
            "sensor_01",
        ),
        "correlation": (F.lit("correlation"), "sensor_id", None, "r"),
        "timeline": (F.lit("timeline"), "month_end", None, "failure_rate_pct"),
        "quality": (F.lit("quality"), "category", None, "total"),
    }
    projections = (
        charts[name].select(
            chart.alias("chart"),
            _cast_or_null(item, "string").alias("item"),
            _cast_or_null(timestamp, "timestamp_ntz").alias("at_time"),
            _cast_or_null(measure, "double").alias("measure"),
        )
        for name, (chart, item, timestamp, measure) in chart_specs.items()
    )
    return reduce(DataFrame.unionByName, projections)


def _publish(
    tables: StarSchema, builders: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    spark = tables.fact.sparkSession
    with Publication(spark, folder).new_edition() as snapshot:

        def write_output(name: str) -> DataFrame:
            return snapshot.write(name, builders[name]())

        published = run_concurrently(
            spark, [partial(write_output, name) for name in builders]
        )
    log.info("Published %s in %s", ", ".join(builders), snapshot.folder)
    return dict(zip(builders, published, strict=True))


def _cast_or_null(column: str | None, data_type: str) -> Column:
    return (F.col(column) if column else F.lit(None)).cast(data_type)
