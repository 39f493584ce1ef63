"""Measure monthly drift of incoming readings from the historical baseline used to fit limits and models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.functions.readings import (
    SLOT,
    all_not_null,
    aggregate_per_sensor,
    slot_name,
)
from yieldloom.functions.stats import STDDEV_SQL
from yieldloom.functions.times import month_start, period_label
from yieldloom.operators.deciles import (
    DECILES,
    compute_decile_boundaries,
    assign_deciles,
)
from yieldloom.schema import get_sensor_columns
from yieldloom.sources.scratch import checkpoint

# Added to every decile's count so that the logarithm stays finite for empty deciles.
SMOOTHING_PSEUDOCOUNT = 0.5

# Conventional thresholds for the population stability index (PSI).
MODERATE_PSI_THRESHOLD = 0.1
MAJOR_PSI_THRESHOLD = 0.25


def monthly_drift(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each sensor's monthly mean shift and standard deviation, scaled by its historical standard deviation."""
    sensors = get_sensor_columns(feed)
    baseline = aggregate_per_sensor(
        history, sensors, {"usual_mean": "avg({})", "usual_spread": STDDEV_SQL}
    )
    aggregations = {
        "readings": "count({})",
        "mean_reading": "avg({})",
        "spread": STDDEV_SQL,
    }
    # Broadcast the baseline, which has only one row per sensor.
    monthly_stats = aggregate_per_sensor(
        _with_month(feed), sensors, aggregations, ["month"]
    ).join(F.broadcast(baseline), "sensor_id")
    return monthly_stats.select(
        "sensor_id",
        period_label(F.col("month")).alias("month"),
        "readings",
        "mean_reading",
        F.try_divide(F.col("mean_reading") - F.col("usual_mean"), "usual_spread").alias(
            "shift"
        ),
        F.try_divide("spread", "usual_spread").alias("spread_ratio"),
    )


def monthly_psi(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the population stability index per sensor and month with readings, binned by historical deciles.

    PSI is the sum of (p - q) * ln(p / q) over the monthly proportions p and the historical proportions q. Unlike
    `monthly_drift`, it detects changes in distribution shape and is robust to occasional outliers.
    """
    sensors = get_sensor_columns(feed)
    boundaries = checkpoint(compute_decile_boundaries(history, sensors))
    baseline = _decile_proportions(assign_deciles(history, sensors, boundaries)).select(
        SLOT, F.col("shares").alias("usual")
    )
    monthly_proportions = _decile_proportions(
        assign_deciles(_with_month(feed), sensors, boundaries, ["month"]), "month"
    )

    psi_terms = F.zip_with("shares", "usual", lambda p, q: (p - q) * F.log(p / q))
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    # Broadcast the baseline proportions, which have only one row per sensor.
    return monthly_proportions.join(F.broadcast(baseline), SLOT).select(
        slot_name(sensors).alias("sensor_id"),
        period_label(F.col("month")).alias("month"),
        "readings",
        psi.alias("stability_index"),
        F.when(psi > MAJOR_PSI_THRESHOLD, "major")
        .when(psi > MODERATE_PSI_THRESHOLD, "moderate")
        .otherwise("none")
        .alias("shift"),
    )


def _with_month(feed: DataFrame) -> DataFrame:
    return feed.filter(all_not_null("run_time")).withColumn(
        "month", month_start(F.col("run_time"))
    )


def _decile_proportions(readings: DataFrame, *group_cols: str) -> DataFrame:
    total = F.count("*") + SMOOTHING_PSEUDOCOUNT * len(DECILES)
    proportions = F.array(
        *(
            (F.count_if(F.col("decile") == decile) + SMOOTHING_PSEUDOCOUNT) / total
            for decile in DECILES
        )
    )
    return readings.groupBy(SLOT, *group_cols).agg(
        F.count("*").alias("readings"), proportions.alias("shares")
    )
