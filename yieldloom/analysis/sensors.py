"""Sensor analysis: correlation with the outcome, redundancy and feature selection stability."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from yieldloom.config import DEFAULTS, Settings
from yieldloom.functions.readings import (
    SLOT,
    all_not_null,
    unpivot_readings,
    passed,
    slot_name,
)
from yieldloom.functions.stats import round_for_ranking, correlation, zero_if_negligible
from yieldloom.functions.times import month_start, period_label
from yieldloom.operators.covariance import compute_pairwise_correlations
from yieldloom.operators.ordering import with_position_single_partition
from yieldloom.operators.selection import (
    selection_sort_key,
    merge_profiles,
    profile_sensors,
    with_sensor_ids,
)
from yieldloom.schema import get_raw_sensor_columns, get_sensor_columns
from yieldloom.session import create_small_dataframe
from yieldloom.sources.scratch import checkpoint


def outcome_correlation(runs: DataFrame) -> DataFrame:
    """Return each stored sensor's correlation `r` with `passed`, and flag the strongest.

    A negative `r` means that higher readings are associated with failure.
    """
    sensors = get_sensor_columns(runs)
    correlations = (
        unpivot_readings(runs, sensors, ["passed"])
        .groupBy(SLOT)
        .agg(correlation(F.col("reading"), F.col("passed")).alias("r"))
        .select(slot_name(sensors).alias("sensor_id"), "r")
    )
    r = round_for_ranking(F.col("r"))
    is_strongest = F.coalesce(
        F.abs(r) == F.max(F.abs(r)).over(Window.partitionBy()), F.lit(False)
    )
    return with_position_single_partition(
        correlations.withColumn("strongest", is_strongest),
        r.asc_nulls_last(),
        "sensor_id",
    )


def screen_against_outcome(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each raw sensor's mean by outcome and its correlation with `passed`, ignoring missing readings."""
    sensors = get_raw_sensor_columns(raw)
    reading = F.col("reading")
    outcome = F.col("passed")
    aggregates = {
        "mean_passed": F.avg(F.when(outcome == 1, reading)),
        "mean_failed": F.avg(F.when(outcome == 0, reading)),
        "r": correlation(reading, outcome),
    }
    return (
        unpivot_readings(raw, sensors, [passed(settings).alias("passed")])
        .groupBy(SLOT)
        .agg(
            F.count(reading).alias("known_runs"),
            *(
                zero_if_negligible(expr).alias(name)
                for name, expr in aggregates.items()
            ),
        )
        .select(slot_name(sensors).alias("column_name"), "known_runs", *aggregates)
    )


def get_qualifying_sensors(raw: DataFrame, settings: Settings = DEFAULTS) -> list[Row]:
    """Return the eligible raw sensors sorted by `column_name`, with `mean` and `merit` (1 is the highest variance)."""
    eligible = profile_sensors(raw, settings=settings).filter("eligible")
    ranked = with_position_single_partition(eligible, selection_sort_key())
    return sorted(
        ranked.select("column_name", "mean", F.col("position").alias("merit")).collect()
    )


def correlation_matrix(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the pairwise correlations of eligible raw sensors, using the runs where both readings are present."""
    sensors = [sensor.column_name for sensor in get_qualifying_sensors(raw, settings)]
    return compute_pairwise_correlations(raw, sensors).select(
        slot_name(sensors, "a").alias("column_a"),
        slot_name(sensors, "b").alias("column_b"),
        "shared_runs",
        zero_if_negligible(F.col("r")).alias("r"),
    )


def group_correlated_sensors(
    raw: DataFrame, threshold: float = 0.95, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group eligible sensors into connected components, with an edge wherever |r| is at least `threshold`.

    The sensor with the highest variance represents each group. The graph has at most one node per source column,
    so Spark computes the edges and the components are found on the driver.
    """
    eligible = get_qualifying_sensors(raw, settings)
    names = [sensor.column_name for sensor in eligible]
    edges = (
        compute_pairwise_correlations(raw, names)
        .filter(F.abs("r") >= threshold)
        .select("a", "b")
        .collect()
    )
    rows = []
    for component in _connected_components(len(names), edges):
        representative = names[min(component, key=lambda slot: eligible[slot].merit)]
        rows += [(names[slot], representative, len(component)) for slot in component]
    return create_small_dataframe(
        raw.sparkSession,
        sorted(rows),
        "column_name string, representative string, group_size int",
    )


def selection_by_month(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Select sensors independently for each month, and include each one's ID from the full-table selection."""
    with_month = raw.withColumn("_month", month_start(F.col("run_time")))
    monthly_profiles = checkpoint(profile_sensors(with_month, ["_month"], settings))
    overall_selection = with_sensor_ids(
        merge_profiles(monthly_profiles, settings), settings=settings
    )
    # Small enough to broadcast: one row per source column.
    overall_ids = F.broadcast(
        overall_selection.select(
            "column_name", F.col("sensor_id").alias("overall_sensor_id")
        )
    )
    monthly_selection = with_sensor_ids(monthly_profiles, ["_month"], settings).filter(
        all_not_null("sensor_id")
    )
    return monthly_selection.join(overall_ids, "column_name").select(
        period_label(F.col("_month")).alias("month"),
        "sensor_id",
        F.col("column_name").alias("source_column"),
        "variance",
        "overall_sensor_id",
    )


def _connected_components(
    num_nodes: int, edges: Iterable[Sequence[int]]
) -> set[frozenset[int]]:
    components = {node: frozenset([node]) for node in range(num_nodes)}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return set(components.values())
