"""Assign readings to per-sensor deciles without ranking them.

A reading's decile is 1 + floor(10 * k / n), where k of the n readings are strictly smaller, so ties share a decile.
At least d tenths of the readings are smaller if and only if it exceeds the ceil(d * n / 10)-th smallest reading.
Nine order statistics per sensor are therefore enough to bin every reading.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.functions.readings import count_true, all_not_null, unpivot_readings
from yieldloom.operators.quantiles import join_sensor_table, compute_order_statistics

DECILES = range(1, 11)

_BOUNDARY_COLUMNS = {decile: f"cut_{decile}" for decile in DECILES[:-1]}


def compute_decile_boundaries(runs: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Compute `known_count` and the upper boundaries of the first nine deciles for each sensor slot."""
    ranks = {
        column: F.expr(f"(known_count * {decile} - 1) DIV 10")
        for decile, column in _BOUNDARY_COLUMNS.items()
    }
    return compute_order_statistics(
        runs, sensors, ranks, [Fraction(decile, 10) for decile in _BOUNDARY_COLUMNS]
    )


def assign_deciles(
    runs: DataFrame,
    sensors: Sequence[str],
    boundaries: DataFrame,
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Return the non-null readings in long format, each assigned a `decile` based on `boundaries`."""
    decile = 1 + count_true(
        [F.col("reading") > F.col(column) for column in _BOUNDARY_COLUMNS.values()]
    )
    readings = unpivot_readings(runs, sensors, keep).filter(all_not_null("reading"))
    return join_sensor_table(readings, boundaries).select(
        *readings.columns, decile.alias("decile")
    )
