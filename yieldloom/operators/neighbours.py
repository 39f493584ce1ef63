"""Find the nearest non-null readings before and after each run, across block boundaries.

A sensor can be null for any number of blocks, so a fixed overlap is not enough. Instead, one aggregation finds
the non-null readings at the boundaries of every block, and those few points are replicated to the blocks that need
them. Each block then has the same nearest non-null readings for every sensor as a global window would.

This module expects blocks ordered by (time, id), with no null keys and with missing readings stored as null.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.functions.readings import (
    SLOT,
    all_not_null,
    unpivot_readings,
    missing_masks,
    readings_array,
)
from yieldloom.functions.times import epoch_micros
from yieldloom.operators.blocks import BLOCK, HOME_BLOCK, LAST_BLOCK, Blocks
from yieldloom.operators.joins import join_lookup
from yieldloom.schema import quoted
from yieldloom.sources.scratch import checkpoint

_MICROS = "_micros"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
# Small enough that most runs share the same null pattern within a batch of sensors.
_SENSORS_PER_PATTERN = 16


@dataclass(frozen=True)
class Neighbours:
    """Expressions over the nearest non-null readings of one sensor, valid on the output of `add_neighbours`."""

    sensor: str

    def sql(self, template: str) -> str:
        """Expand the placeholders of a SQL template to this sensor's columns.

        `{v}`, `{t}`: the current run's reading and its timestamp in microseconds.
        `{v0}`, `{t0}`: the previous non-null reading and its timestamp. `{v1}`, `{t1}`: the next one.
        `{tied}`: the last non-null reading among all runs with the same timestamp.
        `{line}`: the linear interpolation between (t0, v0) and (t1, v1), evaluated at t.
        """
        placeholders = {
            key: quoted(f"_{key}_{self.sensor}")
            for key in ("v0", "t0", "v1", "t1", "tied")
        }
        placeholders |= {"v": quoted(self.sensor), "t": _MICROS}
        interpolation = (
            "({v0} + try_divide(({v1} - {v0}) * ({t} - {t0}), {t1} - {t0}))".format(
                **placeholders
            )
        )
        return template.format(line=interpolation, **placeholders)

    def expr(self, template: str) -> Column:
        """Expand a template with `sql` and return it as a Column."""
        return F.expr(self.sql(template))

    @property
    def forward(self) -> Column:
        """The forward-filled value: the last non-null reading at or before the run."""
        return self.expr("coalesce({v}, {v0})")

    @property
    def backward(self) -> Column:
        """The backward-filled value: the first non-null reading at or after the run."""
        return self.expr("coalesce({v}, {v1})")


def gather_with_boundary_readings(blocks: Blocks, sensors: Sequence[str]) -> DataFrame:
    """Gather the blocks, adding synthetic runs that hold only the boundary readings needed from other blocks.

    Each segment (see `_get_boundary_readings`) replicates its `tail` forward as far as the next segment with a
    non-null reading, and its `head` and `tied` backward as far as the previous one. The windows hold at most two
    rows per block.

    Most sensors' boundary readings come from the same few runs, so they are grouped into one row per run. With one
    row per reading, the number of nulls added to each block would be quadratic in the number of sensors.
    """
    if blocks.count == 1:
        return blocks.gather()
    time_col, id_col = blocks.order
    partition_clause = "PARTITION BY " + ", ".join((*blocks.series, SLOT))
    asc_window = f"{partition_clause} ORDER BY {HOME_BLOCK}, {LAST_BLOCK}"
    desc_window = f"{partition_clause} ORDER BY {HOME_BLOCK} DESC, {LAST_BLOCK} DESC"
    boundaries = _get_boundary_readings(blocks, sensors).selectExpr(
        "* EXCEPT (tied)",
        f"min(tied) OVER ({desc_window}) AS tied",
        f"""coalesce(max(nvl2(head, {HOME_BLOCK}, NULL)) OVER ({asc_window} {_PRECEDING_ROWS_FRAME}),
                     min({HOME_BLOCK}) OVER ({asc_window})) AS reach_from""",
        f"""coalesce(min(nvl2(head, {LAST_BLOCK}, NULL)) OVER ({desc_window} {_PRECEDING_ROWS_FRAME}),
                     max({LAST_BLOCK}) OVER ({desc_window})) AS reach_to""",
    )
    points = f"""CASE WHEN {BLOCK} < {HOME_BLOCK} THEN array(head, struct(tied.at, ~tied.id AS id, tied.reading))
                      WHEN {BLOCK} > {LAST_BLOCK} THEN array(tail) END"""
    reading_template = "get(_values, int(array_position(_slots, {})) - 1)"
    reading_exprs = (
        f"{reading_template.format(slot)} AS {quoted(sensor)}"
        for slot, sensor in enumerate(sensors)
    )
    replicated = (
        boundaries.filter("head IS NOT NULL")
        .selectExpr("*", f"explode(sequence(reach_from, reach_to)) AS {BLOCK}")
        .selectExpr(*blocks.series, BLOCK, SLOT, f"inline({points})")
        .groupBy(*blocks.series, BLOCK, "at", "id")
        .agg(
            F.collect_list(SLOT).alias("_slots"),
            F.collect_list("reading").alias("_values"),
        )
    )
    boundary_runs = checkpoint(replicated).selectExpr(
        *blocks.series, BLOCK, f"at AS {time_col}", f"id AS {id_col}", *reading_exprs
    )
    # A downstream join would infer this filter on only one side, which would prevent shuffle exchange reuse.
    return blocks.gather(boundary_runs).filter(all_not_null(*blocks.series))


def add_neighbours(
    gathered: DataFrame,
    blocks: Blocks,
    columns: Sequence[str],
    extra_partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the `Neighbours` helper columns for each of `columns`, also partitioning by any `extra_partition_cols`.

    Each block is sorted once, before any column is added, and both directions reuse that order. The sort therefore
    holds only the values the block was sized for. Spark prunes unused window expressions.
    """
    time_col, id_col = blocks.order
    partition_cols = (BLOCK, *blocks.series, *extra_partition_cols)
    partition_clause = "PARTITION BY " + ", ".join(partition_cols)
    # Look ahead with `lead`, which needs a single pass. Spark recomputes a frame that ends at
    # UNBOUNDED FOLLOWING for every row, which is quadratic.
    over_following = (
        f" IGNORE NULLS OVER ({partition_clause} ORDER BY {time_col}, {id_col})"
    )
    over_preceding = f" OVER ({partition_clause} ORDER BY {time_col}, {id_col} {_PRECEDING_ROWS_FRAME})"
    over_same_time = f" OVER ({partition_clause}, {time_col})"
    window_passes = (
        (
            "lead({v})" + over_following + " AS {v1}",
            "lead(nvl2({v}, {t}, NULL))" + over_following + " AS {t1}",
            "last({v}, true)" + over_preceding + " AS {v0}",
            "max(nvl2({v}, {t}, NULL))" + over_preceding + " AS {t0}",
        ),
        (
            "max_by({v}, nvl2({v}, "
            + id_col
            + ", NULL))"
            + over_same_time
            + " AS {tied}",
        ),
    )
    gathered = gathered.sortWithinPartitions(*partition_cols, time_col, id_col)
    gathered = gathered.withColumn(
        _MICROS, epoch_micros(F.col(time_col)).cast("double")
    )
    for templates in window_passes:
        gathered = gathered.selectExpr(
            "*",
            *(Neighbours(column).sql(sql) for sql in templates for column in columns),
        )
    return gathered


def _get_boundary_rows(blocks: Blocks, sensors: Sequence[str]) -> DataFrame:
    """Return the rows at each segment's boundary timestamps, plus any rows with a null timestamp.

    The boundaries are the start of the segment and each sensor's first and last non-null reading in it.

    Spark computes min/max over whole rows by sorting a task's entire input, but over timestamps it uses a hash
    aggregate with one entry per segment and sensor. Many rows can share a timestamp if a clock is stuck, so the
    result is repartitioned into one task per block.
    """
    time_col, _ = blocks.order
    segment_keys = [*blocks.series, HOME_BLOCK, LAST_BLOCK]
    non_null_time = f"nvl2(reading, {time_col}, NULL)"
    boundary_times = (
        unpivot_readings(
            blocks.rows, sensors, [*segment_keys, time_col], columnar=False
        )
        .groupBy(*segment_keys, SLOT)
        .agg(
            F.expr(
                f"array(NULL, min({time_col}), min({non_null_time}), max({non_null_time})) AS _times"
            )
        )
        .selectExpr(*blocks.series, f"explode(_times) AS {time_col}")
        .distinct()
    )
    return join_lookup(
        blocks.rows, checkpoint(boundary_times), boundary_times.columns
    ).repartitionById(blocks.count, F.col(HOME_BLOCK))


def _get_boundary_readings(blocks: Blocks, sensors: Sequence[str]) -> DataFrame:
    """Return three non-null readings per sensor and segment (the rows of a series assigned to the same blocks).

    `head` is the first, `tail` is the last, and `tied` is the last with the same timestamp as `head`. The id in
    `tied` is bitwise inverted, so the minimum struct has the highest id at the earliest timestamp. All three are
    null if the sensor has no readings in the segment.

    Rows are pre-aggregated by null pattern. Most rows have no nulls, so this compares each row three times
    instead of three times per sensor.
    """
    time_col, id_col = blocks.order
    segment_keys = [*blocks.series, HOME_BLOCK, LAST_BLOCK]
    start_slots = range(0, len(sensors), _SENSORS_PER_PATTERN)

    def build_pattern_struct(start_slot: int, missing_mask: Column) -> Column:
        readings = readings_array(
            sensors[start_slot : start_slot + _SENSORS_PER_PATTERN]
        ).alias("readings")
        run_struct = F.struct(
            F.col(time_col).alias("at"), F.col(id_col).alias("id"), readings
        )
        return F.struct(
            F.lit(start_slot).alias("first"),
            missing_mask.alias("missing"),
            run_struct.alias("run"),
        )

    patterns = F.array(
        *map(
            build_pattern_struct,
            start_slots,
            missing_masks(sensors, _SENSORS_PER_PATTERN),
        )
    )
    return (
        _get_boundary_rows(blocks, sensors)
        .select(*segment_keys, F.inline_outer(patterns))
        .groupBy(*segment_keys, "first", "missing")
        .agg(
            F.expr(
                "array(min(run), max(run), min_by(run, struct(run.at, ~run.id))) AS extremes"
            )
        )
        .selectExpr(*segment_keys, "first", "inline_outer(extremes)")
        .selectExpr(
            *segment_keys,
            "first",
            "at",
            "id",
            "posexplode_outer(readings) AS (offset, reading)",
        )
        .withColumn(SLOT, F.col("first") + F.col("offset"))
        .groupBy(*segment_keys, SLOT)
        .agg(
            F.expr("min(nvl2(reading, struct(at, id, reading), NULL)) AS head"),
            F.expr("max(nvl2(reading, struct(at, id, reading), NULL)) AS tail"),
            F.expr("min(nvl2(reading, struct(at, ~id AS id, reading), NULL)) AS tied"),
        )
    )
