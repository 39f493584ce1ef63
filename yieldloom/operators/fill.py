"""Fill missing readings by time-weighted interpolation.

Missing readings are sparse, and interpolation needs only their non-null neighbours. Only those readings go
through the neighbour windows, in long format, and the results are joined back to the runs. This is much cheaper
than windowing every sensor of every run. It all happens within the gathered blocks, with no additional shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.functions.readings import (
    SENSORS_PER_MASK,
    SLOT,
    unpivot_readings,
    missing_masks,
)
from yieldloom.functions.times import MICROS_PER_SECOND
from yieldloom.operators.blocks import BLOCK, HOME_BLOCK, Blocks
from yieldloom.operators.neighbours import Neighbours, add_neighbours
from yieldloom.schema import quoted

# Column listing the zero-based sensor positions of a run's readings that were missing before filling.
FILLED_SLOTS = "filled_slots"

_READING_NEIGHBOURS = Neighbours("reading")

# The first matching rule determines the fill value. Nothing is extrapolated.
_FILL_RULE_SQL = """CASE WHEN {v0} IS NULL AND {v1} IS NULL THEN 'none'
                     WHEN {v0} IS NULL THEN 'leading'
                     WHEN {tied} IS NOT NULL THEN 'same_time'
                     WHEN {v1} IS NULL THEN 'trailing'
                     ELSE 'linear' END"""
_FILLED_VALUE_SQL = """CASE fill_rule WHEN 'leading' THEN {v1}
                            WHEN 'same_time' THEN {tied}
                            WHEN 'trailing' THEN {v0}
                            WHEN 'linear' THEN {line} END"""


def interpolate_missing_readings(
    gathered: DataFrame, blocks: Blocks, sensors: Sequence[str]
) -> DataFrame:
    """Return one row per missing reading, with `slot`, `fill_rule`, `filled` and `span_seconds`.

    The run's non-sensor columns are preserved. `gathered` is the output of `gather_with_boundary_readings`.
    """
    time_col, _ = blocks.order
    id_cols = [column for column in gathered.columns if column not in sensors]
    masks = {
        f"_missing_{index}": mask for index, mask in enumerate(missing_masks(sensors))
    }
    adjacent_masks = {
        f"{mask}_beside": F.lag(mask, 1, 0)
        .over(blocks.window)
        .bitwiseOR(F.lead(mask, 1, 0).over(blocks.window))
        for mask in masks
    }
    same_time_window = Window.partitionBy(BLOCK, *blocks.series, time_col)
    same_time_masks = {
        f"{mask}_at_time": F.bit_or(mask).over(same_time_window) for mask in masks
    }
    # A non-null reading is required if it is adjacent to a missing one, or is the last at a timestamp that has one.
    required_masks = [
        f"{mask} | {mask}_beside | if(_next_time = {time_col}, 0L, {mask}_at_time)"
        for mask in masks
    ]
    runs = (
        gathered.withColumns(masks)
        .withColumns(
            adjacent_masks | {"_next_time": F.lead(time_col).over(blocks.window)}
        )
        .withColumns(same_time_masks)
        .filter(f"({' | '.join(required_masks)}) <> 0")
        .withColumn("_matters", F.expr(f"array({', '.join(required_masks)})"))
    )
    readings = unpivot_readings(runs, sensors, [*id_cols, "_matters"], columnar=False)
    readings = readings.filter(
        f"getbit(_matters[int({SLOT} div {SENSORS_PER_MASK})], {SLOT} % {SENSORS_PER_MASK}) = 1"
    )
    return (
        add_neighbours(readings, blocks, ["reading"], [SLOT])
        .filter("reading IS NULL")
        .withColumn("fill_rule", _READING_NEIGHBOURS.expr(_FILL_RULE_SQL))
        .select(
            *id_cols,
            SLOT,
            "fill_rule",
            _READING_NEIGHBOURS.expr(_FILLED_VALUE_SQL).alias("filled"),
            (
                _READING_NEIGHBOURS.expr("if(fill_rule = 'linear', {t1} - {t0}, NULL)")
                / MICROS_PER_SECOND
            ).alias("span_seconds"),
        )
    )


def interpolate(
    gathered: DataFrame, blocks: Blocks, sensors: Sequence[str]
) -> DataFrame:
    """Fill the missing readings in the output of `gather_with_boundary_readings` and add `FILLED_SLOTS`."""
    id_aliases = {
        column: f"_patch_{column}"
        for column in gathered.columns
        if column not in sensors
    }
    # Boundary rows replicated from other blocks do not belong to this block and need no filling.
    filled_readings = interpolate_missing_readings(gathered, blocks, sensors).filter(
        F.col(HOME_BLOCK).isNotNull()
    )
    # `collect_list` drops nulls, so use NaN as a placeholder for readings that cannot be filled.
    values = F.collect_list(F.coalesce("filled", F.lit(float("nan")))).alias("_values")
    fills_per_run = filled_readings.groupBy(*id_aliases).agg(
        F.collect_list(SLOT).alias("_slots"), values
    )
    fill_template = "nanvl(get(_values, int(array_position(_slots, {})) - 1), NULL)"

    # The sort key alone identifies a run. Joining on the other columns too makes both sides require the same
    # columns of `gathered`, so Spark can reuse one shuffle exchange.
    key_cols = (BLOCK, *blocks.series, *blocks.order)
    join_conditions = [f"{column} = {id_aliases[column]}" for column in key_cols]
    join_conditions += [
        f"{quoted(column)} <=> {quoted(alias)}"
        for column, alias in id_aliases.items()
        if column not in key_cols
    ]
    joined = gathered.join(
        fills_per_run.withColumnsRenamed(id_aliases).hint("merge"),
        F.expr(" AND ".join(join_conditions)),
        "left",
    )
    return joined.selectExpr(
        *map(quoted, id_aliases),
        *(
            f"coalesce({sensor}, {fill_template.format(slot)}) AS {sensor}"
            for slot, sensor in enumerate(sensors)
        ),
        f"sort_array(coalesce(_slots, array())) AS {FILLED_SLOTS}",
    )
