"""Range-partition ordered series into balanced blocks, so that window functions run in parallel across executors.

`Window.orderBy(time)` shuffles the whole plant's history into one partition, and `Window.partitionBy(tool)` does
the same for a high-volume tool. This module instead splits rows at boundaries sampled from the full sort key
(series, time, id). Because that key is unique, a skewed tool or even a single heavily repeated timestamp is
distributed over as many blocks as its row count requires.

The boundaries are literals in the query plan. Block assignment therefore depends only on the row itself, and stays
deterministic when a task is recomputed after executor loss.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from yieldloom.functions.readings import count_true
from yieldloom.session import rows_per_task, get_values_per_task

HOME_BLOCK = "_home_block"
FIRST_BLOCK = "_first_block"
LAST_BLOCK = "_last_block"
BLOCK = "_block"

# Caps the size of the sample, the boundary list and every per-block summary. Beyond it, blocks grow and spill instead.
MAX_BLOCKS = 65_536
MIN_BLOCK_ROWS = 500
MIN_SAMPLES_PER_BLOCK = 128
MAX_OVERLAP_FRACTION = 0.05

_SORT_KEY = "_sort_key"
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Blocks:
    """Rows labelled with their block assignments. Create an instance with `partition_into_blocks`.

    Attributes:
        rows: The input plus `HOME_BLOCK`, the block that owns the row, and `FIRST_BLOCK` and `LAST_BLOCK`, the
            range of blocks that need it for lookback or lookahead.
        series: Columns that identify each independent series. Empty for one plant-wide series.
        order: Sort columns within a series, ascending with nulls first.
        count: The number of blocks, at most `MAX_BLOCKS`.
    """

    rows: DataFrame
    series: tuple[str, ...]
    order: tuple[str, ...]
    count: int

    @property
    def window(self) -> WindowSpec:
        """The ordered window partitioned by block and series, for use on the output of `gather`."""
        return Window.partitionBy(BLOCK, *self.series).orderBy(*self.order)

    def gather(self, context_df: DataFrame | None = None) -> DataFrame:
        """Shuffle each block into its own partition, with replicated overlap rows and any rows from `context_df`.

        Context rows must specify their target block in `BLOCK`. Pass the windowed result to `drop_overlap_rows`.
        """
        exploded_df = self.rows.withColumn(
            BLOCK, F.explode(F.sequence(FIRST_BLOCK, LAST_BLOCK))
        ).drop(FIRST_BLOCK, LAST_BLOCK)
        if context_df is not None:
            exploded_df = exploded_df.unionByName(context_df, allowMissingColumns=True)
        return exploded_df.repartitionById(self.count, F.col(BLOCK))


def is_in_home_block() -> Column:
    """Return a predicate that is true for rows in their home block and false for overlap and context rows."""
    return F.col(HOME_BLOCK).eqNullSafe(F.col(BLOCK))


def drop_overlap_rows(partitioned_df: DataFrame) -> DataFrame:
    """Drop overlap rows, context rows and the block columns, leaving each input row exactly once."""
    return partitioned_df.filter(is_in_home_block()).drop(HOME_BLOCK, BLOCK)


def partition_into_blocks(
    df: DataFrame,
    order_cols: Sequence[str],
    series_cols: Sequence[str] = (),
    lookback: int = 0,
    lookahead: int = 0,
) -> Blocks:
    """Split `df` into contiguous ranges of (`series_cols`, `order_cols`) of roughly equal size.

    Every block also receives at least `lookback` preceding rows and `lookahead` following rows. Finding this overlap
    needs no search: each sampled key belongs to an input row, so an offset of n sampled keys spans at least n rows.

    Block size is limited by both row count and value count, so wider schemas get fewer rows per task.

    The composite sort key must be unique. `df` is scanned more than once, so it should be a materialised table or
    a cheap, deterministic view of one.
    """
    spark = df.sparkSession
    key_cols = [*series_cols, *order_cols]
    rows_per_block = min(
        rows_per_task(spark), math.ceil(get_values_per_task(spark) / len(df.columns))
    )
    boundaries = _sample_boundaries(
        df.select(*key_cols), rows_per_block, lookback, lookahead
    )
    assigned_df = _assign_home_block(
        df.withColumn(_SORT_KEY, F.struct(*key_cols)), boundaries.shifted(0)
    )

    lookback_keys, lookahead_keys = (
        _key_array(assigned_df, boundaries.shifted(offset))
        for offset in (-lookback, lookahead)
    )
    home_block = F.col(HOME_BLOCK)
    in_later_blocks = [
        F.col(_SORT_KEY) >= F.get(lookback_keys, home_block + step)
        for step in range(boundaries.blocks_spanned(lookback))
    ]
    in_earlier_blocks = [
        F.col(_SORT_KEY) < F.get(lookahead_keys, home_block - 1 - step)
        for step in range(boundaries.blocks_spanned(lookahead))
    ]
    block_range = {
        FIRST_BLOCK: home_block - count_true(in_earlier_blocks),
        LAST_BLOCK: home_block + count_true(in_later_blocks),
    }
    return Blocks(
        assigned_df.withColumns(block_range).drop(_SORT_KEY),
        tuple(series_cols),
        tuple(order_cols),
        len(boundaries.ranks) + 1,
    )


@dataclass(frozen=True)
class _BlockBoundaries:
    """The `ranks` in a sorted sample at which new blocks begin, and the JSON-encoded `keys` at and around them."""

    ranks: list[int]
    keys: dict[int, str]

    def shifted(self, offset: int) -> list[str]:
        """Return the sampled key `offset` positions after each boundary."""
        return [self.keys[max(0, rank + offset)] for rank in self.ranks]

    def blocks_spanned(self, overlap: int) -> int:
        """Return the maximum number of blocks an overlap can span. This exceeds one only for very small blocks."""
        return max(
            (
                math.ceil(overlap / (stop - start))
                for start, stop in pairwise([0, *self.ranks])
            ),
            default=0,
        )


def _sample_boundaries(
    keys_df: DataFrame, rows_per_block: int, lookback: int, lookahead: int
) -> _BlockBoundaries:
    """Sort a bounded sample of the keys, and collect only those at and around evenly spaced ranks."""
    spark = keys_df.sparkSession
    row_count = keys_df.count()
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_BLOCK_ROWS
    )
    num_blocks = min(
        max(parallelism, math.ceil(row_count / rows_per_block)), MAX_BLOCKS
    )
    if num_blocks <= 1:
        return _BlockBoundaries([], {})

    samples_per_block = max(
        MIN_SAMPLES_PER_BLOCK, (lookback + lookahead) / MAX_OVERLAP_FRACTION
    )
    window = Window.orderBy(*keys_df.columns)
    ranked_df = keys_df.sample(
        fraction=min(1.0, num_blocks * samples_per_block / row_count), seed=0
    ).select(
        (F.row_number().over(window) - 1).cast("long").alias("rank"),
        F.count("*")
        .over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("size"),
        F.struct(*keys_df.columns).alias("key"),
    )

    def is_boundary(offset: int) -> Column:
        return F.expr(f"pmod((rank + {offset}) * {num_blocks}, size) < {num_blocks}")

    is_valid_boundary = is_boundary(0) & F.col("rank").between(
        1, F.col("size") - 1 - lookahead
    )
    boundary_keys_df = ranked_df.filter(
        is_boundary(0) | is_boundary(lookback) | is_boundary(-lookahead)
    )
    rows = boundary_keys_df.select(
        "rank",
        is_valid_boundary.alias("is_cut"),
        F.to_json("key", _LOSSLESS_JSON_OPTIONS).alias("key"),
    ).collect()
    return _BlockBoundaries(
        sorted(row.rank for row in rows if row.is_cut),
        {row.rank: row.key for row in rows},
    )


def _assign_home_block(df: DataFrame, boundary_keys: list[str]) -> DataFrame:
    """Add `HOME_BLOCK`, the number of sorted `boundary_keys` at or below a row's key, by unrolled binary search."""
    df = df.withColumn(HOME_BLOCK, F.lit(0))
    for depth in reversed(range(len(boundary_keys).bit_length())):
        step = 1 << depth
        midpoint = F.get(
            _key_array(df, boundary_keys[step - 1 :: 2 * step]), F.col(HOME_BLOCK)
        )
        df = df.withColumn(
            HOME_BLOCK,
            F.col(HOME_BLOCK) * 2
            + F.when(F.col(_SORT_KEY) >= midpoint, 1).otherwise(0),
        )
    return df


def _key_array(df: DataFrame, keys: list[str]) -> Column:
    return F.from_json(
        F.lit(f"[{','.join(keys)}]"),
        ArrayType(df.schema[_SORT_KEY].dataType),
        _LOSSLESS_JSON_OPTIONS,
    )
