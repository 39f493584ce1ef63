"""Row numbers, ranks and running totals over series of any length."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.operators.blocks import (
    BLOCK,
    HOME_BLOCK,
    Blocks,
    partition_into_blocks,
    is_in_home_block,
    drop_overlap_rows,
)
from yieldloom.operators.joins import join_lookup, join_null_safe
from yieldloom.sources.scratch import checkpoint


def _gather_with_running_aggregate(
    blocks: Blocks,
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[str, str], Column],
) -> DataFrame:
    """Gather the blocks and add each value's running `aggregate` from the start of the series to the current row.

    `combine` merges the running result within a block with that of the series' preceding blocks. Only a series that
    crosses a block boundary has preceding blocks, so the broadcast offset table has fewer rows than there are blocks.
    """
    offset_cols = {name: f"_before_{name}" for name in values}
    block_aggregates = blocks.rows.groupBy(
        *blocks.series, F.col(HOME_BLOCK).alias(BLOCK)
    ).agg(*(aggregate(value).alias(name) for name, value in values.items()))
    preceding_window = (
        Window.partitionBy(*blocks.series)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = block_aggregates.select(
        *blocks.series,
        BLOCK,
        *(
            aggregate(name).over(preceding_window).alias(offset)
            for name, offset in offset_cols.items()
        ),
    ).dropna(how="all", subset=list(offset_cols.values()))

    running_window = blocks.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_aggregates = blocks.gather().withColumns(
        {
            name: aggregate(F.when(is_in_home_block(), value)).over(running_window)
            for name, value in values.items()
        }
    )
    joined = join_null_safe(
        local_aggregates, F.broadcast(block_offsets), [BLOCK, *blocks.series], "left"
    )
    return joined.withColumns(
        {name: combine(name, offset) for name, offset in offset_cols.items()}
    ).drop(*offset_cols.values())


def gather_with_running_totals(
    blocks: Blocks, weights: Mapping[str, Column]
) -> DataFrame:
    """Gather the blocks and add each weight's running total from the start of the series to the current row."""
    return _gather_with_running_aggregate(
        blocks,
        weights,
        F.sum,
        lambda local, offset: F.zeroifnull(local) + F.zeroifnull(offset),
    )


def with_running_maxima(
    df: DataFrame,
    order_cols: Sequence[str],
    values: Mapping[str, Column],
    series: Sequence[str] = (),
) -> DataFrame:
    """Add the running maximum of each value, ordered by `order_cols`, which must be unique within a series."""
    return drop_overlap_rows(
        _gather_with_running_aggregate(
            partition_into_blocks(df, order_cols, series), values, F.max, F.greatest
        )
    )


def with_running_totals(
    df: DataFrame,
    order_cols: Sequence[str],
    weights: Mapping[str, Column],
    series: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of each weight, ordered by `order_cols`, which must be unique within a series."""
    return drop_overlap_rows(
        gather_with_running_totals(
            partition_into_blocks(df, order_cols, series), weights
        )
    )


def with_position(
    df: DataFrame, order_cols: Sequence[str], series: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, a 1-based row number ordered by `order_cols`, which must be unique within a series."""
    return with_running_totals(df, order_cols, {"position": F.lit(1)}, series)


def with_rank(df: DataFrame, order_cols: Sequence[str], output_col: str) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows that sort strictly earlier. Ties are counted, not sorted."""
    tie_counts = checkpoint(df.groupBy(*order_cols).agg(F.count("*").alias("_ties")))
    totals = with_running_totals(tie_counts, order_cols, {"_through": F.col("_ties")})
    ranks = totals.select(
        *order_cols, (F.col("_through") - F.col("_ties") + 1).alias(output_col)
    )
    return join_lookup(df, checkpoint(ranks), order_cols)


def with_position_single_partition(
    df: DataFrame, *order_cols: str | Column
) -> DataFrame:
    """Add `position` in a single partition. Use only for results bounded by a limit, sensor count or date range."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order_cols)))
