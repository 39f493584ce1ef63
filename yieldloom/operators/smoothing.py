"""Exponentially weighted moving averages (EWMA) over series of any length.

The recurrence s = w * x + (1 - w) * s_previous cannot be expressed as a window function, but it is linear.
Each block is therefore smoothed independently from an initial value of zero. Its actual start value is added
afterwards, decayed by (1 - w) per row, so the history is never truncated.
"""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from yieldloom.operators.blocks import (
    BLOCK,
    HOME_BLOCK,
    partition_into_blocks,
    is_in_home_block,
)
from yieldloom.operators.joins import join_null_safe
from yieldloom.schema import RUN_ORDER
from yieldloom.sources.scratch import stage


def with_ewma(
    runs_df: DataFrame, value_col: str, alpha: float, series_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `smoothed`, the EWMA of `value_col` with weight `alpha`, initialised to each series' first reading.

    `value_col` must have no missing readings.
    """
    if not 0 < alpha <= 1:
        raise ValueError("weight must be above 0 and at most 1")
    blocks = partition_into_blocks(
        runs_df, RUN_ORDER, series_cols, lookback=1, lookahead=1
    )
    # An adjacent row from another block means that the series continues across the block boundary.
    flagged_df = blocks.gather().withColumns(
        {
            "_opens_series": F.lag(HOME_BLOCK).over(blocks.window).isNull(),
            "_hands_over": F.coalesce(
                F.lead(HOME_BLOCK).over(blocks.window) != F.col(HOME_BLOCK),
                F.lit(False),
            ),
        }
    )
    numbered_df = flagged_df.where(is_in_home_block()).withColumn(
        "_step", F.row_number().over(blocks.window)
    )
    local_ewma_df = stage(
        _with_local_ewma(
            numbered_df.sortWithinPartitions(BLOCK, *series_cols, *RUN_ORDER),
            value_col,
            alpha,
        ),
        "ewma",
    )

    decay = F.pow(F.lit(1.0 - alpha), F.col("_step"))
    block_ends_df = local_ewma_df.where("_hands_over").select(
        *series_cols, BLOCK, "_local", decay.alias("_decay")
    )
    # The start values are small enough to broadcast: at most one per block.
    joined_df = join_null_safe(
        local_ewma_df,
        F.broadcast(_compute_block_start_values(block_ends_df, series_cols)),
        [BLOCK, *series_cols],
        "left",
    )
    return joined_df.select(
        *runs_df.columns,
        (F.col("_local") + decay * F.zeroifnull("_start")).alias("smoothed")
    )


def _with_local_ewma(sorted_df: DataFrame, value_col: str, alpha: float) -> DataFrame:
    """Add `_local`, the EWMA restarted wherever `_step` is 1. Arrow batches are processed in sorted order."""

    def smooth_batches(batches: Iterator) -> Iterator:
        previous_ewma = 0.0
        for batch in batches:
            pdf = batch.select([value_col, "_step", "_opens_series"]).to_pandas()
            is_restart = pdf["_step"] == 1
            # pandas initialises each group's EWMA to its first value, so weight that value in advance
            # unless it starts the series.
            values = pdf[value_col].mask(
                is_restart & ~pdf["_opens_series"], pdf[value_col] * alpha
            )
            if not is_restart.iloc[0]:
                values.iloc[0] = alpha * values.iloc[0] + (1 - alpha) * previous_ewma
            local_ewma = (
                values.groupby(is_restart.cumsum())
                .ewm(alpha=alpha, adjust=False)
                .mean()
                .to_numpy()
            )
            previous_ewma = local_ewma[-1]
            yield batch.append_column("_local", local_ewma)

    return sorted_df.mapInArrow(
        smooth_batches,
        StructType([*sorted_df.schema, StructField("_local", DoubleType())]),
    )


def _compute_block_start_values(
    block_ends_df: DataFrame, series_cols: Sequence[str]
) -> DataFrame:
    """Compute `_start`, each block's initial EWMA, from the last rows of the series' preceding blocks."""

    def accumulate_start_values(blocks_pdf: pd.DataFrame) -> pd.DataFrame:
        blocks_pdf = blocks_pdf.sort_values(BLOCK)
        ewma, start_values = 0.0, []
        for local_ewma, decay in zip(
            blocks_pdf["_local"], blocks_pdf["_decay"], strict=True
        ):
            ewma = local_ewma + decay * ewma
            start_values.append(ewma)
        return blocks_pdf[list(series_cols)].assign(
            **{BLOCK: blocks_pdf[BLOCK] + 1, "_start": start_values}
        )

    schema = StructType(
        [
            *block_ends_df.select(*series_cols, BLOCK).schema,
            StructField("_start", DoubleType()),
        ]
    )
    return block_ends_df.groupBy(*series_cols).applyInPandas(
        accumulate_start_values, schema
    )
