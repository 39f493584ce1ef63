"""Assign row indices within groups of any size without shuffling a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.llm.staging import stage
from yieldloom.operators.joins import join_lookup


def add_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], index_column: str
) -> DataFrame:
    """Add `index_column`, a consecutive zero-based row index within each group of `keys`, ordered by `order_by`.

    Rows are range-partitioned, sorted and staged with their positions, so a large group spans many partitions and
    executor loss cannot change the indices. The window only sums one row count per group and partition.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    position_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    staged = stage(sorted_df.withColumns(position_columns), "numbered-rows")
    partition_stats = staged.groupBy(*keys, "_range").agg(
        F.count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    n_preceding = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - F.col("_rows")
    offsets = stage(
        partition_stats.select(
            *keys, "_range", (n_preceding - F.col("_first")).alias("_shift")
        ),
        "range-offsets",
    )
    with_offsets = join_lookup(staged, offsets, [*keys, "_range"])
    return with_offsets.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(index_column)
    )
