"""Pack indivisible groups of documents into shards using best-fit decreasing bin packing.

Spark computes a histogram of group sizes. Bin packing needs only this histogram to decide how many groups of each size
go to each shard. Spark then indexes the groups within each size class and joins them to their shards.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.llm.bin_packing import Placement, best_fit_decreasing, find_min_capacity
from yieldloom.llm.corpus import deduplicate_by_id
from yieldloom.llm.numbering import add_row_index
from yieldloom.llm.staging import ScratchSpace
from yieldloom.operators.joins import join_lookup
from yieldloom.session import create_small_dataframe

RECORD_OVERHEAD_BYTES = 8
# Group sizes are rounded up to this many significant bits, which adds under 0.05% and gives under 110,000 size classes.
SIZE_BITS = 12


def _size_class(size: Column) -> Column:
    shift_bits = F.greatest(F.length(F.bin(size)) - SIZE_BITS, F.lit(0))
    return F.call_function(
        "shiftleft", F.call_function("shiftright", size - 1, shift_bits) + 1, shift_bits
    )


def _join_placements(groups: DataFrame, placements: Sequence[Placement]) -> DataFrame:
    """Map each `group` to the `shard` of the placement whose range contains its index.

    The range join uses as many buckets per size class as there are placements, so each group has about two candidates.
    """
    spark = groups.sparkSession
    placement_counts = Counter(placement.size for placement in placements)
    bucket_widths = {
        size: -(-end // placement_counts[size]) for size, _, end, _ in placements
    }
    placements_df = create_small_dataframe(
        spark, placements, "size_class long, first long, after long, shard int"
    )
    widths_df = create_small_dataframe(
        spark, bucket_widths.items(), "size_class long, width long"
    )
    buckets = F.explode(F.expr("sequence(first div width, (after - 1) div width)"))
    placements_df = (
        placements_df.join(F.broadcast(widths_df), "size_class")
        .withColumn("piece", buckets)
        .drop("width")
    )
    bucketed = groups.join(F.broadcast(widths_df), "size_class").withColumn(
        "piece", F.expr("number div width")
    )
    matched = join_lookup(bucketed, placements_df, ["size_class", "piece"]).filter(
        "first <= number AND number < after"
    )
    return matched.select("group", "shard")


def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    n_shards: int | None = None,
    group_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each document a shard and a slot within it, keeping each group in one shard.

    With `capacity`, each shard holds at most that many bytes, and the packing uses as few shards as it can. With
    `n_shards`, the smallest capacity that fits the data in that many shards is used, so their sizes are nearly equal.
    In both modes, a group larger than the capacity gets its own shard. Documents are grouped by `group_column`, which
    defaults to the text. A document's size is its UTF-8 byte length plus an 8-byte length prefix.

    The result has one row per document: `doc_id`, `size`, `text_crc32`, `shard` and `slot`. Shard and slot indices are
    zero-based with no gaps, and a group occupies consecutive slots. Partitioning does not affect the result.

    A null text or group is treated as empty, and long texts are never split. Groups of equal size are ordered by
    digest. With fewer groups than `n_shards`, the trailing shards stay empty. Rows with a null id are dropped,
    duplicate ids keep the row with the greatest text, and other columns are ignored. Empty input returns an empty
    result.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError("give either a positive capacity or a positive n_shards")
    normalised = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(text_column, F.lit("")).alias("text"),
        F.coalesce(F.col(group_column or text_column).cast("string"), F.lit("")).alias(
            "group"
        ),
    )
    doc_metadata = deduplicate_by_id(normalised, "doc_id", "text", "group").select(
        "doc_id",
        (F.octet_length("text").cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.unhex(F.sha2("group", 256)).alias("group"),
    )
    with ScratchSpace(docs.sparkSession, "sharding") as scratch:
        staged_metadata = scratch.stage(doc_metadata)
        groups = staged_metadata.groupBy("group").agg(
            _size_class(F.sum("size")).alias("size_class")
        )
        groups = add_row_index(groups, ["size_class"], ["group"], "number")
        size_counts = dict(groups.groupBy("size_class").count().collect())
        placements = best_fit_decreasing(
            size_counts, capacity or find_min_capacity(size_counts, n_shards)
        )
        group_shards = _join_placements(groups, placements)
        # Stage the join separately so adaptive query execution can split partitions skewed by very large groups.
        sharded = scratch.stage(staged_metadata.join(group_shards, "group"))
        return add_row_index(sharded, ["shard"], ["group", "doc_id"], "slot").drop(
            "group"
        )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write `doc_id`, `slot` and `text` to a new Parquet table, partitioned by shard and sorted by slot."""
    deduplicated = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    sharded = assignment.select("doc_id", "shard", "slot").join(deduplicated, "doc_id")
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")
