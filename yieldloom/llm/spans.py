"""Merge document byte spans and remove them from the text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    list_parent_indices,
    to_list_array,
    run_starts,
    to_struct_array,
)
from yieldloom.llm.buckets import apply_in_buckets
from yieldloom.session import broadcast_bytes

SPANS_DDL = "spans array<struct<start: int, end: int>>"
DOCUMENT_SPANS_DDL = f"doc_id long, {SPANS_DDL}"

_SPANS_PER_BUCKET = 500_000
# Four bits set per 64-bit word give the bitmap filter a false positive rate of about 1 in 16.
_IDS_PER_WORD = 4
_BROADCAST_BYTES_PER_WORD = 48


def merge(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each document. The result is sorted by document and start offset."""
    unique_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    start_keys = np.sort((doc_indices << 32) + starts)
    end_keys = np.sort((doc_indices << 32) + ends)
    is_boundary = np.ones(len(start_keys) + 1, bool)
    is_boundary[1:-1] = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[is_boundary[:-1]]
    end_keys = end_keys[is_boundary[1:]]
    return (
        unique_ids[start_keys >> 32],
        start_keys.astype(np.int32),
        end_keys.astype(np.int32),
    )


def merge_records(records: pa.RecordBatch) -> pa.RecordBatch:
    """Merge (`key`, `start`, `end`) records, keyed by document id, into (`doc_id`, `spans`) rows."""
    doc_ids, starts, ends = merge(
        *(records[name].to_numpy() for name in ("key", "start", "end"))
    )
    doc_offsets = run_starts(doc_ids)
    spans = to_list_array(
        np.append(doc_offsets, len(doc_ids)), to_struct_array(start=starts, end=ends)
    )
    return pa.record_batch({"doc_id": doc_ids[doc_offsets], "spans": spans})


def merge_table(records: DataFrame, expected_rows: int) -> DataFrame:
    """Apply `merge_records` per bucket to a DataFrame of any size."""
    return apply_in_buckets(
        records,
        iter,
        [merge_records],
        DOCUMENT_SPANS_DDL,
        expected_rows // _SPANS_PER_BUCKET + 1,
    )


def split_by_bitmap_filter(
    corpus: DataFrame, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the corpus into documents that may have a row in the staged table `lookup` and those that definitely do not.

    Filtering on a broadcast bitmap of hashed ids avoids shuffling text. The bitmap's size is capped, and saturation
    only adds false positives to the first result.
    """
    max_words = broadcast_bytes(corpus.sparkSession) // _BROADCAST_BYTES_PER_WORD
    word_index = F.pmod(
        F.shiftright(F.xxhash64("doc_id"), 6),
        min(lookup.count() // _IDS_PER_WORD, max_words) + 1,
    )
    bit_mask = F.expr("shiftleft(1L, int(xxhash64(doc_id) & 63))")
    bitmap = lookup.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    joined = corpus.join(F.broadcast(bitmap), word_index == F.col("word"), "left")
    is_candidate = F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(is_candidate).select(corpus.columns), joined.filter(
        ~is_candidate
    ).select(corpus.columns)


def join_spans(corpus: DataFrame, doc_spans: DataFrame) -> DataFrame:
    """Add `spans` to each document, defaulting to an empty array. Only documents that may have spans are joined."""
    candidates, unmatched = split_by_bitmap_filter(corpus, doc_spans)
    with_spans = candidates.join(doc_spans, "doc_id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return with_spans.withColumn("spans", F.coalesce("spans", F.array()))


def to_flat_offsets(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index and its start and end offsets in the flattened byte buffer."""
    rows = list_parent_indices(spans)
    flat_spans = spans.flatten()
    return (
        rows,
        offsets[rows] + flat_spans.field("start").to_numpy(),
        offsets[rows] + flat_spans.field("end").to_numpy(),
    )


def remove_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Remove sorted, disjoint ranges from the flattened byte buffer and return the remaining bytes of each text."""
    starts, ends = starts[starts < ends], ends[starts < ends]
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    return binary_array(
        data[keep_mask],
        offsets - lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)],
    )
