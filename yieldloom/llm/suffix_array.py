"""Deduplicate repeated byte sequences in a corpus using distributed prefix doubling.

Suffixes are first ranked by a short prefix. Each round pairs a suffix's rank with the rank at a fixed offset, then
sorts and reranks the pairs, doubling the prefix length that a rank represents (Manber and Myers, 1993). A suffix is
pruned once its rank is unique (Dementiev, Kärkkäinen, Mehnert and Sanders, 2008). Iteration stops when no suffixes
remain or the prefix length reaches the threshold. Suffixes that still share a rank then start with the same string.

Two lossless optimizations reduce the sort input. Identical fragments have identical suffixes, so only the first
occurrence is sorted and the rest are marked as duplicates. A fragment whose anchor is not shared with a different
fragment would only get unique ranks, so it is pruned early.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yieldloom.llm import arrays, spans
from yieldloom.llm.anchors import (
    ByteWindows,
    split_into_chunks,
    find_candidate_segments,
)
from yieldloom.llm.arrays import Batches
from yieldloom.llm.buckets import salt_keys, apply_in_buckets
from yieldloom.llm.corpus import texts, total_bytes
from yieldloom.llm.staging import ScratchSpace, stage

MAX_SEED_BYTES = 32
FRAGMENTS_PER_BLOCK = 4096
_BUCKET_BYTES = 12 << 20
_HOT_VARIANTS = 64
_RANK_BITS_PER_TASK = 36
_RANKED = np.dtype([("place", "<i4"), ("rank", "<i8")])
_RANKED_BUFFER_BYTES = 8 << 20


def plan_prefix_doubling(min_bytes: int) -> tuple[int, list[int]]:
    """Return the initial prefix length and the offset for each round, which together sum to `min_bytes`."""
    length, offsets = min_bytes, []
    while length > MAX_SEED_BYTES or not offsets:
        offsets.insert(0, length // 2)
        length -= length // 2
    return length, offsets


def _extract_fragments(segments: pa.RecordBatch, windows: ByteWindows) -> Batches:
    """Yield the fragments of each segment with their text, keyed by anchor."""
    data, bounds = arrays.flatten_bytes(segments["text"])
    fragments = windows.fragments(segments["text"])
    for part in arrays.parts(fragments.ends - fragments.starts, arrays.SLICE_BYTES):
        rows, starts, ends, anchors = (column[part] for column in fragments)
        segment_starts = segments["start"].to_numpy()[rows]
        yield pa.record_batch(
            {
                "key": anchors.view(np.int64),
                "contested": np.zeros(len(rows), bool),
                "doc_id": segments["doc_id"].take(rows),
                "start": (segment_starts + starts).astype(np.int32),
                "end": (segment_starts + ends).astype(np.int32),
                "text": arrays.take_ranges(
                    data, bounds[rows] + starts, bounds[rows] + ends
                ),
            }
        )


def _find_first_occurrences(fragments: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each text's first occurrence and the number of distinct texts for each fragment's anchor."""
    order = np.lexsort((fragments["start"].to_numpy(), fragments["doc_id"].to_numpy()))
    is_first = arrays.to_bool_mask(fragments["text"].is_valid())
    order = order[is_first[order]]
    is_first[order] = arrays.is_first_occurrence(
        arrays.factorize(fragments["text"].take(order))
    )
    anchor_codes = arrays.factorize(fragments["key"])
    return is_first, np.bincount(anchor_codes, is_first).astype(np.int32)[anchor_codes]


def _null_unless(values: pa.Array, keep_mask: np.ndarray) -> pa.Array:
    return values.take(pa.array(np.arange(len(keep_mask)), mask=~keep_mask))


def _salt_fragments(fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Salt the keys of already classified fragments: duplicates, whose text is nulled, and variants of a hot anchor.

    One variant stays unsalted so that the anchor's bucket still receives the `contested` flag.
    """
    is_first, variant_counts = _find_first_occurrences(fragments)
    is_hot = is_first & (variant_counts > _HOT_VARIANTS)
    should_salt = ~is_first
    should_salt[is_hot] = ~arrays.is_first_occurrence(
        arrays.factorize(fragments["key"].filter(is_hot))
    )
    is_contested = arrays.to_bool_mask(fragments["contested"]) | is_hot
    is_contested |= np.isin(fragments["key"], fragments["key"].filter(is_contested))
    return salt_keys(
        fragments,
        should_salt,
        contested=is_contested,
        text=_null_unless(fragments["text"], is_first),
    )


def _classify_fragments(fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Return duplicates with null text, and candidates: fragments that share an anchor with a different text.

    Candidates are sorted by anchor so that more keys can be pre-aggregated. Each has its `anchor` and the number of
    `variants` sharing that anchor, or 0 if some were salted into other buckets.
    """
    is_first, variant_counts = _find_first_occurrences(fragments)
    anchors = fragments["key"].to_numpy()
    is_cross_bucket = np.isin(
        anchors, anchors[arrays.to_bool_mask(fragments["contested"])]
    )
    candidates = np.flatnonzero(is_first & ((variant_counts > 1) | is_cross_bucket))
    selected = np.append(
        candidates[np.argsort(anchors[candidates])], np.flatnonzero(~is_first)
    )
    candidate_columns = {
        "text": fragments["text"],
        "anchor": fragments["key"],
        "variants": pa.array(variant_counts * ~is_cross_bucket),
    }
    span_columns = {name: fragments[name] for name in ("doc_id", "start", "end")}
    return pa.record_batch(
        span_columns
        | {
            name: _null_unless(column, is_first)
            for name, column in candidate_columns.items()
        }
    ).take(selected)


def _build_fragments(
    corpus: DataFrame, windows: ByteWindows, scratch: ScratchSpace
) -> DataFrame:
    """Return duplicate fragments and candidates to sort. Only candidates have a `text`, `number` and `block`."""

    def emit_fragments(batches: Batches) -> Batches:
        for batch in split_into_chunks(batches, windows):
            yield from _extract_fragments(batch, windows)

    segments_df = find_candidate_segments(corpus, windows, scratch)
    num_buckets = (
        int(total_bytes(segments_df) / windows.spacing * windows.size / _BUCKET_BYTES)
        + 1
    )
    schema = "doc_id long, start int, end int, text binary, anchor long, variants int"
    fragments_df = apply_in_buckets(
        segments_df,
        emit_fragments,
        [_classify_fragments],
        schema,
        num_buckets,
        _salt_fragments,
    )
    numbered_df = fragments_df.withColumn(
        "number", F.when(F.col("text").isNotNull(), F.monotonically_increasing_id())
    )
    return scratch.stage(
        numbered_df.withColumn("block", F.expr(f"number div {FRAGMENTS_PER_BLOCK}"))
    )


class _FragmentBlock:
    """A block of fragments. Each suffix is identified by its `place`, its offset in the concatenated fragments."""

    def __init__(self, fragments: pa.Table, min_bytes: int) -> None:
        self.fragments = fragments.sort_by("number")
        self.min_bytes = min_bytes
        self.bounds = arrays.lengths_to_offsets(
            self.fragments["end"].to_numpy() - self.fragments["start"].to_numpy()
        )

    def places(self, offsets: Sequence[int]) -> np.ndarray:
        """Return the suffix positions whose ranks the block's windows need, given the remaining rounds' offsets."""
        is_needed = np.zeros(self.bounds[-1], bool)
        is_needed[
            arrays.concat_ranges(
                self.bounds[:-1], np.diff(self.bounds) - self.min_bytes + 1
            )
        ] = True
        for offset in offsets:
            is_needed[np.flatnonzero(is_needed) + offset] = True
        return np.flatnonzero(is_needed)

    def rank_pairs(
        self, packed_ranks: pa.Table, offsets: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return suffix positions, their ranks and the ranks `offsets[0]` bytes ahead.

        If either suffix has been pruned, the pair is unique and is omitted.
        """
        ranks = np.full(self.bounds[-1], -1)
        records = np.frombuffer(b"".join(packed_ranks["ranks"].to_pylist()), _RANKED)
        ranks[records["place"]] = records["rank"]
        places = self.places(offsets[1:])
        places = places[(ranks[places] >= 0) & (ranks[places + offsets[0]] >= 0)]
        return places, ranks[places], ranks[places + offsets[0]]

    def sort_rows(
        self, places: np.ndarray, key_codes: np.ndarray, **key: np.ndarray | pa.Array
    ) -> pa.Table:
        """Aggregate suffix positions into one row per distinct key, limiting each key to one row per block.

        A suffix with a unique key is pruned immediately if all fragments with its anchor are in this block.
        """
        anchor_codes = arrays.factorize(self.fragments["anchor"].to_numpy())
        is_cross_block = (
            np.bincount(anchor_codes)[anchor_codes]
            != self.fragments["variants"].to_numpy()
        )
        is_candidate = (np.bincount(key_codes)[key_codes] > 1) | np.repeat(
            is_cross_block, np.diff(self.bounds)
        )[places]
        order = np.flatnonzero(is_candidate)[np.argsort(key_codes[is_candidate])]
        bounds = np.append(arrays.run_starts(key_codes[order]), len(order))
        first_indices = order[bounds[:-1]]
        return pa.table(
            {
                **{name: values.take(first_indices) for name, values in key.items()},
                "block": np.full(
                    len(first_indices), self.fragments["block"][0].as_py()
                ),
                "places": arrays.to_list_array(bounds, places[order].astype(np.int32)),
            }
        )


def _encode_rank_pairs(head_ranks: np.ndarray, tail_ranks: np.ndarray) -> np.ndarray:
    return arrays.factorize(
        arrays.factorize(head_ranks) * len(tail_ranks) + arrays.factorize(tail_ranks)
    )


def _build_prefix_rows(fragments: pa.Table, min_bytes: int) -> pa.Table:
    """Return a block's suffixes, keyed by their initial prefix."""
    seed_length, offsets = plan_prefix_doubling(min_bytes)
    block = _FragmentBlock(fragments, min_bytes)
    data, _ = arrays.flatten_bytes(block.fragments["text"].combine_chunks())
    places = block.places(offsets)
    prefix_bytes = np.lib.stride_tricks.sliding_window_view(data, seed_length)[places]
    seeds = arrays.binary_array(
        prefix_bytes.ravel(), np.arange(len(places) + 1) * seed_length
    )
    return block.sort_rows(places, arrays.factorize(seeds), seed=seeds)


def _build_rank_pair_rows(
    block: _FragmentBlock, packed_ranks: pa.Table, offsets: Sequence[int]
) -> pa.Table:
    """Return a block's suffixes, keyed by rank pair."""
    places, head_ranks, tail_ranks = block.rank_pairs(packed_ranks, offsets)
    return block.sort_rows(
        places,
        _encode_rank_pairs(head_ranks, tail_ranks),
        head=head_ranks,
        tail=tail_ranks,
    )


def _build_window_rows(
    block: _FragmentBlock, packed_ranks: pa.Table, offsets: Sequence[int]
) -> pa.Table:
    """Build a block's final-round rows: the first window of each rank pair, and duplicate spans with null ranks."""
    places, head_ranks, tail_ranks = block.rank_pairs(packed_ranks, offsets)
    fragment_indices = arrays.segment_indices(block.bounds, places)
    doc_ids = block.fragments["doc_id"].to_numpy()[fragment_indices]
    starts = (
        block.fragments["start"].to_numpy()[fragment_indices]
        + places
        - block.bounds[fragment_indices]
    ).astype(np.int32)
    windows = {"doc_id": doc_ids, "start": starts, "end": starts + block.min_bytes}
    order = np.lexsort((starts, doc_ids))
    is_duplicate = np.ones(len(places), bool)
    is_duplicate[order] = ~arrays.is_first_occurrence(
        _encode_rank_pairs(head_ranks, tail_ranks)[order]
    )
    duplicate_spans = pa.table(
        list(spans.merge(*(column[is_duplicate] for column in windows.values()))),
        list(windows),
    )
    first_windows = pa.table(windows | {"head": head_ranks, "tail": tail_ranks}).filter(
        ~is_duplicate
    )
    return pa.concat_tables([first_windows, duplicate_spans], promote_options="default")


def _rerank(batches: Batches) -> Batches:
    """Rank the suffixes in sorted rows by key, and prune those with a unique key.

    Each batch is prepended with the last row of the previous one, which is emitted again if its key is shared.
    """
    base_rank = TaskContext.get().partitionId() << _RANK_BITS_PER_TASK
    previous_row = []
    for batch in batches:
        rows = pa.concat_batches([*previous_row, batch])
        is_new_key = np.zeros(len(rows), bool)
        for key in rows.drop_columns(["block", "places"]).columns:
            is_new_key[1:] |= arrays.to_bool_mask(pc.not_equal(key[1:], key[:-1]))
        row_indices = arrays.list_parent_indices(rows["places"])
        group_ids = np.cumsum(is_new_key)[row_indices]
        ranked = {
            "block": rows["block"].take(row_indices),
            "place": rows["places"].flatten(),
            "rank": base_rank + group_ids,
        }
        yield pa.record_batch(ranked).filter(np.bincount(group_ids)[group_ids] > 1)
        base_rank = base_rank + int(group_ids[-1])
        previous_row = [rows[-1:]]


def _pack_ranks_by_block(batches: Batches) -> Batches:
    """Rerank suffixes and pack the new ranks into a few binary rows per block."""
    for ranked in arrays.coalesce_batches(_rerank(batches), _RANKED_BUFFER_BYTES):
        order = np.argsort(ranked["block"].to_numpy(), kind="stable")
        block_ids, places, ranks = (
            column.to_numpy()[order] for column in ranked.columns
        )
        block_starts = arrays.run_starts(block_ids)
        records = np.rec.fromarrays([places, ranks], _RANKED)
        packed_ranks = arrays.binary_array(
            records.view(np.uint8),
            np.append(block_starts, len(records)) * _RANKED.itemsize,
        )
        yield pa.record_batch({"block": block_ids[block_starts], "ranks": packed_ranks})


def _sort_and_rank(df: DataFrame, *key: str) -> DataFrame:
    """Rank suffixes by key. Ranks are only compared for equality, so each partition uses its own disjoint range."""
    sorted_df = df.repartition(*key).sortWithinPartitions(*key)
    return sorted_df.mapInArrow(_pack_ranks_by_block, "block long, ranks binary")


def _find_duplicate_windows(
    blocks_df: DataFrame, min_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return spans (`doc_id`, `start`, `end`) covering every window in the blocks that duplicates an earlier one."""
    _, offsets = plan_prefix_doubling(min_bytes)

    def cogroup_with_ranks(
        ranks_df: DataFrame, build_rows: partial, schema: str
    ) -> DataFrame:
        cogrouped = (
            blocks_df.drop("text").groupBy("block").cogroup(ranks_df.groupBy("block"))
        )
        return cogrouped.applyInArrow(
            lambda fragments, ranks: build_rows(
                _FragmentBlock(fragments, min_bytes), ranks
            ),
            schema,
        )

    position_ddl = "block long, places array<int>"
    seeds_df = blocks_df.groupBy("block").applyInArrow(
        lambda rows: _build_prefix_rows(rows, min_bytes), f"seed binary, {position_ddl}"
    )
    ranks_df = scratch.stage(_sort_and_rank(seeds_df, "seed"))
    while len(offsets) > 1 and not ranks_df.isEmpty():
        pairs_df = cogroup_with_ranks(
            ranks_df,
            partial(_build_rank_pair_rows, offsets=offsets),
            f"head long, tail long, {position_ddl}",
        )
        ranks_df, offsets = (
            scratch.stage(_sort_and_rank(pairs_df, "head", "tail")),
            offsets[1:],
        )

    schema = "doc_id long, start int, end int, head long, tail long"
    windows_df = scratch.stage(
        cogroup_with_ranks(
            ranks_df, partial(_build_window_rows, offsets=offsets), schema
        )
    )
    occurrence = F.row_number().over(
        Window.partitionBy("head", "tail").orderBy("doc_id", "start")
    )
    cross_block_df = (
        windows_df.filter(F.col("head").isNotNull())
        .withColumn("nth", occurrence)
        .filter("nth > 1")
        .drop("nth")
    )
    return cross_block_df.union(windows_df.filter(F.col("head").isNull())).select(
        "doc_id", "start", "end"
    )


def _find_duplicate_spans(corpus: DataFrame, min_bytes: int) -> DataFrame:
    with ScratchSpace(corpus.sparkSession, "prefix-doubling") as scratch:
        fragments_df = _build_fragments(corpus, ByteWindows(min_bytes), scratch)
        windows_df = _find_duplicate_windows(
            fragments_df.filter(F.col("text").isNotNull()), min_bytes, scratch
        )
        duplicate_fragments_df = fragments_df.filter(F.col("text").isNull()).select(
            windows_df.columns
        )
        spans_df = windows_df.union(duplicate_fragments_df).withColumnRenamed(
            "doc_id", "key"
        )
        return stage(
            spans.merge_table(spans_df, fragments_df.count()), "repeated-bytes"
        )


def _align_to_utf8_boundary(
    data: np.ndarray, positions: np.ndarray, direction: int
) -> np.ndarray:
    """Move each position that lies inside a UTF-8 character to the character's start or end."""
    padded = np.append(data, np.uint8(0))
    for _ in range(3):
        positions = positions + direction * (padded[positions] & 0xC0 == 0x80)
    return positions


def _remove_spans(batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches):
        data, bounds = arrays.flatten_bytes(batch["text"])
        _, starts, ends = spans.to_flat_offsets(batch["spans"], bounds)
        text = spans.remove_ranges(
            data,
            bounds,
            _align_to_utf8_boundary(data, starts, 1),
            _align_to_utf8_boundary(data, ends, -1),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": text.view(pa.string()),
                "kept_bytes": spans.remove_ranges(data, bounds, starts, ends),
                "n_bytes": np.diff(bounds),
                "spans": batch["spans"],
            }
        )


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of `min_bytes` UTF-8 bytes that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by offset. They may overlap, never cross document boundaries, and are
    matched against the original input. Returns one row per document: `doc_id`, the remaining `text`, `kept_bytes`, the
    input's `n_bytes` and the maximal removed `spans`. `kept_bytes` is cut at exact byte offsets, whereas `text`
    retains partially covered characters so that it remains valid UTF-8.

    Null text is treated as empty. Texts shorter than `min_bytes` are unchanged, and long texts are searched in full.
    Among identical texts, the one with the smallest id is kept. Rows with a null id are dropped, rows that share an id
    are deduplicated by keeping the greatest text, and other columns are ignored. Empty input gives an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    corpus = texts(docs, id_column, text_column)
    with_spans_df = spans.join_spans(corpus, _find_duplicate_spans(corpus, min_bytes))
    schema = (
        f"doc_id long, text string, kept_bytes binary, n_bytes long, {spans.SPANS_DDL}"
    )
    return with_spans_df.mapInArrow(_remove_spans, schema)
