"""Deduplicate word sequences across documents using prefix-partitioned suffix trees.

The suffix tree of a corpus is too large for one machine, but the subtree under a prefix needs only the suffixes that
start with it. Prefixes are therefore extended until each partition is small enough (Mansour, Allam, Skiadopoulos and
Kalnis, "ERA", 2011), and tasks build the subtrees independently. An internal node at depth `min_words` represents a
repeat, and all longer repeats lie below such a node, so tree depth is capped there. Overlapping occurrences of these
nodes are merged into each document's maximal duplicate spans.

Each suffix is shuffled with its first `min_words` words, so the shuffle is many times larger than the text. Duplicate
passages would only add leaves to the same nodes, so each passage is inserted only from the first document containing it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.llm import arrays, spans
from yieldloom.llm.anchors import (
    WordWindows,
    split_into_chunks,
    find_candidate_segments,
)
from yieldloom.llm.arrays import Batches
from yieldloom.llm.buckets import salt_keys, apply_in_buckets
from yieldloom.llm.corpus import texts, total_bytes
from yieldloom.llm.staging import ScratchSpace, stage
from yieldloom.session import broadcast_bytes

# Minimum number of subtrees in a task's group, so that hash partitioning gives balanced groups.
_SUBTREES_PER_GROUP = 4
# Expected number of sampled suffixes in a subtree at the size limit. Sets the sampling rate for size estimates.
_PROBES_PER_SUBTREE = 64
# Average passage length. Shorter passages deduplicate more often, but more of their text is overlap.
_SUFFIXES_PER_PASSAGE = 12
_TEXT_BYTES_PER_BUCKET = 4 << 20


class _SuffixBatch(NamedTuple):
    """All suffixes with at least `depth` words in a batch of segments."""

    words: arrays.Words
    firsts: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    depth: int

    def prefix_hashes(self) -> list[np.ndarray]:
        """Return the hash of every suffix's prefix for each length from 1 to `depth` words."""
        hashes = self.words.hashes()
        prefixes = [hashes[self.firsts]]
        for length in range(1, self.depth):
            prefixes.append(
                prefixes[-1] * arrays.GOLDEN_RATIO_64 + hashes[self.firsts + length]
            )
        return [prefix.view(np.int64) for prefix in prefixes]

    def paths(self) -> pa.BinaryArray:
        """Return the text of each suffix's first `depth` words."""
        words = self.words
        return arrays.take_ranges(
            words.data,
            words.starts[self.firsts],
            words.ends[self.firsts + self.depth - 1],
        )


def _iter_suffix_batches(segments: Batches, depth: int) -> Iterator[_SuffixBatch]:
    for batch in split_into_chunks(segments, WordWindows(depth)):
        words = arrays.split_words(batch["text"])
        counts = np.maximum(np.diff(words.word_bounds) - depth + 1, 0)
        word_indices = arrays.concat_ranges(words.word_bounds[:-1], counts)
        starts = words.starts[word_indices] + np.repeat(
            batch["start"].to_numpy() - words.text_bounds[:-1], counts
        )
        yield _SuffixBatch(
            words,
            word_indices,
            np.repeat(batch["doc_id"].to_numpy(), counts),
            starts.astype(np.int32),
            depth,
        )


def _count_suffixes(segments_df: DataFrame, depth: int) -> int:
    def count_per_batch(batches: Batches) -> Batches:
        return (
            pa.record_batch({"suffixes": [len(suffixes.firsts)]})
            for suffixes in _iter_suffix_batches(batches, depth)
        )

    return (
        segments_df.mapInArrow(count_per_batch, "suffixes long")
        .agg(F.sum("suffixes"))
        .first()[0]
        or 0
    )


def _split_into_passages(suffixes: _SuffixBatch) -> pa.RecordBatch:
    """Split text into overlapping passages that contain each suffix exactly once.

    Boundaries are content-defined, so duplicate text is split at the same points.
    """
    words, word_indices, doc_ids, offsets, depth = suffixes
    is_boundary = (
        arrays.hash_ngrams(words.hashes(), depth) % np.uint64(_SUFFIXES_PER_PASSAGE)
        == 0
    )
    bounds = np.append(
        np.flatnonzero(
            is_boundary[word_indices] | np.isin(word_indices, words.word_bounds)
        ),
        len(word_indices),
    )
    first_suffixes = bounds[:-1]
    last_suffixes = bounds[1:] - 1
    starts = words.starts[word_indices[first_suffixes]]
    ends = words.ends[word_indices[last_suffixes] + depth - 1]
    return pa.record_batch(
        {
            "key": arrays.hash_ranges(words.data, starts, ends).astype(np.int32),
            "doc_id": doc_ids[first_suffixes],
            "start": offsets[first_suffixes],
            "end": (offsets[first_suffixes] + ends - starts).astype(np.int32),
            "text": arrays.take_ranges(words.data, starts, ends),
        }
    )


def _mark_duplicate_passages(passages: pa.RecordBatch) -> pa.RecordBatch:
    """Null the text of passages that also occur in an earlier document within this batch.

    These duplicates can go to any bucket, so their keys are salted.
    """
    text = passages["text"]
    is_duplicate = arrays.to_bool_mask(text.is_null())
    is_duplicate[~is_duplicate] = _has_earlier_document(
        arrays.factorize(text.drop_null()), passages["doc_id"].to_numpy()[~is_duplicate]
    )
    return salt_keys(
        passages,
        is_duplicate,
        text=text.take(pa.array(np.arange(len(text)), mask=is_duplicate)),
    )


def _build_passages(segments_df: DataFrame, depth: int) -> DataFrame:
    """Split segments into passages (`doc_id`, `start`, `end`, `text`), nulling text found in an earlier document."""

    def emit_passages(batches: Batches) -> Batches:
        return map(_split_into_passages, _iter_suffix_batches(batches, depth))

    steps = [lambda passages: _mark_duplicate_passages(passages).drop_columns("key")]
    schema = "doc_id long, start int, end int, text binary"
    num_buckets = total_bytes(segments_df) // _TEXT_BYTES_PER_BUCKET + 1
    return apply_in_buckets(
        segments_df, emit_passages, steps, schema, num_buckets, _mark_duplicate_passages
    )


@dataclass(frozen=True)
class _PrefixPartitioning:
    """Assigns suffixes to subtrees by variable-length prefix.

    A prefix is oversized (too many suffixes for one subtree) if it has fewer than `shortest` words or is in `crowded`.
    """

    shortest: int
    crowded: Broadcast

    def route(self, suffixes: _SuffixBatch, wave: int, waves: int) -> pa.RecordBatch:
        """Key one wave's suffixes by their shortest prefix that is not oversized, flagging those with none as `hot`."""
        keys = np.zeros(len(suffixes.firsts), np.int32)
        pending = np.arange(len(suffixes.firsts))
        oversized = self.crowded.value
        for length, prefixes in enumerate(suffixes.prefix_hashes(), 1):
            hashes = prefixes[pending]
            keys[pending] = hashes >> 32
            if length >= self.shortest:
                pending = pending[
                    np.searchsorted(oversized, hashes, "right")
                    > np.searchsorted(oversized, hashes)
                ]
        is_hot, is_duplicate = np.zeros((2, len(keys)), bool)
        is_hot[pending] = True
        in_wave = keys % waves == wave
        leaves = {
            "key": keys,
            "doc_id": suffixes.doc_ids,
            "start": suffixes.starts,
            "hot": is_hot,
            "later": is_duplicate,
        }
        paths = suffixes._replace(firsts=suffixes.firsts[in_wave]).paths()
        return pa.record_batch(leaves).filter(in_wave).append_column("path", paths)


def _salt_hot_nodes(leaves: pa.RecordBatch) -> pa.RecordBatch:
    """Reduce skew by salting the leaves of maximum-depth nodes that are too large for one task.

    Leaves that duplicate one from an earlier document in this batch are flagged as `later` and can go to any bucket.
    """
    is_duplicate = arrays.to_bool_mask(leaves["later"])
    pending = np.flatnonzero(arrays.to_bool_mask(leaves["hot"]) & ~is_duplicate)
    nodes = arrays.factorize(leaves["path"].take(pending))
    should_salt = np.zeros(len(is_duplicate), bool)
    should_salt[pending] = _has_earlier_document(
        nodes, leaves["doc_id"].to_numpy()[pending]
    )
    return salt_keys(leaves, should_salt, later=is_duplicate | should_salt)


def _partition_prefixes(
    segments_df: DataFrame, depth: int, subtree_size: int, scratch: ScratchSpace
) -> _PrefixPartitioning:
    """Build a prefix partitioning from sampled subtree sizes. The estimates affect only routing, never the result.

    If the oversized prefixes exceed the broadcast threshold, the minimum prefix length is raised until the rest fit.
    """
    stride = max(subtree_size // _PROBES_PER_SUBTREE, 1)

    def sample_prefixes(batches: Batches) -> Batches:
        for suffixes in _iter_suffix_batches(batches, depth):
            position_hashes = arrays.mix64(
                arrays.mix64(suffixes.doc_ids) + suffixes.starts.astype(np.uint64)
            )
            sample = suffixes._replace(
                firsts=suffixes.firsts[position_hashes % np.uint64(stride) == 0]
            )
            lengths = np.repeat(np.arange(1, depth + 1), len(sample.firsts))
            yield pa.record_batch(
                {"length": lengths, "prefix": np.concatenate(sample.prefix_hashes())}
            )

    counts_df = (
        segments_df.mapInArrow(sample_prefixes, "length long, prefix long")
        .groupBy("length", "prefix")
        .count()
    )
    oversized_df = scratch.stage(
        counts_df.filter(F.col("count") * stride > subtree_size).drop("count")
    )
    counts_by_length = dict(oversized_df.groupBy("length").count().collect())
    max_prefixes, min_length = broadcast_bytes(segments_df.sparkSession) // 8, 1
    while (
        sum(count for length, count in counts_by_length.items() if length >= min_length)
        > max_prefixes
    ):
        min_length += 1
    prefixes = (
        oversized_df.filter(F.col("length") >= min_length)
        .toArrow()["prefix"]
        .to_numpy()
    )
    return _PrefixPartitioning(
        min_length, segments_df.sparkSession.sparkContext.broadcast(np.sort(prefixes))
    )


def _find_deep_nodes(
    paths: pa.BinaryArray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of suffixes under an internal node at `depth`, and their node ids.

    Subtrees are built top-down, one word per level. A node's children are the distinct next words of its suffixes,
    and a child with a single suffix is a leaf.
    """
    labels = pc.dictionary_encode(
        pc.ascii_split_whitespace(paths.view(pa.string())).flatten()
    )
    edges = labels.indices.to_numpy().reshape(-1, depth)
    suffixes = np.arange(len(paths))
    nodes = np.zeros(len(paths), np.int64)
    for level in range(depth):
        children = arrays.factorize(
            nodes * len(labels.dictionary) + edges[suffixes, level]
        )
        is_internal = np.bincount(children)[children] > 1
        suffixes = suffixes[is_internal]
        nodes = children[is_internal]
    return suffixes, nodes


def _has_earlier_document(nodes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes that share a node with a suffix from a document with a smaller id."""
    min_doc_ids = np.full(nodes.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, nodes, doc_ids)
    return doc_ids > min_doc_ids[nodes]


def _find_duplicate_suffixes(leaves: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    suffixes, nodes = _find_deep_nodes(leaves["path"], depth)
    doc_ids = leaves["doc_id"].to_numpy()
    starts = leaves["start"].to_numpy()
    is_duplicate = arrays.to_bool_mask(leaves["later"])
    is_duplicate[suffixes] |= _has_earlier_document(nodes, doc_ids[suffixes])
    ends = starts + pc.binary_length(leaves["path"]).to_numpy()
    return pa.record_batch(
        {
            "key": doc_ids[is_duplicate],
            "start": starts[is_duplicate],
            "end": ends[is_duplicate],
        }
    )


def _find_duplicate_spans(
    corpus: DataFrame, depth: int, group_size: int, waves: int
) -> DataFrame:
    with ScratchSpace(corpus.sparkSession, "suffix-trees") as scratch:
        passages_df = scratch.stage(
            _build_passages(
                find_candidate_segments(corpus, WordWindows(depth), scratch), depth
            )
        )
        duplicate_passages_df = passages_df.filter("text IS NULL").select(
            F.col("doc_id").alias("key"), "start", "end"
        )
        segments_df = passages_df.filter("text IS NOT NULL").drop("end")
        num_groups = _count_suffixes(segments_df, depth) // (group_size * waves) + 1
        partitioning = _partition_prefixes(
            segments_df, depth, max(group_size // _SUBTREES_PER_GROUP, 1), scratch
        )

        def run_wave(wave: int) -> DataFrame:
            def emit_leaves(batches: Batches) -> Batches:
                return (
                    partitioning.route(suffixes, wave, waves)
                    for suffixes in _iter_suffix_batches(batches, depth)
                )

            steps = [
                lambda leaves: _find_duplicate_suffixes(leaves, depth),
                spans.merge_records,
            ]
            return scratch.stage(
                apply_in_buckets(
                    segments_df,
                    emit_leaves,
                    steps,
                    spans.DOCUMENT_SPANS_DDL,
                    num_groups,
                    _salt_hot_nodes,
                )
            )

        tree_spans_df = reduce(DataFrame.union, map(run_wave, range(waves))).select(
            F.col("doc_id").alias("key"), F.inline("spans")
        )
        spans_df = tree_spans_df.union(duplicate_passages_df)
        return stage(spans.merge_table(spans_df, spans_df.count()), "repeated-words")


def _remove_spans(batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches):
        words = arrays.split_words(batch["text"])
        rows, starts, ends = spans.to_flat_offsets(batch["spans"], words.text_bounds)
        words_per_span = np.searchsorted(words.starts, ends) - np.searchsorted(
            words.starts, starts
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": spans.remove_ranges(
                    words.data, words.text_bounds, starts, ends
                ).view(pa.string()),
                "n_words": np.diff(words.word_bounds),
                "n_removed": np.bincount(rows, words_per_span, len(batch)).astype(
                    np.int64
                ),
                "spans": batch["spans"],
            }
        )


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 13,
    suffixes_per_task: int = 150_000,
    waves: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of `min_words` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Duplicates are matched against the original input, and
    repeats within a single document are kept. Returns one row per document: `doc_id`, the remaining `text`, `n_words`,
    `n_removed` and the removed `spans` as UTF-8 byte offsets into the input. Subtrees are built in `waves` sequential
    passes to reduce peak shuffle storage.

    Null text is treated as empty. Texts with fewer than `min_words` words are unchanged, and long texts are searched
    in full. Among identical texts, the one with the smallest id is kept. Rows with a null id are dropped, rows that
    share an id are deduplicated by keeping the greatest text, and other columns are ignored. Empty input gives an
    empty result.
    """
    if min(min_words, suffixes_per_task, waves) < 1:
        raise ValueError("min_words, suffixes_per_task and waves must be positive")
    corpus = texts(docs, id_column, text_column)
    with_spans_df = spans.join_spans(
        corpus, _find_duplicate_spans(corpus, min_words, suffixes_per_task, waves)
    )
    schema = (
        f"doc_id long, text string, n_words long, n_removed long, {spans.SPANS_DDL}"
    )
    return with_spans_df.mapInArrow(_remove_spans, schema)
