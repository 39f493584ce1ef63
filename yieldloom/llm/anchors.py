"""Filter out the parts of a corpus that cannot contain duplicates before suffix sorting.

Each byte or word window has an anchor: its n-gram with the minimum hash (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Identical windows have the same anchor at the same offset, so a window whose anchor occurs only once
in the corpus is unique. Consecutive windows that share an anchor form a fragment. Hash collisions can only cause false
positives, so the filter never changes the result.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.llm import arrays, spans
from yieldloom.llm.arrays import Batches
from yieldloom.llm.buckets import salt_keys, apply_in_buckets
from yieldloom.llm.corpus import total_bytes
from yieldloom.llm.staging import ScratchSpace

_FRAGMENTS_PER_BUCKET = 500_000
_TYPICAL_WORD_BYTES = 5
_POSITION_BITS = np.uint64(0xFFFFFFFF)


class Fragments(NamedTuple):
    """Parallel arrays holding each fragment's source row index, byte range within that text, and anchor hash."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def _anchored_runs(
    hashes: np.ndarray, bounds: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, exclusive end and anchor offset (in bytes or words) of each run of windows sharing an anchor."""
    min_keys = (hashes & ~_POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
    num_candidates, width = window - anchor + 1, 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        min_keys[:-step] = np.minimum(min_keys[:-step], min_keys[step:])
        width += step
    anchor_offsets = min_keys.astype(np.int32)
    tail_lengths = np.minimum(np.diff(bounds), window - 1)
    anchor_offsets[arrays.concat_ranges(bounds[1:] - tail_lengths, tail_lengths)] = -1
    run_bounds = np.append(arrays.run_starts(anchor_offsets), len(anchor_offsets))
    is_valid = anchor_offsets[run_bounds[:-1]] >= 0
    starts = run_bounds[:-1][is_valid]
    return (
        starts,
        run_bounds[1:][is_valid] + window - 1,
        anchor_offsets[starts].astype(np.int64),
    )


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of `size` consecutive bytes."""

    size: int

    @property
    def anchor(self) -> int:
        """Anchor length in bytes. Longer anchors give fewer false positives but more fragments."""
        return max(self.size * 7 // 10, min(self.size, 8))

    @property
    def spacing(self) -> float:
        """Expected distance in bytes between consecutive fragment starts."""
        return (self.size - self.anchor + 2) / 2

    def fragments(self, texts: pa.Array) -> Fragments:
        """Split texts into fragments."""
        data, bounds = arrays.flatten_bytes(texts)
        starts, ends, anchor_offsets = _anchored_runs(
            arrays.sliding_uint64(data) * arrays.GOLDEN_RATIO_64,
            bounds,
            self.size,
            self.anchor,
        )
        rows = arrays.segment_indices(bounds, starts)
        hashes = arrays.hash_ranges(data, anchor_offsets, anchor_offsets + self.anchor)
        return Fragments(rows, starts - bounds[rows], ends - bounds[rows], hashes)

    def pieces(self, text: pa.Array, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Return chunk start and end offsets for one text, `step` bytes apart. Each window is in exactly one chunk."""
        length = pc.binary_length(text)[0].as_py()
        starts = np.arange(0, length - self.size + 1, step)
        return starts, np.minimum(starts + step + self.size - 1, length)


@dataclass(frozen=True)
class WordWindows:
    """Sliding windows of `size` consecutive words, ignoring the whitespace between them."""

    size: int

    @property
    def anchor(self) -> int:
        """Anchor length in words."""
        return (self.size + 1) // 2

    @property
    def spacing(self) -> float:
        """Expected distance in bytes between consecutive fragment starts."""
        return (self.size - self.anchor + 2) / 2 * _TYPICAL_WORD_BYTES

    def fragments(self, texts: pa.Array) -> Fragments:
        """Split texts into fragments aligned to word boundaries."""
        words = arrays.split_words(texts)
        hashes = arrays.hash_ngrams(words.hashes(), self.anchor)
        start_indices, end_indices, anchor_offsets = _anchored_runs(
            hashes, words.word_bounds, self.size, self.anchor
        )
        rows = arrays.segment_indices(words.word_bounds, start_indices)
        text_offsets = words.text_bounds[rows]
        return Fragments(
            rows,
            words.starts[start_indices] - text_offsets,
            words.ends[end_indices - 1] - text_offsets,
            hashes[anchor_offsets],
        )

    def pieces(self, text: pa.Array, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Return chunk start and end offsets for one text, about `step` bytes apart. Each window is in exactly one chunk."""
        words = arrays.split_words(text)
        window_ends = words.ends[self.size - 1 :]
        chunk_bounds = np.append(
            arrays.run_starts(words.starts[: len(window_ends)] // step),
            len(window_ends),
        )
        return words.starts[chunk_bounds[:-1]], window_ends[chunk_bounds[1:] - 1]


def split_into_chunks(
    batches: Batches, windows: ByteWindows | WordWindows, step: int = arrays.SLICE_BYTES
) -> Batches:
    """Yield (`doc_id`, `start`, `text`) batches of about `step` bytes, with each window in exactly one row.

    Longer texts are split into overlapping chunks because processing windows uses many times the text size in memory.
    """
    for batch in arrays.slice_batches(batches, step):
        is_long = pc.binary_length(batch["text"]).to_numpy() > step
        if not is_long.all():
            yield batch.filter(~is_long)
        for row in (batch.slice(index, 1) for index in np.flatnonzero(is_long)):
            data, _ = arrays.flatten_bytes(row["text"])
            for start, end in zip(*windows.pieces(row["text"], step), strict=True):
                text = arrays.binary_array(data[start:end], np.array([0, end - start]))
                yield pa.record_batch(
                    {
                        "doc_id": row["doc_id"],
                        "start": row["start"].to_numpy() + start,
                        "text": text,
                    }
                )


def _fragment_records(
    batch: pa.RecordBatch, windows: ByteWindows | WordWindows
) -> pa.RecordBatch:
    rows, starts, ends, anchor_hashes = windows.fragments(batch["text"])
    return pa.record_batch(
        {
            "key": anchor_hashes.view(np.int64),
            "shared": np.zeros(len(rows), bool),
            "doc_id": batch["doc_id"].take(rows),
            "start": (batch["start"].to_numpy()[rows] + starts).astype(np.int32),
            "length": (ends - starts).astype(np.int32),
        }
    )


def _mark_duplicate_anchors(records: pa.RecordBatch) -> pa.RecordBatch:
    """Flag duplicate anchors in this batch. One record per anchor keeps its key for later matching; the rest are salted."""
    group_ids = arrays.factorize(records["key"])
    is_duplicate = arrays.to_bool_mask(records["shared"]) | (
        np.bincount(group_ids)[group_ids] > 1
    )
    return salt_keys(
        records, ~arrays.is_first_occurrence(group_ids), shared=is_duplicate
    )


def _candidate_spans(records: pa.RecordBatch) -> pa.RecordBatch:
    group_ids = arrays.factorize(records["key"])
    duplicates = records.filter(
        arrays.to_bool_mask(records["shared"]) | (np.bincount(group_ids)[group_ids] > 1)
    )
    ends = pc.add(duplicates["start"], duplicates["length"])
    return pa.record_batch(
        {"key": duplicates["doc_id"], "start": duplicates["start"], "end": ends}
    )


def _extract_segments(batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches):
        data, bounds = arrays.flatten_bytes(batch["text"])
        rows, starts, ends = spans.to_flat_offsets(batch["spans"], bounds)
        text = arrays.take_ranges(data, starts, ends)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts - bounds[rows],
                "text": text,
            }
        )


def find_candidate_segments(
    corpus: DataFrame, windows: ByteWindows | WordWindows, scratch: ScratchSpace
) -> DataFrame:
    """Return the document segments (`doc_id`, `start`, `text`) made up of fragments whose anchor occurs more than once.

    Every occurrence of a duplicate window is fully contained in one of these segments.
    """

    def emit_fragments(batches: Batches) -> Batches:
        return (
            _fragment_records(batch, windows)
            for batch in split_into_chunks(batches, windows)
        )

    steps = [_candidate_spans, spans.merge_records]
    num_buckets = int(total_bytes(corpus) / windows.spacing / _FRAGMENTS_PER_BUCKET) + 1
    sorted_docs = corpus.sortWithinPartitions("doc_id").withColumn("start", F.lit(0))
    candidate_spans = scratch.stage(
        apply_in_buckets(
            sorted_docs,
            emit_fragments,
            steps,
            spans.DOCUMENT_SPANS_DDL,
            num_buckets,
            _mark_duplicate_anchors,
        )
    )
    candidate_docs, _ = spans.split_by_bitmap_filter(corpus, candidate_spans)
    segments = candidate_docs.join(candidate_spans, "doc_id").mapInArrow(
        _extract_segments, "doc_id long, start long, text binary"
    )
    return scratch.stage(segments)
