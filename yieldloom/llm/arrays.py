"""Vectorized NumPy and Arrow helpers for processing a batch of texts as one flat buffer."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Small enough that a slice's per-byte intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18
# Above this mean length, copy ranges individually to avoid building an 8-byte index entry per byte.
_LONG_RANGE_BYTES = 256

# SplitMix64 increment and multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as dense, zero-based integer codes, one code per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each code from `factorize`."""
    positions = np.arange(len(codes))
    first_positions = np.full(codes.max(initial=-1) + 1, len(codes))
    np.minimum.at(first_positions, codes, positions)
    return first_positions[codes] == positions


def to_bool_mask(column: pa.BooleanArray) -> np.ndarray:
    """Copy a non-null boolean column to a writable NumPy array."""
    return column.to_numpy(zero_copy_only=False, writable=True)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_parent_indices(column: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each flattened list element."""
    return np.repeat(
        np.arange(len(column)), pc.list_value_length(column).fill_null(0).to_numpy()
    )


def parts(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Split items into contiguous slices with a total weight of about `target_weight` each."""
    starts = run_starts(np.cumsum(weights + 1, dtype=np.int64) // target_weight)
    return [slice(start, end) for start, end in pairwise([*starts, len(weights)])]


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Batches:
    """Slice batches on row boundaries into about `target_bytes` of `text` each, to bound task memory."""
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in parts(pc.binary_length(batch["text"]).to_numpy(), target_bytes)
        )


def release_memory() -> None:
    """Release unused memory to the operating system.

    Python workers are reused across tasks, and Arrow and NumPy use separate allocators. Without this call, a worker
    would retain the sum of both allocators' peak usage over its lifetime.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _drain_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    combined = pa.concat_batches(buffer)
    buffer.clear()
    release_memory()
    return combined


def coalesce_batches(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Concatenate small batches until they reach `target_bytes`, releasing the buffered inputs before yielding."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield _drain_buffer(buffer)
            buffered_bytes = 0
    if buffer:
        yield _drain_buffer(buffer)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of an array of non-null texts."""
    large_binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_binary) + 1, large_binary.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a flat buffer and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def take_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Copy the given byte ranges into a binary array."""
    offsets = lengths_to_offsets(ends - starts)
    if offsets[-1] > _LONG_RANGE_BYTES * len(starts):
        return binary_array(
            np.concatenate(
                [data[start:end] for start, end in zip(starts, ends, strict=True)]
            ),
            offsets,
        )
    return binary_array(data[concat_ranges(starts, ends - starts)], offsets)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at each position as a little-endian uint64, zero-padding at the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit content hash of each byte range. Ranges must be non-empty."""
    lengths = ends - starts
    block_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(block_counts)
    block_idx = concat_ranges(np.zeros_like(starts), block_counts)
    blocks = sliding_uint64(data)[np.repeat(starts, block_counts) + 8 * block_idx]
    blocks[offsets[1:] - 1] <<= (8 * (-lengths & 7)).astype(np.uint64)
    return np.add.reduceat(
        mix64(blocks + (block_idx + 1).view(np.uint64) * GOLDEN_RATIO_64), offsets[:-1]
    ) + lengths.astype(np.uint64)


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each position, truncating n-grams at the end of the array."""
    combined = hashes.copy()
    for step in range(1, n):
        combined *= GOLDEN_RATIO_64
        combined[:-step] += hashes[step:]
    return mix64(combined)


class Words(NamedTuple):
    """A batch of texts split on ASCII whitespace, with words stored as byte ranges."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts on ASCII whitespace. Text `i` contains words `word_bounds[i]:word_bounds[i + 1]`."""
    data, offsets = flatten_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))
