"""A MinHash LSH forest over word shingles (Bawa, Condie and Ganesan, "LSH Forest", 2005).

A document's signature defines one path in each of several prefix tries, and similar documents share long prefixes.
The tries are stored as rows sorted by path, so each trie node is a contiguous range of rows. Signatures can be reused
for any threshold and recall: a search starts from full paths and shortens the prefix until the target recall is met.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.llm import arrays
from yieldloom.llm.arrays import Batches

_LABEL_BYTES = 2


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of each word shingle. A non-empty text yields at least one shingle."""
    words = arrays.split_words(texts)
    word_counts = np.diff(words.word_bounds)
    offsets = arrays.lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], word_counts)] = words.hashes()
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingle_starts = arrays.concat_ranges(offsets[:-1], shingle_counts)
    return (
        np.repeat(np.arange(len(texts)), shingle_counts),
        arrays.hash_ngrams(padded, shingle_size)[shingle_starts],
    )


def distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct pairs from two parallel arrays of 32-bit integers."""
    keys = np.sort((major << 32) | minor)
    keys = keys[arrays.run_starts(keys)]
    return keys >> 32, keys & 0xFFFFFFFF


@dataclass(frozen=True)
class LshForest:
    """An LSH forest configured by words per shingle, number of tries and MinHash values per path."""

    shingle_words: int = 5
    trees: int = 28
    depth: int = 8

    def expected_recall(self, similarity: float, length: int) -> float:
        """Return the probability that two sets with this similarity share a prefix of `length` in at least one trie."""
        return 1 - (1 - similarity**length) ** self.trees

    def prefix_length(
        self, threshold: float, recall: float, probe_counts: Mapping[int, int]
    ) -> int:
        """Return the longest prefix length whose expected and measured recall at the threshold both reach `recall`.

        `probe_counts` maps each `probe_length` (see `sign`) to its document count.
        """
        n_recalled = 0
        for length in range(self.depth, 0, -1):
            n_recalled += probe_counts.get(length, 0)
            if self.expected_recall(
                threshold, length
            ) >= recall and n_recalled >= recall * sum(probe_counts.values()):
                return length
        raise ValueError(
            f"{self.trees} trees cannot recall {recall} of the pairs at similarity {threshold}"
        )

    def _sign(
        self, texts: pa.Array, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, pa.BinaryArray]:
        row_indices, hashes = shingle_hashes(texts, self.shingle_words)
        row_indices, shingles = distinct_pairs(
            row_indices, (hashes >> 32).view(np.int64)
        )
        shingle_counts = np.bincount(row_indices, minlength=len(texts))
        non_empty, shingles = shingle_counts > 0, shingles.astype(np.uint32)
        starts = arrays.lengths_to_offsets(shingle_counts[non_empty])[:-1]
        n_dropped = shingle_counts[non_empty] - np.ceil(
            shingle_counts[non_empty] * threshold
        ).astype(np.int64)
        offsets = np.column_stack([starts, starts + n_dropped]).ravel()

        multipliers = (
            arrays.mix64(np.arange(1, self.trees * self.depth + 1)).astype(np.uint32)
            | 1
        )
        minima = np.array(
            [
                np.minimum.reduceat(shingles * multiplier, offsets)
                for multiplier in multipliers
            ]
        ).T
        doc_minhash = np.minimum(minima[0::2], minima[1::2])
        probe_minhash = minima[1::2]
        prefix_mask = np.logical_and.accumulate(
            (doc_minhash == probe_minhash).reshape(-1, self.trees, self.depth), axis=2
        )
        probe_lengths = np.zeros(len(texts), np.int64)
        labels = np.zeros((len(texts), len(multipliers)), "<u2")
        probe_lengths[non_empty], labels[non_empty] = prefix_mask.sum(axis=2).max(
            axis=1
        ), arrays.mix64(doc_minhash)
        signatures = arrays.binary_array(
            labels.view(np.uint8).ravel(), np.arange(len(texts) + 1) * labels[0].nbytes
        )
        return shingle_counts, probe_lengths, signatures

    def sign(self, corpus: DataFrame, threshold: float) -> DataFrame:
        """Compute MinHash signatures, replacing `text` with `n_shingles`, `probe_length` and `signature`.

        A document's probe is a copy with as many shingles dropped as the threshold allows, so it is the least similar
        match that must still be found. `probe_length` is the length of their longest common prefix in any trie.
        """

        def compute_signatures(batches: Batches) -> Batches:
            for batch in arrays.slice_batches(batches):
                passthrough = batch.drop_columns("text")
                columns = [*passthrough.columns, *self._sign(batch["text"], threshold)]
                yield pa.record_batch(
                    columns,
                    [
                        *passthrough.column_names,
                        "n_shingles",
                        "probe_length",
                        "signature",
                    ],
                )

        passthrough_ddl = corpus.drop("text").schema.toDDL()
        return corpus.mapInArrow(
            compute_signatures,
            f"{passthrough_ddl}, n_shingles long, probe_length long, signature binary",
        )

    def tries(self, signatures: DataFrame) -> DataFrame:
        """Return sorted (`tree`, `path`, `doc_id`) rows. The id is in the partition key so large nodes can span tasks."""
        path_bytes = self.depth * _LABEL_BYTES
        paths = F.array(
            *(
                F.substring("signature", tree * path_bytes + 1, path_bytes)
                for tree in range(self.trees)
            )
        )
        leaves = signatures.select(F.posexplode(paths).alias("tree", "path"), "doc_id")
        return leaves.repartitionByRange(*leaves.columns).sortWithinPartitions(
            *leaves.columns
        )

    def matches(self, tries: DataFrame, length: int) -> DataFrame:
        """Return (`tree`, `prefix`, `doc_id`) rows for leaves that may share a prefix of `length` with another leaf.

        A leaf shares its longest prefix with an adjacent row, so only adjacent rows are compared. The first and last
        leaves of each batch are always kept, as their matches may be in another batch.
        """

        def filter_candidates(batches: Batches) -> Batches:
            for batch in batches:
                prefixes = arrays.flatten_bytes(batch["path"])[0].reshape(
                    len(batch), -1
                )[:, : length * _LABEL_BYTES]
                same_prefix = np.ones(len(batch) + 1, bool)
                same_prefix[1:-1] = (prefixes[1:] == prefixes[:-1]).all(axis=1)
                yield batch.filter(same_prefix[1:] | same_prefix[:-1])

        prefix = F.substring("path", 1, length * _LABEL_BYTES).alias("prefix")
        return tries.mapInArrow(filter_candidates, tries.schema).select(
            "tree", prefix, "doc_id"
        )
