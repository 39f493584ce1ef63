"""BPE encoding and decoding using word and vocabulary lookup tables.

Words repeat heavily in a corpus, so the expensive BPE merges run once per distinct word and the token ids are joined
back to each occurrence. The most frequent words, up to the broadcast threshold, use a map-side join. This removes
the hot keys, leaving only rare words for the shuffle join.
"""

import os
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from yieldloom.llm import arrays
from yieldloom.llm.arrays import Batches
from yieldloom.llm.corpus import texts
from yieldloom.llm.staging import ScratchSpace, stage, with_small_batches
from yieldloom.session import broadcast_bytes

WordSplitter = Callable[[pa.Array], pa.ListArray]

_SLICE_BYTES = 1 << 20
_COUNTING_BYTES = 16 << 20
_SLICE_TOKENS = 1 << 19
_SPACING_PROBE = " it's a\tsmall,  spaced\r\ntest \x0b1 2\x0c"
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
# Word counts are binned on a log scale with this many bins per doubling, to bound the histogram size.
_STEPS_PER_DOUBLING = 16
# Per-entry overhead: one hash and two offsets.
_ENTRY_BYTES = 16


def _load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _split_before_whitespace(text: pa.Array) -> pa.ListArray:
    """Split texts losslessly into words with their leading whitespace, keeping whitespace runs intact."""
    words = arrays.split_words(text)
    suffixes = (
        words.data[words.ends - 2].astype(np.int64) << 8 | words.data[words.ends - 1]
    )
    offsets = np.union1d(
        words.ends[~np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)], words.text_bounds
    )
    segments = arrays.binary_array(words.data, offsets).view(pa.string())
    return arrays.to_list_array(np.searchsorted(offsets, words.text_bounds), segments)


def select_word_splitter(tokenizer: Tokenizer) -> WordSplitter:
    """Select a splitter for which per-word encoding matches whole-text encoding on a probe string.

    BPE with an end-of-word suffix drops whitespace, whereas byte-level BPE encodes it with the following word.
    """

    def tokenize(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    for split in (pc.ascii_split_whitespace, _split_before_whitespace):
        words = split(pa.array([_SPACING_PROBE]))[0].as_py()
        if tokenize(_SPACING_PROBE) == [
            token for word in words for token in tokenize(word)
        ]:
            return split
    raise ValueError(
        "the tokenizer encodes a word differently on its own than after white space"
    )


def _count_words(batches: Batches, split: WordSplitter) -> Batches:
    """Count words per slice and pre-aggregate across slices before emitting Spark rows."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(
            pc.value_counts(split(batch["text"]).flatten())
        )

    for counts in arrays.coalesce_batches(
        map(count_batch, arrays.slice_batches(batches, 4 * _SLICE_BYTES)),
        _COUNTING_BYTES,
    ):
        words = counts["values"].dictionary_encode()
        totals = np.bincount(words.indices, counts["counts"]).astype(np.int64)
        summed = pa.record_batch({"word": words.dictionary, "count": totals})
        yield from (
            summed[chunk]
            for chunk in arrays.parts(
                pc.binary_length(summed["word"]).to_numpy(), _SLICE_BYTES
            )
        )


def build_word_table(corpus: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct `word` in the corpus with its `count` and token `ids`."""
    tokenizer_bc = corpus.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_words(batches: Batches) -> Batches:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            encodings = tokenizer_bc.value.encode_batch_fast(
                batch["word"].to_pylist(), add_special_tokens=False
            )
            yield batch.append_column(
                "ids",
                pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.int32())
                ),
            )

    count_words = partial(_count_words, split=select_word_splitter(tokenizer))
    partial_counts = corpus.select("text").mapInArrow(
        count_words, "word string, count long"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    return word_counts.mapInArrow(
        encode_words, "word string, count long, ids array<int>"
    )


def _word_hashes(words: pa.Array) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(pc.binary_join_element_wise(words, "", " "))
    return arrays.hash_ranges(data, offsets[:-1], offsets[1:])


def _broadcast_frequent_words(words: DataFrame) -> Broadcast:
    """Broadcast the most frequent words and their `ids`, up to the session's broadcast threshold, sorted by `hash`."""
    level = F.floor(F.log2("count") * _STEPS_PER_DOUBLING)
    entry_size = F.octet_length("word") + 4 * F.size("ids") + _ENTRY_BYTES
    level_sizes = words.groupBy(level.alias("level")).agg(
        F.sum(entry_size).alias("size")
    )
    totals = level_sizes.withColumn(
        "total", F.sum("size").over(Window.orderBy(F.desc("level")))
    )
    cutoff = (
        totals.filter(F.col("total") > broadcast_bytes(words.sparkSession))
        .agg(F.max("level"))
        .first()[0]
    )
    frequent_words = (
        words.filter(level > (-1 if cutoff is None else cutoff))
        .select("word", "ids")
        .toArrow()
    )
    word, ids = (column.combine_chunks() for column in frequent_words.columns)
    lookup = pa.record_batch({"hash": _word_hashes(word), "word": word, "ids": ids})
    return words.sparkSession.sparkContext.broadcast(lookup.sort_by("hash"))


def _lookup_token_ids(words: pa.Array, lookup: pa.RecordBatch) -> pa.ListArray:
    """Look up each word's token ids in the frequent-word table, returning null for missing words."""
    if not len(lookup):
        return pa.nulls(len(words), lookup["ids"].type)
    indices = np.searchsorted(lookup["hash"].to_numpy(), _word_hashes(words)).clip(
        max=len(lookup) - 1
    )
    is_missing = arrays.to_bool_mask(pc.not_equal(lookup["word"].take(indices), words))
    return lookup["ids"].take(pa.array(indices, mask=is_missing))


def _match_frequent_words(
    split: pa.ListArray, lookup: pa.RecordBatch
) -> tuple[np.ndarray, pa.DictionaryArray, pa.ListArray]:
    """Return per-text word offsets, dictionary-encoded words, and token ids per distinct word (null if rare)."""
    words = split.flatten().dictionary_encode()
    return split.offsets.to_numpy(), words, _lookup_token_ids(words.dictionary, lookup)


def _rare_word_positions(
    corpus: DataFrame, split: WordSplitter, lookup_bc: Broadcast
) -> DataFrame:
    """Return (`doc_id`, `position`, `word`) for each occurrence of a word missing from the frequent-word table."""

    def emit_rare_words(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches, _SLICE_BYTES):
            offsets, words, ids = _match_frequent_words(
                split(batch["text"]), lookup_bc.value
            )
            rare_indices = np.flatnonzero(
                arrays.to_bool_mask(ids.is_null().take(words.indices))
            )
            rows = arrays.segment_indices(offsets, rare_indices)
            word = words.take(rare_indices).dictionary_decode()
            doc_ids = batch["doc_id"].take(rows)
            positions = (rare_indices - offsets[rows]).astype(np.int32)
            yield pa.record_batch(
                {"doc_id": doc_ids, "position": positions, "word": word}
            )

    return corpus.mapInArrow(emit_rare_words, "doc_id long, position int, word string")


def _compress(batches: Batches) -> Batches:
    """Compress texts with zstd before their only shuffle, since Spark's fast shuffle codec has a much lower ratio."""
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in arrays.slice_batches(batches):
        compressed = pa.array(
            map(compressor.compress, batch["text"].cast(pa.binary()).to_pylist()),
            pa.binary(),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": pc.binary_length(batch["text"]),
                "packed": compressed,
            }
        )


def _assemble_token_ids(
    batch: pa.RecordBatch, split: WordSplitter, lookup: pa.RecordBatch
) -> pa.ListArray:
    """Merge frequent-word and rare-word token ids for each document. Rare words must be sorted by position."""
    text = pa.array(
        map(zstandard.ZstdDecompressor().decompress, batch["packed"].to_pylist()),
        pa.binary(),
    )
    offsets, words, ids = _match_frequent_words(split(text.view(pa.string())), lookup)
    indices = words.indices.to_numpy().copy()
    rare_sizes = batch["rare_sizes"].flatten().to_numpy()
    indices[arrays.to_bool_mask(ids.is_null().take(indices))] = len(ids) + np.arange(
        len(rare_sizes)
    )
    rare_ids = arrays.to_list_array(
        arrays.lengths_to_offsets(rare_sizes), batch["rare_ids"].flatten()
    )
    ids_by_word = pa.concat_arrays([ids, rare_ids.cast(ids.type)]).take(indices)
    return arrays.to_list_array(
        ids_by_word.offsets.to_numpy()[offsets], ids_by_word.values
    )


def _encode_corpus(
    corpus: DataFrame,
    tokenizer: Tokenizer,
    build_columns: Callable[[pa.ListArray], dict],
    schema: str,
) -> DataFrame:
    """Encode each document and return its `doc_id` plus the columns `build_columns` derives from its token ids."""
    split = select_word_splitter(tokenizer)
    corpus = corpus.withColumn("text", F.make_valid_utf8("text"))
    with ScratchSpace(corpus.sparkSession, "word-table") as scratch:
        words = scratch.stage(build_word_table(corpus, tokenizer))
        lookup_bc = _broadcast_frequent_words(words)
        rare_words = scratch.stage(
            _rare_word_positions(corpus, split, lookup_bc)
            .join(words, "word")
            .drop("word", "count")
        )
        ordered_ids = F.sort_array(F.collect_list(F.struct("position", "ids")))[
            "ids"
        ].alias("words")
        flat_cols = F.transform("words", lambda ids: F.size(ids)).alias(
            "rare_sizes"
        ), F.flatten("words").alias("rare_ids")
        rare_ids = stage(
            rare_words.groupBy("doc_id").agg(ordered_ids).select("doc_id", *flat_cols),
            "rare-word-ids",
        )

    def assemble_documents(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in arrays.parts(batch["size"].to_numpy(), _SLICE_BYTES):
                ids = _assemble_token_ids(batch[chunk], split, lookup_bc.value)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], **build_columns(ids)}
                )

    compressed = with_small_batches(corpus).mapInArrow(
        _compress, "doc_id long, size int, packed binary"
    )
    # Force a stage boundary: with few or no rare words, Spark eliminates the join's shuffle. Both Python UDFs would
    # then run in one task, and the executor would keep twice as many Python workers alive from then on.
    joined = compressed.repartition("doc_id").join(rare_ids, "doc_id", "left")
    return joined.mapInArrow(assemble_documents, f"doc_id long, {schema}")


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each document as token `ids`, without special tokens, truncation or padding.

    `tokenizer_path` must be a `tokenizers` file containing a byte-level BPE or a BPE with an end-of-word suffix.
    Tokenizers that mark the start of a text, e.g. with a prefix space, are rejected. Returns one row (`doc_id`, `ids`)
    per document.

    Null or empty texts produce no tokens, long texts are encoded in full, and identical texts get identical ids.
    Invalid UTF-8 is replaced with U+FFFD. Rows with a null id are dropped, duplicate ids keep the greatest text, and
    other columns are ignored. Empty input produces an empty result.
    """
    corpus = texts(docs, id_column, text_column)
    return _encode_corpus(
        corpus,
        _load_tokenizer(tokenizer_path),
        lambda ids: {"ids": ids},
        "ids array<int>",
    )


def build_vocab_table(tokenizer: Tokenizer) -> pa.RecordBatch:
    """Return the vocabulary as (`id`, `piece`) rows, including special tokens."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    return pa.record_batch(
        {"id": pa.array(vocabulary.values(), pa.int32()), "piece": list(vocabulary)}
    )


def _make_decoder(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[pa.ListArray], pa.Array]:
    """Build an executor-side function that inner-joins token ids to the broadcast vocabulary and decodes each row."""
    decoder = tokenizer.decoder
    vocab_bc = spark.sparkContext.broadcast(build_vocab_table(tokenizer))

    def decode_ids(ids: pa.ListArray) -> pa.Array:
        matches = pc.index_in(ids.flatten(), vocab_bc.value["id"])
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        offsets -= np.searchsorted(
            np.flatnonzero(arrays.to_bool_mask(matches.is_null())), offsets
        )
        tokens = arrays.to_list_array(
            offsets, vocab_bc.value["piece"].take(matches.drop_null())
        )
        return (
            pa.array(map(decoder.decode, tokens.to_pylist()))
            if decoder
            else pc.binary_join(tokens, " ")
        )

    return decode_ids


def decode(
    encoded: DataFrame, tokenizer_path: str, ids_column: str = "ids"
) -> DataFrame:
    """Decode each row's token ids into a `decoded` text column, keeping special tokens.

    The lookup table is bounded by the vocabulary size, so it is broadcast and hash-joined in Arrow within each task.
    This requires no explode or shuffle.

    Null or empty arrays decode to an empty string; null and out-of-vocabulary ids are skipped. Rows are decoded
    independently, without deduplication. Input columns are preserved, but an existing `decoded` is overwritten.
    """
    decode_ids = _make_decoder(encoded.sparkSession, _load_tokenizer(tokenizer_path))

    def decode_in_chunks(ids: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        return pa.concat_arrays(
            [decode_ids(ids[chunk]) for chunk in arrays.parts(lengths, _SLICE_TOKENS)]
        )

    return encoded.withColumn(
        "decoded",
        F.arrow_udf(decode_in_chunks, "string")(F.col(ids_column).cast("array<int>")),
    )


def round_trip(
    docs: DataFrame,
    tokenizer_path: str,
    as_bytes: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode and decode in the same Python worker, returning (`doc_id`, `ids`, `n_tokens`, `decoded`).

    With `as_bytes`, token ids are packed into one binary value as little-endian uint32, the format trainers read.
    Null, duplicate and malformed input is handled as in `encode`.
    """
    tokenizer = _load_tokenizer(tokenizer_path)
    decode_ids = _make_decoder(docs.sparkSession, tokenizer)

    def build_columns(ids: pa.ListArray) -> dict:
        offsets = ids.offsets.to_numpy().astype(np.int64)
        output_ids = (
            arrays.binary_array(ids.values.to_numpy().astype("<u4"), 4 * offsets)
            if as_bytes
            else ids
        )
        return {
            "ids": output_ids,
            "n_tokens": np.diff(offsets),
            "decoded": decode_ids(ids),
        }

    schema = (
        f"ids {'binary' if as_bytes else 'array<int>'}, n_tokens long, decoded string"
    )
    return _encode_corpus(
        texts(docs, id_column, text_column), tokenizer, build_columns, schema
    )
