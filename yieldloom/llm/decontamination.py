"""Find benchmark questions and answers in a corpus with an Aho-Corasick automaton.

Benchmark items and documents share the same normalisation: A to Z are lower-cased, and non-alphanumeric ASCII
characters are word separators. The automaton contains every word n-gram of every item, so a single pass over a document
finds all matches regardless of the number of n-grams. Matches are mapped back to offsets in the original text.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.llm.arrays import Batches, slice_batches
from yieldloom.llm.corpus import texts
from yieldloom.llm.staging import stage

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maps word bytes to lower case and all other bytes to a space.
_BYTE_NORMALIZATION_TABLE = b"".join(
    (
        lowered
        if re.fullmatch(WORD_PATTERN.encode(), lowered := bytes([byte]).lower())
        else b" "
    )
    for byte in range(256)
)
_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)
_RESULT_DDL = "doc_id long, n_words long, n_hit long, item_ids array<string>, spans array<struct<start: int, end: int>>"


def _to_automaton_string(words: Sequence[bytes]) -> str:
    """Format words as automaton input: one character per byte, with a space on both sides of each word."""
    return f" {b' '.join(words).decode('latin-1')} "


def _extract_item_ngrams(
    items: DataFrame, id_column: str, text_columns: Sequence[str], ngram_size: int
) -> DataFrame:
    """Return the distinct pairs of normalised n-gram (`window`) and `item_id`, sorted by n-gram."""

    def generate_ngrams(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            rows = []
            for item_id, text in zip(
                batch["item_id"].to_pylist(), batch["text"].to_pylist(), strict=True
            ):
                words = text.translate(_BYTE_NORMALIZATION_TABLE).split()
                starts = range(max(len(words) - ngram_size, 0) + 1) if words else ()
                rows += [
                    {
                        "window": _to_automaton_string(
                            words[start : start + ngram_size]
                        ),
                        "item_id": item_id,
                    }
                    for start in starts
                ]
            yield pa.RecordBatch.from_pylist(
                rows, pa.schema({"window": pa.string(), "item_id": pa.string()})
            )

    text_fields = F.array_compact(
        F.array(*(F.col(name).cast("binary") for name in text_columns))
    )
    item_texts = items.select(
        F.col(id_column).cast("string").alias("item_id"),
        F.explode(text_fields).alias("text"),
    )
    return (
        item_texts.mapInArrow(generate_ngrams, "window string, item_id string")
        .distinct()
        .orderBy("window")
    )


def _build_automaton(
    item_ids_by_ngram: dict[str, list[str | None]],
) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in item_ids_by_ngram.items():
        automaton.add_word(ngram, (ngram.count(" ") - 1, frozenset(item_ids) - {None}))
    automaton.make_automaton()
    return automaton


def _build_automata(
    ngrams: Iterable[tuple[str, str | None]], max_bytes: int
) -> Iterator[ahocorasick.Automaton]:
    """Yield as few automata as are needed to cover all n-grams with at most `max_bytes` of n-grams in each."""
    buffer, buffer_bytes = defaultdict(list), 0
    for ngram, item_id in ngrams:
        if buffer and buffer_bytes + len(ngram) > max_bytes:
            yield _build_automaton(buffer)
            buffer, buffer_bytes = defaultdict(list), 0
        buffer[ngram].append(item_id)
        buffer_bytes += len(ngram)
    yield _build_automaton(buffer)


def _word_offsets(text: bytes, normalized: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end character offsets of each word in the original text."""
    boundaries = np.flatnonzero(
        np.diff(
            np.frombuffer(normalized, np.uint8) != 0x20, prepend=False, append=False
        )
    )
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    boundaries -= np.searchsorted(continuation_offsets, boundaries)
    return boundaries[0::2], boundaries[1::2]


def _scan_document(doc: dict, automaton: ahocorasick.Automaton) -> dict:
    """Scan one document and merge the matches with any `item_ids` and `spans` found by other automata."""
    normalized = doc["text"].translate(_BYTE_NORMALIZATION_TABLE)
    words = normalized.split()
    search_text = _to_automaton_string(words)
    matches = list(automaton.iter(search_text)) if len(automaton) else []
    result = {
        "doc_id": doc["doc_id"],
        "n_words": len(words),
        "n_hit": 0,
        "item_ids": [],
        "spans": [],
    }
    if not matches and not doc.get("spans"):
        return result

    starts, ends = _word_offsets(doc["text"], normalized)
    space_offsets = np.flatnonzero(
        np.frombuffer(search_text.encode("latin-1"), np.uint8) == 0x20
    )
    match_ends = np.searchsorted(space_offsets, [position for position, _ in matches])
    hit_mask = np.zeros(len(words), bool)
    for match_end, (_, (length, _)) in zip(match_ends, matches, strict=True):
        hit_mask[match_end - length : match_end] = True
    for span in doc.get("spans") or ():
        hit_mask[
            np.searchsorted(starts, span["start"]) : np.searchsorted(
                starts, span["end"]
            )
        ] = True
    span_bounds = np.flatnonzero(np.diff(hit_mask, prepend=False, append=False))
    return result | {
        "n_hit": int(hit_mask.sum()),
        "item_ids": sorted(
            set(doc.get("item_ids") or ()).union(
                *{item_ids for _, (_, item_ids) in matches}
            )
        ),
        "spans": list(
            zip(starts[span_bounds[0::2]], ends[span_bounds[1::2] - 1], strict=True)
        ),
    }


def _scan_corpus(corpus: DataFrame, automaton: ahocorasick.Automaton) -> DataFrame:
    broadcast_automaton = corpus.sparkSession.sparkContext.broadcast(automaton)

    def scan_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield pa.RecordBatch.from_pylist(
                [
                    _scan_document(doc, broadcast_automaton.value)
                    for doc in batch.to_pylist()
                ],
                _RESULT_SCHEMA,
            )

    return corpus.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        scan_batches, _RESULT_DDL
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    item_text_columns: Sequence[str] = ("text",),
    max_automaton_bytes: int = 4 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
) -> DataFrame:
    """Flag document words covered by an n-gram of `window_words` words that also occurs in a benchmark item.

    Each of `item_text_columns`, such as a question and its answer, is matched independently. A text with fewer words is
    treated as a single n-gram. Returns one row per document: `doc_id`, `n_words`, `n_hit`, the distinct matched
    `item_ids` sorted as strings, the merged match `spans` as character offsets in the original text, and `contaminated`.

    The corpus is scanned once without a shuffle. The automaton uses about 40 bytes of worker memory per n-gram byte. If
    the benchmark's n-grams exceed `max_automaton_bytes`, matching is split into several scans with identical results.

    Null or empty texts and items have no words, and long ones are not truncated. An n-gram shared by several items
    reports all of them. Duplicate items count once, and an item with a null id matches words but is not listed.
    Documents with a null id are dropped, duplicate ids keep the greatest text, and other columns are ignored. Empty
    `items` produces no matches, and empty `docs` produces an empty result.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    corpus = texts(docs, id_column, text_column)
    ngrams = _extract_item_ngrams(
        items, item_id_column, item_text_columns, window_words
    )
    automata = _build_automata(ngrams.toLocalIterator(), max_automaton_bytes)
    automaton, partial_results = next(automata), []
    for next_automaton in automata:
        partial_results.append(
            stage(_scan_corpus(corpus, automaton).filter("n_hit > 0"), "benchmark-hits")
        )
        automaton = next_automaton
    if partial_results:
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("item_ids", "spans")
        )
        corpus = corpus.join(
            reduce(DataFrame.union, partial_results).groupBy("doc_id").agg(*agg_exprs),
            "doc_id",
            "left",
        )
    return _scan_corpus(corpus, automaton).withColumn(
        "contaminated", F.col("n_hit") > 0
    )
