"""Count tokens per field or section, tokenizing each document only once.

Tokenizing sections separately would produce tokens that the model never sees, and counts that do not sum to the
document total. Instead, each token's character span is interval-joined to the sections. A token that overlaps several
sections is attributed to exactly one of them:

* `majority`: the section containing most of its characters, with ties going to the first listed;
* `first` or `last`: the first or last overlapping section listed.
"""

import re
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.llm import arrays
from yieldloom.llm.arrays import Batches
from yieldloom.llm.corpus import deduplicate_by_id
from yieldloom.llm.vocabularies import encode_text, load_ranks
from yieldloom.session import repartition_small_input

Splitter = Callable[[str], list[tuple[str, int, int]]]

ATTRIBUTION_RULES = ("majority", "first", "last")

_SECTIONS_TYPE = pa.list_(
    pa.struct([("name", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
_SECTIONS_DDL = "array<struct<name: string, start: int, end: int>>"
_RESULT_DDL = (
    "doc_id long, n_tokens long, n_crossing long, n_outside long,"
    " sections array<struct<name: string, start: int, end: int, n_tokens: long>>"
)
_LEAD_END = re.compile(r"[.!?]\s+|\n\s*")
_PARAGRAPH_END = re.compile(r"\n\s*")


def lead_and_paragraphs(text: str) -> list[tuple[str, int, int]]:
    """Split text into a `lead` section (the first sentence or line) and newline-delimited `paragraph` sections.

    Each section includes its trailing whitespace, so the sections cover the whole text.
    """
    if not text:
        return []
    lead_end = match.end() if (match := _LEAD_END.search(text)) else len(text)
    bounds = dict.fromkeys(
        [
            lead_end,
            *(match.end() for match in _PARAGRAPH_END.finditer(text, lead_end)),
            len(text),
        ]
    )
    return [
        ("lead", 0, lead_end),
        *(("paragraph", start, end) for start, end in pairwise(bounds)),
    ]


def concat_fields(
    df: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    id_column: str = "doc_id",
) -> DataFrame:
    """Concatenate fields into rows (`doc_id`, `text`, `sections`), one section per field, treating nulls as empty."""
    values = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    sections, start = [], F.lit(0)
    for field, value in zip(fields, values, strict=True):
        end = start + F.length(value)
        sections.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = F.concat_ws(separator, *values)
    return df.select(
        F.col(id_column).alias("doc_id"),
        text.alias("text"),
        F.array(*sections).alias("sections"),
    )


def _token_spans(
    text: pa.Array, encoding: tiktoken.Encoding, token_byte_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return token start and end offsets, and the bounds of each text in tokens and in characters.

    Offsets count characters in the concatenated texts. A token containing part of a character spans all of it.
    """
    token_ids = [encode_text(encoding, value) for value in text.to_pylist()]
    data, text_bounds = arrays.flatten_bytes(text)
    byte_to_char = arrays.lengths_to_offsets(data & 0xC0 != 0x80)
    byte_offsets = arrays.lengths_to_offsets(
        token_byte_lengths[np.concatenate(token_ids)]
    )
    return (
        byte_to_char[byte_offsets[:-1] + 1] - 1,
        byte_to_char[byte_offsets[1:]],
        arrays.lengths_to_offsets(list(map(len, token_ids))),
        byte_to_char[text_bounds],
    )


def _attribute_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of tokens attributed to each section and the number of sections each token overlaps."""
    first_tokens = np.searchsorted(token_ends, starts, "right")
    tokens_per_section = np.where(
        starts < ends, np.searchsorted(token_starts, ends) - first_tokens, 0
    )
    tokens = arrays.concat_ranges(first_tokens, tokens_per_section)
    sections = np.repeat(np.arange(len(starts)), tokens_per_section)
    sections_per_token = np.bincount(tokens, minlength=len(token_starts))

    is_crossing = sections_per_token[tokens] > 1
    tokens = tokens[is_crossing]
    sections = sections[is_crossing]
    overlap_chars = np.minimum(token_ends[tokens], ends[sections]) - np.maximum(
        token_starts[tokens], starts[sections]
    )
    order = np.lexsort(
        (
            {"majority": -overlap_chars, "first": sections, "last": -sections}[rule],
            tokens,
        )
    )
    rejected_sections = np.delete(sections[order], arrays.run_starts(tokens[order]))
    return (
        tokens_per_section - np.bincount(rejected_sections, minlength=len(starts)),
        sections_per_token,
    )


def _count_batch_tokens(
    batch: pa.RecordBatch, sections: pa.ListArray, vocabulary: tuple, rule: str
) -> pa.RecordBatch:
    token_starts, token_ends, token_bounds, text_bounds = _token_spans(
        batch["text"], *vocabulary
    )
    rows = arrays.list_parent_indices(sections)
    name, start, end = sections.flatten().flatten()
    lengths = np.diff(text_bounds)[rows]
    starts = text_bounds[rows] + np.clip(
        start.fill_null(np.iinfo(np.int32).max).to_numpy(), 0, lengths
    )
    ends = text_bounds[rows] + np.clip(end.fill_null(0).to_numpy(), 0, lengths)
    counts, sections_per_token = _attribute_tokens(
        token_starts, token_ends, starts, ends, rule
    )
    sections_with_counts = arrays.to_struct_array(
        name=name, start=start, end=end, n_tokens=counts
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(token_bounds),
            "n_crossing": np.diff(
                np.searchsorted(np.flatnonzero(sections_per_token > 1), token_bounds)
            ),
            "n_outside": np.diff(
                np.searchsorted(np.flatnonzero(sections_per_token == 0), token_bounds)
            ),
            "sections": arrays.to_list_array(
                np.searchsorted(rows, np.arange(len(batch) + 1)), sections_with_counts
            ),
        }
    )


def count_tokens(
    docs: DataFrame,
    ranks_path: str,
    sections: str | Splitter = lead_and_paragraphs,
    rule: str = "majority",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document once with a byte-level BPE, and attribute its tokens to sections according to `rule`.

    `sections` is either the name of a column of (name, start, end) character spans, as produced by `concat_fields`, or
    a function that extracts them from a text. Returns one row per document: `doc_id`, `n_tokens`, `n_crossing` (tokens
    that overlap several sections), `n_outside` (tokens that overlap none) and the `sections` with their `n_tokens`.
    The section counts and `n_outside` always sum to the document total. No text is shuffled.

    Null or empty text has no tokens, and long texts are not truncated. Sections may overlap or repeat, and are clipped
    to the text; a section that is empty or has a null offset gets no tokens. Rows with a null id are dropped, rows that
    share an id are deduplicated by keeping the greatest text, and other columns are ignored. Empty input gives an
    empty result.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    encoding = load_ranks(ranks_path)
    token_byte_lengths = np.array(
        [
            len(encoding.decode_single_token_bytes(token))
            for token in range(encoding.n_vocab)
        ]
    )
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        (encoding, token_byte_lengths)
    )

    def count_partition_tokens(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches):
            batch_sections = batch["sections"]
            if callable(sections):
                batch_sections = pa.array(
                    map(sections, batch["text"].to_pylist()), _SECTIONS_TYPE
                )
            yield _count_batch_tokens(batch, batch_sections, vocabulary.value, rule)

    normalized_df = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.make_valid_utf8(F.coalesce(text_column, F.lit(""))).alias("text"),
        (F.lit(None) if callable(sections) else F.col(sections))
        .cast(_SECTIONS_DDL)
        .alias("sections"),
    )
    return repartition_small_input(
        deduplicate_by_id(normalized_df, "doc_id", "text", "sections")
    ).mapInArrow(count_partition_tokens, _RESULT_DDL)
