"""Compute per-language text likelihoods with a naive Bayes model over hashed byte trigrams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.llm import arrays
from yieldloom.llm.arrays import Batches
from yieldloom.session import create_small_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
# Fraction of each language's trigrams assumed to be noise. This smoothing bounds the penalty for an unseen trigram.
_NOISE = 0.02
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Maps bytes that can be part of a letter to lower case and all other bytes to a space.
_LETTER_LOOKUP = np.frombuffer(
    bytes(
        byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
    ).lower(),
    np.uint8,
)


class LanguageModel(NamedTuple):
    """Log-likelihood ratios for each language and trigram, relative to random bytes."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray


def language_code(tag: Column | str) -> Column:
    """Extract the lower-case language code from a tag such as `en-GB`, or null if there is none."""
    return F.nullif(F.regexp_extract(F.lower(tag), r"^\s*([a-z]+)", 1), F.lit(""))


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature index of the trigram centred on each letter byte, and the feature offsets of each text."""
    data, offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(b"", texts.cast(pa.binary()), b"", b" ")
    )
    normalized = np.append(_LETTER_LOOKUP[data], np.uint8(0x20))
    letter_positions = np.flatnonzero(normalized != 0x20)
    trigrams = (
        np.ndarray(max(len(normalized) - 3, 0), "<u4", normalized, strides=(1,))[
            letter_positions - 1
        ]
        << 8
    )
    return ((trigrams >> 8) * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS).astype(
        np.intp
    ), np.searchsorted(letter_positions, offsets)


def log_likelihoods(
    texts: pa.Array, log_ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's letter byte count and per-language log-likelihoods, with the undetermined class last.

    Each byte appears in three trigrams, so the summed score is divided by three.
    """
    features, offsets = _hash_trigrams(texts)
    has_letters = np.diff(offsets) > 0
    scores = np.zeros((len(texts), len(log_ratios) + 1))
    for language_index, ratios in enumerate(log_ratios):
        scores[has_letters, language_index] = (
            np.add.reduceat(ratios[features], offsets[:-1][has_letters]) / 3
        )
    return np.diff(offsets), scores


def _count_trigrams(batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches, 8 * arrays.SLICE_BYTES):
        features, offsets = _hash_trigrams(batch["text"])
        counts = pc.value_counts(
            np.repeat(batch["language"].to_numpy() * _FEATURES, np.diff(offsets))
            + features
        )
        yield pa.record_batch(
            {"cell": counts.field("values"), "count": counts.field("counts")}
        )


def fit_language_model(
    labelled: DataFrame,
    docs_per_language: int = 2000,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit the model on a hash-based sample of about `docs_per_language` full texts per labelled language.

    Rows with a missing text or label are dropped. If no rows remain, the model has no languages. The model uses 256 kB
    per language. Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    docs = labelled.select(
        F.col(text_column).alias("text"), language_code(label_column).alias("code")
    )
    docs = docs.filter((F.col("code") != UNDETERMINED) & (F.col("text") != ""))
    doc_counts = docs.groupBy("code").count().orderBy("code").take(MAX_LANGUAGES + 1)
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} languages")
    language_rows = [(index, *row) for index, row in enumerate(doc_counts)]
    languages = create_small_dataframe(
        labelled.sparkSession, language_rows, "language long, code string, size long"
    )
    sample = docs.join(F.broadcast(languages), "code").filter(
        F.pmod(F.xxhash64("text"), "size") < docs_per_language
    )
    partial_counts = sample.select("language", "text").mapInArrow(
        _count_trigrams, "cell long, count long"
    )
    trigram_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )

    count_matrix = np.zeros((len(doc_counts), _FEATURES), np.float32)
    count_matrix.flat[trigram_counts["cell"].to_numpy()] = trigram_counts[
        "count"
    ].to_numpy()
    frequencies = count_matrix / np.maximum(count_matrix.sum(axis=1, keepdims=True), 1)
    return LanguageModel(
        tuple(code for code, _ in doc_counts),
        np.log((1 - _NOISE) * frequencies * _FEATURES + _NOISE),
    )
