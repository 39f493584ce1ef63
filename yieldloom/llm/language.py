"""Identify languages by applying Bayes' rule to the text, the declared language and the URL.

    P(language | all) ∝ P(text | language) · P(declared | language) · P(language | suffix, domain, host)

The last two factors are estimated from the corpus itself. Each document contributes its text-only language probabilities
as a soft vote, and votes are summed per host, domain, suffix and declared language. Priors are smoothed hierarchically:
host towards domain, domain towards suffix, and suffix towards the corpus. A document's prior excludes its own vote.
"""

import html
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldloom.llm import arrays
from yieldloom.llm.arrays import Batches
from yieldloom.llm.corpus import deduplicate_by_id
from yieldloom.llm.language_model import (
    UNDETERMINED,
    LanguageModel,
    language_code,
    log_likelihoods,
)
from yieldloom.llm.markup import extract_domain, extract_host, extract_suffix
from yieldloom.llm.staging import ScratchSpace, stage
from yieldloom.operators.joins import join_lookup
from yieldloom.session import repartition_small_input

# Country-code TLDs that have one dominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}
# Corpus-independent priors: the accuracy of declared languages and the weight of a country-code TLD.
_DECLARATION_ACCURACY = 0.9
_COUNTRY_WEIGHT = 0.7
_URL_LEVELS = ("suffix", "domain", "host")


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)


def _softmax(scores: np.ndarray) -> np.ndarray:
    return _normalise_rows(np.exp(scores - scores.max(axis=1, keepdims=True)))


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return arrays.to_list_array(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace the `text` column with `n_letters`, the per-language `scores` and the soft `vote`."""
    broadcast_log_ratios = docs.sparkSession.sparkContext.broadcast(model.log_ratios)

    def score_batches(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches):
            unescaped_texts = pa.array(
                map(html.unescape, batch["text"].to_pylist()), pa.string()
            )
            n_letters, scores = log_likelihoods(
                unescaped_texts, broadcast_log_ratios.value
            )
            votes = _softmax(scores) * (n_letters > 0)[:, None]
            passthrough = batch.drop_columns("text")
            columns = [
                *passthrough.columns,
                n_letters,
                _to_list_array(scores),
                _to_list_array(votes),
            ]
            yield pa.record_batch(
                columns, [*passthrough.column_names, "n_letters", "scores", "vote"]
            )

    passthrough_ddl = docs.drop("text").schema.toDDL()
    return docs.mapInArrow(
        score_batches,
        f"{passthrough_ddl}, n_letters long, scores array<double>, vote array<double>",
    )


def _aggregate_votes(
    evidence: DataFrame, n_classes: int, scratch: ScratchSpace
) -> tuple[DataFrame, np.ndarray]:
    """Return the suffix, domain and host vote totals for each host, and a matrix of vote totals per declared class.

    The last row of the matrix covers documents with no declared language.
    """
    vote_sum = F.array(
        *(F.sum(F.col("vote")[index]) for index in range(n_classes))
    ).alias("vote")
    votes_by_declared = np.zeros((n_classes + 1, n_classes))
    for declared_class, votes in (
        evidence.groupBy("declared_class").agg(vote_sum).collect()
    ):
        votes_by_declared[declared_class] = votes
    host_votes = (
        evidence.groupBy("host")
        .agg(vote_sum)
        .withColumns(
            {"domain": extract_domain("host"), "suffix": extract_suffix("host")}
        )
    )
    host_votes = scratch.stage(host_votes)
    vote_totals = host_votes.withColumnRenamed("vote", "host_votes")
    for level in ("domain", "suffix"):
        level_votes = scratch.stage(
            host_votes.groupBy(level).agg(vote_sum.alias(f"{level}_votes"))
        )
        vote_totals = join_lookup(vote_totals, level_votes, [level])
    return stage(vote_totals, "host-votes"), votes_by_declared


def _column_to_matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].flatten().to_numpy().reshape(len(batch), -1)


def _url_prior(
    batch: pa.RecordBatch,
    classes: Sequence[str],
    corpus_votes: np.ndarray,
    smoothing: float,
) -> np.ndarray:
    """Estimate P(language | URL). Each level excludes the votes of its child level to avoid double counting."""
    doc_votes = _column_to_matrix(batch, "vote")
    prior = _normalise_rows(np.maximum(corpus_votes - doc_votes, 0) + 1)
    tlds = np.array(
        [suffix.rpartition(".")[2] for suffix in batch["suffix"].to_pylist()], object
    )
    matches_country = np.column_stack(
        [np.isin(tlds, COUNTRY_SUFFIXES.get(code, ())) for code in classes]
    )
    prior = _normalise_rows(
        (1 - _COUNTRY_WEIGHT) * prior + _COUNTRY_WEIGHT * matches_country
    )
    votes = [
        *(_column_to_matrix(batch, f"{level}_votes") for level in _URL_LEVELS),
        doc_votes,
    ]
    for level, level_votes, child_votes in zip(
        _URL_LEVELS, votes, votes[1:], strict=False
    ):
        has_level = batch[level].to_numpy(zero_copy_only=False) != ""
        prior = _normalise_rows(
            np.maximum(level_votes - child_votes, 0) * has_level[:, None]
            + smoothing * prior
        )
    return prior


def _declaration_likelihood(
    batch: pa.RecordBatch, votes_by_declared: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return a leave-one-out estimate of P(declared | language), or 1 for documents with no declared language."""
    doc_votes = _column_to_matrix(batch, "vote")
    declared = batch["declared_class"].to_numpy()
    n_classes = doc_votes.shape[1]
    prior = (
        _DECLARATION_ACCURACY * (declared[:, None] == np.arange(n_classes))
        + (1 - _DECLARATION_ACCURACY) / n_classes
    )
    matching_votes = np.maximum(votes_by_declared[declared] - doc_votes, 0)
    total_votes = np.maximum(votes_by_declared[:-1].sum(axis=0) - doc_votes, 0)
    return np.where(
        declared[:, None] < n_classes,
        (matching_votes + smoothing * prior) / (total_votes + smoothing),
        1,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_confidence: float = 0.5,
    smoothing: float = 10.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    url_column: str | None = None,
    declared_column: str | None = None,
) -> DataFrame:
    """Predict the most probable language of each document without shuffling the text.

    `url_column` may contain URLs or bare host or source names, and `declared_column` tags such as `en-GB`. Each level
    of the URL hierarchy acts as a prior for its child level, with a weight of `smoothing` documents. Returns one row
    per document: its id, `language`, `confidence` (the posterior probability), `accepted` and, for comparison, the
    text-only prediction `text_language`, the `declared` language and the `host`. A text that fits no known language
    better than random bytes do is labelled `und`. Predictions that are `und` or below `min_confidence` are not accepted.

    Texts that are null, empty or have no letters are `und` with confidence 0, and long texts are not truncated. A null
    URL or declared language contributes no evidence. Ties are broken alphabetically by language. Rows with a null id
    are dropped, duplicate ids keep the greatest text, and other columns are ignored. Empty input produces an empty
    result.
    """
    classes = [*model.languages, UNDETERMINED]
    null_string = F.lit(None).cast("string")
    projected = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.make_valid_utf8(F.coalesce(text_column, F.lit(""))).alias("text"),
        extract_host(url_column or null_string).alias("host"),
        language_code(declared_column or null_string).alias("declared"),
    )
    class_index = F.pmod(
        F.array_position(F.lit(classes), F.col("declared")) - 1, F.lit(len(classes))
    )
    projected = projected.withColumn(
        "declared_class", F.coalesce(class_index, F.lit(len(classes)))
    )
    deduplicated = repartition_small_input(
        deduplicate_by_id(projected, "id", "text", "host", "declared")
    )
    evidence = stage(_score_texts(deduplicated, model), "language-evidence")
    with ScratchSpace(docs.sparkSession, "language-votes") as scratch:
        vote_totals, votes_by_declared = _aggregate_votes(
            evidence, len(classes), scratch
        )

    def predict_languages(batches: Batches) -> Batches:
        for batch in batches:
            scores, has_letters = (
                _column_to_matrix(batch, "scores"),
                batch["n_letters"].to_numpy() > 0,
            )
            prior = _url_prior(batch, classes, votes_by_declared.sum(axis=0), smoothing)
            posterior = _softmax(
                scores
                + np.log(
                    prior * _declaration_likelihood(batch, votes_by_declared, smoothing)
                )
            )
            language, text_language = (
                np.array(classes)[np.where(has_letters, weights.argmax(axis=1), -1)]
                for weights in (posterior, scores)
            )
            confidence = posterior.max(axis=1) * has_letters
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "language": language,
                    "confidence": confidence,
                    "accepted": (language != UNDETERMINED)
                    & (confidence >= min_confidence),
                    "text_language": text_language,
                    "declared": batch["declared"],
                    "host": batch["host"],
                }
            )

    schema = (
        "id long, language string, confidence double, accepted boolean,"
        " text_language string, declared string, host string"
    )
    return (
        join_lookup(evidence, vote_totals, ["host"])
        .mapInArrow(predict_languages, schema)
        .withColumnRenamed("id", id_column)
    )
