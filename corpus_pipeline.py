"""From raw documents to token ids: language filtering, near-duplicate removal, substring deduplication, decontamination, BPE.

Every stage takes the session, the output of the previous stage, and the table directory. All but the last preserve
the input schema, including any extra columns. Every stage drops rows with a null `doc_id`, deduplicates by `doc_id`
(keeping the maximum text), processes long texts without truncation, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.llm import bpe
from yieldloom.llm.corpus import deduplicate_by_id
from yieldloom.llm.decontamination import find_contamination
from yieldloom.llm.jaccard_join import jaccard_join
from yieldloom.llm.language import identify_languages
from yieldloom.llm.language_model import fit_language_model
from yieldloom.llm.staging import stage
from yieldloom.llm.suffix_array import remove_repeated_bytes
from yieldloom.llm.vocabularies import WORD_TOKENIZER_FILE, resolve_tokenizer_path
from yieldloom.sources.tables import read_table


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs, "doc_id", "text", "lang", "source", "n_chars")


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join against the rejected ids. Staging them gives Spark size statistics, so it can broadcast a small set."""
    return docs.join(
        stage(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti"
    ).select(docs["*"])


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, such as those whose text is null, empty or has no letters.

    The model is trained on a bounded sample of the documents, labelled by `lang`. `lang` is also used as the
    declared language, and `source` as the host; either may be null. If there are no labels to train on,
    all documents are kept.
    """
    docs = _deduplicate_documents(docs)
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    predictions = identify_languages(
        docs, model, url_column="source", declared_column="lang"
    )
    return _exclude_documents(docs, predictions.filter("NOT accepted"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per cluster (Jaccard similarity >= 0.8 on five-word shingles). Texts without words are kept."""
    docs = _deduplicate_documents(docs)
    return _exclude_documents(docs, jaccard_join(docs).filter("NOT kept"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of substrings of 100+ bytes, update `n_chars`, and drop documents left without words.

    Documents with no duplicate spans pass through unchanged, even if their text is null or empty.
    """
    docs = _deduplicate_documents(docs)
    changed = remove_repeated_bytes(docs).filter(F.size("spans") > 0)
    changed = stage(changed.select("doc_id", "text"), "shortened")
    joined = docs.join(changed, docs["doc_id"] == changed["doc_id"], "left")
    remaining = joined.filter(changed["text"].isNull() | changed["text"].rlike(r"\S"))
    updated_columns = {
        "text": F.coalesce(changed["text"], docs["text"]),
        "n_chars": F.coalesce(F.length(changed["text"]), docs["n_chars"]),
    }
    return remaining.select(
        [
            updated_columns.get(name, docs[f"`{name}`"]).alias(name)
            for name in docs.columns
        ]
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item. Null and empty texts are kept."""
    docs = _deduplicate_documents(docs)
    return _exclude_documents(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, token `ids`, `n_tokens` and the `decoded` text for each document. A null text has no tokens."""
    return bpe.round_trip(docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
