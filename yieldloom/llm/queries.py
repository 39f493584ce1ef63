"""Named queries that run the corpus operators on a directory of tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.llm import bpe
from yieldloom.llm.decontamination import find_contamination
from yieldloom.llm.embedding_dedup import link_embeddings
from yieldloom.llm.jaccard_join import jaccard_join
from yieldloom.llm.language import identify_languages
from yieldloom.llm.language_model import fit_language_model
from yieldloom.llm.lsh_forest import LshForest
from yieldloom.llm.markup import extract_declared_language, extract_visible_text
from yieldloom.llm.sharding import assign_shards
from yieldloom.llm.suffix_array import remove_repeated_bytes
from yieldloom.llm.suffix_tree import remove_repeated_words
from yieldloom.llm.token_counts import count_tokens
from yieldloom.llm.vocabularies import (
    BYTE_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    resolve_tokenizer_path,
)
from yieldloom.sources.tables import read_table

N_SHARDS = 24


def _sha256(column: Column | str) -> Column:
    return F.sha2(column, 256)


def _array_size(column: str) -> Column:
    return F.size(column).cast("long")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents, and return per-document counts and a digest of the kept text."""
    deduplicated = remove_repeated_words(
        read_table(spark, data_dir, "documents"), min_words=13
    )
    normalised_text = F.trim(
        F.regexp_replace(
            "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(normalised_text).alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte sequences, and return per-document counts and a digest of the kept bytes."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    encoded = bpe.round_trip(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        as_bytes=True,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        *(_sha256(name).alias(f"{name}_sha256") for name in ("ids", "decoded")),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate count and class, using Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"),
        threshold=0.8,
        forest=LshForest(shingle_words=5),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.95, its connected component and its keep flag."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of web pages from text, markup and URL, and of documents from text and source.

    Each row has either a `page_id` or a `doc_id`. The text model is trained on a bounded sample of labelled documents.
    """
    docs = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        "url",
        extract_visible_text("html").alias("text"),
        extract_declared_language("html").alias("declared"),
    )
    model = fit_language_model(docs)
    page_languages = identify_languages(
        pages, model, id_column="page_id", url_column="url", declared_column="declared"
    )
    combined = identify_languages(docs, model, url_column="source").unionByName(
        page_languages, allowMissingColumns=True
    )
    return combined.select("doc_id", *page_languages.columns)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by byte size, keeping identical texts together."""
    return assign_shards(
        read_table(spark, data_dir, "documents"), n_shards=N_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word 10-gram overlap with the benchmark: matched word count, items and spans."""
    docs = read_table(spark, data_dir, "documents")
    items = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, items, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's byte-level BPE tokens in total, in its lead section and in each paragraph."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_RANKS_FILE),
    )
