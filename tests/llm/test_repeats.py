"""Tests for substring deduplication at the word level (suffix trees) and byte level (prefix doubling)."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import (
    edge_case_rows,
    collect_by_id,
    expected_documents,
    create_dataframe,
    random_text,
    sample_documents,
)
from tests.support import data_dir, shuffle_write_bytes, task_metrics
from yieldloom.llm import queries, spans, suffix_array, suffix_tree
from yieldloom.llm.anchors import ByteWindows, WordWindows, split_into_chunks
from yieldloom.llm.arrays import SLICE_BYTES
from yieldloom.llm.corpus import total_bytes
from yieldloom.llm.staging import stage
from yieldloom.llm.suffix_array import plan_prefix_doubling, remove_repeated_bytes
from yieldloom.llm.suffix_tree import remove_repeated_words
from yieldloom.session import BROADCAST_BYTES_KEY


@pytest.mark.parametrize(
    ("min_words", "suffixes_per_task", "broadcast_bytes"),
    [(13, 150_000, 1 << 20), (13, 40, 1 << 20), (3, 400, 64)],
    ids=[
        "one group",
        "long and hot prefixes",
        "more crowded prefixes than a broadcast holds",
    ],
)
def test_repeated_words_match_brute_force(
    spark, configure, min_words, suffixes_per_task, broadcast_bytes
):
    configure({BROADCAST_BYTES_KEY: broadcast_bytes})
    rows = edge_case_rows()
    docs = expected_documents(rows)
    result = collect_by_id(
        remove_repeated_words(
            create_dataframe(spark, rows), min_words, suffixes_per_task
        )
    )
    assert result.keys() == docs.keys()
    for doc_id, kept_words in brute_force.deduplicate_words(docs, min_words).items():
        row = result[doc_id]
        n_words = len(brute_force.split(docs[doc_id]))
        assert (brute_force.split(row.text), row.n_words, row.n_removed) == (
            kept_words,
            n_words,
            n_words - len(kept_words),
        )
        assert row.n_removed or row.text == docs[doc_id]


def test_passages_are_deduplicated_before_building_suffix_trees(spark, monkeypatch):
    partition_prefixes = suffix_tree._partition_prefixes
    input_sizes = []

    def record_input_size(segments, *args):
        input_sizes.append(total_bytes(segments))
        return partition_prefixes(segments, *args)

    monkeypatch.setattr(suffix_tree, "_partition_prefixes", record_input_size)
    passage = random_text(1, 3000)
    rows = [
        (n, f"{random_text(100 + n, n)} {passage} {random_text(200 + n, 20)}")
        for n in range(40)
    ]
    kept_words = {
        doc_id: brute_force.split(row.text)
        for doc_id, row in collect_by_id(
            remove_repeated_words(create_dataframe(spark, rows))
        ).items()
    }
    assert kept_words == brute_force.deduplicate_words(expected_documents(rows), 13)
    assert len(passage.encode()) < sum(input_sizes) < 4 * len(passage.encode())


@pytest.mark.parametrize("operator", [remove_repeated_words, remove_repeated_bytes])
def test_texts_without_duplicates_are_not_shuffled(spark, configure, operator):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [(n, random_text(n % 195, 1000)) for n in range(200)]
    docs = stage(create_dataframe(spark, rows), "corpus")
    with task_metrics(spark) as tasks:
        result = collect_by_id(operator(docs))
    assert {doc_id: row.text for doc_id, row in result.items()} == {
        n: text if n < 195 else "" for n, text in rows
    }
    assert shuffle_write_bytes(tasks) < sum(len(text.encode()) for _, text in rows)


@pytest.mark.parametrize(
    "broadcast_bytes", [1, 1 << 20], ids=["crowded bitmap", "sparse bitmap"]
)
def test_join_spans_returns_one_row_per_document(spark, configure, broadcast_bytes):
    configure({BROADCAST_BYTES_KEY: broadcast_bytes})
    corpus = spark.range(-300, 300).selectExpr("id AS doc_id", "'' AS text")
    spans_df = corpus.filter("doc_id % 3 = 0").selectExpr(
        "doc_id", "array(struct(0 AS start, doc_id AS end)) AS spans"
    )
    actual = sorted(
        (row.doc_id, row.spans)
        for row in spans.join_spans(corpus, stage(spans_df, "spans")).collect()
    )
    assert actual == [(n, [] if n % 3 else [(0, n)]) for n in range(-300, 300)]


def assert_bytes_match(spark, rows, min_bytes):
    docs = expected_documents(rows)
    result = collect_by_id(
        remove_repeated_bytes(create_dataframe(spark, rows), min_bytes)
    )
    assert result.keys() == docs.keys()
    for doc_id, mask in brute_force.duplicate_byte_masks(docs, min_bytes).items():
        row, mask_iter = result[doc_id], iter(mask)
        assert (list(map(tuple, row.spans)), row.n_bytes) == (
            brute_force.runs(mask),
            len(mask),
        )
        assert row.kept_bytes == brute_force.remove_masked_bytes(docs[doc_id], mask)
        assert row.text == "".join(
            char
            for char in docs[doc_id]
            if not all([next(mask_iter) for _ in char.encode()])
        )


def test_repeated_bytes_match_brute_force_across_blocks_and_batches(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    monkeypatch.setattr(suffix_array, "FRAGMENTS_PER_BLOCK", 4)
    assert_bytes_match(spark, edge_case_rows(), 100)


@pytest.mark.parametrize("min_bytes", [5, 133])
def test_repeated_bytes_match_brute_force_on_small_alphabet(spark, min_bytes):
    rng = random.Random(min_bytes)
    substrings = [
        "".join(rng.choices("aéè", k=max(min_bytes // 6, 1))) for _ in range(4)
    ] + ["è", "é"]
    assert_bytes_match(
        spark,
        [(n, "".join(rng.choices(substrings, k=3 * n))) for n in range(30)],
        min_bytes,
    )


def test_repeated_bytes_match_brute_force_with_hot_substring(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "_BUCKET_BYTES", 20_000)
    line = random_text(1, 40).encode()[:88].decode(errors="ignore")
    rows = [
        (n, f"{random_text(n % 37, 3)} {line} {random_text(n % 41, 3)}")
        for n in range(1200)
    ]
    assert_bytes_match(spark, rows, 100)


@pytest.mark.parametrize(
    ("kind", "unit"), [(ByteWindows, rb"(?s)."), (WordWindows, rb"\S+")]
)
@settings(deadline=None, database=None)
@given(
    texts=st.lists(st.text("aé \n", max_size=60), max_size=6),
    size=st.integers(1, 6),
    step=st.integers(1, 30),
)
def test_chunks_contain_each_window_exactly_once(kind, unit, texts, size, step):
    def iter_windows(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            matches = list(re.finditer(unit, row["text"]))
            for first, last in zip(matches, matches[size - 1 :], strict=False):
                yield row["doc_id"], row["start"] + first.start(), row["text"][
                    first.start() : last.end()
                ]

    ids = pa.array(range(len(texts)), pa.int64())
    input_batch = pa.record_batch(
        {"doc_id": ids, "start": ids, "text": pa.array(texts, pa.binary())}
    )
    assert sorted(
        iter_windows(split_into_chunks([input_batch], kind(size), step))
    ) == sorted(iter_windows([input_batch]))


def test_finds_duplicates_across_chunk_boundaries(spark):
    text = random_text(7, 80_000)
    assert len(text.encode()) > 2 * SLICE_BYTES
    boundary_text = text.encode()[SLICE_BYTES - 90 : SLICE_BYTES + 90].decode(
        errors="ignore"
    )
    rows = [
        (1, boundary_text),
        (2, text),
        (3, f"{random_text(8, 50)} {text} {random_text(9, 50)}"),
    ]
    assert_bytes_match(spark, rows, 100)
    kept_words = {
        doc_id: brute_force.split(row.text)
        for doc_id, row in collect_by_id(
            remove_repeated_words(create_dataframe(spark, rows))
        ).items()
    }
    assert kept_words == brute_force.deduplicate_words(expected_documents(rows), 13)


def test_prefix_doubling_stops_early_when_ranks_are_unique(spark):
    assert_bytes_match(spark, [(seed, random_text(seed, 80)) for seed in range(5)], 400)


@pytest.mark.parametrize("min_bytes", [1, 2, 33, 100, 101, 1000])
def test_prefix_doubling_plan_covers_exactly_min_bytes(min_bytes):
    length, offsets = plan_prefix_doubling(min_bytes)
    for offset in offsets:
        assert offset <= length
        length += offset
    assert length == min_bytes


@pytest.mark.parametrize("operator", [remove_repeated_words, remove_repeated_bytes])
def test_empty_input_returns_empty_result(spark, operator):
    assert operator(create_dataframe(spark, [])).collect() == []


def test_substring_query_hashes_deduplicated_words(spark):
    docs = sample_documents()
    result = collect_by_id(queries.substring_dedup(spark, data_dir("sf0.001")))
    for doc_id, kept_words in brute_force.deduplicate_words(docs, 13).items():
        n_words = len(brute_force.split(docs[doc_id]))
        assert result[doc_id] == (
            doc_id,
            n_words,
            n_words - len(kept_words),
            brute_force.sha256(" ".join(kept_words)),
        )


def test_suffix_array_query_hashes_deduplicated_bytes(spark):
    docs = sample_documents()
    result = collect_by_id(queries.suffix_array_dedup(spark, data_dir("sf0.001")))
    for doc_id, mask in brute_force.duplicate_byte_masks(docs, 100).items():
        digest = brute_force.sha256(brute_force.remove_masked_bytes(docs[doc_id], mask))
        assert result[doc_id] == (
            doc_id,
            len(mask),
            sum(mask),
            len(brute_force.runs(mask)),
            digest,
        )
