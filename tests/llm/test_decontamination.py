"""Tests for benchmark decontamination. The questions and answers are synthetic."""

import pytest

from tests.llm.brute_force import contamination, sha256
from tests.llm.samples import (
    edge_case_rows,
    collect_by_id,
    expected_documents,
    create_dataframe,
    random_text,
    sample_documents,
)
from tests.support import data_dir, read_pandas
from yieldloom.llm import queries
from yieldloom.llm.decontamination import find_contamination
from yieldloom.session import create_small_dataframe

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize(
    "max_automaton_bytes", [1 << 20, 2500], ids=["one automaton", "several"]
)
def test_contamination_matches_brute_force(spark, max_automaton_bytes):
    items = [
        (10, random_text(2, 30), "Forty-two!"),
        (9, random_text(2, 12), None),
        (9, random_text(2, 12), None),
        (None, random_text(5, 15), "?!"),
        (3, "", "ab AB ab"),
        (4, random_text(1, 50).upper(), "É"),
    ]
    rows = [*edge_case_rows(), (1000, "Ünd 😀 — FORTY\n\ttwo, forty-twofold; é É")]
    result_df = find_contamination(
        create_dataframe(spark, rows),
        create_small_dataframe(spark, items, ITEMS_SCHEMA),
        10,
        ("question", "answer"),
        max_automaton_bytes,
    )
    docs = expected_documents(rows)
    result = collect_by_id(result_df)
    item_texts = [(item_id, text) for item_id, *texts in items for text in texts]
    assert result.keys() == docs.keys()
    for doc_id, text in docs.items():
        row = result[doc_id]
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            list(map(tuple, row.spans)),
        ) == contamination(text, item_texts, 10)
        assert row.contaminated == (row.n_hit > 0)
    assert [docs[1000][start:end] for start, end in result[1000].spans] == [
        "FORTY\n\ttwo",
        "É",
    ]


def test_empty_inputs_have_no_contamination(spark):
    empty_benchmark = create_small_dataframe(spark, [], "item_id long, text string")
    assert find_contamination(
        create_dataframe(spark, [(1, "two words")]), empty_benchmark
    ).collect() == [(1, 2, 0, [], [], False)]
    assert (
        find_contamination(create_dataframe(spark, []), empty_benchmark).collect() == []
    )


def test_contamination_query_matches_brute_force(spark):
    items = list(read_pandas(data_dir("sf0.001"), "benchmark").itertuples(index=False))
    result = collect_by_id(queries.benchmark_contamination(spark, data_dir("sf0.001")))
    for doc_id, text in sample_documents().items():
        n_words, n_hit, item_ids, _ = contamination(text, items, 10)
        assert result[doc_id][:6] == (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids)),
            n_hit > 0,
        )
