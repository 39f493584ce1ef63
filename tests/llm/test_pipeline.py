"""Tests for the corpus pipeline, using synthetic documents that exercise each stage."""

import random

import pandas as pd
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import collect_by_id
from tests.support import data_dir, read_pandas
from yieldloom.llm.staging import stage
from yieldloom.llm.vocabularies import WORD_TOKENIZER_FILE, resolve_tokenizer_path
from yieldloom.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def random_english_text(seed: int, count: int) -> str:
    docs = read_pandas(data_dir("sf0.001"), "documents")
    vocabulary = sorted(
        {
            word
            for text in docs.text[docs.lang == "en"]
            for word in text.split()
            if word.isalpha()
        }
    )
    return " ".join(random.Random(seed).choices(vocabulary, k=count))


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    base = random_english_text(1, 200)
    passage = random_english_text(2, 60)
    question = random_english_text(3, 12)
    texts = {
        1: base,
        2: base,
        3: f"{base} again",
        4: f"{random_english_text(4, 80)}\n{passage}",
        5: f"{passage}\t{random_english_text(5, 80)}",
        6: f"{random_english_text(6, 80)} {question.upper()}",
        7: "12345 !!!",
        8: None,
        9: "",
        10: random_english_text(7, 30_000),
        11: passage,
    }
    pd.DataFrame({"item_id": [1], "text": [question]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )
    rows = [
        (doc_id, text, "en" if doc_id < 10 else None, None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs = create_small_dataframe(
        spark, [*rows, rows[0], (None, base, "en", "web", 1)], DOCUMENTS_SCHEMA
    )
    docs = docs.selectExpr(
        "1 AS kept", "*", "map(1, 2) AS spans", "'x' AS `a.b`", "2 AS row"
    )

    ids_by_stage, input_dtypes = [], docs.dtypes
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(
            sorted(row.doc_id for row in docs.select("doc_id").collect())
        )
    assert ids_by_stage == [
        [1, 2, 3, 4, 5, 6, 10, 11],
        [1, 4, 5, 6, 10, 11],
        [1, 4, 5, 6, 10],
        [1, 4, 5, 10],
    ]
    expected = {1: base, 4: texts[4], 5: texts[5].removeprefix(passage), 10: texts[10]}
    cleaned = collect_by_id(docs.select("doc_id", "text", "n_chars"))
    assert cleaned == {
        doc_id: (doc_id, text, len(text)) for doc_id, text in expected.items()
    }

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    encoded = collect_by_id(corpus_pipeline.tokenize(spark, docs, str(tmp_path)))
    assert {doc_id: row.ids for doc_id, row in encoded.items()} == {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in expected.items()
    }


def test_intermediate_stages_keep_null_texts_and_deduplicate_rows(spark):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "web", 0),
        (3, "kept once", None, "web", None),
    ]
    docs = create_small_dataframe(
        spark, [*rows, rows[2], (None, None, None, None, None)], DOCUMENTS_SCHEMA
    )
    for _, transform in corpus_pipeline.STAGES[1:-1]:
        assert sorted(transform(spark, docs, data_dir("sf0.001")).collect()) == rows


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    create_small_dataframe(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_small_dataframe(spark, [], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (
        ["doc_id", "ids", "n_tokens", "decoded"],
        0,
    )
