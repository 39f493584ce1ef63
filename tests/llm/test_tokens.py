"""Tests for BPE encoding, decoding and per-section token counts."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.brute_force import sha256
from tests.llm.samples import (
    edge_case_rows,
    collect_by_id,
    expected_documents,
    create_dataframe,
    sample_documents,
)
from tests.support import data_dir
from yieldloom.llm import bpe, queries
from yieldloom.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_tokens,
    concat_fields,
    lead_and_paragraphs,
)
from yieldloom.llm.vocabularies import (
    BYTE_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    load_ranks,
    resolve_tokenizer_path,
)
from yieldloom.session import BROADCAST_BYTES_KEY, create_small_dataframe

BYTE_TOKENIZER = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"  \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000a1é。.", "'s", "the", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def byte_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.mark.parametrize(
    "broadcast_bytes",
    [0, 5000, 1 << 25],
    ids=["all joined", "some broadcast", "all broadcast"],
)
def test_encode_and_decode_match_reference_tokenizer(
    spark, configure, tokenizer, broadcast_bytes
):
    configure({BROADCAST_BYTES_KEY: broadcast_bytes})
    mixed_whitespace_text = (
        " ́a\x1cb\x85c d​e<|startoftext|>f <|ENDOFTEXT|> don 't 12\r\n"
    )
    rows = [*edge_case_rows(), (1000, mixed_whitespace_text)]
    path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    docs = expected_documents(rows)
    result = collect_by_id(
        bpe.decode(bpe.encode(create_dataframe(spark, rows), path), path)
    )
    assert result.keys() == docs.keys()
    for doc_id, text in docs.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert result[doc_id] == (
            doc_id,
            ids,
            tokenizer.decode(ids, skip_special_tokens=False),
        )


def test_decoding_skips_null_and_unknown_ids(spark, tokenizer):
    rows = [(1, None, "old"), (2, [], "old"), (3, [320, None, 10**6, 49407, -1], "old")]
    encoded_df = create_small_dataframe(
        spark, rows, "key int, ids array<int>, decoded string"
    )
    result = collect_by_id(
        bpe.decode(encoded_df, resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    )
    assert [result[key].decoded for key in (1, 2, 3)] == ["", "", "a</w> <|endoftext|>"]


def test_byte_level_bpe_matches_reference_tokenizer_and_round_trips(
    spark, configure, byte_tokenizer
):
    configure({BROADCAST_BYTES_KEY: 5000})
    rows = edge_case_rows()
    result = collect_by_id(
        bpe.round_trip(
            create_dataframe(spark, rows), resolve_tokenizer_path(BYTE_TOKENIZER)
        )
    )
    assert {key: (row.ids, row.decoded) for key, row in result.items()} == {
        key: (byte_tokenizer.encode(text, add_special_tokens=False).ids, text)
        for key, text in expected_documents(rows).items()
    }


@settings(deadline=None, database=None, max_examples=1000)
@given(
    texts=st.lists(
        st.lists(EDGE_CASE_FRAGMENTS, max_size=20).map("".join), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, byte_tokenizer, texts):
    for model in (tokenizer, byte_tokenizer):
        for text, words in zip(
            texts,
            bpe.select_word_splitter(model)(pa.array(texts)).to_pylist(),
            strict=True,
        ):
            per_word_ids = [
                token
                for word in words
                for token in model.encode(word, add_special_tokens=False).ids
            ]
            assert per_word_ids == model.encode(text, add_special_tokens=False).ids


def test_rejects_tokenizer_that_adds_prefix_space(spark, tmp_path):
    prefix_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    path = str(tmp_path / "prefixing.json")
    prefix_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    prefix_tokenizer.save(path)
    with pytest.raises(ValueError, match="white space"):
        bpe.encode(create_dataframe(spark, []), path)


def test_round_trip_query_hashes_ids_and_decoded_text(spark, tokenizer):
    result = collect_by_id(queries.bpe_round_trip(spark, data_dir("sf0.001")))
    for doc_id, text in sample_documents().items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert result[doc_id] == (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(decoded),
        )


def expected_token_attribution(
    text: str, sections: list[tuple], rule: str
) -> tuple[int, int, int, list[int]]:
    """Compute total, cross-section, unattributed and per-section token counts by brute force."""
    encoding = load_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE))
    char_indices = iter(
        [index for index, char in enumerate(text) for _ in char.encode()]
    )
    counts = [0] * len(sections)
    sections_per_token = []
    for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
        token_positions = {next(char_indices) for _ in token}
        overlaps = {
            index: sum(start <= pos < end for pos in token_positions)
            for index, (_, start, end) in enumerate(sections)
        }
        candidates = [index for index, overlap in overlaps.items() if overlap]
        sections_per_token.append(len(candidates))
        if candidates:
            counts[
                {
                    "first": candidates[0],
                    "last": candidates[-1],
                    "majority": max(candidates, key=overlaps.get),
                }[rule]
            ] += 1
    return (
        len(sections_per_token),
        sum(count > 1 for count in sections_per_token),
        sections_per_token.count(0),
        counts,
    )


def summary(row) -> tuple[int, int, int, list[int]]:
    return (
        row.n_tokens,
        row.n_crossing,
        row.n_outside,
        [section.n_tokens for section in row.sections],
    )


def test_token_counts_match_brute_force(spark):
    rows = edge_case_rows()
    docs = expected_documents(rows)
    result = collect_by_id(
        count_tokens(
            create_dataframe(spark, rows), resolve_tokenizer_path(BYTE_RANKS_FILE)
        )
    )
    assert result.keys() == docs.keys()
    for doc_id, text in docs.items():
        assert summary(result[doc_id]) == expected_token_attribution(
            text, lead_and_paragraphs(text), "majority"
        )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_rules_handle_overlapping_and_malformed_sections(spark, rule):
    text = "Understanding 日本語 tokens 😀 together"
    sections = [
        ("b", 3, 15),
        ("a", 0, 3),
        ("a", 0, 3),
        ("empty", 20, 20),
        ("c", 22, 31),
        ("d", 31, 99),
        ("e", -4, 1),
    ]
    rows = [(1, text, [*sections, ("open", None, 5), None]), (2, text, None)]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, parts array<struct<n: string, s: int, e: int>>"
    )
    result = collect_by_id(
        count_tokens(docs_df, resolve_tokenizer_path(BYTE_RANKS_FILE), "parts", rule)
    )
    assert summary(result[1]) == expected_token_attribution(
        text, [*sections, ("open", 0, 0), (None, 0, 0)], rule
    )
    assert summary(result[2]) == expected_token_attribution(text, [], rule)


def test_counts_tokens_per_field_in_concatenated_text(spark):
    schema = "doc_id long, title string, note string, body string"
    df = create_small_dataframe(spark, [(1, "Hello", None, "big world")], schema)
    concatenated_df = concat_fields(df, ["title", "note", "body"], " ")
    assert summary(
        count_tokens(
            concatenated_df, resolve_tokenizer_path(BYTE_RANKS_FILE), "sections"
        ).first()
    ) == (4, 0, 1, [1, 0, 2])


def test_counts_tokens_in_long_repeated_character_runs(spark):
    rows = [(1, " " * 1_200_000 + "x"), (2, "a" * 200_000)]
    result = collect_by_id(
        count_tokens(
            create_dataframe(spark, rows), resolve_tokenizer_path(BYTE_RANKS_FILE)
        )
    )
    assert (result[1].n_tokens, result[2].n_tokens) == (1_200_000, 50_000)


def test_token_count_query_attributes_every_token(spark):
    result = collect_by_id(queries.section_token_counts(spark, data_dir("sf0.001")))
    encoding = load_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE))
    for doc_id, text in sample_documents().items():
        n_tokens, _, n_outside, counts = summary(result[doc_id])
        assert (n_tokens, n_outside, sum(counts)) == (
            len(encoding.encode_ordinary(text)),
            0,
            n_tokens,
        )


def test_empty_input_returns_empty_result(spark):
    path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    assert (
        bpe.decode(bpe.encode(create_dataframe(spark, []), path), path).collect() == []
    )
    assert (
        count_tokens(
            create_dataframe(spark, []), resolve_tokenizer_path(BYTE_RANKS_FILE)
        ).collect()
        == []
    )
