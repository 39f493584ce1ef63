"""Tests for best-fit-decreasing bin packing and shard assignment."""

import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    edge_case_rows,
    expected_documents,
    create_dataframe,
    sample_documents,
)
from tests.support import data_dir, to_pandas
from yieldloom.llm import queries
from yieldloom.llm.bin_packing import best_fit_decreasing, find_min_capacity
from yieldloom.llm.sharding import assign_shards, write_shards


def compute_bin_loads(counts: dict[int, int], capacity: int) -> list[int]:
    loads = Counter()
    for size, start, end, bin_id in best_fit_decreasing(counts, capacity):
        loads[bin_id] += size * (end - start)
    return [loads[bin_id] for bin_id in range(len(loads))]


@settings(deadline=None)
@given(st.lists(st.integers(1, 60), max_size=200), st.integers(1, 100))
def test_packing_by_counts_matches_per_item_packing(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            bin_id for bin_id, load in enumerate(loads) if load + size <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    assert compute_bin_loads(Counter(sizes), capacity) == loads


@settings(deadline=None)
@given(st.lists(st.integers(1, 10**6), max_size=60), st.integers(1, 12))
def test_min_capacity_respects_bin_limit(sizes, n_bins):
    assert (
        len(
            compute_bin_loads(Counter(sizes), find_min_capacity(Counter(sizes), n_bins))
        )
        <= n_bins
    )


def test_tree_stays_shallow_with_many_open_bins():
    assert (
        len(compute_bin_loads(dict.fromkeys(range(10_001, 15_001), 1), 20_000)) == 5000
    )


def test_oversized_group_leaves_other_bins_balanced():
    counts = {10**9: 1, 10: 3 * 10**6}
    assert compute_bin_loads(counts, find_min_capacity(counts, 4)) == [
        10**9,
        10**7,
        10**7,
        10**7,
    ]


def assert_valid(pdf, docs):
    pdf = pdf.assign(text=pdf.doc_id.map(docs))
    assert sorted(pdf.doc_id) == list(docs)
    assert list(pdf["size"]) == [len(text.encode()) + 8 for text in pdf.text]
    assert list(pdf.text_crc32) == [zlib.crc32(text.encode()) for text in pdf.text]
    assert set(pdf.shard) == set(range(pdf.shard.nunique()))
    assert all(
        sorted(shard.slot) == list(range(len(shard)))
        for _, shard in pdf.groupby("shard")
    )
    assert pdf.groupby("text").shard.nunique().max() == 1
    return pdf


def test_fixed_capacity_shards_do_not_split_groups(spark, tmp_path):
    rows = edge_case_rows()
    assignment = assign_shards(create_dataframe(spark, rows), capacity=4000)
    pdf = assert_valid(to_pandas(assignment), expected_documents(rows))
    shards = pdf.groupby("shard").agg(size=("size", "sum"), texts=("text", "nunique"))
    assert ((shards["size"] <= 4000) | (shards.texts == 1)).all()
    assert len(shards) == len(
        compute_bin_loads(Counter(pdf.groupby("text")["size"].sum()), 4000)
    )

    write_shards(create_dataframe(spark, rows), assignment, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    expected = pdf.set_index(["shard", "slot"]).text.to_dict()
    assert {(row.shard, row.slot): row.text or "" for row in written_rows} == expected


def test_group_column_colocates_documents(spark):
    docs = create_dataframe(spark, [(n, "x" * n) for n in range(12)]).selectExpr(
        "*", "nullif(doc_id % 3, 0) AS site"
    )
    pdf = to_pandas(assign_shards(docs, n_shards=5, group_column="site"))
    assert (
        pdf.shard.nunique()
        == len(set(zip(pdf.doc_id % 3, pdf.shard, strict=True)))
        == 3
    )


def test_sharding_query_returns_24_balanced_shards(spark):
    pdf = assert_valid(
        to_pandas(queries.balanced_shards(spark, data_dir("sf0.01"))),
        sample_documents("sf0.01"),
    )
    sizes = pdf.groupby("shard")["size"].sum()
    assert len(sizes) == 24 and sizes.max() < 1.01 * sizes.min()
    assert set(pdf.law) == {"bytes"} and pdf.grown_shard.isna().all()


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(create_dataframe(spark, []), n_shards=3).collect() == []
    with pytest.raises(ValueError, match="either"):
        assign_shards(create_dataframe(spark, []))
