"""Tests for the distributed helpers shared by the corpus operators."""

import random
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm import brute_force
from yieldloom.llm import arrays
from yieldloom.llm.buckets import salt_keys, apply_in_buckets
from yieldloom.llm.components import connected_components
from yieldloom.llm.numbering import add_row_index
from yieldloom.llm.staging import ScratchSpace
from yieldloom.session import create_small_dataframe


@pytest.mark.parametrize("fan_out", [1024, 3], ids=["one hop", "three hops"])
def test_bucketing_preserves_records_and_distributes_hot_key(spark, fan_out):
    def salt_hot_key(records):
        is_duplicate = ~arrays.is_first_occurrence(arrays.factorize(records["key"]))
        return salt_keys(records, is_duplicate & (records["value"].to_numpy() == 0))

    def collect_values(records):
        return pa.record_batch({"values": [records["value"].to_pylist()]})

    records = spark.range(0, 3000, 1, 5).selectExpr(
        "if(id % 3 = 0, 0, id % 500 + 1) AS value", "value * 100000 AS key"
    )
    result = apply_in_buckets(
        records, iter, [collect_values], "values array<long>", 20, salt_hot_key, fan_out
    )
    buckets = [row.values for row in result.collect()]
    assert sum(map(len, buckets)) == 3000 and max(map(len, buckets)) < 300
    assert sum(len(set(values) - {0}) for values in buckets) == 500


def test_coalesce_batches_releases_inputs_before_yielding():
    batches = (
        pa.record_batch({"value": pa.repeat(value, 8192)}) for value in range(150)
    )
    baseline_bytes = pa.total_allocated_bytes()
    n_rows = 0
    for coalesced in arrays.coalesce_batches(batches, 4 << 20):
        assert pa.total_allocated_bytes() - baseline_bytes < 1.2 * coalesced.nbytes
        n_rows += len(coalesced)
    assert n_rows == 150 * 8192


def test_components_of_path_and_star_graphs_match_brute_force(spark):
    nodes = random.Random(0).sample(range(1000), 90)
    edges = [
        *zip(nodes[:39], nodes[1:40], strict=True),
        *((nodes[40], node) for node in nodes[40:80]),
    ]
    with ScratchSpace(spark, "test") as scratch:
        actual = dict(
            connected_components(
                create_small_dataframe(spark, edges * 2, "a long, b long"), scratch
            ).collect()
        )
    assert actual == {
        node: root
        for node, (root, _) in brute_force.find_components(nodes, edges).items()
        if root != node
    }


def test_row_index_matches_row_number_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(400).selectExpr("if(id < 300, NULL, id % 2) AS key", "-id AS rank")
    actual = add_row_index(df, ["key"], ["rank"], "n")
    expected = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY rank) - 1 AS n"
    )
    assert set(actual.collect()) == set(expected.collect())


def test_scratch_space_deletes_only_its_own_tables(spark):
    with ScratchSpace(spark, "test") as outer:
        outer_df = outer.stage(spark.range(3))
        with ScratchSpace(spark, "test") as inner:
            inner_path = Path(
                inner.stage(spark.range(3)).inputFiles()[0].removeprefix("file://")
            )
            assert inner_path.exists()
        assert not inner_path.exists() and outer_df.count() == 3
