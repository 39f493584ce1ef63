"""Tests for the LSH forest Jaccard join and the cover tree embedding join."""

from itertools import combinations

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    edge_case_rows,
    collect_by_id,
    expected_documents,
    replace_random_words,
    create_dataframe,
    random_text,
    sample_documents,
)
from tests.support import data_dir, read_pandas
from yieldloom.llm import cover_tree, queries, staging
from yieldloom.llm import jaccard_join as jaccard_module
from yieldloom.llm.embedding_dedup import link_embeddings
from yieldloom.llm.jaccard_join import jaccard_join
from yieldloom.llm.lsh_forest import LshForest
from yieldloom.session import create_small_dataframe


def assert_clusters_match(result, docs, threshold):
    expected = brute_force.find_components(
        docs, brute_force.similar_pairs(docs, threshold)
    )
    assert collect_by_id(result) == {
        key: (key, root, links, key == root) for key, (root, links) in expected.items()
    }


@pytest.mark.parametrize(
    ("threshold", "block_documents"), [(0.8, 1024), (0.8, 7), (0.5, 20)]
)
def test_jaccard_links_match_brute_force(spark, threshold, block_documents):
    chain = [random_text(9, 200)]
    for seed in range(40):
        chain.append(replace_random_words(chain[-1], seed, 2))
    boundary_pair = ["a b c d e f g h", "a b c d e f g h i"]
    rows = [
        *edge_case_rows(),
        *enumerate([*chain[::2], *chain[1::2], *boundary_pair, "one", "one  "], 1000),
    ]
    result = jaccard_join(
        create_dataframe(spark, rows), threshold, block_documents=block_documents
    )
    assert_clusters_match(result, expected_documents(rows), threshold)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    compared_docs = spark.sparkContext.accumulator(0)
    original_verify = jaccard_module._verify

    def counting_verify(tile, *args):
        compared_docs.add(len(tile))
        return original_verify(tile, *args)

    monkeypatch.setattr(jaccard_module, "_verify", counting_verify)
    base_text = random_text(1, 400)
    rows = [
        (seed, replace_random_words(base_text, seed, 9 if seed < 4 else 1))
        for seed in range(200)
    ]
    rows.append((200, rows[9][1]))
    assert_clusters_match(
        jaccard_join(create_dataframe(spark, rows), block_documents=10),
        expected_documents(rows),
        0.8,
    )
    # Comparing all pairs of the cluster's 20 blocks would send each document to 20 tasks.
    assert compared_docs.value < 4 * len(rows)


def test_near_duplicate_query_matches_brute_force(spark):
    assert_clusters_match(
        queries.near_duplicate_classes(spark, data_dir("sf0.001")),
        sample_documents(),
        0.8,
    )


def test_prefix_length_depends_on_threshold_recall_and_missed_probes():
    forest = LshForest()
    assert forest.prefix_length(0.95, 0.9999, {8: 100}) == 8
    assert forest.prefix_length(0.8, 0.99, {8: 100}) == 8
    assert forest.prefix_length(0.8, 0.9999, {8: 100}) == 5
    assert forest.prefix_length(0.8, 0.9999, {8: 100, 3: 1}) == 3
    with pytest.raises(ValueError, match="cannot recall"):
        forest.prefix_length(0.01, 0.9999, {})


def expected_cosine_clusters(
    vectors: dict[int, list], threshold: float
) -> dict[int, tuple]:
    arrays = {key: np.array(vector or [], float) for key, vector in vectors.items()}
    padded = {key: np.pad(row, (0, 64 - len(row))) for key, row in arrays.items()}
    valid = {
        key: row for key, row in padded.items() if np.isfinite(row).all() and row.any()
    }
    norms = {key: np.linalg.norm(row) for key, row in valid.items()}
    pairs = [
        (a, b)
        for a, b in combinations(valid, 2)
        if valid[a] @ valid[b] / (norms[a] * norms[b]) >= threshold
    ]
    return {
        key: (key, links, root, key == root)
        for key, (root, links) in brute_force.find_components(vectors, pairs).items()
    }


@pytest.mark.parametrize(("width", "block_size"), [(3, 25), (16, 4096), (16, 40)])
def test_embedding_links_match_brute_force(spark, width, block_size):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(12, width))
    clustered = (
        centres[rng.integers(12, size=200)]
        + rng.normal(size=(200, width)) * rng.random((200, 1)) / 3
    )
    dense_cluster = centres[0] + rng.normal(size=(90, width)) / 1000
    edge_cases = [
        None,
        [],
        [0.0] * width,
        [np.nan, 1.0],
        [np.inf, 1.0],
        [None, 1.0],
        [1.0],
        [19.0, 6.0, 1.0, 1.0, 1.0],
    ]
    embeddings = [
        *clustered.tolist(),
        *dense_cluster.tolist(),
        *[centres[1].tolist()] * 5,
        (2 * centres[1]).tolist(),
        *edge_cases,
        *edge_cases,
    ]
    vectors = dict(
        zip(rng.permutation(len(embeddings)).tolist(), embeddings, strict=True)
    )
    rows = [*vectors.items(), (0, vectors[0]), (None, [1.0])]
    df = create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    result = link_embeddings(
        df.selectExpr("*", "1 AS vector", "2 AS cell"), 0.95, block_size, sample_size=50
    )
    assert collect_by_id(result) == expected_cosine_clusters(vectors, 0.95)


def test_cover_tree_pairing_avoids_shuffle(spark, monkeypatch):
    plans, original_write = [], staging._write

    def recording_write(df, path, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, path, **options)

    monkeypatch.setattr(staging, "_write", recording_write)
    random_vectors = np.random.default_rng(3).normal(size=(60, 64))
    vectors = dict(
        enumerate([*random_vectors.tolist(), *(random_vectors[:20] + 0.1).tolist()])
    )
    embeddings_df = create_small_dataframe(
        spark, vectors.items(), "vec_id long, embedding array<double>"
    )
    assert collect_by_id(
        link_embeddings(embeddings_df, block_size=10)
    ) == expected_cosine_clusters(vectors, 0.95)
    (pairing_plan,) = [plan for plan in plans if "FileScan parquet [block" in plan]
    assert "Exchange" not in pairing_plan


def test_embedding_query_matches_brute_force(spark):
    embeddings_pdf = read_pandas(data_dir("sf0.001"), "embeddings")
    vectors = {
        key: vector.tolist()
        for key, vector in zip(
            embeddings_pdf.vec_id, embeddings_pdf.embedding, strict=True
        )
    }
    assert collect_by_id(
        queries.embedding_near_dedup(spark, data_dir("sf0.001"))
    ) == expected_cosine_clusters(vectors, 0.95)


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    points = cover_tree.l2_normalize(np.random.default_rng(1).normal(size=(400, 3)))
    order, levels = cover_tree.build_tree(points, 0.99)
    points = points[order]
    for depth, (level, child_level) in enumerate(
        zip(levels[:-1], levels[1:], strict=True)
    ):
        assert set(level.centres) <= set(child_level.centres)
        distances = np.linalg.norm(
            points[level.centres, None] - points[level.centres], axis=2
        )
        assert (
            distances[np.triu_indices(len(distances), 1)] > 2.0 ** (1 - depth) - 1e-6
        ).all()
        assert (level.radii <= 2.0 ** (2 - depth)).all()


def test_dense_cluster_yields_single_node_pair():
    vectors = 1 + np.random.default_rng(2).normal(size=(500, 8)) / 100
    order, levels = cover_tree.build_tree(vectors, 0.95)
    tree = cover_tree.CoverTree(vectors[order], levels)
    assert np.hstack(
        [left for left, _ in cover_tree.find_candidate_pairs(tree, tree, 0.95)]
    ).tolist() == [[0], [500]]


def test_empty_input_returns_empty_result(spark):
    assert jaccard_join(create_dataframe(spark, [])).collect() == []
    assert (
        link_embeddings(
            create_small_dataframe(spark, [], "vec_id long, embedding array<float>")
        ).collect()
        == []
    )
