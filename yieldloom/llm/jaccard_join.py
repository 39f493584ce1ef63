"""Jaccard similarity join on word shingles: generate candidates with an LSH forest, then verify them exactly.

Identical texts are deduplicated first, and pairs are never materialised as rows. Documents in overlapping trie nodes are
grouped into a neighbourhood, where a task verifies the candidates and returns one count and one link per document.
Large neighbourhoods are split into blocks, and each task processes one pair of blocks (a tile).

Jaccard distance is a metric, so documents within half the maximum distance of a pivot form a clique. In large
neighbourhoods, clique links are counted without pairwise comparison, which keeps the cost linear for very large groups
of near-duplicates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.llm import arrays
from yieldloom.llm.arrays import Batches
from yieldloom.llm.components import assign_clusters, local_roots
from yieldloom.llm.corpus import texts
from yieldloom.llm.lsh_forest import LshForest, distinct_pairs, shingle_hashes
from yieldloom.llm.staging import ScratchSpace
from yieldloom.operators.joins import join_lookup

BLOCK_DOCUMENTS = 1024
_BLOCK_BYTES = 2 << 20
# Shingles shared by more than this many pairs are counted by matrix multiplication instead of pair by pair.
_DENSE_PAIRS = 64
_SHINGLES_PER_PRODUCT = 4096
_ROUNDING = 1e-12


def _collect_shared_nodes(matches: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Collect the shared trie `nodes` (`tree`, `leader`, `hub`, `size`) of each document that has any.

    A node's leader is its smallest document id. Its hub is the smallest leader among that document's nodes and is the
    neighbourhood key. The nodes of a group of near-duplicates therefore share one hub, so the texts are shuffled once.
    """
    nodes = matches.groupBy("tree", "prefix").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    members = matches.join(scratch.stage(nodes.filter("size > 1")), ["tree", "prefix"])
    members = scratch.stage(members.drop("prefix"))
    hubs = scratch.stage(
        members.groupBy("doc_id")
        .agg(F.min("leader").alias("hub"))
        .toDF("leader", "hub")
    )
    node_list = F.collect_list(F.struct("tree", "leader", "hub", "size")).alias("nodes")
    return members.join(hubs, "leader").groupBy("doc_id").agg(node_list)


def _required_block_count(condition: Column, block_documents: int) -> Column:
    """Return an aggregate expression for the number of blocks needed by the documents matching `condition`."""
    n_bytes = F.zeroifnull(
        F.sum(F.when(condition, F.least("n_bytes", F.lit(_BLOCK_BYTES))))
    )
    return F.ceil(
        F.greatest(F.count_if(condition) / block_documents, n_bytes / _BLOCK_BYTES)
    )


def _explode_hubs(members: DataFrame) -> DataFrame:
    return members.withColumn("hub", F.explode(F.array_distinct("nodes.hub")))


def _select_pivots(members: DataFrame, block_documents: int) -> DataFrame:
    """Select a representative `pivot` for each multi-block `hub`: the document with the largest total node size."""
    total_node_size = F.aggregate(
        "nodes.size", F.lit(0).cast("long"), lambda acc, size: acc + size
    )
    pivot = F.max_by("doc_id", F.struct("typicality", "doc_id")).alias("pivot")
    hub_members = _explode_hubs(members.withColumn("typicality", total_node_size))
    hubs = hub_members.groupBy("hub").agg(
        pivot, _required_block_count(F.lit(True), block_documents).alias("blocks")
    )
    return hubs.filter("blocks > 1").drop("blocks")


def _jaccard_similarities(
    left: pa.Array, right: pa.Array, shingle_words: int
) -> np.ndarray:
    """Compute the element-wise Jaccard similarity of two text arrays."""
    rows, hashes = shingle_hashes(pa.concat_arrays([left, right]), shingle_words)
    rows, shingles = distinct_pairs(rows, arrays.factorize(hashes))
    union_sizes = np.bincount(distinct_pairs(rows % len(left), shingles)[0])
    return np.bincount(rows % len(left)) / union_sizes - 1


def _find_cliques(
    members: DataFrame,
    pivots: DataFrame,
    forest: LshForest,
    threshold: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return (`doc_id`, `copies`, `clique`) rows for documents within half the maximum distance of a pivot."""

    def filter_near_pivot(batches: Batches) -> Batches:
        for batch in batches:
            similarities = _jaccard_similarities(
                batch["text"], batch["centre"], forest.shingle_words
            )
            yield batch.select(["doc_id", "copies", "clique"]).filter(
                similarities > (1 + threshold) / 2 + _ROUNDING
            )

    assignments = (
        _explode_hubs(members)
        .join(pivots, "hub")
        .groupBy("doc_id")
        .agg(F.min("pivot").alias("clique"))
    )
    pivot_docs = members.join(pivots, F.col("doc_id") == F.col("pivot"), "left_semi")
    pivot_docs = scratch.stage(
        pivot_docs.selectExpr("doc_id AS clique", "text AS centre")
    )
    pivot_pairs = join_lookup(
        members.select("doc_id", "copies", "text").join(assignments, "doc_id"),
        pivot_docs,
        ["clique"],
    )
    return scratch.stage(
        pivot_pairs.mapInArrow(
            filter_near_pivot, "doc_id long, copies long, clique long"
        )
    )


def _count_clique_links(cliques: DataFrame, scratch: ScratchSpace) -> DataFrame:
    totals = scratch.stage(
        cliques.groupBy("clique").agg(
            F.min("doc_id").alias("root"), F.sum("copies").alias("total")
        )
    )
    return join_lookup(cliques, totals, ["clique"]).selectExpr(
        "doc_id", "root", "total - copies AS links"
    )


def _assign_tiles(
    members: DataFrame, pivots: DataFrame, block_documents: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign each document its `tiles`, each with a `hub`, the document's `block`, and a `low` and `high` block.

    The last blocks of a hub are reserved for its pivot's clique and are never paired with each other.
    """
    hub_members = _explode_hubs(members).join(pivots, "hub", "left")
    is_inner = F.col("is_inner")
    hub_members = scratch.stage(
        hub_members.selectExpr(
            "doc_id", "n_bytes", "hub", "coalesce(clique = pivot, false) AS is_inner"
        )
    )
    block_counts = _required_block_count(~is_inner, block_documents).alias(
        "n_outer"
    ), _required_block_count(is_inner, block_documents).alias("n_inner")
    hub_members = hub_members.join(
        scratch.stage(hub_members.groupBy("hub").agg(*block_counts)), "hub"
    ).selectExpr(
        "doc_id",
        "hub",
        "if(is_inner, n_outer + pmod(xxhash64(doc_id), n_inner), pmod(xxhash64(doc_id), n_outer)) AS block",
        "if(is_inner, n_outer, n_outer + n_inner) AS partners",
    )

    def build_tile(other_block: Column) -> Column:
        return F.struct(
            "hub",
            "block",
            F.least("block", other_block).alias("low"),
            F.greatest("block", other_block).alias("high"),
        )

    tiles = F.transform(F.sequence(F.lit(0), F.col("partners") - 1), build_tile)
    return (
        hub_members.filter("partners > 0")
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list(tiles)).alias("tiles"))
    )


def _candidate_mask(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs to verify in this tile: those that share a trie node but not a clique.

    The first tree in which a pair shares a node determines which hub verifies it.
    """
    doc_ids = tile["doc_id"].to_numpy()
    nodes = tile["nodes"].combine_chunks()
    rows = arrays.list_parent_indices(nodes)
    trees, leaders, hubs, _ = (field.to_numpy() for field in nodes.flatten().flatten())
    leader_matrix = np.tile(doc_ids, (trees.max() + 1, 1))
    in_hub = np.zeros((trees.max() + 1, len(tile)), bool)
    leader_matrix[trees, rows], in_hub[trees, rows] = (
        leaders,
        hubs == tile["hub"][0].as_py(),
    )
    mask = np.zeros((len(left), len(right)), bool)
    for left_leaders, right_leaders, left_in_hub in zip(
        leader_matrix[::-1, left, None],
        leader_matrix[::-1, right],
        in_hub[::-1, left, None],
        strict=True,
    ):
        np.copyto(mask, left_in_hub, where=left_leaders == right_leaders)
    cliques = tile["clique"].fill_null(0).to_numpy()
    no_clique = tile["clique"].is_null().to_numpy()
    needs_verification = (
        (cliques[left, None] != cliques[right])
        | no_clique[left, None]
        | no_clique[right]
    )
    return mask & needs_verification & (left[:, None] < right)


def _count_shared_shingles(
    shingles: np.ndarray, rows: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of left and right rows. Occurrences must be sorted by shingle."""
    sides = []
    for side in (left, right):
        in_side = np.isin(rows, side)
        sides.append(
            (
                shingles[in_side],
                np.searchsorted(side, rows[in_side]),
                np.bincount(shingles[in_side], None, len(rows)),
            )
        )
    (left_shingles, left_rows, left_counts), (_, right_rows, right_counts) = sides
    is_dense = left_counts * right_counts > _DENSE_PAIRS

    match_counts = np.where(is_dense, 0, right_counts)[left_shingles]
    right_matches = right_rows[
        arrays.concat_ranges(
            arrays.lengths_to_offsets(right_counts)[left_shingles], match_counts
        )
    ]
    flat_indices = np.repeat(left_rows * len(right), match_counts) + right_matches
    overlaps = np.bincount(flat_indices, None, len(left) * len(right)).reshape(
        len(left), len(right)
    )

    dense_columns = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    n_columns = int(is_dense.sum())
    for chunk_start in range(0, n_columns, _SHINGLES_PER_PRODUCT):
        width = min(_SHINGLES_PER_PRODUCT, n_columns - chunk_start)
        matrices = []
        for side, (side_shingles, side_rows, _) in zip(
            (left, right), sides, strict=True
        ):
            chunk_columns = dense_columns[side_shingles] - chunk_start
            in_chunk = (chunk_columns >= 0) & (chunk_columns < width)
            matrices.append(np.zeros((len(side), width), np.float32))
            matrices[-1][side_rows[in_chunk], chunk_columns[in_chunk]] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _verify(tile: pa.Table, shingle_words: int, threshold: float) -> pa.Table:
    """Verify a tile's candidates and return the `links` count and local component `root` of each linked document."""
    tile = tile.sort_by("block")
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
        for side in ("low", "high")
    )
    candidates = _candidate_mask(tile, left, right)
    left_selection = candidates.any(axis=1)
    right_selection = candidates.any(axis=0)
    left = left[left_selection]
    right = right[right_selection]
    candidates = candidates[np.ix_(left_selection, right_selection)]

    candidate_rows = np.union1d(left, right)
    rows, hashes = shingle_hashes(
        tile["text"].combine_chunks().take(candidate_rows), shingle_words
    )
    shingles, rows = distinct_pairs(arrays.factorize(hashes), candidate_rows[rows])
    sizes = np.bincount(rows, None, len(tile))
    overlaps = _count_shared_shingles(shingles, rows, left, right)
    left_selection, right_selection = np.nonzero(
        candidates
        & (overlaps / (sizes[left, None] + sizes[right] - overlaps) >= threshold)
    )
    left = left[left_selection]
    right = right[right_selection]

    doc_ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    result = pa.table(
        {
            "doc_id": doc_ids,
            "root": local_roots(doc_ids, left, right),
            "links": link_counts.astype(np.int64),
        }
    )
    return result.filter(link_counts > 0)


def _find_links(
    members: DataFrame,
    forest: LshForest,
    threshold: float,
    block_documents: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return (`doc_id`, `root`, `links`) rows that count each link between members once per endpoint."""
    pivots = scratch.stage(_select_pivots(members, block_documents))
    cliques = _find_cliques(members, pivots, forest, threshold, scratch)
    members = members.join(cliques.drop("copies"), "doc_id", "left")
    tiled_members = members.join(
        _assign_tiles(members, pivots, block_documents, scratch), "doc_id"
    )
    tiles = tiled_members.select(
        "doc_id", "copies", "clique", "nodes", "text", F.inline("tiles")
    ).groupBy("hub", "low", "high")
    schema = "doc_id long, root long, links long"
    verified_links = scratch.stage(
        tiles.applyInArrow(
            lambda tile: _verify(tile, forest.shingle_words, threshold), schema
        )
    )
    return verified_links.union(_count_clique_links(cliques, scratch))


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    recall: float = 0.9999,
    forest: LshForest = LshForest(),
    block_documents: int = BLOCK_DOCUMENTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Texts are tokenised on ASCII whitespace, and shingles are compared by 64-bit hash. Pairs below the threshold are
    never linked. A pair at the threshold is found with probability at least `recall`, and that probability increases
    with similarity. Returns one row per document: `doc_id`, `class_id` (the smallest id in its connected component),
    `n_links` and `kept`, which is true for one document per component.

    Null, empty or blank texts are never linked. A text shorter than the shingle size is a single shingle, and long
    texts are not truncated. The threshold is inclusive. Rows with a null id are dropped, duplicate ids keep the
    greatest text, and other columns are ignored. Empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    corpus = texts(docs, id_column, text_column)
    hashed_docs = corpus.withColumns(
        {"digest": F.unhex(F.sha2("text", 256)), "n_bytes": F.octet_length("text")}
    )
    with ScratchSpace(docs.sparkSession, "jaccard-join") as scratch:
        signatures = scratch.stage(forest.sign(hashed_docs, threshold))
        grouped = signatures.filter("n_shingles > 0").groupBy(
            "digest", "n_bytes", "probe_length"
        )
        distinct_docs = scratch.stage(
            grouped.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )
        prefix_length = forest.prefix_length(
            threshold,
            recall,
            dict(distinct_docs.groupBy("probe_length").count().collect()),
        )
        matches = scratch.stage(
            forest.matches(
                forest.tries(signatures.join(distinct_docs, "doc_id", "left_semi")),
                prefix_length,
            )
        )

        members = _collect_shared_nodes(matches, scratch).join(
            distinct_docs.select("doc_id", "n_bytes", "copies"), "doc_id"
        )
        links = _find_links(
            scratch.stage(members.join(corpus, "doc_id")),
            forest,
            threshold,
            block_documents,
            scratch,
        )
        representatives = distinct_docs.select("doc_id", "digest", "copies")
        clusters = assign_clusters(
            signatures.select("doc_id", "digest"), representatives, links, scratch
        )
    return clusters.withColumnRenamed("id", "doc_id")
