"""Find all embedding pairs above a cosine similarity threshold with an exact dual-tree traversal of cover trees.

The top level of the tree is a set of centres chosen from a sample, and Spark assigns each vector to the cell of its
nearest centre. Cells are split into blocks of bounded size, and a subtree is built for each block. Cell pairs are
pruned by their covering radii. Each remaining block pair is traversed in a task that returns one count and one link per
vector instead of materialising the pairs. The trees are written once and paired by a Cartesian product of their files,
because a shuffle would need a copy of each tree for every block it is compared with.

Pruning relies on the data being clustered or having low intrinsic dimensionality. For uniformly random high-dimensional
directions, no metric bound prunes much and the cost is quadratic in the number of distinct vectors.
"""

from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yieldloom.llm import arrays, cover_tree
from yieldloom.llm.arrays import Batches
from yieldloom.llm.components import assign_clusters, local_roots
from yieldloom.llm.corpus import deduplicate_by_id
from yieldloom.llm.cover_tree import CoverTree, Level
from yieldloom.llm.staging import ScratchSpace, with_session_conf

# Each task pairs the trees of two input splits and holds one of the splits in memory.
_TREE_SCAN_CONF = {"spark.sql.files.maxPartitionBytes": 32 << 20}
_INT64_LIST_TYPE = pa.list_(pa.int64())
_TREE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "partners": _INT64_LIST_TYPE,
        "ids": _INT64_LIST_TYPE,
        "copies": _INT64_LIST_TYPE,
        "vectors": pa.binary(),
        "levels": pa.list_(
            pa.struct(
                {
                    "centres": _INT64_LIST_TYPE,
                    "radii": pa.list_(pa.float64()),
                    "firsts": _INT64_LIST_TYPE,
                }
            )
        ),
    }
)


class _CellIndex(NamedTuple):
    """Top level of the tree: cell centres, covering radii, and the offsets that delimit each cell's block ids."""

    centres: np.ndarray
    radii: np.ndarray
    blocks: np.ndarray

    def partners(self, cell: int, threshold: float) -> np.ndarray:
        """Return the ids of the candidate blocks for `cell` after pruning cells by their covering radii."""
        min_distances = np.linalg.norm(self.centres - self.centres[cell], axis=1) - (
            self.radii + self.radii[cell]
        )
        is_candidate = (
            min_distances
            <= cover_tree.cosine_to_distance(threshold) + cover_tree.TOLERANCE
        )
        return arrays.concat_ranges(
            self.blocks[:-1][is_candidate], np.diff(self.blocks)[is_candidate]
        )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Convert vectors to zero-padded rows, each scaled by a power of two to avoid overflow without rounding error."""
    matrix = np.zeros((len(vectors), n_dims))
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_cells(
    distinct_vectors: DataFrame,
    block_size: int,
    sample_size: int,
    scratch: ScratchSpace,
) -> tuple[DataFrame, _CellIndex]:
    """Assign each vector a `cell` and build the cell index. Sampling affects the partitioning, never the result."""
    n_vectors, n_dims = distinct_vectors.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    sample = distinct_vectors.where(
        F.pmod(F.xxhash64("vec_id"), F.lit(n_vectors)) < 2 * sample_size
    ).limit(sample_size)
    points = cover_tree.l2_normalize(
        _to_scaled_matrix(
            sample.union(distinct_vectors.limit(1)).toArrow()["vector"], n_dims
        )
    )
    centres = points[
        [
            index
            for index, _ in islice(
                cover_tree.farthest_first(points), -(-n_vectors // block_size)
            )
        ]
    ]
    broadcast_centres = distinct_vectors.sparkSession.sparkContext.broadcast(centres)

    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        unit_vectors = cover_tree.l2_normalize(_to_scaled_matrix(vectors, n_dims))
        cells = cover_tree.nearest_centre_indices(unit_vectors, broadcast_centres.value)
        return arrays.to_struct_array(
            cell=cells,
            distance=np.linalg.norm(
                unit_vectors - broadcast_centres.value[cells], axis=1
            ),
        )

    assigned = distinct_vectors.withColumn(
        "place",
        F.arrow_udf(find_nearest_cells, "struct<cell: long, distance: double>")(
            "vector"
        ),
    )
    assigned = scratch.stage(assigned.select(*distinct_vectors.columns, "place.*"))
    sizes = np.zeros(len(centres), np.int64)
    radii = np.zeros(len(centres))
    for cell, size, radius in (
        assigned.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        sizes[cell], radii[cell] = size, radius
    return assigned, _CellIndex(
        centres, radii, arrays.lengths_to_offsets(-(-sizes // block_size))
    )


def _build_cover_trees(
    assigned: DataFrame, cell_index: _CellIndex, threshold: float
) -> DataFrame:
    """Return one row per block, with its cover tree and the candidate blocks to compare it with."""
    broadcast_index = assigned.sparkSession.sparkContext.broadcast(tuple(cell_index))

    def build_block_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        index = _CellIndex(*broadcast_index.value)
        cell = block["cell"][0].as_py()
        vectors = _to_scaled_matrix(block["vector"], index.centres.shape[1])
        order, levels = cover_tree.build_tree(vectors, threshold)
        row = {
            "block": index.blocks[cell] + block["part"][0].as_py(),
            "partners": index.partners(cell, threshold),
            "ids": block["vec_id"].to_numpy()[order],
            "copies": block["copies"].to_numpy()[order],
            "vectors": vectors[order].tobytes(),
            "levels": [level._asdict() for level in levels],
        }
        return pa.Table.from_pylist([row], _TREE_SCHEMA)

    bucket = F.pmod(
        F.xxhash64("vec_id", "cell"), F.lit(np.diff(cell_index.blocks))[F.col("cell")]
    )
    return (
        assigned.withColumn("part", bucket)
        .groupBy("cell", "part")
        .applyInArrow(build_block_tree, from_arrow_schema(_TREE_SCHEMA))
    )


def _deserialize_tree(row: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, CoverTree]:
    ids = row["ids"].values.to_numpy()
    copies = row["copies"].values.to_numpy()
    levels = [
        Level(*(level[name].values.to_numpy() for name in Level._fields))
        for level in row["levels"]
    ]
    return (
        ids,
        copies,
        CoverTree(np.frombuffer(row["vectors"].as_py()).reshape(len(ids), -1), levels),
    )


def _link_block_pair(
    block_rows: list[pa.StructScalar], threshold: float
) -> pa.RecordBatch:
    """Return the `links` count and local component `root` of each linked vector in a block or block pair."""
    blocks = [_deserialize_tree(row) for row in block_rows]
    ids, copies = (
        np.concatenate([block[field] for block in blocks]) for field in (0, 1)
    )
    right_offset = len(ids) - len(blocks[-1][0])
    cumulative_copies = arrays.lengths_to_offsets(copies)
    range_pairs = list(
        cover_tree.find_candidate_pairs(blocks[0][2], blocks[-1][2], threshold)
    )
    src_ranges = np.hstack([left for left, _ in range_pairs])
    dst_ranges = np.hstack([right for _, right in range_pairs]) + right_offset
    if right_offset:
        src_ranges, dst_ranges = np.hstack([src_ranges, dst_ranges]), np.hstack(
            [dst_ranges, src_ranges]
        )

    def accumulate_ranges(
        starts: np.ndarray, ends: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        deltas = np.bincount(starts, weights, len(ids) + 1) - np.bincount(
            ends, weights, len(ids) + 1
        )
        return np.cumsum(deltas[:-1]).astype(np.int64)

    self_matches = accumulate_ranges(*src_ranges[:, src_ranges[0] == dst_ranges[0]])
    link_counts = (
        accumulate_ranges(
            *src_ranges,
            cumulative_copies[dst_ranges[1]] - cumulative_copies[dst_ranges[0]]
        )
        - self_matches * copies
    )
    connected_to_next = np.flatnonzero(
        accumulate_ranges(src_ranges[0], src_ranges[1] - 1)
    )
    roots = local_roots(
        ids,
        np.append(src_ranges[0], connected_to_next),
        np.append(dst_ranges[0], connected_to_next + 1),
    )
    return pa.record_batch({"vec_id": ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _build_block_pairs(trees: DataFrame) -> DataFrame:
    """Return one row with the `low` and `high` trees for each candidate block pair, including self-pairs."""
    trees, tree_struct = with_session_conf(trees, _TREE_SCAN_CONF), F.struct(
        *trees.drop("partners").columns
    )
    low = trees.select(tree_struct.alias("low"), "partners")
    high = trees.select(tree_struct.alias("high"))
    join_condition = F.expr(
        "low.block <= high.block AND array_contains(partners, high.block)"
    )
    return low.join(high.hint("shuffle_replicate_nl"), join_condition).drop("partners")


def _find_links(
    distinct_vectors: DataFrame,
    threshold: float,
    block_size: int,
    sample_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    schema = "vec_id long, root long, links long"
    if distinct_vectors.isEmpty():
        return distinct_vectors.sparkSession.createDataFrame([], schema)

    def traverse_block_pairs(batches: Batches) -> Batches:
        for batch in batches:
            for low, high in zip(batch["low"], batch["high"], strict=True):
                yield _link_block_pair(
                    [low] if low["block"] == high["block"] else [low, high], threshold
                )

    with ScratchSpace(distinct_vectors.sparkSession, "block-trees") as tree_scratch:
        with ScratchSpace(distinct_vectors.sparkSession, "cells") as cell_scratch:
            assigned, cell_index = _assign_cells(
                distinct_vectors, block_size, sample_size, cell_scratch
            )
            trees = tree_scratch.stage(
                _build_cover_trees(assigned, cell_index, threshold), maxRecordsPerFile=1
            )
        return scratch.stage(
            _build_block_pairs(trees).mapInArrow(traverse_block_pairs, schema)
        )


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    block_size: int = 4096,
    sample_size: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link exactly those vector pairs whose double-precision cosine similarity is at least `threshold`.

    Returns one row per vector: `vec_id`, `n_links`, `component_id` (the smallest id in its connected component) and
    `kept`, which is true for the vector with that id. Each task holds two blocks of about `block_size` vectors. The top
    level of the tree is chosen from at most `sample_size` vectors, which bounds the data collected and broadcast.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Shorter vectors are
    zero-padded. Identical vectors are linked, and the threshold is inclusive. Rows with a null id are dropped,
    duplicate ids keep the greatest vector, and other columns are ignored. Empty input produces an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be between -1 and 1")
    projected = embeddings.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    vectors = deduplicate_by_id(projected, "vec_id", "vector")
    with ScratchSpace(embeddings.sparkSession, "cover-trees") as scratch:
        grouped = vectors.where(_is_finite_nonzero(F.col("vector"))).groupBy("vector")
        distinct_vectors = scratch.stage(
            grouped.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        )
        links = _find_links(
            distinct_vectors, threshold, block_size, sample_size, scratch
        )
        clusters = assign_clusters(
            vectors,
            distinct_vectors.select("vec_id", "vector", "copies"),
            links,
            scratch,
        )
    return clusters.selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "kept"
    )
