"""Cover trees over unit vectors, with dual-tree traversal for all-pairs similarity search.

Each level's centres include those of the level above and are separated by more than the level's scale, which halves
at each level (Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor", 2006). For unit vectors, a cosine
similarity of at least `c` is equivalent to a Euclidean distance of at most `sqrt(2 - 2c)`.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from yieldloom.llm import arrays

# Worst-case floating-point error of distances computed from dot products. Every bound is widened by this amount.
TOLERANCE = 1e-6
_ROWS_PER_PRODUCT = 512
_FINEST_SCALE = 1 / 64
# Upper bound on the summed magnitudes of the dot product terms in `_balls_may_overlap`, since no radius exceeds 4.
_LARGEST_TERMS = 20


class Level(NamedTuple):
    """One tree level: each node's centre, covering radius and start offset in tree order."""

    centres: np.ndarray
    radii: np.ndarray
    firsts: np.ndarray


class CoverTree(NamedTuple):
    """Vectors ordered so that each node covers a contiguous range, and the levels from root to leaves."""

    vectors: np.ndarray
    levels: list[Level]


def cosine_to_distance(similarity: float) -> float:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return float(np.sqrt(2 - 2 * similarity))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def farthest_first(points: np.ndarray) -> Iterator[tuple[int, float]]:
    """Yield (index, distance to the nearest earlier point) in farthest-first order. Every prefix is an epsilon-net."""
    max_similarity = np.full(len(points), -1.0)
    farthest = 0
    distance = np.inf
    while distance > TOLERANCE:
        yield farthest, distance
        np.maximum(max_similarity, points @ points[farthest], out=max_similarity)
        farthest = int(max_similarity.argmin())
        distance = cosine_to_distance(min(max_similarity[farthest], 1))


def nearest_centre_indices(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    chunks = np.array_split(points, len(points) // _ROWS_PER_PRODUCT + 1)
    return np.concatenate([(chunk @ centres.T).argmax(axis=1) for chunk in chunks])


def build_tree(vectors: np.ndarray, threshold: float) -> tuple[np.ndarray, list[Level]]:
    """Return the cover tree's vector order and levels. Scales halve until small relative to the search radius."""
    points = l2_normalize(vectors)
    scales = [2.0 + TOLERANCE, 1.0]
    while scales[-1] > max(cosine_to_distance(threshold) / 2, _FINEST_SCALE):
        scales.append(scales[-1] / 2)
    separation = np.zeros(len(points))
    for point, distance in farthest_first(points):
        if distance <= scales[-1]:
            break
        separation[point] = distance

    ancestors = [np.arange(len(points))]
    for scale in reversed(scales):
        centres = np.flatnonzero(separation > scale)
        parents = np.arange(len(points))
        children = np.setdiff1d(ancestors[-1], centres)
        parents[children] = centres[
            nearest_centre_indices(points[children], points[centres])
        ]
        ancestors.append(parents[ancestors[-1]])

    order, levels = np.lexsort(ancestors), []
    positions = np.argsort(order)
    for centres in (ancestor[order] for ancestor in reversed(ancestors)):
        starts = arrays.run_starts(centres)
        radii = np.maximum.reduceat(
            np.linalg.norm(points[order] - points[centres], axis=1), starts
        )
        levels.append(Level(positions[centres[starts]], radii, starts))
    return order, levels


class _TraversalSide:
    """Precomputed state for one tree in a dual-tree traversal."""

    def __init__(self, tree: CoverTree) -> None:
        self.vectors, self.levels = tree
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.points = self.vectors / self.norms[:, None]
        self.bounds = [
            np.append(level.firsts, len(self.vectors)) for level in self.levels
        ]

    def balls(self, depth: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the centres and covering radii of the given nodes."""
        return (
            self.points[self.levels[depth].centres[nodes]],
            self.levels[depth].radii[nodes],
        )

    def extents(self, depth: int, nodes: np.ndarray) -> np.ndarray:
        """Return each node's [start, end) range of points."""
        return self.bounds[depth][np.stack([nodes, nodes + 1])]

    def children(self, depth: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the child nodes and the index of each child's parent in `nodes`."""
        starts, ends = np.searchsorted(
            self.bounds[depth + 1], self.extents(depth, nodes)
        )
        return arrays.concat_ranges(starts, ends - starts), np.repeat(
            np.arange(len(nodes)), ends - starts
        )


def _balls_may_overlap(
    a: np.ndarray, a_radii: np.ndarray, b: np.ndarray, b_radii: np.ndarray
) -> np.ndarray:
    """Return a pairwise mask of which balls centred on unit vectors `a` and `b` may overlap.

    The test `|a - b| <= r + s` is squared and evaluated as one matrix product. It dominates the runtime, so it uses
    float32 with a margin for the worst-case rounding error.
    """
    left = np.column_stack(
        [a, a_radii, (a_radii**2 - 1) / 2, np.ones(len(a))]
    ).astype(np.float32)
    right = np.empty((len(b), left.shape[1]), np.float32)
    right[:, :-3], right[:, -3], right[:, -2], right[:, -1] = (
        b,
        b_radii,
        1,
        (b_radii**2 - 1) / 2,
    )
    max_error = _LARGEST_TERMS * (left.shape[1] + 2) * np.finfo(np.float32).eps
    return left @ right.T >= -max_error


def find_candidate_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (left, right) index ranges covering each pair with cosine similarity >= `threshold` exactly once.

    Traverses both trees together. A node pair is pruned if its covering radii put all point pairs outside the search
    radius, and accepted in full if they put all within it. Leaf pairs are compared directly by cosine similarity.
    """
    left_side = _TraversalSide(left)
    right_side = _TraversalSide(right)
    max_distance = cosine_to_distance(threshold)

    def traverse(
        depth: int, rows: np.ndarray, columns: np.ndarray, candidates: np.ndarray
    ):
        (a, a_radii), (b, b_radii) = left_side.balls(depth, rows), right_side.balls(
            depth, columns
        )
        candidates &= _balls_may_overlap(
            a, a_radii + max_distance + TOLERANCE, b, b_radii
        )
        has_small_radii = candidates & (b_radii < max_distance + TOLERANCE)
        has_small_radii[a_radii >= max_distance + TOLERANCE] = False
        i = np.flatnonzero(has_small_radii.any(axis=1))
        j = np.flatnonzero(has_small_radii.any(axis=0))
        if depth == len(left.levels) - 1:
            dot_products = left_side.vectors[rows[i]] @ right_side.vectors[columns[j]].T
            is_match = (
                dot_products
                / np.outer(left_side.norms[rows[i]], right_side.norms[columns[j]])
                >= threshold
            )
            candidates[:] = False
        else:
            distances = np.sqrt(np.maximum(2 - 2 * a[i] @ b[j].T, 0))
            is_match = (
                distances + a_radii[i, None] + b_radii[j] <= max_distance - TOLERANCE
            )
        accepted_rows, accepted_columns = np.nonzero(
            is_match & has_small_radii[np.ix_(i, j)]
        )
        i, j = i[accepted_rows], j[accepted_columns]
        yield left_side.extents(depth, rows[i]), right_side.extents(depth, columns[j])

        candidates[i, j] = False
        active_rows = np.flatnonzero(candidates.any(axis=1))
        if len(active_rows) == 0:
            return
        # Large-radius nodes prune few columns. Group them together to keep the other nodes' matrix products small.
        active_rows = active_rows[
            np.argsort(a_radii[active_rows] >= max_distance, kind="stable")
        ]
        child_rows, row_parents = left_side.children(depth, rows[active_rows])
        for start in range(0, len(child_rows), _ROWS_PER_PRODUCT):
            chunk = slice(start, start + _ROWS_PER_PRODUCT)
            unique_parents, inverse = np.unique(row_parents[chunk], return_inverse=True)
            child_candidates = candidates[active_rows[unique_parents]]
            active_columns = np.flatnonzero(child_candidates.any(axis=0))
            child_columns, column_parents = right_side.children(
                depth, columns[active_columns]
            )
            child_candidates = child_candidates.take(
                active_columns[column_parents], axis=1
            )[inverse]
            yield from traverse(
                depth + 1, child_rows[chunk], child_columns, child_candidates
            )

    root = np.zeros(1, np.int64)
    return traverse(0, root, root, np.ones((1, 1), bool))
