"""Best-fit-decreasing bin packing over a size histogram, to avoid processing items individually."""

from collections.abc import Mapping
from typing import NamedTuple, Self

Key = tuple[int, int]

# Relative tolerance of the binary search for the minimum capacity.
_CAPACITY_RESOLUTION = 1 / 65536


class Placement(NamedTuple):
    """Assignment to `bin` of the items of one size with indices in [`first`, `after`)."""

    size: int
    first: int
    after: int
    bin: int


class _Node(NamedTuple):
    """A node of an AVL tree of open bins, keyed by (remaining capacity, bin)."""

    left: Self | None
    key: Key
    right: Self | None
    height: int


def _height(tree: _Node | None) -> int:
    return tree.height if tree else 0


def _node(left: _Node | None, key: Key, right: _Node | None) -> _Node:
    return _Node(left, key, right, max(_height(left), _height(right)) + 1)


def _balanced(left: _Node | None, key: Key, right: _Node | None) -> _Node:
    """Join two trees whose heights differ by at most two, rotating if they differ by two."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _node(outer, pivot, _node(inner, key, right))
        return _node(
            _node(outer, pivot, inner.left), inner.key, _node(inner.right, key, right)
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _node(_node(left, key, inner), pivot, outer)
        return _node(
            _node(left, key, inner.left), inner.key, _node(inner.right, pivot, outer)
        )
    return _node(left, key, right)


def _insert(tree: _Node | None, key: Key) -> _Node:
    if tree is None:
        return _node(None, key, None)
    if key < tree.key:
        return _balanced(_insert(tree.left, key), tree.key, tree.right)
    return _balanced(tree.left, tree.key, _insert(tree.right, key))


def _pop_best_fit(tree: _Node | None, size: int) -> tuple[Key | None, _Node | None]:
    """Remove the bin with the least remaining capacity that fits `size`. Return its key (or None) and the new tree."""
    if tree is None:
        return None, None
    if tree.key[0] < size:
        best_fit, right = _pop_best_fit(tree.right, size)
        return best_fit, _balanced(tree.left, tree.key, right)
    best_fit, left = _pop_best_fit(tree.left, size)
    if best_fit:
        return best_fit, _balanced(left, tree.key, tree.right)
    successor, right = _pop_best_fit(tree.right, size)
    return tree.key, _balanced(left, successor, right) if successor else left


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pack `counts[size]` items of each positive size, largest first, each into the fullest bin that fits it.

    The best-fit bin remains the best fit for subsequent items of the same size, so they are placed in bulk. An item
    larger than the capacity gets its own bin.
    """
    placements, open_bins, n_bins = [], None, 0
    for size in sorted(counts, reverse=True):
        n_placed = 0
        while n_placed < counts[size]:
            best_fit, open_bins = _pop_best_fit(open_bins, size)
            remaining_capacity, bin_id = best_fit or (max(capacity, size), n_bins)
            n_bins = max(n_bins, bin_id + 1)
            n_items = min(counts[size] - n_placed, remaining_capacity // size)
            placements.append(Placement(size, n_placed, n_placed + n_items, bin_id))
            n_placed += n_items
            open_bins = _insert(
                open_bins, (remaining_capacity - n_items * size, bin_id)
            )
    return placements


def find_min_capacity(counts: Mapping[int, int], n_bins: int) -> int:
    """Binary search for the minimum capacity that fits the items in `n_bins`, giving nearly balanced bins."""

    def fits(capacity: int) -> bool:
        return all(
            placement.bin < n_bins
            for placement in best_fit_decreasing(counts, capacity)
        )

    total_size = sum(size * count for size, count in counts.items())
    n_shared_bins = n_bins
    for size in sorted(counts, reverse=True):
        if size * n_shared_bins <= total_size:
            break
        total_size = total_size - size * counts[size]
        n_shared_bins = n_shared_bins - counts[size]
    high = max(-(-total_size // n_shared_bins), 1)
    step = resolution = max(int(high * _CAPACITY_RESOLUTION), 1)
    low = high - 1
    while not fits(high):
        low, high, step = high, high + step, 2 * step
    while high - low > resolution:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high
