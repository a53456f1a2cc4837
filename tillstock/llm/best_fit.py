"""Best-fit-decreasing bin packing over a histogram of sizes.

Items are assigned, largest first, to the bin with the least remaining capacity that fits them.
That bin remains the best fit for items of the same size until it is full, so equal-sized items are
placed in one step per bin. Runtime depends on the number of distinct sizes and bins, not of items.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

# Relative tolerance of the capacity search, as a fraction of a capacity known to be too small.
_CAPACITY_TOLERANCE = 2**-16


class Placement(NamedTuple):
    """Assignment of the next ``items`` items of a given size to a bin."""

    size: int
    items: int
    bin: int


class _Node(NamedTuple):
    left: "_Node | None"
    key: tuple[int, int]
    right: "_Node | None"
    height: int


class OpenBins:
    """An AVL tree of open bins, keyed by ``(free_space, bin_id)``."""

    def __init__(self):
        self._root = None

    @property
    def height(self) -> int:
        return _height(self._root)

    def add(self, free_space: int, bin_id: int) -> None:
        self._root = _insert_node(self._root, (free_space, bin_id))

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the best-fit bin for ``size``, if any. Ties go to the lowest bin id."""
        node, best = self._root, None
        while node:
            if node.key[0] >= size:
                node, best = node.left, node.key
            else:
                node = node.right
        if best:
            self._root = _remove_node(self._root, best)
        return best


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _make_node(left: _Node | None, key: tuple[int, int], right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: _Node | None, key: tuple[int, int], right: _Node | None) -> _Node:
    """Join subtrees whose heights differ by at most two, rotating once or twice if unbalanced."""
    balance_factor = _height(left) - _height(right)
    if balance_factor > 1:
        outer, child_key, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, child_key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, child_key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if balance_factor < -1:
        inner, child_key, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), child_key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, child_key, outer),
        )
    return _make_node(left, key, right)


def _insert_node(node: _Node | None, key: tuple[int, int]) -> _Node:
    if not node:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert_node(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert_node(node.right, key))


def _remove_node(node: _Node, key: tuple[int, int]) -> _Node | None:
    if key < node.key:
        return _rebalance(_remove_node(node.left, key), node.key, node.right)
    if key > node.key:
        return _rebalance(node.left, node.key, _remove_node(node.right, key))
    if not node.right:
        return node.left
    successor = node.right
    while successor.left:
        successor = successor.left
    return _rebalance(node.left, successor.key, _remove_node(node.right, successor.key))


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pack ``counts[size]`` items of each size. An item larger than ``capacity`` gets its own bin."""
    open_bins = OpenBins()
    num_bins = 0
    placements = []
    for size, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, bin_id = open_bins.take_tightest(size) or (
                max(capacity, size),
                num_bins,
            )
            num_bins = max(num_bins, bin_id + 1)
            num_items = min(remaining, free_space // size)
            placements.append(Placement(size, num_items, bin_id))
            remaining -= num_items
            if free_space > num_items * size:
                open_bins.add(free_space - num_items * size, bin_id)
    return placements


def pack_into_bins(counts: Mapping[int, int], num_bins: int) -> list[Placement]:
    """Run ``best_fit_decreasing`` at roughly the smallest capacity that fits in ``num_bins`` bins."""

    def try_pack(capacity: int) -> list[Placement] | None:
        placements = best_fit_decreasing(counts, capacity)
        return (
            placements
            if all(placement.bin < num_bins for placement in placements)
            else None
        )

    lower_bound = _average_bin_load(counts, num_bins) - 1
    step = tolerance = max(1, int(lower_bound * _CAPACITY_TOLERANCE))
    while (best := try_pack(lower_bound + step)) is None:
        lower_bound, step = lower_bound + step, 2 * step
    while step > tolerance:
        step //= 2
        if (candidate := try_pack(lower_bound + step)) is None:
            lower_bound += step
        else:
            best = candidate
    return best


def _average_bin_load(counts: Mapping[int, int], num_bins: int) -> int:
    """Return the average load per bin, after giving each item above that average its own bin."""
    total = sum(size * count for size, count in counts.items())
    for size, count in sorted(counts.items(), reverse=True):
        if size * num_bins <= total:
            break
        total = total - size * count
        num_bins = num_bins - count
    return max(1, math.ceil(total / num_bins))
