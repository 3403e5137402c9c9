"""Vantage-point trees for finding all pairs of 64-bit fingerprints within a Hamming distance.

A node splits its points by their distance to a vantage point. By the triangle inequality, these
distances differ by at most r for two points at most r apart. If the inner branch extends r past the
boundary, every close pair shares a branch, and all pairs across the boundary can be pruned.

Distances between 64-bit hashes concentrate around 32, where an overlap of 4 would put 40% of the
points in both branches and prune very little. Each tree therefore measures distance on its own bit
slice. With d // 2 + 1 disjoint slices, two points at most d apart differ by at most one bit in some
slice, so an overlap of 1 is enough, and the search takes about n ** 1.3 steps instead of n ** 2.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LEAF_SIZE = 512
_PROBE_SIZE = 256
_NUM_VANTAGE_CANDIDATES = 16
_OVERLAP = 1
# Maximum estimated fraction of a node's pairs left after a split and after re-slicing, respectively.
_SPLIT_PAIRS, _SLICED_PAIRS = 0.9, 0.2
_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)


@dataclass(frozen=True)
class Branch:
    """Points whose Hamming distance to `vantage`, within `mask`, is in [`nearest`, `farthest`]."""

    mask: int
    vantage: int = 0
    nearest: int = 0
    farthest: int = 64

    def holds(self, points: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the points that belong to this branch."""
        distances = np.bitwise_count(
            (points ^ np.uint64(self.vantage)) & np.uint64(self.mask)
        )
        return (self.nearest <= distances) & (distances <= self.farthest)


@dataclass(frozen=True)
class Leaf:
    """A single shard, or one shard per pair of `tiles` if an oversized node cannot be split."""

    first_shard: int
    tiles: int


Tree = Leaf | list[tuple[Branch, "Tree"]]


def build_tree(
    sample: np.ndarray, max_distance: int, points_per_shard: float
) -> tuple[Tree, int]:
    """Return the upper tree levels and shard count, targeting `points_per_shard` sample points."""
    num_shards = 0

    def build_subtree(points: np.ndarray, mask: int) -> Tree:
        nonlocal num_shards
        if len(points) > points_per_shard and (
            branches := partition_node(points, mask, max_distance)
        ):
            return [
                (branch, build_subtree(points[branch.holds(points)], branch.mask))
                for branch in branches
            ]
        leaf = Leaf(num_shards, max(1, math.ceil(len(points) / points_per_shard)))
        num_shards += leaf.tiles * (leaf.tiles + 1) // 2
        return leaf

    return build_subtree(sample, 0), num_shards


def route_to_shards(
    tree: Tree, points: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield shard ids and points such that every close pair shares at least one shard."""
    if isinstance(tree, Leaf):
        tile_ids = (_hash_points(points) % tree.tiles).astype(np.int64)
        for other_tile in range(tree.tiles):
            low = np.minimum(tile_ids, other_tile)
            high = np.maximum(tile_ids, other_tile)
            yield tree.first_shard + high * (high + 1) // 2 + low, points
    elif len(points):
        for branch, subtree in tree:
            yield from route_to_shards(subtree, points[branch.holds(points)])


def cluster_points(points: np.ndarray, max_distance: int) -> np.ndarray:
    """Label each point with the lowest index in its connected component.

    Two points are connected if they differ by at most `max_distance` bits.
    """
    parents = np.arange(len(points))
    stack = [(np.arange(len(points)), 0)]
    while stack:
        indices, mask = stack.pop()
        node_points = points[indices]
        if len(node_points) > _LEAF_SIZE and (
            branches := partition_node(node_points, mask, max_distance)
        ):
            stack += [
                (indices[branch.holds(node_points)], branch.mask) for branch in branches
            ]
        else:
            _union_close_points(parents, points, indices, max_distance)
    return _find_roots(parents, np.arange(len(points)))


def partition_node(points: np.ndarray, mask: int, max_distance: int) -> list[Branch]:
    """Return two branches around a vantage point, falling back to one per bit slice, or none.

    New slices are created at the root, whose mask is 0, and wherever a node's points are too
    similar within its mask, as happens with near-duplicates.
    """
    rng = np.random.default_rng(len(points))
    sample = rng.choice(points, min(len(points), _PROBE_SIZE), replace=False)
    return _find_best_split(sample, mask, rng) or _build_bit_slices(
        sample, max_distance
    )


def _find_best_split(
    sample: np.ndarray, mask: int, rng: np.random.Generator
) -> list[Branch]:
    """Choose the candidate vantage point and boundary that leave the fewest pairs to compare."""
    candidates = np.append(
        sample[:_NUM_VANTAGE_CANDIDATES], rng.integers(1 << 64, size=4, dtype=np.uint64)
    )
    distances = np.bitwise_count((candidates[:, None] ^ sample) & np.uint64(mask))
    bins = distances + 65 * np.arange(len(candidates))[:, None]
    counts = np.bincount(bins.ravel(), minlength=65 * len(candidates)).reshape(-1, 65)
    cdf = counts.cumsum(axis=1) / len(sample)
    pair_fractions = cdf[:, _OVERLAP:] ** 2 + (1 - cdf[:, :-_OVERLAP]) ** 2
    if pair_fractions.min() > _SPLIT_PAIRS:
        return []
    best_index, boundary = map(
        int, np.unravel_index(pair_fractions.argmin(), pair_fractions.shape)
    )
    vantage = int(candidates[best_index])
    inner = Branch(mask, vantage, farthest=boundary + _OVERLAP)
    return [inner, Branch(mask, vantage, nearest=boundary + 1)]


def _build_bit_slices(sample: np.ndarray, max_distance: int) -> list[Branch]:
    """Assign bits to slices round-robin, highest variance first, so every slice is selective."""
    bit_frequencies = (sample[:, None] & _BIT_MASKS > 0).mean(axis=0)
    bits = _BIT_MASKS[np.argsort(abs(bit_frequencies - 0.5))]
    num_slices = max_distance // 2 + 1
    masks = [np.bitwise_or.reduce(bits[i::num_slices]) for i in range(num_slices)]
    differences = (sample[:, None] ^ sample)[np.triu_indices(len(sample), 1)]
    num_close_pairs = sum(
        np.count_nonzero(np.bitwise_count(differences & m) <= _OVERLAP) for m in masks
    )
    return (
        [Branch(int(mask)) for mask in masks]
        if num_close_pairs < _SLICED_PAIRS * len(differences)
        else []
    )


def _union_close_points(
    parents: np.ndarray, points: np.ndarray, indices: np.ndarray, max_distance: int
) -> None:
    """Union a leaf's close points block by block, skipping block pairs already in one component."""
    blocks = [
        indices[start : start + _LEAF_SIZE]
        for start in range(0, len(indices), _LEAF_SIZE)
    ]
    for block_index, rows in enumerate(blocks):
        for columns in blocks[block_index:]:
            if np.ptp(_find_roots(parents, np.append(rows, columns))) > 0:
                is_close = (
                    np.bitwise_count(points[rows, None] ^ points[columns])
                    <= max_distance
                )
                left, right = np.divmod(np.flatnonzero(is_close), len(columns))
                _union(parents, rows[left], columns[right])


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(next_roots := parents[roots], roots):
        parents[nodes] = roots = next_roots
    return roots


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left, right = (
            np.minimum(left, right)[is_disjoint],
            np.maximum(left, right)[is_disjoint],
        )
        np.minimum.at(parents, right, left)


def _hash_points(points: np.ndarray) -> np.ndarray:
    """Return multiplicative hashes, well distributed even for points that differ in few bits."""
    return (points ^ points >> 32) * np.uint64(0x9E3779B97F4A7C15) >> 32
