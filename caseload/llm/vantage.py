"""A vantage-point tree over 64-bit fingerprints (Yianilos, 1993), for exact range searches.

Each node partitions its fingerprints by whether their Hamming distance from a vantage point is
within a radius. Over all 64 bits, nearly every distance is close to 32 and the triangle inequality
prunes almost nothing, so each level measures distance on its own slice of bits. Lower bounds from
disjoint slices add up, so a search uses up its distance budget as it crosses partition boundaries
and visits a number of leaves that is polynomial in the depth of the tree.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

BITS = 64

_VANTAGE_CANDIDATES = 8


class _Split(NamedTuple):
    vantage: np.uint64
    mask: np.uint64
    radius: int
    inside: "_Split | int"
    outside: "_Split | int"


class Leaf(NamedTuple):
    members: np.ndarray
    depth: int


def build_level_masks(num_points: int, leaf_size: int) -> list[int]:
    """Build disjoint bit masks, one per tree level, as wide as the tree's depth allows.

    Widths are odd, because only then can a radius split uniformly distributed fingerprints in half.
    """
    num_levels = min(math.ceil(math.log2(max(num_points / leaf_size, 1))) + 1, BITS)
    bit_pairs_per_level, num_wider_levels = divmod((BITS - num_levels) // 2, num_levels)
    masks, bit_offset = [], 0
    for level in range(num_levels):
        width = 1 + 2 * (bit_pairs_per_level + (level < num_wider_levels))
        masks.append(((1 << width) - 1) << bit_offset)
        bit_offset += width
    return masks


class VantageTree:
    """Partitions `points` using one of `masks` per level, until a leaf has at most `leaf_size`."""

    def __init__(self, points: np.ndarray, masks: Sequence[int], leaf_size: int):
        self.points = points
        self.leaves: list[Leaf] = []
        self._masks, self._leaf_size = masks, leaf_size
        self._root = self._grow(np.arange(len(points)), 0)

    def _grow(self, members: np.ndarray, depth: int) -> _Split | int:
        if len(members) <= self._leaf_size or depth == len(self._masks):
            self.leaves.append(Leaf(members, depth))
            return len(self.leaves) - 1
        points = self.points[members]
        mask = np.uint64(self._masks[depth])
        candidates = points[:: math.ceil(len(points) / _VANTAGE_CANDIDATES)]
        _, radius, vantage = min(
            (*_find_balanced_radius(points, candidate, mask), candidate)
            for candidate in candidates
        )
        is_inside = np.bitwise_count((points ^ vantage) & mask) <= radius
        inside = self._grow(members[is_inside], depth + 1)
        return _Split(
            vantage, mask, radius, inside, self._grow(members[~is_inside], depth + 1)
        )

    def overlaps(
        self, queries: np.ndarray, lower_bounds: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each leaf index with its candidate query indices and their distance lower bounds.

        `lower_bounds` is the distance each query has already accumulated on other bits. A query is
        routed only to its own leaf and later ones, so each pair is searched in one direction.
        """
        stack = [(self._root, np.arange(len(queries)), lower_bounds)]
        while stack:
            node, query_indices, lower_bounds = stack.pop()
            if not len(query_indices):
                continue
            if isinstance(node, int):
                yield node, query_indices, lower_bounds
                continue
            distance = np.bitwise_count(
                (queries[query_indices] ^ node.vantage) & node.mask
            ).view(np.int8)
            outside_bounds = lower_bounds + np.maximum(node.radius + 1 - distance, 0)
            inside_bounds = lower_bounds + np.maximum(distance - node.radius, 0)
            outside_indices = np.flatnonzero(outside_bounds <= max_distance)
            inside_indices = np.flatnonzero(
                (inside_bounds <= max_distance)
                & ((lower_bounds > 0) | (inside_bounds == 0))
            )
            stack.append(
                (
                    node.outside,
                    query_indices[outside_indices],
                    outside_bounds[outside_indices],
                )
            )
            stack.append(
                (
                    node.inside,
                    query_indices[inside_indices],
                    inside_bounds[inside_indices],
                )
            )

    def pairs(
        self,
        queries: np.ndarray,
        lower_bounds: np.ndarray,
        max_distance: int,
        block: int = 1 << 16,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices of query-point pairs within `max_distance`, comparing `block` at a time."""
        for leaf_index, query_indices, _ in self.overlaps(
            queries, lower_bounds, max_distance
        ):
            members = self.leaves[leaf_index].members
            points = self.points[members, None]
            chunk_size = max(block // max(len(members), 1), 1)
            for start in range(0, len(query_indices), chunk_size):
                chunk = query_indices[start : start + chunk_size]
                matches = np.flatnonzero(
                    np.bitwise_count(points ^ queries[chunk]) <= max_distance
                )
                if len(matches):
                    yield chunk[matches % len(chunk)], members[matches // len(chunk)]


def _find_balanced_radius(
    points: np.ndarray, vantage: np.uint64, mask: np.uint64
) -> tuple[float, int]:
    """Return `(imbalance, radius)` for the radius that encloses closest to half of the points."""
    cumulative_counts = np.cumsum(
        np.bincount(np.bitwise_count((points ^ vantage) & mask))
    )
    imbalance = np.abs(cumulative_counts - len(points) / 2)
    return imbalance.min(), int(imbalance.argmin())
