"""An R-tree over count vectors that generates candidate pairs for a set similarity join.

Each set's elements are hashed into groups, and its count vector holds the count per group. Within a
group, the overlap of two sets is at most the smaller count. For two bounding boxes, the sum of
these minima over their upper corners bounds every pair inside them, so whole subtrees can be pruned
(Zhang et al., "An Efficient Framework for Exact Set Similarity Search using Tree Structure
Indexes", 2017).

Different elements that collide in a group cancel out and loosen the bound. The tree indexes sums of
adjacent groups, so the pairs that survive pruning are filtered again on the full count vectors.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from feedloom.llm.arrays import segment_ids, find_segment_offsets

GROUP_BITS = 10
GROUPS = 1 << GROUP_BITS
# Sentinel label for a box whose points have different labels, or a point that may pair with any.
MIXED = -1

_GROUPS_PER_AXIS = 8
_FANOUT = 8
_PAIRS_PER_BATCH = 1024


def build_count_vectors(offsets: np.ndarray, hashes: np.ndarray) -> list[bytes]:
    """Encode each set's per-group counts as bytes, using the smallest integer type that fits."""
    groups = (hashes >> np.uint64(64 - GROUP_BITS)).astype(np.int64)
    counts = (
        np.bincount(set_groups, minlength=GROUPS)
        for set_groups in np.split(groups, offsets[1:-1])
    )
    return [row.astype(np.min_scalar_type(row.max())).tobytes() for row in counts]


def decode_count_vectors(vectors: list[bytes]) -> np.ndarray:
    """Decode the output of `build_count_vectors` into a matrix with one row per set."""
    return np.stack(
        [np.frombuffer(vector, f"u{len(vector) // GROUPS}") for vector in vectors]
    )


def meets_jaccard_threshold(
    overlap: np.ndarray, summed_sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return whether this overlap gives a Jaccard similarity of at least `threshold_pct`."""
    return 100 * overlap >= threshold_pct * (summed_sizes - overlap)


class BoundingBoxes(NamedTuple):
    """The bounding boxes of one tree level. At the leaf level, each box is a single set.

    Sets are paired only within a tile, and only if they differ in both `side` and `component`.
    `shareable` is an additional upper bound on a set's overlap, supplied by the caller.
    """

    corner: np.ndarray
    least_size: np.ndarray
    shareable: np.ndarray
    first_tile: np.ndarray
    last_tile: np.ndarray
    side: np.ndarray
    component: np.ndarray

    def parents(self) -> Self:
        """Build the parent level, where each box encloses up to `_FANOUT` adjacent boxes."""
        starts = np.arange(0, len(self.corner), _FANOUT)

        def min_per_parent(values: np.ndarray) -> np.ndarray:
            return np.minimum.reduceat(values, starts)

        def max_per_parent(values: np.ndarray) -> np.ndarray:
            return np.maximum.reduceat(values, starts)

        def merge_labels(labels: np.ndarray) -> np.ndarray:
            return np.where(
                min_per_parent(labels) == max_per_parent(labels), labels[starts], MIXED
            )

        return BoundingBoxes(
            max_per_parent(self.corner),
            min_per_parent(self.least_size),
            max_per_parent(self.shareable),
            min_per_parent(self.first_tile),
            max_per_parent(self.last_tile),
            merge_labels(self.side),
            merge_labels(self.component),
        )

    def surviving(
        self, a: np.ndarray, b: np.ndarray, threshold_pct: int
    ) -> tuple[np.ndarray, ...]:
        """Return box pairs (`a` not after `b`) that may hold a match, with their overlap bounds."""
        eligible = self.last_tile[a] >= self.first_tile[b]
        for labels in (self.side, self.component):
            eligible &= (labels[a] != labels[b]) | (labels[a] == MIXED)
        sizes = self.least_size[a] + self.least_size[b]
        eligible &= meets_jaccard_threshold(
            np.minimum(self.shareable[a], self.shareable[b]), sizes, threshold_pct
        )
        a = a[eligible]
        b = b[eligible]
        sizes = sizes[eligible]
        minima = np.minimum(self.corner.take(a, axis=0), self.corner.take(b, axis=0))
        max_overlap = minima.sum(axis=1, dtype=np.uint32).astype(np.int64)
        is_candidate = meets_jaccard_threshold(max_overlap, sizes, threshold_pct)
        return a[is_candidate], b[is_candidate], max_overlap[is_candidate]


def _packing_order(sets: BoundingBoxes) -> np.ndarray:
    """Return sort-tile-recursive order: by size, then ever smaller segments by widest axis."""
    order = np.lexsort((sets.least_size, sets.side, sets.first_tile))
    for segment_size in (_FANOUT**3 // 2, _FANOUT**2, _FANOUT * 2):
        segment_keys = (
            sets.first_tile[order],
            sets.side[order],
            np.arange(len(order)) // segment_size,
        )
        offsets = find_segment_offsets(*segment_keys)
        points = sets.corner[order]
        maxima = np.maximum.reduceat(points, offsets[:-1])
        widest_axis = (maxima - np.minimum.reduceat(points, offsets[:-1])).argmax(
            axis=1
        )
        segments = segment_ids(np.diff(offsets))
        order = order[np.lexsort((sets.corner[order, widest_axis[segments]], segments))]
    return order


def candidate_pairs(
    sets: BoundingBoxes, threshold_pct: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Bulk-load the sets into an R-tree and self-join it.

    Yields the row indices and overlap bounds of the pairs that could meet `threshold_pct`.
    """
    axis_counts = np.add.reduceat(
        sets.corner, range(0, sets.corner.shape[1], _GROUPS_PER_AXIS), axis=1
    )
    coarse_sets = sets._replace(
        corner=axis_counts.astype(np.min_scalar_type(axis_counts.max()))
    )
    order = _packing_order(coarse_sets)
    levels = [BoundingBoxes(*(values[order] for values in coarse_sets))]
    while len(levels[-1].corner) > _FANOUT:
        levels.append(levels[-1].parents())
    child_offsets_a, child_offsets_b = np.divmod(np.arange(_FANOUT**2), _FANOUT)

    def join_children(
        level: int, parents_a: np.ndarray, parents_b: np.ndarray
    ) -> Iterator[tuple]:
        a = (parents_a[:, None] * _FANOUT + child_offsets_a).ravel()
        b = (parents_b[:, None] * _FANOUT + child_offsets_b).ravel()
        is_valid = (a <= b) & (b < len(levels[level].corner))
        a, b, _ = levels[level].surviving(a[is_valid], b[is_valid], threshold_pct)
        chunks = [
            slice(start, start + _PAIRS_PER_BATCH)
            for start in range(0, len(a), _PAIRS_PER_BATCH)
        ]
        if level:
            for chunk in chunks:
                yield from join_children(level - 1, a[chunk], b[chunk])
        elif chunks:
            refined = (
                sets.surviving(order[a[chunk]], order[b[chunk]], threshold_pct)
                for chunk in chunks
            )
            yield tuple(map(np.concatenate, zip(*refined)))

    root = np.zeros(1, np.int64)
    yield from join_children(len(levels) - 1, root, root)
