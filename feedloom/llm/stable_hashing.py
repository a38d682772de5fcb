"""Multi-probe locality-sensitive hashing (LSH) with Gaussian random projections.

Each hash quantizes a random projection into equal-width slots (Datar et al., "Locality-Sensitive
Hashing Scheme Based on p-Stable Distributions", 2004), and a bucket combines several hashes' slots.
A neighbour outside the query's bucket most likely lies across the slot boundaries nearest to the
query, so those buckets are probed next (Lv et al., "Multi-Probe LSH", 2007).
"""

import heapq
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

from feedloom.llm.arrays import mix64
from feedloom.llm.vectors import row_norms

MAX_HASHES = 32


@cache
def perturbations(hashes: int, probes: int) -> list[tuple[int, ...]]:
    """Return the slot boundaries each probe crosses, ordered by estimated success probability.

    Boundaries are indexed from nearest to farthest from the query, so j and 2 * `hashes` - 1 - j
    bound the same slot. A probe's cost is the sum of expected squared distances to its boundaries.
    """
    near_costs = [
        (j + 1) * (j + 2) / (4 * (hashes + 1) * (hashes + 2)) for j in range(hashes)
    ]
    costs = near_costs + [
        1 - (j + 1) / (hashes + 1) + near_costs[j] for j in reversed(range(hashes))
    ]
    probe_sequence = [()]
    heap = [(costs[0], (0,))] if hashes else []
    while heap and len(probe_sequence) < probes:
        cost, perturbation = heapq.heappop(heap)
        *prefix, last = perturbation
        is_valid = len(costs) - 1 - last not in prefix
        if is_valid:
            probe_sequence.append(perturbation)
        if last + 1 < len(costs):
            heapq.heappush(
                heap, (cost - costs[last] + costs[last + 1], (*prefix, last + 1))
            )
            if is_valid:
                heapq.heappush(
                    heap, (cost + costs[last + 1], (*perturbation, last + 1))
                )
    return probe_sequence


@dataclass(frozen=True)
class StableHashing:
    """LSH for maximum inner product search: `tables` tables of `hashes` hashes with slot `width`.

    Rows are divided by the maximum norm, `longest`, and mapped onto the unit sphere with an extra
    coordinate that is 0 for queries. The nearest row then has the largest inner product (Bachrach
    et al., 2014). With no hashes there is a single bucket, which makes the search exact.
    """

    dimensions: int
    longest: float
    tables: int = 1
    hashes: int = 0
    width: float = 1.0
    probes: int = 1
    seed: int = 0

    @cached_property
    def _random(self) -> tuple[np.ndarray, ...]:
        """Random projections and shifts, plus the multipliers that combine slots into a key."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, MAX_HASHES)
        parameters = (
            rng.standard_normal((*shape, self.dimensions + 1)) / self.width,
            rng.random(shape),
            rng.integers(1 << 62, size=shape) * 2 + 1,
        )
        return tuple(values[:, : self.hashes] for values in parameters)

    def _buckets(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the raw bucket key and fractional position in each slot, per point and table."""
        projections, shifts, multipliers = self._random
        slots, fractions = np.divmod(
            np.tensordot(points, projections, (1, 2)) + shifts, 1
        )
        return (slots.astype(np.int64) * multipliers).sum(axis=2) + np.arange(
            self.tables
        ), fractions

    def row_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's bucket key in each table."""
        scaled = vectors / self.longest
        extra_coord = np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))
        return mix64(self._buckets(np.column_stack([scaled, extra_coord]))[0]).view(
            np.int64
        )

    def probe_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by query, table and probe, most promising probe first."""
        points = np.column_stack(
            [queries / row_norms(queries)[:, None], np.zeros(len(queries))]
        )
        (base_keys, fractions), multipliers = self._buckets(points), self._random[2]
        boundary_order = np.argsort(
            np.concatenate([fractions, 1 - fractions], axis=2), axis=2
        )
        deltas = np.take_along_axis(
            np.hstack([-multipliers, multipliers])[None], boundary_order, axis=2
        )
        keys = {(): base_keys}
        for perturbation in perturbations(self.hashes, self.probes)[1:]:
            keys[perturbation] = (
                keys[perturbation[:-1]] + deltas[:, :, perturbation[-1]]
            )
        return mix64(np.stack(list(keys.values()), axis=2)).view(np.int64)
