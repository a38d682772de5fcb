"""Per-worker caching to compute results once per distinct word instead of once per occurrence."""

from collections.abc import Callable, Hashable
from itertools import islice

import numpy as np
import pyarrow as pa

# A full cache takes about 150 MB.
CACHE_CAPACITY = 1_000_000
# Longer pieces rarely recur, and caching them would make memory usage unbounded.
MAX_CACHED_PIECE_LENGTH = 48

_worker_cache: dict[Hashable, object] = {}


def clear_worker_cache() -> None:
    """Clear the `get_or_build_cached` cache to free memory before a memory-intensive task."""
    _worker_cache.clear()
    pa.default_memory_pool().release_unused()


def get_or_build_cached[Kept](key: Hashable, build: Callable[[], Kept]) -> Kept:
    """Return the result of `build`, cached across tasks. Each Python worker holds one entry."""
    if key not in _worker_cache:
        clear_worker_cache()
        _worker_cache[key] = build()
    return _worker_cache[key]


class PieceCache:
    """Caches the bytes that `compute` returns for each piece of text in a batch."""

    def __init__(
        self,
        compute: Callable[[list[bytes]], list[bytes]],
        capacity: int = CACHE_CAPACITY,
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def lookup(self, pieces: pa.Array) -> pa.Array:
        """Return the result for each of the binary `pieces`, computing only cache misses."""
        encoded = pieces.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        results = np.fromiter(map(self._known.get, distinct), object, len(distinct))
        miss_indices = np.flatnonzero(np.equal(results, None))
        if len(miss_indices):
            new_pieces = distinct[miss_indices].tolist()
            computed = self._compute(new_pieces)
            results[miss_indices] = np.fromiter(computed, object, len(miss_indices))
            self._remember(new_pieces, computed)
        return pa.array(results, pa.binary()).take(encoded.indices)

    def _remember(self, pieces: list[bytes], results: list[bytes]) -> None:
        self._known.update(
            entry
            for entry in zip(pieces, results)
            if len(entry[0]) <= MAX_CACHED_PIECE_LENGTH
        )
        if len(self._known) > self._capacity:
            # Frequent words appear early, so keep the oldest entries and evict the newest.
            self._known = dict(islice(self._known.items(), self._capacity * 2 // 3))
