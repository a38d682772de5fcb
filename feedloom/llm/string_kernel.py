"""The gap-weighted subsequence kernel, and a support vector machine on Nystroem landmarks.

Two words are similar if they share subsequences, and a subsequence is down-weighted for each
character it skips (Lodhi et al., "Text Classification using String Kernels", 2002). Bounding the
skips keeps feature vectors small enough to compute explicitly, so a trained SVM reduces to a
single weight table and scoring cost is independent of the number of landmarks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np

from feedloom.llm.arrays import concat_ranges, find_segment_offsets
from feedloom.llm.batches import bounded_slices

# Subsequences are hashed to this many bits. The low bits hold the skip count during sorting.
FEATURE_BITS = 23
_SKIP_BITS = 32 - FEATURE_BITS
_ENTRIES_PER_BATCH = 1 << 17


class SparseFeatures(NamedTuple):
    """A sparse matrix in COO format: the `weight` of hashed subsequence `slot` in row `word`."""

    word: np.ndarray
    slot: np.ndarray
    weight: np.ndarray


@cache
def _subsequence_positions(length: int, order: int, max_skips: int) -> np.ndarray:
    """Return the positions of all `order`-character subsequences with at most `max_skips` skips."""
    positions = [
        (first, *rest)
        for first in range(length)
        for rest in combinations(
            range(first + 1, length)[: order - 1 + max_skips], order - 1
        )
    ]
    return np.array(positions, np.int64).reshape(-1, order)


@dataclass(frozen=True)
class SubsequenceKernel:
    """Compares space-padded words by their subsequences of the lengths in `orders`.

    Each occurrence is weighted by `decay` raised to its skip count, which is at most `max_skips`.
    The kernel is normalised to 1 for identical words.
    """

    orders: tuple[int, ...] = (3, 4)
    max_skips: int = 2
    decay: float = 0.8

    def features(self, words: Sequence[str]) -> Iterator[SparseFeatures]:
        """Yield L2-normalised feature vectors in bounded batches that never split a word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
        for length in np.unique(lengths[lengths >= min(self.orders)]).tolist():
            positions_by_order = [
                _subsequence_positions(length, order, self.max_skips)
                for order in self.orders
            ]
            word_ids = np.flatnonzero(lengths == length)
            batch_size = max(_ENTRIES_PER_BATCH // sum(map(len, positions_by_order)), 1)
            for batch_ids in np.split(
                word_ids, range(batch_size, len(word_ids), batch_size)
            ):
                padded = (
                    f" {'  '.join([words[word_id] for word_id in batch_ids.tolist()])} "
                )
                code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(
                    -1, length
                )
                row, slot, weight = self._unit_rows(code_points, positions_by_order)
                yield SparseFeatures(batch_ids[row], slot, weight)

    def _unit_rows(
        self, code_points: np.ndarray, positions_by_order: list[np.ndarray]
    ) -> SparseFeatures:
        occurrences = []
        for positions in positions_by_order:
            hashes = np.zeros((len(code_points), len(positions)), np.uint32)
            for column in positions.T:
                hashes ^= hashes >> 15
                hashes += code_points.take(column, axis=1)
                hashes *= np.uint32(0x9E3779B1)
            skips = positions[:, -1] - positions[:, 0] + 1 - positions.shape[1]
            occurrences.append(
                hashes >> _SKIP_BITS << _SKIP_BITS | skips.astype(np.uint32)
            )
        ordered = np.sort(np.hstack(occurrences), axis=1)
        slots = ordered >> _SKIP_BITS
        is_first = np.ones(slots.shape, bool)
        is_first[:, 1:] = slots[:, 1:] != slots[:, :-1]
        decays = self.decay ** np.arange(self.max_skips + 1)
        weight = decays.take((ordered & (1 << _SKIP_BITS) - 1).ravel())
        weight = np.bincount(np.cumsum(is_first), weight)[1:]
        row = np.repeat(np.arange(len(code_points)), is_first.sum(axis=1))
        return SparseFeatures(
            row, slots[is_first], weight / np.sqrt(np.bincount(row, weight**2))[row]
        )

    def sparse(self, words: Sequence[str]) -> SparseFeatures:
        """Return the feature vectors of a bounded number of words as one sparse matrix."""
        empty = SparseFeatures(
            np.empty(0, np.int64), np.empty(0, np.uint32), np.empty(0)
        )
        return SparseFeatures(*map(np.concatenate, zip(empty, *self.features(words))))

    def gram(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the Gram matrix between `words` and `landmarks`."""
        basis = self.sparse(landmarks)
        basis = SparseFeatures(
            *(array[np.argsort(basis.slot, kind="stable")] for array in basis)
        )
        matrix = np.zeros((len(words), len(landmarks)), np.float32)
        for word, slot, weight in self.features(words):
            starts = np.searchsorted(basis.slot, slot)
            n_matches = np.searchsorted(basis.slot, slot, "right") - starts
            for chunk in bounded_slices(n_matches, _ENTRIES_PER_BATCH):
                indices = concat_ranges(starts[chunk], n_matches[chunk])
                cells = (
                    word[chunk].repeat(n_matches[chunk]) * len(landmarks)
                    + basis.word[indices]
                )
                products = (
                    weight[chunk].repeat(n_matches[chunk]) * basis.weight[indices]
                )
                np.add.at(matrix.ravel(), cells, products.astype(np.float32))
        return matrix


@dataclass(frozen=True)
class KernelMachine:
    """A kernel SVM: a word's margin is `bias` plus a weighted sum of its landmark kernel values."""

    kernel: SubsequenceKernel
    landmarks: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = ()
    bias: float = -1.0

    def weight_table(self) -> np.ndarray:
        """Return the sum of the landmarks' feature vectors, weighted by their coefficients."""
        landmark, slot, weight = self.kernel.sparse(self.landmarks)
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        np.add.at(
            table,
            slot,
            (weight * np.array(self.coefficients)[landmark]).astype(np.float32),
        )
        return table

    def margins(
        self, words: Sequence[str], table: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each word's margin. Pass a precomputed `weight_table` when scoring repeatedly."""
        table = self.weight_table() if table is None else table
        margins = np.full(len(words), self.bias, np.float32)
        for word, slot, weight in self.kernel.features(words):
            starts = find_segment_offsets(word)[:-1]
            margins[word[starts]] += np.add.reduceat(weight * table.take(slot), starts)
        return margins


def _fit_linear_svm(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM by Newton's method in the primal (Chapelle, 2007) and return its weights."""

    def loss(candidate: np.ndarray) -> float:
        slack = np.maximum(1 - signs * (features @ candidate.astype(features.dtype)), 0)
        return candidate @ candidate + costs @ slack**2

    weights = np.zeros(features.shape[1])
    for _ in range(30):
        is_support = signs * (features @ weights.astype(features.dtype)) < 1
        support = features[is_support] * np.sqrt(
            costs[is_support, None], dtype=features.dtype
        )
        hessian = np.eye(len(weights)) + support.T @ support
        rhs = (np.sqrt(costs) * signs)[is_support].astype(features.dtype) @ support
        step = np.linalg.solve(hessian, rhs) - weights
        previous_loss = loss(weights)
        while loss(weights + step) > previous_loss and np.abs(step).max() > 1e-6:
            step /= 2
        weights += step
        if previous_loss - loss(weights) < 1e-3 * previous_loss:
            break
    return weights


def fit_kernel_machine(
    kernel: SubsequenceKernel,
    words: Sequence[str],
    signs: np.ndarray,
    costs: np.ndarray,
    landmarks: Sequence[str],
) -> KernelMachine:
    """Fit an SVM to words labelled 1 or -1 by `signs`, within the span of the landmarks.

    The Nystroem map (Williams and Seeger, 2001) turns kernel values into explicit features. `costs`
    holds the penalty weight for each word's margin violation.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.gram(landmarks, landmarks).astype(float)
    )
    is_significant = eigenvalues > 1e-4
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    features = np.ones((len(words), is_significant.sum() + 1), np.float32)
    features[:, :-1] = kernel.gram(words, landmarks) @ whitening.astype(np.float32)
    weights = _fit_linear_svm(features, signs, costs)
    coefficients = tuple((whitening @ weights[:-1]).tolist())
    return KernelMachine(kernel, tuple(landmarks), coefficients, float(weights[-1]))
