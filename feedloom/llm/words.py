"""Split batches of texts into words and build hashed shingles."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from feedloom.llm.arrays import lengths_to_offsets, mix64


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words, where text i is `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Lowercase ASCII letters and split on ASCII whitespace. Texts must be non-null."""
        return cls.from_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> Self:
        """Dictionary-encode lists of words, dropping empty strings."""
        offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        words = word_lists.flatten()
        empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
        encoded = words.dictionary_encode()
        codes = np.delete(encoded.indices.to_numpy(), empty_indices)
        return cls(
            offsets - np.searchsorted(empty_indices, offsets), codes, encoded.dictionary
        )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and sorted hashes of each text's distinct shingles of `size` words.

    A text with fewer than `size` words yields one shingle, and a text with no words yields none.
    """
    words = TokenizedTexts.of(texts)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text to fill out short ones and prevent shingles from crossing text boundaries.
    padded = np.insert(
        hash_words(words.distinct)[words.codes], words.offsets[1:].repeat(size), 0
    )
    hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for i in range(size):
        hashes = mix64(hashes + padded[i : i + len(hashes)])
    starts = words.offsets[:-1] + size * np.arange(len(word_counts))
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    sorted_hashes = np.concatenate(
        [np.sort(hashes[start : start + n]) for start, n in zip(starts, shingle_counts)]
    )
    offsets = lengths_to_offsets(shingle_counts)
    duplicate_indices = np.setdiff1d(
        np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1]) + 1, offsets
    )
    return offsets - np.searchsorted(duplicate_indices, offsets), np.delete(
        sorted_hashes, duplicate_indices
    )
