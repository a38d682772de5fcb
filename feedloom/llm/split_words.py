"""Rejoin words obfuscated with spaces, such as "stu pid" or "id i ot".

All candidate sequences in a batch are extended together, one word at a time, and each is dropped
once it is no longer a prefix of any target. The cost is little more than one hash lookup per word.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _is_in(words: pa.Array, values: Iterable[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(values, words.type)).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class SplitWordMatcher:
    """Finds sequences of adjacent words that concatenate to one of the `targets`.

    A sequence of only `ordinary` words is treated as a false positive: if clean texts use "block"
    and "head", then "block head" is ignored, but "blo ckhead" still matches.
    """

    targets: tuple[str, ...] = ()
    ordinary: tuple[str, ...] = ()

    @classmethod
    def of(cls, targets: Sequence[str], clean_words: Iterable[str]) -> Self:
        """Build a matcher for `targets`, keeping only clean words that are a substring of one."""
        substrings = {
            word[start:end]
            for word in targets
            for start, end in combinations_with_replacement(range(len(word) + 1), 2)
        }
        return cls(tuple(targets), tuple(sorted(substrings & {"", *clean_words})))

    def rejoined(self, texts: pa.ListArray) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Given each text's words, yield the indices of matching texts and the matched targets."""
        words = texts.values
        ends = texts.offsets.to_numpy()[1:]
        prefixes = {word[:end] for word in self.targets for end in range(1, len(word))}
        positions = np.flatnonzero(_is_in(words, prefixes))
        candidates = words.take(positions)
        text_ids = np.searchsorted(ends, positions, "right")
        all_ordinary = _is_in(candidates, self.ordinary)
        for _ in range(max(map(len, prefixes), default=0)):
            active = _is_in(candidates, prefixes) & (positions + 1 < ends[text_ids])
            if not active.any():
                return
            positions = positions[active] + 1
            text_ids = text_ids[active]
            next_words = words.take(positions)
            separator = pa.scalar("", words.type)
            candidates = pc.binary_join_element_wise(
                candidates.filter(active), next_words, separator
            )
            all_ordinary = all_ordinary[active] & _is_in(next_words, self.ordinary)
            if (is_match := _is_in(candidates, self.targets) & ~all_ordinary).any():
                yield text_ids[is_match], candidates.filter(is_match)
