"""Token ids from the `tokenizers` library, which is asked about each distinct word only once."""

import json
import os
import zlib
from array import array
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feedloom.llm.arrays import binary_array, get_buffers
from feedloom.llm.memo import PieceCache, get_or_build_cached

ID_TYPE = np.dtype("<u4")

# Steps of a tokenizer file that treat a text the same whole and cut at `word_borders`.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)
_WORDS_PER_CALL = 4096


def _get_stage_steps(stage: dict | None) -> list[dict]:
    if stage is None:
        return []
    return stage.get("normalizers", stage.get("pretokenizers", [stage]))


def _supports_wordwise_encoding(definition: dict) -> bool:
    def is_among(step: dict, kinds: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in kind.items()) for kind in kinds
        )

    splitters = _get_stage_steps(definition["pre_tokenizer"])
    others = _get_stage_steps(definition["normalizer"]) + splitters[1:]
    return (
        any(is_among(step, _WORD_SPLITTERS) for step in splitters[:1])
        and all(is_among(step, _WORD_LOCAL_STEPS) for step in others)
        and all(token["special"] for token in definition["added_tokens"])
    )


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """For each offset into UTF-8 text and its end, whether a word-wise tokenizer must cut there.

    It must before a space or line feed that follows anything but white space, and between an
    ASCII letter and a comma or full stop.
    """
    # Beyond ASCII, white space has the lead byte C2, E1, E2 or E3.
    ends_visibly = data > ord(" ")
    ends_visibly[1:] &= data[:-1] != 0xC2
    ends_visibly[2:] &= data[:-2] - np.uint8(0xE1) > 2
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    following = data[1:]
    borders = np.zeros(len(data) + 1, bool)
    borders[1:-1] = ends_visibly[:-1] & (
        (following == ord(" ")) | (following == ord("\n"))
    )
    borders[1:-1] |= is_letter[:-1] & (
        (following == ord(",")) | (following == ord("."))
    )
    return borders


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer file that travels with the job. Special tokens in a text are ordinary text."""

    compressed: bytes
    digest: str
    vocabulary_size: int
    word_by_word: bool

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Read a tokenizer's JSON file where the job is submitted."""
        content = Path(path).read_bytes()
        return cls(
            compressed=zlib.compress(content),
            digest=sha256(content).hexdigest(),
            vocabulary_size=max(Tokenizer.from_buffer(content).get_vocab().values())
            + 1,
            word_by_word=_supports_wordwise_encoding(json.loads(content)),
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The offsets and ids of texts without nulls, each text followed by `end_id`."""
        offsets, data = get_buffers(texts)
        borders = (
            find_word_boundaries(data)
            if self.word_by_word
            else np.zeros(len(data) + 1, bool)
        )
        borders[offsets] = True
        cuts = np.flatnonzero(borders)
        encoded = get_or_build_cached(self.digest, self._new_cache).lookup(
            binary_array(cuts, data)
        )
        piece_offsets, ids = get_buffers(encoded, ID_TYPE)
        id_offsets = piece_offsets[np.searchsorted(cuts, offsets)]
        return id_offsets + np.arange(len(id_offsets)), np.insert(
            ids, id_offsets[1:], end_id
        )

    def _new_cache(self) -> PieceCache:
        tokenizer = Tokenizer.from_buffer(zlib.decompress(self.compressed))
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # A task has one core, so the library's own threads would only compete with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"

        def ids_of(pieces: list[bytes]) -> list[bytes]:
            return [
                array("I", encoding.ids).tobytes()
                for words in batched(map(bytes.decode, pieces), _WORDS_PER_CALL)
                for encoding in tokenizer.encode_batch_fast(
                    list(words), add_special_tokens=False
                )
            ]

        return PieceCache(ids_of)
