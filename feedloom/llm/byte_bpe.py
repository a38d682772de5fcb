"""Byte-level BPE encoding (with byte offsets) and decoding, based on a rank file.

`pretokenize` splits a batch of texts into pieces, and each distinct piece is merged once per
worker. Encoding and decoding are both map-only, so neither needs a shuffle.
"""

import base64
import heapq
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from feedloom.llm.arrays import (
    binary_array,
    get_buffers,
    list_array,
    lengths_to_offsets,
)
from feedloom.llm.batches import (
    Batches,
    Columns,
    bounded_slices,
    map_batches,
    sliced,
    select_texts,
)
from feedloom.llm.memo import PieceCache, get_or_build_cached
from feedloom.llm.pretokenize import piece_offsets
from feedloom.session import ship_library

_NO_MERGE = np.iinfo(np.int32).max
# Vectorised merging takes one pass per merge, so longer pieces use a heap, with the same result.
_SHORT_PIECE_LENGTH = 64
_IDS_PER_SLICE = 1 << 20


class _Codec:
    """Per-worker lookup tables derived from the token ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        self.token_sizes = pc.binary_length(self.tokens).fill_null(0).to_numpy()
        self.cache = PieceCache(self._encode_pieces)

    @cached_property
    def _pairs(self) -> tuple[pd.Index, np.ndarray]:
        """An index of all mergeable id pairs, and the rank of each merged token."""
        ranks = self._ranks
        merge_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return pd.Index(list(merge_ranks), np.int64), np.array(
            [*merge_ranks.values(), _NO_MERGE]
        )

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, ranks = self._pairs
        return ranks[pairs.get_indexer(left.astype(np.int64) << 32 | right)]

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        ranks = self._ranks
        short_pieces = [
            piece
            for piece in pieces
            if len(piece) <= _SHORT_PIECE_LENGTH and piece not in ranks
        ]
        merged = (
            dict(zip(short_pieces, self._merge_side_by_side(short_pieces)))
            if short_pieces
            else {}
        )
        return [merged.get(piece) or self._merge_alone(piece) for piece in pieces]

    def _merge_side_by_side(self, pieces: list[bytes]) -> np.ndarray:
        """Encode pieces in vectorised passes, merging each one's leftmost lowest-rank pair."""
        offsets, data = get_buffers(pa.array(pieces, pa.binary()))
        ids = self._byte_ids[data]
        ranks = self._pair_ranks(ids, np.roll(ids, -1))
        while True:
            ranks[offsets[1:] - 1] = _NO_MERGE
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_MERGE
            if not can_merge.any():
                return binary_array(offsets, ids).to_numpy(zero_copy_only=False)
            positions = best_pairs[can_merge] & 0xFFFFFFFF
            ids[positions] = ranks[positions]
            ids = np.delete(ids, positions + 1)
            ranks = np.delete(ranks, positions + 1)
            offsets -= lengths_to_offsets(can_merge)
            positions -= np.arange(len(positions))
            changed = np.concatenate([positions - 1, positions])
            ranks[changed] = self._pair_ranks(
                ids[changed], ids.take(changed + 1, mode="clip")
            )

    def _merge_alone(self, piece: bytes) -> bytes:
        """Encode one piece of any length with a heap. A piece that is a token is never split."""
        ranks, size = self._ranks, len(piece)
        if piece in ranks:
            return ranks[piece].to_bytes(4, "little")
        end_by_start = {start: start + 1 for start in range(size)}
        start_by_end = {start + 1: start for start in range(size)}
        merge_heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int, end: int) -> None:
            if (rank := ranks.get(piece[start:end])) is not None:
                heapq.heappush(merge_heap, (rank, start, end))

        for start in range(size - 1):
            push_candidate(start, start + 2)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            middle = end_by_start.get(start)
            if end_by_start.get(middle) != end:
                continue
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            if start:
                push_candidate(start_by_end[start], end)
            if end < size:
                push_candidate(start, end_by_start[end])
        ids = [ranks[piece[start:end]] for start, end in end_by_start.items()]
        return np.array(ids, np.int32).tobytes()


@dataclass(frozen=True)
class BytePairEncoding:
    """A compressed BPE rank file that is serialised and sent to workers with the job."""

    compressed: bytes
    digest: str

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a file with a base64 token and its rank per line. All 256 bytes must have a rank."""
        content = Path(path).read_bytes()
        encoding = cls(zlib.compress(content), sha256(content).hexdigest())
        if sum(len(token) == 1 for token in encoding.ranks()) != 256:
            raise ValueError(f"{path} does not rank every byte")
        return encoding

    def ranks(self) -> dict[bytes, int]:
        """Return a mapping from each token to its rank, which is also its id."""
        lines = filter(
            None, map(bytes.split, zlib.decompress(self.compressed).splitlines())
        )
        return {base64.b64decode(token): int(rank) for token, rank in lines}

    def _codec(self) -> _Codec:
        return get_or_build_cached(self.digest, lambda: _Codec(self.ranks()))

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids and their starting byte offsets. Texts must be non-null."""
        codec = self._codec()
        offsets, data = get_buffers(texts)
        boundaries = piece_offsets(offsets, data)
        piece_id_offsets, ids = get_buffers(
            codec.cache.lookup(binary_array(boundaries, data)), np.int32
        )
        id_offsets = piece_id_offsets[np.searchsorted(boundaries, offsets)]
        starts = lengths_to_offsets(codec.token_sizes[ids])[:-1]
        starts -= np.repeat(offsets[:-1], np.diff(id_offsets))
        return list_array(id_offsets, ids), list_array(
            id_offsets, starts.astype(np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        tokens = self._codec().tokens
        id_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
        byte_offsets, data = get_buffers(token_bytes)
        unknown_positions = np.flatnonzero(
            token_bytes.is_null().to_numpy(zero_copy_only=False)
        )
        is_valid = id_lists.is_valid().to_numpy(zero_copy_only=False, writable=True)
        is_valid[np.searchsorted(id_offsets, unknown_positions, "right") - 1] = False
        return pc.if_else(is_valid, binary_array(byte_offsets[id_offsets], data), None)


def encode_documents(
    docs: DataFrame,
    encoding: BytePairEncoding,
    *,
    round_trip: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each row of `docs` as `doc_id`, token `ids` and their starting byte `offsets`.

    Decoding `ids[i:j]` returns the text's UTF-8 bytes from `offsets[i]` up to `offsets[j]`. There
    are no special tokens. Rank ties are broken by merging the leftmost pair first. `round_trip`
    adds a `decoded` column, avoiding the second Python worker that `decode_documents` would need.

    Null or empty texts produce no ids, and long texts are not truncated. Null and duplicate
    document ids pass through, empty input produces no rows, and other columns are ignored.
    """

    def encode(batches: Batches) -> Iterator[Columns]:
        for batch in sliced(batches):
            ids, offsets = encoding.encode(batch["text"])
            decoded = {"decoded": encoding.decode(ids)} if round_trip else {}
            yield {"doc_id": batch["doc_id"], "ids": ids, "offsets": offsets} | decoded

    schema = (
        "doc_id long, ids array<int>, offsets array<int>"
        + ", decoded binary" * round_trip
    )
    return map_batches(select_texts(docs, id_column, text_column), encode, schema)


def decode_documents(
    df: DataFrame,
    encoding: BytePairEncoding,
    *,
    ids_column: str = "ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids into the binary column `output_column`.

    An existing column of that name is replaced, and all others are preserved. An empty list decodes
    to empty bytes. A null list, or one containing a null or unknown id, decodes to null.
    """
    ship_library(df.sparkSession)

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        chunks = bounded_slices(sizes, _IDS_PER_SLICE)
        return pa.concat_arrays([encoding.decode(id_lists[chunk]) for chunk in chunks])

    return df.withColumn(output_column, decode(ids_column))
