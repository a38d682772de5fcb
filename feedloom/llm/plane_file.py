"""File format that stores token IDs as compressed bit or byte planes, indexed for random access.

The IDs are split into fixed-size chunks. Each chunk is transposed so that the same bits of all its
IDs are contiguous, and each resulting plane is one Zstandard frame. The high-order planes of
frequent IDs are nearly constant and compress far better than they would if interleaved with the
noisy low-order ones.

Layout (little-endian):

    magic | the planes of each chunk | index (one Zstandard frame) | trailer

The index holds the compressed size of every plane (uint32), followed by the document IDs (int64),
document lengths (int64) and a null mask for the document IDs (one byte each).
"""

import struct
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import zstandard

from feedloom.llm.arrays import lengths_to_offsets
from feedloom.llm.tokenizing import ID_TYPE

MAGIC = b"IDPLANE1"
# Index offset, chunk count, document count, the three PlaneLayout fields, and the magic bytes.
_TRAILER = struct.Struct("<QQQIBB8s")


@dataclass(frozen=True)
class PlaneLayout:
    """Chunk layout: token IDs per chunk, bytes per ID, and bits of each ID per plane (1 or 8)."""

    chunk_ids: int
    id_bytes: int
    plane_bits: int

    def __post_init__(self) -> None:
        if (
            self.chunk_ids < 1
            or not 1 <= self.id_bytes <= 4
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(f"not a valid layout: {self}")

    @property
    def planes(self) -> int:
        """Number of planes per chunk."""
        return self.id_bytes * 8 // self.plane_bits

    def split(self, ids: np.ndarray) -> Iterator[np.ndarray]:
        """Split a chunk into planes, least significant first."""
        if int(ids.max()) >> 8 * self.id_bytes:
            raise ValueError(f"id {ids.max()} does not fit {self.id_bytes} bytes")
        for column in (
            ids.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T[: self.id_bytes]
        ):
            plane = np.ascontiguousarray(column)
            if self.plane_bits == 8:
                yield plane
            else:
                yield from (np.packbits(plane & (1 << bit)) for bit in range(8))

    def join(self, planes: list[np.ndarray], n_tokens: int) -> np.ndarray:
        """Reconstruct `n_tokens` token IDs from `planes`."""
        ids = np.zeros(n_tokens, ID_TYPE)
        for plane_index, plane in enumerate(planes):
            values = (
                plane if self.plane_bits == 8 else np.unpackbits(plane, count=n_tokens)
            )
            ids |= values.astype(ID_TYPE) << plane_index * self.plane_bits
        return ids


class PlaneWriter:
    """Appends documents to a file, buffering less than one chunk of token IDs between calls."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout, level: int) -> None:
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = np.empty(0, ID_TYPE)
        self._plane_sizes: list[int] = []
        self._doc_ids = [pa.array([], pa.int64())]
        self._lengths = [np.empty(0, np.int64)]
        self.n_tokens = 0
        stream.write(MAGIC)

    def append(self, doc_ids: pa.Array, offsets: np.ndarray, ids: np.ndarray) -> None:
        """Append documents whose token IDs are concatenated in `ids` and delimited by `offsets`."""
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(np.diff(offsets))
        self.n_tokens += len(ids)
        chunk_size = self._layout.chunk_ids
        ids = np.concatenate([self._pending, ids])
        *chunks, self._pending = np.split(
            ids, range(chunk_size, len(ids) + 1, chunk_size)
        )
        for chunk in chunks:
            self._write_chunk(chunk)

    def finish(self) -> None:
        """Write the last chunk, the index and the trailer."""
        if len(self._pending):
            self._write_chunk(self._pending)
        doc_ids = pa.concat_arrays(self._doc_ids)
        index = (
            np.array(self._plane_sizes, "<u4"),
            doc_ids.fill_null(0).to_numpy().astype("<i8"),
            np.concatenate(self._lengths).astype("<i8"),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
        )
        self._stream.write(
            self._compressor.compress(b"".join(part.tobytes() for part in index))
        )
        index_offset = len(MAGIC) + sum(self._plane_sizes)
        n_chunks = len(self._plane_sizes) // self._layout.planes
        trailer = _TRAILER.pack(
            index_offset, n_chunks, len(doc_ids), *astuple(self._layout), MAGIC
        )
        self._stream.write(trailer)

    def _write_chunk(self, ids: np.ndarray) -> None:
        for plane in self._layout.split(ids):
            self._plane_sizes.append(
                self._stream.write(self._compressor.compress(plane))
            )


class PlaneReader:
    """Random-access reader for token IDs. `doc_ids` and `doc_offsets` map them to documents."""

    def __init__(self, file: pa.NativeFile) -> None:
        trailer_offset = file.size() - _TRAILER.size
        trailer = (
            file.read_at(_TRAILER.size, trailer_offset) if trailer_offset > 0 else b""
        )
        if not trailer.endswith(MAGIC):
            raise ValueError("not a complete file of id planes")
        index_offset, n_chunks, n_docs, *layout_fields, _ = _TRAILER.unpack(trailer)
        self._file = file
        self._layout = PlaneLayout(*layout_fields)
        self._decompress = zstandard.ZstdDecompressor().decompress
        index = pa.BufferReader(
            self._decompress(file.read_at(trailer_offset - index_offset, index_offset))
        )

        def read_array(dtype: str, count: int) -> np.ndarray:
            return np.frombuffer(index.read(np.dtype(dtype).itemsize * count), dtype)

        self._frames = len(MAGIC) + lengths_to_offsets(
            read_array("<u4", n_chunks * self._layout.planes)
        )
        doc_ids = read_array("<i8", n_docs)
        self.doc_offsets = lengths_to_offsets(read_array("<i8", n_docs))
        self.doc_ids = pa.array(doc_ids, mask=read_array("?", n_docs))

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs in `[start, end)`, reading only the chunks that contain them."""
        if not 0 <= start <= end <= self.doc_offsets[-1]:
            raise IndexError(f"ids {start} to {end} are not in the file")
        chunk_size = self._layout.chunk_ids
        chunks = [
            self._chunk(i) for i in range(start // chunk_size, -(-end // chunk_size))
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *chunks])[start % chunk_size :][
            : end - start
        ]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        layout = self._layout
        frame_offsets = self._frames[
            chunk_index * layout.planes : (chunk_index + 1) * layout.planes + 1
        ]
        compressed = np.frombuffer(
            self._file.read_at(frame_offsets[-1] - frame_offsets[0], frame_offsets[0]),
            np.uint8,
        )
        planes = [
            np.frombuffer(self._decompress(frame), np.uint8)
            for frame in np.split(compressed, frame_offsets[1:-1] - frame_offsets[0])
        ]
        n_tokens = min(
            layout.chunk_ids, self.doc_offsets[-1] - chunk_index * layout.chunk_ids
        )
        return layout.join(planes, n_tokens)
