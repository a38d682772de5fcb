"""Pack documents into training sequences of several lengths and group them into balanced steps.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Each task packs its own partition, one
bounded pool at a time, so there is no shuffle and no key skew. Each pool produces at most one
partially filled sequence.
"""

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, count
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline, spark_partition_id, substring, transform

from feedloom.llm.batches import Batches, Columns, map_batches, sliced, select_texts
from feedloom.llm.tokenizing import ID_TYPE, TextEncoder

_SEQUENCE_SCHEMA = """
    sequence_id long, tier int, step_id long, replica int, n_tokens int, ids binary,
    pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>
"""
# Sequence and step IDs hold a counter in these low bits and the partition ID in the high bits.
_COUNTER_BITS = 33
_STEPS_PER_BATCH = 16


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length tiers and the shape of a training step.

    In each step, each of the `replicas` data-parallel replicas receives sequences of one tier
    totalling `replica_tokens`. A task packs about `pool_tokens` tokens at a time.
    """

    tiers: Sequence[int] = (256, 512, 1024)
    replicas: int = 8
    replica_tokens: int = 4096
    pool_tokens: int = 1 << 22

    def __post_init__(self) -> None:
        if not self.tiers or min(*self.tiers, self.replicas, self.replica_tokens) < 1:
            raise ValueError("tiers, replicas and replica_tokens must be positive")
        if any(self.replica_tokens % tier for tier in self.tiers):
            raise ValueError("every tier must divide replica_tokens")

    def tier_of(self, length: int) -> int:
        """Return the shortest tier that fits `length` tokens."""
        return min(tier for tier in self.tiers if tier >= length)


class Piece(NamedTuple):
    """A contiguous span of one document's token IDs."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview

    def cut(self, length: int) -> tuple[Self, Self]:
        """Split the piece into its first `length` tokens and the remainder."""
        doc_id, start, doc_tokens, ids = self
        remainder = Piece(doc_id, start + length, doc_tokens, ids[length:])
        return Piece(doc_id, start, doc_tokens, ids[:length]), remainder


class PackedSequence(NamedTuple):
    """A training sequence. Attention is per piece, so `cost` sums the squared piece lengths."""

    tier: int
    cost: int
    ids: bytes
    pieces: list[tuple]

    @classmethod
    def of(cls, tier: int, pieces: list[Piece]) -> Self:
        """Concatenate `pieces` into a sequence."""
        piece_metadata, offset, cost = [], 0, 0
        for doc_id, start, doc_tokens, ids in pieces:
            piece_metadata.append((doc_id, start, len(ids), doc_tokens, offset))
            offset += len(ids)
            cost += len(ids) ** 2
        return cls(tier, cost, b"".join(piece.ids for piece in pieces), piece_metadata)


class _PendingPieces:
    """Pieces not yet packed, indexed by length. `lengths` holds the sorted distinct lengths."""

    def __init__(self) -> None:
        self.lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = defaultdict(list)

    def add(self, piece: Piece) -> None:
        bucket = self._pieces[len(piece.ids)]
        if not bucket:
            insort(self.lengths, len(piece.ids))
        bucket.append(piece)

    def take(self, capacity: int) -> Piece:
        """Pop the longest piece that fits `capacity`. If none fits, split the shortest to fit."""
        index = max(bisect_right(self.lengths, capacity) - 1, 0)
        bucket = self._pieces[self.lengths[index]]
        piece = bucket.pop()
        if not bucket:
            del self.lengths[index]
        if len(piece.ids) > capacity:
            piece, remainder = piece.cut(capacity)
            self.add(remainder)
        return piece


def pack_pool(
    documents: Iterable[Piece], config: PackingConfig
) -> Iterator[PackedSequence]:
    """Pack documents tier by tier, starting with the longest tier.

    Each document fills as many windows of the longest tier as it can, and its remainder belongs to
    the shortest tier that fits it. The longest pending piece starts a sequence of its tier. The
    remaining capacity is filled from the shorter tiers, using whole pieces as long as any fits.
    """
    max_tier = max(config.tiers)
    pending = _PendingPieces()
    for piece in documents:
        while len(piece.ids) > max_tier:
            window, piece = piece.cut(max_tier)
            yield PackedSequence.of(max_tier, [window])
        pending.add(piece)
    while pending.lengths:
        capacity = tier = config.tier_of(pending.lengths[-1])
        pieces = []
        while capacity and pending.lengths:
            pieces.append(pending.take(capacity))
            capacity -= len(pieces[-1].ids)
        yield PackedSequence.of(tier, pieces)


def build_balanced_steps(
    pools: Iterable[Iterable[PackedSequence]], config: PackingConfig
) -> Iterator[list[tuple[int, PackedSequence]]]:
    """Group sequences into load-balanced steps, each a list of (replica, sequence) pairs.

    A step holds sequences of one tier and similar cost, assigned to replicas in snake order.
    Leftover sequences carry over to the next pool, so only each tier's last step can be partial.
    """
    snake_order = [*range(config.replicas), *reversed(range(config.replicas))]

    def assign_replicas(
        sequences: Sequence[PackedSequence],
    ) -> list[tuple[int, PackedSequence]]:
        return [
            (snake_order[i % len(snake_order)], packed)
            for i, packed in enumerate(sequences)
        ]

    pending_by_tier: dict[int, list[PackedSequence]] = {
        tier: [] for tier in config.tiers
    }
    for pool in pools:
        for packed in pool:
            pending_by_tier[packed.tier].append(packed)
        for tier, sequences in pending_by_tier.items():
            step_size = config.replicas * config.replica_tokens // tier
            sequences.sort(key=lambda packed: -packed.cost)
            n_ready = len(sequences) - len(sequences) % step_size
            yield from map(assign_replicas, batched(sequences[:n_ready], step_size))
            del sequences[:n_ready]
    yield from map(assign_replicas, filter(None, pending_by_tier.values()))


def _iter_document_pools(
    batches: Batches, encoder: TextEncoder, end_id: int, pool_tokens: int
) -> Iterator[list[Piece]]:
    pool, n_tokens = [], 0
    for batch in sliced(batches):
        offsets, ids = encoder.encode(batch["text"], end_id)
        ids_view = memoryview(ids)
        bounds = offsets.tolist()
        for doc_id, start, end in zip(batch["doc_id"].to_pylist(), bounds, bounds[1:]):
            pool.append(Piece(doc_id, 0, end - start, ids_view[start:end]))
            n_tokens += end - start
            if n_tokens >= pool_tokens:
                yield pool
                pool, n_tokens = [], 0
    yield pool


def pack_documents(
    docs_df: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    config: PackingConfig = PackingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    `end_id` is appended to each document, and every token appears in exactly one sequence.

    The columns are `sequence_id`, `tier` (the length to pad to), `step_id`, `replica`, `n_tokens`,
    `ids` (binary, four little-endian bytes per token) and `pieces`. Sequence and step IDs are
    unique but not consecutive, and depend on the input partitioning.

    A null or empty text yields only `end_id`, and long texts are split. Rows with a null or
    duplicate ID are packed like any other. Among pieces of equal length, the later one is placed
    first. Empty input produces no sequences. Other columns are ignored.
    """

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        first_batch = next((batch for batch in batches if len(batch)), None)
        if first_batch is None:
            return
        base_id = first_batch["task"][0].as_py() << _COUNTER_BITS
        pools = _iter_document_pools(
            chain([first_batch], batches), encoder, end_id, config.pool_tokens
        )
        steps = build_balanced_steps(
            (pack_pool(pool, config) for pool in pools), config
        )
        sequence_ids = count(base_id)
        for step_batch in batched(enumerate(steps, base_id), _STEPS_PER_BATCH):
            step_ids, replicas, sequences = zip(
                *(
                    (step_id, *assignment)
                    for step_id, step in step_batch
                    for assignment in step
                )
            )
            yield {
                "sequence_id": [next(sequence_ids) for _ in sequences],
                "tier": [packed.tier for packed in sequences],
                "step_id": step_ids,
                "replica": replicas,
                "n_tokens": [
                    len(packed.ids) // ID_TYPE.itemsize for packed in sequences
                ],
                "ids": [packed.ids for packed in sequences],
                "pieces": [packed.pieces for packed in sequences],
            }

    texts_df = select_texts(docs_df, id_column, text_column).withColumn(
        "task", spark_partition_id()
    )
    return map_batches(texts_df, pack_partition, _SEQUENCE_SCHEMA)


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode the output of `pack_documents` into one row per piece, each with its own `ids`.

    `start` is the piece's token offset in its document, and `offset` is its offset in the sequence.
    """

    def with_ids(piece: Column) -> Column:
        byte_offset, n_bytes = (
            piece[name].cast("int") * ID_TYPE.itemsize for name in ("offset", "length")
        )
        return piece.withField("ids", substring("ids", byte_offset + 1, n_bytes))

    pieces = inline(transform("pieces", with_ids))
    return sequences_df.select(pieces, "sequence_id", "tier", "step_id", "replica")
