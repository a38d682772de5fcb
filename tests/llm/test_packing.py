"""Tests that packing preserves all token ids, minimizes padding and builds balanced steps."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np

from feedloom.llm.corpus import tokenizer_file
from feedloom.llm.jobs import run_sequence_packing
from feedloom.llm.packing import (
    PackingConfig,
    Piece,
    build_balanced_steps,
    pack_documents,
    pack_pool,
    explode_pieces,
)
from feedloom.llm.tokenizing import TextEncoder
from tests.llm.samples import EDGE_CASE_ROWS, as_bytes, reference_token_ids

BYTE_BPE_FILE = "byte_bpe_50k.json"


def make_pieces(lengths: list[int]) -> list[Piece]:
    return [
        Piece(n, 0, size, memoryview(np.zeros(size, "<u4")))
        for n, size in enumerate(lengths)
    ]


def test_long_windows_are_filled_from_shorter_tiers():
    config = PackingConfig(tiers=(4, 8, 16), replica_tokens=16)
    packed = pack_pool(make_pieces([27, 5, 10, 7, 7, 3, 3, 1]), config)
    layout = [(seq.tier, [piece[:3] for piece in seq.pieces]) for seq in packed]
    assert layout == [
        (16, [(0, 0, 16)]),
        (16, [(0, 16, 11), (1, 0, 5)]),
        (16, [(2, 0, 10), (6, 0, 3), (5, 0, 3)]),
        (8, [(4, 0, 7), (7, 0, 1)]),
        (8, [(3, 0, 7)]),
    ]


def test_splits_piece_to_fill_gap_when_none_fits():
    packed = pack_pool(
        make_pieces([13, 7]), PackingConfig(tiers=(4, 16), replica_tokens=16)
    )
    layout = [(seq.tier, [piece[:3] for piece in seq.pieces]) for seq in packed]
    assert layout == [(16, [(0, 0, 13), (1, 0, 3)]), (4, [(1, 3, 4)])]


def test_steps_have_single_tier_and_balanced_loads():
    rng, config = random.Random(0), PackingConfig()
    pools = [
        make_pieces([1 + int(rng.lognormvariate(5, 1)) for _ in range(9000)])
        for _ in range(3)
    ]
    steps = list(
        build_balanced_steps((pack_pool(pool, config) for pool in pools), config)
    )
    max_load_sum = mean_load_sum = partial_steps = 0
    for step in steps:
        (tier,) = {seq.tier for _, seq in step}
        loads = np.bincount(
            [replica for replica, _ in step], [seq.cost for _, seq in step]
        )
        max_load_sum = max_load_sum + loads.max()
        mean_load_sum = mean_load_sum + loads.mean()
        partial_steps += len(step) * tier < config.replicas * config.replica_tokens
    assert {step[0][1].tier for step in steps} == set(config.tiers)
    assert partial_steps <= len(config.tiers) and max_load_sum < 1.02 * mean_load_sum


def test_packing_preserves_all_tokens_of_edge_case_rows(docs_of):
    encoder = TextEncoder.from_file(tokenizer_file(BYTE_BPE_FILE))
    pieces = explode_pieces(
        pack_documents(
            docs_of(EDGE_CASE_ROWS), encoder, 0, PackingConfig(pool_tokens=50)
        )
    )
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, position, token_id)
        for piece in pieces.collect()
        for position, token_id in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    assert packed_tokens == Counter(
        (doc_id, len(ids), position, token_id)
        for doc_id, ids in zip(doc_ids, reference_token_ids(BYTE_BPE_FILE, texts, 0))
        for position, token_id in enumerate(ids)
    )
    assert pack_documents(docs_of([]), encoder, 0).count() == 0


def test_packs_corpus_without_gaps_or_token_loss(spark, sample_dir, sample_texts):
    ids = dict(
        zip(sample_texts, reference_token_ids(BYTE_BPE_FILE, sample_texts.values(), 0))
    )
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in run_sequence_packing(spark, sample_dir).collect():
        expected_ids = ids[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(expected_ids[piece.start :][: piece.length])
        )
        assert piece.doc_tokens == len(expected_ids)
        by_document[piece.doc_id].append((piece.start, piece.length))
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))

    def sum_contiguous_spans(spans: list[tuple[int, int]]) -> int:
        starts, lengths = zip(*sorted(spans))
        assert list(starts) == [0, *accumulate(lengths[:-1])]
        return sum(lengths)

    assert {n: sum_contiguous_spans(s) for n, s in by_document.items()} == {
        n: len(ids[n]) for n in ids
    }
    lengths = [sum_contiguous_spans(spans) for spans in by_sequence.values()]
    assert max(lengths) == 1024
    assert sum(1024 - n for n in lengths if n not in (256, 512)) < 0.002 * sum(lengths)
