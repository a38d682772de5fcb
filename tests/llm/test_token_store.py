"""Tests that token ids match the tokenizers library and round-trip through plane files."""

import json
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from feedloom.llm.corpus import tokenizer_file
from feedloom.llm.jobs import run_token_store_round_trip
from feedloom.llm.memo import PieceCache
from feedloom.llm.plane_file import PlaneLayout, PlaneReader, PlaneWriter
from feedloom.llm.token_store import read_token_store, write_token_store
from feedloom.llm.tokenizing import TextEncoder
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    as_bytes,
    generate_fuzz_texts,
    reference_token_ids,
)

WORD_BPE_FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder.from_file(tokenizer_file(WORD_BPE_FILE))


def make_plane_file(ids: np.ndarray, layout: PlaneLayout) -> bytes:
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, layout, level=3)
    for doc_id, part in enumerate(np.array_split(ids, 3)):
        writer.append(pa.array([doc_id]), np.array([0, len(part)]), part)
    writer.finish()
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("file", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(file):
    texts = generate_fuzz_texts(5000)
    encoder = TextEncoder.from_file(tokenizer_file(file))
    offsets, ids = encoder.encode(pa.array(texts), end_id=7)
    assert encoder.word_by_word
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(file, texts, 7)


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    with open(tokenizer_file("byte_bpe_50k.json")) as file:
        config = json.load(file)
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    _, ids = TextEncoder.from_file(str(path)).encode(
        pa.array(["one, two\nthree"]), end_id=0
    )
    assert [ids.tolist()] == reference_token_ids(str(path), ["one, two\nthree"], 0)


def test_full_cache_computes_misses_and_retains_oldest_entries():
    misses = []
    cache = PieceCache(
        lambda pieces: misses.extend(pieces) or [p * 2 for p in pieces], capacity=3
    )
    pieces = [b"a", b"b", b"a", b"", b"c", b"d"]
    for _ in range(2):
        assert cache.lookup(pa.array(pieces)).to_pylist() == [
            piece * 2 for piece in pieces
        ]
    assert Counter(misses) == {b"a": 1, b"b": 1, b"": 2, b"c": 2, b"d": 2}


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_bytes", [1, 3, 4])
def test_plane_file_supports_arbitrary_range_reads(id_bytes, plane_bits):
    ids = np.random.default_rng(0).integers(256**id_bytes, size=1003).astype("<u4")
    reader = PlaneReader(
        pa.BufferReader(make_plane_file(ids, PlaneLayout(100, id_bytes, plane_bits)))
    )
    for start, end in [
        (0, 1003),
        (0, 0),
        (99, 101),
        (100, 200),
        (250, 777),
        (1003, 1003),
    ]:
        assert reader.read(start, end).tolist() == ids[start:end].tolist()


def test_byte_planes_compress_better_than_interleaved_bytes():
    ids = np.minimum(np.random.default_rng(0).geometric(0.003, 100_000), 65535).astype(
        "<u4"
    )
    interleaved = zstandard.compress(ids.astype("<u2").tobytes(), 3)
    assert len(make_plane_file(ids, PlaneLayout(1 << 17, 2, 8))) < 0.95 * len(
        interleaved
    )


def test_rejects_out_of_range_ids_and_corrupt_files():
    ids = np.arange(300, dtype="<u4")
    with pytest.raises(ValueError, match="does not fit"):
        make_plane_file(ids, PlaneLayout(100, 1, 8))
    # Deliberately corrupt a valid file, first by truncating it and then by flipping a bit.
    content = bytearray(make_plane_file(ids, PlaneLayout(100, 2, 8)))
    with pytest.raises(ValueError, match="not a complete file"):
        PlaneReader(pa.BufferReader(bytes(content[:-1])))
    content[40] ^= 1
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(pa.BufferReader(bytes(content))).read(0, 10)


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, docs_of, encoder, tmp_path, like_a_cluster
):
    store_dir = str(tmp_path / "a store")
    manifest = write_token_store(
        docs_of(EDGE_CASE_ROWS), store_dir, encoder, 1, plane_bits=1, chunk_ids=999
    )
    rows = read_token_store(spark, store_dir).orderBy("start").collect()
    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    expected = zip(doc_ids, map(as_bytes, reference_token_ids(WORD_BPE_FILE, texts, 1)))
    assert Counter((row.doc_id, bytes(row.ids)) for row in rows) == Counter(expected)
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(n for n in doc_ids if n is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert manifest.count() > 1
    with pytest.raises(FileExistsError):
        write_token_store(docs_of([]), store_dir, encoder, 1)


def test_rolls_over_to_new_file_at_size_limit(
    spark, docs_of, encoder, tmp_path, spark_settings
):
    spark_settings({"spark.sql.shuffle.partitions": "1"})
    docs = docs_of((n, "the cat " * 200_000) for n in range(3))
    assert (
        write_token_store(docs, str(tmp_path), encoder, 1, file_ids=1000).count() == 3
    )
    starts = read_token_store(spark, str(tmp_path)).select("doc_id", "start").collect()
    assert sorted(starts) == [(0, 0), (1, 400_001), (2, 800_002)]


def test_empty_input_produces_empty_store(spark, docs_of, encoder, tmp_path):
    assert write_token_store(docs_of([]), str(tmp_path), encoder, 1).count() == 0
    assert read_token_store(spark, str(tmp_path)).count() == 0


def test_corpus_round_trip_matches_reference_tokenizer(spark, sample_dir, sample_texts):
    doc_ids = sorted(sample_texts)
    expected = []
    start = 0
    for doc_id, ids in zip(
        doc_ids, reference_token_ids(WORD_BPE_FILE, map(sample_texts.get, doc_ids), 1)
    ):
        expected.append((doc_id, start, len(ids), zlib.crc32(as_bytes(ids))))
        start += len(ids)
    assert sorted(run_token_store_round_trip(spark, sample_dir).collect()) == expected
