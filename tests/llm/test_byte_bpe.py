"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from collections import Counter
from hashlib import sha256
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from feedloom.llm.arrays import get_buffers
from feedloom.llm.byte_bpe import BytePairEncoding, decode_documents, encode_documents
from feedloom.llm.corpus import tokenizer_file
from feedloom.llm.jobs import run_byte_bpe_round_trip
from feedloom.llm.pretokenize import piece_offsets
from tests.llm.samples import EDGE_CASE_ROWS, generate_fuzz_texts

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def load_encoding_pair(file: str) -> tuple[BytePairEncoding, tiktoken.Encoding]:
    bpe = BytePairEncoding.from_file(tokenizer_file(file))
    ranks = bpe.ranks()
    return bpe, tiktoken.Encoding(
        file, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars) for n in range(6) for chars in product("'sle1! \n", repeat=n)
    ]
    offsets, data = get_buffers(pa.array(texts))
    expected = [len(piece) for text in texts for piece in regex.findall(PATTERN, text)]
    assert np.diff(piece_offsets(offsets, data)).tolist() == expected


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken(file):
    bpe, reference = load_encoding_pair(file)
    texts = generate_fuzz_texts(5000) + [
        unit * n for unit in ("a", "ab", "=", "中") for n in range(140)
    ]
    ids, _ = bpe.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert bpe.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_edge_case_rows_round_trip_with_correct_offsets(docs_of):
    bpe, reference = load_encoding_pair("byte_bpe_50k.tiktoken")
    rows = decode_documents(
        encode_documents(docs_of(EDGE_CASE_ROWS), bpe), bpe
    ).collect()
    decoded = Counter((row.doc_id, row.decoded.decode()) for row in rows)
    assert decoded == Counter((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)
    for row in rows:
        assert row.ids == reference.encode_ordinary(row.decoded.decode())
        assert (
            row.offsets
            == [0, *accumulate(map(len, reference.decode_tokens_bytes(row.ids)))][:-1]
        )
    assert decode_documents(encode_documents(docs_of([]), bpe), bpe).count() == 0


def test_lists_with_unknown_ids_decode_to_null(spark):
    bpe, _ = load_encoding_pair("byte_bpe_50k.tiktoken")
    id_lists = [[64], None, [], [64, None], [50256], [-1], [64, 65]]
    df = spark.createDataFrame(
        [(ids, "old") for ids in id_lists], "ids array<int>, decoded string"
    )
    decoded = [row.decoded for row in decode_documents(df.coalesce(1), bpe).collect()]
    assert decoded == [b"a", None, b"", None, None, None, b"ab"]


def test_corpus_digests_match_tiktoken(spark, sample_dir, sample_texts):
    _, reference = load_encoding_pair("byte_bpe_50k.tiktoken")
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        ids = reference.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(run_byte_bpe_round_trip(spark, sample_dir).collect()) == expected
