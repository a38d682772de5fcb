"""Pipeline tests on a synthetic corpus with toxic text, duplicates and fake credentials."""

import random

import pyarrow as pa

import corpus_pipeline
from tests.llm.samples import (
    as_bytes,
    generate_labelled_sentences,
    reference_token_ids,
    make_dataframe,
)


def write_corpus(spark, folder, texts: list[tuple], labels: list[tuple]) -> str:
    rows = [(doc_id, text, len(text or "")) for doc_id, text in texts]
    docs = make_dataframe(
        spark, rows, doc_id=pa.int64(), text=pa.string(), n_chars=pa.int64()
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    labels_df = make_dataframe(spark, labels, doc_id=pa.int64(), toxic=pa.int32())
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_pipeline_applies_all_stages(spark, tmp_path):
    sentences = generate_labelled_sentences(400, random.Random(0))
    clean = {n: text for n, (text, toxic) in enumerate(sentences) if not toxic}
    long_text = " ".join(clean.values())
    duplicates = [
        (500, long_text),
        (501, f"{long_text} today"),
        (502, f"{long_text} stupid"),
        (503, clean[1]),
    ]
    edge_cases = [
        (504, None),
        (505, ""),
        *[(506, "the password=abc12345 was green")] * 2,
        (None, "water"),
    ]
    texts = (
        [(n, text) for n, (text, _) in enumerate(sentences)] + duplicates + edge_cases
    )
    labels = [(n, toxic) for n, (_, toxic) in enumerate(sentences)] + [(504, None)]

    packed = {}
    segments = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts, labels))
    for segment in segments.orderBy("start").collect():
        packed[segment.doc_id] = packed.get(segment.doc_id, b"") + segment.ids
    expected_texts = clean | {
        500: long_text,
        504: "",
        505: "",
        506: "the password=[SECRET] was green",
    }
    expected_texts[None] = "water"
    ids = reference_token_ids("byte_bpe_50k.json", expected_texts.values(), 0)
    assert packed == dict(zip(expected_texts, map(as_bytes, ids)))


def test_masking_preserves_schema_and_updates_length(spark, tmp_path):
    folder = write_corpus(
        spark, tmp_path, [(1, "token=abcdef0123456789"), (2, None)], []
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    masked = corpus_pipeline.mask_secrets(spark, docs, folder)
    assert masked.dtypes == docs.dtypes
    assert sorted(row[:3] for row in masked.collect()) == [
        (1, "token=[SECRET]", 14),
        (2, None, 0),
    ]


def test_empty_corpus_produces_no_segments(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
