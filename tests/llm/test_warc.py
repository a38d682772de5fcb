"""Tests that WARC files round-trip and that input splits never drop or duplicate records."""

import gzip
import random
from collections import Counter
from hashlib import sha1
from itertools import accumulate

import pyarrow as pa
import pytest

from feedloom.llm import jobs_sql
from feedloom.llm.jobs import run_warc_round_trip
from feedloom.llm.warc import read_warc, write_warc
from feedloom.llm.warc_records import GZIP_MAGIC, WarcReader, compress_record
from tests.comparing import assert_matches_sql
from tests.llm.samples import make_dataframe


def make_pages(spark, rows):
    return make_dataframe(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )


def member(block: bytes, level: int = 6) -> bytes:
    return compress_record({"WARC-Type": "resource"}, block, level)


def read_in_ranges(content: bytes, size: int) -> list:
    reader = WarcReader(pa.BufferReader(content))
    splits = (
        reader.records(start, start + size) for start in range(0, len(content), size)
    )
    return [getattr(item, "block", item) for split in splits for item in split]


@pytest.mark.parametrize("size", [1, 2, 7, 100, 10_000])
def test_payloads_resembling_gzip_members_are_not_parsed_as_records(size):
    blocks = [
        b"one",
        GZIP_MAGIC * 9,
        gzip.compress(b"not WARC"),
        member(b"inner") * 3,
        b"",
        b"end",
    ]
    assert (
        read_in_ranges(b"".join(member(block, level=0) for block in blocks), size)
        == blocks
    )


@pytest.mark.parametrize("size", [5000, 70_000])
def test_reads_large_nested_archive_as_single_record(size):
    rng = random.Random(0)
    random_blocks = [rng.randbytes(2000) for _ in range(150)]
    blocks = [*random_blocks, b"".join(map(member, random_blocks)), *random_blocks]
    assert (
        read_in_ranges(b"".join(member(block, level=0) for block in blocks), size)
        == blocks
    )


@pytest.mark.parametrize("size", [1, 13, 90, 10_000])
def test_reports_corrupt_ranges_once_and_reads_valid_records(size):
    # Deliberately corrupt: leading junk and truncated gzip members in the middle and at the end.
    parts = [
        b"junk",
        member(b"a"),
        member(b"lost")[:-9],
        member(b"b"),
        member(b"cut")[:30],
    ]
    ends = list(accumulate(map(len, parts)))
    expected = [
        range(0, 4),
        b"a",
        range(ends[1], ends[2]),
        b"b",
        range(ends[3], ends[4]),
    ]
    assert read_in_ranges(b"".join(parts), size) == expected


def test_edge_case_pages_round_trip(spark, tmp_path, like_a_cluster):
    large_html = "é" * 500
    small_html = "s" * 999
    random_html = random.Random(0).randbytes(200_000).hex()
    rows = [
        (1, "http://example.com/a b\r\nX: y", large_html, "revisit", 3),
        (None, "http://example.com/", large_html, "revisit", 3),
        *[(3, None, large_html, "response", None)] * 2,
        (4, "", small_html, "response", None),
        (5, "", small_html, "response", None),
        (-6, "", None, "response", None),
        (7, "", "\r\n\r\nWARC/1.1\r\n\r\n", "response", None),
        (8, "", random_html, "response", None),
    ]
    warc_dir = tmp_path / "100% archives"
    write_warc(
        make_pages(spark, [row[:3] for row in rows]), str(warc_dir), file_bytes=1000
    )
    records = read_warc(spark, str(warc_dir), split_bytes=700).collect()
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert Counter(
        tuple(record[name] for name in columns) for record in records
    ) == Counter(
        (
            page_id,
            len(body),
            sha1(body).hexdigest(),
            record_type,
            refers_to,
            None if refers_to else body,
        )
        for page_id, _, html, record_type, refers_to in rows
        for body in [(html or "").encode()]
    )
    urls = {record.page_id: record.url for record in records}
    assert (urls[1], urls[3]) == ("http://example.com/a%20b%0D%0AX:%20y", "about:blank")
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in warc_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: ") == len(rows)


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_warc(make_pages(spark, []), str(tmp_path)).count() == 0
    assert read_warc(spark, str(tmp_path)).count() == 0


def test_warc_round_trip_matches_reference_sql(spark, sample_dir):
    records = run_warc_round_trip(spark, sample_dir)
    assert assert_matches_sql(records, jobs_sql.WARC_ROUND_TRIP_SQL, sample_dir)
