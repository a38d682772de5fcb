"""Write pages to WARC archives, and read archives of any size in parallel byte ranges."""

import base64
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import chain
from urllib.parse import quote, unquote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    sha2,
    unhex,
)

from feedloom.files import create_file, prepare_output_folder, open_file
from feedloom.llm.batches import Batches, Columns, map_batches, sliced, sanitize_text
from feedloom.llm.warc_records import (
    WarcReader,
    WarcRecord,
    compress_record,
    split_headers,
    build_message,
)
from feedloom.operators.joins import broadcast_if_small
from feedloom.session import Workspace, get_shuffle_partitions

MANIFEST = "_manifest"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_RECORD_ID_PATTERN = re.compile(r"<urn:page:(-?\d+):\w+>")
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_BATCH_BYTES = 1 << 22
_RECORD_COLUMNS = {
    "path": "string",
    "offset": "long",
    "length": "long",
    "record_type": "string",
    "page_id": "long",
    "refers_to": "long",
    "url": "string",
    "payload_bytes": "long",
    "payload_digest": "string",
    "headers": "map<string,string>",
    "payload": "binary",
}


def _record_id(page_id: int | None, digest: bytes) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}:{digest.hex()}>"


def _build_page_member(page: dict, captured_at: str, compression_level: int) -> bytes:
    payload = page["text"]
    original_id = page["original"]
    digest = sha1(payload).digest()
    is_revisit = original_id not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = build_message(
        "HTTP/1.1 200 OK", http_headers, b"" if is_revisit else payload
    )
    return compress_record(headers, block, compression_level)


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    revisit_from_bytes: int = 1000,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
    compression_level: int = 4,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row to .warc.gz files in the new folder `path` and return a manifest.

    Payloads of at least `revisit_from_bytes` are deduplicated: the page with the largest id gets a
    response record and the others get revisit records. The manifest (`file`, `n_records`,
    `n_bytes`) is also saved as `_manifest` once all files are complete.

    Null HTML becomes an empty payload, and payloads are never truncated. A null or empty URL
    becomes about:blank. A null id ranks below any other id. Duplicate rows each get a record.
    Empty input produces no archive, and other columns are ignored.
    """
    spark = pages.sparkSession
    output_dir = prepare_output_folder(spark, path)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        rows = chain.from_iterable(batch.to_pylist() for batch in sliced(batches))
        for file_index, first_row in enumerate(rows):
            file_name = (
                f"part-{TaskContext.get().partitionId():08}-{file_index:06}.warc.gz"
            )
            n_records = n_bytes = 0
            with create_file(f"{output_dir}/{file_name}") as stream:
                for page in chain([first_row], rows):
                    n_bytes += stream.write(
                        _build_page_member(page, warc_date, compression_level)
                    )
                    n_records += 1
                    if n_bytes >= file_bytes:
                        break
            yield {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}

    payloads = pages.select(
        col(id_column).cast("long").alias("page_id"),
        sanitize_text(url_column).alias("url"),
        sanitize_text(html_column).cast("binary").alias("text"),
    ).withColumn("content", unhex(sha2("text", 256)))
    duplicates = (
        payloads.where(length("text") >= revisit_from_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    with Workspace(spark, "warc") as workspace:
        original_ids = broadcast_if_small(*workspace.store(duplicates.drop("copies")))
        joined = payloads.join(original_ids, "content", "left").drop("content")
        manifest = map_batches(
            joined, write_partition, "file string, n_records long, n_bytes long"
        )
        manifest.write.parquet(f"{output_dir}/{MANIFEST}")
    return spark.read.parquet(f"{output_dir}/{MANIFEST}/*.parquet")


def _parse_page_id(record_id: str | None) -> int | None:
    match = _PAGE_RECORD_ID_PATTERN.fullmatch(record_id or "")
    return int(match[1]) if match else None


def _parse_declared_digest(header_value: str) -> str | None:
    if match := re.fullmatch(
        r"sha1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", header_value.lower()
    ):
        return match[2] or base64.b32decode(match[1], casefold=True).hex()
    return None


def _record_to_row(record: WarcRecord | range) -> dict:
    if isinstance(record, range):
        return {"offset": record.start, "length": len(record), "record_type": "damaged"}
    headers = record.headers
    http_headers = {}
    payload = record.block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = split_headers(record.block)
    row = {
        "offset": record.offset,
        "length": record.end - record.offset,
        "record_type": headers.get("warc-type"),
        "page_id": _parse_page_id(headers.get("warc-record-id")),
        "refers_to": _parse_page_id(headers.get("warc-refers-to")),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
    }
    if row["record_type"] != "revisit":
        digest = sha1(payload).hexdigest()
        return row | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
    length_match = re.fullmatch("[0-9]{1,18}", http_headers.get("content-length", ""))
    return row | {
        "payload_bytes": int(length_match[0]) if length_match else None,
        "payload_digest": _parse_declared_digest(
            headers.get("warc-payload-digest", "")
        ),
    }


def _read_ranges(batches: Batches) -> Iterator[Columns]:
    def rows_to_columns(rows: list[dict]) -> Columns:
        return {name: [row.get(name) for row in rows] for name in _RECORD_COLUMNS}

    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = unquote(split["uri"])
        with open_file(path) as file:
            for record in WarcReader(file).records(split["start"], split["end"]):
                rows.append(_record_to_row(record) | {"path": path})
                buffered_bytes += rows[-1]["length"] + len(rows[-1].get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield rows_to_columns(rows)
                    rows, buffered_bytes = [], 0
    yield rows_to_columns(rows)


def read_warc(spark: SparkSession, path: str, split_bytes: int = 1 << 22) -> DataFrame:
    """Read the .warc.gz files under `path` into one row per record. No index is required.

    Files are divided into splits of `split_bytes`, and each task reads the records that start in
    its splits. The columns are `path`, `offset` and `length` of the gzip member, `record_type`,
    `url`, `headers`, `payload`, `payload_bytes` and `payload_digest` (hex SHA-1). Records from
    `write_warc` also populate `page_id` and `refers_to`.

    A revisit record has no payload but reports the original payload's size and digest. Each
    corrupt byte range becomes a row of type 'damaged'. The result is empty if there are no files.
    """
    files = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    split_starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = (
        files.where("length > 0")
        .select(
            col("_metadata.file_path").alias("uri"),
            explode(split_starts).alias("start"),
        )
        .withColumn("end", col("start") + split_bytes)
        .repartition(get_shuffle_partitions(spark))
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RECORD_COLUMNS.items()
    )
    return map_batches(splits, _read_ranges, schema)
