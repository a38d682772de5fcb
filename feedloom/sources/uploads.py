"""Decode uploaded files into rows of string cells. Each file is decoded by the task that reads it.

The output uses the `sheet_rows` schema, so the sheet and export loads can consume it directly.
"""

from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, substr, url_decode

from feedloom.files import Folder
from feedloom.functions.times import to_wall_clock
from feedloom.session import ship_library
from feedloom.sources.feeds import SHEET_ROWS
from feedloom.sources.sheets import FILE_KEY, HEADER_ROW

NumberedRows = Iterator[tuple[int, list[str | None]]]

ERROR_ROW = 0
ROWS_PER_BATCH = 10_000

_BINARY_FILE_COLUMNS = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def upload_identity(spark: SparkSession, folder: str) -> list[Column]:
    """Return the relative `file_path` and upload time (`fetched_at`) for a scan of `folder`."""
    # Spark reports paths as URIs, where a plus sign is literal and must not decode to a space.
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    start = len(Folder(spark, folder).full_path()) + len("/") + 1
    return [
        substr(path, lit(start)).alias("file_path"),
        to_wall_clock("_metadata.file_modification_time").alias("fetched_at"),
    ]


def list_uploads(
    spark: SparkSession, folder: str, pattern: str, streaming: bool = False
) -> DataFrame:
    """Return the files under `folder` matching the glob `pattern`, with `length` and `content`."""
    reader = (spark.readStream if streaming else spark.read).schema(
        _BINARY_FILE_COLUMNS
    )
    files_df = reader.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files_df.select(*upload_identity(spark, folder), "length", "content")


def decode_uploads(
    files_df: DataFrame,
    parser: Callable[[bytes], NumberedRows],
    parse_errors: tuple[type[Exception], ...],
) -> DataFrame:
    """Decode each file's content with `parser`, which raises one of `parse_errors` if corrupt.

    A corrupt file does not fail the job. Its header is replaced by a row 0 whose only cell is the
    error message, so downstream loads reject the whole file instead of loading it partially.
    """

    def parse_safely(content: bytes) -> NumberedRows:
        header = []
        try:
            for row_no, cells in parser(content):
                if row_no == HEADER_ROW:
                    header = [(row_no, cells)]
                else:
                    yield row_no, cells
        except parse_errors as error:
            header = [(ERROR_ROW, [f"{type(error).__name__}: {error}"])]
        yield from header

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (file_index, *row)
                for file_index, content in enumerate(batch["content"])
                for row in parse_safely(content.as_py())
            )
            for chunk in batched(rows, ROWS_PER_BATCH):
                file_indexes, row_numbers, cells = zip(*chunk)
                yield (
                    batch.select(FILE_KEY)
                    .take(list(file_indexes))
                    .append_column("row_no", pa.array(row_numbers, pa.int32()))
                    .append_column("cells", pa.array(cells, pa.list_(pa.string())))
                )

    ship_library(files_df.sparkSession)
    return files_df.select(*FILE_KEY, "content").mapInArrow(
        decode_batches, SHEET_ROWS.ddl
    )
