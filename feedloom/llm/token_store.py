"""Store a corpus as one stream of token ids in document order, sharded across plane files.

Each task writes its own files. The Parquet table `_manifest` lists them with the offset of their
first token. It is written last, so a store without it is incomplete and cannot be read.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from feedloom.files import Folder, create_file, prepare_output_folder, open_file
from feedloom.llm.arrays import binary_array
from feedloom.llm.batches import (
    Batches,
    Columns,
    bounded_slices,
    map_batches,
    sliced,
    select_texts,
)
from feedloom.llm.plane_file import PlaneLayout, PlaneReader, PlaneWriter
from feedloom.llm.tokenizing import TextEncoder
from feedloom.operators.ordered import OrderedGroups
from feedloom.session import Workspace, get_shuffle_partitions

MANIFEST = "_manifest"
_IDS_PER_BATCH = 1 << 21


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    plane_bits: int = 8,
    chunk_ids: int = 1 << 17,
    file_ids: int = 1 << 28,
    level: int = 3,
) -> DataFrame:
    """Write the token ids of every text, followed by `end_id`, to the new folder `path`.

    Documents are stored by ascending id, in byte planes or, if `plane_bits` is 1, bit planes. A
    file is closed once it holds `file_ids` ids. Returns the manifest: `file`, `n_tokens`,
    `n_bytes` and `start`.

    A null or empty text is stored as just `end_id`, and a long text spans chunks. Null ids sort
    first. Rows with duplicate ids are all stored, ordered by text hash. Empty input produces a
    store with no data files. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = prepare_output_folder(spark, path)
    max_token_id = max(encoder.vocabulary_size - 1, end_id, 1)
    layout = PlaneLayout(chunk_ids, (max_token_id.bit_length() + 7) // 8, plane_bits)

    def write_files(batches: Batches) -> Iterator[Columns]:
        slices = sliced(batches)
        for file_index, first_batch in enumerate(slices):
            name = f"part-{TaskContext.get().partitionId():08}-{file_index:06}.planes"
            with create_file(f"{folder}/{name}") as stream:
                writer = PlaneWriter(stream, layout, level)
                for batch in chain([first_batch], slices):
                    writer.append(
                        batch["doc_id"], *encoder.encode(batch["text"], end_id)
                    )
                    if writer.n_tokens >= file_ids:
                        break
                writer.finish()
                n_bytes = stream.tell()
            yield {"file": [name], "n_tokens": [writer.n_tokens], "n_bytes": [n_bytes]}

    sort_keys = col("doc_id"), xxhash64("text")
    texts = select_texts(docs, id_column, text_column)
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    file_stats = map_batches(
        sorted_texts, write_files, "file string, n_tokens long, n_bytes long"
    )
    with Workspace(spark, "token-store") as workspace:
        files = OrderedGroups.of(workspace.store(file_stats)[0], [], ["file"])
        manifest = files.scan(running={"end": "n_tokens"}).rows.selectExpr(
            "file", "n_tokens", "n_bytes", "end - n_tokens AS start"
        )
        manifest.hint("rebalance").write.parquet(f"{folder}/{MANIFEST}")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest: one row per `file` with `n_tokens`, `n_bytes` and token offset `start`."""
    return spark.read.parquet(f"{path}/{MANIFEST}/*.parquet")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, its global token offset `start`, `n_tokens` and `ids`.

    `ids` is binary, with four little-endian bytes per id. A corrupt file fails the job.
    """
    folder = Folder(spark, path).full_path()

    def read_files(batches: Batches) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{entry['file']}") as file:
                reader = PlaneReader(file)
                for doc_slice in bounded_slices(
                    np.diff(reader.doc_offsets), _IDS_PER_BATCH
                ):
                    offsets = reader.doc_offsets[doc_slice.start : doc_slice.stop + 1]
                    ids = reader.read(offsets[0], offsets[-1])
                    yield {
                        "doc_id": reader.doc_ids[doc_slice],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": binary_array(offsets - offsets[0], ids),
                    }

    files = read_manifest(spark, path).repartition(get_shuffle_partitions(spark))
    return map_batches(
        files, read_files, "doc_id long, start long, n_tokens long, ids binary"
    )
