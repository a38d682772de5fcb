"""Block documents by prefix filtering, so that any two similar ones share at least one block.

Shingles are ordered globally, rarest first. Similar documents share most of their shingles, so
their first common shingle falls in the prefix of both (Bayardo et al., "Scaling Up All Pairs
Similarity Search", 2007). A block is the set of documents with a given shingle in their prefix.
Shingles unique to one document form no block, boilerplate sorts last, and shingles that occur in
exactly the same documents share one block. As a result, most documents are in no block at all.

Every shingle of every document is counted. That is one entry per word of the corpus, so entries
are shuffled in packed binary columns, at about five bytes each, rather than as individual rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode

from feedloom.llm.arrays import (
    binary_array,
    get_buffers,
    list_array,
    find_segment_offsets,
    mix64,
)
from feedloom.llm.batches import SLICE_BYTES, Batches, Columns, map_batches, sliced
from feedloom.llm.words import build_shingle_sets

_PACKED_SCHEMA = "bucket int, doc_steps binary, run_lengths binary, values binary"
# A block key holds a hash in these low bits and a log-scale frequency bin in the high bits.
_HASH_BITS = np.uint64(56)
_MAX_HOT_SHINGLES = 1 << 20
# A hot shingle is encoded as its index in the hot list. All other shingle codes have this bit set.
_NON_HOT_FLAG = np.uint32(1 << 31)
_HOT_SHINGLE_SAMPLE_HITS = 32


@dataclass(frozen=True)
class CountingConfig:
    """Number of entries counted per task, which also determines the hot shingle threshold."""

    task_entries: int = 1_500_000

    @property
    def stride(self) -> int:
        """Inverse sampling rate: about one in `stride` entries is sampled to find hot shingles."""
        return max(self.task_entries // 64 // _HOT_SHINGLE_SAMPLE_HITS, 1)

    def sightings(
        self, doc_ids: np.ndarray, offsets: np.ndarray, hashes: np.ndarray
    ) -> pa.Array:
        """Return a deterministic sample of shingle hashes, as one list per document."""
        entry_hashes = mix64(hashes + mix64(doc_ids).repeat(np.diff(offsets)))
        sampled = np.flatnonzero(entry_hashes <= np.iinfo(np.uint64).max // self.stride)
        return list_array(
            np.searchsorted(sampled, offsets), hashes[sampled].view(np.int64)
        )


def _assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    buckets = (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    return buckets.astype(np.min_scalar_type(n_buckets))


def _pack_entries(
    buckets: np.ndarray, doc_ids: np.ndarray, values: np.ndarray
) -> Columns:
    """Pack entries into one row per bucket, with document IDs run-length and delta encoded."""
    order = np.argsort(buckets, kind="stable")
    buckets, doc_ids = buckets[order], doc_ids[order]
    run_offsets = find_segment_offsets(buckets, doc_ids)
    buckets = buckets[run_offsets[:-1]]
    doc_ids = doc_ids[run_offsets[:-1]]
    row_offsets = find_segment_offsets(buckets)
    deltas = np.diff(doc_ids, prepend=0)
    deltas[row_offsets[:-1]] = doc_ids[row_offsets[:-1]]
    return {
        "bucket": buckets[row_offsets[:-1]],
        "doc_steps": binary_array(row_offsets, deltas),
        "run_lengths": binary_array(row_offsets, np.diff(run_offsets).astype(np.int32)),
        "values": binary_array(run_offsets[row_offsets], values[order]),
    }


def _unpack_entries(batches: Batches, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode a partition's packed rows into the document ID and value of each entry."""
    doc_ids = [np.empty(0, np.int64)]
    values = [np.empty(0, dtype)]
    for batch in batches:
        row_offsets, deltas = get_buffers(batch["doc_steps"], np.int64)
        run_doc_ids = np.cumsum(deltas)
        run_doc_ids -= (run_doc_ids - deltas)[row_offsets[:-1]].repeat(
            np.diff(row_offsets)
        )
        doc_ids.append(
            run_doc_ids.repeat(get_buffers(batch["run_lengths"], np.int32)[1])
        )
        values.append(get_buffers(batch["values"], dtype)[1])
    return np.concatenate(doc_ids), np.concatenate(values)


def _block_keys(frequencies: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Build keys that sort shingles from rare to frequent.

    The key of a shared shingle is larger than any document's shingle count.
    """
    frequency_bins = np.ceil(4 * np.log2(frequencies)).astype(np.uint64)
    return frequency_bins << _HASH_BITS | hashes >> (np.uint64(64) - _HASH_BITS)


def _filter_shared_entries(
    doc_ids: np.ndarray, codes: np.ndarray, hot_block_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document IDs and block keys of hot or repeated shingles, sorted by document."""
    order = np.argsort(codes)
    doc_ids, codes = doc_ids[order], codes[order]
    offsets = find_segment_offsets(codes)
    frequencies = np.diff(offsets)
    codes = codes[offsets[:-1]]
    keys = _block_keys(frequencies, np.add.reduceat(mix64(doc_ids), offsets[:-1]))
    is_hot = codes < _NON_HOT_FLAG
    keys[is_hot] = hot_block_keys[codes[is_hot]]
    is_shared = is_hot | (frequencies > 1)
    doc_ids = doc_ids[is_shared.repeat(frequencies)]
    keys = keys[is_shared].repeat(frequencies[is_shared])
    order = np.lexsort((keys, doc_ids))
    return doc_ids[order], keys[order]


def _select_prefix_blocks(
    doc_ids: np.ndarray, keys: np.ndarray, threshold_percent: int
) -> Columns:
    """Select each document's prefix blocks, given its shingle count and shared shingle keys."""
    order = np.lexsort((keys, doc_ids))
    doc_ids = doc_ids[order]
    keys = keys[order].view(np.int64)
    doc_offsets = find_segment_offsets(doc_ids)
    run_starts = find_segment_offsets(doc_ids, keys)[:-1]
    doc_indices = np.searchsorted(doc_offsets, run_starts, "right") - 1
    n_shingles = keys[doc_offsets[doc_indices]]
    n_remaining = doc_offsets[doc_indices + 1] - run_starts
    in_prefix = (run_starts > doc_offsets[doc_indices]) & (
        100 * n_remaining >= threshold_percent * n_shingles
    )
    return {
        "block": keys[run_starts[in_prefix]],
        "doc_id": doc_ids[run_starts[in_prefix]],
        "shareable": np.minimum(n_remaining, n_shingles)[in_prefix],
    }


def build_prefix_blocks(
    texts_df: DataFrame,
    profiles_df: DataFrame,
    n_entries: int,
    shingle_words: int,
    threshold_percent: int,
    config: CountingConfig,
) -> DataFrame:
    """Assign documents to prefix blocks, returning one row per `block` and `doc_id`.

    `shareable` is the number of shingles the document can share from that block onward.

    `profiles_df` holds each document's `n_shingles`, which sum to `n_entries`, and its sampled
    shingles in `sightings`. The sample only estimates the frequency of hot shingles, whose entries
    are then partitioned by document to avoid skew. Prefix filtering is correct for any global
    order, so using estimates loses no pairs.
    """
    sample_counts_df = (
        profiles_df.select(explode("sightings").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    frequent_df = sample_counts_df.where(col("count") >= _HOT_SHINGLE_SAMPLE_HITS)
    hot_table = (
        frequent_df.orderBy(desc("count"), "shingle").limit(_MAX_HOT_SHINGLES).toArrow()
    )
    hot_shingles = pd.Index(hot_table["shingle"].to_numpy().view(np.uint64))
    hot_block_keys = _block_keys(
        hot_table["count"].to_numpy() * config.stride, hot_shingles.to_numpy()
    )
    n_buckets = max(math.ceil(n_entries / config.task_entries), 1)

    def bucket_by_shingle(batches: Batches) -> Iterator[Columns]:
        for batch in sliced(batches, 2 * SLICE_BYTES):
            offsets, hashes = build_shingle_sets(batch["text"], shingle_words)
            doc_ids = batch["doc_id"].to_numpy().repeat(np.diff(offsets))
            codes = hashes.astype(np.uint32) | _NON_HOT_FLAG
            hot_codes = hot_shingles.get_indexer(hashes)
            hot_indices = np.flatnonzero(hot_codes >= 0)
            codes[hot_indices], hashes[hot_indices] = hot_codes[hot_indices], mix64(
                doc_ids[hot_indices]
            )
            yield _pack_entries(_assign_buckets(hashes, n_buckets), doc_ids, codes)

    def bucket_by_document(doc_ids: np.ndarray, values: np.ndarray) -> Columns:
        return _pack_entries(
            _assign_buckets(mix64(doc_ids), n_buckets), doc_ids, values
        )

    def pack_shared_entries(batches: Batches) -> Iterator[Columns]:
        yield bucket_by_document(
            *_filter_shared_entries(
                *_unpack_entries(batches, np.uint32), hot_block_keys
            )
        )

    def pack_doc_sizes(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield bucket_by_document(
                batch["doc_id"].to_numpy(), batch["n_shingles"].to_numpy()
            )

    def select_blocks(batches: Batches) -> Iterator[Columns]:
        yield _select_prefix_blocks(
            *_unpack_entries(batches, np.uint64), threshold_percent
        )

    def repartition_by_bucket(packed_df: DataFrame) -> DataFrame:
        return packed_df.repartitionById(n_buckets, "bucket")

    shared_df = map_batches(
        repartition_by_bucket(map_batches(texts_df, bucket_by_shingle, _PACKED_SCHEMA)),
        pack_shared_entries,
        _PACKED_SCHEMA,
    )
    doc_sizes_df = map_batches(
        profiles_df.select("doc_id", "n_shingles"), pack_doc_sizes, _PACKED_SCHEMA
    )
    schema = "block long, doc_id long, shareable long"
    return map_batches(
        repartition_by_bucket(shared_df.union(doc_sizes_df)), select_blocks, schema
    )
