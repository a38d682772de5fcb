"""Count each document's matches in the Jaccard similarity join.

`cluster_by_jaccard` finds only enough edges to connect each cluster. All other edges lie within a
cluster, so each cluster is split into slices, and every pair of slices forms one tile. Within a
tile, an R-tree finds the candidate pairs, which are verified and counted locally. Pairs are never
shuffled, but a cluster with s slices replicates each of its distinct texts to s tiles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, expr, greatest, least, pmod, xxhash64

from feedloom.llm.arrays import (
    binary_array,
    get_buffers,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
    find_segment_offsets,
)
from feedloom.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    sliced,
    select_texts,
)
from feedloom.llm.count_tree import (
    MIXED,
    BoundingBoxes,
    candidate_pairs,
    build_count_vectors,
    decode_count_vectors,
    meets_jaccard_threshold,
)
from feedloom.llm.jaccard_join import SimilarityConfig, TaskSizes, cluster_by_jaccard
from feedloom.llm.words import build_shingle_sets
from feedloom.operators.dedupe import first_per_key
from feedloom.operators.joins import broadcast_if_small, join_null_safe
from feedloom.session import Workspace, write_scratch


class _DeltaEncodedSets:
    """Sets stored as deltas from the majority set. The deltas are small for near duplicates."""

    def __init__(self, offsets: np.ndarray, hashes: np.ndarray) -> None:
        _, codes, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        sets = np.split(codes, offsets[1:-1])
        majority = np.flatnonzero(2 * counts > len(sets))
        self._own = [
            np.setxor1d(set_codes, majority, assume_unique=True) for set_codes in sets
        ]
        self._sizes = np.fromiter(map(len, self._own), np.int64)
        self._starts, self._codes = lengths_to_offsets(self._sizes), np.concatenate(
            self._own
        )
        self._marks = np.zeros(len(counts), np.int32)

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the size of the symmetric difference for each pair of sets."""
        order = np.argsort(a)
        overlap = np.empty(len(a), np.int64)
        for pairs in np.split(order, find_segment_offsets(a[order])[:-1])[1:]:
            left_delta = self._own[a[pairs[0]]]
            sizes = self._sizes[b[pairs]]
            right_deltas = self._codes[concat_ranges(self._starts[b[pairs]], sizes)]
            self._marks[left_delta] = 1
            overlap[pairs] = reduce_segments(
                np.add, self._marks[right_deltas], lengths_to_offsets(sizes), 0
            )
            self._marks[left_delta] = 0
        return self._sizes[a] + self._sizes[b] - 2 * overlap


def _count_links_in_tile(tile: pa.Table, percent: int) -> Columns:
    """Count each representative's matches in a tile, weighting each match by its `copies`."""
    offsets, hashes = get_buffers(tile["shingles"].combine_chunks(), np.uint64)
    sizes = np.diff(offsets)
    copy_counts = tile["copies"].to_numpy()
    boxes = BoundingBoxes(
        corner=decode_count_vectors(build_count_vectors(offsets, hashes)),
        least_size=sizes,
        shareable=sizes,
        first_tile=np.zeros_like(sizes),
        last_tile=np.zeros_like(sizes),
        side=tile["side"].to_numpy(),
        component=np.arange(len(tile)),
    )
    differences = _DeltaEncodedSets(offsets, hashes)
    link_counts = np.zeros_like(sizes)
    for a, b, _ in candidate_pairs(boxes, percent):
        size_sums = sizes[a] + sizes[b]
        match_mask = meets_jaccard_threshold(
            (size_sums - differences.between(a, b)) // 2, size_sums, percent
        )
        np.add.at(link_counts, a[match_mask], copy_counts[b[match_mask]])
        np.add.at(link_counts, b[match_mask], copy_counts[a[match_mask]])
    return {
        "representative": tile["doc_id"].filter(link_counts > 0),
        "others": link_counts[link_counts > 0],
    }


def _with_cluster_slice_counts(
    representatives: DataFrame, task_sizes: TaskSizes
) -> DataFrame:
    """Return representatives that share a cluster, with the number of `slices` it needs."""
    count = F.count("*")
    by_rows = ceil(count / task_sizes.slice_rows)
    by_shingles = ceil(F.sum("n_shingles") / task_sizes.counting.task_entries)
    n_slices = least(greatest(by_rows, by_shingles), count).alias("slices")
    clusters = representatives.groupBy("component_id").agg(
        count.alias("members"), n_slices
    )
    multi_member_clusters = clusters.where("members > 1")
    members = join_null_safe(
        representatives, multi_member_clusters, ["component_id"], "inner"
    )
    return members.selectExpr(
        "representative AS doc_id", "component_id", "copies", "slices"
    )


def _tiles(texts: DataFrame, members: DataFrame, shingle_words: int) -> DataFrame:
    """Add hashed `shingles` to each member and replicate it once per slice of its cluster."""

    def with_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in sliced(batches):
            shingles = binary_array(*build_shingle_sets(batch["text"], shingle_words))
            yield dict(zip(batch.schema.names, batch)) | {"shingles": shingles}

    deduplicated = first_per_key(
        texts.join(members, "doc_id"), ["doc_id"], [xxhash64("text")]
    )
    return (
        map_batches(
            deduplicated,
            with_shingles,
            f"{members.schema.toNullable().toDDL()}, shingles binary",
        )
        .withColumn("own", pmod(xxhash64("doc_id"), "slices"))
        .withColumn("met", expr("explode(sequence(0L, slices - 1))"))
        .withColumns({"low": least("own", "met"), "high": greatest("own", "met")})
        .withColumn("side", expr(f"if(own = met, {MIXED}, int(own < met))"))
    )


def jaccard_link_counts(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    task_sizes: TaskSizes = TaskSizes(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the `cluster_by_jaccard` result with `n_links`, each id's number of direct matches.

    Exact duplicates all match each other, and each counts towards its neighbours' totals. Full
    texts are compared using 64-bit shingle hashes, and the `percent` threshold is inclusive.

    Null or blank texts match nothing. Rows with a null id are dropped, and rows that share an id
    count as one document. Empty input gives an empty result, and other columns are ignored.
    """
    clusters = cluster_by_jaccard(
        docs, similarity, task_sizes, id_column=id_column, text_column=text_column
    )
    duplicate_groups = clusters.groupBy("representative", "component_id", "n_shingles")
    with Workspace(docs.sparkSession, "jaccard-links") as workspace:
        representatives, _ = workspace.store(
            duplicate_groups.agg(F.count("*").alias("copies"))
        )
        members = broadcast_if_small(
            *workspace.store(_with_cluster_slice_counts(representatives, task_sizes))
        )
        tile_link_counts = map_groups(
            _tiles(
                select_texts(docs, id_column, text_column),
                members,
                similarity.shingle_words,
            ),
            ["component_id", "low", "high"],
            lambda tile: _count_links_in_tile(tile, similarity.percent),
            "representative long, others long",
        )
        duplicate_counts = representatives.selectExpr("representative", "copies - 1")
        grouped_counts = tile_link_counts.union(duplicate_counts).groupBy(
            "representative"
        )
        link_counts = grouped_counts.agg(F.sum("others").alias("n_links"))
        return write_scratch(
            join_null_safe(clusters, link_counts, ["representative"], "inner")
        )[0]
