"""Exact clustering of documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. `build_prefix_blocks` assigns representatives to blocks, and large blocks are split into tiles.
3. Within each tile, the R-tree in `count_tree` finds candidate pairs from their count vectors.
4. Candidates are verified on their actual words, and the edges are merged into components.

A large cluster of near duplicates has a quadratic number of edges, but a linear number connects it.
Steps 3 and 4 therefore run iteratively: the first pass takes only each document's top candidate,
and later passes compare only across components. Iteration stops once every remaining candidate has
been verified, and a block is pruned as soon as that holds for all of its documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from feedloom.llm.arrays import segment_ids, positions_in_segments, find_segment_offsets
from feedloom.llm.batches import (
    Batches,
    Columns,
    map_batches,
    sliced,
    select_texts,
    rebatch_by_group,
    sanitize_text,
)
from feedloom.llm.count_tree import (
    MIXED,
    BoundingBoxes,
    candidate_pairs,
    build_count_vectors,
    decode_count_vectors,
    meets_jaccard_threshold,
)
from feedloom.llm.memo import clear_worker_cache
from feedloom.llm.prefix_blocks import CountingConfig, build_prefix_blocks
from feedloom.llm.words import build_shingle_sets
from feedloom.operators.dedupe import first_per_key
from feedloom.operators.graph import connected_components
from feedloom.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    semi_join,
    prefilter_by_ids,
)
from feedloom.session import Workspace, write_scratch

# Factor by which the per-document candidate limit grows after each pass.
_CANDIDATE_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words, and the minimum Jaccard similarity in `percent` for a match."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"not a valid similarity: {self}")


@dataclass(frozen=True)
class TaskSizes:
    """Per-task size limits. These affect the execution plan, but never the result."""

    first_slice_rows: int = 64
    slice_rows: int = 1024
    counting: CountingConfig = CountingConfig()


def _build_document_profiles(
    texts: DataFrame, similarity: SimilarityConfig, counting: CountingConfig
) -> DataFrame:
    """Return `n_rows` per `doc_id`, with a profile of the text with the lowest `version` hash."""

    def profile_batches(batches: Batches) -> Iterator[Columns]:
        clear_worker_cache()
        for batch in sliced(batches):
            offsets, hashes = build_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            yield {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "n_shingles": np.diff(offsets),
                "digest": list(map(xxh3_128_digest, np.split(hashes, offsets[1:-1]))),
                "sightings": counting.sightings(
                    batch["doc_id"].to_numpy(), offsets, hashes
                ),
            }

    profile_schema = (
        "version long, n_shingles long, digest binary, sightings array<long>"
    )
    profiles = map_batches(texts, profile_batches, f"doc_id long, {profile_schema}")
    min_profile = F.min(struct(*profiles.columns[1:])).alias("least")
    per_id = profiles.groupBy("doc_id").agg(F.count("*").alias("n_rows"), min_profile)
    return per_id.select("doc_id", "n_rows", "least.*")


def _copies(profiles: DataFrame) -> DataFrame:
    """Map each duplicate `doc_id` to its `original`, the smallest id with the same shingle set."""
    digests = profiles.where("n_shingles > 0").select("doc_id", "digest")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    members = join_null_safe(digests, groups.where("n > 1"), ["digest"], "inner")
    return members.where("doc_id != original").select("doc_id", "original")


def _with_count_vectors(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each `doc_id` with its binary `text`, `n_shingles` and count vector `counts`."""

    def vectorize_batches(batches: Batches) -> Iterator[Columns]:
        for batch in sliced(batches):
            offsets, hashes = build_shingle_sets(batch["text"], shingle_words)
            features = {
                "n_shingles": np.diff(offsets),
                "counts": build_count_vectors(offsets, hashes),
            }
            yield {"doc_id": batch["doc_id"], "text": batch["text"]} | features

    return map_batches(
        texts,
        vectorize_batches,
        "doc_id long, text binary, n_shingles long, counts binary",
    )


def _tiles(members: DataFrame, slice_rows: int, across_slices: bool) -> DataFrame:
    """Split blocks that span multiple components into slices, and pair the slices into tiles.

    A block's largest component gets dedicated slices, which need no comparison with each other.
    """
    component_sizes = members.groupBy("block", "component").count()
    largest = F.max(struct("count", "component")).alias("main")
    blocks = component_sizes.groupBy("block").agg(
        F.sum("count").alias("total"), largest
    )
    df = join_null_safe(members, blocks.where("total > main.count"), ["block"], "inner")

    isolate_main = (col("total") > slice_rows) & (col("main.count") > 1)
    in_main = isolate_main & (col("component") == col("main.component"))
    main_rows = when(isolate_main, col("main.count")).otherwise(0)
    main_slices = ceil(main_rows / slice_rows)
    other_slices = ceil((col("total") - main_rows) / slice_rows)
    slice_hash = xxhash64("doc_id", "block")
    slice_id = when(in_main, other_slices + pmod(slice_hash, main_slices))
    df = df.withColumn("own", slice_id.otherwise(pmod(slice_hash, other_slices)))
    paired_slices = sequence(
        lit(0), other_slices + when(in_main, 0).otherwise(main_slices) - 1
    )
    return df.withColumn(
        "met", explode(paired_slices if across_slices else array("own"))
    ).select(
        xxhash64("block", least("own", "met"), greatest("own", "met")).alias("tile"),
        expr(f"if(own = met, {MIXED}, int(own < met)) AS side"),
        *members.drop("block").columns,
    )


def _top_candidates_in_tiles(
    tiles: pa.RecordBatch, percent: int, limit: int
) -> Columns:
    """Return the top `limit` candidates for each document in a batch of tiles.

    If only one document of a pair is unlinked, the pair is assigned to it. Otherwise it is
    assigned to the larger id.
    """
    doc_ids = tiles["doc_id"].to_numpy()
    sizes = tiles["n_shingles"].to_numpy()
    tile_ids = segment_ids(np.diff(find_segment_offsets(tiles["tile"].to_numpy())))
    boxes = BoundingBoxes(
        corner=decode_count_vectors(tiles["counts"].to_pylist()),
        least_size=sizes,
        shareable=tiles["shareable"].to_numpy(),
        first_tile=tile_ids,
        last_tile=tile_ids,
        side=tiles["side"].to_numpy(),
        component=np.unique(tiles["component"].to_numpy(), return_inverse=True)[1],
    )
    unlinked = ~tiles["linked"].to_numpy(zero_copy_only=False)
    priority = np.unique(doc_ids, return_inverse=True)[1] + len(doc_ids) * unlinked

    def select_top_pairs(
        a: np.ndarray, b: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        order = np.lexsort((priority[b], -scores, priority[a]))
        order = order[find_segment_offsets(priority[a[order]], priority[b[order]])[:-1]]
        order = order[
            positions_in_segments(find_segment_offsets(priority[a[order]])) < limit
        ]
        return a[order], b[order], scores[order]

    top_pairs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for a, b, overlap in candidate_pairs(boxes, percent):
        a, b = np.where(priority[a] > priority[b], [a, b], [b, a])
        top_pairs.append(select_top_pairs(a, b, overlap / (sizes[a] + sizes[b])))
    a, b, scores = select_top_pairs(*map(np.concatenate, zip(*top_pairs)))
    return {"doc_id": doc_ids[a], "partner": doc_ids[b], "promise": scores}


def _select_top_candidates(
    tiles: DataFrame, percent: int, limit: int, batch_size: int
) -> DataFrame:
    """Return the top `limit` `partner` ids per `doc_id` across all tiles, ranked by `place`."""

    def search_tiles(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, "tile", batch_size):
            yield _top_candidates_in_tiles(batch, percent, limit)

    partitioned = tiles.repartition("tile").sortWithinPartitions("tile")
    candidates = map_batches(
        partitioned, search_tiles, "doc_id long, partner long, promise double"
    )
    rank = dense_rank().over(
        Window.partitionBy("doc_id").orderBy(desc("promise"), "partner")
    )
    return candidates.withColumn("place", rank).where(col("place") <= limit).distinct()


def _verified(
    proposals: DataFrame, count: int, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter the `count` candidate pairs to true matches, comparing words rather than hashes."""

    def verify_batches(batches: Batches) -> Iterator[Columns]:
        @lru_cache(maxsize=2)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            size = min(similarity.shingle_words, len(words))
            return set(zip(*(words[offset:] for offset in range(size))))

        def is_match(text: pa.Scalar, partner_text: pa.Scalar) -> bool:
            left = get_shingles(text.as_py())
            right = get_shingles(partner_text.as_py())
            return meets_jaccard_threshold(
                len(left & right), len(left) + len(right), similarity.percent
            )

        for batch in batches:
            match_mask = pa.array(
                map(is_match, batch["text"], batch["partner_text"]), pa.bool_()
            )
            yield {
                name: batch[name].filter(match_mask) for name in ("doc_id", "partner")
            }

    pairs = proposals.select("doc_id", "partner")
    for join_key, text_column in (("doc_id", "text"), ("partner", "partner_text")):
        pairs = pairs.join(
            prefilter_by_ids(
                texts.toDF(join_key, text_column), proposals.select(join_key), count
            ),
            join_key,
        )
    return map_batches(pairs, verify_batches, "doc_id long, partner long")


def _get_unresolved_blocks(
    blocks: DataFrame, proposals: DataFrame, limit: int
) -> DataFrame:
    """Return the blocks of documents that reached `limit`, as only they may have more candidates."""
    at_limit = proposals.where(col("place") == limit)
    return semi_join(
        blocks, blocks.join(at_limit, "doc_id", "left_semi").select("block")
    )


def _find_connected_components(
    workspace: Workspace,
    blocks: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    task_sizes: TaskSizes,
) -> DataFrame:
    """Return the `component` of each `doc_id` that matches another document in its blocks."""
    candidate_ids = broadcast_if_small(
        *workspace.store(blocks.select("doc_id").distinct())
    )
    deduplicated = first_per_key(
        texts.join(candidate_ids, "doc_id", "left_semi"), ["doc_id"], ["version"]
    )
    candidates, _ = workspace.store(
        _with_count_vectors(deduplicated, similarity.shingle_words)
    )
    texts = candidates.select("doc_id", "text")
    vectors = candidates.drop("text")

    components = blocks.selectExpr("doc_id", "doc_id AS component").limit(0)
    limit = 1
    while True:
        members = blocks.join(components, "doc_id", "left").withColumns(
            {
                "linked": isnotnull("component"),
                "component": coalesce("component", "doc_id"),
            }
        )
        exhaustive = limit > 1
        slice_rows = (
            task_sizes.slice_rows if exhaustive else task_sizes.first_slice_rows
        )
        tiles = _tiles(members, slice_rows, exhaustive).join(vectors, "doc_id")
        proposals, n_at_limit = workspace.store(
            _select_top_candidates(
                tiles, similarity.percent, limit, 2 * task_sizes.slice_rows
            ),
            f"place = {limit}",
        )
        edges, n_edges = workspace.store(
            _verified(proposals, proposals.count(), texts, similarity)
        )
        if n_edges:
            components = connected_components(edges.union(components)).toDF(
                "doc_id", "component"
            )
        if exhaustive:
            if not n_at_limit:
                return components
            blocks, n_remaining = workspace.store(
                _get_unresolved_blocks(blocks, proposals, limit)
            )
            vectors = prefilter_by_ids(
                candidates.drop("text"), blocks.select("doc_id").distinct(), n_remaining
            )
        limit *= _CANDIDATE_GROWTH_FACTOR


def cluster_by_jaccard(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    task_sizes: TaskSizes = TaskSizes(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their word shingles.

    Returns one row per id: `doc_id`, `n_shingles`, `component_id`, `representative` and `n_rows`.
    `component_id` is the smallest id in the connected component, and `representative` is the
    smallest id with an identical shingle set. Text is split on ASCII whitespace, with A to Z
    lowercased. A text shorter than the shingle size forms one shingle, and the `percent` threshold
    is inclusive. Texts are compared in full, without truncation.

    Null or blank texts have no shingles and match nothing. Rows with a null id are dropped. If rows
    share an id, the text with the lowest hash is used. Empty input gives an empty result, and other
    columns are ignored.
    """
    texts = select_texts(docs, id_column, text_column).where("doc_id IS NOT NULL")
    texts = texts.withColumn("version", xxhash64("text"))
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        profiles, total_shingles = workspace.store(
            _build_document_profiles(texts, similarity, task_sizes.counting),
            "n_shingles",
        )
        duplicates, n_duplicates = workspace.store(_copies(profiles))
        chosen_versions = profiles.where("n_rows > 1").selectExpr(
            "doc_id", "version AS chosen"
        )
        representatives = (
            texts.join(
                broadcast_if_small(duplicates, n_duplicates), "doc_id", "left_anti"
            )
            .join(
                broadcast_if_small(chosen_versions, chosen_versions.count()),
                "doc_id",
                "left",
            )
            .where("chosen IS NULL OR chosen = version")
            .drop("chosen")
        )
        similarity_args = similarity.shingle_words, similarity.percent
        block_assignments = build_prefix_blocks(
            representatives,
            profiles,
            total_shingles,
            *similarity_args,
            task_sizes.counting,
        )
        blocks, _ = workspace.store(block_assignments)
        components = _find_connected_components(
            workspace, blocks, representatives, similarity, task_sizes
        )
        clusters = (
            profiles.join(duplicates, "doc_id", "left")
            .withColumn("original", coalesce("original", "doc_id"))
            .join(components.toDF("original", "component"), "original", "left")
            .withColumn("component_id", coalesce("component", "original"))
            .withColumnRenamed("original", "representative")
            .select("doc_id", "n_shingles", "component_id", "representative", "n_rows")
        )
        return write_scratch(clusters)[0]


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_by_jaccard` cluster, columns unchanged.

    Rows that share an id count as one document. All rows with a null id are kept.
    """
    clusters = cluster_by_jaccard(
        docs, similarity, id_column=id_column, text_column=text_column
    )
    keyed_rows = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        xxhash64(sanitize_text(text_column)).alias("version"),
        struct("*").alias("row"),
    )
    duplicate_ids = clusters.where("doc_id != component_id OR n_rows > 1").select(
        "doc_id"
    )
    deduplicated = keyed_rows.join(
        broadcast_if_small(duplicate_ids, duplicate_ids.count()), "doc_id", "left_anti"
    )
    multi_row_ids = clusters.where("doc_id = component_id AND n_rows > 1").select(
        "doc_id"
    )
    if count := multi_row_ids.count():
        versions = keyed_rows.join(
            broadcast_if_small(multi_row_ids, count), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(
            first_per_key(versions, ["doc_id"], ["version"])
        )
    return deduplicated.select("row.*")
