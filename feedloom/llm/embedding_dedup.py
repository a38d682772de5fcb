"""Find near-duplicate embeddings using range search on a robust-pruned graph.

1. Exact duplicates are reduced to one representative vector.
2. `cluster_shards` assigns each vector to a few overlapping shards. Hot shards split into slices.
3. A graph is built per slice, and each vector's adjacency lists are merged across its shards.
4. Each vector queries that graph in each of its shards, and matches are verified exactly.
5. Recall is measured against brute force, and the search is widened if it is below the target.

Each task counts the links it finds and emits only a spanning forest, so a cluster of
near-duplicates never produces a quadratic number of rows.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    size,
    xxhash64,
)

from feedloom.llm.batches import Batches, Columns, map_batches, map_groups
from feedloom.llm.cluster_shards import assign_overlapping_shards
from feedloom.llm.pruned_graph import adjacency_matrix, build_graph, range_search
from feedloom.llm.vectors import (
    most_common_dimension,
    normalize_vectors,
    select_valid_vectors,
)
from feedloom.operators.graph import connected_components, label_components_in_memory
from feedloom.operators.joins import broadcast_if_small, join_null_safe
from feedloom.session import Workspace, write_scratch

log = logging.getLogger(__name__)

_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class GraphConfig:
    """Settings for sharding, graph construction and the recall check.

    Each vector is assigned to `overlap` shards of about `shard_rows` rows, and a task builds a
    graph on at most twice that many. Blocks of about `audit_rows` vectors are compared with all
    others until `audit_linked` of them have a link or none remain. While recall on their links is
    below `target_recall`, `overlap` and `beam` are doubled, up to `widenings` times.
    """

    shard_rows: int = 1500
    overlap: int = 3
    fanout: int = 256
    degree: int = 16
    beam: int = 16
    alpha: float = 1.2
    audit_rows: int = 1000
    target_recall: float = 0.95
    widenings: int = 3
    seed: int = 0
    audit_linked: int = 50


class NearDuplicateResult(NamedTuple):
    """The vectors' cluster assignments, and the link recall measured on a sample.

    `recall` is None if no two distinct vectors are linked, since it cannot be measured.
    """

    classes: DataFrame
    recall: float | None


def _copies(vectors: DataFrame) -> DataFrame:
    """Return each exact duplicate's `vec_id`, group size (`copies`) and minimum id (`original`)."""
    # Group by two hashes to avoid shuffling the vectors themselves.
    digests = vectors.selectExpr(
        "vec_id", "xxhash64(vector) AS a", "xxhash64(1, vector) AS b"
    )
    aggregates = F.min("vec_id").alias("original"), count("*").alias("copies")
    duplicate_groups = digests.groupBy("a", "b").agg(*aggregates).where("copies > 1")
    return join_null_safe(digests, duplicate_groups, ["a", "b"], "inner").drop("a", "b")


def _assign_shard_slices(sharded: DataFrame, slice_counts: DataFrame) -> DataFrame:
    """Explode to one row per vector and `shard`, hashing each row to a `slice` of that shard."""
    members = sharded.withColumn("shard", explode("shards")).join(slice_counts, "shard")
    return members.withColumn("slice", pmod(xxhash64("vec_id", "shard"), "slices"))


def _build_merged_adjacency_lists(members: DataFrame, config: GraphConfig) -> DataFrame:
    """Build a graph per slice and merge the `neighbours` of each `vec_id` across its shards."""

    def build_slice_graph(table: pa.Table) -> Columns:
        table = table.sort_by("vec_id")
        ids = table["vec_id"].to_numpy()
        graph = build_graph(
            normalize_vectors(table["vector"]), config.degree, config.beam, config.alpha
        )
        return {
            "vec_id": ids,
            "neighbours": [ids[nodes[nodes >= 0]] for nodes in graph],
        }

    graph_input = members.select("shard", "slice", "vec_id", "vector")
    adjacency = map_groups(
        graph_input,
        ["shard", "slice"],
        build_slice_graph,
        "vec_id long, neighbours array<long>",
    )
    merged_neighbours = array_sort(array_distinct(flatten(collect_list("neighbours"))))
    return adjacency.groupBy("vec_id").agg(merged_neighbours.alias("neighbours"))


def _shares_earlier_shard(queries: pa.Table, nodes: pa.Table, shard: int) -> np.ndarray:
    """Return a mask of the query-node pairs that share a shard with an id below `shard`."""

    def explode_shards(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shard_lists = table["shards"].combine_chunks()
        return (
            pc.list_parent_indices(shard_lists).to_numpy(),
            shard_lists.flatten().to_numpy(),
        )

    (query_rows, query_shards), (node_rows, node_shards) = explode_shards(
        queries
    ), explode_shards(nodes)
    shares_shard = np.zeros((len(queries), len(nodes)), bool)
    for earlier in np.intersect1d(query_shards, node_shards[node_shards < shard]):
        shares_shard[
            np.ix_(
                query_rows[query_shards == earlier], node_rows[node_shards == earlier]
            )
        ] = True
    return shares_shard


def _search_tile(tile: pa.Table, threshold: float, beam: int) -> Columns:
    """Query one slice's graph with vectors from the same or another slice of its shard.

    Returns each linked vector's link count and the minimum id of its component in this tile. A pair
    is counted only in the first shard containing both vectors, but is connected wherever found.
    """
    shard, query_slice, node_slice = (
        tile[name][0].as_py() for name in ("shard", "asking", "asked")
    )
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    query_rows, node_rows = (
        np.flatnonzero(tile["slice"].to_numpy() == n) for n in (query_slice, node_slice)
    )
    if not len(query_rows) or not len(node_rows):
        return {"vec_id": [], "n_links": [], "least": []}
    points = normalize_vectors(tile["vector"])
    get_node_indices = pd.Index(ids[node_rows]).get_indexer
    adjacency = tile["neighbours"].take(node_rows).combine_chunks()
    sources = pc.list_parent_indices(adjacency).to_numpy()
    targets = get_node_indices(adjacency.flatten().to_numpy())
    graph = adjacency_matrix(
        len(node_rows), sources[targets >= 0], targets[targets >= 0]
    )
    query_nodes = get_node_indices(ids[query_rows])
    matches = range_search(
        points[node_rows], graph, points[query_rows], query_nodes, threshold, beam
    )
    if query_slice == node_slice:
        matches = np.triu(matches | matches.T, 1)
    is_first_shard = ~_shares_earlier_shard(
        tile.take(query_rows), tile.take(node_rows), shard
    )

    n_links = np.zeros(len(ids), np.int64)
    labels = np.arange(len(ids))
    for start in range(0, len(matches), _ROWS_PER_BATCH):
        rows, nodes = np.nonzero(matches[start : start + _ROWS_PER_BATCH])
        a, b = query_rows[start + rows], node_rows[nodes]
        labels = label_components_in_memory(len(ids), labels[a], labels[b])[labels]
        should_count = is_first_shard[start + rows, nodes]
        a, b = a[should_count], b[should_count]
        np.add.at(n_links, np.concatenate([a, b]), copy_counts[np.concatenate([b, a])])
    is_linked = np.bincount(labels)[labels] > 1
    return {
        "vec_id": ids[is_linked],
        "n_links": n_links[is_linked],
        "least": ids[labels[is_linked]],
    }


def _links(
    workspace: Workspace, sharded: DataFrame, threshold: float, config: GraphConfig
) -> DataFrame:
    per_shard = sharded.select(explode("shards").alias("shard")).groupBy("shard")
    n_slices = ceil(count("*") / (2 * config.shard_rows)).alias("slices")
    slice_counts = broadcast_if_small(*workspace.store(per_shard.agg(n_slices)))
    graph = sharded.join(
        _build_merged_adjacency_lists(
            _assign_shard_slices(sharded, slice_counts), config
        ),
        "vec_id",
    )
    tiles = (
        _assign_shard_slices(graph, slice_counts)
        .withColumn("met", expr("explode(sequence(0L, slices - 1))"))
        .withColumns(
            {"asking": least("slice", "met"), "asked": greatest("slice", "met")}
        )
    )
    return map_groups(
        tiles,
        ["shard", "asking", "asked"],
        lambda tile: _search_tile(tile, threshold, config.beam),
        "vec_id long, n_links long, least long",
    )


def _true_link_counts(
    vectors: DataFrame, sample: pa.Table, threshold: float
) -> DataFrame:
    """Count each sampled vector's `expected` links by brute force, omitting those with none."""
    ids = sample["vec_id"].to_numpy()
    points = normalize_vectors(sample["vector"])

    def count_links(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(len(ids), np.int64)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch[start : start + _ROWS_PER_BATCH]
                is_linked = points @ normalize_vectors(chunk["vector"]).T >= threshold
                is_linked &= ids[:, None] != chunk["vec_id"].to_numpy()
                counts += is_linked @ chunk["copies"].to_numpy()
        yield {"vec_id": ids[counts > 0], "expected": counts[counts > 0]}

    partial_counts = map_batches(vectors, count_links, "vec_id long, expected long")
    return partial_counts.groupBy("vec_id").agg(F.sum("expected").alias("expected"))


def _sample_ground_truth(
    vectors: DataFrame, n_vectors: int, threshold: float, config: GraphConfig
) -> DataFrame:
    """Compute exact link counts on random blocks until enough vectors have links or none remain."""
    n_blocks = math.ceil(n_vectors / config.audit_rows)
    block_id = pmod(xxhash64("vec_id", lit(config.seed)), lit(n_blocks))
    link_counts = []
    for block in range(n_blocks):
        sample = vectors.where(block_id == block).toArrow()
        if len(sample):
            link_counts.append(_true_link_counts(vectors, sample, threshold).toArrow())
            if sum(map(len, link_counts)) >= config.audit_linked:
                break
    return vectors.sparkSession.createDataFrame(
        pa.concat_tables(link_counts).combine_chunks()
    )


def _compute_recall(links: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the lower of overall and mean per-vector recall, or None if no links are expected."""
    grouped = ground_truth.join(links, "vec_id", "left").groupBy("vec_id", "expected")
    per_vector = grouped.agg(coalesce(F.sum("n_links"), lit(0)).alias("found"))
    recall_expr = "least(sum(found) / sum(expected), avg(found / expected))"
    return per_vector.selectExpr(recall_expr).first()[0]


def _find_links_with_recall_check(
    workspace: Workspace,
    vectors: DataFrame,
    n_vectors: int,
    threshold: float,
    config: GraphConfig,
) -> tuple[DataFrame, float | None]:
    if not n_vectors:
        return vectors.selectExpr("vec_id", "0L AS n_links", "vec_id AS least"), None
    ground_truth = _sample_ground_truth(vectors, n_vectors, threshold, config)
    tree_options = {
        "shards": math.ceil(n_vectors * config.overlap / config.shard_rows),
        "fanout": config.fanout,
    }
    for _ in range(config.widenings + 1):
        sharded = assign_overlapping_shards(
            workspace,
            vectors,
            n_vectors,
            **tree_options,
            overlap=config.overlap,
            threshold=threshold,
        )
        links, _ = workspace.store(_links(workspace, sharded, threshold, config))
        recall = _compute_recall(links, ground_truth)
        if recall is None:
            log.info("the recall is unknown, because no two distinct vectors link")
            return links, None
        log.info(
            "overlap %d and beam %d have a recall of %.3f",
            config.overlap,
            config.beam,
            recall,
        )
        if recall >= config.target_recall:
            return links, recall
        config = replace(config, overlap=2 * config.overlap, beam=2 * config.beam)
    raise RuntimeError(
        f"recall stayed at {recall:.3f}; allow more widenings or a higher degree"
    )


def cluster_embeddings(
    df: DataFrame,
    threshold: float = 0.95,
    config: GraphConfig = GraphConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> NearDuplicateResult:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per id.

    Two vectors are linked only if the search finds them and their cosine similarity is at least
    `threshold`. `component_id` is the minimum id in the connected component, and that vector is
    kept. `n_links` is a lower bound: a link missed in a pair's first shared shard but found in a
    later one connects the pair without being counted.

    A vector has no links if it is null, zero, not of the most common dimension, or has a null or
    non-finite element. Exact duplicates are all linked to each other. Rows with a null id are
    dropped, and duplicate ids count once. Empty input produces no rows; other columns are ignored.
    """
    with Workspace(df.sparkSession, "embedding-classes") as workspace:
        valid_vectors, _ = workspace.store(
            select_valid_vectors(df, id_column, vector_column)
        )
        valid_vectors = valid_vectors.where(
            size("vector") == most_common_dimension(valid_vectors)[0]
        )
        duplicates, n_duplicates = workspace.store(_copies(valid_vectors))
        annotated = valid_vectors.join(
            broadcast_if_small(duplicates, n_duplicates), "vec_id", "left"
        )
        deduplicated = annotated.where("original IS NULL OR original = vec_id").drop(
            "original"
        )
        deduplicated = deduplicated.fillna({"copies": 1})
        links, recall = _find_links_with_recall_check(
            workspace, deduplicated, deduplicated.count(), threshold, config
        )

        components = connected_components(links.select("vec_id", "least"))
        link_counts = links.groupBy(col("vec_id").alias("node")).agg(F.sum("n_links"))
        canonical_results = link_counts.join(components, "node").toDF(
            "original", "n_others", "root"
        )
        ids = df.select(col(id_column).cast("long").alias("vec_id")).dropna().distinct()
        canonical_id = coalesce("original", "vec_id")
        id_mapping = ids.join(duplicates, "vec_id", "left").withColumn(
            "original", canonical_id
        )
        clusters = (
            join_null_safe(id_mapping, canonical_results, ["original"], "left")
            .selectExpr(
                "vec_id",
                "coalesce(copies - 1, 0) + coalesce(n_others, 0) AS n_links",
                "coalesce(root, original) AS component_id",
            )
            .withColumn("kept", col("vec_id") == col("component_id"))
        )
        return NearDuplicateResult(write_scratch(clusters)[0], recall)
