"""Approximate nearest neighbour search by inner product, using multiprobe LSH.

The hash tables are partitioned by bucket. Each query is routed to the Spark partitions that hold
its probed buckets, where candidates from all tables are deduplicated and scored exactly. Bucket
granularity is tuned by measuring recall against brute force on a bounded sample of the queries.
"""

import logging
import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, dense_rank, desc, size

from feedloom.llm.arrays import (
    list_array,
    segment_ids,
    concat_ranges,
    find_segment_offsets,
)
from feedloom.llm.batches import Batches, Columns, map_batches
from feedloom.llm.sampling import sample_vectors
from feedloom.llm.stable_hashing import MAX_HASHES, StableHashing
from feedloom.llm.tiles import map_tiles
from feedloom.llm.vectors import (
    most_common_dimension,
    to_matrix,
    row_norms,
    select_valid_vectors,
)
from feedloom.session import Workspace, write_scratch

log = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_PROBES_PER_BATCH = 1 << 20
# Number of doubles that stay in a core's CPU cache between the gather and the multiplication.
_CACHE_BLOCK_ELEMENTS = 1 << 15


@dataclass(frozen=True)
class LshConfig:
    """LSH index size, and the target recall used to tune the bucket width and number of hashes.

    Tuning uses at most `sample_queries` queries with their true neighbours, and `sample_rows`
    rows. A task holds about `task_rows` rows, and at most twice that.
    """

    tables: int = 6
    probes: int = 1024
    widths: tuple[float, ...] = (0.5, 1.0, 2.0, 3.0, 4.0)
    target_recall: float = 0.95
    sample_queries: int = 200
    sample_rows: int = 2000
    task_rows: int = 1 << 15
    seed: int = 0


class SearchResult(NamedTuple):
    """The neighbours, with the recall and fraction of rows scored on the tuning sample."""

    neighbours: DataFrame
    recall: float
    scored_share: float


def _split_bucket_keys(keys: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each bucket key into a cell id and a 32-bit key within that cell."""
    return (keys % n_cells).astype(np.min_scalar_type(n_cells)), (keys >> 32).astype(
        np.int32
    )


def _build_index(rows: DataFrame, hashing: StableHashing, n_cells: int) -> DataFrame:
    """Emit each row once per hash table, with the `cell` and `key` of its bucket."""

    def generate_entries(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for keys in hashing.row_keys(to_matrix(batch["vector"])).T:
                cell, key = _split_bucket_keys(keys, n_cells)
                yield {"cell": cell, "key": key} | dict(zip(batch.schema.names, batch))

    return map_batches(
        rows, generate_entries, f"cell long, key int, {rows.schema.toDDL()}"
    )


def _build_probes(
    queries: DataFrame, hashing: StableHashing, n_cells: int
) -> DataFrame:
    """Emit each query once per probed `cell`, with the bucket `keys` to look up in that cell."""

    def build_batch_probes(batch: pa.RecordBatch) -> Columns:
        probes = hashing.probe_keys(to_matrix(batch["vector"])).reshape(len(batch), -1)
        cell, keys = _split_bucket_keys(probes, n_cells)
        order = np.argsort(cell, axis=1, kind="stable")
        cell, keys = (
            np.take_along_axis(values, order, 1).ravel() for values in (cell, keys)
        )
        query_indices = np.arange(len(batch)).repeat(order.shape[1])
        offsets = find_segment_offsets(query_indices, cell)
        query_columns = dict(
            zip(batch.schema.names, batch.take(query_indices[offsets[:-1]]))
        )
        return {
            "cell": cell[offsets[:-1]],
            "keys": list_array(offsets, keys),
        } | query_columns

    def generate_probes(batches: Batches) -> Iterator[Columns]:
        step = max(_PROBES_PER_BATCH // (hashing.tables * hashing.probes), 1)
        for batch in batches:
            yield from (
                build_batch_probes(batch[start : start + step])
                for start in range(0, len(batch), step)
            )

    return map_batches(
        queries,
        generate_probes,
        f"cell long, keys array<int>, {queries.schema.toDDL()}",
    )


def _rerank(entries: pa.Table, queries: pa.Table, k: int) -> Columns:
    """Score the rows in each query's probed buckets in this tile, and return its top `k`."""
    entries = entries.sort_by("key")
    keys = entries["key"].to_numpy()
    ids = entries["vec_id"].to_numpy()
    ids, first_indices, entry_to_row = np.unique(
        ids, return_index=True, return_inverse=True
    )
    vectors = to_matrix(entries["vector"].take(first_indices))
    offsets = find_segment_offsets(keys)
    buckets = pd.Index(keys[offsets[:-1]])
    sizes = np.diff(offsets)
    query_ids = queries["vec_id"].to_numpy()
    neighbour_ids = []
    scores = []
    for query_id, query, probes in zip(
        query_ids, to_matrix(queries["vector"]), queries["keys"]
    ):
        hits = buckets.get_indexer(probes.values.to_numpy())
        hits = hits[hits >= 0]
        is_candidate = np.zeros(len(ids), bool)
        is_candidate[entry_to_row[concat_ranges(offsets[hits], sizes[hits])]] = True
        row_indices = np.flatnonzero(is_candidate)
        row_indices = row_indices[ids[row_indices] != query_id]
        products = _inner_products(vectors, row_indices, query)
        threshold = np.partition(products, -k)[-k] if len(products) > k else -np.inf
        top_k = np.flatnonzero(products >= threshold)
        top_k = top_k[np.argsort(-products[top_k], kind="stable")[:k]]
        neighbour_ids.append(ids[row_indices[top_k]])
        scores.append(products[top_k])
    return {
        "query_id": query_ids[segment_ids([len(top_k) for top_k in neighbour_ids])],
        "vec_id": np.concatenate(neighbour_ids),
        "score": np.concatenate(scores),
    }


def _inner_products(
    vectors: np.ndarray, row_indices: np.ndarray, query: np.ndarray
) -> np.ndarray:
    """Compute the inner product of `query` with each selected vector.

    Unlike a matrix product, this sums every row in the same order, so equal vectors tie exactly.
    """
    products = np.empty(len(row_indices))
    step = max(_CACHE_BLOCK_ELEMENTS // len(query), 1)
    for start in range(0, len(row_indices), step):
        block = slice(start, start + step)
        np.einsum(
            "ij,j->i",
            vectors.take(row_indices[block], axis=0),
            query,
            out=products[block],
        )
    return products


@dataclass(frozen=True)
class _Searcher:
    """Searches `count` rows for each query's `k` nearest neighbours."""

    work: Workspace
    rows: DataFrame
    count: int
    k: int
    task_rows: int

    def search(self, queries: DataFrame, hashing: StableHashing) -> DataFrame:
        k = self.k
        n_cells = math.ceil(self.count * hashing.tables / self.task_rows)
        probes_per_cell = math.ceil(hashing.tables * hashing.probes / n_cells)
        queries_per_tile = min(
            self.task_rows, max(4 * _PROBES_PER_BATCH // probes_per_cell, 1)
        )
        candidates = map_tiles(
            self.work,
            (_build_index(self.rows, hashing, n_cells), 2 * self.task_rows),
            (_build_probes(queries, hashing, n_cells), queries_per_tile),
            key="cell",
            spread_by="vec_id",
            function=lambda entries, tile_queries: _rerank(entries, tile_queries, k),
            columns="query_id long, vec_id long, score double",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", dense_rank().over(rank_window))
        return (
            ranked.where(f"rank <= {k}")
            .select("query_id", "rank", "vec_id", "score")
            .distinct()
        )


def _max_norm(rows: DataFrame) -> float:
    def compute_batch_maxima(batches: Batches) -> Iterator[Columns]:
        return (
            {"norm": [row_norms(to_matrix(batch["vector"])).max()]} for batch in batches
        )

    norms = map_batches(rows.select("vector"), compute_batch_maxima, "norm double")
    return norms.agg(F.max("norm")).first()[0]


def _tune_hashing(
    exact_hashing: StableHashing,
    config: LshConfig,
    queries: pa.Table,
    ground_truth: pa.Table,
    rows: pa.Table,
) -> tuple[float, float, StableHashing]:
    """Select the hashing that meets the target recall and scores the smallest fraction of `rows`."""
    query_vectors = to_matrix(queries["vector"])
    true_vectors = to_matrix(ground_truth["vector"])
    query_indices = pd.Index(queries["vec_id"].to_numpy()).get_indexer(
        ground_truth["query_id"].to_numpy()
    )

    def measure_recall(hashing: StableHashing) -> float:
        keys = hashing.row_keys(true_vectors)
        return sum(
            (keys[query_indices == query_index, :, None] == probes)
            .any(axis=(1, 2))
            .sum()
            for query_index, probes in enumerate(hashing.probe_keys(query_vectors))
        ) / len(ground_truth)

    def measure_scored_fraction(hashing: StableHashing) -> float:
        keys = pd.DataFrame(hashing.row_keys(to_matrix(rows["vector"])))
        probes = hashing.probe_keys(query_vectors[:32])
        return np.mean(
            [
                keys.isin(query_probes.ravel()).any(axis=1).mean()
                for query_probes in probes
            ]
        )

    options = []
    for width in config.widths:
        base_hashing = replace(
            exact_hashing, tables=config.tables, probes=config.probes, width=width
        )
        hashings = [
            replace(base_hashing, hashes=n_hashes)
            for n_hashes in range(1, MAX_HASHES + 1)
        ]
        cutoff = bisect_left(
            hashings, True, key=lambda h: measure_recall(h) < config.target_recall
        )
        options += [
            (measure_scored_fraction(h), measure_recall(h), h)
            for h in hashings[:cutoff][-1:]
        ]
    return min(options, key=lambda option: option[0], default=(1.0, 1.0, exact_hashing))


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    config: LshConfig = LshConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> SearchResult:
    """Find each query's approximate top `k` rows by inner product, excluding its own id.

    The neighbours have columns `query_id`, a 1-based `rank`, `vec_id` and the exact `score` in
    double precision. Ties go to the smaller id. Every row is indexed. A query whose probes return
    fewer than `k` rows falls back to exact search, so it gets all candidates if at most `k` exist.

    A row or query is skipped if its id is null, or if its vector is null, is zero, differs from the
    rows' most common dimension, or has a null or non-finite component. Duplicate ids count once.
    The result is empty if there are no rows or no queries. Other columns are ignored.
    """
    spark = rows.sparkSession
    with Workspace(spark, "neighbours") as workspace:
        rows, _ = workspace.store(select_valid_vectors(rows, id_column, vector_column))
        dimensions, n_rows = most_common_dimension(rows)
        has_expected_size = size("vector") == dimensions
        queries, n_queries = workspace.store(
            select_valid_vectors(queries, id_column, vector_column).where(
                has_expected_size
            )
        )
        if not n_queries or k < 1:
            return SearchResult(spark.createDataFrame([], _RESULT_SCHEMA), 1.0, 0.0)
        searcher = _Searcher(
            workspace, rows.where(has_expected_size), n_rows, k, config.task_rows
        )
        exact_hashing = StableHashing(
            dimensions, _max_norm(searcher.rows), seed=config.seed
        )

        query_sample, _ = workspace.store(
            sample_vectors(queries, n_queries, config.sample_queries, config.seed)
        )
        ground_truth = searcher.rows.join(
            broadcast(searcher.search(query_sample, exact_hashing)), "vec_id"
        ).toArrow()
        row_sample = sample_vectors(
            searcher.rows, n_rows, config.sample_rows, config.seed + 1
        )
        scored_fraction, recall, hashing = 1.0, 1.0, exact_hashing
        if len(ground_truth):
            tuning_queries = query_sample.toArrow().sort_by("vec_id")
            scored_fraction, recall, hashing = _tune_hashing(
                exact_hashing,
                config,
                tuning_queries,
                ground_truth,
                row_sample.toArrow(),
            )
        log.info(
            "%s has a recall of %.3f and scores %.3f of the rows",
            hashing,
            recall,
            scored_fraction,
        )

        neighbours, n_complete = workspace.store(
            searcher.search(queries, hashing), f"rank = {k}"
        )
        if n_complete < n_queries:
            complete_ids = neighbours.where(f"rank = {k}").select("query_id")
            fallback_queries = queries.join(
                complete_ids.toDF("vec_id"), "vec_id", "left_anti"
            )
            neighbours = neighbours.join(complete_ids, "query_id", "left_semi").union(
                searcher.search(fallback_queries, exact_hashing)
            )
        return SearchResult(
            write_scratch(neighbours)[0], float(recall), float(scored_fraction)
        )
