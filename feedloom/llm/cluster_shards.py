"""Partition vectors into overlapping shards by assigning each to its few nearest centroids.

The centroids form a k-means tree whose depth grows with the number of vectors. Tasks fit each node
on a bounded sample of its vectors, so neither centroids nor vectors are collected in one place.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from feedloom.llm.batches import Columns, map_groups
from feedloom.llm.tiles import map_tiles
from feedloom.llm.vectors import normalize_vectors
from feedloom.operators.joins import broadcast_if_small
from feedloom.session import Workspace

_SAMPLES_PER_CENTROID = 24
_ROUTED_ROWS_PER_TASK = 1 << 14
_ROWS_PER_BATCH = 1024
_KMEANS_ITERATIONS = 8


def _fit_centroids(sample: np.ndarray, count: int, threshold: float) -> np.ndarray:
    """Fit spherical k-means. Near-duplicates count once, or extra centroids would split them."""
    duplicate_masks = [
        np.tril(
            sample[start : start + _ROWS_PER_BATCH] @ sample.T >= 2 * threshold - 1,
            start - 1,
        ).any(axis=1)
        for start in range(0, len(sample), _ROWS_PER_BATCH)
    ]
    sample = sample[~np.concatenate(duplicate_masks)]
    centroids = sample[np.random.default_rng(0).permutation(len(sample))[:count]]
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids * 1e-3
        np.add.at(sums, (sample @ centroids.T).argmax(axis=1), sample)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _fit_child_centroids(
    workspace: Workspace,
    routed: DataFrame,
    rows_per_child: float,
    fanout: int,
    threshold: float,
) -> DataFrame:
    """Fit the children of each `shard`, returning ids as `vec_id` and centroids as `vector`."""

    def fit(sample: pa.Table) -> Columns:
        shard = sample["shard"][0].as_py()
        n_centroids = sample["wanted"][0].as_py()
        points = normalize_vectors(sample.sort_by("vec_id")["vector"]).astype(
            np.float32
        )
        centroids = _fit_centroids(points, n_centroids, threshold)
        child_ids = shard * fanout + np.arange(len(centroids))
        return {
            "shard": [shard] * len(centroids),
            "vec_id": child_ids,
            "vector": list(centroids),
        }

    n_centroids = least(ceil(col("count") / rows_per_child), lit(fanout))
    shard_sizes = routed.groupBy("shard").count().withColumn("wanted", n_centroids)
    is_sampled = (
        pmod(xxhash64("vec_id", "shard"), "count")
        < col("wanted") * _SAMPLES_PER_CENTROID
    )
    sample = routed.join(
        broadcast_if_small(*workspace.store(shard_sizes)), "shard"
    ).where(is_sampled)
    return map_groups(
        sample, ["shard"], fit, "shard long, vec_id long, vector array<float>"
    )


def assign_overlapping_shards(
    workspace: Workspace,
    vectors: DataFrame,
    count: int,
    *,
    shards: int,
    overlap: int,
    fanout: int,
    threshold: float,
) -> DataFrame:
    """Add a `shards` column listing up to `overlap` shards for each of the `count` vectors."""

    def find_nearest_centroids(members: pa.Table, children: pa.Table) -> Columns:
        children = children.sort_by("vec_id")
        similarities = (
            normalize_vectors(members["vector"])
            @ normalize_vectors(children["vector"]).T
        )
        top_indices = np.argsort(-similarities, axis=1)[:, :overlap]
        return {
            "vec_id": members["vec_id"].to_numpy().repeat(top_indices.shape[1]),
            "nearness": np.take_along_axis(similarities, top_indices, 1).ravel(),
            "shard": children["vec_id"].to_numpy()[top_indices.ravel()],
        }

    depth = max(math.ceil(math.log(shards, fanout)), 1)
    sharded = vectors.withColumn("shards", array(lit(0).cast("long")))
    for level in range(1, depth + 1):
        routed = sharded.select("vec_id", "vector", explode("shards").alias("shard"))
        rows_per_child = (
            count * (overlap if level > 1 else 1) / shards ** (level / depth)
        )
        children, _ = workspace.store(
            _fit_child_centroids(workspace, routed, rows_per_child, fanout, threshold)
        )
        candidates = map_tiles(
            workspace,
            (routed, _ROUTED_ROWS_PER_TASK),
            (children, fanout),
            key="shard",
            spread_by="vec_id",
            function=find_nearest_centroids,
            columns="vec_id long, nearness double, shard long",
        )
        ranked_shards = sort_array(collect_list(struct("nearness", "shard")), asc=False)
        top_shards = F.slice(ranked_shards, 1, overlap)["shard"].alias("shards")
        sharded, _ = workspace.store(
            vectors.join(candidates.groupBy("vec_id").agg(top_shards), "vec_id")
        )
    return sharded
