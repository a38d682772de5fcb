"""Iterative graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is checkpointed to the shared scratch directory, which truncates the query plan and
tolerates executor loss.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from feedloom.functions.numbers import null_to_zero
from feedloom.operators.joins import join_null_safe
from feedloom.session import Workspace, ship_library, write_scratch

# Contraction continues until at most this many edges (a few megabytes) remain.
MAX_LOCAL_EDGES = 250_000


def label_components_in_memory(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `num_nodes` - 1 with the smallest node in their component, in memory."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.where("a != b").select(*endpoints).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the node with the smallest hash within two hops."""

    def hash_rank(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("id")
        )

    symmetric_edges = edges.union(edges.select("b", "a"))
    one_hop_min = symmetric_edges.groupBy("b").agg(
        F.min(least(hash_rank("a"), hash_rank("b"))).alias("best")
    )
    candidates = join_null_safe(symmetric_edges, one_hop_min, ["b"], "inner")
    return candidates.groupBy(col("a").alias("node")).agg(
        F.min("best")["id"].alias("component")
    )


def _compute_local_components(edges: DataFrame) -> DataFrame:
    """Compute connected components in a single task. The edges must fit in memory."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            endpoints = pa.concat_arrays(
                [batch[name] for name in ("a", "b") for batch in buffered]
            )
            nodes, indices = np.unique(
                endpoints.to_numpy(zero_copy_only=False), return_inverse=True
            )
            component_ids = nodes[
                label_components_in_memory(len(nodes), *np.split(indices, 2))
            ]
            columns = [
                pa.array(nodes, endpoints.type),
                pa.array(component_ids, endpoints.type),
            ]
            yield pa.record_batch(columns, names=["node", "component"])

    ship_library(edges.sparkSession)
    return edges.coalesce(1).mapInArrow(
        label_partition, edges.toDF("node", "component").schema
    )


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return the `component` of each `node` linked to another in the two-column `edges`.

    Node ids are numbers or strings, and a component is identified by its smallest node. Each
    iteration contracts nodes with the same leader. This collapses a star in one step and shrinks a
    chain to about a third regardless of its ids, and finished components drop out
    (Łącki, Mirrokni and Włodarczyk,
    "Connected Components at Scale via Local Contractions", 2018). No task ever holds more than
    `max_local_edges` edges, the threshold at which contraction stops.
    """
    with Workspace(edges.sparkSession, "components") as workspace:
        remaining, num_edges = workspace.store(_deduplicate_edges(edges.toDF("a", "b")))
        leader_mappings: list[DataFrame] = []
        while num_edges > max_local_edges:
            leaders, _ = workspace.store(
                _choose_leaders(remaining, seed=len(leader_mappings))
            )
            leader_mappings.append(leaders)
            contracted = (
                remaining.join(leaders.toDF("a", "new_a"), "a")
                .join(leaders.toDF("b", "new_b"), "b")
                .selectExpr("new_a AS a", "new_b AS b")
            )
            remaining, num_edges = workspace.store(_deduplicate_edges(contracted))

        components = _compute_local_components(remaining)
        for mapping in reversed(leader_mappings):
            resolved = mapping.join(
                components.toDF("component", "final"), "component", "left"
            )
            components = resolved.selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        if leader_mappings:
            components, _ = workspace.store(components)
            min_nodes = components.groupBy("component").agg(
                F.min("node").alias("least")
            )
            relabelled = join_null_safe(components, min_nodes, ["component"], "inner")
            components = relabelled.selectExpr("node", "least AS component")
        return write_scratch(components)[0]


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the root of each child in `edges`, a (child, parent) DataFrame with one row per child.

    Returns each child as `node`, with its `root` and its distance from that root as `depth`. Both
    are null if the path enters a cycle. Pointer jumping doubles the distance covered per iteration.
    """
    initial_paths = edges.toDF("node", "reached").selectExpr(
        "*", "1L AS depth", "false AS done"
    )
    paths, num_active = write_scratch(initial_paths)
    completed = paths.limit(0)
    while num_active:
        next_hops = paths.unionByName(completed).toDF(
            "reached", "further", "more_depth", "ends"
        )
        extended = (
            paths.where("NOT done")
            .join(next_hops, "reached", "left")
            .select(
                "node",
                coalesce("further", "reached").alias("reached"),
                (col("depth") + null_to_zero("more_depth")).alias("depth"),
                coalesce("ends", lit(True)).alias("done"),
            )
        )
        completed = completed.unionByName(paths.where("done"))
        paths, num_remaining = write_scratch(extended, counted="NOT done")
        # Each iteration completes the shortest acyclic path. No progress means only cycles remain.
        num_active = num_remaining if num_remaining < num_active else 0
    return paths.unionByName(completed).selectExpr(
        "node", "if(done, reached, NULL) AS root", "if(done, depth, NULL) AS depth"
    )
