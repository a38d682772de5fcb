"""Tests for the pruned graph and embedding clustering against brute-force comparison."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedloom.llm.embedding_dedup import GraphConfig, _search_tile, cluster_embeddings
from feedloom.llm.jobs import run_embedding_clustering
from feedloom.llm.pruned_graph import build_graph, range_search, robust_prune
from tests.llm.samples import embeddings, reference_components, make_invalid_vectors


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_near_duplicate_vectors(count: int) -> np.ndarray:
    """Generate random vectors with pairs either side of cosine 0.95 and a third in one cluster."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(count, 32))
    vectors[1::6] = vectors[2::6] + 0.3 * rng.normal(size=(count // 6, 32))
    vectors[::3] = vectors[0] + 0.1 * rng.normal(size=(count // 3, 32))
    vectors[[3, 6, 9]], vectors[5] = vectors[12], 7 * vectors[4]
    return vectors


def test_robust_prune_keeps_diverse_neighbours_and_drops_occluded_ones():
    angles = np.radians([0, 10, 20, -40])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = robust_prune(
        points, np.array([0]), np.array([[3, 2, -1, 1]]), degree=3, alpha=1.2
    )
    assert neighbours.tolist() == [[1, 3, -1]]


def test_range_search_from_medoids_has_high_recall_and_no_false_positives():
    points = l2_normalize(make_near_duplicate_vectors(1200))
    queries = l2_normalize(
        points + 0.04 * np.random.default_rng(1).normal(size=points.shape)
    )
    graph = build_graph(points, degree=16, beam=16, alpha=1.2)
    matches = range_search(
        points, graph, queries, np.full(len(queries), -1), 0.95, beam=16
    )
    ground_truth = queries @ points.T >= 0.95
    has_match = ground_truth.any(axis=1)
    assert not (matches & ~ground_truth).any()
    assert (
        matches.sum(axis=1)[has_match] / ground_truth.sum(axis=1)[has_match]
    ).mean() > 0.9


@pytest.mark.parametrize(
    "plan",
    [GraphConfig(shard_rows=100), GraphConfig(shard_rows=40, overlap=1, fanout=5)],
    ids=["hot shards", "deep tree that needs widening"],
)
def test_clusters_approximate_brute_force(spark, plan):
    vectors = make_near_duplicate_vectors(900).astype(np.float32)
    result = cluster_embeddings(embeddings(spark, enumerate(vectors)), 0.95, plan)
    _, n_links, components, is_representative = map(
        np.array, zip(*sorted(result.classes.collect()))
    )

    ground_truth = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= 0.95
    )
    expected_links = ground_truth.sum(axis=1) - 1
    min_ids = np.array(
        list(
            reference_components(
                range(900), np.argwhere(np.triu(ground_truth)).tolist()
            ).values()
        )
    )
    assert (
        n_links <= expected_links
    ).all() and n_links.sum() >= 0.95 * expected_links.sum()
    assert (min_ids[components] == min_ids).all() and (
        components == min_ids
    ).mean() > 0.98
    assert (
        is_representative == (components == np.arange(900))
    ).all() and result.recall >= 0.95


def test_match_in_later_shard_links_without_double_counting():
    tile = {
        "shard": 1,
        "asking": 0,
        "asked": 0,
        "slice": 0,
        "copies": 1,
        "shards": [0, 1],
    }
    rows = [
        tile | {"vec_id": 4, "vector": [1.0, 0.0], "neighbours": [7]},
        tile | {"vec_id": 7, "vector": [1.0, 0.1], "neighbours": [4]},
        tile | {"vec_id": 9, "vector": [0.0, 1.0], "neighbours": [7]},
    ]
    result = pa.table(_search_tile(pa.Table.from_pylist(rows), 0.95, beam=16))
    assert result.to_pydict() == {"vec_id": [4, 7], "n_links": [0, 0], "least": [4, 4]}


def test_recall_audit_samples_until_it_detects_rare_missed_links(spark, monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(60, 32)).astype(np.float32)
    sample_order = (
        spark.range(60)
        .selectExpr("id", "xxhash64(id, 0) AS lot")
        .orderBy("lot")
        .collect()
    )
    first, second = [row.id for row in sample_order if row.lot % 3 == 2][-2:]
    vectors[first] = vectors[second] + 0.01
    empty_links = spark.range(0).selectExpr(
        "id AS vec_id", "id AS n_links", "id AS least"
    )
    monkeypatch.setattr("feedloom.llm.embedding_dedup._links", lambda *_: empty_links)
    config = GraphConfig(audit_rows=20, widenings=0)
    with pytest.raises(RuntimeError, match="recall stayed at 0.000"):
        cluster_embeddings(embeddings(spark, enumerate(vectors)), 0.95, config)


def test_recall_is_none_without_links(spark):
    assert (
        cluster_embeddings(embeddings(spark, [(1, [1, 0]), (2, [0, 1])])).recall is None
    )


def test_invalid_vectors_form_singleton_clusters(spark):
    valid_rows = [
        (3, [1, 0, 0]),
        (1, [1, 0, 0]),
        (1, [1, 0, 0]),
        (2, [5, 1, 0]),
        (4, [-1, 0, 0]),
    ]
    invalid_rows = list(enumerate(make_invalid_vectors(3) * 2, 10))
    df = embeddings(spark, [*valid_rows, *invalid_rows, (None, [1, 0, 0])])
    linked = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    singletons = [(n, 0, n, True) for n in [4, *dict(invalid_rows)]]
    assert sorted(cluster_embeddings(df).classes.collect()) == linked + singletons


def test_empty_input_produces_no_clusters(spark):
    assert cluster_embeddings(embeddings(spark, [])).classes.collect() == []


def test_sample_link_counts_match_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    points = l2_normalize(np.array(table["embedding"].to_pylist()))
    rows = sorted(run_embedding_clustering(spark, sample_dir).collect())
    assert [row.n_links for row in rows] == (
        (points @ points.T >= 0.95).sum(axis=1) - 1
    ).tolist()
