"""Tests for multi-probe LSH against brute-force nearest neighbour search."""

from collections import defaultdict
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedloom.llm.jobs import run_neighbour_search
from feedloom.llm.neighbours import LshConfig, nearest_neighbours
from feedloom.llm.stable_hashing import perturbations
from tests.llm.samples import embeddings, make_invalid_vectors

FAST_PROBING = LshConfig(probes=64, widths=(1.0, 3.0), sample_queries=50)


def validate_and_compute_recall(
    rows: list, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Assert that the ranks and scores in `rows` are correct, and return recall@k."""
    neighbours_by_query = defaultdict(list)
    for row in sorted(rows):
        neighbours_by_query[row.query_id].append(row)
    assert sorted(neighbours_by_query) == list(query_ids)
    hits, vectors_f64 = 0, vectors.astype(float)
    for query_id, neighbours in neighbours_by_query.items():
        scores = (vectors_f64 * vectors_f64[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[row.vec_id] for row in neighbours]
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(query_ids))


def test_probes_cover_all_adjacent_buckets_ordered_by_boundary_distance():
    probes = perturbations(3, 1000)
    expected = {
        frozenset(boundaries) - {None}
        for boundaries in product(*([None, j, 5 - j] for j in range(3)))
    }
    assert len(probes) == 27 and set(map(frozenset, probes)) == expected
    assert probes[:5] == [(), (0,), (1,), (0, 1), (2,)] and probes[-1] == (3, 4, 5)


def test_recall_on_skewed_clusters_with_varying_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, 24))[rng.integers(60, size=3000)]
    vectors += 0.3 * rng.normal(size=vectors.shape)
    vectors *= rng.uniform(0.7, 1, (3000, 1))
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32)
    df = embeddings(spark, enumerate(vectors))
    config = replace(FAST_PROBING, task_rows=400)
    result = nearest_neighbours(df, df.where("vec_id % 10 = 0"), 10, config)
    assert (
        validate_and_compute_recall(
            result.neighbours.collect(), vectors, range(0, 3000, 10), 10
        )
        >= 0.9
    )
    assert result.recall >= 0.95 and result.scored_share < 0.5


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0, 0]),
        (1, [-4, 0, 0]),
        (3, [2, 1, 0]),
        (2, [2, 0, 1]),
        (2, [2, 0, 1]),
    ]
    df = embeddings(
        spark, [*valid_rows, (None, [9, 9, 9]), *enumerate(make_invalid_vectors(3), 10)]
    )
    queries = df.where("vec_id = 0 OR vec_id >= 10")
    neighbours = nearest_neighbours(
        df, queries, 20, replace(FAST_PROBING, target_recall=0.0)
    ).neighbours
    assert sorted(neighbours.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -4.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]], ids=["empty", "one row"])
def test_returns_no_neighbours_without_candidates(spark, rows):
    df = embeddings(spark, rows)
    assert nearest_neighbours(df, df, 5).neighbours.collect() == []


def test_recall_on_sample_embeddings(spark, large_dir):
    table = pq.read_table(f"{large_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist(), np.float32)
    rows = run_neighbour_search(spark, large_dir).collect()
    assert (
        validate_and_compute_recall(rows, vectors, range(0, len(vectors), 20), 20)
        >= 0.9
    )
