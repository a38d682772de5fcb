"""Tests for the Jaccard similarity join and its R-tree against brute-force comparison."""

import random
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pytest

from feedloom.llm import jaccard_join, jobs_sql
from feedloom.llm.count_tree import MIXED, BoundingBoxes, candidate_pairs
from feedloom.llm.jaccard_join import (
    SimilarityConfig,
    TaskSizes,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from feedloom.llm.jaccard_links import jaccard_link_counts
from feedloom.llm.jobs import run_jaccard_clustering
from feedloom.llm.prefix_blocks import CountingConfig
from feedloom.operators import joins
from tests.comparing import assert_matches_sql, shuffle_row_counts, collect_sorted
from tests.llm.samples import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, reference_components


def reference_clusters(rows: list[tuple], similarity: SimilarityConfig) -> list[tuple]:
    shingles, size = {}, similarity.shingle_words
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - size + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + size]) for start in starts}
    links = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= similarity.percent * len(shingles[a] | shingles[b])
    ]
    n_links = Counter(chain(*links))
    components = reference_components(shingles, links)
    return sorted((n, len(shingles[n]), components[n], n_links[n]) for n in shingles)


def make_near_duplicate_corpus(rng: random.Random) -> list[tuple]:
    """Generate texts with one large near-duplicate cluster, edit chains and a shared passage."""

    def random_words(count: int) -> list[str]:
        return [f"w{rng.randrange(300)}" for _ in range(count)]

    def mutate(text: list[str]) -> list[str]:
        pos = rng.randrange(len(text))
        return (
            text[:pos] + random_words(rng.randrange(2)) + text[pos + rng.randrange(2) :]
            or text
        )

    base_text = random_words(70)
    passage = random_words(40)
    texts = []
    for _ in range(25):
        texts.append(random_words(rng.choice([1, 3, 20, 60, 150])))
        for _ in range(5):
            texts.append(mutate(texts[-1]))
    texts += [mutate(mutate(base_text) if n % 2 else base_text) for n in range(150)]
    texts += [passage + random_words(rng.randrange(12)) for _ in range(80)]
    ids = rng.sample(range(-(2**61), 2**61), len(texts) + len(EDGE_CASE_TEXTS))
    return list(zip(ids, [*map(" ".join, texts), *EDGE_CASE_TEXTS]))


def make_pairs_and_star_corpus() -> list[tuple]:
    """Generate 60 isolated pairs, plus 12 pairs (ids from 1000) connected only through a hub."""

    def make_text(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}-{n}" for n in range(count))

    hub = make_text("hub", 20)
    isolated_pairs = [(n, make_text(f"pair{n // 2}", 10 + n % 2)) for n in range(120)]
    spokes = [
        (1000 + n, f"{hub} {make_text(f'ray{n // 2}', 4 + n % 2)}") for n in range(24)
    ]
    return [*isolated_pairs, *spokes, (2000, hub)]


def test_rtree_returns_exactly_the_pairs_passing_the_overlap_bound():
    rng, count = np.random.default_rng(0), 700
    points = rng.integers(9, size=(12, 16))[rng.integers(12, size=count)]
    points = (points + rng.integers(2, size=points.shape)).astype(np.uint8)
    sizes = points.sum(axis=1, dtype=np.int64)
    tiles = rng.integers(3, size=count)
    sides = rng.integers(MIXED, 2, count)
    components = rng.integers(40, size=count)
    boxes = BoundingBoxes(points, sizes, sizes, tiles, tiles, sides, components)
    actual = [
        sorted(pair) for a, b, _ in candidate_pairs(boxes, 88) for pair in zip(a, b)
    ]

    overlap = np.minimum(points[:, None], points).sum(axis=2, dtype=np.int64)
    expected = 100 * overlap >= 88 * (sizes[:, None] + sizes - overlap)
    expected &= (tiles[:, None] == tiles) & (components[:, None] != components)
    expected &= (sides[:, None] != sides) | (sides == MIXED)
    assert sorted(actual) == np.argwhere(np.triu(expected)).tolist() != []


@pytest.mark.parametrize(
    "similarity, sizes",
    [
        (SimilarityConfig(4, 85), TaskSizes(4, 24, CountingConfig(3000))),
        (SimilarityConfig(1, 93), TaskSizes()),
    ],
    ids=["small tasks", "single words"],
)
def test_clusters_and_link_counts_match_brute_force(docs_of, similarity, sizes):
    rows = make_near_duplicate_corpus(random.Random(similarity.percent))
    link_counts = jaccard_link_counts(docs_of(rows), similarity, sizes)
    clusters = link_counts.select("doc_id", "n_shingles", "component_id", "n_links")
    assert sorted(clusters.collect()) == reference_clusters(rows, similarity)


@pytest.mark.usefixtures("like_a_cluster")
def test_later_passes_skip_converged_documents(docs_of, monkeypatch):
    original_tiles = jaccard_join._tiles
    original_verified = jaccard_join._verified
    searched_ids = []
    shuffle_counts = []

    def spy_tiles(members, *args):
        searched_ids.append({row.doc_id for row in members.collect()})
        return original_tiles(members, *args)

    def spy_verified(*args):
        shuffle_counts.append(
            max(shuffle_row_counts(original_verified(*args)), default=0)
        )
        return original_verified(*args)

    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    monkeypatch.setattr(jaccard_join, "_verified", spy_verified)
    rows = make_pairs_and_star_corpus()
    similarity = SimilarityConfig(1, 80)
    clusters = cluster_by_jaccard(docs_of(rows), similarity)
    expected = [row[:3] for row in reference_clusters(rows, similarity)]
    assert collect_sorted(clusters, "doc_id", "n_shingles", "component_id") == expected
    assert [min(ids) for ids in searched_ids] == [0, 0, 1000]
    assert 0 < max(shuffle_counts[1:]) <= 24


def test_edge_case_rows_cluster_correctly_with_broadcast_disabled(docs_of, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    rows = [(-2, None), (-1, ""), *make_pairs_and_star_corpus()]
    similarity = SimilarityConfig(1, 80)
    clusters = cluster_by_jaccard(
        docs_of([*rows, *rows[::2], (None, rows[-1][1])]), similarity
    )
    expected = [row[:3] for row in reference_clusters(rows, similarity)]
    assert collect_sorted(clusters, "doc_id", "n_shingles", "component_id") == expected


def test_drop_near_duplicates_keeps_one_row_per_cluster(docs_of):
    letters = "a b c d e f g h i"
    boundary_rows = [(30, letters.upper()), (31, letters[:-2]), (32, letters[:-6])]
    docs = docs_of([*EDGE_CASE_ROWS, *boundary_rows, (None, "no id")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    ids = Counter(row.doc_id for row in deduplicated.collect())
    assert ids == Counter([*range(-3, 3), *range(4, 9), 30, 32, None, None])


def test_link_counts_include_duplicate_content_but_not_duplicate_ids(docs_of):
    chain_of_three = [(1, "a b c d"), (2, "a b c d e"), (3, "b c d e")]
    edge_cases = [
        (4, "D C B A"),
        (4, "D C B A"),
        (None, "a b c d"),
        (5, None),
        (6, None),
        (7, " "),
    ]
    link_counts = jaccard_link_counts(
        docs_of(chain_of_three + edge_cases), SimilarityConfig(1, 80)
    )
    actual = link_counts.select(
        "doc_id", "representative", "component_id", "n_links"
    ).collect()
    linked = [(1, 1, 1, 2), (2, 2, 1, 3), (3, 3, 1, 1), (4, 1, 1, 2)]
    assert sorted(actual) == [*linked, (5, 5, 5, 0), (6, 6, 6, 0), (7, 7, 7, 0)]


def test_empty_input_produces_no_clusters(docs_of):
    assert drop_near_duplicates(docs_of([])).collect() == []
    assert jaccard_link_counts(docs_of([])).collect() == []


def test_corpus_clusters_match_reference_sql(spark, sample_dir):
    clusters = run_jaccard_clustering(spark, sample_dir)
    assert assert_matches_sql(clusters, jobs_sql.JACCARD_CLUSTERING_SQL, sample_dir)
