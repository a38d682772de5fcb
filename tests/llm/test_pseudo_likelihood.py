"""Tests for the window network's gradient and pseudo-likelihood scores on unseen texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedloom.llm.jobs import run_pseudo_likelihood_scoring
from feedloom.llm.pseudo_likelihood import (
    count_tokens,
    score_pseudo_likelihood,
    train_masked_model,
)
from feedloom.llm.window_network import WindowNetwork
from tests.llm.samples import EDGE_CASE_ROWS, make_documents

PAIRS = [(f"left{n}", f"right{n}") for n in range(12)]


def generate_paired_text(rng: random.Random) -> str:
    """Generate synthetic text in which each left word is followed by its matching right word."""
    return " ".join(word for pair in rng.choices(PAIRS, k=150) for word in pair)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    return train_masked_model(
        make_documents(spark, [(n, generate_paired_text(rng)) for n in range(1200)])
    )


def score_tokens(model, text: str) -> np.ndarray:
    return model.token_scores(pa.array([text]))[1]


def test_gradient_matches_finite_differences():
    network = WindowNetwork(5, 1, 2, 3, 4)
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=len(network.initial(np.zeros(4), 0)))
    batch = rng.integers(5, size=(9, 2)), rng.integers(4, size=9)
    baseline = network.log_probabilities(parameters, *batch).sum()
    perturbed = [
        network.log_probabilities(parameters + delta, *batch).sum()
        for delta in 1e-6 * np.eye(len(parameters))
    ]
    assert network.gradient(parameters, *batch) == pytest.approx(
        (baseline - perturbed) / 1e-6, abs=1e-4
    )


def test_counts_all_tokens(docs_of):
    counts = count_tokens(
        docs_of(enumerate(["The cat, the CAT. (the) dog", "", "dog dog the"]))
    )
    assert sorted(row.n for row in counts.collect()) == [2, 3, 4]


def test_predicts_tokens_from_left_and_right_context(model):
    scores = score_tokens(model, generate_paired_text(random.Random(1)))
    assert scores[0::2].mean() > np.log(0.8) and scores[1::2].mean() > np.log(0.8)


def test_shuffled_words_score_lower(model):
    words = generate_paired_text(random.Random(2)).split()
    shuffled = random.Random(3).sample(words, len(words))
    assert (
        score_tokens(model, " ".join(shuffled)).sum()
        < 5 * score_tokens(model, " ".join(words)).sum()
    )


def test_masked_token_probabilities_sum_to_one(model):
    candidates = [word for pair in PAIRS for word in pair] + ["unknown"]
    scores = [
        score_tokens(model, f"left1 right1 {word} right5 left2")[2]
        for word in candidates
    ]
    assert np.exp(scores).sum() == pytest.approx(1, abs=1e-4)


def test_scores_edge_case_rows_fully_and_independently(model, docs_of):
    rows = score_pseudo_likelihood(docs_of(EDGE_CASE_ROWS), model).collect()
    for row, (doc_id, text) in zip(rows, EDGE_CASE_ROWS, strict=True):
        assert (row.doc_id, row.n_tokens) == (
            doc_id,
            len((text or "").encode().split()),
        )
        assert row.log_likelihood == pytest.approx(
            score_tokens(model, text or "").sum(), rel=1e-5
        )
        assert (row.perplexity is None) == (row.n_tokens == 0)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_trains_on_empty_and_edge_case_input(docs_of, rows):
    model = train_masked_model(docs_of(rows), vocabulary_size=50, shares=[1])
    assert score_pseudo_likelihood(docs_of(rows), model).count() == len(rows)
    assert np.isfinite(score_tokens(model, "word1 never seen")).all()


def test_scores_out_of_vocabulary_tokens_by_frequency(docs_of, like_a_cluster):
    counts = {"the": 6000, "a": 5000, "garden": 20, "gate": 5, "xqzt": 1}
    corpus = " ".join(Counter(counts).elements())
    model = train_masked_model(docs_of([(1, corpus)]), vocabulary_size=2, shares=[1])
    word_scores = score_pseudo_likelihood(
        docs_of(enumerate([*counts, "unseen"])), model
    ).collect()
    probabilities = np.exp([row.log_likelihood for row in word_scores])
    assert probabilities[2:] / probabilities[-1] == pytest.approx(
        [20, 5, 1, 1], rel=1e-4
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-4)

    texts = [
        (7, "gate the garden gate xqzt"),
        (7, "gate"),
        (None, "garden new"),
        (None, ""),
    ]
    rows = score_pseudo_likelihood(docs_of(texts), model).collect()
    for row, (doc_id, text) in zip(rows, texts, strict=True):
        assert row.doc_id == doc_id
        assert row.log_likelihood == pytest.approx(
            score_tokens(model, text).sum(), rel=1e-5
        )


def test_corpus_perplexity_beats_uniform_baseline(spark, sample_dir, sample_texts):
    scores = run_pseudo_likelihood_scoring(spark, sample_dir).toArrow().to_pandas()
    word_counts = Counter(
        word for text in sample_texts.values() for word in text.encode().split()
    )
    assert (
        len(scores) == len(sample_texts)
        and scores.n_tokens.sum() == word_counts.total()
    )
    assert (
        np.exp(-scores.log_likelihood.sum() / word_counts.total())
        < len(word_counts) / 10
    )
