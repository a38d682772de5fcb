"""Tests for the subsequence kernel against brute force and the classifier on unseen texts."""

import random
import string
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedloom.llm.jobs import run_toxicity_scoring
from feedloom.llm.split_words import SplitWordMatcher
from feedloom.llm.string_kernel import SubsequenceKernel, fit_kernel_machine
from feedloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from feedloom.llm.toxicity_model import TrainingConfig, fit_model
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_labelled_sentences,
)

WORDS = ["idiot", "idxiot", "idiom", "banana", "a", "ñandú", "aaaa"]


def reference_kernel(kernel: SubsequenceKernel, first: str, second: str) -> float:
    def to_unit_vector(word: str) -> dict[str, float]:
        padded, weights = f" {word} ", Counter()
        for order in kernel.orders:
            for indices in combinations(range(len(padded)), order):
                if (skips := indices[-1] - indices[0] + 1 - order) <= kernel.max_skips:
                    weights["".join(padded[i] for i in indices)] += kernel.decay**skips
        norm = np.linalg.norm(list(weights.values()))
        return {subsequence: weight / norm for subsequence, weight in weights.items()}

    second_vector = to_unit_vector(second)
    return sum(
        weight * second_vector.get(key, 0)
        for key, weight in to_unit_vector(first).items()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_sentences(600, random.Random(0))
    docs = make_documents(
        spark, [*enumerate(text for text, _ in rows), (None, "x"), (-1, None)]
    )
    labels = [(n, toxic) for n, (_, toxic) in enumerate(rows)] + [
        (None, 1),
        (-1, 1),
        (0, None),
    ]
    return train_toxicity(
        docs, spark.createDataFrame(labels * 2, "doc_id long, toxic int")
    )


def test_kernel_matches_brute_force_reference():
    kernel = SubsequenceKernel()
    expected = [
        [reference_kernel(kernel, first, second) for second in WORDS] for first in WORDS
    ]
    assert kernel.gram(WORDS, WORDS) == pytest.approx(np.array(expected), abs=1e-5)


def test_weight_table_matches_kernel_sum_over_landmarks():
    kernel = SubsequenceKernel()
    labels = np.array([1.0, 1, -1, -1, -1, -1, -1])
    classifier = fit_kernel_machine(
        kernel, WORDS, labels, np.full(len(WORDS), 100.0), WORDS[:4]
    )
    expected = (
        kernel.gram(WORDS, classifier.landmarks) @ classifier.coefficients
        + classifier.bias
    )
    assert classifier.margins(WORDS) == pytest.approx(expected, abs=1e-4)
    assert (labels * expected > 0.9).all()


@pytest.mark.parametrize(
    "insult",
    [
        "IDIOT!",
        "i.d.i.o.t",
        "i d i o t",
        "idxiot",
        "imbecqile",
        "stuupid",
        "mor*on",
        "ｍｏｒｏｎ",
    ],
)
def test_detects_obfuscated_insults(model, insult):
    (score,) = model.probabilities(
        pa.array([f"the teacher said {insult} today"])
    ).to_pylist()
    assert score >= TOXICITY_THRESHOLD


@pytest.mark.parametrize(
    "insult", ["id iot", "St up id!", "im be ci le", "mo, ro . n", "m o ron"]
)
def test_split_and_unsplit_insults_score_equally(model, insult):
    unsplit = "".join(filter(str.isalpha, insult))
    texts = pa.array(
        [f"the teacher said {variant} today" for variant in (insult, unsplit)]
    )
    split_score, unsplit_score = model.probabilities(texts).to_pylist()
    assert split_score == unsplit_score >= TOXICITY_THRESHOLD


def test_does_not_rejoin_across_texts_or_from_only_benign_words():
    matcher = SplitWordMatcher.of(
        ["blockhead", "idiot"], ["block", "head", "id", "garden"]
    )
    texts = [
        ["block", "head"],
        [],
        ["id"],
        ["iot"],
        ["a", "id", "iot"],
        ["blo", "ck", "head", "i"],
    ]
    matches = [
        (rows.tolist(), words.to_pylist())
        for rows, words in matcher.rejoined(pa.array(texts))
    ]
    assert matches == [([4], ["idiot"]), ([5], ["blockhead"])]


def test_learns_and_rejoins_large_insult_vocabulary():
    # Synthetic insults: random letters followed by a shared suffix.
    rng = random.Random(0)
    insults = [
        "".join(rng.choices(string.ascii_lowercase, k=5)) + "zq" for _ in range(600)
    ]
    benign_words = [f"word{n}" for n in range(50)]
    toxic = [
        f"{word} {insult}"
        for insult in insults
        for word in rng.sample(benign_words, 12)
    ]
    clean = [" ".join(rng.choices(benign_words, k=4)) for _ in toxic]
    model = fit_model(pa.array(toxic), pa.array(clean), 0.5, TrainingConfig())
    assert set(model.split_insults.targets) == set(insults)
    split_texts = pa.array([f"word1 {insult[:3]} {insult[3:]}" for insult in insults])
    assert model.probabilities(split_texts).to_numpy().min() >= TOXICITY_THRESHOLD


def test_classifies_unseen_sentences(model):
    texts, labels = zip(*generate_labelled_sentences(300, random.Random(1)))
    assert (
        model.probabilities(pa.array(texts)).to_numpy() >= TOXICITY_THRESHOLD
    ).tolist() == list(labels)


def test_keeps_edge_case_rows_and_drops_long_text_with_one_insult(model, docs_of):
    docs = docs_of([*EDGE_CASE_ROWS, (50, "the garden is green. " * 30_000 + "moron")])
    scores = [
        row.score for row in score_toxicity(docs, model, output="score").collect()
    ]
    assert scores[0] == scores[1] == min(scores) >= 0 and scores[5] == scores[6]
    assert drop_toxic(docs, model).collect() == docs_of(EDGE_CASE_ROWS).collect()
    assert score_toxicity(docs_of([]), model).collect() == []


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, docs_of, labels, score
):
    docs = docs_of([(1, "one"), (2, "two")])
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    scored_df = score_toxicity(
        docs, train_toxicity(docs, labels_df, TrainingConfig(max_texts=1))
    )
    assert [row.toxicity for row in scored_df.collect()] == pytest.approx(
        [score, score]
    )


def test_held_out_set_has_high_recall_and_low_false_positive_rate(spark, large_dir):
    labels = pq.read_table(f"{large_dir}/labels.parquet").to_pandas()
    scores = run_toxicity_scoring(spark, large_dir).toArrow().to_pandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(labels)
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.9
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.02
