"""Learn which words make a sentence toxic from a bounded sample of labelled texts.

Scores are max-pooled from words to sentences to texts, so a single insult is not diluted by the
surrounding text. Labelled texts may be single sentences or whole documents. Every sentence in a
clean text is clean, while a toxic text has at least one toxic sentence. Training alternates
between identifying those sentences and fitting the SVM (Andrews et al., "Support Vector Machines
for Multiple-Instance Learning", 2002).
"""

import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedloom.llm.arrays import (
    get_buffers,
    lengths_to_offsets,
    segment_ids,
    reduce_segments,
)
from feedloom.llm.batches import text_slices
from feedloom.llm.memo import PieceCache, get_or_build_cached
from feedloom.llm.split_words import SplitWordMatcher
from feedloom.llm.string_kernel import (
    KernelMachine,
    SubsequenceKernel,
    fit_kernel_machine,
)
from feedloom.llm.words import TokenizedTexts, build_shingle_sets

_NOT_ALPHANUMERIC = re.compile(r"[\W_]+")
_SPACED_LETTERS_PATTERN = re.compile(r"(?<!\w)\w(?:[.\-*]? \w(?!\w)){3,}")
_SPACED_LETTERS_PREFILTER = r" [^ ][.\-*]? [^ ][.\-*]? [^ ](?:[^a-zA-Z]|$)"
_SENTENCE_END = r"[.!?]\s|\n"
# Longer words are scored in overlapping windows of this many characters.
_WINDOW_SIZE = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `max_texts` and `max_bytes` limit the sample size per class."""

    max_texts: int = 4000
    max_bytes: int = 12 << 20
    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 1024
    clean_words_per_pass: int = 2000
    passes: int = 4
    cost: float = 10.0
    seed: int = 0


def _join_spaced_letters(texts: pa.Array) -> pa.Array:
    """Collapse spaced-out letters such as "s p e l l e d" into a single word."""
    is_candidate = pc.match_substring_regex(texts, _SPACED_LETTERS_PREFILTER)
    joined = [
        _SPACED_LETTERS_PATTERN.sub(lambda match: match[0].replace(" ", ""), text)
        for text in texts.filter(is_candidate).to_pylist()
    ]
    return pc.replace_with_mask(texts, is_candidate, pa.array(joined, texts.type))


def _extract_raw_words(texts: pa.Array) -> pa.Array:
    """Split each text into words, lightly normalized to reduce the number of distinct values."""
    word_lists = pc.utf8_split_whitespace(pc.ascii_lower(texts))
    return pa.ListArray.from_arrays(
        word_lists.offsets, pc.ascii_rtrim(word_lists.values, ".,;:!?")
    )


def _normalize_word(word: str) -> str:
    """Apply NFKC normalization, lowercase, and remove non-alphanumeric characters."""
    return _NOT_ALPHANUMERIC.sub("", unicodedata.normalize("NFKC", word).lower())


def _sliding_windows(word: str) -> list[str]:
    stride = _WINDOW_SIZE // 2
    return [
        word[start : start + _WINDOW_SIZE]
        for start in range(0, len(word) - stride, stride)
    ]


def word_margins(
    svm: KernelMachine, words: Sequence[str], weight_table: np.ndarray
) -> np.ndarray:
    """Return each normalized word's margin, using the maximum over windows for long words."""
    margins = svm.margins([word[:_WINDOW_SIZE] for word in words], weight_table)
    for i, word in enumerate(words):
        if len(word) > _WINDOW_SIZE:
            margins[i] = svm.margins(_sliding_windows(word), weight_table).max()
    return margins


@dataclass(frozen=True)
class ToxicityModel:
    """A kernel SVM with Platt scaling to convert a text's margin into a probability.

    The SVM also scores words that `split_insults` reassembles from adjacent fragments.
    """

    machine: KernelMachine
    slope: float
    intercept: float
    split_insults: SplitWordMatcher = SplitWordMatcher()

    @classmethod
    def uninformed(cls, prior: float) -> Self:
        """Return a constant model that predicts `prior` for every text."""
        return cls(
            KernelMachine(SubsequenceKernel()), 0.0, float(np.log(prior / (1 - prior)))
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic. Texts must be non-null."""
        words = _extract_raw_words(_join_spaced_letters(texts))
        margins = self._margins(words.values)
        max_margins = reduce_segments(
            np.maximum, margins, words.offsets.to_numpy(), self.machine.bias
        )
        for row_indices, rejoined in self.split_insults.rejoined(words):
            np.maximum.at(max_margins, row_indices, self._margins(rejoined))
        max_margins = np.maximum(max_margins, self.machine.bias, dtype=float)
        return pa.array(
            _sigmoid(self.slope * _dampen_margins(max_margins) + self.intercept)
        )

    def _margins(self, words: pa.Array) -> np.ndarray:
        packed_margins = get_or_build_cached(self, self._new_cache).lookup(
            words.cast(pa.binary())
        )
        return get_buffers(packed_margins, np.float32)[1]

    def _new_cache(self) -> PieceCache:
        weight_table = self.machine.weight_table()

        def compute_margins(words: list[bytes]) -> list[bytes]:
            normalized = [_normalize_word(word.decode()) for word in words]
            return (
                word_margins(self.machine, normalized, weight_table).view("V4").tolist()
            )

        return PieceCache(compute_margins)


def _dampen_margins(margins: np.ndarray) -> np.ndarray:
    """Scale down the part of each margin above 1, since the training loss ignores it."""
    return np.minimum(margins, 1 + (margins - 1) / 10)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class _Sentences:
    """Texts split into sentences, with words encoded as vocabulary ids."""

    words: np.ndarray
    sentence_offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: dict[str, int]) -> Self:
        """Tokenize the texts and add unseen words to `vocabulary` in place."""
        word_ids = []
        sentence_lengths = []
        sentence_counts = []
        for chunk in text_slices(texts):
            sentences = pc.split_pattern_regex(
                _join_spaced_letters(texts[chunk]), _SENTENCE_END
            )
            words = TokenizedTexts.from_lists(_extract_raw_words(sentences.flatten()))
            normalized = map(
                _normalize_word, words.distinct.to_numpy(zero_copy_only=False)
            )
            vocabulary_ids = [
                vocabulary.setdefault(word, len(vocabulary)) for word in normalized
            ]
            word_ids.append(np.array(vocabulary_ids, np.int32)[words.codes])
            sentence_lengths.append(np.diff(words.offsets))
            sentence_counts.append(pc.list_value_length(sentences).to_numpy())
        sentence_offsets = lengths_to_offsets(np.concatenate(sentence_lengths))
        text_offsets = sentence_offsets[
            lengths_to_offsets(np.concatenate(sentence_counts))
        ]
        return cls(np.concatenate(word_ids), sentence_offsets, text_offsets)

    def texts_with(self, vocabulary_size: int) -> np.ndarray:
        """Return the document frequency of each word."""
        counts = np.zeros(vocabulary_size, np.int64)
        for word_ids in np.split(self.words, self.text_offsets[1:-1]):
            counts[word_ids] += 1
        return counts

    def worst(self, scores: np.ndarray, min_score: float) -> np.ndarray:
        """Return each text's maximum word score, clamped to at least `min_score`."""
        max_scores = reduce_segments(
            np.maximum, scores[self.words], self.text_offsets, min_score
        )
        return np.maximum(max_scores, min_score)

    def witnesses(self, scores: np.ndarray, threshold: float) -> np.ndarray:
        """Return the top-scoring word ids of all texts and of sentences above `threshold`."""
        ids_by_score = np.argsort(scores, kind="stable")
        ranks = np.argsort(ids_by_score)[self.words]
        sentence_ranks = reduce_segments(np.maximum, ranks, self.sentence_offsets, -1)
        text_ranks = reduce_segments(np.maximum, ranks, self.text_offsets, -1)
        above_threshold = sentence_ranks[sentence_ranks >= np.sum(scores <= threshold)]
        return ids_by_score[np.union1d(above_threshold, text_ranks[text_ranks >= 0])]


def _deduplicate_texts(texts: pa.Array) -> pa.Array:
    """Drop near-duplicates of earlier texts, which would make all of their words appear toxic."""
    shingle_sets = [build_shingle_sets(texts[chunk], 3) for chunk in text_slices(texts)]
    sizes = np.concatenate([np.diff(offsets) for offsets, _ in shingle_sets])
    _, first_seen = np.unique(
        np.concatenate([hashes for _, hashes in shingle_sets]), return_index=True
    )
    return texts.filter(
        2 * np.bincount(segment_ids(sizes)[first_seen], minlength=len(sizes)) >= sizes
    )


def _signed_log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Return each word's log-likelihood ratio, positive if it skews toxic (Dunning, 1993)."""
    toxic_share = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + clean_counts.sum() + 2
    )
    total = np.maximum(toxic_counts + clean_counts, 1)
    ratio = toxic_counts * np.log(np.maximum(toxic_counts, 1) / (total * toxic_share))
    ratio += clean_counts * np.log(
        np.maximum(clean_counts, 1) / (total * (1 - toxic_share))
    )
    return ratio * np.sign(toxic_counts - total * toxic_share)


def _generate_insertion_variants(word: str, rng: np.random.Generator) -> list[str]:
    letters = map(chr, rng.integers(ord("a"), ord("z") + 1, len(word) - 1))
    return [word[:i] + letter + word[i:] for i, letter in enumerate(letters, 1)]


def _calibrate(
    toxic_margins: np.ndarray, clean_margins: np.ndarray, prior: float
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, reweighting the classes to match `prior`."""
    sizes = [len(toxic_margins), len(clean_margins)]
    features = np.column_stack(
        [
            _dampen_margins(np.concatenate([toxic_margins, clean_margins])),
            np.ones(sum(sizes)),
        ]
    )
    targets = np.repeat([1 - 1 / (sizes[0] + 2), 1 / (sizes[1] + 2)], sizes)
    weights = np.repeat(np.array([prior, 1 - prior]) * sum(sizes) / sizes, sizes)
    coefs, ridge = np.zeros(2), np.eye(2) * 0.1
    for _ in range(50):
        probs = _sigmoid(features @ coefs)
        hessian = (features.T * weights * probs * (1 - probs)) @ features + ridge
        coefs -= np.linalg.solve(
            hessian, features.T @ (weights * (probs - targets)) + ridge @ coefs
        )
    return float(coefs[0]), float(coefs[1])


def fit_model(
    toxic_texts: pa.Array, clean_texts: pa.Array, prior: float, config: TrainingConfig
) -> ToxicityModel:
    """Fit a model on sampled texts, where `prior` is the toxic fraction before sampling.

    Each pass relabels the sentences of the toxic texts and mines hard negatives: the clean words
    that the previous SVM scored highest. High-confidence toxic words are augmented with
    single-letter insertions, and the model also detects them when they are split by spaces.
    """
    vocabulary: dict[str, int] = {}
    toxic = _Sentences.of(_deduplicate_texts(toxic_texts), vocabulary)
    clean = _Sentences.of(clean_texts, vocabulary)
    words = np.array(list(vocabulary), object)
    toxic_counts = toxic.texts_with(len(words))
    clean_counts = clean.texts_with(len(words))
    has_valid_length = np.array([0 < len(word) <= _WINDOW_SIZE for word in words], bool)
    llr = _signed_log_likelihood_ratio(toxic_counts, clean_counts)
    # A word is a positive candidate if most texts containing it are toxic, tolerating label noise.
    toxic_weight = prior / (1 - prior) * len(clean_texts) / len(toxic_texts)
    is_candidate = (
        has_valid_length & (llr > 0) & (toxic_counts * toxic_weight > 2 * clean_counts)
    )
    negative_pool = np.flatnonzero(
        has_valid_length & ~is_candidate & (clean_counts > 0)
    )
    if not is_candidate.any():
        return ToxicityModel.uninformed(prior)

    rng = np.random.default_rng(config.seed)
    llr_threshold = np.log(len(words) + 1)
    scores, threshold = llr, llr_threshold
    difficulty = clean_counts * rng.random(len(words))
    negatives = negative_pool[:0]
    for _ in range(config.passes):
        positives = toxic.witnesses(np.where(is_candidate, scores, -np.inf), threshold)
        positives = positives[is_candidate[positives]]
        positives = positives[np.argsort(-llr[positives])]
        hard_negatives = negative_pool[
            np.argsort(-difficulty[negative_pool])[: config.clean_words_per_pass]
        ]
        negatives = np.union1d(negatives, hard_negatives)
        confidence = np.minimum(llr[positives] / llr_threshold, 1) ** 2
        confident_positives = positives[
            (llr[positives] > llr_threshold) & (clean_counts[positives] == 0)
        ]
        toxic_words = words[confident_positives]
        variants = [
            variant
            for word in toxic_words
            for variant in _generate_insertion_variants(word, rng)
        ]
        positive_examples = [*words[positives], *variants]
        sample_weights = np.concatenate(
            [confidence, np.ones(len(variants) + len(negatives))]
        )
        toxic_landmarks = words[positives[: config.landmarks // 2]]
        svm = fit_kernel_machine(
            config.kernel,
            words=[*positive_examples, *words[negatives]],
            signs=np.repeat([1.0, -1.0], [len(positive_examples), len(negatives)]),
            costs=config.cost * sample_weights,
            landmarks=[*toxic_landmarks, *words[hard_negatives]][: config.landmarks],
        )
        scores = word_margins(svm, words, svm.weight_table())
        threshold = 0.0
        difficulty = scores
    margins = toxic.worst(scores, svm.bias), clean.worst(scores, svm.bias)
    split_word_matcher = SplitWordMatcher.of(toxic_words, words[clean_counts > 0])
    return ToxicityModel(svm, *_calibrate(*margins, prior), split_word_matcher)
