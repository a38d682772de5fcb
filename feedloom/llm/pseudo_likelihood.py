"""Score documents by masked pseudo-likelihood, using a network trained on the corpus itself.

Each token is masked in turn and predicted from its left and right context. The sum of these
log-probabilities is the document's score (Salazar et al., "Masked Language Model Scoring",
2020). The softmax is factored: the network predicts a token's frequency class, and the corpus
counts give its probability within that class.

Spark counts every token and trains for one epoch. Each task runs gradient descent on its partition
from the same parameters, and the results are averaged by tree aggregation (McDonald et al., 2010).
Only the most frequent tokens and the parameters, both of fixed size, are collected. Counts for all
other tokens (the tail) stay in a table that grows with the corpus and is joined at scoring time.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exp,
    expr,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from feedloom.llm.arrays import (
    get_buffers,
    list_array,
    segment_ids,
    reduce_segments,
    find_segment_offsets,
    mix64,
)
from feedloom.llm.batches import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    map_groups,
    sliced,
    select_texts,
)
from feedloom.llm.window_network import AdaGradOptimizer, WindowNetwork
from feedloom.llm.words import TokenizedTexts, hash_words
from feedloom.session import Workspace, write_scratch

_PUNCTUATION = ".,;:!?\"'()[]{}"
# Input id 0 is padding. Rare words are hashed by suffix into the ids that follow it.
_SUFFIX_BUCKETS = 511
_BATCH_TOKENS = 2048
# Parameters are averaged in blocks. The fan-in caps how many task results are merged at a time.
_NUM_BLOCKS = 16
_AVERAGING_FAN_IN = 256


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split into ASCII-lowercased words and strip surrounding punctuation. Tokens may be empty."""
    words = TokenizedTexts.of(texts)
    trimmed = pc.ascii_trim(words.distinct, _PUNCTUATION).dictionary_encode()
    return TokenizedTexts(
        words.offsets, trimmed.indices.to_numpy().take(words.codes), trimmed.dictionary
    )


def _suffix_input_ids(words: pa.Array) -> np.ndarray:
    offsets, data = get_buffers(words)
    padded = np.append(data, np.uint8(0))
    suffixes = np.zeros(len(words), np.int64)
    for i in (1, 2, 3):
        suffixes = (
            suffixes << 8 | padded[np.where(np.diff(offsets) >= i, offsets[1:] - i, -1)]
        )
    return 1 + (mix64(suffixes) % _SUFFIX_BUCKETS).astype(np.int64)


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return the count `n` of each `token` in the `text` column. Tokens are identified by hash."""

    def count_per_batch(batches: Batches) -> Iterator[Columns]:
        for batch in sliced(batches, 8 * SLICE_BYTES):
            tokens = _tokenize(batch["text"])
            counts = np.bincount(tokens.codes, minlength=len(tokens.distinct))
            hashes = hash_words(tokens.distinct).view(np.int64)
            yield {"token": hashes[counts > 0], "n": counts[counts > 0]}

    partial_counts = map_batches(
        texts.select("text"), count_per_batch, "token long, n long"
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("n"))


class _MaskedBatch(NamedTuple):
    """A batch of tokens: their positions (`places`) in the padded `inputs` and target `ranks`."""

    offsets: np.ndarray
    inputs: np.ndarray
    places: np.ndarray
    ranks: np.ndarray
    # Hashes of the out-of-vocabulary tokens (rank -1), in order.
    tail: np.ndarray

    def windows(self, indices: np.ndarray | slice, radius: int) -> np.ndarray:
        """Return the context window of each selected token, excluding the token itself."""
        positions = self.places[indices]
        shifts = [distance for distance in range(-radius, radius + 1) if distance]
        return np.stack(
            [self.inputs.take(positions + shift) for shift in shifts], 1, dtype=np.intp
        )

    def tail_by_text(self) -> pa.Array:
        """Return each text's tail token counts as a list of (`token`, `times`) structs."""
        text_ids = segment_ids(np.diff(self.offsets))[self.ranks < 0]
        tokens = self.tail[np.lexsort((self.tail, text_ids))]
        runs = find_segment_offsets(text_ids, tokens)
        counts = pa.StructArray.from_arrays(
            [tokens[runs[:-1]], np.diff(runs)], ["token", "times"]
        )
        return list_array(
            np.searchsorted(text_ids[runs[:-1]], np.arange(len(self.offsets))), counts
        )


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens by rank. The arrays' last entry is for a tail token seen once."""

    tokens: pd.Index
    classes: np.ndarray
    log_shares: np.ndarray
    log_priors: np.ndarray

    @classmethod
    def of(cls, top_tokens: pa.Table, total: int, n_classes: int) -> Self:
        """Bin `top_tokens` into classes of roughly equal mass, reserving the last for the tail."""
        counts = top_tokens["n"].to_numpy()
        top_classes = (
            (np.cumsum(counts) - counts) * (n_classes - 1) // max(counts.sum(), 1)
        )
        class_ids = np.append(top_classes, n_classes - 1)
        # Reserve one pseudo-count for tokens not seen in the corpus.
        masses = np.append(counts, total - counts.sum() + 1)
        class_masses = np.bincount(class_ids, masses, n_classes)
        log_shares = np.log(masses / class_masses[class_ids])
        log_shares[-1] -= math.log(masses[-1])
        log_priors = np.log((class_masses + 1e-3) / (total + 1))
        return cls(
            pd.Index(top_tokens["token"].to_numpy()), class_ids, log_shares, log_priors
        )

    def mask(self, texts: pa.Array, network: WindowNetwork) -> _MaskedBatch:
        """Encode texts as network input ids, with padding between texts."""
        tokens = _tokenize(texts)
        hashes = hash_words(tokens.distinct).view(np.int64)
        ranks = self.tokens.get_indexer(hashes)
        dedicated_ids = ranks + 1 + _SUFFIX_BUCKETS
        has_dedicated_id = (ranks >= 0) & (dedicated_ids < network.inputs)
        input_ids = np.where(
            has_dedicated_id, dedicated_ids, _suffix_input_ids(tokens.distinct)
        )
        positions = (segment_ids(np.diff(tokens.offsets)) + 1) * network.reach
        positions += np.arange(len(positions))
        inputs = np.zeros(len(positions) + (len(texts) + 1) * network.reach, np.int32)
        inputs[positions] = input_ids.take(tokens.codes)
        ranks = ranks.take(tokens.codes)
        return _MaskedBatch(
            tokens.offsets,
            inputs,
            positions,
            ranks,
            hashes.take(tokens.codes[ranks < 0]),
        )


def _build_vocabulary_and_tail(
    texts: DataFrame, size: int, n_classes: int
) -> tuple[Vocabulary, DataFrame]:
    """Return a vocabulary of the `size` most frequent tokens and a table of counts for the rest."""
    with Workspace(texts.sparkSession, "token-counts") as workspace:
        counts, total = workspace.store(count_tokens(texts), counted="n")
        # Materialize first so the per-task top-k candidates are merged on an executor.
        top_df, _ = workspace.store(counts.orderBy(desc("n"), "token").limit(size))
        top_tokens = top_df.toArrow().sort_by(
            [("n", "descending"), ("token", "ascending")]
        )
        tail_counts, _ = write_scratch(counts.join(broadcast(top_df), "token", "anti"))
    return Vocabulary.of(top_tokens, total, n_classes), tail_counts


@dataclass(frozen=True)
class Predictor:
    """A trained network and its vocabulary, small enough (a few MB) to ship with each task."""

    network: WindowNetwork
    vocabulary: Vocabulary
    parameters: np.ndarray

    def partial_scores(self, texts: pa.Array) -> tuple[_MaskedBatch, np.ndarray]:
        """Return tokens and their log-probabilities, without the log-count term for tail tokens."""
        masked = self.vocabulary.mask(texts, self.network)
        targets = self.vocabulary.classes[masked.ranks]
        scores = self.vocabulary.log_shares[masked.ranks]
        for start in range(0, len(scores), _BATCH_TOKENS):
            chunk = slice(start, start + _BATCH_TOKENS)
            windows = masked.windows(chunk, self.network.reach)
            scores[chunk] += self.network.log_probabilities(
                self.parameters, windows, targets[chunk]
            )
        return masked, scores


@dataclass(frozen=True)
class MaskedModel:
    """A predictor and a materialized table with the count `n` of each out-of-vocabulary `token`."""

    predictor: Predictor
    tail_counts: DataFrame

    def with_log_counts(self, tokens: DataFrame) -> DataFrame:
        """Add `log_count`, keeping only rows whose `token` is a tail token seen more than once."""
        log_counts = self.tail_counts.where("n > 1").select(
            "token", log("n").alias("log_count")
        )
        return tokens.join(log_counts, "token")

    def token_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text token offsets and each token's log-probability given its context.

        This runs a Spark job to look up tail counts, so call it on the driver, not inside a task.
        """
        masked, scores = self.predictor.partial_scores(texts)
        if len(masked.tail):
            tail_tokens = pa.table({"token": np.unique(masked.tail)})
            matched = self.with_log_counts(
                self.tail_counts.sparkSession.createDataFrame(tail_tokens)
            )
            log_counts = matched.toArrow().to_pandas().set_index("token").log_count
            scores[masked.ranks < 0] += log_counts.reindex(
                masked.tail, fill_value=0
            ).to_numpy()
        return masked.offsets, scores


def _train_round(
    model: Predictor, texts: DataFrame, learning_rate: float, seed: int
) -> Predictor:
    """Train on each partition independently and average the parameters, weighted by token count."""
    network = model.network
    schema = "block int, n_tokens long, weighted binary"

    def train_partition(batches: Batches) -> Iterator[Columns]:
        optimizer = AdaGradOptimizer(model.parameters, learning_rate)
        rng = np.random.default_rng(seed)
        n_tokens = 0
        for batch in sliced(batches):
            masked = model.vocabulary.mask(batch["text"], network)
            targets = model.vocabulary.classes[masked.ranks]
            shuffled = rng.permutation(len(targets))
            for start in range(0, len(shuffled), _BATCH_TOKENS):
                indices = shuffled[start : start + _BATCH_TOKENS]
                windows = masked.windows(indices, network.reach)
                optimizer.step(
                    network.gradient(optimizer.parameters, windows, targets[indices])
                )
            n_tokens += len(targets)
        blocks = np.array_split(
            optimizer.parameters * np.float64(n_tokens), _NUM_BLOCKS
        )
        weighted = [block.tobytes() for block in blocks]
        yield {
            "block": range(_NUM_BLOCKS),
            "n_tokens": [n_tokens] * _NUM_BLOCKS,
            "weighted": weighted,
        }

    sums = map_batches(texts, train_partition, schema).withColumn(
        "group", spark_partition_id()
    )
    n_groups = max(texts.rdd.getNumPartitions(), 2)
    while n_groups > 1:
        n_groups = math.ceil(n_groups / _AVERAGING_FAN_IN)
        regrouped = sums.withColumn("group", col("group") % n_groups)
        sums = map_groups(
            regrouped,
            ["group", "block"],
            _sum_weighted_parameters,
            f"group int, {schema}",
        )
    blocks = sorted(sums.where("n_tokens > 0").collect())
    means = [np.frombuffer(block.weighted) / block.n_tokens for block in blocks]
    return (
        replace(model, parameters=np.concatenate(means, dtype=np.float32))
        if means
        else model
    )


def _sum_weighted_parameters(sums: pa.Table) -> Columns:
    _, weighted = get_buffers(sums["weighted"].combine_chunks(), np.float64)
    return {
        "group": sums["group"][:1],
        "block": sums["block"][:1],
        "n_tokens": [sums["n_tokens"].to_numpy().sum()],
        "weighted": [weighted.reshape(len(sums), -1).sum(axis=0).tobytes()],
    }


def train_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    *,
    vocabulary_size: int = 1 << 17,
    shares: Sequence[int] = (1, 3, 12),
    rate: float = 0.1,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> MaskedModel:
    """Train a masked model for one epoch over every token of every text.

    Documents are split into rounds in proportion to `shares`, and parameters are averaged after
    each round. Short rounds come first, while the tasks are still prone to diverge. Null and empty
    texts add nothing, duplicate rows count each time, and empty input gives an untrained model.

    Every token is counted. Counts for the `vocabulary_size` most frequent ship with the tasks,
    and the rest stay in the shared folder. A token missing from the corpus counts as seen once.
    """
    if network.inputs <= _SUFFIX_BUCKETS or network.classes < 2:
        raise ValueError(
            f"the network needs over {_SUFFIX_BUCKETS} inputs and at least 2 classes"
        )
    texts = select_texts(docs, id_column, text_column)
    vocabulary, tail_counts = _build_vocabulary_and_tail(
        texts, vocabulary_size, network.classes
    )
    model = Predictor(network, vocabulary, network.initial(vocabulary.log_priors, seed))
    bucket = pmod(xxhash64("doc_id", lit(seed)), lit(sum(shares)))
    first_bucket = 0
    for share in shares:
        round_df = texts.where(
            bucket.between(first_bucket, first_bucket + share - 1)
        ).select("text")
        model = _train_round(model, round_df, rate, seed)
        first_bucket += share
    return MaskedModel(model, tail_counts)


def score_pseudo_likelihood(
    docs: DataFrame,
    model: MaskedModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `log_likelihood` and `perplexity` for each row of `docs`.

    `log_likelihood` is the sum over all tokens of the whole text, in nats. `perplexity` is the
    exponential of its negative mean, so lower means more like the corpus. A null or empty text has
    no tokens, a sum of 0 and a null perplexity. Null and duplicate ids pass through, empty input
    returns no rows, and other columns are ignored.
    """
    predictor = model.predictor

    def score_partition(batches: Batches) -> Iterator[Columns]:
        for batch in sliced(batches):
            masked, scores = predictor.partial_scores(batch["text"])
            yield {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(masked.offsets),
                "partial": reduce_segments(np.add, scores, masked.offsets, 0.0),
                "tail": masked.tail_by_text(),
            }

    schema = "doc_id long, n_tokens long, partial double, tail array<struct<token long, times long>>"
    partials = map_batches(
        select_texts(docs, id_column, text_column), score_partition, schema
    )
    with Workspace(docs.sparkSession, "pseudo-likelihood") as workspace:
        # Ids may be null or duplicated, so add a surrogate key and materialize to keep it stable.
        keyed_df, _ = workspace.store(
            partials.withColumn("row", monotonically_increasing_id())
        )
        tail = model.with_log_counts(keyed_df.select("row", inline("tail")))
        tail_scores = tail.groupBy("row").agg(expr("sum(times * log_count) AS rest"))
        total_scores = keyed_df.join(tail_scores, "row", "left").selectExpr(
            "row", "doc_id", "n_tokens", "partial + coalesce(rest, 0) AS log_likelihood"
        )
        scored = write_scratch(total_scores)[0].orderBy("row").drop("row")
    return scored.withColumn(
        "perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
    )
