"""Score documents for toxicity with a subsequence-kernel support vector machine.

A single task fits the model on a bounded sample of the labelled rows. The model holds about a
thousand weighted words, so it is shipped with each task and scoring needs no shuffle.
"""

import pickle
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from feedloom.llm.batches import Batches, Columns, map_batches, map_texts, select_texts
from feedloom.llm.memo import clear_worker_cache
from feedloom.llm.sampling import sample_by_hash
from feedloom.llm.toxicity_model import ToxicityModel, TrainingConfig, fit_model
from feedloom.operators.dedupe import first_per_key
from feedloom.session import Workspace

TOXICITY_THRESHOLD = 0.7


def _sample_within_budget(
    candidates: DataFrame, n_candidates: int, config: TrainingConfig
) -> list[int]:
    """Return the text hashes (`ticket`) of a random sample within the row and byte limits."""
    text_hashes = []
    remaining_bytes = config.max_bytes
    for row in sample_by_hash(
        candidates, n_candidates, col("ticket"), config.max_texts
    ).collect():
        if row.n_bytes <= remaining_bytes:
            text_hashes.append(row.ticket)
            remaining_bytes -= row.n_bytes
    return text_hashes


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the sentences or documents in `docs` that `labels` marks 1 (toxic) or 0.

    Samples whole texts, up to `config.max_texts` and `config.max_bytes` per class. Rows with a
    null id or label are ignored. Duplicate texts count once, as toxic if any copy is labelled so.
    If either class has no examples, the model predicts the smoothed toxic prior for every text.
    """
    texts = select_texts(docs, id_column, text_column).withColumn(
        "ticket", xxhash64("text")
    )
    doc_labels = labels.select(
        col(id_column).cast("long").alias("doc_id"),
        col(label_column).cast("boolean").alias("toxic"),
    )
    # Join only ids, hashes and sizes to avoid shuffling the text column.
    labelled = (
        texts.select("doc_id", "ticket", octet_length("text").alias("n_bytes"))
        .join(doc_labels.dropna().distinct(), "doc_id")
        .groupBy("ticket", "n_bytes")
        .agg(F.max("toxic").alias("toxic"))
    )
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        labelled, n_toxic = workspace.store(labelled, counted="toxic")
        n_clean = labelled.count() - n_toxic
        toxic_hashes = _sample_within_budget(labelled.where("toxic"), n_toxic, config)
        clean_hashes = _sample_within_budget(
            labelled.where("NOT toxic"), n_clean, config
        )
    prior = (n_toxic + 1) / (n_toxic + n_clean + 2)
    if not toxic_hashes or not clean_hashes:
        return ToxicityModel.uninformed(prior)

    def fit_partition(batches: Batches) -> Iterator[Columns]:
        clear_worker_cache()
        sample = pa.concat_batches(list(batches)).sort_by("place")["text"]
        model = fit_model(
            sample[: len(toxic_hashes)], sample[len(toxic_hashes) :], prior, config
        )
        yield {"model": [pickle.dumps(model)]}

    sample_keys = pa.table(
        {
            "ticket": toxic_hashes + clean_hashes,
            "place": range(len(toxic_hashes + clean_hashes)),
        }
    )
    matched_texts = texts.join(
        broadcast(docs.sparkSession.createDataFrame(sample_keys)), "ticket"
    )
    sample = first_per_key(matched_texts, ["place"], ["doc_id"]).coalesce(1)
    (model_row,) = map_batches(sample, fit_partition, "model binary").collect()
    return pickle.loads(model_row.model)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add the column `output` with the probability that each full text is toxic.

    Replaces an existing column of that name and preserves all rows and other columns. Null or
    empty texts get the model's lowest score. Identical texts score the same regardless of length.
    """
    score = map_texts(docs.sparkSession, text_column, model.probabilities, "double")
    return docs.withColumn(output, score)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that `score_toxicity` scores below `threshold`, preserving the schema."""
    score = map_texts(docs.sparkSession, text_column, model.probabilities, "double")
    return docs.where(score < threshold)
