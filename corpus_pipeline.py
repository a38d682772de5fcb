"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Results are checkpointed to Parquet and read
back, so losing an executor never triggers recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from feedloom.llm.corpus import read_table, training_labels
from feedloom.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from feedloom.llm.jobs import build_packed_pieces
from feedloom.llm.secret_scan import MASK, redact_secrets
from feedloom.llm.toxicity import drop_toxic, train_toxicity
from feedloom.operators.projection import update_where
from feedloom.session import Workspace, write_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the corpus labels and drop the documents it flags."""
    return drop_toxic(docs, train_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest id per cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars`, without dropping any documents."""
    masked_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return update_where(masked_df, col("text").contains(MASK), n_chars=text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its ids and position."""
    return build_packed_pieces(docs)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output."""
    df = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = PIPELINE_STAGES
    with Workspace(spark, "corpus-pipeline") as workspace:
        for _, stage in cleaning_stages:
            df, _ = workspace.store(stage(spark, df, sf_dir))
        return write_scratch(final_stage(spark, df, sf_dir))[0]
