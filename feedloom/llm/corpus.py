"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<corpus_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def is_held_out() -> Column:
    """Return whether `doc_id` is in the fixed one-third holdout, whose labels train no model."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the `labels` table, excluding held-out rows."""
    return read_table(spark, corpus_dir, "labels").where(~is_held_out())
