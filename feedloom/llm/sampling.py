"""Deterministic hash-based sampling with a bounded sample size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64


def sample_by_hash(
    df: DataFrame, total_rows: int, row_hash: Column, sample_size: int
) -> DataFrame:
    """Return the `sample_size` rows with the smallest 64-bit hashes, ordered by hash.

    Hashes far too large to qualify are filtered first, so tasks do not each send a full top-k.
    """
    fraction = (2 * sample_size + 100) / max(total_rows, 1)
    return (
        df.where(row_hash <= (2 * fraction - 1) * 2.0**63)
        .orderBy(row_hash)
        .limit(sample_size)
    )


def sample_vectors(
    vectors: DataFrame, total_rows: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample at most `sample_size` rows by a seeded hash of `vec_id`."""
    return sample_by_hash(
        vectors, total_rows, xxhash64("vec_id", lit(seed)), sample_size
    )
