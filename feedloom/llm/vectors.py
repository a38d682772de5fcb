"""Validate embeddings and convert them to matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    forall,
    greatest,
    isnotnull,
    size,
    xxhash64,
)

from feedloom.operators.dedupe import first_per_key


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return `vec_id` and `vector` for rows with a non-null id and a finite, non-zero vector.

    Rows are deduplicated by id, keeping the vector with the smallest hash.
    """
    vectors = df.select(
        col(id_column).cast("long").alias("vec_id"), col(vector_column).alias("vector")
    )
    # NaN sorts above infinity, and array_max and array_min ignore null elements.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = forall("vector", isnotnull)
    valid_vectors = vectors.where(
        isnotnull("vec_id") & has_no_nulls & (max_abs > 0) & (max_abs < np.inf)
    )
    return first_per_key(valid_vectors, ["vec_id"], [xxhash64("vector")])


def most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common vector dimension and its row count, or (0, 0) for empty input."""
    dimension_counts = vectors.groupBy(size("vector").alias("length")).count()
    return tuple(dimension_counts.orderBy(desc("count"), "length").first() or (0, 0))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more vectors of the same dimension as the rows of a float64 matrix."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, rescaling first to avoid overflow and underflow."""
    scale = np.abs(matrix).max(axis=1)
    return scale * np.linalg.norm(matrix / scale[:, None], axis=1)


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector to unit L2 norm."""
    matrix = to_matrix(vectors)
    return matrix / row_norms(matrix)[:, None]
