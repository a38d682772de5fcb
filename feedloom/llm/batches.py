"""Helpers for running vectorised code on Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema

from feedloom.functions.columns import ColumnOrName, as_column, schema_of
from feedloom.llm.arrays import lengths_to_offsets, find_segment_offsets
from feedloom.session import ship_library

# An output batch, as a mapping from column name to array or list.
Columns = Mapping[str, pa.Array | np.ndarray | Sequence]
Batches = Iterator[pa.RecordBatch]

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1 << 21


def sanitize_text(text: ColumnOrName) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8, as all operators expect."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only `doc_id` and `text`, so other columns are pruned and cannot collide."""
    return docs.select(
        col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices whose sizes total at most `max_size`. Oversized rows get their own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about `max_bytes` bytes, without splitting any text."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def sliced(batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches so that each holds about `max_bytes` bytes of `text`."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in text_slices(batch["text"], max_bytes)
    )


def rebatch_by_group(batches: Batches, key: str, target_rows: int) -> Batches:
    """Rebatch input sorted by `key` to about `target_rows` rows, without splitting a group."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = find_segment_offsets(pending[key].to_numpy())[:-1]
        for groups in bounded_slices(np.diff(offsets), target_rows):
            yield pending[offsets[groups.start] : offsets[groups.stop]]
        pending = pending[offsets[-1] :] if len(offsets) else None
    if pending is not None:
        yield pending


def map_batches(
    df: DataFrame, function: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `function` to each partition's batches and cast its output to `schema`."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(schema_of(schema))

    def apply_and_cast(batches: Batches) -> Batches:
        for output in function(batches):
            yield pa.RecordBatch.from_pydict(output, arrow_schema)

    return df.mapInArrow(apply_and_cast, schema_of(schema))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `function` to each group. The caller must ensure that group sizes are bounded."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(schema_of(schema))

    def apply_and_cast(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(function(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(apply_and_cast, schema_of(schema))


def map_texts(
    spark: SparkSession,
    text: ColumnOrName,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply `function` to slices of whole texts, returning a column of type `return_type`."""
    ship_library(spark)

    @arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[chunk]) for chunk in text_slices(texts)]
        )

    return apply_to_slices(sanitize_text(text))
