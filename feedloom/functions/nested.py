"""Null-safe helpers for arrays, structs and property maps."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    lit,
    map_contains_key,
    struct,
    when,
)

from feedloom.functions.columns import ColumnOrName, as_column


def element_count(array: ColumnOrName) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(array), lit(0)).cast("bigint")


def has_elements(array: ColumnOrName) -> Column:
    """Check whether an array is non-empty. Never null."""
    return element_count(array) > 0


def sum_elements(numbers: ColumnOrName) -> Column:
    """Sum an array of doubles, treating null elements and a null array as 0."""
    total = aggregate(array_compact(numbers), lit(0.0), lambda acc, x: acc + x)
    return coalesce(total, lit(0.0))


def pluck(array: ColumnOrName, field: str) -> Column:
    """Extract a field's non-null values from an array of structs, in order. Never null."""
    return coalesce(array_compact(as_column(array).getField(field)), F.array())


def keep_fields(record: ColumnOrName, *fields: str) -> Column:
    """Select `fields` from a struct. A null struct stays null."""
    record = as_column(record)
    return when(
        record.isNotNull(), struct(*(record[name].alias(name) for name in fields))
    )


def keep_element_fields(array: ColumnOrName, *fields: str) -> Column:
    """Prune an array of structs to `fields` so Spark reads and shuffles only those fields."""
    return arrays_zip(*(as_column(array).getField(name).alias(name) for name in fields))


def get_entry_with_fallback(
    map_col: ColumnOrName, key: str, fallback_key: str
) -> Column:
    """Look up `key` if present, even if its value is null; otherwise look up `fallback_key`."""
    map_col = as_column(map_col)
    return when(map_contains_key(map_col, key), map_col[key]).otherwise(
        map_col[fallback_key]
    )


def entries_as_columns(
    map_col: ColumnOrName, column_keys: Mapping[str, str]
) -> dict[str, Column]:
    """Extract map values as columns, given {column name: map key}. Missing keys yield null."""
    map_col = as_column(map_col)
    return {name: map_col[key] for name, key in column_keys.items()}
