"""Select, rename, flatten and union operations. None of them triggers a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.types import NullType, TimestampType, VariantType

from feedloom.functions.columns import ColumnOrName, quoted
from feedloom.functions.text import slug_name
from feedloom.functions.times import floor_time, to_wall_clock


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def select_required(
    df: DataFrame, names: Sequence[str], source: str = "the input"
) -> DataFrame:
    """Select `names` in order, or raise an error listing every missing column."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {', '.join(missing)}")
    return df.select(*map(quoted, names))


def select_available(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select `names` in order, skipping missing columns."""
    return df.select(*(quoted(name) for name in names if name in df.columns))


def select_renamed(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in `column_mapping`."""
    return select_required(df, list(column_mapping)).toDF(*column_mapping.values())


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Slugify every column name, appending the column's position to resolve collisions."""
    names: list[str] = []
    for position, header in enumerate(df.columns, start=1):
        name = slug_name(header) or f"col_{position}"
        while name in names:
            name = f"{name}_{position}"
        names.append(name)
    return df.toDF(*names)


def flatten(df: DataFrame, array_column: ColumnOrName) -> DataFrame:
    """Explode an array of structs into rows with a 0-based `position` and the struct's fields.

    A struct field replaces the parent column of the same name. A null or empty array yields
    one row with null struct fields, so no parent row is dropped.
    """
    exploded_df = df.select(
        "*", posexplode_outer(array_column).alias("position", "_element")
    )
    fields = exploded_df.schema["_element"].dataType.names
    return exploded_df.drop(*fields).select("*", "_element.*").drop("_element")


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that uses it, which repeatedly parses
    the same JSON or timestamp string. A generator acts as an optimization barrier.
    """
    record = struct(*(column.alias(name) for name, column in columns.items()))
    computed_df = df.select("*", explode(array(record)).alias("_once"))
    return computed_df.drop(*columns).select("*", "_once.*").drop("_once")


def update_where(df: DataFrame, condition: Column, **updates: Column) -> DataFrame:
    """Apply `updates` to the rows matching `condition`, leaving other rows unchanged."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(tag_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like `union_by_name`, but record each DataFrame's name in `tag_column`."""
    return union_by_name(
        df.select(lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )


def to_warehouse_types(df: DataFrame) -> DataFrame:
    """Convert top-level columns to warehouse types, leaving nested fields unchanged.

    Timestamps become UTC wall-clock times in whole seconds; null and variant types become strings.
    """
    converted = {}
    for field in df.schema:
        column = col(quoted(field.name))
        if isinstance(field.dataType, TimestampType):
            converted[field.name] = floor_time(to_wall_clock(column, timedelta(0)))
        elif isinstance(field.dataType, NullType | VariantType):
            converted[field.name] = column.cast("string")
    return df.withColumns(converted)
