"""Joins with explicit handling of nulls and hot keys.

A side is broadcast only if its measured size or row count is small. Otherwise Spark shuffles both
sides and splits skewed partitions at runtime.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from feedloom.functions.columns import ColumnOrName, all_of, as_column
from feedloom.session import get_shuffle_partitions

# An aggregate that can merge its own partial results (sum, min, max, bit_or), and its input column.
Measure = tuple[Callable[[ColumnOrName], Column], ColumnOrName]

SALTS_PER_PARTITION = 4
# With a few numeric columns, this many rows take well under 100 MB as a hash table.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if the row `count` is small. Assumes narrow, fixed-width rows."""
    return broadcast(df) if count <= BROADCAST_ROWS else df


def prefilter_by_ids(df: DataFrame, ids: DataFrame, count: int) -> DataFrame:
    """Filter `df` to `ids` ahead of a join, if their `count` allows a shuffle-free broadcast."""
    if count > BROADCAST_ROWS:
        return df
    return df.join(broadcast(ids), ids.columns, "left_semi")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join on `keys` using null-safe equality.

    Spark cannot split a skewed join if one side is already partitioned, e.g. by an aggregation on
    the same keys. This join repartitions both sides, so it can always be split.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with a null-safe match on all columns of `keys`, e.g. a batch's child rows."""
    return join_null_safe(df, keys.distinct(), keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows without a null-safe match on all columns of `keys`, e.g. unprocessed rows."""
    return join_null_safe(df, keys.distinct(), keys.columns, "left_anti")


def with_match_flag(df: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Add a non-null boolean column `flag` marking rows with a null-safe match in `keys`."""
    lookup = keys.distinct().withColumn(flag, lit(True))
    return join_null_safe(df, lookup, keys.columns, "left").withColumn(
        flag, isnotnull(flag)
    )


def with_exclusion_flag(
    df: DataFrame, value: ColumnOrName, exclusions: DataFrame, flag: str
) -> DataFrame:
    """Add a boolean column `flag` marking rows that SQL's `value NOT IN exclusions` would drop.

    A row is flagged if its value is null or in `exclusions`, or if `exclusions` contains a null.
    Spark's native NOT IN always broadcasts the list; this version works for a list of any size.
    """
    entries = exclusions.toDF("_entry")
    has_null = entries.agg(count_if(isnull("_entry")) > 0).scalar()
    flagged = with_match_flag(df.withColumn("_entry", as_column(value)), entries, flag)
    return flagged.withColumn(flag, col(flag) | isnull("_entry") | has_null).drop(
        "_entry"
    )


def filter_not_in(
    df: DataFrame, value: ColumnOrName, exclusions: DataFrame
) -> DataFrame:
    """Keep rows whose `value` is NOT IN the single-column `exclusions`, with SQL null semantics."""
    return (
        with_exclusion_flag(df, value, exclusions, "_listed")
        .where("NOT _listed")
        .drop("_listed")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add group-level aggregates to every row, using salting to avoid skew.

    The salt is a hash of `spread_by`, which should distinguish the rows of a group. Only one
    subtotal per salt is shuffled to the final aggregation, and totals join back on key and salt.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    salt = pmod(xxhash64(*spread_by), lit(num_partitions * SALTS_PER_PARTITION))
    salted = df.withColumn("_salt", salt)
    subtotals = salted.groupBy(*keys, "_salt").agg(
        *(aggregate(value).alias(name) for name, (aggregate, value) in measures.items())
    )
    group_window = Window.partitionBy(*keys)
    totals = subtotals.withColumns(
        {
            name: aggregate(name).over(group_window)
            for name, (aggregate, _) in measures.items()
        }
    )
    return join_null_safe(salted, totals, [*keys, "_salt"], "inner").drop("_salt")
