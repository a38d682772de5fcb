"""Merge strategies that reduce all rows of a key to one.

Each strategy is associative and commutative, so batching and arrival order do not affect the
result. This lets a table merge overlapping and late-arriving loads with its existing rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, min_by, struct, when

from feedloom.functions.columns import ColumnOrName, any_of
from feedloom.operators.dedupe import latest_per_key
from feedloom.operators.joins import join_null_safe

VERSION = "_version"
FIRST_VERSION = "_first_version"


class MergeStrategy(Protocol):
    """Strategy for merging rows with equal `keys`. Null is treated as a regular key value."""

    keys: Sequence[str]

    def combine(self, df: DataFrame) -> DataFrame:
        """Return one row per key, with the same columns as `df`."""


@dataclass(frozen=True)
class KeepLatest:
    """Keep the entire row with the highest version, including its null values.

    The `insert_only` columns instead come from the row with the lowest version, or from the
    earliest load if the rows have been tagged by `in_load`.
    """

    keys: Sequence[str]
    insert_only: Sequence[str] = ()

    @property
    def stamps(self) -> list[str]:
        """The version metadata columns added by `stamp`."""
        return [VERSION, FIRST_VERSION] if self.insert_only else [VERSION]

    def stamp(self, df: DataFrame, *order: ColumnOrName) -> DataFrame:
        """Add version columns built from the values of `order`. Nulls sort lowest."""
        return df.withColumns(dict.fromkeys(self.stamps, struct(*order)))

    def in_load(self, df: DataFrame, load_number: int) -> DataFrame:
        """Tag versioned rows with `load_number` so later loads cannot change insert-only values."""
        if not self.insert_only:
            return df
        load = lit(load_number).cast("bigint").alias("load")
        return df.withColumn(
            FIRST_VERSION, struct(load, col(FIRST_VERSION).alias("version"))
        )

    def combine(self, df: DataFrame) -> DataFrame:
        """Merge rows versioned by `stamp` into one row per key."""
        if not self.insert_only:
            return latest_per_key(df, self.keys, [VERSION])
        insert_only_columns = [*self.insert_only, FIRST_VERSION]
        update_columns = [
            name
            for name in df.columns
            if name not in (*self.keys, *insert_only_columns)
        ]
        aggregated = df.groupBy(*self.keys).agg(
            min_by(struct(*insert_only_columns), FIRST_VERSION).alias("_first"),
            max_by(struct(*update_columns), VERSION).alias("_last"),
        )
        return aggregated.select(*self.keys, "_first.*", "_last.*").select(*df.columns)

    def with_effect(self, df: DataFrame, target: DataFrame) -> DataFrame:
        """Add each row's `_effect` on `target`: 'inserted', 'updated' or 'unchanged'."""
        compare_columns = self._compared(df)
        existing = target.select(*self.keys, struct(*compare_columns).alias("_stored"))
        change_type = (
            when(isnull("_stored"), "inserted")
            .when(self._changes(struct(*compare_columns), col("_stored")), "updated")
            .otherwise("unchanged")
        )
        joined = join_null_safe(df, existing, self.keys, "left")
        return joined.withColumn("_effect", change_type).drop("_stored")

    def _compared(self, df: DataFrame) -> list[str]:
        return [VERSION]

    def _changes(self, new: Column, old: Column) -> Column:
        return new > old


class KeepLatestDerived(KeepLatest):
    """`KeepLatest` for rows that are derived from stored state and carry that state's version.

    These versions increase monotonically, so rows with unchanged values need not be rewritten.
    """

    def _compared(self, df: DataFrame) -> list[str]:
        return [name for name in df.columns if name not in (*self.keys, *self.stamps)]

    def _changes(self, new: Column, old: Column) -> Column:
        return new != old


@dataclass(frozen=True)
class SumByKey:
    """Sum all non-key columns per key, dropping keys whose sums are all 0."""

    keys: Sequence[str]

    def negate(self, df: DataFrame) -> DataFrame:
        """Negate the measures to produce retractions for the rows in `df`."""
        return df.withColumns({name: -col(name) for name in self._measures(df)})

    def combine(self, df: DataFrame) -> DataFrame:
        """Return one row for each key that has at least one non-zero sum."""
        measures = self._measures(df)
        sums = df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        return sums.where(any_of(col(name) != 0 for name in measures))

    def _measures(self, df: DataFrame) -> list[str]:
        return [name for name in df.columns if name not in self.keys]


@dataclass(frozen=True)
class DistinctKeys:
    """Deduplicate rows that consist only of key columns."""

    keys: Sequence[str]

    def combine(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows."""
        return df.distinct()
