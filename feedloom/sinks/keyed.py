"""Merge-on-read upserts whose cost scales with batch size rather than table size.

Record IDs are random, so even a five-minute batch touches every file of a large table, regardless
of bucketing. An upsert therefore appends delta files, which are merged with the base data at read
time. The table is compacted once that merge becomes too expensive.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from feedloom.functions.columns import any_of
from feedloom.operators.folds import MergeStrategy
from feedloom.operators.joins import anti_join, semi_join
from feedloom.sinks.table import Table, Version

# One day of five-minute loads. Beyond this, listing is slow, so the deltas are compacted into one.
MAX_APPENDS = 288
# Reads shuffle only delta rows and matching base rows. Above this delta-to-base ratio the shuffle
# is too costly and the table is compacted. Small deltas may accumulate until they exceed the base.
MAX_CHANGE_SHARE = 0.25
SMALL_CHANGE_THRESHOLD = 100_000
# Maximum number of lookup keys pushed down to the scan. More would touch most pages anyway.
MAX_PUSHDOWN_KEYS = 500
# Spark expands IN lists only up to this size into equality predicates, which allow page skipping.
_KEYS_PER_IN_LIST = 10


def key_lookup_options(key: str) -> dict[str, str]:
    """Return Parquet options for point lookups: a Bloom filter and small, skippable pages."""
    return {
        f"parquet.bloom.filter.enabled#{key}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.page.row.count.limit": "500",
    }


def _build_pushdown_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a pushdown predicate that matches at least every value of `key` in `keys_df`."""
    values = [
        row[0] for row in keys_df.select(key).distinct().take(MAX_PUSHDOWN_KEYS + 1)
    ]
    if len(values) > MAX_PUSHDOWN_KEYS or None in values:
        return lit(True)
    return any_of(col(key).isin(*batch) for batch in batched(values, _KEYS_PER_IN_LIST))


def _change_ratio(version: Version) -> float:
    base_part, *delta_parts = version.parts
    return sum(part.rows for part in delta_parts) / base_part.rows


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. `fold` is the strategy for merging new and existing rows.

    Compaction range-partitions the data by `cluster_by` to enable file skipping. A `searched` table
    is clustered from its first write and also sorted, so `lookup` reads only the relevant pages.
    """

    table: Table
    fold: MergeStrategy
    cluster_by: str | None = None
    searched: bool = False

    def current(self) -> Version:
        """Return the latest committed version."""
        return self.table.current()

    def read(self, fallback_schema: StructType | str | None = None) -> DataFrame:
        """Return the current row for each key."""
        version = self.table.current()
        if len(version.parts) <= 1:
            return self.table.read(fallback_schema)
        base_part, *delta_parts = version.parts
        base_df = self.table.read_parts(version, [base_part])
        changes_df = self.table.read_parts(version, delta_parts)
        keys_df = changes_df.select(*self.fold.keys)
        merged_df = self.fold.combine(
            semi_join(base_df, keys_df).unionByName(changes_df)
        )
        return anti_join(base_df, keys_df).unionByName(merged_df)

    def lookup(
        self, keys_df: DataFrame, fallback_schema: StructType | str | None = None
    ) -> DataFrame:
        """Return the current rows matching `keys_df`, which holds some or all key columns."""
        stored_df = self.table.read(fallback_schema)
        if self.searched and self.table.exists():
            stored_df = stored_df.where(
                _build_pushdown_filter(keys_df, self.cluster_by)
            )
        return self.fold.combine(semi_join(stored_df, keys_df))

    def is_large_change(self, row_count: int) -> bool:
        """Return whether loading `row_count` rows costs about as much as a full table scan."""
        return row_count > MAX_CHANGE_SHARE * sum(
            part.rows for part in self.current().parts
        )

    def upsert(self, df: DataFrame, label: str | None = None) -> int:
        """Upsert `df`, creating the table if needed, and return the number of keys written."""
        return self.upsert_distinct(self.fold.combine(df), label)

    def upsert_distinct(self, df: DataFrame, label: str | None = None) -> int:
        """Upsert rows that are already unique by key, skipping the deduplication shuffle."""
        written_count = self.table.write(self._laid_out(df), "append", label)
        if written_count:
            self._compact_if_due()
        return written_count

    def upsert_and_reread(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Upsert `df`, then return all current rows that match it on `group_cols`."""
        df = self.fold.combine(df)
        if not self.table.write(self._laid_out(df), "append"):
            return df.limit(0)
        version = self.table.current()
        written_df = self.table.read_parts(version, version.parts[-1:])
        if len(version.parts) == 1:
            return written_df
        self._compact_if_due()
        return self.lookup(written_df.select(*group_cols))

    def compact(self) -> None:
        """Rewrite the table as one directory of current rows, readable by any Parquet reader."""
        version = self.table.current()
        if len(version.parts) > 1:
            self.table.rewrite(
                version, version.parts, self._laid_out(self.read(), whole=True)
            )

    def _laid_out(self, df: DataFrame, whole: bool = False) -> DataFrame:
        if self.cluster_by and (whole or self.searched and not self.table.exists()):
            df = df.repartitionByRange(
                *dict.fromkeys([self.cluster_by, *self.fold.keys])
            )
        return df.sortWithinPartitions(self.cluster_by) if self.searched else df

    def _compact_if_due(self) -> None:
        version = self.table.current()
        delta_parts = version.parts[1:]
        is_small_change = (
            sum(part.rows for part in delta_parts) <= SMALL_CHANGE_THRESHOLD
        )
        if _change_ratio(version) > (1 if is_small_change else MAX_CHANGE_SHARE):
            self.compact()
        elif len(delta_parts) > MAX_APPENDS:
            changes_df = self.fold.combine(self.table.read_parts(version, delta_parts))
            self.table.rewrite(version, delta_parts, self._laid_out(changes_df))
