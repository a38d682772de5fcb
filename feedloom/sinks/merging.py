"""MERGE into a stored table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from feedloom.operators.dedupe import latest_per_key
from feedloom.operators.folds import VERSION
from feedloom.operators.merge import (
    ACTION,
    MergeRules,
    NullKeyPolicy,
    validate_source,
    compute_upserts,
)
from feedloom.session import materialize
from feedloom.sinks.keyed import KeyedTable
from feedloom.sinks.table import Table, empty_frame


@dataclass(frozen=True)
class _LastMergeWins:
    """Keep the most recently merged row per key. Rows whose key can never match are all kept."""

    rules: MergeRules

    @property
    def keys(self) -> Sequence[str]:
        return self.rules.keys

    def combine(self, df: DataFrame) -> DataFrame:
        is_unmatchable = self.rules.never_matches()
        latest_df = latest_per_key(df.where(~is_unmatchable), self.keys, [VERSION])
        return latest_df.unionByName(df.where(is_unmatchable))


def read_merged(table: Table, rules: MergeRules) -> DataFrame:
    """Return the current rows of a table maintained by `merge_into`."""
    return KeyedTable(table, _LastMergeWins(rules)).read().drop(VERSION, ACTION)


def merge_into(
    table: Table,
    source_df: DataFrame,
    rules: MergeRules,
    rejected_table: Table | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Merge `source_df` into `table`. A new table uses `schema`, or else the source columns.

    The source is staged and validated first, so a validation failure changes nothing. Rows excluded
    by `NullKeyPolicy.REJECT` are appended to `rejected_table`. Only updated and inserted rows are
    written. All merges into a table must use the same keys and null key policy.

    Returns the full table, with this merge's action for each row in `_action`.
    """
    staged_df = materialize(source_df)
    valid_df = validate_source(staged_df, rules)
    if rejected_table and rules.null_keys == NullKeyPolicy.REJECT:
        rejected_table.write(staged_df.where(rules.never_matches()))

    keyed_table = KeyedTable(table, _LastMergeWins(rules))
    merge_version = table.current().number + 1
    if merge_version == 1:
        target_df = empty_frame(
            table.spark, schema or staged_df.drop(*rules.left_out).schema
        )
    else:
        target_df = keyed_table.lookup(valid_df.select(*rules.keys)).drop(
            VERSION, ACTION
        )
    changes_df = compute_upserts(target_df, valid_df, rules).withColumn(
        VERSION, lit(merge_version)
    )
    keyed_table.upsert_distinct(changes_df)

    action = when(col(VERSION) == merge_version, col(ACTION)).otherwise("kept")
    return keyed_table.read(changes_df.schema).withColumn(ACTION, action).drop(VERSION)
