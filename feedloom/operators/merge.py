"""MERGE (upsert) on DataFrames, with rules for columns, null keys and duplicate keys.

Use it when the source always overrides the target. Feeds whose deliveries can arrive out of order
are merged by version instead; see `feedloom.operators.folds`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from feedloom.functions.columns import any_of
from feedloom.operators.dedupe import first_per_key, latest_per_key
from feedloom.operators.joins import anti_join, join_null_safe

ACTION = "_action"


class NullKeyPolicy(StrEnum):
    """How to handle a source row with a null in its merge key."""

    PLAIN = "plain"
    """The row never matches, as in SQL, so every load inserts it."""
    NULL_SAFE = "null_safe"
    """Null matches null."""
    REJECT = "reject"
    """The row is dropped."""


class DuplicateKeyPolicy(StrEnum):
    """How to handle source rows with duplicate merge keys."""

    ERROR = "error"
    FIRST = "first"
    LATEST = "latest"


class DuplicateKeysError(ValueError):
    """Raised when multiple source rows would write to the same target row."""


@dataclass(frozen=True)
class MergeRules:
    """Configuration for merging a source into a target.

    By default every source column is written on update and on insert, even when it is null.
    `insert_only` columns are never updated, and `left_out` columns are never written. A target
    column missing from the source keeps its value, unless `missing_as_null` is set. `order` ranks
    source rows with duplicate keys.
    """

    keys: Sequence[str]
    insert_only: Sequence[str] = ()
    left_out: Sequence[str] = ()
    missing_as_null: bool = False
    null_keys: NullKeyPolicy = NullKeyPolicy.PLAIN
    duplicates: DuplicateKeyPolicy = DuplicateKeyPolicy.ERROR
    order: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError("a merge needs at least one key column")
        if self.duplicates != DuplicateKeyPolicy.ERROR and not self.order:
            raise ValueError(
                f"keeping the {self.duplicates} row of a key needs an order"
            )

    def never_matches(self) -> Column:
        """Return a predicate for rows whose key cannot match under the null key policy."""
        if self.null_keys == NullKeyPolicy.NULL_SAFE:
            return lit(False)
        return any_of(isnull(key) for key in self.keys)


def validate_source(source: DataFrame, rules: MergeRules) -> DataFrame:
    """Apply the null and duplicate key policies, leaving one source row per matchable key.

    With `DuplicateKeyPolicy.ERROR`, this eagerly checks for duplicate keys and raises
    `DuplicateKeysError` if it finds any.
    """
    matchable = source.where(~rules.never_matches())
    if rules.duplicates == DuplicateKeyPolicy.ERROR:
        key_counts = matchable.groupBy(*rules.keys).agg(count("*").alias("_copies"))
        duplicate = key_counts.where("_copies > 1").select(*rules.keys).first()
        if duplicate is not None:
            raise DuplicateKeysError(
                f"the source repeats keys, such as {duplicate.asDict()}"
            )
    else:
        deduplicate = (
            first_per_key
            if rules.duplicates == DuplicateKeyPolicy.FIRST
            else latest_per_key
        )
        matchable = deduplicate(matchable, rules.keys, rules.order)
    if rules.null_keys == NullKeyPolicy.PLAIN:
        return matchable.unionByName(source.where(rules.never_matches()))
    return matchable


def compute_upserts(
    target: DataFrame, source: DataFrame, rules: MergeRules
) -> DataFrame:
    """Return the target rows that a validated source updates or inserts, with their `_action`."""
    unknown_columns = set(source.columns) - {
        *target.columns,
        *rules.left_out,
        *rules.order,
    }
    if unknown_columns:
        raise ValueError(
            f"the target has no columns {', '.join(sorted(unknown_columns))}"
        )
    matched = isnotnull("_old")

    def resolve_column(name: str) -> Column:
        target_value = col("_old")[name]
        if name in rules.left_out:
            return target_value
        if name not in source.columns:
            set_null = rules.missing_as_null and name not in rules.insert_only
            return when(lit(not set_null), target_value)
        if name in rules.insert_only:
            return when(matched, target_value).otherwise(col(name))
        return col(name)

    candidates = target.where(~rules.never_matches()).select(
        *rules.keys, struct(*target.columns).alias("_old")
    )
    return join_null_safe(source, candidates, rules.keys, "left").select(
        *(resolve_column(name).alias(name) for name in target.columns),
        when(matched, "updated").otherwise("inserted").alias(ACTION),
    )


def merge(target: DataFrame, source: DataFrame, rules: MergeRules) -> DataFrame:
    """Return the merged target, with each row's `_action`: 'updated', 'inserted' or 'kept'.

    Uses a left join and an anti join instead of a full outer join, which Spark can neither
    broadcast nor split when it is skewed.
    """
    target = target.drop(ACTION)
    source = validate_source(source, rules)
    source_keys = source.where(~rules.never_matches()).select(*rules.keys)
    unmatched = anti_join(target, source_keys).withColumn(ACTION, lit("kept"))
    return compute_upserts(target, source, rules).unionByName(unmatched)
