"""A schemaless document store that applies deliveries as property-level partial updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit, max_by, min_by

from feedloom.operators.dedupe import (
    DELIVERY_ORDER,
    duplicates_are_bounded_and_consistent,
    deduplicate_deliveries,
)
from feedloom.operators.folds import VERSION, KeepLatest
from feedloom.operators.joins import join_null_safe
from feedloom.operators.ordered import OrderedGroups
from feedloom.operators.projection import union_by_name
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import CRM_OBJECTS, Feeds


class DocumentStore:
    """Documents keyed by the string columns `keys`, stored as one row per property ever set.

    Each row holds the latest `value`, its timestamp (`set_at`), the number of `writes` and the
    number of writes that changed the value (`changes`).
    """

    def __init__(self, warehouse: Warehouse, name: str, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        self._fold = KeepLatest([*keys, "property"])
        self._table = warehouse.keyed(f"state/{name}_documents", self._fold)

    def patch(self, deliveries: DataFrame, map_column: str = "properties") -> int:
        """Upsert every entry in `map_column` and return the number of properties written.

        An explicit null overwrites a property, while a missing key leaves it unchanged. Writes
        that are not newer than the stored version are ignored, so reloads are idempotent.
        """
        patches = self._once_in_order(
            deliveries.select(*self._keys, *DELIVERY_ORDER, map_column)
        )
        sliced_df = patches.in_slices("slice")
        key_columns = list(self._fold.keys)
        writes = (
            self._fold.stamp(sliced_df, *DELIVERY_ORDER)
            .select("*", explode(map_column).alias("property", "value"))
            .selectExpr(
                *key_columns, "slice", "value", VERSION, "1L AS writes", "0L AS changes"
            )
        )
        stored_df = self._table.lookup(
            writes.select(*key_columns), writes.drop("slice").schema
        )
        stored_versions = stored_df.select(*key_columns, col(VERSION).alias("known"))
        joined_df = join_null_safe(writes, stored_versions, key_columns, "left")
        new_writes = joined_df.where(f"known IS NULL OR {VERSION} > known")
        # A skewed document spans many slices, so pre-aggregate each and merge only the summaries.
        summaries = _merge_write_segments(
            new_writes, [*key_columns, "slice"], first="value"
        )
        # A summary is final and skips the shuffle unless another slice or stored row has its key.
        needs_merge = lit(True) if self._table.table.exists() else patches.at_border()
        merged_df = _merge_write_segments(
            union_by_name([stored_df, summaries.where(needs_merge)]), key_columns
        )
        patched_df = union_by_name(
            [merged_df, summaries.where(~needs_merge).drop("slice")]
        )
        return self._table.upsert_distinct(patched_df.drop("first_value"))

    def read(self) -> DataFrame:
        """Return all documents, with one row per property."""
        key_schema = ", ".join(f"{key} string" for key in self._fold.keys)
        stored_df = self._table.read(
            f"""{key_schema}, value string, {VERSION} struct<fetched_at timestamp_ntz>,
            writes bigint, changes bigint"""
        )
        set_at = col(VERSION)["fetched_at"].alias("set_at")
        return stored_df.select(*self._fold.keys, "value", set_at, "writes", "changes")

    def _once_in_order(self, patches: DataFrame) -> OrderedGroups:
        """Deduplicate patches and sort them in delivery order within each document.

        Sorting co-locates duplicates, so a separate deduplication pass is only needed when they
        conflict or are too numerous for one slice.
        """
        partition_columns = [*self._keys, "fetched_at"]
        if not duplicates_are_bounded_and_consistent(patches, partition_columns):
            return OrderedGroups.of(
                deduplicate_deliveries(patches), self._keys, DELIVERY_ORDER
            )
        return OrderedGroups.of(
            patches,
            self._keys,
            DELIVERY_ORDER,
            lambda df: deduplicate_deliveries(df, partition_columns),
        )


def _merge_write_segments(
    segments: DataFrame, keys: Sequence[str], first: str = "first_value"
) -> DataFrame:
    """Merge consecutive write segments per key. Each starts at `first` and ends at `value`."""
    previous_value = expr(f"lag(value, 1, {first})").over(
        Window.partitionBy(*keys).orderBy(VERSION)
    )
    return (
        segments.withColumn("breaks", ~previous_value.eqNullSafe(col(first)))
        .groupBy(*keys)
        .agg(
            min_by(first, VERSION).alias("first_value"),
            max_by("value", VERSION).alias("value"),
            F.max(VERSION).alias(VERSION),
            F.sum("writes").alias("writes"),
            (F.sum("changes") + count_if("breaks")).alias("changes"),
        )
    )


def track_crm_documents(feeds: Feeds, warehouse: Warehouse) -> DocumentStore:
    """Patch the stored CRM documents with the deliveries in `feeds`."""
    store = DocumentStore(warehouse, "crm", ["object_type", "object_id"])
    store.patch(feeds.read(CRM_OBJECTS))
    return store


def document_patch_upsert(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Apply all CRM record versions as patches and return every property, mapped or unmapped."""
    return track_crm_documents(Feeds(spark, feed_dir), Warehouse.scratch(spark)).read()
