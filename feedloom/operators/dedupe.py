"""Deduplicate versioned records to one row per key.

Spark plans `row_number() = 1` as a group limit on both sides of the shuffle. Each task shuffles
only its top-ranked row per key, so the versions of a hot key never all land in one task, and
columns that the caller does not use are still pruned from the scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, row_number, xxhash64

from feedloom.functions.columns import ColumnOrName, as_column

# Deliveries are ordered by fetch run, then by sequence number within the run.
DELIVERY_ORDER = ("fetched_at", "seq")
# A single task can handle this many duplicates of one delivery without significant skew.
MAX_DELIVERY_COPIES = 100


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName] = DELIVERY_ORDER
) -> DataFrame:
    """Return the first row per key by `order`. Null is treated as a regular key value.

    `order` must break all ties within a key, except between exact duplicates.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName] = DELIVERY_ORDER
) -> DataFrame:
    """Return the latest row per key, sorting by `order` descending with nulls last."""
    return first_per_key(rows, keys, [as_column(column).desc() for column in order])


def deduplicate_deliveries(
    rows: DataFrame, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Drop duplicate deliveries, keeping the earliest fetch of each.

    Duplicates must have equal values in `partition_columns`. No shuffle is needed if the input is
    already partitioned by those columns and `seq`.
    """
    return first_per_key(rows, [*partition_columns, "seq"], ["fetched_at"])


def duplicates_are_bounded_and_consistent(
    rows: DataFrame, columns: Sequence[str]
) -> bool:
    """Check that each delivery has at most `MAX_DELIVERY_COPIES` rows, all equal in `columns`."""
    row_hash = xxhash64(*columns, *map(isnull, columns))
    is_invalid = (F.min(row_hash) != F.max(row_hash)) | (
        count("*") > MAX_DELIVERY_COPIES
    )
    return rows.groupBy("seq").agg(is_invalid.alias("odd")).where("odd").isEmpty()
