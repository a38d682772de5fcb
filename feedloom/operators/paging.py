"""Pagination of ordered rows and page planning for API listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
)

from feedloom.functions.columns import ColumnOrName
from feedloom.functions.numbers import ceil_div
from feedloom.operators.ordered import OrderedGroups

_PAGES_PER_CHUNK = 100_000


def get_top_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows sorted by `order_by`, with a 1-based `position`.

    Each task keeps only its local top rows, and row numbers are assigned after the limit.
    """
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).withColumn("position", position)


def paginate(df: DataFrame, order_by: Sequence[ColumnOrName], size: int) -> DataFrame:
    """Add a 1-based `page_no`, a 1-based `position` within the page, and `is_last_page`."""
    ordered = OrderedGroups.of(df, [], order_by)
    last_page = ordered.rows.agg(ceil_div(count("*"), size)).scalar()
    page_no = ceil_div("_number", size)
    columns = {
        "page_no": page_no,
        "position": ((col("_number") - 1) % size + 1).cast("int"),
        "is_last_page": page_no == last_page,
    }
    return ordered.scan(number="_number").rows.withColumns(columns).drop("_number")


def get_next_page(
    df: DataFrame, key: str, last_key: object | None, size: int
) -> DataFrame:
    """Return the page after `last_key` by a unique `key`, or the first if `last_key` is None.

    Unlike an offset, the keyset filter is pushed down, so later pages cost no more than the first.
    """
    remaining_df = df if last_key is None else df.where(col(key) > last_key)
    return get_top_rows(remaining_df, [key], size)


def build_keyset_batches(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    id_column: str,
    size: int,
) -> DataFrame:
    """Split each group into batches for keyset pagination.

    Each batch has a 1-based `batch_no`, its ordered `ids`, its `last_row` as a struct, and an
    `after_id` cursor holding the last id of the previous batch.
    """
    ordered = OrderedGroups.of(df, keys, order_by)
    numbered_df = ordered.scan(number="_number", previous={"_before": id_column}).rows
    sorted_entries = sort_array(collect_list(struct("_number", id_column)))
    return numbered_df.groupBy(*keys, ceil_div("_number", size).alias("batch_no")).agg(
        min_by("_before", "_number").alias("after_id"),
        max_by(struct(*df.columns), "_number").alias("last_row"),
        sorted_entries.getField(id_column).alias("ids"),
    )


def count_required_pages(total: ColumnOrName, size: int) -> Column:
    """Return the page count for `total` records. Even an empty listing takes one request."""
    return greatest(ceil_div(total, size), lit(1))


def plan_pages(listings_df: DataFrame, total: ColumnOrName, size: int) -> DataFrame:
    """Return one row per listing and required `page_no`.

    Page numbers are generated in chunks so that a large total never creates an oversized array.
    """
    last_page = count_required_pages(total, size)
    chunk_start = explode(sequence(lit(1), last_page, lit(_PAGES_PER_CHUNK)))
    page_no = explode(
        sequence("_start", least(col("_start") + (_PAGES_PER_CHUNK - 1), last_page))
    )
    return (
        listings_df.withColumn("_start", chunk_start)
        .withColumn("page_no", page_no)
        .drop("_start")
    )
