"""Approximate aggregations using bounded-size sketches."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    create_map,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from feedloom.functions.columns import ColumnOrName, as_column
from feedloom.functions.times import (
    floor_time,
    month_start,
    parse_before_offset,
    parse_local,
    seconds_between,
)
from feedloom.operators.dedupe import first_per_key
from feedloom.operators.projection import with_columns_evaluated_once
from feedloom.plans.chat import sent_by_customer
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import CHAT_MESSAGES, SHOP_INVOICES, Feeds

# 2^14 HyperLogLog registers: 16 KB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14
# A percentile's rank error is at most the number of values divided by this.
PERCENTILE_ACCURACY = 2000
PERCENTILES = (50, 90, 99)
# This many counters keeps a frequent key's count error below 0.1% of all rows.
TRACKED_KEYS = 3000
# Pre-merge per-task sketches into this many groups to avoid merging them all in a single task.
MERGE_GROUPS = 256


@dataclass(frozen=True)
class _SketchUnion:
    keys = ("page_id", "month")

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(hll_union_agg("sketch").alias("sketch"))


class SenderSketches:
    """Persisted HyperLogLog sketches of senders per page and month. Updates are idempotent."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._table = warehouse.keyed("state/sender_summaries", _SketchUnion())

    def add(self, messages: DataFrame) -> None:
        """Add the customers who sent `messages` to the stored sketches."""
        customer_messages = with_columns_evaluated_once(
            messages.where(sent_by_customer()),
            month=month_start(parse_local("inserted_at")),
        )
        # Hash the ID because the sketch ignores empty strings.
        sketch = hll_sketch_agg(xxhash64("sender.id"), REGISTER_BITS).alias("sketch")
        sketches = (
            customer_messages.where("month IS NOT NULL")
            .groupBy("page_id", "month")
            .agg(sketch)
        )
        self._table.upsert_distinct(sketches)

    def estimates(self) -> DataFrame:
        """Estimate distinct senders per page and month, per page, per month and overall."""
        level = get(
            lit(["page_month", "page", "month", "all"]), grouping_id().cast("int")
        )
        sketches = self._table.read("page_id string, month date, sketch binary")
        sender_counts = sketches.cube("page_id", "month").agg(
            level.alias("level"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("senders"),
        )
        return sender_counts.select("level", "page_id", "month", "senders")


def track_senders(feeds: Feeds, warehouse: Warehouse) -> SenderSketches:
    """Add the senders of the messages in `feeds` to the stored sketches."""
    sketches = SenderSketches(warehouse)
    sketches.add(feeds.read(CHAT_MESSAGES))
    return sketches


def approx_distinct_senders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate distinct sender counts per page and month and overall."""
    return track_senders(Feeds(spark, feed_dir), Warehouse.scratch(spark)).estimates()


def approx_arrival_delay(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate per-branch percentiles of the delay, in seconds, from sale to first extraction."""
    first_fetches = first_per_key(
        Feeds(spark, feed_dir).read(SHOP_INVOICES), ["invoice_id"]
    )
    sold_at = floor_time(parse_before_offset("invoice_date"))
    delay = seconds_between(sold_at, floor_time("fetched_at"))
    quantiles = percentile_approx(
        "delay", [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        with_columns_evaluated_once(first_fetches, delay=delay.cast("bigint"))
        .where("delay IS NOT NULL")
        .groupBy("branch_id")
        .agg(
            count("*").alias("invoices"),
            *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(PERCENTILES)),
            F.max("delay").alias("max_seconds"),
        )
    )


def find_hot_keys(
    df: DataFrame, min_share: float, **key_cols: ColumnOrName
) -> DataFrame:
    """Find each string key's non-null values estimated to occur in at least `min_share` of rows.

    The input is scanned once, and only the per-task frequent-item sketches are shuffled.
    """
    key_map = create_map(
        *(col for k, v in key_cols.items() for col in (lit(k), as_column(v)))
    )
    merge_group = (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
    max_tracked = lit(TRACKED_KEYS)
    top_k = lit(int(1 / min_share) + 1)
    return (
        df.select(merge_group, key_map.alias("keys"))
        .select("merge_group", explode("keys").alias("key_kind", "key"))
        .groupBy("key_kind", "merge_group")
        .agg(
            call_function("approx_top_k_accumulate", "key", max_tracked).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        .groupBy("key_kind")
        .agg(
            call_function("approx_top_k_combine", "sketch", max_tracked).alias(
                "sketch"
            ),
            F.sum("rows").alias("total_rows"),
        )
        .select("*", inline(call_function("approx_top_k_estimate", "sketch", top_k)))
        .where(isnotnull("item") & (F.col("count") >= min_share * F.col("total_rows")))
        .selectExpr(
            "key_kind", "item AS key_value", "count AS estimated_rows", "total_rows"
        )
    )


def approx_hot_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report the most frequent conversation, page and sender keys in the message feed.

    Keys in at least 1% of rows are always reported; keys in less than 0.5% never are.
    """
    messages = Feeds(spark, feed_dir).read(CHAT_MESSAGES)
    return find_hot_keys(
        messages,
        0.0075,
        conversation="conversation_id",
        page="page_id",
        sender="sender.id",
    )
