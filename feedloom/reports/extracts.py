"""Extract planning and audits: sync windows, missing pages, late records and merge metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    transform,
    try_divide,
    unix_millis,
    when,
)

from feedloom.functions import times
from feedloom.functions.nested import element_count
from feedloom.functions.numbers import null_to_zero, total
from feedloom.operators.joins import join_null_safe
from feedloom.operators.paging import plan_pages
from feedloom.operators.profile import profile_columns
from feedloom.operators.projection import union_with_tag, with_columns_evaluated_once
from feedloom.plans.accounting import PAGE_SIZE, Stocks, SupplyGoods
from feedloom.plans.crm import parse_time_property
from feedloom.session import materialize
from feedloom.sources import api_pages
from feedloom.sources import feeds as landed
from feedloom.sources.feeds import Feeds

LISTING_KEYS = ("entity", "company", "fetched_at")

_WINDOW_MODES = {
    "day": (times.DAY, times.format_day_path),
    "hour": (times.HOUR, times.format_hour_path),
}


def sync_windows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the local day and hour windows in which CRM records changed.

    Bounds are given in epoch milliseconds, local time and UTC. The sources expect inclusive ranges,
    so each window ends one microsecond before the next begins.
    """
    modified_hour = times.floor_time(
        parse_time_property("hs_lastmodifieddate"), times.HOUR
    )
    changes = (
        with_columns_evaluated_once(
            Feeds(spark, feed_dir).read(landed.CRM_OBJECTS), hour=modified_hour
        )
        .where("hour IS NOT NULL")
        .select("object_type", "object_id", "hour")
        .distinct()
    )
    windows_by_mode = {}
    for mode, (duration, format_path) in _WINDOW_MODES.items():
        windows = changes.groupBy(
            times.floor_time("hour", duration).alias("start")
        ).agg(count_distinct("object_type", "object_id").alias("objects"))
        bounds = {"start": col("start"), "end": times.period_end("start", duration)}
        windows_by_mode[mode] = windows.select(
            format_path("start").alias("path_date"),
            *(
                unix_millis(times.to_instant(ts)).alias(f"{bound}_ms")
                for bound, ts in bounds.items()
            ),
            *(
                times.format_day_first(ts).alias(f"{bound}_local")
                for bound, ts in bounds.items()
            ),
            *(
                times.format_utc(ts).alias(f"{bound}_utc")
                for bound, ts in bounds.items()
            ),
            "objects",
        )
    return union_with_tag("mode", windows_by_mode)


def _read_listing_pages(feeds: Feeds) -> DataFrame:
    """Read accounting listing pages with their success flag (`good`), `total` and `records`."""
    pages = api_pages.parse_pages(
        api_pages.read_api_pages(feeds, SupplyGoods.name, Stocks.name)
    )
    is_successful = isnull("fault")
    return pages.select(
        *LISTING_KEYS,
        "page_no",
        "seq",
        is_successful.alias("good"),
        when(is_successful, api_pages.reported_total("answer")).alias("total"),
        when(
            is_successful,
            api_pages.extract_documents("answer", api_pages.LISTING_RECORDS),
        ).alias("records"),
    )


def _get_expected_pages(pages: DataFrame) -> DataFrame:
    """Return the expected pages of each listing, based on its maximum reported total."""
    listings = pages.groupBy(*LISTING_KEYS).agg(F.max("total").alias("total"))
    return plan_pages(listings, "total", PAGE_SIZE)


def page_plan_gaps(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report each expected accounting listing page as 'ok', 'failed' or 'missing'."""
    pages = materialize(
        _read_listing_pages(Feeds(spark, feed_dir)).withColumn(
            "records", element_count("records")
        )
    )
    fetched_pages = pages.groupBy(*LISTING_KEYS, "page_no").agg(
        when(bool_or("good"), "ok").otherwise("failed").alias("status"),
        count_distinct("seq").alias("attempts"),
        max_by("records", when(col("good"), col("seq"))).alias("records"),
    )
    return (
        _get_expected_pages(pages)
        .join(fetched_pages, [*LISTING_KEYS, "page_no"], "left")
        .select(
            *LISTING_KEYS,
            col("page_no").cast("int"),
            "total",
            coalesce("status", lit("missing")).alias("status"),
            null_to_zero("attempts").alias("attempts"),
            null_to_zero("records").alias("records"),
        )
    )


def api_page_faults(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report each failed or unparseable page and whether a retry `recovered` it."""
    pages = api_pages.parse_pages(Feeds(spark, feed_dir).read(landed.API_PAGES))
    fault = col("fault")
    return (
        pages.select(*LISTING_KEYS, "page_no", "seq", "fault")
        .distinct()
        .groupBy(*LISTING_KEYS, "page_no")
        .agg(
            count_if(fault == "failed").alias("failed"),
            count_if(fault == "unreadable").alias("unreadable"),
            bool_or(fault.isNull()).alias("recovered"),
        )
        .where("failed + unreadable > 0")
    )


def vanished_records(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find accounting records missing from the latest complete listing, which upserts would keep.

    Only a listing with all of its pages can confirm a deletion, while any single page can confirm
    that a record still exists.
    """
    id_field = coalesce(
        *(
            when(col("entity") == load_cls.name, load_cls.keys[0])
            for load_cls in (SupplyGoods, Stocks)
        )
    )
    pages = materialize(
        _read_listing_pages(Feeds(spark, feed_dir)).withColumn(
            "records",
            array_compact(transform("records", lambda record: record[id_field])),
        )
    )
    successful_pages = (
        pages.where("good").select(*LISTING_KEYS, "page_no", "good").distinct()
    )
    latest_complete_listings = (
        _get_expected_pages(pages)
        .where("total IS NOT NULL")
        .join(successful_pages, [*LISTING_KEYS, "page_no"], "left")
        .groupBy(*LISTING_KEYS)
        .agg(bool_and(isnotnull("good")).alias("complete"))
        .where("complete")
        .groupBy("entity", "company")
        .agg(F.max("fetched_at").alias("checked_at"))
    )
    last_seen = (
        pages.withColumn("record_id", explode("records"))
        .groupBy("entity", "company", "record_id")
        .agg(F.max("fetched_at").alias("last_seen_at"))
    )
    joined = join_null_safe(
        last_seen, latest_complete_listings, ["entity", "company"], "inner"
    )
    return joined.where("last_seen_at < checked_at")


def compute_lookback_coverage(
    df: DataFrame, key: str, event_time_col: str, longest: int
) -> DataFrame:
    """Count the records first fetched within and after each lookback from 0 to `longest` days.

    A record is a distinct combination of `key` and `event_time_col`.
    """
    lag_counts = (
        df.groupBy(key, event_time_col)
        .agg(times.days_between(event_time_col, F.min("fetched_at")).alias("lag"))
        .groupBy("lag")
        .count()
    )
    lag, record_count = col("lag"), col("count")
    lookback_metrics = [
        struct(
            lit(days).alias("lookback_days"),
            total(when(lag <= days, record_count)).alias("caught"),
            total(when(lag > days, record_count)).alias("missed"),
        )
        for days in range(longest + 1)
    ]
    counts = lag_counts.agg(array(*lookback_metrics).alias("catches")).select(
        inline("catches")
    )
    return counts.withColumn(
        "coverage", try_divide("caught", col("caught") + col("missed"))
    )


def lookback_coverage(
    spark: SparkSession, feed_dir: str, longest: int = 10
) -> DataFrame:
    """Report how many late-arriving invoices, conversations and messages each lookback covers."""
    feeds = Feeds(spark, feed_dir)
    entity_specs = {
        "invoices": (
            landed.SHOP_INVOICES,
            "invoice_id",
            times.parse_before_offset("invoice_date"),
        ),
        "conversations": (
            landed.CHAT_CONVERSATIONS,
            "conversation_id",
            times.parse_local("updated_at"),
        ),
        "messages": (
            landed.CHAT_MESSAGES,
            "message_id",
            times.parse_local("inserted_at"),
        ),
    }
    coverage = {
        entity: compute_lookback_coverage(
            feeds.read(feed).withColumn("at", event_time), key, "at", longest
        )
        for entity, (feed, key, event_time) in entity_specs.items()
    }
    return union_with_tag("entity", coverage)


def compute_merge_metrics(deliveries: DataFrame, key: str) -> DataFrame:
    """Count inserted, changed and unchanged rows per run when merging on `key` in time order."""
    content = struct(*deliveries.drop(key, "seq", "fetched_at").columns)
    # Deduplicate to one row per key and run. The final, unpartitioned window sees one row per run.
    latest_records = deliveries.groupBy(key, col("fetched_at").alias("run_at")).agg(
        max_by(content, "seq").alias("content"), count("*").alias("rows")
    )
    previous_content = F.lag("content").over(Window.partitionBy(key).orderBy("run_at"))
    run_metrics = (
        latest_records.withColumn("same", col("content") == previous_content)
        .groupBy("run_at")
        .agg(
            F.sum("rows").alias("staged_rows"),
            count("*").alias("staged_keys"),
            count_if(isnull("same")).alias("inserted"),
            count_if(~col("same")).alias("changed"),
            count_if("same").alias("unchanged"),
        )
    )
    return run_metrics.withColumn(
        "curated_rows", F.sum("inserted").over(Window.orderBy("run_at"))
    )


def merge_change_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report change counts for each daily merge of chat customers."""
    return compute_merge_metrics(
        Feeds(spark, feed_dir).read(landed.CHAT_CUSTOMERS), "page_customer_id"
    )


def table_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile the data type and completeness of each column in the invoice feed."""
    return profile_columns(Feeds(spark, feed_dir).read(landed.SHOP_INVOICES))
