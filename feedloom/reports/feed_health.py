"""Feed monitoring for stalled extracts and source format changes."""

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    nullif,
    sequence,
    struct,
    to_date,
    when,
)

from feedloom.functions import times
from feedloom.functions.json_text import string_of
from feedloom.functions.numbers import null_to_zero
from feedloom.functions.text import empty_to_null
from feedloom.operators.projection import union_by_name, union_with_tag
from feedloom.plans import accounting, attendance, crm, sheets, spa
from feedloom.session import materialize
from feedloom.sources import feeds as landed
from feedloom.sources.api_pages import explode_page_records
from feedloom.sources.feeds import Feed, Feeds
from feedloom.sources.sheets import is_data_row

# Maps each field name to its raw text and the value parsed by its load.
ParsedFields = Mapping[str, tuple[Column, Column]]

_TIME_PARSERS: dict[Feed, dict[str, Callable[[str], Column]]] = {
    landed.SHOP_INVOICES: {"invoice_date": times.parse_before_offset},
    landed.SHOP_INVENTORY: {"modified_date": times.parse_before_offset},
    landed.CHAT_CONVERSATIONS: dict.fromkeys(
        ["inserted_at", "updated_at"], times.parse_local
    ),
    landed.CHAT_CUSTOMERS: dict.fromkeys(
        ["inserted_at", "updated_at"], times.parse_local
    ),
    landed.CHAT_MESSAGES: {"inserted_at": times.parse_local},
}


def feed_delivery_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count non-empty runs, deliveries and duplicate rows per feed and day.

    Every feed has a row for each day from the first to the last delivery across all feeds, so a
    stalled extract shows as zeros. A high duplicate count suggests that an extract is retrying.
    For sheets, each file counts as one delivery.
    """
    feeds = Feeds(spark, feed_dir)
    run_metrics_by_feed = {}
    for feed in (
        feed for feed in landed.ALL_FEEDS if "fetched_at" in feed.schema.names
    ):
        delivery_key, *row_keys = (
            ["file_path", "row_no"] if feed == landed.SHEET_ROWS else ["seq"]
        )
        row_counts = (
            feeds.read(feed).groupBy("fetched_at", delivery_key, *row_keys).count()
        )
        run_metrics_by_feed[feed.name] = row_counts.groupBy("fetched_at").agg(
            count_distinct(delivery_key).alias("deliveries"),
            F.sum(col("count") - 1).alias("repeated_rows"),
            lit(1).alias("runs"),
        )
    metric_cols = ("runs", "deliveries", "repeated_rows")
    daily_metrics = materialize(
        union_with_tag("feed", run_metrics_by_feed)
        .groupBy("feed", to_date("fetched_at").alias("fetch_date"))
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    date_spine = (
        daily_metrics.agg(
            sequence(F.min("fetch_date"), F.max("fetch_date")).alias("dates")
        )
        .select(explode("dates").alias("fetch_date"))
        .withColumn("feed", explode(lit(list(run_metrics_by_feed))))
    )
    joined = date_spine.join(daily_metrics, ["feed", "fetch_date"], "left")
    return joined.withColumns({name: null_to_zero(name) for name in metric_cols})


def _apply_parsers(parsers: Mapping[str, Callable[[Column], Column]]) -> ParsedFields:
    return {name: (col(name), parse(col(name))) for name, parse in parsers.items()}


def _iter_parsed_fields(
    feeds: Feeds,
) -> Iterator[tuple[Feed, str, DataFrame, ParsedFields]]:
    """Yield the feed, entity, rows and declared non-string fields of each load."""
    for feed, parsers in _TIME_PARSERS.items():
        yield feed, feed.name, feeds.read(feed), _apply_parsers(parsers)
    for crm_load in (crm.Contacts(), *(load_cls() for load_cls in crm.LINKED_ENTITIES)):
        raw_df = crm_load.extract(feeds).withColumns(crm_load.texts)
        yield landed.CRM_OBJECTS, crm_load.name, raw_df, _apply_parsers(
            crm_load.parsers
        )
    checkins = attendance.extract_checkin_fields(feeds.read(landed.CHECKIN_LINES))
    yield landed.CHECKIN_LINES, "checkins", checkins, _apply_parsers(
        attendance.CHECKIN_PARSERS
    )
    for sheet in (
        load_cls()
        for load_cls in (sheets.Leads, sheets.SatisfactionAnswers, *spa.EXPORTS)
    ):
        if sheet.parsers:
            data_rows = sheet.parse(sheet.extract(feeds)).where(is_data_row())
            yield landed.SHEET_ROWS, sheet.name, data_rows, _apply_parsers(
                sheet.parsers
            )
    for listing in (accounting.SupplyGoods(), accounting.Stocks()):
        raw_values = {
            f: nullif(col("record")[f.name], lit("null")) for f in listing.fields
        }
        parsed_fields = {
            field.name: (
                coalesce(string_of(value), value),
                accounting.cast_json_value(value, field),
            )
            for field, value in raw_values.items()
            if field.dataType.simpleString() != "string"
        }
        records = explode_page_records(listing.parse(listing.extract(feeds)))
        yield landed.API_PAGES, listing.name, records, parsed_fields


def unreadable_values(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count non-empty times, numbers and booleans that fail to parse, per feed, entity and field.

    A spike indicates a source format change. `example` holds one unparseable value.
    """
    audits = []
    for feed, entity, df, parsed_fields in _iter_parsed_fields(Feeds(spark, feed_dir)):
        field_metrics = []
        for field, (raw_value, parsed_value) in parsed_fields.items():
            unparseable_value = when(parsed_value.isNull(), empty_to_null(raw_value))
            field_metrics.append(
                struct(
                    lit(feed.name).alias("feed"),
                    lit(entity).alias("entity"),
                    lit(field).alias("field"),
                    count(empty_to_null(raw_value)).alias("filled"),
                    count(unparseable_value).alias("unreadable"),
                    F.min(unparseable_value).alias("example"),
                )
            )
        audits.append(
            df.agg(array(*field_metrics).alias("fields")).select(inline("fields"))
        )
    return union_by_name(audits)
