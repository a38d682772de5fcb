"""Match streamed invoice reads to the detail responses that contain their line items.

A stream-stream join would pair every read of a frequently fetched invoice with every response in
the next hour. Only the first response is needed, so the streams are unioned into one timeline per
invoice instead.

Pending reads are not held in streaming state. Reads and responses are persisted immediately, and
each micro-batch reprocesses only stored events within an hour of its own events, so either feed
can be idle or arrive days late.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.times import HOUR, SECOND, seconds_between
from feedloom.operators.folds import DistinctKeys, KeepLatest
from feedloom.operators.joins import semi_join
from feedloom.operators.ordered import OrderedGroups
from feedloom.operators.periods import TimeRanges
from feedloom.session import materialize
from feedloom.sinks.keyed import KeyedTable
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import SHOP_INVOICE_DETAILS, SHOP_INVOICES
from feedloom.streaming.runner import Streams

# Maximum time between an invoice read and a matching detail response.
MATCH_TIMEOUT = HOUR

_EARLIEST_RESPONSE = KeepLatest(["invoice_id", "queued_at"])
_MATCH_COLUMNS = "invoice_id string, queued_at timestamp_ntz, detailed_at timestamp_ntz"


def _matches_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed("curated/detail_matches", _EARLIEST_RESPONSE, "queued_at")


def _match_first_responses(timeline: OrderedGroups) -> DataFrame:
    """Match each read to the next response within the timeout, versioned to keep the earliest."""
    with_next = timeline.scan(
        following={"next": when(col("is_answer"), col("fetched_at"))}
    )
    within_timeout = seconds_between("fetched_at", "next") <= MATCH_TIMEOUT // SECOND
    reads_df = with_next.rows.where("NOT is_answer").select(
        "invoice_id",
        col("fetched_at").alias("queued_at"),
        when(within_timeout, col("next")).alias("detailed_at"),
    )
    return _EARLIEST_RESPONSE.stamp(
        reads_df, seconds_between("detailed_at", "queued_at").alias("sooner")
    )


def add_events(warehouse: Warehouse, batch: DataFrame) -> None:
    """Match reads to responses across the batch and nearby stored events, and upsert the result."""
    responses = warehouse.keyed(
        "state/detail_answers", DistinctKeys(batch.columns), "fetched_at"
    )
    events_df = materialize(batch.distinct())
    reads_df = (
        _matches_table(warehouse)
        .table.read(_MATCH_COLUMNS)
        .select(*_EARLIEST_RESPONSE.keys)
    )
    stored_df = responses.table.read(batch.schema).union(
        reads_df.withColumn("is_answer", lit(False))
    )
    nearby_df = stored_df.where(
        TimeRanges.of(events_df, "fetched_at").contain("fetched_at", MATCH_TIMEOUT)
    )
    combined_df = events_df.union(
        semi_join(nearby_df, events_df.select("invoice_id"))
    ).distinct()
    timeline = OrderedGroups.of(
        combined_df, ["invoice_id"], ["fetched_at", "is_answer"]
    )
    _matches_table(warehouse).upsert_distinct(_match_first_responses(timeline))
    responses.upsert_distinct(events_df.where("is_answer"))


def start_detail_matches(streams: Streams) -> StreamingQuery:
    """Start a query that records each invoice read's first response within `MATCH_TIMEOUT`.

    A read is stored immediately as unmatched and updated when its response arrives, so pending
    reads always appear in the output.
    """
    reads_df, responses_df = (
        streams.source(feed.only("invoice_id", "fetched_at")).withColumn(
            "is_answer", lit(is_response)
        )
        for feed, is_response in ((SHOP_INVOICES, False), (SHOP_INVOICE_DETAILS, True))
    )
    process_batch = partial(add_events, streams.warehouse)
    return streams.start("detail_matches", reads_df.union(responses_df), process_batch)


def read_detail_matches(warehouse: Warehouse) -> DataFrame:
    """Return each read with its response time. Reads are flagged `timed_out` until matched."""
    matches_df = _matches_table(warehouse).read(_MATCH_COLUMNS)
    return matches_df.select(
        "invoice_id",
        "queued_at",
        "detailed_at",
        seconds_between("queued_at", "detailed_at")
        .cast("bigint")
        .alias("wait_seconds"),
        isnull("detailed_at").alias("timed_out"),
    )
