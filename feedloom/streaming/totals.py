"""Streaming aggregates that stay exact with late or duplicate input.

A watermark would drop late rows, and without one Spark's state on the executors would grow
unbounded. These jobs track processed records in state tables instead. Each micro-batch is compared
with that state, and only the resulting delta is applied to the stored totals.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.columns import any_of
from feedloom.functions.numbers import null_to_zero
from feedloom.functions.times import (
    HOUR,
    floor_time,
    parse_before_offset,
    parse_local_seconds,
)
from feedloom.operators.dedupe import DELIVERY_ORDER
from feedloom.operators.folds import DistinctKeys, KeepLatest, SumByKey
from feedloom.operators.joins import anti_join
from feedloom.operators.periods import TimeRanges, bucket_events, merge_sessions
from feedloom.operators.projection import with_columns_evaluated_once
from feedloom.plans.attendance import Checkins, get_valid_checkins
from feedloom.plans.shop import filter_valid_sales
from feedloom.plans.sync import read_rejected, store_rejected
from feedloom.session import Workspace, materialize
from feedloom.sinks.keyed import KeyedTable
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import CHAT_MESSAGES, CHECKIN_LINES, SHOP_INVOICES
from feedloom.streaming.runner import Streams

# A conversation's session ends after an inactivity gap longer than this.
SESSION_GAP = timedelta(minutes=30)

SALE_COLUMNS = (
    "invoice_id",
    "branch_id",
    "invoice_date",
    "payment_status",
    "total_amount",
    "actual_amount",
)
_AMOUNT_COLUMNS = {"revenue": "total_amount", "paid": "actual_amount"}
_MESSAGE_DEDUP = DistinctKeys(["conversation_id", "message_id", "inserted_at"])
_REVENUE_AGG = SumByKey(["branch_id", "sale_date"])
_HOURLY_AGG = SumByKey(["face_id", "hour_start"])
_SESSION_AGG = SumByKey(["conversation_id", "session_start", "session_end"])


def _apply_delta_once(
    totals: KeyedTable, delta: DataFrame, state: KeyedTable, new_records: DataFrame
) -> None:
    """Apply `delta` to the totals idempotently, then upsert `new_records` into `state`.

    The totals are labelled with the state version the delta was computed against. If the job stops
    between the two writes, the replayed batch finds that label and does not reapply the delta.
    """
    commit_label = f"counted up to version {state.current().number}"
    if totals.current().label != commit_label:
        totals.upsert(delta, commit_label)
    state.upsert_distinct(new_records)


def _filter_to_batch_window(
    state: KeyedTable, batch: DataFrame, time_col: str
) -> DataFrame:
    """Read state rows within an hour of the batch's timestamps, pruning other row groups."""
    return state.table.read(batch.schema).where(
        TimeRanges.of(batch, time_col).contain(time_col, HOUR)
    )


def _to_decimal(column: str) -> Column:
    """Cast to decimal so that retractions leave no rounding error. Sums get a wider precision."""
    return col(column).try_cast("decimal(30,12)")


def _has_invalid_amount() -> Column:
    return any_of(
        isnotnull(name) & _to_decimal(name).isNull()
        for name in _AMOUNT_COLUMNS.values()
    )


def _revenue_contributions(invoices: DataFrame) -> DataFrame:
    """Return each valid invoice's contribution to the revenue totals."""
    amounts = (
        null_to_zero(_to_decimal(column)).alias(name)
        for name, column in _AMOUNT_COLUMNS.items()
    )
    return filter_valid_sales(invoices).select(
        *_REVENUE_AGG.keys, expr("1L AS invoices"), *amounts
    )


def add_invoices(warehouse: Warehouse, batch: DataFrame) -> None:
    """Update daily revenue, retracting the contributions of superseded invoice versions.

    Records with an amount that is not finite or has over 18 integer digits are rejected.
    """
    keep_latest = KeepLatest(["invoice_id"])
    state = warehouse.searched("state/branch_revenue_invoices", keep_latest)
    records = batch.select(*DELIVERY_ORDER, *SALE_COLUMNS)
    store_rejected(warehouse, "branch_revenue", records.where(_has_invalid_amount()))
    valid_records = keep_latest.stamp(
        records.where(~_has_invalid_amount()), *DELIVERY_ORDER
    )
    latest = keep_latest.combine(valid_records.drop(*DELIVERY_ORDER))
    totals = warehouse.keyed("curated/branch_revenue", _REVENUE_AGG)
    with Workspace(batch.sparkSession, "revenue") as workspace:
        parsed = latest.withColumn("invoice_date", parse_before_offset("invoice_date"))
        incoming, _ = workspace.store(parsed)
        existing = state.lookup(incoming.select("invoice_id"), incoming.schema)
        merged = keep_latest.combine(existing.unionByName(incoming))
        delta = _revenue_contributions(merged).unionByName(
            _REVENUE_AGG.negate(_revenue_contributions(existing))
        )
        _apply_delta_once(totals, delta, state, incoming)


def read_branch_revenue(warehouse: Warehouse) -> DataFrame:
    """Read the current invoice count, revenue and payments per branch and day."""
    totals = warehouse.keyed("curated/branch_revenue", _REVENUE_AGG).read(
        "branch_id string, sale_date date, invoices bigint, revenue double, paid double"
    )
    return totals.withColumns(
        {name: col(name).cast("double") for name in ("revenue", "paid")}
    )


def read_uncounted_invoices(warehouse: Warehouse) -> DataFrame:
    """Read the records that `add_invoices` rejected."""
    feed = SHOP_INVOICES.only(*DELIVERY_ORDER, *SALE_COLUMNS)
    return read_rejected(warehouse, "branch_revenue", feed.schema)


def add_checkin_lines(warehouse: Warehouse, batch: DataFrame) -> None:
    """Update the hourly counts with the batch's check-ins and people not yet counted."""
    state = warehouse.keyed(
        "state/checkins_seen", DistinctKeys(Checkins.keys), "checkin_datetime"
    )
    checkins = materialize(get_valid_checkins(batch).select(*Checkins.keys).distinct())
    seen = _filter_to_batch_window(state, checkins, "checkin_datetime")
    new_checkins = anti_join(checkins, seen)

    hour = floor_time("checkin_datetime", HOUR).alias("hour_start")
    visit_keys = ["face_id", hour, "face_person_id"]
    new_visitors = anti_join(
        checkins.select(*visit_keys).distinct(), seen.select(*visit_keys)
    )
    delta = new_checkins.select(*visit_keys).selectExpr(
        *_HOURLY_AGG.keys, "1 AS checkins", "0 AS persons"
    )
    delta = delta.union(new_visitors.selectExpr(*_HOURLY_AGG.keys, "0", "1"))
    _apply_delta_once(
        warehouse.keyed("curated/hourly_checkins", _HOURLY_AGG),
        delta,
        state,
        new_checkins,
    )


def read_hourly_checkins(warehouse: Warehouse) -> DataFrame:
    """Read the current check-in and distinct person counts per door device and local hour."""
    return warehouse.keyed("curated/hourly_checkins", _HOURLY_AGG).read(
        "face_id bigint, hour_start timestamp_ntz, checkins bigint, persons bigint"
    )


def add_messages(warehouse: Warehouse, batch: DataFrame) -> None:
    """Sessionize new messages. Each starts a session, extends one or merges two."""
    state = warehouse.keyed("state/messages_seen", _MESSAGE_DEDUP, "inserted_at")
    sessions = warehouse.keyed("curated/chat_sessions", _SESSION_AGG, "session_end")
    parsed = with_columns_evaluated_once(
        batch, inserted_at=parse_local_seconds("inserted_at")
    )
    messages = materialize(
        parsed.where("inserted_at IS NOT NULL").select(*_MESSAGE_DEDUP.keys).distinct()
    )
    seen = _filter_to_batch_window(state, messages, "inserted_at")
    new_messages = materialize(anti_join(messages, seen))

    buckets = bucket_events(
        new_messages, ["conversation_id"], "inserted_at", SESSION_GAP
    )
    within_gap = TimeRanges.of(new_messages, "inserted_at").overlap(
        "session_start", "session_end", SESSION_GAP
    )
    existing = sessions.lookup(
        new_messages.select("conversation_id"), buckets.schema
    ).where(within_gap)
    merged = merge_sessions(
        buckets.unionByName(existing), ["conversation_id"], SESSION_GAP
    )
    _apply_delta_once(
        sessions, merged.unionByName(_SESSION_AGG.negate(existing)), state, new_messages
    )


def read_chat_sessions(warehouse: Warehouse) -> DataFrame:
    """Read all chat sessions, including those that may still be open."""
    sessions = warehouse.keyed("curated/chat_sessions", _SESSION_AGG).read(
        """conversation_id string, session_start timestamp_ntz, session_end timestamp_ntz,
        events bigint"""
    )
    return sessions.withColumnRenamed("events", "messages")


def start_branch_revenue(streams: Streams) -> StreamingQuery:
    """Start the streaming query that maintains daily revenue per branch."""
    invoices = streams.source(SHOP_INVOICES.only(*DELIVERY_ORDER, *SALE_COLUMNS))
    return streams.start(
        "branch_revenue", invoices, partial(add_invoices, streams.warehouse)
    )


def start_hourly_checkins(
    streams: Streams, lines: DataFrame | None = None
) -> StreamingQuery:
    """Start the hourly check-in aggregation on the feed or any other stream of `line_text`."""
    lines = streams.source(CHECKIN_LINES.only("line_text")) if lines is None else lines
    return streams.start(
        "hourly_checkins", lines, partial(add_checkin_lines, streams.warehouse)
    )


def start_chat_sessions(streams: Streams) -> StreamingQuery:
    """Start the streaming query that maintains sessions per conversation."""
    messages = streams.source(CHAT_MESSAGES.only(*_MESSAGE_DEDUP.keys))
    return streams.start(
        "chat_sessions", messages, partial(add_messages, streams.warehouse)
    )
