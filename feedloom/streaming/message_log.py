"""Maintain a chat message log, deduplicating redeliveries from overlapping lookback windows.

A watermark would drop runs that arrive days late, so no streaming state is kept. Instead, each
micro-batch is anti-joined against only the time range of the log that its lookback covers.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions import times
from feedloom.operators.folds import DistinctKeys
from feedloom.operators.joins import anti_join
from feedloom.operators.periods import TimeRanges
from feedloom.operators.projection import with_columns_evaluated_once
from feedloom.plans.chat import MESSAGE_LOOKBACK_DAYS
from feedloom.session import materialize
from feedloom.sinks.keyed import KeyedTable
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import CHAT_MESSAGES
from feedloom.streaming.runner import Streams

LOG_COLUMNS = "message_id string, conversation_id string, page_id string, inserted_at timestamp_ntz"

_MESSAGE_DEDUP = DistinctKeys(
    ["message_id", "conversation_id", "page_id", "inserted_at"]
)


def _log_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed("curated/message_log", _MESSAGE_DEDUP, "inserted_at")


def add_to_log(warehouse: Warehouse, batch: DataFrame) -> None:
    """Append messages that are within their run's lookback window and not already in the log."""
    parsed_df = with_columns_evaluated_once(
        batch, inserted_at=times.parse_local_seconds("inserted_at")
    )
    age_days = times.days_between("inserted_at", "fetched_at")
    recent_df = parsed_df.where(age_days.between(0, MESSAGE_LOOKBACK_DAYS))
    messages_df = materialize(recent_df.select(*_MESSAGE_DEDUP.keys).distinct())
    in_batch_range = TimeRanges.of(messages_df, "inserted_at").contain("inserted_at")
    existing_df = read_message_log(warehouse).where(in_batch_range)
    _log_table(warehouse).upsert_distinct(anti_join(messages_df, existing_df))


def start_message_log(streams: Streams) -> StreamingQuery:
    """Start the query that updates the log. Runs may arrive out of order and arbitrarily late."""
    messages_df = streams.source(CHAT_MESSAGES.only("fetched_at", *_MESSAGE_DEDUP.keys))
    return streams.start(
        "message_log", messages_df, partial(add_to_log, streams.warehouse)
    )


def read_message_log(warehouse: Warehouse) -> DataFrame:
    """Return all messages written by `start_message_log`."""
    return _log_table(warehouse).table.read(LOG_COLUMNS)
