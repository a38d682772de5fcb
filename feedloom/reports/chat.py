"""Chat reports on senders, response times and messages filtered out during the load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    isnotnull,
    isnull,
    max_by,
    struct,
    to_date,
    try_divide,
    when,
)

from feedloom.functions.keys import hex_key, short_number
from feedloom.functions.nested import has_elements
from feedloom.functions.text import slug
from feedloom.functions.times import days_between, parse_local, seconds_between
from feedloom.operators.dedupe import DELIVERY_ORDER, latest_per_key
from feedloom.operators.joins import (
    with_group_aggregates,
    with_exclusion_flag,
    with_match_flag,
)
from feedloom.operators.ordered import with_neighbours
from feedloom.operators.paging import build_keyset_batches
from feedloom.operators.projection import with_columns_evaluated_once
from feedloom.plans import chat
from feedloom.sources.feeds import (
    CHAT_CONVERSATIONS,
    CHAT_CUSTOMERS,
    CHAT_MESSAGES,
    Feeds,
)

PROMPT_REPLY_SECONDS = 300


def get_latest_messages(feeds: Feeds) -> DataFrame:
    """Return the latest record for each message, regardless of sender."""
    return latest_per_key(feeds.read(CHAT_MESSAGES), ["message_id"])


def get_latest_conversations(feeds: Feeds) -> DataFrame:
    """Return the latest record for each conversation, in the raw feed schema."""
    return latest_per_key(feeds.read(CHAT_CONVERSATIONS), ["conversation_id"])


def message_filter_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count fetched message rows per page by the first filter that drops them, or as 'staged'."""
    feeds = Feeds(spark, feed_dir)
    messages = feeds.read(CHAT_MESSAGES).withColumns(
        {
            "age": days_between(parse_local("inserted_at"), "fetched_at"),
            "by_staff": chat.sent_by_staff(),
            "sender_id": chat.sender_id(),
        }
    )
    messages = with_exclusion_flag(
        messages, "sender_id", chat.get_excluded_senders(feeds), "excluded"
    )
    messages = with_match_flag(
        messages, chat.Conversations().ids_by_run(feeds), "has_parent"
    )
    outcome = (
        when(~col("has_parent"), "orphan")
        .when(isnull("age"), "bad_time")
        .when(col("age") > chat.MESSAGE_LOOKBACK_DAYS, "too_old")
        .when(col("by_staff"), "admin")
        .when(isnull("sender_id"), "no_sender")
        .when(col("excluded"), "excluded")
        .otherwise("staged")
    )
    return messages.groupBy("page_id", outcome.alias("outcome")).agg(
        count("*").alias("row_count"), count_distinct("message_id").alias("messages")
    )


def message_senders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each page's senders, including staff, with their latest name and activity counts."""
    messages = get_latest_messages(Feeds(spark, feed_dir))
    return messages.groupBy(
        "page_id",
        chat.sender_id().alias("sender_id"),
        chat.sent_by_staff().alias("is_admin"),
    ).agg(
        max_by(chat.sender_name(), struct(*DELIVERY_ORDER)).alias("sender_name"),
        count("*").alias("messages"),
        count_distinct("conversation_id").alias("conversations"),
        count_if(has_elements("attachments")).alias("with_attachments"),
    )


def chat_response_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute agent response times per page and day.

    A wait starts with a customer message that opens a conversation or follows an agent message,
    and ends with the next agent message. Automatic replies are ignored.
    """
    messages = with_columns_evaluated_once(
        get_latest_messages(Feeds(spark, feed_dir)),
        sent_at=parse_local("inserted_at"),
        by_agent=when(chat.sent_by_staff(), True).when(chat.sent_by_customer(), False),
    )
    turns = messages.where("sent_at IS NOT NULL AND by_agent IS NOT NULL").select(
        "conversation_id", "message_id", "page_id", "sent_at", "by_agent"
    )
    turns_with_replies = with_neighbours(
        turns,
        ["conversation_id"],
        ["sent_at", "message_id"],
        previous={"after_agent": "by_agent"},
        following={"answered_at": when(col("by_agent"), col("sent_at"))},
    )
    seconds = seconds_between("sent_at", "answered_at")
    return (
        turns_with_replies.where("NOT by_agent AND after_agent IS NOT false")
        .groupBy("page_id", to_date("sent_at").alias("wait_date"))
        .agg(
            count("*").alias("waits"),
            count(seconds).alias("answered"),
            count_if(seconds <= PROMPT_REPLY_SECONDS).alias("within_5_minutes"),
            try_divide(F.sum(seconds).cast("double"), count(seconds)).alias(
                "mean_seconds"
            ),
            F.max(seconds).cast("double").alias("max_seconds"),
        )
    )


def conversation_keyset_batches(
    spark: SparkSession, feed_dir: str, batch_size: int = 20
) -> DataFrame:
    """Batch each page's conversations, newest first, with `after_id` as the keyset cursor."""
    conversations = get_latest_conversations(Feeds(spark, feed_dir)).select(
        "page_id", "conversation_id", parse_local("updated_at").alias("updated_at")
    )
    order_by = [desc_nulls_last("updated_at"), "conversation_id"]
    return build_keyset_batches(
        conversations, ["page_id"], order_by, "conversation_id", batch_size
    ).select(
        "page_id",
        "batch_no",
        "after_id",
        col("last_row.conversation_id").alias("last_id"),
        col("last_row.updated_at").alias("last_updated_at"),
        col("ids").alias("conversation_ids"),
    )


def surrogate_keys(spark: SparkSession, feed_dir: str, digits: int = 16) -> DataFrame:
    """Generate hex and numeric surrogate keys per message id, and count the ids per numeric key."""
    message_ids = (
        Feeds(spark, feed_dir).read(CHAT_MESSAGES).select("message_id").distinct()
    )
    hashed_ids = message_ids.withColumns(
        {
            "id128": hex_key("message_id"),
            "short_number": short_number("message_id", digits),
        }
    )
    # Hashes of distinct ids are uniformly distributed, so this window has no hot keys.
    return hashed_ids.withColumn(
        "sharing", count("*").over(Window.partitionBy("short_number"))
    )


def name_slugs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Slugify each chat customer's name for search, and count the customers sharing each slug."""
    customers = latest_per_key(
        Feeds(spark, feed_dir).read(CHAT_CUSTOMERS), ["page_customer_id"]
    )
    slugs = customers.select(
        "page_customer_id", "customer_name", slug("customer_name").alias("slug")
    )
    return with_group_aggregates(
        slugs,
        ["slug"],
        ["page_customer_id"],
        namesakes=(F.sum, when(isnotnull("slug"), 1)),
    )
