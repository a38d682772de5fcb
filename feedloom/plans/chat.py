"""Sync jobs for chat pages: conversations, customer messages, staff and customers.

All pages are loaded by one job with `page_id` as a column, and share one staging table per entity.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count_if, explode, lit, struct

from feedloom.functions.keys import hex_key
from feedloom.functions.nested import (
    get_entry_with_fallback,
    has_elements,
    keep_fields,
    pluck,
)
from feedloom.functions.text import is_non_empty
from feedloom.functions.times import (
    days_between,
    floor_time,
    parse_local_seconds,
    time_literal,
)
from feedloom.operators.joins import filter_not_in, semi_join
from feedloom.operators.projection import (
    flatten,
    union_by_name,
    union_with_tag,
    with_columns_evaluated_once,
)
from feedloom.plans.sync import (
    Entity,
    Run,
    SyncReport,
    run_initial_load,
    sync,
    sync_in_parallel,
)
from feedloom.sinks.staging import AppendedStaging
from feedloom.sources.feeds import (
    CHAT_CONVERSATIONS,
    CHAT_CUSTOMERS,
    CHAT_MESSAGES,
    CHAT_PAGES,
    Feed,
    Feeds,
)
from feedloom.windows import local_now

# Lookback windows for daily runs, in days before the run date.
PARENT_LOOKBACK_DAYS = 7
MESSAGE_LOOKBACK_DAYS = 3


def sent_by_staff() -> Column:
    """Return whether a message was sent by a staff member. Never null."""
    return is_non_empty(col("sender")["admin_id"])


def sent_by_customer() -> Column:
    """Return whether the sender is neither a staff member nor the page itself."""
    return ~sent_by_staff() & (col("sender")["id"] != col("page_id"))


def sender_id() -> Column:
    """Return the sender's `admin_id`, falling back to `id` if that key is absent."""
    return get_entry_with_fallback("sender", "admin_id", "id")


def sender_name() -> Column:
    """Return the sender's `admin_name`, falling back to `name` if that key is absent."""
    return get_entry_with_fallback("sender", "admin_name", "name")


def get_excluded_senders(feeds: Feeds) -> DataFrame:
    """Return the sender IDs that any page excludes as non-customers."""
    return feeds.read(CHAT_PAGES).select(explode("exclude_ids"))


class PageEntity(Entity):
    """Base class for page records with `inserted_at` and `updated_at` timestamps.

    If `lookback_days` is set, only records updated between that many days before the run date
    and the run date, inclusive, are extracted.
    """

    keys = ("id",)
    staging = AppendedStaging
    feed: Feed

    def __init__(self, lookback_days: int | None = None) -> None:
        self.lookback_days = lookback_days

    def extract(self, feeds: Feeds) -> DataFrame:
        df = feeds.read(self.feed)
        if self.lookback_days is None:
            return df
        age_days = days_between(parse_local_seconds("updated_at"), "fetched_at")
        return df.where(age_days.isin(*range(self.lookback_days + 1)))

    def with_page(self, df: DataFrame, feeds: Feeds) -> DataFrame:
        """Add the page name, platform and URL, and parse timestamps to second precision."""
        pages = feeds.read(CHAT_PAGES).select(
            "page_id", "page_name", "platform", "page_url"
        )
        timestamps = {
            name: parse_local_seconds(name) for name in ("inserted_at", "updated_at")
        }
        timestamped_df = df.withColumns(
            {**timestamps, "ingested_at": col("fetched_at")}
        )
        return timestamped_df.join(pages, "page_id", "left")


class Conversations(PageEntity):
    """The latest version of each conversation, with pruned nested fields and its URL."""

    name = "conversations"
    feed = CHAT_CONVERSATIONS
    columns = """
        id string, conversation_type string, tags array<string>, seen boolean,
        customers struct<id string, name string>, inserted_at timestamp_ntz,
        updated_at timestamp_ntz, message_count int, page_id string,
        last_sent_by struct<admin_id string, admin_name string>,
        recent_phone_numbers array<string>,
        page_customer struct<
            id string, name string, customer_id string, psid string, global_id string>,
        ad_ids array<string>, platform string, page_name string, link string,
        ingested_at timestamp_ntz"""

    def transform(self, parsed_df: DataFrame, feeds: Feeds) -> DataFrame:
        derived_columns = {
            "tags": pluck("tags", "text"),
            "customers": keep_fields("sender", "id", "name"),
            "last_sent_by": keep_fields("last_sent_by", "admin_id", "admin_name"),
            "recent_phone_numbers": pluck("recent_phone_numbers", "phone_number"),
            "page_customer": keep_fields(
                "page_customer", "id", "name", "customer_id", "psid", "global_id"
            ),
            "link": concat("page_url", lit("?c_id="), "id"),
        }
        latest_df = self.newest(parsed_df.withColumnRenamed("conversation_id", "id"))
        return self.with_page(latest_df, feeds).withColumns(derived_columns)

    def ids_by_run(self, feeds: Feeds) -> DataFrame:
        """Return the conversation IDs extracted per run and page, used to filter messages."""
        return self.extract(feeds).select("page_id", "conversation_id", "fetched_at")


class Customers(PageEntity):
    """The latest version of each page customer."""

    name = "page_customers"
    feed = CHAT_CUSTOMERS
    columns = """
        id string, name string, gender string, lives_in string, birthday string,
        phone_numbers array<string>, inserted_at timestamp_ntz, updated_at timestamp_ntz,
        customer_id string, platform string, page_name string, ingested_at timestamp_ntz"""

    def transform(self, parsed_df: DataFrame, feeds: Feeds) -> DataFrame:
        renamed_df = parsed_df.withColumnsRenamed(
            {"page_customer_id": "id", "customer_name": "name"}
        )
        return self.with_page(self.newest(renamed_df), feeds)


class Messages(Entity):
    """Recent customer messages from the conversations that `parents` extracted in the same run."""

    name = "messages"
    keys = ("id",)
    staging = AppendedStaging
    columns = """
        id string, seen boolean, sender struct<id string, name string, admin boolean>,
        inserted_at timestamp_ntz, page_id string, conversation_id string, attachments boolean,
        original_message string, ingested_at timestamp_ntz"""

    def __init__(self, parents: Conversations | None = None) -> None:
        self.parents = parents or Conversations()

    def extract(self, feeds: Feeds) -> DataFrame:
        return feeds.read(CHAT_MESSAGES)

    def accepted(self, messages: DataFrame, feeds: Feeds) -> DataFrame:
        """Parse `inserted_at` and filter messages by sender, age and parent conversation."""
        non_staff_df = messages.where(~sent_by_staff())
        parsed_df = with_columns_evaluated_once(
            non_staff_df, inserted_at=parse_local_seconds("inserted_at")
        )
        recent_df = parsed_df.where(
            days_between("inserted_at", "fetched_at") <= MESSAGE_LOOKBACK_DAYS
        )
        customer_messages = filter_not_in(
            recent_df, sender_id(), get_excluded_senders(feeds)
        )
        return semi_join(customer_messages, self.parents.ids_by_run(feeds))

    def transform(self, parsed_df: DataFrame, feeds: Feeds) -> DataFrame:
        derived_columns = {
            "id": col("message_id"),
            "sender": struct(
                sender_id().alias("id"),
                sender_name().alias("name"),
                sent_by_staff().alias("admin"),
            ),
            "attachments": has_elements("attachments"),
            "ingested_at": col("fetched_at"),
        }
        latest_df = self.newest(
            self.accepted(parsed_df, feeds).withColumns(derived_columns)
        )
        return latest_df.withColumn("id", hex_key("id"))


class Users(Entity):
    """A snapshot of each page's staff at `loaded_at`. Disabled takes precedence over active."""

    name = "page_users"
    keys = ("id", "page_id")
    staging = AppendedStaging
    columns = """
        id string, page_id string, name string, fb_id string, status string, page_name string,
        ingested_at timestamp_ntz"""

    def __init__(self, loaded_at: datetime | None = None) -> None:
        self.loaded_at = loaded_at or local_now()

    def extract(self, feeds: Feeds) -> DataFrame:
        return feeds.read(CHAT_PAGES)

    def transform(self, parsed_df: DataFrame, feeds: Feeds) -> DataFrame:
        users_by_status = {
            status: flatten(parsed_df, f"{status}_users")
            for status in ("active", "disabled")
        }
        loaded_at = time_literal(self.loaded_at)
        staff = union_with_tag("status", users_by_status).where("id IS NOT NULL")
        return self.newest(
            staff.withColumn("ingested_at", floor_time(loaded_at)),
            loaded_at.alias("loaded_at"),
            (col("status") == "disabled").alias("disabled"),
            "position",
        )


def sync_chat(
    run: Run, lookback_days: int | None = PARENT_LOOKBACK_DAYS
) -> list[SyncReport]:
    """Sync customers, conversations and staff for all pages in parallel, then sync messages."""
    conversations = Conversations(lookback_days)
    parent_reports = sync_in_parallel(
        run, Customers(lookback_days), conversations, Users(run.started_at)
    )
    return [*parent_reports, sync(run, Messages(conversations))]


def count_records_per_page(
    feeds: Feeds, lookback_days: int | None = PARENT_LOOKBACK_DAYS
) -> DataFrame:
    """Count the rows fetched and the distinct records staged by `sync_chat`, per run and page."""
    group_columns = [col("fetched_at").alias("run_at"), "page_id"]
    conversations = Conversations(lookback_days)
    staged_by_entity = {
        "customers": (Customers(lookback_days).extract(feeds), "page_customer_id"),
        "conversations": (conversations.extract(feeds), "conversation_id"),
        "messages": (
            Messages(conversations).accepted(feeds.read(CHAT_MESSAGES), feeds),
            "message_id",
        ),
    }
    dfs_by_metric = {
        "fetched_rows": union_by_name(
            feeds.read(feed).select(*group_columns)
            for feed in (CHAT_CUSTOMERS, CHAT_CONVERSATIONS, CHAT_MESSAGES)
        ),
        **{
            name: df.select(*group_columns, key).distinct().drop(key)
            for name, (df, key) in staged_by_entity.items()
        },
    }
    return (
        union_with_tag("kind", dfs_by_metric)
        .groupBy("run_at", "page_id")
        .agg(*(count_if(col("kind") == name).alias(name) for name in dfs_by_metric))
    )


def chat_conversations_sync(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load and return the curated conversations for all pages."""
    return run_initial_load(spark, feed_dir, Conversations())


def chat_messages_sync(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load and return the curated customer messages, keyed by hashed ID."""
    return run_initial_load(spark, feed_dir, Messages())


def chat_users_sync(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load and return the curated staff for all pages, both active and disabled."""
    return run_initial_load(spark, feed_dir, Users())


def chat_customers_sync(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load and return the curated customers for all pages."""
    return run_initial_load(spark, feed_dir, Customers())


def chat_sync_run(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run the daily chat sync with its lookback windows and return counts per run and page."""
    run = Run.fresh(spark, feed_dir)
    sync_chat(run)
    return count_records_per_page(run.feeds)
