"""CRM reports on contacts and support tickets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count_if, desc, isnull

from feedloom.functions.numbers import parse_number, total
from feedloom.functions.times import seconds_between
from feedloom.operators.dedupe import latest_per_key
from feedloom.operators.paging import get_top_rows
from feedloom.operators.periods import build_validity_periods
from feedloom.operators.projection import union_with_tag, with_columns_evaluated_once
from feedloom.plans.crm import (
    Deals,
    Feedback,
    Tickets,
    is_reachable,
    read_crm_objects,
    parse_time_property,
)
from feedloom.sources.feeds import Feeds

# The CRM's search returns at most 100 pages of 100 contacts.
SEARCH_LIMIT = 10_000


def newest_contacts(
    spark: SparkSession, feed_dir: str, count: int = SEARCH_LIMIT
) -> DataFrame:
    """Return the most recently created reachable contacts, ranked as in the CRM's search."""
    versions = read_crm_objects(Feeds(spark, feed_dir), "contacts").withColumns(
        {
            "id": col("object_id"),
            "create_date": parse_time_property("createdate"),
            "email": col("properties.email"),
            "phone": col("properties.phone"),
            "reachable": is_reachable(),
        }
    )
    contacts = latest_per_key(versions, ["id"]).where(
        "reachable AND create_date IS NOT NULL"
    )
    top_contacts = get_top_rows(contacts, [desc("create_date"), "id"], count)
    return top_contacts.select("id", "position", "create_date", "email", "phone")


def ticket_stage_durations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each period a ticket spent in a stage, sequenced by modified time, not fetch time."""
    versions = with_columns_evaluated_once(
        read_crm_objects(Feeds(spark, feed_dir), "tickets"),
        stage=col("properties.hs_pipeline_stage"),
        changed_at=parse_time_property("hs_lastmodifieddate"),
    ).dropna(subset=["stage", "changed_at"])
    deduplicated = latest_per_key(versions, ["object_id", "changed_at"])
    return build_validity_periods(
        deduplicated, ["object_id"], "changed_at", ["stage"]
    ).select(
        col("object_id").alias("id"),
        col("period_no").cast("int").alias("stay_no"),
        "stage",
        col("valid_from").alias("entered_at"),
        col("valid_to").alias("left_at"),
        col("next_values.stage").alias("next_stage"),
        seconds_between("valid_from", "valid_to").cast("double").alias("seconds"),
    )


def summarize_contacts(
    contacts: DataFrame, deals: DataFrame, tickets: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Aggregate curated deals, tickets and feedback into one row per contact.

    `contacts` must have `id` and `lifecycle_stage` columns.
    """
    dfs_by_kind = {
        "contact": contacts.select(col("id").alias("contact_id"), "lifecycle_stage"),
        "deal": deals.select("contact_id", "updated_datetime", "amount"),
        "ticket": tickets.select("contact_id", "updated_datetime", "close_date"),
        "submission": feedback.select(
            "contact_id", "updated_datetime", "danh_gia_giang_vien"
        ),
    }
    kind = col("kind")
    return (
        union_with_tag("kind", dfs_by_kind)
        .groupBy("contact_id")
        .agg(
            bool_or(kind == "contact").alias("known"),
            F.max("lifecycle_stage").alias("lifecycle_stage"),
            count_if(kind == "deal").alias("deals"),
            total("amount").alias("deal_amount"),
            count_if(kind == "ticket").alias("tickets"),
            count_if((kind == "ticket") & isnull("close_date")).alias("open_tickets"),
            count_if(kind == "submission").alias("submissions"),
            avg(parse_number("danh_gia_giang_vien")).alias("teacher_score"),
            F.max("updated_datetime").alias("last_activity_at"),
        )
        .where("known")
        .drop("known")
    )


def contact_overview(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Summarize deals, tickets and feedback for every contact, including unreachable ones."""
    feeds = Feeds(spark, feed_dir)
    versions = read_crm_objects(feeds, "contacts").withColumns(
        {"id": col("object_id"), "lifecycle_stage": col("properties.lifecyclestage")}
    )
    curated_dfs = (entity.compute(feeds) for entity in (Deals(), Tickets(), Feedback()))
    return summarize_contacts(latest_per_key(versions, ["id"]), *curated_dfs)
