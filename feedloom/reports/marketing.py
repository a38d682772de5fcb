"""Spa marketing reports: lead conversion, ad revenue attribution and customer satisfaction."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    to_date,
    transform,
    when,
)

from feedloom.functions.nested import pluck
from feedloom.functions.numbers import parse_number, total
from feedloom.functions.text import phone_key
from feedloom.functions.times import (
    SECOND,
    days_between,
    month_start,
    parse_local,
    seconds_between,
)
from feedloom.operators.dedupe import first_per_key
from feedloom.operators.ordered import join_as_of
from feedloom.plans.sheets import Leads, SatisfactionAnswers
from feedloom.plans.spa import SpaOrders, SpaPayments, get_order_totals
from feedloom.reports.chat import get_latest_conversations
from feedloom.sources.feeds import Feeds

# Maximum time from a lead or conversation to a purchase attributed to it.
ATTRIBUTION_WINDOW = timedelta(days=30)

# Rating columns in the satisfaction survey, and the value of a "yes" response.
RATING_COLUMNS = ("co_so_vat_chat", "chat_luong_tu_van", "chat_luong_dich_vu")
YES = "Có"


def conversion_by_source(leads: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute lead conversion per source and month from curated leads and orders.

    Only the first lead per phone number is counted. Orders are pre-aggregated by phone number
    and day before the join.
    """
    valid_leads = leads.withColumn("phone", phone_key("sdt")).dropna(
        subset=["phone", "ngay_input"]
    )
    first_leads = first_per_key(valid_leads, ["phone"], ["ngay_input", "sdt"])
    daily_orders = (
        get_order_totals(orders)
        .groupBy(
            phone_key("dien_thoai").alias("buyer"),
            to_date("ngay_gio").alias("order_date"),
        )
        .agg(count("*").alias("orders"), total("thanh_tien_dh_tlt").alias("revenue"))
    )
    in_window = days_between("ngay_input", "order_date").between(
        0, ATTRIBUTION_WINDOW.days - 1
    )
    lead_totals = (
        first_leads.join(
            daily_orders, (col("phone") == col("buyer")) & in_window, "left"
        )
        .groupBy("phone", "nguon_lead", month_start("ngay_input").alias("month"))
        .agg(total("orders").alias("orders"), total("revenue").alias("revenue"))
    )
    source_totals = lead_totals.groupBy("nguon_lead", "month").agg(
        count("*").alias("leads"),
        count_if(col("orders") > 0).alias("converted"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
    return source_totals.withColumn("conversion_rate", col("converted") / col("leads"))


def lead_conversion(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report conversion by lead source, joining sheet leads to spa orders on phone number."""
    feeds = Feeds(spark, feed_dir)
    return conversion_by_source(Leads().compute(feeds), SpaOrders().compute(feeds))


def revenue_by_advert(conversations: DataFrame, payments: DataFrame) -> DataFrame:
    """Attribute curated payments to the ad in the payer's latest prior ad-sourced conversation.

    Each payment is counted once. Unattributed payments are grouped under a null `ad_id`.
    """
    phones = array_distinct(
        transform(pluck("recent_phone_numbers", "phone_number"), phone_key)
    )
    touchpoints = conversations.select(
        "conversation_id",
        parse_local("inserted_at").alias("touched_at"),
        get(array_compact("ad_ids"), 0).alias("ad_id"),
        explode(phones).alias("phone"),
    ).where("ad_id IS NOT NULL")
    keyed_payments = payments.select(
        "ma_thanh_toan",
        "ngay_gio",
        "so_tien_thanh_toan",
        phone_key("so_dien_thoai").alias("phone"),
    )
    joined = join_as_of(
        keyed_payments,
        touchpoints,
        ["phone"],
        "ngay_gio",
        "touched_at",
        ["conversation_id"],
    )
    in_window = (
        seconds_between("touched_at", "ngay_gio") <= ATTRIBUTION_WINDOW // SECOND
    )
    return joined.groupBy(when(in_window, col("ad_id")).alias("ad_id")).agg(
        count("*").alias("payments"),
        count_distinct("phone").alias("payers"),
        total("so_tien_thanh_toan").alias("revenue"),
    )


def ad_revenue_attribution(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report spa revenue per ad using last-touch attribution on chat conversations."""
    feeds = Feeds(spark, feed_dir)
    return revenue_by_advert(
        get_latest_conversations(feeds), SpaPayments().compute(feeds)
    )


def summarize_satisfaction(responses: DataFrame) -> DataFrame:
    """Aggregate curated survey responses per staff member and month, averaging each rating."""
    return responses.groupBy(
        "nhan_su", month_start("dau_thoi_gian").alias("month")
    ).agg(
        count("*").alias("answers"),
        *(avg(parse_number(rating)).alias(rating) for rating in RATING_COLUMNS),
        count_if(col("san_sang_gioi_thieu") == YES).alias("would_recommend"),
    )


def staff_satisfaction(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report customer ratings of facilities, consultation and service per staff member."""
    return summarize_satisfaction(SatisfactionAnswers().compute(Feeds(spark, feed_dir)))
