"""Reconciliation and referential integrity checks across feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    upper,
    when,
)

from feedloom.functions.columns import ColumnOrName, as_column
from feedloom.functions.nested import element_count, sum_elements
from feedloom.functions.numbers import null_to_zero, total
from feedloom.functions.text import is_blank, strip
from feedloom.functions.times import parse_before_offset
from feedloom.operators.dedupe import DELIVERY_ORDER, latest_per_key
from feedloom.operators.joins import join_null_safe
from feedloom.operators.projection import select_renamed, union_by_name, union_with_tag
from feedloom.plans.accounting import SupplyGoods
from feedloom.plans.crm import read_crm_objects
from feedloom.plans.shop import (
    InvoiceDetails,
    get_latest_invoice_details,
    get_latest_invoices,
)
from feedloom.plans.spa import SpaOrders, SpaPayments, get_order_totals
from feedloom.sources import feeds as landed
from feedloom.sources.feeds import Feeds

# Tolerances in VND. Smaller differences are ignored.
LINE_TOLERANCE = 0.5
BALANCE_TOLERANCE = 1000


def invoice_line_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reconcile each invoice's header amount with the sum of its latest line items."""
    feeds = Feeds(spark, feed_dir)
    headers = get_latest_invoices(feeds).select(
        "invoice_id",
        col("total_item_amount").alias("header_amount"),
        lit(True).alias("headed"),
    )
    line_totals = get_latest_invoice_details(feeds).select(
        "invoice_id",
        element_count("invoice_details.total_amount").alias("line_count"),
        sum_elements("invoice_details.total_amount").alias("line_amount"),
    )
    difference = col("header_amount") - col("line_amount")
    status = (
        when(isnull("headed"), "no_header")
        .when(isnull("line_count"), "no_details")
        .when(isnull("header_amount"), "no_amount")
        .when(F.abs(difference) < LINE_TOLERANCE, "match")
        .otherwise("mismatch")
    )
    return headers.join(line_totals, "invoice_id", "full").select(
        "invoice_id",
        status.alias("status"),
        "header_amount",
        "line_count",
        "line_amount",
        difference.alias("difference"),
    )


def withdrawn_invoice_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return curated lines that are missing from the latest response for their invoice.

    Upserts never delete lines, so these stale rows inflate sums over the curated table.
    """
    feeds = Feeds(spark, feed_dir)
    details_plan = InvoiceDetails()
    responses = details_plan.extract(feeds)
    latest = responses.groupBy("invoice_id").agg(
        F.max(struct(*DELIVERY_ORDER)).alias("latest")
    )
    lines = details_plan.transform(responses, feeds).where("sku IS NOT NULL")
    joined = join_null_safe(lines, latest, ["invoice_id"], "inner")
    return joined.where("seq != latest.seq").selectExpr(
        "invoice_id",
        "sku",
        "quantity",
        "total_amount",
        "fetched_at AS last_seen_at",
        "latest.fetched_at AS checked_at",
    )


def catalogue_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Match shop products to accounting goods by case-insensitive code and compare prices."""
    feeds = Feeds(spark, feed_dir)
    products = latest_per_key(
        feeds.read(landed.SHOP_INVENTORY),
        ["item_id"],
        [parse_before_offset("modified_date"), *DELIVERY_ORDER],
    )
    goods_plan = SupplyGoods(only=["inventory_item_code", "sale_price1"])
    catalogues = {
        "shop": select_renamed(
            products, {"item_code": "code", "selling_price": "price"}
        ),
        "accounting": select_renamed(
            goods_plan.compute(feeds),
            {"inventory_item_code": "code", "sale_price1": "price"},
        ),
    }
    is_shop = col("side") == "shop"
    code_stats = (
        union_with_tag("side", catalogues)
        .where(~is_blank("code"))
        .groupBy(upper(strip("code")).alias("code"))
        .agg(
            count_if(is_shop).alias("shop_products"),
            count_if(~is_shop).alias("accounting_goods"),
            F.max(when(is_shop, col("price"))).alias("shop_price"),
            F.max(when(~is_shop, col("price"))).alias("accounting_price"),
        )
    )
    prices_match = col("shop_price") == col("accounting_price")
    status = (
        when(col("accounting_goods") == 0, "shop_only")
        .when(col("shop_products") == 0, "accounting_only")
        .when(prices_match.isNull(), "no_price")
        .when(prices_match, "same")
        .otherwise("price_differs")
    )
    return code_stats.select("code", status.alias("status"), *code_stats.columns[1:])


def compute_order_balances(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the amount due, amount paid and balance per order code from curated spa data."""
    order_totals = get_order_totals(orders).select(
        "ma_don_hang",
        "ma_khach_hang",
        col("thanh_tien_dh_tlt").alias("due"),
        lit(True).alias("ordered"),
    )
    payment_totals = (
        payments.where(~is_blank("ma_don_hang"))
        .groupBy("ma_don_hang")
        .agg(
            count("*").alias("payments"),
            total("so_tien_thanh_toan").alias("paid"),
            F.max("ngay_gio").alias("last_paid_at"),
        )
    )
    balance = col("due") - null_to_zero("paid")
    status = (
        when(isnull("ordered"), "no_order")
        .when(isnull("due"), "no_amount")
        .when(F.abs(balance) < BALANCE_TOLERANCE, "settled")
        .when(balance > 0, "owing")
        .otherwise("overpaid")
    )
    return order_totals.join(payment_totals, "ma_don_hang", "full").select(
        "ma_don_hang",
        "ma_khach_hang",
        status.alias("status"),
        "due",
        null_to_zero("payments").alias("payments"),
        null_to_zero("paid").alias("paid"),
        "last_paid_at",
        balance.alias("balance"),
    )


def spa_order_balances(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Reconcile spa payments with order totals to find outstanding balances and overpayments."""
    feeds = Feeds(spark, feed_dir)
    return compute_order_balances(
        SpaOrders().compute(feeds), SpaPayments().compute(feeds)
    )


def find_orphan_keys(
    child_df: DataFrame,
    foreign_key: ColumnOrName,
    parent_df: DataFrame,
    parent_key: str,
) -> DataFrame:
    """Return non-null `foreign_key` values with no parent, counting the deliveries that use them.

    Uses a union and one aggregation instead of a join, so counting a skewed key is distributed
    across tasks.
    """
    references = child_df.select(
        as_column(foreign_key).alias("missing_key"), *DELIVERY_ORDER
    )
    known_keys = parent_df.select(
        col(parent_key).alias("missing_key"), lit(True).alias("known")
    )
    return (
        union_by_name([references, known_keys])
        .where("missing_key IS NOT NULL")
        .groupBy("missing_key")
        .agg(
            count_distinct("seq").alias("referring_rows"),
            F.min("fetched_at").alias("first_seen_at"),
            count("known").alias("parents"),
        )
        .where("parents = 0")
        .drop("parents")
    )


def orphan_references(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report foreign keys across feeds that reference records never ingested in any run."""
    feeds = Feeds(spark, feed_dir)
    invoices = feeds.read(landed.SHOP_INVOICES)
    orphans_by_relation = {
        "details_invoice": find_orphan_keys(
            feeds.read(landed.SHOP_INVOICE_DETAILS),
            "invoice_id",
            invoices,
            "invoice_id",
        ),
        "exchange_invoice": find_orphan_keys(
            invoices, "return_exchange_ref_no", invoices, "invoice_number"
        ),
        "message_conversation": find_orphan_keys(
            feeds.read(landed.CHAT_MESSAGES),
            "conversation_id",
            feeds.read(landed.CHAT_CONVERSATIONS),
            "conversation_id",
        ),
        "customer_page": find_orphan_keys(
            feeds.read(landed.CHAT_CUSTOMERS),
            "page_id",
            feeds.read(landed.CHAT_PAGES),
            "page_id",
        ),
        "association_contact": find_orphan_keys(
            feeds.read(landed.CRM_ASSOCIATIONS),
            explode(col("targets.to_object_id").cast("array<string>")),
            read_crm_objects(feeds, "contacts"),
            "object_id",
        ),
    }
    return union_with_tag("relation", orphans_by_relation)
