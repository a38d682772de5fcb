"""Shop reports: revenue, margins, inventory and exchanges."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from feedloom.functions.nested import keep_element_fields, sum_elements
from feedloom.functions.numbers import total
from feedloom.functions.text import is_blank
from feedloom.functions.times import month_start, parse_before_offset, time_literal
from feedloom.operators.dedupe import DELIVERY_ORDER, latest_per_key
from feedloom.operators.graph import find_roots
from feedloom.operators.joins import join_null_safe, with_match_flag
from feedloom.operators.ordered import join_as_of
from feedloom.operators.paging import paginate
from feedloom.operators.projection import flatten, with_columns_evaluated_once
from feedloom.plans.shop import (
    get_latest_invoice_details,
    get_latest_invoices,
    filter_valid_sales,
)
from feedloom.session import materialize
from feedloom.sources.feeds import SHOP_INVENTORY, Feeds

MONTH_ENDS = (date(2025, 3, 31), date(2025, 4, 30), date(2025, 5, 31))

_PRODUCT_ORDER = ("modified_date", *DELIVERY_ORDER)
_REVENUE_COLUMNS = {
    "revenue": "total_amount",
    "cash": "cash_amount",
    "card": "card_amount",
    "vouchers": "voucher_amount",
    "owed": "debit_amount",
}


def _read_product_versions(feeds: Feeds) -> DataFrame:
    """Read product versions, parsing `modified_date` and dropping rows without a valid one."""
    inventories = keep_element_fields("inventories", "branch_id", "on_hand")
    versions = feeds.read(SHOP_INVENTORY).withColumn("inventories", inventories)
    parsed = with_columns_evaluated_once(
        versions, modified_date=parse_before_offset("modified_date")
    )
    return parsed.where("modified_date IS NOT NULL")


def compute_daily_revenue(invoices: DataFrame) -> DataFrame:
    """Sum curated invoices per branch and day by payment method, with month-to-date revenue."""
    daily_totals = (
        filter_valid_sales(invoices)
        .groupBy("branch_id", "sale_date")
        .agg(
            count("*").alias("invoices"),
            *(
                total(amount_col).alias(name)
                for name, amount_col in _REVENUE_COLUMNS.items()
            ),
        )
    )
    month_window = Window.partitionBy("branch_id", month_start("sale_date")).orderBy(
        "sale_date"
    )
    return daily_totals.withColumn("month_to_date", F.sum("revenue").over(month_window))


def branch_daily_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report daily revenue per branch, deduplicating invoices that were fetched more than once."""
    return compute_daily_revenue(get_latest_invoices(Feeds(spark, feed_dir)))


def invoice_pages(
    spark: SparkSession, feed_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate current invoices by date, nulls last, for a resumable export."""
    invoices = get_latest_invoices(Feeds(spark, feed_dir)).select(
        "invoice_id", "invoice_date"
    )
    return paginate(invoices, [asc_nulls_last("invoice_date"), "invoice_id"], page_size)


def product_margin(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report monthly revenue and margin per SKU, using the cost price as of each sale.

    Lines sold before their product had a cost price count as uncosted and add no margin.
    """
    feeds = Feeds(spark, feed_dir)
    details = keep_element_fields("invoice_details", "sku", "quantity", "total_amount")
    lines = get_latest_invoice_details(feeds).select("invoice_id", inline(details))
    sales = (
        lines.where("sku IS NOT NULL")
        .join(
            filter_valid_sales(get_latest_invoices(feeds)).select(
                "invoice_id", "invoice_date"
            ),
            "invoice_id",
        )
        .groupBy("invoice_id", "invoice_date", "sku")
        .agg(
            count("*").alias("lines"),
            total("quantity").alias("quantity"),
            total("total_amount").alias("revenue"),
        )
    )
    versions_with_cost = _read_product_versions(feeds).where("cost_price IS NOT NULL")
    cost_history = latest_per_key(
        versions_with_cost, ["item_code", "modified_date"]
    ).select(col("item_code").alias("sku"), "modified_date", "cost_price")
    return (
        join_as_of(
            sales, cost_history, ["sku"], at="invoice_date", valid_from="modified_date"
        )
        .groupBy("sku", month_start("invoice_date").alias("month"))
        .agg(
            F.sum("lines").alias("lines"),
            total(when(isnull("cost_price"), col("lines"))).alias("uncosted_lines"),
            F.sum("quantity").alias("quantity"),
            F.sum("revenue").alias("revenue"),
            total(col("revenue") - col("quantity") * col("cost_price")).alias("margin"),
        )
    )


def inventory_changes_since(
    spark: SparkSession, feed_dir: str, last_sync: datetime = datetime(2025, 4, 16)
) -> DataFrame:
    """Return products modified since `last_sync`, with their prior state and the next watermark."""
    versions = _read_product_versions(Feeds(spark, feed_dir))
    watermark = time_literal(last_sync)
    sort_key = struct(*_PRODUCT_ORDER)
    on_hand = sum_elements("inventories.on_hand").alias("on_hand")
    state = struct("item_code", "modified_date", "selling_price", on_hand)
    return (
        versions.groupBy("item_id")
        .agg(
            max_by(state, sort_key).alias("now"),
            max_by(state, when(col("modified_date") < watermark, sort_key)).alias(
                "before"
            ),
        )
        .where(col("now.modified_date") >= watermark)
        .select(
            "item_id",
            "now.*",
            col("before.selling_price").alias("previous_price"),
            col("before.on_hand").alias("previous_on_hand"),
            isnull("before").alias("is_new"),
            versions.agg(F.max("modified_date")).scalar().alias("next_sync_at"),
        )
    )


def inventory_as_of(
    spark: SparkSession, feed_dir: str, days: Sequence[date] = MONTH_ENDS
) -> DataFrame:
    """Report end-of-day stock and its value at cost per branch and category for each of `days`.

    If newer versions of a product omit a branch, its last known values are carried forward.
    """
    branch_stock = flatten(
        _read_product_versions(Feeds(spark, feed_dir)), "inventories"
    )
    sort_key = struct(*_PRODUCT_ORDER, "position")
    state = struct("item_category_id", "cost_price", "on_hand")
    snapshots = [
        struct(
            lit(day).alias("as_of"),
            max_by(state, when(to_date("modified_date") <= day, sort_key)).alias(
                "state"
            ),
        )
        for day in days
    ]
    units_in_stock = when(col("on_hand") > 0, col("on_hand"))
    return (
        branch_stock.where("branch_id IS NOT NULL")
        .groupBy("item_id", "branch_id")
        .agg(array(*snapshots).alias("states"))
        .select("branch_id", inline("states"))
        .where("state IS NOT NULL")
        .select("as_of", "branch_id", "state.*")
        .groupBy("as_of", "branch_id", "item_category_id")
        .agg(
            count("*").alias("products"),
            count_if(col("on_hand") <= 0).alias("out_of_stock"),
            total(units_in_stock).alias("units"),
            total(units_in_stock * col("cost_price")).alias("stock_value"),
        )
    )


def exchange_chains(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Trace each exchange invoice through earlier exchanges to its root invoice.

    The status is 'resolved' if the chain reaches an original sale, 'dangling' if it ends at an
    exchange that references an unknown invoice number, and 'cycle' if it loops.
    """
    invoices = get_latest_invoices(Feeds(spark, feed_dir))
    parent_ids = invoices.groupBy(col("invoice_number").alias("number")).agg(
        F.min("invoice_id").alias("parent")
    )
    exchanges = invoices.where(~is_blank("return_exchange_ref_no")).select(
        "invoice_id", col("return_exchange_ref_no").alias("number")
    )
    edges = materialize(
        join_null_safe(exchanges, parent_ids, ["number"], "left").drop("number")
    )
    dangling_roots = edges.where("parent IS NULL").selectExpr(
        "invoice_id AS node", "invoice_id AS root", "0L AS depth"
    )
    node_roots = find_roots(edges.where("parent IS NOT NULL")).unionByName(
        dangling_roots
    )
    status = (
        when(isnull("root"), "cycle")
        .when(col("loose"), "dangling")
        .otherwise("resolved")
    )
    return with_match_flag(node_roots, dangling_roots.select("root"), "loose").select(
        col("node").alias("invoice_id"),
        status.alias("status"),
        col("root").alias("root_invoice_id"),
        "depth",
    )
