"""Shop syncs: invoices, invoice lines, and price and stock per product and branch."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, to_date

from feedloom.functions.numbers import coalesce_non_zero
from feedloom.functions.text import empty_to_null
from feedloom.functions.times import parse_before_offset
from feedloom.operators.dedupe import DELIVERY_ORDER, latest_per_key
from feedloom.operators.folds import VERSION
from feedloom.operators.joins import semi_join
from feedloom.operators.projection import flatten
from feedloom.plans.sync import (
    Entity,
    Run,
    SyncReport,
    run_initial_load,
    sync,
    sync_in_parallel,
)
from feedloom.session import run_concurrently
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import (
    SHOP_INVENTORY,
    SHOP_INVOICE_DETAILS,
    SHOP_INVOICES,
    Feeds,
)
from feedloom.windows import TimeWindow

# The payment_status of a cancelled invoice.
CANCELLED = 4

_INVOICE_KEY_SCHEMA = f"invoice_id string, {VERSION} int"


class Invoices(Entity):
    """Invoice headers. The latest fetch replaces the whole row, even if it backdates the invoice."""

    name = "invoices"
    keys = ("invoice_id",)
    searched = True
    columns = """
        invoice_id string, invoice_number string, invoice_type int, invoice_date timestamp_ntz,
        branch_id string, branch_name string, total_amount double, cost_amount double,
        tax_amount double, total_item_amount double, vat_amount double, discount_amount double,
        cash_amount double, card_amount double, voucher_amount double, debit_amount double,
        actual_amount double, cashier string, sale_staff string, payment_status int,
        is_cod boolean, addition_bill_type int, sale_channel_name string,
        has_connected_shipping_partner boolean, partner_status int"""

    def extract(self, feeds: Feeds) -> DataFrame:
        return feeds.read(SHOP_INVOICES)

    def transform(self, parsed: DataFrame, feeds: Feeds) -> DataFrame:
        latest = self.newest(parsed)
        return latest.withColumn("invoice_date", parse_before_offset("invoice_date"))


class InvoiceDetails(Entity):
    """Invoice lines, one per SKU. A response with no lines produces one row with a null SKU.

    If `known_invoices` is given, only responses for those invoice IDs are extracted. The stored
    lines also mark an invoice as processed; see `find_invoices_awaiting_lines`.
    """

    name = "invoice_details"
    keys = ("invoice_id", "sku")
    columns = """
        invoice_id string, sku string, invoice_detail_type int, item_name string, quantity double,
        unit_name string, unit_price double, amount double, total_amount double,
        discount_amount double, sort_order int, customer_id string"""

    def __init__(self, known_invoices: DataFrame | None = None) -> None:
        self.known_invoices = known_invoices

    def extract(self, feeds: Feeds) -> DataFrame:
        responses = feeds.read(SHOP_INVOICE_DETAILS)
        if self.known_invoices is None:
            return responses
        return semi_join(responses, self.known_invoices)

    def transform(self, parsed: DataFrame, feeds: Feeds) -> DataFrame:
        lines = flatten(parsed, "invoice_details")
        return self.newest(lines, *DELIVERY_ORDER, "sort_order", "position")


class InventoryItems(Entity):
    """Products per branch. Keeps the most recently modified version, regardless of delivery order.

    If `last_sync` is given, only versions modified since then are extracted.
    """

    name = "inventory_items"
    keys = ("item_id", "branch_id")
    columns = """
        item_id string, branch_id string, item_code string, item_name string, item_type int,
        item_category_id string, item_category_name string, barcode string, cost_price double,
        color string, item_size string, description string, is_item boolean, inactive boolean,
        unit_id string, unit_name string, avg_unit_price double, product_id string,
        product_code string, product_name string, branch_name string, selling_price double,
        on_hand double, ordered double, pre_ordered double, modified_date timestamp_ntz"""

    def __init__(self, last_sync: datetime | None = None) -> None:
        self.modified = TimeWindow(start=last_sync)

    def extract(self, feeds: Feeds) -> DataFrame:
        versions = feeds.read(SHOP_INVENTORY)
        return versions.where(
            self.modified.contains(parse_before_offset("modified_date"))
        )

    def transform(self, parsed: DataFrame, feeds: Feeds) -> DataFrame:
        items = parsed.withColumnRenamed("selling_price", "item_price").withColumns(
            {
                "modified_date": parse_before_offset("modified_date"),
                **{
                    name: empty_to_null(name)
                    for name in ("color", "item_size", "description")
                },
            }
        )
        branch_stock = flatten(items, "inventories").withColumn(
            "selling_price", coalesce_non_zero("selling_price", "item_price")
        )
        return self.newest(branch_stock, "modified_date", *DELIVERY_ORDER, "position")


def get_latest_invoices(feeds: Feeds) -> DataFrame:
    """Return the latest record per invoice, with all feed columns and `invoice_date` parsed."""
    latest = latest_per_key(feeds.read(SHOP_INVOICES), ["invoice_id"])
    return latest.withColumn("invoice_date", parse_before_offset("invoice_date"))


def get_latest_invoice_details(feeds: Feeds) -> DataFrame:
    """Return the latest detail response for each invoice."""
    return latest_per_key(feeds.read(SHOP_INVOICE_DETAILS), ["invoice_id"])


def filter_valid_sales(invoices: DataFrame) -> DataFrame:
    """Keep invoices that count as revenue (dated and not cancelled) and add `sale_date`."""
    is_valid_sale = isnotnull("invoice_date") & ~col("payment_status").eqNullSafe(
        CANCELLED
    )
    return invoices.where(is_valid_sale).withColumn(
        "sale_date", to_date("invoice_date")
    )


def sync_shop(run: Run, last_sync: datetime | None = None) -> list[SyncReport]:
    """Sync invoices, then the lines of known invoices, while syncing inventory concurrently."""

    def sync_invoices_and_details() -> list[SyncReport]:
        invoice_report = sync(run, Invoices())
        ids = InvoiceDetails().extract(run.feeds).select("invoice_id")
        known_ids = (
            Invoices()
            .table(run.warehouse)
            .lookup(ids, _INVOICE_KEY_SCHEMA)
            .select("invoice_id")
        )
        if not run.stages_of(InvoiceDetails.name).load:
            # Include this run's invoices, which will be loaded by the time these lines are.
            known_ids = known_ids.union(
                Invoices().extract(run.feeds).select("invoice_id")
            )
        return [invoice_report, sync(run, InvoiceDetails(known_ids))]

    invoice_reports, inventory_reports = run_concurrently(
        run.feeds.spark,
        sync_invoices_and_details,
        lambda: [sync(run, InventoryItems(last_sync))],
    )
    return invoice_reports + inventory_reports


def read_with_delivery_metadata(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Read an entity's curated rows with the `fetched_at` and `seq` of their source delivery."""
    return entity.read_with_version(warehouse, "fetched_at timestamp_ntz, seq bigint")


def find_invoices_awaiting_lines(warehouse: Warehouse) -> DataFrame:
    """Return curated invoices whose stored lines are missing or predate their latest fetch.

    An invoice counts as processed only once its lines are in the curated table, so it remains
    pending if a job stops between fetching and loading them.
    """
    latest_detail_fetches = (
        read_with_delivery_metadata(warehouse, InvoiceDetails())
        .groupBy("invoice_id")
        .agg(F.max("fetched_at").alias("detailed_at"))
    )
    return (
        read_with_delivery_metadata(warehouse, Invoices())
        .select("invoice_id", col("fetched_at").alias("queued_at"))
        .join(latest_detail_fetches, "invoice_id", "left")
        .where("detailed_at IS NULL OR detailed_at < queued_at")
    )


def pending_invoice_details(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load all landed invoices and details, and return invoices whose lines still need fetching."""
    run = Run.fresh(spark, feed_dir)
    sync_in_parallel(run, Invoices(), InvoiceDetails())
    return find_invoices_awaiting_lines(run.warehouse)


def shop_invoices_sync(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load all of the shop's overlapping extracts and return the curated invoices."""
    return run_initial_load(spark, feed_dir, Invoices())


def shop_invoice_details_sync(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load all detail responses, even for unknown invoices, and return the curated lines."""
    return run_initial_load(spark, feed_dir, InvoiceDetails())


def shop_inventory_sync(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run a full load and return the curated price and stock per product and branch."""
    return run_initial_load(spark, feed_dir, InventoryItems())


def shop_sync_run(
    spark: SparkSession, feed_dir: str, cutover: datetime = datetime(2025, 4, 16)
) -> DataFrame:
    """Backfill the shop up to `cutover`, load the rest incrementally, and summarize both runs."""
    base = replace(Run.fresh(spark, feed_dir), compare=True)
    summaries = []
    curated_rows: dict[str, int] = {}
    for run_no, window in enumerate(
        [TimeWindow(end=cutover), TimeWindow(start=cutover)], start=1
    ):
        run = replace(
            base, feeds=base.feeds.during(window), run_id=f"{base.run_id}-{run_no}"
        )
        for report in sync_shop(run):
            curated_rows[report.entity] = (
                curated_rows.get(report.entity, 0) + report.inserted
            )
            summaries.append(
                {
                    "run_no": run_no,
                    "entity": report.entity,
                    "extracted_rows": report.extracted_rows,
                    "staged_keys": report.staged_rows,
                    "inserted": report.inserted,
                    "updated": report.updated + report.unchanged,
                    "curated_rows": curated_rows[report.entity],
                }
            )
    return spark.createDataFrame(
        summaries,
        """run_no int, entity string, extracted_rows bigint, staged_keys bigint, inserted bigint,
        updated bigint, curated_rows bigint""",
    )
