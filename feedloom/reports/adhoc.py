"""Ad hoc SQL queries over the curated and audit tables."""

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from feedloom.plans import audit, shop
from feedloom.plans.catalog import ENTITIES
from feedloom.plans.history import InvoiceHistory
from feedloom.plans.sync import Run
from feedloom.sinks.warehouse import Warehouse
from feedloom.streaming import detail_matches, message_log, totals

TABLES: Mapping[str, Callable[[Warehouse], DataFrame]] = {
    **{f"curated_{entity.name}": entity().read_for_sql for entity in ENTITIES},
    "curated_invoice_history": lambda warehouse: InvoiceHistory(warehouse).read(),
    "curated_detail_matches": detail_matches.read_detail_matches,
    "curated_branch_revenue": totals.read_branch_revenue,
    "curated_hourly_checkins": totals.read_hourly_checkins,
    "curated_chat_sessions": totals.read_chat_sessions,
    "curated_message_log": message_log.read_message_log,
    **audit.AUDIT_TABLES,
    "audit_branch_revenue_rejected": totals.read_uncounted_invoices,
    "audit_rejects": audit.all_rejects,
}
_temp_view_lock = threading.Lock()

# The last join is null-safe so that Spark can split a skewed sku partition; see `join_null_safe`.
SALES_BY_CATEGORY = f"""
    WITH categories AS (
        SELECT item_code, max(item_category_name) AS category
        FROM curated_inventory_items
        WHERE item_code IS NOT NULL
        GROUP BY item_code
    )
    SELECT invoice.branch_id, categories.category,
           count(DISTINCT invoice_id) AS invoices,
           coalesce(sum(line.quantity), 0) AS quantity,
           coalesce(sum(line.total_amount), 0) AS revenue
    FROM curated_invoices AS invoice
    JOIN curated_invoice_details AS line USING (invoice_id)
    LEFT JOIN categories ON categories.item_code IS NOT DISTINCT FROM line.sku
    WHERE invoice.payment_status IS DISTINCT FROM {shop.CANCELLED}
    GROUP BY invoice.branch_id, categories.category
"""


def run_sql(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a Spark SQL statement as is. It can reference any table in `TABLES`.

    `parameters` are bound to `:name` markers. Tables that have not been loaded yet are empty, but
    a missing warehouse or a failing statement raises. The temp views exist for this statement only.
    """
    if not warehouse.exists():
        raise FileNotFoundError(f"there is no warehouse at {warehouse.path}")
    # Opening a table triggers a file listing, so skip tables that the statement does not reference.
    normalized_sql = statement.lower().lstrip()
    names = [
        name
        for name in TABLES
        if name in normalized_sql or normalized_sql.startswith("show")
    ]
    tables = {name: TABLES[name](warehouse) for name in names}
    with _temp_view_lock:
        try:
            for name, df in tables.items():
                df.createOrReplaceTempView(name)
            return warehouse.spark.sql(statement, dict(parameters or {}))
        finally:
            for name in tables:
                warehouse.spark.catalog.dropTempView(name)


def curated_sql(
    spark: SparkSession, feed_dir: str, statement: str = SALES_BY_CATEGORY
) -> DataFrame:
    """Sync the shop tables and run `statement`, which defaults to sales per branch and category."""
    run = Run.fresh(spark, feed_dir)
    shop.sync_shop(run)
    return run_sql(run.warehouse, statement)
