"""The reconciliation reports in DuckDB SQL."""

from feedloom.functions.duckdb_sql import (
    LATEST_DELIVERY_ORDER,
    blank,
    latest_per_key,
    strip_whitespace,
)
from feedloom.plans.accounting_sql import CURATED_GOODS
from feedloom.plans.crm_sql import CONTACTS
from feedloom.plans.sheets_sql import CURATED_SPA_ORDERS, CURATED_SPA_PAYMENTS
from feedloom.plans.shop_sql import CURATED_INVOICE_LINES, PRODUCT_VERSIONS

HEADER_LINE_RECONCILIATION = f"""
    WITH lines AS (
        SELECT invoice_id, coalesce(len(invoice_details), 0) AS line_count,
            coalesce(list_sum([line.total_amount FOR line IN invoice_details]), 0) AS line_amount
        FROM {latest_per_key("shop_invoice_details", "invoice_id")}
    )
    SELECT invoice_id,
        CASE WHEN seq IS NULL THEN 'no_header' WHEN line_count IS NULL THEN 'no_details'
            WHEN total_item_amount IS NULL THEN 'no_amount'
            WHEN abs(total_item_amount - line_amount) < 0.5 THEN 'match'
            ELSE 'mismatch' END AS status,
        total_item_amount AS header_amount, line_count, line_amount,
        total_item_amount - line_amount AS difference
    FROM {latest_per_key("shop_invoices", "invoice_id")} FULL JOIN lines USING (invoice_id)
"""

REMOVED_LINES = f"""
    WITH sightings AS (
        SELECT invoice_id, sku, max(fetched_at) AS last_seen_at
        FROM (SELECT *, unnest(invoice_details).sku AS sku FROM shop_invoice_details) GROUP BY ALL
    )
    SELECT invoice_id, sku, quantity, total_amount, last_seen_at, fetched_at AS checked_at
    FROM ({CURATED_INVOICE_LINES}) JOIN sightings USING (invoice_id, sku)
    JOIN {latest_per_key("shop_invoice_details", "invoice_id")} USING (invoice_id)
    WHERE list_position([line.sku FOR line IN invoice_details], sku) IS NULL
"""

PRODUCT_GOODS_RECONCILIATION = f"""
    WITH shop AS (
        SELECT upper({strip_whitespace("item_code")}) AS code, count(*) AS products,
            max(selling_price) AS shop_price
        FROM {latest_per_key(f"({PRODUCT_VERSIONS})", "item_id", f"modified_date DESC, {LATEST_DELIVERY_ORDER}")}
        GROUP BY ALL
    ),
    accounting AS (
        SELECT upper({strip_whitespace("inventory_item_code")}) AS code, count(*) AS goods,
            max(sale_price1) AS accounting_price
        FROM ({CURATED_GOODS}) GROUP BY ALL
    )
    SELECT code,
        CASE WHEN goods IS NULL THEN 'shop_only' WHEN products IS NULL THEN 'accounting_only'
            WHEN shop_price = accounting_price THEN 'same'
            WHEN shop_price <> accounting_price THEN 'price_differs' ELSE 'no_price' END AS status,
        coalesce(products, 0) AS shop_products, coalesce(goods, 0) AS accounting_goods,
        shop_price, accounting_price
    FROM shop FULL JOIN accounting USING (code) WHERE code <> ''
"""

ORDER_BALANCES = f"""
    WITH orders AS (
        SELECT ma_don_hang, ma_khach_hang, ma_dv_sp, thanh_tien_dh_tlt AS due
        FROM ({CURATED_SPA_ORDERS}) WHERE ma_dv_sp = 'total'
    ),
    sums AS (
        SELECT ma_don_hang, orders.ma_khach_hang, ma_dv_sp, due, count(ma_thanh_toan) AS payments,
            coalesce(sum(so_tien_thanh_toan), 0) AS paid, max(ngay_gio) AS last_paid_at
        FROM orders FULL JOIN ({CURATED_SPA_PAYMENTS}) USING (ma_don_hang) GROUP BY ALL
    )
    SELECT ma_don_hang, ma_khach_hang,
        CASE WHEN ma_dv_sp IS NULL THEN 'no_order' WHEN due IS NULL THEN 'no_amount'
            WHEN abs(due - paid) < 1000 THEN 'settled' WHEN due > paid THEN 'owing'
            ELSE 'overpaid' END AS status,
        due, payments, paid, last_paid_at, due - paid AS balance
    FROM sums WHERE NOT {blank("ma_don_hang")}
"""

_FOREIGN_KEYS = {
    "details_invoice": (
        ("shop_invoice_details", "invoice_id"),
        ("shop_invoices", "invoice_id"),
    ),
    "exchange_invoice": (
        ("shop_invoices", "return_exchange_ref_no"),
        ("shop_invoices", "invoice_number"),
    ),
    "message_conversation": (
        ("chat_messages", "conversation_id"),
        ("chat_conversations", "conversation_id"),
    ),
    "customer_page": (("chat_customers", "page_id"), ("chat_pages", "page_id")),
    "association_contact": (
        ("crm_associations", "unnest(targets).to_object_id"),
        (CONTACTS, "object_id"),
    ),
}

ORPHAN_KEYS = " UNION ALL ".join(
    f"""SELECT '{relation}' AS relation, missing_key, count(DISTINCT seq) AS referring_rows,
        min(fetched_at) AS first_seen_at
    FROM (SELECT seq, fetched_at, {foreign_key}::VARCHAR AS missing_key FROM {child_table})
    ANTI JOIN {parent_table} ON missing_key = {parent_key}
    WHERE missing_key IS NOT NULL GROUP BY ALL"""
    for relation, (
        (child_table, foreign_key),
        (parent_table, parent_key),
    ) in _FOREIGN_KEYS.items()
)
