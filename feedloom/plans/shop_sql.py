"""DuckDB SQL equivalents of the shop jobs."""

from feedloom.functions.duckdb_sql import (
    LATEST_DELIVERY_ORDER,
    latest_per_key,
    time_before_offset,
)


def elements(table: str, list_column: str) -> str:
    """Build a subquery that explodes a list into `element` and its 1-based index, `place`.

    A null or empty list produces one row with a null element.
    """
    padded = (
        f"list_resize(coalesce({list_column}, []), greatest(len({list_column}), 1))"
    )
    return f"""(SELECT *, unnest({padded}) AS element, generate_subscripts({padded}, 1) AS place
        FROM {table})"""


CURRENT_INVOICES = f"""
    SELECT * REPLACE ({time_before_offset("invoice_date")} AS invoice_date)
    FROM {latest_per_key("shop_invoices", "invoice_id")}
"""

PRODUCT_VERSIONS = f"""
    SELECT * REPLACE ({time_before_offset("modified_date")} AS modified_date) FROM shop_inventory
"""

CURATED_INVOICES = f"""
    SELECT * EXCLUDE (seq, fetched_at, invoice_time, points, return_exchange_ref_no)
    FROM ({CURRENT_INVOICES})
"""

_LINES = elements("shop_invoice_details", "invoice_details")
_LINE_ORDER = f"{LATEST_DELIVERY_ORDER}, element.sort_order DESC, place DESC"

CURATED_INVOICE_LINES = f"""
    SELECT invoice_id, element.sku, element.invoice_detail_type, element.item_name,
        element.quantity, element.unit_name, element.unit_price, element.amount,
        element.total_amount, element.discount_amount, element.sort_order, customer_id
    FROM {latest_per_key(_LINES, "invoice_id, element.sku", _LINE_ORDER)}
"""

BRANCH_STOCK = elements(f"({PRODUCT_VERSIONS})", "inventories")
BRANCH_STOCK_ORDER = f"modified_date DESC, {LATEST_DELIVERY_ORDER}, place DESC"

CURATED_INVENTORY = f"""
    SELECT item_id, element.branch_id, item_code, item_name, item_type, item_category_id,
        item_category_name, barcode, cost_price, nullif(color, '') AS color,
        nullif(item_size, '') AS item_size, nullif(description, '') AS description, is_item,
        inactive, unit_id, unit_name, avg_unit_price, element.product_id, element.product_code,
        element.product_name, element.branch_name,
        coalesce(nullif(element.selling_price, 0), selling_price) AS selling_price,
        element.on_hand, element.ordered, element.pre_ordered, modified_date
    FROM {latest_per_key(BRANCH_STOCK, "item_id, element.branch_id", BRANCH_STOCK_ORDER)}
"""

_RUN_NO = "if(fetched_at < '2025-04-16', 1, 2)"

RUN_SUMMARIES = f"""
    WITH known AS (SELECT invoice_id, min({_RUN_NO}) AS since FROM shop_invoices GROUP BY ALL),
    taken AS (
        SELECT {_RUN_NO} AS run_no, 'invoices' AS entity, [invoice_id] AS key, 1 AS place
        FROM shop_invoices
        UNION ALL
        SELECT {_RUN_NO}, 'invoice_details', [invoice_id, element.sku], place
        FROM {_LINES} JOIN known USING (invoice_id) WHERE since <= {_RUN_NO}
        UNION ALL
        SELECT {_RUN_NO}, 'inventory_items', [item_id, element.branch_id], place FROM {BRANCH_STOCK}
    ),
    keys AS (
        SELECT run_no, entity, key, count_if(place = 1) AS deliveries,
            run_no = min(run_no) OVER (PARTITION BY entity, key) AS is_new
        FROM taken GROUP BY run_no, entity, key
    ),
    counts AS (
        SELECT run_no, entity, coalesce(sum(deliveries), 0)::BIGINT AS extracted_rows,
            count(key) AS staged_keys, count(*) FILTER (is_new) AS inserted,
            count(*) FILTER (NOT is_new) AS updated
        FROM (
            SELECT run_no, unnest(['invoices', 'invoice_details', 'inventory_items']) AS entity
            FROM (VALUES (1), (2)) AS runs(run_no)
        ) LEFT JOIN keys USING (run_no, entity)
        GROUP BY ALL
    )
    SELECT *, sum(inserted) OVER (PARTITION BY entity ORDER BY run_no)::BIGINT AS curated_rows
    FROM counts
"""

INVOICE_PERIODS = f"""
    WITH openings AS (
        SELECT *, row(payment_status, total_amount, actual_amount, branch_id) AS tracked
        FROM {latest_per_key("shop_invoices", "invoice_id, fetched_at")}
        QUALIFY tracked IS DISTINCT FROM
            lag(tracked) OVER (PARTITION BY invoice_id ORDER BY fetched_at)
    )
    SELECT invoice_id, (row_number() OVER periods)::INT AS version_no, payment_status,
        total_amount, actual_amount, branch_id, fetched_at AS valid_from,
        lead(fetched_at) OVER periods AS valid_to, valid_to IS NULL AS is_current
    FROM openings WINDOW periods AS (PARTITION BY invoice_id ORDER BY fetched_at)
"""

DETAIL_QUEUE = """
    SELECT invoice_id,
        CASE WHEN detailed_at IS NULL THEN 'never'
            WHEN detailed_at >= max(fetched_at) THEN 'done' ELSE 'stale' END AS status,
        max(fetched_at) AS queued_at, detailed_at,
        min(fetched_at) FILTER (detailed_at IS NULL OR fetched_at > detailed_at) AS pending_since
    FROM shop_invoices LEFT JOIN (
        SELECT invoice_id, max(fetched_at) AS detailed_at FROM shop_invoice_details GROUP BY ALL
    ) USING (invoice_id)
    GROUP BY invoice_id, detailed_at
"""

INVOICES_AWAITING_LINES = f"""
    SELECT invoice_id, queued_at, detailed_at FROM ({DETAIL_QUEUE}) WHERE status <> 'done'
"""
