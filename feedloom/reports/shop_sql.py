"""The shop reports in DuckDB SQL."""

from feedloom.functions.duckdb_sql import LATEST_DELIVERY_ORDER, blank, latest_per_key
from feedloom.plans.shop_sql import (
    BRANCH_STOCK,
    BRANCH_STOCK_ORDER,
    CURRENT_INVOICES,
    PRODUCT_VERSIONS,
)

SALES = f"""
    SELECT *, invoice_date::DATE AS sale_date FROM ({CURRENT_INVOICES})
    WHERE invoice_date IS NOT NULL AND payment_status IS DISTINCT FROM 4
"""

DAILY_REVENUE = f"""
    SELECT branch_id, sale_date, count(*) AS invoices, coalesce(sum(total_amount), 0) AS revenue,
        coalesce(sum(cash_amount), 0) AS cash, coalesce(sum(card_amount), 0) AS card,
        coalesce(sum(voucher_amount), 0) AS vouchers, coalesce(sum(debit_amount), 0) AS owed,
        sum(revenue) OVER (
            PARTITION BY branch_id, date_trunc('month', sale_date) ORDER BY sale_date
        ) AS month_to_date
    FROM ({SALES}) GROUP BY branch_id, sale_date
"""

INVOICE_PAGES = f"""
    SELECT invoice_id, invoice_date, place // 100 + 1 AS page_no,
        (place % 100 + 1)::INT AS position,
        place // 100 = max(place) OVER () // 100 AS is_last_page
    FROM (
        SELECT *, row_number() OVER (ORDER BY invoice_date, invoice_id) - 1 AS place
        FROM ({CURRENT_INVOICES})
    )
"""

PRODUCT_MARGINS = f"""
    WITH sold AS (
        SELECT invoice_date, unnest(invoice_details) AS line
        FROM ({SALES}) JOIN {latest_per_key("shop_invoice_details", "invoice_id")} USING (invoice_id)
    ),
    priced AS (FROM ({PRODUCT_VERSIONS}) WHERE cost_price IS NOT NULL AND modified_date IS NOT NULL)
    SELECT line.sku, date_trunc('month', invoice_date)::DATE AS month, count(*) AS lines,
        count(*) - count(cost_price) AS uncosted_lines,
        coalesce(sum(line.quantity), 0) AS quantity, coalesce(sum(line.total_amount), 0) AS revenue,
        coalesce(sum(coalesce(line.total_amount, 0) - coalesce(line.quantity, 0) * cost_price), 0)
            AS margin
    FROM sold ASOF LEFT JOIN {latest_per_key("priced", "item_code, modified_date")}
        ON line.sku = item_code AND invoice_date >= modified_date
    WHERE line.sku IS NOT NULL GROUP BY ALL
"""

_LATEST_FIRST_ORDER = f"modified_date DESC, {LATEST_DELIVERY_ORDER}"

PRODUCT_CHANGES = f"""
    WITH versions AS (
        SELECT *, coalesce(list_sum([stock.on_hand FOR stock IN inventories]), 0) AS on_hand
        FROM ({PRODUCT_VERSIONS})
    ),
    earlier AS (FROM versions WHERE modified_date < '2025-04-16')
    SELECT item_id, now.item_code, now.modified_date, now.selling_price, now.on_hand,
        old.selling_price AS previous_price, old.on_hand AS previous_on_hand,
        old.seq IS NULL AS is_new, max(now.modified_date) OVER () AS next_sync_at
    FROM {latest_per_key("versions", "item_id", _LATEST_FIRST_ORDER)} AS now
    LEFT JOIN {latest_per_key("earlier", "item_id", _LATEST_FIRST_ORDER)} AS old USING (item_id)
    WHERE now.modified_date >= '2025-04-16'
"""

MONTH_END_STOCK = f"""
    WITH known AS (
        FROM (
            SELECT *, unnest(['2025-03-31', '2025-04-30', '2025-05-31']::DATE[]) AS as_of
            FROM {BRANCH_STOCK}
        ) WHERE element.branch_id IS NOT NULL AND modified_date::DATE <= as_of
    )
    SELECT as_of, element.branch_id, item_category_id, count(*) AS products,
        count(*) FILTER (element.on_hand <= 0) AS out_of_stock,
        coalesce(sum(element.on_hand) FILTER (element.on_hand > 0), 0) AS units,
        coalesce(sum(element.on_hand * cost_price) FILTER (element.on_hand > 0), 0) AS stock_value
    FROM {latest_per_key("known", "as_of, item_id, element.branch_id", BRANCH_STOCK_ORDER)} GROUP BY ALL
"""

EXCHANGE_ROOTS = f"""
    WITH RECURSIVE invoices AS (
        SELECT *, NOT {blank("return_exchange_ref_no")} AS is_exchange FROM ({CURRENT_INVOICES})
    ),
    links AS (
        SELECT child.invoice_id, child.is_exchange, min(parent.invoice_id) AS parent_id
        FROM invoices AS child LEFT JOIN invoices AS parent
            ON if(child.is_exchange, child.return_exchange_ref_no, NULL) = parent.invoice_number
        GROUP BY ALL
    ),
    descents AS (
        SELECT invoice_id, if(is_exchange, 'dangling', 'resolved') AS status,
            invoice_id AS root_invoice_id, 0::BIGINT AS depth
        FROM links WHERE parent_id IS NULL
        UNION ALL
        SELECT links.invoice_id, status, root_invoice_id, depth + 1
        FROM links JOIN descents ON parent_id = descents.invoice_id
    )
    SELECT invoice_id, coalesce(status, 'cycle') AS status, root_invoice_id, depth
    FROM links LEFT JOIN descents USING (invoice_id) WHERE is_exchange
"""
