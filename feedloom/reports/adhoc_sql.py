"""The default ad hoc query in DuckDB SQL, with the curated tables derived from the feeds."""

from feedloom.plans import shop_sql
from feedloom.reports.adhoc import SALES_BY_CATEGORY

CATEGORY_SALES = f"""
    WITH curated_invoices AS ({shop_sql.CURATED_INVOICES}),
        curated_invoice_details AS ({shop_sql.CURATED_INVOICE_LINES}),
        curated_inventory_items AS ({shop_sql.CURATED_INVENTORY})
    SELECT * FROM ({SALES_BY_CATEGORY})
"""
