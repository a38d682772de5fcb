"""DuckDB SQL queries for the exact values that the sketches estimate."""

from feedloom.functions.duckdb_sql import latest_per_key, local_time, time_before_offset
from feedloom.plans.chat_sql import BY_STAFF

EXACT_SENDERS = f"""
    SELECT ['page_month', 'page', 'month', 'all'][grouping(page_id, month) + 1] AS level,
        page_id, month, count(DISTINCT sender['id']) AS senders
    FROM (
        SELECT *, date_trunc('month', {local_time("inserted_at")})::DATE AS month FROM chat_messages
    )
    WHERE month IS NOT NULL AND NOT {BY_STAFF} AND sender['id'] <> page_id
    GROUP BY CUBE (page_id, month) HAVING senders > 0
"""

SORTED_DELAYS = f"""
    SELECT branch_id, list(delay ORDER BY delay) AS delays
    FROM (
        SELECT *, date_diff('second', {time_before_offset("invoice_date")}, fetched_at) AS delay
        FROM {latest_per_key("shop_invoices", "invoice_id", "fetched_at, seq")}
    )
    WHERE delay IS NOT NULL GROUP BY branch_id
"""

ROWS_PER_KEY = """
    SELECT key_kind, key_value, count(*) AS row_count
    FROM (
        SELECT unnest(['conversation', 'page', 'sender']) AS key_kind,
            unnest([conversation_id, page_id, sender['id']]) AS key_value
        FROM chat_messages
    )
    WHERE key_value IS NOT NULL GROUP BY ALL
"""
