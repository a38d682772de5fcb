"""DuckDB reference SQL for the deterministic model outputs that do not depend on training."""

from feedloom.functions.duckdb_sql import latest_per_key, local_time
from feedloom.models.topics import TOPICS
from feedloom.plans.sheets_sql import CURATED_LEADS
from feedloom.reports.shop_sql import SALES

_SPLIT = "CASE WHEN label IS NULL THEN 'open' WHEN {} < '2025-05-01' THEN 'train' ELSE 'test' END"

LEAD_LABELS = f"""
    SELECT sdt, {_SPLIT.format("ngay_input")} AS split, label
    FROM (
        SELECT *, CASE khach_hang_status WHEN 'Đã chốt' THEN 1 WHEN 'Từ chối' THEN 0 END AS label
        FROM ({CURATED_LEADS})
    )
"""

TOPIC_LABELS = f"""
    SELECT conversation_id, {_SPLIT.format(local_time("inserted_at"))} AS split, label
    FROM (
        SELECT *, [tag.text FOR tag IN tags IF list_contains({TOPICS}, tag.text)][1] AS label
        FROM {latest_per_key("chat_conversations", "conversation_id")}
    )
"""

RFM_FEATURES = f"""
    SELECT customer_id, (DATE '2025-06-01' - max(sale_date))::INT AS recency_days,
        count(*) AS frequency, coalesce(sum(total_amount), 0) AS monetary
    FROM ({SALES}) JOIN {latest_per_key("shop_invoice_details", "invoice_id")} USING (invoice_id)
    WHERE customer_id IS NOT NULL AND sale_date < '2025-06-01' GROUP BY customer_id
"""

DEMAND_BASELINES = f"""
    WITH days AS (SELECT branch_id, sale_date, count(*) AS invoices FROM ({SALES}) GROUP BY ALL),
    ahead AS (
        SELECT branch_id, DATE '2025-05-18' + unnest(range(14))::INT AS sale_date,
            sum(invoices) / 78 AS baseline
        FROM days WHERE branch_id IS NOT NULL AND sale_date BETWEEN '2025-03-01' AND '2025-05-17'
        GROUP BY branch_id
    )
    SELECT branch_id, sale_date AS forecast_date, coalesce(invoices, 0) AS actual, baseline
    FROM ahead LEFT JOIN days USING (branch_id, sale_date)
"""
