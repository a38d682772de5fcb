"""The identity clusters in DuckDB SQL."""

from feedloom.functions.duckdb_sql import blank, phone_key, strip_whitespace
from feedloom.plans.crm_sql import CONTACTS
from feedloom.plans.sheets_sql import select_cells_by_header

_SPA_ROWS = select_cells_by_header(
    "customer/%", {"Mã khách hàng": "code", "Số điện thoại": "phone"}
)

CLUSTERS = f"""
    WITH RECURSIVE sightings AS (
        SELECT 'chat' AS source, page_customer_id AS record_id,
            [{phone_key("phone")} FOR phone IN phone_numbers] AS contacts FROM chat_customers
        UNION ALL
        SELECT 'crm', object_id, [{phone_key("properties['phone']")},
            '@' || nullif(lower({strip_whitespace("properties['email']")}), '')] FROM {CONTACTS}
        UNION ALL
        SELECT 'spa', code, [{phone_key("phone")}] FROM {_SPA_ROWS}
        WHERE row_no > 1 AND NOT {blank("code")}
    ),
    named AS (SELECT *, source || ':' || record_id AS record FROM sightings),
    holders AS (SELECT DISTINCT record, unnest(contacts) AS contact FROM named),
    reached AS (
        SELECT record, record AS origin FROM named
        UNION
        SELECT other.record, origin
        FROM reached JOIN holders AS own USING (record)
        JOIN holders AS other ON own.contact = other.contact AND origin < other.record
    )
    SELECT source, record_id, cluster_id, count(*) OVER members AS cluster_size,
        (count(DISTINCT source) OVER members)::INT AS sources
    FROM (SELECT DISTINCT source, record_id, record FROM named)
    JOIN (SELECT record, min(origin) AS cluster_id FROM reached GROUP BY ALL) USING (record)
    WINDOW members AS (PARTITION BY cluster_id)
"""
