"""The CRM reports in DuckDB SQL."""

from feedloom.functions.duckdb_sql import latest_per_key, number
from feedloom.plans import crm_sql

NEWEST_CONTACTS = f"""
    SELECT object_id AS id,
        row_number() OVER (ORDER BY {crm_sql.CREATED} DESC, object_id)::INT AS position,
        {crm_sql.CREATED} AS create_date, properties['email'] AS email, properties['phone'] AS phone
    FROM {latest_per_key(crm_sql.CONTACTS, "object_id")}
    WHERE {crm_sql.REACHABLE} AND create_date IS NOT NULL
    QUALIFY position <= 10000
"""

TICKET_STAGE_DURATIONS = f"""
    WITH observed AS (
        SELECT *, properties['hs_pipeline_stage'] AS stage, {crm_sql.MODIFIED} AS entered_at
        FROM crm_objects
        WHERE object_type = 'tickets' AND stage IS NOT NULL AND entered_at IS NOT NULL
    ),
    entries AS (
        FROM {latest_per_key("observed", "object_id, entered_at")}
        QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY object_id ORDER BY entered_at)
    )
    SELECT object_id AS id, (row_number() OVER stays)::INT AS stay_no, stage, entered_at,
        lead(entered_at) OVER stays AS left_at, lead(stage) OVER stays AS next_stage,
        epoch_us(left_at - entered_at) / 1e6 AS seconds
    FROM entries WINDOW stays AS (PARTITION BY object_id ORDER BY entered_at)
"""

CONTACT_TOTALS = f"""
    WITH contacts AS (
        SELECT object_id AS contact_id, properties['lifecyclestage'] AS lifecycle_stage
        FROM {latest_per_key(crm_sql.CONTACTS, "object_id")}
    ),
    records AS (
        SELECT *, 'deal' AS kind FROM ({crm_sql.CURATED_DEALS})
        UNION ALL BY NAME SELECT *, 'ticket' AS kind FROM ({crm_sql.CURATED_TICKETS})
        UNION ALL BY NAME SELECT *, 'feedback' AS kind FROM ({crm_sql.CURATED_FEEDBACK})
    )
    SELECT contact_id, lifecycle_stage, count(*) FILTER (kind = 'deal') AS deals,
        coalesce(sum(amount), 0) AS deal_amount, count(*) FILTER (kind = 'ticket') AS tickets,
        count(*) FILTER (kind = 'ticket' AND close_date IS NULL) AS open_tickets,
        count(*) FILTER (kind = 'feedback') AS submissions,
        avg({number("danh_gia_giang_vien")}) AS teacher_score,
        max(updated_datetime) AS last_activity_at
    FROM contacts LEFT JOIN records USING (contact_id) GROUP BY ALL
"""
