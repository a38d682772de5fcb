"""The extract audits in DuckDB SQL."""

from feedloom.functions.duckdb_sql import (
    blank,
    latest_per_key,
    local_time,
    time_before_offset,
)
from feedloom.plans.accounting_sql import PAGES
from feedloom.plans.crm_sql import MODIFIED
from feedloom.sources.feeds import SHOP_INVOICES

CHANGE_WINDOWS = f"""
    WITH changes AS (
        SELECT *, {MODIFIED} AS changed, unnest(['day', 'hour']) AS mode FROM crm_objects
    ),
    spans AS (
        SELECT mode, date_trunc(mode, changed) AS opens,
            opens + to_hours(if(mode = 'day', 24, 1)) - INTERVAL 1 MICROSECOND AS closes,
            count(DISTINCT (object_type, object_id)) AS objects
        FROM changes WHERE changed IS NOT NULL GROUP BY mode, opens
    )
    SELECT mode,
        if(mode = 'day', strftime(opens, '%Y/%m/%d'), strftime(opens, '%Y/%m/%d/%H')) AS path_date,
        epoch_ms(opens - INTERVAL 7 HOUR) AS start_ms,
        start_ms + if(mode = 'day', 24, 1) * 3600000 - 1 AS end_ms,
        strftime(opens, '%d/%m/%Y %H:%M:%S') AS start_local,
        strftime(closes, '%d/%m/%Y %H:%M:%S') AS end_local,
        strftime(opens - INTERVAL 7 HOUR, '%Y-%m-%dT%H:%M:%S.%fZ') AS start_utc,
        strftime(closes - INTERVAL 7 HOUR, '%Y-%m-%dT%H:%M:%S.%fZ') AS end_utc, objects
    FROM spans
"""

_LISTINGS = f"""
    listed AS (FROM ({PAGES}) WHERE entity IN ('supply_goods', 'stocks')),
    listings AS (
        SELECT entity, company, fetched_at,
            max(try_cast(answer ->> '$.Data.Total' AS BIGINT)) FILTER (good) AS total,
            generate_series(1, greatest((total + 19) // 20, 1)) AS planned,
            list(page_no) FILTER (good) AS arrived
        FROM listed GROUP BY entity, company, fetched_at
    )
"""

PAGE_PLANS = f"""
    WITH {_LISTINGS}
    SELECT entity, company, fetched_at, page_no, total,
        CASE WHEN bool_or(good) THEN 'ok' WHEN count(seq) > 0 THEN 'failed' ELSE 'missing' END
            AS status,
        count(seq) AS attempts,
        coalesce(last(json_array_length(answer, '$.Data.PageData') ORDER BY seq) FILTER (good), 0)
            ::BIGINT AS records
    FROM (SELECT *, unnest(planned)::INT AS page_no FROM listings)
    LEFT JOIN listed USING (entity, company, fetched_at, page_no)
    GROUP BY entity, company, fetched_at, page_no, total
"""

PAGE_ERRORS = f"""
    SELECT entity, company, fetched_at, page_no, count(answer) FILTER (NOT good) AS failed,
        count(*) - count(answer) AS unreadable, bool_or(good) AS recovered
    FROM ({PAGES}) GROUP BY ALL HAVING NOT bool_and(good)
"""

MISSING_RECORDS = f"""
    WITH {_LISTINGS},
    checks AS (
        SELECT entity, company, max(fetched_at) AS checked_at FROM listings
        WHERE total IS NOT NULL AND list_has_all(arrived, planned) GROUP BY ALL
    )
    SELECT entity, company,
        record ->> if(entity = 'stocks', 'stock_id', 'inventory_item_id') AS record_id,
        max(fetched_at) AS last_seen_at, checked_at
    FROM (SELECT *, unnest(json_extract(answer, '$.Data.PageData[*]')) AS record FROM listed)
    JOIN checks USING (entity, company)
    WHERE good AND record_id IS NOT NULL GROUP BY ALL HAVING last_seen_at < checked_at
"""

LOOKBACK_COVERAGE = f"""
    WITH sightings AS (
        SELECT 'invoices' AS entity, invoice_id AS id, fetched_at,
            {time_before_offset("invoice_date")} AS happened FROM shop_invoices
        UNION ALL SELECT 'conversations', conversation_id, fetched_at, {local_time("updated_at")}
        FROM chat_conversations
        UNION ALL SELECT 'messages', message_id, fetched_at, {local_time("inserted_at")}
        FROM chat_messages
    ),
    lags AS (
        SELECT entity, min(fetched_at)::DATE - happened::DATE AS lag
        FROM sightings GROUP BY entity, id, happened
    )
    SELECT entity, lookback_days, count(*) FILTER (lag <= lookback_days) AS caught,
        count(*) FILTER (lag > lookback_days) AS missed, caught / nullif(count(lag), 0) AS coverage
    FROM (
        SELECT unnest(['invoices', 'conversations', 'messages']) AS entity,
            range::INT AS lookback_days FROM range(11)
    ) LEFT JOIN lags USING (entity)
    GROUP BY entity, lookback_days
"""

MERGE_METRICS = f"""
    WITH compared AS (
        SELECT fetched_at, to_json(row(page_id, customer_name, gender, lives_in, birthday,
                phone_numbers, inserted_at, updated_at, customer_id))::VARCHAR AS content,
            lag(content) OVER (PARTITION BY page_customer_id ORDER BY fetched_at) AS earlier
        FROM {latest_per_key("chat_customers", "page_customer_id, fetched_at")}
    )
    SELECT fetched_at AS run_at, staged_rows, count(*) AS staged_keys,
        count(*) FILTER (earlier IS NULL) AS inserted,
        count(*) FILTER (earlier <> content) AS changed,
        count(*) FILTER (earlier = content) AS unchanged,
        sum(inserted) OVER (ORDER BY fetched_at)::BIGINT AS curated_rows
    FROM compared
    JOIN (SELECT fetched_at, count(*) AS staged_rows FROM chat_customers GROUP BY ALL)
        USING (fetched_at)
    GROUP BY fetched_at, staged_rows
"""

INVOICE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
        count(*) AS row_count, count(*) - count({name}) AS null_count,
        count({name}) FILTER ({blank(f"{name}::VARCHAR")}) AS blank_count,
        count(DISTINCT {name}) AS distinct_count
    FROM shop_invoices"""
    for position, (name, data_type) in enumerate(
        map(str.split, SHOP_INVOICES.ddl.split(",")), 1
    )
)
