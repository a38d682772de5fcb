"""The chat reports in DuckDB SQL."""

from feedloom.functions.duckdb_sql import (
    LATEST_DELIVERY_ORDER,
    latest_per_key,
    local_time,
    slug,
)
from feedloom.plans.chat_sql import (
    BY_STAFF,
    MESSAGE_AGE,
    NOT_EXCLUDED,
    SENDER_ID,
    SENDER_NAME,
)

FILTER_OUTCOMES = f"""
    SELECT page_id,
        CASE WHEN found IS NULL THEN 'orphan' WHEN {MESSAGE_AGE} IS NULL THEN 'bad_time'
            WHEN {MESSAGE_AGE} > 3 THEN 'too_old' WHEN {BY_STAFF} THEN 'admin'
            WHEN {SENDER_ID} IS NULL THEN 'no_sender' WHEN {NOT_EXCLUDED} THEN 'staged'
            ELSE 'excluded' END AS outcome,
        count(*) AS row_count, count(DISTINCT message_id) AS messages
    FROM chat_messages LEFT JOIN (
        SELECT DISTINCT page_id, conversation_id, fetched_at, true AS found FROM chat_conversations
    ) USING (page_id, conversation_id, fetched_at)
    GROUP BY page_id, outcome
"""

SENDER_DIRECTORY = f"""
    SELECT page_id, {SENDER_ID} AS sender_id, {BY_STAFF} AS is_admin,
        first({SENDER_NAME} ORDER BY {LATEST_DELIVERY_ORDER}) AS sender_name, count(*) AS messages,
        count(DISTINCT conversation_id) AS conversations,
        count(*) FILTER (len(attachments) > 0) AS with_attachments
    FROM {latest_per_key("chat_messages", "message_id")} GROUP BY ALL
"""

RESPONSE_TIMES = f"""
    WITH turns AS (
        SELECT *, {local_time("inserted_at")} AS sent_at, {BY_STAFF} AS by_agent
        FROM {latest_per_key("chat_messages", "message_id")}
        WHERE sent_at IS NOT NULL AND (by_agent OR sender['id'] <> page_id)
    ),
    waits AS (
        SELECT page_id, sent_at, epoch_us(min(if(by_agent, sent_at, NULL)) OVER (
            thread ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) - sent_at) / 1e6 AS seconds
        FROM turns WINDOW thread AS (PARTITION BY conversation_id ORDER BY sent_at, message_id)
        QUALIFY NOT by_agent AND lag(by_agent, 1, true) OVER thread
    )
    SELECT page_id, sent_at::DATE AS wait_date, count(*) AS waits, count(seconds) AS answered,
        count(*) FILTER (seconds <= 300) AS within_5_minutes, avg(seconds) AS mean_seconds,
        max(seconds) AS max_seconds
    FROM waits GROUP BY ALL
"""

KEYSET_BATCHES = f"""
    WITH ranked AS (
        SELECT page_id, conversation_id, {local_time("updated_at")} AS updated,
            row_number() OVER (PARTITION BY page_id ORDER BY updated DESC, conversation_id) AS place
        FROM {latest_per_key("chat_conversations", "conversation_id")}
    ),
    batches AS (
        SELECT page_id, (place + 19) // 20 AS batch_no, last(updated ORDER BY place) AS updated,
            list(conversation_id ORDER BY place) AS ids
        FROM ranked GROUP BY ALL
    )
    SELECT page_id, batch_no,
        lag(ids[-1]) OVER (PARTITION BY page_id ORDER BY batch_no) AS after_id,
        ids[-1] AS last_id, updated AS last_updated_at, ids AS conversation_ids
    FROM batches
"""

NAME_SLUGS = f"""
    SELECT page_customer_id, customer_name, {slug("customer_name")} AS slug,
        nullif(count(slug) OVER (PARTITION BY slug), 0) AS namesakes
    FROM {latest_per_key("chat_customers", "page_customer_id")}
"""
