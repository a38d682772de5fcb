"""DuckDB reference queries for the expected output of the chat jobs."""

from feedloom.functions.duckdb_sql import (
    latest_per_key,
    local_time,
    is_non_empty,
    truncate_to_seconds,
)

BY_STAFF = is_non_empty("sender['admin_id']")
SENDER_ID = "if(map_contains(sender, 'admin_id'), sender['admin_id'], sender['id'])"
SENDER_NAME = (
    "if(map_contains(sender, 'admin_name'), sender['admin_name'], sender['name'])"
)
MESSAGE_AGE = f"(fetched_at::DATE - {local_time('inserted_at')}::DATE)"
NOT_EXCLUDED = f"({SENDER_ID} NOT IN (SELECT unnest(exclude_ids) FROM chat_pages))"

CURATED_CONVERSATIONS = f"""
    SELECT conversation_id AS id, conversation_type,
        coalesce([tag.text FOR tag IN tags IF tag.text IS NOT NULL], []) AS tags, seen,
        if(sender IS NULL, NULL, struct_pack(id := sender.id, name := sender.name)) AS customers,
        {truncate_to_seconds("inserted_at")} AS inserted_at, {truncate_to_seconds("updated_at")} AS updated_at,
        message_count, page_id,
        last_sent_by::STRUCT(admin_id VARCHAR, admin_name VARCHAR) AS last_sent_by,
        coalesce([p.phone_number FOR p IN recent_phone_numbers IF p.phone_number IS NOT NULL], [])
            AS recent_phone_numbers,
        page_customer::STRUCT(
            id VARCHAR, name VARCHAR, customer_id VARCHAR, psid VARCHAR, global_id VARCHAR
        ) AS page_customer,
        ad_ids, platform, page_name, page_url || '?c_id=' || conversation_id AS link,
        fetched_at AS ingested_at
    FROM {latest_per_key("chat_conversations", "conversation_id")} LEFT JOIN chat_pages USING (page_id)
"""

CURATED_CUSTOMERS = f"""
    SELECT page_customer_id AS id, customer_name AS name, gender, lives_in, birthday, phone_numbers,
        {truncate_to_seconds("inserted_at")} AS inserted_at, {truncate_to_seconds("updated_at")} AS updated_at,
        customer_id, platform, page_name, fetched_at AS ingested_at
    FROM {latest_per_key("chat_customers", "page_customer_id")} LEFT JOIN chat_pages USING (page_id)
"""


def _select_customer_messages(conversations: str) -> str:
    return f"""(
        FROM chat_messages SEMI JOIN {conversations} USING (page_id, conversation_id, fetched_at)
        WHERE {MESSAGE_AGE} <= 3 AND NOT {BY_STAFF}
            AND {SENDER_ID} IS NOT NULL AND {NOT_EXCLUDED})"""


# DuckDB does not support BLAKE2b, so `id` is the unhashed message ID.
MESSAGES_BEFORE_HASHING = f"""
    SELECT message_id AS id, seen,
        struct_pack(id := {SENDER_ID}, name := {SENDER_NAME}, admin := false) AS sender,
        {truncate_to_seconds("inserted_at")} AS inserted_at, page_id, conversation_id,
        coalesce(len(attachments) > 0, false) AS attachments, original_message,
        fetched_at AS ingested_at
    FROM {latest_per_key(_select_customer_messages("chat_conversations"), "message_id")}
"""

STAFF_WITHOUT_LOAD_TIME = """
    SELECT person.id, page_id, person.name, person.fb_id, status, page_name
    FROM (
        SELECT *, 'active' AS status, unnest(active_users) AS person,
            generate_subscripts(active_users, 1) AS place FROM chat_pages
        UNION ALL
        SELECT *, 'disabled', unnest(disabled_users), generate_subscripts(disabled_users, 1)
        FROM chat_pages
    )
    WHERE person.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person.id, page_id ORDER BY status DESC, place DESC) = 1
"""

_RECENT = f"fetched_at::DATE - {local_time('updated_at')}::DATE BETWEEN 0 AND 7"

PAGE_COUNTS = f"""
    SELECT fetched_at AS run_at, page_id, count(seq) AS fetched_rows,
        count(DISTINCT page_customer_id) AS customers,
        count(DISTINCT conversation_id) AS conversations, count(DISTINCT message_id) AS messages
    FROM (
        SELECT fetched_at, page_id, seq FROM chat_customers
        UNION ALL SELECT fetched_at, page_id, seq FROM chat_conversations
        UNION ALL SELECT fetched_at, page_id, seq FROM chat_messages
        UNION ALL BY NAME
        SELECT fetched_at, page_id, page_customer_id FROM chat_customers WHERE {_RECENT}
        UNION ALL BY NAME
        SELECT fetched_at, page_id, conversation_id FROM chat_conversations WHERE {_RECENT}
        UNION ALL BY NAME
        SELECT fetched_at, page_id, message_id
        FROM {_select_customer_messages(f"(FROM chat_conversations WHERE {_RECENT})")}
    )
    GROUP BY ALL
"""
