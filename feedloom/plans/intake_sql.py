"""DuckDB reference queries over the raw feeds for the expected landing and run staging data."""

FOLDER_TOTALS = """
    SELECT object_type, strftime(fetched_at, '%Y/%m/%d') AS path_date, count(*) AS records,
        count(DISTINCT object_id) AS objects,
        coalesce(sum(len(texts)), 0)::BIGINT AS property_entries,
        coalesce(sum(len(texts) - list_count(texts)), 0)::BIGINT AS null_entries,
        coalesce(sum(list_sum([length(text) FOR text IN texts])), 0)::BIGINT AS value_chars,
        coalesce(sum(len(associations.contacts.results)), 0)::BIGINT AS linked_contacts
    FROM (SELECT *, map_values(properties) AS texts FROM crm_objects)
    GROUP BY ALL
"""

STAGED_RUNS = """
    SELECT staging_name, max(fetched_at) AS staged_at,
        staged_at + INTERVAL 24 HOUR AS expires_at, count(DISTINCT seq) AS staged_pages,
        expires_at > TIMESTAMP '2025-06-01 07:00:00' AS live,
        if(live, staged_pages, 0) AS readable_pages
    FROM (
        SELECT *, entity || '__tmp_' || trim(regexp_replace(run_id, '[^A-Za-z0-9]+', '_', 'g'), '_')
            AS staging_name
        FROM api_pages
    )
    GROUP BY staging_name
"""
