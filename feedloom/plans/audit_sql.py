"""DuckDB reference query for the audit of rejected input."""

from feedloom.plans import sheets, spa
from feedloom.plans.accounting_sql import PAGES
from feedloom.plans.attendance_sql import INVALID_LINES
from feedloom.plans.sheets_sql import select_validated_rows

_FAILED_FILES = " UNION ALL ".join(
    f"""SELECT DISTINCT '{entity.folder}' AS entity, reason, file_path, fetched_at
    FROM {select_validated_rows(entity)} WHERE reason IS NOT NULL"""
    for entity in (sheets.Leads, sheets.SatisfactionAnswers, *spa.EXPORTS)
)

REJECTS_PER_DAY = f"""
    SELECT feed, entity, reason, fetched_at::DATE AS day, count(*) AS rejects,
        min(fetched_at) AS first_at, max(fetched_at) AS last_at
    FROM (
        SELECT 'checkin_lines' AS feed, 'checkin' AS entity, reason, fetched_at FROM ({INVALID_LINES})
        UNION ALL
        SELECT 'api_pages', entity, if(answer IS NULL, 'corrupt', 'failed'), fetched_at
        FROM ({PAGES}) WHERE NOT good AND entity IN ('supply_goods', 'stocks', 'employees')
        UNION ALL
        SELECT 'sheet_rows', entity, reason, fetched_at FROM ({_FAILED_FILES})
    )
    GROUP BY ALL
"""
