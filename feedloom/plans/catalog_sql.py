"""DuckDB reference query for the row counts of an initial load of the daily tables."""

from feedloom.plans import accounting_sql, attendance_sql, crm_sql, sheets_sql

_PAGES = "api_pages WHERE entity = '{}'"
_OBJECTS = "crm_objects WHERE object_type = '{}'"
_DAILY_TABLES = {
    "supply_goods": (_PAGES, accounting_sql.CURATED_GOODS),
    "stocks": (_PAGES, accounting_sql.CURATED_STOCKS),
    "checkins": ("checkin_lines", attendance_sql.CURATED_CHECKINS),
    "employees": (_PAGES, attendance_sql.CURATED_EMPLOYEES),
    "contacts": (_OBJECTS, crm_sql.CURATED_CONTACTS),
    "tickets": (_OBJECTS, crm_sql.CURATED_TICKETS),
    "deals": (_OBJECTS, crm_sql.CURATED_DEALS),
    "feedback_submissions": (_OBJECTS, crm_sql.CURATED_FEEDBACK),
    "leads": ("sheet_rows WHERE file_path LIKE 'leads/%'", sheets_sql.CURATED_LEADS),
    "satisfaction_answers": (
        "sheet_rows WHERE file_path LIKE 'survey/%'",
        sheets_sql.CURATED_SATISFACTION,
    ),
}

DAILY_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS entity, (SELECT count(*) FROM {source_sql.format(name)}) AS extracted_rows,
        (SELECT count(*) FROM ({curated_sql})) AS curated_rows"""
    for name, (source_sql, curated_sql) in _DAILY_TABLES.items()
)
