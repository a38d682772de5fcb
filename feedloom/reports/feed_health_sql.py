"""The feed health reports in DuckDB SQL."""

from feedloom.functions import duckdb_sql as sql
from feedloom.plans.accounting_sql import records, cast_json_value
from feedloom.plans.attendance_sql import LINES
from feedloom.plans.sheets import Leads, SatisfactionAnswers
from feedloom.plans.sheets_sql import select_cells_by_header
from feedloom.plans.spa import SpaLevels, SpaOrders, SpaPayments
from feedloom.sources.feeds import ALL_FEEDS

_SEQUENCED_FEEDS = [feed.name for feed in ALL_FEEDS if feed.ddl.startswith("seq ")]
_ROWS = "".join(
    f"SELECT '{name}', fetched_at, seq::VARCHAR, 0 FROM {name} UNION ALL "
    for name in _SEQUENCED_FEEDS
)

DELIVERIES_PER_DAY = f"""
    WITH delivered (feed, fetched_at, delivery, row_no) AS (
        {_ROWS} SELECT 'sheet_rows', fetched_at, file_path, row_no FROM sheet_rows
    ), calendar AS (
        SELECT unnest({[*_SEQUENCED_FEEDS, "sheet_rows"]}) AS feed, day::DATE AS fetch_date FROM (
            SELECT unnest(generate_series(
                min(fetched_at)::DATE, max(fetched_at)::DATE, INTERVAL 1 DAY)) AS day
            FROM delivered)
    ), days AS (
        SELECT feed, fetched_at::DATE AS fetch_date, count(DISTINCT fetched_at) AS runs,
            count(DISTINCT (fetched_at, delivery)) AS deliveries,
            count(*) - count(DISTINCT (fetched_at, delivery, row_no)) AS repeats
        FROM delivered GROUP BY ALL
    )
    SELECT feed, fetch_date, coalesce(runs, 0) AS runs, coalesce(deliveries, 0) AS deliveries,
        coalesce(repeats, 0) AS repeated_rows
    FROM calendar LEFT JOIN days USING (feed, fetch_date)
"""


def _build_parse_audit_sql(
    feed: str, entity: str, relation: str, field: str, raw_expr: str, parsed_expr: str
) -> str:
    return f"""SELECT '{feed}' AS feed, '{entity}' AS entity, '{field}' AS field,
        count(*) AS filled, count(*) - count(parsed) AS unreadable,
        min(sent) FILTER (parsed IS NULL) AS example
    FROM (SELECT {raw_expr} AS sent, {parsed_expr} AS parsed FROM {relation}) WHERE sent <> ''"""


def _join_redeliveries(deliveries: str, feed: str) -> str:
    return f"{deliveries} JOIN (SELECT seq FROM {feed}) USING (seq)"


_LINES = _join_redeliveries(f"({LINES})", "checkin_lines")
_AUDITS = [
    _build_parse_audit_sql(feed, feed, feed, field, field, parse("sent"))
    for feed, fields, parse in (
        ("shop_invoices", "invoice_date", sql.time_before_offset),
        ("shop_inventory", "modified_date", sql.time_before_offset),
        ("chat_conversations", "inserted_at updated_at", sql.local_time),
        ("chat_customers", "inserted_at updated_at", sql.local_time),
        ("chat_messages", "inserted_at", sql.local_time),
    )
    for field in fields.split()
]
_ASSOCIATED_OBJECT_TYPES = "tickets deals feedback_submissions"
_AUDITS += [
    _build_parse_audit_sql(
        "crm_objects",
        object_type,
        f"crm_objects WHERE object_type = '{object_type}'",
        *field,
        parse("sent"),
    )
    for object_types, *field, parse in (
        (
            f"contacts {_ASSOCIATED_OBJECT_TYPES}",
            "created_datetime",
            "created_at",
            sql.instant,
        ),
        ("contacts", "updated_datetime", "properties.lastmodifieddate", sql.instant),
        (
            _ASSOCIATED_OBJECT_TYPES,
            "updated_datetime",
            "properties.hs_lastmodifieddate",
            sql.instant,
        ),
        ("tickets", "create_date", "properties.createdate", sql.instant),
        ("tickets", "close_date", "properties.closed_date", sql.instant),
        ("tickets", "time_to_close", "properties.time_to_close", sql.whole_number),
        ("deals", "amount", "properties.amount", sql.number),
    )
    for object_type in object_types.split()
]
_AUDITS += [
    _build_parse_audit_sql(
        "checkin_lines", "checkins", _LINES, field, f"record ->> '{key}'", field
    )
    for field, key in (("face_id", "FaceId"), ("checkin_datetime", "CheckinTimeStr"))
]
_AUDITS += [
    _build_parse_audit_sql(
        "sheet_rows",
        load.name,
        f"{cells_sql} WHERE row_no > 1",
        field,
        field,
        parse("sent"),
    )
    for load, fields, parse in (
        (Leads, ["ngay_input"], sql.day_first_date),
        (SatisfactionAnswers, ["dau_thoi_gian"], sql.serial_day),
        (SpaOrders, ["ngay_gio"], sql.day_first_time),
        (SpaOrders, SpaOrders.numbers, sql.number),
        (SpaLevels, ["so_tien_chi_tieu"], sql.number),
        (SpaPayments, ["ngay_gio"], sql.day_first_time),
        (SpaPayments, ["so_tien_thanh_toan"], sql.number),
    )
    for cells_sql in [
        select_cells_by_header(f"{load.folder}/%{load.suffix}", load.headers)
    ]
    for field in fields
]
_AUDITS += [
    _build_parse_audit_sql(
        "api_pages", entity, records_sql, field, f"record ->> '{field}'", parsed_expr
    )
    for entities, fields, data_type in (
        ("supply_goods", "unit_price sale_price1 tax_rate", "DOUBLE"),
        ("supply_goods stocks", "inactive", "BOOLEAN"),
        ("supply_goods stocks", "created_date modified_date", "TIMESTAMP"),
        ("supply_goods stocks", "edit_version", "BIGINT"),
    )
    for entity in entities.split()
    for records_sql in [
        _join_redeliveries(records(entity, "answer -> '$.Data.PageData'"), "api_pages")
    ]
    for field in fields.split()
    for parsed_expr in [cast_json_value(f"(record -> '{field}')", data_type)]
]

UNPARSEABLE_VALUES = " UNION ALL ".join(_AUDITS)
