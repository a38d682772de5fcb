"""DuckDB reference queries for the accounting jobs."""

from collections.abc import Mapping

from feedloom.functions.duckdb_sql import latest_per_key, time_before_offset

PAGES = """
    SELECT *, if(json_valid(body) AND regexp_matches(body, '^\\s*[{]'), body, NULL)::JSON AS answer,
        coalesce((answer -> 'Success')::VARCHAR = 'true', false) AS good
    FROM (SELECT DISTINCT * FROM api_pages)
"""


def records(entity: str, array_expr: str) -> str:
    """Build a subquery that unnests a JSON array in valid pages into `record` and index `place`."""
    elements = f"json_extract({array_expr}, '$[*]')"
    return f"""(SELECT *, unnest({elements}) AS record, generate_subscripts({elements}, 1) AS place
        FROM ({PAGES}) WHERE good AND entity = '{entity}')"""


def cast_json_value(value: str, data_type: str) -> str:
    """Build SQL that casts a JSON value to `data_type`, or yields NULL on a JSON type mismatch."""
    text = f"if(json_type({value}) = 'VARCHAR', {value} ->> '$', NULL)"
    if data_type in ("VARCHAR", "TIMESTAMP"):
        return text if data_type == "VARCHAR" else time_before_offset(text)
    type_pattern = {
        "BOOLEAN": "BOOLEAN",
        "BIGINT": "U?BIGINT",
        "DOUBLE": "U?BIGINT|DOUBLE",
    }[data_type]
    type_matches = f"regexp_full_match(json_type({value}), '{type_pattern}')"
    return f"try_cast(if({type_matches}, {value} ->> '$', NULL) AS {data_type})"


def _build_run_snapshots(entity: str, key: str, fields: Mapping[str, str]) -> str:
    """Build a subquery of each record's patched state at the end of every run that listed it."""
    source_records = ", ".join(
        f"last_value(if(json_exists(record, '$.{name}'), record, NULL) IGNORE NULLS) OVER so_far"
        f" AS {name}"
        for name in fields
    )
    typed_columns = ", ".join(
        cast_json_value(f"({name} -> '{name}')", data_type) + f" AS {name}"
        for name, data_type in fields.items()
    )
    patched = f"""(
        SELECT record ->> '{key}' AS {key}, fetched_at, seq, place, {source_records}
        FROM {records(entity, "answer -> '$.Data.PageData'")} WHERE {key} IS NOT NULL
        WINDOW so_far AS (PARTITION BY {key} ORDER BY fetched_at, seq, place))"""
    snapshots = latest_per_key(patched, f"{key}, fetched_at", "seq DESC, place DESC")
    return f"(SELECT {key}, fetched_at, {typed_columns} FROM {snapshots})"


_AUDIT_FIELDS = {
    "inactive": "BOOLEAN",
    "created_by": "VARCHAR",
    "created_date": "TIMESTAMP",
    "modified_by": "VARCHAR",
    "modified_date": "TIMESTAMP",
    "edit_version": "BIGINT",
}
_GOODS_SNAPSHOTS = _build_run_snapshots(
    "supply_goods",
    "inventory_item_id",
    dict.fromkeys(["inventory_item_code", "inventory_item_name"], "VARCHAR")
    | dict.fromkeys(["branch_id", "branch_name", "unit_id", "unit_name"], "VARCHAR")
    | dict.fromkeys(["unit_price", "sale_price1", "tax_rate"], "DOUBLE")
    | _AUDIT_FIELDS,
)
_STOCK_SNAPSHOTS = _build_run_snapshots(
    "stocks",
    "stock_id",
    dict.fromkeys(["stock_code", "stock_name", "branch_id", "branch_name"], "VARCHAR")
    | {"inventory_account": "VARCHAR"}
    | _AUDIT_FIELDS,
)

CURATED_GOODS = f"""
    SELECT * EXCLUDE (fetched_at)
    FROM {latest_per_key(_GOODS_SNAPSHOTS, "inventory_item_id", "fetched_at DESC")}
"""

CURATED_STOCKS = f"""
    SELECT * EXCLUDE (fetched_at)
    FROM {latest_per_key(_STOCK_SNAPSHOTS, "stock_id", "modified_date DESC, fetched_at DESC")}
"""


def _select_field_entries(entity: str, key: str) -> str:
    return f"""
        SELECT entity, record ->> '{key}' AS record_id, fetched_at, seq, place,
            unnest(map_keys(record::MAP(VARCHAR, JSON))) AS field,
            unnest(map_values(record::MAP(VARCHAR, JSON))) AS value
        FROM {records(entity, "answer -> '$.Data.PageData'")} WHERE record_id IS NOT NULL"""


_LATEST_ENTRIES = latest_per_key(
    f"""({_select_field_entries("supply_goods", "inventory_item_id")}
        UNION ALL
        SELECT entry.* FROM ({_select_field_entries("stocks", "stock_id")}) AS entry
        JOIN {latest_per_key(_STOCK_SNAPSHOTS, "stock_id", "modified_date DESC, fetched_at DESC")} AS best
            ON record_id = stock_id AND entry.fetched_at <= best.fetched_at)""",
    "entity, record_id, field",
    "fetched_at DESC, seq DESC, place DESC",
)

DOCUMENT_FIELDS = f"""
    SELECT entity, record_id, field,
        CASE coalesce(json_type(value), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list'
            ELSE 'number' END AS kind,
        if(kind = 'number', NULL, value ->> '$') AS text_value,
        {cast_json_value("value", "DOUBLE")} AS number_value
    FROM {_LATEST_ENTRIES}
"""

_PARTNER_FIELDS = {
    **{f"account_object_{name}": "VARCHAR" for name in ("id", "code", "name")},
    "inactive": "BOOLEAN",
    "modified_date": "TIMESTAMP",
}
_PARTNER_VALUES = ", ".join(
    cast_json_value(f"(record -> '{name}')", data_type) + f" AS {name}"
    for name, data_type in _PARTNER_FIELDS.items()
)

PARTNERS = f"""
    SELECT seq, place::INT AS position, company, {_PARTNER_VALUES}
    FROM {records("dictionary", "try_cast(answer ->> 'Data' AS JSON)")}
"""
