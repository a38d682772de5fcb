"""The sheet reports in DuckDB SQL."""

from feedloom.functions.duckdb_sql import blank, slug
from feedloom.plans.sheets_sql import select_cells_by_header
from feedloom.reports.sheets import CUSTOMER_HEADERS

_HAS_CONTENT = f"len([cell FOR cell IN cells IF NOT {blank('cell')}]) > 0"

NORMALIZED_ROWS = f"""
    SELECT * FROM (
        SELECT file_path, fetched_at, row_no,
            [if({blank("header[i]")}, 'col_' || i, header[i]) FOR i IN range(1, width + 1)]
                AS column_names,
            [coalesce(ragged[i], '') FOR i IN range(1, width + 1)] AS cells,
            greatest(width - len(ragged), 0)::INT AS padded,
            greatest(len(ragged) - width, 0)::INT AS cut
        FROM (SELECT *, cells AS ragged FROM sheet_rows WHERE row_no > 1) JOIN (
            SELECT file_path, fetched_at, cells AS header, len(cells) AS width
            FROM sheet_rows WHERE row_no = 1
        ) USING (file_path, fetched_at)
    ) WHERE {_HAS_CONTENT}
"""

HEADERS_BY_FOLDER = f"""
    WITH headed AS (
        SELECT *, split_part(file_path, '/', 1) AS folder,
            count(*) OVER (PARTITION BY folder) AS folder_files
        FROM sheet_rows WHERE row_no = 1
    )
    SELECT folder, header, {slug("header")} AS column_name, count(*) AS files,
        folder_files - count(*) AS files_without,
        count(DISTINCT list_position(cells, header)) AS positions,
        min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
    FROM (SELECT *, unnest(list_distinct(cells)) AS header FROM headed)
    WHERE NOT {blank("header")} GROUP BY folder, header, folder_files
"""

_CUSTOMER_SELECT_LIST = ", ".join(
    f"nullif({name}, '') AS {name}" for name in CUSTOMER_HEADERS.values()
)
_MISSING_COLUMN_EXPRS = ", ".join(
    f"if(list_contains(header, '{header}'), NULL, '{name}')"
    for header, name in CUSTOMER_HEADERS.items()
)

COMBINED_CUSTOMERS = f"""
    SELECT file_path, fetched_at, row_no, {_CUSTOMER_SELECT_LIST},
        [name FOR name IN [{_MISSING_COLUMN_EXPRS}] IF name IS NOT NULL] AS missing_columns
    FROM {select_cells_by_header("customer/%", CUSTOMER_HEADERS)} WHERE row_no > 1 AND {_HAS_CONTENT}
"""

_KEY_HEADERS = {
    "customer": "Mã khách hàng",
    "level": "Mã khách hàng",
    "service": "Mã dịch vụ",
    "product": "Mã SP",
    "revenue": "Mã thanh toán",
}
_KEYED_ROWS = " UNION ALL ".join(
    "FROM " + select_cells_by_header(f"{folder}/%.xlsx", {header: "key_value"})
    for folder, header in _KEY_HEADERS.items()
)

DUPLICATE_KEYS = f"""
    SELECT file_path, fetched_at, key_value, count(*) AS copies, min(row_no) AS first_row_no,
        max(row_no) AS last_row_no, count(DISTINCT cells) > 1 AS conflicting,
        row_number() OVER (
            PARTITION BY split_part(file_path, '/', 1), key_value ORDER BY fetched_at, file_path
        ) > 1 AS seen_before
    FROM ({_KEYED_ROWS}) WHERE row_no > 1 AND NOT {blank("key_value")}
    GROUP BY file_path, fetched_at, key_value QUALIFY copies > 1
"""
