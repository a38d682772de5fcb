"""DuckDB SQL equivalents of the sheet and export loads."""

from collections.abc import Callable, Mapping

from feedloom.functions import duckdb_sql as sql
from feedloom.plans import sheets, spa

_TIME_PARSERS = {
    "ngay_gio": sql.day_first_time,
    "ngay_input": sql.day_first_date,
    "dau_thoi_gian": sql.serial_day,
}


def select_cells_by_header(path_pattern: str, headers: Mapping[str, str]) -> str:
    """Build a subquery of all rows in the matching files, with their `header` and named cells."""
    cells = ", ".join(
        f"cells[list_position(header, '{header}')] AS {name}"
        for header, name in headers.items()
    )
    return f"""(
        SELECT *, {cells} FROM sheet_rows LEFT JOIN (
            SELECT file_path, fetched_at, cells AS header FROM sheet_rows WHERE row_no = 1
        ) USING (file_path, fetched_at)
        WHERE file_path LIKE '{path_pattern}')"""


def select_validated_rows(entity: type[sheets.SheetEntity]) -> str:
    """Build a subquery of an entity's rows with a `keyed` flag and the file's failure `reason`."""
    required = ", ".join(f"'{header}'" for header in entity.headers)
    ts_col = entity.strict_time
    bad_time = (
        f"{ts_col} <> '' AND {_TIME_PARSERS[ts_col](ts_col)} IS NULL"
        if ts_col
        else "false"
    )
    return f"""(
        SELECT *, row_no > 1 AND NOT {sql.blank(entity.keys[0])} AS keyed,
            CASE WHEN NOT list_has_all(coalesce(header, []), [{required}]) THEN 'header'
                WHEN bool_or(keyed AND {bad_time}) OVER (PARTITION BY file_path, fetched_at)
                THEN 'date' END AS reason
        FROM {select_cells_by_header(f"{entity.folder}/%{entity.suffix}", entity.headers)})"""


def _export_cell(name: str) -> str:
    text = f"nullif({name}, '')"
    return f"coalesce({text}, 'total')" if name == "ma_dv_sp" else text


def _text_cell(name: str) -> str:
    return f"coalesce({name}, '')"


def select_curated_rows(
    entity: type[sheets.SheetEntity],
    normalize_cell: Callable[[str], str] = _export_cell,
) -> str:
    """Build a subquery of an entity's curated rows with their source `file_path` and `row_no`."""
    parsers = _TIME_PARSERS | dict.fromkeys(entity.numbers, sql.number)
    names = dict.fromkeys([*entity.keys, *entity.headers.values()])
    columns = ", ".join(
        f"{parsers.get(name, normalize_cell)(name)} AS {name}" for name in names
    )
    accepted = f"""(
        SELECT {columns}, fetched_at AS ingested_at, file_path, row_no
        FROM {select_validated_rows(entity)} WHERE keyed AND reason IS NULL)"""
    return sql.latest_per_key(
        accepted, ", ".join(entity.keys), "ingested_at DESC, file_path DESC, row_no"
    )


_CURATED = "SELECT * EXCLUDE (file_path, row_no) FROM "

CURATED_LEADS = _CURATED + select_curated_rows(sheets.Leads, str)
CURATED_SATISFACTION = _CURATED + select_curated_rows(
    sheets.SatisfactionAnswers, _text_cell
)
CURATED_SPA_CUSTOMERS = _CURATED + select_curated_rows(spa.SpaCustomers)
CURATED_SPA_ORDERS = _CURATED + select_curated_rows(spa.SpaOrders)
CURATED_SPA_LEVELS = _CURATED + select_curated_rows(spa.SpaLevels)
CURATED_SPA_SERVICES = _CURATED + select_curated_rows(spa.SpaServices)
CURATED_SPA_PRODUCTS = _CURATED + select_curated_rows(spa.SpaProducts)
CURATED_SPA_PAYMENTS = _CURATED + select_curated_rows(spa.SpaPayments)

_VALIDATION_RESULTS = " UNION ALL ".join(
    f"""SELECT file_path, fetched_at, '{export.folder}' AS entity, reason,
        count(*) FILTER (keyed AND reason IS NULL) AS keyed_rows
    FROM {select_validated_rows(export)} GROUP BY ALL""" for export in spa.EXPORTS
)

FILE_OUTCOMES = f"""
    SELECT file_path, fetched_at, entity,
        CASE WHEN entity IS NULL THEN 'Skip' WHEN reason IS NULL THEN 'Success' ELSE 'Fail' END
            AS status,
        reason, data_rows, coalesce(keyed_rows, 0) AS keyed_rows
    FROM (
        SELECT file_path, fetched_at, count(*) FILTER (row_no > 1) AS data_rows
        FROM sheet_rows GROUP BY ALL
    ) LEFT JOIN ({_VALIDATION_RESULTS}) USING (file_path, fetched_at)
"""
