"""Header-based spreadsheet ingestion, including the manual lead and satisfaction sheets.

Each file is fully validated before any of its rows are written. Invalid files are reported and
excluded without blocking the remaining files.
"""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    when,
)

from feedloom.functions.columns import schema_of
from feedloom.functions.numbers import null_to_zero, parse_number
from feedloom.functions.text import is_blank, is_non_empty, null_to_empty
from feedloom.functions.times import parse_day_first_date, parse_serial_day
from feedloom.operators.folds import KeepLatest
from feedloom.plans.sync import (
    Entity,
    Run,
    SyncReport,
    run_initial_load,
    sync_in_parallel,
)
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import SHEET_ROWS, Feeds
from feedloom.sources.sheets import (
    FILE_KEY,
    cell_at,
    describe_files,
    header_positions,
    in_folder,
    is_data_row,
    with_file_columns,
    exclude_files,
)

log = logging.getLogger(__name__)

_LAYOUT_COLUMNS = (*FILE_KEY, "entity", "positions", "last_row_no")
_OUTCOME_MERGE_STRATEGY = KeepLatest(FILE_KEY)
_OUTCOME_SCHEMA = """
    file_path string, fetched_at timestamp_ntz, entity string, status string, reason string,
    data_rows bigint, keyed_rows bigint"""


class SheetEntity(Entity):
    """A table loaded from the files in `folder` whose names end in `suffix`.

    `headers` maps each required header to its column name. Rows whose first key column is blank are
    dropped. Deduplication keeps each key's first row from the latest file that contains it.

    `checked_files` is an optional precomputed result of `validate_files`.
    """

    folder: str
    suffix = ""
    headers: Mapping[str, str]
    numbers: Sequence[str] = ()
    times: Mapping[str, Callable[[Column], Column]] = {}
    # Optional timestamp column in which a single unparseable value fails the entire file.
    strict_time: str | None = None

    def __init__(self, checked_files: DataFrame | None = None) -> None:
        self.checked_files = checked_files

    @property
    def columns(self) -> str:
        """The DDL schema: keys, other columns in header order, and the source file's fetch time."""
        types = {
            **dict.fromkeys([*self.keys, *self.headers.values()], "string"),
            **dict.fromkeys(self.numbers, "double"),
            **dict.fromkeys([*self.times, "ingested_at"], "timestamp_ntz"),
        }
        return ", ".join(f"{name} {data_type}" for name, data_type in types.items())

    def cell_text(self, name: str, cell: Column) -> Column:
        """Normalize a cell of column `name` before type conversion. A no-op by default."""
        return cell

    def extract(self, feeds: Feeds) -> DataFrame:
        return feeds.read(SHEET_ROWS).where(in_folder(self.folder, self.suffix))

    def parse(self, extracted: DataFrame) -> DataFrame:
        """Map each row's cells to named columns and attach its file's layout metadata."""
        files = (
            route_files(extracted, [self])
            if self.checked_files is None
            else self.checked_files
        )
        rows_with_layout = with_file_columns(extracted, files.select(*_LAYOUT_COLUMNS))
        cells = (self.cell(name).alias(name) for name in self.headers.values())
        return rows_with_layout.select(*_LAYOUT_COLUMNS, "row_no", *cells)

    def transform(self, parsed: DataFrame, feeds: Feeds) -> DataFrame:
        return self._winners(parsed, self.files_of(parsed))

    def prepare(self, run: Run, parsed: DataFrame) -> DataFrame:
        files = self.files_of(parsed)
        if self.checked_files is None:
            files = record_outcomes(run.warehouse, self.name, files)
        return self._winners(parsed, files)

    def cell(self, name: str) -> Column:
        """Return the raw cell for column `name`. The row must include its file's `positions`."""
        return cell_at(get("positions", list(self.headers.values()).index(name)))

    def has_bad_time(self, get_cell: Callable[[str], Column]) -> Column:
        """Flag non-empty, unparseable `strict_time` values. `get_cell` takes a column name."""
        if self.strict_time is None:
            return lit(False)
        text = get_cell(self.strict_time)
        return is_non_empty(text) & self.times[self.strict_time](text).isNull()

    def files_of(self, parsed: DataFrame) -> DataFrame:
        """Return the per-file validation results for the parsed rows; see `validate_files`."""
        if self.checked_files is not None:
            return self.checked_files
        return _compute_file_outcomes(parsed, col(self.keys[0]), self.has_bad_time(col))

    @property
    def parsers(self) -> dict[str, Callable[[Column], Column]]:
        """The parser for each non-string column."""
        return {**dict.fromkeys(self.numbers, parse_number), **self.times}

    def accepted_rows(self, parsed: DataFrame, files: DataFrame) -> DataFrame:
        """Return the keyed rows from `files` that passed validation, including duplicate keys."""
        keyed_rows = parsed.where(is_data_row() & ~is_blank(self.keys[0]))
        entity_rows = keyed_rows.where(col("entity") == self.folder)
        return exclude_files(entity_rows, files.where("status = 'Fail'"))

    def typed_rows(self, parsed: DataFrame, files: DataFrame) -> DataFrame:
        """Return `accepted_rows` with cells normalized and converted to their column types."""
        values = {
            name: self.cell_text(name, col(name)) for name in self.headers.values()
        }
        values |= {name: parse(values[name]) for name, parse in self.parsers.items()}
        values["ingested_at"] = col("fetched_at")
        return self.accepted_rows(parsed, files).withColumns(values)

    def _winners(self, parsed: DataFrame, files: DataFrame) -> DataFrame:
        typed = self.typed_rows(parsed, files)
        first_row_priority = -col("row_no")
        return self.newest(
            typed, "fetched_at", "file_path", first_row_priority.alias("minus_row")
        )


def case_by_entity(
    entities: Sequence[SheetEntity], build_expr: Callable[[SheetEntity], Column]
) -> Column:
    """Select the expression for each row's `entity`, or null if it is not in `entities`."""
    return coalesce(*(when(col("entity") == e.folder, build_expr(e)) for e in entities))


def route_files(rows: DataFrame, entities: Sequence[SheetEntity]) -> DataFrame:
    """Resolve each file's `entity` from its path and its column `positions` from its header."""
    route = coalesce(*(when(in_folder(e.folder, e.suffix), e.folder) for e in entities))
    positions = case_by_entity(
        entities, lambda entity: header_positions("header", entity.headers)
    )
    routed = describe_files(rows).withColumn("entity", route)
    return routed.withColumn("positions", positions).drop("header")


def validate_files(rows: DataFrame, entities: Sequence[SheetEntity]) -> DataFrame:
    """Route each file to an entity and validate it for loading.

    `status` is 'Skip' if no entity matches, 'Fail' with a `reason` of 'header' or 'date', and
    'Success' otherwise. `keyed_rows` counts an accepted file's data rows with a non-blank key.
    """
    key = case_by_entity(entities, lambda entity: entity.cell(entity.keys[0]))
    bad_time = case_by_entity(entities, lambda entity: entity.has_bad_time(entity.cell))
    return _compute_file_outcomes(
        with_file_columns(rows, route_files(rows, entities)), key, bad_time
    )


def _compute_file_outcomes(rows: DataFrame, key: Column, bad_time: Column) -> DataFrame:
    has_key = is_data_row() & ~is_blank(key)
    files = rows.groupBy(*_LAYOUT_COLUMNS).agg(
        count_if(is_data_row()).alias("data_rows"),
        count_if(has_key).alias("keyed_rows"),
        bool_or(has_key & bad_time).alias("bad_time"),
    )
    reason = when(array_contains("positions", 0), "header").when(
        col("bad_time"), "date"
    )
    status = (
        when(isnull("entity"), "Skip")
        .when(reason.isNull(), "Success")
        .otherwise("Fail")
    )
    return files.select(
        *FILE_KEY,
        "entity",
        status.alias("status"),
        reason.alias("reason"),
        "data_rows",
        null_to_zero(when(status == "Success", col("keyed_rows"))).alias("keyed_rows"),
        "positions",
        "last_row_no",
    )


def record_outcomes(warehouse: Warehouse, name: str, outcomes: DataFrame) -> DataFrame:
    """Upsert validation results into `audit/<name>_files`, log failures, and return stored rows."""
    audit = warehouse.keyed(f"audit/{name}_files", _OUTCOME_MERGE_STRATEGY)
    check_no = lit(audit.current().number).alias("check_no")
    stored = audit.upsert_and_reread(
        _OUTCOME_MERGE_STRATEGY.stamp(outcomes, check_no), FILE_KEY
    )
    failed, example = (
        stored.where("status = 'Fail'").agg(count("*"), F.min("file_path")).first()
    )
    if failed:
        log.warning(
            "%d files rejected, such as %s; see audit_%s_files", failed, example, name
        )
    return stored.drop(*_OUTCOME_MERGE_STRATEGY.stamps)


def read_outcomes(warehouse: Warehouse, name: str) -> DataFrame:
    """Read each file's latest validation result, as stored by `record_outcomes` under `name`."""
    stored = warehouse.keyed(f"audit/{name}_files", _OUTCOME_MERGE_STRATEGY).read(
        _OUTCOME_SCHEMA
    )
    return stored.select(*schema_of(_OUTCOME_SCHEMA).names)


class Leads(SheetEntity):
    """Sales leads keyed by phone. Text is kept as entered; an unparseable date fails the file."""

    name = "leads"
    folder = "leads"
    keys = ("sdt",)
    times = {"ngay_input": parse_day_first_date}
    strict_time = "ngay_input"
    headers = {
        "STT (*)": "stt",
        "Ngày input (*)\n(dd/mm/yyyy)": "ngay_input",
        "CSKH (*)": "cskh",
        "Họ và tên KH (*)": "ho_va_ten_kh",
        "SĐT (*)": "sdt",
        "Năm sinh \n(nếu có)": "nam_sinh",
        "Nguồn lead từ (*)": "nguon_lead",
        "Nhóm dịch vụ quan tâm (*)": "nhom_dich_vu_quan_tam",
        "Tên dịch vụ quan tâm (*)": "ten_dich_vu_quan_tam",
        "Phân loại lead (*)": "lead_type",
        "Trạng thái \nkhách hàng (*)": "khach_hang_status",
        "Tình trạng tư vấn (*)": "tinh_trang_tu_van",
        "Note": "note",
    }


class SatisfactionAnswers(SheetEntity):
    """Customer ratings keyed by phone and response time. Null cells become empty strings."""

    name = "satisfaction_answers"
    folder = "survey"
    keys = ("sdt", "dau_thoi_gian")
    times = {"dau_thoi_gian": parse_serial_day}
    headers = {
        "No": "stt",
        "Dấu thời gian": "dau_thoi_gian",
        "Tên khách hàng": "ten_khach_hang",
        "SĐT Quý khách": "sdt",
        "Cơ sở vật chất": "co_so_vat_chat",
        "Chất lượng tư vấn": "chat_luong_tu_van",
        "Chất lượng dịch vụ": "chat_luong_dich_vu",
        "Sẵn sàng giới thiệu?": "san_sang_gioi_thieu",
        "Biết qua đâu?": "hieu_biet_qua",
        "Ý kiến": "y_kien",
        "Nhân sự": "nhan_su",
        "PiC": "pic",
        "Note": "note",
    }

    def cell_text(self, name: str, cell: Column) -> Column:
        return null_to_empty(cell)


def sync_sheets(run: Run) -> list[SyncReport]:
    """Load the lead sheets and the satisfaction sheets."""
    return sync_in_parallel(run, Leads(), SatisfactionAnswers())


def sheet_leads_sync(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load and return the curated leads, deduplicated by raw phone number."""
    return run_initial_load(spark, feed_dir, Leads())


def sheet_survey_sync(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load and return the curated survey responses, with serial dates parsed as timestamps."""
    return run_initial_load(spark, feed_dir, SatisfactionAnswers())
