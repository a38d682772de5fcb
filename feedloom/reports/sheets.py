"""Profiling and data quality reports for uploaded sheets and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    count_distinct,
    explode,
    get,
    lit,
    struct,
)

from feedloom.functions.text import empty_to_null, is_blank, slug
from feedloom.operators.joins import with_group_aggregates
from feedloom.operators.projection import normalize_column_names
from feedloom.plans.sheets import (
    Leads,
    SatisfactionAnswers,
    case_by_entity,
    route_files,
)
from feedloom.plans.spa import EXPORTS, SpaCustomers
from feedloom.sources import sheets
from feedloom.sources.feeds import SHEET_ROWS, Feeds
from feedloom.sources.sheets import FILE_KEY

# Maps the headers a customer export may contain to column names.
CUSTOMER_HEADERS = {
    "Mã khách hàng": "ma_khach_hang",
    "Tên khách hàng": "ho_ten",
    "Số điện thoại": "so_dien_thoai",
    "Chi nhánh": "chi_nhanh",
    "Nghề nghiệp": "nghe_nghiep",
    "Quận/Huyện": "quan_huyen",
}


def sheet_rectangle(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Pad or truncate ragged rows to their file's header width, regardless of layout."""
    return sheets.normalize_row_width(Feeds(spark, feed_dir).read(SHEET_ROWS))


def sheet_folder_table(
    spark: SparkSession, feed_dir: str, folder: str = "customer"
) -> DataFrame:
    """Combine a folder's files into one table.

    Headers declared by the folder's load plan become normalized columns; the rest go in a map.
    """
    rows = Feeds(spark, feed_dir).read(SHEET_ROWS).where(sheets.in_folder(folder))
    plans = [
        plan for plan in (*EXPORTS, Leads, SatisfactionAnswers) if plan.folder == folder
    ]
    return normalize_column_names(
        sheets.sheets_to_table(rows, [h for plan in plans for h in plan.headers])
    )


def header_drift(spark: SparkSession, feed_dir: str) -> DataFrame:
    """List headers and their normalized names per folder to show added, dropped or moved columns."""
    headers = (
        Feeds(spark, feed_dir)
        .read(SHEET_ROWS)
        .where(col("row_no") == sheets.HEADER_ROW)
        .withColumn("folder", sheets.top_level_folder("file_path"))
    )
    header_stats = (
        headers.withColumn("header", explode(array_distinct("cells")))
        .where(~is_blank("header"))
        .groupBy("folder", "header")
        .agg(
            count("*").alias("files"),
            count_distinct(array_position("cells", col("header"))).alias("positions"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )
    return header_stats.join(headers.groupBy("folder").count(), "folder").select(
        "folder",
        "header",
        slug("header").alias("column_name"),
        "files",
        (col("count") - col("files")).alias("files_without"),
        "positions",
        "first_seen_at",
        "last_seen_at",
    )


def export_stack_by_name(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Union all customer exports by column name, listing the columns missing from each file."""
    rows = (
        Feeds(spark, feed_dir)
        .read(SHEET_ROWS)
        .where(sheets.in_folder(SpaCustomers.folder))
    )
    column_names = list(CUSTOMER_HEADERS.values())
    missing_columns = F.filter(lit(column_names), lambda _, i: get("positions", i) == 0)
    return (
        sheets.select_by_header(rows, CUSTOMER_HEADERS)
        .where(sheets.has_content("cells"))
        .select(
            *FILE_KEY,
            "row_no",
            *(empty_to_null(name).alias(name) for name in column_names),
            missing_columns.alias("missing_columns"),
        )
    )


def merge_duplicate_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report duplicate keys within an export file, which cause `merge_file_strictly` to reject it.

    `conflicting` is true if the duplicate rows differ. `seen_before` is true if an earlier file in
    the folder contains the key, so the duplicates would match an existing row. Orders are excluded
    because order codes repeat by design.
    """
    exports = [export() for export in EXPORTS if len(export.keys) == 1]
    rows = Feeds(spark, feed_dir).read(SHEET_ROWS)
    files = route_files(rows, exports).where("entity IS NOT NULL")
    key_stats = (
        sheets.data_rows_with_file_columns(rows, files)
        .withColumn(
            "key_value",
            case_by_entity(exports, lambda export: export.cell(export.keys[0])),
        )
        .where(~is_blank("key_value"))
        .groupBy("entity", *FILE_KEY, "key_value")
        .agg(
            count("*").alias("copies"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
            (F.min("cells") != F.max("cells")).alias("conflicting"),
        )
    )
    file_order = struct("fetched_at", "file_path")
    with_earliest = with_group_aggregates(
        key_stats, ["entity", "key_value"], FILE_KEY, earliest=(F.min, file_order)
    )
    return (
        with_earliest.where("copies > 1")
        .withColumn("seen_before", col("earliest") < file_order)
        .drop("entity", "earliest")
    )
