"""Load the spa exports that staff upload to a drop folder, with one sub-folder per export type.

Each `headers` dict maps the headers written by the spa software to column names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from feedloom.functions.text import empty_to_null
from feedloom.functions.times import parse_day_first_time
from feedloom.plans.sheets import SheetEntity, validate_files, record_outcomes
from feedloom.plans.sync import Run, SyncReport, run_initial_load, sync_in_parallel
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import SHEET_ROWS

# Sentinel ma_dv_sp for an order's totals row, where the export leaves that column empty.
TOTAL_LINE = "total"


class Export(SheetEntity):
    """Base class for uploaded Excel exports. Empty cells become null."""

    suffix = ".xlsx"

    def cell_text(self, name: str, cell: Column) -> Column:
        return empty_to_null(cell)


class SpaCustomers(Export):
    """Customers. All fields are loaded as strings to preserve leading zeros in phone numbers."""

    name = "spa_customers"
    folder = "customer"
    keys = ("ma_khach_hang",)
    headers = {
        "Mã khách hàng": "ma_khach_hang",
        "Tên khách hàng": "ho_ten",
        "Số điện thoại": "so_dien_thoai",
        "Ngày sinh": "ngay_sinh",
        "Giới tính": "gioi_tinh",
        "Nhóm khách hàng": "nhom_kh",
        "Nguồn khách hàng": "nguon_kh",
        "Ngày tham gia": "ngay_tham_gia",
    }


class SpaOrders(Export):
    """Orders, with one row per service or product plus one totals row per order."""

    name = "spa_orders"
    folder = "order"
    keys = ("ma_don_hang", "ma_dv_sp")
    times = {"ngay_gio": parse_day_first_time}
    strict_time = "ngay_gio"
    headers = {
        "Mã đơn hàng": "ma_don_hang",
        "Ngày giờ": "ngay_gio",
        "Mã khách hàng": "ma_khach_hang",
        "Khách hàng": "khach_hang",
        "Email": "email",
        "Điện thoại": "dien_thoai",
        "Địa chỉ": "dia_chi",
        "Nguồn KH": "nguon_kh",
        "Mã DV/SP 2": "ma_dv_sp_2",
        "Mã DV/SP": "ma_dv_sp",
        "Tên sản phẩm": "ten_san_pham",
        "Nhóm DV/SP": "nhom_dv_sp",
        "SL": "sl",
        "Số buổi LT": "so_buoi_lt",
        "Giá DV/SP": "gia_dv_sp",
        "Chiết khấu DV/SP": "chiet_khau_dv_sp",
        "Thành tiền DV/SP": "thanh_tien_dv_sp",
        "Giá ĐH/TLT": "gia_dh_tlt",
        "Chiết khấu ĐH/TLT": "chiet_khau_dh_tlt",
        "VAT": "vat",
        "Thành tiền ĐH/TLT": "thanh_tien_dh_tlt",
    }
    numbers = (
        "sl",
        "so_buoi_lt",
        "gia_dv_sp",
        "chiet_khau_dv_sp",
        "thanh_tien_dv_sp",
        "gia_dh_tlt",
        "chiet_khau_dh_tlt",
        "vat",
        "thanh_tien_dh_tlt",
    )

    def cell_text(self, name: str, cell: Column) -> Column:
        text = super().cell_text(name, cell)
        return coalesce(text, lit(TOTAL_LINE)) if name == "ma_dv_sp" else text


class SpaLevels(Export):
    """Customer membership levels."""

    name = "spa_levels"
    folder = "level"
    keys = ("ma_khach_hang",)
    numbers = ("so_tien_chi_tieu",)
    headers = {
        "Họ tên": "ho_ten",
        "Số điện thoại": "so_dien_thoai",
        "Email": "email",
        "Mã khách hàng": "ma_khach_hang",
        "Hạng": "hang",
        "Số tiền chi tiêu": "so_tien_chi_tieu",
        "Chi nhánh": "chi_nhanh",
    }


class SpaServices(Export):
    """The service catalog."""

    name = "spa_services"
    folder = "service"
    keys = ("ma_dich_vu",)
    headers = {
        "Mã dịch vụ": "ma_dich_vu",
        "Tên dịch vụ": "ten_dich_vu",
        "Nhóm dịch vụ": "nhom_dich_vu",
    }


class SpaProducts(Export):
    """The product catalog."""

    name = "spa_products"
    folder = "product"
    keys = ("ma_san_pham",)
    headers = {
        "Mã SP": "ma_san_pham",
        "Tên sản phẩm": "ten_san_pham",
        "Nhóm sản phẩm": "nhom_san_pham",
    }


class SpaPayments(Export):
    """Order payments."""

    name = "spa_revenue"
    folder = "revenue"
    keys = ("ma_thanh_toan",)
    numbers = ("so_tien_thanh_toan",)
    times = {"ngay_gio": parse_day_first_time}
    strict_time = "ngay_gio"
    headers = {
        "Mã thanh toán": "ma_thanh_toan",
        "Mã đơn hàng": "ma_don_hang",
        "Họ tên": "ho_ten",
        "Số điện thoại": "so_dien_thoai",
        "Mã khách hàng": "ma_khach_hang",
        "Ngày giờ": "ngay_gio",
        "Số tiền thanh toán": "so_tien_thanh_toan",
    }


EXPORTS = (SpaCustomers, SpaOrders, SpaLevels, SpaServices, SpaProducts, SpaPayments)


def get_order_totals(orders: DataFrame) -> DataFrame:
    """Return the totals row of each curated order."""
    return orders.where(col("ma_dv_sp") == TOTAL_LINE)


def validate_drop_folder(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Route and validate all files in one pass and record each outcome; see `validate_files`."""
    outcomes = validate_files(rows, [export() for export in EXPORTS])
    return record_outcomes(warehouse, "drop_folder", outcomes)


def load_drop_folder(
    run: Run, file_path: str | None = None
) -> tuple[DataFrame, list[SyncReport]]:
    """Load the entire drop folder, or a single file from it, into the six curated tables.

    Returns the validation outcome for each file and the sync report for each table.
    """
    rows = run.feeds.read(SHEET_ROWS)
    if file_path is not None:
        rows = rows.where(col("file_path") == file_path)
    files = validate_drop_folder(run.warehouse, rows)
    reports = sync_in_parallel(
        run.reading(SHEET_ROWS, rows), *(export(files) for export in EXPORTS)
    )
    return files.drop("positions", "last_row_no"), reports


def spa_customers_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load all uploaded customer exports and return the curated spa customers."""
    return run_initial_load(spark, feed_dir, SpaCustomers())


def spa_orders_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load all uploaded order exports and return the curated spa order lines and totals."""
    return run_initial_load(spark, feed_dir, SpaOrders())


def spa_levels_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load all uploaded level exports and return the curated membership levels."""
    return run_initial_load(spark, feed_dir, SpaLevels())


def spa_services_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load all uploaded service exports and return the curated spa services."""
    return run_initial_load(spark, feed_dir, SpaServices())


def spa_products_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load all uploaded product exports and return the curated spa products."""
    return run_initial_load(spark, feed_dir, SpaProducts())


def spa_revenue_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load all uploaded payment exports and return the curated spa payments."""
    return run_initial_load(spark, feed_dir, SpaPayments())


def spa_drop_folder_run(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the entire drop folder and return each file's outcome: loaded, failed or skipped."""
    outcomes, _ = load_drop_folder(Run.fresh(spark, feed_dir))
    return outcomes
