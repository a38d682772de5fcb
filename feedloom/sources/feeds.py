"""Landed feed definitions and their declared schemas.

A feed is the Parquet file or directory `<name>.parquet`. Most include `fetched_at`, the local time
of the run that fetched the record, and `seq`, the delivery sequence number. Runs overlap and
deliveries can be duplicated or late, so do not rely on file order.

Large feeds should be partitioned as `fetch_date=<date of fetched_at>`, so that a run limited to a
time window can prune the partitions for all other dates.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cache
from typing import Self
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, assert_true, col
from pyspark.sql.types import StructType

from feedloom.files import Folder, open_file
from feedloom.functions.columns import schema_of
from feedloom.operators.projection import (
    MissingColumnsError,
    select_available,
    select_required,
)
from feedloom.session import ship_library
from feedloom.windows import TimeWindow

DAY_FOLDER = "fetch_date"


@dataclass(frozen=True)
class Feed:
    """A feed's schema. If `required` is given, other columns may be missing and read as null."""

    name: str
    ddl: str
    required: tuple[str, ...] | None = None

    @property
    def schema(self) -> StructType:
        """The declared schema."""
        return schema_of(self.ddl)

    def only(self, *names: str) -> Self:
        """Return a copy of the feed with only the given columns.

        Spark does not prune columns across `foreachBatch`, so streams must select them explicitly.
        """
        ddl = ", ".join(
            f"{name} {self.schema[name].dataType.simpleString()}" for name in names
        )
        return replace(self, ddl=ddl)

    def check(self, df: DataFrame) -> None:
        """Raise `MissingColumnsError` if `df` is missing a required column."""
        select_required(df, self.required or self.schema.names, self.name)

    def complaint(self, spark: SparkSession) -> Column:
        """Return an error message column listing required columns missing from the row's file.

        Use it on a file scan of the feed. The message is null if no columns are missing. Without
        this check, Spark would read missing columns as null and a load would overwrite stored
        values. Only each file's Parquet footer is read.
        """
        name = self.name
        required = self.required or self.schema.names

        @arrow_udf("string")
        def get_schema_errors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            @cache
            def check_file(uri: str) -> str | None:
                with open_file(unquote(uri)) as file:
                    file_columns = pq.read_schema(file).names
                missing = ", ".join(
                    column for column in required if column not in file_columns
                )
                return (
                    f"{name} lacks the columns {missing} in {unquote(uri)}"
                    if missing
                    else None
                )

            for uris in map(pa.Array.dictionary_encode, batches):
                file_errors = pa.array(
                    map(check_file, uris.dictionary.to_pylist()), pa.string()
                )
                yield file_errors.take(uris.indices)

        ship_library(spark)
        return get_schema_errors(col("_metadata.file_path"))


SHOP_INVOICES = Feed(
    "shop_invoices",
    """seq bigint, fetched_at timestamp_ntz, invoice_id string, invoice_number string,
    invoice_type int, invoice_date string, invoice_time string, branch_id string,
    branch_name string, total_amount double, cost_amount double, tax_amount double,
    total_item_amount double, vat_amount double, discount_amount double, cash_amount double,
    card_amount double, voucher_amount double, debit_amount double, actual_amount double,
    points double, cashier string, sale_staff string, payment_status int, is_cod boolean,
    addition_bill_type int, sale_channel_name string, has_connected_shipping_partner boolean,
    partner_status int, return_exchange_ref_no string""",
)
SHOP_INVOICE_DETAILS = Feed(
    "shop_invoice_details",
    """seq bigint, fetched_at timestamp_ntz, invoice_id string, customer_id string,
    invoice_details array<struct<
        invoice_detail_type int, item_name string, quantity double, unit_name string,
        unit_price double, amount double, total_amount double, discount_amount double,
        sort_order int, sku string, encode_inventory_item_name string>>""",
)
SHOP_INVENTORY = Feed(
    "shop_inventory",
    """seq bigint, fetched_at timestamp_ntz, item_id string, item_code string, item_name string,
    item_type int, item_category_id string, item_category_name string, barcode string,
    cost_price double, selling_price double, color string, item_size string, description string,
    is_item boolean, inactive boolean, unit_id string, unit_name string, avg_unit_price double,
    branch_id string, picture string, list_picture_url array<string>, modified_date string,
    inventories array<struct<
        product_id string, product_code string, product_name string, branch_id string,
        branch_name string, selling_price double, on_hand double, ordered double,
        pre_ordered double>>""",
)
API_PAGES = Feed(
    "api_pages",
    """seq bigint, fetched_at timestamp_ntz, entity string, company string, run_id string,
    page_no int, body string""",
)
CHECKIN_LINES = Feed(
    "checkin_lines",
    "seq bigint, fetched_at timestamp_ntz, file_path string, line_text string",
)
CRM_OBJECTS = Feed(
    "crm_objects",
    """seq bigint, fetched_at timestamp_ntz, object_type string, object_id string,
    created_at string, properties map<string, string>,
    associations struct<contacts struct<results array<struct<id string, label string>>>>""",
)
CRM_ASSOCIATIONS = Feed(
    "crm_associations",
    """seq bigint, fetched_at timestamp_ntz, object_type string, from_id string,
    targets array<struct<to_object_id bigint, association_types array<struct<type_id int>>>>""",
)
CHAT_PAGES = Feed(
    "chat_pages",
    """page_id string, page_name string, platform string, page_url string,
    active_users array<struct<id string, name string, fb_id string>>,
    disabled_users array<struct<id string, name string, fb_id string>>,
    exclude_ids array<string>""",
    required=("page_id",),
)
CHAT_CONVERSATIONS = Feed(
    "chat_conversations",
    """seq bigint, fetched_at timestamp_ntz, conversation_id string, page_id string,
    conversation_type string, tags array<struct<id int, text string>>, seen boolean,
    sender struct<id string, name string, email string>, inserted_at string, updated_at string,
    message_count int, last_sent_by struct<id string, admin_id string, admin_name string>,
    recent_phone_numbers array<struct<phone_number string, verified boolean>>,
    page_customer struct<
        id string, name string, customer_id string, psid string, global_id string, gender string>,
    ad_ids array<string>""",
    required=("seq", "fetched_at", "conversation_id", "page_id"),
)
CHAT_MESSAGES = Feed(
    "chat_messages",
    """seq bigint, fetched_at timestamp_ntz, message_id string, conversation_id string,
    page_id string, seen boolean, sender map<string, string>, inserted_at string,
    attachments array<string>, original_message string""",
    required=("seq", "fetched_at", "message_id", "conversation_id", "page_id"),
)
CHAT_CUSTOMERS = Feed(
    "chat_customers",
    """seq bigint, fetched_at timestamp_ntz, page_customer_id string, page_id string,
    customer_name string, gender string, lives_in string, birthday string,
    phone_numbers array<string>, inserted_at string, updated_at string, customer_id string""",
    required=("seq", "fetched_at", "page_customer_id", "page_id"),
)
SHEET_ROWS = Feed(
    "sheet_rows",
    "file_path string, fetched_at timestamp_ntz, row_no int, cells array<string>",
)

UPLOAD_FILES = Feed(
    "upload_files",
    "seq bigint, fetched_at timestamp_ntz, file_path string, content binary",
)
WALKIN_FORMS = Feed(
    "walkin_forms",
    """seq bigint, fetched_at timestamp_ntz, form_id string, full_name string, birthday string,
    place string, phone string""",
)

ALL_FEEDS = (
    SHOP_INVOICES,
    SHOP_INVOICE_DETAILS,
    SHOP_INVENTORY,
    API_PAGES,
    CHECKIN_LINES,
    CRM_OBJECTS,
    CRM_ASSOCIATIONS,
    CHAT_PAGES,
    CHAT_CONVERSATIONS,
    CHAT_MESSAGES,
    CHAT_CUSTOMERS,
    SHEET_ROWS,
    UPLOAD_FILES,
    WALKIN_FORMS,
)


@dataclass(frozen=True)
class Feeds:
    """Reader for the feeds in a directory, filtered to deliveries fetched within `window`.

    Each feed's files are listed once, so all steps of a job see the same snapshot.
    """

    spark: SparkSession
    folder: str
    window: TimeWindow = TimeWindow()
    _opened: dict[Feed, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )
    # For each multi-file feed, the windows whose file schemas have been validated.
    _checked: dict[Feed, set[TimeWindow]] = field(
        default_factory=dict, repr=False, compare=False
    )

    def during(self, window: TimeWindow) -> Self:
        """Return a copy that uses a different time window."""
        return replace(self, window=window)

    def given(self, feed: Feed, df: DataFrame) -> Self:
        """Return a copy that reads `feed` from `df` (e.g. workbook rows) instead of its files."""
        feed.check(df)
        checked = {
            other: windows
            for other, windows in [*self._checked.items()]
            if other != feed
        }
        return replace(
            self, _opened={**self._opened, feed: df.to(feed.schema)}, _checked=checked
        )

    def path(self, feed: Feed) -> str:
        """Return the feed's landing path."""
        return f"{self.folder}/{feed.name}.parquet"

    def read(self, feed: Feed) -> DataFrame:
        """Read a feed snapshot. Raises `MissingColumnsError` if a file lacks a required column."""
        if feed not in self._opened:
            path = self.path(feed)
            if not Folder(self.spark, path).exists():
                raise FileNotFoundError(f"there is no feed at {path}")
            if Folder(self.spark, path).is_file():
                feed.check(self.spark.read.parquet(path))
            else:
                self._checked.setdefault(feed, set())
            self._opened[feed] = self.spark.read.schema(feed.ddl).parquet(path)
        if feed in self._checked and self.window not in self._checked[feed]:
            files_df = self._on_days(
                self.spark.read.load(self.path(feed), "binaryFile")
            )
            if schema_error := files_df.select(
                F.min(feed.complaint(self.spark))
            ).first()[0]:
                raise MissingColumnsError(schema_error)
            self._checked[feed].add(self.window)
        df = self._on_days(self._opened[feed])
        return self._in_window(select_available(df, feed.schema.names))

    def stream(self, feed: Feed, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Read the feed's directory as a file stream.

        Unless the feed allows missing columns, a file that lacks any fails its micro-batch before
        the batch is written.
        """
        reader = self.spark.readStream.schema(feed.ddl)
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        df = self._in_window(reader.parquet(self.path(feed), recursiveFileLookup=True))
        if feed.required:
            return df
        schema_error = feed.complaint(self.spark)
        return df.where(assert_true(schema_error.isNull(), schema_error).isNull())

    def _on_days(self, df: DataFrame) -> DataFrame:
        return (
            df.where(self.window.touches(DAY_FOLDER))
            if DAY_FOLDER in df.columns
            else df
        )

    def _in_window(self, df: DataFrame) -> DataFrame:
        if self.window == TimeWindow() or "fetched_at" not in df.columns:
            return df
        return df.where(self.window.contains("fetched_at"))
