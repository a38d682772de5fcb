"""Streaming upserts into the curated tables.

These jobs use the same tables and merge rules as the batch syncs. Rows are merged by record
version, so batches may arrive out of order, late data is always accepted, and replaying a batch
after a restart is idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, concat_ws
from pyspark.sql.streaming import StreamingQuery

from feedloom.operators.projection import union_with_tag
from feedloom.plans.shop import InventoryItems, Invoices
from feedloom.plans.spa import EXPORTS, validate_drop_folder
from feedloom.plans.sync import Entity
from feedloom.session import materialize, run_concurrently
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import SHEET_ROWS, SHOP_INVENTORY, SHOP_INVOICES, Feed
from feedloom.sources.uploads import list_uploads
from feedloom.sources.workbooks import read_workbooks
from feedloom.streaming.runner import Streams


def _upsert(streams: Streams, entity: Entity, feed: Feed, batch: DataFrame) -> None:
    rows = entity.stamped_rows(streams.feeds.given(feed, batch))
    entity.table(streams.warehouse).upsert_distinct(rows)


def start_invoices(streams: Streams) -> StreamingQuery:
    """Upsert incoming invoice headers into the curated invoices table."""
    upsert_batch = partial(_upsert, streams, Invoices(), SHOP_INVOICES)
    return streams.start("invoices", streams.source(SHOP_INVOICES), upsert_batch)


def start_inventory(streams: Streams) -> StreamingQuery:
    """Upsert incoming product versions into the curated table of price and stock per branch."""
    upsert_batch = partial(_upsert, streams, InventoryItems(), SHOP_INVENTORY)
    return streams.start("inventory", streams.source(SHOP_INVENTORY), upsert_batch)


def _load_exports(streams: Streams, batch: DataFrame) -> None:
    files = validate_drop_folder(streams.warehouse, batch)
    accepted_entities = (
        files.where("status = 'Success'").agg(collect_set("entity")).first()[0]
    )
    exports = [
        export(files) for export in EXPORTS if export.folder in accepted_entities
    ]
    load_tasks = (
        partial(_upsert, streams, export, SHEET_ROWS, batch) for export in exports
    )
    run_concurrently(batch.sparkSession, *load_tasks)


def start_drop_folder(streams: Streams) -> StreamingQuery:
    """Route incoming exports into the six curated spa tables. Each file must arrive whole.

    A rejected file is recorded in the audit table and does not stop the stream.
    """
    return streams.start(
        "drop_folder", streams.source(SHEET_ROWS), partial(_load_exports, streams)
    )


def start_workbooks(streams: Streams) -> StreamingQuery:
    """Load exports like `start_drop_folder`, from raw .xlsx files uploaded to the feed folder."""
    uploads = list_uploads(
        streams.feeds.spark, streams.feeds.folder, "*.xlsx", streaming=True
    )

    def decode_and_load(batch: DataFrame) -> None:
        _load_exports(streams, materialize(read_workbooks(batch)))

    return streams.start("workbooks", uploads, decode_and_load)


def read_export_lineage(warehouse: Warehouse) -> DataFrame:
    """Return the source file and row number of every row in the six curated spa tables."""
    lineage_by_entity = {}
    for export in EXPORTS:
        record_key, *line_key = export.keys
        rows = export().read_with_version(warehouse, "file_path string, minus_row int")
        lineage_by_entity[export.folder] = rows.select(
            col(record_key).alias("record_key"),
            concat_ws("", *line_key).alias("line_key"),
            "file_path",
            "ingested_at",
            (-col("minus_row")).alias("row_no"),
        )
    return union_with_tag("entity", lineage_by_entity)
