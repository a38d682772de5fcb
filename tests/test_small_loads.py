"""Test that a small load scans a similar row count at any table size. All data is synthetic."""

from pyspark.sql.functions import col, lit, md5

from feedloom.plans.shop import sync_shop
from feedloom.plans.sync import Run
from feedloom.plans.work_queue import track_detail_queue
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import SHOP_INVOICE_DETAILS, SHOP_INVOICES
from feedloom.streaming.totals import add_invoices

JOBS = {
    "shop sync": lambda feeds, warehouse: sync_shop(Run(feeds, warehouse)),
    "work queue": track_detail_queue,
    "live totals": lambda feeds, warehouse: add_invoices(
        warehouse, feeds.read(SHOP_INVOICES)
    ),
}


def rows_read_since(spark, first_stage_id):
    """Return the number of rows read from files since `first_stage_id`, and the next stage ID."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(
        spark.sparkContext._jvm.double, 0
    )
    stages = jvm_context.statusStore().stageList(None, False, False, no_quantiles, None)
    stages_desc = stages.iterator()
    row_count = 0
    next_stage_id = first_stage_id
    while (
        stages_desc.hasNext()
        and (stage := stages_desc.next()).stageId() >= first_stage_id
    ):
        row_count = row_count + stage.inputRecords()
        next_stage_id = max(next_stage_id, stage.stageId() + 1)
    return row_count, next_stage_id


def test_rows_read_do_not_scale_with_table_size(spark, feeds_of):
    def make_invoice_feeds(ids_df, day):
        invoices_df = ids_df.select(
            (col("id") + day * 10**6).alias("seq"),
            lit(f"2025-04-0{day}").cast("timestamp_ntz").alias("fetched_at"),
            md5(col("id").cast("string")).alias("invoice_id"),
        )
        feeds = feeds_of()
        for feed in (SHOP_INVOICES, SHOP_INVOICE_DETAILS):
            feeds = feeds.given(feed, invoices_df.to(feed.schema))
        return feeds

    _, next_stage_id = rows_read_since(spark, 0)
    for name, job in JOBS.items():
        rows_read = []
        for table_size in (20_000, 200_000):
            warehouse = Warehouse.scratch(spark)
            job(make_invoice_feeds(spark.range(table_size), day=1), warehouse)
            _, next_stage_id = rows_read_since(spark, next_stage_id)
            job(make_invoice_feeds(spark.range(-4, 5), day=2), warehouse)
            row_count, next_stage_id = rows_read_since(spark, next_stage_id)
            rows_read.append(row_count)
        assert 0 < rows_read[1] < min(2 * rows_read[0], 20_000), (name, rows_read)
