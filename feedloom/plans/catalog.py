"""Registry of all synced entities and orchestration of the daily sync."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedloom.plans import accounting, attendance, chat, crm, sheets, shop, spa
from feedloom.plans.sync import Run, SyncReport
from feedloom.session import run_concurrently

ENTITIES = (
    shop.Invoices,
    shop.InvoiceDetails,
    shop.InventoryItems,
    accounting.SupplyGoods,
    accounting.Stocks,
    attendance.Checkins,
    attendance.Employees,
    crm.Contacts,
    crm.Tickets,
    crm.Deals,
    crm.Feedback,
    chat.Conversations,
    chat.Messages,
    chat.Users,
    chat.Customers,
    sheets.Leads,
    sheets.SatisfactionAnswers,
    *spa.EXPORTS,
)

DAILY_JOBS = (
    accounting.sync_accounting,
    attendance.sync_attendance,
    crm.sync_crm,
    sheets.sync_sheets,
)


def sync_daily(run: Run) -> list[SyncReport]:
    """Run the accounting, attendance, CRM and sheet jobs concurrently."""
    results = run_concurrently(
        run.feeds.spark, *(partial(job, run) for job in DAILY_JOBS)
    )
    return [report for reports in results for report in reports]


def daily_sync_run(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run `sync_daily` as an initial load and return extracted and curated row counts per table."""
    reports = sync_daily(Run.fresh(spark, feed_dir))
    return spark.createDataFrame(
        [(report.entity, report.extracted_rows, report.inserted) for report in reports],
        "entity string, extracted_rows bigint, curated_rows bigint",
    )
