"""Audit of rejected lines, pages and files, read from each load's audit table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit, to_date

from feedloom.operators.dedupe import latest_per_key
from feedloom.operators.projection import union_by_name, union_with_tag
from feedloom.plans.accounting import Stocks, SupplyGoods, sync_accounting
from feedloom.plans.attendance import Checkins, Employees, sync_attendance
from feedloom.plans.crm import LINKED_ENTITIES
from feedloom.plans.sheets import Leads, SatisfactionAnswers, read_outcomes, sync_sheets
from feedloom.plans.spa import EXPORTS, load_drop_folder
from feedloom.plans.sync import Run, read_rejected
from feedloom.session import run_concurrently
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import API_PAGES, CHECKIN_LINES, CRM_OBJECTS, SHEET_ROWS
from feedloom.sources.sheets import FILE_KEY

_REJECTED_LINE_SCHEMA = "seq bigint, fetched_at timestamp_ntz, file_path string, reason string, line_text string"
_REJECTED_PAGE_SCHEMA = """seq bigint, fetched_at timestamp_ntz, entity string, company string, run_id string,
    page_no int, fault string"""

_CRM_LINE_SOURCES = [entity.name for entity in LINKED_ENTITIES]
_PAGE_SOURCES = [SupplyGoods.name, Stocks.name, Employees.name]
_FILE_SOURCES = [
    "drop_folder",
    *(entity.name for entity in (Leads, SatisfactionAnswers, *EXPORTS)),
]

AUDIT_TABLES: dict[str, Callable[[Warehouse], DataFrame]] = {
    **{
        f"audit_{name}_rejected": partial(read_rejected, name=name, schema=schema)
        for names, schema in (
            ([Checkins.name, *_CRM_LINE_SOURCES], _REJECTED_LINE_SCHEMA),
            (_PAGE_SOURCES, _REJECTED_PAGE_SCHEMA),
        )
        for name in names
    },
    **{
        f"audit_{name}_files": partial(read_outcomes, name=name)
        for name in _FILE_SOURCES
    },
}


def all_rejects(warehouse: Warehouse) -> DataFrame:
    """Return each stored reject's `feed`, `entity`, `reason`, `fetched_at` and `source`."""

    def read_rejected_lines(name: str, entity: str) -> DataFrame:
        source = concat_ws("#", "file_path", "seq").alias("source")
        rejected_df = read_rejected(warehouse, name, _REJECTED_LINE_SCHEMA)
        return rejected_df.select(
            lit(entity).alias("entity"), "reason", "fetched_at", source
        )

    pages_df = union_by_name(
        read_rejected(warehouse, name, _REJECTED_PAGE_SCHEMA) for name in _PAGE_SOURCES
    ).selectExpr(
        "entity",
        "if(fault = 'failed', 'failed', 'corrupt') AS reason",
        "fetched_at",
        "concat_ws('#', run_id, seq) AS source",
    )
    # Deduplicate files that were validated by both the drop folder load and their own load.
    failures_df = union_by_name(
        read_outcomes(warehouse, name) for name in _FILE_SOURCES
    ).where("status = 'Fail'")
    files_df = latest_per_key(failures_df, FILE_KEY, ["reason"])
    rejects_by_feed = {
        CHECKIN_LINES.name: read_rejected_lines(Checkins.name, "checkin"),
        CRM_OBJECTS.name: union_by_name(
            read_rejected_lines(name, name) for name in _CRM_LINE_SOURCES
        ),
        API_PAGES.name: pages_df,
        SHEET_ROWS.name: files_df.selectExpr(
            "entity", "reason", "fetched_at", "file_path AS source"
        ),
    }
    return union_with_tag("feed", rejects_by_feed)


def count_rejects_per_day(warehouse: Warehouse) -> DataFrame:
    """Count rejects per feed, entity, reason and day, with the earliest and latest fetch times."""
    return (
        all_rejects(warehouse)
        .groupBy("feed", "entity", "reason", to_date("fetched_at").alias("day"))
        .agg(
            count("*").alias("rejects"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
    )


def load_rejects_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run every load that can reject input and return daily counts of the stored rejects."""
    run = Run.fresh(spark, feed_dir)
    jobs = (sync_attendance, sync_accounting, sync_sheets, load_drop_folder)
    run_concurrently(spark, *(partial(job, run) for job in jobs))
    return count_rejects_per_day(run.warehouse)
