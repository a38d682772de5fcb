"""Load tickets, deals, feedback and check-ins from JSON Lines files in the landing zone.

Each entity has its own folder, partitioned by date; see `sources.landing.read_dated_lines`. These
loads use the same rules and curated tables as the Parquet feed syncs.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from feedloom.files import Folder
from feedloom.functions.json_text import parse_record
from feedloom.functions.text import is_blank
from feedloom.operators.projection import union_with_tag, with_columns_evaluated_once
from feedloom.plans.attendance import Checkins
from feedloom.plans.crm import LINKED_ENTITIES
from feedloom.plans.sync import Entity, Run, SyncReport, store_rejected, sync
from feedloom.session import Workspace, run_concurrently
from feedloom.sinks.table import empty_frame
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import CHECKIN_LINES, CRM_ASSOCIATIONS, CRM_OBJECTS
from feedloom.sources.landing import line_location, read_dated_lines
from feedloom.windows import TimeWindow

FOLDERS: dict[str, type[Entity]] = {
    entity_cls.name: entity_cls for entity_cls in LINKED_ENTITIES
}
FOLDERS["checkin"] = Checkins


def _with_crm_lines(
    run: Run, workspace: Workspace, object_type: str, lines: DataFrame
) -> Run:
    """Quarantine invalid lines and return a run that reads the valid ones as its CRM feed."""
    schema = CRM_OBJECTS.only(
        "object_id", "created_at", "properties", "associations"
    ).ddl
    parse_error = when(is_blank("line_text"), "blank").otherwise("corrupt")
    reason = when(isnull("record"), parse_error).when(
        isnull("record.object_id"), "object_id"
    )
    parsed, _ = workspace.store(
        with_columns_evaluated_once(lines, record=parse_record("line_text", schema))
        .withColumn("reason", reason)
        .withColumn("line_text", when(isnotnull("reason"), col("line_text")))
    )
    store_rejected(
        run.warehouse, object_type, parsed.where("reason IS NOT NULL").drop("record")
    )
    valid_records = parsed.where("reason IS NULL").select(
        "seq", "fetched_at", lit(object_type).alias("object_type"), "record.*"
    )
    empty_associations = empty_frame(run.feeds.spark, CRM_ASSOCIATIONS.schema)
    return run.reading(CRM_OBJECTS, valid_records).reading(
        CRM_ASSOCIATIONS, empty_associations
    )


def _sync_folder(run: Run, folder: str) -> SyncReport:
    feeds, entity = run.feeds, FOLDERS[folder]()
    with Workspace(feeds.spark, "landed") as workspace:
        lines = read_dated_lines(
            feeds.spark, workspace, feeds.folder, folder, feeds.window
        )
        run = replace(run, feeds=feeds.during(TimeWindow()))
        if isinstance(entity, Checkins):
            return sync(run.reading(CHECKIN_LINES, lines), entity)
        return sync(_with_crm_lines(run, workspace, entity.name, lines), entity)


def sync_landed(run: Run) -> list[SyncReport]:
    """Load the date partitions under the run's feed folder that fall within its time window."""
    if not Folder(run.feeds.spark, run.feeds.folder).exists():
        raise FileNotFoundError(f"there are no landed folders at {run.feeds.folder}")
    return run_concurrently(
        run.feeds.spark, *(partial(_sync_folder, run, name) for name in FOLDERS)
    )


def read_landed_lineage(warehouse: Warehouse) -> DataFrame:
    """Return the key, main timestamps and latest valid source line of each `sync_landed` row."""
    rows_by_entity = {}
    for folder, entity_cls in FOLDERS.items():
        rows = entity_cls().read_with_version(
            warehouse, "fetched_at timestamp_ntz, seq bigint"
        )
        column_mapping = {
            "face_person_id": "id",
            entity_cls.insert_only[0]: "first_datetime",
        }
        rows_by_entity[folder] = rows.withColumnsRenamed(column_mapping)
    return union_with_tag("entity", rows_by_entity).select(
        "entity",
        "id",
        "face_id",
        "checkin_datetime",
        "contact_id",
        "first_datetime",
        "updated_datetime",
        *line_location(),
    )
