"""The shared sync pipeline: extract, transform into staging, load into the curated table.

Each stage ends with a single atomic write, and loads resolve conflicts by row version. Runs can
therefore be interrupted, retried, or read overlapping input and still produce the same curated
table. Only insert-only columns depend on load order.
"""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from feedloom.functions.columns import ColumnOrName, schema_of
from feedloom.operators.dedupe import DELIVERY_ORDER
from feedloom.operators.folds import VERSION, KeepLatest
from feedloom.session import Workspace, observe_row_count, run_concurrently
from feedloom.sinks.keyed import KeyedTable
from feedloom.sinks.staging import ReplacedStaging, Staging
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import Feed, Feeds
from feedloom.windows import local_now

log = logging.getLogger(__name__)

_REJECTED_MERGE_STRATEGY = KeepLatest(["seq", "fetched_at"])


@dataclass(frozen=True)
class Stages:
    """Flags that enable each stage of a sync. Later stages read the output of earlier ones."""

    extract: bool = True
    transform: bool = True
    load: bool = True


@dataclass(frozen=True)
class Run:
    """The context of one job execution: source feeds, target warehouse and per-entity stage flags.

    `resume` skips the stages completed by an earlier attempt with the same `run_id`.
    `compare` makes a load look up the existing rows for its keys, to count and skip unchanged
    rows. Without it, the lookup only happens when the load is large relative to its table.
    `keep_staging` keeps loaded rows in staging until they are replaced or expire.
    """

    feeds: Feeds
    warehouse: Warehouse
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=local_now)
    stages: Mapping[str, Stages] = field(default_factory=dict)
    resume: bool = False
    compare: bool = False
    keep_staging: bool = False

    @classmethod
    def fresh(cls, spark: SparkSession, feed_dir: str) -> Self:
        """Create a run that loads all of `feed_dir` into a new warehouse in the shared folder."""
        return cls(Feeds(spark, feed_dir), Warehouse.scratch(spark))

    def stages_of(self, name: str) -> Stages:
        """Return the stage flags for an entity."""
        return self.stages.get(name, Stages())

    def reading(self, feed: Feed, df: DataFrame) -> Self:
        """Return a copy of this run that reads `df` instead of the feed's files."""
        return replace(self, feeds=self.feeds.given(feed, df))


@dataclass
class SyncReport:
    """Row counts for one sync.

    `inserted`, `updated` and `unchanged` break down the rows loaded from staging. They are None
    if the rows were upserted into an existing table without comparison; see `Run`.
    """

    entity: str
    extracted_rows: int = 0
    staged_rows: int = 0
    inserted: int | None = 0
    updated: int | None = 0
    unchanged: int | None = 0


class Entity(ABC):
    """Base class that defines a curated table and how it is built from the feeds."""

    name: str
    columns: str
    keys: Sequence[str]
    insert_only: Sequence[str] = ()
    staging: type[Staging] = ReplacedStaging
    # Whether other jobs run point lookups against the curated table.
    searched = False

    @abstractmethod
    def extract(self, feeds: Feeds) -> DataFrame:
        """Return the raw feed rows for this entity."""

    def parse(self, extracted: DataFrame) -> DataFrame:
        """Apply any expensive decoding. A sync runs this once and materializes the result."""
        return extracted

    @abstractmethod
    def transform(self, parsed: DataFrame, feeds: Feeds) -> DataFrame:
        """Return one versioned row per key, with at least `columns`. Must not write anything."""

    def rejected(self, parsed: DataFrame) -> DataFrame | None:
        """Return the records that cannot be loaded, or None if this entity never rejects any."""
        return None

    def prepare(self, run: Run, parsed: DataFrame) -> DataFrame:
        """Run the transform stage. Unlike `transform`, this may also write to the warehouse."""
        self.set_aside(run, parsed)
        return self.transform(parsed, run.feeds)

    def set_aside(self, run: Run, parsed: DataFrame) -> None:
        """Quarantine rejected records in the audit table that `read_rejected` reads."""
        rejected = self.rejected(parsed)
        if rejected is not None:
            store_rejected(run.warehouse, self.name, rejected)

    @property
    def schema(self) -> StructType:
        """The schema of the curated table."""
        return schema_of(self.columns)

    @property
    def fold(self) -> KeepLatest:
        """The merge strategy for rows with the same key."""
        return KeepLatest(self.keys, self.insert_only)

    def newest(self, df: DataFrame, *order_by: ColumnOrName) -> DataFrame:
        """Return the latest row per key according to `order_by` (delivery order by default)."""
        return self.fold.combine(self.fold.stamp(df, *(order_by or DELIVERY_ORDER)))

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Select the curated and merge metadata columns from transformed rows."""
        return df.select(*self.schema.names, *self.fold.stamps)

    def staging_of(self, run: Run) -> Staging:
        """Return this entity's staging area for `run`."""
        return self.staging(
            run.warehouse, self.name, self.fold, run.run_id, run.started_at
        )

    def table(self, warehouse: Warehouse) -> KeyedTable:
        """Return the curated table, including its merge metadata columns."""
        open_table = warehouse.searched if self.searched else warehouse.keyed
        return open_table(f"curated/{self.name}", self.fold)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the curated rows. The result is empty if nothing has been loaded yet."""
        return self.table(warehouse).read(self.columns).select(*self.schema.names)

    def read_for_sql(self, warehouse: Warehouse) -> DataFrame:
        """Read the curated rows as exposed to ad hoc SQL queries."""
        return self.read(warehouse)

    def read_with_version(self, warehouse: Warehouse, version_ddl: str) -> DataFrame:
        """Read the curated rows along with the row version fields declared in `version_ddl`."""
        stored = self.table(warehouse).read(
            f"{self.columns}, {VERSION} struct<{version_ddl}>"
        )
        version_cols = (f"{VERSION}.{name}" for name in schema_of(version_ddl).names)
        return stored.select(*self.schema.names, *version_cols)

    def stamped_rows(self, feeds: Feeds) -> DataFrame:
        """Return the rows that a sync of `feeds` would stage, without writing anything."""
        return self.as_stored(self.transform(self.parse(self.extract(feeds)), feeds))

    def compute(self, feeds: Feeds) -> DataFrame:
        """Return the rows that an initial load of `feeds` would produce, without writing them."""
        return self.stamped_rows(feeds).select(*self.schema.names)


def store_rejected(warehouse: Warehouse, name: str, rejected: DataFrame) -> int:
    """Upsert rejected records into the audit table, so that reprocessing adds no duplicates."""
    audit_table = f"audit/{name}_rejected"
    count = warehouse.keyed(audit_table, _REJECTED_MERGE_STRATEGY).upsert(
        _REJECTED_MERGE_STRATEGY.stamp(rejected, "fetched_at")
    )
    if count:
        log.warning("%s: %d deliveries set aside in %s", name, count, audit_table)
    return count


def read_rejected(
    warehouse: Warehouse, name: str, schema: StructType | str
) -> DataFrame:
    """Return the rejected records for `name`, or an empty DataFrame with `schema` if none exist."""
    return (
        warehouse.keyed(f"audit/{name}_rejected", _REJECTED_MERGE_STRATEGY)
        .read(schema)
        .drop(*_REJECTED_MERGE_STRATEGY.stamps)
    )


def sync(
    run: Run,
    entity: Entity,
    before_load: Callable[[DataFrame], object] = lambda staged: None,
) -> SyncReport:
    """Bring one curated table up to date. Later stages are skipped when there is no new data.

    The `before_load` hook is called with the staged rows, if there are any.
    """
    staging = entity.staging_of(run)
    staging.begin()
    report = SyncReport(entity.name)
    already_loaded = entity.table(run.warehouse).current().label == run.run_id
    if not (run.resume and (already_loaded or staging.is_filled_by_this_run())):
        _stage(run, entity, staging, report)
    if run.stages_of(entity.name).load and (staged := staging.rows()) is not None:
        before_load(staged)
        _load(run, entity, staged, report)
        staging.finish(run.keep_staging)
    log.info("%s", report)
    return report


def _stage(run: Run, entity: Entity, staging: Staging, report: SyncReport) -> None:
    """Extract and transform. Extracted rows are persisted only if the transform is deferred."""
    stages = run.stages_of(entity.name)
    extracted_table = run.warehouse.table(f"extracted/{entity.name}")
    if not stages.transform:
        if stages.extract:
            report.extracted_rows = extracted_table.write(entity.extract(run.feeds))
        return
    if not stages.extract and not extracted_table.current().parts:
        return
    extracted = entity.extract(run.feeds) if stages.extract else extracted_table.read()
    with Workspace(run.feeds.spark, "parsed") as workspace:
        parsed = entity.parse(extracted)
        if parsed is extracted:
            observed, get_row_count = observe_row_count(extracted)
            report.staged_rows = staging.put(
                entity.as_stored(entity.prepare(run, observed))
            )
            report.extracted_rows = get_row_count()
        else:
            parsed, report.extracted_rows = workspace.store(parsed)
            report.staged_rows = staging.put(
                entity.as_stored(entity.prepare(run, parsed))
            )
    if not stages.extract:
        extracted_table.truncate()


def _load(run: Run, entity: Entity, staged: DataFrame, report: SyncReport) -> None:
    """Create the curated table from staging, or upsert the staged rows."""
    curated = entity.table(run.warehouse)
    staged = entity.fold.in_load(staged, curated.current().number)
    if not curated.table.exists():
        report.inserted = curated.upsert_distinct(staged, run.run_id)
        return
    if not (run.compare or curated.is_large_change(report.staged_rows)):
        curated.upsert_distinct(staged, run.run_id)
        report.inserted = report.updated = report.unchanged = None
        return
    metrics = Observation()
    existing = curated.lookup(staged.select(*entity.keys))
    compared = entity.fold.with_effect(staged, existing).observe(
        metrics,
        count_if(col("_effect") == "inserted").alias("inserted"),
        count_if(col("_effect") == "unchanged").alias("unchanged"),
    )
    changes = compared.where("_effect != 'unchanged'").drop("_effect")
    written_count = curated.upsert_distinct(changes, run.run_id)
    report.inserted, report.unchanged = (
        metrics.get["inserted"],
        metrics.get["unchanged"],
    )
    report.updated = written_count - report.inserted


def sync_in_parallel(run: Run, *entities: Entity) -> list[SyncReport]:
    """Sync independent entities concurrently."""
    return run_concurrently(
        run.feeds.spark, *(partial(sync, run, entity) for entity in entities)
    )


def run_initial_load(spark: SparkSession, feed_dir: str, entity: Entity) -> DataFrame:
    """Sync everything in `feed_dir` into a new warehouse and return the curated table."""
    run = Run.fresh(spark, feed_dir)
    sync(run, entity)
    return entity.read(run.warehouse)
