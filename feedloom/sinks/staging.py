"""Staging storage between the transform and load steps of a sync."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, timestamp_add
from pyspark.sql.types import StructType

from feedloom.functions.columns import ColumnOrName
from feedloom.functions.text import sanitize, sanitize_name
from feedloom.functions.times import SECOND, time_literal
from feedloom.operators.folds import MergeStrategy
from feedloom.sinks.table import PartitionedTable, Table, empty_frame
from feedloom.sinks.warehouse import Warehouse

RUN_STAGING_INFIX = "__tmp_"
RUN_STAGING_LIFETIME = timedelta(days=1)

_RUN_FOLDER = "staging_run"


def run_staging_name(entity: ColumnOrName, run_id: ColumnOrName) -> Column:
    """Build the staging name for an entity and run."""
    return concat(entity, lit(RUN_STAGING_INFIX), sanitize(run_id))


def staging_expiry(staged_at: ColumnOrName) -> Column:
    """Return the expiry timestamp for staged data last written at `staged_at`."""
    return timestamp_add("SECOND", lit(RUN_STAGING_LIFETIME // SECOND), staged_at)


@dataclass(frozen=True)
class StagedRuns:
    """A staging table with one partition per run, each expiring after a day."""

    table: PartitionedTable

    def stage(self, df: DataFrame) -> int:
        """Overwrite only the partitions in `df`, which must have `staging_name` and `staged_at`."""
        staged_df = df.withColumn(_RUN_FOLDER, col("staging_name"))
        return self.table.replace_partitions(staged_df, [_RUN_FOLDER])

    def find(self, name: str) -> DataFrame | None:
        """Return a run's rows, or None if it staged nothing or its partition was dropped."""
        return self.table.read_partitions(
            lambda partition: partition[_RUN_FOLDER] == name
        )

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Return a run's rows, or an empty DataFrame if its partition is missing."""
        staged_df = self.find(name)
        return empty_frame(self.table.spark, schema) if staged_df is None else staged_df

    def remove(self, names: set[str]) -> None:
        """Drop the partitions with the given staging names."""
        self.table.drop_partitions(lambda partition: partition[_RUN_FOLDER] in names)

    def expire(self, now: datetime) -> None:
        """Drop the partitions that have expired as of `now`."""
        if not self.table.current().parts:
            return
        runs_df = (
            self.table.read()
            .groupBy("staging_name")
            .agg(F.max("staged_at").alias("staged_at"))
        )
        expired_df = runs_df.where(staging_expiry("staged_at") <= time_literal(now))
        # Safe to collect: one row per partition, regardless of the number of staged rows.
        self.remove({run.staging_name for run in expired_df.collect()})


@dataclass(frozen=True)
class Staging(ABC):
    """Base class for staging one entity during a run."""

    warehouse: Warehouse
    entity: str
    fold: MergeStrategy
    run_id: str
    now: datetime

    def begin(self) -> None:
        """Prepare staging for a run."""

    @abstractmethod
    def is_filled_by_this_run(self) -> bool:
        """Return whether an earlier attempt of this run already staged its rows."""

    @abstractmethod
    def put(self, df: DataFrame) -> int:
        """Stage rows that are already unique by key and return the row count."""

    @abstractmethod
    def rows(self) -> DataFrame | None:
        """Return the rows this run should load, one per key, or None if there are none."""

    @abstractmethod
    def finish(self, keep_staged: bool) -> None:
        """Mark the rows as loaded into the curated table and clear them unless `keep_staged`.

        Later runs cannot delete this run's files, so cleanup has to happen here.
        """


class ReplacedStaging(Staging):
    """One staging table per entity, overwritten by each run.

    Rows that were never loaded, because their run was interrupted or had loading disabled, carry
    over to the next run. The table is labeled with a run ID while any rows are pending.
    """

    @property
    def table(self) -> Table:
        """The underlying staging table."""
        return self.warehouse.table(f"staging/{self.entity}")

    def is_filled_by_this_run(self) -> bool:
        return self.table.current().label == self.run_id

    def put(self, df: DataFrame) -> int:
        return self.table.write(
            df, "append" if self._waiting() else "replace", self.run_id
        )

    def rows(self) -> DataFrame | None:
        batch_count = self._waiting()
        if not batch_count:
            return None
        return (
            self.table.read()
            if batch_count == 1
            else self.fold.combine(self.table.read())
        )

    def finish(self, keep_staged: bool) -> None:
        if keep_staged:
            self.table.relabel(None)
        else:
            self.table.truncate()

    def _waiting(self) -> int:
        version = self.table.current()
        return 0 if version.label is None else len(version.parts)


class AppendedStaging(ReplacedStaging):
    """A staging table that accumulates rows and is always truncated once they are merged."""

    def finish(self, keep_staged: bool) -> None:
        self.table.truncate()


class RunStaging(Staging):
    """Run-scoped staging: a retry overwrites its own partition without affecting other runs."""

    @property
    def runs(self) -> StagedRuns:
        """The staged data for all runs of this entity."""
        return StagedRuns(self.warehouse.partitioned(f"staging/{self.entity}"))

    @property
    def name(self) -> str:
        """This run's staging name."""
        return f"{self.entity}{RUN_STAGING_INFIX}{sanitize_name(self.run_id)}"

    def begin(self) -> None:
        self.runs.expire(self.now)

    def is_filled_by_this_run(self) -> bool:
        return self.rows() is not None

    def put(self, df: DataFrame) -> int:
        metadata_cols = {
            "staging_name": lit(self.name),
            "staged_at": time_literal(self.now),
        }
        staged_count = self.runs.stage(df.withColumns(metadata_cols))
        if not staged_count:
            self.runs.remove({self.name})
        return staged_count

    def rows(self) -> DataFrame | None:
        staged_df = self.runs.find(self.name)
        return (
            None if staged_df is None else staged_df.drop("staging_name", "staged_at")
        )

    def finish(self, keep_staged: bool) -> None:
        if not keep_staged:
            self.runs.remove({self.name})
