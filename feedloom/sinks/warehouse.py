"""The root directory for all tables in a deployment."""

from typing import Self, TypeVar

from pyspark.sql import SparkSession

from feedloom.files import Folder
from feedloom.operators.folds import MergeStrategy
from feedloom.session import new_scratch_path
from feedloom.sinks.keyed import KeyedTable, key_lookup_options
from feedloom.sinks.table import PartitionedTable, Table

TableType = TypeVar("TableType", bound=Table)

LAYERS = ("extracted", "staging", "curated", "state", "audit")


class Warehouse:
    """Hands out tables by names such as 'curated/invoices'.

    'extracted' and 'staging' hold rows between the stages of a sync, and 'curated' its results.
    'state' is what jobs remember between loads, and 'audit' what they refused and why.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the cluster's shared directory."""
        folder = Folder(spark, new_scratch_path(spark, "warehouse"))
        folder.make()
        return cls(spark, folder.path)

    @classmethod
    def at_or_scratch(cls, spark: SparkSession, path: str | None) -> Self:
        """Open the warehouse at `path`, or create a scratch warehouse if no path is given."""
        return cls(spark, path) if path else cls.scratch(spark)

    def table(self, name: str) -> Table:
        """Return a table that supports appends and full overwrites."""
        return self._open(name, Table)

    def partitioned(self, name: str) -> PartitionedTable:
        """Return a table that supports partition overwrites."""
        return self._open(name, PartitionedTable)

    def keyed(
        self, name: str, strategy: MergeStrategy, cluster_by: str | None = None
    ) -> KeyedTable:
        """Return a table that supports upserts."""
        return KeyedTable(self.table(name), strategy, cluster_by)

    def searched(self, name: str, strategy: MergeStrategy) -> KeyedTable:
        """Return a keyed table optimized for point lookups on its first key column."""
        table, key = self.table(name), strategy.keys[0]
        table.options |= key_lookup_options(key)
        return KeyedTable(table, strategy, key, searched=True)

    def exists(self) -> bool:
        """Return whether the warehouse path exists."""
        return Folder(self.spark, self.path).exists()

    def unused(self) -> list[str]:
        """List orphaned paths across all tables; see `Table.unused`."""
        root = Folder(self.spark, self.path)
        table_paths = [
            f"{self.path}/{layer}/{name}"
            for layer in LAYERS
            for name in root.names(layer)
        ]
        return [
            path
            for table_path in table_paths
            for path in Table(self.spark, table_path).unused()
        ]

    def _open(self, name: str, table_cls: type[TableType]) -> TableType:
        if name.partition("/")[0] not in LAYERS:
            raise ValueError(f"{name} is in none of the layers {', '.join(LAYERS)}")
        if name not in self._tables:
            self._tables[name] = table_cls(self.spark, f"{self.path}/{name}")
        return self._tables[name]
