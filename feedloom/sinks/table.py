"""Versioned, file-based tables with atomic commits.

Overwriting in place deletes the old rows before the new ones are durable. Instead, each write goes
to a new subdirectory and is then committed by adding a numbered manifest that lists the table's
data directories. An interrupted job leaves the table unchanged. Only one writer at a time is
supported.

A run deletes only directories that it wrote itself. `Table.unused` lists orphaned paths from
earlier runs, for cleanup by the storage system's retention tools.
"""

import json
import time
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Literal, NamedTuple, get_args
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from feedloom.files import Folder
from feedloom.functions.columns import schema_of

WriteMode = Literal["append", "replace", "fail"]

# Retention period for replaced directories, which in-flight queries may still be reading.
READER_GRACE_SECONDS = 6 * 3600

_VERSIONS = "_versions"


class Part(NamedTuple):
    """A directory of data files. Row counts are not tracked for partition directories."""

    path: str
    rows: int | None = None


@dataclass(frozen=True)
class Version:
    """A table snapshot. `label` is set by the writer to identify the work it committed."""

    number: int = 0
    parts: Sequence[Part] = ()
    schema: dict | None = None
    label: str | None = None


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    fields = schema_of(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(fields).alias("row"))
        .select("row.*")
        .limit(0)
    )


class Table:
    """A versioned table stored as files under one path."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._format = file_format
        self.options = dict(options or {})
        self._known = Version()
        self._remove_at: dict[str, float] = {}

    def current(self) -> Version:
        """Return the latest committed version, or version 0 if there is none."""
        cached_file, next_file = (
            self._version_file(self._known.number + offset) for offset in (0, 1)
        )
        if self.folder.exists(next_file) or not self.folder.exists(cached_file):
            self._known = self._read_last_version()
        return self._known

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.current().number > 0

    def read(self, fallback_schema: StructType | str | None = None) -> DataFrame:
        """Read all rows. A missing table raises, or reads as empty if `fallback_schema` is given."""
        version = self.current()
        if version.number:
            return self.read_parts(version, version.parts)
        if fallback_schema is None:
            raise FileNotFoundError(f"there is no table at {self.folder.path}")
        return empty_frame(self.spark, fallback_schema)

    def read_parts(self, version: Version, parts: Sequence[Part]) -> DataFrame:
        """Read the given data directories using the schema of `version`."""
        schema = StructType.fromJson(version.schema)
        if not parts:
            return empty_frame(self.spark, schema)
        paths = [f"{self.folder.path}/{part.path}" for part in parts]
        return self.spark.read.load(paths, self._format, schema, **self.options)

    def write(
        self, df: DataFrame, mode: WriteMode = "append", label: str | None = None
    ) -> int:
        """Write `df` and return the row count observed during the write.

        'fail' raises if the table exists. An empty batch adds no files and creates no table,
        though 'replace' still truncates an existing one.
        """
        if mode not in get_args(WriteMode):
            raise ValueError(f"unknown write mode {mode!r}")
        version = self.current()
        if mode == "fail" and version.number:
            raise FileExistsError(f"there is a table at {self.folder.path} already")
        base_version = version if mode == "append" else Version()
        schema = self._schema_after(base_version, df.schema)
        new_part = self._store(df)
        if new_part:
            self._publish(version, [*base_version.parts, new_part], schema, label)
        elif version.parts and mode == "replace":
            self._publish(version, [], schema, label)
        return new_part.rows if new_part else 0

    def rewrite(self, version: Version, parts: Sequence[Part], df: DataFrame) -> None:
        """Replace the trailing `parts` of `version` with `df`. `version` must still be current."""
        retained = [part for part in version.parts if part not in parts]
        new_part = self._store(df)
        self._publish(
            version,
            [*retained, new_part] if new_part else retained,
            version.schema,
            version.label,
        )

    def relabel(
        self, label: str | None, fallback_schema: StructType = StructType()
    ) -> None:
        """Update only the label, creating an empty table to hold it if needed."""
        version = self.current()
        if version.label != label:
            self._publish(
                version,
                version.parts,
                version.schema or fallback_schema.jsonValue(),
                label,
            )

    def truncate(self) -> None:
        """Remove all rows and keep the schema."""
        self._drop(lambda part: True)

    def unused(self) -> list[str]:
        """List orphaned paths. Delete them only while the table has no readers or writers."""
        version = self.current()
        live_paths = {part.path for part in version.parts} | {_VERSIONS}
        parents = {
            path[:end]
            for path in live_paths
            for end, char in enumerate(path)
            if char == "/"
        }

        def find_orphans(prefix: str) -> list[str]:
            orphans = []
            for path in (prefix + name for name in self.folder.names(prefix)):
                if path in parents:
                    orphans += find_orphans(f"{path}/")
                elif path not in live_paths and not path.endswith("/_SUCCESS"):
                    orphans.append(f"{self.folder.path}/{path}")
            return orphans

        return find_orphans("") if version.number else []

    @staticmethod
    def _version_file(number: int) -> str:
        return f"{_VERSIONS}/{number:012d}.json"

    def _read_last_version(self) -> Version:
        """Read the latest version. Numbers are contiguous, so binary search avoids a listing."""

        def is_missing(number: int) -> bool:
            return not self.folder.exists(self._version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        if not number:
            return Version()
        manifest = json.loads(self.folder.read_text(self._version_file(number)))
        return Version(
            **{**manifest, "parts": [Part(*part) for part in manifest["parts"]]}
        )

    def _schema_after(self, version: Version, incoming: StructType) -> dict:
        """Return the evolved schema. Columns may be added, but not dropped or changed."""
        if not version.parts:
            return incoming.jsonValue()
        existing = StructType.fromJson(version.schema)
        missing_fields = {f.simpleString() for f in existing} - {
            f.simpleString() for f in incoming
        }
        if missing_fields:
            raise ValueError(
                f"rows for {self.folder.path} lack {', '.join(sorted(missing_fields))}"
            )
        return StructType(
            [*existing, *(f for f in incoming if f.name not in existing.names)]
        ).jsonValue()

    def _store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Part | None:
        """Write `df` to a new, uncommitted directory, which is discarded if it has no rows."""
        name = self.folder.new_name("data")
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write.options(
            **self.options
        )
        writer.save(
            f"{self.folder.path}/{name}", self._format, partitionBy=[*partition_by]
        )
        if row_count := observation.get["rows"]:
            return Part(name, row_count)
        self.folder.discard(name)
        return None

    def _drop(self, predicate: Callable[[Part], bool]) -> None:
        version = self.current()
        retained = [part for part in version.parts if not predicate(part)]
        if len(retained) < len(version.parts):
            self._publish(
                version, retained, version.schema, label=None, grace_seconds=0
            )

    def _publish(
        self,
        previous_version: Version,
        parts: Sequence[Part],
        schema: dict,
        label: str | None,
        grace_seconds: float = READER_GRACE_SECONDS,
    ) -> None:
        """Commit the next version. Fails if a concurrent writer has already committed it."""
        version = Version(previous_version.number + 1, parts, schema, label)
        self.folder.create_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )
        self._known = version
        now = time.monotonic()
        for part in set(previous_version.parts) - set(parts):
            if self.folder.is_own(part.path):
                self._remove_at[part.path] = now + grace_seconds
        for path in [
            path for path, expires_at in self._remove_at.items() if expires_at <= now
        ]:
            self.folder.discard(path)
            del self._remove_at[path]


Partition = Mapping[str, str]


def _parse_partition(part: Part) -> Partition:
    pairs = (segment.split("=", 1) for segment in part.path.split("/")[1:])
    return {name: unquote(value) for name, value in pairs}


class PartitionedTable(Table):
    """A table whose partitions can be overwritten, read and dropped individually."""

    def replace_partitions(self, df: DataFrame, partition_by: Sequence[str]) -> int:
        """Overwrite only the partitions present in `df` and return the number of rows written.

        The `partition_by` columns are used only in directory names and are not read back.
        """
        version = self.current()
        schema = self._schema_after(version, df.drop(*partition_by).schema)
        new_part = self._store(df, partition_by)
        if new_part is None:
            return 0
        paths = [new_part.path]
        for _ in partition_by:
            paths = [
                f"{p}/{name}"
                for p in paths
                for name in self.folder.names(p)
                if "=" in name
            ]
        latest_parts = {
            part.path.partition("/")[2]: part
            for part in (*version.parts, *map(Part, paths))
        }
        self._publish(version, list(latest_parts.values()), schema, label=None)
        return new_part.rows

    def read_partitions(
        self, predicate: Callable[[Partition], bool]
    ) -> DataFrame | None:
        """Read the partitions matching `predicate`, or return None if none match."""
        version = self.current()
        parts = [part for part in version.parts if predicate(_parse_partition(part))]
        return self.read_parts(version, parts) if parts else None

    def drop_partitions(self, predicate: Callable[[Partition], bool]) -> None:
        """Drop the partitions matching `predicate`."""
        self._drop(lambda part: predicate(_parse_partition(part)))
