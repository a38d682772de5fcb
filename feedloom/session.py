"""Spark session setup, shared scratch storage, and concurrent job execution."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Self, TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr

from feedloom.files import Folder

Result = TypeVar("Result")

SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config, extended or overridden by `settings`."""
    builder = SparkSession.builder.appName("feedloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="feedloom-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out. It then gets a temporary folder, which goes
    when the process ends.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = _get_local_temp_dir().name
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a function that gets its row count after an action.

    Falls back to a separate count if Spark optimized the observation away.
    """
    observation = Observation()

    def get_count() -> int:
        observed_count = observation._jo.getRow().size() and observation.get["rows"]
        return observed_count or rows.count()

    return rows.observe(observation, count("*").alias("rows")), get_count


def _write_and_count(rows: DataFrame, path: str, counted: str) -> tuple[DataFrame, int]:
    observation = Observation()
    total = expr(f"sum(cast({counted} AS long)) AS total")
    rows.observe(observation, total).write.parquet(path, compression="zstd")
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path),
        observation.get["total"] or 0,
    )


def write_scratch(rows: DataFrame, counted: str = "true") -> tuple[DataFrame, int]:
    """Write `rows` to scratch storage and return them with the count of rows matching `counted`.

    Use this instead of `materialize` in loops. A checkpoint inherits its plan's size estimate,
    which compounds with each iteration, whereas Parquet files report their actual size.
    """
    return _write_and_count(rows, new_scratch_path(rows.sparkSession, "pass"), counted)


class Workspace:
    """A shared temporary directory for a job's intermediate tables, deleted on context exit.

    Data needed after exit must be persisted elsewhere first, for example with `write_scratch`.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._shared = Folder(spark, get_shared_dir(spark))
        self._name = self._shared.new_name(prefix)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._shared.discard(self._name)

    def store(self, rows: DataFrame, counted: str = "true") -> tuple[DataFrame, int]:
        """Write `rows` and return them with the sum of `counted`, a boolean or numeric expression."""
        path = f"{self._shared.path}/{self._name}/{uuid.uuid4().hex}"
        return _write_and_count(rows, path, counted)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, name: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{name}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{name}/{entry.name}", entry.read_bytes())


_shipped_contexts: set[SparkContext] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per SparkContext, so tasks can import it."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, resources.files(__package__), __package__)
    shared_dir = Folder(spark, get_shared_dir(spark))
    name = f"library-{uuid.uuid4().hex}.zip"
    shared_dir.create(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{shared_dir.full_path()}/{name}")
    _shipped_contexts.add(spark.sparkContext)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently, waiting for all before raising the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
