"""Read and write JSON Lines in a date-partitioned landing zone."""

from datetime import date, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lpad,
    raise_error,
    regexp_extract,
    regexp_replace,
    shiftleft,
    shiftright,
    to_date,
)
from pyspark.sql.types import StructType

from feedloom.files import Folder
from feedloom.functions.numbers import null_to_zero
from feedloom.functions.times import DAY, HOUR, format_day_path, parse_local
from feedloom.session import Workspace
from feedloom.sinks.table import Partition, PartitionedTable, empty_frame
from feedloom.sources.feeds import CHECKIN_LINES
from feedloom.sources.lines import read_numbered_lines
from feedloom.windows import TimeWindow

# `seq` packs the line number into these low bits and the file number into the high bits.
_LINE_BITS = 32
_DATED_PATH = r"\A.*/(\d{4})/(\d\d)/(\d\d)/(?:(\d\d)/)?[^/]*\z"

# Write nulls explicitly and preserve microsecond precision in timestamps.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class LandingZone:
    """UTF-8 JSON Lines storage with a declared schema, partitioned by record kind and date."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._table = PartitionedTable(spark, path, "json", _JSON_OPTIONS)
        self._schema = schema

    def land(self, df: DataFrame, kind: str, timestamp_col: str = "fetched_at") -> int:
        """Write `df` partitioned by the column named by `kind` and the date of `timestamp_col`.

        Returns the row count. Only the partitions present in `df` are overwritten. A failed write
        raises and leaves all partitions unchanged.
        """
        partition_cols = {
            "ingest_kind": col(kind),
            "ingest_date": to_date(timestamp_col),
        }
        # Rebalance so a small partition is written as one file and a large one by many tasks.
        rebalanced_df = (
            df.to(self._schema)
            .withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
        )
        return self._table.replace_partitions(rebalanced_df, list(partition_cols))

    def read(self, kind: str | None = None, day: date | None = None) -> DataFrame:
        """Read landed records, pruning partitions by `kind` and `day` if given."""
        filters = {"ingest_kind": kind, "ingest_date": day and day.isoformat()}

        def matches_filters(partition: Partition) -> bool:
            return all(
                value in (None, partition[name]) for name, value in filters.items()
            )

        df = self._table.read_partitions(matches_filters)
        return empty_frame(self._table.spark, self._schema) if df is None else df


def _date_folders_for_window(window: TimeWindow) -> list[str]:
    """Return the subdirectories covering `window`: daily for full days, hourly for partial days."""
    if not (window.start and window.end):
        return [""]
    folders = []
    cursor = TimeWindow.hour(window.start).start
    while cursor < window.end:
        is_full_day = cursor.time() == time.min and cursor + DAY <= window.end
        folders.append(f"{cursor:%Y/%m/%d}" if is_full_day else f"{cursor:%Y/%m/%d/%H}")
        cursor += DAY if is_full_day else HOUR
    return folders


def read_dated_lines(
    spark: SparkSession,
    workspace: Workspace,
    root: str,
    kind: str,
    window: TimeWindow = TimeWindow(),
) -> DataFrame:
    """Read extractor output from `<root>/<kind>/yyyy/MM/dd[/HH]` with the `checkin_lines` schema.

    `fetched_at` is the directory's date or hour. `seq` orders a directory's lines by the last
    number in the file name, which should be unique in that directory, and then by line number; see
    `line_location`. Lines are left unparsed so malformed ones can be quarantined unchanged. Only
    directories in the window are scanned, and a file outside any date directory fails the job.
    """
    landing = Folder(spark, f"{root}/{kind}")
    folders = [
        f"{landing.path}/{name}"
        for name in _date_folders_for_window(window)
        if landing.exists(name)
    ]
    if not folders:
        return empty_frame(spark, CHECKIN_LINES.schema)
    day = regexp_replace("file_path", _DATED_PATH, "$1-$2-$3T")
    hour = lpad(regexp_extract("file_path", _DATED_PATH, 4), 2, "0")
    path_error = raise_error(concat("file_path", lit(" is in no dated folder")))
    file_no = regexp_extract("file_path", r"(\d+)[^/\d]*\z", 1).try_cast("int")
    lines_df = read_numbered_lines(spark, workspace, root, folders).select(
        (
            shiftleft(null_to_zero(file_no).cast("bigint"), _LINE_BITS) + col("line_no")
        ).alias("seq"),
        coalesce(parse_local(concat(day, hour, lit(":00:00"))), path_error).alias(
            "fetched_at"
        ),
        "file_path",
        "line_text",
    )
    return lines_df.where(window.contains("fetched_at"))


def line_location() -> list[Column]:
    """Derive a line's `path_date`, `file_no` and `line_no` from its `fetched_at` and `seq`."""
    return [
        format_day_path("fetched_at").alias("path_date"),
        shiftright("seq", _LINE_BITS).cast("int").alias("file_no"),
        (col("seq") % (1 << _LINE_BITS)).cast("int").alias("line_no"),
    ]


def stream_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of files arriving anywhere under `folder` as `line_text`."""
    return spark.readStream.text(folder, recursiveFileLookup=True).toDF("line_text")
