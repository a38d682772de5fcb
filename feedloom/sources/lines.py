"""Read text files with line numbers, splitting large files across tasks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from feedloom.functions.numbers import null_to_zero
from feedloom.session import Workspace
from feedloom.sources.uploads import upload_identity


def read_numbered_lines(
    spark: SparkSession,
    workspace: Workspace,
    root: str,
    folders: list[str],
    **options: str
) -> DataFrame:
    """Read the files under `folders` as `line_text` rows with a 1-based `line_no`.

    Rows include the `upload_identity` columns, relative to `root`. Each task numbers the lines in
    its own file block, and cumulative line counts (one row per block) give each block's offset.
    `options` are passed to Spark's text reader.
    """
    lines_df = spark.read.options(recursiveFileLookup=True, **options).text(folders)
    indexed_df, _ = workspace.store(
        lines_df.select(
            *upload_identity(spark, root),
            col("value").alias("line_text"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
        )
    )
    block_aggs = F.min("place").alias("first_place"), count("*").alias("lines")
    file_window = Window.partitionBy("file_path").orderBy("block")
    prior_lines = null_to_zero(
        F.sum("lines").over(file_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    blocks_df = indexed_df.groupBy("file_path", "block").agg(*block_aggs)
    offsets_df = blocks_df.select(
        "file_path", "block", (prior_lines - col("first_place")).alias("shift")
    )
    return indexed_df.join(offsets_df, ["file_path", "block"]).selectExpr(
        "file_path", "fetched_at", "place + shift + 1 AS line_no", "line_text"
    )
