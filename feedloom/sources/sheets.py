"""Map cell arrays from many sheets and exports to columns, using each file's own header.

A file is identified by `file_path` and `fetched_at`. Row 1 is its header, and all later rows are
data rows.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    format_string,
    get,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
    substring_index,
    transform,
    when,
)

from feedloom.functions.columns import ColumnOrName, as_column
from feedloom.functions.text import is_blank, null_to_empty
from feedloom.operators.joins import anti_join

FILE_KEY = ("file_path", "fetched_at")
HEADER_ROW = 1
ROWS_PER_BLOCK = 10_000


def in_folder(folder: str, suffix: str = "") -> Column:
    """Check whether `file_path` is under `folder` and ends with `suffix` (case-sensitive)."""
    has_prefix = col("file_path").startswith(f"{folder}/")
    return has_prefix & col("file_path").endswith(suffix) if suffix else has_prefix


def top_level_folder(path: ColumnOrName) -> Column:
    """Return the path segment before the first slash."""
    return substring_index(path, "/", 1)


def has_content(cells: ColumnOrName) -> Column:
    """Check whether any cell is non-blank."""
    return ~is_blank(concat_ws("", cells))


def header_positions(header: ColumnOrName, names: Iterable[str]) -> Column:
    """Return each name's first 1-based position in the header, or 0 if it is missing."""
    cells = coalesce(header, array())
    return transform(
        lit(list(names)), lambda name: array_position(cells, name).cast("int")
    )


def cell_at(position: ColumnOrName) -> Column:
    """Return the cell at a 1-based position, or null if the position is 0 or out of bounds."""
    return get("cells", as_column(position) - 1)


def is_data_row() -> Column:
    """Check whether a row comes after its file's header."""
    return col("row_no") > HEADER_ROW


def describe_files(df: DataFrame) -> DataFrame:
    """Return one row per file with its `header` (null if row 1 is missing) and `last_row_no`."""
    header = when(col("row_no") == HEADER_ROW, col("cells")).alias("header")
    # Group by the header first so the pass over all rows uses a hash aggregate instead of a sort.
    return (
        df.groupBy(*FILE_KEY, header)
        .agg(F.max("row_no").alias("last_row_no"))
        .groupBy(*FILE_KEY)
        .agg(F.max("header").alias("header"), F.max("last_row_no").alias("last_row_no"))
    )


def _block_index(row_no: str) -> Column:
    return floor(greatest(row_no, lit(0)) / ROWS_PER_BLOCK)


def _explode_file_blocks(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn(
        "_block", explode(sequence(lit(0), _block_index("last_row_no")))
    )


def repartition_by_block(df: DataFrame) -> DataFrame:
    """Repartition by file and row block, regardless of which task read each file."""
    return df.repartition(*FILE_KEY, _block_index("row_no"))


def exclude_files(
    df: DataFrame, files_df: DataFrame, number: str = "row_no"
) -> DataFrame:
    """Drop the rows that belong to any file in `files_df`.

    `last_row_no` in `files_df` must be each file's maximum value of the `number` column. The
    anti-join key includes the row block to avoid skew from very large files.
    """
    with_block_df = df.withColumn("_block", _block_index(number))
    return anti_join(
        with_block_df, _explode_file_blocks(files_df).select(*FILE_KEY, "_block")
    ).drop("_block")


def with_file_columns(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Inner-join each row to its file's metadata in `files_df` (see `describe_files`).

    The metadata is replicated per row block and the block is part of the join key, so a very large
    file is spread across tasks with no overhead for small files.
    """
    with_block_df = df.withColumn("_block", _block_index("row_no"))
    return with_block_df.join(
        _explode_file_blocks(files_df), [*FILE_KEY, "_block"]
    ).drop("_block")


def data_rows_with_file_columns(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Apply `with_file_columns` to data rows only."""
    return with_file_columns(df.where(is_data_row()), files_df)


def select_by_position(
    df: DataFrame, files_df: DataFrame, names: Iterable[str]
) -> DataFrame:
    """Return data rows for `files_df`, with the cells at each file's `positions` as `names`."""
    joined_df = data_rows_with_file_columns(
        df, files_df.select(*FILE_KEY, "last_row_no", "positions")
    )
    positions = col("positions")
    return joined_df.withColumns(
        {name: cell_at(positions[i]) for i, name in enumerate(names)}
    )


def select_by_header(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Return all data rows with a column for each of `headers`, null for files that lack it."""
    files_df = describe_files(df).withColumn(
        "positions", header_positions("header", headers)
    )
    return select_by_position(df, files_df, headers.values())


def normalize_row_width(df: DataFrame) -> DataFrame:
    """Truncate or pad data rows to their header's width and drop blank rows.

    `column_names` is the header with blank cells named `col_<position>`. `padded` and `cut` count
    the cells added and removed. Files without a header produce no rows.
    """
    names = transform(
        "header",
        lambda name, i: when(is_blank(name), format_string("col_%d", i + 1)).otherwise(
            name
        ),
    )
    files_df = (
        describe_files(df)
        .where(array_size("header") > 0)
        .select(*FILE_KEY, "last_row_no", names.alias("column_names"))
    )
    width_diff = array_size("cells") - array_size("column_names")
    normalized_cells = transform(
        "column_names", lambda _, i: null_to_empty(get("cells", i))
    )
    return (
        data_rows_with_file_columns(df, files_df)
        .where(has_content(F.slice("cells", 1, array_size("column_names"))))
        .select(
            *FILE_KEY,
            "row_no",
            "column_names",
            normalized_cells.alias("cells"),
            greatest(-width_diff, lit(0)).alias("padded"),
            greatest(width_diff, lit(0)).alias("cut"),
        )
    )


def sheets_to_table(df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Combine the data rows of all files into one table with a string column per declared header.

    Cells whose header is not in `headers` go into the `other_columns` map. Columns missing from a
    file are null, and the first occurrence of a duplicate header is used.
    """

    def to_extra_entry(name: Column, index: Column) -> Column:
        is_first = array_position("column_names", name) == index + 1
        return when(is_first & ~name.isin(*headers), struct(name, get("cells", index)))

    declared_cols = (
        cell_at(array_position("column_names", name).cast("int")) for name in headers
    )
    extra_cols = map_from_entries(
        array_compact(transform("column_names", to_extra_entry))
    )
    table_df = normalize_row_width(df).select(
        *FILE_KEY, "row_no", *declared_cols, extra_cols
    )
    return table_df.toDF(*FILE_KEY, "row_no", *headers, "other_columns")
