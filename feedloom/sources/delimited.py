"""Read CSV files with varying schemas, preserving cell contents exactly.

Spark's CSV reader requires a fixed column count, normalizes line breaks inside cells, and cannot
split files with multiline records. This reader instead reads files of any size as lines, in
parallel, and reassembles the records from them.

Parsing follows RFC 4180 as spreadsheets apply it: a record ends with CRLF, LF or CR, and a quote
opens a quoted cell only at the start of a cell. Anywhere else it is literal, as in `55" wide`.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    col,
    collect_list,
    concat,
    format_string,
    is_valid_utf8,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from feedloom.functions.numbers import null_to_zero
from feedloom.functions.text import is_full_match
from feedloom.operators.ordered import OrderedGroups
from feedloom.operators.projection import with_columns_evaluated_once
from feedloom.session import Workspace, materialize
from feedloom.sources.sheets import FILE_KEY, has_content, exclude_files
from feedloom.sources.uploads import ERROR_ROW, upload_identity

_LINE_END = r"(?:\r\n?|\n)"
_QUOTED = '(?:"[^"]*+")'


def read_delimited(
    spark: SparkSession, folder: str, pattern: str = "*.csv", delimiter: str = ","
) -> DataFrame:
    """Read the records of the UTF-8 files under `folder` as strings, including headers.

    Blank records are skipped, and `row_no` numbers the rest. Trailing empty cells are removed.
    A file with invalid UTF-8, text after a closing quote or an unterminated quote yields only a
    row 0 containing the error message. Other files are unaffected.
    """
    escaped_sep = re.escape(delimiter)
    cell_pattern = f'(?:{_QUOTED}++|(?!")[^{escaped_sep}]*+)'
    with Workspace(spark, "delimited") as workspace:
        lines_df, _ = workspace.store(
            _assign_record_numbers(
                _read_lines(spark, folder, pattern), cell_pattern, escaped_sep
            )
        )
        malformed_df = materialize(_find_malformed_files(lines_df))
        raw_cells = regexp_extract_all(
            concat("text", lit(delimiter)), lit(f"({cell_pattern}){escaped_sep}")
        )
        records_df = _assemble_records(exclude_files(lines_df, malformed_df, "line_no"))
        parsed_df = with_columns_evaluated_once(
            records_df, cells=transform(raw_cells, _unquote)
        ).drop("text")
        ordered_records = OrderedGroups.of(
            parsed_df.where(has_content("cells")), FILE_KEY, ["record"]
        )
    width = array_max(transform("cells", lambda text, i: when(text != "", i + 1)))
    valid_df = ordered_records.scan(number="row_no").rows.select(
        *FILE_KEY, col("row_no").cast("int"), F.slice("cells", 1, width).alias("cells")
    )
    return valid_df.unionByName(malformed_df.drop("last_row_no"))


def _read_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read each `line`, including its line ending, with the columns that order it in its file."""
    split_lines = regexp_extract_all(
        concat("value", lit("\n")), lit(rf"([^\r\n]*+{_LINE_END})")
    )
    return (
        spark.read.text(
            folder, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
        )
        .select(*upload_identity(spark, folder), "_metadata.file_block_start", "value")
        .withColumns(
            {"place": monotonically_increasing_id(), "utf8": is_valid_utf8("value")}
        )
        .select("*", posexplode(split_lines).alias("piece", "line"))
        .drop("value")
    )


def _strip_line_ending(text: Column | str) -> Column:
    return regexp_replace(text, rf"{_LINE_END}\z", "")


def _assign_record_numbers(
    lines_df: DataFrame, cell: str, escaped_sep: str
) -> DataFrame:
    """Add each line's `line_no`, `record` number, and end-of-line quote state (`ends`).

    A line either preserves the quote state, toggles it, or resets it to a fixed value. The state
    at the start of a line therefore follows from the last reset and the number of toggles since.
    """

    def get_end_state(text: Column) -> Column:
        is_closed = is_full_match(text, f"(?:{cell}{escaped_sep})*+{cell}")
        is_open = is_full_match(text, f'(?:{cell}{escaped_sep})*+{_QUOTED}*+"[^"]*+')
        return when(is_closed, "closed").when(is_open, "open").otherwise("malformed")

    line_text = _strip_line_ending("line")
    transitions_df = with_columns_evaluated_once(
        lines_df,
        from_outside=get_end_state(line_text),
        from_inside=get_end_state(concat(lit('"'), line_text)),
    )
    opens_quote = col("from_outside") == "open"
    stays_open = col("from_inside") == "open"
    toggle = (opens_quote & ~stays_open).cast("int")
    reset_state = when(
        opens_quote == stays_open, opens_quote.cast("int") + col("swaps")
    )
    starts_record = (null_to_zero("last_fixed") + col("swaps") - toggle) % 2 == 0
    numbered_lines = (
        OrderedGroups.of(
            transitions_df, FILE_KEY, ["file_block_start", "place", "piece"]
        )
        .scan(number="line_no", running={"swaps": toggle})
        .scan(previous={"last_fixed": reset_state})
        .scan(running={"record": starts_record.cast("int")})
    )
    end_state = when(~col("utf8"), "malformed").when(starts_record, col("from_outside"))
    end_state = end_state.otherwise(col("from_inside")).alias("ends")
    is_full_record = (starts_record & (col("from_outside") == "closed")).alias("whole")
    return numbered_lines.rows.select(
        *FILE_KEY, "line_no", "record", "line", end_state, is_full_record
    )


def _find_malformed_files(lines_df: DataFrame) -> DataFrame:
    """Return one error row per malformed file, with its last line number as `last_row_no`."""

    def line_no_when(end_state: str) -> Column:
        return when(col("ends") == end_state, col("line_no"))

    files_df = lines_df.groupBy(*FILE_KEY).agg(
        F.min(line_no_when("malformed")).alias("malformed"),
        (F.max(line_no_when("open")) == F.max("line_no")).alias("unclosed"),
        (null_to_zero(F.max(line_no_when("closed"))) + 1).alias("last_record"),
        F.max("line_no").alias("last_row_no"),
    )
    error = when(
        isnotnull("malformed"), format_string("line %d is malformed", "malformed")
    )
    error = error.when(
        col("unclosed"), format_string("line %d never closes", "last_record")
    )
    return files_df.where(error.isNotNull()).select(
        *FILE_KEY,
        lit(ERROR_ROW).alias("row_no"),
        array(error).alias("cells"),
        "last_row_no",
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate each record's lines into `text`. Only multiline records are shuffled."""
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    grouped_lines = lines_df.where("NOT whole").groupBy(*FILE_KEY, "record")
    multiline_df = grouped_lines.agg(array_join(sorted_lines, "").alias("line"))
    records_df = multiline_df.unionByName(
        lines_df.where("whole").select(*multiline_df.columns)
    )
    return records_df.select(
        *FILE_KEY, "record", _strip_line_ending("line").alias("text")
    )


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, r'\A"|"\z|"(")', "$1")
    return when(cell.startswith('"'), unquoted).otherwise(cell)
