"""Numeric string parsing and null-safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

from feedloom.functions.columns import ColumnOrName, as_column
from feedloom.functions.text import is_full_match


def cast_matching(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast strings that fully match `pattern`, returning null otherwise.

    A plain cast is too lenient for manually entered data: it parses ' 1', '1d' and 'NaN' as numbers.
    """
    return when(is_full_match(text, pattern), as_column(text).try_cast(data_type))


def parse_number(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional minus sign and fractional part as a double."""
    return cast_matching(text, r"-?[0-9]+(\.[0-9]+)?", "double")


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint; null on overflow."""
    return cast_matching(text, "-?[0-9]+", "bigint")


def coalesce_non_zero(preferred: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Return `preferred`, or `fallback` if `preferred` is null or 0."""
    preferred = as_column(preferred)
    return when(preferred != 0, preferred).otherwise(as_column(fallback))


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(value))


def ceil_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide and round up, using exact integer arithmetic."""
    dividend = as_column(dividend)
    return call_function("div", dividend, lit(divisor)) + (dividend % divisor > 0).cast(
        "bigint"
    )
