"""Helpers for referencing columns and combining conditions."""

import operator
from collections.abc import Iterable
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. Existing Columns are returned unchanged."""
    return col(column) if isinstance(column, str) else column


@cache
def schema_of(columns: str) -> StructType:
    """Parse a DDL string such as 'id string, seen boolean' into a schema."""
    return StructType.fromDDL(columns)


def quoted(name: str) -> str:
    """Quote a column name so Spark reads it as one identifier, even with dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(operator.or_, conditions, lit(False))
