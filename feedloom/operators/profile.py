"""Column profiling: data types, completeness and cardinality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
)

from feedloom.functions.columns import quoted
from feedloom.functions.numbers import total
from feedloom.functions.text import is_blank


def _to_comparable_string(field: StructField) -> Column:
    """Convert a column to strings that are equal if and only if the original values are."""
    column = col(quoted(field.name))
    match field.dataType:
        case FloatType() | DoubleType():
            # Adding zero normalizes -0.0 to 0.0.
            return (column + 0.0).cast("string")
        case BinaryType():
            return F.hex(column)
        case ArrayType() | MapType() | StructType():
            return to_json(column)
        case _:
            return column.cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type and exact row, null, blank and distinct counts.

    The table is scanned once. Values are partially aggregated before the shuffle, so
    low-cardinality and heavily skewed columns are cheap to profile.
    """
    fields = df.schema.fields
    unpivoted_df = df.select(
        posexplode(array(*map(_to_comparable_string, fields))).alias("index", "value")
    )
    value_counts_df = unpivoted_df.groupBy("index", "value").count()
    # A zero-count row per column keeps the columns of an empty table in the result.
    placeholders_df = df.sparkSession.range(len(fields), numPartitions=1).selectExpr(
        "int(id) AS index", "string(NULL) AS value", "0L AS count"
    )
    column_name = get(lit([field.name for field in fields]), "index")
    data_type = get(lit([field.dataType.simpleString() for field in fields]), "index")
    is_blank_string = (data_type == "string") & isnotnull("value") & is_blank("value")
    stats_df = (
        value_counts_df.unionByName(placeholders_df)
        .groupBy("index")
        .agg(
            total("count").alias("row_count"),
            total(when(isnull("value"), col("count"))).alias("null_count"),
            total(when(is_blank_string, col("count"))).alias("blank_count"),
            count("value").alias("distinct_count"),
        )
    )
    return stats_df.select(
        column_name.alias("column_name"),
        (col("index") + 1).alias("position"),
        data_type.alias("data_type"),
        "row_count",
        "null_count",
        "blank_count",
        "distinct_count",
    )
