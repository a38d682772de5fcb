"""Cogroup two DataFrames by key, salting skewed keys into tiles of bounded size."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import ceil, col, count_if, expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from feedloom.functions.columns import schema_of
from feedloom.llm.batches import Columns
from feedloom.operators.joins import broadcast_if_small, join_null_safe
from feedloom.session import Workspace, ship_library


def map_tiles(
    workspace: Workspace,
    left: tuple[DataFrame, int],
    right: tuple[DataFrame, int],
    *,
    key: str,
    spread_by: str,
    function: Callable[[pa.Table, pa.Table], Columns],
    columns: str,
) -> DataFrame:
    """Apply `function` to tiles that cover each left/right row pair sharing a numeric key once.

    Each side is a DataFrame and its approximate row limit per call. A key over the limit is split
    into slices by a hash of `spread_by`, and every left slice is paired with every right slice.
    """
    sides = {"left": left, "right": right}
    tagged_keys = [
        df.select(key, lit(side).alias("side")) for side, (df, _) in sides.items()
    ]
    count_exprs = [
        ceil(count_if(col("side") == side) / limit).alias(f"{side}_slices")
        for side, (_, limit) in sides.items()
    ]
    slice_counts = tagged_keys[0].union(tagged_keys[1]).groupBy(key).agg(*count_exprs)
    slice_counts = broadcast_if_small(
        *workspace.store(slice_counts.where("left_slices > 0 AND right_slices > 0"))
    )

    def group_by_tile(this_side: str, other_side: str) -> GroupedData:
        df, _ = sides[this_side]
        salted_df = join_null_safe(df, slice_counts, [key], "inner").select(
            *(col(name).alias(name) for name in df.columns),
            pmod(xxhash64(spread_by), f"{this_side}_slices").alias(
                f"{this_side}_slice"
            ),
            expr(f"explode(sequence(0L, {other_side}_slices - 1))").alias(
                f"{other_side}_slice"
            ),
        )
        return salted_df.groupBy(key, "left_slice", "right_slice")

    ship_library(slice_counts.sparkSession)
    arrow_schema = to_arrow_schema(schema_of(columns))

    def process_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        if not len(left_rows) or not len(right_rows):
            return arrow_schema.empty_table()
        return pa.Table.from_pydict(function(left_rows, right_rows), arrow_schema)

    tiles = group_by_tile("left", "right").cogroup(group_by_tile("right", "left"))
    return tiles.applyInArrow(process_tile, schema_of(columns))
