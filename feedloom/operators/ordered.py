"""Skew-resistant row numbering, lag/lead and as-of joins for groups of any size.

A standard window sorts each group in one task, which fails once a single conversation or product
accounts for a large share of a table. Here rows are range-partitioned by group and sort order, so
a large group spans as many range partitions (slices) as it needs. Windows run within each slice,
and values from other slices come from a summary with at most two rows per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)

from feedloom.functions.columns import ColumnOrName, as_column, quoted
from feedloom.functions.numbers import null_to_zero
from feedloom.operators.joins import join_null_safe
from feedloom.operators.projection import union_by_name
from feedloom.session import materialize, get_shuffle_partitions, write_scratch

_SLICE = "_slice"
_POSITION = "_place"
# `monotonically_increasing_id` stores the partition id above this many row counter bits.
_COUNTER_BITS = 33
# Sorting this many rows in one task is faster than repartitioning them.
ROWS_PER_TASK = 100_000


def _nearest_non_null(function: str, name: str, window: WindowSpec) -> Column:
    return expr(f"{function}({quoted(name)}) IGNORE NULLS").over(window)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned and sorted within their groups, ready for `scan`."""

    sliced: DataFrame
    keys: tuple[str, ...]
    border_groups: DataFrame
    partitioned: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[ColumnOrName],
        dedupe: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Self:
        """Range-partition and sort `df`. With no `keys`, all rows form a single group.

        `order` must be unique within a group. `dedupe` can enforce this; it receives the rows
        partitioned by `keys` and `order`.
        """
        sort_columns = [*keys, *order]
        # Range boundaries are sampled, so materialize the result before it is read twice.
        sorted_df = materialize(
            dedupe(df.repartitionByRange(*sort_columns))
            .sortWithinPartitions(*sort_columns)
            .withColumn(_POSITION, monotonically_increasing_id())
        )
        first_in_slice = col(_POSITION) % (1 << _COUNTER_BITS) == 0
        return cls(
            sliced=sorted_df.withColumn(
                _SLICE, shiftright(_POSITION, _COUNTER_BITS).cast("int")
            ),
            keys=tuple(keys),
            border_groups=sorted_df.where(first_in_slice).select(*keys),
        )

    @property
    def rows(self) -> DataFrame:
        """The rows, including any columns added by `scan`."""
        return self.sliced.drop(_SLICE, _POSITION)

    def in_slices(self, name: str) -> DataFrame:
        """Return the rows partitioned by slice, with the slice id in column `name`."""
        return (
            self._task_per_slice(self.sliced)
            .withColumnRenamed(_SLICE, name)
            .drop(_POSITION)
        )

    def at_border(self) -> Column:
        """Return a key predicate matching each slice's first group, plus rare hash collisions.

        Any group that does not match is contained in a single slice.
        """
        key_hash = xxhash64(struct(*self.keys))
        return key_hash.isin(
            [row[0] for row in self.border_groups.select(key_hash).collect()]
        )

    def where(self, condition: Column) -> Self:
        """Filter the rows for subsequent scans, preserving their order."""
        return replace(self, sliced=self.sliced.where(condition))

    def scan(
        self,
        *,
        number: str | None = None,
        running: Mapping[str, ColumnOrName] | None = None,
        previous: Mapping[str, ColumnOrName] | None = None,
        following: Mapping[str, ColumnOrName] | None = None,
    ) -> Self:
        """Add row numbers, running totals and lag/lead columns within each group.

        `number` names a 1-based row number column. Each entry of `running` adds the sum of its
        expression up to and including the row. Each entry of `previous` and `following` adds the
        nearest non-null value of its expression strictly before or after the row.
        """
        sums = {name: null_to_zero(value) for name, value in (running or {}).items()}
        if number:
            sums[number] = lit(1)
        previous, following = previous or {}, following or {}
        offset_funcs = dict.fromkeys(previous, "lag") | dict.fromkeys(following, "lead")
        df = self.sliced.withColumns(
            {
                name: as_column(value)
                for name, value in {**sums, **previous, **following}.items()
            }
        )
        slice_window = Window.partitionBy(*self.keys, _SLICE).orderBy(_POSITION)
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_exprs = {name: F.sum(name).over(running_window) for name in sums}
        local_exprs |= {
            name: _nearest_non_null(func, name, slice_window)
            for name, func in offset_funcs.items()
        }
        global_exprs = {
            name: col(name) + null_to_zero(col("_carried")[name]) for name in sums
        }
        global_exprs |= {
            name: coalesce(name, col("_carried")[name]) for name in offset_funcs
        }
        # Small enough to broadcast: only a slice's first and last groups can span other slices.
        carryover = broadcast(self._carried(df, list(sums), offset_funcs))
        slice_results = self._task_per_slice(df).withColumns(local_exprs)
        joined = join_null_safe(slice_results, carryover, [*self.keys, _SLICE], "left")
        return replace(
            self,
            sliced=joined.withColumns(global_exprs).drop("_carried"),
            partitioned=True,
        )

    def _task_per_slice(self, df: DataFrame) -> DataFrame:
        """Partition by slice id. Slices are equal in size; hashing would put several in a task."""
        if self.partitioned:
            return df
        return df.repartitionById(get_shuffle_partitions(df.sparkSession), _SLICE)

    def _carried(
        self, df: DataFrame, sums: list[str], offset_funcs: Mapping[str, str]
    ) -> DataFrame:
        """Compute each slice's carry-over values for groups that cross a slice boundary."""
        if self.keys:
            df = join_null_safe(
                df, broadcast(self.border_groups), self.keys, "left_semi"
            )
        boundary_aggs = {"lag": max_by, "lead": min_by}
        summaries = df.groupBy(*self.keys, _SLICE).agg(
            *(F.sum(name).alias(name) for name in sums),
            *(
                boundary_aggs[func](name, when(isnotnull(name), col(_POSITION))).alias(
                    name
                )
                for name, func in offset_funcs.items()
            ),
        )
        # These windows process one row per slice, even when the whole table is one group.
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        carryover = struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in sums),
            *(
                _nearest_non_null(func, name, group_window).alias(name)
                for name, func in offset_funcs.items()
            ),
        )
        return summaries.select(*self.keys, _SLICE, carryover.alias("_carried"))


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *,
    previous: Mapping[str, ColumnOrName],
    following: Mapping[str, ColumnOrName],
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add lag/lead columns as `OrderedGroups.scan` does, with a single shuffle for most rows.

    Groups no larger than the average shuffle partition or `task_rows` use a standard window. Only
    larger groups are sliced. There are fewer of those than tasks, so their keys can be broadcast.
    """
    values = {
        name: as_column(value) for name, value in {**previous, **following}.items()
    }
    offset_funcs = dict.fromkeys(previous, "lag") | dict.fromkeys(following, "lead")
    group_window = Window.partitionBy(*keys).orderBy(*order)
    offset_exprs = {
        name: _nearest_non_null(func, name, group_window)
        for name, func in offset_funcs.items()
    }

    df, row_count = write_scratch(df)
    skew_threshold = max(
        row_count // get_shuffle_partitions(df.sparkSession), task_rows
    )
    group_sizes = df.groupBy(*keys).agg(count("*").alias("_size"))
    hot_keys, num_hot_keys = write_scratch(
        group_sizes.where(col("_size") > skew_threshold).drop("_size")
    )
    if not num_hot_keys:
        return df.withColumns(values).withColumns(offset_exprs)
    regular_df, skewed_df = (
        join_null_safe(df, broadcast(hot_keys), keys, how)
        for how in ("left_anti", "left_semi")
    )
    sliced = OrderedGroups.of(skewed_df, keys, order).scan(
        previous=previous, following=following
    )
    return (
        regular_df.withColumns(values)
        .withColumns(offset_exprs)
        .unionByName(sliced.rows)
    )


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    at: str,
    valid_from: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Join each row to the latest version of its key with `valid_from` <= `at`.

    Rows with no such version, or with a null key or time, are kept with null version columns. Both
    sides are unioned into one timeline, which avoids joining each row to every version of its key.
    """
    value_columns = [name for name in versions.columns if name not in keys]
    version_events = versions.dropna(subset=[*keys, valid_from]).select(
        *keys,
        col(valid_from).alias("_time"),
        lit(False).alias("_asks"),
        struct(valid_from, *tie_breakers).alias("_tie"),
        struct(*value_columns).alias("_offer"),
    )
    # The hash lets the range partitioner split rows with the same key and time.
    lookup_events = df.withColumns(
        {"_time": col(at), "_asks": lit(True), "_spread": xxhash64(*df.columns)}
    )
    timeline = OrderedGroups.of(
        union_by_name([version_events, lookup_events]),
        keys,
        ["_time", "_asks", "_tie", "_spread"],
    )
    forward_filled = timeline.scan(previous={"_found": "_offer"}).rows
    return forward_filled.where("_asks").select(*df.columns, "_found.*")
