"""Build validity periods and sessions from timestamped observations."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, to_date

from feedloom.functions.columns import any_of
from feedloom.functions.times import SECOND, floor_time, seconds_between, time_literal
from feedloom.operators.ordered import OrderedGroups

# A filter with more ranges than this would cost more than it saves, so the closest ones are merged.
MAX_SPANS = 32


@dataclass(frozen=True)
class TimeRanges:
    """A small set of time ranges covering a batch, used to prune scans of a large table.

    An old outlier timestamp gets its own short range instead of widening the whole scan.
    """

    bounds: list[tuple[datetime, datetime]]

    @classmethod
    def of(cls, df: DataFrame, time_column: str) -> Self:
        """Build ranges covering `time_column`. Collects one row per calendar day to the driver."""
        daily_df = (
            df.where(isnotnull(time_column))
            .groupBy(to_date(time_column))
            .agg(F.min(time_column), F.max(time_column))
        )
        days = sorted(
            zip(*(times.to_pylist() for times in daily_df.toArrow().columns[1:]))
        )
        gap_indices = sorted(
            range(1, len(days)), key=lambda i: days[i - 1][1] - days[i][0]
        )
        splits = [0, *sorted(gap_indices[: MAX_SPANS - 1]), len(days)] if days else []
        return cls(
            [
                (days[start][0], days[end - 1][1])
                for start, end in zip(splits, splits[1:])
            ]
        )

    def contain(self, time_column: str, margin: timedelta = timedelta(0)) -> Column:
        """Return a pushdown-friendly predicate for timestamps within `margin` of any range."""
        return self.overlap(time_column, time_column, margin)

    def overlap(
        self, start_column: str, end_column: str, margin: timedelta = timedelta(0)
    ) -> Column:
        """Like `contain`, but match any part of the period [`start_column`, `end_column`]."""
        return any_of(
            (col(end_column) >= time_literal(lower) - margin)
            & (col(start_column) <= time_literal(upper) + margin)
            for lower, upper in self.bounds
        )


def build_validity_periods(
    observations_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Return one row per period in which a key's `value_columns` are unchanged (null-safe).

    Each key must have at most one observation per timestamp. Besides `keys` and `value_columns`,
    a period has a 1-based `period_no`, `valid_from`, and the next period's start and values as
    `valid_to` and `next_values`, which are null for the last period.
    """
    values_df = observations_df.select(
        *keys, time_column, struct(*value_columns).alias("_values")
    )
    periods = (
        OrderedGroups.of(values_df, keys, [time_column])
        .scan(previous={"_before": "_values"})
        .where(~col("_values").eqNullSafe(col("_before")))
        .scan(
            number="period_no",
            following={"valid_to": time_column, "next_values": "_values"},
        )
    )
    return periods.rows.select(
        *keys,
        "period_no",
        "_values.*",
        col(time_column).alias("valid_from"),
        "valid_to",
        "next_values"
    )


def bucket_events(
    events_df: DataFrame, keys: Sequence[str], time_column: str, gap: timedelta
) -> DataFrame:
    """Pre-aggregate events per key and time bucket of width `gap`, for `merge_sessions`.

    Events in the same bucket always belong to the same session, so even a hot key can be
    reduced to at most one row per bucket.
    """
    return (
        events_df.groupBy(*keys, floor_time(time_column, gap).alias("_slot"))
        .agg(
            F.min(time_column).alias("session_start"),
            F.max(time_column).alias("session_end"),
            count("*").alias("events"),
        )
        .drop("_slot")
    )


def merge_sessions(
    intervals_df: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge event buckets and existing sessions that overlap or are at most `gap` apart."""
    window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = seconds_between(max_previous_end, "session_start") > gap // SECOND
    return (
        intervals_df.withColumn("_opens", is_new_session)
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
        )
        .drop("_session")
    )
