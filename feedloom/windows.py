"""Local time windows that limit the scope of a sync run."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import lit

from feedloom.functions.columns import ColumnOrName, as_column
from feedloom.functions.times import DAY, HOUR, UTC_OFFSET, time_literal


def local_now() -> datetime:
    """Return the current naive time in the business time zone, regardless of the host's zone."""
    return datetime.now(timezone(UTC_OFFSET)).replace(tzinfo=None)


@dataclass(frozen=True)
class TimeWindow:
    """A half-open interval `[start, end)` in local time. A bound of None means unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start >= self.end:
            raise ValueError(f"the window from {self.start} up to {self.end} is empty")

    @classmethod
    def days(cls, first_day: date | None, last_day: date | None) -> Self:
        """Create a window of whole local days from `first_day` to `last_day`, inclusive."""
        start = datetime.combine(first_day, time.min) if first_day else None
        end = datetime.combine(last_day, time.min) + DAY if last_day else None
        return cls(start, end)

    @classmethod
    def day(cls, day: date) -> Self:
        """Create a window covering one local day."""
        return cls.days(day, day)

    @classmethod
    def hour(cls, timestamp: datetime) -> Self:
        """Create a window covering the local hour that contains `timestamp`."""
        start = timestamp.replace(minute=0, second=0, microsecond=0)
        return cls(start, start + HOUR)

    @classmethod
    def lookback(cls, days: int, today: date) -> Self:
        """Create a window of `today` and the previous `days` days, to catch late-arriving data."""
        return cls.days(today - timedelta(days=days), today)

    def contains(self, time_col: ColumnOrName) -> Column:
        """Build the window's filter from plain comparisons, allowing Parquet predicate pushdown."""
        predicate = lit(True)
        if self.start:
            predicate &= as_column(time_col) >= time_literal(self.start)
        if self.end:
            predicate &= as_column(time_col) < time_literal(self.end)
        return predicate

    def touches(self, date_col: ColumnOrName) -> Column:
        """Return whether any part of a local date overlaps the window."""
        last_day = self.end and (self.end - timedelta.resolution).date()
        whole_days = self.days(self.start and self.start.date(), last_day)
        return whole_days.contains(as_column(date_col).cast("timestamp_ntz"))
