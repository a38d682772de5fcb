"""Timestamp parsing, conversion and formatting.

Local times are `timestamp_ntz` values in UTC+7, which has no daylight saving time (DST). These
helpers are independent of the session time zone. They avoid `date_trunc` and `date_format`, which
convert through the session time zone and shift wall-clock times that fall in a DST gap.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    datediff,
    day,
    extract,
    floor,
    format_string,
    hour,
    isnotnull,
    lit,
    minute,
    month,
    regexp_replace,
    second,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    to_date,
    trunc,
    unix_micros,
    when,
    year,
)

from feedloom.functions.columns import ColumnOrName, as_column
from feedloom.functions.numbers import cast_matching
from feedloom.functions.text import is_full_match

UTC_OFFSET = timedelta(hours=7)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Spreadsheet serial dates count days from this epoch. Values above the limit are invalid.
SERIAL_DATE_EPOCH = datetime(1899, 12, 30)
SERIAL_DAY_LIMIT = 100_000

_EPOCH = datetime(1970, 1, 1)
_ISO_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"
_DAY_FIRST_TIMESTAMP_PATTERN = r"\A(\d\d)/(\d\d)/(?!0000)(\d{4}) (\d\d:\d\d:\d\d)\z"


def time_literal(moment: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Plain `lit` would apply the system time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def parse_local(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` with up to six fractional digits; null for any other input."""
    return cast_matching(text, _ISO_TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_local_seconds(text: ColumnOrName) -> Column:
    """Parse like `parse_local`, truncating to whole seconds."""
    truncated_ts = substring_index(text, ".", 1).try_cast("timestamp_ntz")
    return when(is_full_match(text, _ISO_TIMESTAMP_PATTERN), truncated_ts)


def parse_before_offset(text: ColumnOrName) -> Column:
    """Parse a local ISO timestamp, ignoring the offset suffix from the first '+' onward."""
    return parse_local(substring_index(text, "+", 1))


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp ending in 'Z' or an offset as an instant; null for any other input."""
    return cast_matching(
        text, rf"{_ISO_TIMESTAMP_PATTERN}(Z|[+-]\d\d:\d\d)", "timestamp"
    )


def parse_instant_as_local(text: ColumnOrName) -> Column:
    """Parse with `parse_instant` and convert to the local business time zone."""
    return to_wall_clock(parse_instant(text))


def parse_day_first_time(text: ColumnOrName) -> Column:
    """Parse `dd/MM/yyyy HH:mm:ss`; null for other formats and invalid dates."""
    iso_text = regexp_replace(text, _DAY_FIRST_TIMESTAMP_PATTERN, "$3-$2-$1 $4")
    return when(
        as_column(text).rlike(_DAY_FIRST_TIMESTAMP_PATTERN),
        iso_text.try_cast("timestamp_ntz"),
    )


def parse_day_first_date(text: ColumnOrName) -> Column:
    """Parse `dd/MM/yyyy` as a timestamp at midnight; null for any other input."""
    return parse_day_first_time(concat(text, lit(" 00:00:00")))


def parse_serial_day(text: ColumnOrName) -> Column:
    """Parse a spreadsheet serial date, rounding half to even to the nearest second."""
    days = cast_matching(text, r"-?[0-9]+(\.[0-9]+)?", "decimal(31,25)")
    seconds = bround(days * lit(DAY // SECOND).cast("decimal(5,0)")).cast("bigint")
    parsed_ts = timestamp_add("SECOND", seconds, time_literal(SERIAL_DATE_EPOCH))
    return when(days.between(0, SERIAL_DAY_LIMIT), parsed_ts)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start` in seconds, as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring time of day."""
    return datediff(to_date(end), to_date(start))


def to_wall_clock(instant: ColumnOrName, offset: timedelta = UTC_OFFSET) -> Column:
    """Convert an instant to wall-clock time at the given UTC offset."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), time_literal(_EPOCH + offset)
    )


def to_instant(local_ts: ColumnOrName) -> Column:
    """Convert a local timestamp to an instant, for watermarks, `unix_seconds` and `unix_millis`."""
    return timestamp_seconds(
        seconds_between(time_literal(_EPOCH + UTC_OFFSET), local_ts)
    )


def floor_time(moment: ColumnOrName, interval: timedelta = SECOND) -> Column:
    """Round a timestamp down to a whole-second `interval`, such as a second, hour or day."""
    origin = time_literal(datetime.min)
    interval_seconds = interval // SECOND
    bucket_index = floor((as_column(moment) - origin).cast("bigint") / interval_seconds)
    return origin + (bucket_index * interval_seconds).cast("interval second")


def period_end(start: ColumnOrName, duration: timedelta) -> Column:
    """Return the last microsecond of the period that begins at `start`."""
    return timestamp_add(
        "MICROSECOND", lit(duration // timedelta.resolution - 1), start
    )


def month_start(moment: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(moment), "month")


def _format(moment: ColumnOrName, template: str) -> Column:
    """Format a timestamp. Template arguments 1-7: year, month, day, hour, minute, second, micros."""
    fields = [func(moment) for func in (year, month, day, hour, minute, second)]
    micros = (extract(lit("SECOND"), moment) % 1 * 1_000_000).cast("int")
    return when(isnotnull(moment), format_string(template, *fields, micros))


def format_day_path(moment: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy/MM/dd`."""
    return _format(moment, "%1$04d/%2$02d/%3$02d")


def format_hour_path(moment: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy/MM/dd/HH`."""
    return _format(moment, "%1$04d/%2$02d/%3$02d/%4$02d")


def format_day_first(moment: ColumnOrName) -> Column:
    """Format a timestamp as `dd/MM/yyyy HH:mm:ss`."""
    return _format(moment, "%3$02d/%2$02d/%1$04d %4$02d:%5$02d:%6$02d")


def format_iso(moment: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-ddTHH:mm:ss` with six fractional digits."""
    return _format(moment, "%1$04d-%2$02d-%3$02dT%4$02d:%5$02d:%6$02d.%7$06d")


def format_utc(local_ts: ColumnOrName) -> Column:
    """Format a local timestamp as a UTC string, such as 2025-03-01T16:59:59.999999Z."""
    return concat(
        format_iso(to_wall_clock(to_instant(local_ts), timedelta(0))), lit("Z")
    )
