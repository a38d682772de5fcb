"""DuckDB SQL expressions for the feed parsing and normalization rules.

The `*_sql` modules next to the jobs use these to build a plain SQL reference implementation of each
job, independent of Spark. The tests compare the Spark and DuckDB results.
"""

LATEST_DELIVERY_ORDER = "fetched_at DESC, seq DESC"

_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
_TIME_OF_DAY_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT" + _TIME_OF_DAY_PATTERN + r"(\.\d{1,6})?"


def latest_per_key(source: str, keys: str, order: str = LATEST_DELIVERY_ORDER) -> str:
    """Build a subquery that keeps the first row per key, sorted by `order` with nulls last."""
    return f"(FROM {source} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1)"


def blank(text: str) -> str:
    """Check whether a string is null, empty or only whitespace."""
    return f"(NOT regexp_matches(coalesce({text}, ''), '[^{_WHITESPACE_CHARS}]'))"


def strip_whitespace(text: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def is_non_empty(text: str) -> str:
    """Check whether a string is neither null nor empty."""
    return f"(coalesce({text}, '') <> '')"


def _cast_matching(text: str, pattern: str, data_type: str) -> str:
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS {data_type}), NULL)"


def number(text: str, data_type: str = "DOUBLE") -> str:
    """Parse a numeric string as `data_type`."""
    return _cast_matching(text, r"-?\d+(\.\d+)?", data_type)


def whole_number(text: str) -> str:
    """Parse digits with an optional minus sign as a 64-bit integer."""
    return _cast_matching(text, r"-?\d+", "BIGINT")


def local_time(text: str) -> str:
    """Parse an ISO timestamp that has no time zone."""
    return f"if({text} LIKE '0000%', NULL, {_cast_matching(text, _ISO_TIMESTAMP_PATTERN, 'TIMESTAMP')})"


def time_before_offset(text: str) -> str:
    """Parse a local ISO timestamp, ignoring everything from the first '+' onward."""
    return local_time(f"split_part({text}, '+', 1)")


def truncate_to_seconds(text: str) -> str:
    """Parse an ISO timestamp that has no time zone and truncate it to whole seconds."""
    return f"date_trunc('second', {local_time(text)})"


def instant(text: str, hours_ahead: int = 7) -> str:
    """Parse a zoned ISO timestamp and convert it to wall-clock time at UTC+`hours_ahead`."""
    parsed_ts = _cast_matching(
        text, _ISO_TIMESTAMP_PATTERN + r"(Z|[+-]\d\d:\d\d)", "TIMESTAMPTZ"
    )
    local_ts = f"make_timestamp(epoch_us({parsed_ts})) + INTERVAL {hours_ahead} HOUR"
    return f"if({text} LIKE '0000%', NULL, {local_ts})"


def day_first_time(text: str) -> str:
    """Parse a `dd/MM/yyyy HH:mm:ss` timestamp."""
    pattern = r"\d\d/\d\d/\d{4} " + _TIME_OF_DAY_PATTERN
    return f"""if(regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '%/0000 %',
        try_strptime({text}, '%d/%m/%Y %H:%M:%S'), NULL)"""


def day_first_date(text: str) -> str:
    """Parse a `dd/MM/yyyy` date as a timestamp at midnight."""
    return day_first_time(f"({text} || ' 00:00:00')")


def serial_day(text: str) -> str:
    """Parse a serial date (days since 1899-12-30), rounding half to even to the nearest second."""
    days = number(text, "DECIMAL(30, 20)")
    seconds = f"({days} * 86400::DECIMAL(5, 0))"
    rounded = f"floor({seconds} + 0.5)::BIGINT - ({seconds} % 2 = 0.5)::INT"
    return f"if({days} BETWEEN 0 AND 100000, TIMESTAMP '1899-12-30' + to_seconds({rounded}), NULL)"


def phone_key(text: str) -> str:
    """Extract a phone number's last nine digits; null if there are fewer or all are zero."""
    digits = f"regexp_extract(regexp_replace({text}, '[^0-9]', '', 'g'), '[0-9]{{9}}$')"
    return f"nullif(nullif({digits}, ''), '000000000')"


def slug(text: str) -> str:
    """Convert a string to snake case with accents removed."""
    folded = rf"lower(regexp_replace(strip_accents({text}), '[^\x00-\x7f]', '', 'g'))"
    cleaned = (
        rf"regexp_replace(replace({folded}, '/', '_'), '[^a-z0-9_\t-\r ]', '', 'g')"
    )
    return rf"regexp_replace({cleaned}, '[\t-\r ]+', '_', 'g')"
