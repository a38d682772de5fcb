"""String helpers for blank values, URLs, slugs, and phone and email match keys."""

import re
import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    right,
    translate,
    when,
)

from feedloom.functions.columns import ColumnOrName, as_column

# Characters with the Unicode White_Space property. Spark's trim only removes spaces by default.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
PHONE_KEY_DIGITS = 9

_COMBINING_MARKS = range(0x300, 0x370)
_NOT_ALPHANUMERIC = "[^A-Za-z0-9]+"
_SLUG_INVALID_CHAR_PATTERN = r"[^a-z0-9_\t-\r ]"
_SLUG_SEPARATOR_PATTERN = r"[\t-\r ]+"


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_non_empty(text: ColumnOrName) -> Column:
    """Check whether a string has at least one character, including whitespace. Never null."""
    return coalesce(octet_length(text) > 0, lit(False))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or only whitespace. Never null."""
    return ~is_non_empty(strip(text))


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Avoids '$', which allows a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are unchanged."""
    return nullif(text, lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def first_non_empty(*columns: ColumnOrName) -> Column:
    """Return the first non-empty string, or null if there is none."""
    return coalesce(*map(empty_to_null, columns))


def absolute_url(base: str, path: ColumnOrName) -> Column:
    """Prefix `path` with `base` unless it is already an absolute URL."""
    path = as_column(path)
    return when(path.startswith("http"), path).otherwise(
        concat(lit(base.rstrip("/")), path)
    )


def sanitize(text: ColumnOrName) -> Column:
    """Convert a string to a table name of ASCII letters and digits joined by single underscores."""
    return btrim(regexp_replace(text, _NOT_ALPHANUMERIC, "_"), lit("_"))


def sanitize_name(name: str) -> str:
    """Apply the `sanitize` rules to a Python string."""
    return re.sub(_NOT_ALPHANUMERIC, "_", name).strip("_")


@cache
def _build_ascii_folding_table() -> tuple[str, str]:
    """Build `translate` arguments that map characters to their lowercase ASCII base letters."""
    char_map = {"/": "_"}
    for char in map(chr, range(0x10000)):
        base = unicodedata.normalize("NFD", char)[0]
        if base in string.ascii_letters:
            char_map[char] = base.lower()
    return "".join(char_map), "".join(char_map.values())


def slug(text: ColumnOrName) -> Column:
    """Convert to unaccented snake case, dropping letters with no ASCII base, such as 'đ'.

    Spark has no Unicode decomposition function. Since only the ASCII base letter is needed, a
    single `translate` is equivalent and keeps execution in the JVM.
    """
    cleaned = regexp_replace(
        translate(text, *_build_ascii_folding_table()), _SLUG_INVALID_CHAR_PATTERN, ""
    )
    return regexp_replace(cleaned, _SLUG_SEPARATOR_PATTERN, "_")


def slug_name(name: str) -> str:
    """Apply the `slug` rules to a column name."""
    cleaned = re.sub(
        _SLUG_INVALID_CHAR_PATTERN,
        "",
        name.translate(str.maketrans(*_build_ascii_folding_table())),
    )
    return re.sub(_SLUG_SEPARATOR_PATTERN, "_", cleaned)


def plain_words(text: ColumnOrName) -> Column:
    """Tokenize a string into lowercase ASCII-folded words, so 'Đỗ' becomes 'do'."""
    source_chars, target_chars = _build_ascii_folding_table()
    marks = "".join(map(chr, _COMBINING_MARKS))
    folded = translate(text, f"đĐ{source_chars}{marks}", f"dd{target_chars}")
    return regexp_extract_all(folded, lit("[a-z0-9]+"), 0)


def phone_key(phone: ColumnOrName) -> Column:
    """Extract the last nine digits so '+84…' and '0…' match; null if too short or all zeros."""
    digits = right(regexp_replace(phone, "[^0-9]", ""), lit(PHONE_KEY_DIGITS))
    is_valid = (length(digits) == PHONE_KEY_DIGITS) & (digits != "0" * PHONE_KEY_DIGITS)
    return when(is_valid, digits)


def email_key(email: ColumnOrName) -> Column:
    """Trim and lowercase an email address, returning null if it is blank."""
    return empty_to_null(lower(strip(email)))
