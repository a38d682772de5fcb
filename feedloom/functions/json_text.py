"""Strict JSON parsing.

Spark's parsers stop after the first value, so they accept `{"a": 1} junk` and concatenated records.
This module wraps the input in an array and appends a sentinel. The sentinel is the second element
only if the input is exactly one complete JSON value, and it is random so the input cannot spoof it.
"""

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    left,
    lit,
    parse_json,
    startswith,
    transform,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)

from feedloom.functions.columns import ColumnOrName

_MARKER = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
# Maps the first character of a JSON value to its type. Any other character starts a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "{": "object",
    "[": "list",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def parse_document(text: ColumnOrName) -> Column:
    """Parse arbitrary JSON into a variant for use with `is_valid_json` and `get_json_value`.

    If an object has duplicate keys, the last value is kept. Spark only supports this through a
    session config, so this function enables it on the active session.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return try_parse_json(concat(lit("["), text, lit(f',["{_MARKER}"]]')))


def is_valid_json(document: ColumnOrName) -> Column:
    """Check whether the document was parsed from exactly one complete JSON value. Never null."""
    return try_variant_get(document, "$[1][0]", "string").eqNullSafe(_MARKER)


def get_json_value(document: ColumnOrName, path: str, data_type: str) -> Column:
    """Extract a path such as '$.a.b' as `data_type`; null for invalid JSON or a failed cast."""
    value = try_variant_get(document, path.replace("$", "$[0]", 1), data_type)
    return when(is_valid_json(document), value)


def get_json_type(value: ColumnOrName) -> Column:
    """Classify valid JSON text as 'string', 'number', 'boolean', 'object', 'list' or 'null'."""
    types = create_map(
        *(lit(item) for entry in _JSON_TYPE_BY_FIRST_CHAR.items() for item in entry)
    )
    return coalesce(types[left(coalesce(value, lit("null")), lit(1))], lit("number"))


def string_of(value: ColumnOrName) -> Column:
    """Decode a valid JSON string literal, returning null for other JSON types."""
    unescaped = variant_get(parse_json(value), "$", "string")
    return when(startswith(value, lit('"')), unescaped)


def parse_record(text: ColumnOrName, schema_ddl: str) -> Column:
    """Parse exactly one JSON object using `schema_ddl`, returning null for any other input.

    Numbers read into string fields keep their original representation, so 5.0 stays distinct from
    5 and long ids do not lose precision.
    """
    parsed = from_json(
        concat(lit('{"pair":['), text, lit(f',{{"_end":"{_MARKER}"}}]}}')),
        f"pair array<struct<{schema_ddl}, _end string>>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_record(result: Column) -> Column:
        is_valid = result["unreadable"].isNull() & (
            get(result["pair"], 1)["_end"] == _MARKER
        )
        return when(is_valid, get(result["pair"], 0).dropFields("_end"))

    # Bind the result to a lambda variable so Spark parses once instead of once per reference.
    return get(transform(array(parsed), extract_record), 0)
