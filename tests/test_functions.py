"""Test column functions against hand-computed values and standard library results.

All names, phone numbers and malformed strings are synthetic.
"""

import re
import unicodedata
from datetime import date, datetime
from hashlib import blake2b

import pytest
from pyspark.sql.functions import array, lit, unix_seconds

from feedloom.functions import json_text, keys, nested, numbers, text, times
from feedloom.windows import TimeWindow


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to values and collects the results."""

    def run(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn("value")).collect()]

    return run


@pytest.fixture
def check(apply):
    """Return a helper that asserts a column function maps each key of `cases` to its value."""

    def run(column_fn, cases, data_type="string"):
        assert dict(zip(cases, apply(column_fn, cases, data_type))) == cases

    return run


def test_blank_check_handles_unicode_whitespace(check):
    blanks = dict.fromkeys([None, "", " ", "\t\r\n", "\xa0\u3000"], True)
    check(text.is_blank, blanks | {"a": False, " 0 ": False, "\u200b": False})
    check(text.is_non_empty, {None: False, "": False, " ": True})
    check(text.strip, {"\xa0a b\n": "a b", None: None})


def test_builds_absolute_urls_and_sanitizes_table_names(check):
    check(
        lambda path: text.absolute_url("https://h.example//", path),
        {"/a": "https://h.example/a", "http://b": "http://b", None: None},
    )
    names = {
        "manual__2025-04-18T06:00 (lần 2)": "manual_2025_04_18T06_00_l_n_2",
        "?": "",
    }
    check(text.sanitize, names)
    assert {name: text.sanitize_name(name) for name in names} == names


def test_slug_matches_nfd_reference_for_every_character(apply):
    def build_reference_slug(name):
        ascii_name = "".join(
            c for c in unicodedata.normalize("NFD", name) if c.isascii()
        ).lower()
        cleaned = "".join(
            c
            for c in ascii_name.replace("/", "_")
            if c.isalnum() or c in "_ \t\n\v\f\r"
        )
        return re.sub(r"\s+", "_", cleaned)

    characters = [
        chr(codepoint)
        for codepoint in range(0x30000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    names = ["".join(characters[i : i + 500]) for i in range(0, len(characters), 500)]
    names += ["Đỗ Thị Lệ 🌸", " Quận/Huyện\t\n", unicodedata.normalize("NFD", "Nguyễn")]
    expected = [build_reference_slug(name) for name in names]
    assert (
        apply(text.slug, names) == [text.slug_name(name) for name in names] == expected
    )
    assert expected[-3:] == ["o_thi_le_", "_quan_huyen_", "nguyen"]


def test_plain_words_normalizes_accents_case_and_unicode_form(check):
    variants = ["Đỗ Thị Lệ", "đỗ thị, lệ 🌸", unicodedata.normalize("NFD", "ĐỖ THỊ LỆ")]
    check(text.plain_words, dict.fromkeys(variants, ["do", "thi", "le"]) | {"🌸": []})


def test_contact_keys(check):
    variants = dict.fromkeys(
        ["0912 000 001", "+84912000001", "912.000.001"], "912000001"
    )
    check(
        text.phone_key,
        variants | dict.fromkeys([None, "12345678", "1000000000", "١٢٣٤٥٦٧٨٩"]),
    )
    check(text.email_key, {" An@X.example\t": "an@x.example", " ": None})


def test_number_parsing_is_strict(check):
    invalid = dict.fromkeys(
        [None, "", " 1", "+1", "1.", ".5", "1e3", "1d", "NaN", "1,000", "5\n"]
    )
    check(numbers.parse_number, invalid | {"007": 7.0, "-2.50": -2.5})
    limits = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), str(2**63): None}
    check(numbers.parse_whole_number, invalid | limits | {"5.0": None})


def test_arithmetic(check):
    cases = {0: 0, 1: 1, 20: 1, 21: 2, 2**62 + 1: 2**62 // 20 + 1}
    check(lambda count: numbers.ceil_div(count, 20), cases, "bigint")
    check(
        lambda price: numbers.coalesce_non_zero(price, lit(9)),
        {None: 9, 0: 9, -1: -1},
        "int",
    )


def test_timestamp_parsing(check):
    invalid = [
        None,
        "",
        "2025-02-29T00:00:00",
        "2025-03-01 10:00:00",
        "2025-03-01T10:00:60",
    ]
    invalid += [
        "0000-01-01T00:00:00",
        "2025-03-01T10:00:00.",
        "2025-03-01T10:00:00.1234567",
    ]
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 0, 500_000)
    valid = {"2025-03-09T02:30:00.5": dst_gap_timestamp}
    with_offset = "2025-03-09T02:30:00.5+07:00"
    check(times.parse_local, dict.fromkeys([*invalid, with_offset]) | valid)
    truncated = dict.fromkeys(valid, datetime(2025, 3, 9, 2, 30))
    check(times.parse_local_seconds, dict.fromkeys([*invalid, with_offset]) | truncated)
    check(times.parse_before_offset, valid | {with_offset: dst_gap_timestamp})


def test_local_date_rolls_over_at_17_utc(check):
    check(
        times.parse_instant_as_local,
        {
            "2025-03-01T16:59:59.999Z": datetime(2025, 3, 1, 23, 59, 59, 999_000),
            "2025-03-01T17:00:00Z": datetime(2025, 3, 2),
            "2025-03-01T13:30:00-03:30": datetime(2025, 3, 2),
            "2025-03-01T17:00:00": None,
        },
    )


def test_day_first_date_parsing(check):
    invalid = dict.fromkeys(
        ["31/04/2025 08:00:00", "1/4/2025 08:00:00", "2025-04-01 08:00:00"]
    )
    valid = {"18/06/2024 18:50:29": datetime(2024, 6, 18, 18, 50, 29)}
    check(times.parse_day_first_time, invalid | valid)
    check(
        times.parse_day_first_date,
        {"29/02/2024": datetime(2024, 2, 29), "29/02/2025": None},
    )


def test_serial_dates_round_seconds_half_to_even(check):
    check(
        times.parse_serial_day,
        {
            "0": datetime(1899, 12, 30),
            "45717.00015625": datetime(2025, 3, 1, 0, 0, 14),
            "45717.00046875": datetime(2025, 3, 1, 0, 0, 40),
            "45717.999999999": datetime(2025, 3, 2),
            "100000": datetime(2173, 10, 14),
            **dict.fromkeys(["100000.01", "-0.5", "9" * 40, "01/03/2025", "", None]),
        },
    )


def test_period_bounds_and_formats_ignore_session_timezone(apply):
    def format_timestamp(timestamp):
        hour_start = times.floor_time(timestamp, times.HOUR)
        day_end = times.period_end(times.floor_time(timestamp, times.DAY), times.DAY)
        return array(
            times.format_hour_path(timestamp),
            times.format_day_first(hour_start),
            times.format_iso(times.floor_time(timestamp)),
            times.format_utc(day_end),
            unix_seconds(times.to_instant(hour_start)).cast("string"),
        )

    timestamps = [
        datetime(2025, 3, 9, 2, 30, 5, 7),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    recent, pre_epoch = apply(format_timestamp, timestamps, "timestamp_ntz")
    assert recent == [
        "2025/03/09/02",
        "09/03/2025 02:00:00",
        "2025-03-09T02:30:05.000000",
        "2025-03-09T16:59:59.999999Z",
        "1741460400",
    ]
    assert pre_epoch[2] == "1969-12-31T23:59:59.000000"


def test_time_windows_include_start_and_exclude_end(check):
    window = TimeWindow.lookback(1, date(2025, 4, 2))
    in_window = {
        datetime(2025, 4, 1): True,
        datetime(2025, 4, 2, 23, 59, 59, 999_999): True,
    }
    check(window.contains, in_window | {datetime(2025, 4, 3): False}, "timestamp_ntz")
    assert TimeWindow.hour(datetime(2025, 4, 1, 23, 30)).end == datetime(2025, 4, 2)
    with pytest.raises(ValueError, match="empty"):
        TimeWindow.days(date(2025, 4, 2), date(2025, 4, 1))


def test_nested_values(apply):
    arrays = [None, [], [None, ("a",), (None,), ("a",)]]
    field_values = apply(
        lambda items: nested.pluck(items, "x"), arrays, "array<struct<x string>>"
    )
    assert field_values == [[], [], ["a", "a"]]
    maps = [None, {"b": "2"}, {"a": None, "b": "2"}, {"a": "", "b": "2"}]
    map_values = apply(
        lambda entries: nested.get_entry_with_fallback(entries, "a", "b"),
        maps,
        "map<string,string>",
    )
    assert map_values == [None, "2", None, ""]
    projected = apply(
        lambda s: nested.keep_fields(s, "x"), [None, (None, 1)], "struct<x int, y int>"
    )
    assert projected == [None, (None,)]
    assert apply(
        nested.sum_elements, [None, [], [1.0, None, 2.0]], "array<double>"
    ) == [0, 0, 3]


BROKEN_JSON = [
    None,
    "",
    '{"a": 1',
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    '{"a": 1}, {"a": 2}',
    '{"a": 1}]',
    '{"a": 1,}',
    "{'a': 1}",
    '{"a": NaN}',
    '{"b": tru, "a": 1}',
    '{"a": 1, "b": [1, }',
    '{"a": 1},null]} junk',
    '{"a": 1},0] junk',
    '{"a": 1},["x"]] junk',
    '{"a": 1},{"_end": "x"}]} junk',
]


def test_json_parsing_requires_single_complete_value(check):
    check(
        lambda value: json_text.get_json_value(
            json_text.parse_document(value), "$", "string"
        ),
        dict.fromkeys(BROKEN_JSON) | {' {"a": null} ': '{"a":null}', "[1]": "[1]"},
    )
    check(
        lambda value: json_text.parse_record(value, "a string"),
        dict.fromkeys([*BROKEN_JSON, "null", "5", '[{"a": 1}]'])
        | {"{}": (None,), '{"a": 5.0}': ("5.0",), '{"a": "007", "z": {}}': ("007",)},
    )


def test_duplicate_json_key_uses_last_value_regardless_of_session_config(
    check, spark_settings
):
    spark_settings({"spark.sql.variant.allowDuplicateKeys": "false"})
    check(
        lambda value: json_text.get_json_value(
            json_text.parse_document(value), "$.a", "int"
        ),
        {'{"a": 1, "a": 2}': 2},
    )


def test_surrogate_keys_are_blake2b_digests(check):
    ids = ["m_1", " M_1", "Lệ 🌸"]
    digests = {key: blake2b(key.encode(), digest_size=16).hexdigest() for key in ids}
    check(keys.hex_key, digests | {"": "cae66941d9efbd404e4d88758ea67670", None: None})
    decimal_digests = {
        key: str(int(blake2b(key.encode(), digest_size=8).hexdigest(), 16))
        for key in ids
    }
    check(
        keys.short_number,
        {key: digest[-16:].lstrip("0") for key, digest in decimal_digests.items()},
    )
