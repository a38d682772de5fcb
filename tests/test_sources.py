"""Test landing zone, CSV, workbook and sheet sources. All data and corrupt files are synthetic."""

import csv
import io
import json
import random
import zipfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, spark_partition_id, when

from feedloom.plans import uploads
from feedloom.plans.attendance import Checkins
from feedloom.plans.audit import all_rejects
from feedloom.plans.crm import Deals
from feedloom.plans.landed import read_landed_lineage, sync_landed
from feedloom.plans.spa import SpaCustomers, SpaServices
from feedloom.plans.sync import Run
from feedloom.reports.sheets import sheet_folder_table
from feedloom.reports.sheets_sql import NORMALIZED_ROWS
from feedloom.session import Workspace
from feedloom.sources import sheets
from feedloom.sources.delimited import read_delimited
from feedloom.sources.feeds import CRM_OBJECTS, SHEET_ROWS, Feeds
from feedloom.sources.landing import LandingZone
from feedloom.sources.lines import read_numbered_lines
from feedloom.sources.uploads import list_uploads
from feedloom.sources.workbooks import read_workbooks
from feedloom.windows import TimeWindow
from tests.comparing import run_duckdb, collect_sorted
from tests.made_up import april, make_delivery, sheet, write_workbook


def test_landing_zone_round_trips_records(spark, odd_dir, tmp_path):
    records_df = Feeds(spark, odd_dir).read(CRM_OBJECTS)
    zone = LandingZone(spark, str(tmp_path), CRM_OBJECTS.schema)
    assert zone.land(records_df, "object_type") == records_df.count()
    assert sorted(map(repr, zone.read().collect())) == sorted(
        map(repr, records_df.collect())
    )
    assert (
        zone.read(kind="a/b=c").count()
        == records_df.where("object_type = 'a/b=c'").count()
        > 0
    )
    text = "".join(
        path.read_text("utf-8") for path in tmp_path.glob("data-*/*/*/*.json")
    )
    assert "Đỗ Thị/Lệ 🌸" in text


def test_landing_a_day_again_overwrites_only_that_partition(spark, feeds_of, tmp_path):
    def make_deals_df(*rows):
        deals = [
            make_delivery(seq, fetched_at, object_type="deals")
            for seq, fetched_at in rows
        ]
        return feeds_of(crm_objects=deals).read(CRM_OBJECTS)

    zone = LandingZone(spark, str(tmp_path), CRM_OBJECTS.schema)
    zone.land(make_deals_df((1, april(1)), (2, april(2))), "object_type")
    end_of_day = datetime(2025, 4, 2, 23, 59, 59, 999_999)
    zone.land(make_deals_df((3, end_of_day)), "object_type")
    failing_df = make_deals_df((4, april(1))).where(
        "assert_true(seq < 0, 'lost') IS NULL"
    )
    with pytest.raises(Exception, match="lost"):
        zone.land(failing_df, "object_type")
    assert collect_sorted(zone.read(), "seq", "fetched_at") == [
        (1, april(1)),
        (3, end_of_day),
    ]
    assert collect_sorted(zone.read(day=date(2025, 4, 1)), "seq") == [(1,)]
    assert zone.read(kind="tickets").isEmpty()


def test_landed_folders_load_in_file_and_line_order(spark, warehouse, tmp_path):
    def make_checkin(name):
        time = "01/04/2025 08:00:00"
        fields = {
            "FaceId": 7,
            "FacePersonId": "p",
            "CheckinTimeStr": time,
            "EmployeeName": name,
        }
        return json.dumps(fields)

    deal_template = '{"object_id": "1", "properties": {"dealname": "%s"}}'
    files = {
        "checkin/2025/04/01/09/door_9.json": [make_checkin("early")],
        "checkin/2025/04/01/09/door_10.json": [
            make_checkin("first"),
            "",
            make_checkin("last"),
            "{",
        ],
        "checkin/2025/04/01/10/door_1.json": [make_checkin("next hour")],
        "deals/2025/04/01/1.json": [deal_template % "old", "{}", deal_template % "new"],
        "deals/2025/04/02/1.json": [deal_template % "next day"],
    }
    for name, lines in files.items():
        (tmp_path / "landed" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landed" / name).write_text("\n".join(lines))

    def sync_and_collect_names(window):
        sync_landed(Run(Feeds(spark, str(tmp_path / "landed"), window), warehouse))
        names_df = Checkins().read(warehouse).select("employee_name")
        return collect_sorted(
            names_df.union(Deals().read(warehouse).select("deal_name"))
        )

    assert sync_and_collect_names(TimeWindow.hour(april(1, 9))) == [("last",)]
    assert collect_sorted(read_landed_lineage(warehouse), "file_no", "line_no") == [
        (10, 3)
    ]
    assert sync_and_collect_names(TimeWindow.day(date(2025, 4, 1))) == [
        ("new",),
        ("next hour",),
    ]
    assert collect_sorted(all_rejects(warehouse), "reason") == [
        ("blank",),
        ("corrupt",),
        ("object_id",),
    ]


def test_line_numbers_are_continuous_across_file_splits(
    spark, spark_settings, tmp_path
):
    spark_settings({"spark.sql.files.maxPartitionBytes": "3000"})
    (tmp_path / "numbers").write_text("\n".join(map(str, range(1, 5001))))
    with Workspace(spark, "test") as workspace:
        lines_df = read_numbered_lines(spark, workspace, str(tmp_path), [str(tmp_path)])
        assert collect_sorted(lines_df, "line_no", "line_text") == [
            (n, str(n)) for n in range(1, 5001)
        ]


@pytest.mark.parametrize("split_bytes", ["1g", "10000"], ids=["whole", "split"])
def test_csv_round_trips_arbitrary_cell_values(
    spark, spark_settings, tmp_path, split_bytes
):
    spark_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": split_bytes,
        }
    )
    rng = random.Random(1)
    tokens = ["007", "+84", *'",\n\r \\\0#đ🌸\u2028', "\r\n"]
    rows = [
        ["header"],
        ["x" * 140_000, "many\nlines\n" * 3000, '"' * 9000, *["wide"] * 5000],
    ]
    for _ in range(3000):
        rows.append(
            ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(3)]
        )
    files = {
        "khách hàng/a+b%.csv": ("\n", "utf-8"),
        "windows.csv": ("\r\n", "utf-8-sig"),
    }
    (tmp_path / "khách hàng").mkdir()
    for name, (line_ending, encoding) in files.items():
        with open(tmp_path / name, "w", newline="", encoding=encoding) as file:
            csv.writer(file, lineterminator=line_ending).writerows(rows)
    (tmp_path / "z.csv").write_text("tiny")

    non_blank_rows = [row for row in rows if "".join(row).strip()]
    trimmed_rows = [
        row[: max(i for i, cell in enumerate(row, 1) if cell)] for row in non_blank_rows
    ]
    expected = [
        (name, *record) for name in files for record in enumerate(trimmed_rows, 1)
    ]
    records_df = read_delimited(spark, str(tmp_path))
    assert collect_sorted(records_df, "file_path", "row_no", "cells") == [
        *expected,
        ("z.csv", 1, ["tiny"]),
    ]


@pytest.mark.parametrize("split_bytes", ["1g", "7"], ids=["whole", "split"])
def test_csv_parsing_is_independent_of_split_size(
    spark, spark_settings, tmp_path, split_bytes
):
    spark_settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    files = {
        "after.csv": b'h\n"a"b;1\n',
        "inches.csv": b'TV;55" wide\n"two\nlines";say ""\n',
        "latin.csv": b"h\ncaf\xe9\n",
        "mac.csv": b"a;b\r1;2\r\r3;4\r",
        "open.csv": b'h;i\n"open;1\n2;3\n',
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    records_df = read_delimited(spark, str(tmp_path), delimiter=";")
    assert collect_sorted(records_df, "file_path", "row_no", "cells") == [
        ("after.csv", 0, ["line 2 is malformed"]),
        ("inches.csv", 1, ["TV", '55" wide']),
        ("inches.csv", 2, ["two\nlines", 'say ""']),
        ("latin.csv", 0, ["line 2 is malformed"]),
        ("mac.csv", 1, ["a", "b"]),
        ("mac.csv", 2, ["1", "2"]),
        ("mac.csv", 3, ["3", "4"]),
        ("open.csv", 0, ["line 2 never closes"]),
    ]


def test_csv_parsing_matches_stdlib_on_random_files(spark, tmp_path):
    rng, expected = random.Random(2), []
    for name in (f"{number:03}.csv" for number in range(300)):
        text = "".join(rng.choices('aa,,""\n\r', k=rng.randrange(1, 14)))
        (tmp_path / name).write_text(text, newline="")
        try:
            reader = csv.reader(io.StringIO(text, newline=""), strict=True)
            rows = [row for row in reader if "".join(row).strip()]
        except csv.Error:
            expected.append((name, 0, None))
            continue
        widths = [max(i for i, cell in enumerate(row, 1) if cell) for row in rows]
        expected += [(name, n + 1, row[: widths[n]]) for n, row in enumerate(rows)]
    cells = when(col("row_no") > 0, col("cells"))
    assert (
        collect_sorted(
            read_delimited(spark, str(tmp_path)), "file_path", "row_no", cells
        )
        == expected
    )


def test_workbook_sheet_selection_scientific_notation_and_1904_dates(spark, tmp_path):
    row_xml = '<row><c s="1"><v>44255</v></c><c><v>9.12345678E8</v></c><c><v>2.5E-1</v></c></row>'
    write_workbook(tmp_path / "a.xlsx", row_xml, settings='date1904="1"')
    files = list_uploads(spark, str(tmp_path), "*.xlsx")
    assert read_workbooks(files).first().cells == [
        "01/03/2025 00:00:00",
        "912345678",
        "0.25",
    ]
    assert [
        collect_sorted(read_workbooks(files, sheet_no), "row_no") for sheet_no in (2, 3)
    ] == [[], [(0,)]]


def test_workbook_reader_decodes_all_cell_types(spark, tmp_path):
    rows_xml = """
        <row r="1"><c r="A1" t="s"><v>1</v></c><c r="C1" t="s"><v>0</v></c></row>
        <row r="4">
            <c r="A4"><f>1+1</f><v>45717.5</v></c><c t="b"><v>1</v></c><c s="3"/>
            <c r="AA4" t="inlineStr"><is><t> _x000D_&amp;_xD83C__xDF38_</t></is></c>
        </row>
        <row/>
        <row><c s="1"><v>45717</v></c><c s="2"><v>45717.9999999</v></c><c s="3"><v>2</v></c></row>
    """
    shared_strings = "<si><t>007</t></si><si><r><t>Mã </t></r><r><t>SP</t></r><rPh><t>no</t></rPh></si>"
    write_workbook(tmp_path / "product" / "a.xlsx", rows_xml, shared_strings)
    decoded_df = read_workbooks(list_uploads(spark, str(tmp_path), "*.xlsx"))
    assert decoded_df.schema.simpleString() == SHEET_ROWS.schema.simpleString()
    assert collect_sorted(decoded_df, "row_no", "cells") == [
        (1, ["Mã SP", None, "007"]),
        (4, ["45717.5", "TRUE", *[None] * 24, " \r&🌸"]),
        (5, []),
        (6, ["01/03/2025 00:00:00", "02/03/2025 00:00:00", "2"]),
    ]


def test_corrupt_workbook_yields_no_header_and_does_not_block_other_files(
    spark, tmp_path
):
    row_xml = "<row><c><v>1</v></c></row>"
    write_workbook(tmp_path / "good.xlsx", row_xml)
    write_workbook(tmp_path / "cut.xlsx", row_xml * 5000 + "<row><c>")
    (tmp_path / "text.xlsx").write_text("no workbook")
    zipfile.ZipFile(tmp_path / "hollow.xlsx", "w").close()
    decoded_df = read_workbooks(list_uploads(spark, str(tmp_path), "*.xlsx"))
    assert collect_sorted(decoded_df.where("row_no <= 1"), "file_path", "row_no") == [
        ("cut.xlsx", 0),
        ("good.xlsx", 1),
        ("hollow.xlsx", 0),
        ("text.xlsx", 0),
    ]


def test_sheets_to_table_aligns_columns_by_header(feeds_of):
    ragged = sheet(
        "a", april(1), ["SĐT", " "], ["1"], [None, "2", "cut"], [" ", "", "beyond"]
    )
    duplicate_headers = sheet(
        "b", april(1), ["a.b", "SĐT", "SĐT"], ["x", "left", "right"]
    )
    unknown_headers = sheet("c", april(1), [str(n) for n in range(2500)], ["only"])
    df = feeds_of(sheet_rows=ragged + duplicate_headers + unknown_headers).read(
        SHEET_ROWS
    )
    result_df = sheets.sheets_to_table(df, ["SĐT"])
    assert result_df.columns[3:] == ["SĐT", "other_columns"]
    assert [row[3:] for row in collect_sorted(result_df)] == [
        ("1", {"col_2": ""}),
        ("", {"col_2": "2"}),
        ("left", {"a.b": "x"}),
        (None, {str(n): "" if n else "only" for n in range(2500)}),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_sheet_folder_table_matches_brute_force(spark, request, folder):
    feed_dir = request.getfixturevalue(folder)
    reference_sql = (
        f"FROM ({NORMALIZED_ROWS}) WHERE file_path LIKE 'customer/%' ORDER BY 1, 2, 3"
    )
    rows = [
        tuple(row.values()) for row in run_duckdb(reference_sql, feed_dir).to_pylist()
    ]
    expected = []
    for *row_key, headers, cells, _, _ in rows:
        cells_by_header = {header: cells[headers.index(header)] for header in headers}
        declared_values = [
            cells_by_header.pop(header, None) for header in SpaCustomers.headers
        ]
        expected.append((*row_key, *declared_values, cells_by_header))
    result_df = sheet_folder_table(spark, feed_dir)
    assert (
        collect_sorted(result_df) == expected and "ma_khach_hang" in result_df.columns
    )


def test_large_file_is_distributed_across_partitions(spark, like_a_cluster):
    row_count = 20 * sheets.ROWS_PER_BLOCK
    df = spark.range(1, row_count + 1).selectExpr(
        "'big' AS file_path",
        "timestamp_ntz'2025-04-01' AS fetched_at",
        "int(id) AS row_no",
        "array(if(id = 1, 'H', string(id))) AS cells",
    )
    values_df = sheets.select_by_header(df, {"H": "value"}).where(
        "value = string(row_no)"
    )
    counts_df = (
        values_df.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    partition_sizes = [size for (size,) in collect_sorted(counts_df, "count")]
    assert (
        sum(partition_sizes) == row_count - 1 and max(partition_sizes) < row_count / 3
    )


def test_large_workbook_is_distributed_across_partitions(
    warehouse, tmp_path, monkeypatch, like_a_cluster
):
    def make_row(*cells):
        return (
            f"<row>{''.join(f'<c><is><t>{cell}</t></is></c>' for cell in cells)}</row>"
        )

    def get_max_group_size(df, group_col):
        counts_df = df.select(group_col.alias("part")).groupBy("part").count()
        return counts_df.agg(F.max("count")).first()[0]

    class SpaServicesSpy(SpaServices):
        def parse(self, extracted):
            max_rows["stored"] = get_max_group_size(extracted, input_file_name())
            return super().parse(extracted)

        def accepted_rows(self, parsed, files):
            accepted_df = super().accepted_rows(parsed, files)
            max_rows["accepted"] = get_max_group_size(accepted_df, spark_partition_id())
            return accepted_df

    max_rows, upload_dir = {}, tmp_path / "drop"
    services_xml = "".join(make_row(f"S{n}", "name", "group") for n in range(300))
    write_workbook(
        upload_dir / "service" / "large.xlsx",
        make_row(*SpaServices.headers) + services_xml,
    )
    rejected_xml = make_row("Mã dịch vụ") + "".join(
        make_row(f"R{n}") for n in range(30)
    )
    write_workbook(upload_dir / "service" / "refused.xlsx", rejected_xml)
    monkeypatch.setattr(sheets, "ROWS_PER_BLOCK", 10)
    monkeypatch.setattr(uploads, "_LOADS", [SpaServicesSpy])
    outcomes_df, _ = uploads.load_uploads(
        Run(Feeds(warehouse.spark, str(upload_dir)), warehouse)
    )
    assert collect_sorted(outcomes_df, "status", "data_rows") == [
        ("Fail", 30),
        ("Success", 300),
    ]
    assert SpaServices().read(warehouse).count() == 300
    assert max_rows["stored"] < 100 and max_rows["accepted"] < 100
