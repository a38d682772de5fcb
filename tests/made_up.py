"""Test feed builders. All names, phone numbers, messages and malformed text are synthetic."""

import json
import random
import zipfile
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feedloom.plans.sheets import Leads, SatisfactionAnswers
from feedloom.plans.spa import EXPORTS
from feedloom.sources.feeds import ALL_FEEDS, Feed


def april(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, 4, day, hour, minute)


def make_delivery(seq: int, fetched_at: datetime, **columns: object) -> dict:
    return {"seq": seq, "fetched_at": fetched_at, **columns}


def sheet(file_path: str, fetched_at: datetime, *rows: list) -> list[dict]:
    return [
        {
            "file_path": file_path,
            "fetched_at": fetched_at,
            "row_no": row_no,
            "cells": cells,
        }
        for row_no, cells in enumerate(rows, start=1)
    ]


def land(folder: Path | str, feed: Feed, rows: list[dict]) -> None:
    """Append one Parquet file to a feed. Columns missing from the rows are written as null."""
    path = Path(folder) / f"{feed.name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(feed.schema))
    pq.write_table(table, path / f"part-{len(list(path.iterdir()))}.parquet")


def write_feeds(folder: Path, **rows_by_feed: list[dict]) -> str:
    for feed in ALL_FEEDS:
        land(folder, feed, rows_by_feed.pop(feed.name, []))
    assert not rows_by_feed, f"no such feeds: {list(rows_by_feed)}"
    return str(folder)


def write_workbook(
    path: Path, rows_xml: str, shared_xml: str = "", settings: str = ""
) -> None:
    """Write an .xlsx file with the rows in its first sheet, stored in sheet2.xml, not sheet1.xml.

    Styles 1 and 2 are date formats; style 3 is a number format that resembles a date format.
    """
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    parts = {
        "workbook.xml": f"""<workbook {main_ns} {rels_ns}><workbookPr {settings}/>
            <sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>""",
        "_rels/workbook.xml.rels": """<Relationships>
            <Relationship Id="a" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>""",
        "worksheets/sheet1.xml": f"<worksheet {main_ns}><sheetData/></worksheet>",
        "worksheets/sheet2.xml": f"<worksheet {main_ns}><sheetData>{rows_xml}</sheetData></worksheet>",
        "styles.xml": f"""<styleSheet {main_ns}><numFmts>
            <numFmt numFmtId="164" formatCode="dd/mm/yyyy hh:mm"/>
            <numFmt numFmtId="165" formatCode='[Red]0 "days"'/></numFmts><cellXfs><xf numFmtId="0"/>
            <xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>""",
        "sharedStrings.xml": f"<sst {main_ns}>{shared_xml}</sst>",
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)


RUN_TIMES = [
    datetime(2025, 3, 10, 1),
    datetime(2025, 4, 1),
    datetime(2025, 4, 15, 23),
    datetime(2025, 4, 16),
    datetime(2025, 4, 16, 0, 5),
    datetime(2025, 4, 19, 1),
    datetime(2025, 5, 1),
    datetime(2025, 5, 31, 7),
    datetime(2025, 6, 1, 1),
]
TEXTS = [
    None,
    "",
    " ",
    "\u00a0\t\n",
    "a",
    "A",
    " a",
    "Đỗ Thị/Lệ 🌸",
    "Le\u0323\u0302",
    'x,"\\\r\ny',
]
NUMBERS = [
    None,
    "",
    "0",
    "7",
    "-3",
    "1000",
    "2500.5",
    " 1",
    "1e3",
    "1.",
    "9" * 20,
    "5\n",
    "NaN",
]
AMOUNTS = [None, 0.0, 0.25, -5.0, 100.0, 100.0, 2500.5]
PHONES = [None, "", "12345", "0000000000"]
PHONES += [f"{prefix}1000000{last}" for prefix in ("09", "+84 9") for last in "1234"]
BAD_TIMES = [
    None,
    "",
    "n/a",
    "0000-01-01T00:00:00",
    "2025-04-31T10:00:00",
    "2025-04-15T24:00:00",
    "2025-04-15 10:00:00",
    "2025-04-15T10:00:00.1234567",
    "2025-04-15T10:00:00\n",
]
# Record ages in minutes at and around session, local midnight and lookback window boundaries.
AGES_MINUTES = [
    -1440,
    0,
    5,
    30,
    60,
    61,
    91,
    420,
    1350,
    1440,
    3 * 1440,
    4 * 1440,
    7 * 1440,
    8 * 1440,
]


class _Dice(random.Random):
    """Generates low-cardinality values to cover combinations of ties, duplicates and nulls."""

    def pick(self, *values: object) -> object:
        return self.choice(values)

    def key(self, prefix: str, count: int) -> str:
        """Return one of `count` keys, skewed so that the first is on about a third of all rows."""
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(count)}"

    def items(self, make_item: Callable[[], object]) -> list | None:
        if self.random() < 0.1:
            return None
        return [
            None if self.random() < 0.1 else make_item()
            for _ in range(self.randrange(4))
        ]

    def some_of(self, entries: dict) -> dict:
        return {key: value for key, value in entries.items() if self.random() < 0.8}

    def time(self, run: datetime, *tz_suffixes: str) -> str | None:
        timestamp = run - timedelta(minutes=self.choice(AGES_MINUTES))
        text = timestamp.isoformat() + self.pick("", "", ".5", ".999999")
        text = self.choice(BAD_TIMES) if self.random() < 0.15 else text
        return text and text + self.choice(tz_suffixes)

    def local(self, run: datetime) -> str | None:
        return self.time(run, "+07:00", "+07:00", "+00:00", "", "", "Z")

    def plain(self, run: datetime) -> str | None:
        return self.time(run, *[""] * 9, "+07:00")

    def instant(self, run: datetime) -> str | None:
        return self.time(run, "Z", "Z", "+07:00", "+07:00", "-03:30", "")

    def deliveries(
        self, count: int, make_row: Callable[["_Dice", datetime], dict]
    ) -> list[dict]:
        runs = self.choices(RUN_TIMES, k=count)
        rows = [
            make_delivery(seq, run, **make_row(self, run))
            for seq, run in enumerate(runs)
        ]
        return self.sample(rows + rows[: count // 8], count + count // 8)

    def spoiled(self, text: str) -> str:
        malformed = self.pick(
            "", " \t", text[:-1], text[: len(text) // 2], text + " x", text + text
        )
        return malformed if self.random() < 0.15 else text


def _make_invoice(dice: _Dice, run: datetime) -> dict:
    amount_prefixes = "total total_item cost cash card voucher debit actual".split()
    return {
        "invoice_id": dice.key("i", 60),
        "invoice_number": dice.pick(None, *[f"N{dice.randrange(30)}"] * 5),
        "invoice_date": dice.local(run),
        "branch_id": dice.pick(None, "", "b1", "b2"),
        "payment_status": dice.pick(None, 1, 3, 3, 4),
        "partner_status": dice.pick(None, 1, 2),
        "sale_staff": dice.choice(TEXTS),
        "return_exchange_ref_no": dice.pick(None, " ", *[f"N{dice.randrange(30)}"] * 8),
        **{f"{prefix}_amount": dice.choice(AMOUNTS) for prefix in amount_prefixes},
    }


def _make_invoice_detail(dice: _Dice, run: datetime) -> dict:
    def make_line_item() -> dict:
        return {
            "sku": dice.pick(None, "", "s1", "s2", "s3"),
            "sort_order": dice.pick(None, 1, 2),
            "quantity": dice.choice(AMOUNTS),
            "total_amount": dice.choice(AMOUNTS),
        }

    return {
        "invoice_id": dice.key("i", 70),
        "customer_id": dice.pick(None, dice.key("c", 20)),
        "invoice_details": dice.items(make_line_item),
    }


def _make_product(dice: _Dice, run: datetime) -> dict:
    def make_inventory() -> dict:
        return {
            "branch_id": dice.pick(None, "b1", "b2"),
            "selling_price": dice.choice(AMOUNTS),
            "on_hand": dice.choice(AMOUNTS),
        }

    return {
        "item_id": dice.key("p", 20),
        "item_code": dice.pick(None, " ", "s1", "s2", "S2 ", "s4"),
        "item_category_id": dice.pick(None, "k1"),
        "item_category_name": dice.choice(TEXTS),
        "branch_id": "head office",
        "color": dice.choice(TEXTS),
        "cost_price": dice.choice(AMOUNTS),
        "selling_price": dice.choice(AMOUNTS),
        "modified_date": dice.local(dice.choice(RUN_TIMES)),
        "inventories": dice.items(make_inventory),
    }


def _make_api_page(dice: _Dice, run: datetime) -> dict:
    def make_record() -> dict:
        code = dice.pick(None, " ", *[dice.key("r", 25)] * 6)
        return dice.some_of(
            {
                **dict.fromkeys(
                    ["inventory_item_id", "stock_id", "EmployeeCode"], code
                ),
                **dict.fromkeys(
                    ["branch_name", "Name", "account_object_name"], dice.choice(TEXTS)
                ),
                "inventory_item_code": dice.pick(None, "", "S1", "\u00a0s2", "s5"),
                "sale_price1": dice.pick(None, 100, 2500.5, 1e21, "100"),
                "edit_version": dice.pick(None, 3, 2**40, "7"),
                "inactive": dice.pick(None, True, False, "true"),
                "modified_date": dice.local(dice.choice(RUN_TIMES)),
                "Avatar": dice.pick(
                    None, "", "/a.png", "http://x.example/a.png", "HTTP.png"
                ),
                "FaceUrl": dice.pick(None, "", "f.png"),
            }
        )

    entity = dice.pick("supply_goods", "stocks", "employees", "dictionary")
    data = dice.items(make_record)
    if entity == "dictionary":
        data = dice.spoiled(json.dumps(data))
    elif entity != "employees":
        data = dice.some_of(
            {"Total": dice.pick(None, -1, 0, 20, 21, 41), "PageData": data}
        )
    body = json.dumps(
        {"Success": dice.pick(*[True] * 12, False, None, "true"), "Data": data}
    )
    return {
        "entity": entity,
        "company": dice.pick("c1", "c2"),
        "run_id": dice.pick(f"daily__{run}", f"_daily {run}!", "lần 2", "%"),
        "page_no": dice.pick(1, 1, 1, 2, 4),
        "body": dice.pick(None, *[dice.spoiled(body)] * 20),
    }


def _make_checkin_line(dice: _Dice, run: datetime) -> dict:
    timestamps = ["09/03/2025 02:30:00", "09/03/2025 02:59:59", "09/03/2025 23:59:59"]
    timestamps += [
        "10/03/2025 00:00:00",
        "31/04/2025 08:00:00",
        "9/3/2025 08:00:00",
        None,
    ]
    record = {
        "FaceId": dice.pick(1, "1", "01", 2, "-2", 2**40, None, "", "cam", 1.0, 2**64),
        "FacePersonId": dice.pick(None, "", "p1", "p2", 3),
        "CheckinTimeStr": dice.choice(timestamps),
        **dice.some_of(
            {
                "EmployeeCode": dice.pick(None, " ", "r0", "r1", "unlisted"),
                "EmployeeIdStr": "007",
                "EmployeeName": dice.choice(TEXTS),
                "Unknown": {"nested": [1]},
            }
        ),
    }
    text = json.dumps(dice.pick(*[record] * 20, [record], None, 5))
    return {
        "file_path": f"checkin/{run:%Y/%m/%d/%H}/door.json",
        "line_text": dice.spoiled(text),
    }


def _make_crm_object(dice: _Dice, run: datetime) -> dict:
    timestamp_keys = [
        "createdate",
        "lastmodifieddate",
        "hs_lastmodifieddate",
        "closed_date",
    ]
    properties = {
        **{key: dice.instant(run) for key in timestamp_keys},
        **{key: dice.choice(NUMBERS) for key in ("amount", "time_to_close")},
        "dau_khoa___danh_gia_giang_vien": dice.pick(None, "", "4", "5", "good"),
        "email": dice.pick(
            None, "", " ", f"{dice.key('e', 9)}@x.example", " E1@X.example"
        ),
        "phone": dice.pick(None, None, dice.choice(PHONES)),
        "firstname": dice.choice(TEXTS),
        "hs_pipeline_stage": dice.pick(None, "", "1", "1", "2"),
    }
    results = dice.items(lambda: {"id": dice.pick(None, "1", "2"), "label": "x"})
    return {
        "object_type": dice.pick(
            "contacts", "tickets", "deals", "feedback_submissions", "a/b=c"
        ),
        "object_id": dice.key("", 25),
        "created_at": dice.instant(run),
        "properties": dice.pick(None, {}, *[dice.some_of(properties)] * 12),
        "associations": dice.pick(
            None, {"contacts": None}, {"contacts": {"results": results}}
        ),
    }


def _make_crm_association(dice: _Dice, run: datetime) -> dict:
    def make_target() -> dict:
        types = dice.items(lambda: {"type_id": dice.pick(None, 3, 16, 98)})
        return {
            "to_object_id": dice.pick(None, 0, 1, 2, 999),
            "association_types": types,
        }

    return {
        "object_type": dice.pick("tickets", "deals", "feedback_submissions"),
        "from_id": dice.key("", 12),
        "targets": dice.items(make_target),
    }


def _make_conversation(dice: _Dice, run: datetime) -> dict:
    return {
        "conversation_id": dice.key("t", 90),
        "page_id": dice.pick("g1", "g1", "g1", "g2", "unknown"),
        "tags": dice.items(
            lambda: {"id": 1, "text": dice.pick(None, "", "Hỏi giá", "Tư vấn")}
        ),
        "sender": dice.pick(None, {}, {"id": "u1", "name": "Lệ", "email": "e"}),
        "last_sent_by": dice.pick(None, {}, {"id": "g1", "admin_id": "a1"}),
        "page_customer": dice.pick(None, {}, {"id": "c1", "gender": "female"}),
        "recent_phone_numbers": dice.items(
            lambda: {"phone_number": dice.choice(PHONES)}
        ),
        "ad_ids": dice.items(lambda: dice.key("ad", 9)),
        "inserted_at": dice.plain(run),
        "updated_at": dice.plain(run),
    }


def _make_message(dice: _Dice, run: datetime) -> dict:
    sender = dice.some_of(
        {"id": dice.pick(None, "", "u1", "u2", "g1", "bot"), "name": "Lệ"}
    )
    if dice.random() < 0.4:
        sender |= {
            "admin_id": dice.pick(None, "", "a1", "a2"),
            "admin_name": dice.choice(TEXTS),
        }
    return {
        "message_id": dice.key("m", 400),
        "conversation_id": dice.key("t", 3),
        "page_id": dice.pick("g1", "g1", "g2", "unknown"),
        "sender": dice.pick(None, *[sender] * 15),
        "inserted_at": dice.plain(run),
        "attachments": dice.items(lambda: "photo"),
        "original_message": dice.choice(TEXTS),
    }


def _make_customer(dice: _Dice, run: datetime) -> dict:
    return {
        "page_customer_id": dice.key("c", 40),
        "page_id": dice.pick(*["g1"] * 5, "unknown"),
        "customer_name": dice.pick(None, dice.choice(TEXTS)),
        "phone_numbers": dice.pick(None, [], dice.items(lambda: dice.choice(PHONES))),
        "updated_at": dice.pick(None, None, dice.plain(run)),
    }


def _make_chat_pages(dice: _Dice) -> list[dict]:
    def make_users() -> list | None:
        return dice.items(
            lambda: {"id": dice.pick(None, "a1", "a2"), "name": dice.choice(TEXTS)}
        )

    return [
        {
            "page_id": f"g{page_index}",
            "page_name": dice.choice(TEXTS),
            "page_url": (
                None if page_index == 2 else f"https://chat.example/{page_index}"
            ),
            "active_users": make_users(),
            "disabled_users": make_users(),
            "exclude_ids": dice.pick(None, [], ["bot", "bot"]),
        }
        for page_index in range(12)
    ]


def _make_sheet_file(
    dice: _Dice, entity: type, fetched_at: datetime, file_index: int
) -> list[dict]:
    dates = ["09/03/2025", "01/04/2025", "16/04/2025", "01/05/2025"] * 9 + [
        "31/04/2025"
    ]

    def make_cell(column: str | None) -> str | None:
        if column == "ngay_input":
            return dice.pick(None, "", *[dice.choice(dates)] * 5)
        if column == "ngay_gio":
            return dice.pick(
                None, "", *(f"{dice.choice(dates)} 0{h}:00:00" for h in "0002")
            )
        if column == "dau_thoi_gian":
            half_second_serials = ["45717.00015625", "45717.00046875"]
            return dice.pick(
                None,
                "0",
                "100000",
                "100000.1",
                "-1",
                "45725.1",
                "1/3/2025",
                *half_second_serials,
            )
        if column in ("sdt", "so_dien_thoai", "dien_thoai"):
            return dice.choice(PHONES)
        if column in entity.numbers:
            return dice.choice(NUMBERS[:-3])
        if column and column.startswith("ma_"):
            return dice.pick(None, "", "\t", " k1", *[dice.key("k", 15)] * 5)
        return dice.choice(TEXTS)

    header = [
        *entity.headers,
        *dice.sample([None, "", "Chi nhánh", *entity.headers], 2),
    ]
    header = dice.sample(header, len(header) - dice.pick(0, 0, 0, 0, 1))
    columns = [entity.headers.get(text) for text in header]
    full_rows = [list(map(make_cell, columns)) for _ in range(dice.pick(0, 9, 9, 9))]
    rows = [
        dice.pick(*[row] * 6, row[:2], [*row, "x"], [], [" ", None], full_rows[0])
        for row in full_rows
    ]
    path = f"{entity.folder}/{file_index}" + dice.pick(*[".xlsx"] * 8, ".XLSX", ".csv")
    return sheet(path, fetched_at, header, *rows)[dice.pick(*[0] * 9, 1) :]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for all feeds that still satisfy their minimal data contracts."""
    dice = _Dice(seed)
    files = [
        _make_sheet_file(dice, entity, dice.choice(RUN_TIMES[:3]), file_index)
        for entity in (*EXPORTS, Leads, SatisfactionAnswers)
        for file_index in range(12)
    ]
    files.append(sheet("loose", RUN_TIMES[0], [], ["a"]))
    return {
        "shop_invoices": dice.deliveries(240, _make_invoice),
        "shop_invoice_details": dice.deliveries(200, _make_invoice_detail),
        "shop_inventory": dice.deliveries(120, _make_product),
        "api_pages": dice.deliveries(320, _make_api_page),
        "checkin_lines": dice.deliveries(400, _make_checkin_line),
        "crm_objects": dice.deliveries(400, _make_crm_object),
        "crm_associations": dice.deliveries(600, _make_crm_association),
        "chat_pages": _make_chat_pages(dice),
        "chat_conversations": dice.deliveries(240, _make_conversation),
        "chat_messages": dice.deliveries(600, _make_message),
        "chat_customers": dice.deliveries(160, _make_customer),
        "sheet_rows": [row for rows in files for row in rows],
        "upload_files": [],
        "walkin_forms": [],
    }
