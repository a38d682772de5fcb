"""Test business rules on small, hand-computed cases. All people, phones and sales are synthetic."""

import json
from datetime import date, datetime

import pytest

from feedloom.plans import accounting, shop, spa
from feedloom.plans.sheets import Leads
from feedloom.reports.attendance import employee_timesheet
from feedloom.reports.chat import chat_response_times
from feedloom.reports.extracts import page_plan_gaps, vanished_records
from feedloom.reports.identity import customer_identity_clusters
from feedloom.reports.marketing import ad_revenue_attribution, lead_conversion
from feedloom.reports.shop import exchange_chains, product_margin
from tests.comparing import collect_sorted
from tests.made_up import april, make_delivery, sheet


@pytest.fixture
def run(spark, feeds_of):
    """Return a report runner. Feeds are lists of records, delivered in order in a single run."""

    def run_report(report, sheet_rows=(), **feeds):
        deliveries = {
            name: [
                make_delivery(seq, april(30)) | record
                for seq, record in enumerate(records)
            ]
            for name, records in feeds.items()
        }
        return collect_sorted(
            report(spark, feeds_of(sheet_rows=list(sheet_rows), **deliveries).folder)
        )

    return run_report


def make_export(entity, *records):
    rows = (
        [record.get(name) for name in entity.headers.values()] for record in records
    )
    return sheet(f"{entity.folder}/a.xlsx", april(30), list(entity.headers), *rows)


def make_stock_page(day, page_no, total, *records):
    body = json.dumps({"Success": True, "Data": {"Total": total, "PageData": records}})
    page = {"entity": "stocks", "company": "c", "page_no": page_no, "body": body}
    return make_delivery(day * 10 + page_no, april(day), **page)


def test_invoice_lines_are_deduplicated_and_retained_across_responses(feeds_of):
    def make_line(sku, sort_order, quantity):
        return {"sku": sku, "sort_order": sort_order, "quantity": quantity}

    earlier_lines = [make_line("gone", 1, 1.0), make_line("s", 9, 2.0)]
    later_lines = [
        make_line("s", 2, 3.0),
        make_line("s", 2, 4.0),
        make_line("s", None, 5.0),
    ]
    responses = [
        make_delivery(9, april(1), invoice_id="i", invoice_details=earlier_lines),
        make_delivery(1, april(2), invoice_id="i", invoice_details=later_lines),
    ]
    lines_df = shop.InvoiceDetails().compute(feeds_of(shop_invoice_details=responses))
    assert collect_sorted(lines_df, "sku", "quantity") == [("gone", 1.0), ("s", 4.0)]


def test_late_arriving_product_version_does_not_overwrite_newer_version(feeds_of):
    def make_version(day, modified_day, price, **branch_prices):
        inventories = [
            {"branch_id": branch_id, "selling_price": branch_price}
            for branch_id, branch_price in branch_prices.items()
        ]
        product = {"item_id": "p", "selling_price": price, "inventories": inventories}
        return make_delivery(
            day, april(day), modified_date=f"2025-03-{modified_day}T00:00:00", **product
        )

    versions = [
        make_version(1, 20, 50.0, a=0.0, b=45.0),
        make_version(2, 10, 30.0, a=25.0, c=None),
    ]
    inventory_df = shop.InventoryItems().compute(feeds_of(shop_inventory=versions))
    assert collect_sorted(inventory_df, "branch_id", "selling_price") == [
        ("a", 50.0),
        ("b", 45.0),
        ("c", 30.0),
    ]


def test_stale_listing_does_not_overwrite_newer_listing(feeds_of):
    def make_listing(day, modified_day, **fields):
        record = {
            "stock_id": "w",
            "modified_date": f"2025-03-{modified_day}T00:00:00",
            **fields,
        }
        return make_stock_page(day, 1, 1, record)

    pages = [
        make_listing(1, 10, stock_name="old", stock_code="W1"),
        make_listing(2, 20, stock_name="new"),
        make_listing(3, 10, stock_name="old", stock_code=None),
    ]
    stocks_df = accounting.Stocks().compute(feeds_of(api_pages=pages))
    assert collect_sorted(stocks_df, "stock_name", "stock_code") == [("new", "W1")]


def test_missing_page_is_replanned_without_marking_records_deleted(run):
    retained, deleted, on_missing_page = (
        {"stock_id": stock_id} for stock_id in ("kept", "deleted", "unseen")
    )
    pages = [
        make_stock_page(1, 1, 3, retained, deleted, on_missing_page),
        make_stock_page(2, 1, 2, retained, on_missing_page),
        make_stock_page(3, 1, 21, retained),
    ]
    assert [row[2:] for row in run(vanished_records, api_pages=pages)] == [
        ("deleted", april(1), april(2))
    ]
    assert run(page_plan_gaps, api_pages=pages)[-1][2:] == (
        april(3),
        2,
        21,
        "missing",
        0,
        0,
    )


def test_margin_uses_cost_as_of_sale_time(run):
    timestamps = [f"2025-04-0{day}T00:00:00" for day in (1, 2, 3, 4)]
    line = {"sku": "s", "quantity": 2.0, "total_amount": 100.0}
    margins = run(
        product_margin,
        shop_invoices=[{"invoice_id": ts, "invoice_date": ts} for ts in timestamps],
        shop_invoice_details=[
            {"invoice_id": ts, "invoice_details": [line]} for ts in timestamps
        ],
        shop_inventory=[
            {"item_code": "s", "modified_date": ts, "cost_price": cost}
            for ts, cost in zip(timestamps[1:], (10.0, None, 30.0))
        ],
    )
    assert margins == [("s", date(2025, 4, 1), 4, 1, 8.0, 400.0, 80.0 + 80.0 + 40.0)]


def test_exchange_chains_are_classified_as_resolved_dangling_or_cyclic(run):
    exchange_refs = {
        "sale": " ",
        "a": "sale",
        "b": "a",
        "c": "lost",
        "d": "c",
        "e": "e",
        "f": "e",
    }
    invoices = [
        {
            "invoice_id": invoice_id,
            "invoice_number": invoice_id,
            "return_exchange_ref_no": parent_ref,
        }
        for invoice_id, parent_ref in exchange_refs.items()
    ]
    assert run(exchange_chains, shop_invoices=invoices) == [
        ("a", "resolved", "sale", 1),
        ("b", "resolved", "sale", 2),
        ("c", "dangling", "c", 0),
        ("d", "dangling", "c", 1),
        ("e", "cycle", None, None),
        ("f", "cycle", None, None),
    ]


def test_response_time_counts_only_agent_replies(run):
    customer = {"id": "u"}
    bot = {"id": "g"}
    agent = {"id": "g", "admin_id": "a"}
    sender_by_minute = {
        10: customer,
        11: bot,
        12: customer,
        15: agent,
        20: customer,
        30: agent,
    }
    messages = [
        {
            "message_id": str(minute),
            "conversation_id": "t",
            "page_id": "g",
            "sender": sender,
            "inserted_at": f"2025-04-01T09:{minute}:00",
        }
        for minute, sender in (sender_by_minute | {40: customer}).items()
    ]
    response_times = run(chat_response_times, chat_messages=messages)
    assert response_times == [("g", date(2025, 4, 1), 3, 2, 1, 450.0, 600.0)]


def test_overnight_shift_is_split_across_two_days(run):
    def make_checkin(device_id, checkin_time):
        fields = {
            "FaceId": device_id,
            "FacePersonId": "p",
            "EmployeeCode": "e",
            "CheckinTimeStr": checkin_time,
        }
        return {"line_text": json.dumps(fields)}

    timestamps = ["01/04/2025 20:00:00", "01/04/2025 21:30:59", "02/04/2025 04:00:00"]
    timesheet = run(
        employee_timesheet,
        checkin_lines=[make_checkin(d, ts) for ts in timestamps for d in (1, 2)],
    )
    assert [row[3:] for row in timesheet] == [
        (2, april(1, 20), datetime(2025, 4, 1, 21, 30, 59), 90),
        (1, april(2, 4), None, None),
    ]


BOUNDARY_TIMESTAMPS = [
    "31/03/2025 23:59:59",
    "01/04/2025 00:00:00",
    "01/05/2025 00:00:00",
    "01/05/2025 00:00:01",
]


def test_lead_attribution_window_excludes_thirty_day_boundary(run):
    leads = [
        {"sdt": "0910000001", "ngay_input": "01/04/2025", "nguon_lead": "fair"},
        {"sdt": "+84910000001", "ngay_input": "02/04/2025", "nguon_lead": "second try"},
    ]
    orders = [
        {
            "ma_don_hang": ts,
            "ngay_gio": ts,
            "dien_thoai": "910000001",
            "thanh_tien_dh_tlt": "5",
        }
        for ts in BOUNDARY_TIMESTAMPS
    ]
    sheet_rows = make_export(Leads, *leads) + make_export(spa.SpaOrders, *orders)
    assert run(lead_conversion, sheet_rows) == [
        ("fair", date(2025, 4, 1), 1, 1, 1, 5.0, 1.0)
    ]


def test_ad_attribution_window_includes_thirty_day_boundary(run):
    touchpoint = {
        "conversation_id": "t",
        "inserted_at": "2025-04-01T00:00:00",
        "ad_ids": [None, "ad", "other"],
        "recent_phone_numbers": [
            {"phone_number": "+84910000001"},
            {"phone_number": "0910000001"},
        ],
    }
    payer = {"so_dien_thoai": "0910000001", "so_tien_thanh_toan": "5"}
    payments = [
        payer | {"ma_thanh_toan": ts, "ngay_gio": ts} for ts in BOUNDARY_TIMESTAMPS
    ]
    sheet_rows = make_export(spa.SpaPayments, *payments)
    attributions = run(
        ad_revenue_attribution, sheet_rows, chat_conversations=[touchpoint]
    )
    assert attributions == [(None, 2, 1, 10.0), ("ad", 2, 1, 10.0)]


def test_identities_link_transitively_and_ignore_placeholder_phones(run):
    def contact(object_id, **properties):
        return {
            "object_type": "contacts",
            "object_id": object_id,
            "properties": properties,
        }

    clusters = run(
        customer_identity_clusters,
        make_export(
            spa.SpaCustomers, {"ma_khach_hang": "k", "so_dien_thoai": "0000000000"}
        ),
        chat_customers=[
            {"page_customer_id": "z:1", "phone_numbers": ["0910000001", "0000000000"]}
        ],
        crm_objects=[
            contact("1", phone="+84910000001"),
            contact("1", email=" An@x.example"),
            contact("2", email="an@X.example"),
        ],
    )
    assert clusters == [
        ("chat", "z:1", "chat:z:1", 3, 2),
        ("crm", "1", "chat:z:1", 3, 2),
        ("crm", "2", "chat:z:1", 3, 2),
        ("spa", "k", "spa:k", 1, 1),
    ]
