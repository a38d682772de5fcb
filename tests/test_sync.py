"""Tests for sync runs: incremental and repeated loads, stage flags, recovery and quarantine.

All test records are synthetic.
"""

import json
import re
from dataclasses import astuple, replace
from datetime import date, timedelta
from functools import partial
from hashlib import blake2b
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from feedloom.operators.projection import MissingColumnsError
from feedloom.plans import (
    accounting,
    attendance,
    chat,
    chat_sql,
    crm,
    sheets,
    shop,
    spa,
)
from feedloom.plans.catalog import ENTITIES
from feedloom.plans.crm_sql import PATCHED_PROPERTIES
from feedloom.plans.documents import track_crm_documents
from feedloom.plans.history import track_invoice_history
from feedloom.plans.shop_sql import DETAIL_QUEUE, INVOICE_PERIODS
from feedloom.plans.sync import Run, Stages, read_rejected, sync, sync_in_parallel
from feedloom.plans.work_queue import track_detail_queue
from feedloom.reports.adhoc import run_sql
from feedloom.session import run_concurrently
from feedloom.sinks.keyed import KeyedTable
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import (
    API_PAGES,
    CHAT_CUSTOMERS,
    CHECKIN_LINES,
    SHOP_INVOICES,
    Feeds,
)
from feedloom.streaming.runner import Streams
from feedloom.streaming.upserts import start_invoices
from feedloom.windows import TimeWindow, local_now
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    run_duckdb,
    collect_sorted,
)
from tests.made_up import april, make_delivery, sheet

EARLY_WINDOW = TimeWindow(end=april(10))
LATE_WINDOW = TimeWindow(start=april(1))


def make_invoice(seq, day, invoice_id, amount=None):
    return make_delivery(seq, april(day), invoice_id=invoice_id, total_amount=amount)


def stop_at_the_load(*_):
    raise InterruptedError("stopped")


def test_overlapping_out_of_order_loads_match_full_load(spark, odd_dir, warehouse):
    feeds = Feeds(spark, odd_dir)

    def check_entity(entity):
        for window in (LATE_WINDOW, EARLY_WINDOW):
            sync(Run(feeds.during(window), warehouse), entity)
        expected, loaded = (
            sorted(map(repr, df.drop(*entity.insert_only).collect()))
            for df in (entity.compute(feeds), entity.read(warehouse))
        )
        assert loaded == expected, entity.name
        if entity.insert_only:
            immutable_cols = (*entity.keys, *entity.insert_only)
            first, second = (
                collect_sorted(entity.compute(feeds.during(w)), *immutable_cols)
                for w in (LATE_WINDOW, EARLY_WINDOW)
            )
            inserted_by_key = {row[:-1]: row for row in second + first}
            assert set(collect_sorted(entity.read(warehouse), *immutable_cols)) == set(
                inserted_by_key.values()
            )

        version = entity.table(warehouse).current()
        rerun = sync(Run(feeds, warehouse), entity)
        assert (rerun.inserted, rerun.updated, rerun.unchanged) == (
            0,
            0,
            len(expected),
        ), rerun
        assert entity.table(warehouse).current() == version, entity.name

    entity_classes = [
        shop.InvoiceDetails,
        shop.InventoryItems,
        accounting.SupplyGoods,
        accounting.Stocks,
        attendance.Checkins,
        attendance.Employees,
        crm.Tickets,
        chat.Conversations,
        chat.Messages,
        chat.Users,
        sheets.SatisfactionAnswers,
        spa.SpaOrders,
    ]
    run_concurrently(
        spark, *(partial(check_entity, entity_cls()) for entity_cls in entity_classes)
    )


def test_entity_output_matches_declared_schema(spark, empty_dir):
    feeds = Feeds(spark, empty_dir)
    for entity in (entity_cls() for entity_cls in ENTITIES):
        assert (
            entity.compute(feeds).schema.simpleString() == entity.schema.simpleString()
        )


def test_sync_report_counts_every_staged_row(feeds_of, warehouse):
    initial_feeds = feeds_of(
        shop_invoices=[make_invoice(1, 2, "a", 10.0), make_invoice(2, 2, "b", 20.0)]
    )
    sync(Run(initial_feeds, warehouse), shop.Invoices())
    rows = [make_invoice(3, 3, "a")] * 2 + [
        make_invoice(9, 1, "b", 1.0),
        make_invoice(4, 3, "c", 5.0),
    ]
    run = Run(feeds_of(shop_invoices=rows), warehouse, compare=True, keep_staging=True)
    report = sync(run, shop.Invoices())
    assert astuple(report) == ("invoices", 4, 3, 1, 1, 1)
    curated = collect_sorted(
        shop.Invoices().read(warehouse), "invoice_id", "total_amount"
    )
    assert curated == [("a", None), ("b", 20.0), ("c", 5.0)]
    assert warehouse.table("staging/invoices").read().count() == 3

    empty_report = sync(Run(feeds_of(), warehouse), shop.Invoices())
    assert astuple(empty_report) == ("invoices", 0, 0, 0, 0, 0)


def test_staging_files_are_deleted_after_load(feeds_of, warehouse):
    for day in (2, 7):
        feeds = feeds_of(
            shop_invoices=[make_invoice(1, day, "a")],
            crm_objects=[make_contact(1, "7", None)],
        )
        run = Run(
            feeds, Warehouse(warehouse.spark, warehouse.path), started_at=april(day)
        )
        reports = sync_in_parallel(run, shop.Invoices(), crm.Contacts())
        assert [report.staged_rows for report in reports] == [1, 1]
    assert not list(Path(warehouse.path).glob("staging/**/*.parquet"))


def test_each_stage_can_run_independently(feeds_of, warehouse):
    def run_stage(stage, feeds):
        stages = replace(Stages(False, False, False), **{stage: True})
        return sync(Run(feeds, warehouse, stages={"invoices": stages}), shop.Invoices())

    assert (
        run_stage(
            "extract", feeds_of(shop_invoices=[make_invoice(1, 1, "a")])
        ).extracted_rows
        == 1
    )
    assert run_stage("load", feeds_of()).inserted == 0
    assert run_stage("transform", feeds_of()).staged_rows == 1
    assert run_stage("transform", feeds_of()).staged_rows == 0
    assert not warehouse.table("curated/invoices").exists()
    assert run_stage("load", feeds_of()).inserted == 1


def test_interrupted_run_resumes_from_staging(feeds_of, warehouse, monkeypatch):
    response = make_delivery(
        1, april(1), invoice_id="a", invoice_details=[{"sku": "s"}]
    )
    feeds = feeds_of(
        shop_invoices=[make_invoice(1, 1, "a")], shop_invoice_details=[response]
    )
    run = Run(feeds, warehouse)
    sync(run, shop.Invoices())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert_distinct", stop_at_the_load)
        sync(run, shop.InvoiceDetails())
    assert collect_sorted(
        shop.find_invoices_awaiting_lines(warehouse), "invoice_id"
    ) == [("a",)]

    invoices_report, details_report, _ = shop.sync_shop(replace(run, resume=True))
    assert astuple(invoices_report) == ("invoices", 0, 0, 0, 0, 0)
    assert astuple(details_report) == ("invoice_details", 0, 0, 1, 0, 0)
    assert shop.find_invoices_awaiting_lines(warehouse).isEmpty()


def test_later_run_loads_lines_staged_with_their_invoices(feeds_of, warehouse):
    responses = [
        make_delivery(seq, april(1), invoice_id=key)
        for seq, key in enumerate(["a", "stray"])
    ]
    feeds = feeds_of(
        shop_invoices=[make_invoice(1, 1, "a")], shop_invoice_details=responses
    )
    stages_without_load = dict.fromkeys(
        ["invoices", "invoice_details"], Stages(load=False)
    )
    shop.sync_shop(Run(feeds, warehouse, stages=stages_without_load))
    shop.sync_shop(Run(feeds_of(), warehouse))
    assert collect_sorted(shop.InvoiceDetails().read(warehouse), "invoice_id") == [
        ("a",)
    ]


def test_shared_staging_is_cleared_only_after_merge(feeds_of, warehouse, monkeypatch):
    def make_customer_run(seq, *ids):
        rows = [
            make_delivery(seq + i, april(seq), page_customer_id=key)
            for i, key in enumerate(ids)
        ]
        return Run(feeds_of(chat_customers=rows), warehouse)

    staging = warehouse.table("staging/page_customers")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert_distinct", stop_at_the_load)
        sync(make_customer_run(1, "a", "b"), chat.Customers())
    assert staging.read().count() == 2

    sync(make_customer_run(5, "b"), chat.Customers())
    curated = collect_sorted(chat.Customers().read(warehouse), "id", "ingested_at")
    assert curated == [("a", april(1)), ("b", april(5))]
    assert staging.read().isEmpty()


def make_contact(seq, object_id, created_at):
    properties = {"email": "a@x.example", "createdate": created_at}
    properties["lastmodifieddate"] = "2025-04-01T16:59:59.999Z"
    return make_delivery(
        seq,
        april(2),
        object_type="contacts",
        object_id=object_id,
        properties=properties,
    )


def test_load_reads_only_unexpired_staging_from_same_run(feeds_of, warehouse):
    feeds = feeds_of(crm_objects=[make_contact(1, "7", None)])
    extract_run = Run(
        feeds, warehouse, "daily 1", april(2), {"contacts": Stages(load=False)}
    )
    assert sync(extract_run, crm.Contacts()).staged_rows == 1

    load_run = replace(
        extract_run, stages={"contacts": Stages(extract=False, transform=False)}
    )
    assert sync(replace(load_run, run_id="daily 2"), crm.Contacts()).inserted == 0
    assert sync(replace(load_run, keep_staging=True), crm.Contacts()).inserted == 1
    assert (
        sync(
            replace(load_run, keep_staging=True, compare=True), crm.Contacts()
        ).unchanged
        == 1
    )
    assert sync(replace(load_run, started_at=april(3)), crm.Contacts()).unchanged == 0


def test_backfill_skips_contacts_created_outside_window(feeds_of, warehouse):
    inside = "2025-01-31T16:59:59Z"
    outside = "2025-01-31T17:00:00Z"
    daily_rows = [make_contact(1, "1", inside), make_contact(2, "2", outside)]
    sync(Run(feeds_of(crm_objects=daily_rows), warehouse), crm.Contacts())
    full_feeds = feeds_of(
        crm_objects=[
            *daily_rows,
            make_contact(3, "3", inside),
            make_contact(4, "4", outside),
        ]
    )
    backfilled_df = crm.backfill_contacts(
        Run(full_feeds, warehouse), TimeWindow.day(date(2025, 1, 31))
    )
    assert collect_sorted(backfilled_df, "id", "action") == [
        ("1", "update"),
        ("3", "insert"),
    ]
    assert collect_sorted(crm.Contacts().read(warehouse), "id") == [
        ("1",),
        ("2",),
        ("3",),
    ]


def test_deal_preserves_creation_time_and_applies_late_association(feeds_of, warehouse):
    def load_deal(day, associations):
        created_at = f"2025-04-0{day}T00:00:00+07:00"
        deal = make_delivery(
            day, april(day), object_type="deals", object_id="1", created_at=created_at
        )
        sync(
            Run(feeds_of(crm_objects=[deal], crm_associations=associations), warehouse),
            crm.Deals(),
        )
        return collect_sorted(
            crm.Deals().read(warehouse), "contact_id", "created_datetime"
        )

    targets = [
        {"to_object_id": contact_id, "association_types": [{"type_id": type_id}]}
        for contact_id, type_id in ((7, 3), (8, 3), (9, 16))
    ]
    association = make_delivery(
        1, april(2), object_type="deals", from_id="1", targets=targets
    )
    assert load_deal(1, []) == load_deal(2, []) == [(None, april(1))]
    assert load_deal(2, [association]) == [("8", april(1))]


def test_out_of_order_load_preserves_insert_only_columns(feeds_of, warehouse):
    line = '{"FaceId": 1, "FacePersonId": "p", "CheckinTimeStr": "01/04/2025 08:00:00"}'
    for day, created_at in ((2, None), (1, "2025-03-01T00:00:00Z")):
        deal = make_delivery(
            day, april(day), object_type="deals", object_id="1", created_at=created_at
        )
        lines = [make_delivery(day, april(day), line_text=line)]
        run = Run(feeds_of(crm_objects=[deal], checkin_lines=lines), warehouse)
        sync_in_parallel(run, crm.Deals(), attendance.Checkins())
    assert collect_sorted(crm.Deals().read(warehouse), "created_datetime") == [(None,)]
    assert collect_sorted(
        attendance.Checkins().read(warehouse), "inserted_datetime"
    ) == [(april(2),)]


def test_reload_upserts_records_last_modified_in_window(feeds_of, warehouse):
    def make_ticket(seq, object_id, modified):
        properties = {
            "hs_lastmodifieddate": f"2025-04-0{modified}:00:00Z",
            "subject": str(seq),
        }
        return make_delivery(
            seq,
            april(seq),
            object_type="tickets",
            object_id=object_id,
            properties=properties,
        )

    existing = [make_ticket(1, "updated", "1T00"), make_ticket(2, "moved on", "1T00")]
    sync(Run(feeds_of(crm_objects=existing), warehouse), crm.Tickets())
    incoming = [
        make_ticket(9, "updated", "2T17"),
        make_ticket(8, "new", "3T16"),
        make_ticket(7, "too late", "3T17"),
    ]
    incoming += [make_ticket(5, "moved on", "3T00"), make_ticket(6, "moved on", "5T00")]
    run = Run(feeds_of(crm_objects=existing + incoming), warehouse)
    reloaded_df = crm.reload_modified(run, TimeWindow.day(date(2025, 4, 3)))
    assert collect_sorted(reloaded_df, "id", "action") == [
        ("new", "inserted"),
        ("updated", "updated"),
    ]
    curated = collect_sorted(crm.Tickets().read(warehouse), "id", "ticket_name")
    assert curated == [("moved on", "2"), ("new", "8"), ("updated", "9")]


def test_type_mismatches_become_null_but_remain_in_document(feeds_of, warehouse):
    records = [
        {
            "inventory_item_name": {"x": 1},
            "inactive": "true",
            "unit_price": "5",
            "unit_id": 'a"b',
        },
        {"tax_rate": 8, "Tax_Rate": [1, 2], "shelf": None},
    ]
    for seq, record in enumerate(records):
        body = {
            "Success": True,
            "Data": {"PageData": [record | {"inventory_item_id": "g"}]},
        }
        page = make_delivery(
            seq, april(1), entity="supply_goods", body=json.dumps(body)
        )
        sync(Run(feeds_of(api_pages=[page]), warehouse), accounting.SupplyGoods())
    columns = f"{', '.join(records[0])}, tax_rate, document:Tax_Rate[1]::int"
    goods_df = run_sql(warehouse, f"SELECT {columns} FROM curated_supply_goods")
    assert collect_sorted(goods_df) == [(None, None, None, 'a"b', 8.0, 2)]
    assert [
        row[2:] for row in collect_sorted(accounting.read_document_fields(warehouse))
    ] == [
        ("Tax_Rate", "list", "[1,2]", None),
        ("inactive", "string", "true", None),
        ("inventory_item_id", "string", "g", None),
        ("inventory_item_name", "object", '{"x":1}', None),
        ("shelf", "null", None, None),
        ("tax_rate", "number", None, 8.0),
        ("unit_id", "string", 'a"b', None),
        ("unit_price", "string", "5", None),
    ]


def test_inventory_loads_incrementally_from_last_sync(feeds_of):
    modified_dates = ["2025-04-01T23:59:59.9+07:00", "2025-04-02T00:00:00", None]
    rows = [
        make_delivery(i, april(3), item_id=str(i), modified_date=ts)
        for i, ts in enumerate(modified_dates)
    ]
    recent_df = shop.InventoryItems(last_sync=april(2)).compute(
        feeds_of(shop_inventory=rows)
    )
    assert collect_sorted(recent_df, "item_id", "branch_id") == [("1", None)]


def test_patches_preserve_absent_fields_and_invalid_pages_are_reported(
    feeds_of, warehouse
):
    body_template = '{"Success": true, "Data": {"PageData": [{"inventory_item_id": "g", %s}, 5, null]}}'
    bodies = [
        body_template % '"unit_name": "box", "unit_price": 5, "tax_rate": 8',
        body_template % '"unit_price": null, "tax_rate": "high"',
        (body_template % '"unit_name": "cut off"')[:-1],
        '{"Success": false}',
    ]
    pages = [
        make_delivery(i, april(1), entity="supply_goods", body=b)
        for i, b in enumerate(bodies)
    ]
    for batch in (pages[:1], pages[1:], pages[2:]):
        sync(Run(feeds_of(api_pages=batch), warehouse), accounting.SupplyGoods())
    goods_df = accounting.SupplyGoods().read(warehouse)
    assert collect_sorted(goods_df, "unit_name", "unit_price", "tax_rate") == [
        ("box", None, None)
    ]
    rejected_df = read_rejected(warehouse, "supply_goods", API_PAGES.schema)
    assert collect_sorted(rejected_df, "seq", "fault") == [
        (2, "unreadable"),
        (3, "failed"),
    ]
    reasons_df = run_sql(warehouse, "SELECT entity, reason FROM audit_rejects")
    assert collect_sorted(reasons_df) == [
        ("supply_goods", "corrupt"),
        ("supply_goods", "failed"),
    ]
    assert run_sql(warehouse, "SELECT line_text FROM audit_checkins_rejected").isEmpty()


def test_invalid_lines_are_counted_and_quarantined_once(feeds_of, warehouse):
    valid_line = (
        '{"FaceId": 1, "FacePersonId": "p", "CheckinTimeStr": "30/04/2025 08:00:00"}'
    )
    texts = [valid_line, valid_line[:-1], " ", valid_line.replace("30/", "31/")]
    lines = [
        make_delivery(seq, april(30), line_text=text) for seq, text in enumerate(texts)
    ]
    raw_df = feeds_of(checkin_lines=lines * 2).read(CHECKIN_LINES)
    attendance.quarantine_lines(warehouse, raw_df)
    result = attendance.quarantine_lines(warehouse, raw_df)
    assert (result.good, result.bad) == (2, 6)
    reasons = collect_sorted(result.quarantine, "seq", "reason")
    assert reasons == [(1, "corrupt"), (2, "blank"), (3, "checkin_time")]


def test_failed_file_is_reported_without_blocking_other_files(
    feeds_of, warehouse, caplog
):
    header = list(spa.SpaPayments.headers)
    sheet_rows = [
        *sheet("revenue/good.xlsx", april(1), header, ["p1"]),
        *sheet(
            "revenue/bad.xlsx", april(2), header, ["p2"], ["p3", *[""] * 4, "yesterday"]
        ),
        *sheet("service/list.xlsx", april(2), list(spa.SpaServices.headers), ["s1"]),
    ]
    run = Run(feeds_of(sheet_rows=sheet_rows), warehouse)
    file_status_df, _ = spa.load_drop_folder(run, "revenue/bad.xlsx")
    assert collect_sorted(file_status_df, "status", "reason") == [("Fail", "date")]
    assert "revenue/bad.xlsx" in caplog.text
    assert not warehouse.table("curated/spa_revenue").exists()

    spa.load_drop_folder(run)
    assert collect_sorted(spa.SpaPayments().read(warehouse), "ma_thanh_toan") == [
        ("p1",)
    ]
    assert collect_sorted(spa.SpaServices().read(warehouse), "ma_dich_vu") == [("s1",)]


def test_missing_columns_raise_for_shop_and_default_to_null_for_chat(
    spark, odd_dir, tmp_path
):
    complete = Feeds(spark, odd_dir)
    incomplete = Feeds(spark, str(tmp_path))
    complete.read(SHOP_INVOICES).drop("cashier").write.parquet(
        incomplete.path(SHOP_INVOICES)
    )
    complete.read(CHAT_CUSTOMERS).drop("phone_numbers").write.parquet(
        incomplete.path(CHAT_CUSTOMERS)
    )
    with pytest.raises(
        MissingColumnsError, match="shop_invoices lacks the columns cashier"
    ):
        shop.shop_invoices_sync(spark, incomplete.folder)
    customers_df = chat.Customers().compute(
        complete.given(CHAT_CUSTOMERS, incomplete.read(CHAT_CUSTOMERS))
    )
    assert set(collect_sorted(customers_df, "phone_numbers")) == {(None,)}


@pytest.mark.parametrize("name", ["a thin file", "z+thin"])
def test_missing_column_in_one_file_fails_batch_and_streaming(
    feeds_of, warehouse, name
):
    feeds = feeds_of(shop_invoices=[make_invoice(1, 1, "a", 10.0)])
    sync(Run(feeds, warehouse), shop.Invoices())
    arrow_table = pa.Table.from_pylist(
        [make_invoice(2, 2, "a")], to_arrow_schema(SHOP_INVOICES.schema)
    )
    pq.write_table(
        arrow_table.drop("total_amount"), f"{feeds.path(SHOP_INVOICES)}/{name}.parquet"
    )

    feeds = Feeds(feeds.spark, feeds.folder)
    error_pattern = f"lacks the columns total_amount in .*{re.escape(name)}"
    with pytest.raises(MissingColumnsError, match=error_pattern):
        sync(Run(feeds, warehouse), shop.Invoices())
    with pytest.raises(StreamingQueryException, match=error_pattern):
        start_invoices(Streams(feeds, warehouse, every=None)).awaitTermination()
    assert collect_sorted(shop.Invoices().read(warehouse), "total_amount") == [(10.0,)]


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, odd_dir, spark_settings
):
    spark_settings({"spark.sql.maxMetadataStringLength": "1000"})
    feeds = Feeds(spark, odd_dir, TimeWindow.hour(april(16)))
    plan = get_physical_plan(shop.Invoices().compute(feeds).select("total_amount"))
    assert "GreaterThanOrEqual(fetched_at,2025-04-16T00:00)" in plan
    assert "LessThan(fetched_at,2025-04-16T01:00)" in plan
    assert "cashier" not in plan


def test_time_window_prunes_date_partitions(spark, tmp_path):
    feeds = Feeds(spark, str(tmp_path), TimeWindow(april(1, 12), april(3)))
    timestamps = [april(1, 11), april(1, 12), april(2, 23, 59), april(3)]
    df = spark.createDataFrame(
        [make_delivery(*row) for row in enumerate(timestamps)], CHECKIN_LINES.ddl
    )
    dated_df = df.selectExpr("*", "date(fetched_at) AS fetch_date")
    dated_df.write.parquet(feeds.path(CHECKIN_LINES), partitionBy="fetch_date")
    for pruned_file in tmp_path.glob("*/fetch_date=2025-04-03/*.parquet"):
        pruned_file.write_text("spoiled on purpose, so that opening it would fail")
    in_window_df = feeds.read(CHECKIN_LINES)
    assert (in_window_df.columns, collect_sorted(in_window_df, "seq")) == (
        df.columns,
        [(1,), (2,)],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_messages_and_staff_match_reference_sql(spark, request, folder):
    feed_dir = request.getfixturevalue(folder)
    expected = run_duckdb(chat_sql.MESSAGES_BEFORE_HASHING, feed_dir).to_pylist()
    for message in expected:
        message["id"] = blake2b(message["id"].encode(), digest_size=16).hexdigest()
    assert_same_rows(
        chat.chat_messages_sync(spark, feed_dir).toArrow().to_pylist(), expected
    )

    staff_df = chat.chat_users_sync(spark, feed_dir)
    assert_matches_sql(
        staff_df.drop("ingested_at"), chat_sql.STAFF_WITHOUT_LOAD_TIME, feed_dir
    )
    load_times = {ts for (ts,) in collect_sorted(staff_df, "ingested_at")}
    assert len(load_times) == (folder != "empty_dir")
    assert all(
        not ts.microsecond and local_now() - ts < timedelta(minutes=9)
        for ts in load_times
    )


def test_null_in_exclude_list_drops_all_messages(feeds_of):
    conversation = {"page_id": "g", "conversation_id": "t"}
    message = make_delivery(
        1, april(2), message_id="m", sender={"id": "u"}, **conversation
    )
    rows_by_feed = {
        "chat_conversations": [make_delivery(1, april(2), **conversation)],
        "chat_messages": [message | {"inserted_at": "2025-04-01T10:00:00"}],
    }
    for exclude_ids, expected_count in ((["bot"], 1), (["bot", None], 0)):
        feeds = feeds_of(
            chat_pages=[{"page_id": "other", "exclude_ids": exclude_ids}],
            **rows_by_feed,
        )
        assert chat.Messages().compute(feeds).count() == expected_count


def test_late_arriving_records_split_existing_history_periods(
    spark, odd_dir, warehouse
):
    for window in (TimeWindow(start=april(19)), EARLY_WINDOW, LATE_WINDOW):
        history = track_invoice_history(Feeds(spark, odd_dir, window), warehouse)
    assert_matches_sql(history.read(), INVOICE_PERIODS, odd_dir)


@pytest.mark.usefixtures("like_a_cluster")
def test_documents_patched_in_overlapping_loads_match_full_load(
    spark, odd_dir, warehouse
):
    for window in (EARLY_WINDOW, LATE_WINDOW, EARLY_WINDOW):
        documents = track_crm_documents(Feeds(spark, odd_dir, window), warehouse)
    assert_matches_sql(documents.read(), PATCHED_PROPERTIES, odd_dir)


def test_work_list_matches_pending_queue_entries(spark, odd_dir, warehouse):
    for window in (LATE_WINDOW, EARLY_WINDOW):
        queue = track_detail_queue(Feeds(spark, odd_dir, window), warehouse)
    assert_matches_sql(queue.read(), DETAIL_QUEUE, odd_dir)
    pending_sql = (
        f"SELECT invoice_id, pending_since FROM ({DETAIL_QUEUE}) WHERE status <> 'done'"
    )
    assert assert_matches_sql(queue.work_list(), pending_sql, odd_dir) > 0


def test_run_sql_queries_curated_tables_and_raises_on_failure(feeds_of, warehouse):
    feeds = feeds_of(
        shop_invoices=[make_invoice(1, 1, "a", 5.0), make_invoice(2, 1, "b", 9.0)]
    )
    sync(Run(feeds, warehouse), shop.Invoices())
    parameterized_sql = (
        "SELECT invoice_id FROM Curated_Invoices WHERE total_amount > :least"
    )
    assert collect_sorted(run_sql(warehouse, parameterized_sql, {"least": 6})) == [
        ("b",)
    ]
    sql_with_braces = (
        "SELECT '{' || invoice_id || '}' FROM curated_invoices ORDER BY 1 DESC;"
    )
    assert run_sql(warehouse, sql_with_braces).collect() == [("{b}",), ("{a}",)]
    assert run_sql(
        warehouse, "SELECT amount FROM curated_deals -- not loaded"
    ).isEmpty()
    assert not warehouse.spark.catalog.dropTempView("curated_invoices")
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        run_sql(warehouse, "SELECT nothing FROM curated_invoices")
    assert run_sql(warehouse, "DESCRIBE curated_invoices").first()[:2] == (
        "invoice_id",
        "string",
    )
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        run_sql(
            Warehouse(warehouse.spark, f"{warehouse.path}-misspelt"),
            "TABLE curated_invoices",
        )
