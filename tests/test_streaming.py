"""Test streaming restarts, batch replay, late data and state retention. All data is synthetic."""

import json
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from feedloom.plans.shop import Invoices
from feedloom.sinks.keyed import KeyedTable
from feedloom.sources.feeds import CHAT_MESSAGES, SHOP_INVOICE_DETAILS, SHOP_INVOICES
from feedloom.sources.landing import stream_landed_lines
from feedloom.streaming import detail_matches, message_log, totals, upserts
from feedloom.streaming.runner import Streams
from tests.comparing import collect_sorted
from tests.made_up import april, make_delivery, land


@pytest.fixture
def streams(feeds_of, warehouse):
    return Streams(feeds_of(), warehouse, every=None)


def run_once(start_query, streams):
    query = start_query(streams)
    query.awaitTermination()
    return query


def make_sale(seq, day, invoice_id, branch_id, amount, status=3):
    return make_delivery(
        seq,
        april(day),
        invoice_id=invoice_id,
        invoice_date="2025-04-01T10:00:00",
        branch_id=branch_id,
        total_amount=amount,
        payment_status=status,
    )


def make_message(seq, fetched_at, message_id, sent_at):
    return make_delivery(
        seq,
        fetched_at,
        message_id=message_id,
        conversation_id="t",
        page_id="g",
        inserted_at=sent_at.isoformat(),
    )


def test_running_stream_upserts_and_ignores_older_versions(streams):
    run_once(upserts.start_invoices, streams)
    assert not streams.warehouse.table("curated/invoices").exists()

    land(streams.feeds.folder, SHOP_INVOICES, [make_sale(1, 2, "a", None, 2.0)])
    land(streams.feeds.folder, SHOP_INVOICES, [make_sale(2, 1, "a", "old", 1.0)])
    live_streams = Streams(
        streams.feeds, streams.warehouse, timedelta(seconds=1), max_bytes_per_batch=1
    )
    query = upserts.start_invoices(live_streams)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [progress.numInputRows for progress in query.recentProgress][:2] == [1, 1]
    assert collect_sorted(
        Invoices().read(streams.warehouse), "branch_id", "total_amount"
    ) == [(None, 2.0)]


def test_invoice_corrections_retract_previous_revenue(streams):
    batches = [
        [
            make_sale(1, 1, "a", "b1", 0.1),
            make_sale(2, 1, "b", "b2", 0.2),
            make_sale(3, 1, "c", "b2", 0.7),
        ],
        [make_sale(4, 3, "a", None, 0.3), make_sale(5, 3, "c", "b2", 0.7, status=4)],
        [make_sale(6, 2, "a", "b1", 9.0)],
    ]
    for rows in batches:
        land(streams.feeds.folder, SHOP_INVOICES, rows)
        run_once(totals.start_branch_revenue, streams)
    assert collect_sorted(totals.read_branch_revenue(streams.warehouse)) == [
        (None, date(2025, 4, 1), 1, 0.3, 0.0),
        ("b2", date(2025, 4, 1), 1, 0.2, 0.0),
    ]


def test_failure_between_totals_and_state_writes_does_not_double_count(
    streams, monkeypatch
):
    original_upsert = KeyedTable.upsert_distinct

    def fail_before_state_write(keyed_table, df, label=None):
        if "/state/" in keyed_table.table.folder.path:
            raise InterruptedError("stopped")
        return original_upsert(keyed_table, df, label)

    land(streams.feeds.folder, SHOP_INVOICES, [make_sale(1, 1, "a", "b1", 5.0)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert_distinct", fail_before_state_write)
        run_once(totals.start_branch_revenue, streams)
    run_once(totals.start_branch_revenue, streams)
    totals.add_invoices(streams.warehouse, streams.feeds.read(SHOP_INVOICES))
    assert collect_sorted(
        totals.read_branch_revenue(streams.warehouse), "invoices", "revenue"
    ) == [(1, 5)]


def test_late_message_merges_two_sessions(streams):
    early = [
        make_message(1, april(2), "a", april(1, 9)),
        make_message(2, april(2), "b", april(1, 10)),
    ]
    late = [
        make_message(3, april(11), "c", april(1, 9, 30)),
        make_message(4, april(11), "a", april(1, 9)),
    ]
    sessions = []
    for rows in (early, late):
        land(streams.feeds.folder, CHAT_MESSAGES, rows)
        run_once(totals.start_chat_sessions, streams)
        sessions.append(collect_sorted(totals.read_chat_sessions(streams.warehouse)))
    assert len(sessions[0]) == 2
    assert sessions[1] == [("t", april(1, 9), april(1, 10), 3)]


def test_hourly_checkin_counts_from_json_lines_files(spark, streams, tmp_path):
    def make_checkin(person_id, minute):
        time = f"01/04/2025 08:{minute}:00"
        return json.dumps(
            {"FaceId": 7, "FacePersonId": person_id, "CheckinTimeStr": time}
        )

    files = {
        "01": [make_checkin("p", 10), make_checkin("p", 11)[:-1], ""],
        "09": [make_checkin("p", 10), make_checkin("p", 20), make_checkin("q", 59)],
    }
    for day, lines in files.items():
        (tmp_path / "checkin" / day).mkdir(parents=True)
        (tmp_path / "checkin" / day / "door.json").write_text("\n".join(lines))
        stream_df = stream_landed_lines(spark, str(tmp_path / "checkin"))
        totals.start_hourly_checkins(streams, stream_df).awaitTermination()
    assert collect_sorted(totals.read_hourly_checkins(streams.warehouse)) == [
        (7, april(1, 8), 3, 2)
    ]


def test_message_log_deduplicates_across_restarts_and_accepts_late_batches(streams):
    batches = [
        [
            make_message(1, april(1), "a", april(1)),
            make_message(2, april(4), "b", april(4, 23, 59)),
        ],
        [
            make_message(3, april(4, 9), "a", april(1)),
            make_message(4, april(4, 9), "c", april(1)),
        ],
        [make_message(5, april(20), "d", april(20))],
        [
            make_message(6, april(12), "e", april(11)),
            make_message(7, april(2), "a", april(1)),
        ],
    ]
    for rows in batches:
        land(streams.feeds.folder, CHAT_MESSAGES, rows)
        query = run_once(message_log.start_message_log, streams)
    logged_ids = collect_sorted(
        message_log.read_message_log(streams.warehouse), "message_id"
    )
    assert logged_ids == [("a",), ("b",), ("c",), ("d",), ("e",)]
    assert not query.lastProgress.stateOperators


def test_invoices_match_details_when_either_side_arrives_late(streams):
    def make_events(*pairs):
        return [
            make_delivery(seq, ts, invoice_id=invoice_id)
            for seq, (invoice_id, ts) in enumerate(pairs)
        ]

    invoice_events = make_events(
        ("a", april(1, 9)), ("a", april(1, 9, 55)), ("b", april(1, 9))
    )
    detail_events = make_events(
        ("a", april(1, 10)), ("a", april(1, 10, 5)), ("b", april(1, 10, 1))
    )
    invoice_events += make_events(("b", april(1, 8, 29)))
    newer_events = make_events(("c", april(9)))
    late_batch = make_events(("b", april(1, 10))), make_events(("b", april(1, 9, 30)))
    for invoices, details in (
        (invoice_events + newer_events, []),
        ([], detail_events),
        ([], newer_events),
        late_batch,
    ):
        land(streams.feeds.folder, SHOP_INVOICES, invoices)
        land(streams.feeds.folder, SHOP_INVOICE_DETAILS, details)
        run_once(detail_matches.start_detail_matches, streams)
    assert collect_sorted(detail_matches.read_detail_matches(streams.warehouse)) == [
        ("a", april(1, 9), april(1, 10), 3600, False),
        ("a", april(1, 9, 55), april(1, 10), 300, False),
        ("b", april(1, 8, 29), None, None, True),
        ("b", april(1, 9), april(1, 9, 30), 1800, False),
        ("b", april(1, 10), april(1, 10, 1), 60, False),
        ("c", april(9), april(9), 0, False),
    ]


def test_invoices_with_invalid_amounts_are_quarantined(streams):
    amounts = [5.0, 1e30, float("nan")]
    invoices = [
        make_sale(seq, 1, f"i{seq}", "b1", amount) for seq, amount in enumerate(amounts)
    ]
    land(streams.feeds.folder, SHOP_INVOICES, invoices)
    run_once(totals.start_branch_revenue, streams)
    assert collect_sorted(
        totals.read_branch_revenue(streams.warehouse), "invoices", "revenue"
    ) == [(1, 5)]
    assert collect_sorted(totals.read_uncounted_invoices(streams.warehouse), "seq") == [
        (1,),
        (2,),
    ]
