"""Test that jobs produce correct tables when restarted after a failure at each write."""

from functools import partial
from itertools import count

from pyspark.errors import StreamingQueryException

from feedloom.files import Folder
from feedloom.plans import accounting_sql, chat_sql, crm_sql, shop_sql
from feedloom.plans.accounting import Stocks
from feedloom.plans.chat import Customers
from feedloom.plans.crm import Contacts
from feedloom.plans.history import InvoiceHistory, track_invoice_history
from feedloom.plans.sync import Run, sync
from feedloom.plans.work_queue import DetailQueue, track_detail_queue
from feedloom.session import run_concurrently
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import ALL_FEEDS, Feeds
from feedloom.streaming import detail_matches, message_log, totals
from feedloom.streaming.runner import Streams
from feedloom.windows import TimeWindow
from tests.comparing import assert_matches_sql, collect_sorted
from tests.made_up import april, land, generate_edge_case_rows

CUTOFF = april(16)


def make_sync_case(entity):
    def run_job(feeds, warehouse):
        sync(Run(feeds, warehouse, run_id=str(feeds.window), resume=True), entity)

    return run_job, entity.read


def make_streaming_job(start_query):
    return lambda feeds, warehouse: start_query(
        Streams(feeds, warehouse, every=None)
    ).awaitTermination()


CASES = [
    (*make_sync_case(Stocks()), accounting_sql.CURATED_STOCKS),
    (*make_sync_case(Contacts()), crm_sql.CURATED_CONTACTS),
    (*make_sync_case(Customers()), chat_sql.CURATED_CUSTOMERS),
    (
        track_invoice_history,
        lambda w: InvoiceHistory(w).read(),
        shop_sql.INVOICE_PERIODS,
    ),
    (track_detail_queue, lambda w: DetailQueue(w).read(), shop_sql.DETAIL_QUEUE),
    # Streaming jobs are compared with an uninterrupted run over the full input.
    (make_streaming_job(totals.start_chat_sessions), totals.read_chat_sessions, None),
    (
        make_streaming_job(totals.start_hourly_checkins),
        totals.read_hourly_checkins,
        None,
    ),
    (
        make_streaming_job(detail_matches.start_detail_matches),
        detail_matches.read_detail_matches,
        None,
    ),
    (
        make_streaming_job(message_log.start_message_log),
        message_log.read_message_log,
        None,
    ),
]


def test_restart_after_any_write_failure_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    original_create_text = Folder.create_text
    remaining_writes = {}

    def create_text_or_fail(folder, name, text):
        warehouse_path = folder.path.rsplit("/", 2)[0]
        remaining_writes[warehouse_path] -= 1
        if remaining_writes[warehouse_path] < 0:
            raise InterruptedError("stopped")
        original_create_text(folder, name, text)

    def retry_until_success(job, feeds, warehouse):
        """Retry the job, allowing one more write per attempt, and return the number of failures."""
        for write_limit in count():
            remaining_writes[warehouse.path] = write_limit
            try:
                job(feeds, warehouse)
                return write_limit
            except (InterruptedError, StreamingQueryException) as error:
                assert remaining_writes[warehouse.path] < 0, error

    monkeypatch.setattr(Folder, "create_text", create_text_or_fail)
    rows_by_feed = generate_edge_case_rows(seed=2)
    feed_dir = str(tmp_path / "feeds")
    cases = {
        Warehouse(spark, str(tmp_path / str(i))): case for i, case in enumerate(CASES)
    }
    for before_cutoff, window in (
        (True, TimeWindow(end=CUTOFF)),
        (False, TimeWindow(start=CUTOFF)),
    ):
        for feed in ALL_FEEDS:
            batch = [
                r
                for r in rows_by_feed[feed.name]
                if (r.get("fetched_at", april(1)) < CUTOFF) == before_cutoff
            ]
            land(feed_dir, feed, batch)
        feeds = Feeds(spark, feed_dir, window)
        tasks = (
            partial(retry_until_success, job, feeds, w)
            for w, (job, _, _) in cases.items()
        )
        assert min(run_concurrently(spark, *tasks)) >= 1

    monkeypatch.undo()

    def verify_output(warehouse, job, read_output, reference_sql):
        if reference_sql:
            assert (
                assert_matches_sql(read_output(warehouse), reference_sql, feed_dir) > 0
            )
        else:
            baseline = Warehouse.scratch(spark)
            job(Feeds(spark, feed_dir), baseline)
            assert (
                collect_sorted(read_output(warehouse))
                == collect_sorted(read_output(baseline))
                != []
            )

    run_concurrently(
        spark,
        *(partial(verify_output, warehouse, *case) for warehouse, case in cases.items())
    )
