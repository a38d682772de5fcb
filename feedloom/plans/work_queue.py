"""The work queue of invoices whose line items need to be fetched from the shop."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from feedloom.operators.folds import DistinctKeys, KeepLatest
from feedloom.operators.joins import anti_join
from feedloom.operators.projection import union_with_tag, update_where
from feedloom.session import materialize
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import SHOP_INVOICE_DETAILS, SHOP_INVOICES, Feeds

QUEUE_SCHEMA = """
    invoice_id string, status string, queued_at timestamp_ntz, detailed_at timestamp_ntz,
    pending_since timestamp_ntz"""

_EVENT_MERGE_STRATEGY = DistinctKeys(["invoice_id", "fetched_at", "event"])


class DetailQueue:
    """A persistent queue that tracks which invoices need their details fetched.

    Each read of an invoice enqueues it, and a detail response at or after that read marks it
    'done'. The status is 'never' until the first response, and 'stale' if the invoice was read
    after its latest response.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._fold = KeepLatest(["invoice_id"])
        self._events = warehouse.searched(
            "state/detail_queue_events", _EVENT_MERGE_STRATEGY
        )
        self._queue = warehouse.keyed("state/detail_queue", self._fold)
        self._work_list = warehouse.table("state/detail_work_list")

    def update(self, reads: DataFrame, responses: DataFrame) -> None:
        """Record invoice reads and detail responses, then write the next work list.

        Both inputs need `invoice_id` and `fetched_at`. Invoices in neither are left unchanged.
        """
        new_events = union_with_tag(
            "event", {"read": reads, "answer": responses}
        ).select(*_EVENT_MERGE_STRATEGY.keys)
        events = self._events.upsert_and_reread(new_events, ["invoice_id"])
        update_no = lit(self._events.current().number).alias("update_no")
        statuses = materialize(_compute_queue_statuses(events))
        # The work list is labeled with its source queue version, as it can lag after a failed run.
        is_in_sync = self._work_list.current().label == self._list_label()
        self._queue.upsert_distinct(self._fold.stamp(statuses, update_no))
        if is_in_sync:
            unchanged = anti_join(self.work_list(), statuses.select("invoice_id"))
            pending = unchanged.unionByName(_pending(statuses))
        else:
            pending = _pending(self.read())
        if not self._work_list.write(pending, "replace", self._list_label()):
            self._work_list.relabel(self._list_label(), pending.schema)

    def _list_label(self) -> str:
        return f"queue version {self._queue.current().number}"

    def read(self) -> DataFrame:
        """Return every invoice that was ever enqueued, with its status."""
        return self._queue.read(QUEUE_SCHEMA).drop(*self._fold.stamps)

    def work_list(self) -> DataFrame:
        """Return the invoices to fetch next, with the time each became pending."""
        return self._work_list.read("invoice_id string, pending_since timestamp_ntz")


def _pending(statuses: DataFrame) -> DataFrame:
    return statuses.where("status != 'done'").select("invoice_id", "pending_since")


def _compute_queue_statuses(events: DataFrame) -> DataFrame:
    """Aggregate `events` into queue rows. Each invoice has at most two events per run."""
    fetched_at = col("fetched_at")
    read_at = when(col("event") == "read", fetched_at)
    response_at = when(col("event") == "answer", fetched_at)
    last_response_at = F.max(response_at).over(Window.partitionBy("invoice_id"))
    is_pending = isnull("detailed_at") | (fetched_at > col("detailed_at"))
    queued = (
        events.withColumn("detailed_at", last_response_at)
        .groupBy("invoice_id")
        .agg(
            when(count("detailed_at") == 0, "never").otherwise("stale").alias("status"),
            F.max(read_at).alias("queued_at"),
            F.max("detailed_at").alias("detailed_at"),
            F.min(when(is_pending, read_at)).alias("pending_since"),
        )
        .where("queued_at IS NOT NULL")
    )
    return update_where(queued, isnull("pending_since"), status=lit("done"))


def track_detail_queue(feeds: Feeds, warehouse: Warehouse) -> DetailQueue:
    """Update the stored queue with the invoice reads and detail responses in `feeds`."""
    queue = DetailQueue(warehouse)
    queue.update(feeds.read(SHOP_INVOICES), feeds.read(SHOP_INVOICE_DETAILS))
    return queue


def detail_work_queue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return every invoice with the fetch status of its line items: 'done', 'stale' or 'never'."""
    return track_detail_queue(Feeds(spark, feed_dir), Warehouse.scratch(spark)).read()
