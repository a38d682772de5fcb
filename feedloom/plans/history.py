"""SCD Type 2 invoice history, preserving the changes that the curated table overwrites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from feedloom.functions.columns import schema_of
from feedloom.operators.folds import KeepLatest, SumByKey
from feedloom.operators.periods import build_validity_periods
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import SHOP_INVOICES, Feeds

TRACKED_COLUMNS = ("payment_status", "total_amount", "actual_amount", "branch_id")
HISTORY_SCHEMA = """
    invoice_id string, version_no int, payment_status int, total_amount double,
    actual_amount double, branch_id string, valid_from timestamp_ntz, valid_to timestamp_ntz,
    is_current boolean"""


class InvoiceHistory:
    """History table with one row per period in which an invoice's `TRACKED_COLUMNS` are unchanged.

    Per-run snapshots are also stored, so late-arriving data can still split an existing period.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._columns = schema_of(HISTORY_SCHEMA).names
        self._per_run = KeepLatest(["invoice_id", "fetched_at"])
        self._copies = SumByKey(self._columns)
        self._reads = warehouse.searched("state/invoice_reads", self._per_run)
        self._periods = warehouse.searched("curated/invoice_history", self._copies)

    def load(self, invoices: DataFrame) -> None:
        """Close and insert validity periods for `invoices`. Unchanged periods are not rewritten."""
        snapshots = self._per_run.stamp(invoices, "seq").select(
            *self._per_run.keys, *TRACKED_COLUMNS, *self._per_run.stamps
        )
        affected_df = self._reads.upsert_and_reread(snapshots, ["invoice_id"])
        periods = (
            build_validity_periods(
                affected_df, ["invoice_id"], "fetched_at", TRACKED_COLUMNS
            )
            .withColumn("version_no", col("period_no").cast("int"))
            .withColumn("is_current", isnull("valid_to"))
            .select(*self._columns, lit(1).cast("bigint").alias("copies"))
        )
        existing_periods = self._periods.lookup(
            affected_df.select("invoice_id"), periods.schema
        )
        self._periods.upsert(periods.unionByName(self._copies.negate(existing_periods)))

    def read(self) -> DataFrame:
        """Return the validity periods of all invoices."""
        return self._periods.read(HISTORY_SCHEMA).select(*self._columns)


def track_invoice_history(feeds: Feeds, warehouse: Warehouse) -> InvoiceHistory:
    """Update the stored history with the invoice snapshots in `feeds`."""
    history = InvoiceHistory(warehouse)
    history.load(feeds.read(SHOP_INVOICES))
    return history


def invoice_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each invoice's payment status, amounts and branch."""
    return track_invoice_history(
        Feeds(spark, feed_dir), Warehouse.scratch(spark)
    ).read()
