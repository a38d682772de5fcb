"""Last-write-wins merges with configurable merge rules."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from feedloom.operators.merge import ACTION, MergeRules, NullKeyPolicy
from feedloom.operators.projection import union_with_tag
from feedloom.plans.sheets import SheetEntity
from feedloom.plans.spa import EXPORTS
from feedloom.session import materialize, run_concurrently
from feedloom.sinks.merging import merge_into
from feedloom.sinks.table import Table
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import SHEET_ROWS, Feeds


def merge_file_strictly(
    table: Table, entity: SheetEntity, rows: DataFrame
) -> DataFrame:
    """Merge one file's rows, rejecting the entire file if it contains duplicate keys.

    Regular loads keep the first row per key instead. `merge_duplicate_keys` lists the files that
    this function would reject.
    """
    parsed = entity.parse(rows)
    source = entity.typed_rows(parsed, entity.files_of(parsed)).select(
        *entity.schema.names
    )
    return merge_into(
        table, source, MergeRules(entity.keys, null_keys=NullKeyPolicy.NULL_SAFE)
    )


def merge_upload_strictly(
    feeds: Feeds, warehouse: Warehouse, file_path: str
) -> DataFrame:
    """Merge a path's latest upload into `curated/<name>_strict` using `merge_file_strictly`."""
    uploads = feeds.read(SHEET_ROWS).where(col("file_path") == file_path)
    exports = [
        export() for export in EXPORTS if file_path.startswith(f"{export.folder}/")
    ]
    if not exports or uploads.isEmpty():
        raise FileNotFoundError(f"{file_path} is no uploaded export")
    latest = uploads.where(
        col("fetched_at") == uploads.agg(F.max("fetched_at")).scalar()
    )
    table = warehouse.table(f"curated/{exports[0].name}_strict")
    return merge_file_strictly(table, exports[0], latest)


def extract_line_keys(responses: DataFrame, load_no: int) -> DataFrame:
    """Return each (invoice, SKU) pair in a batch of detail responses with its last-seen time."""
    return (
        responses.select(
            "invoice_id", "fetched_at", explode("invoice_details.sku").alias("sku")
        )
        .groupBy("invoice_id", "sku")
        .agg(lit(load_no).alias("load_no"), F.max("fetched_at").alias("last_seen_at"))
    )


def compare_null_key_policies(
    warehouse: Warehouse, batches: Sequence[DataFrame]
) -> DataFrame:
    """Merge the same batches of detail responses under each `policy` and union the results.

    The results differ only for lines with a null SKU. Rejected lines go to the audit table.
    """
    sources = [
        materialize(extract_line_keys(df, load_no))
        for load_no, df in enumerate(batches, start=1)
    ]
    rejected_table = warehouse.table("audit/line_keys_rejected")

    def merge_with_policy(policy: NullKeyPolicy) -> DataFrame:
        table = warehouse.table(f"curated/line_keys_{policy}")
        rules = MergeRules(["invoice_id", "sku"], null_keys=policy)
        snapshots = [
            merge_into(table, source, rules, rejected_table) for source in sources
        ]
        return snapshots[-1].drop(ACTION)

    results = run_concurrently(
        warehouse.spark, *(partial(merge_with_policy, p) for p in NullKeyPolicy)
    )
    return union_with_tag(
        "policy", {p.value: df for p, df in zip(NullKeyPolicy, results)}
    )
