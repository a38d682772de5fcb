"""Accounting sync jobs: paginated goods and warehouse listings, and the partner dictionary."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    last,
    lit,
    map_from_entries,
    parse_json,
    struct,
    to_json,
    to_variant_object,
    transform_values,
    when,
)
from pyspark.sql.types import StructField

from feedloom.functions.columns import schema_of
from feedloom.functions.json_text import (
    get_json_type,
    parse_document,
    string_of,
    get_json_value,
)
from feedloom.functions.numbers import cast_matching, parse_whole_number
from feedloom.functions.times import parse_before_offset
from feedloom.operators.dedupe import (
    DELIVERY_ORDER,
    deduplicate_deliveries,
    latest_per_key,
)
from feedloom.operators.folds import VERSION, KeepLatest, KeepLatestDerived
from feedloom.operators.projection import union_with_tag
from feedloom.plans.sync import (
    Entity,
    Run,
    SyncReport,
    run_initial_load,
    store_rejected,
    sync_in_parallel,
)
from feedloom.session import materialize, run_concurrently
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.api_pages import (
    LISTING_RECORDS,
    filter_invalid_pages,
    extract_json_documents,
    explode_page_records,
    read_api_pages,
    unwrap_pages,
)
from feedloom.sources.feeds import Feeds
from feedloom.windows import TimeWindow

PAGE_SIZE = 20

PARTNER_COLUMNS = """
    account_object_id string, account_object_code string, account_object_name string,
    inactive boolean, modified_date timestamp_ntz"""

# JSON value converters by target column type. A value of the wrong JSON type becomes null.
_CONVERSIONS = {
    "string": string_of,
    "bigint": parse_whole_number,
    "double": lambda value: cast_matching(
        value, r"-?\d+(\.\d+)?([eE][+-]?\d+)?", "double"
    ),
    "boolean": lambda value: cast_matching(value, "true|false", "boolean"),
    "timestamp_ntz": lambda value: parse_before_offset(string_of(value)),
}


def cast_json_value(value: Column, field: StructField) -> Column:
    """Cast a JSON-encoded value to a column with the type and name of `field`."""
    return _CONVERSIONS[field.dataType.simpleString()](value).alias(field.name)


class ListingEntity(Entity):
    """An entity whose records arrive as partial updates and are persisted as full documents.

    Documents are stored field by field, so an absent field keeps its value, a null overwrites it,
    and undeclared fields are preserved. Each load patches the documents and then derives curated
    rows for the affected records. These rows hold the typed columns and the full `document`.
    """

    # Merge strategy that determines which field entries of a record overwrite each other.
    entries: KeepLatest

    @property
    def fold(self) -> KeepLatestDerived:
        return KeepLatestDerived(self.keys)

    def extract(self, feeds: Feeds) -> DataFrame:
        return read_api_pages(feeds, self.name)

    def parse(self, extracted_df: DataFrame) -> DataFrame:
        return unwrap_pages(
            extracted_df, extract_json_documents("answer", LISTING_RECORDS)
        )

    def rejected(self, parsed_df: DataFrame) -> DataFrame:
        return filter_invalid_pages(parsed_df)

    def transform(self, parsed_df: DataFrame, feeds: Feeds) -> DataFrame:
        return self._derive(
            self.entries.combine(self.needed(self._patches(parsed_df))), version=0
        )

    def prepare(self, run: Run, parsed_df: DataFrame) -> DataFrame:
        state_table = run.warehouse.keyed(f"state/{self.name}_documents", self.entries)
        affected_df, _ = run_concurrently(
            run.feeds.spark,
            lambda: state_table.upsert_and_reread(self._patches(parsed_df), self.keys),
            lambda: self.set_aside(run, parsed_df),
        )
        return self._derive(affected_df, state_table.current().number)

    def needed(self, entries_df: DataFrame) -> DataFrame:
        """Return the entries that `transform` must combine. A load still stores all entries."""
        return entries_df

    def winning(self, entries_df: DataFrame) -> DataFrame:
        """Return the single `value` per `field` to use in each record's curated row."""
        return entries_df

    def as_stored(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, "document", *self.fold.stamps)

    def read_for_sql(self, warehouse: Warehouse) -> DataFrame:
        """Like `read`, but with `document` as a variant that SQL can query as `document:name`."""
        stored_df = self.table(warehouse).read(f"{self.columns}, document string")
        return stored_df.select(
            *self.schema.names, parse_json("document").alias("document")
        )

    @property
    def fields(self) -> list[StructField]:
        """The non-key fields of the schema."""
        return [field for field in self.schema if field.name not in self.keys]

    def _patches(self, parsed_df: DataFrame) -> DataFrame:
        (key,) = self.keys
        raw_id = col("record")[key]
        record_id = when(get_json_type(raw_id) == "number", raw_id).otherwise(
            string_of(raw_id)
        )
        records_df = (
            explode_page_records(parsed_df)
            .withColumn(key, record_id)
            .where(isnotnull(key))
        )
        entries_df = self.entries.stamp(records_df, *DELIVERY_ORDER, "position").select(
            key, "fetched_at", VERSION, explode("record").alias("field", "value")
        )
        return entries_df.select(*self.entries.keys, "value", VERSION)

    def _derive(self, entries_df: DataFrame, version: int) -> DataFrame:
        values = map_from_entries(collect_list(struct("field", "value"))).alias(
            "values"
        )
        variants = transform_values("values", lambda _, value: parse_json(value))
        curated_df = (
            self.winning(entries_df)
            .groupBy(*self.keys)
            .agg(values)
            .select(
                *self.keys,
                *(
                    cast_json_value(col("values")[field.name], field)
                    for field in self.fields
                ),
                to_json(to_variant_object(variants)).alias("document"),
            )
        )
        return self.fold.stamp(curated_df, lit(version).alias("documents"))


class SupplyGoods(ListingEntity):
    """Goods, with the latest value received for each field.

    Fields are shuffled as rows, so Spark cannot prune unused ones. If `only` is set, `compute`
    shuffles and returns just the key and those fields, for goods that ever had one of them.
    """

    name = "supply_goods"
    keys = ("inventory_item_id",)
    entries = KeepLatest((*keys, "field"))
    columns = """
        inventory_item_id string, inventory_item_code string, inventory_item_name string,
        branch_id string, branch_name string, unit_id string, unit_name string, unit_price double,
        sale_price1 double, tax_rate double, inactive boolean, created_by string,
        created_date timestamp_ntz, modified_by string, modified_date timestamp_ntz,
        edit_version bigint"""

    def __init__(self, only: Iterable[str] = ()) -> None:
        self._only = list(only)

    def needed(self, entries_df: DataFrame) -> DataFrame:
        return (
            entries_df.where(col("field").isin(self._only))
            if self._only
            else entries_df
        )

    def compute(self, feeds: Feeds) -> DataFrame:
        goods_df = super().compute(feeds)
        return (
            goods_df.select(*dict.fromkeys([*self.keys, *self._only]))
            if self._only
            else goods_df
        )


class Stocks(ListingEntity):
    """Warehouses, each taken from its end-of-run snapshot with the latest `modified_date`.

    A stale listing therefore cannot overwrite a newer one. Documents are stored per run so that a
    late-arriving page still updates subsequent snapshots.
    """

    name = "stocks"
    keys = ("stock_id",)
    entries = KeepLatest((*keys, "fetched_at", "field"))
    columns = """
        stock_id string, stock_code string, stock_name string, branch_id string,
        branch_name string, inventory_account string, inactive boolean, created_by string,
        created_date timestamp_ntz, modified_by string, modified_date timestamp_ntz,
        edit_version bigint"""

    def winning(self, entries_df: DataFrame) -> DataFrame:
        # A warehouse has one entry per field and run, even if a run listed it multiple times.
        stock_window = Window.partitionBy("stock_id")
        raw_modified = when(col("field") == "modified_date", col("value"))
        modified = _CONVERSIONS["timestamp_ntz"](raw_modified)
        last_modified = last(
            when(raw_modified.isNotNull(), array(modified)), ignorenulls=True
        )
        sort_key = struct(get("modified", 0), "fetched_at")
        candidates_df = (
            entries_df.withColumn(
                "modified", last_modified.over(stock_window.orderBy("fetched_at"))
            )
            .withColumn("best", F.max(sort_key).over(stock_window))
            .where("fetched_at <= best.fetched_at")
        )
        return latest_per_key(candidates_df, ["stock_id", "field"], ["fetched_at"])


def read_document_fields(warehouse: Warehouse) -> DataFrame:
    """Return one row per field of each curated document, with its JSON type (`kind`) and value."""
    dfs_by_entity = {}
    for entity in (SupplyGoods(), Stocks()):
        entries = explode(col("document").cast("map<string, variant>")).alias(
            "field", "value"
        )
        documents_df = entity.read_for_sql(warehouse)
        dfs_by_entity[entity.name] = documents_df.select(
            col(*entity.keys).alias("record_id"), entries
        )
    value = col("value")
    raw_json = when(get_json_type(value).isin("boolean", "object", "list"), value)
    return (
        union_with_tag("entity", dfs_by_entity)
        .withColumn("value", to_json(value))
        .select(
            "entity",
            "record_id",
            "field",
            get_json_type(value).alias("kind"),
            coalesce(string_of(value), raw_json).alias("text_value"),
            _CONVERSIONS["double"](value).alias("number_value"),
        )
    )


def unwrap_dictionaries(pages_df: DataFrame) -> DataFrame:
    """Deduplicate and unwrap dictionary pages, whose `Data` is a string-encoded JSON array."""
    payload = array(parse_document(get_json_value("answer", "$.Data", "string")))
    records = get(
        F.transform(payload, lambda document: extract_json_documents(document, "$")), 0
    )
    return unwrap_pages(deduplicate_deliveries(pages_df), records)


def extract_partners(dictionaries_df: DataFrame) -> DataFrame:
    """Extract trading partners from unwrapped dictionary pages."""
    return explode_page_records(dictionaries_df).select(
        "seq",
        (col("position") + 1).alias("position"),
        "company",
        *(
            cast_json_value(col("record")[field.name], field)
            for field in schema_of(PARTNER_COLUMNS)
        ),
    )


def sync_accounting(run: Run) -> list[SyncReport]:
    """Load goods and warehouses."""
    return sync_in_parallel(run, SupplyGoods(), Stocks())


def accounting_goods_sync(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Apply the updates from every listing and return the curated goods."""
    return run_initial_load(spark, feed_dir, SupplyGoods())


def accounting_stocks_sync(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Apply the updates from every listing and return the curated warehouses."""
    return run_initial_load(spark, feed_dir, Stocks())


def accounting_documents_sync(
    spark: SparkSession, feed_dir: str, cutover: datetime = datetime(2025, 4, 16)
) -> DataFrame:
    """Load goods and warehouses in two batches split at `cutover` and return all their fields."""
    run = Run.fresh(spark, feed_dir)
    for window in (TimeWindow(end=cutover), TimeWindow(start=cutover)):
        sync_accounting(replace(run, feeds=run.feeds.during(window)))
    return read_document_fields(run.warehouse)


def dictionary_unwrap(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the trading partners from valid dictionary pages and quarantine invalid pages."""
    run = Run.fresh(spark, feed_dir)
    dictionaries_df = materialize(
        unwrap_dictionaries(read_api_pages(run.feeds, "dictionary"))
    )
    store_rejected(run.warehouse, "dictionary", filter_invalid_pages(dictionaries_df))
    return extract_partners(dictionaries_df)
