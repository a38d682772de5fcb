"""Sync jobs for CRM contacts and their associated tickets, deals and course feedback."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    create_map,
    expr,
    get,
    lit,
    max_by,
    regexp_replace,
    struct,
    try_element_at,
    when,
)

from feedloom.functions.columns import ColumnOrName, any_of
from feedloom.functions.nested import (
    element_count,
    entries_as_columns,
    has_elements,
    pluck,
)
from feedloom.functions.numbers import parse_number, parse_whole_number
from feedloom.functions.text import is_non_empty
from feedloom.functions.times import days_between, parse_instant_as_local
from feedloom.operators.dedupe import DELIVERY_ORDER, latest_per_key
from feedloom.operators.folds import VERSION
from feedloom.operators.joins import semi_join, with_match_flag
from feedloom.operators.projection import union_with_tag, with_columns_evaluated_once
from feedloom.plans.sync import (
    Entity,
    Run,
    SyncReport,
    run_initial_load,
    sync,
    sync_in_parallel,
)
from feedloom.session import materialize, run_concurrently
from feedloom.sinks.staging import RunStaging
from feedloom.sinks.table import empty_frame
from feedloom.sources.feeds import CRM_ASSOCIATIONS, CRM_OBJECTS, Feeds
from feedloom.windows import TimeWindow

CONTACT_LINK = "https://crm.example/contact/"

# The CRM association type ID that links each object type to its contact.
CONTACT_TYPE_IDS = {"deals": 3, "tickets": 16, "feedback_submissions": 98}

# Property parsers for each non-string column type. Invalid values parse to null.
_CONVERSIONS = {
    "bigint": parse_whole_number,
    "double": parse_number,
    "timestamp_ntz": parse_instant_as_local,
}


def read_crm_objects(feeds: Feeds, object_type: str) -> DataFrame:
    """Read all fetched record versions of the given object type."""
    return feeds.read(CRM_OBJECTS).where(col("object_type") == object_type)


def parse_time_property(key: str) -> Column:
    """Parse a property as a local timestamp, returning null if it is missing or invalid."""
    return parse_instant_as_local(col("properties")[key])


def is_reachable() -> Column:
    """Return whether a contact has an email address or a phone number."""
    return any_of(is_non_empty(col("properties")[key]) for key in ("email", "phone"))


def get_matching_contact_ids(targets: ColumnOrName, type_id: Column | int) -> Column:
    """Return the contact IDs in `targets` with association `type_id`, as strings, in order."""
    matching_targets = F.filter(
        targets,
        lambda target: array_contains(target["association_types"]["type_id"], type_id),
    )
    return pluck(matching_targets, "to_object_id").cast("array<string>")


class CrmEntity(Entity):
    """Base class for CRM object types. `properties` maps column names to CRM property keys."""

    keys = ("id",)
    properties: Mapping[str, str]

    def extract(self, feeds: Feeds) -> DataFrame:
        return read_crm_objects(feeds, self.name)

    @property
    def texts(self) -> dict[str, Column]:
        """Raw string expressions for the columns mapped directly from the source record."""
        base_columns = {"id": col("object_id"), "created_datetime": col("created_at")}
        return base_columns | entries_as_columns("properties", self.properties)

    @property
    def parsers(self) -> dict[str, Callable[[ColumnOrName], Column]]:
        """Parsers for the columns in `texts` that have a non-string type in the schema."""
        dtypes = {
            name: self.schema[name].dataType.simpleString() for name in self.texts
        }
        return {
            name: _CONVERSIONS[dtype]
            for name, dtype in dtypes.items()
            if dtype != "string"
        }

    def latest_typed(self, versions: DataFrame, **extra_columns: Column) -> DataFrame:
        """Deduplicate to the latest version of each record, then parse only those rows."""
        aliased_columns = (
            column.alias(name) for name, column in (self.texts | extra_columns).items()
        )
        latest_df = self.newest(versions.select(*DELIVERY_ORDER, *aliased_columns))
        return latest_df.withColumns(
            {name: parse(name) for name, parse in self.parsers.items()}
        )


class Contacts(CrmEntity):
    """Reachable contacts fetched on the day after they were modified."""

    name = "contacts"
    staging = RunStaging
    columns = """
        id string, link string, full_name string, email string, phone string,
        date_of_birth string, school string, major string, company_type string, position string,
        level string, study_area string, area string, lifecycle_stage string,
        created_datetime timestamp_ntz, updated_datetime timestamp_ntz,
        ingested_at timestamp_ntz"""
    properties = {
        "full_name": "firstname",
        "email": "email",
        "phone": "phone",
        "date_of_birth": "d_o_b",
        "school": "truongdaihoc",
        "major": "chuyen_nganh_hoc",
        "company_type": "loai_hinh_cong_ty",
        "position": "vi_tri_cong_tac",
        "level": "cap_bac",
        "study_area": "chuong_trinh_hoc",
        "area": "b_n_thu_c_truong_nao",
        "lifecycle_stage": "lifecyclestage",
        "updated_datetime": "lastmodifieddate",
    }

    def candidates(self, versions: DataFrame) -> DataFrame:
        """Return the record versions eligible for this load."""
        return versions.where(
            days_between(parse_time_property("lastmodifieddate"), "fetched_at") == 1
        )

    def transform(self, parsed_df: DataFrame, feeds: Feeds) -> DataFrame:
        return self.latest_typed(
            self.candidates(parsed_df).where(is_reachable()),
            link=concat(lit(CONTACT_LINK), "object_id"),
            ingested_at=col("fetched_at"),
        )


class ContactsBackfill(Contacts):
    """Reachable contacts whose latest version has `date_property` within `window`."""

    def __init__(self, window: TimeWindow, date_property: str = "createdate") -> None:
        self.window = window
        self.date_property = date_property

    def candidates(self, versions: DataFrame) -> DataFrame:
        timestamp = parse_time_property(self.date_property)
        latest_df = latest_per_key(versions, ["object_id"])
        return latest_df.where(timestamp.isNotNull() & self.window.contains(timestamp))


class LinkedEntity(CrmEntity):
    """Base class for records associated with a contact. `created_datetime` is insert-only.

    The contact is the last match from the association lookup in the same run as the latest
    version, falling back to the first contact embedded in that version. If `modified` is set,
    only records whose latest version was modified within that window are extracted.
    """

    insert_only = ("created_datetime",)

    def __init__(self, modified: TimeWindow | None = None) -> None:
        self.modified = modified

    def extract(self, feeds: Feeds) -> DataFrame:
        versions = super().extract(feeds)
        if self.modified is None:
            return versions
        modified_at = parse_time_property("hs_lastmodifieddate")
        in_window = modified_at.isNotNull() & self.modified.contains(modified_at)
        # Only records with at least one version in the window need to be deduplicated.
        changed_df = semi_join(versions, versions.where(in_window).select("object_id"))
        return latest_per_key(changed_df, ["object_id"]).where(in_window)

    def transform(self, parsed_df: DataFrame, feeds: Feeds) -> DataFrame:
        embedded_contact_id = get("associations.contacts.results", 0)["id"]
        records = self.latest_typed(parsed_df, contact_id=embedded_contact_id)
        joined_df = records.join(self._looked_up(feeds), ["id", "fetched_at"], "left")
        # Include `lookup_seq` in the version so a late-arriving lookup still updates the record.
        version = col(VERSION).withField("lookup_seq", col("lookup_seq"))
        contact_id = coalesce("looked_up", "contact_id")
        return joined_df.withColumns({"contact_id": contact_id, VERSION: version})

    def _looked_up(self, feeds: Feeds) -> DataFrame:
        lookups = feeds.read(CRM_ASSOCIATIONS).where(col("object_type") == self.name)
        matches = get_matching_contact_ids("targets", CONTACT_TYPE_IDS[self.name])
        return (
            with_columns_evaluated_once(
                lookups, last_match=try_element_at(matches, lit(-1))
            )
            .where("last_match IS NOT NULL")
            .groupBy(col("from_id").alias("id"), "fetched_at")
            .agg(
                max_by("last_match", "seq").alias("looked_up"),
                F.max("seq").alias("lookup_seq"),
            )
        )


class Tickets(LinkedEntity):
    """Support tickets."""

    name = "tickets"
    columns = """
        id string, ticket_id string, workflow string, category string, create_date timestamp_ntz,
        close_date timestamp_ntz, priority string, source_type string, ticket_owner string,
        ticket_status string, problem_category string, student_problem string,
        time_to_close bigint, ticket_name string, contact_id string,
        created_datetime timestamp_ntz, updated_datetime timestamp_ntz"""
    properties = {
        "ticket_id": "hs_ticket_id",
        "workflow": "hs_pipeline",
        "category": "hs_ticket_category",
        "create_date": "createdate",
        "close_date": "closed_date",
        "priority": "hs_ticket_priority",
        "source_type": "source_type",
        "ticket_owner": "owner_id",
        "ticket_status": "hs_pipeline_stage",
        "problem_category": "phan_loai_phan_hoi",
        "student_problem": "loai_van_de_hoc_vien",
        "time_to_close": "time_to_close",
        "ticket_name": "subject",
        "updated_datetime": "hs_lastmodifieddate",
    }


class Deals(LinkedEntity):
    """Course sales."""

    name = "deals"
    columns = """
        id string, deal_name string, amount double, contract_code string, start_date string,
        end_date string, main_registration_class string, free_registration_class string,
        contact_id string, created_datetime timestamp_ntz, updated_datetime timestamp_ntz"""
    properties = {
        "deal_name": "dealname",
        "amount": "amount",
        "contract_code": "m_phi_u_thu",
        "start_date": "ngay_bat_dau_hop_dong",
        "end_date": "ngay_ket_thuc_hop_dong",
        "main_registration_class": "lop_dang_ky_cloned_",
        "free_registration_class": "lop_dang_ky_tang_kem",
        "updated_datetime": "hs_lastmodifieddate",
    }


class Feedback(LinkedEntity):
    """Student survey responses collected at the start of a course."""

    name = "feedback_submissions"
    columns = """
        id string, danh_gia_quy_trinh_sap_xep string, danh_gia_chung string,
        thiet_ke_chuong_trinh string, danh_gia_giang_vien string, diem_an_tuong string,
        contact_id string, created_datetime timestamp_ntz, updated_datetime timestamp_ntz"""
    properties = {
        "danh_gia_quy_trinh_sap_xep": "dau_khoa___danh_gia_quy_trinh___sap_xep",
        "danh_gia_chung": "dau_khoa___danh_gia_cac_yeu_to_dich_vu",
        "thiet_ke_chuong_trinh": "dau_khoa___thiet_ke_chuong_trinh_va_hinh_thuc_hoc_tap",
        "danh_gia_giang_vien": "dau_khoa___danh_gia_giang_vien",
        "diem_an_tuong": "dau_khoa___diem_an_tuong",
        "updated_datetime": "hs_lastmodifieddate",
    }


LINKED_ENTITIES = (Tickets, Deals, Feedback)


def attach_contacts(objects: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join each deal, ticket and submission to the contacts from its latest association lookup.

    `associations` holds the last match, using the schema of the CRM's full loads. Full loads are
    resolved to their first entry instead, so `first_contact_id` shows where the two would differ.
    """
    join_keys = ["object_type", "object_id"]
    is_linked_type = col("object_type").isin(*CONTACT_TYPE_IDS)
    type_ids = create_map(
        *(lit(item) for pair in CONTACT_TYPE_IDS.items() for item in pair)
    )
    linked_lookups = lookups.where(is_linked_type).withColumnRenamed(
        "from_id", "object_id"
    )
    matches = latest_per_key(linked_lookups, join_keys).select(
        *join_keys,
        get_matching_contact_ids("targets", type_ids[col("object_type")]).alias(
            "matches"
        ),
    )
    label = regexp_replace("object_type", r"s\z", "_to_contact")
    results = array(struct(try_element_at("matches", lit(-1)), label))
    associations = struct(struct(results)).cast(
        CRM_OBJECTS.schema["associations"].dataType
    )
    records = objects.where(is_linked_type).select(*join_keys).distinct()
    return records.join(matches, join_keys, "left").select(
        *join_keys,
        element_count(array_distinct("matches")).alias("candidates"),
        get("matches", 0).alias("first_contact_id"),
        when(has_elements("matches"), associations).alias("associations"),
    )


def sync_crm(run: Run) -> list[SyncReport]:
    """Sync contacts, tickets, deals and feedback in parallel."""
    return sync_in_parallel(run, Contacts(), Tickets(), Deals(), Feedback())


def _sync_and_flag_existing(run: Run, entity: CrmEntity) -> DataFrame:
    """Sync `entity` and return its staged records, flagging pre-existing ones as `known`."""
    snapshots = [empty_frame(run.feeds.spark, f"{entity.columns}, known boolean")]

    def flag_existing(staged_df: DataFrame) -> None:
        existing_ids = entity.read(run.warehouse).select("id")
        flagged_df = with_match_flag(
            staged_df.select(*entity.schema.names), existing_ids, "known"
        )
        snapshots.append(materialize(flagged_df))

    sync(run, entity, before_load=flag_existing)
    return snapshots[-1]


def backfill_contacts(
    run: Run, window: TimeWindow, date_property: str = "createdate"
) -> DataFrame:
    """Upsert the contacts whose `date_property` is within `window`, leaving others unchanged.

    Returns the staged contacts, with `action` set to 'update' if already curated, else 'insert'.
    """
    synced_df = _sync_and_flag_existing(run, ContactsBackfill(window, date_property))
    return synced_df.withColumn("action", expr("if(known, 'update', 'insert')")).drop(
        "known"
    )


def reload_modified(run: Run, window: TimeWindow) -> DataFrame:
    """Upsert the tickets, deals and feedback last modified in `window`, regardless of fetch time.

    Returns each reloaded `object_type` and `id`, with `action` set to 'inserted' or 'updated'.
    """
    tasks = (
        partial(_sync_and_flag_existing, run, entity_cls(window))
        for entity_cls in LINKED_ENTITIES
    )
    reloaded_by_type = {
        entity_cls.name: df.selectExpr(
            "id", "if(known, 'updated', 'inserted') AS action"
        )
        for entity_cls, df in zip(
            LINKED_ENTITIES, run_concurrently(run.feeds.spark, *tasks)
        )
    }
    return union_with_tag("object_type", reloaded_by_type)


def crm_contacts_sync(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load all daily contact data and return the curated contacts."""
    return run_initial_load(spark, feed_dir, Contacts())


def crm_contacts_backfill(
    spark: SparkSession,
    feed_dir: str,
    start_date: date = date(2024, 9, 1),
    end_date: date = date(2025, 4, 30),
    date_property: str = "createdate",
) -> DataFrame:
    """Run a backfill after the daily loads and return the contacts it inserts or updates."""
    daily_run = Run.fresh(spark, feed_dir)
    sync(daily_run, Contacts())
    backfill_run = replace(daily_run, run_id=f"backfill-{daily_run.run_id}")
    backfilled_df = backfill_contacts(
        backfill_run, TimeWindow.days(start_date, end_date), date_property
    )
    return backfilled_df.select(
        "id",
        "action",
        "full_name",
        "email",
        "phone",
        "created_datetime",
        "updated_datetime",
    )


def crm_tickets_sync(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load and return the curated support tickets with their contact IDs."""
    return run_initial_load(spark, feed_dir, Tickets())


def crm_deals_sync(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load and return the curated deals with their contact IDs."""
    return run_initial_load(spark, feed_dir, Deals())


def crm_feedback_sync(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load and return the curated course feedback submissions with their contact IDs."""
    return run_initial_load(spark, feed_dir, Feedback())


def crm_modified_reload(
    spark: SparkSession,
    feed_dir: str,
    day: date = date(2025, 5, 24),
    hour: datetime = datetime(2025, 5, 31, 23),
) -> DataFrame:
    """Load records fetched before `day`, then reload those modified on `day` or during `hour`.

    Returns every curated ticket, deal and submission. `mode` identifies its reload, if any.
    """
    run = Run.fresh(spark, feed_dir)
    windows = {"day": TimeWindow.day(day), "hour": TimeWindow.hour(hour)}
    prior_feeds = run.feeds.during(TimeWindow(end=windows["day"].start))
    sync_in_parallel(
        replace(run, feeds=prior_feeds),
        *(entity_cls() for entity_cls in LINKED_ENTITIES),
    )
    reloaded_df = union_with_tag(
        "mode", {mode: reload_modified(run, window) for mode, window in windows.items()}
    )

    join_keys = ["object_type", "id"]
    value_columns = ["contact_id", "created_datetime", "updated_datetime"]
    curated_by_type = {
        entity_cls.name: entity_cls().read(run.warehouse)
        for entity_cls in LINKED_ENTITIES
    }
    return (
        union_with_tag("object_type", curated_by_type)
        .join(latest_per_key(reloaded_df, join_keys, ["mode"]), join_keys, "left")
        .select(
            *join_keys,
            "mode",
            coalesce("action", lit("kept")).alias("action"),
            *value_columns,
        )
    )


def association_attach(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return every deal, ticket and submission with the contact from its latest lookup."""
    feeds = Feeds(spark, feed_dir)
    return attach_contacts(feeds.read(CRM_OBJECTS), feeds.read(CRM_ASSOCIATIONS))
