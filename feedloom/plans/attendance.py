"""Attendance sync jobs: door check-ins and the employee list."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from feedloom.functions.json_text import parse_record
from feedloom.functions.nested import entries_as_columns
from feedloom.functions.numbers import parse_whole_number
from feedloom.functions.text import absolute_url, first_non_empty, is_blank
from feedloom.functions.times import parse_day_first_time
from feedloom.operators.dedupe import DELIVERY_ORDER
from feedloom.operators.projection import with_columns_evaluated_once
from feedloom.plans.sync import (
    Entity,
    Run,
    SyncReport,
    run_initial_load,
    read_rejected,
    store_rejected,
    sync_in_parallel,
)
from feedloom.session import materialize
from feedloom.sinks.staging import RunStaging
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.api_pages import (
    LIST_RECORDS,
    extract_documents,
    filter_invalid_pages,
    explode_page_records,
    read_api_pages,
    unwrap_pages,
)
from feedloom.sources.feeds import CHECKIN_LINES, Feeds

log = logging.getLogger(__name__)

PICTURE_HOST = "https://gate.example"

# Output column names mapped to their source fields in the attendance system.
CHECKIN_FIELDS = {
    "face_id": "FaceId",
    "face_person_id": "FacePersonId",
    "checkin_datetime": "CheckinTimeStr",
    "employee_code": "EmployeeCode",
    "employee_id": "EmployeeIdStr",
    "employee_name": "EmployeeName",
}
EMPLOYEE_FIELDS = {
    "employee_code": "EmployeeCode",
    "name": "Name",
    "mobile": "Mobile",
    "email": "Email",
    "address": "Address",
    "gender": "Gender",
    "created_by": "CreatedBy",
    "created_date": "CreatedDate",
    "avatar": "Avatar",
    "face_url": "FaceUrl",
}
CHECKIN_PARSERS = {
    "face_id": parse_whole_number,
    "checkin_datetime": parse_day_first_time,
}


def extract_checkin_fields(lines_df: DataFrame) -> DataFrame:
    """Parse `line_text` into `record` (null if corrupt) and add its fields as string columns."""
    schema = ", ".join(f"{field} string" for field in CHECKIN_FIELDS.values())
    records_df = with_columns_evaluated_once(
        lines_df, record=parse_record("line_text", schema)
    )
    return records_df.withColumns(entries_as_columns("record", CHECKIN_FIELDS))


def parse_checkins(lines_df: DataFrame) -> DataFrame:
    """Parse `line_text` into typed columns and record the first validation error in `reason`."""
    typed_columns = {name: parse(name) for name, parse in CHECKIN_PARSERS.items()}
    typed_df = with_columns_evaluated_once(
        extract_checkin_fields(lines_df), **typed_columns
    )
    reason = (
        when(
            isnull("record"), when(is_blank("line_text"), "blank").otherwise("corrupt")
        )
        .when(isnull("face_id"), "face_id")
        .when(isnull("face_person_id"), "face_person_id")
        .when(isnull("checkin_datetime"), "checkin_time")
    )
    return typed_df.withColumn("reason", reason).drop("record")


def get_valid_checkins(lines_df: DataFrame) -> DataFrame:
    """Return the lines that pass validation, with their typed columns."""
    return parse_checkins(lines_df).where("reason IS NULL").drop("reason")


class Checkins(Entity):
    """Door check-ins. `inserted_datetime` is a row's earliest fetch in the load that inserted it."""

    name = "checkins"
    keys = ("face_id", "face_person_id", "checkin_datetime")
    insert_only = ("inserted_datetime",)
    columns = """
        face_id bigint, face_person_id string, checkin_datetime timestamp_ntz,
        employee_code string, employee_id string, employee_name string,
        inserted_datetime timestamp_ntz"""

    def extract(self, feeds: Feeds) -> DataFrame:
        return feeds.read(CHECKIN_LINES)

    def parse(self, extracted_df: DataFrame) -> DataFrame:
        rejected_text = when(isnotnull("reason"), col("line_text"))
        return parse_checkins(extracted_df).withColumn("line_text", rejected_text)

    def rejected(self, parsed_df: DataFrame) -> DataFrame:
        invalid_df = parsed_df.where("reason IS NOT NULL")
        return invalid_df.select(
            "seq", "fetched_at", "file_path", "reason", "line_text"
        )

    def transform(self, parsed_df: DataFrame, feeds: Feeds) -> DataFrame:
        valid_df = parsed_df.where("reason IS NULL").select(
            *DELIVERY_ORDER, *CHECKIN_FIELDS
        )
        return self.newest(valid_df.withColumn("inserted_datetime", col("fetched_at")))


class Employees(Entity):
    """The latest record for each employee, with an absolute avatar URL."""

    name = "employees"
    keys = ("employee_code",)
    staging = RunStaging
    columns = """
        employee_code string, name string, mobile string, email string, address string,
        gender string, created_by string, created_date string, avatar string,
        ingested_at timestamp_ntz"""

    def extract(self, feeds: Feeds) -> DataFrame:
        return read_api_pages(feeds, "employees")

    def parse(self, extracted_df: DataFrame) -> DataFrame:
        return unwrap_pages(extracted_df, extract_documents("answer", LIST_RECORDS))

    def rejected(self, parsed_df: DataFrame) -> DataFrame:
        return filter_invalid_pages(parsed_df)

    def transform(self, parsed_df: DataFrame, feeds: Feeds) -> DataFrame:
        employees_df = (
            explode_page_records(parsed_df)
            .withColumns(entries_as_columns("record", EMPLOYEE_FIELDS))
            .where(~is_blank("employee_code"))
            .withColumn(
                "avatar",
                absolute_url(PICTURE_HOST, first_non_empty("avatar", "face_url")),
            )
            .withColumn("ingested_at", col("fetched_at"))
        )
        return self.newest(employees_df, *DELIVERY_ORDER, "position")


class ValidationResult(NamedTuple):
    """Valid and invalid line counts (including duplicates) and all currently quarantined lines."""

    good: int
    bad: int
    quarantine: DataFrame


def quarantine_lines(warehouse: Warehouse, lines_df: DataFrame) -> ValidationResult:
    """Quarantine invalid check-in lines with their source file and rejection reason."""
    rejected_df = materialize(Checkins().rejected(parse_checkins(lines_df)))
    store_rejected(warehouse, Checkins.name, rejected_df)
    invalid_count = rejected_df.count()
    valid_count = lines_df.count() - invalid_count
    log.info("check-in lines: %d good, %d bad", valid_count, invalid_count)
    return ValidationResult(
        valid_count,
        invalid_count,
        read_rejected(warehouse, Checkins.name, rejected_df.schema),
    )


def sync_attendance(run: Run) -> list[SyncReport]:
    """Load check-ins and employees."""
    return sync_in_parallel(run, Checkins(), Employees())


def attendance_checkins_sync(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load every landed line and return the curated check-ins."""
    return run_initial_load(spark, feed_dir, Checkins())


def attendance_employees_sync(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load every listing and return the curated employees."""
    return run_initial_load(spark, feed_dir, Employees())


def landing_line_validation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Validate landed check-in lines and return the rejects with their source file and reason."""
    lines_df = Feeds(spark, feed_dir).read(CHECKIN_LINES)
    return quarantine_lines(Warehouse.scratch(spark), lines_df).quarantine
