"""Parse JSON responses from paginated APIs and extract their records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    posexplode,
    to_json,
    transform,
    transform_values,
    when,
)

from feedloom.functions.columns import ColumnOrName
from feedloom.functions.json_text import is_valid_json, parse_document, get_json_value
from feedloom.functions.numbers import parse_whole_number
from feedloom.operators.projection import with_columns_evaluated_once
from feedloom.sources.feeds import API_PAGES, Feeds

# JSON paths to the records in listing responses (which include a total) and plain list responses.
LISTING_RECORDS = "$.Data.PageData"
LIST_RECORDS = "$.Data"


def read_api_pages(feeds: Feeds, *entities: str) -> DataFrame:
    """Read the raw API pages for the given entities."""
    return feeds.read(API_PAGES).where(col("entity").isin(*entities))


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Replace `body` with the parsed response in `answer` and add an error code in `fault`.

    `fault` is 'unreadable' if the body is not a single complete JSON object, 'failed' if it lacks
    `"Success": true`, and null for a valid page.
    """
    is_object = is_valid_json("answer") & col("body").rlike(r"\A\s*\{")
    is_success = to_json(get_json_value("answer", "$.Success", "variant")).eqNullSafe(
        "true"
    )
    error_code = when(~is_object, "unreadable").when(~is_success, "failed")
    parsed_df = with_columns_evaluated_once(pages_df, answer=parse_document("body"))
    return parsed_df.withColumn("fault", error_code).drop("body")


def extract_documents(response: ColumnOrName, path: str) -> Column:
    """Extract the JSON array at `path` as string maps, distinguishing missing fields from nulls.

    Non-object elements become null.
    """
    return get_json_value(response, path, "array<map<string, string>>")


def reported_total(response: ColumnOrName) -> Column:
    """Return the total record count across all pages, as reported by a listing response."""
    return parse_whole_number(get_json_value(response, "$.Data.Total", "string"))


def extract_json_documents(response: ColumnOrName, path: str) -> Column:
    """Like `extract_documents`, but JSON-encode each value to distinguish the string "1" from 1."""

    def encode_json(_: Column, value: Column) -> Column:
        return coalesce(to_json(value), lit("null"))

    documents = get_json_value(response, path, "array<map<string, variant>>")
    return transform(
        documents, lambda document: transform_values(document, encode_json)
    )


def unwrap_pages(pages_df: DataFrame, records: Column) -> DataFrame:
    """Parse each page, adding `fault` and, for valid pages, the `records` extracted from `answer`."""
    records_if_valid = when(isnull("fault"), records)
    return parse_pages(pages_df).withColumn("records", records_if_valid).drop("answer")


def filter_invalid_pages(unwrapped_df: DataFrame) -> DataFrame:
    """Return the invalid pages from the output of `unwrap_pages`."""
    return unwrapped_df.where("fault IS NOT NULL").drop("records")


def explode_page_records(unwrapped_df: DataFrame) -> DataFrame:
    """Explode `unwrap_pages` output into one row per `record`, with its zero-based `position`."""
    elements = posexplode("records").alias("position", "record")
    return unwrapped_df.select("*", elements).drop("records", "fault")
