"""Identity resolution across chat customers, CRM contacts and spa customers.

Records that share an identifier are linked to the minimum record key of their group rather than
joined pairwise, so the cost stays linear even when many records share a placeholder value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    lit,
    split,
    transform,
    when,
)

from feedloom.functions.columns import ColumnOrName
from feedloom.functions.text import email_key, is_blank, phone_key
from feedloom.operators.graph import connected_components
from feedloom.operators.joins import with_group_aggregates
from feedloom.operators.projection import union_with_tag
from feedloom.plans.crm import read_crm_objects
from feedloom.plans.spa import SpaCustomers
from feedloom.session import materialize
from feedloom.sources.feeds import CHAT_CUSTOMERS, SHEET_ROWS, Feeds
from feedloom.sources.sheets import select_by_header, in_folder

SOURCES = ("chat", "crm", "spa")

_SPA_HEADERS = {
    "Mã khách hàng": "record_id",
    "Số điện thoại": "phone",
    "Tên khách hàng": "name",
    "Ngày sinh": "birthday",
    "Quận/Huyện": "place",
}


def extract_person_observations(feeds: Feeds) -> DataFrame:
    """Return every row that describes a person, with a `record` key of the form '<source>:<id>'."""
    spa_exports = feeds.read(SHEET_ROWS).where(in_folder(SpaCustomers.folder))
    chat = feeds.read(CHAT_CUSTOMERS).selectExpr(
        "page_customer_id AS record_id",
        "fetched_at",
        "phone_numbers AS phones",
        "customer_name AS name",
        "birthday",
        "lives_in AS place",
    )
    crm = read_crm_objects(feeds, "contacts").selectExpr(
        "object_id AS record_id",
        "fetched_at",
        "array(properties.phone) AS phones",
        "properties.email AS email",
        "properties.firstname AS name",
        "properties.d_o_b AS birthday",
        "properties.b_n_thu_c_truong_nao AS place",
    )
    spa_with_id = select_by_header(spa_exports, _SPA_HEADERS).where(
        ~is_blank("record_id")
    )
    spa = spa_with_id.selectExpr(
        "record_id", "fetched_at", "array(phone) AS phones", "name", "birthday", "place"
    )
    observations = union_with_tag("source", dict(zip(SOURCES, (chat, crm, spa))))
    return observations.withColumn("record", concat_ws(":", "source", "record_id"))


def split_record_key(record_key: ColumnOrName, prefix: str = "") -> list[Column]:
    parts = split(record_key, ":", 2)
    return [parts[0].alias(f"{prefix}source"), parts[1].alias(f"{prefix}record_id")]


def assign_record_components(observations: DataFrame) -> DataFrame:
    """Assign each `record` to a connected `component` based on shared phones and emails."""
    contact_keys = array_append(
        transform(coalesce("phones", array()), phone_key),
        concat(lit("@"), email_key("email")),
    )
    contact_key = explode_outer(array_compact(contact_keys)).alias("value")
    record_contacts = materialize(observations.select("record", contact_key).distinct())
    edges = with_group_aggregates(
        record_contacts.where("value IS NOT NULL"),
        ["value"],
        ["record"],
        least=(F.min, "record"),
    )
    components = connected_components(edges.select("record", "least")).toDF(
        "record", "component"
    )
    records = (
        record_contacts.select("record").distinct().join(components, "record", "left")
    )
    return records.withColumn("component", coalesce("component", "record"))


def build_identity_clusters(observations: DataFrame) -> DataFrame:
    """Assign each record to a cluster of records transitively linked by phone or email."""
    records = materialize(assign_record_components(observations)).select(
        "*", *split_record_key("record")
    )
    source_bit = coalesce(
        *(when(col("source") == s, 1 << i) for i, s in enumerate(SOURCES))
    )
    clusters = with_group_aggregates(
        records,
        ["component"],
        ["record"],
        cluster_id=(F.min, "record"),
        cluster_size=(F.sum, lit(1)),
        sources=(bit_or, source_bit),
    )
    return clusters.select(
        "source",
        "record_id",
        "cluster_id",
        "cluster_size",
        bit_count("sources").alias("sources"),
    )


def customer_identity_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cluster chat, CRM and spa customers by their current and historical phones and emails."""
    return build_identity_clusters(extract_person_observations(Feeds(spark, feed_dir)))
