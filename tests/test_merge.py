"""Test MERGE rules on DataFrames and stored tables."""

from dataclasses import replace

import pytest

from feedloom.operators.merge import (
    DuplicateKeysError,
    DuplicateKeyPolicy,
    MergeRules,
    NullKeyPolicy,
    merge,
)
from feedloom.plans.merges import compare_null_key_policies, merge_file_strictly
from feedloom.plans.spa import SpaServices
from feedloom.sinks.merging import merge_into, read_merged
from feedloom.sources.feeds import SHEET_ROWS, SHOP_INVOICE_DETAILS
from tests.comparing import collect_sorted
from tests.made_up import april, make_delivery, sheet


@pytest.fixture(params=["frames", "stored"])
def merged(request, warehouse):
    """Return a helper that collects merge results, which must match for DataFrames and tables."""

    def run(target_df, source_df, rules):
        if request.param == "frames":
            return collect_sorted(merge(target_df, source_df, rules))
        table = warehouse.table("curated/target")
        merge_into(
            table,
            target_df,
            replace(rules, left_out=(), duplicates=DuplicateKeyPolicy.ERROR),
        )
        return collect_sorted(merge_into(table, source_df, rules))

    return run


@pytest.mark.parametrize(("missing_as_null", "absent"), [(False, "old"), (True, None)])
def test_column_rules(spark, merged, missing_as_null, absent):
    schema = "id int, value string, born string, ignored string"
    target_df = spark.createDataFrame(
        [(i, *["old"] * 4) for i in (1, 2)], f"{schema}, absent string"
    )
    source_df = spark.createDataFrame(
        [(2, None, "new", "new"), (3, "new", "new", "new")], schema
    )
    rules = MergeRules(["id"], ["born"], ["ignored"], missing_as_null)
    assert merged(target_df, source_df, rules) == [
        (1, "old", "old", "old", "old", "kept"),
        (2, None, "old", "old", absent, "updated"),
        (3, "new", "new", None, None, "inserted"),
    ]


@pytest.mark.parametrize(
    ("policy", "null_rows"),
    [
        (NullKeyPolicy.PLAIN, [(1, None, 1, "kept"), (1, None, 2, "inserted")]),
        (NullKeyPolicy.NULL_SAFE, [(1, None, 2, "updated")]),
    ],
)
def test_null_keys(spark, merged, policy, null_rows):
    def make_batch(n):
        return spark.createDataFrame(
            [(1, None, n), (1, "s", n)], "a int, b string, n int"
        )

    rules = MergeRules(["a", "b"], null_keys=policy)
    assert merged(make_batch(1), make_batch(2), rules) == [
        *null_rows,
        (1, "s", 2, "updated"),
    ]


@pytest.mark.parametrize(
    ("policy", "value"),
    [(DuplicateKeyPolicy.FIRST, "a"), (DuplicateKeyPolicy.LATEST, "b")],
)
def test_resolves_duplicate_keys_by_sort_order(spark, merged, policy, value):
    target_df = spark.createDataFrame([(1, "old")], "id int, value string")
    source_df = spark.createDataFrame(
        [(1, "b", 2), (1, "a", 1)], "id int, value string, line int"
    )
    rules = MergeRules(["id"], duplicates=policy, order=["line"])
    assert merged(target_df, source_df, rules) == [(1, value, "updated")]


def test_rejects_unknown_source_columns(spark):
    with pytest.raises(ValueError, match="no columns extra"):
        merge(
            spark.range(1), spark.sql("SELECT 1L AS id, 2 AS extra"), MergeRules(["id"])
        )


def test_strict_merge_rejects_duplicate_keys_before_writing(feeds_of, warehouse):
    def make_upload(*rows):
        sheet_rows = sheet("service/a.xlsx", april(1), list(SpaServices.headers), *rows)
        return feeds_of(sheet_rows=sheet_rows).read(SHEET_ROWS)

    table = warehouse.table("curated/services")
    merge_file_strictly(table, SpaServices(), make_upload(["s1", "first"]))
    with pytest.raises(DuplicateKeysError, match="s1"):
        merge_file_strictly(
            table, SpaServices(), make_upload(["s2"], ["s1", "x"], ["s1", "y"])
        )
    stored_df = read_merged(table, MergeRules(SpaServices.keys))
    assert collect_sorted(stored_df, "ma_dich_vu", "ten_dich_vu") == [("s1", "first")]


def test_quarantines_rejected_invoice_lines(feeds_of, warehouse):
    delivery = make_delivery(
        1, april(1), invoice_id="i", invoice_details=[{"sku": "s"}, {}, None]
    )
    batch_df = feeds_of(shop_invoice_details=[delivery]).read(SHOP_INVOICE_DETAILS)
    result_df = compare_null_key_policies(warehouse, [batch_df, batch_df])
    assert collect_sorted(result_df.where("sku IS NULL"), "policy", "load_no") == [
        ("null_safe", 2),
        ("plain", 1),
        ("plain", 2),
    ]
    assert collect_sorted(result_df.where("sku = 's'"), "load_no") == [(2,)] * 3
    assert collect_sorted(
        warehouse.table("audit/line_keys_rejected").read(), "load_no"
    ) == [(1,), (2,)]
