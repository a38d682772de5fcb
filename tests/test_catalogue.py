"""Test catalogue reconciliation results and shuffle volume. All records are synthetic."""

import json

from feedloom.reports.reconciliation import catalogue_reconciliation
from tests.comparing import shuffle_row_counts, collect_sorted
from tests.made_up import april, make_delivery

ID = "inventory_item_id"
CODE = "inventory_item_code"
PRICE = "sale_price1"


def make_goods_page(day, *records):
    body = json.dumps({"Success": True, "Data": {"PageData": records}})
    return make_delivery(day, april(day), entity="supply_goods", body=body)


def test_shuffles_only_goods_code_and_price(spark, feeds_of):
    extras = dict.fromkeys(
        ["inventory_item_name", "unit_name", "branch_name", "undeclared"], "x"
    )
    goods = [{ID: f"g{n}", CODE: f"C{n}", PRICE: n, **extras} for n in range(50)]
    result_df = catalogue_reconciliation(
        spark, feeds_of(api_pages=[make_goods_page(1, *goods)]).folder
    )
    assert len(goods) <= max(shuffle_row_counts(result_df)) <= 2 * len(goods)


def test_code_and_price_each_use_latest_delivered_value(spark, feeds_of):
    initial = [
        {ID: code, CODE: code, PRICE: 5}
        for code in ("kept", "unpriced", "uncoded", "moved")
    ]
    updates = [
        {ID: "kept", "unit_name": "box"},
        {ID: "unpriced", PRICE: None},
        {ID: "uncoded", CODE: None},
        {ID: "moved", CODE: "overwritten"},
        {ID: "moved", CODE: " new "},
        {ID: "bare"},
        {ID: None, CODE: "no id"},
        None,
    ]
    pages = [
        make_goods_page(2, *updates),
        make_goods_page(1, *initial),
        make_goods_page(2, *updates),
        make_goods_page(3),
    ]
    products = [
        make_delivery(
            seq, april(1), item_id=str(seq), item_code=code, selling_price=5.0
        )
        for seq, code in enumerate(["kept", "unpriced", "uncoded", None, " "])
    ]
    feeds = feeds_of(api_pages=pages, shop_inventory=products * 2)
    assert collect_sorted(catalogue_reconciliation(spark, feeds.folder)) == [
        ("KEPT", "same", 1, 1, 5.0, 5.0),
        ("NEW", "accounting_only", 0, 1, None, 5.0),
        ("UNCODED", "shop_only", 1, 0, 5.0, None),
        ("UNPRICED", "no_price", 1, 1, 5.0, None),
    ]
