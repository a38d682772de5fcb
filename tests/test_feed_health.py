"""Test feed health reports on small synthetic datasets."""

import json

from feedloom.plans.sheets import SatisfactionAnswers
from feedloom.plans.spa import SpaLevels
from feedloom.reports.feed_health import feed_delivery_audit, unreadable_values
from tests.comparing import collect_sorted
from tests.made_up import april, make_delivery, sheet


def test_reports_zero_counts_for_days_without_deliveries(spark, feeds_of):
    invoices = [
        make_delivery(1, april(1)),
        make_delivery(1, april(1)),
        make_delivery(2, april(3)),
    ]
    feeds = feeds_of(
        shop_invoices=invoices, sheet_rows=sheet("a", april(4), ["h"], ["1"])
    )
    audit_df = feed_delivery_audit(spark, feeds.folder).where(
        "feed IN ('shop_invoices', 'sheet_rows')"
    )
    zeros = (0, 0, 0)
    expected = [zeros, zeros, zeros, (1, 1, 0), (1, 1, 1), zeros, (1, 1, 0), zeros]
    assert [row[2:] for row in collect_sorted(audit_df)] == expected


def test_counts_unparseable_sheet_cells_and_api_values(spark, feeds_of):
    response = {
        "Success": True,
        "Data": {"PageData": [{"unit_price": "cheap", "tax_rate": None}]},
    }
    feeds = feeds_of(
        api_pages=[
            make_delivery(1, april(1), entity="supply_goods", body=json.dumps(response))
        ],
        sheet_rows=[
            *sheet(
                "survey/a",
                april(1),
                list(SatisfactionAnswers.headers),
                ["", "x"],
                ["", "1"],
            ),
            *sheet(
                "level/a.xlsx",
                april(1),
                list(SpaLevels.headers),
                [*[""] * 5, "1.000 đ"],
            ),
        ],
    )
    assert collect_sorted(
        unreadable_values(spark, feeds.folder).where("filled > 0").drop("feed")
    ) == [
        ("satisfaction_answers", "dau_thoi_gian", 2, 1, "x"),
        ("spa_levels", "so_tien_chi_tieu", 1, 1, "1.000 đ"),
        ("supply_goods", "unit_price", 1, 1, "cheap"),
    ]
