"""End-to-end CLI tests, from arguments to output tables. All records are synthetic."""

import json

import pytest

from feedloom.cli import main
from feedloom.plans.shop import Invoices
from feedloom.plans.spa import SpaProducts
from feedloom.reports.adhoc import run_sql
from tests.comparing import collect_sorted
from tests.made_up import april, make_delivery, sheet, write_workbook


@pytest.fixture
def paths(feeds_of, warehouse):
    invoices = [
        make_delivery(day, april(day, 9), invoice_id=f"i{day}") for day in (1, 2, 3, 4)
    ]
    return [
        "--feeds",
        feeds_of(shop_invoices=invoices).folder,
        "--warehouse",
        warehouse.path,
    ]


def test_sync_by_window_and_stage_then_query(spark, paths, warehouse, tmp_path, capsys):
    def sync_invoices(*options):
        main(["sync", "shop", *paths, *options])
        report = json.loads(capsys.readouterr().out.splitlines()[0])
        return report["staged_rows"], report["inserted"]

    assert sync_invoices("--day", "2025-04-01", "--skip", "invoices:load") == (1, 0)
    assert sync_invoices("--lookback-days", "1", "--end-date", "2025-04-03") == (2, 3)
    assert sync_invoices("--hour", "2025-04-04T09", "--compare") == (1, 1)
    assert sync_invoices("--hour", "2025-04-04T09") == (1, None)

    main(["compact", *paths[2:]])
    assert len(warehouse.table("curated/invoices").current().parts) == 1
    main(["unused", *paths[2:]])
    assert "curated/invoices/data-" in capsys.readouterr().out
    output = str(tmp_path / "result")
    main(
        [
            "sql",
            "SELECT invoice_id FROM curated_invoices",
            *paths[2:],
            "--output",
            output,
        ]
    )
    assert collect_sorted(spark.read.parquet(output)) == [
        ("i1",),
        ("i2",),
        ("i3",),
        ("i4",),
    ]
    page_args = "--page-by invoice_id --after i2 --page-size 1".split()
    main(
        [
            "sql",
            "TABLE curated_invoices",
            *paths[2:],
            *page_args,
            "--output",
            f"{output}-page",
        ]
    )
    assert collect_sorted(spark.read.parquet(f"{output}-page"), "invoice_id") == [
        ("i3",)
    ]


def test_landing_and_reloading_crm_records(feeds_of, warehouse, tmp_path, capsys):
    properties = {"hs_lastmodifieddate": "2025-04-01T02:30:00Z"}
    deal = make_delivery(
        1, april(5), object_type="deals", object_id="77", properties=properties
    )
    feed_args = ["--feeds", feeds_of(crm_objects=[deal]).folder]
    main(["land-crm", str(tmp_path / "landed"), "--day", "2025-04-05", *feed_args])
    assert json.loads(capsys.readouterr().out) == {"landed_rows": 1}
    main(
        [
            "reload-crm",
            "--hour",
            "2025-04-01T09",
            *feed_args,
            "--warehouse",
            warehouse.path,
        ]
    )
    assert collect_sorted(run_sql(warehouse, "SELECT id FROM curated_deals")) == [
        ("77",)
    ]


def test_strict_merge_uses_latest_upload_and_rejects_duplicate_keys(
    feeds_of, warehouse, capsys
):
    header = list(SpaProducts.headers)
    rows = sheet("product/a.xlsx", april(1), header, ["old"], ["old"])
    rows += sheet("product/a.xlsx", april(2), header, ["new"])
    rows += sheet("product/b.xlsx", april(2), header, ["twice"], ["twice"])
    paths = ["--feeds", feeds_of(sheet_rows=rows).folder, "--warehouse", warehouse.path]
    main(["merge-file", "product/a.xlsx", *paths])
    assert "new" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="twice"):
        main(["merge-file", "product/b.xlsx", *paths])


def test_stream_and_track(paths, warehouse):
    main(["stream", "invoices", "--once", *paths])
    main(["track", "invoice-history", "--start-date", "2025-04-03", *paths])
    assert Invoices().read(warehouse).count() == 4
    assert run_sql(warehouse, "TABLE curated_invoice_history").count() == 2


def test_report_accepts_parameters(spark, paths, tmp_path):
    output = str(tmp_path / "pages")
    main(
        [
            "report",
            "invoice_pages",
            *paths[:2],
            "--set",
            "page_size=3",
            "--output",
            output,
        ]
    )
    assert collect_sorted(spark.read.parquet(output), "page_no") == [
        (1,),
        (1,),
        (1,),
        (2,),
    ]
    with pytest.raises(SystemExit, match="can set: page_size"):
        main(["report", "invoice_pages", *paths[:2], "--set", "size=3"])


@pytest.mark.parametrize("command", ["sync uploads", "stream workbooks --once"])
def test_loads_workbooks_directly_from_drop_folder(warehouse, tmp_path, command):
    def make_row_xml(*cells):
        return (
            f"<row>{''.join(f'<c><is><t>{cell}</t></is></c>' for cell in cells)}</row>"
        )

    drop_dir = tmp_path / "drop"
    write_workbook(
        drop_dir / "product" / "a.xlsx",
        make_row_xml(*SpaProducts.headers) + make_row_xml("007", "Kem"),
    )
    (drop_dir / "product" / "broken.xlsx").write_text("no workbook")
    main([*command.split(), "--feeds", str(drop_dir), "--warehouse", warehouse.path])
    assert collect_sorted(
        SpaProducts().read(warehouse), "ma_san_pham", "ten_san_pham"
    ) == [("007", "Kem")]


@pytest.mark.parametrize(
    "options",
    [
        "--skip invoice:load",
        "--skip invoices:merge",
        "--resume",
        "--start-date 2025-04-02 --end-date 2025-04-01",
        "--day 2025-04-01 --end-date 2025-04-02",
    ],
)
def test_rejects_invalid_options_before_running(paths, options):
    with pytest.raises(SystemExit, match="^2$"):
        main(["sync", "shop", *paths, *options.split()])


def test_missing_feed_error_includes_path(spark, tmp_path):
    with pytest.raises(SystemExit, match="no feed at .*sheet_rows.parquet"):
        main(["report", "header_drift", "--feeds", str(tmp_path)])
