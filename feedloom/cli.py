"""The command line: one command per thing that a scheduler or a person starts."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields, replace
from datetime import date, datetime, timedelta
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from feedloom.models import demand, leads, segments, topics
from feedloom.operators.merge import DuplicateKeysError
from feedloom.operators.paging import get_next_page
from feedloom.operators.projection import MissingColumnsError
from feedloom.plans import audit
from feedloom.plans.accounting import sync_accounting
from feedloom.plans.attendance import sync_attendance
from feedloom.plans.catalog import ENTITIES, sync_daily
from feedloom.plans.chat import sync_chat
from feedloom.plans.crm import backfill_contacts, reload_modified, sync_crm
from feedloom.plans.documents import track_crm_documents
from feedloom.plans.history import track_invoice_history
from feedloom.plans.landed import sync_landed
from feedloom.plans.merges import merge_upload_strictly
from feedloom.plans.sheets import sync_sheets
from feedloom.plans.shop import sync_shop
from feedloom.plans.spa import load_drop_folder
from feedloom.plans.sync import Run, Stages, SyncReport
from feedloom.plans.uploads import load_uploads
from feedloom.plans.work_queue import track_detail_queue
from feedloom.reports import (
    adhoc,
    attendance,
    chat,
    crm,
    extracts,
    feed_health,
    identity,
    look_alikes,
    marketing,
    reconciliation,
    sheets,
    shop,
    sketches,
)
from feedloom.session import build_session
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import CRM_OBJECTS, Feeds
from feedloom.sources.landing import LandingZone
from feedloom.streaming import detail_matches, message_log, totals, upserts
from feedloom.streaming.runner import Streams
from feedloom.windows import TimeWindow, local_now

Arguments = argparse.Namespace

TRACKERS = {
    "invoice-history": track_invoice_history,
    "detail-queue": track_detail_queue,
    "crm-documents": track_crm_documents,
    "senders": sketches.track_senders,
}

STREAMS = {
    "invoices": upserts.start_invoices,
    "inventory": upserts.start_inventory,
    "drop-folder": upserts.start_drop_folder,
    "workbooks": upserts.start_workbooks,
    "message-log": message_log.start_message_log,
    "detail-matches": detail_matches.start_detail_matches,
    "branch-revenue": totals.start_branch_revenue,
    "hourly-checkins": totals.start_hourly_checkins,
    "chat-sessions": totals.start_chat_sessions,
}

REPORTS = {
    report.__name__: report
    for report in (
        adhoc.curated_sql,
        attendance.employee_timesheet,
        audit.load_rejects_audit,
        chat.chat_response_times,
        chat.conversation_keyset_batches,
        chat.message_filter_audit,
        chat.message_senders,
        chat.name_slugs,
        chat.surrogate_keys,
        crm.contact_overview,
        crm.newest_contacts,
        crm.ticket_stage_durations,
        demand.branch_demand_forecast,
        extracts.api_page_faults,
        extracts.lookback_coverage,
        extracts.merge_change_counts,
        extracts.page_plan_gaps,
        extracts.sync_windows,
        extracts.table_profile,
        extracts.vanished_records,
        feed_health.feed_delivery_audit,
        feed_health.unreadable_values,
        identity.customer_identity_clusters,
        leads.lead_scoring,
        look_alikes.customer_fuzzy_match,
        look_alikes.walkin_customer_match,
        marketing.ad_revenue_attribution,
        marketing.lead_conversion,
        marketing.staff_satisfaction,
        reconciliation.catalogue_reconciliation,
        reconciliation.invoice_line_reconciliation,
        reconciliation.orphan_references,
        reconciliation.spa_order_balances,
        reconciliation.withdrawn_invoice_lines,
        segments.customer_segments,
        sheets.export_stack_by_name,
        sheets.header_drift,
        sheets.merge_duplicate_keys,
        sheets.sheet_folder_table,
        sheets.sheet_rectangle,
        shop.branch_daily_revenue,
        shop.exchange_chains,
        shop.inventory_as_of,
        shop.inventory_changes_since,
        shop.invoice_pages,
        shop.product_margin,
        sketches.approx_arrival_delay,
        sketches.approx_distinct_senders,
        sketches.approx_hot_keys,
        topics.conversation_tagging,
    )
}

SYNCS: dict[str, Callable[[Run, Arguments], list[SyncReport]]] = {
    "shop": lambda run, arguments: sync_shop(run, arguments.last_sync),
    "accounting": lambda run, _: sync_accounting(run),
    "attendance": lambda run, _: sync_attendance(run),
    "crm": lambda run, _: sync_crm(run),
    "sheets": lambda run, _: sync_sheets(run),
    "daily": lambda run, _: sync_daily(run),
    "chat": lambda run, _: sync_chat(run),
    "spa": lambda run, arguments: load_drop_folder(run, arguments.file)[1],
    "uploads": lambda run, arguments: load_uploads(
        run, arguments.file, arguments.sheet
    )[1],
    "landed": lambda run, _: sync_landed(run),
}


def _get_time_window(arguments: Arguments) -> TimeWindow:
    if arguments.hour:
        return TimeWindow.hour(arguments.hour)
    if arguments.day:
        return TimeWindow.day(arguments.day)
    if arguments.lookback_days is not None:
        today = arguments.end_date or local_now().date()
        return TimeWindow.lookback(arguments.lookback_days, today)
    return TimeWindow.days(arguments.start_date, arguments.end_date)


def _skipped_stage(text: str) -> tuple[list[str], str]:
    """The tables and the stage that 'TABLE:STAGE', or 'STAGE' for all tables, names."""
    table, _, stage = text.rpartition(":")
    tables = [entity.name for entity in ENTITIES if table in ("", entity.name)]
    if not tables or stage not in (field.name for field in fields(Stages)):
        raise argparse.ArgumentTypeError(f"{text} names no stage of any table")
    return tables, stage


def _write_or_show(rows: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        rows.write.parquet(arguments.output)
    else:
        rows.show(truncate=False)


def _sync(spark: SparkSession, arguments: Arguments) -> None:
    """Extract, transform and load one source system, and print a JSON line per table."""
    stages: dict[str, Stages] = {}
    for tables, stage in arguments.skip:
        for table in tables:
            stages[table] = replace(stages.get(table, Stages()), **{stage: False})
    feeds = Feeds(spark, arguments.feeds, _get_time_window(arguments))
    switches = {
        name: getattr(arguments, name) for name in ("resume", "compare", "keep_staging")
    }
    run = Run(feeds, Warehouse(spark, arguments.warehouse), stages=stages, **switches)
    if arguments.run_id:
        run = replace(run, run_id=arguments.run_id)
    for report in SYNCS[arguments.job](run, arguments):
        print(json.dumps(asdict(report)))


def _track(spark: SparkSession, arguments: Arguments) -> None:
    """Bring a history, queue, document collection or summary up to date."""
    feeds = Feeds(spark, arguments.feeds, _get_time_window(arguments))
    TRACKERS[arguments.job](feeds, Warehouse(spark, arguments.warehouse))


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Load the CRM contacts that have a date property within a range of days."""
    run = Run(Feeds(spark, arguments.feeds), Warehouse(spark, arguments.warehouse))
    window = TimeWindow.days(arguments.start_date, arguments.end_date)
    _write_or_show(backfill_contacts(run, window, arguments.date_property), arguments)


def _reload(spark: SparkSession, arguments: Arguments) -> None:
    """Load the tickets, deals and feedback last modified on a day or in an hour."""
    run = Run(Feeds(spark, arguments.feeds), Warehouse(spark, arguments.warehouse))
    _write_or_show(reload_modified(run, _get_time_window(arguments)), arguments)


def _merge_file(spark: SparkSession, arguments: Arguments) -> None:
    """Merge one spa export into a table of its own, refusing it whole if it holds a key twice."""
    feeds = Feeds(spark, arguments.feeds)
    warehouse = Warehouse(spark, arguments.warehouse)
    _write_or_show(merge_upload_strictly(feeds, warehouse, arguments.file), arguments)


def _land(spark: SparkSession, arguments: Arguments) -> None:
    """Write CRM records as JSON lines in a folder per type and day, replacing those days."""
    window = TimeWindow.day(arguments.day) if arguments.day else TimeWindow()
    records = Feeds(spark, arguments.feeds, window).read(CRM_OBJECTS)
    landed = LandingZone(spark, arguments.folder, CRM_OBJECTS.schema).land(
        records, "object_type"
    )
    print(json.dumps({"landed_rows": landed}))


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Keep tables current as feed files arrive."""
    every = None if arguments.once else timedelta(minutes=arguments.every)
    streams = Streams(
        Feeds(spark, arguments.feeds), Warehouse(spark, arguments.warehouse), every
    )
    STREAMS[arguments.job](streams).awaitTermination()


def _report(spark: SparkSession, arguments: Arguments) -> None:
    """Compute an audit, a business report or a model's output from the feeds."""
    report = REPORTS[arguments.name]
    _write_or_show(
        report(
            spark, arguments.feeds, **_parse_report_parameters(report, arguments.set)
        ),
        arguments,
    )


def _parse_report_parameters(
    report: Callable[..., DataFrame], settings: Sequence[str]
) -> dict[str, object]:
    """'NAME=VALUE' texts as arguments, each converted to the type of that parameter's default."""

    def convert(text: str, default: object) -> object:
        if default is None:
            return text
        if isinstance(default, tuple):
            return tuple(convert(part, default[0]) for part in text.split(","))
        return (
            default.fromisoformat(text)
            if isinstance(default, date)
            else type(default)(text)
        )

    defaults = {
        p.name: p.default for p in list(signature(report).parameters.values())[2:]
    }
    values = dict(setting.partition("=")[::2] for setting in settings)
    if not values.keys() <= defaults.keys():
        raise SystemExit(
            f"{report.__name__} can set: {', '.join(defaults) or 'nothing'}"
        )
    return {name: convert(text, defaults[name]) for name, text in values.items()}


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run a SQL statement on the tables curated_<name> and audit_<name>; try SHOW TABLES."""
    rows = adhoc.run_sql(Warehouse(spark, arguments.warehouse), arguments.statement)
    if arguments.page_by:
        rows = get_next_page(
            rows, arguments.page_by, arguments.after, arguments.page_size
        )
    _write_or_show(rows, arguments)


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Rewrite each synced table as one folder of current rows."""
    warehouse = Warehouse(spark, arguments.warehouse)
    for entity in ENTITIES:
        entity().table(warehouse).compact()


def _unused(spark: SparkSession, arguments: Arguments) -> None:
    """List the paths that no table needs any more. Nothing is removed."""
    for path in Warehouse(spark, arguments.warehouse).unused():
        print(path)


def _add_window_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "deliveries to read, by local fetch time (default: all)"
    )
    start = group.add_mutually_exclusive_group()
    start.add_argument(
        "--hour", type=datetime.fromisoformat, help="such as 2025-04-16T09"
    )
    start.add_argument("--day", type=date.fromisoformat)
    start.add_argument(
        "--lookback-days", type=int, help="counted back from the end date or today"
    )
    start.add_argument("--start-date", type=date.fromisoformat)
    group.add_argument("--end-date", type=date.fromisoformat, help="included")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    paths = {
        "--feeds": {"required": True, "help": "the folder of landed feeds"},
        "--warehouse": {
            "required": True,
            "help": "the folder of staging and curated tables",
        },
        "--output": {
            "help": "a new Parquet folder; without it the first rows are shown"
        },
    }

    def command(name: str, handler: Callable, *options: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        added.set_defaults(handler=handler)
        for option in options:
            added.add_argument(option, **paths[option])
        return added

    sync = command("sync", _sync, "--feeds", "--warehouse")
    sync.add_argument("job", choices=SYNCS)
    sync.add_argument(
        "--run-id", help="names this run's staging; give it again on a retry"
    )
    sync.add_argument(
        "--resume", action="store_true", help="skip what this run id has finished"
    )
    sync.add_argument(
        "--skip",
        type=_skipped_stage,
        action="append",
        default=[],
        metavar="[TABLE:]STAGE",
        help="switch off extract, transform or load, for one table or all",
    )
    sync.add_argument(
        "--last-sync", type=datetime.fromisoformat, help="shop: products since then"
    )
    sync.add_argument(
        "--compare", action="store_true", help="count inserted and updated rows"
    )
    sync.add_argument(
        "--keep-staging", action="store_true", help="keep it after a load"
    )
    sync.add_argument("--file", help="spa, uploads: only this file of the drop folder")
    sync.add_argument(
        "--sheet", type=int, default=1, help="uploads: the workbooks' tab to read"
    )
    _add_window_options(sync)

    track = command("track", _track, "--feeds", "--warehouse")
    track.add_argument("job", choices=TRACKERS)
    _add_window_options(track)

    backfill = command(
        "backfill-contacts", _backfill, "--feeds", "--warehouse", "--output"
    )
    backfill.add_argument("start_date", type=date.fromisoformat)
    backfill.add_argument("end_date", type=date.fromisoformat)
    backfill.add_argument("--date-property", default="createdate")

    reload = command("reload-crm", _reload, "--feeds", "--warehouse", "--output")
    modified = reload.add_mutually_exclusive_group(required=True)
    modified.add_argument("--day", type=date.fromisoformat)
    modified.add_argument(
        "--hour", type=datetime.fromisoformat, help="such as 2025-04-16T09"
    )

    command(
        "merge-file", _merge_file, "--feeds", "--warehouse", "--output"
    ).add_argument("file")

    land = command("land-crm", _land, "--feeds")
    land.add_argument("folder")
    land.add_argument("--day", type=date.fromisoformat)

    stream = command("stream", _stream, "--feeds", "--warehouse")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--every", type=float, default=5, metavar="MINUTES")
    stream.add_argument(
        "--once", action="store_true", help="take what has landed, then stop"
    )

    report = command("report", _report, "--feeds", "--output")
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(sorted(REPORTS))
    )
    report.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")

    sql = command("sql", _sql, "--warehouse", "--output")
    sql.add_argument("statement")
    sql.add_argument(
        "--page-by", metavar="KEY", help="give one page, ordered by a unique column"
    )
    sql.add_argument("--after", help="the last key of the page before")
    sql.add_argument("--page-size", type=int, default=20)

    command("compact", _compact, "--warehouse")
    command("unused", _unused, "--warehouse")
    return parser


def _find_option_conflict(options: dict) -> str | None:
    """What is wrong with options that are each valid alone, if anything."""
    start = options.get("start_date")
    end = options.get("end_date")
    if start and end and start > end:
        return "the start date lies after the end date"
    if end and (options.get("day") or options.get("hour")):
        return "--end-date does not go with --day or --hour"
    if options.get("resume") and not options["run_id"]:
        return "--resume needs the --run-id of the run that stopped"
    return None


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that `argv`, or the process's own arguments, name."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if problem := _find_option_conflict(vars(arguments)):
        parser.error(problem)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedloom").setLevel(logging.INFO)
    try:
        arguments.handler(SparkSession.getActiveSession() or build_session(), arguments)
    except (DuplicateKeysError, FileNotFoundError, MissingColumnsError) as error:
        raise SystemExit(f"feedloom: {error}") from error
