"""CLI to list queries, run a query, job or stream, publish a handover, or compact a table."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from payledger.catalog import QUERIES
from payledger.functions.times import parse_time
from payledger.plans import (
    batch_import,
    daily,
    handover,
    intake,
    loading,
    operator_requests,
    outbound,
    single_import,
    upkeep,
)
from payledger.plans.books import JobContext, run_id
from payledger.session import build_session
from payledger.sources.flat import with_nested_tables
from payledger.sources.ledger import DatabaseSource, FolderSource
from payledger.sources.store import Store
from payledger.streaming import jobs as streams
from payledger.streaming.feeds import read_feed

JOBS = {
    "day": lambda ctx, args: daily.run_daily_jobs(ctx, args.run_at),
    "load-flat": lambda ctx, args: loading.load_flat(ctx.source, ctx.store),
    "intake": lambda ctx, args: intake.run_intake(
        ctx, ctx.source.spread("invoice_arrival"), run_id("intake", args.run_at)
    ),
    "import": lambda ctx, args: batch_import.run_import(ctx, args.run_at, args.limit),
    "prepare": lambda ctx, args: batch_import.prepare_import(
        ctx, args.run_at, args.limit
    ),
    "reconcile": lambda ctx, args: batch_import.reconcile_import(ctx, args.run_at),
    "requeue": lambda ctx, args: operator_requests.requeue(ctx, args.run_at),
    "push": lambda ctx, args: operator_requests.push_requested(
        ctx, args.run_at, args.session
    ),
    "import-named": lambda ctx, args: single_import.import_requested_invoices(
        ctx, args.run_at
    ),
    "settle-named": lambda ctx, args: single_import.settle_requested_imports(
        ctx, args.run_at
    ),
    "move-vouchers": lambda ctx, args: single_import.move_pending_vouchers(
        ctx, args.run_at
    ),
    "close-sessions": lambda ctx, args: upkeep.close_sessions(ctx, args.run_at),
    "merge-status": lambda ctx, args: upkeep.merge_status_feed(ctx),
    "notify": lambda ctx, args: upkeep.notify_failures(ctx),
    "publish": lambda ctx, args: outbound.publish_extracts(
        ctx.source, ctx.store, args.since
    ),
    "sync": lambda ctx, args: outbound.sync_open_invoices(
        ctx.source, ctx.store, args.run_at
    ),
    "snapshot": lambda ctx, args: outbound.snapshot_ledger(ctx.source, ctx.store),
}

STREAMS = {
    "intake": ("invoice_arrival", streams.take_in_invoices),
    "hourly": ("invoice_arrival", streams.count_hourly),
    "bursts": ("invoice_arrival", streams.track_bursts),
    "status": ("invoice_event", streams.track_status),
    "confirmations": ("invoice_event", streams.track_confirmations),
    "alerts": ("invoice_event", streams.alert_on_failures),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given on the command line."""
    args = _build_parser().parse_args(argv)
    args.action(args)


def _list_queries(_args: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:33}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    query = QUERIES[args.name]
    settings = dict(args.set)
    if args.store:
        if "store_dir" not in inspect.signature(query).parameters:
            raise SystemExit(f"{args.name} reads nothing that a store changes")
        settings["store_dir"] = args.store
    _write_or_show(query(build_session(), args.data, **settings), args)


def _run_job(args: argparse.Namespace) -> None:
    _write_or_show(JOBS[args.name](_books(args), args), args)


def _run_stream(args: argparse.Namespace) -> None:
    ctx, (table, start_stream) = _books(args), STREAMS[args.name]
    start_stream(
        read_feed(ctx.store.spark, args.feed, table), ctx, args.every
    ).awaitTermination()


def _publish_handover(args: argparse.Namespace) -> None:
    store = Store(build_session(), args.store)
    handover.publish_handover(store, run_id(args.job, args.run_at), args.to).show()


def _compact_table(args: argparse.Namespace) -> None:
    Store(build_session(), args.store).compact(args.table)


def _books(args: argparse.Namespace) -> JobContext:
    spark = build_session()
    if args.database:
        source = DatabaseSource(spark, **json.loads(args.database.read_text()))
    else:
        source = FolderSource(spark, args.data)
    store = Store(spark, args.store)
    return JobContext(with_nested_tables(source, store), store)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.save(args.output, args.format)
    else:
        result.show()


def _parse_setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="new folder for the result; else its first rows are shown"
    )
    output_parser.add_argument(
        "--format", default="parquet", help="any format that Spark writes"
    )

    context_parser = argparse.ArgumentParser(add_help=False)
    source_group = context_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder of Parquet tables")
    source_group.add_argument(
        "--database", type=Path, help="JSON file of DatabaseSource's arguments"
    )
    context_parser.add_argument(
        "--store", required=True, help="folder in which jobs keep their tables"
    )

    parser = argparse.ArgumentParser(prog="payledger", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="describe the queries").set_defaults(
        action=_list_queries
    )

    query = commands.add_parser(
        "query", parents=[output_parser], help="run a ready-made query"
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--data", required=True, help="folder of Parquet tables")
    query.add_argument(
        "--store", help="see the tables as the jobs on this store have left them"
    )
    query.add_argument(
        "--set", type=_parse_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    query.set_defaults(action=_run_query)

    job = commands.add_parser(
        "job", parents=[context_parser, output_parser], help="run a job against a store"
    )
    job.add_argument("name", choices=JOBS)
    job.add_argument(
        "--run-at", type=parse_time, default=datetime.now(UTC), help="default: now"
    )
    job.add_argument("--since", type=parse_time, help="the cursor, for publish")
    job.add_argument(
        "--limit", type=int, help="invoices to take, for import and prepare"
    )
    job.add_argument("--session", type=int, help="the session to push into, for push")
    job.set_defaults(action=_run_job)

    hand_over = commands.add_parser(
        "hand-over", help="publish a run's vouchers for the ledger"
    )
    hand_over.add_argument("job", choices=("import", "prepare"))
    hand_over.add_argument(
        "--run-at", type=parse_time, required=True, help="the time of that run"
    )
    hand_over.add_argument("--store", required=True)
    hand_over.add_argument(
        "--to", required=True, help="folder in which the ledger looks"
    )
    hand_over.set_defaults(action=_publish_handover)

    stream = commands.add_parser(
        "stream", parents=[context_parser], help="run a continuous job"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--feed", required=True, help="folder in which Parquet files land"
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and end"
    )
    stream.set_defaults(action=_run_stream)

    compact = commands.add_parser("compact", help="rewrite a stored table as one part")
    compact.add_argument("table")
    compact.add_argument("--store", required=True)
    compact.set_defaults(action=_compact_table)
    return parser
