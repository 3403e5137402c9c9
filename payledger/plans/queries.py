"""Entry points for running the jobs against a directory of tables.

Each job writes to the store in `store_dir`, or to a new one under `spark.checkpoint.dir`, and
returns its main result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, flatten, isnotnull, size, when

from payledger.defaults import FEED_CURSOR, RUN_TIME, SYNC_TIMES
from payledger.extracts.pages import parse_pages
from payledger.functions import alias_columns
from payledger.functions.lists import size_or_zero
from payledger.functions.times import TimeLike, time_literal
from payledger.importing.sessions import CONTROL_COLUMNS
from payledger.importing.status import STATE_COLUMNS
from payledger.plans import (
    audit,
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
from payledger.plans.books import AUDIT_EVENTS, JobContext, run_id
from payledger.sources.ledger import FolderSource
from payledger.sources.store import Store
from payledger.terms import Status


def daily_payables_cycle(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: TimeLike = RUN_TIME,
) -> DataFrame:
    """Run the status merge, intake, requeue and import jobs against one store.

    Returns the end-of-day state of every invoice.
    """
    return daily.run_daily_jobs(
        JobContext.from_folders(spark, data_dir, store_dir), run_at
    )


def intake_invoices(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: TimeLike = RUN_TIME,
) -> DataFrame:
    """Stage or quarantine each arrival and return its verdict."""
    return _ingest_arrivals(JobContext.from_folders(spark, data_dir, store_dir), run_at)


def stage_invoices(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: TimeLike = RUN_TIME,
) -> DataFrame:
    """Ingest arrivals and return an acknowledgement (invoice and line ids) per staged invoice."""
    ctx = JobContext.from_folders(spark, data_dir, store_dir)
    arrivals = ctx.source.spread("invoice_arrival")
    return intake.stage_batch(ctx, arrivals, run_id("intake", run_at))


def validate_invoices(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid arrivals and return all validation errors for each, in order."""
    arrivals = FolderSource(spark, data_dir).spread("invoice_arrival")
    return intake.quarantine_invalid(Store(spark, store_dir), arrivals)


def audit_trail(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: TimeLike = RUN_TIME,
) -> DataFrame:
    """Reconcile pushed invoices, ingest arrivals and return the resulting audit table."""
    ctx = JobContext.from_folders(spark, data_dir, store_dir)
    batch_import.reconcile_import(ctx, run_at)
    _ingest_arrivals(ctx, run_at)
    return ctx.store.read(AUDIT_EVENTS)


def import_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: TimeLike = RUN_TIME,
    limit: int | None = None,
) -> DataFrame:
    """Push READY invoices, reconcile those with a ledger response and return the staging table."""
    staged = batch_import.run_import(
        JobContext.from_folders(spark, data_dir, store_dir), run_at, limit
    )
    return staged.select(
        "staging_id", "queued", "status", "session_key", "voucher_key", "processed_at"
    )


def import_prepare(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: TimeLike = RUN_TIME,
    limit: int | None = None,
) -> DataFrame:
    """Batch queued invoices, open sessions, write vouchers and return each invoice's outcome."""
    ctx = JobContext.from_folders(spark, data_dir, store_dir)
    return batch_import.prepare_import(ctx, run_at, limit).select(
        "staging_id",
        "batch_no",
        "session_key",
        "status",
        "reason",
        "resumed",
        "detail_count",
    )


def publish_voucher_handover(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: TimeLike = RUN_TIME,
    folder: str | None = None,
) -> DataFrame:
    """Prepare an import, publish its vouchers to `folder` for the ledger; return the manifest."""
    ctx = JobContext.from_folders(spark, data_dir, store_dir)
    batch_import.prepare_import(ctx, run_at)
    folder = folder or f"{ctx.store.root}/handover"
    return handover.publish_handover(ctx.store, run_id("prepare", run_at), folder)


def import_reconcile(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: TimeLike = RUN_TIME,
) -> DataFrame:
    """Reconcile pushed invoices against ledger feedback and return their outcomes."""
    settled = batch_import.reconcile_import(
        JobContext.from_folders(spark, data_dir, store_dir), run_at
    )
    return settled.select(
        "staging_id",
        "session_key",
        "result_code",
        "attempt_count",
        "status",
        "source",
        "voucher_key",
        when(col("status") == Status.IMPORT_FAILED, col("message")).alias(
            "failure_message"
        ),
    )


def import_named_invoices(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: TimeLike = RUN_TIME,
) -> DataFrame:
    """Import each operator-requested invoice in its own session and return its outcome."""
    results = single_import.import_requested_invoices(
        JobContext.from_folders(spark, data_dir, store_dir), run_at
    )
    return results.select("staging_id", "session_key", "result_code", "status")


def settle_named_imports(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: TimeLike = RUN_TIME,
) -> DataFrame:
    """Settle pushed, operator-requested invoices from session counters and return the outcomes."""
    results = single_import.settle_requested_imports(
        JobContext.from_folders(spark, data_dir, store_dir), run_at
    )
    has_response = isnotnull("result_code")
    is_failed = col("status") == Status.IMPORT_FAILED
    audit_columns = alias_columns(
        event=when(has_response, audit.single_import_event_name()),
        event_at=when(has_response, time_literal(run_at)),
        notice_log_rows=when(is_failed, size_or_zero("log_entries")),
    )
    outcome_columns = (
        "staging_id",
        "session_key",
        "result_code",
        "status",
        "failure_message",
    )
    return results.select(*outcome_columns, *audit_columns)


def push_requested_invoices(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: TimeLike = RUN_TIME,
    session_key: int | None = None,
) -> DataFrame:
    """Write vouchers for operator-requested invoices and return one outcome per request."""
    ctx = JobContext.from_folders(spark, data_dir, store_dir)
    return operator_requests.push_requested(ctx, run_at, session_key)


def requeue_invoices(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: TimeLike = RUN_TIME,
) -> DataFrame:
    """Requeue operator-requested invoices and return one outcome per request."""
    return operator_requests.requeue(
        JobContext.from_folders(spark, data_dir, store_dir), run_at
    )


def reuse_import_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: TimeLike = RUN_TIME,
) -> DataFrame:
    """Reopen or create a session for each single import and return the session assignments."""
    ctx = JobContext.from_folders(spark, data_dir, store_dir)
    assignments = single_import.open_single_import_sessions(ctx, run_at)
    return assignments.withColumnRenamed("company", "company_id")


def assign_vouchers_to_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: TimeLike = RUN_TIME,
) -> DataFrame:
    """Assign single-import voucher rows to their sessions and return all pending rows."""
    ctx = JobContext.from_folders(spark, data_dir, store_dir)
    return single_import.move_pending_vouchers(ctx, run_at).select(
        "staging_id", "line_index", "session_key", "process_status", "assigned"
    )


def open_import_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: TimeLike = RUN_TIME,
) -> DataFrame:
    """Open a session for each new batch and return the updated session table."""
    sessions = upkeep.open_batch_sessions(
        JobContext.from_folders(spark, data_dir, store_dir), run_at
    )
    metadata_columns = [
        name for name in CONTROL_COLUMNS if name not in ("session_key", "params")
    ]
    return sessions.select(
        "session_key",
        "batch_no",
        *metadata_columns,
        size_or_zero("params").alias("param_count"),
    )


def close_import_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_at: TimeLike = RUN_TIME,
) -> DataFrame:
    """Close sessions that have a ledger response and return their results."""
    results = upkeep.close_sessions(
        JobContext.from_folders(spark, data_dir, store_dir), run_at
    )
    return results.select(
        "session_key",
        "finished_at",
        "failed",
        "result_code",
        "invoice_status",
        "failure_message",
    )


def ensure_company_setup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert missing default setups for companies with READY invoices and return all setups."""
    return upkeep.ensure_company_setup(
        JobContext.from_folders(spark, data_dir, store_dir)
    )


def current_invoice_status(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the status change feed into the staging table and return each invoice's state."""
    merged = upkeep.merge_status_feed(
        JobContext.from_folders(spark, data_dir, store_dir)
    )
    return merged.select("staging_id", *STATE_COLUMNS, "change_count", "last_event_seq")


def import_failure_notices(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write a notice to accounting for each failed invoice and return the outbox."""
    outbox = upkeep.notify_failures(JobContext.from_folders(spark, data_dir, store_dir))
    return outbox.select("staging_id", "subject", "body")


def sync_all_extracts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    since: TimeLike | None = FEED_CURSOR,
) -> DataFrame:
    """Publish all ten extracts from the `since` cursor as JSON pages and return the manifest."""
    source = FolderSource(spark, data_dir)
    store = Store(spark, store_dir)
    return outbound.publish_extracts(source, store, since).drop("folder")


def sync_open_invoices(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_times: Sequence[TimeLike] = SYNC_TIMES,
) -> DataFrame:
    """Sync the open-invoice feed at each of `run_times`, in order, and return the final copy."""
    source = FolderSource(spark, data_dir)
    store = Store(spark, store_dir)
    for run_at in run_times:
        outbound.sync_open_invoices(source, store, run_at)
    return store.read(outbound.INVOICE_COPY).select(
        "voucher_key", "vendor_id", "balance", "updated_at", "first_run", "last_run"
    )


def snapshot_ledger_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Snapshot the ledger tables with their declared schemas and return the control totals."""
    return outbound.snapshot_ledger(
        FolderSource(spark, data_dir), Store(spark, store_dir)
    )


def load_flat_ledger(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load flat ledger tables into nested tables and return every nested row as JSON."""
    return loading.load_flat(FolderSource(spark, data_dir), Store(spark, store_dir))


def export_invoice_pages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish unpaid invoices with nested lines as pages with counts. Returns one row per page."""
    fields = "voucherKey: bigint, lines: array<struct<voucherLineKey: bigint>>"
    return _export_and_read_pages(
        spark, data_dir, store_dir, "invoices_with_lines", fields
    ).select(
        "page",
        "row_count",
        size(flatten("data.lines")).cast("bigint").alias("line_count"),
        col("data.voucherKey").alias("voucher_keys"),
        "body",
    )


def export_statement_pages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish unpaid receivables as pages with pagination metadata. Returns one row per page."""
    pages = _export_and_read_pages(
        spark, data_dir, store_dir, "statements", "invoiceKey: bigint"
    )
    return pages.select(
        "page", "row_count", col("data.invoiceKey").alias("invoice_keys"), "body"
    )


def export_gl_account_pages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish active GL accounts as pages with total counts. Returns one row per page."""
    pages = _export_and_read_pages(
        spark, data_dir, store_dir, "gl_accounts", "glAccountKey: bigint"
    )
    keys = col("data.glAccountKey").alias("gl_account_keys")
    return pages.select("page", "row_count", "total_count", "total_pages", keys, "body")


def _ingest_arrivals(books: JobContext, run_at: TimeLike) -> DataFrame:
    arrivals = books.source.spread("invoice_arrival")
    return intake.run_intake(books, arrivals, run_id("intake", run_at))


def _export_and_read_pages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    extract: str,
    row_fields: str,
) -> DataFrame:
    bodies = outbound.export_pages(
        FolderSource(spark, data_dir), Store(spark, store_dir), extract
    )
    return parse_pages(bodies, row_fields)
