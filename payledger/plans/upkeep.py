"""Maintenance jobs that run individual import steps for catch-up and recovery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit

from payledger.functions.times import TimeLike, time_literal
from payledger.importing import queue, sessions, status
from payledger.importing.notices import NOTICE_KEY, build_notices_from_staging
from payledger.plans.books import (
    FAILURE_NOTICES,
    SESSIONS,
    COMPANY_SETUPS,
    STAGED,
    STATUS_CURSOR,
    JobContext,
    run_id,
)
from payledger.plans.single_import import settle_pending_imports
from payledger.sources.store import Run
from payledger.terms import Status

OPENED_BATCHES = "opened_batch"
SESSION_RESULTS = "session_result"


def merge_status_feed(ctx: JobContext) -> DataFrame:
    """Merge the status change feed into the staging table and return that table.

    Changes from before a job last processed the invoice are skipped, so they cannot overwrite that
    job's update. Only changed invoices are written. Each returned invoice includes the
    `change_count` and `last_event_seq` across all its changes.
    """
    events = ctx.source["invoice_event"]
    with ctx.store.run() as run:
        changed = status.merge_change_feed(ctx.marked(), events)
        if status.PASSED not in changed.columns:
            changed = changed.withColumn(status.PASSED, lit(None).cast("bigint"))
        run.upsert(STAGED, changed, ["staging_id"])
        next_cursor = greatest("event_seq", ctx.merged_seq()).alias("event_seq")
        latest_seq = events.agg(F.max("event_seq").alias("event_seq"))
        run.replace(STATUS_CURSOR, latest_seq.select(next_cursor))
    merged = ctx.staged().join(status.count_changes(events), "staging_id", "left")
    return merged.fillna({"change_count": 0})


def ensure_company_setup(ctx: JobContext) -> DataFrame:
    """Ensure that each company with READY invoices has a setup.

    Returns all setups, with new ones flagged as `inserted`.
    """
    with ctx.store.run() as run:
        ctx.add_setups(
            run, queue.get_queued_invoices(ctx.staged(col("status") == Status.READY))
        )
    return ctx.store.read(COMPANY_SETUPS)


def open_batch_sessions(ctx: JobContext, run_at: TimeLike) -> DataFrame:
    """Open a session for each new batch and return all sessions, with `batch_no` set on new ones.

    These sessions are for manual pushes. The batch import always opens its own.
    """

    def create_sessions(run: Run) -> None:
        existing_sessions = ctx.sessions()
        batches = queue.group_batches(queue.get_queued_invoices(ctx.batch_invoices()))
        batches = queue.assign_batch_sessions(batches, existing_sessions).filter(
            isnull("resume_session_key")
        )
        run.append(
            OPENED_BATCHES, batches.select("session_key", "batch_no", *queue.BATCH_KEY)
        )
        new_sessions = sessions.build_new_sessions(
            run.read_back(OPENED_BATCHES), run_at
        )
        run.upsert(SESSIONS, new_sessions, ["session_key"])

    run_name = run_id("open-sessions", run_at)
    ctx.store.run_once(run_name, create_sessions)
    opened_batches = ctx.store.read(OPENED_BATCHES, run_name).select(
        "session_key", "batch_no"
    )
    return ctx.sessions().join(opened_batches, "session_key", "left")


def close_sessions(ctx: JobContext, run_at: TimeLike) -> DataFrame:
    """Close open sessions that have a ledger response and return their results.

    An invoice submitted as a single import inherits its session's result.
    """

    def apply_responses(run: Run) -> None:
        responses = ctx.feedback().select("session_key", "counters", "log_rows")
        responded = (
            ctx.sessions()
            .join(responses, "session_key")
            .filter(sessions.is_open_with_response())
        )
        closed = sessions.close_responded_sessions(responded, run_at).select(
            *sessions.CONTROL_COLUMNS
        )
        run.upsert(SESSIONS, closed, ["session_key"])
        results = sessions.derive_results_from_counters(responded)
        run.append(
            SESSION_RESULTS, results.withColumn("finished_at", time_literal(run_at))
        )

    run_name = run_id("close-sessions", run_at)
    ctx.store.run_once(run_name, apply_responses)
    settle_pending_imports(ctx, "settle-closed", run_at)
    return ctx.store.read(SESSION_RESULTS, run_name)


def notify_failures(ctx: JobContext) -> DataFrame:
    """Append a notice for each failed invoice that has none yet and return the outbox."""
    with ctx.store.run() as run:
        without_notice = ctx.store.unseen(FAILURE_NOTICES, ctx.staged(), NOTICE_KEY)
        run.append(
            FAILURE_NOTICES,
            build_notices_from_staging(
                without_notice, ctx.feedback(), ctx.max_attempts
            ),
        )
    return ctx.store.read(FAILURE_NOTICES)
