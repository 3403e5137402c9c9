"""Jobs that process operator requests, skipping those processed by an earlier run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit

from payledger.functions.times import TimeLike, time_literal
from payledger.importing import requests
from payledger.importing.requests import Outcome
from payledger.importing.status import outcomes_to_changes
from payledger.plans.audit import build_request_events
from payledger.plans.books import AUDIT_EVENTS, JobContext, run_id
from payledger.sources.store import Run
from payledger.terms import EventKind, Status

REQUEUE_OUTCOMES = "requeue_outcome"
PUSH_OUTCOMES = "push_outcome"


def requeue(ctx: JobContext, run_at: TimeLike) -> DataFrame:
    """Reset requested invoices to READY, changing nothing else. Returns one outcome per request."""

    def process_requests(run: Run) -> None:
        pending_requests = get_pending_requests(
            ctx, EventKind.REQUEUE, REQUEUE_OUTCOMES
        )
        run.append(
            REQUEUE_OUTCOMES,
            requests.resolve_requeue_outcomes(pending_requests, ctx.staged()),
        )
        succeeded = run.read_back(REQUEUE_OUTCOMES).filter(
            col("outcome") == Outcome.REQUEUED
        )
        requeued = succeeded.select(
            "staging_id", lit(Status.READY).alias("status")
        ).distinct()
        ctx.change_invoices(run, outcomes_to_changes(requeued), run_at)
        run.append(
            AUDIT_EVENTS, build_request_events(succeeded, "INVOICE_REQUEUED", run_at)
        )

    run_name = run_id("requeue", run_at)
    ctx.store.run_once(run_name, process_requests)
    return ctx.store.read(REQUEUE_OUTCOMES, run_name)


def push_requested(
    ctx: JobContext, run_at: TimeLike, session_key: int | None = None
) -> DataFrame:
    """Write vouchers for the requested invoices, optionally assigning them to a session.

    Returns one outcome per request.
    """

    def process_requests(run: Run) -> None:
        pending_requests = get_pending_requests(ctx, EventKind.PUSH, PUSH_OUTCOMES)
        run.append(
            PUSH_OUTCOMES,
            requests.resolve_push_outcomes(pending_requests, ctx.staged()),
        )
        pushed = run.read_back(PUSH_OUTCOMES).filter(col("outcome") == Outcome.PUSHED)
        pushed = pushed.withColumn("session_key", lit(session_key).cast("bigint"))
        state_columns = {
            "status": lit(Status.PUSHED),
            "message": format_string(
                "Pushed on request with %s details.", "detail_count"
            ),
            "processed_at": time_literal(run_at),
        }
        run.append(
            AUDIT_EVENTS,
            build_request_events(pushed, "INVOICE_PUSHED_ON_REQUEST", run_at),
        )
        ctx.change_invoices(
            run, outcomes_to_changes(pushed.withColumns(state_columns)), run_at
        )
        ctx.add_vouchers(run, pushed)

    run_name = run_id("push", run_at)
    ctx.store.run_once(run_name, process_requests)
    return ctx.store.read(PUSH_OUTCOMES, run_name)


def get_pending_requests(ctx: JobContext, kind: str, processed_table: str) -> DataFrame:
    """Return the requests of the given kind that are not yet in `processed_table`."""
    distinct_requests = requests.get_distinct_requests(
        ctx.source["invoice_event"], kind
    )
    return ctx.store.unseen(processed_table, distinct_requests, ["event_seq"])
