"""Jobs that import operator-requested invoices, each in its own session.

An import has two steps: the invoice is submitted to the ledger, then settled from its session's
counters once the ledger responds. In between, it stays PUSHED and the batch import skips it.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by, struct
from pyspark.sql.types import ArrayType

from payledger.functions.times import TimeLike, time_literal
from payledger.importing import requests, sessions, single, vouchers
from payledger.importing.feedback import ResultCode
from payledger.importing.notices import build_notices
from payledger.importing.outcomes import INVOICE_COLUMNS
from payledger.importing.status import outcomes_to_changes
from payledger.operators.joins import belonging_to, overlay, build_prefilter
from payledger.plans.audit import build_single_import_events
from payledger.plans.books import (
    SESSION_ASSIGNMENTS,
    AUDIT_EVENTS,
    VOUCHER_DETAILS,
    VOUCHER_HEADERS,
    FAILURE_NOTICES,
    SESSIONS,
    SETTLEMENTS,
    CONSUMED_RESPONSES,
    JobContext,
    run_id,
)
from payledger.plans.operator_requests import get_pending_requests
from payledger.sources.schemas import LOG_ENTRY
from payledger.sources.store import Run
from payledger.terms import EventKind, Status

IMPORT_REQUESTS = "import_request"
SINGLE_IMPORT_OUTCOMES = "single_import_outcome"
VOUCHER_MOVES = "voucher_move"

# Takes pending invoices with a `session_key` and returns their sessions' `counters` and `log_rows`.
ResponseProvider = Callable[[DataFrame], DataFrame]

_RESULT_COLUMNS = ("staging_id", "session_key", "result_code", "status")
_VOUCHER_ROW_KEYS = {
    VOUCHER_HEADERS: ["staging_id"],
    VOUCHER_DETAILS: ["staging_id", "line_index"],
}


def import_requested_invoices(
    ctx: JobContext, run_at: TimeLike, response_provider: ResponseProvider | None = None
) -> DataFrame:
    """Submit newly requested invoices, settle those with a response and return their outcomes.

    Only invoices that can be converted to a voucher and pass the preflight checks get a session
    and voucher rows. Without a `response_provider`, ledger responses are read from the source's
    session table.
    """

    def submit_invoices(run: Run) -> None:
        run.append(
            IMPORT_REQUESTS,
            get_pending_requests(ctx, EventKind.IMPORT, IMPORT_REQUESTS),
        )
        pending_requests = run.read_back(IMPORT_REQUESTS)
        checked = run.keep(
            single.run_preflight_checks(
                single.get_pending_vouchers(pending_requests, ctx.staged())
            )
        )
        eligible = single.filter_passed_preflight(checked).filter(isnull("reason"))
        assignments = _open_sessions(ctx, run, eligible, run_at)
        ctx.add_setups(run, assignments)
        run.append(
            SINGLE_IMPORT_OUTCOMES,
            single.build_single_import_outcomes(checked, assignments),
        )
        results = run.read_back(SINGLE_IMPORT_OUTCOMES)
        null_log = lit(None).cast(ArrayType(LOG_ENTRY))
        _write_results(ctx, run, results.withColumn("log_entries", null_log), run_at)
        ctx.add_vouchers(run, results.dropna(subset="session_key"))

    # Apply new ledger responses first; otherwise a repeated request would fail the invoice.
    prior_outcomes = settle_pending_imports(
        ctx, "settle-earlier", run_at, response_provider
    )
    run_name = run_id("import-named", run_at)
    ctx.store.run_once(run_name, submit_invoices)
    outcomes = ctx.store.read(SINGLE_IMPORT_OUTCOMES, run_name).select(*_RESULT_COLUMNS)
    if prior_outcomes is not None:
        outcomes = overlay(prior_outcomes, outcomes, ["staging_id"])
    return overlay(
        outcomes,
        settle_pending_imports(ctx, "settle-new", run_at, response_provider),
        ["staging_id"],
    )


def settle_pending_imports(
    ctx: JobContext,
    job_name: str,
    run_at: TimeLike,
    response_provider: ResponseProvider | None = None,
) -> DataFrame | None:
    """Settle the single imports tracked in the store.

    Returns those with a ledger response, or `None` if the store has no single imports.
    """
    ctx.store.refresh()
    if ctx.single_sessions() is None:
        return None
    settled = _settle_imports(
        ctx,
        run_id(job_name, run_at),
        lambda: _get_pushed_single_imports(ctx),
        run_at,
        response_provider,
    )
    return settled.dropna(subset="result_code").select(*_RESULT_COLUMNS)


def settle_requested_imports(ctx: JobContext, run_at: TimeLike) -> DataFrame:
    """Settle every pushed invoice with an import request, regardless of where it was pushed.

    Returns each invoice with its outcome. An invoice stays PUSHED until its session has counters.
    """

    def get_pending_invoices() -> DataFrame:
        import_requests = requests.get_distinct_requests(
            ctx.source["invoice_event"], EventKind.IMPORT
        )
        requested_ids = single.get_first_requests(import_requests, ctx.staged()).select(
            "staging_id"
        )
        if ctx.single_sessions() is not None:
            requested_ids = requested_ids.union(
                _get_pushed_single_imports(ctx).select("staging_id")
            )
        pushed = ctx.staged((col("status") == Status.PUSHED) & isnotnull("session_key"))
        return pushed.join(requested_ids, "staging_id", "left_semi")

    return _settle_imports(
        ctx, run_id("settle-named", run_at), get_pending_invoices, run_at, None
    )


def open_single_import_sessions(ctx: JobContext, run_at: TimeLike) -> DataFrame:
    """Run only the session step: reopen or create a session per invoice that passes preflight."""

    def assign_sessions(run: Run) -> None:
        _, pending_vouchers = _load_pending_requests(ctx, run)
        _open_sessions(
            ctx,
            run,
            run.keep(
                single.filter_passed_preflight(
                    single.run_preflight_checks(pending_vouchers)
                )
            ),
            run_at,
        )

    run_name = run_id("single-sessions", run_at)
    ctx.store.run_once(run_name, assign_sessions)
    return ctx.store.read(SESSION_ASSIGNMENTS, run_name)


def move_pending_vouchers(ctx: JobContext, run_at: TimeLike) -> DataFrame:
    """Open sessions for invoices that pass preflight and reassign their voucher rows for a retry.

    Existing rows are updated by row key. New rows are inserted for invoices that have none and can
    be converted to a voucher. These invoices then stay PUSHED in their sessions. Returns every
    pending row, reassigned or not; header rows have `line_index` -1.
    """

    def reassign_vouchers(run: Run) -> None:
        pending_requests, pending_vouchers = _load_pending_requests(ctx, run)
        passed_preflight = run.keep(
            single.filter_passed_preflight(
                single.run_preflight_checks(pending_vouchers)
            )
        )
        assignments = _open_sessions(ctx, run, passed_preflight, run_at)
        run.append(
            VOUCHER_MOVES, single.assign_to_sessions(pending_vouchers, assignments)
        )
        eligible = passed_preflight.filter(
            isnull("reason") | (col("status") == Status.PUSHED)
        )
        eligible = eligible.select(
            "staging_id", col("line_count").alias("detail_count")
        )
        session_keys = assignments.select("staging_id", "session_key")
        assigned = run.keep(eligible.join(session_keys, "staging_id"))
        state_columns = {
            "status": lit(Status.PUSHED),
            "message": single.pending_import_message(),
            "processed_at": time_literal(run_at),
        }
        ctx.change_invoices(
            run, outcomes_to_changes(assigned.withColumns(state_columns)), run_at
        )
        targets = requests.resolve_request_targets(pending_requests, ctx.staged())
        fulfilled = targets.join(
            assigned, targets["target"] == assigned["staging_id"], "left_semi"
        )
        run.append(
            IMPORT_REQUESTS, pending_requests.join(fulfilled, "event_seq", "left_semi")
        )
        _upsert_voucher_rows(ctx, run, assigned)

    run_name = run_id("move-vouchers", run_at)
    ctx.store.run_once(run_name, reassign_vouchers)
    return ctx.store.read(VOUCHER_MOVES, run_name)


def _load_pending_requests(ctx: JobContext, run: Run) -> tuple[DataFrame, DataFrame]:
    pending_requests = get_pending_requests(ctx, EventKind.IMPORT, IMPORT_REQUESTS)
    return pending_requests, run.keep(
        single.get_pending_vouchers(pending_requests, ctx.staged())
    )


def _get_pushed_single_imports(ctx: JobContext) -> DataFrame:
    assignments = ctx.single_sessions()
    pushed = ctx.staged(
        col("status") == Status.PUSHED, build_prefilter(assignments, ["staging_id"])
    )
    return pushed.join(assignments, assignments.columns, "left_semi")


def _open_sessions(
    ctx: JobContext, run: Run, invoices: DataFrame, run_at: TimeLike
) -> DataFrame:
    run.append(
        SESSION_ASSIGNMENTS,
        sessions.assign_single_import_sessions(invoices, ctx.sessions()),
    )
    assignments = run.read_back(SESSION_ASSIGNMENTS)
    opened = sessions.build_session_upserts(ctx.sessions(), assignments, run_at)
    run.upsert(SESSIONS, opened, ["session_key"])
    reopened = ctx.source[SESSIONS].join(
        assignments.filter("reused"), "session_key", "left_semi"
    )
    run.upsert(
        CONSUMED_RESPONSES, sessions.compute_response_hashes(reopened), ["session_key"]
    )
    return assignments


def _upsert_voucher_rows(ctx: JobContext, run: Run, invoices: DataFrame) -> None:
    prefilter = build_prefilter(invoices, ["staging_id"])
    headers = ctx.store.find(VOUCHER_HEADERS, prefilter)
    without_vouchers = (
        invoices
        if headers is None
        else invoices.join(headers, "staging_id", "left_anti")
    )
    for table, upserts in ctx.new_vouchers(run, without_vouchers).items():
        if headers is not None:
            # A requeued invoice also has older vouchers, which must not be reassigned.
            grouped = ctx.store.read(table, sieve=prefilter).groupBy(
                _VOUCHER_ROW_KEYS[table]
            )
            latest = grouped.agg(max_by(struct("*"), "row_key").alias("row")).select(
                "row.*"
            )
            reassigned = latest.drop("session_key").join(
                invoices.drop("detail_count"), "staging_id"
            )
            upserts = upserts.unionByName(
                reassigned.withColumn("process_status", lit(vouchers.UNPROCESSED))
            )
        run.upsert(table, upserts, ["row_key"])


def _settle_imports(
    ctx: JobContext,
    run_name: str,
    get_pending_invoices: Callable[[], DataFrame],
    run_at: TimeLike,
    response_provider: ResponseProvider | None,
) -> DataFrame:
    def apply_responses(run: Run) -> None:
        pushed = run.keep(
            get_pending_invoices().select(*INVOICE_COLUMNS, "session_key")
        )
        get_responses = response_provider or partial(
            belonging_to, ctx.feedback(), key="session_key"
        )
        responses = run.keep(
            get_responses(pushed).select("session_key", "counters", "log_rows")
        )
        run.append(SETTLEMENTS, single.resolve_single_imports(pushed, responses))
        responded = (
            ctx.sessions()
            .join(responses, "session_key")
            .filter(sessions.is_open_with_response())
        )
        closed = sessions.close_responded_sessions(responded, run_at).select(
            *sessions.CONTROL_COLUMNS
        )
        run.upsert(SESSIONS, closed, ["session_key"])
        _write_results(
            ctx, run, run.read_back(SETTLEMENTS).dropna(subset="result_code"), run_at
        )

    ctx.store.run_once(run_name, apply_responses)
    return ctx.store.read(SETTLEMENTS, run_name)


def _write_results(
    ctx: JobContext, run: Run, results: DataFrame, run_at: TimeLike
) -> None:
    results = results.withColumns(
        {"processed_at": time_literal(run_at), "attempt_count": lit(1)}
    )
    ctx.change_invoices(run, outcomes_to_changes(results), run_at)
    failed = results.filter(col("status") == Status.IMPORT_FAILED)
    is_push_failure = col("result_code") == ResultCode.SINGLE_PUSH_FAILED
    run.append(FAILURE_NOTICES, build_notices(failed, is_push_failure))
    run.append(AUDIT_EVENTS, build_single_import_events(results, run_at))
