"""The batch import, run as one job or as two phases with ledger processing in between.

All three jobs share one lease and refuse to start while another of them is running.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import ArrayType

from payledger.functions.times import TimeLike, time_literal
from payledger.importing import outcomes, queue, sessions
from payledger.importing.feedback import ResultCode
from payledger.importing.notices import build_notices
from payledger.importing.status import outcomes_to_changes
from payledger.plans import audit
from payledger.plans.books import (
    AUDIT_EVENTS,
    FAILURE_NOTICES,
    SESSIONS,
    STATUS_HISTORY,
    JobContext,
    run_id,
)
from payledger.session import run_concurrently
from payledger.sources.lease import exclusive
from payledger.sources.schemas import LOG_ENTRY
from payledger.sources.store import Run
from payledger.terms import Status

PREPARE_OUTCOMES = "prepare_outcome"
SETTLE_OUTCOMES = "settle_outcome"
BATCH_SUMMARIES = "batch_summary"
RUN_SUMMARIES = "run_summary"


@dataclass(frozen=True)
class _PhaseOutputs:
    """The rows that one import phase contributes to the tables shared by both phases."""

    changes: DataFrame
    notices: DataFrame
    events: DataFrame


def run_import(
    books: JobContext, run_at: TimeLike, limit: int | None = None
) -> DataFrame:
    """Push ready invoices and settle previously pushed ones, up to `limit` queued invoices.

    Returns the updated staging table, with `queued` flagging this run's invoices.
    """

    def job(run: Run) -> None:
        queued = _load_queued_invoices(books, run, limit)
        (batches, prepared), settled = run_concurrently(
            books.store.spark,
            lambda phase: phase(books, run, queued),
            [_run_prepare_phase, _run_settle_phase],
        )
        counts = outcomes.count_outcomes(prepared, settled)
        run_metadata = {"run_at": time_literal(run_at)}
        run.append(
            BATCH_SUMMARIES,
            outcomes.summarize_batches(counts, batches).withColumns(run_metadata),
        )
        run.append(
            RUN_SUMMARIES, outcomes.summarize_run(counts).withColumns(run_metadata)
        )
        outputs = _build_push_outputs(prepared, run_at), _build_settle_outputs(
            settled, run_at
        )
        _write_phase_outputs(books, run, run_at, *outputs)
        _write_ledger_tables(books, run, batches, prepared, run_at)

    name = _run_with_lease(books, run_id("import", run_at), job)
    queued_flags = books.store.read(PREPARE_OUTCOMES, name).select(
        "staging_id", lit(True).alias("queued")
    )
    return (
        books.staged()
        .join(queued_flags, "staging_id", "left")
        .fillna({"queued": False})
    )


def prepare_import(
    books: JobContext, run_at: TimeLike, limit: int | None = None
) -> DataFrame:
    """Batch the queue, open sessions and write vouchers; return each queued invoice's outcome."""

    def job(run: Run) -> None:
        batches, prepared = _run_prepare_phase(
            books, run, _load_queued_invoices(books, run, limit)
        )
        _write_phase_outputs(books, run, run_at, _build_push_outputs(prepared, run_at))
        _write_ledger_tables(books, run, batches, prepared, run_at)

    return books.store.read(
        PREPARE_OUTCOMES, _run_with_lease(books, run_id("prepare", run_at), job)
    )


def reconcile_import(books: JobContext, run_at: TimeLike) -> DataFrame:
    """Settle all pushed invoices from the ledger's feedback; return each invoice's outcome."""

    def job(run: Run) -> None:
        settled = _run_settle_phase(
            books, run, queue.get_queued_invoices(books.batch_invoices())
        )
        _write_phase_outputs(books, run, run_at, _build_settle_outputs(settled, run_at))

    return books.store.read(
        SETTLE_OUTCOMES, _run_with_lease(books, run_id("reconcile", run_at), job)
    )


def get_lease_dir(books: JobContext) -> str:
    """Return the directory of the lease shared by the import jobs."""
    return f"{books.store.root}/_leases/import"


def _run_with_lease(books: JobContext, name: str, job: Callable[[Run], None]) -> str:
    with exclusive(books.store.spark, get_lease_dir(books)) as verify_lease:

        def run_and_verify_lease(run: Run) -> None:
            job(run)
            run.finish_writes()
            verify_lease()

        books.store.run_once(name, run_and_verify_lease)
    return name


def _load_queued_invoices(books: JobContext, run: Run, limit: int | None) -> DataFrame:
    """Load the run's invoices once for reuse in batching, validation and settlement."""
    required_columns = (
        "status",
        "session_key",
        "created_at",
        "total_amount",
        "staged_lines",
    )
    queued = queue.get_queued_invoices(books.batch_invoices(), limit)
    return run.keep(
        queued.select(*outcomes.INVOICE_COLUMNS, *queue.BATCH_KEY, *required_columns)
    )


def _run_prepare_phase(
    books: JobContext, run: Run, queued: DataFrame
) -> tuple[DataFrame, DataFrame]:
    batches = run.keep(
        queue.assign_batch_sessions(queue.group_batches(queued), books.sessions())
    )
    run.append(PREPARE_OUTCOMES, outcomes.prepare(queued, batches))
    return batches, run.read_back(PREPARE_OUTCOMES)


def _run_settle_phase(books: JobContext, run: Run, queued: DataFrame) -> DataFrame:
    feedback = books.feedback()
    posted_vouchers = books.source["voucher"]
    settled = run.keep(
        outcomes.resolve_import_outcomes(
            queued, feedback, posted_vouchers, books.max_attempts
        )
    )
    run.append(SETTLE_OUTCOMES, outcomes.explain(settled, feedback))
    return run.read_back(SETTLE_OUTCOMES)


def _write_ledger_tables(
    books: JobContext,
    run: Run,
    batches: DataFrame,
    prepared: DataFrame,
    run_at: TimeLike,
) -> None:
    """Write the tables that the ledger consumes: sessions, setups and vouchers."""
    new_batches = batches.filter(isnull("resume_session_key"))
    run.upsert(
        SESSIONS, sessions.build_new_sessions(new_batches, run_at), ["session_key"]
    )
    books.add_setups(run, new_batches)
    pushed = prepared.filter(col("detail_count") > 0)
    books.add_vouchers(run, pushed, among=col("status") == Status.READY)


def _build_push_outputs(prepared: DataFrame, run_at: TimeLike) -> _PhaseOutputs:
    processed = prepared.filter(~col("resumed")).withColumn(
        "processed_at", time_literal(run_at)
    )
    running = processed.dropna(subset="batch_no").withColumn(
        "status", lit(Status.RUNNING)
    )
    failed_pushes = processed.dropna(subset=["batch_no", "reason"]).withColumns(
        {
            "result_code": lit(ResultCode.BATCH_PUSH_FAILED),
            "attempt_count": lit(1),
            "log_entries": lit(None).cast(ArrayType(LOG_ENTRY)),
        }
    )
    return _PhaseOutputs(
        changes=outcomes_to_changes(running.drop("message")).unionByName(
            outcomes_to_changes(processed)
        ),
        notices=build_notices(failed_pushes, push_failed=lit(True)),
        events=audit.build_push_events(prepared, run_at),
    )


def _build_settle_outputs(settled: DataFrame, run_at: TimeLike) -> _PhaseOutputs:
    settled = settled.withColumn("processed_at", time_literal(run_at))
    failed = settled.filter(col("status") == Status.IMPORT_FAILED)
    return _PhaseOutputs(
        changes=outcomes_to_changes(settled),
        notices=build_notices(failed, push_failed=lit(False)),
        events=audit.build_settlement_events(settled, run_at),
    )


def _write_phase_outputs(
    books: JobContext, run: Run, run_at: TimeLike, *outputs: _PhaseOutputs
) -> None:
    changes = reduce(DataFrame.unionByName, (output.changes for output in outputs))
    # Within a run, RUNNING is an invoice's first step and is always followed by its final status.
    is_final = col("status") != Status.RUNNING
    books.change_invoices(
        run, changes.filter(is_final), run_at, among=queue.is_queued()
    )
    run.append(
        STATUS_HISTORY, changes.withColumn("step", when(is_final, 2).otherwise(1))
    )
    run.append(
        FAILURE_NOTICES,
        reduce(DataFrame.unionByName, (output.notices for output in outputs)),
    )
    run.append(
        AUDIT_EVENTS,
        reduce(DataFrame.unionByName, (output.events for output in outputs)),
    )
