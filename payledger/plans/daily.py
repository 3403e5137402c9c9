"""The daily pipeline for one store: merge statuses, ingest invoices, requeue and import."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, zeroifnull

from payledger.functions.times import TimeLike
from payledger.importing import queue
from payledger.plans import batch_import, intake, operator_requests, upkeep
from payledger.plans.books import VOUCHER_DETAILS, VOUCHER_HEADERS, JobContext, run_id
from payledger.sources.store import Run

QUEUE_SNAPSHOTS = "queue_snapshot"


def run_daily_jobs(books: JobContext, run_at: TimeLike) -> DataFrame:
    """Run the daily jobs in order, each reading earlier results; return one row per invoice.

    Each job commits independently, so an interrupted pipeline resumes where it left off. Statuses
    are merged again at the end to pick up changes that arrived during the run. Each row has the
    invoice's queue position just before the import, its voucher row counts, and a `stranded` flag
    for states that the queue never picks up.
    """

    def snapshot_queue(run: Run) -> None:
        candidates = books.batch_invoices().select(
            *queue.QUEUE_ORDER, "status", "session_key"
        )
        positions = queue.get_ready_queue(candidates, limit=None)
        run.append(
            QUEUE_SNAPSHOTS,
            positions.selectExpr("staging_id", "position AS queue_position"),
        )

    upkeep.merge_status_feed(books)
    intake.run_intake(
        books, books.source.spread("invoice_arrival"), run_id("intake", run_at)
    )
    operator_requests.requeue(books, run_at)
    books.store.run_once(run_id("queue", run_at), snapshot_queue)
    batch_import.run_import(books, run_at)
    upkeep.merge_status_feed(books)

    positions = books.store.read(QUEUE_SNAPSHOTS, run_id("queue", run_at))
    invoices = books.staged().join(positions, "staging_id", "left")
    tables_to_count = {"header_count": VOUCHER_HEADERS, "detail_count": VOUCHER_DETAILS}
    for name, table in tables_to_count.items():
        counts = (
            books.store.read(table).groupBy("staging_id").agg(count("*").alias(name))
        )
        invoices = invoices.join(counts, "staging_id", "left")
    return invoices.select(
        *("staging_id", "arrival_seq", "queue_position"),
        *("status", "session_key", "voucher_key", "processed_at"),
        *(zeroifnull(name).cast("int").alias(name) for name in tables_to_count),
        queue.is_orphaned().alias("stranded"),
    )
