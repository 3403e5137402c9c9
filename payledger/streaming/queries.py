"""Entry points that backfill the streaming jobs from a directory of tables.

Each replays its input table as a stream in several chunks, stopping and resuming between them,
and returns its result as stored in `store_dir` or in a new store under `spark.checkpoint.dir`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from payledger.plans.books import JobContext
from payledger.plans.intake import VERDICTS
from payledger.streaming import jobs
from payledger.streaming.feeds import replay_table

_ARRIVALS = "invoice_arrival"
_EVENTS = "invoice_event"


def stream_intake(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest the arrivals as a stream and return one verdict per arrival."""
    context = JobContext.from_folders(spark, data_dir, store_dir)
    verdicts = _backfill(context, _ARRIVALS, jobs.take_in_invoices, VERDICTS)
    return verdicts.select(
        "arrival_seq", "verdict", "staging_id", "existing_staging_id"
    )


def stream_hourly_arrivals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return arrival counts and total amounts per company and hour."""
    context = JobContext.from_folders(spark, data_dir, store_dir)
    return _backfill(context, _ARRIVALS, jobs.count_hourly, jobs.HOURLY_ARRIVALS)


def stream_upload_bursts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each company's upload bursts. A gap of more than five minutes ends a burst."""
    context = JobContext.from_folders(spark, data_dir, store_dir)
    return _backfill(context, _ARRIVALS, jobs.track_bursts, jobs.UPLOAD_BURSTS)


def stream_invoice_status(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each invoice's latest state from the status change feed."""
    context = JobContext.from_folders(spark, data_dir, store_dir)
    return _backfill(context, _EVENTS, jobs.track_status, jobs.INVOICE_STATES)


def stream_push_confirmations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each push with the ledger's response, or UNANSWERED if none came within an hour."""
    context = JobContext.from_folders(spark, data_dir, store_dir)
    return _backfill(context, _EVENTS, jobs.track_confirmations, jobs.CONFIRMATIONS)


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return exactly one alert, with the invoice's details, per failure in the status feed."""
    context = JobContext.from_folders(spark, data_dir, store_dir)
    return _backfill(context, _EVENTS, jobs.alert_on_failures, jobs.ALERTS)


def _backfill(
    books: JobContext,
    table: str,
    job: Callable[[DataFrame, JobContext], StreamingQuery],
    result_table: str,
) -> DataFrame:
    landing_dir = f"{books.store.root}/_replay/{result_table}"
    replay_table(books.source, table, landing_dir, lambda stream: job(stream, books))
    return books.store.read(result_table)
