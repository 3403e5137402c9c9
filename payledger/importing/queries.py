"""Read-only import queries over a directory of tables.

If `store_dir` is given, invoices and sessions reflect the changes that jobs wrote to that store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from payledger.functions import alias_columns
from payledger.functions.lists import size_or_zero
from payledger.importing import feedback, outcomes, queue, requests, single, vouchers
from payledger.plans.books import get_current_source
from payledger.sources.ledger import Source
from payledger.terms import EventKind, Status


def ready_queue(
    spark: SparkSession,
    data_dir: str,
    limit: int | None = queue.DEFAULT_QUEUE_LIMIT,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the invoices the next import run would process, or the full queue if `limit=None`."""
    staged_invoices = _batch_source(spark, data_dir, store_dir)[
        "staged_invoice"
    ].select(
        *outcomes.INVOICE_COLUMNS,
        "vendor_key",
        "total_amount",
        "status",
        "session_key",
        "export_date",
        "created_at",
    )
    return queue.get_ready_queue(staged_invoices, limit)


def group_import_batches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Group the full queue into batches by company, posting date and new or resumed session."""
    queued_invoices = queue.get_queued_invoices(
        _batch_source(spark, data_dir, store_dir)["staged_invoice"]
    )
    batches = queue.group_batches(queued_invoices)
    batches = batches.select(
        "batch_no", *queue.BATCH_KEY, "invoice_count", "first_staging_id"
    )
    return batches.withColumnRenamed("company", "company_id")


def check_import_batches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Classify each company and posting date as new, resumed, mixed or spanning multiple sessions."""
    staged_invoices = _batch_source(spark, data_dir, store_dir)["staged_invoice"]
    return queue.classify_company_days(queue.get_queued_invoices(staged_invoices))


def voucher_headers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build a ledger voucher header for each staged invoice."""
    return vouchers.build_voucher_headers(
        get_current_source(spark, data_dir, store_dir)["staged_invoice"]
    )


def voucher_details(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build a ledger voucher detail for each staged line."""
    source = get_current_source(spark, data_dir, store_dir)
    return vouchers.build_voucher_details(
        source["staged_invoice"], source["gl_account"]
    )


def push_eligibility(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each staged invoice's current push eligibility and first rejection reason, if any."""
    staged_invoices = get_current_source(spark, data_dir, store_dir)["staged_invoice"]
    validated_invoices = staged_invoices.select(
        "staging_id", "status", vouchers.rejection_reason().alias("reason")
    )
    return validated_invoices.withColumn("eligible", isnull("reason"))


def resolve_invoice_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Resolve each push or import request to its target staged invoice."""
    source = get_current_source(spark, data_dir, store_dir)
    return requests.resolve_requests(
        requests.get_distinct_requests(
            source["invoice_event"], EventKind.PUSH, EventKind.IMPORT
        ),
        source["staged_invoice"].select("staging_id", "invoice_number", "status"),
    )


def resolve_import_attempts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the attempt that determines each session's result."""
    return feedback.resolve_attempts(
        get_current_source(spark, data_dir, store_dir)["import_session"]
    )


def verify_vouchers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Match each pushed invoice to a logged, pending or posted voucher that confirms its import."""
    source = get_current_source(spark, data_dir, store_dir)
    pushed_invoices = _filter_staged_by_status(source, Status.PUSHED)
    voucher_matches = feedback.with_matched_voucher(
        pushed_invoices, source["import_session"], source["voucher"]
    )
    return voucher_matches.select(
        "staging_id",
        *alias_columns(tran_no=vouchers.tran_no(), voucher_no=vouchers.voucher_no()),
        "found.source",
        "found.voucher_key",
        "found.tran_id",
    )


def match_import_log(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join pushed or failed invoices to their matching ledger log entries."""
    source = get_current_source(spark, data_dir, store_dir)
    invoices = _filter_staged_by_status(source, Status.PUSHED, Status.IMPORT_FAILED)
    return feedback.match_log_entries(invoices, source["import_session"])


def import_failure_messages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build one message per failed import from its matching log comments."""
    source = get_current_source(spark, data_dir, store_dir)
    failed_invoices = _filter_staged_by_status(source, Status.IMPORT_FAILED)
    return feedback.with_log_entries(failed_invoices, source["import_session"]).select(
        "staging_id",
        size_or_zero("log_entries").cast("bigint").alias("log_row_count"),
        feedback.failure_message().alias("failure_message"),
    )


def failed_session_logs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the full log of every session with a failed import."""
    source = get_current_source(spark, data_dir, store_dir)
    failed_invoices = _filter_staged_by_status(source, Status.IMPORT_FAILED)
    return feedback.explode_session_logs(failed_invoices, source["import_session"])


def import_batch_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return per-batch outcome counts for a dry run over the full queue."""
    source = _batch_source(spark, data_dir, store_dir)
    batches = queue.group_batches(queue.get_queued_invoices(source["staged_invoice"]))
    batches = queue.assign_batch_sessions(batches, source["import_session"])
    return outcomes.summarize_batches(_outcome_counts(source), batches)


def import_run_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return a one-row summary of a dry run over the full queue."""
    return outcomes.summarize_run(
        _outcome_counts(_batch_source(spark, data_dir, store_dir))
    )


def import_preflight(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check that each invoice requested for a single import has a uniquely identifiable voucher."""
    source = get_current_source(spark, data_dir, store_dir)
    import_requests = requests.get_distinct_requests(
        source["invoice_event"], EventKind.IMPORT
    )
    preflight_results = single.run_preflight_checks(
        single.get_pending_vouchers(import_requests, source["staged_invoice"])
    )
    return preflight_results.select(
        "staging_id", "event_seq", "header_count", "detail_count", "code"
    )


def _batch_source(spark: SparkSession, data_dir: str, store_dir: str | None) -> Source:
    return get_current_source(spark, data_dir, store_dir, batch_only=True)


def _filter_staged_by_status(source: Source, *statuses: str) -> DataFrame:
    return source["staged_invoice"].filter(col("status").isin(*statuses))


def _outcome_counts(source: Source) -> DataFrame:
    queued_invoices = queue.get_queued_invoices(source["staged_invoice"])
    import_outcomes = outcomes.resolve_import_outcomes(
        queued_invoices, source["import_session"], source["voucher"]
    )
    return outcomes.count_outcomes(
        outcomes.validate_queued_invoices(queued_invoices), import_outcomes
    )
