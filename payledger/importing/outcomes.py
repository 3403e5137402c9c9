"""Per-invoice outcomes of a batch import, with batch and run summaries.

The import has two phases, with ledger processing in between: `prepare` determines which invoices to
push, and `resolve_import_outcomes` reads the ledger's results for previously pushed invoices.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from payledger.functions import alias_columns
from payledger.functions.text import or_empty
from payledger.importing import feedback
from payledger.importing.feedback import MAX_ATTEMPTS, ResultCode
from payledger.importing.queue import BATCH_KEY, join_invoices_to_batches
from payledger.importing.vouchers import (
    RejectionReason,
    line_count,
    rejection_reason,
    rejection_message,
)
from payledger.operators.joins import join_null_safe
from payledger.terms import Status

INVOICE_COLUMNS = ("staging_id", "invoice_number", "company_id", "vendor_id")
_OUTCOME_COUNTS = ("pushed_count", "imported_count", "failed_count", "deferred_count")


def validate_queued_invoices(queued_invoices: DataFrame) -> DataFrame:
    """Mark each queued invoice as PUSHED, or as STAGING_FAILED with a `reason`.

    A `resumed` invoice was already pushed and does not get a second voucher. A rejection affects
    only that invoice and never fails the batch.
    """
    has_company = isnotnull("company")
    is_resumed = has_company & isnotnull("resume_session_key")
    reason = when(~has_company, RejectionReason.BLANK_COMPANY).when(
        ~is_resumed, rejection_reason()
    )
    validated_invoices = queued_invoices.select(
        *INVOICE_COLUMNS,
        *BATCH_KEY,
        *alias_columns(resumed=is_resumed, reason=reason, detail_count=line_count()),
    )
    is_rejected = isnotnull("reason")
    return validated_invoices.withColumns(
        {
            "status": when(is_rejected, Status.STAGING_FAILED).otherwise(Status.PUSHED),
            "detail_count": when(is_rejected | col("resumed"), 0).otherwise(
                col("detail_count")
            ),
        }
    )


def prepare(queued_invoices: DataFrame, batches: DataFrame) -> DataFrame:
    """Validate queued invoices and add their batch, session and, if they changed, a `message`."""
    pushed_message = format_string(
        "Pushed in session %s with %s details.", "session_key", "detail_count"
    )
    message = coalesce(rejection_message(), when(~col("resumed"), pushed_message))
    return join_invoices_to_batches(
        validate_queued_invoices(queued_invoices), batches
    ).withColumn("message", message)


def resolve_import_outcomes(
    queued_invoices: DataFrame,
    sessions: DataFrame,
    posted_vouchers: DataFrame,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Resolve the import outcome of each queued invoice that has already been pushed.

    An invoice stays PUSHED while its session's result is BUSY. Other session result codes are not
    trusted: the invoice is IMPORTED if a matching voucher exists, and IMPORT_FAILED otherwise.
    """
    pushed_invoices = queued_invoices.dropna(subset=["company", "resume_session_key"])
    invoices_with_feedback = feedback.with_matched_voucher(
        pushed_invoices, sessions, posted_vouchers
    ).join(feedback.resolve_attempts(sessions, max_attempts), "session_key", "left")
    status = (
        when(col("deferred"), Status.PUSHED)
        .when(isnotnull("found"), Status.IMPORTED)
        .otherwise(Status.IMPORT_FAILED)
    )
    voucher = when(status == Status.IMPORTED, col("found"))
    return invoices_with_feedback.select(
        *INVOICE_COLUMNS,
        *BATCH_KEY,
        "session_key",
        "result_code",
        *alias_columns(attempt_count=coalesce("attempt_count", lit(0)), status=status),
        *(voucher[name].alias(name) for name in ("source", "voucher_key", "tran_id")),
    )


def explain(import_outcomes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add a `message` to each import outcome, plus `log_entries` for failed imports."""
    is_failed = col("status") == Status.IMPORT_FAILED
    failures = feedback.with_log_entries(import_outcomes.filter(is_failed), sessions)
    imported_message = format_string(
        "Confirmed as voucher %s (%s).", or_empty("voucher_key"), or_empty("tran_id")
    )
    deferred_message = format_string(
        "The ledger was still busy at attempt %s.", "attempt_count"
    )
    non_failures = import_outcomes.filter(~is_failed).withColumn(
        "message",
        when(col("status") == Status.IMPORTED, imported_message).otherwise(
            deferred_message
        ),
    )
    failures = failures.withColumn("message", feedback.failure_message())
    return failures.unionByName(non_failures, allowMissingColumns=True)


def count_outcomes(
    validated_invoices: DataFrame, import_outcomes: DataFrame
) -> DataFrame:
    """Count pushed, resumed, imported, failed and deferred invoices per batch.

    Invoices without a company are counted under a null `company`.
    """
    new_invoices = validated_invoices.filter(~col("resumed")).select(
        *BATCH_KEY, "resumed", "status"
    )
    resumed_invoices = import_outcomes.select(
        *BATCH_KEY, lit(True).alias("resumed"), "status", "result_code"
    )
    status = col("status")
    is_resumed = col("resumed")
    return (
        new_invoices.unionByName(resumed_invoices, allowMissingColumns=True)
        .groupBy(*BATCH_KEY)
        .agg(
            count("*").alias("invoice_count"),
            count_if(~is_resumed & (status == Status.PUSHED)).alias("pushed_count"),
            count_if(is_resumed).alias("resumed_count"),
            count_if(status == Status.IMPORTED).alias("imported_count"),
            count_if(status.isin(*Status.FAILURES)).alias("failed_count"),
            count_if(is_resumed & (status == Status.PUSHED)).alias("deferred_count"),
            F.max("result_code").alias("result_code"),
        )
    )


def summarize_batches(counts: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the counts per batch. A new batch has no `result_code` unless nothing was pushed."""
    nothing_pushed = col("pushed_count") + col("resumed_count") == 0
    result_code = when(nothing_pushed, ResultCode.NO_HEADER).otherwise(
        col("result_code")
    )
    batch_ids = batches.select(
        *BATCH_KEY, "batch_no", *alias_columns(company_id="company"), "session_key"
    )
    return (
        join_null_safe(batch_ids, counts, BATCH_KEY)
        .withColumn("result_code", result_code)
        .drop(*BATCH_KEY)
    )


def summarize_run(counts: DataFrame) -> DataFrame:
    """Summarize a run in one row. Invoices without a company count as unbatched, not as failed."""
    is_batched = isnotnull("company")
    metrics = {
        "queued_count": col("invoice_count"),
        "batch_count": is_batched.cast("int"),
        **{name: when(is_batched, col(name)) for name in _OUTCOME_COUNTS},
        "unbatched_count": when(~is_batched, col("invoice_count")),
    }
    return counts.agg(
        *(zeroifnull(F.sum(value)).alias(name) for name, value in metrics.items())
    )
