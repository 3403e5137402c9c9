"""Build failed-invoice notices for accounting. Delivery is handled by a separate mailer."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    greatest,
    isnotnull,
    lit,
    transform,
    when,
)

from payledger.functions import ColumnOrName
from payledger.functions.lists import size_or_zero
from payledger.functions.text import null_if_empty, or_empty
from payledger.importing import feedback
from payledger.importing.feedback import MAX_ATTEMPTS, ResultCode
from payledger.terms import Status

# A failure is identified by its invoice and timestamp. Each failure produces one notice.
NOTICE_KEY = ("staging_id", "processed_at")

# Label-to-column mappings for the notice summary and its log entries.
_SUMMARY_LABELS = {
    "Staging ID": "staging_id",
    "Invoice Number / TranNo": "invoice_number",
    "Company": "company_id",
    "Vendor ID": "vendor_id",
    "SessionKey": "session_key",
    "ResultCode": "result_code",
    "Attempts": "attempt_count",
    "ResultMessage": "message",
}
_ENTRY_LABELS = {
    "EntryNo": "entry_no",
    "Status": "status",
    "EntityID": "entity_id",
    "ColumnID": "column_id",
    "ColumnValue": "column_value",
    "Comment": "log_comment",
}


def build_notices(failures: DataFrame, push_failed: Column) -> DataFrame:
    """Build a subject and body per failure from its key, summary columns and `log_entries`.

    When `push_failed` is true, the error was on our side and the message is repeated as an exception.
    """
    formatted_entries = transform(
        "log_entries",
        lambda entry: _format_labelled_values(
            {label: entry[name] for label, name in _ENTRY_LABELS.items()}
        ),
    )
    log_text = when(
        size_or_zero("log_entries") > 0, array_join(formatted_entries, "\n\n")
    )
    body = concat_ws(
        "\n",
        _format_labelled_values(
            _SUMMARY_LABELS | {"Attempts": greatest("attempt_count", lit(1))}
        ),
        lit("Migration Log:"),
        log_text.otherwise("No log rows were found."),
        when(push_failed, array(lit("Exception:"), null_if_empty("message"))),
    )
    invoice_ref = coalesce(
        null_if_empty("invoice_number"), col("staging_id").cast("string")
    )
    subject = concat(lit("Import failed for invoice "), invoice_ref)
    return failures.select(*NOTICE_KEY, subject.alias("subject"), body.alias("body"))


def build_notices_from_staging(
    staged_invoices: DataFrame, sessions: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Build a notice for each staged invoice with a failure status and a session key.

    An invoice whose push failed never reached the ledger, so attempts and log entries are omitted.
    """
    failed_invoices = staged_invoices.filter(
        col("status").isin(*Status.FAILURES) & isnotnull("session_key")
    )
    invoices_with_feedback = feedback.with_log_entries(failed_invoices, sessions).join(
        feedback.resolve_attempts(sessions, max_attempts), "session_key", "left"
    )
    push_failed = col("status") == Status.STAGING_FAILED
    result_code = when(push_failed, ResultCode.BATCH_PUSH_FAILED).otherwise(
        col("result_code")
    )
    failures = invoices_with_feedback.withColumns(
        {
            "result_code": result_code,
            "attempt_count": when(~push_failed, col("attempt_count")),
            "log_entries": when(~push_failed, col("log_entries")),
            "message": when(push_failed, col("message")).otherwise(
                feedback.failure_message()
            ),
        }
    )
    return build_notices(failures, push_failed)


def _format_labelled_values(columns_by_label: Mapping[str, ColumnOrName]) -> Column:
    template = "\n".join(f"{label}: %s" for label in columns_by_label)
    return format_string(template, *map(or_empty, columns_by_label.values()))
