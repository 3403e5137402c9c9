"""Operator-requested single-invoice imports that bypass the queue.

The ledger joins details to their header on invoice number alone. Before an invoice is assigned to a
session, a preflight check verifies that no other pending voucher has the same number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    rtrim,
    sequence,
    when,
)

from payledger.functions import alias_columns
from payledger.functions.text import clean
from payledger.importing import vouchers
from payledger.importing.feedback import ResultCode, collect_session_logs
from payledger.importing.outcomes import INVOICE_COLUMNS
from payledger.importing.requests import resolve_request_targets
from payledger.importing.sessions import (
    derive_results_from_counters,
    status_from_result_code,
)
from payledger.operators.joins import join_null_safe
from payledger.terms import HEADER_INDEX, Status

# Process status of voucher rows that the ledger has processed and rejected.
_REJECTED_STATUS = 1

_PREFLIGHT_MESSAGES = {
    ResultCode.AMBIGUOUS_NUMBER: "Another waiting voucher has the same number.",
    ResultCode.NO_HEADER: "The voucher has no vendor id.",
    ResultCode.NO_DETAILS: "The voucher has no details.",
}


def get_first_requests(requests: DataFrame, staged: DataFrame) -> DataFrame:
    """Return each requested `staging_id` with the `event_seq` of its earliest request."""
    requests_by_invoice = resolve_request_targets(requests, staged).groupBy(
        col("target").alias("staging_id")
    )
    return requests_by_invoice.agg(F.min("event_seq").alias("event_seq"))


def get_pending_vouchers(requests: DataFrame, staged: DataFrame) -> DataFrame:
    """Return one row per pending voucher: newly requested, previously pushed or rejected.

    `event_seq` identifies the invoice's first request, and is null if it was not requested.
    """
    first_requests = get_first_requests(requests, staged)
    invoices = staged.select(
        *INVOICE_COLUMNS,
        "status",
        "session_key",
        *alias_columns(
            line_count=vouchers.line_count(), reason=vouchers.rejection_reason()
        ),
    ).withColumns(
        {
            "company": clean("company_id"),
            "tran_no": rtrim(vouchers.tran_no()),
            "voucher_vendor": rtrim(vouchers.voucher_vendor_id()),
        }
    )
    is_pending = isnotnull("event_seq") | col("status").isin(
        Status.PUSHED, Status.IMPORT_FAILED
    )
    return invoices.join(first_requests, "staging_id", "left").filter(is_pending)


def run_preflight_checks(pending: DataFrame) -> DataFrame:
    """Return the requested vouchers with a preflight `code` and pending row counts per `tran_no`."""
    counts_by_tran_no = pending.groupBy("tran_no").agg(
        count("*").alias("header_count"), F.sum("line_count").alias("detail_count")
    )
    # Once the uniqueness check passes, the only header with this number is the invoice's own.
    code = (
        when(col("header_count") > 1, ResultCode.AMBIGUOUS_NUMBER)
        .when(isnull("voucher_vendor"), ResultCode.NO_HEADER)
        .when(col("detail_count") == 0, ResultCode.NO_DETAILS)
        .otherwise(ResultCode.PASSED)
    )
    return join_null_safe(
        pending.dropna(subset="event_seq"), counts_by_tran_no, ["tran_no"]
    ).withColumn("code", code)


def filter_passed_preflight(preflight_results: DataFrame) -> DataFrame:
    """Return the vouchers that passed the preflight checks."""
    return preflight_results.filter(col("code") == ResultCode.PASSED)


def assign_to_sessions(pending: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return all pending header and detail rows with the session assignments applied.

    An invoice that passed preflight has a unique number, so only its own rows are reassigned.
    """
    new_session_keys = assignments.select(
        "staging_id", col("session_key").alias("new_session_key")
    )
    is_assigned = isnotnull("new_session_key")
    is_still_rejected = ~is_assigned & (col("status") == Status.IMPORT_FAILED)
    return pending.join(new_session_keys, "staging_id", "left").select(
        "staging_id",
        explode(sequence(lit(HEADER_INDEX), col("line_count") - 1)).alias("line_index"),
        coalesce("new_session_key", "session_key").alias("session_key"),
        when(is_still_rejected, _REJECTED_STATUS)
        .otherwise(vouchers.UNPROCESSED)
        .alias("process_status"),
        is_assigned.alias("assigned"),
    )


def build_single_import_outcomes(
    preflight_results: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Build each requested invoice's outcome: PUSHED in its session, or failed with a `result_code`."""
    code = when(isnotnull("reason"), ResultCode.SINGLE_PUSH_FAILED)
    code = code.when(col("code") != ResultCode.PASSED, col("code"))
    message = coalesce(
        vouchers.rejection_message(),
        *(
            when(col("code") == failure_code, text)
            for failure_code, text in _PREFLIGHT_MESSAGES.items()
        ),
        pending_import_message(),
    )
    sessions = assignments.select("staging_id", "session_key")
    return (
        preflight_results.drop("session_key")
        .join(sessions, "staging_id", "left")
        .select(
            *INVOICE_COLUMNS,
            "session_key",
            *alias_columns(
                result_code=code, status=status_from_result_code(code), message=message
            ),
            *alias_columns(detail_count="line_count"),
        )
    )


def resolve_single_imports(pushed: DataFrame, responses: DataFrame) -> DataFrame:
    """Resolve pushed invoices from their session counters. Those without counters stay PUSHED.

    The counters describe only that invoice, so no voucher lookup is needed. Failed imports include
    the full session log in `log_entries`.
    """
    results = derive_results_from_counters(responses).join(
        collect_session_logs(responses), "session_key"
    )
    status = status_from_result_code(col("result_code"))
    success_message = format_string("Imported alone in session %s.", "session_key")
    return (
        pushed.select(*INVOICE_COLUMNS, "session_key")
        .join(results, "session_key", "left")
        .select(
            *INVOICE_COLUMNS,
            "session_key",
            "result_code",
            "failure_message",
            *alias_columns(
                status=status, message=coalesce("failure_message", success_message)
            ),
            when(status == Status.IMPORT_FAILED, col("log_entries")).alias(
                "log_entries"
            ),
        )
    )


def pending_import_message() -> Column:
    """Build the status message for a single-invoice import awaiting the ledger's response."""
    return format_string("Handed over alone in session %s.", "session_key")
