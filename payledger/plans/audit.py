"""Business events for the audit table: event name, subject, timestamp and JSON details."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, to_json, when

from payledger.functions import ColumnOrName, alias_columns
from payledger.functions.text import map_text_values
from payledger.functions.times import TimeLike, time_literal
from payledger.importing.feedback import ResultCode
from payledger.importing.outcomes import INVOICE_COLUMNS
from payledger.intake.verdicts import EXISTING_INVOICE_COLUMNS, DEDUP_COLUMNS, Verdict
from payledger.terms import Status

_INTAKE_EVENTS = {
    Verdict.STAGED: "INVOICE_STAGED",
    Verdict.DUPLICATE: "DUPLICATE_INVOICE_REJECTED",
    Verdict.INVALID: "INVOICE_VALIDATION_FAILED",
    Verdict.UNSTORABLE: "INVOICE_RECEIVE_FAILED",
    Verdict.REJECTED: "INVOICE_PAYLOAD_REJECTED",
}
_SINGLE_IMPORT_EVENTS = {
    Status.PUSHED: "INVOICE_PUSHED_ALONE",
    Status.IMPORTED: "IMPORT_SUCCEEDED",
    Status.IMPORT_FAILED: "IMPORT_FAILED",
}


def build_intake_events(classified: DataFrame) -> DataFrame:
    """Build one event per arrival, timestamped with its `received_at`."""
    verdict = col("verdict")
    event_name = map_text_values(verdict, _INTAKE_EVENTS)
    verdict_details = alias_columns(
        line_count=when(verdict == Verdict.STAGED, col("line_count")),
        errors=when(verdict == Verdict.INVALID, col("errors")),
        unstorable=when(verdict == Verdict.UNSTORABLE, col("unstorable")),
    )
    details = [
        *DEDUP_COLUMNS,
        "vendor_key",
        "staging_id",
        *EXISTING_INVOICE_COLUMNS,
        "reject_reason",
        *verdict_details,
    ]
    return _build_events(
        classified, event_name, "arrival_seq", col("received_at"), details
    )


def build_push_events(prepared: DataFrame, run_at: TimeLike) -> DataFrame:
    """Build one event per queued invoice that could not be pushed."""
    failed = prepared.filter(col("status") == Status.STAGING_FAILED)
    event_at = time_literal(run_at)
    details = [*INVOICE_COLUMNS, "session_key", "reason"]
    return _build_events(
        failed, "COMPANY_BATCH_PUSH_FAILED", "staging_id", event_at, details
    )


def build_settlement_events(settled: DataFrame, run_at: TimeLike) -> DataFrame:
    """Build one event per invoice that failed to import, plus one summary event per session."""
    event_at = time_literal(run_at)
    status = col("status")
    failures = _build_events(
        settled.filter(status == Status.IMPORT_FAILED),
        "COMPANY_BATCH_INVOICE_IMPORT_FAILED",
        "staging_id",
        event_at,
        [*INVOICE_COLUMNS, "session_key", col("message").alias("failure_message")],
    )
    sessions = settled.groupBy("session_key", "result_code", "attempt_count").agg(
        F.min("company").alias("company_id"),
        count("*").alias("invoice_count"),
        count_if(status == Status.IMPORTED).alias("imported_count"),
        count_if(status == Status.IMPORT_FAILED).alias("failed_count"),
        count_if(status == Status.PUSHED).alias("deferred_count"),
    )
    is_busy = col("result_code") == ResultCode.BUSY
    event_name = when(is_busy, "COMPANY_BATCH_DEFERRED").otherwise(
        "COMPANY_BATCH_COMPLETED"
    )
    return failures.unionByName(
        _build_events(sessions, event_name, "session_key", event_at, sessions.columns)
    )


def build_request_events(
    updated: DataFrame, event_name: str, run_at: TimeLike
) -> DataFrame:
    """Build one event per invoice updated by an operator request, with the full row as detail."""
    return _build_events(
        updated, event_name, "staging_id", time_literal(run_at), updated.columns
    )


def single_import_event_name() -> Column:
    """Map the `status` of a single-invoice import to its event name."""
    return map_text_values(col("status"), _SINGLE_IMPORT_EVENTS)


def build_single_import_events(results: DataFrame, run_at: TimeLike) -> DataFrame:
    """Build one event per single-invoice import result: pushed, imported or failed."""
    details = [*INVOICE_COLUMNS, "session_key", "result_code", "message"]
    return _build_events(
        results, single_import_event_name(), "staging_id", time_literal(run_at), details
    )


def _build_events(
    df: DataFrame,
    event_name: Column | str,
    subject_column: str,
    event_at: Column,
    details: list[ColumnOrName],
) -> DataFrame:
    detail = to_json(struct(*details))
    return df.select(
        *alias_columns(
            event=lit(event_name),
            subject_id=subject_column,
            event_at=event_at,
            detail=detail,
        )
    )
