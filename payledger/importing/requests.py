"""Resolve operator requests to requeue or push individual invoices.

Outcomes are equivalent to processing requests sequentially in `event_seq` order. Only the first
request for an invoice can change it, so taking the minimum `event_seq` per invoice avoids a loop.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    nullif,
    rtrim,
    when,
)

from payledger.functions import alias_columns
from payledger.functions.text import clean, null_if_empty
from payledger.importing.vouchers import (
    RejectionReason,
    line_count,
    rejection_reason,
    tran_no,
    voucher_no,
)
from payledger.operators.joins import join_null_safe, optional_lookup
from payledger.terms import Status


class Outcome:
    """Request resolution and outcome codes."""

    BY_ID = "BY_ID"
    BY_NUMBER = "BY_NUMBER"
    NO_IDENTIFIER = "NO_IDENTIFIER"
    INVALID_ID = "INVALID_ID"
    NOT_FOUND = "NOT_FOUND"
    REQUEUED = "REQUEUED"
    PUSHED = "PUSHED"


def get_distinct_requests(events: DataFrame, *kinds: str) -> DataFrame:
    """Return requests of the given kinds, deduplicating redelivered events."""
    request_events = events.filter(col("kind").isin(*kinds))
    return request_events.select(
        "event_seq", "kind", "staging_id", "invoice_number"
    ).distinct()


def resolve_request_targets(
    requests: DataFrame, staged_invoices: DataFrame
) -> DataFrame:
    """Return each request's lookup method (`way`) and target staging ID (`target`).

    A nonzero ID takes precedence, even if it does not exist. Otherwise, the invoice number is looked
    up across all companies and vendors, and the most recently staged match is used.
    """
    requested_id = nullif("staging_id", lit(0))
    lookup_method = (
        when(requested_id.isNotNull(), Outcome.BY_ID)
        .when(null_if_empty("invoice_number").isNotNull(), Outcome.BY_NUMBER)
        .otherwise(Outcome.NO_IDENTIFIER)
    )
    latest_ids = (
        staged_invoices.dropna(subset="invoice_number")
        .groupBy(rtrim("invoice_number").alias("number"))
        .agg(F.max("staging_id").alias("latest_id"))
    )
    joined_requests = join_null_safe(
        requests.withColumn("number", clean("invoice_number")), latest_ids, ["number"]
    )
    target_id = coalesce(requested_id, "latest_id")
    return joined_requests.select(
        "event_seq", "kind", *alias_columns(way=lookup_method, target=target_id)
    )


def resolve_requests(requests: DataFrame, staged_invoices: DataFrame) -> DataFrame:
    """Return each request's `resolution` and target invoice columns, which are null if unmatched."""
    resolved_requests = _lookup_target_invoices(
        resolve_request_targets(requests, staged_invoices), staged_invoices
    )
    return resolved_requests.select(
        "event_seq", "kind", "resolution", *staged_invoices.columns
    )


def resolve_push_outcomes(requests: DataFrame, staged_invoices: DataFrame) -> DataFrame:
    """Return each push request's outcome: PUSHED with voucher fields, or the first rejection reason."""
    invoices = staged_invoices.select(
        "staging_id",
        *alias_columns(reason=rejection_reason(), tran_no=tran_no()),
        *alias_columns(voucher_no=voucher_no(), detail_count=line_count()),
    )
    outcome = (
        when(isnull("staging_id"), col("resolution"))
        .when(isnotnull("reason"), col("reason"))
        .when(~col("is_first"), RejectionReason.ALREADY_PUSHED)
        .otherwise(Outcome.PUSHED)
    )
    voucher_cols = ("tran_no", "voucher_no", "detail_count")
    return _lookup_target_invoices(
        _flag_first_request(
            resolve_request_targets(requests, staged_invoices), "target"
        ),
        invoices,
    ).select(
        "event_seq",
        "staging_id",
        outcome.alias("outcome"),
        *(
            when(outcome == Outcome.PUSHED, col(name)).alias(name)
            for name in voucher_cols
        ),
    )


def resolve_requeue_outcomes(
    requests: DataFrame, staged_invoices: DataFrame
) -> DataFrame:
    """Return each requeue request's outcome and `previous_status`. Any status can be requeued."""
    invoice_cols = ("invoice_number", "vendor_id", "company_id")
    is_valid_id = col("staging_id") > 0
    is_matched = isnotnull("status")
    invoices = staged_invoices.filter(is_valid_id).select(
        "staging_id", "status", *invoice_cols
    )
    flagged_requests = _flag_first_request(
        requests.select("event_seq", "staging_id"), "staging_id"
    )
    outcome = (
        when(is_matched, Outcome.REQUEUED)
        .when(is_valid_id, Outcome.NOT_FOUND)
        .otherwise(Outcome.INVALID_ID)
    )
    previous_status = when(col("is_first"), col("status")).when(
        is_matched, Status.READY
    )
    return optional_lookup(
        flagged_requests, invoices, "staging_id", "event_seq"
    ).select(
        "event_seq",
        "staging_id",
        *alias_columns(outcome=outcome, previous_status=previous_status),
        *invoice_cols,
    )


def _lookup_target_invoices(targets: DataFrame, invoices: DataFrame) -> DataFrame:
    keyed_invoices = invoices.withColumn("target", col("staging_id"))
    is_unmatched = isnull("staging_id") & (col("way") != Outcome.NO_IDENTIFIER)
    return optional_lookup(targets, keyed_invoices, "target", "event_seq").withColumn(
        "resolution", when(is_unmatched, Outcome.NOT_FOUND).otherwise(col("way"))
    )


def _flag_first_request(requests: DataFrame, invoice_key: str) -> DataFrame:
    first_requests = requests.groupBy(invoice_key).agg(
        F.min("event_seq").alias("first_seq")
    )
    joined_requests = join_null_safe(requests, first_requests, [invoice_key])
    return joined_requests.withColumn(
        "is_first", col("event_seq") == col("first_seq")
    ).drop("first_seq")
