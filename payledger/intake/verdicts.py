"""Assign each arrival a verdict, equivalent to sequential processing in `arrival_seq` order.

Order only affects deduplication: among arrivals sharing a dedup key that is not yet in staging, the
first valid one is staged and all later ones are duplicates. It is found with a minimum per key, so
even a heavily skewed key costs a partial aggregate rather than a huge window partition.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    struct,
    transform,
    upper,
    when,
)

from payledger.functions import alias_columns
from payledger.functions.lists import size_or_zero
from payledger.functions.text import clean
from payledger.functions.times import time_literal
from payledger.intake.normalize import clean_header, clean_line
from payledger.intake.payloads import HEADER, parse_invoices
from payledger.intake.validate import validation_errors, unstorable_values
from payledger.operators.joins import join_null_safe
from payledger.operators.ordering import max_key_subquery, with_running_totals
from payledger.terms import Status

DEDUP_COLUMNS = ("company_id", "vendor_id", "invoice_number")
EXISTING_INVOICE_COLUMNS = (
    "existing_staging_id",
    "existing_status",
    "existing_created_at",
)
_DEDUP_KEYS = tuple(f"identity_{name}" for name in DEDUP_COLUMNS)
_DEDUP_JOIN_KEYS = (*_DEDUP_KEYS, "alone")


class Verdict:
    """Intake outcomes for an arrival, in order of precedence."""

    REJECTED = "REJECTED"
    DUPLICATE = "DUPLICATE"
    INVALID = "INVALID"
    UNSTORABLE = "UNSTORABLE"
    STAGED = "STAGED"


def validate_arrivals(
    arrivals: DataFrame, json_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse and validate each payload, adding its cleaned header and lines, `errors` and `unstorable`."""
    lines = transform("lines", lambda line: struct(*alias_columns(**clean_line(line))))
    return parse_invoices(arrivals, json_names).select(
        *arrivals.columns,
        "reject_reason",
        *alias_columns(**clean_header()),
        *alias_columns(line_count=size_or_zero("lines"), staged_lines=lines),
        *alias_columns(errors=validation_errors(), unstorable=unstorable_values()),
    )


def assign_verdicts(
    validated: DataFrame, staged: DataFrame, max_ids: DataFrame | None = None
) -> DataFrame:
    """Assign verdicts to validated arrivals, deduplicating within the batch and against `staged`.

    If `max_ids` is provided, `staged` only needs the invoices matching the arrivals' dedup keys.

    Returns `arrival_seq` and `verdict`, plus the new `staging_id` and `first_line_id` for staged
    arrivals and the existing invoice for duplicates. Only keys and metadata are shuffled, never
    payloads or lines.
    """
    validation_verdict = (
        when(isnotnull("reject_reason"), Verdict.REJECTED)
        .when(size("errors") > 0, Verdict.INVALID)
        .when(size("unstorable") > 0, Verdict.UNSTORABLE)
        .otherwise(Verdict.STAGED)
    )
    # A dedup key with a null component never matches, so each such arrival gets its own group.
    has_null_key = greatest(*map(isnull, _DEDUP_KEYS))
    arrivals = validated.select(
        "arrival_seq",
        "received_at",
        "line_count",
        validation_verdict.alias("verdict"),
        *_aliased_dedup_keys(),
    ).withColumn("alone", when(has_null_key, col("arrival_seq")))
    resolved_keys = _assign_ids(
        _resolve_duplicates(arrivals, staged), max_ids or get_max_ids(staged)
    )

    newly_staged = struct(
        *alias_columns(existing_staging_id="new_id", existing_status=lit(Status.READY)),
        *alias_columns(existing_created_at="winner.received_at"),
    )
    is_after_winner = col("arrival_seq") > col("winner.arrival_seq")
    is_winner = col("arrival_seq") == col("winner.arrival_seq")
    duplicate_of = coalesce("existing", when(is_after_winner, newly_staged))
    return join_null_safe(arrivals, resolved_keys, _DEDUP_JOIN_KEYS).select(
        "arrival_seq",
        *alias_columns(
            verdict=when(duplicate_of.isNotNull(), Verdict.DUPLICATE).otherwise(
                col("verdict")
            ),
            staging_id=when(is_winner, col("new_id")),
            first_line_id=when(is_winner, col("first_line_id")),
        ),
        *(duplicate_of[name].alias(name) for name in EXISTING_INVOICE_COLUMNS),
    )


def get_max_ids(staged: DataFrame) -> DataFrame:
    """Return one row with the maximum `staging_id` and `line_id`, each null if none is in use."""
    # Externally staged invoices have no line IDs.
    line_id = array_max("line_ids") if "line_ids" in staged.columns else lit(None)
    return staged.agg(
        *alias_columns(
            staging_id=F.max("staging_id"), line_id=F.max(line_id.cast("bigint"))
        )
    )


def dedup_key_columns() -> list[Column]:
    """Return the normalized columns that form an invoice's deduplication key."""
    return [upper(clean(name)) for name in DEDUP_COLUMNS]


def build_verdict_rows(arrivals_with_verdicts: DataFrame) -> DataFrame:
    """Build one verdict row per arrival, including error codes for invalid arrivals."""
    error_codes = when(col("verdict") == Verdict.INVALID, col("errors.code")).otherwise(
        array()
    )
    return arrivals_with_verdicts.select(
        "arrival_seq",
        "verdict",
        "staging_id",
        *EXISTING_INVOICE_COLUMNS,
        error_codes.alias("error_codes"),
    )


def build_staging_rows(arrivals_with_verdicts: DataFrame) -> DataFrame:
    """Build new staging table rows, each with an invoice's header, lines and raw payload."""
    last_line_id = col("first_line_id") + col("line_count") - 1
    return arrivals_with_verdicts.filter(col("verdict") == Verdict.STAGED).select(
        "staging_id",
        *HEADER.names,
        *alias_columns(
            status=lit(Status.READY),
            message=lit(None).cast("string"),
            session_key=lit(None).cast("bigint"),
            voucher_key=lit(None).cast("bigint"),
            created_at="received_at",
            processed_at=time_literal(None),
            staged_lines="staged_lines",
            line_ids=sequence("first_line_id", last_line_id),
            arrival_seq="arrival_seq",
            raw_payload="payload",
        ),
    )


def build_quarantine_rows(arrivals_with_verdicts: DataFrame) -> DataFrame:
    """Build a quarantine row for each unstaged arrival, with its payload and all failure reasons."""
    errors = when(isnull("reject_reason"), col("errors")).otherwise(array())
    return arrivals_with_verdicts.filter(col("verdict") != Verdict.STAGED).select(
        "arrival_seq",
        "received_at",
        "verdict",
        "reject_reason",
        "existing_staging_id",
        errors.alias("errors"),
        "unstorable",
        "payload",
    )


def build_acknowledgements(staged: DataFrame) -> DataFrame:
    """Build the acknowledgement returned to the sender for each invoice staged by intake."""
    return staged.select(
        "staging_id",
        "arrival_seq",
        "invoice_number",
        "vendor_key",
        "vendor_id",
        "export_date",
        "status",
        "created_at",
        *alias_columns(line_count=size_or_zero("staged_lines.line_amount")),
        *alias_columns(
            first_line_id=array_min("line_ids"), last_line_id=array_max("line_ids")
        ),
    )


def _aliased_dedup_keys() -> list[Column]:
    return [column.alias(key) for column, key in zip(dedup_key_columns(), _DEDUP_KEYS)]


def _resolve_duplicates(arrivals: DataFrame, staged: DataFrame) -> DataFrame:
    """Find each key's `existing` invoice with the highest ID, or else its first valid arrival (`winner`)."""
    invoice = struct(
        *(
            col(name.removeprefix("existing_")).alias(name)
            for name in EXISTING_INVOICE_COLUMNS
        )
    )
    incoming_keys = arrivals.select(*_DEDUP_KEYS).dropna().distinct()
    staged_invoices = staged.select(*_aliased_dedup_keys(), invoice.alias("invoice"))
    valid_arrivals = arrivals.filter(col("verdict") == Verdict.STAGED).select(
        *_DEDUP_JOIN_KEYS,
        struct("arrival_seq", "received_at", "line_count").alias("arrival"),
    )
    existing = F.max("invoice")
    return (
        join_null_safe(staged_invoices, incoming_keys, _DEDUP_KEYS, "left_semi")
        .unionByName(valid_arrivals, allowMissingColumns=True)
        .groupBy(*_DEDUP_JOIN_KEYS)
        .agg(
            *alias_columns(
                existing=existing, winner=when(existing.isNull(), F.min("arrival"))
            )
        )
    )


def _assign_ids(resolved_keys: DataFrame, max_ids: DataFrame) -> DataFrame:
    counts = {
        "invoices_so_far": isnotnull("winner").cast("int"),
        "lines_so_far": col("winner.line_count"),
    }
    max_line_id = max_key_subquery(max_ids, "line_id")
    order_by = ["winner.arrival_seq", "existing.existing_staging_id"]
    return with_running_totals(resolved_keys, order_by, counts).withColumns(
        {
            "new_id": max_key_subquery(max_ids, "staging_id") + col("invoices_so_far"),
            "first_line_id": max_line_id
            + col("lines_so_far")
            - col("winner.line_count")
            + 1,
        }
    )
