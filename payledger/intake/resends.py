"""Detect resent invoices with changed content, which may be corrections rather than duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from payledger.functions import alias_columns
from payledger.functions.lists import select_struct_fields, array_of_non_nulls
from payledger.importing.vouchers import STANDARD_CODES
from payledger.intake.verdicts import (
    DEDUP_COLUMNS,
    Verdict,
    validate_arrivals,
    assign_verdicts,
)
from payledger.operators.joins import prefilter_by_keys
from payledger.session import materialize

_COMPARED_COLUMNS = ("invoice_date", "due_date", "currency", "total_amount", "lines")
_VERDICT_INPUT_COLUMNS = (
    "arrival_seq",
    "received_at",
    "reject_reason",
    "errors",
    "unstorable",
    "line_count",
)


def find_conflicts(arrivals: DataFrame, staged: DataFrame) -> DataFrame:
    """Find arrivals rejected as duplicates whose content differs from the original invoice.

    The original may be in `staged` or be an earlier arrival in the same batch. Each row includes
    the `differences` and the `amount_gap` (new total minus original total).
    """
    validated = materialize(
        validate_arrivals(arrivals).select(
            *_VERDICT_INPUT_COLUMNS, *DEDUP_COLUMNS, _comparable_content()
        )
    )
    contents = validated.select("arrival_seq", "content")
    verdicts = materialize(
        assign_verdicts(validated, staged).join(contents, "arrival_seq")
    )
    duplicates = verdicts.filter(col("verdict") == Verdict.DUPLICATE)
    duplicates = duplicates.select(
        "arrival_seq", *alias_columns(staging_id="existing_staging_id", sent="content")
    )
    originals = prefilter_by_keys(
        staged.select("staging_id", _comparable_content()), duplicates, ["staging_id"]
    )
    originals = originals.union(verdicts.select("staging_id", "content"))
    incoming = col("sent")
    existing = col("content")
    differences = array_of_non_nulls(
        *(
            when(~incoming[name].eqNullSafe(existing[name]), name)
            for name in _COMPARED_COLUMNS
        )
    )
    compared = duplicates.join(originals, "staging_id").select(
        "arrival_seq",
        *alias_columns(existing_staging_id="staging_id", differences=differences),
        *alias_columns(amount_gap=incoming["total_amount"] - existing["total_amount"]),
    )
    return compared.filter(size("differences") > 0)


def _comparable_content() -> Column:
    """Build the struct of compared fields, sorting the lines so that their order is ignored."""
    lines = select_struct_fields(
        "staged_lines", "line_amount", "gl_account_key", "po_line_key"
    )
    normalized_columns = alias_columns(
        currency=coalesce("currency", lit(STANDARD_CODES.home_currency)),
        lines=sort_array(coalesce(lines, array())),
    )
    return struct(
        "invoice_date", "due_date", "total_amount", *normalized_columns
    ).alias("content")
