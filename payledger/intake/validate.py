"""Validate parsed invoices against business rules and staging table constraints.

For the business rules, a field is *absent* if it was omitted or sent as JSON null, and *missing* if
it is absent or the empty string. Zero, whitespace and unparseable values are neither; the last two
are reported as unstorable instead.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    flatten,
    format_string,
    inline,
    isnotnull,
    length,
    lit,
    size,
    struct,
    transform,
    when,
)

from payledger.functions import alias_columns
from payledger.functions.lists import size_or_zero, array_of_non_nulls
from payledger.functions.money import (
    TOLERANCE,
    TOTAL_TYPE,
    exceeds_tolerance,
    sum_amount_array,
    zero_if_null,
)
from payledger.functions.text import camel_case, clean
from payledger.intake.normalize import (
    INVOICE_TYPES,
    LINE_TYPES,
    invoice_type,
    iso_day,
    line_type,
)
from payledger.intake.payloads import HEADER
from payledger.operators.flatten import explode_with_index
from payledger.terms import HEADER_INDEX, PO_MATCHED

# Maximum lengths of the staging table's string columns, in code points.
HEADER_WIDTHS = {
    "invoice_number": 50,
    "vendor_id": 50,
    "company_id": 20,
    "source_url": 500,
    "currency": 10,
}
LINE_WIDTHS = {
    "item_id": 100,
    "unit_measure": 20,
    "po_number": 50,
    "department": 50,
    "cost_center": 50,
    "gl_account_number": 50,
    "gl_account_description": 255,
}

_REQUIRED_LINE_FIELDS = ("line_amount", "gl_account_key")
_REQUIRED_MATCHED_LINE_FIELDS = (
    "quantity",
    "unit_cost",
    "rcvr_line_key",
    "po_line_key",
)

# Fields that must be parsed to evaluate `validation_errors`.
RULE_FIELDS = (
    *HEADER.names,
    "line_type",
    *_REQUIRED_LINE_FIELDS,
    *_REQUIRED_MATCHED_LINE_FIELDS,
)


def reconcile_totals(invoices: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Compare each invoice's total with the sum of its lines, skipping invoices with null `lines`."""
    line_total, total_amount = _totals()
    totals = struct(
        *alias_columns(
            line_count=size("lines"), line_total=line_total, total_amount=total_amount
        )
    )
    totals_df = invoices.select(
        "arrival_seq", inline(array_of_non_nulls(when(isnotnull("lines"), totals)))
    )
    difference = (col("line_total") - col("total_amount")).cast(TOTAL_TYPE)
    return totals_df.withColumns(
        {"gap": difference, "mismatch": exceeds_tolerance(difference, tolerance)}
    )


def explode_errors(validated: DataFrame) -> DataFrame:
    """Explode `errors` into one row per error, with a 1-based `error_no`."""
    errors = explode_with_index(validated, "errors", "place", "error")
    return errors.select("arrival_seq", (col("place") + 1).alias("error_no"), "error.*")


def explode_unstorable_values(invoices: DataFrame) -> DataFrame:
    """Return one row per value that violates a staging table constraint."""
    return invoices.select("arrival_seq", inline(unstorable_values()))


def validation_errors(tolerance: Decimal = TOLERANCE) -> Column:
    """Build an array of (code, line_index, message) errors, ordered header, lines, then total."""
    invoice_type_col = invoice_type()
    header_errors = array_of_non_nulls(
        _error_when(
            ~invoice_type_col.isin(*INVOICE_TYPES),
            "INVOICE_TYPE",
            "The invoice type is not known.",
        ),
        _error_when(
            _is_absent_or_empty("invoice_number"),
            "INVOICE_NUMBER",
            "The invoice has no number.",
        ),
        _error_when(
            _is_absent("vendor_key") & _is_absent_or_empty("vendor_id"),
            "VENDOR",
            "No vendor is named.",
        ),
        _error_when(
            _is_absent_or_empty("invoice_date"),
            "INVOICE_DATE",
            "The invoice has no date.",
        ),
        _error_when(
            ~_is_absent_or_empty("export_date") & iso_day("export_date").isNull(),
            "EXPORT_DATE",
            "The export date is not a day written YYYY-MM-DD.",
        ),
        _error_when(
            _is_absent_or_empty("due_date"), "DUE_DATE", "The invoice has no due date."
        ),
        _error_when(
            _is_absent("total_amount"), "TOTAL_AMOUNT", "The invoice has no total."
        ),
        _error_when(
            size_or_zero("lines") == 0, "LINES", "The invoice has no list of lines."
        ),
    )
    line_errors = transform(
        "lines", lambda line, index: _line_errors(line, index, invoice_type_col)
    )
    line_total, total_amount = _totals()
    mismatch_error = _error_when(
        exceeds_tolerance(line_total - total_amount, tolerance),
        "TOTAL_MISMATCH",
        format_string(
            "The lines add up to %s, but the total is %s.", line_total, total_amount
        ),
    )
    return concat(
        header_errors,
        coalesce(flatten(line_errors), array()),
        array_of_non_nulls(mismatch_error),
    )


def unstorable_values() -> Column:
    """Build an array of (line_index, field, reason) constraint violations, using JSON field names."""
    header_index = lit(HEADER_INDEX)
    format_violations = [
        _violation_when(
            (col(name) != "") & normalize(name).isNull(), header_index, name, reason
        )
        for name, normalize, reason in (
            ("invoice_number", clean, "BLANK"),
            ("invoice_date", iso_day, "BAD_DATE"),
            ("due_date", iso_day, "BAD_DATE"),
        )
    ]
    header_violations = _field_violations(
        struct(*HEADER_WIDTHS, "unreadable"), header_index, HEADER_WIDTHS
    )
    line_violations = transform(
        "lines", lambda line, index: _field_violations(line, index, LINE_WIDTHS)
    )
    return concat(
        array_of_non_nulls(*format_violations),
        header_violations,
        coalesce(flatten(line_violations), array()),
    )


def _totals() -> tuple[Column, Column]:
    # An unparseable amount makes its total null, so it is not also reported as a mismatch.
    lines_parsed = ~array_contains(flatten("lines.unreadable"), "lineAmount")
    total_parsed = ~array_contains("unreadable", "totalAmount")
    return (
        when(lines_parsed, sum_amount_array(col("lines.line_amount"))),
        when(total_parsed, zero_if_null("total_amount")),
    )


def _line_errors(line: Column, index: Column, invoice_type_col: Column) -> Column:
    line_type_col = line_type(line)
    is_po_matched = (line_type_col == PO_MATCHED) & (invoice_type_col == PO_MATCHED)

    def required_field_error(name: str, is_required: Column) -> Column:
        message = f"The line has no {camel_case(name)}."
        return _error_when(
            _is_absent(name, line) & is_required, name.upper(), message, index
        )

    return array_of_non_nulls(
        _error_when(
            ~line_type_col.isin(*LINE_TYPES),
            "LINE_TYPE",
            "The line type is not known.",
            index,
        ),
        *(required_field_error(name, lit(True)) for name in _REQUIRED_LINE_FIELDS),
        *(
            required_field_error(name, is_po_matched)
            for name in _REQUIRED_MATCHED_LINE_FIELDS
        ),
    )


def _is_absent(name: str, line: Column | None = None) -> Column:
    fields = struct(name, "unreadable") if line is None else line
    return fields[name].isNull() & ~array_contains(
        fields["unreadable"], camel_case(name)
    )


def _is_absent_or_empty(name: str) -> Column:
    return _is_absent(name) | col(name).eqNullSafe("")


def _error_when(
    condition: Column, code: str, message: Column | str, index: Column | None = None
) -> Column:
    fields = alias_columns(
        code=lit(code), line_index=lit(index).cast("int"), message=lit(message)
    )
    return when(condition, struct(*fields))


def _field_violations(fields: Column, index: Column, widths: dict[str, int]) -> Column:
    def exceeds_width(text: Column, width: int) -> Column:
        # Cleaning never lengthens a string, so it can be skipped when the raw value already fits.
        return (length(text) > width) & (length(clean(text)) > width)

    length_violations = (
        _violation_when(exceeds_width(fields[name], width), index, name, "TOO_LONG")
        for name, width in widths.items()
    )
    parse_violations = transform(
        fields["unreadable"],
        lambda name: struct(
            *alias_columns(line_index=index, field=name, reason=lit("UNREADABLE"))
        ),
    )
    return concat(parse_violations, array_of_non_nulls(*length_violations))


def _violation_when(condition: Column, index: Column, name: str, reason: str) -> Column:
    fields = alias_columns(
        line_index=index, field=lit(camel_case(name)), reason=lit(reason)
    )
    return when(condition, struct(*fields))
