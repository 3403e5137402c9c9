"""Normalize parsed invoices for staging: clean strings, canonicalize type codes and parse dates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, coalesce, col, concat, lit, when

from payledger.functions import ColumnOrName, as_column, alias_columns
from payledger.functions.text import (
    clean,
    truncate_text,
    null_if_empty,
    or_empty,
    normalize_type_code,
)
from payledger.functions.times import day_of
from payledger.intake.payloads import HEADER
from payledger.operators.flatten import explode_with_index
from payledger.sources.schemas import INVOICE_LINE, TEXT
from payledger.terms import ADDITIONAL_CHARGE, PO_MATCHED, TWO_WAY

# Canonical types mapped to the aliases that senders use.
INVOICE_TYPES = {
    TWO_WAY: ("2_WAY", "NON_PO"),
    PO_MATCHED: ("THREE_WAY", "3_WAY"),
}
LINE_TYPES = {
    PO_MATCHED: ("PO", "RECEIPT_MATCHED", "RECEIVER_MATCHED"),
    ADDITIONAL_CHARGE: ("NON_PO", "FREIGHT", "PACKAGING", "MISC", "MISC_CHARGE"),
}

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(T|\z)"


def normalize_headers(invoices: DataFrame) -> DataFrame:
    """Return one normalized header per parsed invoice."""
    return invoices.select("arrival_seq", *alias_columns(**clean_header()))


def normalize_lines(invoices: DataFrame) -> DataFrame:
    """Explode parsed invoices into one normalized row per line, indexed by `line_index`."""
    lines = explode_with_index(invoices, "lines", "line_index", "line")
    return lines.select(
        "arrival_seq", "line_index", *alias_columns(**clean_line(col("line")))
    )


def clean_header() -> dict[str, Column]:
    """Build the header's staging columns. A missing export date defaults to the date received."""
    has_export_date = null_if_empty("export_date").isNotNull() | array_contains(
        "unreadable", "exportDate"
    )
    columns = {
        field.name: clean(field.name) if field.dataType == TEXT else col(field.name)
        for field in HEADER
    }
    return columns | {
        "invoice_type": invoice_type(),
        "invoice_date": iso_day("invoice_date"),
        "export_date": when(has_export_date, iso_day("export_date")).otherwise(
            day_of("received_at")
        ),
        "due_date": iso_day("due_date"),
    }


def clean_line(line: Column) -> dict[str, Column]:
    """Build a line's staging columns. The description falls back to the memo, then to a default."""
    label = coalesce(null_if_empty(line["line_type"]), lit("Invoice line"))
    default_description = concat(
        label, lit(" for invoice "), or_empty("invoice_number")
    )
    columns = {
        field.name: (
            clean(line[field.name]) if field.dataType == TEXT else line[field.name]
        )
        for field in INVOICE_LINE
    }
    return columns | {
        "line_type": line_type(line),
        "description": coalesce(
            columns["description"], clean("memo"), clean(default_description)
        ),
    }


def invoice_type() -> Column:
    """Return the canonical invoice type, defaulting to PO_MATCHED. Unknown types pass through."""
    return coalesce(
        _canonicalize_type(col("invoice_type"), INVOICE_TYPES), lit(PO_MATCHED)
    )


def line_type(line: Column) -> Column:
    """Return the canonical line type. If missing, infer it from the PO and receipt line keys."""
    has_po_or_receipt = coalesce(line["po_line_key"], line["rcvr_line_key"]).isNotNull()
    inferred_type = when(has_po_or_receipt, PO_MATCHED).otherwise(ADDITIONAL_CHARGE)
    return coalesce(_canonicalize_type(line["line_type"], LINE_TYPES), inferred_type)


def iso_day(text: ColumnOrName) -> Column:
    """Parse a YYYY-MM-DD date, optionally followed by `T` and a time. Return null otherwise."""
    return when(
        as_column(text).rlike(_ISO_DATE_PATTERN),
        truncate_text(text, 10).try_cast("date"),
    )


def _canonicalize_type(
    text: Column, type_aliases: Mapping[str, Sequence[str]]
) -> Column:
    code = normalize_type_code(text)
    result = when(text.isin(*type_aliases), text)
    for name, aliases in type_aliases.items():
        result = result.when(code.isin(*aliases), name)
    return result.otherwise(code)
