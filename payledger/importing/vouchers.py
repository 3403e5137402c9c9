"""Map staged invoices to the ledger's import schema: one header per invoice, one detail per line."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    format_string,
    greatest,
    lit,
    replace,
    when,
)

from payledger.functions import alias_columns
from payledger.functions.lists import size_or_zero, select_struct_fields
from payledger.functions.money import extended_amount, zero_if_null
from payledger.functions.text import truncate_text, or_empty
from payledger.importing.queue import posting_day
from payledger.operators.joins import optional_lookup, prefilter_by_keys
from payledger.operators.ordering import max_key_subquery, with_running_totals
from payledger.terms import LINE_FIGURES, PO_MATCHED, Status, staged_lines

# Numeric types, column widths (in code points) and fixed codes of the ledger's import tables.
MONEY_TYPE = "decimal(15,2)"
QUANTITY_TYPE = "decimal(16,8)"
COLUMN_WIDTHS = {
    "tran_no": 15,
    "vendor_id": 12,
    "currency": 3,
    "tran_comment": 50,
    "description": 40,
    "extended_comment": 255,
    "gl_account_number": 100,
    "item_id": 30,
    "po_number": 10,
    "target_company_id": 3,
    "unit_measure": 6,
}
VOUCHER_NO_FORMAT = "Q%09d"
UNPROCESSED = 0
UNMATCHED = 1

_HEADER_SOURCE_COLUMNS = (
    "staging_id",
    "invoice_number",
    "company_id",
    "vendor_id",
    "currency",
    "memo",
    "invoice_date",
    "export_date",
    "due_date",
    "created_at",
    "total_amount",
)
_DETAIL_SOURCE_COLUMNS = (
    "line_type",
    "line_number",
    "item_id",
    "unit_measure",
    "po_number",
    "po_line_number",
    "description",
    "gl_account_key",
    "gl_account_number",
)


@dataclass(frozen=True)
class VoucherCodes:
    """Installation-specific ledger codes."""

    tran_type_id: str = "IN"
    matched_status: int = 2
    home_currency: str = "USD"
    tax_schedule: str = "001"
    tax_class: str = "Nontaxable"


STANDARD_CODES = VoucherCodes()


class RejectionReason:
    """Reasons why no voucher was created for an invoice."""

    BLANK_COMPANY = "BLANK_COMPANY"
    EMPTY_NUMBER = "EMPTY_NUMBER"
    ALREADY_PUSHED = "ALREADY_PUSHED"
    OVERFLOW = "OVERFLOW"
    NO_LINES = "NO_LINES"


def tran_no() -> Column:
    """Return the vendor's invoice number, truncated to the ledger's column width."""
    return truncate_text("invoice_number", COLUMN_WIDTHS["tran_no"])


def voucher_no() -> Column:
    """Format the staging id as a voucher number."""
    return format_string(VOUCHER_NO_FORMAT, "staging_id")


def voucher_vendor_id() -> Column:
    """Return the vendor id, truncated to the ledger's column width."""
    return truncate_text("vendor_id", COLUMN_WIDTHS["vendor_id"])


def line_count() -> Column:
    """Count the staged lines, reading a single field to allow nested column pruning."""
    return size_or_zero("staged_lines.line_amount")


def rejection_reason() -> Column:
    """Return the first reason a staged invoice cannot become a voucher, or null if there is none."""
    line_overflows = exists(
        select_struct_fields("staged_lines", *LINE_FIGURES), _line_overflows
    )
    overflow = _to_money(col("total_amount")).isNull() | line_overflows
    return (
        when(col("invoice_number") == "", RejectionReason.EMPTY_NUMBER)
        .when(col("status") == Status.PUSHED, RejectionReason.ALREADY_PUSHED)
        .when(overflow, RejectionReason.OVERFLOW)
        .when(line_count() == 0, RejectionReason.NO_LINES)
    )


def rejection_message() -> Column:
    """Format an invoice's `reason` as a message, or return null if it has none."""
    return concat(lit("No voucher was written: "), "reason", lit("."))


def build_voucher_headers(
    staged: DataFrame, codes: VoucherCodes = STANDARD_CODES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Build one header per invoice. Out-of-range amounts become null and set `overflow`."""
    amount = _to_money(col("total_amount"))
    return staged.select(
        *keep,
        *_truncate_to_widths(
            staging_id="staging_id",
            tran_no="invoice_number",
            voucher_no=voucher_no(),
            tran_type_id=lit(codes.tran_type_id),
            vendor_id="vendor_id",
            currency=coalesce("currency", lit(codes.home_currency)),
            tran_comment=or_empty("memo"),
            tran_date="invoice_date",
            receipt_date="invoice_date",
            due_date="due_date",
            post_date=posting_day(),
            purchase_amount=amount,
            tran_amount=amount,
            home_amount=amount,
            process_status=lit(UNPROCESSED),
            overflow=amount.isNull(),
        ),
    )


def build_voucher_details(
    staged: DataFrame,
    accounts: DataFrame,
    codes: VoucherCodes = STANDARD_CODES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Build one detail per line, looking up missing account numbers by account key."""
    lines = staged_lines(
        staged.select(
            *keep, "staging_id", "invoice_number", "company_id", "staged_lines"
        ),
        *LINE_FIGURES,
        *_DETAIL_SOURCE_COLUMNS,
    )
    account_lookup = accounts.select(
        "gl_account_key", col("gl_account_number").alias("looked_up")
    )
    amount_columns = _detail_amount_columns(*map(col, LINE_FIGURES))
    is_matched = col("line_type") == PO_MATCHED
    return optional_lookup(
        lines, account_lookup, "gl_account_key", "staging_id"
    ).select(
        *keep,
        *_truncate_to_widths(
            staging_id="staging_id",
            line_index="line_index",
            tran_no="invoice_number",
            tran_type_id=lit(codes.tran_type_id),
            seq_no=coalesce("line_number", lit(1)),
            description=or_empty("description"),
            extended_comment=or_empty("description"),
            amount=amount_columns["amount"],
            quantity=amount_columns["quantity"],
            unit_cost=amount_columns["unit_cost"],
            gl_account_number=replace(
                coalesce("gl_account_number", "looked_up"), lit("-")
            ),
            item_id="item_id",
            match_status=when(is_matched, codes.matched_status).otherwise(UNMATCHED),
            po_number="po_number",
            po_line_number="po_line_number",
            target_company_id="company_id",
            unit_measure="unit_measure",
            process_status=lit(UNPROCESSED),
            tax_schedule=lit(codes.tax_schedule),
            tax_class=lit(codes.tax_class),
            overflow=amount_columns["overflow"],
        ),
    )


def assign_row_keys(
    pushed: DataFrame, headers: DataFrame | None, details: DataFrame | None
) -> DataFrame:
    """Assign sequential row keys to invoices, continuing from the highest stored voucher keys.

    `pushed` must have a `detail_count` column. Detail keys are offsets from their invoice's
    `first_detail_key`, which avoids sorting the details.
    """
    counts = {"headers_so_far": lit(1), "details_so_far": col("detail_count")}
    detail_offset = col("details_so_far") - col("detail_count")
    return with_running_totals(pushed, ["staging_id"], counts).select(
        *pushed.columns,
        (max_key_subquery(headers, "row_key") + col("headers_so_far")).alias("row_key"),
        (max_key_subquery(details, "row_key") + detail_offset + 1).alias(
            "first_detail_key"
        ),
    )


def join_row_keys(staged: DataFrame, keys: DataFrame) -> DataFrame:
    """Inner join staged invoices to `keys`, keeping only the invoice columns a voucher needs."""
    lines = select_struct_fields(
        "staged_lines", *LINE_FIGURES, *_DETAIL_SOURCE_COLUMNS
    ).alias("staged_lines")
    invoices = prefilter_by_keys(
        staged.select(*_HEADER_SOURCE_COLUMNS, lines), keys, ["staging_id"]
    )
    return invoices.join(keys, "staging_id")


def build_keyed_vouchers(
    invoices: DataFrame, accounts: DataFrame, codes: VoucherCodes = STANDARD_CODES
) -> tuple[DataFrame, DataFrame]:
    """Build the header and detail rows to write from the output of `join_row_keys`."""
    headers = build_voucher_headers(invoices, codes, keep=("row_key", "session_key"))
    details = build_voucher_details(
        invoices, accounts, codes, keep=("first_detail_key", "session_key")
    )
    detail_key = col("first_detail_key") + col("line_index")
    details = details.select(detail_key.alias("row_key"), "*")
    return headers.drop("overflow"), details.drop("first_detail_key", "overflow")


def _detail_amount_columns(
    line_amount: Column, quantity: Column, unit_cost: Column
) -> dict[str, Column]:
    """Derive a detail's amount, quantity, unit cost and overflow flag.

    The ledger requires a quantity and a non-negative unit cost on every line, so an amount-only
    line gets a quantity of 1 (-1 for a credit) and the absolute amount as its unit cost.
    """
    is_credit = line_amount < 0
    nonzero_quantity = when(quantity != 0, quantity)
    effective_unit_cost = when(is_credit & (unit_cost == 0), None).otherwise(unit_cost)
    computed_amount = extended_amount(
        zero_if_null(unit_cost), coalesce(nonzero_quantity, lit(1)), places=2
    )
    exact_values = {
        "amount": coalesce(line_amount, computed_amount),
        "quantity": coalesce(nonzero_quantity, when(is_credit, -1).otherwise(1)),
        "unit_cost": F.abs(coalesce(effective_unit_cost, line_amount)),
    }
    cast_values = {
        "amount": _to_money(exact_values["amount"]),
        "quantity": exact_values["quantity"].try_cast(QUANTITY_TYPE),
        "unit_cost": _to_money(exact_values["unit_cost"]),
    }
    overflow_flags = (
        cast_values[name].isNull() & exact_values[name].isNotNull()
        for name in exact_values
    )
    return cast_values | {"overflow": greatest(*overflow_flags)}


def _line_overflows(line: Column) -> Column:
    values = [line[name] for name in LINE_FIGURES]
    # Values below one million cannot overflow even when multiplied, so most lines skip the full check.
    is_large = greatest(*map(F.abs, values)) >= 1_000_000
    return is_large & _detail_amount_columns(*values)["overflow"]


def _to_money(amount: Column) -> Column:
    return F.round(amount, 2).try_cast(MONEY_TYPE)


def _truncate_to_widths(**columns: Column | str) -> list[Column]:
    """Build a select list with string columns truncated to the ledger's column widths."""
    truncated = {
        name: truncate_text(columns[name], COLUMN_WIDTHS[name])
        for name in columns.keys() & COLUMN_WIDTHS.keys()
    }
    return alias_columns(**(columns | truncated))
