"""Unpaid invoice extracts: payables (headers, flat lines or nested documents) and receivables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    ceil,
    col,
    desc,
    inline,
    lit,
    rtrim,
    struct,
    trim,
    when,
)

from payledger.extracts.purchasing import (
    DISTRIBUTION_COLUMNS,
    get_referenced_accounts,
    explode_distributions,
    join_accounts,
    join_order_numbers,
    join_vendors,
)
from payledger.functions import ColumnOrName, alias_columns
from payledger.functions.money import implied_quantity
from payledger.functions.times import TimeLike
from payledger.operators.changes import filter_changed_since
from payledger.operators.joins import belonging_to, optional_lookup, prefilter_by_keys
from payledger.operators.nesting import NestedDocuments
from payledger.operators.paging import (
    DEFAULT_PAGE_LIMITS,
    Page,
    paginate,
    limit_to_page_end,
)
from payledger.sources.ledger import Source
from payledger.terms import get_customer_names, filter_unpaid

# The ledger's voucher status codes.
_CLOSED, _OPEN = 1, 2


def open_invoice_feed(source: Source, since: TimeLike | None = None) -> DataFrame:
    """Return unpaid vouchers of known vendors, unsorted, using the published column names."""
    return _build_headers(_unpaid_vouchers(source, since), source["party"])


def open_invoices(
    source: Source,
    since: TimeLike | None = None,
    page: int | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Return unpaid vouchers with their vendor and a status label, most recently updated first."""
    page_spec = DEFAULT_PAGE_LIMITS.page(page, page_size)
    return paginate(
        open_invoice_feed(source, since), _latest_first_ordering(), page_spec
    )


def open_invoice_pages(
    feed: DataFrame, requests: Sequence[tuple[int, int]]
) -> DataFrame:
    """Serve several (page, size) requests in one pass over the feed, with a 1-based `request_no`."""
    pages = [DEFAULT_PAGE_LIMITS.page(number, size) for number, size in requests]
    request_structs = [
        struct(
            *alias_columns(
                request_no=lit(i), page=lit(page.number), page_size=lit(page.size)
            )
        )
        for i, page in enumerate(pages, start=1)
    ]
    covering_page = Page(offset=0, size=max(page.end for page in pages))
    df = paginate(feed, _latest_first_ordering(), covering_page)
    is_on_page = ceil(col("position") / col("page_size")) == col("page")
    return df.select(inline(array(*request_structs)), "*").filter(is_on_page)


def invoice_lines(
    source: Source,
    since: TimeLike | None = None,
    page: int | None = None,
    page_size: int | None = None,
    voucher_key: int | str | None = None,
    invoice_number: str | None = None,
) -> DataFrame:
    """Return unpaid voucher lines joined to their headers, one row per order line distribution.

    `updated_at` comes from the voucher and is the cursor column.
    """
    vouchers = _unpaid_vouchers(source, since)
    if voucher_key is not None:
        vouchers = vouchers.filter(
            col("voucher_key") == _parse_voucher_key(voucher_key)
        )
    if invoice_number:
        vouchers = vouchers.filter(rtrim("tran_id") == str(invoice_number).rstrip(" "))
    header_columns = [
        "voucher_key",
        "invoice_number",
        "invoice_date",
        "due_date",
        "company_id",
        "vend_key",
        "vendor_id",
        "vendor_name",
    ]
    headers = _build_headers(vouchers, source["party"]).select(
        *header_columns, "updated_at"
    )
    lines = belonging_to(source["voucher_line"], vouchers, "voucher_key")
    page_spec = DEFAULT_PAGE_LIMITS.page(page, page_size)
    order_by = [*_latest_first_ordering(), "seq_no", "voucher_line_key"]
    lines = limit_to_page_end(lines.join(headers, "voucher_key"), order_by, page_spec)
    df = _with_distributions(lines, _get_referenced_order_lines(lines, source), source)
    return paginate(df, [*order_by, "dist_index"], page_spec).select(
        "position", *header_columns, *_line_fields(), "updated_at"
    )


def invoices_with_lines(
    source: Source,
    since: TimeLike | None = None,
    page: int | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Return `open_invoices` with all `lines` nested and joined to order, receipt and account.

    Pagination is by invoice, and only the lines of the selected invoices are joined. Use the flat
    `invoice_lines` extract for invoices too large to fit in one row.
    """
    return invoice_documents(source, since, page, page_size).nested()


def invoice_documents(
    source: Source,
    since: TimeLike | None = None,
    page: int | None = None,
    page_size: int | None = None,
) -> NestedDocuments:
    """Return the headers and lines of `invoices_with_lines` before nesting."""
    headers = open_invoices(source, since, page, page_size)
    receipt_lines = source["receipt_line"].select(
        "rcvr_line_key",
        "receipt_key",
        *alias_columns(receipt_number=trim("tran_id"), receipt_date="tran_date"),
    )
    lines = belonging_to(source["voucher_line"], headers, "voucher_key")
    receipt_lines = prefilter_by_keys(receipt_lines, lines, ["rcvr_line_key"])
    order_lines = _get_referenced_order_lines(lines, source)
    orders = prefilter_by_keys(source["purchase_order"], order_lines, ["po_key"])
    lines = optional_lookup(lines, receipt_lines, "rcvr_line_key", "voucher_line_key")
    lines = _with_distributions(lines, order_lines, source)
    lines = join_order_numbers(lines, orders, "voucher_line_key")
    fields = _line_fields(
        "po_key", "po_number", "receipt_key", "receipt_number", "receipt_date"
    )
    order_by = ["seq_no", "voucher_line_key", "dist_index"]
    return NestedDocuments(headers, lines, "voucher_key", fields, order_by)


def statements(
    source: Source,
    since: TimeLike | None = None,
    page: int | None = None,
    page_size: int | None = None,
    customer_id: str | None = None,
) -> DataFrame:
    """Return unpaid receivables sorted by customer id, then newest first, with strings untrimmed."""
    customers = get_customer_names(source["party"])
    if customer_id is not None:
        customers = customers.filter(
            rtrim("customer_id") == str(customer_id).rstrip(" ")
        )
    invoices = filter_changed_since(
        filter_unpaid(source["ar_invoice"]), "updated_at", since
    )
    df = invoices.join(customers, "customer_key").select(
        *customers.columns,
        "invoice_key",
        *alias_columns(invoice_number="tran_id", invoice_date="tran_date"),
        "due_date",
        col("tran_amount").alias("invoice_amount"),
        "balance",
        col("status").alias("status_code"),
        "updated_at",
    )
    order_by = ["customer_id", desc("invoice_date"), "invoice_key"]
    return paginate(df, order_by, DEFAULT_PAGE_LIMITS.page(page, page_size))


def _unpaid_vouchers(source: Source, since: TimeLike | None) -> DataFrame:
    return filter_changed_since(filter_unpaid(source["voucher"]), "updated_at", since)


def _build_headers(vouchers: DataFrame, parties: DataFrame) -> DataFrame:
    status = col("status")
    label = (
        when(status == _OPEN, "Open")
        .when(status == _CLOSED, "Closed")
        .otherwise("Unknown")
    )
    return join_vendors(vouchers, parties).select(
        *alias_columns(
            voucher_key="voucher_key",
            company_id=trim("company_id"),
            invoice_number=trim("tran_id"),
            invoice_date="tran_date",
            post_date="post_date",
            invoice_receipt_date="receipt_date",
            due_date="due_date",
            invoice_amount="tran_amount",
            purchase_amount="purchase_amount",
            balance="balance",
            status_code=status,
            status=label,
            invoice_description=trim("tran_comment"),
            created_at="created_at",
            updated_at="updated_at",
            vend_key="vendor_key",
            vendor_id=trim("vendor_id"),
            vendor_name=trim("vendor_name"),
        )
    )


def _get_referenced_order_lines(lines: DataFrame, source: Source) -> DataFrame:
    order_lines = source["po_line"].select("po_line_key", "po_key", "dists")
    return prefilter_by_keys(order_lines, lines, ["po_line_key"])


def _with_distributions(
    lines: DataFrame, order_lines: DataFrame, source: Source
) -> DataFrame:
    df = explode_distributions(
        optional_lookup(lines, order_lines, "po_line_key", "voucher_line_key")
    )
    return join_accounts(
        df,
        get_referenced_accounts(order_lines, source["gl_account"]),
        "voucher_line_key",
    )


def _latest_first_ordering() -> list[Column]:
    return [desc("updated_at"), asc("voucher_key")]


def _line_fields(*extra_columns: str) -> list[ColumnOrName]:
    return [
        "voucher_line_key",
        col("seq_no").alias("line_number"),
        "po_line_key",
        "rcvr_line_key",
        "item_key",
        *alias_columns(
            description=trim("description"), extended_comment=trim("extended_comment")
        ),
        "unit_cost",
        "unit_cost_exact",
        "unit_meas_key",
        "line_amount",
        "s_tax_class_key",
        "match_status",
        "return_type",
        trim("target_company_id").alias("target_company_id"),
        *extra_columns,
        *DISTRIBUTION_COLUMNS,
        implied_quantity("line_amount", "unit_cost").alias(
            "calculated_invoice_quantity"
        ),
    ]


def _parse_voucher_key(value: int | str) -> int:
    try:
        return int(str(value))
    except ValueError:
        raise ValueError(f"voucher key {value!r} is not an integer") from None
