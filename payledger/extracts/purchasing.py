"""Purchase order and goods receipt extracts.

Distributions allocate an order line across accounts. The extracts repeat each line, with its full
amount, once per distribution, so summing the amounts would double count.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, posexplode_outer, trim

from payledger.functions import alias_columns
from payledger.functions.money import implied_quantity
from payledger.functions.times import TimeLike
from payledger.operators.changes import filter_changed_since
from payledger.operators.joins import belonging_to, optional_lookup, prefilter_by_keys
from payledger.operators.nesting import NestedDocuments
from payledger.operators.paging import DEFAULT_PAGE_LIMITS, paginate, limit_to_page_end
from payledger.sources.ledger import Source
from payledger.sources.schemas import QUANTITY_COLUMNS
from payledger.terms import get_vendor_names

DISTRIBUTION_COLUMNS = (
    *QUANTITY_COLUMNS,
    "gl_account_key",
    "gl_account_number",
    "gl_account_description",
)


def purchase_orders(
    source: Source,
    since: TimeLike | None = None,
    page: int | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Return orders of known vendors, newest first, with all their `lines` nested.

    Pagination is by order. Orders have no update timestamp, so the cursor uses the order date.
    """
    return order_documents(source, since, page, page_size).nested()


def order_documents(
    source: Source,
    since: TimeLike | None = None,
    page: int | None = None,
    page_size: int | None = None,
) -> NestedDocuments:
    """Return the headers and lines of `purchase_orders` before nesting."""
    orders = filter_changed_since(source["purchase_order"], "tran_date", since)
    headers = join_vendors(orders, source["party"]).select(
        "po_key",
        *alias_columns(vend_key="vendor_key", po_number="tran_id", po_date="tran_date"),
        "company_id",
        "vendor_id",
        "vendor_name",
    )
    order_by = [desc("po_date"), "po_number", "po_key"]
    headers = paginate(headers, order_by, DEFAULT_PAGE_LIMITS.page(page, page_size))
    lines = belonging_to(source["po_line"], headers, "po_key")
    accounts = get_referenced_accounts(lines, source["gl_account"])
    lines = join_accounts(explode_distributions(lines), accounts, "po_line_key")
    fields = [
        "po_line_key",
        "po_line_number",
        "item_key",
        trim("description").alias("line_description"),
        "unit_cost",
        "line_amount",
        *DISTRIBUTION_COLUMNS,
        implied_quantity("line_amount", "unit_cost").alias(
            "calculated_quantity_ordered"
        ),
    ]
    line_order_by = ["po_line_number", "po_line_key", "dist_index"]
    return NestedDocuments(headers, lines, "po_key", fields, line_order_by)


def receipts(
    source: Source,
    since: TimeLike | None = None,
    page: int | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Return receipt lines of known vendors, newest first, joined to their order lines.

    The cursor uses the receipt date.
    """
    page_spec = DEFAULT_PAGE_LIMITS.page(page, page_size)
    order_by = [desc("tran_date"), "tran_id", "seq_no", "rcvr_line_key"]
    lines = filter_changed_since(source["receipt_line"], "tran_date", since)
    lines = limit_to_page_end(join_vendors(lines, source["party"]), order_by, page_spec)
    order_lines = source["po_line"].drop("unit_cost", "line_amount")
    order_lines = prefilter_by_keys(order_lines, lines, ["po_line_key"])
    orders = prefilter_by_keys(source["purchase_order"], order_lines, ["po_key"])
    lines = optional_lookup(lines, order_lines, "po_line_key", "rcvr_line_key")
    df = explode_distributions(join_order_numbers(lines, orders, "rcvr_line_key"))
    return paginate(df, [*order_by, "dist_index"], page_spec).select(
        "position",
        "receipt_key",
        *alias_columns(
            receipt_number=trim("tran_id"),
            receipt_date="tran_date",
            company_id=trim("company_id"),
            vendor_id=trim("vendor_id"),
            vendor_name=trim("vendor_name"),
            receipt_line_key="rcvr_line_key",
            receipt_line_number="seq_no",
        ),
        "po_line_key",
        "unit_cost",
        "tax_amount",
        "po_number",
        "po_line_number",
        "item_key",
        trim("description").alias("line_description"),
        *QUANTITY_COLUMNS,
        "gl_account_key",
    )


def join_vendors(df: DataFrame, parties: DataFrame) -> DataFrame:
    """Add the untrimmed vendor id and name, dropping rows with no matching vendor."""
    return df.join(
        prefilter_by_keys(get_vendor_names(parties), df, ["vendor_key"]), "vendor_key"
    )


def get_referenced_accounts(order_lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Prefilter accounts to those referenced by the order lines' distributions."""
    account_keys = order_lines.select(
        explode("dists.gl_account_key").alias("gl_account_key")
    )
    return prefilter_by_keys(accounts, account_keys, ["gl_account_key"])


def explode_distributions(lines: DataFrame) -> DataFrame:
    """Explode `dists`, adding `dist_index`. A line with no distributions keeps one null-padded row."""
    exploded = lines.select("*", posexplode_outer("dists").alias("dist_index", "dist"))
    return exploded.select("*", "dist.*").drop("dists", "dist")


def join_accounts(df: DataFrame, accounts: DataFrame, row_id: str) -> DataFrame:
    """Add the number and description of the exact account version that each row references."""
    account_lookup = accounts.select(
        "gl_account_key",
        trim("gl_account_number").alias("gl_account_number"),
        trim("description").alias("gl_account_description"),
    )
    return optional_lookup(df, account_lookup, "gl_account_key", row_id)


def join_order_numbers(df: DataFrame, orders: DataFrame, row_id: str) -> DataFrame:
    """Add `po_number`. Both `po_number` and `po_key` are null for rows with no matching order."""
    order_lookup = orders.select(
        "po_key", *alias_columns(known_key="po_key", po_number=trim("tran_id"))
    )
    joined = optional_lookup(df, order_lookup, "po_key", row_id)
    return joined.drop("po_key").withColumnRenamed("known_key", "po_key")
