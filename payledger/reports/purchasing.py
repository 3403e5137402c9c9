"""Purchasing reports that reconcile orders, receipts and invoices."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from payledger.functions import alias_columns
from payledger.functions.money import (
    TOLERANCE,
    exceeds_tolerance,
    extended_amount,
    sum_amount_array,
    zero_if_null,
    sum_amounts,
)
from payledger.functions.text import normalize_group_label
from payledger.functions.times import TimeLike, days_until
from payledger.operators.graph import connected_components
from payledger.operators.joins import join_null_safe, optional_lookup
from payledger.operators.ordering import with_previous_value


def run_three_way_match(
    lines: DataFrame,
    order_lines: DataFrame,
    receipt_lines: DataFrame,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Check each PO-backed voucher line for a matching receipt, price variance and overbilling."""
    billed_lines = lines.dropna(subset="po_line_key")
    billed_totals = billed_lines.groupBy("po_line_key").agg(
        sum_amounts("line_amount").alias("billed_total")
    )
    received_value = extended_amount(
        col("unit_cost"), sum_amount_array(col("dists.quantity_received"))
    )
    order_lookup = order_lines.select(
        "po_line_key",
        *alias_columns(
            has_order=lit(True), ordered_cost="unit_cost", received_value=received_value
        ),
    )
    receipt_lookup = receipt_lines.select(
        "rcvr_line_key",
        *alias_columns(has_receipt=lit(True), received_for="po_line_key"),
    )
    joined = join_null_safe(
        billed_lines,
        billed_totals.join(order_lookup, "po_line_key", "left"),
        ["po_line_key"],
    )
    price_variance = col("unit_cost") - col("ordered_cost")
    match_status = (
        when(isnull("has_order"), "NO_ORDER_LINE")
        .when(isnull("has_receipt"), "NO_RECEIPT")
        .when(~col("received_for").eqNullSafe(col("po_line_key")), "WRONG_RECEIPT")
        .when(price_variance.isNull(), "NO_PRICE")
        .when(exceeds_tolerance(price_variance, tolerance), "PRICE")
        .when(
            col("billed_total") - col("received_value") > lit(tolerance), "OVER_BILLED"
        )
        .otherwise("MATCHED")
    )
    return optional_lookup(
        joined, receipt_lookup, "rcvr_line_key", "voucher_line_key"
    ).select(
        "voucher_line_key",
        "po_line_key",
        price_variance.alias("price_gap"),
        "billed_total",
        "received_value",
        match_status.alias("verdict"),
    )


def find_unbilled_receipts(
    receipt_lines: DataFrame, lines: DataFrame, staged: DataFrame, as_of: TimeLike
) -> DataFrame:
    """Return unbilled receipt lines with a summary of the staged invoices that reference them."""
    staged_refs = staged.select(
        "staging_id",
        "status",
        explode(array_distinct("staged_lines.rcvr_line_key")).alias("rcvr_line_key"),
    )
    staged_summary = staged_refs.groupBy("rcvr_line_key").agg(
        count("*").alias("staged_count"),
        F.max("staging_id").alias("latest_staging_id"),
        max_by("status", "staging_id").alias("latest_status"),
    )
    billed_keys = lines.select("rcvr_line_key").distinct()
    return (
        receipt_lines.join(billed_keys, "rcvr_line_key", "left_anti")
        .join(staged_summary, "rcvr_line_key", "left")
        .select(
            "rcvr_line_key",
            "receipt_key",
            "vendor_key",
            "po_line_key",
            *alias_columns(
                age_days=days_until("tran_date", as_of),
                staged_count=zero_if_null("staged_count"),
            ),
            "latest_staging_id",
            "latest_status",
        )
    )


def compute_commitments_and_accruals(
    order_lines: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Sum commitments (ordered, not received) and accruals (received, not invoiced) per account."""
    uninvoiced_quantity = (
        zero_if_null("quantity_received")
        - zero_if_null("quantity_returned_for_credit")
        - zero_if_null("quantity_invoiced")
    )
    quantities = {
        "committed_amount": col("quantity_open_to_receive"),
        "accrued_amount": when(uninvoiced_quantity > 0, uninvoiced_quantity),
    }
    account_version_totals = (
        order_lines.select("unit_cost", inline("dists"))
        .groupBy("gl_account_key")
        .agg(
            count("*").alias("dist_count"),
            *(
                sum_amounts(extended_amount(col("unit_cost"), quantity)).alias(name)
                for name, quantity in quantities.items()
            ),
        )
    )
    return (
        account_version_totals.join(accounts, "gl_account_key", "left")
        .groupBy(
            *(
                normalize_group_label(name).alias(name)
                for name in ("company_id", "gl_account_number")
            )
        )
        .agg(*(F.sum(name).alias(name) for name in ("dist_count", *quantities)))
    )


def find_price_changes(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order lines priced differently from the previous line for the same vendor and item."""
    headers = orders.select(
        "po_key", "vendor_key", col("tran_date").alias("order_date")
    ).dropna()
    priced_lines = order_lines.filter(isnotnull("item_key") & (col("unit_cost") > 0))
    prices = priced_lines.join(headers, "po_key").select(
        "po_line_key", "vendor_key", "item_key", "order_date", "unit_cost"
    )
    lagged_prices = with_previous_value(
        prices,
        ["order_date", "po_line_key"],
        struct(*alias_columns(previous_date="order_date", previous_cost="unit_cost")),
        "previous",
        by=["vendor_key", "item_key"],
    )
    cost = col("unit_cost")
    previous_cost = col("previous.previous_cost")
    ratio = cost.cast("double") / previous_cost.cast("double")
    return lagged_prices.filter(cost != previous_cost).select(
        *prices.columns, "previous.*", ratio.alias("change_ratio")
    )


def build_document_chains(
    lines: DataFrame, receipt_lines: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Group linked orders, receipts and vouchers into chains identified by their first document."""

    def build_node(doc_type: str, key_col: str) -> Column:
        return when(
            isnotnull(key_col),
            struct(*alias_columns(doc_type=lit(doc_type), doc_key=key_col)),
        )

    order = build_node("ORDER", "po_key")
    receipt = build_node("RECEIPT", "receipt_key")
    voucher = build_node("VOUCHER", "voucher_key")
    order_edges = (
        receipt_lines.select("po_line_key", receipt.alias("a"))
        .unionByName(lines.select("po_line_key", voucher.alias("a")))
        .join(order_lines.select("po_line_key", order.alias("b")), "po_line_key")
    )
    receipt_edges = lines.select("rcvr_line_key", voucher.alias("a")).join(
        receipt_lines.select("rcvr_line_key", receipt.alias("b")), "rcvr_line_key"
    )
    chains = connected_components(
        order_edges.select("a", "b").union(receipt_edges.select("a", "b"))
    )
    return chains.select(
        "node.*",
        *alias_columns(
            chain_type="first.doc_type", chain_key="first.doc_key", chain_size="size"
        ),
    )
