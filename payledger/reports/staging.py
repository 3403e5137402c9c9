"""Pre-import validation and post-import reconciliation of staged invoices against the ledger."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    rtrim,
    struct,
    trim,
    when,
)

from payledger.functions import alias_columns
from payledger.functions.lists import array_of_non_nulls
from payledger.functions.money import TOLERANCE, exceeds_tolerance, zero_if_null
from payledger.functions.text import clean, null_if_empty
from payledger.functions.times import day_of
from payledger.importing.queue import posting_day
from payledger.importing.vouchers import tran_no
from payledger.operators.joins import join_null_safe, optional_lookup
from payledger.operators.ordering import with_previous_value
from payledger.terms import (
    ACTIVE_ACCOUNT,
    HEADER_INDEX,
    Status,
    staged_lines,
    get_vendor_names,
)

_INVOICE_MATCH_KEYS = ["bill_company", "bill_vendor", "bill_number"]


def find_number_collisions(staged: DataFrame) -> DataFrame:
    """Return (company, truncated invoice number) keys shared by multiple invoices.

    Posting one of these invoices could falsely confirm the import of the others.
    """
    normalized = staged.withColumns(
        {"company_id": clean("company_id"), "tran_no": null_if_empty(rtrim(tran_no()))}
    )
    key_stats = (
        normalized.dropna(subset=["company_id", "tran_no"])
        .groupBy("company_id", "tran_no")
        .agg(
            count("*").alias("invoice_count"),
            count_distinct(rtrim("invoice_number")).alias("number_count"),
            count_distinct(rtrim("vendor_id")).alias("vendor_count"),
            F.min("staging_id").alias("first_staging_id"),
            F.max("staging_id").alias("last_staging_id"),
        )
    )
    cause = (
        when(F.col("number_count") > 1, "TRUNCATION")
        .when(F.col("vendor_count") > 1, "OTHER_VENDOR")
        .otherwise("REPEAT")
    )
    return key_stats.filter(F.col("invoice_count") > 1).withColumn("cause", cause)


def reconcile_to_ledger(
    staged: DataFrame,
    vouchers: DataFrame,
    parties: DataFrame,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Check whether each staged invoice was posted exactly once and for the correct amount.

    Unlike the import's own check, this includes the vendor in the join key. Each voucher with no
    matching staged invoice is reported as a separate NOT_STAGED row.
    """
    postings = (
        _posted_with_match_keys(vouchers, parties)
        .dropna(subset=_INVOICE_MATCH_KEYS)
        .groupBy(_INVOICE_MATCH_KEYS)
        .agg(
            count("*").alias("match_count"),
            F.max("voucher_key").alias("voucher_key"),
            max_by("tran_amount", "voucher_key").alias("tran_amount"),
        )
    )
    match_count = zero_if_null("match_count")
    amount_diff = F.col("tran_amount") - F.col("total_amount")
    imported_finding = (
        when(match_count == 0, "NOT_POSTED")
        .when(match_count > 1, "POSTED_TWICE")
        .when(
            amount_diff.isNull() | exceeds_tolerance(amount_diff, tolerance),
            "AMOUNT_DIFFERS",
        )
        .otherwise("AGREED")
    )
    finding = (
        when(F.col("status") == Status.IMPORTED, imported_finding)
        .when(match_count > 0, "POSTED_UNCONFIRMED")
        .otherwise("OUTSTANDING")
    )
    invoices = join_null_safe(
        _staged_with_match_keys(staged), postings, _INVOICE_MATCH_KEYS
    ).select(
        "staging_id",
        "status",
        match_count.alias("match_count"),
        "voucher_key",
        *alias_columns(amount_gap=amount_diff, finding=finding),
    )
    unstaged = find_unstaged_postings(staged, vouchers, parties).select(
        "voucher_key", *alias_columns(match_count=lit(0), finding=lit("NOT_STAGED"))
    )
    return invoices.unionByName(unstaged, allowMissingColumns=True)


def find_unstaged_postings(
    staged: DataFrame, vouchers: DataFrame, parties: DataFrame
) -> DataFrame:
    """Return vouchers that match no staged invoice and therefore bypassed intake validation."""
    staged_keys = (
        _staged_with_match_keys(staged).select(_INVOICE_MATCH_KEYS).dropna().distinct()
    )
    unmatched = join_null_safe(
        _posted_with_match_keys(vouchers, parties),
        staged_keys,
        _INVOICE_MATCH_KEYS,
        "left_anti",
    )
    return unmatched.drop(*_INVOICE_MATCH_KEYS)


def check_references(
    staged: DataFrame,
    parties: DataFrame,
    accounts: DataFrame,
    order_lines: DataFrame,
    orders: DataFrame,
    receipt_lines: DataFrame,
) -> DataFrame:
    """Return one row per vendor, account, order or receipt key that the ledger would reject."""
    unknown_vendor_invoices = staged.dropna(subset="vendor_key").join(
        get_vendor_names(parties), "vendor_key", "left_anti"
    )
    header_violations = unknown_vendor_invoices.select(
        "staging_id",
        lit(HEADER_INDEX).alias("line_index"),
        *alias_columns(problem=lit("UNKNOWN_VENDOR"), bad_key="vendor_key"),
    )
    lookup_tables = {
        "gl_account_key": accounts.select(
            "gl_account_key", F.col("status").eqNullSafe(ACTIVE_ACCOUNT).alias("active")
        ),
        "po_line_key": order_lines.join(orders, "po_key", "left").select(
            "po_line_key",
            *alias_columns(has_order=lit(True), order_vendor="vendor_key"),
        ),
        "rcvr_line_key": receipt_lines.select(
            "rcvr_line_key",
            *alias_columns(has_receipt=lit(True), received_for="po_line_key"),
        ),
    }
    lines = staged_lines(
        staged.select("staging_id", "vendor_key", "staged_lines"), *lookup_tables
    )
    for join_key, table in lookup_tables.items():
        lines = optional_lookup(lines, table, join_key, "staging_id")

    def flag_violation(code: str, key_col: str, condition: Column) -> Column:
        return when(
            isnotnull(key_col) & condition,
            struct(*alias_columns(problem=lit(code), bad_key=key_col)),
        )

    vendor_mismatch = F.col("order_vendor") != F.col("vendor_key")
    order_line_mismatch = F.col("received_for") != F.col("po_line_key")
    line_violations = array_of_non_nulls(
        flag_violation("UNKNOWN_ACCOUNT", "gl_account_key", isnull("active")),
        flag_violation("INACTIVE_ACCOUNT", "gl_account_key", ~F.col("active")),
        flag_violation("UNKNOWN_ORDER_LINE", "po_line_key", isnull("has_order")),
        flag_violation("OTHER_VENDORS_ORDER", "po_line_key", vendor_mismatch),
        flag_violation("UNKNOWN_RECEIPT_LINE", "rcvr_line_key", isnull("has_receipt")),
        flag_violation("RECEIPT_OF_OTHER_LINE", "rcvr_line_key", order_line_mismatch),
    )
    return header_violations.unionByName(
        lines.select("staging_id", "line_index", inline(line_violations))
    )


def get_account_versions_at_posting(
    staged: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the account version in effect on each staged line's posting date.

    The as-of lookup runs once per account key and date rather than once per line.
    """
    natural_keys = ["company", "number"]
    lookup_keys = ["gl_account_key", "post_date"]
    versions = accounts.withColumns(
        {"company": rtrim("company_id"), "number": rtrim("gl_account_number")}
    ).dropna(subset=natural_keys)
    invoices = staged.select(
        "staging_id", posting_day().alias("post_date"), "staged_lines"
    )
    lines = staged_lines(invoices, "gl_account_key")
    lookup_rows = lines.select(lookup_keys).distinct().join(versions, "gl_account_key")
    version_history = versions.dropna(subset="updated_at").select(
        *natural_keys,
        day_of("updated_at").alias("post_date"),
        struct("updated_at", "gl_account_key", "status").alias("version"),
    )
    timeline = version_history.unionByName(
        lookup_rows.select(*natural_keys, *lookup_keys), allowMissingColumns=True
    )
    sort_cols = ["post_date", asc_nulls_last("version"), "gl_account_key"]
    effective_versions = with_previous_value(
        timeline, sort_cols, F.col("version"), "in_force", by=natural_keys
    )
    effective_versions = effective_versions.filter(isnull("version")).select(
        *lookup_keys, "in_force"
    )
    return join_null_safe(lines, effective_versions, lookup_keys).select(
        "staging_id",
        "line_index",
        "post_date",
        *alias_columns(
            version_key="in_force.gl_account_key", version_status="in_force.status"
        ),
        F.col("in_force.status").eqNullSafe(ACTIVE_ACCOUNT).alias("active"),
    )


def _match_key_columns(invoice_number: Column) -> list[Column]:
    key_cols = (F.col("company_id"), F.col("vendor_id"), invoice_number)
    return [
        null_if_empty(trim(col)).alias(name)
        for col, name in zip(key_cols, _INVOICE_MATCH_KEYS)
    ]


def _staged_with_match_keys(staged: DataFrame) -> DataFrame:
    return staged.select(
        "staging_id", "status", "total_amount", *_match_key_columns(tran_no())
    )


def _posted_with_match_keys(vouchers: DataFrame, parties: DataFrame) -> DataFrame:
    return vouchers.join(get_vendor_names(parties), "vendor_key", "left").select(
        "voucher_key",
        "company_id",
        "vendor_key",
        "tran_no",
        "tran_date",
        "tran_amount",
        *_match_key_columns(F.col("tran_no")),
    )
