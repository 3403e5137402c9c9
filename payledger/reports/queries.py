"""Entry points for running reports and audit controls on a directory of tables.

If `store_dir` is given, invoices and sessions reflect the updates that jobs wrote to that store.
"""

from pyspark.sql import DataFrame, SparkSession

from payledger.defaults import BACKLOG_FIRST_DAY, BACKLOG_LAST_DAY, REPORT_DAY, RUN_TIME
from payledger.functions.times import TimeLike
from payledger.plans.books import JobContext, read_tables
from payledger.reports import (
    balances,
    controls,
    purchasing,
    spend,
    staging,
    vendors,
    workflow,
)


def payables_ageing(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = REPORT_DAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Return open payables per company and vendor, bucketed by days overdue."""
    tables = read_tables(spark, data_dir, store_dir, "voucher", "party")
    return balances.age_payables(*tables, as_of)


def net_vendor_credits(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the amounts due after applying open credits to each vendor's oldest invoices."""
    return balances.apply_vendor_credits(
        *read_tables(spark, data_dir, store_dir, "voucher")
    )


def customer_running_balances(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = REPORT_DAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Return statement lines with a running balance, days overdue and the customer's total."""
    tables = read_tables(spark, data_dir, store_dir, "ar_invoice", "party")
    return balances.build_statement_lines(*tables, as_of)


def intercompany_balances(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return monthly intercompany balances for lines booked by one company and paid by another."""
    tables = read_tables(spark, data_dir, store_dir, "voucher", "voucher_line")
    return balances.net_intercompany_balances(*tables)


def spend_rollup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return PO and non-PO spend by company, month and vendor, with subtotals."""
    return spend.roll_up_spend(
        *read_tables(spark, data_dir, store_dir, "voucher", "voucher_line")
    )


def vendor_spend_concentration(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank vendors by spend and assign ABC classes by cumulative share of the total."""
    return spend.rank_vendors(*read_tables(spark, data_dir, store_dir, "voucher"))


def allocate_spend_to_accounts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Allocate voucher line amounts across their order's GL accounts, preserving totals."""
    tables = read_tables(spark, data_dir, store_dir, "voucher_line", "po_line")
    return spend.allocate_to_accounts(*tables)


def approx_invoice_amount_quantiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate invoice amount quantiles per company and month, for setting approval limits."""
    return spend.estimate_amount_quantiles(
        *read_tables(spark, data_dir, store_dir, "voucher")
    )


def approx_active_vendors_and_items(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct vendors and items on each company's vouchers."""
    tables = read_tables(spark, data_dir, store_dir, "voucher", "voucher_line")
    return spend.estimate_active_vendors_and_items(*tables)


def three_way_match(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Match each PO-backed voucher line against its order and receipt."""
    tables = read_tables(
        spark, data_dir, store_dir, "voucher_line", "po_line", "receipt_line"
    )
    return purchasing.run_three_way_match(*tables)


def unbilled_receipts(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = REPORT_DAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Report goods received but not billed, and whether a staged invoice references them."""
    table_names = ("receipt_line", "voucher_line", "staged_invoice")
    tables = read_tables(spark, data_dir, store_dir, *table_names)
    return purchasing.find_unbilled_receipts(*tables, as_of)


def order_commitments_and_accruals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return committed (not yet received) and accrued (not yet invoiced) amounts per account."""
    tables = read_tables(spark, data_dir, store_dir, "po_line", "gl_account")
    return purchasing.compute_commitments_and_accruals(*tables)


def item_price_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return every change in order price for the same vendor and item."""
    tables = read_tables(spark, data_dir, store_dir, "po_line", "purchase_order")
    return purchasing.find_price_changes(*tables)


def purchase_document_chains(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Group linked orders, receipts and vouchers so they can be audited together."""
    tables = read_tables(
        spark, data_dir, store_dir, "voucher_line", "receipt_line", "po_line"
    )
    return purchasing.build_document_chains(*tables)


def duplicate_payment_candidates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return pairs of posted invoices that may be duplicates."""
    return controls.find_duplicate_vouchers(
        *read_tables(spark, data_dir, store_dir, "voucher")
    )


def voucher_tie_out(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report vouchers with missing or out-of-balance lines, and lines with no voucher header."""
    return controls.find_tie_out_exceptions(
        *read_tables(spark, data_dir, store_dir, "voucher", "voucher_line")
    )


def monetary_unit_audit_sample(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return a deterministic sample of vouchers, weighted by amount."""
    return controls.sample_monetary_units(
        *read_tables(spark, data_dir, store_dir, "voucher")
    )


def voucher_number_collisions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report staged invoices that collide on the key used by the ledger's voucher check."""
    tables = read_tables(spark, data_dir, store_dir, "staged_invoice")
    return staging.find_number_collisions(*tables)


def reconcile_staging_to_ledger(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check whether each staged invoice was posted exactly once and for the correct amount."""
    tables = read_tables(
        spark, data_dir, store_dir, "staged_invoice", "voucher", "party"
    )
    return staging.reconcile_to_ledger(*tables)


def unstaged_postings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return posted vouchers with no matching staged invoice."""
    tables = read_tables(
        spark, data_dir, store_dir, "staged_invoice", "voucher", "party"
    )
    return staging.find_unstaged_postings(*tables)


def check_staged_references(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return staged vendor, account, order and receipt keys that the ledger would reject."""
    ledger_table_names = (
        "party",
        "gl_account",
        "po_line",
        "purchase_order",
        "receipt_line",
    )
    tables = read_tables(
        spark, data_dir, store_dir, "staged_invoice", *ledger_table_names
    )
    return staging.check_references(*tables)


def account_version_at_posting(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each staged line's account version and active flag as of its posting date."""
    tables = read_tables(spark, data_dir, store_dir, "staged_invoice", "gl_account")
    return staging.get_account_versions_at_posting(*tables)


def status_transitions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return counts and durations of invoice status transitions, flagging invalid ones."""
    return workflow.compute_transition_stats(
        *read_tables(spark, data_dir, store_dir, "invoice_event")
    )


def stranded_invoices(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = RUN_TIME,
    store_dir: str | None = None,
) -> DataFrame:
    """Return invoices stuck in a state that the import queue never retries."""
    context = JobContext.from_folders(spark, data_dir, store_dir)
    return workflow.find_stuck_invoices(
        context.marked(), context.source["invoice_event"], as_of
    )


def daily_status_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: TimeLike = BACKLOG_FIRST_DAY,
    last_day: TimeLike = BACKLOG_LAST_DAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Count the invoices in each status at the end of each day."""
    tables = read_tables(spark, data_dir, store_dir, "invoice_event")
    return workflow.count_backlog(*tables, first_day, last_day)


def rank_import_errors(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank, per company, the error patterns that cause the ledger to reject invoices."""
    return workflow.rank_errors(
        *read_tables(spark, data_dir, store_dir, "import_session")
    )


def vendor_duplicate_clusters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Cluster vendor records that are transitively linked by shared IDs or names."""
    return vendors.cluster_vendors(*read_tables(spark, data_dir, store_dir, "party"))


def similar_vendor_names(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return vendor pairs with near-duplicate names, such as those caused by typos."""
    return vendors.find_similar_names(*read_tables(spark, data_dir, store_dir, "party"))
