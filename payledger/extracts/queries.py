"""Built-in extract queries over a directory of tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from payledger.defaults import FEED_CURSOR
from payledger.extracts import invoices, masters, pages, purchasing
from payledger.functions.times import TimeLike
from payledger.session import run_concurrently
from payledger.sources.ledger import FolderSource

# (page, size) pairs; all but the second are out of range and get normalized.
PAGE_REQUESTS = ((0, 0), (3, 25), (2, 9999), (7, -5))


def extract_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ledger's companies, sorted by id."""
    return masters.companies(FolderSource(spark, data_dir))


def extract_vendors(
    spark: SparkSession,
    data_dir: str,
    since: TimeLike | None = FEED_CURSOR,
    page: int | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Extract vendors changed since the cursor, sorted by name."""
    return masters.vendors(FolderSource(spark, data_dir), since, page, page_size)


def extract_customers(
    spark: SparkSession,
    data_dir: str,
    since: TimeLike | None = None,
    page: int | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Extract customers sorted by name, with line breaks removed from ids and names."""
    return masters.customers(FolderSource(spark, data_dir), since, page, page_size)


def extract_gl_accounts(
    spark: SparkSession,
    data_dir: str,
    since: TimeLike | None = None,
    page: int | None = None,
    page_size: int | None = None,
    offset: int | None = None,
) -> DataFrame:
    """Extract accounts whose latest version is active."""
    return masters.gl_accounts(
        FolderSource(spark, data_dir), since, page, page_size, offset
    )


def current_account_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of every account, including closed accounts that the feed omits."""
    return masters.get_latest_account_versions(
        FolderSource(spark, data_dir)["gl_account"]
    )


def extract_open_invoices(
    spark: SparkSession,
    data_dir: str,
    since: TimeLike | None = FEED_CURSOR,
    page: int | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Extract unpaid vouchers changed since the cursor, with their vendor."""
    return invoices.open_invoices(FolderSource(spark, data_dir), since, page, page_size)


def extract_invoice_lines(
    spark: SparkSession,
    data_dir: str,
    since: TimeLike | None = None,
    page: int | None = None,
    page_size: int | None = None,
    voucher_key: int | str | None = None,
    invoice_number: str | None = None,
) -> DataFrame:
    """Extract flat lines of unpaid vouchers with order quantities and account details."""
    source = FolderSource(spark, data_dir)
    lines = invoices.invoice_lines(
        source, since, page, page_size, voucher_key, invoice_number
    )
    return lines.drop("updated_at")


def extract_invoices_with_lines(
    spark: SparkSession,
    data_dir: str,
    since: TimeLike | None = None,
    page: int | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Extract unpaid vouchers with nested lines, each joined to its order, receipt and account."""
    return invoices.invoices_with_lines(
        FolderSource(spark, data_dir), since, page, page_size
    )


def extract_purchase_orders(
    spark: SparkSession,
    data_dir: str,
    since: TimeLike | None = None,
    page: int | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Extract purchase orders with their vendor and nested lines."""
    return purchasing.purchase_orders(
        FolderSource(spark, data_dir), since, page, page_size
    )


def extract_purchase_order_lines(
    spark: SparkSession, data_dir: str, since: TimeLike | None = None
) -> DataFrame:
    """Extract flat order lines joined to their headers, suitable for orders of any size."""
    return purchasing.order_documents(FolderSource(spark, data_dir), since).flat()


def extract_receipts(
    spark: SparkSession,
    data_dir: str,
    since: TimeLike | None = FEED_CURSOR,
    page: int | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Extract lines for goods received since the cursor, with vendor and order details."""
    return purchasing.receipts(FolderSource(spark, data_dir), since, page, page_size)


def extract_statements(
    spark: SparkSession,
    data_dir: str,
    since: TimeLike | None = None,
    page: int | None = None,
    page_size: int | None = None,
    customer_id: str | None = None,
) -> DataFrame:
    """Extract unpaid receivables with their customer, in statement order."""
    return invoices.statements(
        FolderSource(spark, data_dir), since, page, page_size, customer_id
    )


def page_open_invoices(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[tuple[int, int]] = PAGE_REQUESTS,
) -> DataFrame:
    """Return the requested pages of unpaid vouchers, normalizing out-of-range pages and sizes."""
    feed = invoices.open_invoice_feed(FolderSource(spark, data_dir))
    balances = feed.select("voucher_key", "balance", "updated_at")
    return invoices.open_invoice_pages(balances, requests)


def serve_extract_pages(
    spark: SparkSession,
    data_dir: str,
    extract: str | None = None,
    since: TimeLike | None = FEED_CURSOR,
    page: int = 2,
    page_size: int = 25,
) -> DataFrame:
    """Return one JSON page for the given extract, or for all ten, each in its own envelope."""
    source = FolderSource(spark, data_dir)

    def build_page(name: str) -> DataFrame:
        return pages.build_page_document(source, name, since, page, page_size)

    names = pages.FEEDS if extract is None else [extract]
    return reduce(DataFrame.union, run_concurrently(spark, build_page, names))
