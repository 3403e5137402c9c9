"""Master data: companies, vendors, customers and the chart of accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, rtrim, translate, trim

from payledger.functions import alias_columns
from payledger.functions.times import TimeLike
from payledger.operators.changes import filter_changed_since, get_latest_versions
from payledger.operators.ordering import with_row_number
from payledger.operators.paging import DEFAULT_PAGE_LIMITS, PageLimits, paginate
from payledger.sources.ledger import Source
from payledger.terms import ACTIVE_ACCOUNT, Party, filter_parties

ACCOUNT_PAGE_LIMITS = PageLimits(default=500, largest=1000)


def companies(source: Source) -> DataFrame:
    """Return all companies sorted by id."""
    df = filter_parties(source["party"], Party.COMPANY).select(
        "party_key", "party_id", "party_name"
    )
    return with_row_number(df, ["party_id", "party_key"]).select(
        "position",
        *alias_columns(company_id=trim("party_id"), company_name=trim("party_name")),
    )


def vendors(
    source: Source,
    since: TimeLike | None = None,
    page: int | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Return vendors sorted by name."""
    return _paginate_parties_by_name(
        source, Party.VENDOR, since, page, page_size
    ).select(
        "position",
        *alias_columns(
            vendor_key="party_key",
            vendor_id=trim("party_id"),
            vendor_name=trim("party_name"),
            company_id=trim("company_id"),
        ),
        "updated_at",
    )


def customers(
    source: Source,
    since: TimeLike | None = None,
    page: int | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Return customers sorted by name. Line breaks are removed from ids and become spaces in names."""
    return _paginate_parties_by_name(
        source, Party.CUSTOMER, since, page, page_size
    ).select(
        "position",
        *alias_columns(
            customer_key="party_key",
            customer_id=trim(translate("party_id", "\r\n", "")),
            customer_name=trim(translate("party_name", "\r\n", "  ")),
            company_id=trim("company_id"),
        ),
        "updated_at",
    )


def get_latest_account_versions(accounts: DataFrame) -> DataFrame:
    """Return the latest version for each company and account number, regardless of status."""
    business_key = [rtrim("company_id"), rtrim("gl_account_number")]
    return get_latest_versions(accounts, business_key, "updated_at", "gl_account_key")


def gl_accounts(
    source: Source,
    since: TimeLike | None = None,
    page: int | None = None,
    page_size: int | None = None,
    offset: int | None = None,
) -> DataFrame:
    """Return active accounts sorted by company and number, with `total_count` across all pages.

    The status and cursor filters apply only to the latest version, so closing an account excludes
    it rather than exposing an older version.
    """
    active = get_latest_account_versions(source["gl_account"]).filter(
        col("status") == ACTIVE_ACCOUNT
    )
    active = filter_changed_since(active, "updated_at", since)
    order_by = ["company_id", "gl_account_number", "gl_account_key"]
    page_spec = ACCOUNT_PAGE_LIMITS.page(page, page_size, offset)
    if page_spec is None:
        df = with_row_number(active, order_by, total="total_count")
    else:
        total_count = active.agg(count("*")).scalar()
        df = paginate(active, order_by, page_spec).withColumn(
            "total_count", total_count
        )
    return df.select(
        "position",
        "gl_account_key",
        *alias_columns(
            company_id=trim("company_id"),
            gl_account_number=trim("gl_account_number"),
            gl_account_description=trim("description"),
        ),
        "status",
        "updated_at",
        "total_count",
    )


def _paginate_parties_by_name(
    source: Source,
    party_type: str,
    since: TimeLike | None,
    page: int | None,
    page_size: int | None,
) -> DataFrame:
    df = filter_changed_since(
        filter_parties(source["party"], party_type), "updated_at", since
    )
    order_by = ["party_name", "party_id", "party_key"]
    return paginate(
        df.drop("party_type", "setup"),
        order_by,
        DEFAULT_PAGE_LIMITS.page(page, page_size),
    )
