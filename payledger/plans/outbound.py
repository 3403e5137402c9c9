"""Jobs that export ledger data downstream: JSON pages, an incremental copy and a snapshot."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, greatest, isnull, lit

from payledger.extracts.invoices import open_invoice_feed
from payledger.extracts.pages import FEEDS, FRAGMENT_WRITE_OPTIONS, get_pageable_rows
from payledger.functions import alias_columns
from payledger.functions.money import TOTAL_TYPE, sum_amounts
from payledger.functions.times import TimeLike, parse_time, time_literal
from payledger.plans.books import run_id
from payledger.session import run_concurrently
from payledger.sources.ledger import Source
from payledger.sources.schemas import get_key_column
from payledger.sources.store import Run, Store

MANIFEST = "manifest"
INVOICE_COPY = "open_invoice_copy"
SYNC_STATE = "open_invoice_cursor"

# Maps each snapshot table to the column summed for its control total, if any.
CONTROL_AMOUNT_COLUMNS = {
    "party": None,
    "gl_account": None,
    "voucher": "tran_amount",
    "voucher_line": "line_amount",
    "purchase_order": None,
    "po_line": "line_amount",
    "receipt_line": "tax_amount",
    "ar_invoice": "tran_amount",
}


def get_pages_table_name(extract: str) -> str:
    """Return the name of the table that stores an extract's pages."""
    return f"{extract}_pages"


def export_pages(
    source: Source, store: Store, extract: str, since: TimeLike | None = None
) -> DataFrame:
    """Overwrite one extract's JSON pages and manifest row, and return each page's `body`."""
    publish_extracts(source, store, since, [extract])
    return store.read(get_pages_table_name(extract))


def publish_extracts(
    source: Source,
    store: Store,
    since: TimeLike | None,
    extracts: Collection[str] = tuple(FEEDS),
) -> DataFrame:
    """Publish extracts (all ten by default) as JSON pages, starting from the `since` cursor.

    Returns the manifest, which lists every extract ever published with its row count, page count,
    current `folder` in the store and cursor for the next run. Raises `ValueError` if `since` is
    not a valid date or timestamp.
    """
    cursor = None if since is None else parse_time(since)
    with store.run() as run:

        def publish(extract: str) -> DataFrame:
            feed = FEEDS[extract]
            table = get_pages_table_name(extract)
            content = feed.content(source, cursor)
            run.replace(table, feed.text(content), "text", **FRAGMENT_WRITE_OPTIONS)
            entry = _build_manifest_entry(extract, get_pageable_rows(content), cursor)
            return entry.withColumn("folder", lit(run.folder_of(table)))

        entries = run_concurrently(store.spark, publish, extracts)
        if MANIFEST in store.tables:
            entries.append(
                store.read(MANIFEST).filter(~col("extract_name").isin(*extracts))
            )
        run.finish_writes()
        run.replace(MANIFEST, reduce(DataFrame.unionByName, entries))
    return store.read(MANIFEST)


def sync_open_invoices(source: Source, store: Store, run_at: TimeLike) -> DataFrame:
    """Sync the stored copy of the open-invoice feed up to `run_at` and return the saved cursor.

    The cursor is an inclusive high watermark on `updated_at`, so late-arriving rows with the same
    timestamp are not missed. The rows and cursor are committed together. The feed does not emit
    deletes, so an invoice that has since been paid keeps its last synced state.
    """

    def sync_changes(run: Run) -> None:
        state = store.find(SYNC_STATE)
        existing = store.find(INVOICE_COPY)
        previous_run_no, cursor = (0, None) if state is None else state.first()
        run_no = lit(previous_run_no + 1)
        is_visible = isnull("updated_at") | (col("updated_at") < time_literal(run_at))
        changes = open_invoice_feed(source, cursor).filter(is_visible)
        if existing is None:
            upserts = changes.withColumn("first_run", run_no)
        else:
            upserts = changes.join(
                existing.select("voucher_key", "first_run"), "voucher_key", "left"
            )
        run_columns = {"first_run": coalesce("first_run", run_no), "last_run": run_no}
        run.upsert(INVOICE_COPY, upserts.withColumns(run_columns), ["voucher_key"])
        next_cursor = greatest(F.max("updated_at"), time_literal(cursor))
        stored = run.read_back(INVOICE_COPY)
        run.replace(
            SYNC_STATE, stored.agg(*alias_columns(run_no=run_no, cursor=next_cursor))
        )

    store.run_once(run_id("sync", run_at), sync_changes)
    return store.read(SYNC_STATE)


def snapshot_ledger(source: Source, store: Store) -> DataFrame:
    """Overwrite the typed ledger snapshot and return control totals for the stored tables."""
    tables = run_concurrently(
        store.spark, lambda name: source[name], CONTROL_AMOUNT_COLUMNS
    )
    with store.run() as run:
        for name, df in zip(CONTROL_AMOUNT_COLUMNS, tables):
            run.replace(name, df)
    totals = (
        _compute_control_totals(name, store.read(name))
        for name in CONTROL_AMOUNT_COLUMNS
    )
    return reduce(DataFrame.unionByName, totals)


def _build_manifest_entry(
    extract: str, df: DataFrame, cursor: TimeLike | None
) -> DataFrame:
    feed, row_count = FEEDS[extract], count("*")
    page_count = (
        ceil(row_count / feed.limits.default) if feed.limits else lit(1).cast("bigint")
    )
    if feed.change_time:
        next_cursor = coalesce(F.max(feed.change_time), time_literal(cursor))
    else:
        next_cursor = time_literal(None)
    return df.agg(
        *alias_columns(extract_name=lit(extract), row_count=row_count),
        *alias_columns(page_count=page_count, next_cursor=next_cursor),
    )


def _compute_control_totals(table: str, df: DataFrame) -> DataFrame:
    key_col = get_key_column(table)
    amount_col = CONTROL_AMOUNT_COLUMNS[table]
    return df.agg(
        *alias_columns(table_name=lit(table), row_count=count("*")),
        *alias_columns(min_key=F.min(key_col), max_key=F.max(key_col)),
        (sum_amounts(amount_col) if amount_col else lit(None).cast(TOTAL_TYPE)).alias(
            "amount_total"
        ),
    )
