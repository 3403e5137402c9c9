"""Tests for extract parameters, JSON page round trips, incremental sync and ledger snapshots."""

import json
from datetime import datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from payledger.extracts import invoices, masters, purchasing
from payledger.extracts.pages import FEEDS, build_page_document
from payledger.extracts.queries import serve_extract_pages
from payledger.functions.text import camel_case
from payledger.operators.joins import optional_lookup
from payledger.plans import outbound, queries
from payledger.sources.ledger import FolderSource, MissingColumns
from tests.compare import get_physical_plan, run_sql
from tests.messy import generate_messy_tables
from tests.stops import stopped_before_publishing
from tests.tables import to_arrow_table, collect_tuples, write_tables

VENDOR = {"party_key": 1, "party_type": "VENDOR", "party_id": "V1"}


@pytest.fixture(scope="module")
def messy(spark, tmp_path_factory):
    return FolderSource(
        spark,
        write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables(2)),
    )


def to_published_value(value):
    if isinstance(value, dict):
        excluded_keys = ("position", "total_count")
        return {
            camel_case(k): to_published_value(v)
            for k, v in value.items()
            if k not in excluded_keys
        }
    if isinstance(value, list):
        return [to_published_value(item) for item in value]
    if isinstance(value, datetime):
        return value.isoformat(timespec="microseconds") + "Z"
    return value


def make_voucher(key: int, updated_at: str | None, balance: int = 5) -> dict:
    timestamp = updated_at and datetime.fromisoformat(updated_at)
    return {
        "voucher_key": key,
        "vendor_key": 1,
        "balance": Decimal(balance),
        "updated_at": timestamp,
    }


@pytest.mark.parametrize("tables", ["sf0.1", "messy"])
@pytest.mark.parametrize(
    "export, extract, key, size",
    [
        (
            queries.export_invoice_pages,
            "extract_invoices_with_lines",
            "voucher_key",
            100,
        ),
        (queries.export_statement_pages, "extract_statements", "invoice_key", 100),
        (queries.export_gl_account_pages, "extract_gl_accounts", "gl_account_key", 500),
    ],
)
def test_exported_pages_match_sql_extract(
    spark, data_root, messy, tables, export, extract, key, size
):
    folder = messy.folder if tables == "messy" else str(data_root / tables)
    rows = run_sql(extract, folder).sort_by("position").to_pylist()
    chunks = [rows[start : start + size] for start in range(0, len(rows), size)]
    pages = export(spark, folder).orderBy("page").collect()
    assert [page.page for page in pages] == list(range(1, len(chunks) + 1)) != []
    for page, chunk in zip(pages, chunks):
        envelope = {"page": page.page, "pageSize": size}
        if key == "invoice_key":
            envelope = {"pagination": envelope}
        elif key == "gl_account_key":
            envelope |= {
                "count": len(chunk),
                "totalCount": len(rows),
                "totalPages": len(chunks),
            }
            assert (page.total_count, page.total_pages) == (len(rows), len(chunks))
        else:
            envelope |= {"count": len(chunk)}
            assert page.line_count == sum(len(row["lines"]) for row in chunk)
        document = json.loads(page.body, parse_float=Decimal)
        assert document == envelope | {"data": to_published_value(chunk)}
        assert (page.row_count, page[f"{key}s"]) == (
            len(chunk),
            [row[key] for row in chunk],
        )


@pytest.mark.parametrize(
    "extract",
    [
        masters.vendors,
        masters.customers,
        masters.gl_accounts,
        invoices.open_invoices,
        invoices.invoice_lines,
        invoices.invoices_with_lines,
        invoices.statements,
        purchasing.purchase_orders,
        purchasing.receipts,
    ],
)
def test_page_matches_slice_of_full_extract(messy, extract):
    all_rows = collect_tuples(extract(messy, since="2023-01-01"))
    assert (
        collect_tuples(extract(messy, since="2023-01-01", page=2, page_size=2))
        == all_rows[2:4]
        != []
    )


@pytest.mark.parametrize(
    "extract, key",
    [
        (invoices.invoices_with_lines, "voucher_line_key"),
        (purchasing.purchase_orders, "po_line_key"),
    ],
)
def test_large_document_is_a_single_row_in_extract_and_page(books_with, extract, key):
    line_keys = list(range(100_001))
    books = books_with(
        party=[VENDOR],
        voucher=[make_voucher(1, None)],
        purchase_order=[{"po_key": 1, "vendor_key": 1}],
        **{
            key.removesuffix("_key"): [
                {key: k, "voucher_key": 1, "po_key": 1} for k in line_keys[::-1]
            ]
        },
    )
    assert collect_tuples(extract(books.source).select(f"lines.{key}")) == [
        (line_keys,)
    ]
    (page,) = outbound.export_pages(
        books.source, books.store, extract.__name__
    ).collect()
    (document,) = json.loads(page.body)["data"]
    assert [line[camel_case(key)] for line in document["lines"]] == line_keys


def test_page_serialization_avoids_collect_list(messy):
    feed = FEEDS["invoices_with_lines"]
    assert "collect_list" not in get_physical_plan(feed.text(feed.content(messy, None)))


@pytest.mark.parametrize(
    "extract",
    [
        invoices.invoice_lines,
        invoices.invoices_with_lines,
        purchasing.purchase_orders,
        purchasing.receipts,
    ],
)
def test_single_page_prefilters_lookup_tables_before_shuffle(
    spark, data_root, configure, monkeypatch, extract
):
    source = FolderSource(spark, str(data_root / "sf0.01"))
    lookups = []
    expected = collect_tuples(extract(source, page=2, page_size=2))

    def lookup_spy(rows, table, key, row_id):
        lookups.append(table)
        return optional_lookup(rows, table, key, row_id)

    for module in (invoices, purchasing):
        monkeypatch.setattr(module, "optional_lookup", lookup_spy)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert collect_tuples(extract(source, page=2, page_size=2)) == expected
    for table in lookups:
        plan_above_scan = get_physical_plan(table).partition("FileScan")[0]
        assert "LeftSemi" in plan_above_scan and "Exchange" not in plan_above_scan
        assert table.count() < 50


def test_single_page_includes_pagination_envelope(books_with):
    source = books_with(
        gl_account=[{"gl_account_key": k, "status": 1} for k in range(5)]
    ).source

    def fetch_page(extract: str, **request) -> dict:
        return json.loads(build_page_document(source, extract, **request).first().body)

    accounts = fetch_page("gl_accounts", page=9, page_size=2, offset=3)
    assert [row["glAccountKey"] for row in accounts.pop("data")] == [3, 4]
    assert accounts == {
        "page": 2,
        "pageSize": 2,
        "count": 2,
        "totalCount": 5,
        "totalPages": 3,
    }
    assert fetch_page("companies") == {"page": 1, "pageSize": 0, "count": 0, "data": []}
    out_of_range_page = fetch_page("receipts", page=4, page_size=9999)
    assert out_of_range_page == {"data": [], "pagination": {"page": 4, "pageSize": 500}}
    for extract, request in (("nothing", {}), ("companies", {"since": "yesterday"})):
        with pytest.raises(ValueError):
            fetch_page(extract, **request)


def test_served_pages_match_slice_of_each_sql_extract(spark, data_root):
    folder = str(data_root / "sf0.01")
    for page in serve_extract_pages(spark, folder, since=None).collect():
        if page.extract_name in ("vendors", "open_invoices", "receipts"):
            page = serve_extract_pages(spark, folder, page.extract_name).first()
        key = FEEDS[page.extract_name].key
        rows = (
            run_sql(f"extract_{page.extract_name}", folder)
            .sort_by("position")
            .to_pylist()
        )
        assert page.total_count == (len(rows) if key == "gl_account_key" else None)
        rows = rows[25:50] if key else rows
        assert json.loads(page.body, parse_float=Decimal)["data"] == to_published_value(
            rows
        )
        assert page.row_keys == [row[key] for row in rows if key]
        assert page[1:4] == ((2, 25, len(rows)) if key else (1, len(rows), len(rows)))


def test_invoice_lines_and_statements_can_be_filtered(books_with):
    customers = [
        {"party_key": k, "party_type": "CUSTOMER", "party_id": f"C{k} "} for k in (2, 3)
    ]
    source = books_with(
        party=[VENDOR, *customers],
        voucher=[make_voucher(key, None) | {"tran_id": f"N{key} "} for key in (1, 2)],
        voucher_line=[{"voucher_line_key": key, "voucher_key": key} for key in (1, 2)],
        ar_invoice=[
            {"invoice_key": k, "customer_key": k, "balance": Decimal(1)} for k in (2, 3)
        ],
    ).source
    assert collect_tuples(
        invoices.invoice_lines(source, voucher_key="2"), "voucher_key"
    ) == [(2,)]
    assert collect_tuples(
        invoices.invoice_lines(source, invoice_number="N1"), "voucher_key"
    ) == [(1,)]
    assert collect_tuples(
        invoices.statements(source, customer_id="C3"), "invoice_key"
    ) == [(3,)]
    with pytest.raises(ValueError, match="not an integer"):
        invoices.invoice_lines(source, voucher_key=1.5)


def test_cursor_and_balance_filters_are_pushed_down(messy, capsys):
    invoices.open_invoice_feed(messy, "2024-01-01").explain("formatted")
    pushed_filters = " ".join(
        line for line in capsys.readouterr().out.splitlines() if "Pushed" in line
    )
    assert (
        "GreaterThanOrEqual(updated_at" in pushed_filters
        and "Not(EqualTo(balance" in pushed_filters
    )


def test_manifest_matches_published_files_after_restart(books_with):
    books = books_with(
        party=[VENDOR], voucher=[make_voucher(key, "2024-05-01") for key in range(150)]
    )
    with pytest.raises(ValueError, match="not a date"):
        outbound.publish_extracts(books.source, books.store, "yesterday")
    with stopped_before_publishing():
        outbound.publish_extracts(books.source, books.store, "2024-01-01")
    assert books.store.find(outbound.MANIFEST) is None
    manifest = outbound.publish_extracts(
        books.source, books.store, "2024-01-01"
    ).collect()
    assert len(manifest) == 10 and sum(entry.row_count for entry in manifest) == 300
    for entry in manifest:
        files = Path(books.store.root, entry.folder).glob("part-*")
        pages = [
            json.loads(line)
            for file in files
            for line in file.read_bytes().splitlines()
        ]
        assert len(pages) == entry.page_count
        assert sum(len(page["data"]) for page in pages) == entry.row_count
    outbound.export_pages(books.source, books.store, "vendors")
    (updated_entry,) = set(books.store.read(outbound.MANIFEST).collect()) - set(
        manifest
    )
    assert (updated_entry.extract_name, updated_entry.row_count) == ("vendors", 1)


def test_sync_resumes_from_saved_cursor(books_with):
    unchanged = [make_voucher(1, None), make_voucher(2, "2024-01-05")]
    books = books_with(
        party=[VENDOR], voucher=[*unchanged, make_voucher(3, "2024-01-02")]
    )
    outbound.sync_open_invoices(books.source, books.store, "2024-02-01")
    changed = [make_voucher(3, "2024-02-10", balance=2), make_voucher(4, "2024-03-01")]
    books = books_with(party=[VENDOR], voucher=unchanged + changed)
    with stopped_before_publishing():
        outbound.sync_open_invoices(books.source, books.store, "2024-03-01")
    for _ in range(2):
        saved_cursor = outbound.sync_open_invoices(
            books.source, books.store, "2024-03-01"
        )
    assert collect_tuples(saved_cursor) == [(2, datetime(2024, 2, 10))]
    synced_invoices = books.store.read(outbound.INVOICE_COPY)
    expected = [(1, 5, 1, 1), (2, 5, 1, 2), (3, 2, 1, 2)]
    assert (
        collect_tuples(
            synced_invoices, "voucher_key", "balance", "first_run", "last_run"
        )
        == expected
    )


def test_snapshot_matches_source_and_is_preserved_on_schema_error(books_with, messy):
    books = books_with(party=[VENDOR])
    for source in (books.source, messy):
        outbound.snapshot_ledger(source, books.store)
    invalid_table = to_arrow_table("voucher", []).drop_columns("balance")
    pq.write_table(invalid_table, f"{books.source.folder}/voucher.parquet")
    for job in (
        invoices.open_invoices,
        partial(outbound.snapshot_ledger, store=books.store),
    ):
        with pytest.raises(MissingColumns, match="voucher lacks balance"):
            job(FolderSource(messy.spark, books.source.folder))
    for name in outbound.CONTROL_AMOUNT_COLUMNS:
        assert collect_tuples(books.store.read(name)) == collect_tuples(messy[name])
