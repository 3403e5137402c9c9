"""Test the import jobs' stored output and their idempotency when interrupted or rerun."""

from decimal import Decimal

import pytest

from payledger.importing.vouchers import (
    VoucherCodes,
    build_voucher_details,
    build_voucher_headers,
)
from payledger.plans import batch_import, operator_requests, single_import, upkeep
from payledger.plans.books import (
    AUDIT_EVENTS,
    VOUCHER_DETAILS,
    VOUCHER_HEADERS,
    STATUS_HISTORY,
)
from payledger.plans.queries import audit_trail
from payledger.sources.lease import RunInProgress, exclusive
from tests.compare import assert_matches_sql
from tests.stops import stopped_before_publishing
from tests.tables import NOON, RUN_AT, make_event, make_invoice, table, collect_tuples

LATER_DATE = "2025-02-02"


def parse_decimals(text: str) -> list[Decimal | None]:
    return [None if token == "-" else Decimal(token) for token in text.split()]


def test_voucher_details_default_quantity_and_use_absolute_unit_cost(spark):
    cases = {
        "60 3 20": "60 3 20",
        "40 - -": "40 1 40",
        "40 0 0": "40 1 0",
        "-40 - -": "-40 -1 40",
        "-40 0 0": "-40 -1 40",
        "-40 2 -20": "-40 2 20",
        "-2.345 -1 2.345": "-2.35 -1 2.35",
        "- 0 5": "5 1 5",
        "- - -": "0 1 -",
        "9999999999999.995 100000000 1": "- - 1",
    }
    lines = [
        dict(zip(("line_amount", "quantity", "unit_cost"), parse_decimals(raw)))
        for raw in cases
    ]
    staged = table(spark, "staged_invoice", [make_invoice(1, staged_lines=lines)])
    details = (
        build_voucher_details(staged, table(spark, "gl_account", []))
        .sort("line_index")
        .collect()
    )
    actual = [[detail.amount, detail.quantity, detail.unit_cost] for detail in details]
    assert actual == [parse_decimals(expected) for expected in cases.values()]
    assert [detail.line_index for detail in details if detail.overflow] == [9]


def test_voucher_headers_truncate_invoice_numbers_but_not_staging_ids(spark):
    staged = table(
        spark,
        "staged_invoice",
        [make_invoice(42, invoice_number="A" * 17), make_invoice(10**10)],
    )
    headers = build_voucher_headers(staged, VoucherCodes(home_currency="CAD"))
    assert collect_tuples(headers, "voucher_no", "tran_no", "currency") == [
        ("Q000000042", "A" * 15, "CAD"),
        ("Q10000000000", "INV-10000000000", "CAD"),
    ]


def test_batch_is_pushed_once_then_deferred_and_reconciled(books_with):
    staged = [
        make_invoice(1),
        make_invoice(2),
        make_invoice(3, staged_lines=[]),
        make_invoice(4, company_id="\t"),
    ]
    books = books_with(staged_invoice=staged, import_session=[{"session_key": 9}])
    with stopped_before_publishing():
        batch_import.run_import(books, RUN_AT)
    for _ in range(2):
        result = batch_import.run_import(books, RUN_AT)
    assert collect_tuples(result, "staging_id", "status", "session_key") == [
        (1, "PUSHED", 10),
        (2, "PUSHED", 10),
        (3, "STAGING_FAILED", 10),
        (4, "STAGING_FAILED", None),
    ]
    history = books.store.read(STATUS_HISTORY).filter("staging_id = 1")
    assert collect_tuples(history, "step", "status") == [(1, "RUNNING"), (2, "PUSHED")]
    assert collect_tuples(books.sessions(), "session_key", "started_at") == [
        (9, None),
        (10, RUN_AT),
    ]
    assert collect_tuples(books.setups()) == [("C01", 0, None, "Any")]
    assert collect_tuples(books.store.read(batch_import.RUN_SUMMARIES)) == [
        (4, 1, 2, 0, 1, 0, 1, RUN_AT)
    ]

    response = {
        "session_key": 10,
        "attempts": [{"attempt": 1, "result_code": -20}],
        "pending_vouchers": [
            {"voucher_key": 77, "company_id": "C01 ", "tran_no": "INV-1"}
        ],
        "log_rows": [
            {"entry_no": 1, "entity_id": "INV-2 - IN", "log_comment": "Period locked"}
        ],
    }
    books = books_with(staged_invoice=staged, import_session=[response])
    assert (
        collect_tuples(batch_import.reconcile_import(books, LATER_DATE), "status")
        == [("PUSHED",)] * 2
    )

    response["attempts"].append({"attempt": 2, "result_code": 1})
    books = books_with(staged_invoice=staged, import_session=[response])
    reconciled = batch_import.run_import(books, LATER_DATE).filter("queued")
    assert collect_tuples(reconciled, "status", "voucher_key") == [
        ("IMPORTED", 77),
        ("IMPORT_FAILED", None),
    ]
    for name in (VOUCHER_HEADERS, VOUCHER_DETAILS):
        rows = collect_tuples(
            books.store.read(name), "row_key", "staging_id", "session_key"
        )
        assert rows == [(1, 1, 10), (2, 2, 10)]
    (_, import_error), (_, staging_error) = collect_tuples(
        upkeep.notify_failures(books), "staging_id", "body"
    )
    assert "Attempts: 2\nResultMessage: Period locked\n" in import_error
    assert "ResultCode: -100\n" in staging_error


def test_invoices_beyond_limit_are_deferred_to_next_run(books_with):
    lines = make_invoice(1)["staged_lines"] * 2
    books = books_with(
        staged_invoice=[
            make_invoice(1),
            make_invoice(2, company_id="A", staged_lines=lines),
        ]
    )
    first_run = batch_import.prepare_import(books, RUN_AT, limit=1)
    assert collect_tuples(first_run, "staging_id", "session_key") == [(2, 1)]
    second_run = batch_import.prepare_import(books, LATER_DATE)
    assert collect_tuples(second_run, "staging_id", "session_key", "resumed") == [
        (1, 2, False),
        (2, 1, True),
    ]
    assert collect_tuples(
        books.store.read(VOUCHER_DETAILS), "row_key", "staging_id"
    ) == [(1, 2), (2, 2), (3, 1)]
    assert collect_tuples(books.setups(), "company_id") == [("A",), ("C01",)]


def test_concurrent_import_is_rejected(spark, books_with):
    books = books_with(staged_invoice=[make_invoice(1)])
    with exclusive(spark, batch_import.get_lease_dir(books)), pytest.raises(
        RunInProgress
    ):
        batch_import.run_import(books, RUN_AT)


def test_requeue_changes_only_status_and_is_idempotent(books_with):
    imported = make_invoice(
        1, status="IMPORTED", session_key=3, message="done", processed_at=NOON
    )
    requests = [
        make_event(1, "REQUEUE", staging_id=1),
        make_event(2, "PUSH", invoice_number=" INV-1"),
    ]
    books = books_with(
        staged_invoice=[imported, make_invoice(2)], invoice_event=requests * 2
    )
    before = collect_tuples(books.staged().drop("status"))
    operator_requests.requeue(books, RUN_AT)
    assert collect_tuples(books.staged().drop("status")) == before
    assert collect_tuples(books.staged(), "status") == [("READY",)] * 2

    operator_requests.push_requested(books, RUN_AT, session_key=8)
    assert operator_requests.requeue(books, LATER_DATE).isEmpty()
    assert operator_requests.push_requested(books, LATER_DATE).isEmpty()
    assert collect_tuples(books.staged(), "status", "session_key") == [
        ("PUSHED", 8),
        ("READY", None),
    ]
    assert collect_tuples(
        books.store.read(VOUCHER_HEADERS), "staging_id", "session_key"
    ) == [(1, 8)]
    assert (
        books.store.read(AUDIT_EVENTS).filter("event = 'INVOICE_REQUEUED'").count() == 1
    )


def test_notify_failures_does_not_duplicate_single_import_notifications(books_with):
    books = books_with(
        staged_invoice=[make_invoice(1, status="PUSHED", session_key=5)],
        invoice_event=[make_event(1, "IMPORT", staging_id=1)],
    )
    single_import.import_requested_invoices(books, RUN_AT)
    assert upkeep.notify_failures(books).count() == 1


def test_maintenance_jobs_are_idempotent(books_with):
    books = books_with(
        staged_invoice=[make_invoice(1), make_invoice(2, message="stored")],
        invoice_event=[
            make_event(
                1, staging_id=2, status="IMPORT_FAILED", session_key=4, message=""
            )
        ],
        import_session=[
            {"session_key": 4, "counters": {}},
            {"session_key": 5, "process_no": 3},
        ],
    )
    merged = collect_tuples(upkeep.merge_status_feed(books))
    assert collect_tuples(upkeep.merge_status_feed(books)) == merged
    assert [upkeep.ensure_company_setup(books).first().inserted for _ in range(2)] == [
        True,
        False,
    ]
    assert [upkeep.notify_failures(books).count() for _ in range(2)] == [1, 1]
    assert [
        upkeep.close_sessions(books, run_at).count() for run_at in (RUN_AT, LATER_DATE)
    ] == [1, 0]
    sessions = collect_tuples(
        books.sessions(), "session_key", "process_no", "finished_at"
    )
    assert sessions == [(4, 0, RUN_AT), (5, 3, None)]


def test_audit_trail_rerun_does_not_duplicate_events(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    audit_trail(spark, folder, str(tmp_path))
    events = audit_trail(spark, folder, str(tmp_path))
    assert events.filter("json_object_keys(detail) IS NULL").isEmpty()
    assert_matches_sql(events.drop("detail"), "audit_subjects", folder)
