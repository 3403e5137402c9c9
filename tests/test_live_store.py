"""Consecutive jobs on a shared store build on earlier results and never revert them."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest

from payledger.importing.queries import ready_queue
from payledger.importing.status import STATE_COLUMNS
from payledger.plans import (
    batch_import,
    daily,
    handover,
    intake,
    operator_requests,
    single_import,
    upkeep,
)
from payledger.plans.books import (
    AUDIT_EVENTS,
    VOUCHER_DETAILS,
    VOUCHER_HEADERS,
    FAILURE_NOTICES,
    STAGED,
    run_id,
)
from payledger.plans.queries import daily_payables_cycle, publish_voucher_handover
from payledger.reports.queries import stranded_invoices
from payledger.sql_text import load_sql
from tests.compare import assert_matches_sql, assert_same_table, connect
from tests.stops import stopped_before_publishing
from tests.tables import (
    NOON,
    RUN_AT,
    make_arrivals,
    make_event,
    make_invoice,
    payload,
    collect_tuples,
)

LATER = datetime(2025, 2, 2)
LAST = datetime(2025, 2, 3)
FINISHED_SESSION = {
    "company_id": "C01",
    "step_key": 2200900,
    "user_id": "admin",
    "finished_at": NOON,
}


def get_statuses(books) -> list[str]:
    return [
        status for _, status in collect_tuples(books.staged(), "staging_id", "status")
    ]


def test_status_merge_ignores_stale_events_and_applies_newer_ones(books_with):
    staged = [make_invoice(1), make_invoice(2), make_invoice(3, status="IMPORTED")]
    events = [make_event(key, staging_id=key, status="READY") for key in (1, 2)]
    books = books_with(staged_invoice=staged, invoice_event=events)
    batch_import.prepare_import(books, RUN_AT)
    upkeep.merge_status_feed(books)
    batch_import.prepare_import(books, LATER)
    assert collect_tuples(books.store.read(VOUCHER_HEADERS), "staging_id") == [
        (1,),
        (2,),
    ]

    events += [
        make_event(0, staging_id=1, session_key=99),
        make_event(3, staging_id=2, status="IMPORTED"),
    ]
    books = books_with(staged_invoice=staged, invoice_event=events)
    merged = collect_tuples(
        upkeep.merge_status_feed(books), "staging_id", "status", "session_key"
    )
    assert merged == [(1, "PUSHED", 1), (2, "IMPORTED", 1), (3, "IMPORTED", None)]
    assert collect_tuples(books.store.read(STAGED), "staging_id") == [(1,), (2,)]


def test_requested_imports_stay_pending_until_their_own_session_result(books_with):
    stale_session = FINISHED_SESSION | {
        "session_key": 5,
        "params": ["old"],
        "counters": {"failed": 0},
    }
    tables = {
        "staged_invoice": [
            make_invoice(1),
            make_invoice(2),
            make_invoice(3, staged_lines=None),
        ],
        "invoice_event": [
            make_event(key, "IMPORT", staging_id=key) for key in (1, 2, 3)
        ],
    }
    unrelated_session = {"session_key": 6, "params": ["kept"]}
    books = books_with(import_session=[stale_session, unrelated_session], **tables)
    assert collect_tuples(single_import.import_requested_invoices(books, RUN_AT)) == [
        (1, 5, None, "PUSHED"),
        (2, 7, None, "PUSHED"),
        (3, None, -999, "IMPORT_FAILED"),
    ]
    assert batch_import.reconcile_import(books, RUN_AT).isEmpty()

    log_rows = [{"entry_no": 2, "log_comment": "second"}, {"log_comment": "first"}]
    failed_session = stale_session | {"counters": {"failed": 1}, "log_rows": log_rows}
    books = books_with(import_session=[failed_session, unrelated_session], **tables)
    assert collect_tuples(single_import.import_requested_invoices(books, LATER)) == [
        (1, 5, -10, "IMPORT_FAILED")
    ]
    successful_session = {"session_key": 7, "counters": {}}
    books = books_with(
        import_session=[failed_session, unrelated_session, successful_session], **tables
    )
    upkeep.close_sessions(books, LAST)
    assert single_import.settle_requested_imports(books, LAST).isEmpty()

    assert get_statuses(books) == ["IMPORT_FAILED", "IMPORTED", "IMPORT_FAILED"]
    sessions = collect_tuples(books.sessions(), "session_key", "finished_at", "params")
    assert sessions == [(5, LATER, []), (6, None, ["kept"]), (7, LAST, [])]
    assert collect_tuples(
        books.store.read(VOUCHER_HEADERS), "staging_id", "session_key"
    ) == [(1, 5), (2, 7)]
    (_, body), _ = collect_tuples(upkeep.notify_failures(books), "staging_id", "body")
    assert body.index("Comment: first") < body.index("Comment: second")
    outcomes = collect_tuples(
        books.store.read(AUDIT_EVENTS).filter("event LIKE 'IMPORT%'"),
        "subject_id",
        "event",
    )
    assert outcomes == [
        (1, "IMPORT_FAILED"),
        (2, "IMPORT_SUCCEEDED"),
        (3, "IMPORT_FAILED"),
    ]


def test_externally_pushed_invoice_is_settled_once_and_excluded_from_batch(
    spark, books_with
):
    tables = {
        "staged_invoice": [make_invoice(1, status="PUSHED", session_key=5)],
        "invoice_event": [make_event(1, "IMPORT", invoice_number="INV-1")],
    }
    books = books_with(**tables)
    assert collect_tuples(
        single_import.settle_requested_imports(books, RUN_AT), "status"
    ) == [("PUSHED",)]
    assert ready_queue(spark, books.source.folder, store_dir=books.store.root).isEmpty()
    books = books_with(
        import_session=[{"session_key": 5, "counters": {"failed": 1}}], **tables
    )
    assert [
        single_import.settle_requested_imports(books, run_at).count()
        for run_at in (LATER, LAST)
    ] == [1, 0]
    assert [
        books.store.read(table).count() for table in (FAILURE_NOTICES, AUDIT_EVENTS)
    ] == [1, 1]


def test_session_assignment_upserts_vouchers(books_with):
    requests = [
        make_event(1, "PUSH", staging_id=1),
        make_event(2, "PUSH", staging_id=2),
    ]
    requests += [
        make_event(3, "IMPORT", staging_id=1),
        make_event(4, "IMPORT", staging_id=3),
    ]
    books = books_with(
        staged_invoice=[make_invoice(1), make_invoice(2), make_invoice(3)],
        invoice_event=requests,
    )
    operator_requests.push_requested(books, RUN_AT)
    single_import.move_pending_vouchers(books, LATER)
    for table, amount_col in (
        (VOUCHER_HEADERS, "tran_amount"),
        (VOUCHER_DETAILS, "amount"),
    ):
        rows = collect_tuples(
            books.store.read(table), "row_key", "staging_id", "session_key", amount_col
        )
        assert rows == [(1, 1, 1, 40), (2, 2, None, 40), (3, 3, 2, 40)]
    assert collect_tuples(books.batch_invoices(), "staging_id") == [(2,)]


def test_views_and_reports_reflect_stored_job_output(spark, books_with):
    books = books_with(
        staged_invoice=[make_invoice(1)],
        invoice_arrival=make_arrivals(payload(invoiceNumber="NEW")),
        invoice_event=[make_event(1, staging_id=1, status="RUNNING")],
    )
    folders = {"data_dir": books.source.folder, "store_dir": books.store.root}
    intake.run_intake(books, books.source["invoice_arrival"], "first")
    assert collect_tuples(ready_queue(spark, **folders), "invoice_number") == [
        ("INV-1",),
        ("NEW",),
    ]
    assert stranded_invoices(spark, **folders).count() == 1
    batch_import.prepare_import(books, RUN_AT)
    assert stranded_invoices(spark, **folders).isEmpty()


def test_interrupted_daily_run_resumes_without_duplicates(books_with):
    books = books_with(
        staged_invoice=[
            make_invoice(1, status="RUNNING"),
            make_invoice(2),
            make_invoice(3, staged_lines=[]),
        ],
        invoice_arrival=make_arrivals(payload(invoiceNumber="NEW"), "{", payload()),
        invoice_event=[
            make_event(1, staging_id=1, status="IMPORT_FAILED"),
            make_event(2, staging_id=2, status="PUSHED"),
            make_event(3, staging_id=4, status="IMPORTED"),
            make_event(4, "REQUEUE", staging_id=1),
        ],
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(batch_import, "run_import", None)
        daily.run_daily_jobs(books, RUN_AT)
    assert collect_tuples(daily.run_daily_jobs(books, RUN_AT)) == [
        (1, None, 1, "PUSHED", 1, None, RUN_AT, 1, 1, False),
        (2, None, None, "PUSHED", None, None, None, 0, 0, True),
        (3, None, 2, "STAGING_FAILED", 1, None, RUN_AT, 0, 0, False),
        (4, 1, 3, "PUSHED", 2, None, RUN_AT, 1, 2, False),
    ]
    assert books.store.read(intake.QUARANTINE).count() == 2
    assert books.store.read(FAILURE_NOTICES).count() == 1


def test_daily_cycle_matches_sequential_sql_steps(spark, data_root):
    folder = str(data_root / "sf0.01")
    connection = connect(folder)

    def run_step(query_names: list[str], next_staging_sql: str) -> None:
        for name in query_names:
            connection.execute(f"CREATE TABLE done_{name} AS {load_sql(name)}")
        connection.execute(f"CREATE TABLE after_{name} AS {next_staging_sql}")
        connection.execute(
            f"CREATE OR REPLACE VIEW staged_invoice AS FROM after_{name}"
        )

    run_step(
        ["current_invoice_status"],
        f"""SELECT s.* REPLACE ({", ".join(f"c.{name} AS {name}" for name in STATE_COLUMNS)})
            FROM staged_invoice s JOIN done_current_invoice_status c USING (staging_id)""",
    )
    run_step(
        ["normalize_invoice_headers", "normalize_invoice_lines", "intake_invoices"],
        """FROM staged_invoice UNION ALL BY NAME
           SELECT staging_id, h.*, 'READY' AS status, received_at AS created_at, staged_lines
           FROM done_intake_invoices JOIN done_normalize_invoice_headers h USING (arrival_seq)
           JOIN invoice_arrival USING (arrival_seq)
           JOIN (SELECT arrival_seq, list(l) AS staged_lines
                 FROM done_normalize_invoice_lines l GROUP BY arrival_seq) USING (arrival_seq)
           WHERE verdict = 'STAGED'""",
    )
    run_step(
        ["requeue_invoices"],
        """SELECT * REPLACE (if(staging_id IN (SELECT staging_id FROM done_requeue_invoices
           WHERE outcome = 'REQUEUED'), 'READY', status) AS status) FROM staged_invoice""",
    )
    run_step(
        ["import_queue", "import_prepare", "import_run"],
        """SELECT staging_id, s.arrival_seq, position AS queue_position, r.status, r.session_key,
                  r.voucher_key, r.processed_at, if(detail_count > 0, 1, 0) AS header_count,
                  coalesce(detail_count, 0) AS detail_count,
                  r.status = 'RUNNING' OR r.status = 'PUSHED' AND r.session_key IS NULL AS stranded
           FROM done_import_run r JOIN staged_invoice s USING (staging_id)
           LEFT JOIN done_import_queue USING (staging_id)
           LEFT JOIN done_import_prepare USING (staging_id)""",
    )
    expected = pa.table(connection.sql("FROM after_import_run"))
    assert_same_table(daily_payables_cycle(spark, folder).toArrow(), expected)


def test_manifest_control_totals_match_sql(spark, data_root):
    folder = str(data_root / "sf0.01")
    manifest = publish_voucher_handover(spark, folder)
    totals = manifest.drop("run_id", "header_folder", "detail_folder")
    assert_matches_sql(totals, "handover_totals", folder)


def test_handover_is_atomic_and_unaffected_by_later_runs(spark, books_with, tmp_path):
    books = books_with(staged_invoice=[make_invoice(1), make_invoice(2)])
    first_run_id = run_id("prepare", RUN_AT)
    batch_import.prepare_import(books, RUN_AT, limit=1)
    with stopped_before_publishing():
        handover.publish_handover(books.store, first_run_id, str(tmp_path))
    assert not list(tmp_path.glob("*/manifest"))
    batch_import.prepare_import(books, LATER)
    for table in (VOUCHER_HEADERS, batch_import.PREPARE_OUTCOMES):
        books.store.compact(table)
    assert batch_import.prepare_import(books, RUN_AT).count() == 1
    for _ in range(2):
        (entry,) = handover.publish_handover(
            books.store, first_run_id, str(tmp_path)
        ).collect()
    headers = spark.read.parquet(entry.header_folder)
    assert collect_tuples(headers, "staging_id", "tran_amount", "run_id") == [
        (1, Decimal(40), first_run_id)
    ]
    company_setups = spark.read.parquet(
        str(Path(entry.detail_folder).with_name("company_setup"))
    )
    assert collect_tuples(company_setups, "company_id") == [("C01",)]
