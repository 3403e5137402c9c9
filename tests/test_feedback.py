"""Test the handling of ledger import responses against hand-computed results."""

from payledger.importing import feedback, queue, sessions, single
from payledger.importing.requests import get_distinct_requests
from tests.tables import make_event, make_invoice, table, collect_tuples


def test_result_uses_first_non_busy_attempt_within_retry_limit(spark):
    histories = [[-20, -20, 1, -10], [-20] * 8 + [1], [-20, None, 1], []]
    rows = [
        {
            "session_key": key,
            "attempts": [
                {"attempt": n, "result_code": c} for n, c in enumerate(codes, 1)
            ][::-1],
        }
        for key, codes in enumerate(histories)
    ]
    resolved = feedback.resolve_attempts(table(spark, "import_session", rows)).drop(
        "result_message"
    )
    assert collect_tuples(resolved) == [
        (0, 1, 3, False),
        (1, -20, 8, True),
        (2, None, 2, False),
    ]


def test_result_code_is_derived_from_counter_return_value(spark):
    counters = [(0, 0), (2, None), (2, 0), (0, 7), (0, 1)]
    rows = [
        {
            "session_key": key,
            "counters": {"failed": failed, "return_value": return_value},
        }
        for key, (failed, return_value) in enumerate(counters)
    ]
    results = sessions.derive_results_from_counters(
        table(spark, "import_session", rows)
    )
    expected = [(0, False, 1), (1, True, -10), (2, True, 0), (3, True, 7), (4, True, 1)]
    assert collect_tuples(results, "session_key", "failed", "result_code") == expected


def test_voucher_match_uses_highest_key_and_prefers_log_on_ties(spark):
    def make_voucher(staging_id: int, voucher_key: int) -> dict:
        numbers = {"tran_no": f"INV-{staging_id}", "voucher_no": f"Q{staging_id:09d}"}
        return {"voucher_key": voucher_key, "company_id": "C01"} | numbers

    log = [
        make_voucher(1, 10),
        make_voucher(2, 20),
        make_voucher(3, 30) | {"voucher_no": "Q000000099"},
    ]
    matched_df = feedback.with_matched_voucher(
        table(
            spark, "staged_invoice", [make_invoice(1), make_invoice(2), make_invoice(3)]
        ),
        table(spark, "import_session", [{"session_key": 1, "voucher_log": log}]),
        table(spark, "voucher", [make_voucher(1, 12), make_voucher(2, 20)]),
    )
    actual = collect_tuples(
        matched_df, "staging_id", "found.source", "found.voucher_key"
    )
    assert actual == [(1, "POSTED", 12), (2, "LOG", 20), (3, None, None)]


def test_log_entries_match_by_literal_prefix_without_duplicates(spark):
    log = [
        {"entry_no": 2, "entity_id": "INV-10 - IN", "column_value": "INV-10"},
        {"entry_no": 1, "column_value": "INV-1"},
        {"entry_no": 3, "entity_id": "inv-1"},
    ]
    staged = [
        make_invoice(1),
        make_invoice(10),
        make_invoice(11, invoice_number="INV_%"),
    ]
    matches = feedback.match_log_entries(
        table(spark, "staged_invoice", [row | {"session_key": 5} for row in staged]),
        table(spark, "import_session", [{"session_key": 5, "log_rows": log}]),
    )
    expected = [(1, 1, 1), (1, 2, 2), (10, 1, 2)]
    assert collect_tuples(matches, "staging_id", "match_no", "entry_no") == expected


def test_same_day_invoices_form_one_batch_per_session_plus_a_new_batch(spark):
    staged = [
        make_invoice(1, status="PUSHED", session_key=6),
        make_invoice(2),
        make_invoice(3, session_key=6),
    ]
    staged += [
        make_invoice(4, status="PUSHED", session_key=5),
        make_invoice(5, status="PUSHED"),
    ]
    batches = queue.group_batches(
        queue.get_queued_invoices(table(spark, "staged_invoice", staged))
    )
    existing_sessions = table(spark, "import_session", [{"session_key": 6}])
    assigned_batches = queue.assign_batch_sessions(batches, existing_sessions)
    expected = [(1, 6, 1), (2, 7, 2), (3, 5, 1)]
    assert (
        collect_tuples(assigned_batches, "batch_no", "session_key", "invoice_count")
        == expected
    )


def test_preflight_reports_first_failed_check(spark):
    staged = [
        make_invoice(1),
        make_invoice(2, vendor_id=None),
        make_invoice(3, staged_lines=[]),
        make_invoice(4),
    ]
    staged += [make_invoice(5, invoice_number="INV-1 ", status="PUSHED")]
    staged += [make_invoice(6, invoice_number="INV-4")]
    events = [make_event(key, "IMPORT", staging_id=key) for key in range(1, 5)]
    requests = get_distinct_requests(table(spark, "invoice_event", events), "IMPORT")
    pending = single.get_pending_vouchers(
        requests, table(spark, "staged_invoice", staged)
    )
    codes = collect_tuples(single.run_preflight_checks(pending), "staging_id", "code")
    assert codes == [(1, -4), (2, -1), (3, -3), (4, 0)]
