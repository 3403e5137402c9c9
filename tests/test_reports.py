"""Check report edge cases against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from payledger.extracts.masters import get_latest_account_versions
from payledger.models.trend import forecast_spend
from payledger.reports import (
    balances,
    controls,
    purchasing,
    spend,
    staging,
    vendors,
    workflow,
)
from payledger.sources.schemas import get_key_column
from tests.tables import NOON, make_event, make_invoice, table, collect_tuples

JANUARY = datetime(2024, 1, 1)
FEBRUARY = datetime(2024, 2, 1)


def make_keyed_table(spark, name: str, **columns: list):
    """Build a DataFrame from lists of column values, with sequential keys starting at 1."""
    key_col = get_key_column(name)
    rows = [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]
    return table(
        spark, name, [{key_col: key} | row for key, row in enumerate(rows, start=1)]
    )


def to_decimals(*values) -> list[Decimal]:
    return [Decimal(str(value)) for value in values]


def column(df, order_by: str, name: str) -> list:
    return [value for _, value in collect_tuples(df, order_by, name)]


def test_ageing_buckets_include_upper_bound(spark):
    due_dates = [NOON - timedelta(days=days) for days in (0, 1, 30, 31, 60, 61, 90, 91)]
    amounts = to_decimals(*(2**power for power in range(9)))
    vouchers = make_keyed_table(
        spark,
        "voucher",
        vendor_key=[1] * 9,
        due_date=[*due_dates, None],
        balance=amounts,
    )
    aged = balances.age_payables(
        vouchers, make_keyed_table(spark, "party", party_type=["VENDOR"]), NOON
    )
    assert collect_tuples(aged) == [
        ("", 1, None, 9, 1, 2 + 4, 8 + 16, 32 + 64, 128, 256, 511)
    ]


def test_credits_apply_to_earliest_due_invoices_first(spark):
    due_dates = [None, FEBRUARY, JANUARY, JANUARY]
    vouchers = make_keyed_table(
        spark,
        "voucher",
        vendor_key=[1] * 4,
        due_date=due_dates,
        balance=to_decimals(10, 10, 10, -14),
    )
    assert column(
        balances.apply_vendor_credits(vouchers), "voucher_key", "amount_to_pay"
    ) == [10, 6, 0]


def test_abc_class_ends_at_cumulative_share_threshold(spark):
    vouchers = make_keyed_table(
        spark,
        "voucher",
        vendor_key=[1, 2, 3, 4],
        home_amount=to_decimals(80, 15, 5, -9),
    )
    assert column(spend.rank_vendors(vouchers), "spend_rank", "abc_class") == [
        "A",
        "B",
        "C",
    ]


def test_rounded_allocations_sum_to_line_amount(spark):
    dists = [{"quantity_ordered": quantity} for quantity in to_decimals(1, 0, 1, 1)]
    lines = make_keyed_table(
        spark, "voucher_line", po_line_key=[1], line_amount=to_decimals(-100)
    )
    allocations = spend.allocate_to_accounts(
        lines, make_keyed_table(spark, "po_line", dists=[dists])
    )
    expected = zip((0, 2, 3), to_decimals(-33.3333, -33.3334, -33.3333))
    assert collect_tuples(allocations, "dist_index", "allocated_amount") == list(
        expected
    )


def test_three_way_match_allows_one_cent_tolerance(spark):
    keys = [1, 2, 3]
    dists = [{"quantity_received": Decimal(1)}] * 2
    lines = make_keyed_table(
        spark,
        "voucher_line",
        po_line_key=keys,
        rcvr_line_key=keys,
        unit_cost=to_decimals(5.01, 5.0101, 5),
        line_amount=to_decimals(10.01, 10, 10.0101),
    )
    po_lines = make_keyed_table(
        spark, "po_line", unit_cost=to_decimals(5, 5, 5), dists=[dists] * 3
    )
    receipt_lines = make_keyed_table(spark, "receipt_line", po_line_key=keys)
    matched = purchasing.run_three_way_match(lines, po_lines, receipt_lines)
    assert column(matched, "voucher_line_key", "verdict") == [
        "MATCHED",
        "PRICE",
        "OVER_BILLED",
    ]


def test_duplicate_vouchers_match_within_14_days_across_date_buckets(spark):
    tran_dates = [JANUARY + timedelta(days=day, hours=day % 24) for day in range(40)]
    shared_columns = {"vendor_key": [1] * 40, "tran_amount": to_decimals(9) * 40}
    vouchers = make_keyed_table(
        spark, "voucher", tran_date=tran_dates, **shared_columns
    )
    expected = [
        (a, b, b - a) for a in range(1, 41) for b in range(a + 1, min(a + 15, 41))
    ]
    pairs = controls.find_duplicate_vouchers(vouchers)
    assert collect_tuples(pairs, "first_key", "second_key", "days_apart") == expected


def test_monetary_unit_sampling_selects_voucher_reaching_sampling_point(spark):
    vouchers = make_keyed_table(
        spark, "voucher", home_amount=to_decimals(24999.9999, 0.0001, 1, -5, 99999)
    )
    sample = controls.sample_monetary_units(vouchers)
    assert collect_tuples(sample, "voucher_key", "hit_count") == [(2, 1), (5, 2)]


def test_account_versions_break_ties_by_key_and_keep_undated_rows_separate(spark):
    accounts = make_keyed_table(
        spark,
        "gl_account",
        company_id=["C01", "C01 ", "C01", "C01"],
        gl_account_number=["6100"] * 4,
        updated_at=[FEBRUARY.replace(hour=23)] * 2 + [JANUARY, None],
        status=[1, 2, 1, 1],
    )
    assert collect_tuples(get_latest_account_versions(accounts), "gl_account_key") == [
        (2,),
        (4,),
    ]
    export_dates = [date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 1)]
    lines = [{"gl_account_key": 4}]
    staged = [
        make_invoice(key, export_date=day, staged_lines=lines)
        for key, day in enumerate(export_dates)
    ]
    effective_versions = staging.get_account_versions_at_posting(
        table(spark, "staged_invoice", staged), accounts
    )
    assert column(effective_versions, "staging_id", "version_key") == [None, 3, 2]


def test_median_of_even_count_uses_lower_middle_value(spark):
    events = [
        make_event(
            seq,
            staging_id=1,
            status="PUSHED",
            logged_at=NOON + timedelta(microseconds=micros),
        )
        for seq, micros in enumerate([0, -5, 2, 11, 111])
    ]
    transition_stats = workflow.compute_transition_stats(
        table(spark, "invoice_event", events * 2)
    )
    assert collect_tuples(transition_stats) == [
        ("PUSHED", "PUSHED", True, 4, 1, 7, 100)
    ]


def test_backlog_ignores_late_arriving_stale_events(spark):
    events = [
        make_event(2, staging_id=1, status="PUSHED"),
        make_event(1, staging_id=1, status="READY", logged_at=NOON + timedelta(days=1)),
    ]
    events_df = table(spark, "invoice_event", events)
    counts = workflow.count_backlog(events_df, "2025-01-09", "2025-01-11")
    assert column(
        counts.filter("status = 'PUSHED'"), "backlog_date", "invoice_count"
    ) == [0, 1, 1]
    assert column(
        counts.filter("status = 'READY'"), "backlog_date", "invoice_count"
    ) == [0, 0, 0]


def test_vendors_cluster_transitively_by_id_or_name_without_cross_field_matches(spark):
    parties = make_keyed_table(
        spark,
        "party",
        party_type=["VENDOR"] * 5,
        party_id=["A-1", "a 1", "B2", "acme", "--"],
        party_name=["Émile", "Acme.", "ACME", "Emile", "--"],
    )
    clusters = vendors.cluster_vendors(parties)
    assert column(clusters, "vendor_key", "cluster_key") == [1, 1, 1, 4, 5]


def test_forecast_extrapolates_linear_trend(spark):
    months = [datetime(2023 + month // 12, month % 12 + 1, 28) for month in range(24)]
    amounts = to_decimals(*range(100, 340, 10))
    vouchers = make_keyed_table(
        spark, "voucher", vendor_key=[1] * 24, tran_date=months, home_amount=amounts
    )
    forecast = forecast_spend(vouchers, "2025-01-01")
    assert column(forecast, "forecast_month", "forecast_spend") == [340, 350, 360]


def test_intercompany_balances_are_netted(spark):
    vouchers = make_keyed_table(
        spark,
        "voucher",
        company_id=["A ", "B", "B", " "],
        post_date=[JANUARY, None, None, JANUARY],
        tran_date=[FEBRUARY, JANUARY, None, None],
    )
    lines = make_keyed_table(
        spark,
        "voucher_line",
        voucher_key=[1, 1, 1, 2, 2, 3, 4, 5],
        target_company_id=["B", "A", None, " A", "A", "A", "A", "A"],
        line_amount=[*to_decimals(10, 1, 1, 4), None, *to_decimals(-1, 1, 1)],
    )
    assert collect_tuples(balances.net_intercompany_balances(vouchers, lines)) == [
        ("A", "B", None, 1, 0, -1, 1, 1),
        ("A", "B", JANUARY.date(), 3, 10, 4, 6, 7),
    ]


def test_receipt_is_unbilled_until_referenced_by_voucher(spark):
    receipt_lines = make_keyed_table(
        spark, "receipt_line", tran_date=[JANUARY, JANUARY, None]
    )
    voucher_lines = make_keyed_table(spark, "voucher_line", rcvr_line_key=[1, 1, None])
    duplicate_lines = [{"rcvr_line_key": 2}] * 2
    invoices = [
        make_invoice(7, staged_lines=duplicate_lines),
        make_invoice(8, staged_lines=duplicate_lines, status="PUSHED"),
    ]
    staged = table(spark, "staged_invoice", invoices)
    unbilled = purchasing.find_unbilled_receipts(
        receipt_lines, voucher_lines, staged, FEBRUARY
    )
    columns = (
        "rcvr_line_key",
        "age_days",
        "staged_count",
        "latest_staging_id",
        "latest_status",
    )
    assert collect_tuples(unbilled, *columns) == [
        (2, 31, 2, 8, "PUSHED"),
        (3, None, 0, None, None),
    ]


def test_each_invalid_reference_is_reported_once(spark):
    key_cols = ("gl_account_key", "po_line_key", "rcvr_line_key")
    lines = [
        dict(zip(key_cols, keys)) for keys in ((1, 1, 1), (2, 2, 1), (9, 8, 7), ())
    ]
    staged = [
        make_invoice(key, vendor_key=key, staged_lines=line_items)
        for key, line_items in ((1, lines), (2, []))
    ]
    violations = staging.check_references(
        table(spark, "staged_invoice", staged),
        make_keyed_table(spark, "party", party_type=["VENDOR", "CUSTOMER"]),
        make_keyed_table(spark, "gl_account", status=[1, None]),
        make_keyed_table(spark, "po_line", po_key=[1, 2]),
        make_keyed_table(spark, "purchase_order", vendor_key=[1, 5]),
        make_keyed_table(spark, "receipt_line", po_line_key=[1]),
    )
    assert collect_tuples(violations) == [
        (1, 1, "INACTIVE_ACCOUNT", 2),
        (1, 1, "OTHER_VENDORS_ORDER", 2),
        (1, 1, "RECEIPT_OF_OTHER_LINE", 1),
        (1, 2, "UNKNOWN_ACCOUNT", 9),
        (1, 2, "UNKNOWN_ORDER_LINE", 8),
        (1, 2, "UNKNOWN_RECEIPT_LINE", 7),
        (2, -1, "UNKNOWN_VENDOR", 2),
    ]


def test_staging_and_ledger_are_reconciled_in_both_directions(spark):
    staged = [
        make_invoice(key, status="IMPORTED" if key < 5 else "READY")
        for key in range(1, 7)
    ]
    vouchers = make_keyed_table(
        spark,
        "voucher",
        tran_no=["INV-1 ", "INV-2", "INV-3", "INV-3", "INV-5", "INV-4", "inv-6"],
        tran_amount=to_decimals(40.01, 40.0101, 1, 40, 40, 40, 40),
        vendor_key=[1, 1, 1, 1, 1, 2, 1],
        company_id=["C01"] * 7,
    )
    parties = make_keyed_table(spark, "party", party_type=["VENDOR"], party_id=["V7 "])
    tables = table(spark, "staged_invoice", staged), vouchers, parties
    assert collect_tuples(
        staging.reconcile_to_ledger(*tables), "staging_id", "voucher_key", "finding"
    ) == [
        (None, 6, "NOT_STAGED"),
        (None, 7, "NOT_STAGED"),
        (1, 1, "AGREED"),
        (2, 2, "AMOUNT_DIFFERS"),
        (3, 4, "POSTED_TWICE"),
        (4, None, "NOT_POSTED"),
        (5, 5, "POSTED_UNCONFIRMED"),
        (6, None, "OUTSTANDING"),
    ]
    assert collect_tuples(staging.find_unstaged_postings(*tables), "tran_no") == [
        ("INV-4",),
        ("inv-6",),
    ]
