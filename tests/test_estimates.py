"""Test approximate aggregations against exact results, and models against held-out data."""

import random
import re
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from string import ascii_lowercase

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, transform, when

from payledger.defaults import INVOICE_TRAINING_END, ORDER_TRAINING_END
from payledger.models import anomalies, coding, refusals
from payledger.models import queries as models
from payledger.plans.books import read_tables
from payledger.reports import queries as reports
from payledger.reports.spend import QUANTILES
from tests.compare import get_physical_plan, run_sql
from tests.messy import generate_messy_tables
from tests.tables import NOON, make_invoice, table, collect_tuples, write_tables


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def messy(tmp_path_factory) -> str:
    tables = generate_messy_tables(seed=4)
    outlier = {
        "home_amount": Decimal("999999999999999.9999"),
        "tran_date": datetime(2001, 1, 1),
    }
    tables["voucher"].append({"voucher_key": 999} | outlier)
    return write_tables(tmp_path_factory.mktemp("messy"), **tables)


@pytest.fixture(params=["large", "messy"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    (vouchers,) = read_tables(spark, folder, None, "voucher")
    groups = defaultdict(list)
    for amount, company, day in collect_tuples(
        vouchers, "home_amount", "company_id", "tran_date"
    ):
        if day and amount is not None:
            groups[(company or "").strip(" "), day.date().replace(day=1)].append(amount)
    rows = reports.approx_invoice_amount_quantiles(spark, folder).collect()
    assert len(rows) == len(groups)
    for row in rows:
        amounts = groups[row.company_id, row.invoice_month]
        assert row.invoice_count == len(amounts) and row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == row[name]
            ]
            assert (
                min(abs(rank - quantile * len(amounts)) for rank in ranks)
                <= len(amounts) / 100 + 1
            )


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    vouchers, lines = read_tables(spark, folder, None, "voucher", "voucher_line")
    joined_df = lines.join(vouchers.dropna(subset="tran_date"), "voucher_key")
    groups = defaultdict(list)
    for company, day, *keys in collect_tuples(
        joined_df, "company_id", "tran_date", "vendor_key", "item_key"
    ):
        for period in (f"{day:%Y-%m}", "ALL"):
            groups[(company or "").strip(" "), period].append(keys)
    rows = reports.approx_active_vendors_and_items(spark, folder).collect()
    assert len(rows) == len(groups)
    for row in rows:
        group = groups[row.company_id, row.period]
        assert row.line_count == len(group)
        for estimate, values in zip((row.vendor_count, row.item_count), zip(*group)):
            exact = len(set(values) - {None})
            assert abs(estimate - exact) <= max(2, exact / 20)


def test_similar_vendor_names_have_high_recall_and_no_false_positives(spark, folder):
    expected = run_sql("all_similar_vendor_names", folder).to_pylist()
    true_pairs = {tuple(row.values()) for row in expected}
    actual = collect_tuples(reports.similar_vendor_names(spark, folder))
    assert set(actual) <= true_pairs and len(actual) == len(set(actual)) >= 0.98 * len(
        true_pairs
    )
    assert {pair for pair in true_pairs if pair[2] == 1} <= set(actual)


def test_names_and_their_buckets_are_not_broadcast(
    spark, tmp_path, configure, monkeypatch, capsys
):
    # The synthetic names share a suffix, which causes bucket collisions and keeps the file small.
    rng = random.Random(3)
    suffix = "International Wholesale Trading Company"
    names = [
        f"{''.join(rng.choices(ascii_lowercase, k=12))} {suffix}" for _ in range(2000)
    ]
    parties = [
        {"party_key": key, "party_type": "VENDOR", "party_name": name}
        for key, name in enumerate([*names, f"{names[0]}s"])
    ]
    checkpointed_dfs = []
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: checkpointed_dfs.append(df) or checkpoint(df)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "32k"})
    pairs = reports.similar_vendor_names(spark, write_tables(tmp_path, party=parties))
    assert [row[:2] for row in pairs.collect()] == [(0, 2000)]
    for step_df in (*checkpointed_dfs, pairs):
        step_df.explain("formatted")
    stage_stats = re.findall(
        r"(\w+)QueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert {
        stage for stage, row_count in stage_stats if float(row_count) >= len(names)
    } == {"Shuffle"}


def test_account_suggestions_meet_accuracy_threshold(spark, large):
    rows = models.suggest_gl_accounts(spark, large).toPandas()
    labelled = rows.dropna(subset="actual_account")
    assert rows.predicted_account.notna().all()
    assert (labelled.actual_account == labelled.predicted_account).mean() >= 0.75


@pytest.fixture
def coded_lines(spark):
    """Build 40 training invoices (one item and account each) and 200 later ones with the same items."""

    def make_coded_invoice(key: int) -> dict:
        line = {
            "item_id": f"I{key % 40}",
            "description": "Goods",
            "gl_account_key": key % 40,
        }
        created_at = datetime(2024, 3 if key < 40 else 11, 1)
        return make_invoice(key, created_at=created_at, staged_lines=[line])

    accounts = [
        {"gl_account_key": key, "gl_account_number": f"{key}-1"} for key in range(40)
    ]
    invoices = table(
        spark, "staged_invoice", [make_coded_invoice(key) for key in range(240)]
    )
    return invoices, table(spark, "gl_account", accounts)


def test_line_account_cross_product_is_not_shuffled(coded_lines, capsys):
    suggestions = coding.suggest_accounts(*coded_lines, INVOICE_TRAINING_END)
    assert (
        sum(
            row.actual_account == row.predicted_account for row in suggestions.collect()
        )
        == 200
    )
    suggestions.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    features_per_line = 4
    assert max(map(float, shuffle_row_counts)) <= 200 * features_per_line


@pytest.mark.parametrize("broadcast_votes", [0, 400])
def test_scoring_is_repartitioned_without_changing_predictions(
    coded_lines, monkeypatch, broadcast_votes
):
    monkeypatch.setattr(coding, "BROADCAST_VOTES", broadcast_votes)
    monkeypatch.setattr(coding, "TALLIES_PER_TASK", 500)
    suggestions = coding.suggest_accounts(*coded_lines, INVOICE_TRAINING_END)
    predicted = {row.staging_id: row.predicted_account for row in suggestions.collect()}
    assert predicted == {key: str(key % 40) for key in range(40, 240)}
    assert "17), REPARTITION_BY_NUM" in get_physical_plan(suggestions)


def test_no_account_is_suggested_without_training_lines(coded_lines):
    suggestions = coding.suggest_accounts(*coded_lines, "2020-01-01")
    assert collect_tuples(suggestions, "predicted_account") == [(None,)] * 240


def test_import_failure_scores_meet_auc_threshold(spark, large):
    rows = (
        models.predict_import_failure(spark, large)
        .dropna(subset="actual_failed")
        .toPandas()
    )
    n_failed = rows.actual_failed.sum()
    rank_sum = rows.failure_score.rank()[rows.actual_failed].sum()
    auc = (rank_sum - n_failed * (n_failed + 1) / 2) / (
        n_failed * (len(rows) - n_failed)
    )
    assert auc >= 0.72


def test_delivery_predictions_beat_median_baseline(spark, large):
    all_orders = models.predict_delivery_days(spark, large, "1900-01-01").toPandas()
    holdout = models.predict_delivery_days(spark, large, ORDER_TRAINING_END).toPandas()
    median = all_orders.actual_days[~all_orders.po_key.isin(holdout.po_key)].median()
    mae = (holdout.actual_days - holdout.predicted_days).abs().mean()
    assert mae <= 0.75 * (holdout.actual_days - median).abs().mean()


def test_holdout_labels_do_not_leak_into_predictions(spark, data_root):
    folder = data_root / "sf0.01"
    staged, accounts = read_tables(spark, folder, None, "staged_invoice", "gl_account")
    is_holdout = col("created_at") >= INVOICE_TRAINING_END.isoformat()
    masked_lines = transform(
        "staged_lines", lambda line: line.withField("gl_account_key", lit(0))
    )
    for predict, label, placeholder, columns in (
        (
            coding.suggest_accounts,
            "staged_lines",
            masked_lines,
            ("line_index", "predicted_account"),
        ),
        (refusals.score_refusal_risk, "status", lit("READY"), ("failure_score",)),
    ):
        masked = staged.withColumn(
            label, when(is_holdout, placeholder).otherwise(col(label))
        )
        with_labels, without_labels = (
            collect_tuples(
                predict(invoices, accounts, INVOICE_TRAINING_END),
                "staging_id",
                *columns,
            )
            for invoices in (staged, masked)
        )
        pd.testing.assert_frame_equal(
            pd.DataFrame(with_labels), pd.DataFrame(without_labels)
        )


def test_models_return_valid_values_for_messy_data(spark, messy):
    assert (
        models.suggest_gl_accounts(spark, messy)
        .toPandas()
        .predicted_account.notna()
        .all()
    )
    assert (
        models.predict_import_failure(spark, messy)
        .toPandas()
        .failure_score.between(0, 1)
        .all()
    )
    lead_times = models.predict_delivery_days(spark, messy).toPandas()
    assert lead_times.predicted_days.between(0, 999).all()
    assert (
        models.score_unusual_invoices(spark, messy)
        .toPandas()
        .score.between(0, 999)
        .all()
    )


def test_injected_anomalies_are_flagged_for_review(spark):
    rng = random.Random(17)
    vouchers = [
        {
            "voucher_key": key,
            "vendor_key": key % 3,
            "home_amount": Decimal(rng.randrange(80, 120) * 10 ** (key % 3)),
            "tran_date": NOON,
            "due_date": NOON + timedelta(days=30),
            "created_at": NOON + timedelta(days=rng.randrange(1, 4)),
        }
        for key in range(300)
    ]
    lines = [
        {"voucher_line_key": k, "voucher_key": k, "item_key": k % 6} for k in range(300)
    ]
    vouchers[0]["home_amount"] *= 100
    vouchers[1]["created_at"] += timedelta(days=200)
    lines[2]["item_key"] = 0
    scored = anomalies.score_invoices(
        table(spark, "voucher", vouchers), table(spark, "voucher_line", lines)
    )
    flagged = collect_tuples(scored.where("needs_review"), "voucher_key", "main_reason")
    assert flagged == [(0, "AMOUNT"), (1, "TIMING"), (2, "ITEMS")]
