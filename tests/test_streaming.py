"""Test that streaming results match batch results when input is split, reordered or replayed."""

import os
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from payledger.plans.batch_import import prepare_import
from payledger.plans.intake import VERDICTS
from payledger.sources.store import Store
from payledger.streaming import jobs, queries
from payledger.streaming.bursts import merge_bursts
from payledger.streaming.confirmations import (
    confirm_pushes,
    filter_pushes_and_responses,
)
from payledger.streaming.feeds import read_feed
from tests.compare import assert_matches_sql
from tests.messy import generate_messy_tables
from tests.tables import (
    NOON,
    RUN_AT,
    make_arrivals,
    to_arrow_table,
    make_event,
    make_df,
    payload,
    collect_tuples,
)

STREAMS = {
    "stream_intake": ("invoice_arrival", jobs.take_in_invoices, VERDICTS),
    "stream_hourly_arrivals": (
        "invoice_arrival",
        jobs.count_hourly,
        jobs.HOURLY_ARRIVALS,
    ),
    "stream_upload_bursts": ("invoice_arrival", jobs.track_bursts, jobs.UPLOAD_BURSTS),
    "stream_invoice_status": ("invoice_event", jobs.track_status, jobs.INVOICE_STATES),
    "stream_push_confirmations": (
        "invoice_event",
        jobs.track_confirmations,
        jobs.CONFIRMATIONS,
    ),
    "stream_failure_alerts": ("invoice_event", jobs.alert_on_failures, jobs.ALERTS),
}


@pytest.mark.parametrize("name", STREAMS)
def test_failure_between_commit_and_checkpoint_creates_no_duplicates(
    spark, books_with, tmp_path, name
):
    source_table, start_stream, output_table = STREAMS[name]
    tables = generate_messy_tables(seed=3)
    books = books_with(**tables)
    rows = tables[source_table]
    if name == "stream_intake":
        rows = sorted(rows, key=lambda row: row["arrival_seq"])
    original_run_once = Store.run_once

    def commit_then_fail(*args):
        original_run_once(*args)
        raise InterruptedError("stopped on purpose")

    pq.write_table(to_arrow_table(source_table, rows[:150]), tmp_path / "first.parquet")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Store, "run_once", commit_then_fail)
        start_stream(
            read_feed(spark, str(tmp_path), source_table), books
        ).awaitTermination()
    pq.write_table(
        to_arrow_table(source_table, rows[150:]), tmp_path / "second.parquet"
    )
    start_stream(
        read_feed(spark, str(tmp_path), source_table), books
    ).awaitTermination()

    output_df = books.store.read(output_table).drop(
        "existing_status", "existing_created_at", "error_codes"
    )
    assert_matches_sql(output_df, name, books.source.folder)


def test_backfill_compacts_parts_and_is_idempotent(
    spark, data_root, tmp_path, monkeypatch
):
    monkeypatch.setattr("payledger.streaming.feeds.BATCHES_PER_PART", 2)
    data_dir = str(data_root / "sf0.001")
    queries.stream_hourly_arrivals(spark, data_dir, str(tmp_path))
    rerun_df = queries.stream_hourly_arrivals(spark, data_dir, str(tmp_path))
    assert_matches_sql(rerun_df, "stream_hourly_arrivals", data_dir)
    assert len(Store(spark, str(tmp_path)).tables[jobs.HOURLY_ARRIVALS].parts) == 2


def test_reads_new_file_with_old_modification_time(spark, books_with, tmp_path):
    books = books_with()
    for seq, days_old in enumerate((0, 0, 400)):
        file = tmp_path / f"{seq}.parquet"
        pq.write_table(
            to_arrow_table("invoice_event", [make_event(seq, status="IMPORT_FAILED")]),
            file,
        )
        os.utime(file, (0, file.stat().st_mtime - days_old * 86_400))
        feed = read_feed(spark, str(tmp_path), "invoice_event")
        jobs.alert_on_failures(feed, books).awaitTermination()
    assert collect_tuples(books.store.read(jobs.ALERTS), "event_seq") == [
        (0,),
        (1,),
        (2,),
    ]


def test_late_arrival_merges_two_bursts(spark):
    def make_arrivals_df(*offset_seconds):
        rows = [("C01", NOON + timedelta(seconds=offset)) for offset in offset_seconds]
        return make_df(spark, "company_id string, received_at timestamp_ntz", rows)

    initial_bursts_df = merge_bursts(None, make_arrivals_df(0, 600, 900.000001))
    assert collect_tuples(initial_bursts_df, "arrival_count") == [(1,), (1,), (1,)]
    assert collect_tuples(
        merge_bursts(initial_bursts_df, make_arrivals_df(300)), "arrival_count"
    ) == [(1,), (3,)]


def test_micro_batch_rewrites_only_affected_bursts(spark, books_with, tmp_path):
    books = books_with()
    for batch_id, minutes in enumerate([(0, 100, 110, 200), (105,)]):
        rows = [
            row for minute in minutes for row in make_arrivals(payload(), first=minute)
        ]
        pq.write_table(
            to_arrow_table("invoice_arrival", rows), tmp_path / f"{batch_id}.parquet"
        )
        feed = read_feed(spark, str(tmp_path), "invoice_arrival")
        jobs.track_bursts(feed, books).awaitTermination()
    assert collect_tuples(books.store.read(jobs.UPLOAD_BURSTS), "arrival_count") == [
        (1,),
        (1,),
        (3,),
    ]
    rewritten_df = books.store.read(jobs.UPLOAD_BURSTS, f"{jobs.UPLOAD_BURSTS}#1")
    assert collect_tuples(rewritten_df, "arrival_count") == [(3,)]


@pytest.mark.parametrize("few_answers", [0, 20, 1000])
def test_push_confirmations_match_sql_with_skewed_keys(
    books_with, many_partitions, few_answers
):
    rng = random.Random(13)
    events = [
        make_event(
            seq,
            staging_id=rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7]),
            status=rng.choice(["PUSHED", "PUSHED", "IMPORTED", "IMPORT_FAILED"]),
            logged_at=NOON
            + timedelta(seconds=1200 * rng.randrange(12) + rng.randrange(3) / 1e6),
        )
        for seq in range(700)
    ]
    source = books_with(invoice_event=events).source
    confirmations_df = confirm_pushes(
        filter_pushes_and_responses(source["invoice_event"]), few_answers
    )
    assert_matches_sql(confirmations_df, "stream_push_confirmations", source.folder)


def test_batch_import_runs_concurrently_with_streaming_intake(
    spark, books_with, tmp_path
):
    def write_arrival_file(invoice_number: int) -> None:
        rows = make_arrivals(
            payload(invoiceNumber=invoice_number), first=invoice_number
        )
        pq.write_table(to_arrow_table("invoice_arrival", rows), tmp_path / "_draft")
        (tmp_path / "_draft").rename(tmp_path / f"{invoice_number}.parquet")

    write_arrival_file(1)
    feed = read_feed(spark, str(tmp_path), "invoice_arrival")
    query = jobs.take_in_invoices(feed, books_with(), every="1 second")
    try:
        query.processAllAvailable()
        write_arrival_file(2)
        prepare_import(books_with(), RUN_AT, limit=1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(books_with().staged(), "staging_id", "status") == [
        (1, "PUSHED"),
        (2, "READY"),
    ]
