"""Streaming jobs. Each takes a stream from any source and maintains one result table.

`every` is the trigger interval; without it a job processes the available data and stops.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, upper, window
from pyspark.sql.streaming import StreamingQuery

from payledger.functions.money import sum_amounts
from payledger.functions.text import clean, or_empty
from payledger.importing.outcomes import INVOICE_COLUMNS
from payledger.importing.status import latest_state_aggregates, filter_status_changes
from payledger.intake.payloads import parse_invoices
from payledger.operators.flatten import with_pushdown_barrier
from payledger.operators.joins import optional_lookup, build_prefilter
from payledger.plans.books import JobContext
from payledger.plans.intake import VERDICTS, take_in
from payledger.sources.store import Run
from payledger.streaming.bursts import (
    BURST_KEY,
    get_burst_changes,
    burst_overlap_filter,
)
from payledger.streaming.confirmations import (
    get_changes_to_reprocess,
    confirm_pushes,
    filter_pushes_and_responses,
)
from payledger.streaming.feeds import start_batch_writer
from payledger.terms import EventKind, Status

INVOICE_STATES = "invoice_state"
HOURLY_ARRIVALS = "hourly_arrivals"
UPLOAD_BURSTS = "upload_burst"
CONFIRMATIONS = "push_confirmation"
PUSH_HISTORY = "push_history"
ALERTS = "failure_alert"


def take_in_invoices(
    arrivals: DataFrame, books: JobContext, every: str | None = None
) -> StreamingQuery:
    """Run intake on each micro-batch, deduplicating against the staging table.

    Verdicts and ids match a single batch run as long as batches follow `arrival_seq` order.
    """
    return start_batch_writer(
        arrivals, books.store, VERDICTS, partial(take_in, books), every
    )


def count_hourly(
    arrivals: DataFrame, books: JobContext, every: str | None = None
) -> StreamingQuery:
    """Maintain arrival counts and total amounts per clock hour and company."""
    hour_start = window("received_at", "1 hour")["start"]
    hourly_totals = (
        parse_invoices(arrivals, books.json_names, only=("company_id", "total_amount"))
        .groupBy(
            hour_start.alias("hour_start"),
            or_empty(_normalized_company_id()).alias("company_id"),
        )
        .agg(
            count("*").alias("arrival_count"),
            count("reject_reason").alias("rejected_count"),
            sum_amounts("total_amount").alias("amount_total"),
        )
    )

    def write_batch(run: Run, updates: DataFrame) -> None:
        run.upsert(HOURLY_ARRIVALS, updates, ["hour_start", "company_id"])

    return start_batch_writer(
        hourly_totals, books.store, HOURLY_ARRIVALS, write_batch, every
    )


def track_bursts(
    arrivals: DataFrame, books: JobContext, every: str | None = None
) -> StreamingQuery:
    """Sessionize each company's arrivals into upload bursts."""
    parsed = parse_invoices(arrivals, books.json_names, only=("company_id",))
    company_arrivals = parsed.select(
        with_pushdown_barrier(_normalized_company_id()).alias("company_id"),
        "received_at",
    )

    def write_batch(run: Run, batch: DataFrame) -> None:
        batch = run.keep(batch.dropna())
        overlaps_batch = burst_overlap_filter(batch)
        existing_bursts = books.store.find(
            UPLOAD_BURSTS, lambda bursts: bursts.filter(overlaps_batch)
        )
        run.upsert(UPLOAD_BURSTS, get_burst_changes(existing_bursts, batch), BURST_KEY)

    return start_batch_writer(
        company_arrivals, books.store, UPLOAD_BURSTS, write_batch, every
    )


def track_status(
    events: DataFrame, books: JobContext, every: str | None = None
) -> StreamingQuery:
    """Maintain each invoice's latest state. A late change never overwrites a newer value."""
    states = (
        filter_status_changes(events)
        .groupBy("staging_id")
        .agg(*latest_state_aggregates())
    )

    def write_batch(run: Run, updates: DataFrame) -> None:
        run.upsert(INVOICE_STATES, updates, ["staging_id"])

    return start_batch_writer(states, books.store, INVOICE_STATES, write_batch, every)


def track_confirmations(
    events: DataFrame, books: JobContext, every: str | None = None
) -> StreamingQuery:
    """Upsert each push with its response. A late-arriving response corrects the stored row."""

    def write_batch(run: Run, batch: DataFrame) -> None:
        run.append(PUSH_HISTORY, batch)
        changes = run.read_back(PUSH_HISTORY)
        history = books.store.find(PUSH_HISTORY)
        if history is not None:
            changes = get_changes_to_reprocess(history, changes)
        run.upsert(
            CONFIRMATIONS, confirm_pushes(run.keep(changes.distinct())), ["event_seq"]
        )

    return start_batch_writer(
        filter_pushes_and_responses(events),
        books.store,
        CONFIRMATIONS,
        write_batch,
        every,
    )


def alert_on_failures(
    events: DataFrame, books: JobContext, every: str | None = None
) -> StreamingQuery:
    """Append one alert per failure with the invoice's details, deduplicating redelivered events."""
    is_failure = (col("kind") == EventKind.STATUS) & col("status").isin(
        *Status.FAILURES
    )
    failures = events.filter(is_failure).select(
        "event_seq", "staging_id", "logged_at", "status", "message"
    )

    def write_batch(run: Run, batch: DataFrame) -> None:
        new_failures = run.keep(
            books.store.unseen(ALERTS, batch.distinct(), ["event_seq"])
        )
        invoices = books.staged(sieve=build_prefilter(new_failures, ["staging_id"]))
        invoices = invoices.select(*INVOICE_COLUMNS, "total_amount")
        run.append(
            ALERTS, optional_lookup(new_failures, invoices, "staging_id", "event_seq")
        )

    return start_batch_writer(failures, books.store, ALERTS, write_batch, every)


def _normalized_company_id() -> Column:
    return upper(clean("company_id"))
