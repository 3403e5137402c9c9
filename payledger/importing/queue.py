"""Import queue selection and batching.

The ledger imports one company and posting date per session, so READY invoices that share both form
a new batch. Invoices pushed by an earlier run stay queued in their session and form a resumed batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from payledger.functions.lists import select_struct_fields
from payledger.functions.text import clean
from payledger.functions.times import day_of
from payledger.operators.joins import join_null_safe, belonging_to
from payledger.operators.ordering import max_key_subquery, with_running_totals
from payledger.operators.paging import Page, paginate
from payledger.terms import LINE_FIGURES, Status

QUEUE_ORDER = ("company_id", "created_at", "staging_id")
DEFAULT_QUEUE_LIMIT = 100
BATCH_KEY = ("company", "batch_date", "resume_session_key")


def posting_day() -> Column:
    """Return a staged invoice's posting date: its export date, falling back to its staging date."""
    return coalesce("export_date", day_of("created_at"))


def is_queued() -> Column:
    """Return whether an invoice is READY, or PUSHED with a session to poll for results."""
    status = col("status")
    return (status == Status.READY) | (
        (status == Status.PUSHED) & isnotnull("session_key")
    )


def is_orphaned() -> Column:
    """Flag invoices left by an aborted run and never requeued: RUNNING, or PUSHED with no session."""
    status = col("status")
    return (status == Status.RUNNING) | (
        (status == Status.PUSHED) & isnull("session_key")
    )


def get_ready_queue(
    staged_invoices: DataFrame, limit: int | None = DEFAULT_QUEUE_LIMIT
) -> DataFrame:
    """Return the first `limit` queued invoices across companies (all if None), with `position`."""
    if limit is not None and limit < 1:
        raise ValueError("the queue limit must be at least 1")
    page = None if limit is None else Page(offset=0, size=limit)
    return paginate(staged_invoices.filter(is_queued()), QUEUE_ORDER, page)


def get_queued_invoices(
    staged_invoices: DataFrame, limit: int | None = None
) -> DataFrame:
    """Return the invoices for one run with the `BATCH_KEY` columns; a blank `company` is null."""
    projected_lines = select_struct_fields("staged_lines", *LINE_FIGURES)
    queued_invoices = staged_invoices.filter(is_queued()).withColumn(
        "staged_lines", projected_lines
    )
    if limit is not None:
        queue_head = get_ready_queue(
            staged_invoices.select(*QUEUE_ORDER, "status", "session_key"), limit
        )
        queued_invoices = belonging_to(queued_invoices, queue_head, "staging_id")
    return queued_invoices.withColumns(
        {
            "company": clean("company_id"),
            "batch_date": posting_day(),
            "resume_session_key": when(
                col("status") == Status.PUSHED, col("session_key")
            ),
        }
    )


def group_batches(queued_invoices: DataFrame) -> DataFrame:
    """Return one row per batch, numbered by `batch_no` in order of first appearance in the queue.

    `new_batch_no` is the running count of new batches, including the current row.
    """
    batches = (
        queued_invoices.dropna(subset="company")
        .groupBy(*BATCH_KEY)
        .agg(
            count("*").alias("invoice_count"),
            F.min(struct(*QUEUE_ORDER)).alias("first"),
        )
    )
    increments = {
        "batch_no": lit(1),
        "new_batch_no": isnull("resume_session_key").cast("int"),
    }
    numbered_batches = with_running_totals(
        batches, [f"first.{name}" for name in QUEUE_ORDER], increments
    )
    return numbered_batches.withColumn(
        "first_staging_id", col("first.staging_id")
    ).drop("first")


def assign_batch_sessions(batches: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add `session_key`: the existing key for a resumed batch, or the next unused key for a new one."""
    new_session_key = max_key_subquery(sessions, "session_key") + col("new_batch_no")
    return batches.withColumn(
        "session_key", coalesce("resume_session_key", new_session_key)
    )


def join_invoices_to_batches(
    queued_invoices: DataFrame, batches: DataFrame
) -> DataFrame:
    """Add the batch's `batch_no` and `session_key` to each queued invoice, or nulls if unbatched."""
    batch_ids = batches.select(*BATCH_KEY, "batch_no", "session_key")
    return join_null_safe(queued_invoices.drop("session_key"), batch_ids, BATCH_KEY)


def classify_company_days(queued_invoices: DataFrame) -> DataFrame:
    """Label each company and posting date as NEW, RESUMED, MULTIPLE_SESSIONS or MIXED."""
    daily_counts = (
        queued_invoices.dropna(subset="company")
        .groupBy(col("company").alias("company_id"), "batch_date")
        .agg(
            count_if(isnull("resume_session_key")).alias("ready_count"),
            count("resume_session_key").alias("pushed_count"),
            count_distinct("resume_session_key").alias("session_count"),
        )
    )
    label = (
        when(col("pushed_count") == 0, "NEW")
        .when(col("ready_count") > 0, "MIXED")
        .when(col("session_count") > 1, "MULTIPLE_SESSIONS")
        .otherwise("RESUMED")
    )
    return daily_counts.withColumn("label", label)
