"""Import workflow reports: status transitions, stuck invoices, backlog and ledger errors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    regexp_replace,
    sequence,
    stack,
    struct,
)

from payledger.functions import alias_columns
from payledger.functions.lists import select_struct_fields
from payledger.functions.text import normalize_group_label
from payledger.functions.times import (
    TimeLike,
    day_of,
    days_until,
    epoch_micros,
    time_literal,
)
from payledger.importing.queue import is_orphaned
from payledger.importing.status import (
    apply_changes,
    aggregate_change_feed,
    filter_status_changes,
)
from payledger.operators.joins import join_null_safe
from payledger.operators.ordering import with_running_totals, with_previous_value
from payledger.session import materialize
from payledger.terms import Status

# Status transitions made by the import. A requeue can also reset any status to READY.
ALLOWED_TRANSITIONS = {
    Status.READY: (Status.RUNNING, Status.STAGING_FAILED),
    Status.RUNNING: (Status.PUSHED, Status.STAGING_FAILED),
    Status.PUSHED: (
        Status.PUSHED,
        Status.IMPORTED,
        Status.IMPORT_FAILED,
        Status.STAGING_FAILED,
    ),
}


def compute_transition_stats(events: DataFrame) -> DataFrame:
    """Compute the frequency, invoice count, and median and max duration of each status transition.

    The data is skewed across a few status pairs, so the exact median uses a running count over the
    durations instead of an aggregate that would collect them in memory.
    """
    changes = _non_null_status_changes(events).select(
        "staging_id", "event_seq", "status", "logged_at"
    )
    lagged_changes = with_previous_value(
        changes.distinct(),
        ["event_seq"],
        struct("status", "logged_at"),
        "before",
        ["staging_id"],
    )
    group_cols = ["from_status", "to_status"]
    transitions = materialize(
        lagged_changes.dropna(subset="before").select(
            "staging_id",
            *alias_columns(from_status="before.status", to_status="status"),
            (epoch_micros("logged_at") - epoch_micros("before.logged_at")).alias(
                "micros"
            ),
        )
    )
    totals = materialize(
        transitions.groupBy(group_cols).agg(
            count("*").alias("move_count"),
            count_distinct("staging_id").alias("invoice_count"),
            F.max("micros").alias("max_micros"),
        )
    )
    duration_counts = transitions.groupBy(*group_cols, "micros").count()
    cumulative_counts = with_running_totals(
        duration_counts, ["micros"], {"reached": col("count")}, by=group_cols
    )
    is_allowed = col("to_status") == Status.READY
    for from_status, to_statuses in ALLOWED_TRANSITIONS.items():
        is_allowed |= (col("from_status") == from_status) & col("to_status").isin(
            *to_statuses
        )
    return (
        join_null_safe(cumulative_counts, totals, group_cols)
        .filter(col("reached") * 2 >= col("move_count"))
        .groupBy(
            *group_cols, is_allowed.alias("allowed"), "move_count", "invoice_count"
        )
        .agg(
            F.min("micros").alias("median_micros"),
            F.max("max_micros").alias("max_micros"),
        )
    )


def find_stuck_invoices(
    staged: DataFrame, events: DataFrame, as_of: TimeLike
) -> DataFrame:
    """Return invoices that are RUNNING, or PUSHED without a session, and so are never requeued."""
    stuck_since = coalesce("processed_at", "created_at")
    return (
        apply_changes(staged, aggregate_change_feed(staged, events), "left")
        .filter(is_orphaned())
        .select(
            "staging_id",
            "company_id",
            "invoice_number",
            "total_amount",
            "status",
            "session_key",
            *alias_columns(
                stranded_since=stuck_since, age_days=days_until(stuck_since, as_of)
            ),
        )
    )


def count_backlog(
    events: DataFrame, first_day: TimeLike, last_day: TimeLike
) -> DataFrame:
    """Count the invoices in each status at the end of each day.

    Each change emits +1 for the new status and -1 for the previous one, and the counts are running
    sums of these deltas. Events are first reduced to one row per invoice and day, so window
    partition size is bounded by the number of days in the range.
    """
    changes = _non_null_status_changes(events)
    start_date = day_of(time_literal(first_day))
    end_date = day_of(time_literal(last_day))
    backlog_date = greatest(day_of("logged_at"), start_date).alias("backlog_date")
    daily_latest = (
        changes.filter(day_of("logged_at") <= end_date)
        .groupBy("staging_id", backlog_date)
        .agg(F.max(struct("event_seq", "status")).alias("latest"))
    )
    invoice_window = Window.partitionBy("staging_id").orderBy("backlog_date")
    daily_statuses = daily_latest.select(
        "backlog_date",
        *(
            F.max("latest")
            .over(invoice_window.rowsBetween(Window.unboundedPreceding, frame_end))
            .alias(name)
            for name, frame_end in (("today", Window.currentRow), ("before", -1))
        ),
    )
    delta_expr = stack(lit(2), "today.status", lit(1), "before.status", lit(-1))
    deltas = daily_statuses.select(
        "backlog_date", delta_expr.alias("status", "step")
    ).dropna()
    all_dates = explode(sequence(start_date, end_date)).alias("backlog_date")
    date_spine = changes.select("status").distinct().select(all_dates, "status", lit(0))
    status_window = Window.partitionBy("status").orderBy("backlog_date")
    return (
        deltas.union(date_spine)
        .groupBy("backlog_date", "status")
        .agg(F.sum(F.sum("step")).over(status_window).alias("invoice_count"))
    )


def rank_errors(sessions: DataFrame) -> DataFrame:
    """Rank fatal ledger log messages by frequency per company, masking quoted text and numbers."""
    log_rows = select_struct_fields("log_rows", "status", "log_comment")
    entries = sessions.select("session_key", "company_id", inline(log_rows))
    fatal_entries = entries.filter(
        (col("status") == "Fatal") & (col("log_comment") != "")
    )
    pattern = regexp_replace(
        regexp_replace("log_comment", "'[^']*'", "?"), "[0-9]+", "#"
    )
    error_counts = fatal_entries.groupBy(
        *alias_columns(company_id=normalize_group_label("company_id"), pattern=pattern)
    ).agg(
        count("*").alias("entry_count"),
        count_distinct("session_key").alias("session_count"),
    )
    sort_cols = [desc("entry_count"), "pattern"]
    return with_running_totals(
        error_counts, sort_cols, {"error_rank": lit(1)}, by=["company_id"]
    )


def _non_null_status_changes(events: DataFrame) -> DataFrame:
    return filter_status_changes(events).filter(isnotnull("status"))
