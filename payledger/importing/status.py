"""Derive invoice state from change events that may be late, duplicated or out of order.

Changes are partial updates in which null means "unchanged", so each field independently takes its
latest non-null value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from payledger.sources.schemas import SCHEMAS
from payledger.terms import EventKind

STATE_COLUMNS = ("status", "session_key", "voucher_key", "message", "processed_at")
# High-water mark on a stored invoice: feed changes up to this `event_seq` predate a job's update.
PASSED = "passed_seq"


def filter_status_changes(events: DataFrame) -> DataFrame:
    """Return the invoice status change events, including duplicates."""
    return events.filter((col("kind") == EventKind.STATUS) & isnotnull("staging_id"))


def latest_state_aggregates() -> list[Column]:
    """Return aggregates for an invoice's latest state, unaffected by duplicates or arrival order."""
    latest_values = [
        max_by(name, when(isnotnull(name), col("event_seq"))).alias(name)
        for name in STATE_COLUMNS
    ]
    return [*latest_values, F.max("event_seq").alias("last_event_seq")]


def count_changes(events: DataFrame) -> DataFrame:
    """Compute `change_count` and `last_event_seq` per invoice from its deduplicated changes."""
    changes = filter_status_changes(events).select("staging_id", "event_seq").distinct()
    return changes.groupBy("staging_id").agg(
        count("*").alias("change_count"), F.max("event_seq").alias("last_event_seq")
    )


def outcomes_to_changes(outcomes: DataFrame) -> DataFrame:
    """Convert outcomes to changes, filling missing state columns with null ("unchanged")."""
    schema = SCHEMAS["staged_invoice"]
    null_columns = {
        name: lit(None).cast(schema[name].dataType)
        for name in STATE_COLUMNS
        if name not in outcomes.columns
    }
    return outcomes.withColumns(null_columns).select("staging_id", *STATE_COLUMNS)


def aggregate_change_feed(staged: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate to one change per invoice, skipping events up to any `PASSED` high-water mark."""
    changes = filter_status_changes(events)
    if PASSED in staged.columns:
        changes = changes.join(
            staged.select("staging_id", PASSED).dropna(), "staging_id", "left"
        )
        changes = changes.filter(isnull(PASSED) | (col("event_seq") > col(PASSED)))
    return (
        changes.groupBy("staging_id")
        .agg(*latest_state_aggregates())
        .drop("last_event_seq")
    )


def merge_change_feed(staged: DataFrame, events: DataFrame) -> DataFrame:
    """Apply the change feed and return only the staged invoices whose state changed."""
    merged = apply_changes(
        staged.withColumn("before", struct(*STATE_COLUMNS)),
        aggregate_change_feed(staged, events),
    )
    return merged.filter(struct(*STATE_COLUMNS) != col("before")).drop("before")


def apply_changes(
    staged: DataFrame, changes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Apply `changes` (at most one per invoice). `how="left"` also keeps invoices without one."""
    incoming = changes.withColumnsRenamed(
        {name: f"new_{name}" for name in STATE_COLUMNS}
    )
    return (
        staged.join(incoming, "staging_id", how)
        .withColumns({name: coalesce(f"new_{name}", name) for name in STATE_COLUMNS})
        .drop(*(f"new_{name}" for name in STATE_COLUMNS))
    )
