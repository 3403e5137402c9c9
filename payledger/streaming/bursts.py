"""Sessionize each company's arrivals into upload bursts separated by an inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    isnull,
    lit,
)

from payledger.functions.times import epoch_micros, time_literal
from payledger.sources.store import TOMBSTONE_COLUMN

SESSION_GAP_MICROS = 5 * 60 * 1_000_000
BURST_KEY = ["company_id", "first_at"]


def merge_bursts(
    bursts: DataFrame | None, arrivals: DataFrame, gap_micros: int = SESSION_GAP_MICROS
) -> DataFrame:
    """Merge new arrivals into the existing bursts, extending or combining bursts as needed.

    A session window would send all of a large company's arrivals to one task. To avoid that skew,
    arrivals are pre-aggregated into time buckets as wide as the gap, so no bucket spans two bursts.
    The number of rows to sort per company is then bounded by the time range, not the data volume.
    """
    time_bucket = floor(epoch_micros("received_at") / gap_micros)
    intervals = arrivals.groupBy("company_id", time_bucket.alias("slot")).agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        count("*").alias("arrival_count"),
    )
    intervals = (
        intervals.drop("slot")
        if bursts is None
        else intervals.drop("slot").unionByName(bursts)
    )
    company_window = Window.partitionBy("company_id").orderBy("first_at", "last_at")
    previous_max_end = F.max("last_at").over(
        company_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = epoch_micros("first_at") - epoch_micros(previous_max_end) > gap_micros
    return (
        intervals.withColumn("paused", exceeds_gap)
        .withColumn("burst_no", count_if("paused").over(company_window))
        .groupBy("company_id", "burst_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("arrival_count").alias("arrival_count"),
        )
        .drop("burst_no")
    )


def burst_overlap_filter(
    arrivals: DataFrame, gap_micros: int = SESSION_GAP_MICROS
) -> Column:
    """Return a predicate for bursts that overlap the arrivals' time range, padded by the gap."""
    gap = expr(f"INTERVAL {gap_micros} MICROSECONDS")
    earliest, latest = arrivals.agg(F.min("received_at"), F.max("received_at")).first()
    meets_lower_bound = col("last_at") >= time_literal(earliest) - gap
    return meets_lower_bound & (col("first_at") <= time_literal(latest) + gap)


def get_burst_changes(bursts: DataFrame | None, arrivals: DataFrame) -> DataFrame:
    """Return new and updated bursts, plus tombstones for bursts merged into others."""
    merged_df = merge_bursts(bursts, arrivals).withColumn(TOMBSTONE_COLUMN, lit(False))
    if bursts is None:
        return merged_df
    existing_df = bursts.withColumnsRenamed(
        {"last_at": "ended_at", "arrival_count": "known_count"}
    )
    joined_df = merged_df.join(existing_df, BURST_KEY, "full")
    return joined_df.filter(
        ~col("arrival_count").eqNullSafe(col("known_count"))
    ).select(
        *BURST_KEY,
        coalesce("last_at", "ended_at").alias("last_at"),
        "arrival_count",
        isnull("arrival_count").alias(TOMBSTONE_COLUMN),
    )
