"""Match each push to the ledger's first response within one hour.

"First" is by `event_seq`, while the hour is measured on `logged_at`, and the two orders can differ.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    sequence,
    when,
)

from payledger.functions import alias_columns
from payledger.functions.times import epoch_micros
from payledger.importing.status import filter_status_changes
from payledger.operators.joins import join_null_safe
from payledger.operators.ordering import with_previous_value
from payledger.terms import Status

CONFIRMATION_TIMEOUT = timedelta(hours=1)
CONFIRMATION_TIMEOUT_MICROS = CONFIRMATION_TIMEOUT // timedelta(microseconds=1)

# Skew threshold: use a plain pairwise join up to this many responses per invoice and hour.
MAX_PAIRWISE_RESPONSES = 1_000

_HOUR_BUCKET_KEY = ["staging_id", "hour"]


def filter_pushes_and_responses(events: DataFrame) -> DataFrame:
    """Return the status changes that record a push to the ledger or the ledger's response."""
    is_relevant = col("status").isin(
        Status.PUSHED, Status.IMPORTED, Status.IMPORT_FAILED
    )
    changes = filter_status_changes(events).filter(is_relevant)
    return changes.select("event_seq", "staging_id", "logged_at", "status")


def get_changes_to_reprocess(history: DataFrame, new_changes: DataFrame) -> DataFrame:
    """Return the new changes, the earlier pushes they could confirm, and all responses to either.

    Only the same invoices within an hour of the new changes are needed, so old files are skipped.
    """
    logged_at = col("logged_at")
    timeout = lit(CONFIRMATION_TIMEOUT)
    min_ts, max_ts = (
        new_changes.agg(agg_fn(logged_at)).scalar() for agg_fn in (F.min, F.max)
    )
    in_range = history.filter(logged_at.between(min_ts - timeout, max_ts + timeout))
    in_range = in_range.filter((logged_at <= max_ts) | (col("status") != Status.PUSHED))
    affected_ids = new_changes.select("staging_id").distinct()
    return new_changes.unionByName(
        join_null_safe(in_range, affected_ids, ["staging_id"], "left_semi")
    )


def confirm_pushes(
    changes: DataFrame, skew_threshold: int = MAX_PAIRWISE_RESPONSES
) -> DataFrame:
    """Return one row per push, with its first response or the outcome UNANSWERED.

    `changes` must be deduplicated. Each push is joined to its invoice's responses in the same clock
    hour and the next. Hours with more than `skew_threshold` responses for an invoice use time
    bucketing instead of a pairwise join, with the same result.
    """
    with_micros = changes.withColumn("at", epoch_micros("logged_at"))
    is_push = col("status") == Status.PUSHED
    hour = floor(col("at") / CONFIRMATION_TIMEOUT_MICROS)
    responses = with_micros.filter(~is_push).select(
        "staging_id", *alias_columns(hour=hour, answer_at="at", answer_seq="event_seq")
    )
    pushes = with_micros.filter(is_push)
    push_hours = pushes.withColumn("hour", explode(array(hour, hour + 1)))

    hot_keys = (
        responses.groupBy(_HOUR_BUCKET_KEY)
        .count()
        .filter(col("count") > skew_threshold)
    )
    if hot_keys.isEmpty():
        candidates = _match_pairwise(push_hours, responses)
    else:
        skewed_dfs = (
            join_null_safe(df, hot_keys, _HOUR_BUCKET_KEY, "left_semi")
            for df in (push_hours, responses)
        )
        candidates = _match_pairwise(
            push_hours,
            join_null_safe(responses, hot_keys, _HOUR_BUCKET_KEY, "left_anti"),
        )
        candidates = candidates.unionByName(_match_by_time_buckets(*skewed_dfs))
    outcomes = changes.filter(~is_push).select(
        *alias_columns(
            answer_seq="event_seq", answered_at="logged_at", outcome="status"
        )
    )
    first_responses = candidates.groupBy("event_seq").agg(
        F.min("answer_seq").alias("answer_seq")
    )
    return pushes.join(
        first_responses.join(outcomes, "answer_seq"), "event_seq", "left"
    ).select(
        "event_seq",
        "staging_id",
        col("logged_at").alias("pushed_at"),
        "answer_seq",
        "answered_at",
        coalesce("outcome", lit("UNANSWERED")).alias("outcome"),
    )


def _match_pairwise(pushes: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each push to every subsequent response within the timeout."""
    within_timeout = (col("answer_at") - col("at")).between(
        0, CONFIRMATION_TIMEOUT_MICROS
    )
    follows_push = col("answer_seq") > col("event_seq")
    return (
        pushes.join(responses, _HOUR_BUCKET_KEY)
        .filter(within_timeout & follows_push)
        .select("event_seq", "answer_seq")
    )


def _match_by_time_buckets(pushes: DataFrame, responses: DataFrame) -> DataFrame:
    """Return a few candidate responses per push, including its first, without a pairwise join.

    Each hour is split into aligned buckets of 1, 2, 4, ... microseconds (dyadic intervals). A
    response falls in one bucket per level. A push's timeout window spans a suffix or prefix of the
    hour, which is covered exactly by at most one bucket per level. Every response in such a bucket
    meets the time condition, so only the next one by `event_seq` is needed.
    """
    max_level = CONFIRMATION_TIMEOUT_MICROS.bit_length()
    levels = explode(sequence(lit(0), lit(max_level)))
    bucket_key = [*_HOUR_BUCKET_KEY, "level", "cell"]
    hour_start = col("hour") * CONFIRMATION_TIMEOUT_MICROS

    def to_bucket(micros: Column) -> Column:
        return call_function("shiftright", micros, col("level"))

    push_offset = col("at") - hour_start
    start_bucket = -to_bucket(-greatest(push_offset, lit(0)))
    stop_bucket = to_bucket(
        when(push_offset < 0, push_offset + CONFIRMATION_TIMEOUT_MICROS + 1).otherwise(
            1 << max_level
        )
    )
    # A boundary bucket is needed unless its parent bucket also fits inside the window.
    bucket = when(start_bucket % 2 == 1, start_bucket).when(
        stop_bucket % 2 == 1, stop_bucket - 1
    )
    push_buckets = (
        pushes.withColumn("level", levels)
        .filter((start_bucket < stop_bucket) & bucket.isNotNull())
        .withColumn("cell", bucket)
        .select(*bucket_key, "event_seq")
    )
    response_buckets = (
        responses.withColumn("level", levels)
        .withColumn("cell", to_bucket(col("answer_at") - hour_start))
        .select(*bucket_key, col("answer_seq").alias("event_seq"), "answer_seq")
    )
    combined = response_buckets.unionByName(push_buckets, allowMissingColumns=True)
    with_next_seq = with_previous_value(
        combined, [desc("event_seq")], col("answer_seq"), "next_seq", by=bucket_key
    )
    return with_next_seq.filter(isnull("answer_seq")).select(
        "event_seq", *alias_columns(answer_seq="next_seq")
    )
