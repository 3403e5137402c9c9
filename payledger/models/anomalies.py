"""Anomaly scoring of posted invoices against the same vendor's other invoices.

Each invoice is compared with leave-one-out statistics, so an outlier cannot mask itself by skewing
its own baseline. Statistics for vendors with little history are shrunk towards the global ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from payledger.functions import alias_columns
from payledger.functions.times import day_of
from payledger.operators.joins import join_null_safe
from payledger.session import materialize

REVIEW_THRESHOLD = 3.5

# Weight of the global prior in each vendor's statistics, as a number of invoices.
_PRIOR_INVOICES = 1
# Variance floor that keeps scores finite for vendors with constant values.
_MIN_VARIANCE = 0.01


def score_invoices(vouchers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return amount, timing and item anomaly scores for each voucher, in standard deviations.

    `score` is the highest of the three and `main_reason` identifies it. `needs_review` is true when
    the score is at least `REVIEW_THRESHOLD`.
    """
    features = {
        "amount": _signed_log(F.abs(coalesce("home_amount", "tran_amount"))),
        "terms": _signed_log(datediff(day_of("due_date"), day_of("tran_date"))),
        "entry_lag": _signed_log(datediff(day_of("created_at"), day_of("tran_date"))),
        "new_items": col("new_items"),
    }
    voucher_features = materialize(
        vouchers.join(
            _compute_new_item_share(vouchers, lines), "voucher_key", "left"
        ).select("voucher_key", "vendor_key", "home_amount", *alias_columns(**features))
    )
    stats = struct(*(_moments(name).alias(name) for name in features))
    vendor_stats = voucher_features.groupBy("vendor_key").agg(stats.alias("vendor"))
    with_stats = join_null_safe(
        voucher_features, vendor_stats, ["vendor_key"]
    ).withColumn("everyone", voucher_features.agg(stats).scalar())
    scored = with_stats.select(
        "voucher_key",
        "vendor_key",
        "home_amount",
        _anomaly_score(F.abs(_z_score("amount"))).alias("amount_score"),
        _anomaly_score(F.abs(_z_score("terms")), F.abs(_z_score("entry_lag"))).alias(
            "timing_score"
        ),
        _anomaly_score(_equivalent_z_score("new_items")).alias("item_score"),
    )
    score = greatest("amount_score", "timing_score", "item_score")
    reason = (
        when(col("amount_score") == score, "AMOUNT")
        .when(col("timing_score") == score, "TIMING")
        .otherwise("ITEMS")
    )
    return scored.withColumns(
        {
            "score": score,
            "main_reason": reason,
            "needs_review": score >= REVIEW_THRESHOLD,
        }
    )


def _compute_new_item_share(vouchers: DataFrame, lines: DataFrame) -> DataFrame:
    """For each voucher with items, return the fraction not billed on its vendor's other vouchers."""
    billed_items = lines.select("voucher_key", "item_key").dropna().distinct()
    billed_items = billed_items.join(
        vouchers.select("voucher_key", "vendor_key"), "voucher_key"
    )
    item_counts = billed_items.groupBy("vendor_key", "item_key").count()
    return (
        join_null_safe(billed_items, item_counts, ["vendor_key", "item_key"])
        .groupBy("voucher_key")
        .agg(avg((col("count") == 1).cast("int")).alias("new_items"))
    )


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value))


def _moments(name: str) -> Column:
    value = col(name)
    return struct(
        *alias_columns(n=count(value), sum=F.sum(value), squares=F.sum(value * value))
    )


def _leave_one_out_mean(name: str, moment: str, excluded_value: Column) -> Column:
    vendor_stats = col("vendor")[name]
    global_stats = col("everyone")[name]
    prior = try_divide(global_stats[moment], global_stats["n"]) * _PRIOR_INVOICES
    return try_divide(
        vendor_stats[moment] - excluded_value + prior,
        vendor_stats["n"] - 1 + _PRIOR_INVOICES,
    )


def _z_score(name: str) -> Column:
    value = col(name)
    mean = _leave_one_out_mean(name, "sum", value)
    variance = _leave_one_out_mean(name, "squares", value * value) - mean * mean
    return (value - mean) / sqrt(greatest(variance, lit(_MIN_VARIANCE)))


def _equivalent_z_score(name: str) -> Column:
    """Convert a mostly zero fraction to a z-score with roughly the same tail probability."""
    share = col(name)
    expected_share = least(_leave_one_out_mean(name, "sum", share), lit(1.0))
    return sqrt(-2 * share * log(expected_share))


def _anomaly_score(*z_scores: Column) -> Column:
    return F.round(greatest(lit(0.0), *z_scores), 4)
