"""Predicts purchase order lead time, in days from order to first delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, expm1, log1p, when

from payledger.functions.money import zero_if_null
from payledger.functions.times import TimeLike, day_of, time_literal
from payledger.operators.joins import join_null_safe
from payledger.session import materialize

# Lead times vary far more between vendors than within one, so the global prior has a low weight.
_PRIOR_ORDERS = 0.3


def predict_lead_times(
    orders: DataFrame,
    order_lines: DataFrame,
    receipt_lines: DataFrame,
    training_end: TimeLike,
) -> DataFrame:
    """Estimate vendor lead times from orders before `training_end` and apply them to later orders.

    The estimate is a mean in log space, which limits the effect of one very late delivery. It is
    shrunk towards the global mean for vendors with little history.
    """
    first_receipts = (
        receipt_lines.join(order_lines.select("po_line_key", "po_key"), "po_line_key")
        .groupBy("po_key")
        .agg(F.min(day_of("tran_date")).alias("first_receipt"))
    )
    lead_days = datediff("first_receipt", day_of("tran_date"))
    lead_times = materialize(
        orders.dropna(subset="tran_date")
        .join(first_receipts, "po_key", "left")
        .select(
            "po_key",
            "vendor_key",
            (col("tran_date") < time_literal(training_end)).alias("is_training"),
            when(lead_days >= 0, lead_days).alias("actual_days"),
        )
    )
    training_orders = lead_times.filter("is_training")
    log_days = log1p("actual_days")
    vendor_stats = training_orders.groupBy("vendor_key").agg(
        count(log_days).alias("orders"), F.sum(log_days).alias("pace_sum")
    )
    global_mean = training_orders.agg(zero_if_null(avg(log_days))).scalar()
    smoothed_mean = (zero_if_null("pace_sum") + global_mean * _PRIOR_ORDERS) / (
        zero_if_null("orders") + _PRIOR_ORDERS
    )
    return join_null_safe(
        lead_times.filter(~col("is_training")), vendor_stats, ["vendor_key"]
    ).select("po_key", "actual_days", expm1(smoothed_mean).alias("predicted_days"))
