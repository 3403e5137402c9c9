"""Forecasts each vendor's monthly spend with a least-squares linear trend."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    isnotnull,
    lit,
    months_between,
    sequence,
)

from payledger.functions.money import sum_amounts
from payledger.functions.times import TimeLike, month_of, time_literal


def forecast_spend(
    vouchers: DataFrame,
    as_of: TimeLike,
    history_months: int = 24,
    horizon_months: int = 3,
) -> DataFrame:
    """Forecast spend starting in the month of `as_of`, fitted to the complete months before it.

    A month without vouchers counts as zero and adds nothing to the two sums that determine the
    trend line, so the fit takes two aggregates and needs no date spine to fill missing months.
    """
    if history_months < 2 or horizon_months < 1:
        raise ValueError("a forecast needs two months of history and one to project")
    history_start = add_months(month_of(time_literal(as_of)), -history_months)
    month_no = months_between(month_of("tran_date"), history_start).cast("int")
    monthly_spend = (
        vouchers.filter(
            isnotnull("vendor_key") & month_no.between(0, history_months - 1)
        )
        .groupBy("vendor_key", month_no.alias("month_no"))
        .agg(sum_amounts("home_amount").alias("spend"))
    )
    # Double the offset from the history's midpoint so it stays an integer and the sums stay exact.
    offset = col("month_no") * 2 - (history_months - 1)
    sum_squared_offsets = history_months * (history_months**2 - 1) // 3
    fitted = monthly_spend.groupBy("vendor_key").agg(
        count("*").cast("int").alias("active_months"),
        sum_amounts("spend").alias("level"),
        sum_amounts(col("spend") * offset).alias("tilt"),
    )
    forecast_months = sequence(
        lit(history_months), lit(history_months + horizon_months - 1)
    )
    scaled_forecast = (
        col("level") * sum_squared_offsets + col("tilt") * offset * history_months
    )
    return fitted.withColumn("month_no", explode(forecast_months)).select(
        "vendor_key",
        add_months(history_start, col("month_no")).alias("forecast_month"),
        "active_months",
        (scaled_forecast.cast("double") / (history_months * sum_squared_offsets)).alias(
            "forecast_spend"
        ),
    )
