"""Audit controls over posted vouchers."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_replace,
    struct,
    unix_date,
    upper,
    when,
)

from payledger.functions import alias_columns
from payledger.functions.money import (
    TOLERANCE,
    TOTAL_TYPE,
    exceeds_tolerance,
    zero_if_null,
    sum_amounts,
)
from payledger.functions.text import null_if_empty
from payledger.functions.times import day_of
from payledger.operators.joins import salted_join
from payledger.operators.ordering import with_running_totals

DUPLICATE_WINDOW_DAYS = 14
SAMPLE_INTERVAL, SAMPLE_START = 50_000, 25_000


def find_duplicate_vouchers(
    vouchers: DataFrame, max_days: int = DUPLICATE_WINDOW_DAYS
) -> DataFrame:
    """Return voucher pairs with the same vendor and amount, dated at most `max_days` apart.

    Dates are bucketed into ranges of `max_days + 1` days, so all vouchers with the same vendor and
    amount in a bucket pair up. Each voucher is joined only to its own bucket and the next, so the
    cost scales with the number of pairs found.
    """
    normalized_number = null_if_empty(
        upper(regexp_replace("tran_no", "[^A-Za-z0-9]+", ""))
    )
    invoices = (
        vouchers.filter(col("tran_amount") > 0)
        .dropna(subset=["vendor_key", "tran_date"])
        .withColumn("day", unix_date(day_of("tran_date")))
    )
    bucket = floor(col("day") / (max_days + 1))
    join_keys = ["vendor_key", "tran_amount"]
    invoice = struct("day", "voucher_key", normalized_number.alias("number"))
    candidate_buckets = explode(array(bucket, bucket + 1))
    pairs = salted_join(
        invoices.select(
            *join_keys, candidate_buckets.alias("block"), invoice.alias("earlier")
        ),
        invoices.select(*join_keys, bucket.alias("block"), invoice.alias("later")),
        [*join_keys, "block"],
        right_id="later.voucher_key",
    )
    days_apart = col("later.day") - col("earlier.day")
    voucher_keys = ("earlier.voucher_key", "later.voucher_key")
    same_number = coalesce(col("earlier.number") == col("later.number"), lit(False))
    return pairs.filter(
        (col("earlier") < col("later")) & (days_apart <= max_days)
    ).select(
        *alias_columns(
            first_key=least(*voucher_keys), second_key=greatest(*voucher_keys)
        ),
        *join_keys,
        *alias_columns(days_apart=days_apart, same_number=same_number),
    )


def find_tie_out_exceptions(
    vouchers: DataFrame, lines: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return voucher keys with no header, no lines, or lines that do not sum to the header."""
    line_totals = (
        lines.dropna(subset="voucher_key")
        .groupBy("voucher_key")
        .agg(
            count("*").alias("line_count"),
            sum_amounts("line_amount").alias("line_total"),
        )
    )
    headers = vouchers.select(
        "voucher_key", "purchase_amount", lit(True).alias("has_header")
    )
    amount_diff = (zero_if_null("line_total") - zero_if_null("purchase_amount")).cast(
        TOTAL_TYPE
    )
    exception_type = (
        when(isnull("has_header"), "NO_HEADER")
        .when(isnull("line_count"), "NO_LINES")
        .when(exceeds_tolerance(amount_diff, tolerance), "OUT_OF_BALANCE")
    )
    checked = headers.join(line_totals, "voucher_key", "full").select(
        "voucher_key",
        *alias_columns(
            problem=exception_type,
            line_count=zero_if_null("line_count"),
            line_total=zero_if_null("line_total"),
        ),
        "purchase_amount",
        amount_diff.alias("gap"),
    )
    return checked.dropna(subset="problem")


def sample_monetary_units(
    vouchers: DataFrame, interval: int = SAMPLE_INTERVAL, start: int = SAMPLE_START
) -> DataFrame:
    """Select vouchers by systematic monetary unit sampling, every `interval` units from `start`."""
    if not 0 < start <= interval:
        raise ValueError("the first sampling point must lie within the first interval")
    amount = col("home_amount")
    cumulative = col("cumulative_amount")

    def count_sampling_points(upper_bound: Column) -> Column:
        units = floor(upper_bound) + (interval - start)
        # Bigint division is many times faster than decimal, and the value almost always fits.
        dividends = (units.try_cast("bigint"), units)
        return coalesce(
            *(call_function("div", dividend, lit(interval)) for dividend in dividends)
        )

    population = vouchers.filter(amount > 0).select("voucher_key", "home_amount")
    running_totals = with_running_totals(
        population, ["voucher_key"], {"cumulative_amount": amount.cast(TOTAL_TYPE)}
    )
    hit_count = count_sampling_points(cumulative) - count_sampling_points(
        cumulative - amount
    )
    return running_totals.withColumn("hit_count", hit_count).filter(
        col("hit_count") > 0
    )
