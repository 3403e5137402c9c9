"""Spend analysis by company, month, vendor and account."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    date_format,
    desc,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    trim,
    when,
)

from payledger.functions import alias_columns
from payledger.functions.lists import select_struct_fields
from payledger.functions.money import AMOUNT, zero_if_null, pro_rata, sum_amounts
from payledger.functions.text import normalize_group_label
from payledger.functions.times import month_of
from payledger.operators.joins import optional_lookup
from payledger.operators.ordering import with_running_totals

# A vendor gets the first class whose threshold exceeds the spend share of all vendors ranked above.
ABC_PERCENTAGES = {"A": 80, "B": 95}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
UNDISTRIBUTED_KEY = -1

# Quantile rank error is at most 0.1% of the group size; distinct count error is typically 0.8%.
_QUANTILE_ACCURACY = 1_000
_HLL_LG_CONFIG_K = 14
# At or above this magnitude, an amount with four decimal places exceeds double precision.
_DOUBLE_PRECISION_LIMIT = 10**11


def roll_up_spend(vouchers: DataFrame, lines: DataFrame) -> DataFrame:
    """Roll up PO and non-PO spend to the VENDOR, MONTH, COMPANY and TOTAL levels.

    Lines are pre-aggregated per voucher, so vouchers can be counted without a distinct aggregate.
    """
    has_order = isnotnull("po_line_key")
    amount = col("line_amount")
    voucher_totals = lines.groupBy("voucher_key").agg(
        count("*").alias("line_count"),
        F.sum(when(has_order, amount)).alias("order_spend"),
        F.sum(when(~has_order, amount)).alias("other_spend"),
    )
    group_cols = ("company_id", "spend_month", "vendor_key")
    headers = vouchers.select(
        "voucher_key",
        "vendor_key",
        *alias_columns(
            company_id=trim("company_id"), spend_month=month_of("tran_date")
        ),
    )
    level = lit(["VENDOR", "MONTH", "COMPANY", "TOTAL"])[bit_count(grouping_id())]
    return (
        voucher_totals.join(headers, "voucher_key")
        .rollup(*group_cols)
        .agg(
            level.alias("level"),
            F.sum("line_count").alias("line_count"),
            count("*").alias("voucher_count"),
            *(sum_amounts(name).alias(name) for name in ("order_spend", "other_spend")),
        )
        .select(
            "level",
            *group_cols,
            "line_count",
            "voucher_count",
            "order_spend",
            "other_spend",
        )
    )


def rank_vendors(vouchers: DataFrame) -> DataFrame:
    """Rank vendors by spend and add their cumulative spend share and ABC class."""
    vendor_spend = (
        vouchers.dropna(subset="vendor_key")
        .groupBy("vendor_key")
        .agg(sum_amounts("home_amount").alias("spend"))
        .filter(col("spend") > 0)
    )
    running_total_exprs = {"spend_rank": lit(1), "cumulative_spend": col("spend")}
    ranked = with_running_totals(
        vendor_spend, [desc("spend"), "vendor_key"], running_total_exprs
    )
    total_spend = col("overall")
    preceding_spend = col("cumulative_spend") - col("spend")
    class_exprs = (
        when(preceding_spend * 100 < total_spend * percentage, name)
        for name, percentage in ABC_PERCENTAGES.items()
    )
    share = col("cumulative_spend").cast("double") / total_spend.cast("double")
    return ranked.withColumn(
        "overall", ranked.agg(sum_amounts("spend")).scalar()
    ).select(
        *ranked.columns,
        *alias_columns(
            cumulative_share=share, abc_class=coalesce(*class_exprs, lit("C"))
        ),
    )


def allocate_to_accounts(lines: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Prorate each voucher line's amount across its order line's distributions by quantity ordered.

    Rounding is applied to cumulative amounts, so allocations always sum exactly to the line amount.
    A line with no eligible distributions keeps its full amount at `dist_index` -1.
    """
    dists = posexplode(
        select_struct_fields("dists", "gl_account_key", "quantity_ordered")
    )
    quantity = col("dist.quantity_ordered")
    po_line_window = Window.partitionBy("po_line_key")
    weights = (
        order_lines.select("po_line_key", dists.alias("dist_index", "dist"))
        .filter(quantity > 0)
        .select(
            "po_line_key",
            "dist_index",
            "dist.gl_account_key",
            quantity.alias("quantity"),
            (
                F.sum(quantity).over(po_line_window.orderBy("dist_index")) - quantity
            ).alias("before"),
            F.sum(quantity).over(po_line_window).alias("whole"),
        )
    )
    amount = zero_if_null("line_amount")
    prior_qty = col("before")
    total_qty = col("whole")
    prorated = pro_rata(amount, prior_qty + col("quantity"), total_qty) - pro_rata(
        amount, prior_qty, total_qty
    )
    allocated = when(isnull("dist_index"), amount).otherwise(prorated)
    return optional_lookup(lines, weights, "po_line_key", "voucher_line_key").select(
        "voucher_line_key",
        coalesce("dist_index", lit(UNDISTRIBUTED_KEY)).alias("dist_index"),
        "gl_account_key",
        allocated.cast(AMOUNT).alias("allocated_amount"),
    )


def estimate_amount_quantiles(vouchers: DataFrame) -> DataFrame:
    """Estimate invoice amount quantiles per company and month; each is an observed amount."""
    group_cols = ["company_id", "invoice_month"]
    amounts = vouchers.dropna(subset=["tran_date", "home_amount"]).select(
        *alias_columns(
            company_id=normalize_group_label("company_id"),
            invoice_month=month_of("tran_date"),
        ),
        "home_amount",
    )
    amount = col("home_amount")
    approx_quantiles = percentile_approx(
        amount.cast("double"), [*QUANTILES.values()], _QUANTILE_ACCURACY
    )
    estimates = amounts.groupBy(group_cols).agg(
        count("*").alias("invoice_count"),
        *(approx_quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )

    # The sketch uses doubles, so look up the original decimal for rare amounts that lose precision.
    def restore_decimal(name: str) -> Column:
        original = F.min(when(amount.cast("double") == col(name), amount))
        return coalesce(original, F.min(name).try_cast(AMOUNT)).alias(name)

    large_amounts = amounts.filter(
        ~amount.between(-_DOUBLE_PRECISION_LIMIT, _DOUBLE_PRECISION_LIMIT)
    ).distinct()
    joined = estimates.join(large_amounts, group_cols, "left")
    return joined.groupBy(*group_cols, "invoice_count").agg(
        *map(restore_decimal, QUANTILES)
    )


def estimate_active_vendors_and_items(
    vouchers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Estimate distinct vendor and item counts per company, for each month and for ALL months.

    Lines are scanned once to build monthly HyperLogLog sketches, which are merged for ALL.
    """
    headers = vouchers.dropna(subset="tran_date").select(
        "voucher_key",
        "vendor_key",
        *alias_columns(
            company_id=normalize_group_label("company_id"), month=month_of("tran_date")
        ),
    )
    distinct_cols = {"vendor_count": "vendor_key", "item_count": "item_key"}
    monthly_sketches = (
        lines.join(headers, "voucher_key")
        .groupBy("company_id", "month")
        .agg(
            count("*").alias("line_count"),
            *(
                hll_sketch_agg(key, _HLL_LG_CONFIG_K).alias(name)
                for name, key in distinct_cols.items()
            ),
        )
    )
    periods = array(date_format("month", "yyyy-MM"), lit("ALL"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("company_id", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_cols
            ),
        )
    )
