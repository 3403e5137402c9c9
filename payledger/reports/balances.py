"""Balance reports: payables aging, vendor credits, customer statements and intercompany netting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    trim,
    when,
)

from payledger.functions import alias_columns
from payledger.functions.money import AMOUNT, TOTAL_TYPE, zero_if_null, sum_amounts
from payledger.functions.text import normalize_group_label
from payledger.functions.times import TimeLike, days_until, month_of
from payledger.operators.joins import join_null_safe
from payledger.operators.ordering import with_running_totals
from payledger.terms import get_customer_names, filter_unpaid, get_vendor_names


def age_payables(vouchers: DataFrame, parties: DataFrame, as_of: TimeLike) -> DataFrame:
    """Sum unpaid balances per company and vendor into aging buckets by days overdue."""
    days_overdue = days_until("due_date", as_of)
    aging_buckets = {
        "not_due": days_overdue <= 0,
        "days_1_30": days_overdue.between(1, 30),
        "days_31_60": days_overdue.between(31, 60),
        "days_61_90": days_overdue.between(61, 90),
        "days_over_90": days_overdue > 90,
        "undated": days_overdue.isNull(),
    }
    aged = (
        filter_unpaid(vouchers)
        .groupBy(normalize_group_label("company_id").alias("company_id"), "vendor_key")
        .agg(
            count("*").alias("invoice_count"),
            *(
                sum_amounts(when(in_bucket, col("balance"))).alias(name)
                for name, in_bucket in aging_buckets.items()
            ),
            sum_amounts("balance").alias("total_balance"),
        )
    )
    return aged.join(get_vendor_names(parties), "vendor_key").select(
        "company_id",
        "vendor_key",
        trim("vendor_name").alias("vendor_name"),
        "invoice_count",
        *aging_buckets,
        "total_balance",
    )


def apply_vendor_credits(vouchers: DataFrame) -> DataFrame:
    """Apply vendor credits to invoices, earliest due first, and return the amounts left to pay."""
    balance = col("balance")
    vendor_vouchers = vouchers.dropna(subset="vendor_key").select(
        "voucher_key", "vendor_key", "due_date", "balance"
    )
    credits = (
        vendor_vouchers.filter(balance < 0)
        .groupBy("vendor_key")
        .agg(sum_amounts(-balance).alias("credit"))
    )
    payables = with_running_totals(
        vendor_vouchers.filter(balance > 0),
        [asc_nulls_last("due_date"), "voucher_key"],
        {"owed_so_far": balance},
        by=["vendor_key"],
    )
    remaining_credit = zero_if_null("credit") - (col("owed_so_far") - balance)
    applied = least(balance, greatest(remaining_credit, lit(0))).cast(AMOUNT)
    return join_null_safe(payables, credits, ["vendor_key"]).select(
        "voucher_key",
        "vendor_key",
        "balance",
        *alias_columns(
            credit_applied=applied, amount_to_pay=(balance - applied).cast(AMOUNT)
        ),
    )


def build_statement_lines(
    invoices: DataFrame, parties: DataFrame, as_of: TimeLike
) -> DataFrame:
    """Return each customer's unpaid invoices, numbered by date, with running and total balances."""
    open_items = filter_unpaid(invoices).select(
        "invoice_key", "customer_key", "tran_date", "due_date", "balance"
    )
    balances = (
        open_items.groupBy("customer_key")
        .agg(F.sum("balance").cast(TOTAL_TYPE).alias("customer_balance"))
        .join(get_customer_names(parties), "customer_key", "left_semi")
    )
    lines = with_running_totals(
        open_items,
        ["tran_date", "invoice_key"],
        {"line_no": lit(1), "running_balance": col("balance").cast(TOTAL_TYPE)},
        by=["customer_key"],
    )
    days_overdue = days_until("due_date", as_of)
    return join_null_safe(lines, balances, ["customer_key"], "inner").select(
        "invoice_key",
        "customer_key",
        "line_no",
        "balance",
        "running_balance",
        "customer_balance",
        when(days_overdue < 0, 0).otherwise(days_overdue).alias("days_overdue"),
    )


def net_intercompany_balances(vouchers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return charges in each direction and the cumulative net balance per company pair and month.

    `company_a` has the lower id. The running sum has one row per month for each pair, so its
    window partitions are small.
    """
    month = month_of(coalesce("post_date", "tran_date"))
    headers = vouchers.select(
        "voucher_key", *alias_columns(books=trim("company_id"), post_month=month)
    )
    charges = lines.groupBy("voucher_key", trim("target_company_id").alias("pays"))
    charges = charges.agg(*alias_columns(lines=count("*"), amount=F.sum("line_amount")))
    booking_company = col("books")
    target_company = col("pays")
    company_pair = alias_columns(
        company_a=least(booking_company, target_company),
        company_b=greatest(booking_company, target_company),
    )
    monthly_totals = (
        charges.join(headers, "voucher_key")
        .filter(
            (booking_company != target_company)
            & (booking_company != "")
            & (target_company != "")
        )
        .groupBy(*company_pair, "post_month")
        .agg(
            F.sum("lines").alias("line_count"),
            sum_amounts(when(booking_company < target_company, col("amount"))).alias(
                "a_booked_for_b"
            ),
            sum_amounts(when(booking_company > target_company, col("amount"))).alias(
                "b_booked_for_a"
            ),
        )
    )
    net = (col("a_booked_for_b") - col("b_booked_for_a")).cast(TOTAL_TYPE)
    cumulative_net = F.sum(net).over(
        Window.partitionBy("company_a", "company_b").orderBy("post_month")
    )
    return monthly_totals.select(
        "*",
        *alias_columns(
            net_due_to_a=net, cumulative_due_to_a=cumulative_net.cast(TOTAL_TYPE)
        ),
    )
