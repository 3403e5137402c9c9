"""Entry points that train and apply the models on a data directory and an optional store."""

from pyspark.sql import DataFrame, SparkSession

from payledger.defaults import INVOICE_TRAINING_END, ORDER_TRAINING_END, REPORT_DAY
from payledger.functions.times import TimeLike
from payledger.models import anomalies, coding, deliveries, refusals, trend
from payledger.plans.books import read_tables


def suggest_gl_accounts(
    spark: SparkSession,
    data_dir: str,
    training_end: TimeLike = INVOICE_TRAINING_END,
    store_dir: str | None = None,
) -> DataFrame:
    """Return predicted and actual natural accounts for staged lines from `training_end` onwards."""
    tables = read_tables(spark, data_dir, store_dir, "staged_invoice", "gl_account")
    return coding.suggest_accounts(*tables, training_end)


def predict_import_failure(
    spark: SparkSession,
    data_dir: str,
    training_end: TimeLike = INVOICE_TRAINING_END,
    store_dir: str | None = None,
) -> DataFrame:
    """Return import failure probability and outcome for invoices from `training_end` onwards."""
    tables = read_tables(spark, data_dir, store_dir, "staged_invoice", "gl_account")
    return refusals.score_refusal_risk(*tables, training_end)


def predict_delivery_days(
    spark: SparkSession,
    data_dir: str,
    training_end: TimeLike = ORDER_TRAINING_END,
    store_dir: str | None = None,
) -> DataFrame:
    """Return predicted and actual days to first delivery for orders from `training_end` onwards."""
    tables = read_tables(
        spark, data_dir, store_dir, "purchase_order", "po_line", "receipt_line"
    )
    return deliveries.predict_lead_times(*tables, training_end)


def forecast_vendor_spend(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = REPORT_DAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Forecast each vendor's spend for the next three months from its trailing 24-month trend."""
    return trend.forecast_spend(
        *read_tables(spark, data_dir, store_dir, "voucher"), as_of
    )


def score_unusual_invoices(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Score how anomalous each posted invoice is for its vendor, for fraud and data entry review."""
    tables = read_tables(spark, data_dir, store_dir, "voucher", "voucher_line")
    return anomalies.score_invoices(*tables)
