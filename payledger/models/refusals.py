"""Predicts the probability of ledger import failure with logistic regression on invoice features."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    upper,
    when,
)

from payledger.functions.money import zero_if_null
from payledger.functions.text import clean
from payledger.functions.times import TimeLike, time_literal
from payledger.importing.vouchers import STANDARD_CODES, COLUMN_WIDTHS
from payledger.operators.joins import join_null_safe
from payledger.session import materialize
from payledger.terms import ACTIVE_ACCOUNT, PO_MATCHED, Status, staged_lines

# Number of invoices at which a vendor's failure rate has the same weight as the global rate.
_PRIOR_INVOICES = 10
_REGULARIZATION = 0.001


def score_refusal_risk(
    staged: DataFrame, accounts: DataFrame, training_end: TimeLike
) -> DataFrame:
    """Train on invoices created before `training_end` and score all later invoices."""
    status = col("status")
    is_failed = when(status == Status.IMPORT_FAILED, True).when(
        status == Status.IMPORTED, False
    )
    is_training = col("created_at") < time_literal(training_end)
    invoices = _with_account_flags(staged, accounts).select(
        "staging_id",
        is_training.alias("is_training"),
        is_failed.alias("actual_failed"),
        when(is_training, is_failed.cast("int")).alias("label"),
        upper(clean("vendor_id")).alias("vendor"),
        array(
            *(zero_if_null(feature.cast("double")) for feature in _risk_features())
        ).alias("signs"),
    )
    invoices = materialize(invoices)
    num_examples, num_failures = invoices.agg(
        count("label"), count_if(col("label") == 1)
    ).first()
    base_rate = (num_failures + 1) / (num_examples + 2)
    invoice_features = _with_vendor_features(invoices, base_rate)
    scored = invoice_features.filter(~col("is_training"))
    if 0 < num_failures < num_examples:
        scored = _fit_classifier(invoice_features).transform(scored)
        score = vector_to_array(col("probability"))[1]
    else:
        score = lit(base_rate)
    return scored.select("staging_id", "actual_failed", score.alias("failure_score"))


def _risk_features() -> list[Column]:
    return [
        isnull("vendor_id"),
        length("vendor_id") > COLUMN_WIDTHS["vendor_id"],
        length("invoice_number") > COLUMN_WIDTHS["tran_no"],
        col("currency") != STANDARD_CODES.home_currency,
        col("total_amount") < 0,
        col("invoice_type") == PO_MATCHED,
        isnull("export_date"),
        col("uses_closed_account"),
    ]


def _with_account_flags(staged: DataFrame, accounts: DataFrame) -> DataFrame:
    closed_accounts = accounts.filter(~col("status").eqNullSafe(ACTIVE_ACCOUNT))
    lines = staged_lines(staged.select("staging_id", "staged_lines"), "gl_account_key")
    affected_ids = (
        lines.join(closed_accounts, "gl_account_key", "left_semi")
        .select("staging_id")
        .distinct()
    )
    flagged = affected_ids.withColumn("uses_closed_account", lit(True))
    return staged.join(flagged, "staging_id", "left")


def _with_vendor_features(invoices: DataFrame, base_rate: float) -> DataFrame:
    """Add a `features` vector of the risk flags and the vendor's leave-one-out failure log-odds."""
    vendor_stats = invoices.groupBy("vendor").agg(
        count("label").alias("imports"), F.sum("label").alias("failures")
    )
    other_imports = col("imports") - isnotnull("label").cast("int")
    other_failures = zero_if_null("failures") - zero_if_null("label")
    failure_rate = (other_failures + _PRIOR_INVOICES * base_rate) / (
        other_imports + _PRIOR_INVOICES
    )
    inputs = array_append("signs", log(failure_rate / (1 - failure_rate)))
    invoice_features = join_null_safe(invoices, vendor_stats, ["vendor"]).withColumn(
        "inputs", inputs
    )
    return invoice_features.withColumn("features", array_to_vector(col("inputs")))


def _fit_classifier(invoice_features: DataFrame) -> LogisticRegressionModel:
    # Collapse identical examples into one weighted row: the fit is the same, but each pass is cheaper.
    weighted = (
        invoice_features.dropna(subset="label").groupBy("inputs", "label").count()
    )
    examples = materialize(weighted).withColumn(
        "features", array_to_vector(col("inputs"))
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=_REGULARIZATION, tol=1e-4
    )
    return estimator.fit(examples)
