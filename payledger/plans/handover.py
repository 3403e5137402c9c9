"""Export an import's vouchers for the ledger in a fixed layout, readable without this library.

    <folder>/<run id>/voucher_header, voucher_detail, import_session, company_setup, manifest

Each table is a Parquet directory published atomically, with the manifest last. The files are
copies, so later runs and store maintenance do not affect them.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull, isnull, lit

from payledger.functions import alias_columns
from payledger.functions.money import TOTAL_TYPE, zero_if_null, sum_amounts
from payledger.plans.batch_import import PREPARE_OUTCOMES
from payledger.plans.books import (
    VOUCHER_DETAILS,
    VOUCHER_HEADERS,
    SESSIONS,
    COMPANY_SETUPS,
)
from payledger.session import run_concurrently
from payledger.sources.files import Folder
from payledger.sources.store import Store

MANIFEST = "manifest"


def publish_handover(store: Store, run_id: str, folder: str) -> DataFrame:
    """Publish the ledger tables of a completed import or prepare run and return the manifest.

    The manifest has one row per new session, with control totals and voucher output paths. A
    retry writes only the tables that an interrupted call did not publish.
    """
    target = Folder(
        store.spark, f"{folder.rstrip('/')}/{re.sub(r'[^\w.-]', '-', run_id)}"
    )
    tables = {
        VOUCHER_HEADERS: store.read(VOUCHER_HEADERS, run_id),
        VOUCHER_DETAILS: store.read(VOUCHER_DETAILS, run_id),
        SESSIONS: store.read(SESSIONS, run_id).drop("params"),
        COMPANY_SETUPS: store.read(COMPANY_SETUPS, run_id)
        .filter("inserted")
        .drop("inserted"),
    }

    def publish(name: str) -> DataFrame:
        target.publish_table(tables[name].withColumn("run_id", lit(run_id)), name)
        return store.spark.read.parquet(f"{target.location}/{name}")

    headers, details, *_ = run_concurrently(store.spark, publish, tables)
    metadata_columns = {
        "run_id": lit(run_id),
        "header_folder": lit(f"{target.location}/{VOUCHER_HEADERS}"),
        "detail_folder": lit(f"{target.location}/{VOUCHER_DETAILS}"),
    }
    totals = _compute_control_totals(
        store.read(PREPARE_OUTCOMES, run_id), headers, details
    )
    target.publish_table(totals.withColumns(metadata_columns), MANIFEST)
    return store.spark.read.parquet(f"{target.location}/{MANIFEST}")


def _compute_control_totals(
    prepared: DataFrame, headers: DataFrame, details: DataFrame
) -> DataFrame:
    batches = prepared.filter(isnotnull("batch_no") & isnull("resume_session_key"))
    batches = batches.select(
        "session_key", "batch_no", *alias_columns(company_id="company"), "batch_date"
    )
    totals = batches.distinct()
    for prefix, table, amount_column in (
        ("header", headers, "tran_amount"),
        ("detail", details, "amount"),
    ):
        aggregates = count("*").alias(f"{prefix}_count"), sum_amounts(
            amount_column
        ).alias(f"{prefix}_total")
        totals = totals.join(
            table.groupBy("session_key").agg(*aggregates), "session_key", "left"
        )
    return totals.select(
        *batches.columns,
        *(zero_if_null(name).alias(name) for name in ("header_count", "detail_count")),
        *(
            zero_if_null(name).cast(TOTAL_TYPE).alias(name)
            for name in ("header_total", "detail_total")
        ),
    )
