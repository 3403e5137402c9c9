"""Helpers for building small test input tables. All names, numbers and payloads are synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payledger.sources.schemas import SCHEMAS

NOON = datetime(2025, 1, 10, 12)
RUN_AT = datetime(2025, 2, 1)


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet. Tables with no rows supplied are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(name, rows), SCHEMAS[name])


def make_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples sorted in ascending order."""
    selected_df = df.select(*columns or df.columns)
    return [
        tuple(row)
        for row in selected_df.orderBy(
            *range(1, len(selected_df.columns) + 1)
        ).collect()
    ]


def payload(**overrides) -> dict:
    """Build a valid invoice payload with one PO-matched line and one additional charge."""
    po_line = {
        "lineType": "PO_MATCHED",
        "unitCost": 20,
        "quantity": 3,
        "lineAmount": 60,
        "poLineKey": 11,
        "rcvrLineKey": 21,
        "glAccountKey": 31,
        "description": "Brackets",
    }
    return {
        "invoiceNumber": "INV-1",
        "vendorId": "V7",
        "companyId": "C01",
        "invoiceDate": "2024-03-01",
        "dueDate": "2024-03-31",
        "totalAmount": 100,
        "lines": [po_line, {"lineAmount": 40, "glAccountKey": 32}],
    } | overrides


def make_arrivals(*payloads: dict | list | str | None, first: int = 1) -> list[dict]:
    """Build one arrival row per payload, a minute apart. Strings are passed through unchanged."""
    return [
        {
            "arrival_seq": seq,
            "received_at": NOON + timedelta(minutes=seq),
            "payload": json.dumps(body) if isinstance(body, dict | list) else body,
        }
        for seq, body in enumerate(payloads, start=first)
    ]


def make_invoice(staging_id: int, **overrides) -> dict:
    """Build a staged invoice with READY status and one line item."""
    return {
        "staging_id": staging_id,
        "invoice_number": f"INV-{staging_id}",
        "vendor_id": "V7",
        "company_id": "C01",
        "invoice_date": date(2024, 3, 1),
        "export_date": date(2024, 3, 2),
        "due_date": date(2024, 3, 31),
        "total_amount": Decimal(40),
        "status": "READY",
        "created_at": datetime(2024, 3, 2, 9),
        "staged_lines": [{"line_amount": Decimal(40), "gl_account_key": 31}],
    } | overrides


def make_event(event_seq: int, kind: str = "STATUS", **fields) -> dict:
    return {"event_seq": event_seq, "kind": kind, "logged_at": NOON} | fields
