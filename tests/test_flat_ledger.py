"""Test loading a ledger stored as flat tables. All rows are synthetic."""

import json
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from payledger.importing.queries import push_eligibility
from payledger.plans.loading import ORPHANS
from payledger.plans.queries import load_flat_ledger
from payledger.sources.flat import FLAT_SCHEMAS
from payledger.sources.ledger import MissingColumns
from payledger.sources.store import Store
from tests.tables import make_invoice, collect_tuples


def write_flat_tables(folder, **tables: list[dict]) -> str:
    for name, schema in FLAT_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def test_flat_tables_load_into_nested_tables_readable_by_downstream_jobs(
    spark, tmp_path
):
    store_path = str(tmp_path / "store")
    load_flat_ledger(
        spark, write_flat_tables(tmp_path, vendor=[{"party_key": 9}]), store_path
    )
    folder = write_flat_tables(
        tmp_path,
        company=[{"party_key": 1}],
        vendor=[{"party_key": 2}],
        party_setup=[{"party_key": 1}],
        receipt=[{"receipt_key": 7, "tran_id": "R7"}],
        receipt_line=[{"rcvr_line_key": 3, "receipt_key": 7}, {"rcvr_line_key": 4}],
        staged_invoice=[make_invoice(5), make_invoice(6)],
        staged_line=[
            {"staging_id": key, "place": 0, "line_amount": Decimal(4)}
            for key in (5, 99)
        ],
        import_session=[{"session_key": 8}],
        session_param=[
            {"session_key": 8, "place": -i, "value": v} for i, v in enumerate("abb")
        ],
        import_log=[{"session_key": None, "place": 0}],
    )
    rows = collect_tuples(
        load_flat_ledger(spark, folder, store_path), "row_key", "child_count", "content"
    )
    assert [row[:2] for row in rows] == [
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 0),
        (5, 1),
        (6, 0),
        (8, 3),
    ]
    content = {key: json.loads(text) for key, _, text in rows}
    assert (content[2]["party_type"], content[2]["setup"]) == ("VENDOR", None)
    assert (content[3]["tran_id"], content[8]["params"]) == ("R7", ["b", "b", "a"])
    orphans = collect_tuples(
        Store(spark, store_path).read(ORPHANS), "table_name", "parent_key"
    )
    assert orphans == [("import_log", None), ("staged_line", 99)]
    reasons = collect_tuples(
        push_eligibility(spark, folder, store_path), "staging_id", "reason"
    )
    assert reasons == [(5, None), (6, "NO_LINES")]


def test_flat_table_with_missing_column_is_rejected(spark, tmp_path):
    folder = write_flat_tables(tmp_path)
    incomplete_table = pa.table({"session_key": [1], "value": ["a"]})
    pq.write_table(incomplete_table, f"{folder}/session_param.parquet")
    with pytest.raises(MissingColumns, match="session_param lacks place"):
        load_flat_ledger(spark, folder)
