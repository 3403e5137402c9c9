import pyarrow.parquet as pq
import pytest

from payledger.catalog import QUERIES
from payledger.cli import main
from payledger.plans.books import JobContext
from tests.tables import (
    make_arrivals,
    to_arrow_table,
    make_invoice,
    payload,
    collect_tuples,
    write_tables,
)


def test_every_query_is_listed_with_a_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()


def test_query_applies_settings_and_writes_output(spark, tmp_path):
    data_dir = write_tables(tmp_path, staged_invoice=[make_invoice(1), make_invoice(2)])
    main(
        f"query ready_queue --data {data_dir} --set limit=1 --output {data_dir}/out --format json".split()
    )
    assert collect_tuples(spark.read.json(f"{data_dir}/out"), "staging_id") == [(1,)]


def test_ingests_invoice_and_assigns_import_session(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    feed_dir = tmp_path / "feed"
    store_dir = tmp_path / "store"
    feed_dir.mkdir()
    pq.write_table(
        to_arrow_table("invoice_arrival", make_arrivals(payload())),
        feed_dir / "first.parquet",
    )
    main(
        f"stream intake --data {data_dir} --store {store_dir} --feed {feed_dir}".split()
    )
    main(
        f"job prepare --data {data_dir} --store {store_dir} --run-at 2025-02-01".split()
    )
    main(f"compact staged_invoice --store {store_dir}".split())
    staged_df = JobContext.from_folders(spark, data_dir, str(store_dir)).staged()
    columns = ("staging_id", "status", "session_key", "line_ids")
    assert collect_tuples(staged_df, *columns) == [(1, "PUSHED", 1, [1, 2])]


def test_rejects_invalid_since_timestamp():
    with pytest.raises(SystemExit):
        main("job publish --data in --store out --since yesterday".split())
