import os
import time
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from payledger.session import run_concurrently, get_checkpoint_dir
from payledger.sources.files import Folder, working_tables
from payledger.sources.lease import LEASE_SECONDS, LeaseLost, RunInProgress, exclusive
from payledger.sources.ledger import DatabaseSource, MissingColumns, conform_to_schema
from payledger.sources.schemas import SCHEMAS
from payledger.sources.store import ConcurrentWrite, Store
from tests.compare import get_physical_plan
from tests.tables import make_df, collect_tuples


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def make_key_value_df(spark, *rows):
    return make_df(spark, "key int, value string", list(rows))


def test_interrupted_run_commits_no_tables(spark, store):
    with pytest.raises(InterruptedError), store.run() as run:
        run.append("first", make_key_value_df(spark, (1, "a")))
        run.finish_writes()
        raise InterruptedError
    assert Store(spark, store.root).tables == {}


def test_failed_write_aborts_entire_run(spark, store):
    with pytest.raises(Exception, match="on purpose"), store.run() as run:
        run.append("good", make_key_value_df(spark, (1, "a")))
        run.append(
            "bad",
            spark.range(1).selectExpr("CAST(raise_error('on purpose') AS INT) AS x"),
        )
    assert Store(spark, store.root).tables == {}


def test_latest_upsert_wins_before_and_after_compaction(spark, store):
    for rows in (
        [(1, "a"), (2, "a"), (3, "a")],
        [(2, "b"), (3, "b")],
        [(3, "c"), (4, "c")],
    ):
        with store.run() as run:
            run.upsert("t", make_key_value_df(spark, *rows), ["key"])
    expected = [(1, "a"), (2, "b"), (3, "c"), (4, "c")]
    assert collect_tuples(store.read("t")) == expected
    for parts_to_compact, expected_parts in ((2, 2), (None, 1)):
        store.compact("t", parts_to_compact)
        reopened = Store(spark, store.root)
        assert (
            len(reopened.tables["t"].parts) == expected_parts
            and collect_tuples(reopened.read("t")) == expected
        )


def test_only_latest_run_can_be_replaced(spark, store):
    for run_id, row in zip("xyyy", [(1, "kept"), (2, "old"), (3, "old"), (2, "new")]):
        with store.run(run_id) as run:
            run.append("t", make_key_value_df(spark, row))
    with pytest.raises(ValueError, match="not the latest"), store.run("x"):
        pass
    assert not store.run_once(
        "x", lambda run: run.append("t", make_key_value_df(spark, (4, "again")))
    )
    assert collect_tuples(store.read("t")) == [(1, "kept"), (2, "new")]


def test_concurrent_writers_run_serially_and_see_prior_commits(spark, store):
    def append_next_key(_):
        writer_store = Store(spark, store.root)
        with writer_store.run() as run:
            existing_df = writer_store.find("t")
            run.append(
                "t",
                make_key_value_df(
                    spark, (0 if existing_df is None else existing_df.count(), "")
                ),
            )

    run_concurrently(spark, append_next_key, range(4))
    assert collect_tuples(Store(spark, store.root).read("t"), "key") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_run_with_expired_lease_fails_on_concurrent_write(spark, store):
    with pytest.raises(ConcurrentWrite), store.run() as slow_run:
        slow_run.append("t", make_key_value_df(spark, (1, "slow")))
        for lease_file in Path(store.root, "_leases/store").iterdir():
            os.utime(lease_file, (0, 0))
        with Store(spark, store.root).run() as fast_run:
            fast_run.append("t", make_key_value_df(spark, (2, "fast")))
    assert collect_tuples(Store(spark, store.root).read("t")) == [(2, "fast")]


def test_lease_is_renewed_while_held_and_released_on_exit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("payledger.sources.lease.LEASE_SECONDS", 4)
    with exclusive(spark, str(tmp_path)):
        time.sleep(4.5)
        with pytest.raises(RunInProgress), exclusive(spark, str(tmp_path)):
            pass
    with exclusive(spark, str(tmp_path)):
        pass


def test_run_is_not_committed_when_lease_renewal_fails(spark, store, monkeypatch):
    monkeypatch.setattr("payledger.sources.lease.LEASE_SECONDS", 0.1)
    monkeypatch.setattr(Folder, "touch", None)
    with pytest.raises(LeaseLost), store.run() as run:
        run.append("t", make_key_value_df(spark, (1, "a")))
        time.sleep(0.2)
    assert Store(spark, store.root).tables == {}


def test_run_is_not_committed_when_paused_past_lease_expiry(spark, store, monkeypatch):
    clock = SimpleNamespace(monotonic=lambda: 0.0)
    monkeypatch.setattr("payledger.sources.lease.time", clock)
    with pytest.raises(LeaseLost), store.run() as run:
        run.append("t", make_key_value_df(spark, (1, "a")))
        clock.monotonic = lambda: LEASE_SECONDS + 1
    assert Store(spark, store.root).tables == {}


def test_catalog_size_is_bounded_and_past_runs_remain_readable(spark, store):
    store.run_once(
        "first", lambda run: run.append("t", make_key_value_df(spark, (1, "a")))
    )
    store.run_once(
        "second", lambda run: run.append("t", make_key_value_df(spark, (2, "b")))
    )
    store.compact("t")
    for run_number in range(10, 40):
        store.run_once(f"idle-{run_number}", lambda run: None)
    catalog_sizes = [
        path.stat().st_size
        for path in sorted(Path(store.root, "_catalog").glob("*.json"))
    ]
    reopened = Store(spark, store.root)
    assert catalog_sizes[-1] == catalog_sizes[12] and not reopened.run_once(
        "idle-20", pytest.fail
    )
    assert collect_tuples(reopened.read("t", "first")) == [(1, "a")]


def test_finds_new_keys_without_shuffling_existing_rows(spark, store, configure):
    store.run_once("history", lambda run: run.append("t", spark.range(1000)))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    new_keys_df = store.unseen("t", spark.range(998, 1002), ["id"])
    assert collect_tuples(new_keys_df) == [(1000,), (1001,)]
    assert "GreaterThanOrEqual(id,998)" in get_physical_plan(new_keys_df)
    assert (
        "LeftSemi"
        in get_physical_plan(new_keys_df)
        .partition("FileScan")[0]
        .rpartition("Exchange")[2]
    )


def test_stale_lease_is_ignored_but_not_deleted(spark, tmp_path):
    stale_lease = tmp_path / "abandoned"
    stale_lease.touch()
    os.utime(stale_lease, (0, 0))
    with exclusive(spark, str(tmp_path)):
        assert stale_lease.exists()


def test_folder_cannot_delete_files_it_did_not_create(spark, tmp_path):
    (tmp_path / "theirs").touch()
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).withdraw("theirs")


def test_working_tables_are_deleted_on_exit(spark):
    with working_tables(spark) as materialize:
        file = Path(
            materialize(make_key_value_df(spark, (1, "a")))
            .inputFiles()[0]
            .removeprefix("file:")
        )
        assert file.exists()
    assert not file.parent.exists()


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("settings", [{}, {"spark.checkpoint.dir": "hdfs:///shared"}])
def test_local_session_creates_checkpoint_dir_only_if_not_configured(settings):
    registered_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=registered_dirs.append,
    )
    checkpoint_dir = get_checkpoint_dir(
        SimpleNamespace(conf=settings, sparkContext=context)
    )
    assert registered_dirs == [checkpoint_dir]
    assert (
        checkpoint_dir == "hdfs:///shared"
        if settings
        else Path(checkpoint_dir).is_dir()
    )


def test_jdbc_read_is_partitioned_by_key_and_cast_to_schema(spark, monkeypatch):
    """Stub the JDBC read with rows whose types mimic what a database might return."""
    load_calls = []

    def fake_load(_source, **options):
        load_calls.append(options)
        if "query" in options:
            return make_df(spark, "low_key int, high_key int", [(5, 900)])
        ddl = (
            "PO_LINE_KEY int, po_key int, po_line_number smallint, item_key int, extra int, "
            "description string, unit_cost decimal(15,2), line_amount decimal(15,2), dists string"
        )
        row = (
            5,
            1,
            1,
            None,
            0,
            "Bolts",
            Decimal(2),
            None,
            '[{"quantity_ordered": 1.5}]',
        )
        return make_df(spark, ddl, [row])

    monkeypatch.setattr(DatabaseSource, "_load", fake_load)
    po_lines_df = DatabaseSource(
        spark, "jdbc:none", relations={"po_line": "buying.line"}
    )["po_line"]
    assert po_lines_df.schema.simpleString() == SCHEMAS["po_line"].simpleString()
    assert po_lines_df.first().dists[0].quantity_ordered == Decimal("1.5")
    assert load_calls[1] == {
        "dbtable": "buying.line",
        "partitionColumn": "po_line_key",
        "lowerBound": 5,
        "upperBound": 900,
        "numPartitions": 16,
    }


def test_conform_to_schema_raises_on_missing_columns(spark):
    with pytest.raises(MissingColumns, match="received_at, payload"):
        conform_to_schema("invoice_arrival", make_df(spark, "arrival_seq int", [(1,)]))
