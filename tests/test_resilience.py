"""Check that results stay correct when shuffle output is lost mid-run, simulating executor loss."""

import threading

import pytest

from payledger.catalog import QUERIES
from tests.compare import assert_matches_sql
from tests.messy import generate_messy_tables
from tests.tables import write_tables

FAILURE_COUNT = 12


@pytest.fixture
def vanishing_shuffles(spark):
    scheduler = spark._jsc.sc().dagScheduler()
    host = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .blockManagerId()
        .host()
    )
    stop_event = threading.Event()

    def simulate_worker_loss() -> None:
        for _ in range(FAILURE_COUNT):
            if stop_event.wait(0.4):
                return
            scheduler.workerRemoved("worker", host, "lost on purpose")

    fault_injector = threading.Thread(target=simulate_worker_loss)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


@pytest.mark.parametrize(
    "name", ["extract_invoice_lines", "customer_running_balances", "import_prepare"]
)
def test_row_numbering_is_stable_after_shuffle_loss(
    spark, tmp_path, many_partitions, vanishing_shuffles, name
):
    folder = write_tables(tmp_path, **generate_messy_tables(seed=5))
    assert_matches_sql(QUERIES[name](spark, folder), name, folder)
