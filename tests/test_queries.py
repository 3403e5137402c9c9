"""Check the results and physical plans of catalog queries on sample, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from payledger.catalog import QUERIES
from payledger.sql_text import has_sql
from tests.compare import assert_same_table, get_physical_plan, run_sql
from tests.messy import generate_messy_tables
from tests.tables import write_tables

UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
FLAT_TABLE_QUERIES = ("load_flat_ledger",)


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(data_root / "sf0.01"),
        "messy": write_tables(
            tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected cases, run concurrently as each leaves most cores idle."""

    def run_query(name: str, dataset: str):
        result = QUERIES[name](spark, folders[dataset])
        return result.toArrow(), get_physical_plan(result)

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in FLAT_TABLE_QUERIES]
)
def test_query_result_and_plan(name, tables, results, folders):
    actual, plan = results[name, tables].result()
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]
    if tables != "empty":
        assert actual.num_rows > 0
    if has_sql(name):
        assert_same_table(actual, run_sql(name, folders[tables]))
