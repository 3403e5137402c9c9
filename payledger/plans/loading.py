"""Job that loads flat ledger tables into the nested format used by all other jobs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, struct, to_json

from payledger.functions import alias_columns
from payledger.functions.lists import size_or_zero
from payledger.session import run_concurrently
from payledger.sources import flat
from payledger.sources.ledger import Source
from payledger.sources.schemas import get_key_column
from payledger.sources.store import Store

ORPHANS = "orphan_row"

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def load_flat(source: Source, store: Store) -> DataFrame:
    """Overwrite the store's nested copy of a flat ledger and its table of orphan rows.

    Nothing is written if the source is missing a column. Returns every nested row as stored, with
    its `table_name`, `row_key`, `child_count` and JSON `content`.
    """
    run_concurrently(
        store.spark, lambda table: source.read(*table), flat.FLAT_SCHEMAS.items()
    )
    with store.run() as run:
        for table in flat.NESTED_TABLES:
            run.replace(
                flat.nested_table_name(table), flat.build_nested_table(source, table)
            )
        run.replace(ORPHANS, flat.find_orphans(source))
    listings = (
        _build_row_listing(table, store.read(flat.nested_table_name(table)))
        for table in flat.NESTED_TABLES
    )
    return reduce(DataFrame.union, listings)


def _build_row_listing(table: str, df: DataFrame) -> DataFrame:
    child_counts = [
        size_or_zero(child.column) if child.is_list else isnotnull(child.column)
        for child in flat.CHILD_TABLES.values()
        if child.parent == table
    ]
    if table == "receipt_line":
        child_counts.append(isnotnull("receipt_key"))
    columns = alias_columns(
        table_name=lit(table),
        row_key=get_key_column(table),
        child_count=sum(count.cast("bigint") for count in child_counts),
        content=to_json(struct("*"), _JSON_OPTIONS),
    )
    return df.select(*columns)
