"""Denormalize a ledger's flat relational tables into the nested tables that jobs read.

The flat layout has one table per party type. Each array or struct column is stored in a child table
that starts with the parent key, followed for arrays by the element's position in `place`. Receipt
headers have their own table. All other tables are already flat.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct, to_json
from pyspark.sql.types import ArrayType, DataType, StructType

from payledger.functions import alias_columns
from payledger.functions.lists import collect_in_order
from payledger.operators.joins import optional_lookup
from payledger.sources.ledger import Source
from payledger.sources.schemas import INT, SCHEMAS, get_key_column, nullable_struct
from payledger.sources.store import Store
from payledger.terms import Party

NESTED_TABLES = ("party", "po_line", "receipt_line", "staged_invoice", "import_session")
PARTY_TABLES = {
    "company": Party.COMPANY,
    "vendor": Party.VENDOR,
    "ar_customer": Party.CUSTOMER,
}
RECEIPT_HEADER_COLUMNS = ("vendor_key", "tran_id", "tran_date", "company_id")


@dataclass(frozen=True)
class ChildTable:
    """The flat table that holds one nested `column` of a `parent` table."""

    parent: str
    column: str

    @property
    def kind(self) -> DataType:
        """The data type of the nested column."""
        return SCHEMAS[self.parent][self.column].dataType

    @property
    def is_list(self) -> bool:
        """Whether the nested column is an array, i.e. the relationship is one-to-many."""
        return isinstance(self.kind, ArrayType)

    @property
    def fields(self) -> StructType:
        """The schema of one element. Scalars are wrapped in a `value` column."""
        element_type = self.kind.elementType if self.is_list else self.kind
        return (
            element_type
            if isinstance(element_type, StructType)
            else nullable_struct(value=element_type)
        )

    @property
    def schema(self) -> StructType:
        """The schema of the flat table."""
        position_fields = nullable_struct(place=INT) if self.is_list else []
        return StructType([SCHEMAS[self.parent][0], *position_fields, *self.fields])


CHILD_TABLES = {
    "party_setup": ChildTable("party", "setup"),
    "po_line_dist": ChildTable("po_line", "dists"),
    "staged_line": ChildTable("staged_invoice", "staged_lines"),
    "session_param": ChildTable("import_session", "params"),
    "session_attempt": ChildTable("import_session", "attempts"),
    "session_counter": ChildTable("import_session", "counters"),
    "import_log": ChildTable("import_session", "log_rows"),
    "voucher_log": ChildTable("import_session", "voucher_log"),
    "pending_voucher": ChildTable("import_session", "pending_vouchers"),
}


def _flat_schema(table: str, *excluded_columns: str) -> StructType:
    nested_columns = [
        child.column for child in CHILD_TABLES.values() if child.parent == table
    ]
    return StructType(
        [
            field
            for field in SCHEMAS[table]
            if field.name not in (*nested_columns, *excluded_columns)
        ]
    )


FLAT_SCHEMAS = {
    **dict.fromkeys(PARTY_TABLES, _flat_schema("party", "party_type")),
    **{
        table: _flat_schema(table)
        for table in ("po_line", "staged_invoice", "import_session")
    },
    "receipt": StructType(
        [SCHEMAS["receipt_line"][n] for n in ("receipt_key", *RECEIPT_HEADER_COLUMNS)]
    ),
    "receipt_line": _flat_schema("receipt_line", *RECEIPT_HEADER_COLUMNS),
    **{name: child.schema for name, child in CHILD_TABLES.items()},
}


class StoreBackedSource(Source):
    """A source wrapper that reads nested tables from a store when they are available there."""

    def __init__(self, source: Source, store: Store) -> None:
        super().__init__(source.spark)
        self._source, self._store = source, store

    def __getitem__(self, table: str) -> DataFrame:
        stored_df = self._store.find(nested_table_name(table))
        return self._source[table] if stored_df is None else stored_df

    def read(self, table: str, schema: StructType) -> DataFrame:
        return self._source.read(table, schema)

    def spread(self, table: str) -> DataFrame:
        return self[table] if table in NESTED_TABLES else self._source.spread(table)


def nested_table_name(table: str) -> str:
    """Return the name under which the store holds the nested copy of a table."""
    return f"ledger_{table}"


def with_nested_tables(source: Source, store: Store) -> Source:
    """Wrap `source` to read nested tables from the store, if the store has them."""
    return (
        StoreBackedSource(source, store)
        if nested_table_name("party") in store.tables
        else source
    )


def build_nested_table(flat_source: Source, table: str) -> DataFrame:
    """Build one of `NESTED_TABLES`. Parents without children get an empty array or null struct."""
    df = _read_parent_table(flat_source, table)
    key = get_key_column(table)
    if table == "receipt_line":
        df = optional_lookup(
            df, _read_flat_table(flat_source, "receipt"), "receipt_key", key
        )
    for name, child in CHILD_TABLES.items():
        if child.parent == table:
            df = _nest_children(df, _read_flat_table(flat_source, name), child)
    return df.select(*SCHEMAS[table].names)


def find_orphans(flat_source: Source) -> DataFrame:
    """Return the `table_name`, `parent_key` and JSON `content` of child rows with no parent."""

    def select_orphans(
        name: str, child_df: DataFrame, parent_df: DataFrame, key: str
    ) -> DataFrame:
        columns = alias_columns(
            table_name=lit(name), parent_key=key, content=to_json(struct("*"))
        )
        return child_df.join(parent_df.select(key), key, "left_anti").select(*columns)

    receipt_lines = _read_flat_table(flat_source, "receipt_line").dropna(
        subset="receipt_key"
    )
    orphan_dfs = [
        select_orphans(
            "receipt_line",
            receipt_lines,
            _read_flat_table(flat_source, "receipt"),
            "receipt_key",
        )
    ]
    for name, child in CHILD_TABLES.items():
        parent_df = _read_parent_table(flat_source, child.parent)
        orphan_dfs.append(
            select_orphans(
                name,
                _read_flat_table(flat_source, name),
                parent_df,
                get_key_column(child.parent),
            )
        )
    return reduce(DataFrame.union, orphan_dfs)


def _read_flat_table(flat_source: Source, name: str) -> DataFrame:
    return flat_source.read(name, FLAT_SCHEMAS[name])


def _nest_children(
    parent_df: DataFrame, child_df: DataFrame, child: ChildTable
) -> DataFrame:
    key = get_key_column(child.parent)
    field_names = child.fields.names
    element = col("value") if field_names == ["value"] else struct(field_names)
    agg_expr = collect_in_order(element, ["place"]) if child.is_list else F.max(element)
    joined_df = parent_df.join(
        child_df.groupBy(key).agg(agg_expr.alias(child.column)), key, "left"
    )
    nested_col = coalesce(child.column, array()) if child.is_list else col(child.column)
    return joined_df.withColumn(child.column, nested_col.cast(child.kind))


def _read_parent_table(flat_source: Source, table: str) -> DataFrame:
    if table != "party":
        return _read_flat_table(flat_source, table)
    party_tables = PARTY_TABLES.items()
    party_dfs = (
        _read_flat_table(flat_source, name).withColumn("party_type", lit(party_type))
        for name, party_type in party_tables
    )
    return reduce(DataFrame.union, party_dfs)
