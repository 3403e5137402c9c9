"""Array column helpers. Throughout the library, a null array is treated as an empty array."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    transform,
)

from payledger.functions import ColumnOrName, as_column, alias_columns


def size_or_zero(array_col: ColumnOrName) -> Column:
    """Return the array size, or zero for a null array."""
    return coalesce(array_size(array_col), lit(0))


def array_of_non_nulls(*columns: Column) -> Column:
    """Build an array of the non-null values, preserving argument order."""
    return F.filter(array(*columns), lambda element: element.isNotNull())


def select_struct_fields(array_col: str, *fields: str) -> Column:
    """Select fields from an array of structs. Directly above a scan, unused fields are pruned."""
    return arrays_zip(*(col(array_col)[name].alias(name) for name in fields))


def sort_by_field(array_col: ColumnOrName, field: str) -> Column:
    """Stable-sort an array of structs by one field, with nulls first."""

    def with_sort_key(element: Column, index: Column) -> Column:
        return struct(*alias_columns(key=element[field], index=index, item=element))

    return sort_array(transform(array_col, with_sort_key))["item"]


def collect_in_order(item: ColumnOrName, order_by: Sequence[ColumnOrName]) -> Column:
    """Collect a group's items into an array, sorted ascending by `order_by` with nulls first.

    The array is held in a single row, so use this only for groups bounded by one document or page.
    """
    return sort_array(collect_list(struct(*order_by, as_column(item).alias("item"))))[
        "item"
    ]
