"""Helpers that avoid evaluating expensive column expressions twice.

Spark pushes a filter below a projection by inlining the projection's expressions into it. For
parsed JSON this repeats most of the work, so these helpers prevent predicate pushdown.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, posexplode_outer

from payledger.functions import ColumnOrName


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a single-row generator so that filters on it cannot be pushed down."""
    return explode(array(value))


def explode_with_index(
    df: DataFrame, elements: ColumnOrName, index_column: str, value_column: str
) -> DataFrame:
    """Return one row per array element, with its zero-based index.

    Uses `posexplode_outer` because Spark infers a filter on the array size for plain `posexplode`.
    """
    exploded = df.select(
        "*", posexplode_outer(elements).alias(index_column, value_column)
    )
    return exploded.filter(col(index_column).isNotNull())
