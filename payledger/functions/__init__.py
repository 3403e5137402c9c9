"""Column expressions for text, money, time and arrays, using Spark's built-in functions."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Build a select list with each column aliased to its keyword name."""
    return [as_column(value).alias(name) for name, value in columns.items()]
