"""Incremental processing helpers: filter changes by cursor and deduplicate to the latest version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnull, max_by, struct, when

from payledger.functions.times import TimeLike, time_literal


def filter_changed_since(
    df: DataFrame, column: str, since: TimeLike | None
) -> DataFrame:
    """Return rows changed at or after `since`. If None, return all rows, even with null timestamps."""
    return df if since is None else df.filter(col(column) >= time_literal(since))


def get_latest_versions(
    df: DataFrame, keys: Sequence[Column], time_column: str, row_key: str
) -> DataFrame:
    """Return the latest row per key by `time_column`, breaking ties by the highest `row_key`.

    Rows with a null key or timestamp cannot be compared, so each forms its own group. Using an
    aggregate lets partial aggregation reduce long histories before the shuffle.
    """
    has_nulls = greatest(isnull(time_column), *(key.isNull() for key in keys))
    group_keys = [*keys, when(has_nulls, col(row_key))]
    latest = max_by(struct(*df.columns), struct(time_column, row_key))
    return df.groupBy(*group_keys).agg(latest.alias("latest")).select("latest.*")
