"""Skew-tolerant row numbers, running totals and previous values.

A plain window sends a whole group to one task, and one vendor or customer can be a third of a
table. These operators range-partition rows by (group, order) into roughly equal partitions, so a
large group spans many of them. Each partition is processed independently, then adjusted by its
group's carryover from preceding partitions. Only one group can cross each partition boundary, so
the carryover has at most one row per shuffle partition for any input and is safe to broadcast.

`order` must end in tie-breaker columns that uniquely identify rows within a group. This makes
results deterministic and lets otherwise equal values be split across partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from payledger.functions import ColumnOrName, alias_columns
from payledger.operators.joins import join_null_safe
from payledger.session import materialize

# `_WHOLE` is a constant column that serves as the grouping key when none is given.
_RANGE = "_range"
_ROW = "_row"
_WHOLE = "_whole"
_CARRIED = "_carried"
_TEMP_COLUMNS = (_RANGE, _ROW, _WHOLE, _CARRIED)


def with_row_number(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    name: str = "position",
    total: str | None = None,
) -> DataFrame:
    """Prepend a 1-based row number by `order`; `total` names an optional row count column."""
    partitioned = _range_partition(df, order, by=())
    if _count_range_partitions(partitioned) == 1 and not total:
        return partitioned.select((col(_ROW) + 1).alias(name), *df.columns)
    range_stats = partitioned.groupBy(_WHOLE, _RANGE).agg(
        *alias_columns(size=count("*"), first=F.min(_ROW))
    )
    preceding_count = coalesce(F.sum("size").over(_preceding_ranges_window(())), lit(0))
    carryover = struct(
        (preceding_count - col("first") + 1).alias("shift"),
        F.sum("size").over(Window.partitionBy(_WHOLE)).alias("total"),
    )
    partitioned = partitioned.join(
        broadcast(range_stats.select(_RANGE, carryover.alias(_CARRIED))), _RANGE
    )
    position = col(_ROW) + col(_CARRIED)["shift"]
    total_columns = [col(_CARRIED)["total"].alias(total)] if total else []
    return partitioned.select(position.alias(name), *df.columns, *total_columns)


def with_running_totals(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    sums: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each entry in `sums`.

    Sums reset for each `by` group. Nulls count as zero, and summing a literal 1 numbers the rows.
    """
    partitioned = _range_partition(df, order, by)
    partial_aggs = partitioned.groupBy(*by, _WHOLE, _RANGE).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    carryover = struct(
        *(F.sum(name).over(_preceding_ranges_window(by)).alias(name) for name in sums)
    )
    running_window = _within_range_window(by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {
        name: coalesce(F.sum(value).over(running_window), lit(0))
        + coalesce(col(_CARRIED)[name], lit(0))
        for name, value in sums.items()
    }
    return (
        _join_carryover(partitioned, partial_aggs, carryover, by)
        .withColumns(totals)
        .drop(*_TEMP_COLUMNS)
    )


def with_previous_value(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    value: Column,
    name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the last non-null `value` from the preceding rows of the group.

    For a value that is never null, such as a struct, this is equivalent to `lag`. Over a union of
    fact rows and query rows in which only the facts have a value, it acts as an as-of join.
    """
    partitioned = _range_partition(df, order, by)
    partial_aggs = partitioned.groupBy(*by, _WHOLE, _RANGE).agg(
        max_by(value, when(value.isNotNull(), col(_ROW))).alias(name)
    )
    carryover = last(name, ignorenulls=True).over(_preceding_ranges_window(by))
    preceding_window = _within_range_window(by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous = coalesce(last(value, ignorenulls=True).over(preceding_window), _CARRIED)
    return (
        _join_carryover(partitioned, partial_aggs, carryover, by)
        .withColumn(name, previous)
        .drop(*_TEMP_COLUMNS)
    )


def max_key_subquery(df: DataFrame | None, key: ColumnOrName) -> Column:
    """Return the maximum key as a scalar subquery, or 0. Add row numbers to it to get new keys."""
    if df is None:
        return lit(0).cast("bigint")
    return df.agg(coalesce(F.max(key), lit(0))).scalar()


def _range_partition(
    df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str]
) -> DataFrame:
    # Range bounds are sampled, so materialize the result to give both passes the same partitions.
    partitioned = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    id_columns = {_RANGE: spark_partition_id(), _ROW: monotonically_increasing_id()}
    return materialize(partitioned.withColumns(id_columns | {_WHOLE: lit(0)}))


def _count_range_partitions(df: DataFrame) -> int:
    """Return the number of range partitions. A single partition needs no carryover."""
    last_rows = df.select(_RANGE).tail(1)
    return last_rows[0][_RANGE] + 1 if last_rows else 1


def _within_range_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by, _RANGE).orderBy(_ROW)


def _preceding_ranges_window(by: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*by, _WHOLE).orderBy(_RANGE)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _join_carryover(
    df: DataFrame, partial_aggs: DataFrame, carryover: Column, by: Sequence[str]
) -> DataFrame:
    """Join rows to their carryover, placing each range in its own partition for the window."""
    num_ranges = _count_range_partitions(df)
    has_carryover = (
        count("*").over(_preceding_ranges_window(by)) > 0
        if num_ranges > 1
        else lit(False)
    )
    carryover_df = partial_aggs.select(
        *by, _RANGE, carryover.alias(_CARRIED), has_carryover.alias("continues")
    )
    carryover_df = broadcast(carryover_df.filter("continues").drop("continues"))
    return join_null_safe(
        df.repartitionById(num_ranges, _RANGE), carryover_df, [*by, _RANGE]
    )
