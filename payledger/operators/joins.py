"""Joins that handle skewed and null keys. Neither side is broadcast unless its size is known."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from payledger.functions import ColumnOrName
from payledger.session import materialize

Prefilter = Callable[[DataFrame], DataFrame]

# This many numeric keys produce a hash table of a few tens of megabytes.
BROADCAST_KEYS = 1_000_000
ROWS_PER_SALT = 256


def join_null_safe(
    rows: DataFrame, per_group: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a table with one row per group, such as an aggregate of `rows`.

    Keys use null-safe equality, as in `groupBy`. This also gives an aggregated side its own
    exchange. Plain equality would reuse the aggregation's partitioning, which prevents adaptive
    query execution from splitting a skewed partition.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(per_group.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def force_sort_merge_join(rows: DataFrame) -> DataFrame:
    """Force the next join with `rows` to use sort-merge, regardless of Spark's size estimate.

    Spark estimates size from the compressed source file, even after a checkpoint, and ignores
    arrays built or exploded since. It may therefore try to broadcast gigabytes of data.
    """
    return rows.hint("merge")


def optional_lookup(
    rows: DataFrame, table: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left join on a numeric key that is often null, salting nulls by `row_id` to avoid skew."""
    salted_key = coalesce(key, xxhash64(row_id))
    condition = (salted_key == col("_found")) & col(key).isNotNull()
    return rows.join(table.withColumnRenamed(key, "_found"), condition, "left").drop(
        "_found"
    )


def belonging_to(rows: DataFrame, owners: DataFrame, key: str) -> DataFrame:
    """Semi-join `rows` to `owners` on a numeric `key`, e.g. to select the lines of some headers.

    Spark cannot estimate how few owners remain after a cursor or page filter, and would shuffle
    every row. The keys are therefore counted first and broadcast if there are few enough.
    """
    keys = owners.select(key)
    if keys.count() <= BROADCAST_KEYS:
        keys = broadcast(keys)
    return rows.join(keys, key, "left_semi")


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[ColumnOrName]
) -> DataFrame:
    """Drop rows that cannot match `keys_df` before a join, if possible without a shuffle."""
    return build_prefilter(keys_df, keys)(rows)


def build_prefilter(keys_df: DataFrame, keys: Sequence[ColumnOrName]) -> Prefilter:
    """Return a reusable form of `prefilter_by_keys` that counts `keys_df` at most once.

    Only key hashes are broadcast, so the row count bounds the broadcast size. A table that is
    itself small enough to broadcast is returned unchanged.
    """
    can_broadcast_keys = cache(lambda: keys_df.count() <= BROADCAST_KEYS)

    def prefilter(rows: DataFrame) -> DataFrame:
        if _is_broadcastable(rows) or not can_broadcast_keys():
            return rows
        hashes = broadcast(keys_df.select(xxhash64(*keys).alias("_hash")))
        return rows.join(hashes, xxhash64(*keys) == col("_hash"), "left_semi")

    return prefilter


def keep_all(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged, as a no-op prefilter."""
    return rows


def overlay(
    base: DataFrame, updates: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return `base` with `updates` upserted on `keys`."""
    if updates is None:
        return base
    unchanged = base.join(updates.select(*keys), list(keys), "left_anti").select(
        *base.columns
    )
    return unchanged.unionByName(updates, allowMissingColumns=True)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_id: str,
    slice_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys.

    Each key's right rows are salted into buckets of about `slice_rows`, and each left row is
    replicated once per salt. This spreads a skewed key across many tasks without losing matches.
    """
    skewed_keys = materialize(
        right.groupBy(*keys)
        .agg(ceil(count("*") / slice_rows).alias("_slices"))
        .filter(col("_slices") > 1)
    )
    if skewed_keys.isEmpty():
        return left.join(right, list(keys))
    num_salts = coalesce("_slices", lit(1))
    replicated_left = join_null_safe(left, skewed_keys, keys).select(
        *left.columns, explode(sequence(lit(0), num_salts - 1)).alias("_slice")
    )
    salted_right = join_null_safe(right, skewed_keys, keys).select(
        *right.columns, pmod(xxhash64(right_id), num_salts).alias("_slice")
    )
    return replicated_left.join(salted_right, [*keys, "_slice"]).drop("_slice")


def _is_broadcastable(rows: DataFrame) -> bool:
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
