"""Set similarity joins that avoid an all-pairs comparison.

MinHash bands (Broder, "On the Resemblance and Containment of Documents", 1997) generate candidate
pairs, whose similarity is then computed exactly. There are no false positives, and a true pair is
missed with probability at most `FALSE_NEGATIVE_RATE`, far less if it is above the threshold.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    xxhash64,
)

from payledger.functions import alias_columns
from payledger.functions.lists import collect_in_order
from payledger.operators.joins import join_null_safe, force_sort_merge_join, salted_join
from payledger.session import materialize

FALSE_NEGATIVE_RATE = 0.002
CROWDED_BUCKET = 32

# Long bands avoid collisions between sets that only share a common part, such as "Trading Ltd".
_HASHES_PER_BAND = 10
_MIN_THRESHOLD = 0.7
_FLOAT_TOLERANCE = 1e-9


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return (`first`, `second`, `similarity`) for pairs with Jaccard similarity >= `threshold`.

    `sets` must have a unique `id` and a non-empty `items` array without duplicates.
    """
    if not _MIN_THRESHOLD <= threshold < 1:
        raise ValueError(f"the threshold must be at least {_MIN_THRESHOLD} and below 1")
    pairs = find_candidate_pairs(sets, threshold)
    for side in ("first", "second"):
        side_items = sets.select(
            *alias_columns(**{side: "id", f"{side}_items": "items"})
        )
        pairs = pairs.join(force_sort_merge_join(side_items), side)
    overlap = size(array_intersect("first_items", "second_items"))
    similarity = overlap / (size("first_items") + size("second_items") - overlap)
    scored = pairs.select("first", "second", similarity.alias("similarity"))
    return scored.filter(col("similarity") >= threshold)


def find_candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs (`first`, `second`) that share an LSH bucket and pass the size filter."""
    buckets = materialize(_assign_lsh_buckets(sets, threshold))
    shared_buckets = buckets.groupBy("bucket").count().filter(col("count") > 1)
    members = materialize(
        join_null_safe(
            force_sort_merge_join(buckets), shared_buckets, ["bucket"], "inner"
        )
    )
    smaller, larger = _split_skewed_buckets(members, sets, threshold)
    pairs = salted_join(
        smaller.select("bucket", struct("size", "id").alias("smaller")),
        larger.select("bucket", struct("size", "id").alias("larger")),
        ["bucket"],
        right_id="larger.id",
    )
    size_filter = col("smaller.size") / col("larger.size") >= threshold
    ids = ("smaller.id", "larger.id")
    candidates = pairs.filter((col("smaller") < col("larger")) & size_filter)
    return candidates.select(
        *alias_columns(first=least(*ids), second=greatest(*ids))
    ).distinct()


def _split_skewed_buckets(
    members: DataFrame, sets: DataFrame, threshold: float
) -> list[DataFrame]:
    """Split skewed buckets by prefix filtering; return the smaller-set and larger-set join sides.

    Sets with a long common part can skew a bucket without being similar. Similar sets must overlap
    by a known fraction of each, so they share at least one of their few rarest items (Xiao, Wang,
    Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008). Splitting on
    those items therefore loses no similar pairs.
    """
    is_skewed = col("count") > CROWDED_BUCKET
    skewed_members = members.filter(is_skewed)
    if skewed_members.isEmpty():
        return [members, members]
    items = sets.join(skewed_members, "id", "left_semi").select(
        "id", explode("items").alias("item")
    )
    items_by_frequency = materialize(
        join_null_safe(
            force_sort_merge_join(items), items.groupBy("item").count(), ["item"]
        )
        .groupBy("id")
        .agg(collect_in_order("item", ["count"]).alias("rarest"))
    )

    def split_by_prefix(min_overlap: float) -> DataFrame:
        max_unshared = floor(col("size") * (1 - min_overlap + _FLOAT_TOLERANCE)).cast(
            "int"
        )
        prefix_item = explode(F.slice("rarest", 1, max_unshared + 1))
        sub_buckets = skewed_members.join(items_by_frequency, "id").withColumn(
            "item", prefix_item
        )
        sub_buckets = sub_buckets.withColumn(
            "bucket", xxhash64("bucket", "item")
        ).select(*members.columns)
        return members.filter(~is_skewed).unionByName(sub_buckets)

    return [
        split_by_prefix(2 * threshold / (1 + threshold)),
        split_by_prefix(threshold),
    ]


def _assign_lsh_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    num_bands = math.ceil(
        math.log(FALSE_NEGATIVE_RATE) / math.log(1 - threshold**_HASHES_PER_BAND)
    )
    # Hashing is CPU-heavy relative to input size. Repartitioning by id spreads it across all tasks
    # and avoids another shuffle for the aggregation below.
    sets = sets.repartition(
        int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id"
    )
    items = sets.select(
        "id", size("items").alias("size"), explode("items").alias("item")
    )
    per_band = items.withColumn("item", xxhash64("item")).withColumn(
        "band", explode(sequence(lit(1), lit(num_bands)))
    )
    min_hashes = (
        F.min(xxhash64("item", "band", lit(seed))) for seed in range(_HASHES_PER_BAND)
    )
    signatures = per_band.groupBy("id", "size", "band").agg(
        xxhash64(*min_hashes).alias("bucket")
    )
    return signatures.drop("band")
