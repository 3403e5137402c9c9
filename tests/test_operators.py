"""Check relational operators against brute-force results, with a third of the rows on one key."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id, when

from payledger.operators import joins, ordering, paging, similarity
from payledger.operators.graph import connected_components
from tests.compare import get_physical_plan
from tests.tables import make_df, collect_tuples


@pytest.fixture
def skewed(spark, many_partitions):
    """Return (id, group, day, value) rows sorted by (day desc, id) and their unsorted DataFrame."""
    rng = random.Random(7)
    groups = ["hot", "hot", None, "a", "b", "c"]
    rows = [
        (key, rng.choice(groups), rng.randrange(3), rng.choice([None, None, -5, 1, 30]))
        for key in range(600)
    ]
    df = make_df(spark, "id bigint, group string, day int, value bigint", rows)
    return sorted(rows, key=lambda row: (-row[2], row[0])), df


def test_rows_are_numbered_across_partitions(skewed):
    rows, df = skewed
    numbered = ordering.with_row_number(df, [desc("day"), "id"], total="total")
    expected = [
        (position, row[0], len(rows)) for position, row in enumerate(rows, start=1)
    ]
    assert collect_tuples(numbered, "position", "id", "total") == expected


def test_tied_sort_values_are_partitioned_evenly(skewed):
    rows, df = skewed
    numbered = ordering.with_row_number(df, ["group", "id"])
    partition_sizes = collect_tuples(
        numbered.groupBy(spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) == 8 and partition_sizes[-1][0] < len(rows) / 5


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_totals_carry_across_partitions(skewed, by):
    rows, df = skewed
    counts, sums, expected = Counter(), Counter(), []
    for key, group, _, value in rows:
        group = group if by else None
        counts[group] += 1
        sums[group] += value or 0
        expected.append((key, counts[group], sums[group]))
    sum_exprs = {"n": lit(1), "sum": col("value")}
    totals = ordering.with_running_totals(df, [desc("day"), "id"], sum_exprs, by)
    assert collect_tuples(totals, "id", "n", "sum") == sorted(expected)


@pytest.mark.parametrize("every", [1, 170])
def test_previous_value_carries_across_all_null_partitions(skewed, every):
    rows, df = skewed
    last_by_group, expected = {}, []
    for key, group, _, _ in rows:
        expected.append((key, last_by_group.get(group)))
        if key % every == 0:
            last_by_group[group] = key
    value = when(col("id") % every == 0, col("id"))
    filled = ordering.with_previous_value(
        df, [desc("day"), "id"], value, "previous", ["group"]
    )
    assert collect_tuples(filled, "id", "previous") == sorted(expected)


def test_top_k_and_deep_pagination_return_same_rows(skewed, monkeypatch):
    rows, df = skewed
    page = paging.DEFAULT_PAGE_LIMITS.page(3, 25)
    expected = [(index + 1, rows[index][0]) for index in range(50, 75)]
    for top_k_rows in (75, 74):
        monkeypatch.setattr(paging, "TOP_K_ROWS", top_k_rows)
        page_df = paging.paginate(df, [desc("day"), "id"], page)
        assert collect_tuples(page_df, "position", "id") == expected


@pytest.mark.parametrize(
    "asked, offset, size",
    [
        ((0, 0), 0, 100),
        ((-4, None), 0, 100),
        ((2, 9999), 500, 500),
        ((7, -5), 6, 1),
        ((9, 10, 25), 25, 10),
        ((9, 10, -1), 0, 10),
    ],
)
def test_page_requests_are_clamped(asked, offset, size):
    assert paging.DEFAULT_PAGE_LIMITS.page(*asked) == paging.Page(offset, size)


def test_null_safe_join_to_aggregate_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(0, 90_000, numPartitions=8).withColumn("key", key)
    joined = joins.join_null_safe(df, df.groupBy("key").count(), ["key"]).filter(
        "count > id + 29990"
    )
    assert sorted(row.id for row in joined.collect()) == [0, 3, 6, 9]
    assert "skew=true" in get_physical_plan(joined)


def test_null_join_keys_are_spread_across_partitions_and_never_match(
    spark, configure, many_partitions
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(800).withColumn("key", when(col("id") < 8, col("id")))
    lookup_df = spark.range(800).select(
        col("id").alias("key"), lit("found").alias("name")
    )
    joined = joins.optional_lookup(df, lookup_df, "key", "id")
    partition_counts = collect_tuples(
        joined.groupBy(spark_partition_id()).agg(count("*"), count("name"))
    )
    assert max(size for _, size, _ in partition_counts) < 200
    assert sum(match_count for _, _, match_count in partition_counts) == 8


@pytest.mark.parametrize("limit, broadcast", [(3, True), (2, False)])
def test_header_keys_are_broadcast_only_within_limit(
    spark, configure, monkeypatch, limit, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_KEYS", limit)
    lines = joins.belonging_to(spark.range(100), spark.range(3), "id")
    assert sorted(row.id for row in lines.collect()) == [0, 1, 2]
    assert ("Broadcast" in get_physical_plan(lines)) == broadcast


@pytest.mark.parametrize("limit, kept", [(3, 3), (2, 100)])
def test_prefilter_applies_only_within_key_limit(
    spark, configure, monkeypatch, limit, kept
):
    assert (
        joins.prefilter_by_keys(spark.range(100), spark.range(3), ["id"]).count() == 100
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_KEYS", limit)
    assert (
        joins.prefilter_by_keys(spark.range(100), spark.range(3), ["id"]).count()
        == kept
    )


def test_salted_join_matches_plain_join(skewed):
    _, df = skewed
    left = df.select("group", "id").filter("id < 40")
    right = df.selectExpr("group", "id AS other")
    salted = joins.salted_join(left, right, ["group"], "other", slice_rows=16)
    assert collect_tuples(salted) == collect_tuples(left.join(right, "group"))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(1000, leaf) for leaf in range(900, 1200)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    components = defaultdict(set)
    for a, b in edges:
        if a != b:
            merged = components[a] | components[b] | {a, b}
            components.update(dict.fromkeys(merged, merged))
    actual = connected_components(
        make_df(spark, "a int, b int", [*edges, (5000, None), (1, 0)])
    )
    assert collect_tuples(actual) == sorted(
        (node, min(members), len(members)) for node, members in components.items()
    )


@pytest.mark.parametrize("crowded_above", [1, 1000])
def test_similar_sets_include_pairs_at_jaccard_threshold(
    spark, monkeypatch, crowded_above
):
    monkeypatch.setattr(similarity, "CROWDED_BUCKET", crowded_above)
    rng = random.Random(5)
    sets = []
    for _ in range(60):
        items = rng.sample(range(300), 24)
        sets += [set(items[:18]), set(items[2:20]), set(items[6:])]
    scored_pairs = (
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(enumerate(sets), 2)
    )
    true_pairs = {pair for pair in scored_pairs if pair[2] >= 0.8}
    df = make_df(spark, "id int, items array<int>", [*enumerate(map(sorted, sets))])
    matches = collect_tuples(similarity.find_similar_sets(df, 0.8))
    assert len(true_pairs) == 60
    assert set(matches) <= true_pairs and len(matches) == len(set(matches)) >= 58


def test_splitting_large_buckets_reduces_candidates_without_losing_matches(
    spark, monkeypatch
):
    rng = random.Random(23)
    suffixes = [
        rng.sample(range(100, 10**6), rng.choice([0, 2, 4] + [9] * 60))
        for _ in range(400)
    ]
    df = make_df(
        spark,
        "id int, items array<int>",
        [*enumerate([*range(32), *suffix] for suffix in suffixes)],
    )
    matches, candidate_counts = {}, {}
    for bucket_threshold in (1, 1000):
        monkeypatch.setattr(similarity, "CROWDED_BUCKET", bucket_threshold)
        matches[bucket_threshold] = collect_tuples(
            similarity.find_similar_sets(df, 0.8)
        )
        candidate_counts[bucket_threshold] = similarity.find_candidate_pairs(
            df, 0.8
        ).count()
    assert matches[1] == matches[1000] != []
    assert candidate_counts[1] < candidate_counts[1000] / 20
