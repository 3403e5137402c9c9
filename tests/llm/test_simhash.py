import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from payledger.llm import vantage
from payledger.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    find_near_duplicate_groups,
    build_spanning_edges,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.tables import make_df


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def connected_components(num_nodes: int, edges) -> list[int]:
    parents = list(range(num_nodes))

    def find(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parents[high] = low
    return [find(node) for node in range(num_nodes)]


def find_close_pairs(points: np.ndarray, max_distance: int):
    for index, point in enumerate(points):
        for neighbor in np.flatnonzero(
            np.bitwise_count(points[:index] ^ point) <= max_distance
        ):
            yield int(neighbor), index


def generate_fingerprints(count: int) -> np.ndarray:
    """Generate random fingerprints, neighbors at Hamming distance 1-6, and two dense clusters."""
    rng = np.random.default_rng(count)
    base = rng.integers(1 << 64, size=count, dtype=np.uint64)

    def flip_bits(points: np.ndarray, num_bits: int, num_flips: int) -> np.ndarray:
        positions = rng.integers(
            num_bits, size=(num_flips, len(points)), dtype=np.uint64
        )
        return points ^ np.bitwise_or.reduce(np.uint64(1) << positions)

    neighbors = [
        flip_bits(base[: count // 6], 64, num_flips) for num_flips in range(1, 7)
    ]
    clusters = [
        flip_bits(base[[-1] * count], 11, 9),
        flip_bits(base[[-2] * count], 40, 9),
    ]
    return np.unique(np.concatenate([base, *neighbors, *clusters]))


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "One two THREE É", "a b c d e", "x " * 99], ids=range(10)
)
def test_fingerprint_matches_reference_implementation(text):
    assert compute_fingerprint((text or "").encode()) % (
        1 << 64
    ) == reference_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 6])
def test_vp_tree_clusters_match_brute_force(distance):
    points = generate_fingerprints(1500)
    expected = connected_components(len(points), find_close_pairs(points, distance))
    assert vantage.cluster_points(points, distance).tolist() == expected


@pytest.mark.parametrize(
    "sampled", [slice(None, None, 7), slice(300)], ids=["fair", "biased"]
)
def test_close_pairs_share_a_shard_regardless_of_sample(sampled):
    points = generate_fingerprints(1500)
    point_shards = defaultdict(set)
    tree, num_shards = vantage.build_tree(points[sampled], 4, 40)
    for shard_ids, routed_points in vantage.route_to_shards(tree, points):
        for shard_id, point in zip(shard_ids.tolist(), routed_points.tolist()):
            point_shards[point].add(shard_id)
    assert num_shards > 10 and len(point_shards) == len(points)
    assert all(
        point_shards[int(points[a])] & point_shards[int(points[b])]
        for a, b in find_close_pairs(points, 4)
    )


def test_tiles_unsplittable_cluster_and_bounds_candidate_pairs():
    cluster = np.arange(1 << 14, dtype=np.uint64)
    points = np.append(
        cluster, np.random.default_rng(0).integers(1 << 64, size=1 << 15, dtype="u8")
    )
    tree, _ = vantage.build_tree(
        np.random.default_rng(0).choice(points, len(points) // 8), 4, 128
    )
    shard_sizes = np.bincount(
        np.concatenate(
            [shard_ids for shard_ids, _ in vantage.route_to_shards(tree, points)]
        )
    )
    assert shard_sizes.max() < len(cluster) / 5
    assert (shard_sizes.astype(float) ** 2).sum() < 2 * len(points) ** 2


def test_spanning_edges_are_sparse_and_preserve_components(spark, many_partitions):
    points = generate_fingerprints(6000)
    fingerprints_df = make_df(
        spark,
        "fingerprint long",
        [(point,) for point in points.view(np.int64).tolist()],
    )
    edges = build_spanning_edges(fingerprints_df, 4).toArrow()
    endpoints = (
        np.searchsorted(points, edges[col].to_numpy().view(np.uint64)) for col in "ab"
    )
    pairs = list(find_close_pairs(points, 4))
    assert connected_components(len(points), zip(*endpoints)) == connected_components(
        len(points), pairs
    )
    assert len(edges) < len(pairs) / 5


def test_deduplication_matches_brute_force_and_keeps_one_document_per_group(spark):
    base = generate_text(1, 600).split()
    truncated = [(100 + n, " ".join(base[: len(base) - 2 * n])) for n in range(40)]
    duplicates = [
        (200, generate_text(2, 300).upper()),
        (201, generate_text(2, 300)),
        (None, generate_text(2, 300)),
    ]
    docs = with_conflicting_columns(
        make_edge_case_documents(spark).union(
            make_documents(spark, truncated + duplicates)
        )
    )
    rows = docs.collect()
    fingerprints = np.array(
        [reference_fingerprint(row.text) for row in rows], np.uint64
    )
    groups = connected_components(len(rows), find_close_pairs(fingerprints, 4))
    ids_by_group = defaultdict(list)
    for row, group in zip(rows, groups):
        ids_by_group[group] += [row.doc_id] * (row.doc_id is not None)
    expected = [
        (row.doc_id, f"{fingerprint:016x}", min(ids_by_group[group], default=None))
        for row, fingerprint, group in zip(rows, fingerprints, groups)
    ]
    assert collect_sorted(find_near_duplicate_groups(docs)) == sorted(
        expected, key=repr
    )
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, canonical_id in expected
                if canonical_id == 100
            }
        )
        > 2
    )

    deduped_df = drop_near_duplicates(docs)
    canonical_ids = [min(doc_ids, default=None) for doc_ids in ids_by_group.values()]
    assert deduped_df.columns == docs.columns
    assert sorted((row.doc_id for row in deduped_df.collect()), key=repr) == sorted(
        canonical_ids, key=repr
    )


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()
