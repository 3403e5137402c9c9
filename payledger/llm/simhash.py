"""Near-duplicate detection using SimHash fingerprints and exact vantage-point tree search.

Texts are read once; all later steps work on 8-byte fingerprints:

1. Fingerprints are deduplicated before any shuffle, so a million copies become one point.
2. The upper tree levels are fitted to a bounded sample. The sample only affects shard balance:
   shards overlap at every boundary, so each close pair always shares a shard.
3. Each task splits its shard further and returns one edge per point rather than all pairs.
4. Connected components merge the groups that span shards.
"""

from collections.abc import Iterator
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lower, lpad, struct

from payledger.functions import alias_columns
from payledger.llm.batches import map_column_in_arrow
from payledger.llm.documents import (
    document_key,
    semi_join_documents,
    sanitize_text,
    anti_join_documents,
)
from payledger.llm.vantage import cluster_points, build_tree, route_to_shards
from payledger.operators.graph import connected_components
from payledger.operators.joins import join_null_safe
from payledger.session import materialize, get_shuffle_partitions

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_SAMPLE_SIZE = 1 << 20

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_LEAST_SHARD, _LARGEST_SHARD = 1 << 12, 1 << 21
_SAMPLE_PER_SHARD = 256
_BATCHES_PER_TRAVERSAL = 10


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id`.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id`
    is the smallest `doc_id` in the connected component. Texts without words have fingerprint 0 and
    so form one group. Duplicate rows are preserved. Rows with null ids are grouped as usual;
    `component_id` is null only if every id in the group is null.
    """
    df = _assign_duplicate_groups(docs, shingle_words, max_distance)
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return df.select(
        "key.doc_id",
        *alias_columns(fingerprint=fingerprint_hex, component_id="leader.doc_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest `doc_id` in each `find_near_duplicate_groups` group.

    Null ids sort last, and ties are broken by a hash of the text. Among rows with the same id and
    text, an arbitrary one is kept.
    """
    df = _assign_duplicate_groups(docs, shingle_words, max_distance)
    key_counts = df.groupBy("key", (col("key") == col("leader")).alias("leads")).count()
    duplicate_keys = materialize(key_counts.filter(~col("leads") | (col("count") > 1)))
    unique_docs = anti_join_documents(docs, duplicate_keys)
    duplicate_leaders = duplicate_keys.filter("leads")
    if duplicate_leaders.isEmpty():
        return unique_docs
    leaders_by_key = semi_join_documents(docs, duplicate_leaders).groupBy(
        document_key(docs).alias("key")
    )
    return unique_docs.union(
        leaders_by_key.agg(first(struct("*")).alias("row")).select("row.*")
    )


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text shorter than a shingle
    forms a single shingle. The result is a signed 64-bit integer to match Spark's long type.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in batched(map(b" ".join, zip(*shifted)), _SHINGLE_BATCH_SIZE):
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(shingles)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def build_spanning_edges(points: DataFrame, max_distance: int) -> DataFrame:
    """Build edges (`a`, `b`) between distinct `fingerprint` values.

    The edges yield the same connected components as all pairs within `max_distance` would.
    """
    num_points = points.count()
    num_partitions = get_shuffle_partitions(points.sparkSession)
    shard_size = min(max(num_points / num_partitions, _LEAST_SHARD), _LARGEST_SHARD)
    sample_fraction = min(
        _SAMPLE_PER_SHARD / shard_size, MAX_SAMPLE_SIZE / max(num_points, 1)
    )
    sample = points.sample(sample_fraction, _SEED).limit(MAX_SAMPLE_SIZE).toArrow()
    tree, num_shards = build_tree(
        _fingerprints_to_numpy(sample),
        max_distance,
        max(sample_fraction * shard_size, 8),
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(filter(len, batches), _BATCHES_PER_TRAVERSAL):
            fingerprints = _fingerprints_to_numpy(pa.Table.from_batches(batch_group))
            shard_ids, routed_fingerprints = map(
                np.concatenate, zip(*route_to_shards(tree, fingerprints))
            )
            yield pa.record_batch(
                {"shard": shard_ids, "fingerprint": routed_fingerprints.view(np.int64)}
            )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        fingerprints = np.sort(_fingerprints_to_numpy(shard))
        roots = fingerprints[cluster_points(fingerprints, max_distance)]
        has_edge = roots != fingerprints
        return pa.table(
            {
                "a": roots[has_edge].view(np.int64),
                "b": fingerprints[has_edge].view(np.int64),
            }
        )

    routed = points.select("fingerprint").mapInArrow(
        assign_shards, "shard long, fingerprint long"
    )
    by_shard = routed.repartition(min(num_shards, num_partitions), "shard").groupBy(
        "shard"
    )
    return by_shard.applyInArrow(find_shard_edges, "a long, b long")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `leader`, the key of its group's canonical row."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "a shingle needs a word, and the distance must be from 0 to 63"
        )

    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [
            [compute_fingerprint(text, shingle_words) for text in texts.to_pylist()]
        ]

    keyed = docs.select(
        *alias_columns(key=document_key(docs), text=sanitize_text().cast("binary"))
    )
    fingerprinted = materialize(
        map_column_in_arrow(keyed, "text", fingerprint_batch, "fingerprint long")
    )
    points = materialize(
        fingerprinted.groupBy("fingerprint").agg(_min_key_nulls_last().alias("key"))
    )
    components = connected_components(build_spanning_edges(points, max_distance))
    members = points.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.select(
        *points.columns, coalesce("first", "fingerprint").alias("group")
    )
    leaders = members.groupBy("group").agg(_min_key_nulls_last().alias("leader"))
    leader_lookup = join_null_safe(members, leaders, ["group"]).select(
        "fingerprint", "leader"
    )
    return join_null_safe(fingerprinted, leader_lookup, ["fingerprint"])


def _min_key_nulls_last() -> Column:
    return F.min(struct(col("key.doc_id").isNull(), "key"))["key"]


def _fingerprints_to_numpy(table: pa.Table) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)
