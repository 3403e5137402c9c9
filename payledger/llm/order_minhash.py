"""Order MinHash signatures, whose similarity decreases as the edit distance between texts grows.

Each k-mer is tagged with its occurrence number so that duplicates count. For each of several random
orderings, the smallest k-mers are selected, sorted by text position, and hashed as one tuple
(Marcais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance", 2019).
Unlike plain MinHash, this distinguishes texts that contain the same passages in a different order.

The orderings are rotations of one hash ring, each with a different start offset. Every rotation is
a uniformly random ordering, and all of them share a single sort. The implementation uses only
row-level Spark expressions, with no Python UDFs or shuffles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_sort,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from payledger.functions import ColumnOrName, alias_columns
from payledger.llm.arrays import (
    POSITION_MASK,
    count_below,
    hash_of,
    let,
    place_of,
    placed,
    split_words,
)
from payledger.llm.documents import sanitize_text

KMER_WORDS = 5
TUPLE_SIZE = 2
NUM_ORDERINGS = 128


def fingerprint_documents(
    docs: DataFrame,
    *keep: ColumnOrName,
    versions: Sequence[str] = (),
    **minhash_kwargs: int,
) -> DataFrame:
    """Return `doc_id`, the `keep` columns and `signature` per row, keeping duplicates and null ids.

    `versions` lists additional text columns. Each adds `<name>_signature` and `near_<name>`, its
    similarity to the row's `signature`. `minhash_kwargs` is passed to `minhash_signature`.
    """
    version_signatures = {
        f"{name}_signature": minhash_signature(name, **minhash_kwargs)
        for name in versions
    }
    signatures_df = docs.select(
        "doc_id",
        *keep,
        *alias_columns(
            signature=minhash_signature("text", **minhash_kwargs), **version_signatures
        ),
    )
    similarities = {
        f"near_{name}": signature_similarity("signature", f"{name}_signature")
        for name in versions
    }
    return signatures_df.select("*", *alias_columns(**similarities))


def minhash_signature(
    text: ColumnOrName,
    kmer_words: int = KMER_WORDS,
    tuple_size: int = TUPLE_SIZE,
    orders: int = NUM_ORDERINGS,
) -> Column:
    """Compute the Order MinHash signature as an array of one 32-bit tuple hash per ordering.

    A k-mer is `kmer_words` consecutive words. Texts are padded at both ends, so short texts still
    produce k-mers, and all texts without words (including nulls) share one signature. Hash ties are
    broken by position in the text.
    """
    if min(kmer_words, tuple_size, orders) < 1:
        raise ValueError("k-mers, tuples and signatures need at least one element")

    def hash_tuples(ring: Column) -> Column:
        def hash_tuple_at(start: Column) -> Column:
            smallest = array(
                *(ring[(start + offset) % size(ring)] for offset in range(tuple_size))
            )
            in_text_order = array_sort(smallest, lambda a, b: place_of(a) - place_of(b))
            return F.hash(transform(in_text_order, hash_of))

        return transform(_ring_start_offsets(ring, orders), hash_tuple_at)

    return let(
        _build_hash_ring(_hash_kmers(split_words(sanitize_text(text)), kmer_words)),
        hash_tuples,
    )


def signature_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching signature entries: 1 for identical texts, 0 for unrelated."""
    matches = F.filter(
        zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return size(matches) / size(left)


def signature_to_hex(signature: ColumnOrName) -> Column:
    """Encode a signature as a string with eight hex digits per ordering."""
    digits = transform(signature, lambda value: lpad(F.hex(value + (1 << 31)), 8, "0"))
    return lower(array_join(digits, ""))


def _hash_kmers(words: Column, length: int) -> Column:
    """Hash the k-mer ending at each position. Out-of-range elements are null and are skipped."""

    def hash_windows(word_hashes: Column) -> Column:
        ends = sequence(lit(0), greatest(size(word_hashes) + length - 2, lit(0)))
        return transform(
            ends,
            lambda end: xxhash64(
                *(get(word_hashes, end - lag) for lag in range(length))
            ),
        )

    return let(transform(words, lambda word: xxhash64(word)), hash_windows)


def _build_hash_ring(kmers: Column) -> Column:
    """Return sorted, position-tagged k-mer hashes, rehashing duplicates by occurrence number."""

    def rehash_duplicates(sorted_kmers: Column) -> Column:
        def rehash_if_duplicate(entry: Column, index: Column) -> Column:
            occurrence = index - count_below(sorted_kmers, hash_of(entry))
            rehashed = placed(xxhash64(hash_of(entry), occurrence), place_of(entry))
            return when(
                get(sorted_kmers, index - 1) >= hash_of(entry), rehashed
            ).otherwise(entry)

        return sort_array(transform(sorted_kmers, rehash_if_duplicate))

    return let(sort_array(transform(kmers, placed)), rehash_duplicates)


def _ring_start_offsets(ring: Column, orders: int) -> Column:
    """Find each ordering's start offset by merging evenly spaced markers into the ring."""
    steps = sequence(lit(-orders).cast("long"), lit(orders - 2), lit(2))
    spacing = ((1 << 63) - 1) // orders
    markers = transform(steps, lambda step: (step * spacing).bitwiseOR(POSITION_MASK))

    def get_marker_index(entry: Column, index: Column) -> Column:
        return when(entry.bitwiseAND(POSITION_MASK) == POSITION_MASK, index).otherwise(
            -1
        )

    marker_indices = array_remove(
        transform(sort_array(concat(ring, markers)), get_marker_index), -1
    )
    return transform(
        marker_indices, lambda index, num_prior_markers: index - num_prior_markers
    )
