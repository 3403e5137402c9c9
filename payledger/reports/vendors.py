"""Entity resolution for duplicate vendor records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    greatest,
    least,
    length,
    lit,
    posexplode,
    sequence,
    substring,
    transform,
)

from payledger.functions import alias_columns
from payledger.functions.text import normalize_alphanumeric
from payledger.operators.graph import connected_components
from payledger.operators.joins import join_null_safe, force_sort_merge_join, salted_join
from payledger.operators.similarity import find_similar_sets
from payledger.session import materialize
from payledger.terms import get_vendor_names

NAME_SIMILARITY_THRESHOLD = 0.8
_NGRAM_SIZE = 3


def cluster_vendors(parties: DataFrame) -> DataFrame:
    """Cluster vendors transitively linked by ID or name, ignoring case, whitespace and punctuation.

    Each vendor is linked only to the lowest vendor key with the same ID or name, so the edge count
    grows linearly with the number of vendors sharing a value.
    """
    vendors = get_vendor_names(parties)
    normalized_values = array(
        normalize_alphanumeric("vendor_id"), normalize_alphanumeric("vendor_name")
    )
    join_keys = ["field", "spelling"]
    identifiers = vendors.select(
        col("vendor_key").alias("a"), posexplode(normalized_values).alias(*join_keys)
    )
    identifiers = identifiers.filter(col("spelling") != "")
    representatives = identifiers.groupBy(join_keys).agg(
        F.min("a").alias("b"), count("*").alias("uses")
    )
    edges = join_null_safe(
        identifiers, representatives.filter(col("uses") > 1), join_keys, "inner"
    )
    clusters = connected_components(edges).withColumnRenamed("node", "vendor_key")
    return vendors.join(clusters, "vendor_key", "left").select(
        "vendor_key",
        coalesce("first", "vendor_key").alias("cluster_key"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def find_similar_names(
    parties: DataFrame, threshold: float = NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return vendor pairs whose names have a trigram similarity of at least `threshold`.

    The similarity join runs over distinct names. Vendors with identical names are always paired.
    """
    vendors = materialize(
        get_vendor_names(parties)
        .select("vendor_key", normalize_alphanumeric("vendor_name").alias("name"))
        .filter(length("name") >= _NGRAM_SIZE)
    )
    start_positions = sequence(lit(1), length("name") - _NGRAM_SIZE + 1)
    ngrams = array_distinct(
        transform(start_positions, lambda start: substring("name", start, _NGRAM_SIZE))
    )
    distinct_names = materialize(
        vendors.groupBy("name")
        .agg(F.min("vendor_key").alias("id"), count("*").alias("uses"))
        .withColumn("items", ngrams)
    )
    exact_matches = distinct_names.filter(col("uses") > 1).select(
        *alias_columns(first="id", second="id", similarity=lit(1.0))
    )
    pairs = find_similar_sets(distinct_names, threshold).unionByName(exact_matches)
    name_ids = force_sort_merge_join(distinct_names.select("name", "id"))
    vendor_name_ids = materialize(
        join_null_safe(vendors, name_ids, ["name"]).drop("name")
    )
    for side in ("first", "second"):
        renamed = vendor_name_ids.withColumnsRenamed(
            {"id": side, "vendor_key": f"{side}_key"}
        )
        pairs = salted_join(pairs, renamed, [side], right_id=f"{side}_key")
    vendor_keys = ("first_key", "second_key")
    dedup_condition = (col("first") != col("second")) | (
        col("first_key") < col("second_key")
    )
    return pairs.filter(dedup_condition).select(
        *alias_columns(
            first_key=least(*vendor_keys), second_key=greatest(*vendor_keys)
        ),
        "similarity",
    )
