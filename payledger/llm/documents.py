"""Helpers for selecting document columns and joining operator results back to the documents.

Operators work on narrow DataFrames without the text column. Their results use `document_key` as the
join key, which distinguishes documents even when `doc_id` is null or duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from payledger.functions import ColumnOrName, as_column
from payledger.operators.joins import BROADCAST_KEYS


def sanitize_text(column: ColumnOrName = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(as_column(column).cast("string")), lit(""))


def select_texts(docs: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Select `doc_id`, any extra columns, and a sanitized, non-null `text`."""
    return docs.select("doc_id", *extra_columns, sanitize_text().alias("text"))


def document_key(docs: DataFrame) -> Column:
    """Build a null-safe join key from `doc_id` and a hash of the text."""
    return struct(docs["doc_id"], xxhash64(docs["text"]).alias("text_hash"))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within the threshold. Assumes fixed-width rows."""
    return broadcast(df) if row_count <= BROADCAST_KEYS else df


def anti_join_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return documents whose key is not in `keys_df.key`. Evaluates `keys_df` twice."""
    return _join_on_document_key(docs, keys_df, "left_anti")


def semi_join_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return documents whose key is in `keys_df.key`. Evaluates `keys_df` twice."""
    return _join_on_document_key(docs, keys_df, "left_semi")


def _join_on_document_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    lookup_df = broadcast_if_small(keys_df.select("key"), keys_df.count())
    return docs.join(lookup_df, document_key(docs) == lookup_df["key"], how)
