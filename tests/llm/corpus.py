"""Small document tables for tests. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.tables import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row score predicted kept fingerprint leader spans cuts ids length count".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ta re on si lu mo ka ne di pa"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


LONG_TEXT = generate_text(-1, 40_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "\x00\U0001f600 İΣ e\u0301\u00a0x",
    "1 2 3",
    LONG_TEXT,
]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    rows_with_defaults = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows_with_defaults)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build the edge-case documents (ids from 0), a duplicate row, and rows with null metadata."""
    duplicate_row = (50, generate_text(50, 80), "en", "web")
    null_id_rows = [(None, generate_text(51, 80), None, None), (None, None, None, None)]
    return make_documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), duplicate_row, duplicate_row, *null_id_rows],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("theirs") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, in an order that does not depend on partitioning."""
    return sorted(map(tuple, df.collect()), key=repr)
