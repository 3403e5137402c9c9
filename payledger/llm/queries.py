"""Predefined queries over a directory containing `documents.parquet` and `labels.parquet`.

Texts, spans and token ids are reported as counts and digests so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from payledger.functions import alias_columns
from payledger.llm import (
    bpe,
    credentials,
    language,
    packing,
    quality,
    simhash,
    toxicity,
)
from payledger.llm.factorization import FactorizationMachine
from payledger.session import apply_runtime_defaults

HOLDOUT_MODULUS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return apply_runtime_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the holdout set, based on a hash of its id.

    A null id yields null, which also excludes the document from training.
    """
    return crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0


def train_toxicity_model(docs: DataFrame, data_dir: str) -> FactorizationMachine:
    """Train a toxicity model on the labels in `data_dir`, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity(docs, labels.filter(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, data_dir)
    return toxicity.score_toxicity(docs, model, held_out().alias("held_out"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, quality filter result and outlier signals."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *metric_columns, "base_failed", "kept", "outliers"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its source as the owner."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return credentials.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in credentials.BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*credentials.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its token id checksum, sequence id and offset."""
    pieces = packing.split_into_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    digests = alias_columns(
        n_tokens=(length("ids") / bpe.ID_BYTES).cast("long"),
        ids_sha256=sha2("ids", 256),
        decoded_sha256=sha2("decoded", 256),
    )
    return bpe.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id", *digests
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language.train_profiles(docs.filter(~held_out()))
    return language.identify_languages(docs, profiles, held_out().alias("held_out"))
