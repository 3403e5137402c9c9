"""Build packed training sequences from raw documents: filter, deduplicate, redact and pack.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

`DATA_DIR` contains `documents.parquet` and `labels.parquet`. Each stage reads the full output of
the previous one and is checkpointed as Parquet in the session's shared directory, so losing an
executor never recomputes an earlier stage. All stages except the last preserve their input
columns, regardless of name, and every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from payledger.llm.credentials import redact_secrets
from payledger.llm.packing import split_into_pieces, pack_pieces
from payledger.llm.quality import drop_low_quality
from payledger.llm.queries import read_table, train_toxicity_model
from payledger.llm.simhash import drop_near_duplicates
from payledger.llm.toxicity import drop_toxic
from payledger.session import build_session, new_checkpoint_path, apply_runtime_defaults


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on `sf_dir` labels. Empty texts score the base rate."""
    apply_runtime_defaults(spark)
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within their language and source."""
    apply_runtime_defaults(spark)
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    apply_runtime_defaults(spark)
    return drop_near_duplicates(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets other than widely copied examples. Keep all rows, including null texts."""
    apply_runtime_defaults(spark)
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ids and sequence position. Treat null text as empty."""
    apply_runtime_defaults(spark)
    return pack_pieces(split_into_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", toxicity),
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("secret_scans", secret_scans),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed pieces."""
    df = read_table(spark, sf_dir, "documents")
    checkpoint_dir = new_checkpoint_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, df, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        df = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return df


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
