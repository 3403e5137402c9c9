"""Helpers to read a feed as a stream, write its micro-batches, and replay a table as a feed."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from payledger.sources.files import Folder
from payledger.sources.ledger import Source
from payledger.sources.schemas import SCHEMAS, get_key_column
from payledger.sources.store import Run, Store

# Tiered compaction fan-in: merge this many micro-batches into a part, then as many parts, etc.
BATCHES_PER_PART = 100
REPLAY_CHUNKS = 3
_BOUNDARIES_FILE = "cuts.json"


def read_feed(spark: SparkSession, feed_dir: str, table: str) -> DataFrame:
    """Stream the rows of `table` from Parquet files anywhere under `feed_dir`."""
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", "36500d")
    return reader.parquet(feed_dir, recursiveFileLookup=True)


def start_batch_writer(
    stream: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[Run, DataFrame], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints to the store and writes each micro-batch once.

    With a `trigger_interval` such as "1 minute", the query keeps running. Otherwise it processes
    the available data and stops.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run_id = f"{name}#{batch_id}"
        if not store.run_once(run_id, lambda run: write_batch(run, batch)):
            # Spark commits a stateful query's state only when the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
        written_tables = [
            table for table, entry in store.tables.items() if run_id in entry.parts
        ]
        part_count = batch_id + 1
        while part_count % BATCHES_PER_PART == 0:
            part_count //= BATCHES_PER_PART
            for table in written_tables:
                store.compact(table, newest=BATCHES_PER_PART)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{store.root}/_progress/{name}").start()


def replay_table(
    source: Source,
    table: str,
    landing_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_chunks: int = REPLAY_CHUNKS,
) -> None:
    """Backfill a stream from a stored table, in key-range chunks of roughly equal size.

    Each chunk is published atomically to `landing_dir`, and the query resumes from its checkpoint
    to process it. A retry reuses the saved boundaries and publishes only the missing chunks.
    """
    df = source.spread(table)
    key_column = get_key_column(table)
    landing = Folder(source.spark, landing_dir)
    if not landing.exists(_BOUNDARIES_FILE):
        probabilities = [index / num_chunks for index in range(1, num_chunks)]
        boundaries = sorted(
            {
                int(boundary)
                for boundary in source[table].approxQuantile(
                    key_column, probabilities, 0.01
                )
            }
        )
        landing.publish(landing.create(json.dumps(boundaries)), _BOUNDARIES_FILE)
    boundaries = json.loads(landing.read(_BOUNDARIES_FILE))
    chunk_id = sum(
        ((col(key_column) > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    df = df.withColumn("portion", chunk_id)
    temp_dir = landing.reserve()
    try:
        df.write.parquet(f"{landing_dir}/{temp_dir}", partitionBy="portion")
        for index in range(len(boundaries) + 1):
            partition_path, target_path = (
                f"{temp_dir}/portion={index}",
                f"feed/{index:05d}",
            )
            if landing.exists(partition_path):
                landing.publish(partition_path, target_path)
            else:
                landing.publish_table(df.limit(0), target_path)
            start_query(
                read_feed(source.spark, f"{landing_dir}/feed", table)
            ).awaitTermination()
    finally:
        landing.withdraw(temp_dir)
