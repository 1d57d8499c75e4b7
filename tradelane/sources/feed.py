"""The trade feed as a batch or a stream of topic records.

On a cluster the feed is a Kafka topic (``format("kafka")``). Where no Kafka
connector is deployed, the same record columns can be landed as Parquet files
in a folder, which ``read_feed_stream`` follows with Spark's file stream
source; both give ``key, value, topic, partition, offset, timestamp,
timestampType``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelane.schemas import FEED_RECORD

#: Bounds of one micro-batch, so that a backlog is taken in steps.
FILES_PER_BATCH = 1000
OFFSETS_PER_BATCH = 50_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Feed records landed as Parquet (a file or a folder of files)."""
    return spark.read.schema(FEED_RECORD).parquet(path)


def read_feed_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ``feed_messages`` table of a folder."""
    return read_table(spark, folder, "feed_messages")


def read_feed_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Follow a folder of landed feed record files as an unbounded stream.

    Files are taken oldest first, at most ``max_files_per_trigger`` in each
    micro-batch. Records are parsed where they are read, so land files of a size
    that one task handles well.
    """
    reader = spark.readStream.schema(FEED_RECORD).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(folder)


def read_kafka_feed(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int = OFFSETS_PER_BATCH,
    min_partitions: int | None = None,
) -> DataFrame:
    """Follow a Kafka topic from its earliest offsets (needs the Kafka connector on the classpath).

    ``min_partitions`` splits each topic partition's offset range over more
    tasks, so a topic with few partitions is still parsed in parallel. The stream
    fails rather than skip records that the topic no longer keeps.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def read_kafka_range(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    ranges: dict[int, tuple[int, int]],
) -> DataFrame:
    """Batch-read exact offset ranges ``{partition: (start, end_exclusive)}`` from Kafka."""
    import json

    starting = json.dumps({topic: {str(p): start for p, (start, _) in ranges.items()}})
    ending = json.dumps({topic: {str(p): end for p, (_, end) in ranges.items()}})
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("endingOffsets", ending)
        .load()
    )
