"""Batch layer jobs: ingest the feed into the master table and rebuild the views.

Ingest is a Structured Streaming query run with ``trigger(availableNow=True)``:
the checkpoint records which feed records were consumed, each micro-batch
writes its master rows and its quarantine rows into folders named after the
batch, and the offsets are committed only after those writes. A re-run on the
same checkpoint consumes nothing new; a run stopped part-way resumes at the
first uncommitted batch, and a replayed batch overwrites its own folders, so
every accepted trade lands exactly once.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelane.functions.symbols import exchange_of, pair_of
from tradelane.operators import envelopes, views
from tradelane.plans.concurrent import run_together
from tradelane.schemas import DAILY_RANGE, HOURLY_VOLUME, MASTER, MASTER_COLUMNS, PAIR_MEANS
from tradelane.sources import storage

log = logging.getLogger(__name__)

QUARANTINE_DDL = "partition INT, offset BIGINT, pos INT, kind STRING, reason STRING"

VIEW_KEYS = {
    "hourly_volume": (HOURLY_VOLUME, ["date", "hour", "s"]),
    "pair_means": (PAIR_MEANS, ["crypto_pair"]),
    "daily_range_by_exchange": (DAILY_RANGE, ["date", "s"]),
    "daily_range_by_pair": (DAILY_RANGE, ["date", "s"]),
}


def master_rows(trades: DataFrame) -> DataFrame:
    """Accepted trades as master rows: the symbol split into exchange and pair (null if none)."""
    s = F.col("s")
    return trades.select(
        "p", exchange_of(s).alias("exchange"), pair_of(s).alias("crypto_pair"), "t", "v"
    ).to(MASTER)


def batch_tag(checkpoint: str, epoch_id: int) -> str:
    run = hashlib.sha1(checkpoint.encode()).hexdigest()[:10]
    return f"ingest-{run}-{epoch_id:012d}"


def ingest_records(
    spark: SparkSession, records: DataFrame, master_table: str, quarantine_table: str, batch_tag: str
) -> None:
    """Validate one batch of feed records; write master rows and quarantine rows under ``batch_tag``."""
    parsed = envelopes.parse_records(records)
    checked = envelopes.checked_feed(parsed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.count()
        accepted = envelopes.accepted_from_checked(checked)
        run_together(
            lambda: storage.write_table_batch(spark, master_rows(accepted), master_table, batch_tag),
            lambda: storage.write_table_batch(
                spark, envelopes.quarantine_from_checked(checked), quarantine_table, batch_tag
            ),
        )
    finally:
        checked.unpersist()


def batch_ingest(
    spark: SparkSession,
    feed_stream: DataFrame,
    master_table: str,
    quarantine_table: str,
    quarantine_location: str,
    checkpoint: str,
) -> DataFrame:
    """Consume every feed record not yet ingested into the master table; returns the master table.

    ``feed_stream`` is a streaming DataFrame of feed records (file or Kafka
    source). The master table must exist (see ``storage.create_master_table``);
    the quarantine table is created when absent.
    """
    storage.create_table_if_absent(spark, quarantine_table, QUARANTINE_DDL, quarantine_location)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        ingest_records(spark, batch, master_table, quarantine_table, batch_tag(checkpoint, epoch_id))

    query = (
        feed_stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    spark.catalog.refreshTable(master_table)
    return spark.table(master_table)


def rebuild_views(spark: SparkSession, master: DataFrame, views_root: str) -> dict[str, str]:
    """Recompute the four views from one scan of the master and replace each stored copy.

    The master is pre-aggregated once to (date, hour, exchange, pair label);
    that small cube is cached and every view rolls up from it. The four views
    are written concurrently (separate Spark jobs from separate threads), each
    sorted by its keys. Returns the path of each view.
    """
    cube = views.view_cube(master).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cube.count()
        frames = views.views_from_cube(cube)
        paths = {name: f"{views_root.rstrip('/')}/{name}" for name in frames}

        def writer(name: str):
            schema, keys = VIEW_KEYS[name]
            return lambda: storage.write_view(frames[name], paths[name], schema, keys)

        run_together(*[writer(name) for name in frames])
    finally:
        cube.unpersist()
    return paths


def batch_refresh(
    spark: SparkSession,
    feed_stream: DataFrame,
    master_table: str,
    quarantine_table: str,
    quarantine_location: str,
    checkpoint: str,
    views_root: str,
) -> DataFrame:
    """Ingest new feed records, then rebuild all four views from the whole master.

    Returns the new hourly volume view read back from storage.
    """
    master = batch_ingest(spark, feed_stream, master_table, quarantine_table, quarantine_location, checkpoint)
    paths = rebuild_views(spark, master, views_root)
    return storage.read_view(spark, paths["hourly_volume"], HOURLY_VOLUME)


def store_daily_range(spark: SparkSession, master: DataFrame, path: str) -> DataFrame:
    """Write view 2 partitioned by date (replacing it in full) and read it back."""
    # The view is small: one file per date keeps the folder tidy for per-date rewrites.
    view = views.daily_range_by_exchange(master).repartition("date")
    storage.write_by_date(view, path, replace_dates_only=False)
    return spark.read.parquet(path)


def refresh_daily_range(spark: SparkSession, path: str, new_master_rows: DataFrame) -> DataFrame:
    """Fold newly ingested master rows into the stored view 2, rewriting only touched dates.

    Max and min combine exactly, so each touched (date, exchange) is the
    max/min of its stored row and the new rows' aggregate. Every other date
    partition keeps its files. The merged rows are checkpointed to the shared
    folder before the write so the plan never overwrites files it still reads.
    """
    fresh = views.daily_range_by_exchange(new_master_rows).checkpoint()
    touched = fresh.select("date").distinct()
    stored = spark.read.parquet(path)
    old = stored.join(touched, "date", "left_semi").select("date", "s", "max_price", "min_price")
    merged = (
        old.unionByName(fresh)
        .groupBy("date", "s")
        .agg(F.max("max_price").alias("max_price"), F.min("min_price").alias("min_price"))
    )
    merged = merged.repartition("date").checkpoint(eager=True)
    storage.write_by_date(merged, path, replace_dates_only=True)
    return spark.read.parquet(path).select("date", "s", "max_price", "min_price")


def partition_master_by_date(spark: SparkSession, master: DataFrame, path: str) -> DataFrame:
    """Store the master split by UTC date of the rounded trade time; returns the stored rows.

    Rows are range-partitioned on (date, t) before the write: each task writes a
    contiguous run of days (few files per date), and a very busy day is still
    split across several tasks.
    """
    dated = views.with_time_buckets(master).select(*MASTER_COLUMNS, "date").repartitionByRange("date", "t")
    storage.write_by_date(dated, path, replace_dates_only=False)
    return spark.read.schema(dated.schema).parquet(path).select(*MASTER_COLUMNS, "date")


def view_roundtrip(spark: SparkSession, view: DataFrame, path: str, name: str) -> DataFrame:
    """Write a view under its declared schema, replacing the old copy, and read it back."""
    schema, keys = VIEW_KEYS[name]
    storage.write_view(view, path, schema, keys)
    return storage.read_view(spark, path, schema)


def avro_master_roundtrip(
    spark: SparkSession, master: DataFrame, table: str, location: str
) -> DataFrame:
    """Create an Avro master table if absent, append rows, and read the table back."""
    storage.create_master_table(spark, table, location, fmt="avro")
    storage.append_rows(spark, master.select(*MASTER_COLUMNS), table)
    return spark.table(table)


def normalize_master_pairs(spark: SparkSession, table: str) -> DataFrame:
    """Replace the master table, atomically, with 'None' pairs stored as null."""
    normalized = views.normalize_pairs(spark.table(table))
    storage.replace_table_snapshot(spark, table, normalized)
    return spark.table(table)
