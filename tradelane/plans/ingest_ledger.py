"""Dated ingest of a growing topic, with a ledger of what every run took.

One run belongs to each date on which a record is timestamped. It takes what has arrived
by the end of that date and is not committed yet. ``ingest_due`` does all runs that are
due in one pass: called every day it does one, after a pause it catches up.

The ledger is the only record of progress. Its rows are written after the trades and the
quarantine, in one commit, and hold the offsets that the next call starts from. The
tables' folders are named after the number of commits so far, so that a call which failed
before its commit is done again over its own half-written folders.
"""

from __future__ import annotations

import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelane.operators import envelopes
from tradelane.plans.batch_jobs import QUARANTINE_DDL, master_rows
from tradelane.plans.concurrent import run_together
from tradelane.sources import storage

TOPIC_PARTITION = ["topic", "partition"]
LEDGER_DDL = (
    "run_date date, topic string, partition int, start_offset bigint, end_offset bigint, "
    "records bigint, rejected_records bigint, trades bigint, rejected_trades bigint"
)
#: Runs times partitions that are sent to every task; more are joined by shuffling.
BROADCAST_RUNS = 100_000


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """What every committed run took from each partition."""
    if not storage.path_exists(spark, ledger_dir):
        return spark.createDataFrame([], LEDGER_DDL)
    columns = [part.split()[0] for part in LEDGER_DDL.split(", ")]
    return spark.read.schema(LEDGER_DDL).parquet(ledger_dir).select(*columns)


def ledger_commits(spark: SparkSession, ledger_dir: str) -> int:
    """How many calls have committed runs."""
    if not storage.path_exists(spark, ledger_dir):
        return 0
    last = spark.read.schema(LEDGER_DDL + ", commit int").parquet(ledger_dir).agg(F.max("commit")).first()[0]
    return 0 if last is None else last + 1


def due_runs(feed: DataFrame, committed: DataFrame, through: datetime.date | None = None) -> DataFrame:
    """``run_date, topic, partition, start_offset, end_offset`` of the runs that take uncommitted records.

    A record has arrived by a date if it, or one at a higher offset, is timestamped on or
    before it. So a run reaches up to the highest offset of all dates so far, and only one
    row per partition and date has to be looked at. ``committed`` has the ``committed`` end
    offset per topic and partition.
    """
    day = F.to_date(F.timestamp_add("MICROSECOND", F.unix_micros("timestamp"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")))
    daily = feed.groupBy(*TOPIC_PARTITION, day.alias("run_date")).agg(
        F.max("offset").alias("last"), F.min("offset").alias("first")
    )
    w = Window.partitionBy(*TOPIC_PARTITION)
    by_date = w.orderBy("run_date")
    reached = daily.select(
        *TOPIC_PARTITION, "run_date", (F.max("last").over(by_date) + 1).alias("end_offset"), F.min("first").over(w).alias("least")
    )
    reached = reached.join(committed, TOPIC_PARTITION, "left")
    before = F.lag("end_offset").over(by_date)
    start = F.coalesce(F.greatest(before, "committed"), "committed", "least")
    runs = reached.withColumn("start_offset", start).where("end_offset > start_offset")
    runs = runs.select("run_date", *TOPIC_PARTITION, "start_offset", "end_offset")
    return runs if through is None else runs.where(F.col("run_date") <= F.lit(through))


def with_run_date(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows that a run takes, with its date; found among the few runs of the row's partition."""
    ends = runs.groupBy(*TOPIC_PARTITION).agg(
        F.min("start_offset").alias("from"), F.collect_list(F.struct("end_offset", "run_date")).alias("ends")
    )
    if runs.count() <= BROADCAST_RUNS:
        ends = F.broadcast(ends)
    joined = rows.join(ends, TOPIC_PARTITION).where(F.col("offset") >= F.col("from"))
    taken_by = F.array_min(F.filter("ends", lambda end: end["end_offset"] > F.col("offset")))["run_date"]
    return joined.withColumn("run_date", taken_by).where("run_date IS NOT NULL").drop("from", "ends")


def ingest_due(
    spark: SparkSession,
    feed: DataFrame,
    master_table: str,
    quarantine_table: str,
    quarantine_location: str,
    ledger_dir: str,
    through: datetime.date | None = None,
) -> DataFrame:
    """Do all runs that are due, up to the date ``through``; returns the whole ledger.

    ``feed`` is a batch read of the topic. Accepted trades are appended to
    ``master_table``, each once; unusable records and trades go to ``quarantine_table``,
    which is created if absent.
    """
    storage.create_table_if_absent(spark, quarantine_table, QUARANTINE_DDL, quarantine_location)
    ledger = read_ledger(spark, ledger_dir)
    committed = ledger.groupBy(*TOPIC_PARTITION).agg(F.max("end_offset").alias("committed"))
    runs = due_runs(feed, committed, through).persist(StorageLevel.MEMORY_AND_DISK)
    if runs.isEmpty():
        return ledger
    # Counted in the rows themselves, so that it agrees with the offsets read from them.
    number = ledger_commits(spark, ledger_dir)
    taken = with_run_date(feed.select(*TOPIC_PARTITION, "offset"), runs)
    records = taken.groupBy("run_date", *TOPIC_PARTITION).agg(F.count(F.lit(1)).alias("records"))
    new = with_run_date(feed, runs).drop("run_date")
    checked = envelopes.checked_feed(envelopes.parse_records(new)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted, rejected = envelopes.accepted_from_checked(checked), envelopes.quarantine_from_checked(checked)
        tag = f"scheduled-{number:06d}"
        checked.count()
        run_together(
            lambda: storage.write_table_batch(spark, master_rows(accepted), master_table, tag),
            lambda: storage.write_table_batch(spark, rejected, quarantine_table, tag),
        )
        is_trade = F.col("kind") == "trade"
        outcome = with_run_date(checked, runs).groupBy("run_date", *TOPIC_PARTITION).agg(
            F.count(F.when(~is_trade, 1)).alias("rejected_records"),
            F.count(F.when(is_trade & F.col("reason").isNull(), 1)).alias("trades"),
            F.count(F.when(is_trade & F.col("reason").isNotNull(), 1)).alias("rejected_trades"),
        )
        key = ["run_date", *TOPIC_PARTITION]
        rows = runs.join(records, key).join(outcome, key, "left").fillna(0)
        rows.select(*ledger.columns).coalesce(1).write.mode("overwrite").parquet(f"{ledger_dir}/commit={number}")
    finally:
        checked.unpersist()
        runs.unpersist()
    return read_ledger(spark, ledger_dir)
