"""Feed-side jobs: fan-out relay, resumable bounded drains and exact offset replays."""

from __future__ import annotations

import logging
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelane.operators import envelopes, feed_health, ordered
from tradelane.schemas import TRADE_COLUMNS
from tradelane.sources import storage

log = logging.getLogger(__name__)


def relay_feed(
    spark: SparkSession,
    feed: DataFrame,
    out_dir: str,
    speed_topic: str = "speed_topic",
    batch_topic: str = "batch_topic",
    kafka_bootstrap: str | None = None,
) -> DataFrame:
    """Publish every JSON-object record, bytes unchanged, to both topics; drop and log the rest.

    Without Kafka the topics are folders ``<out_dir>/topic=<name>``; the write
    commits as a whole, so a message is visible only once fully written.
    Rejected records go to ``<out_dir>-rejected`` with their reason. Returns
    the published rows: partition, offset, topic, value.
    """
    # Only the record key, its raw bytes and the verdict are kept, not the parsed document.
    parsed = (
        envelopes.parse_records(feed)
        .select("partition", "offset", "value", "reject_reason")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        valid = parsed.where(F.col("reject_reason").isNull())
        fanned = valid.select(
            "partition",
            "offset",
            F.explode(F.array(F.lit(speed_topic), F.lit(batch_topic))).alias("topic"),
            "value",
        )
        rejected = envelopes.rejected_records(parsed)
        rejected.write.mode("overwrite").parquet(f"{out_dir}-rejected")
        if kafka_bootstrap:
            fanned.select("topic", "value").write.format("kafka").option(
                "kafka.bootstrap.servers", kafka_bootstrap
            ).save()
        else:
            whole = fanned.write.mode("overwrite").option("partitionOverwriteMode", "static")
            whole.partitionBy("topic").parquet(out_dir)
        dropped = spark.read.parquet(f"{out_dir}-rejected").count()
        if dropped:
            log.warning("relay dropped %d malformed feed records", dropped)
    finally:
        parsed.unpersist()
    if kafka_bootstrap:
        return fanned
    return spark.read.schema(fanned.schema).parquet(out_dir).select(*fanned.columns)


def replay_offset_range(feed: DataFrame, ranges: dict[int, tuple[int, int]]) -> DataFrame:
    """Accepted trades of the records with ``start <= offset < end`` per named partition.

    The range predicate is a plain filter on partition and offset, so it is
    pushed down to the scan (row-group statistics skip the rest).
    """
    if not ranges:
        return envelopes.flatten_trades(feed.limit(0))
    cond = None
    for partition, (start, end) in sorted(ranges.items()):
        term = (F.col("partition") == partition) & (F.col("offset") >= start) & (F.col("offset") < end)
        cond = term if cond is None else cond | term
    return envelopes.flatten_trades(feed.where(cond))


DRAINED_SCHEMA = "partition int, offset bigint, pos int, p double, s string, t bigint, v double, run_no bigint"


def drain_runs(
    spark: SparkSession,
    feed: DataFrame,
    out_dir: str,
    state_dir: str,
    cap: int = 5000,
    max_runs: int | None = None,
) -> DataFrame:
    """Drain the feed in runs of at most ``cap`` counted envelopes, committing after each run.

    A call takes what lies past the committed offset of every topic partition, numbers it
    in arrival order and stages the accepted trades and last offsets of all runs. Each run
    then moves its trades to ``<out_dir>/run_no=<n>`` (n from 1) and commits by moving the
    last offsets it took to ``<state_dir>/committed/run_no=<n>``, so a run costs no Spark job,
    however many there are. A run that failed before its commit is done again in full. ``max_runs`` stops early; the next call resumes, and also finds records
    that have arrived since. Returns all drained trades with their run number.
    """
    committed = f"{state_dir}/committed"
    done, width = 0, ordered.chunk_width(feed)
    if storage.path_exists(spark, committed):
        taken = spark.read.parquet(committed)
        done = taken.agg(F.max("run_no")).first()[0] or 0
        last = taken.groupBy("partition").agg(F.max("offset").alias("taken"))
        feed = feed.join(last, "partition", "left").where("taken IS NULL OR offset > taken").drop("taken")
    parsed = envelopes.parse_records(feed)
    numbered = feed_health.ingest_batches(parsed, cap, width).select(
        "partition", "offset", (F.col("batch_no") + 1 + done).alias("run_no")
    )
    staged = f"{state_dir}/staged-{uuid.uuid4().hex[:12]}"
    numbered.write.parquet(f"{staged}/records")
    numbered = spark.read.parquet(f"{staged}/records")
    trades = envelopes.accepted_trades(parsed).join(numbered, ["partition", "offset"])
    trades = trades.select("partition", "offset", "pos", "p", "s", "t", "v", "run_no")
    trades.repartition("run_no").write.partitionBy("run_no").parquet(f"{staged}/trades")
    trades = spark.read.schema(trades.schema).parquet(f"{staged}/trades")
    ends = numbered.groupBy("run_no", "partition").agg(F.max("offset").alias("offset"))
    ends.repartition("run_no").write.partitionBy("run_no").parquet(f"{staged}/ends")
    last_run = numbered.agg(F.max("run_no")).first()[0] or done
    if max_runs is not None:
        last_run = min(last_run, done + max_runs)
    with_trades = set(storage.child_names(spark, f"{staged}/trades"))
    unfinished = set(storage.child_names(spark, out_dir))
    for run in (f"run_no={run_no}" for run_no in range(done + 1, last_run + 1)):
        if run in unfinished:  # written by a run that stopped before its commit
            rows = trades.where(F.col("run_no") == int(run.split("=")[1])).drop("run_no")
            rows.write.mode("overwrite").parquet(f"{out_dir}/{run}")
        elif run in with_trades:
            storage.move_folder(spark, f"{staged}/trades/{run}", f"{out_dir}/{run}")
        storage.move_folder(spark, f"{staged}/ends/{run}", f"{committed}/{run}")
        log.info("drain %s committed", run)
    if not storage.path_exists(spark, out_dir):
        return spark.createDataFrame([], DRAINED_SCHEMA)
    return spark.read.schema(DRAINED_SCHEMA).parquet(out_dir)


def trades_of(feed: DataFrame) -> DataFrame:
    """Accepted trades with the public trade columns."""
    return envelopes.flatten_trades(feed).select(*TRADE_COLUMNS)
