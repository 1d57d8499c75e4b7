"""One-minute price bars kept current from the live feed.

Each micro-batch writes the partial bars of its own trades: open and close with the key
that decides them, and sums. Partial bars merge in any order, so a late trade revises its
minute without any state being reopened, however late it is. A replayed micro-batch
overwrites its own folder. Every ``MERGE_EVERY`` micro-batches, their partial bars are
merged into one folder, so that readers never face one folder per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelane.functions.timecols import rounded_trade_time
from tradelane.operators import envelopes
from tradelane.operators.envelopes import ARRIVAL_ORDER
from tradelane.sources import storage
from tradelane.streaming.feed_stream import run_stream

MERGE_EVERY = 100
KEYS = ["s", "minute"]


def partial_bars(trades: DataFrame) -> DataFrame:
    """Bars of some trades per symbol and UTC minute of the rounded time, in a form that merges."""
    edge = F.struct("t", *ARRIVAL_ORDER, "p")
    minute = F.date_trunc("minute", rounded_trade_time(F.col("t"))).cast("timestamp_ntz")
    return trades.groupBy("s", minute.alias("minute")).agg(
        F.min(edge).alias("first"),
        F.max(edge).alias("last"),
        F.max("p").alias("high"),
        F.min("p").alias("low"),
        F.sum("v").alias("volume"),
        F.sum(F.col("p") * F.col("v")).alias("amount"),
        F.count(F.lit(1)).alias("trades"),
    )


def merge_bars(parts: DataFrame) -> DataFrame:
    """One partial bar per symbol and minute out of several."""
    best = {"first": F.min, "last": F.max, "high": F.max, "low": F.min, "volume": F.sum, "amount": F.sum, "trades": F.sum}
    return parts.groupBy(*KEYS).agg(*[merge(name).alias(name) for name, merge in best.items()])


def finished_bars(parts: DataFrame) -> DataFrame:
    """Bars for readers: s, minute, open, high, low, close, volume, vwap (null without volume), trades."""
    return merge_bars(parts).select(
        *KEYS,
        F.col("first.p").alias("open"),
        "high",
        "low",
        F.col("last.p").alias("close"),
        "volume",
        F.try_divide("amount", "volume").alias("vwap"),
        "trades",
    )


def read_bars(spark: SparkSession, bars_dir: str) -> DataFrame:
    """The bars over all trades so far."""
    return finished_bars(_stored_parts(spark, bars_dir))


def _stored_parts(spark: SparkSession, bars_dir: str) -> DataFrame:
    merged = storage.child_names(spark, f"{bars_dir}/merged")
    done = {name.split("=")[1] for name in merged if storage.path_exists(spark, f"{bars_dir}/merged/{name}/_SUCCESS")}
    parts = [
        f"{bars_dir}/parts/{block}/{batch}"
        for block in storage.child_names(spark, f"{bars_dir}/parts") if block.split("=")[1] not in done
        for batch in storage.child_names(spark, f"{bars_dir}/parts/{block}")
    ]
    return spark.read.schema(_parts_schema(spark)).parquet(*[f"{bars_dir}/merged/block={k}" for k in sorted(done)], *parts)


def _parts_schema(spark: SparkSession):
    trade = "timestamp timestamp, partition int, offset bigint, pos int, p double, s string, t bigint, v double"
    return partial_bars(spark.createDataFrame([], trade)).schema


def stream_price_bars(
    spark: SparkSession, feed_stream: DataFrame, bars_dir: str, checkpoint: str, available_now: bool = True
) -> DataFrame | StreamingQuery:
    """Keep one-minute bars under ``bars_dir``; returns all bars, or the running query unless ``available_now``."""

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        block, place = divmod(epoch_id, MERGE_EVERY)
        parts = partial_bars(envelopes.accepted_trades(envelopes.parse_records(batch)))
        parts.write.mode("overwrite").parquet(f"{bars_dir}/parts/block={block}/batch={place}")
        if place == MERGE_EVERY - 1:
            whole = spark.read.schema(parts.schema).parquet(f"{bars_dir}/parts/block={block}")
            merge_bars(whole.select(*parts.columns)).write.mode("overwrite").parquet(f"{bars_dir}/merged/block={block}")

    query = run_stream(feed_stream, each_batch, checkpoint, available_now)
    return read_bars(spark, bars_dir) if available_now else query
