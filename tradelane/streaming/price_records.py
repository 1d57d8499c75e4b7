"""Stream of trades that break their symbol's highest or lowest price so far.

The price range of every symbol starts from the master history and is saved with each
micro-batch. Only trades outside the saved range can be records or widen it, so no others
are kept or ordered, however busy the symbol. Records are settled, and worked out again
until then, as ``price_tracker`` describes, so partitions may arrive at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelane.functions.symbols import symbol_of
from tradelane.operators import envelopes, ordered, ticks
from tradelane.sources import storage
from tradelane.streaming.feed_stream import _epoch_dir, run_stream
from tradelane.streaming.price_tracker import Deliver, PriceTracker, read_changes

RECORD_COLUMNS = ["partition", "offset", "pos", "s", "t", "record", "p", "previous_p"]


def price_ranges(rows: DataFrame) -> DataFrame:
    """``s, high, low``: each symbol's greatest and least ``p`` above 0."""
    return rows.where("p > 0").groupBy("s").agg(F.max("p").alias("high"), F.min("p").alias("low"))


class RecordTracker(PriceTracker):
    """Tracks price ranges instead of last prices; ``deliver`` gets the trades that break them.

    The range before the first micro-batch is taken from ``master`` once and stored, so a
    restart starts from the same history although the master has grown.
    """

    prices = "s string, high double, low double"

    def __init__(self, spark: SparkSession, state_dir: str, deliver: Deliver, partitions: int, master: DataFrame):
        super().__init__(spark, state_dir, deliver, None, None, partitions)
        self.history = f"{state_dir}/history"
        if not storage.path_exists(spark, f"{self.history}/_SUCCESS"):
            symbols = master.select(symbol_of(F.col("exchange"), F.col("crypto_pair")).alias("s"), "p")
            price_ranges(symbols).write.mode("overwrite").parquet(self.history)

    def _load(self, name: str, epoch_id: int) -> DataFrame:
        if name == "prices" and epoch_id < 0:
            return self.spark.read.schema(self.prices).parquet(self.history)
        return super()._load(name, epoch_id)

    def relevant(self, trades: DataFrame, epoch_id: int) -> DataFrame:
        ranged = trades.where("p > 0").join(self._load("prices", epoch_id - 1), "s", "left")
        return ranged.where("high IS NULL OR p > high OR p < low").select(*trades.columns)

    def work_out(self, trades: DataFrame, saved: DataFrame) -> DataFrame:
        chunked = ticks.with_arrival_chunk(trades, ordered.chunk_width(trades)).withColumn("fall", -F.col("p"))
        order = ["s"], "__chunk", envelopes.ARRIVAL_ORDER
        before = ordered.prior_max(ordered.prior_max(chunked, *order, "p", "top"), *order, "fall", "bottom")
        before = before.join(saved, "s", "left")
        p, high, low = F.col("p"), F.greatest("top", "high"), F.least(-F.col("bottom"), "low")
        broken = before.withColumn("record", F.when(p > high, "high").when(p < low, "low")).where("record IS NOT NULL")
        previous = F.when(F.col("record") == "high", high).otherwise(low)
        return broken.withColumn("previous_p", previous).select(*RECORD_COLUMNS, "settled")

    def advance(self, saved: DataFrame, settled: DataFrame) -> DataFrame:
        ranges = saved.unionByName(price_ranges(settled))
        return ranges.groupBy("s").agg(F.max("high").alias("high"), F.min("low").alias("low"))


def stream_new_highs_lows(
    spark: SparkSession,
    feed_stream: DataFrame,
    master: DataFrame,
    out_dir: str,
    checkpoint: str,
    partitions: int = 1,
    available_now: bool = True,
) -> DataFrame | StreamingQuery:
    """Emit every accepted trade above or below all earlier prices of its symbol; returns them all.

    Earlier prices are those of ``master`` and of the feed in arrival order. A price of 0 or
    less plays no part, and a symbol's first price is no record. ``partitions`` is the number
    of the topic's partitions. Unless ``available_now``, returns the running query.
    """

    def deliver(records: DataFrame, epoch_id: int) -> None:
        records.write.mode("overwrite").parquet(_epoch_dir(out_dir, epoch_id))

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        tracker.take(batch, envelopes.accepted_trades(envelopes.parse_records(batch)), epoch_id)

    tracker = RecordTracker(spark, f"{checkpoint}/tracker", deliver, partitions, master)
    query = run_stream(feed_stream, each_batch, f"{checkpoint}/stream", available_now)
    return read_changes(spark, out_dir, RECORD_COLUMNS) if available_now else query
