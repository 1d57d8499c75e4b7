"""A hot symbol is split across tasks and still processed in exact arrival order."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from tradelane.operators import ordered
from tradelane.operators.envelopes import ARRIVAL_ORDER


def _skewed_trades(spark, n=6000, hot_share=0.8, seed=7):
    """Made-up trades: one symbol takes most rows, spread over many hours, with repeated and zero prices."""
    rng = random.Random(seed)
    base = datetime(2024, 3, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(n):
        hot = rng.random() < hot_share
        symbol = "BINANCE:BTCUSDT" if hot else rng.choice(["AAPL", "AMZN", "X:Y", "ZENTRO FX:EURJPY"])
        price = rng.choice([0.0, 100.0, 100.0, 101.5, 99.25]) if hot else rng.choice([10.0, 10.0, 11.0])
        ts = base + timedelta(seconds=37 * i)
        rows.append((ts, "trades", i % 3, 1000 + i, rng.randint(0, 2), "trade", price, symbol, 1_700_000_000_000 + rng.randint(-5000, 5000) * 1000, 1.0))
    return spark.createDataFrame(
        rows,
        "timestamp timestamp, topic string, partition int, offset bigint, pos int, type string, "
        "p double, s string, t bigint, v double",
    )


def _plain_previous(trades):
    w = Window.partitionBy("s").orderBy(*ARRIVAL_ORDER)
    return trades.withColumn("prev_p", F.lag("p").over(w))


def test_hot_symbol_spreads_over_tasks(spark):
    trades = _skewed_trades(spark).withColumn("__chunk", ordered.time_chunk(F.col("timestamp"), 600))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lagged = ordered.previous_row(trades, ["s"], "__chunk", ARRIVAL_ORDER, ["p"])
        tasks = (
            lagged.where(F.col("s") == "BINANCE:BTCUSDT")
            .select(F.spark_partition_id().alias("task"))
            .distinct()
            .count()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert tasks > 1


def test_running_max_and_numbering_on_skewed_keys(spark):
    trades = _skewed_trades(spark).withColumn("__chunk", ordered.time_chunk(F.col("timestamp"), 600))
    chunked = ordered.prior_max(trades, ["s"], "__chunk", ARRIVAL_ORDER, "t", "m")
    w = Window.partitionBy("s").orderBy(*ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    plain = trades.withColumn("m", F.max("t").over(w))
    cols = ["partition", "offset", "pos", "s", "m"]
    assert chunked.select(cols).exceptAll(plain.select(cols)).count() == 0
    numbered = ordered.row_index(trades, ["s"], "__chunk", ARRIVAL_ORDER, "k")
    plain_k = trades.withColumn("k", F.row_number().over(Window.partitionBy("s").orderBy(*ARRIVAL_ORDER)) - 1)
    cols = ["partition", "offset", "pos", "s", "k"]
    assert numbered.select(cols).exceptAll(plain_k.select(cols)).count() == 0


def test_hot_resent_envelope_is_numbered_exactly(spark):
    from tradelane.operators import envelopes, feed_health
    from tradelane.schemas import FEED_RECORD

    base = datetime(2024, 3, 1, tzinfo=timezone.utc)
    # Made-up envelopes: one value re-sent 300 times over many hours, plus unique ones.
    hot = b'{"data":[{"p":1.5,"s":"BINANCE:BTCUSDT","t":1,"v":2}],"type":"trade"}'
    rows = []
    for i in range(600):
        value = hot if i % 2 == 0 else b'{"data":[{"p":%d,"s":"AAPL","t":%d,"v":1}],"type":"trade"}' % (i, i)
        rows.append((None, value, "trades", i % 4, 5000 + i, base + timedelta(minutes=7 * i), 1))
    feed = spark.createDataFrame(rows, FEED_RECORD)
    dups = feed_health.duplicate_envelopes(envelopes.parse_records(feed), chunk_seconds=1800).collect()
    assert len(dups) == 299
    assert {(r.first_partition, r.first_offset) for r in dups} == {(0, 5000)}
    by_offset = sorted(dups, key=lambda r: r.offset)
    assert [r.copy_no for r in by_offset] == list(range(1, 300))


def test_chunks_follow_the_busiest_minute(spark):
    busy = spark.range(36_000).select(F.timestamp_millis(F.col("id") * 100).alias("timestamp"))
    assert ordered.chunk_width(busy, rows=6_000) == 600
    assert ordered.chunk_width(busy.limit(0)) == 86_400
    assert busy.select(ordered.time_chunk(F.col("timestamp"), 600)).distinct().count() == 6
