"""Declared schemas of the feed, the master table, the views and the live quotes."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns a topic source delivers, one row per record.
FEED_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One accepted trade, with the record it came from and its array position.
TRADE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("p", T.DoubleType()),
        T.StructField("s", T.StringType()),
        T.StructField("t", T.LongType()),
        T.StructField("v", T.DoubleType()),
    ]
)
TRADE_COLUMNS = [f.name for f in TRADE.fields]

# The append-only master trade table. A bare ticker has no pair (null).
MASTER = T.StructType(
    [
        T.StructField("p", T.DoubleType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("crypto_pair", T.StringType()),
        T.StructField("t", T.LongType()),
        T.StructField("v", T.DoubleType()),
    ]
)
MASTER_COLUMNS = [f.name for f in MASTER.fields]
MASTER_DDL = "p DOUBLE, exchange STRING, crypto_pair STRING, t BIGINT, v DOUBLE"

# View 0: hourly volume per exchange (the column s holds the exchange).
HOURLY_VOLUME = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("s", T.StringType()),
        T.StructField("sum_v", T.DoubleType()),
    ]
)

# View 1: unweighted means per pair label.
PAIR_MEANS = T.StructType(
    [
        T.StructField("p", T.DoubleType()),
        T.StructField("t", T.TimestampNTZType()),
        T.StructField("v", T.DoubleType()),
        T.StructField("crypto_pair", T.StringType()),
    ]
)

# Views 2 and 3: daily price range; s is the exchange (view 2) or pair label (view 3).
DAILY_RANGE = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("s", T.StringType()),
        T.StructField("max_price", T.DoubleType()),
        T.StructField("min_price", T.DoubleType()),
    ]
)

# The live quote table: one row per symbol with its latest tracked trade.
LIVE_QUOTE = T.StructType(
    [
        T.StructField("s", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("p", T.DoubleType()),
        T.StructField("t", T.LongType()),
        T.StructField("v", T.DoubleType()),
        T.StructField("percentage_change", T.DoubleType()),
        T.StructField("absolute_price_change", T.DoubleType()),
    ]
)
LIVE_QUOTE_COLUMNS = [f.name for f in LIVE_QUOTE.fields]

# The serving copy of the hourly volume view, with a generated row id.
SERVING_VOLUME = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("s", T.StringType()),
        T.StructField("sum_v", T.DoubleType()),
    ]
)
