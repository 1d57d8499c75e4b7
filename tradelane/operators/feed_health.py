"""Reports on the feed itself: delays, offset gaps, re-sent envelopes, symbol coverage.

Ordered numbering (ingest flushes, copies of a re-sent envelope, offset gaps)
uses the chunked windows of ``ordered`` so that no partition, envelope or
flush sequence is ever funnelled through one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelane.functions.symbols import (
    SUBSCRIBED_SYMBOLS,
    TRACKED_SYMBOLS,
    exchange_of,
    pair_label,
    pair_of,
)
from tradelane.functions.timecols import (
    epoch_millis,
    ntz_from_millis,
    ntz_from_seconds,
    local_wall_clock,
    rounded_epoch_seconds,
    utc_date_of_millis,
)
from tradelane.operators import ordered
from tradelane.operators.envelopes import RECORD_ORDER, counted_envelopes, has_accepted_trade, parse_records

# Offsets per chunk when walking a topic partition in offset order.
OFFSET_CHUNK = 1_000_000


def split_symbols(trades: DataFrame) -> DataFrame:
    """Exchange, pair (null without a colon) and pair label of each trade's symbol."""
    s = F.col("s")
    return trades.select(
        "partition",
        "offset",
        "pos",
        exchange_of(s).alias("exchange"),
        pair_of(s).alias("crypto_pair"),
        pair_label(pair_of(s)).alias("pair_label"),
    )


def time_buckets(trades: DataFrame, zone: str = "UTC") -> DataFrame:
    """Rounded trade time (nearest second, ties to even), its date and hour, and the exact time."""
    ts = local_wall_clock(ntz_from_seconds(rounded_epoch_seconds(F.col("t"))), zone)
    exact = local_wall_clock(ntz_from_millis(F.col("t")), zone)
    return trades.select(
        "partition",
        "offset",
        "pos",
        ts.alias("ts"),
        F.to_date(ts).alias("date"),
        F.hour(ts).cast("int").alias("hour"),
        exact.alias("exact_ts"),
    )


def latency_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of feed delay per (symbol, UTC record date).

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot symbol is
    aggregated partially on every input partition; the counts are exact.
    """
    record_ms = epoch_millis(F.col("timestamp"))
    delays = trades.select(
        "s",
        utc_date_of_millis(record_ms).alias("date"),
        (record_ms - F.col("t")).alias("delay_ms"),
    )
    grouped = delays.groupBy("s", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay_ms", [0.5, 0.99], accuracy).alias("__q"),
    )
    return grouped.select(
        "s",
        "date",
        "n",
        F.col("__q")[0].cast("long").alias("p50_ms"),
        F.col("__q")[1].cast("long").alias("p99_ms"),
    )


def partition_gaps(feed: DataFrame, offset_chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Missing offset ranges between consecutive present offsets of each topic partition."""
    offsets = feed.select("topic", "partition", "offset").withColumn(
        "__chunk", ordered.number_chunk(F.col("offset"), offset_chunk)
    )
    with_prev = ordered.previous_row(
        offsets, ["topic", "partition"], "__chunk", ["offset"], ["offset"], prefix="prev_"
    )
    gaps = with_prev.where(F.col("offset") > F.col("prev_offset") + 1)
    return gaps.select(
        "topic",
        "partition",
        (F.col("prev_offset") + 1).alias("gap_from"),
        (F.col("offset") - 1).alias("gap_to"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def duplicate_envelopes(feed: DataFrame, chunk_seconds: int = ordered.DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Records carrying trades whose value bytes repeat an earlier record's.

    A value is identified by its SHA-256 digest and length, so the shuffles
    move 40-byte keys instead of whole envelopes. Every per-value step runs on
    partial aggregates per (value, arrival chunk): copies per chunk, the
    earliest copy, and the copies in earlier chunks. The records themselves are
    only joined and windowed on (value, chunk), so one envelope re-sent a huge
    number of times is still spread over many tasks. Copies carry the same trades, so
    they are counted unparsed, and each record is parsed once, where it is returned.
    """
    identity = ["digest", "size"]
    record = [
        "timestamp",
        "partition",
        "offset",
        F.sha2(F.col("value"), 256).alias("digest"),
        F.length("value").alias("size"),
        ordered.time_chunk(F.col("timestamp"), chunk_seconds).alias("__chunk"),
    ]
    carries_trades = has_accepted_trade(F.col("elements"))
    records = parse_records(feed).select(*record, carries_trades.alias("__trades")).where("__trades")
    part = identity + ["__chunk"]
    per_chunk = feed.select(*record).groupBy(*part).agg(
        F.count(F.lit(1)).alias("__n"), F.min(F.struct(*RECORD_ORDER)).alias("__first_in_chunk")
    )
    per_value = per_chunk.groupBy(*identity).agg(
        F.sum("__n").alias("__copies"), F.min("__first_in_chunk").alias("__first")
    )
    repeated = per_chunk.join(per_value.where(F.col("__copies") > 1), identity, "inner")
    before = Window.partitionBy(*identity).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = repeated.select(
        *part,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__earlier"),
        F.col("__first.partition").alias("first_partition"),
        F.col("__first.offset").alias("first_offset"),
    )
    copies = records.join(carry, part, "inner")
    w = Window.partitionBy(*part).orderBy(*RECORD_ORDER)
    numbered = copies.withColumn("copy_no", (F.row_number().over(w) - 1 + F.col("__earlier")).cast("long"))
    return numbered.where(F.col("copy_no") > 0).select(
        "partition", "offset", "first_partition", "first_offset", "copy_no"
    )


def symbol_coverage(
    spark: SparkSession,
    trades: DataFrame,
    subscribed: Iterable[str] = SUBSCRIBED_SYMBOLS,
    tracked: Iterable[str] = TRACKED_SYMBOLS,
) -> DataFrame:
    """Seen symbols against the subscription and tracking lists, with counts and time range."""
    seen = trades.groupBy("s").agg(
        F.count(F.lit(1)).alias("trades"), F.min("t").alias("first_t"), F.max("t").alias("last_t")
    )
    subscribed, tracked = list(subscribed), list(tracked)
    listed = spark.createDataFrame(
        [(s, s in subscribed, s in tracked) for s in dict.fromkeys(subscribed + tracked)],
        "s string, subscribed boolean, tracked boolean",
    )
    joined = seen.join(listed, "s", "full_outer")
    return joined.select(
        "s",
        F.coalesce("subscribed", F.lit(False)).alias("subscribed"),
        F.coalesce("tracked", F.lit(False)).alias("tracked"),
        F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
        "first_t",
        "last_t",
    )


def ingest_batches(
    parsed: DataFrame, batch_size: int = 10, chunk_seconds: int = ordered.DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """Number counted envelopes in arrival order and group them into flushes of ``batch_size``.

    Columns: partition, offset, seq (0-based arrival number), batch_no.
    """
    counted = counted_envelopes(parsed).select(*RECORD_ORDER).withColumn(
        "__chunk", ordered.time_chunk(F.col("timestamp"), chunk_seconds)
    )
    numbered = ordered.row_index(counted, [], "__chunk", RECORD_ORDER, "seq")
    return numbered.select(
        "partition",
        "offset",
        "seq",
        F.floor(F.col("seq") / F.lit(batch_size)).cast("long").alias("batch_no"),
    )
