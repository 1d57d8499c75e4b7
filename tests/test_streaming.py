"""Streams equal their batch definitions for any split into micro-batches and across restarts."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.landing import land_feed
from tests.sql_check import assert_same_rows, duck
from tradelane.operators import feed_sql
from tradelane.sources.feed import read_feed_stream, read_table
from tradelane.streaming import price_bars, price_records


def _bag_equal(a, b, cols):
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land_partition(feed, landing, number, parts=1):
    rows = feed.where(f"partition = {number}")
    rows = rows.repartitionByRange(parts, "offset") if parts > 1 else rows.coalesce(1)
    rows.write.parquet(f"{landing}/{number}")


def test_price_bars_are_revised_by_late_trades(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(price_bars, "MERGE_EVERY", 3)  # so that finished blocks and single batches are both read
    work = tempfile.mkdtemp(prefix="bars-")
    source, landing = os.path.join(odd_dir, "feed_messages.parquet"), os.path.join(work, "landing")

    def drain():
        stream = read_feed_stream(spark, landing, "*.parquet", 1)
        return price_bars.stream_price_bars(spark, stream, os.path.join(work, "bars"), os.path.join(work, "ck"))

    land_feed(source, landing, parts=8, first=4)
    drain()
    land_feed(source, landing, parts=8, last=4)  # the older half arrives after the newer one
    assert_same_rows(drain(), duck(odd_dir, feed_sql.PRICE_BARS_SQL, ["feed_messages"]))


@pytest.mark.parametrize("late", ["first", "last"])
def test_new_highs_and_lows_for_any_split_and_restart(spark, odd_dir, late):
    work = tempfile.mkdtemp(prefix="records-")
    feed, master = read_table(spark, odd_dir, "feed_messages"), read_table(spark, odd_dir, "trade_master")
    numbers = sorted((r[0] for r in feed.select("partition").distinct().collect()), reverse=late == "first")
    landing, out, checkpoint = (os.path.join(work, name) for name in ("landing", "out", "checkpoint"))
    for number in numbers:
        _land_partition(feed, landing, number, parts=2)
        if number in (numbers[0], numbers[-2], numbers[-1]):
            # What the master gains after the first start is no history.
            seen = master if number == numbers[0] else master.withColumn("p", F.col("p") * 1000)
            stream = read_feed_stream(spark, f"{landing}/*", "*.parquet", max_files_per_trigger=3)
            got = price_records.stream_new_highs_lows(spark, stream, seen, out, checkpoint, partitions=len(numbers))
    expected = duck(odd_dir, feed_sql.NEW_HIGHS_LOWS_SQL, ["feed_messages", "trade_master"])
    assert set(expected.record) == {"high", "low"}
    assert_same_rows(got, expected)
