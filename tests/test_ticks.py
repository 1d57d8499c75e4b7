"""Per-symbol ordered operators against the literal tracker and brute-force walks."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tests import brute_force as ref
from tradelane.operators import ordered
from tradelane.plans import reports


def _trade_rows(spark, prices, symbol="BINANCE:BTCUSDT", step_minutes=37):
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [
        (base + timedelta(minutes=step_minutes * i), "trades", 0, 10 + i, 0, "trade", float(p), symbol, 1000 + i, 1.0)
        for i, p in enumerate(prices)
    ]
    return spark.createDataFrame(
        rows,
        "timestamp timestamp, topic string, partition int, offset bigint, pos int, type string, "
        "p double, s string, t bigint, v double",
    )


def _emitted(df):
    rows = sorted(df.collect(), key=lambda r: r.offset)
    return [(r.p, r.absolute_price_change, r.percentage_change) for r in rows]


def _walked_trades(folder):
    feed = ref.load_feed(os.path.join(folder, "feed_messages.parquet"))
    return ref.accepted_trades(feed)


@pytest.mark.parametrize("tracked,suppress", [(ref.TRACKED, ref.SUPPRESS), (None, None)])
def test_price_changes_match_literal_tracker(spark, sf001, tracked, suppress):
    expected = ref.price_changes(_walked_trades(sf001), tracked, suppress)
    if tracked is None:
        got = reports.all_symbol_price_changes(spark, sf001).collect()
    else:
        got = reports.price_changes(spark, sf001).collect()
    assert len(got) == len(expected)
    by_key = {(e["partition"], e["offset"], e["pos"]): e for e in expected}
    for r in got:
        e = by_key[(r.partition, r.offset, r.pos)]
        assert ref.close(r.percentage_change, e["percentage_change"])
        assert ref.close(r.absolute_price_change, e["absolute_price_change"])


def test_changed_late_latest_match_walk(spark, odd_dir):
    trades = _walked_trades(odd_dir)
    prev, max_t, last = {}, {}, {}
    changed, late = set(), {}
    for tr in trades:
        key = (tr["partition"], tr["offset"], tr["pos"])
        s = tr["s"]
        if s not in prev or prev[s] != tr["p"]:
            changed.add(key)
        if s in max_t and tr["t"] < max_t[s]:
            late[key] = max_t[s] - tr["t"]
        prev[s] = tr["p"]
        max_t[s] = max(max_t.get(s, tr["t"]), tr["t"])
        last[s] = key
    got_changed = {(r.partition, r.offset, r.pos) for r in reports.changed_ticks(spark, odd_dir).collect()}
    assert got_changed == changed
    got_late = {(r.partition, r.offset, r.pos): r.lateness_ms for r in reports.late_trades(spark, odd_dir).collect()}
    assert got_late == late
    got_last = {r.s: (r.partition, r.offset, r.pos) for r in reports.latest_quotes(spark, odd_dir).collect()}
    assert got_last == last


def test_row_index_spans_chunks(spark):
    df = spark.range(0, 500).selectExpr("id", "id % 3 as k", "id div 7 as c")
    numbered = ordered.row_index(df, ["k"], "c", ["id"], "n").collect()
    per_key = defaultdict(list)
    for r in sorted(numbered, key=lambda r: r.id):
        per_key[r.k].append(r.n)
    for seq in per_key.values():
        assert seq == list(range(len(seq)))
