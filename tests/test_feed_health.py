"""Feed reports against brute-force walks of the records."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from tests import brute_force as ref
from tradelane.operators import envelopes, feed_health
from tradelane.plans import reports
from tradelane.schemas import FEED_RECORD


@pytest.fixture(scope="module")
def odd_records(odd_dir):
    feed = ref.load_feed(os.path.join(odd_dir, "feed_messages.parquet"))
    return feed, list(ref.walk(feed)), ref.accepted_trades(feed)


def test_duplicate_envelopes(spark, odd_dir, odd_records):
    _, recs, _ = odd_records
    seen: dict[bytes, list] = {}
    expected = {}
    for r in recs:
        if r["doc"] is None or not any(ref.trade_problem(e) is None for e in r["elements"]):
            continue
        key = bytes(r["value"])
        if key in seen:
            first = seen[key][0]
            expected[(r["partition"], r["offset"])] = (first[0], first[1], len(seen[key]))
            seen[key].append((r["partition"], r["offset"]))
        else:
            seen[key] = [(r["partition"], r["offset"])]
    got = {(x.partition, x.offset): (x.first_partition, x.first_offset, x.copy_no) for x in reports.duplicate_envelopes(spark, odd_dir).collect()}
    assert got == expected
    assert expected, "the odd tables carry re-sent envelopes"


def test_latency_quantiles_within_rank_tolerance(spark, sf001):
    feed = ref.load_feed(os.path.join(sf001, "feed_messages.parquet"))
    groups = defaultdict(list)
    for tr in ref.accepted_trades(feed):
        ms = int(tr["timestamp"].value // 1_000_000)
        groups[(tr["s"], datetime.fromtimestamp(ms // 86_400_000 * 86_400, tz=timezone.utc).date())].append(ms - tr["t"])
    got = {(r.s, r.date): r for r in reports.feed_latency_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, delays in groups.items():
        delays.sort()
        n = len(delays)
        row = got[key]
        assert row.n == n
        for q, value in ((0.5, row.p50_ms), (0.99, row.p99_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(delays) if d == value]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 0), (key, q, value)


def test_partition_gaps(spark):
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    offsets = {0: [5, 6, 7, 10, 11, 20], 1: [3], 2: [1_999_998, 2_000_003, 2_000_004]}
    rows = [(None, b"{}", "trades", p, o, base, 1) for p, offs in offsets.items() for o in offs]
    gaps = sorted(tuple(r) for r in feed_health.partition_gaps(spark.createDataFrame(rows, FEED_RECORD)).collect())
    assert gaps == [
        ("trades", 0, 8, 9, 2),
        ("trades", 0, 12, 19, 8),
        ("trades", 2, 1_999_999, 2_000_002, 4),
    ]


def test_symbol_coverage(spark, odd_dir, odd_records):
    _, _, trades = odd_records
    got = {r.s: r for r in reports.symbol_coverage(spark, odd_dir).collect()}
    counts = defaultdict(int)
    for tr in trades:
        counts[tr["s"]] += 1
    lists = set(ref.SUBSCRIBED) | set(ref.TRACKED)
    assert set(got) == set(counts) | lists
    for s, row in got.items():
        assert row.trades == counts.get(s, 0)
        assert row.subscribed == (s in ref.SUBSCRIBED) and row.tracked == (s in ref.TRACKED)
        if not counts.get(s):
            assert row.first_t is None and row.last_t is None


def test_split_symbols_rebuilds_symbol(spark, odd_dir):
    split = reports.split_symbols(spark, odd_dir)
    trades = reports.flatten_trades(spark, odd_dir)
    joined = split.join(trades, ["partition", "offset", "pos"]).collect()
    assert len(joined) == trades.count()
    for r in joined:
        if r.crypto_pair is None:
            assert r.exchange == r.s and r.pair_label == "None"
        else:
            assert f"{r.exchange}:{r.crypto_pair}" == r.s and r.pair_label == r.crypto_pair


def test_time_buckets_edges(spark):
    rows = [(None, b'{"data":[{"p":1,"s":"A","t":%d,"v":1}]}' % t, "trades", 0, i, datetime(2024, 1, 1, tzinfo=timezone.utc), 1)
            for i, t in enumerate([1703116798500, 1703116799499, 1703116799500])]
    feed = spark.createDataFrame(rows, FEED_RECORD)
    out = {r.offset: r for r in feed_health.time_buckets(envelopes.accepted_trades(envelopes.parse_records(feed))).collect()}
    assert str(out[0].ts) == "2023-12-20 23:59:58" and str(out[1].ts) == "2023-12-20 23:59:59"
    assert str(out[2].ts) == "2023-12-21 00:00:00" and str(out[2].date) == "2023-12-21" and out[2].hour == 0
    assert str(out[2].exact_ts) == "2023-12-20 23:59:59.500000"


def test_subscribed_and_tracked_are_exact(spark, odd_dir, odd_records):
    _, _, trades = odd_records
    sub = reports.subscribed_trades(spark, odd_dir).count()
    tracked = reports.tracked_trades(spark, odd_dir).count()
    assert sub == sum(tr["s"] in ref.SUBSCRIBED for tr in trades)
    assert tracked == sum(tr["s"] in ref.TRACKED for tr in trades)


def test_copies_are_found_with_one_parse(spark, odd_dir):
    plan = reports.duplicate_envelopes(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
