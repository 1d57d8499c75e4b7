"""Feed parsing against the brute-force walk and hand-made edge cases."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests import brute_force as ref
from tradelane.operators import envelopes
from tradelane.plans import reports
from tradelane.schemas import FEED_RECORD


def _records(spark, values):
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [
        (None, v, "trades", 0, 100 + i, base.replace(second=i % 60, minute=i // 60), 1)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, FEED_RECORD)


# Made-up feed values covering the dirty shapes a trade topic delivers.
EDGE_VALUES = [
    b'{"type":"ping"}',
    b'{"data":null}',
    b'{"data":[]}',
    b"{oops",
    b"[1]",
    b"",
    None,
    b"null",
    b"\xff\xfe{}",
    b'{"data":[{"c":["1"],"p":1.5,"s":"A:B","t":10,"v":2}],"type":"trade"}',
    b'{"data":[{"p":"x","s":"A","t":1,"v":1},{"p":2,"s":"A","t":2,"v":1}],"type":"trade"}',
    b'{"data":[{"p":"1.5","s":"A","t":1,"v":1},{"p":1,"s":"A:B:C","t":1,"v":1},{"p":1,"t":1,"v":1}]}',
    b'{"data":[{"p":1,"s":"A","t":1.5,"v":1},{"p":1,"s":"A","t":"1","v":1},{"p":1,"s":"A","t":1,"v":null}]}',
    b'{"type":"trade","data":[5,"x",null,{"p":0,"s":"","t":3,"v":0}]}',
    b'{"data":{"p":1}}',
    b'{"data":[{"p":1,"s":"\xc3\x89T","t":1,"v":1}],"type":5}',
]


def test_edge_records_match_brute_force(spark):
    feed = _records(spark, EDGE_VALUES)
    parsed = envelopes.parse_records(feed)
    rejected = {(r.offset) for r in envelopes.rejected_records(parsed).collect()}
    expected_rejected = {100 + i for i, v in enumerate(EDGE_VALUES) if ref.decode(v)[0] is None}
    assert rejected == expected_rejected

    trades = {(r.offset, r.pos): r for r in envelopes.flatten_trades(feed).collect()}
    expected = {}
    bad = set()
    for i, v in enumerate(EDGE_VALUES):
        doc, _ = ref.decode(v)
        if doc is None or not isinstance(doc.get("data"), list):
            continue
        for pos, e in enumerate(doc["data"]):
            if ref.trade_problem(e) is None:
                expected[(100 + i, pos)] = e
            else:
                bad.add((100 + i, pos))
    assert set(trades) == set(expected)
    for key, e in expected.items():
        row = trades[key]
        assert row.p == float(e["p"]) and row.s == e["s"] and row.t == e["t"] and row.v == float(e["v"])
    quarantined = {(r.offset, r.pos) for r in envelopes.rejected_trades(parsed).collect()}
    assert quarantined == bad
    # the extra field c is dropped, siblings of a bad trade survive
    assert (110, 1) in trades and (110, 0) not in trades
    # type of a non-string JSON value is kept as its JSON text
    assert trades[(115, 0)].type == "5"


def test_envelope_counts_edge(spark):
    feed = _records(spark, EDGE_VALUES)
    counts = {r.offset: r for r in envelopes.envelope_counts(envelopes.parse_records(feed)).collect()}
    assert counts[100].n_elements == 0 and not counts[100].has_trades  # ping
    assert counts[101].n_elements == 0  # data null
    assert counts[102].n_elements == 0  # data empty
    assert counts[113].n_elements == 4 and counts[113].n_accepted == 1
    assert counts[114].n_elements == 0  # data is an object
    assert 103 not in counts and 107 not in counts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flatten_matches_brute_force(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    feed = ref.load_feed(os.path.join(root, "feed_messages.parquet"))
    expected = ref.accepted_trades(feed)
    got = reports.flatten_trades(spark, root).collect()
    assert len(got) == len(expected)
    by_key = {(e["partition"], e["offset"], e["pos"]): e for e in expected}
    for r in got:
        e = by_key[(r.partition, r.offset, r.pos)]
        assert (r.type, r.p, r.s, r.t, r.v) == (e["type"], e["p"], e["s"], e["t"], e["v"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_and_quarantine_partition_every_element(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    feed = ref.load_feed(os.path.join(root, "feed_messages.parquet"))
    recs = list(ref.walk(feed))
    rejected = {(r.partition, r.offset) for r in reports.rejected_messages(spark, root).collect()}
    assert rejected == {(r["partition"], r["offset"]) for r in recs if r["doc"] is None}
    quarantined = {(r.partition, r.offset, r.pos) for r in reports.trade_quarantine(spark, root).collect()}
    expected_bad = {
        (r["partition"], r["offset"], pos)
        for r in recs
        for pos, e in enumerate(r["elements"])
        if ref.trade_problem(e) is not None
    }
    assert quarantined == expected_bad
    counts = {(r.partition, r.offset): r for r in reports.envelope_trade_counts(spark, root).collect()}
    assert set(counts) == {(r["partition"], r["offset"]) for r in recs if r["doc"] is not None}
    for r in recs:
        if r["doc"] is None:
            continue
        c = counts[(r["partition"], r["offset"])]
        assert c.n_elements == len(r["elements"])
        assert c.n_accepted == sum(ref.trade_problem(e) is None for e in r["elements"])


def test_encode_envelopes_round_trip(spark, sf001):
    encoded = reports.encoded_envelopes(spark, sf001)
    trades = reports.flatten_trades(spark, sf001)
    back = encoded.select(
        "partition",
        "offset",
        F.posexplode(F.from_json("value", "struct<data: array<struct<p: double, s: string, t: bigint, v: double>>, type: string>").data).alias("i", "tr"),
    )
    decoded = back.select("partition", "offset", "tr.*")
    assert decoded.exceptAll(trades.select("partition", "offset", "p", "s", "t", "v")).count() == 0
    assert trades.select("partition", "offset", "p", "s", "t", "v").exceptAll(decoded).count() == 0
    sample = encoded.first()
    doc = json.loads(sample.value)
    assert set(doc) == {"data", "type"} and all(set(d) == {"p", "s", "t", "v"} for d in doc["data"])


def test_checked_rows_route_like_the_direct_operators(spark, odd_dir):
    from tradelane.sources.feed import read_table

    parsed = envelopes.parse_records(read_table(spark, odd_dir, "feed_messages"))
    checked = envelopes.checked_feed(parsed)
    cols = ["timestamp", "partition", "offset", "pos", "type", "p", "s", "t", "v"]
    a, b = envelopes.accepted_from_checked(checked).select(cols), envelopes.accepted_trades(parsed).select(cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    q1, q2 = envelopes.quarantine_from_checked(checked), envelopes.quarantine(parsed)
    assert q1.exceptAll(q2).count() == 0 and q2.exceptAll(q1).count() == 0


def test_text_around_an_object(spark):
    # Values made up for this test.
    trade = '{"data":[{"p":1,"s":"A","t":2,"v":3}],"type":"trade"}'
    values = {trade: 1, trade + " trailing": 0, trade + trade: 0, trade + "," + trade: 0, trade + "],[1": 0, f" {trade} ": 1}
    values[trade.replace('"type"', '"data":[],"type"')] = 0  # valid, but the last of equal keys holds no trades
    rows = [("t", 0, i, None, value.encode()) for i, value in enumerate(values)]
    feed = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    parsed = envelopes.parse_records(feed)
    got = {r.offset for r in envelopes.accepted_trades(parsed).collect()}
    assert got == {i for i, n in enumerate(values.values()) if n}
    assert {r.offset for r in envelopes.rejected_records(parsed).collect()} == {1, 2, 3, 4}


def test_records_and_trades_are_taken_apart_once(spark):
    trades = envelopes.accepted_trades(envelopes.parse_records(_records(spark, [b'{"data":[]}'])))
    plan = trades._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
    assert plan.count("StructField(p,VariantType") == 1
