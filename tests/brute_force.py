"""Brute-force, single-process restatement of the feed rules, used only by tests.

It walks the records with Python's ``json`` module in arrival order and
applies each rule literally, so the Spark plans can be checked against an
independent implementation on small tables.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pandas as pd
import pyarrow.parquet as pq

SUBSCRIBED = ["AAPL", "AMZN", "MSFT", "BINANCE:ETHUSDT", "BINANCE:BTCUSDT", "BINANCE:EURUSD", "BINANCE:GBPUSD"]
TRACKED = ["AAPL", "AMZN", "MSFT", "GBP", "BINANCE:BTCUSDT", "BINANCE:ETHUSDT"]
SUPPRESS = ["BINANCE:BTCUSDT", "BINANCE:ETHUSDT"]


def load_feed(path: str) -> pd.DataFrame:
    feed = pq.read_table(path).to_pandas()
    feed["ts_us"] = feed["timestamp"].astype("int64") // 1000 if feed["timestamp"].dtype.kind == "M" else feed["timestamp"]
    return feed.sort_values(["timestamp", "partition", "offset"]).reset_index(drop=True)


def _is_number(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def decode(value):
    """(doc, reason): doc is the parsed object, reason the reject reason or None."""
    if value is None:
        return None, "null"
    if len(value) == 0:
        return None, "empty"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None, "utf8"
    try:
        doc = json.loads(text)
    except ValueError:
        return None, "json"
    if not isinstance(doc, dict):
        return None, "not object"
    return doc, None


def trade_problem(e):
    if not isinstance(e, dict):
        return "not object"
    if not _is_number(e.get("p")):
        return "p"
    if not _is_number(e.get("v")):
        return "v"
    if not (isinstance(e.get("t"), int) and not isinstance(e.get("t"), bool)):
        return "t"
    if not isinstance(e.get("s"), str):
        return "s"
    if e["s"].count(":") > 1:
        return "colons"
    return None


def walk(feed: pd.DataFrame):
    """Yield per-record dicts with doc, reason, and element verdicts, in arrival order."""
    for r in feed.itertuples(index=False):
        doc, reason = decode(r.value)
        elements = []
        if doc is not None and isinstance(doc.get("data"), list):
            elements = doc["data"]
        yield {
            "timestamp": r.timestamp,
            "partition": int(r.partition),
            "offset": int(r.offset),
            "value": r.value,
            "doc": doc,
            "reason": reason,
            "elements": elements,
        }


def accepted_trades(feed: pd.DataFrame) -> list[dict]:
    out = []
    for rec in walk(feed):
        if rec["doc"] is None:
            continue
        typ = rec["doc"].get("type")
        typ = None if typ is None else (typ if isinstance(typ, str) else json.dumps(typ))
        for pos, e in enumerate(rec["elements"]):
            if trade_problem(e) is None:
                out.append(
                    {
                        "timestamp": rec["timestamp"],
                        "partition": rec["partition"],
                        "offset": rec["offset"],
                        "pos": pos,
                        "type": typ,
                        "p": float(e["p"]),
                        "s": e["s"],
                        "t": int(e["t"]),
                        "v": float(e["v"]),
                    }
                )
    return out


def price_changes(trades: list[dict], tracked=TRACKED, suppress=SUPPRESS) -> list[dict]:
    """The live tracker's state machine, literally: q per symbol, starting at 0."""
    state: dict[str, float] = defaultdict(float)
    out = []
    for tr in trades:
        s, p = tr["s"], tr["p"]
        if tracked is not None and s not in tracked:
            continue
        q = state[s]
        in_suppress = suppress is None or s in suppress
        if in_suppress and p == q:
            pass
        elif q == 0 and p == 0:
            pass
        elif q == 0:
            out.append({**tr, "percentage_change": 0.0, "absolute_price_change": 0.0})
        else:
            out.append({**tr, "percentage_change": (q - p) / q * 100, "absolute_price_change": p - q})
        state[s] = p
    return out


def close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b
