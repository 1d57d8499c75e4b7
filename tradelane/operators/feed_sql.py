"""DuckDB statements of the feed reports, over the records registered as ``feed_messages``.

They restate the feed rules with DuckDB's JSON functions (JSON token types via
``json_type``) and are used to check the Spark plans on small tables.
"""

from __future__ import annotations

# Records whose value is UTF-8 text holding a JSON object.
JSON_OBJECTS_SQL = """
SELECT "partition", "offset", "timestamp", txt::JSON AS doc
FROM (SELECT "partition", "offset", "timestamp", try(decode(value)) AS txt FROM feed_messages)
WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
"""

# Every element of every data array, with its position.
TRADE_ELEMENTS_SQL = f"""
SELECT "partition", "offset", "timestamp", doc ->> '$.type' AS type, CAST(i AS INTEGER) AS pos,
       json_extract(doc -> '$.data', '$[' || i || ']') AS e
FROM ({JSON_OBJECTS_SQL}) o, range(CAST(json_array_length(doc -> '$.data') AS BIGINT)) r(i)
WHERE json_type(doc, '$.data') = 'ARRAY'
"""

# The acceptance rule for one element ``e``.
ACCEPTED_ELEMENT_SQL = """
json_type(e) = 'OBJECT'
AND coalesce(json_type(e, '$.p') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
AND coalesce(json_type(e, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
AND coalesce(json_type(e, '$.t') IN ('BIGINT', 'UBIGINT'), false)
AND coalesce(json_type(e, '$.s') = 'VARCHAR', false)
AND length(e ->> '$.s') - length(replace(e ->> '$.s', ':', '')) <= 1
"""

# Accepted trades with their arrival key (timestamp, partition, offset, pos).
ACCEPTED_TRADES_SQL = f"""
SELECT "timestamp", "partition", "offset", pos, type,
       CAST(e ->> '$.p' AS DOUBLE) AS p, e ->> '$.s' AS s, CAST(e ->> '$.t' AS BIGINT) AS t,
       CAST(e ->> '$.v' AS DOUBLE) AS v
FROM ({TRADE_ELEMENTS_SQL})
WHERE {ACCEPTED_ELEMENT_SQL}
"""

FLATTEN_TRADES_SQL = f"""
SELECT "partition", "offset", pos, type, p, s, t, v FROM ({ACCEPTED_TRADES_SQL})
"""

SUBSCRIBED_TRADES_SQL = f"""
SELECT * FROM ({FLATTEN_TRADES_SQL})
WHERE s IN ('AAPL', 'AMZN', 'MSFT', 'BINANCE:ETHUSDT', 'BINANCE:BTCUSDT', 'BINANCE:EURUSD', 'BINANCE:GBPUSD')
"""

TRACKED_TRADES_SQL = f"""
SELECT * FROM ({FLATTEN_TRADES_SQL})
WHERE s IN ('AAPL', 'AMZN', 'MSFT', 'GBP', 'BINANCE:BTCUSDT', 'BINANCE:ETHUSDT')
"""

SPLIT_SYMBOLS_SQL = f"""
SELECT "partition", "offset", pos,
       CASE WHEN strpos(s, ':') > 0 THEN substr(s, 1, strpos(s, ':') - 1) ELSE s END AS exchange,
       CASE WHEN strpos(s, ':') > 0 THEN substr(s, strpos(s, ':') + 1) END AS crypto_pair,
       CASE WHEN strpos(s, ':') > 0 THEN substr(s, strpos(s, ':') + 1) ELSE 'None' END AS pair_label
FROM ({ACCEPTED_TRADES_SQL})
"""

TIME_BUCKETS_SQL = f"""
SELECT "partition", "offset", pos, ts, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
       make_timestamp(t * 1000) AS exact_ts
FROM (SELECT *, make_timestamp((t // 1000 + CASE WHEN t % 1000 > 500 OR (t % 1000 = 500 AND (t // 1000) % 2 = 1)
                                                 THEN 1 ELSE 0 END) * 1000000) AS ts
      FROM ({ACCEPTED_TRADES_SQL}))
"""

# Each trade with the price of its symbol's previous trade in arrival order.
_WITH_PREVIOUS_SQL = f"""
SELECT *, lag(p) OVER (PARTITION BY s ORDER BY "timestamp", "partition", "offset", pos) AS prev_p
FROM ({ACCEPTED_TRADES_SQL})
"""


def _changes_sql(tracked: str | None, suppress: str | None) -> str:
    where_tracked = f"WHERE s IN ({tracked})" if tracked else ""
    suppressed = "true" if suppress is None else f"s IN ({suppress})"
    return f"""
SELECT "partition", "offset", pos, type, p, s, t, v,
       CASE WHEN q = 0 THEN 0.0 ELSE (q - p) / q * 100 END AS percentage_change,
       CASE WHEN q = 0 THEN 0.0 ELSE p - q END AS absolute_price_change
FROM (SELECT *, coalesce(prev_p, 0.0) AS q FROM (
        SELECT *, lag(p) OVER (PARTITION BY s ORDER BY "timestamp", "partition", "offset", pos) AS prev_p
        FROM ({ACCEPTED_TRADES_SQL}) {where_tracked}))
WHERE NOT ({suppressed} AND p = q) AND NOT (q = 0 AND p = 0)
"""


PRICE_CHANGES_SQL = _changes_sql(
    "'AAPL', 'AMZN', 'MSFT', 'GBP', 'BINANCE:BTCUSDT', 'BINANCE:ETHUSDT'", "'BINANCE:BTCUSDT', 'BINANCE:ETHUSDT'"
)

ALL_SYMBOL_PRICE_CHANGES_SQL = _changes_sql(None, None)

CHANGED_TICKS_SQL = f"""
SELECT "partition", "offset", pos, s, p, prev_p FROM ({_WITH_PREVIOUS_SQL})
WHERE prev_p IS NULL OR p <> prev_p
"""

LATE_TRADES_SQL = f"""
SELECT "partition", "offset", pos, s, t, max_prior_t, max_prior_t - t AS lateness_ms
FROM (SELECT *, max(t) OVER (PARTITION BY s ORDER BY "timestamp", "partition", "offset", pos
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_t
      FROM ({ACCEPTED_TRADES_SQL}))
WHERE t < max_prior_t
"""

LATEST_QUOTES_SQL = f"""
SELECT s, type, p, t, v, "partition", "offset", pos
FROM (SELECT *, row_number() OVER (PARTITION BY s ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC,
                                   pos DESC) AS rk
      FROM ({ACCEPTED_TRADES_SQL}))
WHERE rk = 1
"""

ENVELOPE_COUNTS_SQL = f"""
SELECT o."partition", o."offset",
       CAST(CASE WHEN json_type(o.doc, '$.data') = 'ARRAY' THEN json_array_length(o.doc -> '$.data') ELSE 0 END
            AS INTEGER) AS n_elements,
       CAST(coalesce(a.n, 0) AS INTEGER) AS n_accepted,
       coalesce(a.n, 0) > 0 AS has_trades
FROM ({JSON_OBJECTS_SQL}) o
LEFT JOIN (SELECT "partition", "offset", count(*) AS n FROM ({ACCEPTED_TRADES_SQL}) GROUP BY ALL) a
  ON o."partition" = a."partition" AND o."offset" = a."offset"
"""

INGEST_BATCHES_SQL = f"""
SELECT "partition", "offset",
       CAST((row_number() OVER (ORDER BY "timestamp", "partition", "offset") - 1) // 10 AS BIGINT) AS batch_no
FROM ({JSON_OBJECTS_SQL})
WHERE coalesce(json_type(doc, '$.data'), 'MISSING') <> 'NULL'
"""

DUPLICATE_ENVELOPES_SQL = f"""
SELECT "partition", "offset", first_partition, first_offset, copy_no
FROM (SELECT r."partition", r."offset",
             first_value(r."partition") OVER w AS first_partition,
             first_value(r."offset") OVER w AS first_offset,
             CAST(row_number() OVER w - 1 AS BIGINT) AS copy_no
      FROM feed_messages r
      WHERE (r."partition", r."offset") IN (SELECT ("partition", "offset") FROM ({ACCEPTED_TRADES_SQL}))
      WINDOW w AS (PARTITION BY r.value ORDER BY r."timestamp", r."partition", r."offset"
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE copy_no > 0
"""

SYMBOL_COVERAGE_SQL = f"""
WITH seen AS (
  SELECT s, count(*) AS trades, min(t) AS first_t, max(t) AS last_t FROM ({ACCEPTED_TRADES_SQL}) GROUP BY s
), listed AS (
  SELECT s, bool_or(sub) AS subscribed, bool_or(trk) AS tracked FROM (VALUES
    ('AAPL', true, true), ('AMZN', true, true), ('MSFT', true, true), ('BINANCE:ETHUSDT', true, true),
    ('BINANCE:BTCUSDT', true, true), ('BINANCE:EURUSD', true, false), ('BINANCE:GBPUSD', true, false),
    ('GBP', false, true)) v(s, sub, trk) GROUP BY s
)
SELECT coalesce(seen.s, listed.s) AS s, coalesce(listed.subscribed, false) AS subscribed,
       coalesce(listed.tracked, false) AS tracked, coalesce(seen.trades, 0) AS trades, seen.first_t, seen.last_t
FROM seen FULL OUTER JOIN listed ON seen.s = listed.s
"""

PARTITION_GAPS_SQL = """
SELECT topic, "partition", prev + 1 AS gap_from, "offset" - 1 AS gap_to, "offset" - prev - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM feed_messages)
WHERE "offset" > prev + 1
"""

_ROUNDED_SQL = "make_timestamp((t // 1000 + CASE WHEN t % 1000 > 500 OR (t % 1000 = 500 AND (t // 1000) % 2 = 1) THEN 1 ELSE 0 END) * 1000000)"

PRICE_OUTLIERS_SQL = f"""
SELECT "partition", "offset", pos, s, date, p, median_p
FROM (SELECT *, median(p) OVER (PARTITION BY s, date) AS median_p
      FROM (SELECT *, CAST({_ROUNDED_SQL} AS DATE) AS date FROM ({ACCEPTED_TRADES_SQL})))
WHERE p > 2 * median_p OR p < median_p / 2
"""

PRICE_BARS_SQL = f"""
SELECT s, date_trunc('minute', {_ROUNDED_SQL}) AS minute,
       arg_min(p, (t, "timestamp", "partition", "offset", pos)) AS open, max(p) AS high, min(p) AS low,
       arg_max(p, (t, "timestamp", "partition", "offset", pos)) AS close, sum(v) AS volume,
       sum(p * v) / nullif(sum(v), 0) AS vwap, count(*) AS trades
FROM ({ACCEPTED_TRADES_SQL}) GROUP BY ALL
"""

ORDER_FLOW_SQL = f"""
WITH moves AS (
  SELECT *, sign(p - lag(p) OVER w) AS move FROM ({ACCEPTED_TRADES_SQL})
  WINDOW w AS (PARTITION BY s ORDER BY "timestamp", "partition", "offset", pos)
), sided AS (
  SELECT *, {_ROUNDED_SQL} AS moment, last_value(nullif(move, 0) IGNORE NULLS) OVER (
    PARTITION BY s ORDER BY "timestamp", "partition", "offset", pos ROWS UNBOUNDED PRECEDING) AS side
  FROM moves
), flow AS (
  SELECT s, CAST(moment AS DATE) AS date, CAST(hour(moment) AS INT) AS hour,
         coalesce(sum(v) FILTER (side = 1), 0) AS buy_v, coalesce(sum(v) FILTER (side = -1), 0) AS sell_v,
         coalesce(sum(v) FILTER (side IS NULL), 0) AS undecided_v
  FROM sided GROUP BY ALL
)
SELECT *, CASE WHEN buy_v + sell_v <> 0 THEN buy_v / (buy_v + sell_v) END AS buy_share FROM flow
"""

# Needs ``trade_master`` as well. A symbol's master rows come before all of its feed trades.
NEW_HIGHS_LOWS_SQL = f"""
WITH history AS (
  SELECT exchange || CASE WHEN coalesce(crypto_pair, 'None') = 'None' THEN '' ELSE ':' || crypto_pair END AS s,
         max(p) AS high, min(p) AS low
  FROM trade_master WHERE p > 0 GROUP BY 1
), ranges AS (
  SELECT x.*, greatest(max(p) OVER w, high) AS high, least(min(p) OVER w, low) AS low
  FROM ({ACCEPTED_TRADES_SQL}) x LEFT JOIN history USING (s) WHERE p > 0
  WINDOW w AS (PARTITION BY s ORDER BY "timestamp", "partition", "offset", pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT "partition", "offset", pos, s, t, CASE WHEN p > high THEN 'high' ELSE 'low' END AS record, p,
       CASE WHEN p > high THEN high ELSE low END AS previous_p
FROM ranges WHERE p > high OR p < low
"""
