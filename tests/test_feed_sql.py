"""Feed reports against their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from tests.sql_check import assert_same_rows, duck
from tradelane.operators import feed_sql
from tradelane.plans import reports

CASES = [
    (reports.flatten_trades, feed_sql.FLATTEN_TRADES_SQL),
    (reports.subscribed_trades, feed_sql.SUBSCRIBED_TRADES_SQL),
    (reports.tracked_trades, feed_sql.TRACKED_TRADES_SQL),
    (reports.split_symbols, feed_sql.SPLIT_SYMBOLS_SQL),
    (reports.time_buckets, feed_sql.TIME_BUCKETS_SQL),
    (reports.price_changes, feed_sql.PRICE_CHANGES_SQL),
    (reports.all_symbol_price_changes, feed_sql.ALL_SYMBOL_PRICE_CHANGES_SQL),
    (reports.changed_ticks, feed_sql.CHANGED_TICKS_SQL),
    (reports.late_trades, feed_sql.LATE_TRADES_SQL),
    (reports.latest_quotes, feed_sql.LATEST_QUOTES_SQL),
    (reports.envelope_trade_counts, feed_sql.ENVELOPE_COUNTS_SQL),
    (reports.ingest_batches, feed_sql.INGEST_BATCHES_SQL),
    (reports.duplicate_envelopes, feed_sql.DUPLICATE_ENVELOPES_SQL),
    (reports.symbol_coverage, feed_sql.SYMBOL_COVERAGE_SQL),
    (reports.feed_partition_gaps, feed_sql.PARTITION_GAPS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_feed_report_matches_sql(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), duck(odd_dir, sql, ["feed_messages"]))
