"""Read-only reports over a folder of tables (``<folder>/<table>.parquet``).

Each function takes the Spark session and the folder and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelane.functions.symbols import SUBSCRIBED_SYMBOLS, TRACKED_SYMBOLS, in_symbols
from tradelane.operators import backtest, envelopes, feed_health, history, markets, ordered, reconciliation, ticks, views
from tradelane.schemas import TRADE_COLUMNS
from tradelane.sources.feed import read_feed_table, read_table


def _parsed_feed(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.parse_records(read_feed_table(spark, folder))


def _trades(spark: SparkSession, folder: str) -> DataFrame:
    return envelopes.accepted_trades(_parsed_feed(spark, folder))


def _chunk(spark: SparkSession, folder: str) -> int:
    """Arrival seconds per chunk of the ordered reports, by the feed's busiest minute."""
    return ordered.chunk_width(read_feed_table(spark, folder))


def _master(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trade_master")


# --- feed parsing -----------------------------------------------------------


def flatten_trades(spark: SparkSession, folder: str) -> DataFrame:
    """One row per accepted trade with its record position."""
    return _trades(spark, folder).select(*TRADE_COLUMNS)


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records whose value is not a usable JSON object, with a reason."""
    return envelopes.rejected_records(_parsed_feed(spark, folder))


def trade_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Trade elements that fail validation, with record, position and reason."""
    return envelopes.rejected_trades(_parsed_feed(spark, folder))


def envelope_trade_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per JSON-object record: elements carried, accepted trades, and whether it has any."""
    return envelopes.envelope_counts(_parsed_feed(spark, folder))


def encoded_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's accepted trades re-serialised as one JSON envelope."""
    return envelopes.encode_envelopes(_parsed_feed(spark, folder))


def split_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Exchange, pair and pair label of every accepted trade."""
    return feed_health.split_symbols(_trades(spark, folder))


def time_buckets(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Rounded trade time with its date and hour, plus the exact time."""
    return feed_health.time_buckets(_trades(spark, folder), zone)


def subscribed_trades(spark: SparkSession, folder: str, symbols=SUBSCRIBED_SYMBOLS) -> DataFrame:
    """Accepted trades of the subscription list."""
    trades = _trades(spark, folder)
    return trades.where(in_symbols(F.col("s"), symbols)).select(*TRADE_COLUMNS)


def tracked_trades(spark: SparkSession, folder: str, symbols=TRACKED_SYMBOLS) -> DataFrame:
    """Accepted trades of the symbols the live tracker follows."""
    trades = _trades(spark, folder)
    return trades.where(in_symbols(F.col("s"), symbols)).select(*TRADE_COLUMNS)


def ingest_batches(spark: SparkSession, folder: str, batch_size: int = 10) -> DataFrame:
    """Counted envelopes numbered in arrival order and grouped into flushes."""
    numbered = feed_health.ingest_batches(_parsed_feed(spark, folder), batch_size, _chunk(spark, folder))
    return numbered.select("partition", "offset", "batch_no")


# --- ticks ------------------------------------------------------------------


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked symbols' price changes in arrival order."""
    return ticks.price_changes(_trades(spark, folder), chunk_seconds=_chunk(spark, folder)).select(*ticks.CHANGE_COLUMNS)


def all_symbol_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The tracker's rules applied to every symbol, each suppressing repeats."""
    changes = ticks.price_changes(_trades(spark, folder), None, None, _chunk(spark, folder))
    return changes.select(*ticks.CHANGE_COLUMNS)


def changed_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Trades whose price differs from the symbol's previous trade."""
    return ticks.changed_ticks(_trades(spark, folder), _chunk(spark, folder))


def latest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's last trade in arrival order."""
    return ticks.latest_quotes(_trades(spark, folder))


def late_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades older than an earlier-arrived trade of the same symbol."""
    return ticks.late_trades(_trades(spark, folder), _chunk(spark, folder))


# --- feed health --------------------------------------------------------------


def duplicate_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Re-deliveries of an identical trade envelope, with the first copy and copy number."""
    return feed_health.duplicate_envelopes(read_feed_table(spark, folder), _chunk(spark, folder))


def feed_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p99 feed delay per symbol and day, exact counts."""
    return feed_health.latency_quantiles(_trades(spark, folder))


def symbol_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Seen symbols against the subscription and tracking lists."""
    return feed_health.symbol_coverage(spark, _trades(spark, folder))


def feed_partition_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing offset ranges per topic partition."""
    return feed_health.partition_gaps(read_table(spark, folder, "feed_messages"))


# --- master views -------------------------------------------------------------


def hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """View 0 over the master table."""
    return views.hourly_volume(_master(spark, folder))


def hourly_volume_in_zone(spark: SparkSession, folder: str, zone: str = "America/New_York") -> DataFrame:
    """View 0 with date and hour read in another time zone."""
    return views.hourly_volume(_master(spark, folder), zone)


def pair_means(spark: SparkSession, folder: str) -> DataFrame:
    """View 1 over the master table."""
    return views.pair_means(_master(spark, folder))


def daily_range_by_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """View 2 over the master table."""
    return views.daily_range_by_exchange(_master(spark, folder))


def daily_range_by_pair(spark: SparkSession, folder: str) -> DataFrame:
    """View 3 over the master table."""
    return views.daily_range_by_pair(_master(spark, folder))


def dashboard_volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard sheet: volume per exchange by hour of day."""
    return views.volume_profile(views.hourly_volume(_master(spark, folder)))


def dashboard_trade_size(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard sheet: mean trade size per pair."""
    return views.trade_size_by_pair(views.pair_means(_master(spark, folder)))


def master_time_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Trades, volume and time range per exchange and UTC date."""
    return views.time_coverage(_master(spark, folder))


def master_duplicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated identical master rows per exchange and pair label."""
    return views.duplicate_profile(_master(spark, folder))


def same_time_price_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Master instants with two or more prices for one instrument."""
    return views.same_time_price_conflicts(_master(spark, folder))


# --- history --------------------------------------------------------------------


def latest_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Latest start and end date per employee."""
    return history.latest_dates(read_table(spark, folder, "dept_emp"))


def current_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's current department rows."""
    return history.current_records(read_table(spark, folder, "dept_emp"))


# --- comparisons across instruments ------------------------------------------


def hourly_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Dollars traded per exchange and hour, so that shares, coins and currencies compare."""
    return markets.hourly_turnover(_master(spark, folder))


def daily_movers(spark: SparkSession, folder: str) -> DataFrame:
    """All instruments ranked each day by the move of their closing price."""
    return markets.daily_movers(_master(spark, folder))


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    """How each instrument's hourly price moves follow Bitcoin's."""
    return markets.market_beta(_master(spark, folder))


def strategy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What trading each instrument by its moving averages would have earned, against holding it."""
    return backtest.strategy_backtest(_master(spark, folder))


def time_weighted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """A fair price of every instrument for each hour, also for hours without trades."""
    return markets.time_weighted_prices(_master(spark, folder))


def serving_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly volumes that the serving table shows wrongly or not at all."""
    return reconciliation.serving_reconciliation(_master(spark, folder), read_table(spark, folder, "serving_volume"))
