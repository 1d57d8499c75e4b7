"""Comparisons across instruments over the master trade table.

An instrument is an exchange with a pair label (``'None'`` for bare tickers). Every
report first aggregates trades to one row per instrument and hour or day, so windows run
over that small table and never over the trades of a hot instrument.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelane.functions.symbols import NO_PAIR_LABEL, pair_label, symbol_of
from tradelane.functions.timecols import rounded_epoch_seconds, rounded_trade_time
from tradelane.operators import ordered, views

#: Currencies that a pair may end with, longest first, and the pair that prices each in dollars (none: rate 1).
CURRENCIES = {"USDT": None, "USD": None, "EUR": "EURUSD", "BTC": "BTCUSDT"}
#: The venue whose prices serve as exchange rates.
RATE_VENUE = "BINANCE"
BENCHMARK = ("BINANCE", "BTCUSDT")
#: Returns that differ by no more than this are equal.
SAME_RETURN = 1e-12

INSTRUMENT = ["exchange", "pair_label"]


def quote_currency(pair: Column) -> Column:
    """The currency a pair is priced in, by its ending; dollars without a pair, null if unknown."""
    label = pair_label(pair)
    found = F.when(label == NO_PAIR_LABEL, F.lit("USD"))
    for currency in CURRENCIES:
        found = found.when(label.endswith(currency), F.lit(currency))
    return found


def dollar_rates(master: DataFrame, venue: str = RATE_VENUE) -> DataFrame:
    """``currency, t, rate``: what a unit of each other currency cost in dollars; the mean of equal times."""
    priced = {pair: currency for currency, pair in CURRENCIES.items() if pair}
    quotes = master.where((F.col("exchange") == venue) & F.col("crypto_pair").isin(*priced))
    currency = F.element_at(F.create_map(*[F.lit(x) for item in priced.items() for x in item]), F.col("crypto_pair"))
    return quotes.groupBy(currency.alias("currency"), "t").agg(F.avg("p").alias("rate"))


def hourly_turnover(master: DataFrame, venue: str = RATE_VENUE) -> DataFrame:
    """Dollars traded per (date, hour, exchange), and the rows that have no dollar value.

    Trades priced in another currency take its last rate at or before their own time. Rates
    are carried forward over chunks of time, so no currency is bound to one task.
    """
    trades = views.with_time_buckets(master).select(
        "date", "hour", F.col("exchange").alias("s"), "t", (F.col("p") * F.col("v")).alias("amount"),
        quote_currency(F.col("crypto_pair")).alias("currency"),
    )
    foreign = F.col("currency").isin(*[c for c, pair in CURRENCIES.items() if pair])
    at_par = trades.where(~F.coalesce(foreign, F.lit(False)))
    at_par = at_par.withColumn("rate", F.when(F.col("currency").isNotNull(), F.lit(1.0)))
    converted = trades.where(foreign)
    rates = dollar_rates(master, venue).withColumn("is_trade", F.lit(0))
    stacked = converted.withColumn("is_trade", F.lit(1)).unionByName(rates, allowMissingColumns=True)
    width = ordered.chunk_width(converted, seconds=F.col("t") / 1000)
    stacked = stacked.withColumn("chunk", ordered.number_chunk(F.col("t"), width * 1000))
    known = ordered.last_known(stacked, ["currency"], "chunk", ["t", "is_trade"], "rate", "last_rate")
    known = known.where("is_trade = 1").withColumn("rate", F.col("last_rate")).select(*at_par.columns)
    value = F.col("amount") * F.col("rate")
    return at_par.unionByName(known).groupBy("date", "hour", "s").agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias("turnover"),
        F.count(F.when(F.col("rate").isNull(), 1)).alias("unvalued_rows"),
    )


def _by_instrument(master: DataFrame) -> DataFrame:
    return master.withColumn("pair_label", pair_label(F.col("crypto_pair")))


def daily_movers(master: DataFrame) -> DataFrame:
    """Each instrument's close per date against its previous trading day's, ranked within the date.

    The close is the price of the day's last trade (of equal times, the highest price). The
    largest rise has rank 1. An instrument's first date has no row.
    """
    last = F.max(F.struct("t", "p"))["p"].alias("close")
    closes = _by_instrument(views.with_time_buckets(master)).groupBy("date", *INSTRUMENT).agg(last)
    previous = F.lag("close").over(Window.partitionBy(*INSTRUMENT).orderBy("date"))
    moved = closes.withColumn("prev_close", previous).where("prev_close IS NOT NULL")
    moved = moved.withColumn("ratio", F.try_divide("close", "prev_close"))
    rank = F.rank().over(Window.partitionBy("date").orderBy(F.desc_nulls_last("ratio")))
    return moved.withColumn("mover_rank", F.when(F.col("ratio").isNotNull(), rank).cast("long"))


def hourly_prices(master: DataFrame) -> DataFrame:
    """``exchange, pair_label, hour_no, price``: each instrument's mean price per hour since the epoch."""
    hour_no = F.floor(rounded_epoch_seconds(F.col("t")) / 3600).alias("hour_no")
    return _by_instrument(master).groupBy(*INSTRUMENT, hour_no).agg(F.avg("p").alias("price"))


def hourly_returns(master: DataFrame) -> DataFrame:
    """``exchange, pair_label, hour_no, r``: relative change of an instrument's mean price from the hour before.

    Null where the hour before has no trades or a price of 0.
    """
    w = Window.partitionBy(*INSTRUMENT).orderBy("hour_no")
    before = F.when(F.lag("hour_no").over(w) == F.col("hour_no") - 1, F.lag("price").over(w))
    return hourly_prices(master).select(*INSTRUMENT, "hour_no", (F.try_divide("price", before) - 1).alias("r"))


def market_beta(master: DataFrame, benchmark: tuple[str, str] = BENCHMARK) -> DataFrame:
    """How each instrument's hourly returns follow the benchmark's: hours in common, beta and correlation.

    Both measures are null with fewer than two common hours or a benchmark that stood
    still; the correlation also if the instrument did.
    """
    returns = hourly_returns(master)
    is_benchmark = (F.col("exchange") == benchmark[0]) & (F.col("pair_label") == benchmark[1])
    market = returns.where(is_benchmark).select("hour_no", F.col("r").alias("market"))
    both = F.col("r").isNotNull() & F.col("market").isNotNull()
    common = returns.join(market, "hour_no", "left").select(
        *INSTRUMENT, F.when(both, F.col("r")).alias("r"), F.when(both, F.col("market")).alias("market")
    )
    moments = common.groupBy(*INSTRUMENT).agg(
        F.count("r").alias("hours"),
        F.covar_pop("r", "market").alias("covariance"),
        F.var_pop("market").alias("market_variance"),
        F.var_pop("r").alias("variance"),
        (F.max("market") - F.min("market") > SAME_RETURN).alias("market_moved"),
        (F.max("r") - F.min("r") > SAME_RETURN).alias("moved"),
    )
    measurable = (F.col("hours") >= 2) & F.col("market_moved")
    spread = F.sqrt(F.col("variance")) * F.sqrt(F.col("market_variance"))
    return moments.select(
        *INSTRUMENT,
        "hours",
        F.when(measurable, F.try_divide("covariance", "market_variance")).alias("beta"),
        F.when(measurable & F.col("moved"), F.try_divide(F.col("covariance"), spread)).alias("correlation"),
    )


def time_weighted_prices(master: DataFrame) -> DataFrame:
    """Each instrument's price per UTC hour, weighted by the seconds that each price stood.

    The mean price of a second's trades stands until the instrument's next second with
    trades, the last one until its hour ends. Every hour from the first trade to the last
    has a row, with ``trades`` 0 where none fell into it.
    """
    second = rounded_epoch_seconds(F.col("t")).alias("second")
    prices = _by_instrument(master).groupBy(*INSTRUMENT, second).agg(
        F.avg("p").alias("price"), F.count(F.lit(1)).alias("n")
    )
    # Backwards in time, the next price is the row before.
    width = ordered.chunk_width(master, seconds=F.col("t") / 1000)
    backwards = prices.withColumn("back", -F.col("second"))
    backwards = backwards.withColumn("chunk", ordered.number_chunk(F.col("back"), width))
    stood = ordered.previous_row(backwards, INSTRUMENT, "chunk", ["back"], ["second"], "next_")
    first = F.floor(F.col("second") / 3600)
    until = F.coalesce("next_second", (first + 1) * 3600)
    stood = stood.select(*INSTRUMENT, "second", "price", "n", first.alias("first"), until.alias("until"))
    # By days, then hours, so that a gap of many years makes no long array.
    last = F.floor((F.col("until") - 1) / 3600)
    days = stood.withColumn("day", F.explode(F.sequence(F.floor(F.col("first") / 24), F.floor(last / 24))))
    within = F.sequence(F.greatest("first", F.col("day") * 24), F.least(last, F.col("day") * 24 + 23))
    hours = days.withColumn("hour_no", F.explode(within))
    seconds = F.least("until", (F.col("hour_no") + 1) * 3600) - F.greatest("second", F.col("hour_no") * 3600)
    hourly = hours.withColumn("seconds", seconds).groupBy(*INSTRUMENT, "hour_no").agg(
        (F.sum(F.col("price") * F.col("seconds")) / F.sum("seconds")).alias("price"),
        F.sum(F.when(F.col("hour_no") == F.col("first"), F.col("n")).otherwise(0)).alias("trades"),
    )
    return hourly.select(
        F.date_from_unix_date(F.floor(F.col("hour_no") / 24).cast("int")).alias("date"),
        F.pmod("hour_no", F.lit(24)).cast("int").alias("hour"), *INSTRUMENT, "price", "trades",
    )


def market_overview(live: DataFrame, master: DataFrame) -> DataFrame:
    """Each live quote beside its symbol's range, volume and trades in the master on the quote's date.

    A master row's symbol is its exchange, with a colon and the pair if it has one.
    """
    quotes = live.select(
        "s", "p", "t", "percentage_change", "absolute_price_change", F.to_date(rounded_trade_time(F.col("t"))).alias("date")
    )
    symbol = symbol_of(F.col("exchange"), F.col("crypto_pair"))
    trades = views.with_time_buckets(master).select(symbol.alias("s"), "date", "p", "v")
    day = trades.join(quotes.select("s", "date"), ["s", "date"]).groupBy("s").agg(
        F.max("p").alias("day_high"), F.min("p").alias("day_low"), F.sum("v").alias("day_volume"),
        F.count(F.lit(1)).alias("day_trades"),
    )
    return quotes.join(day, "s", "left").fillna(0, ["day_volume", "day_trades"])


# DuckDB statements of the reports above, over the master table registered as ``trade_master``.
ROUNDED_SECONDS_SQL = "(t // 1000 + CASE WHEN t % 1000 > 500 OR (t % 1000 = 500 AND (t // 1000) % 2 = 1) THEN 1 ELSE 0 END)"

HOURLY_TURNOVER_SQL = f"""
WITH rates AS (
  SELECT CASE crypto_pair WHEN 'EURUSD' THEN 'EUR' ELSE 'BTC' END AS currency, t, avg(p) AS rate
  FROM trade_master WHERE exchange = 'BINANCE' AND crypto_pair IN ('EURUSD', 'BTCUSDT') GROUP BY 1, 2
), trades AS (
  SELECT *, make_timestamp({ROUNDED_SECONDS_SQL} * 1000000) AS moment,
         CASE WHEN coalesce(crypto_pair, 'None') = 'None' OR crypto_pair LIKE '%USDT' OR crypto_pair LIKE '%USD' THEN 'USD'
              WHEN crypto_pair LIKE '%EUR' THEN 'EUR' WHEN crypto_pair LIKE '%BTC' THEN 'BTC' END AS currency
  FROM trade_master
), valued AS (
  SELECT x.*, CASE WHEN x.currency = 'USD' THEN 1.0 ELSE r.rate END AS rate
  FROM trades x ASOF LEFT JOIN rates r ON x.currency = r.currency AND x.t >= r.t
)
SELECT CAST(moment AS DATE) AS date, CAST(hour(moment) AS INT) AS hour, exchange AS s,
       coalesce(sum(p * v * rate), 0) AS turnover, count(*) FILTER (rate IS NULL) AS unvalued_rows
FROM valued GROUP BY ALL
"""

TIME_WEIGHTED_PRICES_SQL = f"""
WITH prices AS (
  SELECT exchange, coalesce(crypto_pair, 'None') AS pair_label, {ROUNDED_SECONDS_SQL} AS x, avg(p) AS price, count(*) AS n
  FROM trade_master GROUP BY 1, 2, 3
), stood AS (
  SELECT *, coalesce(lead(x) OVER (PARTITION BY exchange, pair_label ORDER BY x), (x // 3600 + 1) * 3600) AS until FROM prices
), hours AS (
  SELECT *, unnest(range(x // 3600, (until - 1) // 3600 + 1)) AS h FROM stood
), weighted AS (
  SELECT *, least(until, (h + 1) * 3600) - greatest(x, h * 3600) AS w FROM hours
)
SELECT CAST(make_timestamp(h * 3600000000) AS DATE) AS date, CAST(h % 24 AS INT) AS hour, exchange, pair_label,
       sum(price * w) / sum(w) AS price, CAST(coalesce(sum(n) FILTER (h = x // 3600), 0) AS BIGINT) AS trades
FROM weighted GROUP BY h, exchange, pair_label
"""

DAILY_MOVERS_SQL = f"""
WITH closes AS (
  SELECT CAST(make_timestamp({ROUNDED_SECONDS_SQL} * 1000000) AS DATE) AS date, exchange,
         coalesce(crypto_pair, 'None') AS pair_label, arg_max(p, (t, p)) AS close
  FROM trade_master GROUP BY 1, 2, 3
), moved AS (
  SELECT *, lag(close) OVER (PARTITION BY exchange, pair_label ORDER BY date) AS prev_close FROM closes
), ratios AS (
  SELECT *, CASE WHEN prev_close <> 0 THEN close / prev_close END AS ratio FROM moved WHERE prev_close IS NOT NULL
)
SELECT date, exchange, pair_label, close, prev_close, ratio,
       CASE WHEN ratio IS NOT NULL THEN 1 + (SELECT count(*) FROM ratios o WHERE o.date = r.date AND o.ratio > r.ratio) END
         AS mover_rank
FROM ratios r
"""

MARKET_BETA_SQL = f"""
WITH hourly AS (
  SELECT exchange, coalesce(crypto_pair, 'None') AS pair_label, {ROUNDED_SECONDS_SQL} // 3600 AS h, avg(p) AS price
  FROM trade_master GROUP BY 1, 2, 3
), returns AS (
  SELECT a.exchange, a.pair_label, a.h, a.price / nullif(b.price, 0) - 1 AS r
  FROM hourly a LEFT JOIN hourly b ON a.exchange = b.exchange AND a.pair_label = b.pair_label AND b.h = a.h - 1
), common AS (
  SELECT x.exchange, x.pair_label, CASE WHEN m.r IS NOT NULL THEN x.r END AS r, CASE WHEN x.r IS NOT NULL THEN m.r END AS m
  FROM returns x LEFT JOIN returns m ON m.exchange = 'BINANCE' AND m.pair_label = 'BTCUSDT' AND m.h = x.h
)
SELECT exchange, pair_label, count(r) AS hours,
       CASE WHEN count(r) > 1 AND max(m) - min(m) > 1e-12 THEN covar_pop(r, m) / var_pop(m) END AS beta,
       CASE WHEN count(r) > 1 AND max(m) - min(m) > 1e-12 AND max(r) - min(r) > 1e-12
            THEN covar_pop(r, m) / sqrt(var_pop(r) * var_pop(m)) END AS correlation
FROM common GROUP BY 1, 2
"""
