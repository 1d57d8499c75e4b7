"""Backtest of a moving-average trading rule over every instrument's hourly prices.

Trades are first reduced to one mean price per instrument and hour, so the windows run over
that small table and never over the trades of a hot instrument.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelane.operators.markets import INSTRUMENT, ROUNDED_SECONDS_SQL, hourly_prices

#: Numbers of prices in the fast and in the slow mean.
SETTINGS = ((5, 20), (10, 50), (24, 120))
#: The fast mean must exceed the slow one by more than this share of it, so rounding never trades.
MARGIN = 1e-9


def strategy_backtest(master: DataFrame, settings: Iterable[tuple[int, int]] = SETTINGS) -> DataFrame:
    """What holding an instrument only while its fast mean price exceeds its slow one would have earned.

    Hours without a price above 0 are skipped. Wealth starts at 1 with the first full slow
    mean and follows the price over every step that begins with the instrument held.
    ``trough`` is the least ratio of wealth to its highest value so far, ``hold_wealth`` what
    holding throughout gives. Instruments without a price after the first slow mean have no row.
    """
    settings = list(settings)
    by_time = Window.partitionBy(*INSTRUMENT).orderBy("hour_no")
    prices = hourly_prices(master).where("price > 0").select(
        *INSTRUMENT, "hour_no", "price",
        F.row_number().over(by_time).alias("number"),
        F.lead("price").over(by_time).alias("next_price"),
        *[
            F.avg("price").over(by_time.rowsBetween(1 - length, 0)).alias(f"mean_{length}")
            for length in sorted({length for pair in settings for length in pair})
        ],
    )
    variants = F.array(*[
        F.struct(
            F.lit(fast).alias("fast"), F.lit(slow).alias("slow"),
            (F.col(f"mean_{fast}") > F.col(f"mean_{slow}") * (1 + MARGIN)).alias("above"),
        )
        for fast, slow in settings
    ])
    steps = prices.select(*INSTRUMENT, "number", "price", "next_price", F.inline(variants)).where("number >= slow")
    held = F.col("above") & F.col("next_price").isNotNull()
    steps = steps.withColumn("gain", F.when(held, F.ln(F.col("next_price") / F.col("price"))))
    # Logarithms of wealth, so that its product over the steps is a running sum.
    path = Window.partitionBy(*INSTRUMENT, "fast", "slow").orderBy("number")
    earlier = path.rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("wealth", F.coalesce(F.sum("gain").over(earlier), F.lit(0.0)))
    steps = steps.withColumn("peak", F.max("wealth").over(path))
    return steps.groupBy(*INSTRUMENT, "fast", "slow").agg(
        F.count("gain").alias("held_steps"),
        F.exp(F.max_by("wealth", "number")).alias("wealth"),
        (F.max_by("price", "number") / F.min_by("price", "number")).alias("hold_wealth"),
        F.exp(F.min(F.col("wealth") - F.col("peak"))).alias("trough"),
        F.max("number").alias("n"),
    ).where("n > slow").drop("n")


# DuckDB statement of the backtest, over the master table registered as ``trade_master``.
STRATEGY_BACKTEST_SQL = f"""
WITH hourly AS (
  SELECT exchange, coalesce(crypto_pair, 'None') AS pair_label, {ROUNDED_SECONDS_SQL} // 3600 AS h, avg(p) AS price
  FROM trade_master GROUP BY 1, 2, 3
), numbered AS (
  SELECT *, row_number() OVER w AS i, lead(price) OVER w AS next_price FROM hourly WHERE price > 0
  WINDOW w AS (PARTITION BY exchange, pair_label ORDER BY h)
), settings(fast, slow) AS (VALUES (5, 20), (10, 50), (24, 120)
), means AS (
  SELECT a.exchange, a.pair_label, fast, slow, a.i, any_value(a.price) AS price, any_value(a.next_price) AS next_price,
         avg(b.price) FILTER (b.i > a.i - fast) AS fast_mean, avg(b.price) AS slow_mean
  FROM settings JOIN numbered a ON a.i >= slow
  JOIN numbered b ON a.exchange = b.exchange AND a.pair_label = b.pair_label AND b.i BETWEEN a.i - slow + 1 AND a.i
  GROUP BY ALL
), steps AS (
  SELECT *, fast_mean > slow_mean * (1 + 1e-9) AND next_price IS NOT NULL AS held FROM means
), wealth AS (
  SELECT *, coalesce(product(CASE WHEN held THEN next_price / price ELSE 1 END) OVER (
    PARTITION BY exchange, pair_label, fast, slow ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS w
  FROM steps
), peaks AS (
  SELECT *, max(w) OVER (PARTITION BY exchange, pair_label, fast, slow ORDER BY i) AS peak FROM wealth
)
SELECT exchange, pair_label, fast, slow, count(*) FILTER (held) AS held_steps, arg_max(w, i) AS wealth,
       arg_max(price, i) / arg_min(price, i) AS hold_wealth, min(w / peak) AS trough
FROM peaks GROUP BY 1, 2, 3, 4 HAVING max(i) > slow
"""
