"""Batch views over the master trade table and the dashboards built on them.

View 0  hourly volume per exchange          (date, hour, s, sum_v)
View 1  unweighted means per pair label      (p, t, v, crypto_pair)
View 2  daily price range per exchange       (date, s, max_price, min_price)
View 3  daily price range per pair label     (date, s, max_price, min_price)

Date and hour come from the trade time rounded to the nearest second (ties to
even), read in a time zone that defaults to UTC. Exchanges and pair labels are
taken exactly as stored. Every view is one grouped aggregate, which Spark
computes partially before the shuffle, so a hot exchange adds no skew.

``view_cube`` pre-aggregates the master once at (date, hour, exchange, pair
label); all four views roll up from it, so a full refresh scans the master once
and shuffles only the small cube.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelane.functions.symbols import NO_PAIR_LABEL, QUOTE_PAIR, QUOTE_VENUE, pair_label
from tradelane.functions.timecols import ntz_from_micros, rounded_trade_time


def with_time_buckets(master: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add ``date`` and ``hour`` of the rounded trade time in ``zone``."""
    local = rounded_trade_time(F.col("t"), zone)
    return master.withColumn("date", F.to_date(local)).withColumn("hour", F.hour(local).cast("int"))


def _mean_time(sum_t_decimal: Column, count: Column) -> Column:
    """Mean of epoch-ms times, floored to a whole microsecond, as TIMESTAMP_NTZ."""
    total = sum_t_decimal * F.lit(1000)
    n = count.cast("decimal(20,0)")
    approx = F.floor(total / n)
    # The decimal quotient is rounded to a few places; step down if it rounded up.
    micros = F.when(approx * n > total, approx - 1).otherwise(approx)
    return ntz_from_micros(micros.cast("long"))


def _exact_sum_t(t: Column) -> Column:
    return F.sum(t.cast("decimal(38,0)"))


def hourly_volume(master: DataFrame, zone: str = "UTC") -> DataFrame:
    """View 0: total volume per (date, hour, exchange); no filter."""
    return (
        with_time_buckets(master, zone)
        .groupBy("date", "hour", F.col("exchange").alias("s"))
        .agg(F.sum("v").alias("sum_v"))
    )


def pair_means(master: DataFrame) -> DataFrame:
    """View 1: plain means of price, time and volume per pair label, label '1' dropped."""
    labelled = master.select("p", "t", "v", pair_label(F.col("crypto_pair")).alias("crypto_pair"))
    kept = labelled.where(F.col("crypto_pair") != QUOTE_PAIR)
    grouped = kept.groupBy("crypto_pair").agg(
        F.avg("p").alias("p"),
        _exact_sum_t(F.col("t")).alias("__sum_t"),
        F.count("t").alias("__n_t"),
        F.avg("v").alias("v"),
    )
    return grouped.select("p", _mean_time(F.col("__sum_t"), F.col("__n_t")).alias("t"), "v", "crypto_pair")


def daily_range_by_exchange(master: DataFrame) -> DataFrame:
    """View 2: highest and lowest price per (date, exchange), pooling a venue's pairs."""
    return (
        with_time_buckets(master)
        .groupBy("date", F.col("exchange").alias("s"))
        .agg(F.max("p").alias("max_price"), F.min("p").alias("min_price"))
    )


def daily_range_by_pair(master: DataFrame) -> DataFrame:
    """View 3: highest and lowest price per (date, pair label), 'None' and '1' kept."""
    return (
        with_time_buckets(master)
        .groupBy("date", pair_label(F.col("crypto_pair")).alias("s"))
        .agg(F.max("p").alias("max_price"), F.min("p").alias("min_price"))
    )


def view_cube(master: DataFrame) -> DataFrame:
    """Pre-aggregate at (date, hour, exchange, label) holding what every view needs."""
    return (
        with_time_buckets(master)
        .groupBy("date", "hour", "exchange", pair_label(F.col("crypto_pair")).alias("label"))
        .agg(
            F.sum("v").alias("sum_v"),
            F.max("p").alias("max_p"),
            F.min("p").alias("min_p"),
            F.sum("p").alias("sum_p"),
            _exact_sum_t(F.col("t")).alias("sum_t"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def views_from_cube(cube: DataFrame) -> dict[str, DataFrame]:
    """The four views rolled up from ``view_cube``."""
    hourly = cube.groupBy("date", "hour", F.col("exchange").alias("s")).agg(F.sum("sum_v").alias("sum_v"))
    means = (
        cube.where(F.col("label") != QUOTE_PAIR)
        .groupBy(F.col("label").alias("crypto_pair"))
        .agg(
            F.sum("sum_p").alias("__sum_p"),
            F.sum("sum_v").alias("__sum_v"),
            F.sum("sum_t").alias("__sum_t"),
            F.sum("n").alias("__n"),
        )
        .select(
            (F.col("__sum_p") / F.col("__n")).alias("p"),
            _mean_time(F.col("__sum_t"), F.col("__n")).alias("t"),
            (F.col("__sum_v") / F.col("__n")).alias("v"),
            "crypto_pair",
        )
    )
    by_exchange = cube.groupBy("date", F.col("exchange").alias("s")).agg(
        F.max("max_p").alias("max_price"), F.min("min_p").alias("min_price")
    )
    by_pair = cube.groupBy("date", F.col("label").alias("s")).agg(
        F.max("max_p").alias("max_price"), F.min("min_p").alias("min_price")
    )
    return {
        "hourly_volume": hourly,
        "pair_means": means,
        "daily_range_by_exchange": by_exchange,
        "daily_range_by_pair": by_pair,
    }


def volume_profile(hourly: DataFrame) -> DataFrame:
    """Dashboard: volume per (exchange, hour of day) over all dates, quote venue and null hidden."""
    shown = hourly.where(F.col("s").isNotNull() & (F.col("s") != QUOTE_VENUE))
    return shown.groupBy("s", "hour").agg(F.sum("sum_v").alias("sum_v"))


def trade_size_by_pair(means: DataFrame) -> DataFrame:
    """Dashboard: mean trade size per pair from view 1, the pooled 'None' group hidden."""
    shown = means.where(~F.col("crypto_pair").eqNullSafe(NO_PAIR_LABEL))
    return shown.groupBy("crypto_pair").agg(F.sum("v").alias("v"))


def time_coverage(master: DataFrame) -> DataFrame:
    """Trades, volume and first/last time per (rounded UTC date, exchange)."""
    return (
        with_time_buckets(master)
        .groupBy("date", F.col("exchange").alias("s"))
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum("v").alias("sum_v"),
            F.min("t").alias("first_t"),
            F.max("t").alias("last_t"),
        )
    )


def duplicate_profile(master: DataFrame) -> DataFrame:
    """Rows, distinct rows and repeats per (exchange, pair label).

    Distinctness compares full rows with null equal to null and null different
    from the stored text 'None'.
    """
    per_row = master.groupBy("p", "exchange", "crypto_pair", "t", "v").agg(F.count(F.lit(1)).alias("copies"))
    profile = per_row.groupBy("exchange", pair_label(F.col("crypto_pair")).alias("pair_label")).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return profile.select(
        "exchange",
        "pair_label",
        F.col("rows").cast("long").alias("rows"),
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
    )


#: Rows of the master that one task compares by instant.
INSTANTS_PER_TASK = 500_000


def same_time_price_conflicts(master: DataFrame) -> DataFrame:
    """Instants where one instrument traded at two or more prices in one millisecond.

    Nearly every row is an instant of its own, so the rows are dealt out to as many tasks as
    keep each one's table of instants small, whatever the master's length.
    """
    tasks = max(master.sparkSession.sparkContext.defaultParallelism, master.count() // INSTANTS_PER_TASK + 1)
    dealt = master.select("exchange", "crypto_pair", "t", "p").repartition(tasks, "exchange", "crypto_pair", "t")
    per_price = dealt.groupBy("exchange", "crypto_pair", "t", "p").agg(F.count(F.lit(1)).alias("copies"))
    grouped = per_price.groupBy("exchange", "crypto_pair", "t").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_prices"),
        F.min("p").alias("min_p"),
        F.max("p").alias("max_p"),
    )
    return grouped.where(F.col("n_prices") >= 2).select(
        "exchange",
        "crypto_pair",
        "t",
        F.col("n_rows").cast("long").alias("n_rows"),
        "n_prices",
        "min_p",
        "max_p",
    )


def normalize_pairs(master: DataFrame) -> DataFrame:
    """Master rows with the legacy text 'None' pair turned into a true null."""
    pair = F.when(F.col("crypto_pair") == NO_PAIR_LABEL, F.lit(None).cast("string")).otherwise(
        F.col("crypto_pair")
    )
    return master.select("p", "exchange", pair.alias("crypto_pair"), "t", "v")


# --- DuckDB statements of the views, over the master registered as ``trade_master`` ----------

# Trade time rounded to the nearest second (ties to even) as a UTC timestamp.
ROUNDED_TRADE_TIME_SQL = """
make_timestamp((t // 1000 + CASE WHEN t % 1000 > 500 OR (t % 1000 = 500 AND (t // 1000) % 2 = 1)
                                 THEN 1 ELSE 0 END) * 1000000)
"""

HOURLY_VOLUME_SQL = f"""
SELECT CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, exchange AS s, SUM(v) AS sum_v
FROM (SELECT {ROUNDED_TRADE_TIME_SQL} AS ts, exchange, v FROM trade_master)
GROUP BY ALL
"""

HOURLY_VOLUME_NEW_YORK_SQL = f"""
SELECT CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, exchange AS s, SUM(v) AS sum_v
FROM (SELECT timezone('America/New_York', timezone('UTC', {ROUNDED_TRADE_TIME_SQL})) AS ts, exchange, v
      FROM trade_master)
GROUP BY ALL
"""

PAIR_MEANS_SQL = """
SELECT AVG(p) AS p,
       make_timestamp(CAST((SUM(CAST(t AS HUGEINT)) * 1000) // COUNT(t) AS BIGINT)) AS t,
       AVG(v) AS v,
       COALESCE(crypto_pair, 'None') AS crypto_pair
FROM trade_master
WHERE COALESCE(crypto_pair, 'None') <> '1'
GROUP BY COALESCE(crypto_pair, 'None')
"""

DAILY_RANGE_BY_EXCHANGE_SQL = f"""
SELECT CAST({ROUNDED_TRADE_TIME_SQL} AS DATE) AS date, exchange AS s, MAX(p) AS max_price, MIN(p) AS min_price
FROM trade_master GROUP BY ALL
"""

DAILY_RANGE_BY_PAIR_SQL = f"""
SELECT CAST({ROUNDED_TRADE_TIME_SQL} AS DATE) AS date, COALESCE(crypto_pair, 'None') AS s,
       MAX(p) AS max_price, MIN(p) AS min_price
FROM trade_master GROUP BY ALL
"""

VOLUME_PROFILE_SQL = f"""
SELECT s, hour, SUM(sum_v) AS sum_v FROM ({HOURLY_VOLUME_SQL})
WHERE s IS NOT NULL AND s <> 'IC MARKETS'
GROUP BY ALL
"""

TRADE_SIZE_BY_PAIR_SQL = f"""
SELECT crypto_pair, SUM(v) AS v FROM ({PAIR_MEANS_SQL})
WHERE crypto_pair IS DISTINCT FROM 'None'
GROUP BY ALL
"""

TIME_COVERAGE_SQL = f"""
SELECT CAST({ROUNDED_TRADE_TIME_SQL} AS DATE) AS date, exchange AS s, COUNT(*) AS trades, SUM(v) AS sum_v,
       MIN(t) AS first_t, MAX(t) AS last_t
FROM trade_master GROUP BY ALL
"""

DUPLICATE_PROFILE_SQL = """
SELECT exchange, COALESCE(crypto_pair, 'None') AS pair_label, SUM(copies) AS rows, COUNT(*) AS distinct_rows,
       SUM(copies) - COUNT(*) AS repeated_rows
FROM (SELECT p, exchange, crypto_pair, t, v, COUNT(*) AS copies FROM trade_master GROUP BY ALL)
GROUP BY ALL
"""

SAME_TIME_PRICE_CONFLICTS_SQL = """
SELECT exchange, crypto_pair, t, COUNT(*) AS n_rows, COUNT(DISTINCT p) AS n_prices, MIN(p) AS min_p, MAX(p) AS max_p
FROM trade_master GROUP BY ALL HAVING COUNT(DISTINCT p) >= 2
"""

NORMALIZED_PAIRS_SQL = """
SELECT p, exchange, CASE WHEN crypto_pair = 'None' THEN NULL ELSE crypto_pair END AS crypto_pair, t, v
FROM trade_master
"""
