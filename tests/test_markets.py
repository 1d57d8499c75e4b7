"""Reports across instruments: DuckDB statements over the tables, and small cases by hand."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.sql_check import assert_same_rows, duck
from tradelane.operators import backtest, feed_sql, forecast, markets, ordered, reconciliation, views
from tradelane.plans import jobs, reports
from tradelane.schemas import MASTER_DDL
from tradelane.sources.feed import read_table

CASES = [
    (reports.hourly_turnover, markets.HOURLY_TURNOVER_SQL),
    (reports.daily_movers, markets.DAILY_MOVERS_SQL),
    (reports.market_beta, markets.MARKET_BETA_SQL),
    (reports.strategy_backtest, backtest.STRATEGY_BACKTEST_SQL),
    (jobs.price_outliers, feed_sql.PRICE_OUTLIERS_SQL),
    (jobs.order_flow, feed_sql.ORDER_FLOW_SQL),
    (reports.time_weighted_prices, markets.TIME_WEIGHTED_PRICES_SQL),
    (reports.serving_reconciliation, reconciliation.SERVING_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, folder, query, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(query(spark, root), duck(root, sql, ["trade_master", "feed_messages", "serving_volume"]), rel=1e-6)


def test_last_rate_is_carried_over_empty_chunks(spark):
    day = 86_400_000
    rows = [
        ("BINANCE", "EURUSD", 1000, 1.5, 0.0),
        ("BINANCE", "EURUSD", 1000, 0.5, 0.0),  # two prices at one time count as their mean
        ("X", "AEUR", 999, 10.0, 1.0),  # before any rate
        ("X", "AEUR", 1000, 10.0, 2.0),
        ("X", "AEUR", 40 * day, 10.0, 3.0),
        ("X", "AJPY", 1000, 10.0, 3.0),
        ("X", None, 1000, 10.0, 4.0),
    ]
    master = spark.createDataFrame([(p, e, c, t, v) for e, c, t, p, v in rows], MASTER_DDL)
    got = {(r.date, r.s): (r.turnover, r.unvalued_rows) for r in markets.hourly_turnover(master).collect()}
    assert got[datetime.date(1970, 1, 1), "X"] == (60.0, 2)
    assert got[datetime.date(1970, 2, 10), "X"] == (30.0, 0)
    assert markets.hourly_turnover(master.limit(0)).count() == 0


def test_prices_stand_through_hours_without_trades(spark):
    hour = 3_600_000
    rows = [(10.0, "X", None, 1800_000, 0.0), (30.0, "X", None, 1800_000, 0.0), (40.0, "X", None, 50 * hour + 900_000, 0.0)]
    got = markets.time_weighted_prices(spark.createDataFrame(rows, MASTER_DDL)).orderBy("date", "hour").collect()
    assert [(r.price, r.trades) for r in got] == [(20.0, 2)] + [(20.0, 0)] * 49 + [(35.0, 1)]
    assert (got[-1].date, got[-1].hour) == (datetime.date(1970, 1, 3), 2)


def test_backtest_holds_only_above_the_slow_mean(spark):
    hour = 3_600_000
    prices = [10.0, 20.0, 0.0, 30.0, 15.0, 15.0, 45.0, 30.0]  # the hour without a price above 0 is skipped
    rows = [(p, "X", None, i * hour, 1.0) for i, p in enumerate(prices)]
    rows += [(5.0, "FLAT", "1", i * hour, 1.0) for i in range(4)] + [(5.0, "SHORT", None, i * hour, 1.0) for i in range(2)]
    got = {r.exchange: r for r in backtest.strategy_backtest(spark.createDataFrame(rows, MASTER_DDL), [(1, 2)]).collect()}
    x = got["X"]  # held from 20 to 30, from 30 to 15 and from 45 to 30
    assert x.held_steps == 3 and x.hold_wealth == 1.5
    assert x.wealth == pytest.approx(1.5 * 0.5 * 30 / 45) and x.trough == pytest.approx(0.5 * 30 / 45)
    assert (got["FLAT"].held_steps, got["FLAT"].wealth, got["FLAT"].trough) == (0, 1.0, 1.0) and "SHORT" not in got


def test_group_median_is_exact(spark):
    rng = np.random.default_rng(5)
    values = {
        "hot": np.round(rng.normal(100, 20, 5001), 2), "even": np.array([1.0, 2.0, 4.0, 100.0]), "one": np.array([7.0]),
        "signs": np.array([-3.5, -3.4, 0.0, 1e-9, 2.0]), "ties": np.array([0.0, 0.0, 0.0, 5.0, 1e12, 1e300]),
    }
    rows = [(k, float(x)) for k, xs in values.items() for x in xs] + [("hot", None)]
    got = ordered.group_median(spark.createDataFrame(rows, "k string, x double"), ["k"], "x", "m")
    assert {r.k: r.m for r in got.collect()} == {k: float(np.median(xs)) for k, xs in values.items()}


def test_forecast_beats_a_flat_one_and_ignores_what_it_forecasts(spark, sf001):
    hourly = views.hourly_volume(read_table(spark, sf001, "trade_master"))
    got = forecast.volume_forecast(hourly).toPandas()
    past = hourly.toPandas()
    split = past.date.max() - datetime.timedelta(days=6)
    hours = 24 * (split - past.date.min()).days
    past = past[past.date < split]
    flat = np.log1p(past.sum_v).groupby(past.s).sum() / hours
    assert set(got.s) == set(past.s) and len(got) == 168 * len(flat)
    assert got.forecast_v.notna().all() and (got.forecast_v >= 0).all()
    actual = np.log1p(got.actual_v)
    assert ((np.log1p(got.forecast_v) - actual) ** 2).mean() < 0.9 * ((got.s.map(flat) - actual) ** 2).mean()
    changed = hourly.withColumn("sum_v", F.when(F.col("date") < F.lit(split), F.col("sum_v")).otherwise(F.lit(5.0)))
    again = forecast.volume_forecast(changed).toPandas()
    key = ["date", "hour", "s"]
    assert got.set_index(key).forecast_v.sort_index().equals(again.set_index(key).forecast_v.sort_index())
