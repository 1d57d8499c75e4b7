"""Master-table views and history reports against their DuckDB statements."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tests.sql_check import assert_same_rows, duck
from tradelane.operators import history, views
from tradelane.plans import reports

VIEW_CASES = [
    (reports.hourly_volume, views.HOURLY_VOLUME_SQL),
    (reports.hourly_volume_in_zone, views.HOURLY_VOLUME_NEW_YORK_SQL),
    (reports.pair_means, views.PAIR_MEANS_SQL),
    (reports.daily_range_by_exchange, views.DAILY_RANGE_BY_EXCHANGE_SQL),
    (reports.daily_range_by_pair, views.DAILY_RANGE_BY_PAIR_SQL),
    (reports.dashboard_volume_profile, views.VOLUME_PROFILE_SQL),
    (reports.dashboard_trade_size, views.TRADE_SIZE_BY_PAIR_SQL),
    (reports.master_time_coverage, views.TIME_COVERAGE_SQL),
    (reports.master_duplicate_profile, views.DUPLICATE_PROFILE_SQL),
    (reports.same_time_price_conflicts, views.SAME_TIME_PRICE_CONFLICTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", VIEW_CASES, ids=[q.__name__ for q, _ in VIEW_CASES])
def test_view_matches_sql(spark, folder, query, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(query(spark, root), duck(root, sql, ["trade_master"]))


def test_history_of_departments(spark):
    day = lambda year: datetime.date(year, 1, 1)
    rows = [
        (1, "d001", day(2000), day(2005)),
        (1, "d002", day(2005), day(9999)),
        (2, "d001", day(2001), day(9999)),  # the latest dates lie on different rows
        (2, "d003", day(2003), day(2004)),
        (3, "d004", day(2002), day(2006)),  # a tie keeps both
        (3, "d005", day(2002), day(2006)),
    ]
    table = spark.createDataFrame(rows, "emp_no long, dept_no string, from_date date, to_date date")
    latest = {tuple(r) for r in history.latest_dates(table).collect()}
    assert latest == {(1, day(2005), day(9999)), (2, day(2003), day(9999)), (3, day(2002), day(2006))}
    assert sorted(tuple(r) for r in history.current_records(table).collect()) == [rows[1], rows[4], rows[5]]


def test_rounding_ties_to_even(spark):
    rows = [(1703116798500,), (1703116799499,), (1703116799500,), (1703116797500,)]
    df = spark.createDataFrame([(1.0, "X", None, t, 1.0) for (t,) in rows], "p double, exchange string, crypto_pair string, t bigint, v double")
    got = {r.t: (str(r.date), r.hour) for r in views.with_time_buckets(df).collect()}
    assert got[1703116798500] == ("2023-12-20", 23)
    assert got[1703116799499] == ("2023-12-20", 23)
    assert got[1703116799500] == ("2023-12-21", 0)
    assert got[1703116797500] == ("2023-12-20", 23)


def test_cube_rollups_equal_direct_views(spark, odd_dir):
    master = spark.read.parquet(os.path.join(odd_dir, "trade_master.parquet"))
    from_cube = views.views_from_cube(views.view_cube(master))
    direct = {
        "hourly_volume": views.hourly_volume(master),
        "pair_means": views.pair_means(master),
        "daily_range_by_exchange": views.daily_range_by_exchange(master),
        "daily_range_by_pair": views.daily_range_by_pair(master),
    }
    for name, frame in direct.items():
        assert_same_rows(from_cube[name].select(frame.columns), frame.toPandas())


def test_zone_total_is_invariant(spark, sf001):
    utc = reports.hourly_volume(spark, sf001).agg(F.sum("sum_v")).first()[0]
    ny = reports.hourly_volume_in_zone(spark, sf001).agg(F.sum("sum_v")).first()[0]
    assert utc == pytest.approx(ny, rel=1e-12)


def test_normalize_keeps_views(spark, odd_dir):
    master = spark.read.parquet(os.path.join(odd_dir, "trade_master.parquet"))
    normalized = views.normalize_pairs(master)
    assert normalized.where(F.col("crypto_pair") == "None").count() == 0
    assert normalized.count() == master.count()
    for fn in (views.hourly_volume, views.pair_means, views.daily_range_by_pair):
        assert_same_rows(fn(normalized), fn(master).toPandas())


def test_price_conflicts_take_more_tasks_for_a_longer_master(spark, monkeypatch):
    monkeypatch.setattr(views, "INSTANTS_PER_TASK", 10)
    rows = [("X", None, k // 2, float(k % 3), 1.0) for k in range(200)]
    master = spark.createDataFrame(rows, "exchange string, crypto_pair string, t long, p double, v double")
    conflicts = views.same_time_price_conflicts(master)
    assert conflicts.count() == 100
    assert conflicts.rdd.getNumPartitions() == 21
