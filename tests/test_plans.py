"""Plan shape: JVM-only batch plans, no single-task windows on trades, pruned and pushed scans."""

from __future__ import annotations

import pytest

from tradelane.operators import envelopes
from tradelane.plans import feed_jobs, reports
from tradelane.sources.feed import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _static_plan(spark, build) -> str:
    """The physical plan as planned up front (adaptive execution would re-plan at run time)."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return _plan(build())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize(
    "query",
    [
        reports.flatten_trades,
        reports.price_changes,
        reports.all_symbol_price_changes,
        reports.changed_ticks,
        reports.late_trades,
        reports.latest_quotes,
        reports.duplicate_envelopes,
        reports.feed_latency_quantiles,
        reports.hourly_volume,
        reports.pair_means,
        reports.current_records,
    ],
    ids=lambda q: q.__name__,
)
def test_batch_plans_stay_in_the_jvm(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "query", [reports.price_changes, reports.changed_ticks, reports.late_trades, reports.all_symbol_price_changes],
    ids=lambda q: q.__name__,
)
def test_per_symbol_windows_are_split_by_chunk(spark, sf0001, query):
    plan = _static_plan(spark, lambda: query(spark, sf0001))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(s#" in plan and "__chunk" in plan


def test_parse_is_one_codegen_stage_and_one_parse(spark, sf0001):
    plan = _static_plan(spark, lambda: reports.flatten_trades(spark, sf0001))
    assert plan.count("parseJson") == 1
    assert "*(" in plan


def test_view_scans_read_only_needed_columns(spark, sf0001):
    df = reports.daily_range_by_exchange(spark, sf0001)
    plan = _plan(df)
    assert "ReadSchema: struct<p:double,exchange:string,t:bigint>" in plan


def test_offset_replay_pushes_ranges_to_the_scan(spark, sf0001):
    feed = read_table(spark, sf0001, "feed_messages")
    plan = _plan(feed_jobs.replay_offset_range(feed, {0: (1, 10)}))
    assert "PushedFilters: [IsNotNull(partition), IsNotNull(offset), EqualTo(partition,0)" in plan or (
        "PushedFilters" in plan and "GreaterThanOrEqual(offset,1)" in plan
    )
    assert envelopes.flatten_trades(feed.limit(0)).count() == 0
