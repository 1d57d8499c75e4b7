"""Batch and serving jobs: exactly-once appends, replays, resumes and snapshot swaps."""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.landing import land_feed
from tests.sql_check import assert_same_rows
from tradelane.operators import envelopes, feed_health, views
from tradelane.plans import batch_jobs, feed_jobs, jobs, reports
from tradelane.schemas import MASTER, MASTER_COLUMNS
from tradelane.sources import storage
from tradelane.sources.feed import read_feed_stream, read_table


def _bag_equal(a, b, cols):
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _new_master(spark, rows):
    return jobs.master_from(spark, rows)


def test_ingest_appends_each_trade_once_across_restarts(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="ingest-")
    landing = os.path.join(work, "landing")
    source = os.path.join(odd_dir, "feed_messages.parquet")
    master_rows = read_table(spark, odd_dir, "trade_master")
    table = _new_master(spark, master_rows)
    ck, qloc = os.path.join(work, "ck"), os.path.join(work, "q")

    def run():
        stream = read_feed_stream(spark, landing, "*.parquet", max_files_per_trigger=1)
        return batch_jobs.batch_ingest(spark, stream, table, "quarantine_" + table, qloc, ck)

    land_feed(source, landing, parts=4, last=2)
    run()
    land_feed(source, landing, parts=4, first=2)
    after = run()
    again = run()
    new_rows = batch_jobs.master_rows(envelopes.flatten_trades(read_table(spark, odd_dir, "feed_messages")))
    expected = master_rows.select(*MASTER_COLUMNS).unionByName(new_rows)
    assert after.count() == expected.count()
    assert _bag_equal(after, expected, MASTER_COLUMNS)
    assert again.count() == expected.count()
    assert new_rows.where(F.col("crypto_pair") == "None").count() == 0


def test_replayed_batch_rewrites_its_own_folder(spark, odd_dir):
    table = _new_master(spark, read_table(spark, odd_dir, "trade_master").limit(0))
    feed = read_table(spark, odd_dir, "feed_messages")
    quarantine = "q_" + table
    storage.create_table_if_absent(spark, quarantine, batch_jobs.QUARANTINE_DDL, tempfile.mkdtemp(prefix="q-"))
    batch_jobs.ingest_records(spark, feed, table, quarantine, "ingest-x-000000000001")
    batch_jobs.ingest_records(spark, feed, table, quarantine, "ingest-x-000000000001")
    assert spark.table(table).count() == envelopes.flatten_trades(feed).count()


def test_rebuild_views_sorted_and_empty_master(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="views-")
    master = read_table(spark, odd_dir, "trade_master")
    paths = batch_jobs.rebuild_views(spark, master, root)
    hourly = spark.read.parquet(paths["hourly_volume"]).toPandas()
    keys = list(zip(hourly["date"], hourly["hour"], hourly["s"].fillna("")))
    assert keys == sorted(keys)
    assert_same_rows(spark.read.parquet(paths["pair_means"]), views.pair_means(master).toPandas())
    empty_root = tempfile.mkdtemp(prefix="views-empty-")
    empty = spark.createDataFrame([], MASTER)
    empty_paths = batch_jobs.rebuild_views(spark, empty, empty_root)
    for name, path in empty_paths.items():
        stored = spark.read.parquet(path)
        assert stored.count() == 0
        assert stored.dtypes == spark.createDataFrame([], batch_jobs.VIEW_KEYS[name][0]).dtypes


def test_incremental_range_equals_full_recompute(spark, odd_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="range-"), "view")
    master = read_table(spark, odd_dir, "trade_master")
    batch_jobs.store_daily_range(spark, master, path)
    untouched_before = spark.read.parquet(path).toPandas()
    new_rows = batch_jobs.master_rows(envelopes.flatten_trades(read_table(spark, odd_dir, "feed_messages")))
    got = batch_jobs.refresh_daily_range(spark, path, new_rows)
    expected = views.daily_range_by_exchange(master.select(*MASTER_COLUMNS).unionByName(new_rows))
    assert_same_rows(got.select("date", "s", "max_price", "min_price"), expected.toPandas())
    touched = {r.date for r in views.daily_range_by_exchange(new_rows).select("date").distinct().collect()}
    kept = untouched_before[~untouched_before["date"].isin(touched)]
    assert len(kept) > 0 or not len(untouched_before)


def test_partitioned_master_reads_one_day(spark, odd_dir):
    path = tempfile.mkdtemp(prefix="by-date-")
    master = read_table(spark, odd_dir, "trade_master")
    stored = batch_jobs.partition_master_by_date(spark, master, path)
    assert stored.count() == master.count()
    day = stored.select("date").first()["date"]
    one_day = spark.read.parquet(path).where(F.col("date") == day)
    expected = views.with_time_buckets(master).where(F.col("date") == day)
    assert one_day.count() == expected.count()


def test_normalize_swaps_atomically(spark, odd_dir):
    master = read_table(spark, odd_dir, "trade_master")
    table = _new_master(spark, master)
    out = batch_jobs.normalize_master_pairs(spark, table)
    assert out.count() == master.count()
    assert out.where(F.col("crypto_pair") == "None").count() == 0
    assert out.where(F.col("crypto_pair") == "none").count() == master.where(F.col("crypto_pair") == "none").count()


def test_create_master_table_keeps_existing_rows(spark, odd_dir):
    location = tempfile.mkdtemp(prefix="master-")
    table = jobs.unique_name("m")
    storage.create_master_table(spark, table, location, "avro")
    storage.append_rows(spark, read_table(spark, odd_dir, "trade_master"), table)
    storage.create_master_table(spark, table, location, "avro")
    assert spark.table(table).count() == read_table(spark, odd_dir, "trade_master").count()
    schema = [(r.col_name, r.data_type, r.position) for r in storage.table_schema_rows(spark, table).collect()]
    assert schema == [("p", "double", 0), ("exchange", "string", 1), ("crypto_pair", "string", 2), ("t", "bigint", 3), ("v", "double", 4)]


def _drop_folder(rows_by_file):
    folder = tempfile.mkdtemp(prefix="drop-")
    schema = pa.schema([("date", pa.date32()), ("hour", pa.int32()), ("s", pa.string()), ("sum_v", pa.float64())])
    for name, rows in rows_by_file.items():
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, name))
    return folder


def test_drain_resumes_without_repeats(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="drain-")
    feed = read_table(spark, odd_dir, "feed_messages")
    feed_jobs.drain_runs(spark, feed, f"{work}/out", f"{work}/state", cap=1000, max_runs=2)
    drained = feed_jobs.drain_runs(spark, feed, f"{work}/out", f"{work}/state", cap=1000)
    trades = envelopes.flatten_trades(feed)
    assert drained.count() == trades.count()
    numbered = feed_health.ingest_batches(envelopes.parse_records(feed), batch_size=1000)
    expected_runs = numbered.select("partition", "offset", (F.col("batch_no") + 1).alias("run_no"))
    check = drained.alias("d").join(expected_runs.alias("e"), ["partition", "offset"]).where(F.col("d.run_no") != F.col("e.run_no"))
    assert check.count() == 0


def test_drain_takes_what_arrives_after_its_last_run(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="drain-more-")
    feed = read_table(spark, odd_dir, "feed_messages").dropDuplicates(["partition", "offset"])
    middle = feed.selectExpr("percentile_approx(unix_micros(timestamp), 0.5)").first()[0]
    early = feed.where(F.unix_micros("timestamp") < middle)
    first = feed_jobs.drain_runs(spark, early, f"{work}/out", f"{work}/state", cap=500)
    runs_before = first.agg(F.max("run_no")).first()[0]
    drained = feed_jobs.drain_runs(spark, feed, f"{work}/out", f"{work}/state", cap=500)
    columns = ["partition", "offset", "pos", "p", "s", "t", "v"]
    assert _bag_equal(drained, envelopes.flatten_trades(feed), columns)
    late = drained.join(feed.select("partition", "offset", "timestamp"), ["partition", "offset"])
    assert late.where((F.unix_micros("timestamp") >= middle) & (F.col("run_no") <= runs_before)).count() == 0


def test_replacing_writes_do_not_depend_on_session_settings(spark, odd_dir):
    path = tempfile.mkdtemp(prefix="by-date-again-")
    master = read_table(spark, odd_dir, "trade_master")
    for mode in ("static", "dynamic"):
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        batch_jobs.partition_master_by_date(spark, master, path)
        assert batch_jobs.partition_master_by_date(spark, master.limit(7), path).count() == 7
        assert batch_jobs.partition_master_by_date(spark, master.limit(0), path).count() == 0
        relayed = feed_jobs.relay_feed(spark, read_table(spark, odd_dir, "feed_messages"), f"{path}-relay-{mode}")
        assert relayed.count() > 0


def test_ingest_batches_numbering(spark, odd_dir):
    parsed = envelopes.parse_records(read_table(spark, odd_dir, "feed_messages"))
    numbered = feed_health.ingest_batches(parsed, batch_size=10).toPandas().sort_values("seq")
    assert list(numbered["seq"]) == list(range(len(numbered)))
    sizes = numbered.groupby("batch_no").size()
    assert (sizes.iloc[:-1] == 10).all() and sizes.iloc[-1] <= 10


def test_relay_publishes_valid_records_to_both_topics(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="relay-")
    feed = read_table(spark, odd_dir, "feed_messages")
    relayed = feed_jobs.relay_feed(spark, feed, out)
    parsed = envelopes.parse_records(feed)
    valid = parsed.where(F.col("reject_reason").isNull()).count()
    assert relayed.count() == 2 * valid
    assert {r.topic for r in relayed.select("topic").distinct().collect()} == {"speed_topic", "batch_topic"}
    joined = relayed.join(feed.select("partition", "offset", F.col("value").alias("orig")), ["partition", "offset"])
    assert joined.where(F.col("value") != F.col("orig")).count() == 0


@pytest.fixture(scope="module")
def feed_folder(spark, odd_dir):
    """The odd tables with the feed as a folder of several files."""
    folder = tempfile.mkdtemp(prefix="feed-folder-")
    land_feed(os.path.join(odd_dir, "feed_messages.parquet"), f"{folder}/feed_messages.parquet", 3)
    read_table(spark, odd_dir, "trade_master").write.parquet(f"{folder}/trade_master.parquet")
    return folder


def test_stream_of_new_highs_follows_a_folder_of_files(spark, odd_dir, feed_folder):
    records = jobs.stream_new_highs_lows(spark, feed_folder)
    assert records.count() > 0
    assert _bag_equal(records, jobs.stream_new_highs_lows(spark, odd_dir), records.columns)


def test_stream_of_price_changes_follows_a_folder_of_files(spark, feed_folder):
    changes = jobs.stream_price_changes(spark, feed_folder)
    assert changes.count() > 0
    assert _bag_equal(changes, reports.price_changes(spark, feed_folder), changes.columns)


def test_stream_quarantine_follows_a_folder_of_files(spark, feed_folder):
    parsed = envelopes.parse_records(read_table(spark, feed_folder, "feed_messages"))
    quarantined = jobs.stream_quarantine(spark, feed_folder)
    assert _bag_equal(quarantined, envelopes.quarantine(parsed), quarantined.columns)


def test_stream_of_trades_follows_a_folder_of_files(spark, feed_folder):
    trades = jobs.stream_trades(spark, feed_folder)
    assert _bag_equal(trades, envelopes.flatten_trades(read_table(spark, feed_folder, "feed_messages")), trades.columns)


def test_drain_runs_cost_no_spark_jobs_of_their_own(spark, odd_dir):
    work, context = tempfile.mkdtemp(prefix="drain-jobs-"), spark.sparkContext
    feed = read_table(spark, odd_dir, "feed_messages")
    started = []
    for cap in (1000, 100):
        context.setJobGroup(f"drain-{cap}", "drain")
        drained = feed_jobs.drain_runs(spark, feed, f"{work}/{cap}", f"{work}/state-{cap}", cap)
        started.append(len(context.statusTracker().getJobIdsForGroup(f"drain-{cap}")))
        context.setLocalProperty("spark.jobGroup.id", None)
    runs = drained.agg(F.max("run_no")).first()[0]
    assert runs > 20 and started[1] < started[0] + runs / 2


def test_drain_redoes_a_run_that_stopped_before_its_commit(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="drain-again-")
    feed = read_table(spark, odd_dir, "feed_messages")
    feed_jobs.drain_runs(spark, feed, f"{work}/out", f"{work}/state", cap=1000, max_runs=2)
    os.rename(f"{work}/state/committed/run_no=2", f"{work}/never-committed")
    drained = feed_jobs.drain_runs(spark, feed, f"{work}/out", f"{work}/state", cap=1000)
    assert _bag_equal(drained, envelopes.flatten_trades(feed), ["partition", "offset", "pos", "p", "s", "t", "v"])
