"""Dated ingest: every record once, offsets without gaps, and runs that failed are done again."""

from __future__ import annotations

import datetime
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tradelane.operators import envelopes
from tradelane.plans import batch_jobs, ingest_ledger, jobs
from tradelane.sources import storage
from tradelane.sources.feed import read_table


def _brute_force(feed):
    """The runs by definition: a record's run is the least date of it and all later offsets."""
    runs = defaultdict(list)
    by_partition = defaultdict(list)
    for r in feed.select("topic", "partition", "offset", F.date_format("timestamp", "yyyy-MM-dd").alias("day")).collect():
        by_partition[r.topic, r.partition].append((r.offset, r.day))
    for key, records in by_partition.items():
        least = "9999"
        for offset, day in sorted(records, reverse=True):
            least = min(least, day)
            runs[least, *key].append(offset)
    return {key: (len(offsets), max(offsets) + 1) for key, offsets in runs.items()}


def test_runs_cover_every_record_once(spark, odd_dir, monkeypatch):
    work, master = tempfile.mkdtemp(prefix="ledger-"), jobs.unique_name("master")
    storage.create_master_table(spark, master, f"{work}/master")
    feed = read_table(spark, odd_dir, "feed_messages")
    # A second topic with the same offsets, and some times that step back.
    other = feed.withColumn("topic", F.lit("other")).withColumn(
        "timestamp", F.when(F.col("offset") % 7 == 0, F.col("timestamp") - F.expr("INTERVAL 2 DAYS")).otherwise(F.col("timestamp"))
    )
    feed = feed.unionByName(other)
    args = (master, jobs.unique_name("quarantine"), f"{work}/quarantine", f"{work}/ledger")
    days = sorted(r[0] for r in feed.select(F.to_date("timestamp")).distinct().collect())

    ingest_ledger.ingest_due(spark, feed, *args, through=days[1])
    with monkeypatch.context() as broken:  # the run ends after its tables are written, before it commits
        broken.setattr(ingest_ledger, "with_run_date", _fails_on_checked_rows(ingest_ledger.with_run_date))
        with pytest.raises(RuntimeError):
            ingest_ledger.ingest_due(spark, feed, *args, through=days[2])
    ledger = ingest_ledger.ingest_due(spark, feed, *args)
    assert ingest_ledger.ingest_due(spark, feed, *args).count() == ledger.count()

    rows = ledger.collect()
    expected = _brute_force(feed)
    assert {(str(r.run_date), r.topic, r.partition): (r.records, r.end_offset) for r in rows} == expected
    ends = {}
    for r in sorted(rows, key=lambda r: (r.topic, r.partition, r.run_date)):
        assert r.start_offset == ends.get((r.topic, r.partition), r.start_offset)
        ends[r.topic, r.partition] = r.end_offset
    parsed = envelopes.parse_records(feed)
    trades = batch_jobs.master_rows(envelopes.accepted_trades(parsed))
    stored = spark.table(master)
    assert stored.exceptAll(trades).isEmpty() and trades.exceptAll(stored).isEmpty()
    assert sum(r.trades for r in rows) == stored.count()
    assert sum(r.rejected_records for r in rows) == envelopes.rejected_records(parsed).count()
    assert sum(r.rejected_trades for r in rows) == envelopes.rejected_trades(parsed).count()
    assert spark.table(args[1]).count() == envelopes.quarantine(parsed).count()
    assert days[0] == min(r.run_date for r in rows) and isinstance(days[0], datetime.date)


def _fails_on_checked_rows(with_run_date):
    def wrapped(rows, runs):
        if "kind" in rows.columns:
            raise RuntimeError("stopped before the commit")
        return with_run_date(rows, runs)

    return wrapped
