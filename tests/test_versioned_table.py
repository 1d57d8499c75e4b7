"""The versioned table: exact file sizes after merging, and whole appends while others merge."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tradelane.plans.concurrent import run_together
from tradelane.sources.versioned import VersionedTable, file_name

SCHEMA = "x long, date date"


def _table(spark):
    return VersionedTable(spark, tempfile.mkdtemp(prefix="versioned-"), SCHEMA)


def _rows(spark, first, last, date="DATE'2024-01-01'"):
    return spark.range(first, last, numPartitions=3).select(F.col("id").alias("x"), F.expr(date).alias("date"))


def _values(table):
    return sorted(r.x for r in table.read().collect())


def test_merged_files_have_the_right_size_and_keep_every_row(spark):
    table = _table(spark)
    assert table.read().count() == 0 and table.compact(10) == 0
    table.append(_rows(spark, 0, 25))
    table.append(_rows(spark, 0, 7, "IF(id < 2, NULL, DATE'2024-01-02')"))
    table.append(_rows(spark, 20, 28))  # repeats of rows stay
    table.append(_rows(spark, 0, 0))
    before, reader = _values(table), table.read()
    assert table.compact(10) > 0
    assert _values(table) == before == sorted(r.x for r in reader.collect())
    sizes = {}
    for r in table.read().groupBy("date", file_name().alias("name")).count().collect():
        sizes.setdefault(str(r.date), []).append(r["count"])
    assert all(max(s) <= 10 and sum(n < 5 for n in s) <= 1 for s in sizes.values())
    assert {date: sum(s) for date, s in sizes.items()} == {"2024-01-01": 33, "2024-01-02": 5, "None": 2}
    assert table.compact(10) == 0
    assert table.remove_replaced() > 0 and table.remove_replaced() == 0
    assert _values(table) == before
    kept = [f for _, _, files in os.walk(table.root) for f in files if f.endswith(".parquet")]
    assert len(kept) == sum(len(s) for s in sizes.values())


def test_repeated_append_of_a_source_is_left_out(spark):
    table = _table(spark)
    assert table.append(_rows(spark, 0, 3), "feed", 0) and table.append(_rows(spark, 3, 5), "feed", 1)
    assert not table.append(_rows(spark, 3, 5), "feed", 1)
    table.compact()
    assert not VersionedTable(spark, table.root, SCHEMA).append(_rows(spark, 0, 3), "feed", 0)
    assert _values(table) == [0, 1, 2, 3, 4]


def test_appends_and_merges_at_once_lose_and_repeat_nothing(spark):
    table, seen = _table(spark), []

    def append(start):
        for first in range(start, start + 40, 10):
            table.append(_rows(spark, first, first + 10))

    def merge():
        for _ in range(4):
            table.compact(25)
            seen.append(_values(table))

    run_together(lambda: append(0), lambda: append(100), merge, merge)
    assert _values(table) == [*range(40), *range(100, 140)]
    # Readers met whole appends only.
    assert all(len(rows) == len(set(rows)) and len(rows) % 10 == 0 for rows in seen)


def test_merge_gives_way_to_another_merge(spark, monkeypatch):
    table = _table(spark)
    for first in (0, 5):
        table.append(_rows(spark, first, first + 5))
    other, store = VersionedTable(spark, table.root, SCHEMA), table._store

    def overtaken(rows):
        files = store(rows)
        assert other.compact() > 0
        return files

    monkeypatch.setattr(table, "_store", overtaken)
    assert table.compact() == 0 and _values(table) == [*range(10)]
