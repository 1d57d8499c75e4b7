"""Jobs run over a folder of tables (``<folder>/<table>.parquet``).

Each writes only to a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and returns what it stored, read back.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelane.operators import envelopes, forecast, markets, ordered, ticks, views
from tradelane.plans import batch_jobs, feed_jobs, ingest_ledger, reports, serving
from tradelane.plans.concurrent import run_together
from tradelane.schemas import DAILY_RANGE, HOURLY_VOLUME, MASTER_COLUMNS
from tradelane.session import new_work_dir
from tradelane.sources import connectors, storage
from tradelane.sources.feed import read_feed_stream, read_feed_table, read_table
from tradelane.sources.versioned import MAX_ROWS, VersionedTable, file_name
from tradelane.streaming import feed_stream, price_bars, price_records, price_tracker

# A pattern, so that the stream takes both a single file of this name and a folder of files.
FEED_FILES = "feed_messages.parque[t]"


def unique_name(prefix: str) -> str:
    """A catalog table name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def feed_as_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's landed feed records followed as a stream from the first record."""
    return read_feed_stream(spark, f"{folder.rstrip('/')}/{FEED_FILES}")


def topic_partitions(spark: SparkSession, folder: str) -> int:
    """How many partitions the feed's topic has."""
    return read_feed_table(spark, folder).select("partition").distinct().count()


def _stored(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    path = new_work_dir(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Store the feed records whose value is no usable JSON object, with a reason; returns them."""
    return _stored(spark, reports.rejected_messages(spark, folder), "rejected-messages")


def trade_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Store the trade elements that fail validation, with a reason; returns them."""
    return _stored(spark, reports.trade_quarantine(spark, folder), "trade-quarantine")


def price_outliers(spark: SparkSession, folder: str, factor: float = 2.0) -> DataFrame:
    """Trades far from their symbol's median price of the day; the feed is parsed once and its trades stored."""
    return ticks.price_outliers(_stored(spark, reports.flatten_trades(spark, folder), "trades"), factor)


def order_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Volume driven by buyers and by sellers per symbol and hour; the feed is parsed once and its trades stored."""
    feed = read_feed_table(spark, folder)
    trades = envelopes.accepted_trades(envelopes.parse_records(feed)).select("s", "p", "t", "v", *envelopes.ARRIVAL_ORDER)
    return ticks.order_flow(_stored(spark, trades, "order-flow"), ordered.chunk_width(feed))


def volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each exchange's hourly volume over the last week of the master, forecast from the time before."""
    return forecast.volume_forecast(_stored(spark, reports.hourly_volume(spark, folder), "hourly-volume"))


def rebuild_views(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the four views from one scan of the master; returns view 0 read back."""
    root = new_work_dir(spark, "views")
    paths = batch_jobs.rebuild_views(spark, read_table(spark, folder, "trade_master"), root)
    return storage.read_view(spark, paths["hourly_volume"], HOURLY_VOLUME)


def view_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """View 2 written under its declared schema and read back."""
    path = new_work_dir(spark, "view") + "/daily_range_by_exchange"
    view = views.daily_range_by_exchange(read_table(spark, folder, "trade_master"))
    return batch_jobs.view_roundtrip(spark, view, path, "daily_range_by_exchange")


def partitioned_master(spark: SparkSession, folder: str) -> DataFrame:
    """The master stored split by rounded UTC date, read back."""
    path = new_work_dir(spark, "master-by-date")
    return batch_jobs.partition_master_by_date(spark, read_table(spark, folder, "trade_master"), path)


def avro_master_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The master kept in an Avro table created from its declared schema, read back."""
    location = new_work_dir(spark, "master-avro")
    table = unique_name("master_avro")
    return batch_jobs.avro_master_roundtrip(spark, read_table(spark, folder, "trade_master"), table, location)


def create_master_table(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Ensure a master table exists (twice: the second call leaves it untouched); returns its columns."""
    location = new_work_dir(spark, "master")
    table = unique_name("master")
    storage.create_master_table(spark, table, location, fmt)
    storage.append_rows(spark, read_table(spark, folder, "trade_master"), table)
    storage.create_master_table(spark, table, location, fmt)
    return storage.table_schema_rows(spark, table)


def incremental_daily_range(spark: SparkSession, folder: str) -> DataFrame:
    """Store view 2 over the master, then fold in the feed's accepted trades date by date."""
    path = new_work_dir(spark, "daily-range") + "/daily_range_by_exchange"
    batch_jobs.store_daily_range(spark, read_table(spark, folder, "trade_master"), path)
    new_rows = batch_jobs.master_rows(
        envelopes.accepted_trades(envelopes.parse_records(read_feed_table(spark, folder)))
    )
    return batch_jobs.refresh_daily_range(spark, path, new_rows).to(DAILY_RANGE)


def load_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the rows of the files not loaded yet, then record every file's state; returns that record."""
    work = new_work_dir(spark, "file-load")
    return serving.load_listed_files(spark, read_table(spark, folder, "view_files"), f"{work}/rows", f"{work}/files")


def catalog_table(spark: SparkSession, folder: str, database: str = "tradelane_ref", table: str = "nation") -> DataFrame:
    """The nation table saved under a database in the catalog and read back by name."""
    nation = read_table(spark, folder, "nation")
    saved = connectors.save_catalog_table(spark, nation, database, table, new_work_dir(spark, "catalog"))
    if database not in connectors.list_databases(spark):
        raise RuntimeError(f"database {database} is missing from the catalog")
    return saved


def feed_relay(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid feed message fanned out to the speed and batch topic folders."""
    out = new_work_dir(spark, "relay")
    return feed_jobs.relay_feed(spark, read_feed_table(spark, folder), out)


def resumable_drain(spark: SparkSession, folder: str, cap: int = 5000) -> DataFrame:
    """The feed drained in runs of at most ``cap`` counted envelopes, with each trade's run."""
    work = new_work_dir(spark, "drain")
    return feed_jobs.drain_runs(spark, read_feed_table(spark, folder), f"{work}/out", f"{work}/state", cap)


def stream_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted trades delivered by a checkpointed stream over the feed."""
    work = new_work_dir(spark, "stream-trades")
    return feed_stream.stream_trades(
        spark, feed_as_stream(spark, folder), f"{work}/trades", f"{work}/quarantine", f"{work}/checkpoint"
    )


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine a checkpointed stream over the feed fills."""
    work = new_work_dir(spark, "stream-quarantine")
    return feed_stream.stream_quarantine(
        spark, feed_as_stream(spark, folder), f"{work}/trades", f"{work}/quarantine", f"{work}/checkpoint"
    )


def stream_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """View 0 kept current by a stateful stream over the feed."""
    work = new_work_dir(spark, "stream-hourly")
    return feed_stream.stream_hourly_volume(
        spark, feed_as_stream(spark, folder), f"{work}/hourly_volume", f"{work}/checkpoint"
    )


def stream_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked price changes emitted by the stateful streaming tracker."""
    work = new_work_dir(spark, "stream-changes")
    return price_tracker.stream_price_changes(
        spark,
        feed_as_stream(spark, folder),
        f"{work}/changes",
        f"{work}/checkpoint",
        partitions=topic_partitions(spark, folder),
    )


def stream_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute price bars kept current by a checkpointed stream over the feed."""
    work = new_work_dir(spark, "price-bars")
    return price_bars.stream_price_bars(spark, feed_as_stream(spark, folder), f"{work}/bars", f"{work}/checkpoint")


def stream_new_highs_lows(spark: SparkSession, folder: str) -> DataFrame:
    """Trades that break their symbol's highest or lowest price so far, from a stream that starts at the master."""
    work = new_work_dir(spark, "new-highs-lows")
    return price_records.stream_new_highs_lows(
        spark,
        feed_as_stream(spark, folder),
        read_table(spark, folder, "trade_master"),
        f"{work}/records",
        f"{work}/checkpoint",
        partitions=topic_partitions(spark, folder),
    )


def scheduled_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """All daily runs due over the folder's feed, into a new master table; returns the ledger of the runs."""
    work, master = new_work_dir(spark, "scheduled-ingest"), unique_name("master")
    storage.create_master_table(spark, master, f"{work}/master")
    return ingest_ledger.ingest_due(
        spark, read_feed_table(spark, folder), master, unique_name("quarantine"), f"{work}/quarantine", f"{work}/ledger"
    )


def live_market_overview(spark: SparkSession, folder: str, master_table: str, live_table: str) -> DataFrame:
    """Feed ``master_table`` and ``live_table`` from one stream, then join both; returns the overview."""
    work = new_work_dir(spark, "market-overview")
    live = price_tracker.speed_layer(
        spark,
        feed_as_stream(spark, folder),
        live_table,
        f"{work}/quarantine",
        f"{work}/checkpoint",
        partitions=topic_partitions(spark, folder),
        master_table=master_table,
    )
    return markets.market_overview(live, spark.table(master_table))


def console_preview(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """Print parsed trades and the hourly view for people watching a run; returns the view."""
    stream = envelopes.flatten_trades(feed_as_stream(spark, folder))
    feed_stream.console_preview_stream(stream, new_work_dir(spark, "preview") + "/checkpoint", rows)
    hourly = views.hourly_volume(read_table(spark, folder, "trade_master"))
    hourly.orderBy("date", "hour", "s").show(rows, truncate=False)
    return hourly


def ingest_while_compacting(
    spark: SparkSession, folder: str, master: VersionedTable, appends: int = 12, max_rows: int = MAX_ROWS
) -> DataFrame:
    """Append the folder's feed to ``master`` in many small steps while its small files are merged.

    The records are taken by arrival time. Returns, for each date of the final table, its
    rows, their volume and the files that hold them.
    """
    accepted = envelopes.accepted_trades(envelopes.parse_records(read_feed_table(spark, folder)))
    trades = _stored(spark, accepted.select("p", "s", "t", "v", "timestamp"), "accepted-trades")
    micros = F.unix_micros("timestamp")
    first, last = trades.agg(F.min(micros), F.max(micros)).first()
    finished = threading.Event()

    def ingest() -> None:
        try:
            for step in range(appends if first is not None else 0):
                due = F.floor((micros - first) * appends / (last - first + 1)) == step
                rows = views.with_time_buckets(batch_jobs.master_rows(trades.where(due)))
                master.append(rows.select(*MASTER_COLUMNS, "date"), "feed", step)
        finally:
            finished.set()

    def compact() -> None:
        while not finished.is_set():
            if not master.compact(max_rows):
                finished.wait(1)

    run_together(ingest, compact)
    master.compact(max_rows)
    master.remove_replaced()
    by_file = master.read().groupBy("date", file_name().alias("name")).agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("v"))
    return by_file.groupBy("date").agg(
        F.sum("n").alias("rows"), F.sum("v").alias("sum_v"), F.count(F.lit(1)).alias("files")
    )


def master_from(spark: SparkSession, master: DataFrame, fmt: str = "parquet") -> str:
    """A new master table holding ``master``'s rows; returns its name."""
    table = unique_name("master")
    location = new_work_dir(spark, "master")
    storage.create_master_table(spark, table, location, fmt)
    storage.write_table_batch(spark, master.select(*MASTER_COLUMNS), table, "base")
    return table


def batch_ingest_into(spark: SparkSession, folder: str, master_table: str) -> DataFrame:
    """Ingest the folder's feed into ``master_table`` from a fresh checkpoint; returns the master."""
    work = new_work_dir(spark, "ingest")
    return batch_jobs.batch_ingest(
        spark,
        feed_as_stream(spark, folder),
        master_table,
        unique_name("quarantine"),
        f"{work}/quarantine",
        f"{work}/checkpoint",
    )


def batch_refresh_into(spark: SparkSession, folder: str, master_table: str) -> DataFrame:
    """Ingest the folder's feed into ``master_table``, then rebuild the views; returns view 0."""
    work = new_work_dir(spark, "refresh")
    return batch_jobs.batch_refresh(
        spark,
        feed_as_stream(spark, folder),
        master_table,
        unique_name("quarantine"),
        f"{work}/quarantine",
        f"{work}/checkpoint",
        f"{work}/views",
    )


def stream_master_append_into(spark: SparkSession, folder: str, master_table: str) -> DataFrame:
    """Append the feed's accepted trades to ``master_table`` as a stream; returns the master."""
    work = new_work_dir(spark, "stream-master")
    return feed_stream.stream_master_append(
        spark,
        feed_as_stream(spark, folder),
        master_table,
        unique_name("quarantine"),
        f"{work}/quarantine",
        f"{work}/checkpoint",
    )


def speed_layer_into(spark: SparkSession, folder: str, live_table: str) -> DataFrame:
    """Run the speed job over the folder's feed against ``live_table``; returns the table."""
    work = new_work_dir(spark, "speed")
    return price_tracker.speed_layer(
        spark,
        feed_as_stream(spark, folder),
        live_table,
        f"{work}/quarantine",
        f"{work}/checkpoint",
        partitions=topic_partitions(spark, folder),
    )


def price_change_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked price changes of the folder's feed, with their arrival keys."""
    feed = read_feed_table(spark, folder)
    trades = envelopes.accepted_trades(envelopes.parse_records(feed))
    return ticks.price_changes(trades, chunk_seconds=ordered.chunk_width(feed))



# DuckDB statements of what the storage round trips return, over the given tables.
MASTER_ROWS_SQL = "SELECT p, exchange, crypto_pair, t, v FROM trade_master"

MASTER_BY_DATE_SQL = """
SELECT p, exchange, crypto_pair, t, v,
       CAST(make_timestamp((t // 1000 + CASE WHEN t % 1000 > 500 OR (t % 1000 = 500 AND (t // 1000) % 2 = 1)
                                            THEN 1 ELSE 0 END) * 1000000) AS DATE) AS date
FROM trade_master
"""

NATION_SQL = "SELECT n_nationkey, n_name, n_regionkey FROM nation"

MASTER_SCHEMA_SQL = """
SELECT * FROM (VALUES ('p', 'double', 0), ('exchange', 'string', 1), ('crypto_pair', 'string', 2),
                      ('t', 'bigint', 3), ('v', 'double', 4)) AS c(col_name, data_type, position)
"""
