"""Order-dependent window results that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to a
single task. One symbol can hold a third of the feed, so these helpers split
each key into *chunks* of its ordering (for example one hour of arrival time):

1. the window runs per ``(key, chunk)``, so a hot key spreads over many tasks;
2. a small per-``(key, chunk)`` table carries what a chunk needs from the
   chunks before it (the last row, a running maximum, a row count). It is a
   grouped aggregate, so each input partition sends at most one row per
   ``(key, chunk)`` through the shuffle;
3. the carry is joined back on ``(key, chunk)``. The big side is already
   hash-partitioned on those columns by the window, so it is not shuffled again,
   and adaptive execution broadcasts the carry table when its measured size is
   small (its size grows with keys x chunks, not with trades).

The chunk column must be non-decreasing in the ordering within a key, which
holds for any floor of the leading order column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default chunk width for arrival-time chunks, in seconds.
DEFAULT_CHUNK_SECONDS = 3600


# Rows that the busiest chunk should hold, over all keys.
CHUNK_ROWS = 200_000


def chunk_width(records: DataFrame, rows: int = CHUNK_ROWS, seconds: Column | None = None) -> int:
    """Seconds that hold about ``rows`` records where the ordering time is busiest.

    The time is ``seconds`` since the epoch, by default that of the record ``timestamp``.
    Reads only that column: one partial aggregate with a row per minute. At most a day, at
    least a second.
    """
    seconds = F.unix_seconds("timestamp") if seconds is None else seconds
    peak = records.groupBy(F.floor(seconds / 60).alias("minute")).count().agg(F.max("count")).first()[0] or 1
    return max(1, min(86_400, 60 * rows // peak))


def time_chunk(ts: Column, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> Column:
    """Chunk number of a TIMESTAMP: whole ``chunk_seconds`` since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(chunk_seconds * 1_000_000)).cast("long")


def number_chunk(value: Column, width: int) -> Column:
    """Chunk number of an integer ordering column such as an offset."""
    return F.floor(value / F.lit(width)).cast("long")


def _join_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Left equi-join on ``cols`` (key columns must not be null).

    Plain equality keeps the join keys identical to the window's partitioning,
    so the large side is not shuffled a second time.
    """
    return left.join(right, on=list(cols), how="left")


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    chunk: str,
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + v`` for each value: the value of the row just before, within ``keys``.

    The first row of a key gets nulls. Order columns must make rows unique within a key.
    """
    keys = list(keys)
    part = keys + [chunk]
    w = Window.partitionBy(*part).orderBy(*order)
    lagged = df.select(
        "*",
        *[F.lag(v).over(w).alias(f"__lag_{v}") for v in values],
        F.lag(F.lit(1)).over(w).isNull().alias("__first_in_chunk"),
    )
    # Each chunk's last row, aggregated partially on the map side: the shuffle
    # carries at most one row per (key, chunk) from each input partition.
    tails = df.groupBy(*part).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("__tail"))
    by_chunk = (Window.partitionBy(*keys) if keys else Window).orderBy(chunk)
    carry = tails.select(*part, F.lag("__tail").over(by_chunk).alias("__carry"))
    joined = _join_on(lagged, carry, part)
    return joined.select(
        *df.columns,
        *[
            F.when(F.col("__first_in_chunk"), F.col("__carry")[v])
            .otherwise(F.col(f"__lag_{v}"))
            .alias(prefix + v)
            for v in values
        ],
    )


def last_known(
    df: DataFrame, keys: Sequence[str], chunk: str, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add ``name``: the last ``value`` that is not null, at or before each row, within ``keys``.

    This is an as-of join once both sides are stacked: the right side's rows carry the
    value and sort before the left side's at the same place.
    """
    keys = list(keys)
    part = keys + [chunk]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = df.select("*", F.last(value, ignorenulls=True).over(w).alias("__inner_last"))
    known = F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("__value")))
    tails = df.groupBy(*part).agg(F.max(known)["__value"].alias("__tail"))
    before = (
        (Window.partitionBy(*keys) if keys else Window)
        .orderBy(chunk)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = tails.select(*part, F.last("__tail", ignorenulls=True).over(before).alias("__carry_last"))
    joined = _join_on(inner, carry, part)
    return joined.select(*df.columns, F.coalesce("__inner_last", "__carry_last").alias(name))


def prior_max(
    df: DataFrame,
    keys: Sequence[str],
    chunk: str,
    order: Sequence[str],
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows strictly before, within ``keys``."""
    keys = list(keys)
    part = keys + [chunk]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = df.select("*", F.max(value).over(w).alias("__inner_max"))
    chunk_max = df.groupBy(*part).agg(F.max(value).alias("__chunk_max"))
    before = (
        (Window.partitionBy(*keys) if keys else Window)
        .orderBy(chunk)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = chunk_max.select(*part, F.max("__chunk_max").over(before).alias("__carry_max"))
    joined = _join_on(inner, carry, part)
    return joined.select(*df.columns, F.greatest("__inner_max", "__carry_max").alias(name))


def row_index(
    df: DataFrame,
    keys: Sequence[str],
    chunk: str,
    order: Sequence[str],
    name: str,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` within ``keys``."""
    keys = list(keys)
    part = keys + [chunk]
    w = Window.partitionBy(*part).orderBy(*order)
    inner = df.select("*", (F.row_number().over(w) - 1).cast("long").alias("__inner_idx"))
    counts = df.groupBy(*part).agg(F.count(F.lit(1)).alias("__n"))
    before = (
        (Window.partitionBy(*keys) if keys else Window)
        .orderBy(chunk)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = counts.select(
        *part, F.coalesce(F.sum("__n").over(before), F.lit(0)).cast("long").alias("__carry_n")
    )
    joined = _join_on(inner, carry, part)
    return joined.select(*df.columns, (F.col("__inner_idx") + F.col("__carry_n")).alias(name))


def group_median(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """The exact median of a number in each group of ``keys``: one row per group, with ``name``.

    Equal values are counted before anything is sorted, and the counts run over steps of the
    value's magnitude, so a group that holds a third of all rows is split over many tasks.
    An even count gives the mean of the two middle values. Null values are not counted.
    """
    keys = list(keys)
    part = keys + ["__step"]
    x = F.col(value)
    # Non-decreasing in the value: about 700 steps for each doubling.
    step = (F.signum(x) * F.floor(F.log1p(F.abs(x) * 1e6) * 1000)).cast("long")
    counts = df.where(x.isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    counts = counts.withColumn("__step", step)
    steps = counts.groupBy(*part).agg(F.sum("__n").alias("__step_n"))
    group, before = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("__step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select(
        *part,
        F.coalesce(F.sum("__step_n").over(before), F.lit(0)).alias("__before"),
        "__step_n",
        F.sum("__step_n").over(group).alias("__total"),
    )
    low, high = F.expr("(__total + 1) div 2"), F.expr("__total div 2 + 1")  # places of the middle values, from 1
    middle = steps.where((F.col("__before") < high) & (F.col("__before") + F.col("__step_n") >= low)).drop("__step_n")
    running = Window.partitionBy(*part).orderBy(value)
    places = counts.join(middle, part).withColumn("__last", F.col("__before") + F.sum("__n").over(running))

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("__last") >= place) & (F.col("__last") - F.col("__n") < place), x))

    return places.groupBy(*keys).agg(((at(low) + at(high)) / 2).alias(name))
