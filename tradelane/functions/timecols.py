"""Time columns built from epoch milliseconds without relying on the session time zone.

Trade times are rounded to the nearest second with halves going to the even
second, so 23:59:59.500 lands on the next day. All arithmetic is integral,
which keeps the rounding exact for any epoch value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MS_PER_DAY = 86_400_000


def rounded_epoch_seconds(t_ms: Column) -> Column:
    """Epoch seconds of ``t_ms`` rounded to the nearest second, ties to even."""
    rem = F.pmod(t_ms, F.lit(1000))
    secs = (t_ms - rem) / F.lit(1000)
    secs = secs.cast("long")
    bump = (rem > 500) | ((rem == 500) & (F.pmod(secs, F.lit(2)) == 1))
    return secs + F.when(bump, F.lit(1)).otherwise(F.lit(0))


def ntz_from_seconds(secs: Column) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ of epoch seconds."""
    return F.timestamp_add("SECOND", secs, F.expr(EPOCH_NTZ))


def ntz_from_micros(micros: Column) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ of epoch microseconds."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH_NTZ))


def ntz_from_millis(t_ms: Column) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ of epoch milliseconds, to the millisecond."""
    return ntz_from_micros(t_ms * F.lit(1000))


def local_wall_clock(utc_ntz: Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` of a UTC wall-clock time."""
    if zone in ("UTC", "Etc/UTC", "Z", "+00:00"):
        return utc_ntz
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ntz)


def rounded_trade_time(t_ms: Column, zone: str = "UTC") -> Column:
    """Trade time rounded to the second as wall-clock time in ``zone``."""
    return local_wall_clock(ntz_from_seconds(rounded_epoch_seconds(t_ms)), zone)


def utc_date_of_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds (exact integer arithmetic)."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP column."""
    return F.unix_millis(ts)

