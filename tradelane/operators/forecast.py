"""Forecast of hourly volume per exchange from its weekly and daily rhythm."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _is_weekend(date: str) -> Column:
    return F.weekday(date) >= 5


def volume_forecast(hourly: DataFrame, days: int = 7) -> DataFrame:
    """Forecast the last ``days`` dates of an hourly volume view from the dates before them.

    ``hourly`` has ``date, hour, s, sum_v``; an hour without a row had no volume. Volumes are
    modelled as ln(1 + volume), whose mean per exchange, hour and kind of day (weekday or
    weekend) is the seasonal profile. Profiles of exchanges whose hours differ by no more
    than chance are drawn towards the exchange's overall mean (empirical Bayes). One row per
    held-out date, hour and exchange with earlier rows: ``date, hour, s, actual_v, forecast_v``.
    """
    first, last = hourly.agg(F.min("date"), F.max("date")).first()
    if last is None:
        first = last = hourly.sparkSession.sql("SELECT current_date()").first()[0]
    split = last - timedelta(days=days - 1)
    dates = [first + timedelta(days=k) for k in range((split - first).days)]
    weekends = sum(d.weekday() >= 5 for d in dates)
    lengths = {True: weekends, False: len(dates) - weekends}

    y = F.log1p(F.greatest("sum_v", F.lit(0.0)))
    seen = hourly.where(F.col("date") < F.lit(split)).groupBy("s", _is_weekend("date").alias("weekend"), "hour").agg(
        F.sum(y).alias("total"), F.sum(y * y).alias("squares")
    )
    # Every kind of day and hour, also those that an exchange never traded in.
    cells = F.array(*[
        F.struct(F.lit(weekend).alias("weekend"), F.lit(hour).alias("hour"), F.lit(n).alias("n"))
        for weekend, n in lengths.items() if n for hour in range(24)
    ] or [F.lit(None).cast("struct<weekend: boolean, hour: int, n: int>")])
    grid = seen.select("s").distinct().select("s", F.inline(cells))
    profile = grid.join(seen, ["s", "weekend", "hour"], "left").fillna(0.0, ["total", "squares"])
    profile = profile.withColumn("mean", F.col("total") / F.col("n"))
    spread = profile.groupBy("s").agg(
        (F.sum("total") / F.sum("n")).alias("level"),
        F.try_divide(F.sum(F.col("squares") - F.col("total") * F.col("mean")), F.sum(F.col("n") - 1)).alias("noise"),
        F.var_samp("mean").alias("between"),
        F.avg(1 / F.col("n")).alias("per_mean"),
    )
    signal = F.greatest(F.col("between") - F.col("noise") * F.col("per_mean"), F.lit(0.0))
    trust = F.coalesce(F.try_divide(signal, signal + F.col("noise") / F.col("n")), F.lit(0.0))
    expected = profile.join(spread, "s").select(
        "s", "weekend", "hour", (F.col("level") + trust * (F.col("mean") - F.col("level"))).alias("y")
    )
    ahead = spread.select("s", "level", F.explode(F.sequence(F.lit(split), F.lit(last))).alias("date"))
    ahead = ahead.select("s", "level", "date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    ahead = ahead.withColumn("weekend", _is_weekend("date")).join(expected, ["s", "weekend", "hour"], "left")
    forecast = F.greatest(F.expm1(F.coalesce("y", "level")), F.lit(0.0))
    actual = hourly.where(F.col("date") >= F.lit(split)).select("date", "hour", "s", F.col("sum_v").alias("actual_v"))
    return ahead.join(actual, ["date", "hour", "s"], "left").select(
        "date", "hour", "s", F.coalesce("actual_v", F.lit(0.0)).alias("actual_v"), forecast.alias("forecast_v")
    )
