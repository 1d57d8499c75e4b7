"""Department-assignment history: latest dates and current records per employee."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_dates(history: DataFrame, key: str = "emp_no") -> DataFrame:
    """Greatest start date and greatest end date per entity, taken independently."""
    return history.groupBy(key).agg(
        F.max("from_date").alias("from_date"), F.max("to_date").alias("to_date")
    )


def current_records(history: DataFrame, key: str = "emp_no") -> DataFrame:
    """Rows holding both the entity's latest start date and its latest end date.

    Ties keep every matching row; an entity whose two maxima sit on different
    rows has none. The latest dates are a partial aggregate (one small row per
    entity), and the equi-join on (entity, from_date, to_date) spreads even an
    entity with very many rows over many join keys.
    """
    latest = latest_dates(history, key)
    return history.join(latest, [key, "from_date", "to_date"], "inner").select(*history.columns)
