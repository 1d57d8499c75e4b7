"""Compare what dashboards are served with what the master trade table says."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelane.operators import views

#: Served volumes that differ from the true one by no more than this share of it are right.
TOLERANCE = 1e-9


def serving_reconciliation(master: DataFrame, serving: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Every (date, hour, s) whose served volume is wrong, with the reason; right keys have no row.

    ``issue`` is the first that fits: ``missing`` (no serving row), ``surplus`` (no such
    trades), ``repeated`` (several serving rows, which dashboards add up) or ``stale`` (another
    volume, or none). Serving rows with a null in their key form one group for equal keys.
    """
    key = ["date", "hour", "s"]
    truth = views.hourly_volume(master).withColumnRenamed("sum_v", "true_v").withColumn("is_true", F.lit(True))
    served = serving.groupBy(*key).agg(F.sum("sum_v").alias("served_v"), F.count(F.lit(1)).alias("served_rows"))
    rows, true_v, served_v = F.col("served_rows"), F.col("true_v"), F.col("served_v")
    issue = (
        F.when(rows.isNull(), "missing")
        .when(F.col("is_true").isNull(), "surplus")
        .when(rows > 1, "repeated")
        .when(served_v.isNull() | (F.abs(served_v - true_v) > tolerance * F.abs(true_v)), "stale")
    )
    # A key with a null is never true, so plain equality leaves it as surplus.
    compared = truth.join(served, key, "full").withColumn("issue", issue).where("issue IS NOT NULL")
    return compared.select(*key, "issue", "true_v", "served_v", F.coalesce(rows, F.lit(0)).alias("served_rows"))


SERVING_RECONCILIATION_SQL = f"""
WITH truth AS ({views.HOURLY_VOLUME_SQL}), served AS (
  SELECT date, hour, s, sum(sum_v) AS served_v, count(*) AS served_rows FROM serving_volume GROUP BY ALL
), compared AS (
  SELECT coalesce(a.date, b.date) AS date, coalesce(a.hour, b.hour) AS hour, coalesce(a.s, b.s) AS s,
         CASE WHEN served_rows IS NULL THEN 'missing' WHEN a.s IS NULL THEN 'surplus' WHEN served_rows > 1 THEN 'repeated'
              WHEN served_v IS NULL OR abs(served_v - a.sum_v) > 1e-9 * abs(a.sum_v) THEN 'stale' END AS issue,
         a.sum_v AS true_v, served_v, coalesce(served_rows, 0) AS served_rows
  FROM truth a FULL JOIN served b ON a.date = b.date AND a.hour = b.hour AND a.s = b.s
)
SELECT * FROM compared WHERE issue IS NOT NULL
"""
