"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A step's tasks handle about so many edges; many rounds of tiny tasks would leave as many tiny files.
TASK_EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges (a, b); a component is named by its smallest node.

    Alternates large-star and small-star steps, which join each node to the smallest
    neighbour known, until nothing changes. Every step is a partial aggregate and an
    equi-join, so a node with very many edges is no single task's work. Each round is
    checkpointed, which also lets a lost executor's share be read again.
    """
    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    stars, before = stars.checkpoint(), None
    tasks = stars.count() // TASK_EDGES + 1
    stars = stars.coalesce(tasks)
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.coalesce(tasks).distinct().coalesce(tasks)
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = moved.unionByName(lowest.withColumnRenamed("m", "b")).coalesce(tasks).distinct().coalesce(tasks).checkpoint()
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
