"""Exact top-k search by inner product over integer vectors, as columnar branch and bound.

Candidates are laid out by dimension. A query adds up its products one block of
dimensions at a time, heaviest dimensions first. After each block, the mass that
remains in the query and in a candidate bounds what its score can still become;
candidates that cannot reach the k-th best guaranteed score are compacted away.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HIT_SCHEMA = "query_id long, vec_id long, score long"
DIMENSION_BLOCK = 8


def usable(vector: str) -> Column:
    """True for vectors that are not null and hold finite components only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad


def quantised(vector: str) -> Column:
    """Each component x as floor(256 * x), taking x as a double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("long"))


def by_dimension(vectors: pd.Series, dimensions: int) -> np.ndarray:
    """Vertical layout: one row per dimension; shorter vectors are padded with zeros."""
    out = np.zeros((dimensions, len(vectors)), np.int64)
    for i, vector in enumerate(vectors):
        out[: len(vector), i] = vector
    return out


def top_k(query: np.ndarray, columns: np.ndarray, ids: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
    """The k best (id, score) of one query; equal scores go to the smaller id."""
    order = np.argsort(-np.abs(query), kind="stable")
    alive = np.flatnonzero(ids != own)
    score = np.zeros(len(alive), np.int64)
    mass = (columns.astype(np.float64) ** 2).sum(axis=0)[alive] if len(query) else np.zeros(len(alive))
    left = float((query.astype(np.float64) ** 2).sum())
    for start in range(0, len(order), DIMENSION_BLOCK):
        for d in order[start : start + DIMENSION_BLOCK]:
            column = columns[d][alive]
            score += query[d] * column
            mass -= column.astype(np.float64) ** 2
            left -= float(query[d]) ** 2
        if len(alive) > k:
            reach = np.sqrt(np.maximum(mass, 0) * max(left, 0)) * (1 + 1e-9) + 1e-3
            floor = np.partition(score - reach, len(alive) - k)[len(alive) - k]
            keep = score + reach >= floor
            alive, score, mass = alive[keep], score[keep], mass[keep]
    best = np.lexsort((ids[alive], -score))[:k]
    return list(zip(ids[alive[best]].tolist(), score[best].tolist()))


def search(vectors: DataFrame, is_query: Column, k: int = 5, block_rows: int = 10_000) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) chosen by ``is_query``, its k best other rows.

    Both sides are cut into blocks of about ``block_rows`` rows; each task holds one
    block of queries and one of candidates, and passes on k rows per query. Vectors
    that are null or hold null or non-finite components take no part. Rows that share
    an id count as one row's own, so they never match each other.
    """
    clean = vectors.where(F.col("vec_id").isNotNull() & usable("embedding")).select(
        "vec_id", quantised("embedding").alias("vector"), is_query.alias("is_query")
    )
    total, asked = clean.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    n_candidates, n_queries = math.ceil(total / block_rows) or 1, math.ceil(asked / block_rows) or 1
    number = F.xxhash64("vec_id")
    queries = (
        clean.where("is_query")
        .dropDuplicates(["vec_id"])
        .withColumn("q", F.pmod(number, F.lit(n_queries)).cast("int"))
        .withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(n_candidates - 1))))
    )
    candidates = clean.withColumn("c", F.pmod(number, F.lit(n_candidates)).cast("int")).withColumn(
        "q", F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1)))
    )

    def compare(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        dimensions = max([len(v) for part in (asked, block) for v in part["vector"]], default=0)
        columns, ids = by_dimension(block["vector"], dimensions), block["vec_id"].to_numpy(np.int64)
        wanted = by_dimension(asked["vector"], dimensions).T
        rows = [(q, *hit) for q, v in zip(asked["vec_id"].tolist(), wanted) for hit in top_k(v, columns, ids, q, k)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"], dtype="int64")

    hits = (
        queries.select("q", "c", "vec_id", "vector")
        .groupBy("q", "c")
        .cogroup(candidates.select("q", "c", "vec_id", "vector").groupBy("q", "c"))
        .applyInPandas(compare, HIT_SCHEMA)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
