"""What each quality filter removes in every order of a chain of filters.

Documents that fail the same filters share their fate in every order, so they are first
counted by the set of filters they fail. In an order, a document goes at the step of
the first filter it fails: the minimum, over its failed filters, of their positions. With
failures as a mask (0 where a filter fails, infinity elsewhere) and the positions as a
matrix of inverse permutations, all removal steps are one min-plus product. Weighted
scatter counts of these steps give every figure of the audit.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHTS = ["n", "good", "toxic"]
AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> dict[str, Column]:
    """Filters A to D on one text: too short, too repetitive, too many capitals, markup signs."""
    blank = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    words = F.array_remove(F.split(blank, " "), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": capitals * 100 > F.length(text) * 3,
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, fails`` (bit k: filter k of ABCDE) with the documents, good ones and toxic ones that fail just these.

    Filter E fails a text that a smaller doc_id has too. A null id ranks after all others,
    and rows with one id do not repeat each other. Null texts are empty. Labels of one id
    count as good or toxic if any of them does.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), text.alias("text")
    )
    bits = [F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(text_failures(F.col("text")).values())]
    rows = rows.select("doc_id", "part", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"), sum(bits[1:], bits[0]).alias("fails"))
    flags = labels.groupBy("doc_id").agg(
        F.max(F.coalesce((F.col("quality") == 1).cast("int"), F.lit(0))).alias("good"),
        F.max(F.coalesce((F.col("toxic") == 1).cast("int"), F.lit(0))).alias("toxic"),
    )
    rows = rows.join(flags, "doc_id", "left").fillna(0, ["good", "toxic"])
    kind = ["digest", "part", "fails", "good", "toxic"]
    # Copies are counted before they meet, so a text that fills a third of the table is a few rows.
    same_id = rows.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    cells = same_id.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("least"))
    cell = F.struct(*kind[1:], "n", "least")
    texts = cells.groupBy("digest").agg(F.min("least.doc_id").alias("first"), F.collect_list(cell).alias("cells"))
    cells = texts.select("first", F.inline("cells"))
    originals = F.when(F.col("least.doc_id") == F.col("first"), F.col("least.n")).otherwise(0)
    split = F.array(
        F.struct(F.col("fails").alias("fails"), originals.cast("long").alias("n")),
        F.struct((F.col("fails") + 16).alias("fails"), (F.col("n") - originals).cast("long").alias("n")),
    )
    counted = cells.select("part", "good", "toxic", F.inline(split)).groupBy("part", "fails")
    return counted.agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def removal_steps(masks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Min-plus product: the step (from 0) at which each mask is removed in each order; the number of filters if never."""
    never = positions.shape[0]
    steps = np.full((len(masks), positions.shape[1]), never)
    for failed, position in zip(masks.T, positions):
        np.minimum(steps, np.where(failed[:, None], position, never), out=steps)
    return steps


def audit_orders(counts: DataFrame, filters: str = "ABCDE", orders: Sequence[str] | None = None) -> DataFrame:
    """One row per part, order and step from ``part, fails, n, good, toxic``; ``orders`` defaults to all permutations.

    ``kept`` documents are left after the step, ``removed`` went in it; ``redundant`` ones
    fail its filter but went before; ``unique_fails`` fail nothing else. ``shapley`` sums
    what the filter removed over all orders.
    """
    chosen = list(orders or map("".join, permutations(filters)))
    size = len(filters)
    order = np.array([[filters.index(f) for f in chain] for chain in chosen])
    positions = np.argsort(order, axis=1).T

    def audit(part: pa.Table) -> pa.Table:
        fails = part["fails"].to_numpy()
        masks = (fails[:, None] >> np.arange(size)) & 1 == 1
        weights = {w: part[w].to_numpy() for w in WEIGHTS}
        steps = removal_steps(masks, positions)
        cell = (steps + np.arange(len(chosen)) * (size + 1)).ravel()

        def scatter(name: str) -> np.ndarray:
            out = np.zeros(len(chosen) * (size + 1), np.int64)
            np.add.at(out, cell, np.repeat(weights[name], len(chosen)))
            return out.reshape(len(chosen), size + 1)[:, :size]

        removed = scatter("n")
        failing = (masks * weights["n"][:, None]).sum(axis=0)
        alone = (masks * (weights["n"] * (masks.sum(axis=1) == 1))[:, None]).sum(axis=0)
        shapley = np.zeros(size, np.int64)
        np.add.at(shapley, order, removed)
        figures = {
            "kept": weights["n"].sum() - np.cumsum(removed, axis=1),
            "removed": removed,
            "redundant": failing[order] - removed,
            "unique_fails": alone[order],
            "good_lost": scatter("good"),
            "toxic_lost": scatter("toxic"),
            "shapley": shapley[order],
        }
        rows = len(chosen) * size
        return pa.table(
            {
                "part": pa.array([part["part"][0].as_py()] * rows, pa.string()),
                "filter_order": pa.array(np.repeat(chosen, size).tolist(), pa.string()),
                "step": pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(chosen))),
            }
            | {name: pa.array(values.ravel().astype(np.int64)) for name, values in figures.items()}
        )

    return counts.groupBy("part").applyInArrow(audit, AUDIT_SCHEMA)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of filters A to E over all documents, per language (``part``; a null language is the empty string)."""
    return audit_orders(failure_counts(docs, labels))
