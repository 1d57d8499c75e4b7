"""Prediction by partial matching with a byte-context trie over tokens.

A token is coded byte by byte and closed by an end symbol. The context of a byte is
what stands before it in the token, at most ``ORDER`` bytes, with the token's start as
a symbol of its own. A byte unseen in a context is coded by an escape to the next
shorter context, where the bytes the longer one knows are excluded.

The trie is a Spark table with a row per (context, byte), an entry. An entry is one
integer: the context's length above bit 48, below it the context's bytes and the byte.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = 5
EDGE = 0x20
ALPHABET = 256
LEVEL_BITS = 48


def token_keys(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For tokens written as `` a bc ...`` with single edges: keys of all bytes after the first edge.

    Row k of the keys packs the k bytes before a byte, and the byte; the second
    result is the longest context each byte has.
    """
    n = len(text) - 1
    edges = np.flatnonzero(text == EDGE)
    place = np.arange(1, n + 1)
    depth = np.minimum(place - edges[np.searchsorted(edges, place, "left") - 1], ORDER)
    keys = np.zeros((ORDER + 1, n), np.int64)
    keys[0] = text[1:]
    for k in range(1, ORDER + 1):
        keys[k] = keys[k - 1]
        keys[k, k - 1 :] += text[: n + 1 - k].astype(np.int64) << (8 * k)
    return keys, depth


def join_tokens(tokens: list[bytes]) -> np.ndarray:
    return np.frombuffer(b" " + b" ".join(tokens) + b" ", np.uint8)


def count_entries(tokens: list[bytes], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries of all context lengths in the tokens, with their weighted counts."""
    keys, depth = token_keys(join_tokens(tokens))
    weight = np.repeat(weights, [len(t) + 1 for t in tokens])
    found, counts = [], []
    for k in range(ORDER + 1):
        deep = depth >= k
        unique, index = np.unique(keys[k][deep], return_inverse=True)
        found.append(unique | k << LEVEL_BITS)
        counts.append(np.bincount(index, weight[deep], minlength=len(unique)).astype(np.int64))
    return np.concatenate(found), np.concatenate(counts)


def longest_entries(tokens: list[bytes]) -> np.ndarray:
    """The entry with the longest context of every byte of the tokens, their ends included."""
    keys, depth = token_keys(join_tokens(tokens))
    return keys[depth, np.arange(len(depth))] | depth << LEVEL_BITS


def log_probabilities(counted: DataFrame) -> DataFrame:
    """``entry, log``: log10 probability of the byte of every entry that has its byte's longest context.

    ``counted`` (entry, n) also holds the entries to be judged that training lacks, with
    n = 0, and the shorter ones of each. A context has at most 256 bytes, and so many
    longer contexts by one, so no key of these joins and windows is ever a large one.
    """
    n, total, kinds = F.col("n"), F.col("total"), F.col("kinds")

    def share(count: Column, of: Column) -> Column:
        return F.log10(F.try_divide(count, of))

    out, shorter = None, None
    for k in range(ORDER + 1):
        context = Window.partitionBy(F.shiftright("entry", 8))
        level = counted.where(F.shiftright("entry", LEVEL_BITS) == k)
        sums = {"total": F.sum("n").over(context), "kinds": F.count_if(n > 0).over(context)}
        # ``after`` is the byte's log probability once the coder has escaped from this context.
        if shorter is None:
            after = unknown = F.lit(-math.log10(ALPHABET))
        else:
            below = F.col("entry").bitwiseAND((1 << 8 * k) - 1).bitwiseOR((k - 1) << LEVEL_BITS)
            level = level.withColumn("below", below).join(shorter, "below")
            sums["known_below"] = F.sum(F.when(n > 0, F.col("n_below")).otherwise(0)).over(context)
            rest, rest_kinds = F.col("total_below") - F.col("known_below"), F.col("kinds_below") - kinds
            after = F.when(F.col("n_below") > 0, share(F.col("n_below") - 0.5, rest))
            after = after.when(rest_kinds > 0, share(rest_kinds * 0.5, rest) + F.col("after_below"))
            after, unknown = after.otherwise(F.col("after_below")), F.col("log_below")
        # Half a count of every known byte is kept for the escape.
        log = F.when(n > 0, share(n - 0.5, total)).when(total > 0, share(kinds * 0.5, total) + F.col("after"))
        level = level.withColumns(sums).withColumn("after", after).withColumn("log", log.otherwise(unknown))
        level = level.select("entry", "n", "total", "kinds", "after", "log")
        if k < ORDER:
            level = level.checkpoint()
            shorter = level.toDF("below", *(f"{c}_below" for c in level.columns[1:]))
        # Shorter contexts are the longest of a byte only where they begin with the token.
        longest = F.lit(k == ORDER) | (F.shiftright("entry", 8 * k).bitwiseAND(0xFF) == EDGE)
        found = level.where(longest).select("entry", "log")
        if k:
            out = found if out is None else out.unionByName(found)
    return out
