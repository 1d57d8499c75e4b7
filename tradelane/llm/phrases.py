"""Phrases whose words stand together more often than chance, from vertically partitioned suffix trees.

Every place in a piece of text starts a suffix of at most ``DEPTH`` words. The suffix tree
of all places would not fit in memory, so it is cut at its first two words: these prefixes
are counted first, those too rare to hold a phrase are left out, and the others are
grouped by a memory budget. Each group builds its subtrees on its own and reads the count
of every phrase from the totals of the leaves below it. A prefix that alone exceeds the
budget is cut one word deeper.

Words are 64-bit hashes that include the language, so languages never mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelane.llm.key_filter import in_filter, key_filter
from tradelane.llm.repeats import saved
from tradelane.llm.text import LOWER, NON_SPACE, Texts, hash_words, mix, text_slices

DEPTH = 4
#: Suffixes that the subtrees of one group are built from.
GROUP_SUFFIXES = 1_000_000
NO_LANGUAGE = "und"

#: Bytes that end a piece; words are the runs of other bytes between blanks.
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD_BYTES = NON_SPACE & ~BREAKS
WORDS = [f"w{k + 1}" for k in range(DEPTH)]


class PieceWords:
    """Words of some texts: hashes with their language, and which next word stands in the same piece."""

    def __init__(self, texts: Texts, langs: list[str | None]):
        found = hash_words(texts, WORD_BYTES)
        self.texts, self.starts, self.ends = texts, found.starts, found.ends
        self.langs = [NO_LANGUAGE if lang is None else lang for lang in langs]
        self.document = np.repeat(np.arange(len(texts)), np.diff(found.first))
        codes = {lang: int.from_bytes(lang.encode()[-7:], "little") + len(lang) for lang in set(self.langs)}
        code = mix(np.array([codes[lang] for lang in self.langs], np.uint64) + np.uint64(1))
        self.hashes = mix(found.hashes ^ code[self.document]) | np.uint64(1)  # 0 stands for no word
        piece = np.cumsum(BREAKS[texts.data])[self.starts] if len(self.starts) else self.starts
        self.joined = np.zeros(len(self.hashes), bool)
        self.joined[:-1] = (piece[1:] == piece[:-1]) & (self.document[1:] == self.document[:-1])

    def pairs(self) -> np.ndarray:
        """A key for each word and the next; 0 at the end of a piece."""
        following = np.append(self.hashes[1:], np.uint64(0))
        return np.where(self.joined, mix(self.hashes * np.uint64(3) + mix(following)) | np.uint64(1), np.uint64(0))

    def word(self, i: int) -> bytes:
        return LOWER[self.texts.data[self.starts[i] : self.ends[i]]].tobytes()


def _pieces(batch: pa.RecordBatch) -> Iterator[PieceWords]:
    langs = batch["lang"].to_pylist()
    for texts in text_slices(batch["text"]):
        yield PieceWords(texts, langs[texts.first : texts.first + len(texts)])


def count_prefixes(docs: DataFrame) -> DataFrame:
    """``key, lang, word, n`` of every word, and ``key, n`` of every pair of neighbours."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _pieces(batch):
                keys, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
                pairs, n_pairs = np.unique(words.pairs()[words.joined], return_counts=True)
                nothing = pa.nulls(len(pairs), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([keys, pairs]).view(np.int64)),
                        pa.concat_arrays([pa.array([words.langs[words.document[i]] for i in first], pa.string()), nothing]),
                        pa.concat_arrays([pa.array([words.word(i).decode() for i in first], pa.string()), nothing]),
                        pa.array(np.concatenate([n, n_pairs])),
                    ],
                    names=["key", "lang", "word", "n"],
                )

    counted = docs.select("text", "lang").mapInArrow(count, "key long, lang string, word string, n long")
    return counted.groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))


def count_subtrees(docs: DataFrame, prefixes: DataFrame, min_count: int) -> DataFrame:
    """``w1 .. w4, n`` of all phrases of 2 to 4 words with at least ``min_count`` places; missing words are 0."""
    pairs = prefixes.where("word IS NULL")
    frequent = pairs.where(F.col("n") >= min_count)
    suffixes = frequent.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    groups = suffixes // GROUP_SUFFIXES + 1
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((key_filter(frequent), key_filter(pairs.where(F.col("n") > GROUP_SUFFIXES // 4))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, large = shared.value
        for batch in batches:
            for words in _pieces(batch):
                pairs = np.append(words.pairs(), np.zeros(DEPTH, np.uint64))
                follows = (pairs != 0) & in_filter(known, pairs)
                at = np.flatnonzero(follows)
                hashes = np.append(words.hashes, np.zeros(DEPTH, np.uint64))
                leaves, alive = np.zeros((len(at), DEPTH), np.uint64), np.ones(len(at), bool)
                for k in range(DEPTH):
                    leaves[alive, k] = hashes[at[alive] + k]
                    alive &= follows[at + k]
                leaf, first, n = np.unique(
                    leaves.view(f"V{8 * DEPTH}").ravel(), return_index=True, return_counts=True
                ) if len(at) else (leaves, at, at)
                leaves, prefix = leaves[first], pairs[at[first]]
                deeper = in_filter(large, prefix)
                deal = mix(prefix + np.where(deeper, mix(leaves[:, 2]), np.uint64(0))) % np.uint64(groups)
                columns = [deal.astype(np.int64), *(np.ascontiguousarray(leaves[:, k]).view(np.int64) for k in range(DEPTH)), n]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", *WORDS, "n"])

    def subtree(leaves: pa.Table) -> pa.Table:
        """Totals of all inner nodes and leaves, from leaves in the order of their words."""
        leaves = leaves.sort_by([(w, "ascending") for w in WORDS])
        words, n = np.stack([leaves[w].to_numpy() for w in WORDS], axis=1), leaves["n"].to_numpy()
        nodes, totals = [], []
        for depth in range(2, DEPTH + 1):
            new = np.ones(len(words), bool)
            new[1:] = (words[1:, :depth] != words[:-1, :depth]).any(axis=1)
            starts = np.flatnonzero(new)
            node, total = words[starts].copy(), np.add.reduceat(n, starts)
            node[:, depth:] = 0
            # The rest of a prefix that was cut deeper lies in other groups.
            whole = (node[:, depth - 1] != 0) & ((total >= min_count) | (depth == 2))
            nodes.append(node[whole])
            totals.append(total[whole])
        found = np.concatenate(nodes)
        return pa.table({w: found[:, k] for k, w in enumerate(WORDS)} | {"n": np.concatenate(totals)})

    schema = ", ".join(f"{w} long" for w in WORDS) + ", n long"
    leaves = docs.select("text", "lang").mapInArrow(cut, f"part long, {schema}").repartition("part")
    leaves = leaves.groupBy("part", *WORDS).agg(F.sum("n").alias("n"))
    nodes = leaves.groupBy("part").applyInArrow(subtree, schema)
    return nodes.groupBy(*WORDS).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _best_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``words, a`` with the lowest-scoring cut into two parts: their counts ``l`` and ``r``, and the score."""
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    left, right = F.slice("words", F.lit(1), F.col("k")), F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))
    cuts = cuts.withColumns({"left": left, "right": right})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select(F.col("words").alias(side), F.col("n").alias(name)), side)
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) div (CAST(l AS DECIMAL(20, 0)) + r)").alias("score")
    best = cuts.groupBy("words", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    return best.select("words", "a", "cut.l", "cut.r", "cut.score")


def _is_absorbed(share: int) -> Column:
    return F.coalesce(F.col("longest").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * share, F.lit(False))


def mine_phrases(docs: DataFrame, min_count: int = 30, top: int = 2000, absorbed_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to 4 words of one piece and at least ``min_count`` places. Its score
    compares its count ``a`` with those of the two parts it falls into most easily. Phrases
    that mostly stand inside a longer one (``absorbed_percent`` of their places) are left
    out. ``n`` counts all words of the language. Null texts have no words; a null language
    is ``und``; repeated rows count again.
    """
    spark = docs.sparkSession
    prefixes = saved(spark, count_prefixes(docs), "word-prefixes")
    nodes = saved(spark, count_subtrees(docs, prefixes, min_count), "phrase-counts")
    words = prefixes.where("word IS NOT NULL")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = words.where(F.col("n") >= min_count)

    phrases = nodes.select(F.filter(F.array(*WORDS), lambda w: w != 0).alias("words"), "n")
    counts = phrases.unionByName(words.select(F.array("key").alias("words"), "n"))
    # Every part of at least two words of each longer phrase, with the count of the longest holder.
    size = F.size("words")
    parts = phrases.where(size > 2).select("words", "n", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    parts = parts.select("words", "n", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("from"))
    holders = parts.groupBy(F.slice("words", F.col("from"), F.col("length")).alias("words")).agg(F.max("n").alias("longest"))
    kept = phrases.withColumnRenamed("n", "a").join(holders, "words", "left").where(~_is_absorbed(absorbed_percent))
    scored = _best_cuts(kept.select("words", "a"), counts)

    spelled = scored.select("words", F.posexplode("words").alias("place", "key")).join(words.select("key", "lang", "word"), "key")
    spelled = spelled.groupBy("words").agg(
        F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias("spelled")
    )
    named = scored.join(spelled, "words").select("lang", F.array_join("spelled", " ").alias("phrase"), "a", "l", "r", "score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of many small parts, so that no task ranks a whole language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    named = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    named = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return named.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
