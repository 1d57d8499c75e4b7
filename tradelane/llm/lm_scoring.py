"""Score documents with a language model that predicts by partial matching.

The byte-context trie (``byte_trie``) is pretrained on every token of the training
documents; its longest context spans the whole token. A document is then coded
adaptively: its own counts predict the tokens it has used before, and the share kept
for the escape goes to the pretrained trie. Code lengths add up to the score.

Texts are compared by white-space tokens, with A-Z lower-cased, and one end per text.
Documents are dealt into blocks of bounded size; each block asks for the entries of its
own tokens only, so no task ever holds the corpus vocabulary. The vocabulary itself is
spelled in such blocks too, which ask for the trie entries of their tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelane.llm.byte_trie import count_entries, log_probabilities, longest_entries
from tradelane.llm.repeats import saved
from tradelane.llm.text import LOWER, NON_SPACE, hash_words, text_slices

BLOCK_BYTES = 16_000_000
#: Bytes of distinct tokens that are spelled at once.
SPELLED_BYTES = 1_000_000
#: Weight of the context that spans the whole token.
WHOLE_TOKEN = 0.75
#: Count kept for the escape by each distinct token of a document, and by the document itself.
DISCOUNT, STRENGTH = 0.9, 100.0

SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double"


class Totals(NamedTuple):
    """Training tokens with ends, distinct ones, and the number of ends (one per training text)."""

    tokens: int
    distinct: int
    ends: int


def vocabulary(docs: DataFrame, training: Column) -> DataFrame:
    """``hash, token, n`` of every token of all documents; n counts training documents only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learns = batch["training"].to_numpy(zero_copy_only=False).astype(np.int64)
            found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for texts in text_slices(batch["text"]):
                words = hash_words(texts, NON_SPACE)
                hashes, first, index = np.unique(words.hashes, return_index=True, return_inverse=True)
                weight = np.repeat(learns[texts.first : texts.first + len(texts)], np.diff(words.first))
                raw = LOWER[texts.data].tobytes()
                tokens = [raw[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
                found.append((hashes, np.bincount(index, weight, len(hashes)), np.array(tokens, dtype=object)))
            if found:
                hashes, counts, tokens = (np.concatenate(c) for c in zip(*found))
                unique, first, index = np.unique(hashes, return_index=True, return_inverse=True)
                n = np.bincount(index, counts, len(unique)).astype(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {"hash": unique.view(np.int64), "token": pa.array(tokens[first], pa.binary()), "n": n}
                )

    rows = docs.select("text", F.coalesce(training, F.lit(False)).alias("training"))
    counted = rows.mapInArrow(count, "hash long, token binary, n long")
    return counted.groupBy("hash").agg(F.min("token").alias("token"), F.sum("n").alias("n"))


def spell(words: DataFrame) -> DataFrame:
    """``hash, n, spelled`` of every token: its log10 probability in the trie of all training tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                entries, n = count_entries(batch["token"].to_pylist(), batch["n"].to_numpy())
                yield pa.RecordBatch.from_pydict({"entry": entries, "n": n})

    def entries_of(table: pa.Table) -> pa.Table:
        entries = np.unique(longest_entries(table["token"].to_pylist()))
        return pa.table({"block": pa.array(np.full(len(entries), table["block"][0].as_py(), np.int32)), "entry": entries})

    def add_up(block: pa.Table, known: pa.Table) -> pa.Table:
        tokens = block["token"].to_pylist()
        entries = known["entry"].to_numpy()
        order = np.argsort(entries)
        logs = known["log"].to_numpy()[order][np.searchsorted(entries[order], longest_entries(tokens))]
        sizes = np.array([len(t) + 1 for t in tokens])
        return pa.table({"hash": block["hash"], "n": block["n"], "spelled": np.add.reduceat(logs, np.cumsum(sizes) - sizes)})

    counted = words.select("token", "n").mapInArrow(count, "entry long, n long")
    trie = log_probabilities(counted.groupBy("entry").agg(F.sum("n").alias("n")).checkpoint())
    size = words.agg(F.coalesce(F.sum(F.octet_length("token") + 1), F.lit(0))).first()[0]
    number = F.pmod(F.xxhash64("hash"), F.lit(math.ceil(size / SPELLED_BYTES) or 1)).cast("int")
    blocks = words.select("hash", "token", "n", number.alias("block"))
    asked = blocks.groupBy("block").applyInArrow(entries_of, "block int, entry long").join(trie, "entry")
    return blocks.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(add_up, "hash long, n long, spelled double")


def adaptive_scores(index: np.ndarray, first: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """log10 probability of each token of each document, coded adaptively.

    ``index`` numbers the tokens, those of document i at ``first[i]:first[i + 1]``;
    ``logs`` holds the trie's log10 probability by number.
    """
    n = len(index)
    if not n:
        return np.zeros(0)
    sizes = np.diff(first)
    document = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(n) - first[document]
    same = document * (int(index.max()) + 1) + index
    order = np.argsort(same, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(same[order]) != 0]))
    used = np.empty(n, np.int64)
    used[order] = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))
    fresh = np.cumsum(used == 0)
    kinds = fresh - (used == 0)
    kinds = kinds - kinds[first[document]]
    own = np.maximum(used - DISCOUNT, 0)
    return np.log10((own + (STRENGTH + DISCOUNT * kinds) * 10 ** logs[index]) / (place + STRENGTH))


def score_documents(docs: DataFrame, training: Column) -> tuple[DataFrame, Totals]:
    """Per row its tokens, those known from training, a unigram base score and the model's score.

    Both scores are log10 probabilities. A null or empty text is its end alone.
    Repeated rows get equal scores.
    """
    spark = docs.sparkSession
    words = saved(spark, vocabulary(docs, training), "vocabulary")
    size, ends = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if(training)).first()
    tokens, distinct = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    totals = Totals(tokens + ends, distinct + (ends > 0), ends)

    def tokens_of(table: pa.Table) -> pa.Table:
        found = [np.unique(hash_words(t, NON_SPACE).hashes) for t in text_slices(table["text"])]
        hashes = np.unique(np.concatenate(found)).view(np.int64)
        return pa.table({"block": pa.array(np.full(len(hashes), table["block"][0].as_py(), np.int32)), "hash": hashes})

    def score(block: pa.Table, entries: pa.Table) -> pa.Table:
        hashes = entries["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        hashes, n, logs = hashes[order], entries["n"].to_numpy()[order], entries["log"].to_numpy()[order]
        floor = math.log10(totals.tokens + 0.5 * (totals.distinct + 1))
        end_base = math.log10(totals.ends + 0.5) - floor
        end = (totals.ends + 0.5) / (totals.tokens + 1)
        parts = []
        for texts in text_slices(block["text"]):
            found = hash_words(texts, NON_SPACE)
            index = np.searchsorted(hashes, found.hashes)
            sizes = np.diff(found.first)
            document = np.repeat(np.arange(len(texts)), sizes)
            counts = n[index]

            def total(values: np.ndarray, document: np.ndarray = document, texts=texts) -> np.ndarray:
                return np.bincount(document, values, minlength=len(texts))

            model = total(adaptive_scores(index, found.first, logs)) + sizes * math.log10(max(1 - end, 1e-9)) + math.log10(end)
            parts.append(
                pa.table(
                    {
                        "doc_id": block["doc_id"].slice(texts.first, len(texts)),
                        "n_tokens": sizes + 1,
                        "n_known": total(counts > 0).astype(np.int64) + int(totals.ends > 0),
                        "base_score": total(np.log10(counts + 0.5) - floor) + end_base,
                        "score": model,
                    }
                )
            )
        return pa.concat_tables(parts)

    likely = WHOLE_TOKEN * F.col("n") / max(1, totals.tokens) + (1 - WHOLE_TOKEN) * F.pow(F.lit(10.0), "spelled")
    entries = spell(words).select("hash", "n", F.log10(F.greatest(likely, F.lit(1e-300))).alias("log"))
    number = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(math.ceil(size / BLOCK_BYTES) or 1)).cast("int")
    blocks = docs.select("doc_id", "text", number.alias("block"))
    asked = blocks.groupBy("block").applyInArrow(tokens_of, "block int, hash long").join(entries, "hash")
    scored = blocks.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(score, SCORE_SCHEMA)
    return scored, totals
