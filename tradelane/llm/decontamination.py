"""Find benchmark passages in training documents with suffix arrays, and remove affected documents.

The training corpus is cut into shards. Of each shard's word sequence a suffix array
is built over the suffixes that can begin a test match (all their word pairs occur in
the benchmark). Every test suffix of 13 words is then binary-searched in the shard's
suffix array, which gives all documents and places holding it; matches are extended
to their full length. Items shorter than 13 words are searched as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelane.llm.text import ALPHANUMERIC, hash_word_list, hash_words, text_slices

MATCH_SCHEMA = (
    "doc_id long, n_words long, n_hit long, item_ids array<string>, "
    "spans array<struct<start: long, end: long>>, longest_match long, longest_at long"
)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


#: Matches whose places in the benchmark are compared at once.
PLACES_AT_ONCE = 10_000


class TestSuffixes(NamedTuple):
    """Distinct test suffixes of one length, sorted; suffix k stands at ``at[first[k]:first[k + 1]]`` in the ids."""

    length: int
    keys: np.ndarray
    at: np.ndarray
    first: np.ndarray
    items: list[frozenset[str]]


class BenchmarkIndex(NamedTuple):
    """Word ids of all items in a row (0 between items), their word pairs and the test suffixes."""

    vocabulary: np.ndarray
    pairs: np.ndarray
    ids: np.ndarray
    suffixes: list[TestSuffixes]


def _keys(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The next ``length`` word ids at each start as byte strings that sort like the id sequences."""
    return ids[starts[:, None] + np.arange(length)].astype(">u4").view(f"S{4 * length}")[:, 0]


def index_benchmark(items: list[tuple[object, str | None]], window: int = 13) -> BenchmarkIndex:
    """Index (item id, text) rows; items without words, or null, take no part."""
    hashed = [(str(i), hash_word_list(text, ALPHANUMERIC)) for i, text in items if text and i is not None]
    hashed = [(i, h) for i, h in hashed if len(h)]
    vocabulary = np.unique(np.concatenate([h for _, h in hashed] or [np.zeros(0, np.uint64)]))
    parts, owners, place = [np.zeros(1, np.int64)], {}, 1
    for item, hashes in hashed:
        length = min(window, len(hashes))
        owners.setdefault(length, []).extend((place + k, item) for k in range(len(hashes) - length + 1))
        parts += [np.searchsorted(vocabulary, hashes) + 1, np.zeros(1, np.int64)]
        place += len(hashes) + 1
    ids = np.concatenate(parts)
    pairs = np.unique((ids[:-1] * (len(vocabulary) + 1) + ids[1:])[(ids[:-1] > 0) & (ids[1:] > 0)])
    suffixes = []
    for length, found in sorted(owners.items()):
        starts = np.array([p for p, _ in found])
        keys, which, count = np.unique(_keys(ids, starts, length), return_inverse=True, return_counts=True)
        holders: list[set[str]] = [set() for _ in keys]
        for k, (_, item) in zip(which.tolist(), found):
            holders[k].add(item)
        suffixes.append(TestSuffixes(length, keys, starts[np.argsort(which, kind="stable")], np.concatenate([[0], np.cumsum(count)]), [frozenset(h) for h in holders]))
    return BenchmarkIndex(vocabulary, pairs, ids, suffixes)


def _contains(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value would stand, and whether it is there."""
    place = np.searchsorted(sorted_values, values)
    place[place == len(sorted_values)] = 0
    return place, sorted_values[place] == values


def _extend(ids: np.ndarray, at: np.ndarray, test_ids: np.ndarray, test_at: np.ndarray, length: int) -> np.ndarray:
    """Full length of each match, following both sequences word by word beyond ``length``."""
    total = np.full(len(at), length)
    live = np.arange(len(at))
    while len(live):
        a, b = ids[at[live] + total[live]], test_ids[test_at[live] + total[live]]
        live = live[(a == b) & (a > 0)]
        total[live] += 1
    return total


def search_shard(index: BenchmarkIndex, hashes: np.ndarray, first: np.ndarray) -> dict[str, list]:
    """Matches of all test suffixes in one shard; document i has words ``first[i]:first[i + 1]``."""
    n_docs, n = len(first) - 1, len(hashes)
    ids = np.zeros(n + n_docs + 1, np.int64)  # a 0 follows every document
    document = np.repeat(np.arange(n_docs), np.diff(first))
    spot = np.arange(n) + document
    if len(index.vocabulary) and n:
        place, known = _contains(index.vocabulary, hashes)
        ids[spot[known]] = place[known] + 1
    linked = np.zeros(len(ids), bool)
    both = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
    if len(index.pairs) and len(both):
        linked[both] = _contains(index.pairs, ids[both] * (len(index.vocabulary) + 1) + ids[both + 1])[1]
    breaks = np.flatnonzero(~linked)
    change = np.zeros(len(ids) + 1, np.int64)
    doc_start = first[:-1] + np.arange(n_docs)
    items: list[set[str]] = [set() for _ in range(n_docs)]
    longest, longest_at = np.zeros(n_docs, np.int64), np.full(n_docs, -1)
    for test in index.suffixes:
        starts = np.flatnonzero(ids > 0)
        starts = starts[breaks[np.searchsorted(breaks, starts)] - starts >= test.length - 1]
        keys = _keys(ids, starts, test.length)
        order = np.argsort(keys, kind="stable")
        suffix_array, keys = starts[order], keys[order]
        low, high = np.searchsorted(keys, test.keys, "left"), np.searchsorted(keys, test.keys, "right")
        count = high - low
        which = np.repeat(np.arange(len(count)), count)
        at = suffix_array[np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(which))]
        np.add.at(change, at, 1)
        np.add.at(change, at + test.length, -1)
        doc = np.searchsorted(doc_start, at, "right") - 1
        for d, k in set(zip(doc.tolist(), which.tolist())):
            items[d] |= test.items[k]
        for part in range(0, len(at), PLACES_AT_ONCE):
            hits = slice(part, part + PLACES_AT_ONCE)
            places = np.diff(test.first)[which[hits]]
            hit = np.repeat(np.arange(len(at))[hits], places)
            offset = np.arange(len(hit)) - np.repeat(np.cumsum(places) - places, places)
            test_at = test.at[test.first[which[hit]] + offset]
            before = ids[at[hit] - 1]
            begins = (before == 0) | (before != index.ids[test_at - 1])  # a match is extended from its first word
            hit, test_at = hit[begins], test_at[begins]
            lengths = _extend(ids, at[hit], index.ids, test_at, test.length)
            for k in np.lexsort((-at[hit], lengths)).tolist():  # the longest last, the earliest of equals
                d, start = doc[hit[k]], at[hit[k]] - doc_start[doc[hit[k]]]
                if (lengths[k], -start) >= (longest[d], -longest_at[d]):
                    longest[d], longest_at[d] = lengths[k], start
    hit = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    spans: list[list[dict[str, int]]] = [[] for _ in range(n_docs)]
    for a, b in edges.reshape(-1, 2).tolist():
        d = int(np.searchsorted(doc_start, a, "right")) - 1
        spans[d].append({"start": a - int(doc_start[d]), "end": b - int(doc_start[d])})
    return {
        "n_hit": [sum(s["end"] - s["start"] for s in runs) for runs in spans],
        "item_ids": [sorted(found) for found in items],
        "spans": spans,
        "longest_match": longest.tolist(),
        "longest_at": [None if a < 0 else a for a in longest_at.tolist()],
    }


def share_benchmark(benchmark: DataFrame, window: int, max_benchmark_bytes: int) -> Broadcast[BenchmarkIndex]:
    """The benchmark's index for every task, after its size is checked."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_benchmark_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text, over max_benchmark_bytes={max_benchmark_bytes}")
    rows = [(r.item_id, r.text) for r in benchmark.select("item_id", "text").collect()]
    return benchmark.sparkSession.sparkContext.broadcast(index_benchmark(rows, window))


def find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, max_benchmark_bytes: int = 200_000_000
) -> DataFrame:
    """Per document row: its words, the words covered by benchmark windows, and the items found.

    The benchmark is a stated query set held by every task, so its size is checked
    first: beyond ``max_benchmark_bytes`` a ValueError asks for a larger limit. Null
    or empty texts have no words. Repeated rows are judged alike, each on its own.
    """
    shared = share_benchmark(benchmark, window, max_benchmark_bytes)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for shard in text_slices(batch["text"]):
                words = hash_words(shard, ALPHANUMERIC)
                found = search_shard(index, words.hashes, words.first)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(shard.first, len(shard)),
                        "n_words": np.diff(words.first),
                        "n_hit": pa.array(found["n_hit"], pa.int64()),
                        "item_ids": pa.array(found["item_ids"], pa.list_(pa.string())),
                        "spans": pa.array(found["spans"], _SPANS),
                        "longest_match": pa.array(found["longest_match"], pa.int64()),
                        "longest_at": pa.array(found["longest_at"], pa.int64()),
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(search, MATCH_SCHEMA)


def is_contaminated() -> Column:
    """A document is contaminated when at least a twentieth of its words lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, max_benchmark_bytes: int = 200_000_000
) -> DataFrame:
    """The rows without those that are contaminated, each judged by its own text alone.

    So rows with a null or shared id are neither spared nor lost through each other. All
    columns stay as they are. The benchmark's size is limited as in ``find_matches``.
    """
    shared = share_benchmark(benchmark, window, max_benchmark_bytes)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            for shard in text_slices(batch["text"]):
                words = hash_words(shard, ALPHANUMERIC)
                n_hit = np.array(search_shard(shared.value, words.hashes, words.first)["n_hit"])
                keep[shard.first : shard.first + len(shard)] = (n_hit == 0) | (20 * n_hit < np.diff(words.first))
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(clean, docs.schema)
