"""Exact Jaccard self-join of documents on word shingles, by parity sketches.

A document's shingles are dealt into chunks by hash, and each chunk is the XOR of its
shingles' hashes. One differing shingle changes one chunk, so the number of chunks in
which two sketches differ is at most the symmetric difference of their sets. Within a
band of set sizes the threshold allows at most D differences; a sketch of more than D
chunks therefore shares a chunk with every document it links to, and with some chunks
to spare each document can leave out its most frequent ones, which come from passages
that many documents quote. Equal chunks give groups of candidates. One-bit parity
sketches, whose Hamming distance is never above the symmetric difference, split these
into groups of similar documents, and only there are texts read and shingle sets compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelane.llm.components import connected_components
from tradelane.llm.repeats import free_name, passing_tables
from tradelane.llm.text import NON_SPACE, Texts, hash_words, mix, text_slices

BAND_RATIO = 1.5
#: Work of one block, in shingles; larger groups are cut into blocks, and a task compares at most two.
TILE_SHINGLES = 1_000_000
#: What a document adds to that work besides its shingles.
DOCUMENT_LOAD = 128
BROADCAST_ROWS = 1_000_000
#: The table of the most frequent chunks, which every task reads, holds at most so many.
FREQUENT_CHUNKS = 1_000_000


class Rule(NamedTuple):
    """Documents link when ``100 * intersection >= percent * union`` of their ``words``-word shingles."""

    words: int = 5
    percent: int = 80

    def allowed(self, sizes: np.ndarray | int) -> np.ndarray | int:
        """Largest symmetric difference of two linked sets whose sizes add up to ``sizes``."""
        return (100 - self.percent) * sizes // (100 + self.percent)


class Band(NamedTuple):
    """Set sizes from ``low`` up to the next band's, and the chunks of a sketch; none if only equal sets link."""

    low: int
    chunks: int


@lru_cache(maxsize=4)
def bands(rule: Rule) -> list[Band]:
    """Size bands; a sketch has an eighth more chunks than two linked sets of the band can differ in."""
    out, low = [], 1
    while low < 2**31:
        high = max(low + 1, math.ceil(low * BAND_RATIO))
        most = rule.allowed(2 * (high - 1))
        out.append(Band(low, most + 2 + most // 8 if most else 0))
        low = high
    return out


@lru_cache(maxsize=100_000)
def sketch_layout(size: int, rule: Rule) -> list[tuple[int, int, int]]:
    """(band, chunks, chunks to compare) of a set's sketches: in its own size band and, near its end, in the next.

    A set that differs from a partner in at most d chunks shares all others with it. If both
    leave out all but their d + 1 rarest chunks, the rarest that they share is still in both.
    """
    sizes, largest = bands(rule), 100 * size // rule.percent
    own = next(i for i in range(len(sizes) - 1, -1, -1) if sizes[i].low <= size)
    out = []
    for i in (own, own + 1):
        if i + 1 < len(sizes) and largest >= sizes[i].low:
            most = rule.allowed(size + min(largest, sizes[i + 1].low - 1))
            if most:
                out.append((i, sizes[i].chunks, most + 1))
    return out


def shingle_sets(texts: Texts, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    found = hash_words(texts, NON_SPACE)
    n = len(found.hashes)
    rolled = np.zeros(n, np.uint64)
    for k in range(words):
        factor = mix(np.array([k + 1], np.uint64)) | np.uint64(1)
        rolled[: max(0, n - k)] += found.hashes[k:] * factor
    rolled, out = mix(rolled), []
    for a, b in zip(found.first.tolist(), found.first[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(rolled[a : b - words + 1]))
        elif b > a:
            factors = mix(np.arange(1, b - a + 1, dtype=np.uint64) + np.uint64(1000 * (b - a)))
            out.append(mix((found.hashes[a:b] * (factors | np.uint64(1))).sum(keepdims=True)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def chunk_keys(shingles: np.ndarray, rule: Rule) -> np.ndarray:
    """Keys of all chunks of a set's sketches; those of empty chunks are negative."""
    keys = []
    for i, chunks, _ in sketch_layout(len(shingles), rule) if len(shingles) else []:
        slots = (shingles % np.uint64(chunks)).astype(np.int64)
        values = np.zeros(chunks, np.uint64)
        np.bitwise_xor.at(values, slots, mix(shingles + np.uint64(i)))
        empty = np.bincount(slots, minlength=chunks) == 0
        place = np.arange(chunks, dtype=np.uint64) + np.uint64(i << 32)
        keys.append(mix(values ^ mix(place)) >> np.uint64(1) | empty.astype(np.uint64) << np.uint64(63))
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit per slot, packed: whether an odd number of shingles fall there. About as many bits as shingles."""
    bits = 1 << max(8, len(shingles).bit_length())
    return np.packbits(np.bincount((shingles >> np.uint64(40)).astype(np.int64) % bits, minlength=bits) & 1)


def stack_sketches(sketches: list[np.ndarray]) -> np.ndarray:
    """One row per sketch; longer ones are folded to the length of the shortest."""
    width = min(map(len, sketches))
    return np.stack([np.bitwise_xor.reduce(s.reshape(-1, width), axis=0) for s in sketches]).view(np.uint64)


def describe_sets(docs: DataFrame, rule: Rule) -> DataFrame:
    """Size, order-free 128-bit fingerprint, chunk keys (64-bit integers) and parity sketch of every row's shingle set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                sets = shingle_sets(texts, rule.words)
                prints = np.array([(s.sum(), np.bitwise_xor.reduce(mix(s + np.uint64(1)))) for s in sets], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch[c].slice(texts.first, len(texts)) for c in ("doc_id", "given_id")),
                        pa.array([len(s) for s in sets], pa.int64()),
                        *(pa.array(np.ascontiguousarray(prints[:, k]).view(np.int64)) for k in range(2)),
                        pa.array([chunk_keys(s, rule).tobytes() for s in sets], pa.binary()),
                        pa.array([parity_sketch(s).tobytes() for s in sets], pa.binary()),
                    ],
                    names=["doc_id", "given_id", "n_shingles", "print_a", "print_b", "chunks", "sketch"],
                )

    schema = "doc_id long, given_id long, n_shingles long, print_a long, print_b long, chunks binary, sketch binary"
    return docs.select("doc_id", "given_id", "text").mapInArrow(describe, schema)


def _joined_keys(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64)


def frequent_chunks(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the most frequent chunks, at most ``FREQUENT_CHUNKS``, with their counts.

    Only the order in which chunks are left out depends on them, never which documents link.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = np.unique(_joined_keys(batch["chunks"]), return_counts=True)
            chosen = (n > 1) & (keys >= 0)
            yield pa.RecordBatch.from_pydict({"key": keys[chosen], "n": n[chosen]})

    counts = sets.select("chunks").mapInArrow(repeated, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    counts, level = counts.checkpoint(), F.floor(F.log2("n"))
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    fitting = [r.level for r, n in zip(levels, accumulate(r["count"] for r in levels)) if n <= FREQUENT_CHUNKS]
    found = counts.where(level >= min(fitting, default=64)).toArrow().sort_by("key")
    return found["key"].to_numpy(), found["n"].to_numpy()


def candidate_links(sets: DataFrame, rule: Rule) -> DataFrame:
    """Edges (a, b) from every document to the first one with an equal chunk.

    They join all candidates of a group without listing its pairs. Keys arrive sorted
    and are read as a stream, so a very large group needs no more memory than a small one.
    """
    frequent = sets.sparkSession.sparkContext.broadcast(frequent_chunks(sets))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        for batch in batches:
            keys = _joined_keys(batch["chunks"])
            count = np.zeros(len(keys), np.int64)
            if len(known):
                place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                count = np.where(known[place] == keys, counts[place], 0)
            count[keys < 0] = np.iinfo(np.int64).max
            start, chosen, owners = 0, [], []
            for doc, size in zip(batch["doc_id"].to_pylist(), batch["n_shingles"].to_pylist()):
                for _, chunks, compared in sketch_layout(size, rule) if size else []:
                    part = slice(start, start + chunks)
                    chosen.append(start + np.lexsort((keys[part], count[part]))[:compared])
                    owners.append(np.full(compared, doc))
                    start += chunks
            if chosen:
                yield pa.RecordBatch.from_pydict({"key": keys[np.concatenate(chosen)], "doc_id": np.concatenate(owners)})

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, leader = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            key, doc = batch["key"].to_numpy(), batch["doc_id"].to_numpy()
            new = np.concatenate([[last_key is None or key[0] != last_key], key[1:] != key[:-1]])
            group = np.cumsum(new)
            leaders = np.concatenate([[leader], doc[new]])[group]
            last_key, leader = key[-1], leaders[-1]
            pairs = np.unique(np.stack([doc, leaders], axis=1)[doc != leaders], axis=0)
            yield pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})

    rows = sets.select("doc_id", "n_shingles", "chunks").mapInArrow(rarest, "key long, doc_id long")
    dealt = rows.repartition("key").sortWithinPartitions("key", "doc_id")
    return dealt.mapInArrow(links, "a long, b long").distinct()


class Described(NamedTuple):
    """Documents of a tile: set sizes, parity sketches and, where they are to decide, the shingle sets."""

    sizes: np.ndarray
    sketches: list[np.ndarray]
    sets: list[np.ndarray] | None = None

    def take(self, order: np.ndarray) -> Described:
        sets = None if self.sets is None else [self.sets[i] for i in order]
        return Described(self.sizes[order], [self.sketches[i] for i in order], sets)


def link_group(ids: np.ndarray, blocks: np.ndarray, group: Described, rule: Rule) -> list[tuple[int, int]]:
    """Links that join all linked documents of one candidate group.

    Without shingle sets, all pairs whose sketches are near enough link. With two blocks,
    only pairs across them are compared. A pair that earlier links already join is
    skipped, so the result is a forest.
    """
    order = np.argsort(-group.sizes, kind="stable")
    ids, blocks, (sizes, sketches, sets) = ids[order], blocks[order], group.take(order)
    stacked, root = stack_sketches(sketches), np.arange(len(ids))
    crossing = len(np.unique(blocks)) > 1
    found = []
    for i in range(1, len(ids)):
        # Sizes fall, so those near enough in size come last.
        first = int(np.searchsorted(-rule.percent * sizes[:i], -100 * sizes[i]))
        total = sizes[i] + sizes[first:i]
        near = np.bitwise_count(stacked[i] ^ stacked[first:i]).sum(axis=1) <= rule.allowed(total)
        near &= root[first:i] != root[i]
        if crossing:
            near &= blocks[first:i] != blocks[i]
        for j in (first + np.flatnonzero(near)).tolist():
            if root[i] == root[j]:
                continue
            if sets is not None:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both < rule.percent * (sizes[i] + sizes[j] - both):
                    continue
            found.append((int(ids[i]), int(ids[j])))
            root[root == root[i]] = root[j]
    return found


def links_within(
    groups: DataFrame,
    rows: DataFrame,
    load: Column,
    describe: Callable[[pa.Table], Described],
    rule: Rule,
    link: Callable[[np.ndarray, np.ndarray, Described, Rule], list[tuple[int, int]]] = link_group,
) -> DataFrame:
    """Links (a, b) that ``link`` finds inside groups (doc_id, n_shingles, component), from what ``describe`` makes of ``rows``.

    Linked sets differ in size by a bounded factor, so a group is first split into steps of
    that factor; each document is compared within its own step and with the next. A step
    whose ``load`` is above ``TILE_SHINGLES`` is cut into blocks that are compared pairwise.
    """
    step = F.floor(F.log("n_shingles") / math.log(101 / rule.percent))
    places = [F.struct((step + k).alias("step"), F.lit(k == 0).alias("own")) for k in (0, 1)]
    steps = groups.select("doc_id", load.alias("load"), "component", F.inline(F.array(*places)))
    steps = steps.select("doc_id", "load", "own", F.xxhash64("component", "step").alias("component"))
    sizes = steps.groupBy("component").agg(
        F.count(F.lit(1)).alias("n"), F.sum("load").alias("weight"), F.bool_or("own").alias("own")
    )
    # Without documents of its own, a step holds only pairs that the step before compares.
    sizes = sizes.where("n > 1 AND own").select("component", F.ceil(F.col("weight") / TILE_SHINGLES).cast("int").alias("blocks"))
    members = steps.join(sizes, "component").select("doc_id", "component", "blocks", "load").checkpoint()
    copies, weight = members.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("blocks", "load"))).first()
    # Small groups share a cell; a large one has cells of its own, one per pair of blocks.
    cells = F.pmod(F.xxhash64("component"), F.lit(math.ceil(weight / TILE_SHINGLES) * 4 or 1))
    block = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.col("blocks")).cast("int")
    placed = members.select(
        "doc_id",
        "component",
        F.when(F.col("blocks") == 1, cells).otherwise(F.col("component")).alias("cell"),
        F.when(F.col("blocks") == 1, 0).otherwise(1).alias("large"),
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    placed = placed.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("component", "ascending"), ("doc_id", "ascending")])
        ids, blocks, described = tile["doc_id"].to_numpy(), tile["block"].to_numpy(), describe(tile)
        cuts = np.flatnonzero(np.diff(tile["component"].to_numpy())) + 1
        found = []
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)]):
            found += link(ids[a:b], blocks[a:b], described.take(np.arange(a, b)), rule)
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    tiles = rows.join(F.broadcast(placed) if copies <= BROADCAST_ROWS else placed, "doc_id")
    return tiles.groupBy("large", "cell", "i", "j").applyInArrow(compare, "a long, b long")


def similar_links(sets: DataFrame, groups: DataFrame, rule: Rule) -> DataFrame:
    """Links between documents of a group whose sketches allow them to be near duplicates."""

    def describe(tile: pa.Table) -> Described:
        return Described(tile["size"].to_numpy(), [np.frombuffer(s, np.uint8) for s in tile["sketch"].to_pylist()])

    rows = sets.select("doc_id", F.col("n_shingles").alias("size"), "sketch")
    # A sketch takes a sixty-fourth of the memory of its shingles.
    return links_within(groups, rows, F.col("n_shingles") / 64 + DOCUMENT_LOAD, describe, rule)


def verified_links(docs: DataFrame, groups: DataFrame, rule: Rule) -> DataFrame:
    """Links between documents of a group whose shingle sets overlap as the rule demands."""

    def describe(tile: pa.Table) -> Described:
        sets = [s for texts in text_slices(tile["text"]) for s in shingle_sets(texts, rule.words)]
        return Described(np.array([len(s) for s in sets]), [parity_sketch(s) for s in sets], sets)

    return links_within(groups, docs.select("doc_id", "text"), F.col("n_shingles") + DOCUMENT_LOAD, describe, rule)


def group_rows(docs: DataFrame, rule: Rule) -> DataFrame:
    """``doc_id, given_id, n_shingles, component`` per row, where doc_id is a key made of the row's id and text.

    Null and empty texts have no shingles and link with nothing. Rows with equal sets
    are linked without being compared.
    """
    docs = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), F.col("doc_id").alias("given_id"), "text")
    with passing_tables(docs.sparkSession) as save:
        sets = save(describe_sets(docs, rule), "shingle-sets")
        key = ["n_shingles", "print_a", "print_b"]
        equal = sets.where("n_shingles > 0").groupBy(key).agg(F.min("doc_id").alias("first_id")).checkpoint()
        distinct = equal.select(F.col("first_id").alias("node"), "n_shingles")

        def members(links: DataFrame) -> DataFrame:
            return distinct.join(connected_components(links), "node").withColumnRenamed("node", "doc_id")

        similar = members(similar_links(sets, members(candidate_links(sets, rule)), rule))
        linked = connected_components(verified_links(docs, similar, rule)).withColumnRenamed("node", "first_id")
        named = equal.join(linked, "first_id", "left").withColumn("component", F.coalesce("component", "first_id"))
        joined = sets.drop("chunks", "sketch").join(named, key, "left")
        component = F.coalesce("component", "doc_id").alias("component")
        return joined.select("doc_id", "given_id", "n_shingles", component).checkpoint()


def duplicate_groups(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row; a component is named by its smallest id.

    Rows without an id take part like all others; a component of such rows alone is
    named by a key made of their texts.
    """
    rows = group_rows(docs, rule)
    names = rows.groupBy("component").agg(F.min("given_id").alias("name"), F.count(F.lit(1)).alias("n")).where("n > 1")
    name = F.coalesce("name", "given_id", "component").alias("component_id")
    return rows.join(names, "component", "left").select(F.col("given_id").alias("doc_id"), "n_shingles", name)


def keep_one_of_each(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Of every group of near duplicates, the document with the smallest id; a repeated row stays once.

    Different texts with one id, or without an id, are different documents. Other columns
    are kept as they are, whatever their names.
    """
    rows = group_rows(docs, rule)
    order = F.struct(F.col("given_id").isNull(), "given_id", "doc_id")
    first = rows.groupBy("component").agg(F.min_by("doc_id", order).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    key = free_name(docs, "row_key")
    gone = rows.join(first, "component").where("doc_id != first").select(F.col("doc_id").alias(key)).distinct()
    kept = docs.withColumn(key, F.xxhash64("doc_id", "text")).join(gone, key, "left_anti")
    repeated = rows.groupBy("doc_id").count().where("count > 1").join(gone, F.col("doc_id") == F.col(key), "left_anti")
    return (kept if repeated.isEmpty() else kept.dropDuplicates([key])).select(docs.columns)
