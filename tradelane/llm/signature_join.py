"""Near duplicates by a Hamming join of MinHash signatures.

A document's shingles give a signature of ``POSITIONS`` values of ``BITS`` bits, and two
documents agree in a position as often as their sets overlap. Signatures are split into
``CHUNKS`` chunks. Two that differ in fewer than twice as many positions differ at most once in
some chunk, so each chunk is looked up once for every position left out: this finds all
pairs under the signature distance. The distance is set so that of pairs exactly at the
threshold of similarity about one in a million lies above it. Links are confirmed on the
full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelane.llm.components import connected_components
from tradelane.llm.near_duplicates import Described, Rule, links_within, shingle_sets, verified_links
from tradelane.llm.repeats import saved
from tradelane.llm.text import mix, text_slices

POSITIONS = 64
BITS = 16
CHUNKS = 13
#: Pairs of signatures that differ in at most so many positions are all found.
DISTANCE = 2 * CHUNKS - 1
#: Work that a member adds to a block of its candidate group, in the units of ``links_within``.
MEMBER_LOAD = 256
#: First position of each chunk, and the end.
EDGES = np.linspace(0, POSITIONS, CHUNKS + 1).round().astype(int)
_SEEDS = mix(np.arange(1, POSITIONS + 1, dtype=np.uint64))

SET_SCHEMA = "row_key long, given_id long, n_shingles long, print_a long, print_b long, signature binary"


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row per set: for each position the lowest ``BITS`` bits of its least shingle under that position's hash."""
    out = np.zeros((len(sets), POSITIONS), np.uint16)
    filled = [i for i, s in enumerate(sets) if len(s)]
    if filled:
        shingles = np.concatenate([sets[i] for i in filled])
        starts = np.cumsum([0, *(len(sets[i]) for i in filled[:-1])])
        for k, seed in enumerate(_SEEDS):
            least = np.minimum.reduceat((shingles ^ seed) * (seed | np.uint64(1)), starts)
            out[filled, k] = mix(least) & np.uint64((1 << BITS) - 1)
    return out


def describe_sets(docs: DataFrame, rule: Rule) -> DataFrame:
    """Size, 128-bit fingerprint and signature of every row's shingle set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                sets = shingle_sets(texts, rule.words)
                prints = np.array([(s.sum(), np.bitwise_xor.reduce(mix(s + np.uint64(1)))) for s in sets], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch[c].slice(texts.first, len(texts)) for c in ("row_key", "given_id")),
                        pa.array([len(s) for s in sets], pa.int64()),
                        *(pa.array(np.ascontiguousarray(prints[:, k]).view(np.int64)) for k in range(2)),
                        pa.array([s.tobytes() for s in signatures(sets)], pa.binary()),
                    ],
                    names=["row_key", "given_id", "n_shingles", "print_a", "print_b", "signature"],
                )

    return docs.select("row_key", "given_id", "text").mapInArrow(describe, SET_SCHEMA)


def read_signatures(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, POSITIONS)


def chunk_keys(found: np.ndarray) -> np.ndarray:
    """For each signature, a key for every chunk with one of its positions left out."""
    place = mix(np.arange(1, POSITIONS + 1, dtype=np.uint64))
    codes = mix((found.astype(np.uint64) + np.uint64(1)) * (place | np.uint64(1)))
    sums = np.add.reduceat(codes, EDGES[:-1], axis=1)
    chunk = np.repeat(np.arange(CHUNKS), np.diff(EDGES))
    return mix(sums[:, chunk] - codes + place)


def candidate_links(sets: DataFrame) -> DataFrame:
    """Edges (a, b) from every set to the first one with an equal key, which join all pairs in signature distance.

    Keys arrive sorted and are read as a stream, so common ones need no more memory.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 10_000):
                rows = batch.slice(part, 10_000)
                keys = chunk_keys(read_signatures(rows["signature"]))
                yield pa.RecordBatch.from_pydict(
                    {"key": keys.ravel().view(np.int64), "node": np.repeat(rows["node"].to_numpy(), POSITIONS)}
                )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, leader = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            key, node = batch["key"].to_numpy(), batch["node"].to_numpy()
            new = np.concatenate([[last_key is None or key[0] != last_key], key[1:] != key[:-1]])
            leaders = np.concatenate([[leader], node[new]])[np.cumsum(new)]
            last_key, leader = key[-1], leaders[-1]
            pairs = np.unique(np.stack([node, leaders], axis=1)[node != leaders], axis=0)
            yield pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})

    rows = sets.select("node", "signature").mapInArrow(spread, "key long, node long")
    return rows.repartition("key").sortWithinPartitions("key", "node").mapInArrow(links, "a long, b long").distinct()


def link_signatures(ids: np.ndarray, blocks: np.ndarray, group: Described, rule: Rule) -> list[tuple[int, int]]:
    """Links that join all members of a candidate group within ``DISTANCE`` of each other.

    With two blocks, only pairs across them are compared; pairs that earlier links join are skipped.
    """
    order = np.argsort(-group.sizes, kind="stable")
    ids, blocks, group = ids[order], blocks[order], group.take(order)
    found, root, crossing = np.stack(group.sketches), np.arange(len(ids)), len(np.unique(blocks)) > 1
    links = []
    for i in range(1, len(ids)):
        # Sizes fall, so those near enough in size come last.
        first = int(np.searchsorted(-rule.percent * group.sizes[:i], -100 * group.sizes[i]))
        open_to = root[first:i] != root[i]
        if crossing:
            open_to &= blocks[first:i] != blocks[i]
        others = first + np.flatnonzero(open_to)
        near = others[(found[others] != found[i]).sum(axis=1) <= DISTANCE]
        for j in near.tolist():
            if root[i] != root[j]:
                links.append((int(ids[i]), int(ids[j])))
                root[root == root[i]] = root[j]
    return links


def duplicate_classes(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` per row: linked documents share the smallest id, which stays.

    Equal sets are linked without being compared. Null and empty texts have no shingles and
    link with nothing. Rows without an id take part; a class of such rows alone is named by
    a key made of their texts. Repeated rows are in one class, and each is marked alike.
    """
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").alias("given_id"), "text")
    sets = saved(docs.sparkSession, describe_sets(docs, rule), "signatures")
    key = ["n_shingles", "print_a", "print_b"]
    equal = sets.where("n_shingles > 0").groupBy(*key).agg(F.min(F.struct("row_key", "signature")).alias("first"))
    equal = equal.select(*key, F.col("first.row_key").alias("node"), "first.signature").checkpoint()

    def members(links: DataFrame) -> DataFrame:
        named = equal.select("node", "n_shingles").join(connected_components(links), "node")
        return named.withColumnRenamed("node", "doc_id")

    def describe(tile: pa.Table) -> Described:
        return Described(tile["size"].to_numpy(), list(read_signatures(tile["signature"])))

    rows = equal.select(F.col("node").alias("doc_id"), F.col("n_shingles").alias("size"), "signature")
    near = members(links_within(members(candidate_links(equal)), rows, F.lit(MEMBER_LOAD), describe, rule, link_signatures))
    texts = docs.select(F.col("row_key").alias("doc_id"), "text")
    linked = connected_components(verified_links(texts, near, rule)).withColumnRenamed("node", "first_node")

    named = equal.select(*key, F.col("node").alias("first_node")).join(linked, "first_node", "left")
    joined = sets.drop("signature").join(named, key, "left")
    joined = joined.withColumn("component", F.coalesce("component", "first_node", "row_key")).checkpoint()
    names = joined.groupBy("component").agg(F.min("given_id").alias("name"), F.count(F.lit(1)).alias("n")).where("n > 1")
    component_id = F.coalesce("name", "given_id", "component")
    return joined.join(names, "component", "left").select(
        F.col("given_id").alias("doc_id"), "n_shingles", component_id.alias("component_id"),
        F.coalesce("given_id", "row_key").eqNullSafe(component_id).alias("kept"),
    )
