"""Remove long byte strings that occur more than once in a corpus.

Every 200-byte window is represented by one anchor: the 64-byte gram inside it with
the smallest hash. Equal windows have equal anchors, so repeats are searched only
among places with the same anchor. Where the whole context of an anchor (all windows
that hold it) stands elsewhere too, it is a repeat at once. The windows of an anchor with
differing contexts are counted by their hashes, a group of neighbouring windows at a time.
Hashes spread evenly however common an anchor is, so a line that stands in a third of all
documents is handled like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelane.llm.key_filter import in_filter, key_filter
from tradelane.llm.text import Texts, mix, text_slices
from tradelane.session import new_work_dir
from tradelane.sources.storage import remove_folder

LENGTH = 200
GRAM = 64
REACH = LENGTH - GRAM
WIDTH = REACH + LENGTH
#: So many neighbouring windows are first counted as one, by the bytes that they have in common.
TOGETHER = 12
PLACE_SCHEMA = (
    "deal long, anchor long, context long, row_key long, place int, low int, high int, repeated boolean, open boolean"
)
_PLACE = np.uint64((1 << 31) - 1)
_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes that begin at each byte, by doubling."""
    hashes, factor, size = _CODES[data], np.uint64(0x9E3779B97F4A7C15), 1
    with np.errstate(over="ignore"):
        while size < GRAM:
            hashes = hashes[:-size] * factor + hashes[size:]
            factor, size = factor * factor, 2 * size
    return mix(hashes)


def window_anchors(texts: Texts, hashes: np.ndarray) -> np.ndarray:
    """Places of the anchors of all windows that lie within one text; of equal grams the first counts."""
    lowest = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    span, size = REACH + 1, 1
    while 2 * size <= span:
        lowest, size = np.minimum(lowest[:-size], lowest[size:]), 2 * size
    lowest = np.minimum(lowest[: len(lowest) - (span - size)], lowest[span - size :])
    sizes = np.diff(texts.bounds)
    change = np.zeros(len(texts.data) + 1, np.int64)
    whole = sizes >= LENGTH
    np.add.at(change, texts.bounds[:-1][whole], 1)
    np.add.at(change, texts.bounds[1:][whole] - LENGTH + 1, -1)
    chosen = lowest[np.cumsum(change)[: len(lowest)] > 0] & _PLACE
    new = np.ones(len(chosen), bool)
    new[1:] = chosen[1:] != chosen[:-1]
    return chosen[new].astype(np.int64)


def range_hashes(hashes: np.ndarray, low: np.ndarray, high: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Hash of each byte range of ``GRAM`` to ``WIDTH`` bytes, from the grams that cover it."""
    out = mix(seed.astype(np.uint64))
    for k in range(-(-WIDTH // GRAM)):
        out = mix(out ^ hashes[np.minimum(low + GRAM * k, high - GRAM)])
    return out


def compare_nearby(anchor: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which places of a batch are ``repeated`` and ``open`` by what the batch itself shows, and where each goes next.

    Of the places of one anchor, those with its least and greatest context go to the anchor, where
    they tell all others whether it has differing contexts. The rest is spread: to its context,
    or, as the batch has an equal one, anywhere.
    """
    order = np.lexsort((context, anchor))
    a, c = anchor[order], context[order]
    new_anchor = np.concatenate([[True], a[1:] != a[:-1], [True]])
    new_context = new_anchor.copy()
    new_context[1:-1] |= c[1:] != c[:-1]
    contexts = np.bincount(np.cumsum(new_anchor[:-1]) - 1, weights=new_context[:-1])
    first = new_context[:-1]
    repeated, is_open, deal = np.empty(len(a), bool), np.empty(len(a), bool), np.empty(len(a), np.uint64)
    repeated[order] = ~(first & new_context[1:])
    is_open[order] = first & (contexts[np.cumsum(new_anchor[:-1]) - 1] > 1)
    elsewhere = np.where(first, mix(a ^ mix(c)), mix(c + np.arange(len(a), dtype=np.uint64)))
    deal[order] = np.where(new_anchor[:-1] | new_anchor[1:], a, elsewhere)
    return repeated, is_open, deal


def find_anchors(docs: DataFrame) -> DataFrame:
    """``anchor, context`` hashes and ``row_key, place, low, high`` in bytes for all anchors of all rows.

    ``repeated`` and ``open`` are as in ``sort_out``, as far as nearby rows show. ``deal`` brings
    equal anchors together, but spreads places of common ones that need not be compared again.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["row_key"].to_numpy()
            for texts in text_slices(batch["text"]):
                if len(texts.data) < LENGTH:
                    continue
                hashes = gram_hashes(texts.data)
                at = window_anchors(texts, hashes)
                owner = np.searchsorted(texts.bounds, at, "right") - 1
                begin = texts.bounds[owner]
                low = np.maximum(begin, at - REACH)
                high = np.minimum(texts.bounds[owner + 1], at + LENGTH)
                context = range_hashes(hashes, low, high, (at - low) * 1024 + high - at)
                anchor = hashes[at]
                repeated, is_open, deal = compare_nearby(anchor, context)
                columns = {
                    "deal": deal.view(np.int64),
                    "anchor": anchor.view(np.int64),
                    "context": context.view(np.int64),
                    "row_key": keys[texts.first : texts.first + len(texts)][owner],
                    "place": (at - begin).astype(np.int32),
                    "low": (low - begin).astype(np.int32),
                    "high": (high - begin).astype(np.int32),
                    "repeated": repeated,
                    "open": is_open,
                }
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select("row_key", "text").mapInArrow(find, PLACE_SCHEMA)


def sort_out(anchors: DataFrame) -> DataFrame:
    """Keep anchors that occur again: ``repeated`` with the same context, ``open`` with another one.

    Rows come sorted and are judged by their neighbours alone, as a stream. Of equal
    contexts that meet, only the first and last stay open.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        before: tuple[int, int] | None = None
        for batch in _with_end(batches):
            table = pa.Table.from_batches([batch]) if batch is not None else None
            if table is not None and not table.num_rows:
                continue
            rows = table if held is None else held if table is None else pa.concat_tables([held, table])
            if rows is None:
                return
            anchor, context = (np.asarray(rows[c]) for c in ("anchor", "context"))
            count = rows.num_rows - (table is not None)
            same_anchor, same_context = np.zeros(len(anchor) + 1, bool), np.zeros(len(anchor) + 1, bool)
            same_anchor[1:-1] = anchor[1:] == anchor[:-1]
            same_context[1:-1] = same_anchor[1:-1] & (context[1:] == context[:-1])
            if before is not None:
                same_anchor[0] = before[0] == anchor[0]
                same_context[0] = same_anchor[0] and before[1] == context[0]
            known = [rows[c].to_numpy()[:count].astype(bool) for c in ("repeated", "open")]
            repeated = (same_context[:-1] | same_context[1:])[:count] | known[0]
            differs = same_anchor & ~same_context
            is_open = (differs[:-1] | differs[1:])[:count] | (known[1] & ~same_context[:-1][:count])
            chosen = np.flatnonzero(repeated | is_open)
            out = rows.slice(0, count).take(pa.array(chosen)).select(["anchor", "row_key", "place", "low", "high"])
            out = out.append_column("repeated", pa.array(repeated[chosen])).append_column("open", pa.array(is_open[chosen]))
            yield from out.combine_chunks().to_batches()
            if count:
                before = (int(anchor[count - 1]), int(context[count - 1]))
            held = rows.slice(count)

    dealt = anchors.repartition("deal").sortWithinPartitions("deal", "anchor", "context", F.desc("open")).drop("deal")
    schema = "anchor long, row_key long, place int, low int, high int, repeated boolean, open boolean"
    return dealt.mapInArrow(judge, schema)


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def cut_contexts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The bytes around every open anchor; only texts that have one are shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(key_filter(places.select(F.col("row_key").alias("key"))))
    wanted = places.groupBy("row_key").agg(
        F.collect_list("anchor").alias("anchors"), F.collect_list("place").alias("places")
    )

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_filter(shared.value, batch["row_key"].to_numpy())))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, anchors, places in zip(*(batch[c] for c in ("row_key", "text", "anchors", "places"))):
                raw, at = memoryview(text.as_buffer()), places.values.to_pylist()
                yield pa.RecordBatch.from_pydict(
                    {
                        "anchor": anchors.values,
                        "row_key": pa.array([key.as_py()] * len(at), pa.int64()),
                        "place": places.values,
                        "bytes": pa.array([bytes(raw[max(0, p - REACH) : p + LENGTH]) for p in at], pa.binary()),
                    }
                )

    joined = docs.select("row_key", "text").mapInArrow(choose, "row_key long, text string").join(wanted, "row_key")
    return joined.mapInArrow(cut, "anchor long, row_key long, place int, bytes binary")


class Cut(NamedTuple):
    """Gram hashes of contexts in a row, each one's anchor, and the fewest and most bytes its windows have before it."""

    hashes: np.ndarray
    at: np.ndarray
    fewest: np.ndarray
    most: np.ndarray


def _hash_contexts(batch: pa.RecordBatch) -> Cut:
    parts = batch["bytes"].to_pylist()
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
    most = np.minimum(batch["place"].to_numpy(), REACH).astype(np.int64)
    at = np.concatenate([[0], ends[:-1]]) + most
    return Cut(gram_hashes(np.frombuffer(b"".join(parts), np.uint8)), at, np.maximum(0, LENGTH - (ends - at)), most)


def count_windows(contexts: DataFrame, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``row_key, low, high`` of all byte ranges whose windows occur in several contexts.

    ``TOGETHER`` neighbouring windows are judged as one: they can occur elsewhere only if the
    bytes that all of them share do, and they all do if the bytes that they cover do. Only
    where the first is true and the second is open are single windows counted. ``save`` stores
    what is found in between.
    """

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cut, groups = _hash_contexts(batch), np.arange(REACH // TOGETHER + 1)
            first, last = groups * TOGETHER, np.minimum(groups * TOGETHER + TOGETHER - 1, REACH)
            context, part = np.nonzero((first <= cut.most[:, None]) & (last >= cut.fewest[:, None]))
            at, place = cut.at[context], batch["place"].to_numpy()[context]
            shared = range_hashes(cut.hashes, at - first[part], at + LENGTH - last[part], part)
            nearest, farthest = np.maximum(first[part], cut.fewest[context]), np.minimum(last[part], cut.most[context])
            covered = range_hashes(cut.hashes, at - farthest, at + LENGTH - nearest, nearest * 1024 + farthest)
            repeated, is_open, deal = compare_nearby(shared, covered)
            yield pa.RecordBatch.from_pydict(
                {
                    "deal": deal.view(np.int64),
                    "anchor": shared.view(np.int64),
                    "context": covered.view(np.int64),
                    "row_key": batch["row_key"].to_numpy()[context],
                    "place": place,
                    "low": (place - farthest).astype(np.int32),
                    "high": (place + LENGTH - nearest).astype(np.int32),
                    "repeated": repeated,
                    "open": is_open,
                }
            )

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            cut, parts = _hash_contexts(batch), batch["parts"].to_pylist()
            context = np.repeat(np.arange(len(parts)), [len(p) * TOGETHER for p in parts])
            before = (np.concatenate(parts)[:, None] * TOGETHER + np.arange(TOGETHER)).ravel()
            exists = (before >= cut.fewest[context]) & (before <= cut.most[context])
            context, before = context[exists], before[exists]
            low = cut.at[context] - before
            window = range_hashes(cut.hashes, low, low + LENGTH, before)
            key = mix(window ^ mix(batch["anchor"].to_numpy()[context].view(np.uint64)))
            repeated, is_open, deal = compare_nearby(key, key)
            begin = (batch["place"].to_numpy()[context] - before).astype(np.int32)
            yield pa.RecordBatch.from_pydict(
                {
                    "deal": deal.view(np.int64),
                    "anchor": key.view(np.int64),
                    "context": key.view(np.int64),
                    "row_key": batch["row_key"].to_numpy()[context],
                    "place": begin,
                    "low": begin,
                    "high": begin + np.int32(LENGTH),
                    "repeated": repeated,
                    "open": is_open,
                }
            )

    groups = save(sort_out(contexts.mapInArrow(group, PLACE_SCHEMA)).drop("anchor"), "window-groups")
    part = F.floor((F.col("place") - F.col("low")) / TOGETHER).cast("int")
    wanted = groups.where("open").groupBy("row_key", "place").agg(F.collect_set(part).alias("parts"))
    windows = sort_out(contexts.join(wanted, ["row_key", "place"]).mapInArrow(single, PLACE_SCHEMA))
    return groups.unionByName(windows.drop("anchor")).where("repeated").select("row_key", "low", "high")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if the table has such a column already."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    # What the write has shuffled is of no use once it is done, so its disk space is freed at once.
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    return spark.read.parquet(path)


def saved(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write a table in the shared folder and read it back, so that later steps do not compute it again."""
    return _write_and_read(spark, df, new_work_dir(spark, label))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function that stores tables as ``saved`` does, until the block ends and removes them.

    What is made of them has to be stored or checkpointed within the block.
    """
    made: list[str] = []

    def save(df: DataFrame, label: str) -> DataFrame:
        made.append(new_work_dir(spark, label))
        return _write_and_read(spark, df, made[-1])

    try:
        yield save
    finally:
        for path in made:
            remove_folder(spark, path)


def mark_repeats(docs: DataFrame, name: str = "repeats") -> DataFrame:
    """The given rows with ``name``: byte ranges (low, high) of text that occurs elsewhere, unmerged.

    Null and short texts have none. Repeated rows repeat each other's whole text. Other
    columns are kept as they are, whatever their names; ``name`` must be a new one.
    """
    spark, key = docs.sparkSession, free_name(docs, "row_key")
    texts = docs.where("text IS NOT NULL").select(F.xxhash64("doc_id", "text").alias("row_key"), "text")
    with passing_tables(spark) as save:
        known = save(sort_out(find_anchors(texts)), "anchors")
        contexts = save(cut_contexts(texts, known.where("open")), "contexts")
        ranges = known.where("repeated").select("row_key", "low", "high").unionByName(count_windows(contexts, save))
        by_row = saved(spark, ranges.groupBy("row_key").agg(F.collect_list(F.struct("low", "high")).alias("ranges")), "ranges")
    by_row = by_row.select(F.col("row_key").alias(key), F.col("ranges").alias(name))
    return docs.withColumn(key, F.xxhash64("doc_id", "text")).join(by_row, key, "left").select(*docs.columns, name)


def _covered(size: int, ranges: pa.Scalar) -> np.ndarray:
    change = np.zeros(size + 1, np.int64)
    if ranges.is_valid:
        np.add.at(change, np.asarray(ranges.values.field("low")), 1)
        np.add.at(change, np.asarray(ranges.values.field("high")), -1)
    return np.cumsum(change[:-1]) > 0


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per row: its bytes, how many lie in repeated strings, in how many runs, and a digest of the rest."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch["text"], batch["repeats"]):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.zeros(0, np.uint8)
                gone = _covered(len(data), ranges)
                runs = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), runs, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            columns = list(zip(*rows)) or [[], [], [], []]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return mark_repeats(docs.select("doc_id", "text")).select("doc_id", "text", "repeats").mapInArrow(report, schema)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The rows with repeated strings taken out of ``text``; a character cut in part goes as a whole.

    ``n_chars`` is brought up to date. A text that is all repeats becomes empty.
    """
    name = free_name(docs, "repeats")
    found, schema = mark_repeats(docs, name), docs.schema
    types = {field.name: field.dataType for field in schema}

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str | None] = []
            for text, ranges in zip(batch["text"], batch[name]):
                if not text.is_valid or not ranges.is_valid:
                    texts.append(text.as_py())
                    continue
                data = np.frombuffer(text.as_buffer(), np.uint8)
                character = np.cumsum((data & 0xC0) != 0x80)
                gone = np.isin(character, character[_covered(len(data), ranges)])
                texts.append(data[~gone].tobytes().decode())
            changed = {"text": pa.array(texts, pa.string())}
            if "n_chars" in types:
                changed["n_chars"] = pa.array([None if t is None else len(t) for t in texts], batch["n_chars"].type)
            names = schema.names
            yield pa.RecordBatch.from_arrays([changed.get(n, batch[n]) for n in names], names=names)

    return found.mapInArrow(remove, schema)
