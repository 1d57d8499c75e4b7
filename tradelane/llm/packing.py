"""Pack tokenised documents into fixed-length training sequences by vector best fit.

Every sequence (bin) has three capacities: tokens, document pieces and attention
cost (the sum of squared piece lengths). Pieces are placed longest first; a piece
goes to the open bin that has room in all three dimensions and scores best, either
by the smallest weighted norm of what would be left or by the largest weighted dot
product of demand and room. Only if none has room is a new bin opened.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_OF_DOCUMENT = 2
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long"

# A space before a visible character always starts a new pre-token of the byte-level
# vocabulary, so text can be cut there and each chunk encoded, and cached, on its own.
_PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CHUNK_BREAK = re.compile(r" (?=\S)")
_LOOSE_SPACE = re.compile(r" (?!\S)")


class Capacities(NamedTuple):
    """Limits of one sequence; ``attention`` defaults to that of one full-length piece."""

    tokens: int = 1024
    pieces: int = 1024
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.pieces, self.attention or self.tokens**2], dtype=np.float64)


def byte_pair_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` file, for fast encoding of single chunks.

    Its ids must follow the order of its merges, as ids of trained vocabularies do.
    """
    spec = json.loads(tokenizer_json)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    as_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocabulary = {k: v for k, v in spec["model"]["vocab"].items() if k not in special}
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids do not follow the order of its merges")
    ranks = {bytes(as_byte[c] for c in token): rank for token, rank in vocabulary.items()}
    return tiktoken.Encoding("byte-level", pat_str=_PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special)


class ChunkEncoder:
    """Encodes texts chunk by chunk, keeping the ids of the chunks seen so far (at most ``limit``).

    A chunk is stored without its leading space; the
    first chunk of a text, which has none, is stored with a space put before it.
    """

    def __init__(self, tokenizer_json: str, limit: int = 600_000):
        self.encoding = byte_pair_encoding(tokenizer_json)
        self.special = re.compile("|".join(map(re.escape, self.encoding.special_tokens_set)) or r"(?!)")
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.slots: dict[str | None, int] = {None: 0}  # None stands for the end of a document
        self.ids, self.starts, self.lengths = array("I", [END_OF_DOCUMENT]), array("q", [0]), array("q", [1])

    def _learn(self, chunk: str) -> int:
        if chunk in self.slots:
            return self.slots[chunk]
        text = chunk[1:] if chunk[:1] == " " else " " + chunk
        if self.special.search(text):
            ids = self.encoding.encode(text, allowed_special="all")
        else:
            ids = self.encoding.encode_ordinary(text)
        slot = self.slots[chunk] = len(self.starts)
        self.starts.append(len(self.ids))
        self.lengths.append(len(ids))
        self.ids.extend(ids)
        return slot

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by the end id, and the number of ids of each text."""
        if len(self.slots) > self.limit:
            self.clear()
        chunks: list[str | None] = []
        counts = np.empty(len(texts), np.int64)
        for i, text in enumerate(texts):
            before = len(chunks)
            if text:
                parts = _CHUNK_BREAK.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")
                parts[0] = " " + parts[0]
                chunks += parts
            chunks.append(None)
            counts[i] = len(chunks) - before
        index = np.fromiter(map(self.slots.get, chunks, repeat(-1)), np.int64, len(chunks))
        for i in np.flatnonzero(index < 0).tolist():
            index[i] = self._learn(chunks[i])
        lengths, starts = np.array(self.lengths)[index], np.array(self.starts)[index]
        ends = np.cumsum(lengths)
        ids = np.array(self.ids)[np.repeat(starts - ends + lengths, lengths) + np.arange(int(ends[-1]))]
        return ids, np.add.reduceat(lengths, np.cumsum(counts) - counts)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> ChunkEncoder:
    return ChunkEncoder(tokenizer_json)


def cut_pieces(docs: DataFrame, tokenizer_json: str, max_tokens: int = 1024, apart: str | None = None) -> DataFrame:
    """Tokenise every text and cut the ids into pieces of ``max_tokens``; only a first piece may be shorter.

    A null or empty text has the end id alone. Each row is handled on its own, so
    repeated rows give repeated pieces. The text column ``apart`` is kept, if named.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(shared.value)
        for frame in frames:
            sizes = frame["text"].str.len().fillna(0).to_numpy(np.int64)
            for _, part in frame.groupby(np.cumsum(sizes) // 1_000_000):
                yield encode_part(encoder, part)

    def encode_part(encoder: ChunkEncoder, part: pd.DataFrame) -> pd.DataFrame:
        ids, counts = encoder.encode([t if isinstance(t, str) else "" for t in part["text"]])
        number = -(-counts // max_tokens)
        row = np.repeat(np.arange(len(part)), number)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
        short = counts - (number - 1) * max_tokens
        start = np.where(piece == 0, 0, short[row] + (piece - 1) * max_tokens)
        length = np.where(piece == 0, short[row], max_tokens)
        place = (np.cumsum(counts) - counts)[row] + start
        raw = memoryview(ids.astype("<u4").tobytes())
        crc = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(place.tolist(), length.tolist())]
        kept = {name: part[name].array[row] for name in extra}
        return pd.DataFrame(
            {"doc_id": part["doc_id"].array[row], "piece": piece, "start": start, "length": length, "ids_crc32": crc, **kept}
        )

    extra = [apart] if apart else []
    return docs.select("doc_id", "text", *extra).mapInPandas(pieces, _with_text(PIECE_SCHEMA, apart))


def _with_text(schema: str, column: str | None) -> str:
    return f"{schema}, {column} string" if column else schema


def best_fit(
    lengths: np.ndarray,
    capacities: Capacities = Capacities(),
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3),
    rule: str = "norm",
) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of every piece, placing longer pieces first.

    ``rule`` is ``norm`` (smallest weighted residual norm) or ``dot`` (largest
    weighted dot product of demand and room); ties go to the bin opened first.
    """
    full = capacities.vector()
    demand = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2], axis=1) / full
    if len(lengths) and demand.max() > 1:
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    scale = np.asarray(weights)[:, None]
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room = np.zeros((3, len(lengths) + 1))
    used = np.zeros(len(lengths) + 1, np.int64)
    opened, live = 0, np.zeros(0, np.int64)
    slack = 1e-9
    for count, i in enumerate(np.argsort(-lengths, kind="stable")):
        need = demand[i][:, None]
        if count % 512 == 0:  # bins without a free token take nothing more
            live = np.flatnonzero(room[0, :opened] > slack)
        left = room[:, live] - need
        fits = (left >= -slack).all(axis=0)
        if fits.any():
            score = (scale * left**2).sum(axis=0) if rule == "norm" else -(scale * room[:, live] * need).sum(axis=0)
            chosen = live[np.argmin(np.where(fits, score, np.inf))]
        else:
            chosen, opened = opened, opened + 1
            room[:, chosen] = 1.0
            if lengths[i] < capacities.tokens:
                live = np.append(live, chosen)
        bins[i], offsets[i] = chosen, used[chosen]
        room[:, chosen] -= demand[i]
        used[chosen] += lengths[i]
    return bins, offsets


def pack(
    pieces: DataFrame,
    capacities: Capacities = Capacities(),
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3),
    rule: str = "norm",
    block_rows: int = 10_000,
    apart: str | None = None,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and its gapless ``offset`` there.

    Pieces are dealt out at random but repeatably, and packed in blocks of
    ``block_rows``: memory is bounded whatever the input, no key can gather rows in
    one task, and each block wastes at most a few partly filled sequences. Pieces that
    differ in the text column ``apart`` never share a sequence.
    """

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base, waiting, rows, label = TaskContext.get().partitionId() << 40, [], 0, None

        def packed() -> pd.DataFrame:
            nonlocal base, waiting, rows
            block = pd.concat(waiting, ignore_index=True)
            bins, offsets = best_fit(block["length"].to_numpy(np.int64), capacities, weights, rule)
            block["sequence_id"], block["offset"] = base + bins, offsets
            base, waiting, rows = base + int(bins.max()) + 1, [], 0
            return block

        for frame in frames:
            for group in [part for _, part in frame.groupby(apart, sort=False, dropna=False)] if apart else [frame]:
                if apart and rows and group[apart].iloc[0] != label:
                    yield packed()
                label = group[apart].iloc[0] if apart else None
                for start in range(0, len(group), block_rows):
                    part = group.iloc[start : start + block_rows]
                    if rows and rows + len(part) > block_rows:
                        yield packed()
                    waiting.append(part)
                    rows += len(part)
        if rows:
            yield packed()

    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    dealt = pieces.repartition(order).sortWithinPartitions(*([apart] if apart else []), order, "doc_id", "piece")
    return dealt.mapInPandas(assign, _with_text(PACKED_SCHEMA, apart))


def pack_documents(
    docs: DataFrame, tokenizer_json: str, capacities: Capacities = Capacities(), apart: str | None = None
) -> DataFrame:
    """One row per piece of every document, with its place in a packed sequence.

    Documents that differ in the text column ``apart``, such as their language, share none.
    """
    return pack(cut_pieces(docs, tokenizer_json, capacities.tokens, apart), capacities, apart=apart)
