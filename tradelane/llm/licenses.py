"""Fuzzy search for short license notices in texts.

Texts are reduced to lower-case words joined by single spaces. A notice that may have
k edits is cut into k + 1 seeds: by the pigeonhole principle one of them stands intact
in every occurrence. Exact seed hits give the candidate places; there the regex
library's bounded-error matching verifies the edits and gives the span.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tradelane.llm.text import ALPHANUMERIC, LOWER, Texts, Words, hash_words, text_slices

#: Phrases whose exact places are counted, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further notices, searched with edits like the base phrases.
OTHER_NOTICES = {
    "creative commons attribution": "cc-by",
    "gnu lesser general public license": "lgpl",
    "permission is hereby granted free of charge": "mit",
    "licensed under the mit license": "mit",
    "licensed under the apache license": "apache",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "released into the public domain": "public-domain",
    "confidential and proprietary": "proprietary",
}

SCAN_SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
    "labels string, score double, notices array<struct<label: string, first_word: long, last_word: long, edits: int>>"
)
_NOTICES = pa.list_(
    pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int32())])
)


class Notice(NamedTuple):
    phrase: bytes
    label: str
    base: bool
    edits: int
    seeds: list[tuple[int, bytes]]
    pattern: regex.Pattern


class Found(NamedTuple):
    label: str
    first_word: int
    last_word: int
    edits: int
    share: float
    base: bool


def _notice(phrase: str, label: str, base: bool) -> Notice:
    raw = phrase.encode()
    edits = min(4, len(raw) // 10)
    cuts = [len(raw) * i // (edits + 1) for i in range(edits + 2)]
    seeds = [(a, raw[a:b]) for a, b in zip(cuts, cuts[1:])]
    pattern = regex.compile(rb"(?b)(?<![^ ])(?:" + regex.escape(raw, literal_spaces=True) + b"){e<=%d}(?![^ ])" % edits)
    return Notice(raw, label, base, edits, seeds, pattern)


@lru_cache(maxsize=1)
def notices() -> list[Notice]:
    return [_notice(p, x, True) for p, x in BASE_PHRASES.items()] + [
        _notice(p, x, False) for p, x in OTHER_NOTICES.items()
    ]


def joined_words(texts: Texts, words: Words) -> tuple[bytes, np.ndarray]:
    """All words, lower-cased, each followed by one space; and where each begins."""
    lengths = words.ends - words.starts
    begins = np.cumsum(lengths + 1) - lengths - 1
    out = np.full(int(lengths.sum()) + len(lengths), 0x20, np.uint8)
    letters = np.ones(len(out), bool)
    letters[begins + lengths] = False
    out[letters] = LOWER[texts.data[ALPHANUMERIC[texts.data]]]
    return out.tobytes(), begins


def search(texts: Texts, words: Words) -> list[list[Found]]:
    """The notices found in each text."""
    found: list[list[Found]] = [[] for _ in range(len(texts))]
    text, begins = joined_words(texts, words)
    limits = np.append(begins, len(text))[words.first]
    for notice in notices():
        size, seen = len(notice.phrase), set()
        for offset, seed in notice.seeds:
            hit = text.find(seed)
            while hit >= 0:
                doc = int(np.searchsorted(limits, hit, "right")) - 1
                low = max(int(limits[doc]), hit - offset - notice.edits)
                high = min(int(limits[doc + 1]), hit - offset + size + notice.edits)
                exact = hit - offset
                whole = low <= exact < exact + size < limits[doc + 1] and (exact == limits[doc] or text[exact - 1] == 0x20)
                if whole and text[exact : exact + size + 1] == notice.phrase + b" ":
                    span, edits = (exact, exact + size), 0
                else:
                    match = notice.pattern.search(text, low, high) if notice.edits else None
                    span, edits = (match.span(), sum(match.fuzzy_counts)) if match else (None, 0)
                if span and span not in seen:
                    seen.add(span)
                    first, last = np.searchsorted(begins, [span[0], span[1] - 1], "right") - 1 - words.first[doc]
                    base = notice.base and edits == 0
                    found[doc].append(Found(notice.label, int(first), int(last), edits, 1 - edits / size, base))
                hit = text.find(seed, hit + 1)
    return found


def _row(found: list[Found]) -> dict[str, object]:
    places = [f.first_word for f in found if f.base]
    return {
        "n_base": len(places),
        "first_word": min(places, default=None),
        "last_word": max(places, default=None),
        "base_labels": ",".join(sorted({f.label for f in found if f.base})),
        "labels": ",".join(sorted({f.label for f in found})),
        "score": max((f.share for f in found), default=0.0),
        "notices": [f._asdict() for f in sorted(found, key=lambda f: f.first_word)],
    }


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document row: exact places of the base phrases, labels of all notices, and their spans in words.

    ``score`` is the similarity of the closest notice (1: verbatim, 0: none found). A
    null or empty text has no words and no notices; repeated rows are scanned alike.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                words = hash_words(texts, ALPHANUMERIC)
                rows = [_row(found) for found in search(texts, words)]
                columns = {name: [row[name] for row in rows] for name in rows[0]}
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch["doc_id"].slice(texts.first, len(texts)), "n_words": np.diff(words.first)}
                    | {name: pa.array(columns[name], pa.int64()) for name in ("n_base", "first_word", "last_word")}
                    | {name: pa.array(columns[name], pa.string()) for name in ("base_labels", "labels")}
                    | {"score": pa.array(columns["score"], pa.float64()), "notices": pa.array(columns["notices"], _NOTICES)}
                )

    return docs.select("doc_id", "text").mapInArrow(scan, SCAN_SCHEMA)
