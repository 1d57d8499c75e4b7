"""Language identification of mixed-language text by spans.

Every word is scored for each language by its letter trigrams. The script of its
letters first narrows the candidates to languages that write in it. A Viterbi search
with a penalty for each switch then labels spans of words, and a document takes the
language that labels most of its letters.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelane.llm.text import ALPHANUMERIC, LOWER, SLICE_BYTES, Texts, text_slices

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
MIN_SCRIPT_SHARE = 0.001
BUCKETS = 1 << 16

#: Scripts by ranges of UTF-8 lead bytes; other bytes say nothing about the script.
SCRIPTS = [
    ("Latin", 0x41, 0x5A),
    ("Latin", 0x61, 0x7A),
    ("Latin", 0xC3, 0xCA),
    ("Greek", 0xCD, 0xCF),
    ("Cyrillic", 0xD0, 0xD3),
    ("Armenian or Hebrew", 0xD4, 0xD7),
    ("Arabic", 0xD8, 0xDD),
    ("Indic or Thai", 0xE0, 0xE0),
    ("Georgian, Ethiopic or Khmer", 0xE1, 0xE1),
    ("Kana", 0xE3, 0xE3),
    ("Han", 0xE4, 0xE9),
    ("Hangul", 0xEA, 0xED),
]
_NAMES = list(dict.fromkeys(name for name, _, _ in SCRIPTS))
_SCRIPT_BITS = np.zeros(256, np.uint16)
for _name, _low, _high in SCRIPTS:
    _SCRIPT_BITS[_low : _high + 1] = 1 << _NAMES.index(_name)
LETTERS = ALPHANUMERIC.copy()
LETTERS[0x30:0x3A] = False
_LETTER = regex.compile(r"\p{L}")
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True

COUNT_SCHEMA = "lang string, feature int, n long"
LANGUAGE_SCHEMA = (
    "doc_id long, lang_pred string, score double, spans array<struct<first_word: int, last_word: int, lang: string>>"
)
_SPANS = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("lang", pa.string())]))


class Model(NamedTuple):
    """Languages, their log probability per trigram bucket, and which languages use each script."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


class LetterRuns(NamedTuple):
    features: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    first: np.ndarray


def letter_runs(texts: Texts) -> LetterRuns:
    """Trigram bucket of every letter byte, cut into words, with the script bits of each word."""
    data, bounds = texts.data, texts.bounds
    inside = LETTERS[data]
    letters = np.where(inside, LOWER[data], 0x20).astype(np.uint32)
    before, earlier = np.full_like(letters, 0x20), np.full_like(letters, 0x20)
    before[1:], earlier[2:] = letters[:-1], letters[:-2]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    before[heads], earlier[heads] = 0x20, 0x20
    earlier[heads[heads + 1 < len(data)] + 1] = 0x20
    mixed = (earlier * np.uint32(0x9E3779B1) ^ before * np.uint32(0x85EBCA77) ^ letters * np.uint32(0xC2B2AE3D)) >> 16
    begins = inside & (before == 0x20)
    starts = np.flatnonzero(begins)
    offsets = (np.cumsum(inside) - inside)[starts]
    total = int(inside.sum())
    scripts = np.bitwise_or.reduceat(_SCRIPT_BITS[data[inside]], offsets) if len(starts) else np.zeros(0, np.uint16)
    lengths = np.diff(np.append(offsets, total))
    return LetterRuns(mixed[inside].astype(np.int64), offsets, lengths, scripts, np.searchsorted(starts, bounds))


def train(docs: DataFrame, usable: Column, max_rows: int = 20_000) -> Model:
    """Learn from the text and ``lang`` of the usable rows, at most about ``max_rows`` per language.

    The sample is drawn by a hash of the id, so it is the same on every run. Rows
    with a null text or language teach nothing.
    """
    rows = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros((1 << len(_NAMES), 0), bool))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, max_rows / sizes[lang]))])
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch["lang"].to_pylist())
            for texts in text_slices(batch["text"]):
                runs = letter_runs(texts)
                document = np.repeat(np.arange(len(texts)), np.diff(runs.first))
                word_lang = labels[texts.first : texts.first + len(texts)][document]
                letter_lang = np.repeat(word_lang, runs.lengths)
                for lang in np.unique(word_lang):
                    total = totals.setdefault(str(lang), np.zeros(BUCKETS + len(_NAMES), np.int64))
                    total[:BUCKETS] += np.bincount(runs.features[letter_lang == lang], minlength=BUCKETS)
                    for s in range(len(_NAMES)):
                        total[BUCKETS + s] += int(((runs.scripts[word_lang == lang] >> s) & 1).sum())
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(seen), pa.string()), "feature": seen.astype(np.int32), "n": total[seen]}
            )

    counted = sample.select("lang", "text").mapInArrow(count, COUNT_SCHEMA).groupBy("lang", "feature").agg(F.sum("n"))
    counts = np.zeros((BUCKETS + len(_NAMES), len(languages)))
    for lang, feature, n in counted.collect():
        counts[feature, languages.index(lang)] = n
    trigrams = counts[:BUCKETS] + 0.5
    uses = counts[BUCKETS:] > MIN_SCRIPT_SHARE * counts[BUCKETS:].sum(axis=0)
    bits = (np.arange(1 << len(_NAMES))[:, None] >> np.arange(len(_NAMES))) & 1
    allowed = (bits @ ~uses) == 0  # every script of the word is one the language uses
    allowed[~allowed.any(axis=1)] = True
    return Model(languages, np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32), allowed)


def _one_language_is_best(scores: np.ndarray, best: int) -> bool:
    """True if no stretch of words gains more in another language than one switch costs."""
    gains = np.cumsum(scores - scores[:, best : best + 1], axis=0)
    floor = np.minimum(np.minimum.accumulate(gains, axis=0), 0)
    return float((gains - floor).max()) <= SWITCH_PENALTY


def label_words(scores: np.ndarray) -> np.ndarray:
    """The language of each word on the best path, where each switch costs ``SWITCH_PENALTY``."""
    best = int(scores.sum(axis=0).argmax())
    if _one_language_is_best(scores, best):
        return np.full(len(scores), best)
    switched = np.zeros(scores.shape, bool)
    leaders = np.zeros(len(scores), np.int64)
    total = scores[0].astype(np.float64)
    for i in range(1, len(scores)):
        leaders[i] = leader = int(total.argmax())
        jump = total[leader] - SWITCH_PENALTY
        switched[i] = jump > total
        total = np.maximum(total, jump) + scores[i]
    path = np.empty(len(scores), np.int64)
    path[-1] = total.argmax()
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = leaders[i] if switched[i, path[i]] else path[i]
    return path


def with_letters(texts: Texts) -> np.ndarray:
    """Which texts hold a letter of any script; digits, signs and numerals such as ½ are none."""
    before = np.concatenate([[0], np.cumsum(_ASCII_LETTER[texts.data])])[texts.bounds]
    found = before[1:] > before[:-1]
    for i in np.flatnonzero(~found & (texts.bounds[1:] > texts.bounds[:-1])).tolist():
        raw = texts.data[texts.bounds[i] : texts.bounds[i + 1]]
        found[i] = _LETTER.search(raw.tobytes().decode()) is not None
    return found


def predict_texts(model: Model, texts: Texts) -> list[tuple[str, float, list[dict[str, object]]]]:
    """Language, score and labelled spans of each text."""
    runs = letter_runs(texts)
    out: list[tuple[str, float, list[dict[str, object]]]] = []
    if len(runs.offsets) and model.languages:
        scores = np.add.reduceat(model.trigrams[runs.features], runs.offsets, axis=0)
        scores = np.where(model.scripts[runs.scripts], scores, scores.min(axis=1, keepdims=True) - SWITCH_PENALTY)
    for a, b, has_letter in zip(runs.first.tolist(), runs.first[1:].tolist(), with_letters(texts).tolist()):
        if not (model.languages and has_letter):
            out.append((UNDETERMINED, 0.0, []))
            continue
        path, weight = label_words(scores[a:b]), runs.lengths[a:b]
        shares = np.bincount(path, weight, minlength=len(model.languages)) / weight.sum()
        total = scores[a:b].sum(axis=0, dtype=np.float64)
        chosen = int(np.lexsort((total, shares))[-1])
        belief = np.exp(total - total.max())
        cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), b - a]
        spans = [
            {"first_word": s, "last_word": e - 1, "lang": model.languages[path[s]]} for s, e in zip(cuts, cuts[1:])
        ]
        certain = float(belief[chosen] / belief.sum()) if shares[chosen] > 0.999 else 1.0
        out.append((model.languages[chosen], float(shares[chosen]) * certain, spans))
    return out


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Predicted language of every document row, from its text alone.

    A null text, or one without a letter, is ``und`` with score 0 and no spans. The
    score is the share of letters labelled with the language, times the model's
    belief where a single language labels everything. Repeated rows agree.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    limit = max(100_000, SLICE_BYTES * 4 // max(4, len(model.languages)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"], limit):
                langs, scores, spans = zip(*predict_texts(shared.value, texts))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(texts.first, len(texts)),
                        "lang_pred": pa.array(langs, pa.string()),
                        "score": pa.array(scores, pa.float64()),
                        "spans": pa.array(spans, _SPANS),
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(predict, LANGUAGE_SCHEMA)


def keep_languages(docs: DataFrame, model: Model, wanted: Collection[str] | None = None) -> DataFrame:
    """The documents whose text is in a ``wanted`` language (default: has any letters); ``lang`` becomes the text's own.

    Each row is judged by the language that its text shows, whatever it states. Null texts and
    those without a letter go in any case. A model that knows no language leaves the stated
    ones. All other columns and repeated rows stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    limit = max(100_000, SLICE_BYTES * 4 // max(4, len(model.languages)))
    names = docs.columns

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.concatenate([np.zeros(0, bool), *(with_letters(texts) for texts in text_slices(batch["text"]))])
            shown = batch["lang"].to_pylist()
            judged = np.flatnonzero(keep).tolist()
            if shared.value.languages and judged:
                for texts in text_slices(batch["text"].take(pa.array(judged)), limit):
                    for i, (lang, *_) in zip(judged[texts.first :], predict_texts(shared.value, texts)):
                        shown[i] = lang
            if wanted is not None:
                keep &= np.array([lang in wanted for lang in shown], bool)
            columns = [pa.array(shown, pa.string()) if name == "lang" else batch[name] for name in names]
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(keep))

    return docs.mapInArrow(judge, docs.schema)
