"""Near duplicates, repeated strings, vector search and components against brute force, on rows made up here."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelane.llm import near_duplicates, repeats, vector_search
from tradelane.llm.text import text_slices
from tradelane.llm.components import connected_components


@pytest.fixture
def docs(spark):
    """Random texts with exact copies, near copies, shared passages and odd rows."""
    rng = np.random.default_rng(5)
    words = lambda n: [f"word{k}" for k in rng.integers(0, 500, n)]
    texts = [" ".join(words(int(n))) for n in rng.integers(1, 120, 60)]
    for i in range(0, 30, 2):
        changed = texts[i].split(" ")
        for place in rng.integers(0, len(changed), 1 + i // 10):
            changed[place] = "changed"
        texts += [" ".join(changed), texts[i]]
    passage = " ".join(words(45))
    texts += [f"{' '.join(words(20))} {passage} {' '.join(words(9))}" for _ in range(6)]
    texts += [None, "", "  ", "one", "one two", "one", "é" * 150, "é" * 150 + "x", "ab" * 400]
    rows = [(i, t, None, len(t) if t else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long"), texts


def components_of(texts, words, percent):
    sets = []
    for text in texts:
        found = (text or "").lower().split()
        sets.append({tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set())
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, words, percent):
    frame, texts = docs
    rule = near_duplicates.Rule(words, percent)
    want = components_of(texts, words, percent)
    got = near_duplicates.duplicate_groups(frame, rule).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    kept = near_duplicates.keep_one_of_each(frame.unionByName(frame.limit(3)), rule)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({root for _, root in want.values()})


def test_rows_with_one_id_or_none_are_compared_by_text(spark):
    story, other, third = (" ".join(f"{w}{k}" for k in range(40)) for w in "abc")
    rows = [(1, story), (1, other), (1, other), (None, third), (None, story), (None, third + " end"), (None, "d e f")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.text[:2]) for r in near_duplicates.keep_one_of_each(frame).collect())
    assert kept == [(0, "c0"), (0, "d "), (1, "a0"), (1, "b0")]
    groups = near_duplicates.duplicate_groups(frame).collect()
    assert len(groups) == 7 and len({r.component_id for r in groups if r.doc_id is None}) == 3


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 150)
    frame, texts = docs
    got = near_duplicates.duplicate_groups(frame, near_duplicates.Rule(3, 90)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components_of(texts, 3, 90)


def check_repeats(frame, texts):
    raw = [(t or "").encode() for t in texts]
    size = repeats.LENGTH
    seen = Counter(t[k : k + size] for t in raw for k in range(len(t) - size + 1))
    got = {r.doc_id: r for r in repeats.repeat_report(frame).collect()}
    assert sum(r.n_removed for r in got.values()) > 0
    for i, text in enumerate(raw):
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - size + 1):
            if seen[text[k : k + size]] > 1:
                gone[k : k + size] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int((np.diff(np.concatenate([[False], gone]).astype(int)) == 1).sum())
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(text), int(gone.sum()), spans)
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeated_strings_equal_brute_force(docs):
    frame, texts = docs
    check_repeats(frame, texts)
    cleaned = repeats.remove_repeats(frame)
    assert cleaned.columns == frame.columns and cleaned.count() == len(texts)


def test_common_lines_with_differing_surroundings(spark, monkeypatch):
    monkeypatch.setattr(repeats, "text_slices", lambda column: text_slices(column, 4_000))  # several texts at a time
    rng = np.random.default_rng(8)
    noise = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    line, longer = noise(150), noise(90)
    texts = [noise(int(rng.integers(0, 300))) + line + noise(int(rng.integers(0, 300))) for _ in range(60)]
    texts += [noise(50) + longer[k:] + line + noise(200) for k in range(0, 90, 7)]
    texts += [noise(200) + line + longer[: 90 - k] for k in range(0, 90, 7)] + [line + longer, noise(9) + line + longer]
    texts += [texts[3]] * 5
    order = rng.permutation(len(texts))
    texts = [texts[i] for i in order]
    check_repeats(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), texts)


def test_empty_tables(docs):
    nothing = docs[0].limit(0)
    assert near_duplicates.duplicate_groups(nothing).count() == 0
    assert repeats.repeat_report(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i - 1) for i in range(1, 60)]
    edges = spark.createDataFrame([*chain, (100, 101), (101, 100)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(60)} | {100: 100, 101: 100}


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 20))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300, None), (301, [float("nan")] * 20), (302, [None] * 20), (350, [float("inf")] * 20)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(256 * vectors).astype(int)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.search(frame, F.col("vec_id") % 50 == 0).collect()}
    want = {}
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        want |= {(q, k + 1): (i, int(scores[i])) for k, i in enumerate(best)}
    assert got == want
