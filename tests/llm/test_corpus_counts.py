"""Phrases, filter orders and signature classes against brute force, on rows made up here."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from tradelane.llm import filter_audit, near_duplicates, phrases, signature_join


def phrases_by_hand(rows, min_count, top):
    """(text, lang) rows to the expected phrases, counted without any pruning."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        longest = Counter()
        for phrase, a in candidates.items():
            for size in range(2, len(phrase)):
                for k in range(len(phrase) - size + 1):
                    part = phrase[k : k + size]
                    longest[part] = max(longest[part], a)
        ranked = []
        for phrase, a in candidates.items():
            if 100 * longest[phrase] >= 80 * a:
                continue
            cuts = [(2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("group", [1_000_000, 40])
def test_phrases_equal_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", group)  # the small one cuts common prefixes deeper
    rng = np.random.default_rng(3)
    vocabulary = ["The", "cat", "sat", "on", "mat,", "a.b", "é", "straße", "dog!", "of\tcourse", "x\ny"]
    share = np.array([8, 5, 4, 4, 2, 1, 2, 1, 2, 1, 1]) / 31
    rows = [(" ".join(rng.choice(vocabulary, int(n), p=share)), lang) for n in rng.integers(0, 60, 70) for lang in ("en", None)]
    rows += [(None, "en"), ("", "de"), ("  , ", None), ("the cat sat on " * 40, "en")] * 2
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    got = phrases.mine_phrases(docs, min_count=5, top=25)
    assert sorted(map(tuple, got.collect())) == phrases_by_hand(rows, 5, 25)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def audit_by_hand(rows, labels):
    out, first = {}, {}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    parts = defaultdict(list)
    for i, text, lang in rows:
        text = text or ""
        words = re.findall("[^ \t-\r]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "E": first[text] < i}
        failed["C"] = 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)
        failed["D"] = bool(re.search("[#$%&*|]", text))
        parts[lang or ""].append(({f for f, bad in failed.items() if bad}, *labels.get(i, (0, 0))))
    for part, docs in parts.items():
        removed_by = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                failing = sum(f in d[0] for d in docs)
                out[part, order, step] = [
                    len(left), len(gone), failing - len(gone), sum(d[0] == {f} for d in docs),
                    sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone),
                ]
                removed_by[f] += len(gone)
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return out


def test_filter_orders_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(150):
        words = [f"w{k}" for k in rng.integers(0, rng.choice([60, 900]), rng.choice([150, 199, 200, 260]))]
        words[0] = str(rng.choice(["plain", "50%", "LOUD" * 15, "LOUD" * 60]))
        rows.append((i, str(rng.choice([" ", "\n", "  "])).join(words), str(rng.choice(["en", "de"]))))
    rows += [(200 + i, rows[i % 7][1], [None, "", "fr"][i % 3]) for i in range(30)]
    rows += [(300, None, "en"), (301, "", None), (302, "", "de"), (303, "A", "en")]
    labels = {i: (int(rng.integers(0, 2)), int(rng.integers(0, 2))) for i in range(0, 310, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    frame = spark.createDataFrame([(i, *row) for i, row in labels.items()], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in filter_audit.audit_filters(docs, frame).collect()}
    assert got == audit_by_hand(rows, labels)
    assert filter_audit.audit_filters(docs.limit(0), frame).count() == 0


def test_signature_classes_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    words = lambda n: [f"word{k}" for k in rng.integers(0, 400, n)]
    texts = [" ".join(words(int(n))) for n in rng.integers(1, 150, 60)]
    for i in range(60):
        changed = texts[i].split(" ")
        for place in rng.integers(0, len(changed), i % 4):
            changed[place] = "changed"
        texts += [" ".join(changed), *([texts[i].upper()] if i % 5 == 0 else [])]
    texts += [None, "", "  ", "one", "one two", "one", "two one"]
    sets = []
    for text in texts:
        found = (text or "").lower().split()
        sets.append({tuple(found[k : k + 3]) for k in range(max(1, len(found) - 2))} if found else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = sorted((root[i], root[j]), reverse=True)
                root = [new if r == old else r for r in root]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rule = near_duplicates.Rule(3, 85)
    got = {r.doc_id: tuple(r)[1:] for r in signature_join.duplicate_classes(docs, rule).collect()}
    assert got == {i: (len(sets[i]), root[i], i == root[i]) for i in range(len(texts))}
    assert signature_join.duplicate_classes(docs.limit(0), rule).count() == 0
    odd = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (5, "x y z"), (5, "x y z"), (5, None)], docs.schema)
    assert sorted((r.doc_id or 0, r.n_shingles, r.kept) for r in signature_join.duplicate_classes(odd, rule).collect()) == [
        (0, 2, True), (0, 2, True), (5, 0, True), (5, 1, True), (5, 1, True)
    ]


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(7)
    one = rng.integers(0, 1 << 16, (1, signature_join.POSITIONS)).astype(np.uint16)
    for _ in range(200):
        other = one.copy()
        other[0, rng.choice(signature_join.POSITIONS, signature_join.DISTANCE, replace=False)] += 1
        a, b = signature_join.chunk_keys(one), signature_join.chunk_keys(other)
        assert (a == b).any()
