"""Packing, language, contamination, license, quality, scoring and page text on small rows made up for the tests."""

from __future__ import annotations

import os
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tradelane.llm import decontamination, html_text, language, licenses, lm_scoring, packing, quality

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENT = "doc_id long, text string, lang string, source string"
ODD_TEXTS = [None, "", "  \n ", "a", "Ünï cödé 漢字 🙂", "it's  two   spaces\tand tabs ", "word " * 3000, "x" * 5000]


def documents(spark, texts, lang="en", source="web"):
    return spark.createDataFrame([(i, t, lang, source) for i, t in enumerate(texts)], DOCUMENT)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    full = packing.Capacities(100, 4, 6000)
    with pytest.raises(ValueError):
        packing.best_fit(lengths, full, rule=rule)
    lengths = np.minimum(lengths, 77)
    bins, _ = packing.best_fit(lengths, full, rule=rule)
    assert np.bincount(bins, lengths).max() <= 100
    assert np.bincount(bins).max() <= 4
    assert np.bincount(bins, lengths**2).max() <= 6000


def test_mixed_language_spans(spark):
    samples = {"en": "the cat and the dog were in the garden", "de": "der hund und die katze waren nicht zuhause"}
    rows = [(i, t, code, "s") for i, (code, t) in enumerate([*samples.items()] * 30)]
    model = language.train(spark.createDataFrame(rows, DOCUMENT), F.lit(True))
    mixed = " ".join([samples["en"]] * 4 + [samples["de"]] * 6)
    found = language.identify(documents(spark, [samples["en"], samples["de"], mixed, "12 34", None, ""]), model)
    by_id = {r.doc_id: r for r in found.collect()}
    assert [by_id[i].lang_pred for i in range(6)] == ["en", "de", "de", "und", "und", "und"]
    assert [s.lang for s in by_id[2].spans] == ["en", "de"] and by_id[2].spans[0].last_word == 35
    assert all(0 <= r.score <= 1 for r in by_id.values())


def test_unlabelled_documents_pass_the_language_stage(spark):
    texts = ["plain words", "漢字", "12 34", None, "", "é"]
    for lang in (None, "en"):
        docs = documents(spark, texts, lang).unionByName(documents(spark, ["of the same id", "77"], lang))
        kept = corpus_pipeline.keep_known_languages(spark, docs, "")
        assert sorted(r.text for r in kept.collect()) == ["of the same id", "plain words", "é", "漢字"]


def test_contamination_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    words = lambda n: [f"w{k}" for k in rng.integers(0, 12, n)]
    items = [words(40), words(13), words(5), ["w1"], [], words(40)]
    texts = [" ".join(words(300)) for _ in range(20)]
    texts += [" ".join([*words(30), *items[0][3:25], *words(9)]).upper(), "w1", " ".join(items[1]) + "!", "", None]
    bench = [(f"item{i}", " ".join(item)) for i, item in enumerate(items)] + [("none", None)]
    benchmark = spark.createDataFrame(bench, "item_id string, text string")
    got = {r.doc_id: r for r in decontamination.find_matches(documents(spark, texts), benchmark).collect()}
    for i, text in enumerate(texts):
        own, hit, found = WORD.findall(lower(text)), set(), set()
        for name, item in bench:
            item = WORD.findall(lower(item))
            size = min(13, len(item))
            windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if size else set()
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found.add(name)
        assert (got[i].n_words, got[i].n_hit, sorted(got[i].item_ids)) == (len(own), len(hit), sorted(found))
    kept = decontamination.remove_contaminated(documents(spark, texts), benchmark.where("item_id = 'item0'"))
    assert {r.doc_id for r in kept.select("doc_id").collect()} == set(range(len(texts))) - {20}


def test_license_notices(spark):
    texts = [
        "Licensed CC BY, all rights reserved.",
        "the GENERAL-public\nlicense applies; general public license",
        "all rights reservd",
        "nothing here",
        None,
    ]
    got = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word) == (6, 2, 1, 3)
    assert got[0].base_labels == "cc-by,reserved"
    assert (got[1].n_base, got[1].first_word, got[1].last_word) == (2, 1, 5)
    assert got[2].n_base == 0 and "reserved" in got[2].labels.split(",")
    assert [got[i].labels for i in (3, 4)] == ["", ""] and got[4].first_word is None


def test_toxic_words_are_learned_and_sparse_sites_shrink(spark):
    # The insult is made up for this test.
    texts = [f"a plain page about topic{i % 7} and more" + (" you vilegrunt" if i % 4 == 0 else "") for i in range(1600)]
    docs = spark.createDataFrame([(i, t, "en", f"site{i % 3}") for i, t in enumerate([*texts, None])], DOCUMENT)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(1200)], "doc_id long, quality int, toxic int")
    judged = quality.classify(docs, labels, F.col("source"), F.col("lang")).collect()
    assert len(judged) == 1601
    assert {r.doc_id for r in judged if not r.keep} == set(range(0, 1600, 4))
    unlabelled = quality.classify(docs, labels.limit(0), F.col("source"), F.lit(None)).collect()
    assert all(r.keep for r in unlabelled)


def test_scores_against_counted_unigrams(spark):
    texts = ["the cat sat on the mat"] * 30 + ["The dog sat on the cat", "quite unseen zebra", "", None]
    docs = documents(spark, texts)
    scored, totals = lm_scoring.score_documents(docs, F.col("doc_id") < 30)
    counts = {"the": 60, "cat": 30, "sat": 30, "on": 30, "mat": 30, None: 30}
    assert (totals.tokens, totals.distinct) == (210, 6)
    for r in scored.collect():
        tokens = [*lower(texts[r.doc_id]).split(), None]
        known = [counts.get(t, 0) for t in tokens]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(n > 0 for n in known))
        assert r.base_score == pytest.approx(sum(np.log10((n + 0.5) / (210 + 3.5)) for n in known))
        assert r.score < 0


def spelled_by_hand(token, counts, order=5):
    """Probability of a token from ``counts[context][byte]``, escaping to shorter contexts byte by byte."""
    text, result = " " + token + " ", 1.0
    for at in range(1, len(text)):
        excluded = set()
        for size in range(min(at, order), -1, -1):
            known = counts.get(text[at - size : at], {}) if size else counts[""]
            if not known:
                continue
            left = {b: n for b, n in known.items() if b not in excluded}
            if text[at] in left:
                result *= (left[text[at]] - 0.5) / sum(left.values())
                break
            result *= 0.5 * len(left) / sum(left.values()) if left else 1
            excluded = set(known)
        else:
            result /= 256
    return result


def test_rare_words_teach_in_a_large_corpus(spark):
    # 20 MB of one word; every other word was seen once.
    common = spark.range(40).select(F.col("id").alias("doc_id"), F.expr("repeat('the ', 125000)").alias("text"))
    rare = ["zebra", "then", "bother", "quagga"]
    asked = ["zebra", "zebras", "other", "quaggas", "thz", "ÿ", "brother"]
    rows = spark.createDataFrame([*enumerate(rare, 40), *enumerate(asked, 100)], "doc_id long, text string")
    scored, totals = lm_scoring.score_documents(common.unionByName(rows), F.col("doc_id") < 100)
    counts, seen = {}, {"the": 5_000_000} | dict.fromkeys(rare, 1)
    for token, n in seen.items():
        text = f" {token} "
        for at in range(1, len(text)):
            for size in range(min(at, 5) + 1):
                known = counts.setdefault(text[at - size : at], {})
                known[text[at]] = known.get(text[at], 0) + n
    end = (totals.ends + 0.5) / (totals.tokens + 1)
    got = {r.doc_id: r.score for r in scored.where("doc_id >= 100").collect()}
    for i, token in enumerate(asked, 100):
        spelled = spelled_by_hand(token.encode().decode("latin-1"), counts)
        likely = 0.75 * seen.get(token, 0) / totals.tokens + 0.25 * spelled
        assert got[i] == pytest.approx(np.log10(likely) + np.log10(1 - end) + np.log10(end))


def test_page_text_without_site_furniture(spark):
    def page(i):
        return (
            f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><a href='/'>Home</a></nav>"
            f"<div class='promo'><p>Subscribe to our letter today</p></div><article><h1>Story {i}</h1>"
            f"<p>Body &amp; soul of\n  number {i} with <b>bold</b> words.</p></article>"
            f"<script>var x = '<p>no</p>';</script><footer>Imprint</footer></body></html>"
        )

    rows = [(i, f"https://a.example/{i}", page(i)) for i in range(12)] + [(12, None, None), (13, "x", "")]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r for r in found.collect()}
    for i in range(12):
        assert got[i].text == f"Story {i}\n\nBody & soul of number {i} with bold words."
        assert got[i].n_chars == len(got[i].text)
    assert got[12].text == got[13].text == ""


PAGE = "page_id long, url string, html string"


def test_names_on_the_whole_page_do_not_empty_it(spark):
    story = lambda i: f"<h1>Story {i}</h1><p>What happened on day {i} in town.</p>"
    shapes = [
        "<body class='no-sidebar'><article>{}</article></body>",
        "<body><article class='post comments-open'>{}</article></body>",
        "<body><form id='aspnet'><div>{}</div></form></body>",
        "<body><div class='menu-left'><article>{}</article></div><aside><article>Ad</article></aside></body>",
        "<body><article>{}<div class='tip'>Call us now</div></article></body>",
    ]
    rows = [(10 * k + i, f"https://s{k}.example/{i}", s.format(story(i))) for k, s in enumerate(shapes) for i in range(8)]
    for r in html_text.extract_text(spark.createDataFrame(rows, PAGE)).collect():
        i = r.page_id % 10
        assert r.text == f"Story {i}\n\nWhat happened on day {i} in town."


def test_copies_of_a_page_are_no_template(spark):
    page = "<body><div><h1>One story</h1><p>It was told again and again.</p></div></body>"
    other = "<body><div><h1>Another</h1><p>It was told once.</p></div></body>"
    rows = [(i, f"https://a.example/{i}", page) for i in range(30)] + [(30, "https://a.example/x", other)]
    rows += [(i, "https://b.example/", page) for i in (31, 32)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, PAGE)).collect()}
    assert got == dict.fromkeys(range(33), "One story\n\nIt was told again and again.") | {30: "Another\n\nIt was told once."}


def test_names_that_only_mention_noise_leave_the_decision_to_the_tree(spark):
    """Related work and share prices are content; a comment list and the same promotion everywhere are not."""
    rows = [
        (i, f"https://d.example/{i}", f"<div class='story share-price'><p>Price {i} rose.</p></div>"
         f"<section id='related-work'>Study {i} found less.</section><div class='related-offers'>Buy now</div>"
         f"<div class='comment-list'>Reader {i} disagrees.</div><div>Long enough text number {i} to read on.</div>")
        for i in range(8)
    ]
    for r in html_text.extract_text(spark.createDataFrame(rows, PAGE)).collect():
        i = r.page_id
        assert r.text == f"Price {i} rose.\n\nStudy {i} found less.\n\nLong enough text number {i} to read on."


@pytest.mark.parametrize(
    "page", ["<a " * 100_000, "<p>" + "<a href=x>w</a> " * 100_000, "<div>" * 100_000 + "</p>" * 100_000, "<!" * 100_000]
)
def test_broken_pages_are_parsed_in_linear_time(page):
    started = time.process_time()
    html_text.parse_blocks(page)
    assert time.process_time() - started < 10
