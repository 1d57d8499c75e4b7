"""The corpus pipeline from end to end, on rows made up here: odd ids, clashing columns and every kind of fault."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from tradelane.llm import decontamination, language, near_duplicates, repeats
from tradelane.llm.repeats import saved
from tradelane.session import shared_dir
from tradelane.sources.storage import child_names

ITEM = " ".join(f"question{k}" for k in range(20))


@pytest.fixture
def tables(spark, tmp_path):
    rng = np.random.default_rng(11)
    words = lambda n: " ".join(f"word{k}" for k in rng.integers(0, 900, n))
    passage, copied = words(60), words(80)
    texts = {
        "plain": words(50), "copy": copied, "copy again": copied, "near copy": copied + " end",
        "passage a": f"{words(40)} {passage} {words(40)}", "passage b": f"{words(45)} {passage} {words(30)}",
        "leaked": f"{words(10)} {ITEM} {words(5)}", "clean": words(70), "null id": words(33), "signs": "½ 12 ²", "none": None,
    }
    # The leaked text shares its id with a clean one, and two rows have no id.
    ids = {"leaked": 50, "clean": 50, "null id": None, "signs": None}
    rows = [
        (ids.get(name, i), text, None if name == "plain" else "en", "web", len(text or ""), name, i)
        for i, (name, text) in enumerate(texts.items())
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, row_key string, repeats int"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("i1", ITEM)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return docs, str(tmp_path)


def test_stages_keep_clean_rows_and_all_columns(spark, tables):
    docs, folder = tables
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == tables[0].columns
        kept[name] = {r.row_key: r for r in docs.collect()}
    everything = {r.row_key for r in tables[0].collect()}
    assert everything - set(kept["language"]) == {"signs", "none"}
    assert kept["language"]["plain"].lang == "en"
    copies = {"copy", "copy again", "near copy"}
    assert set(kept["language"]) - set(kept["near duplicates"]) == copies - {"copy"}
    a, b = (kept["repeated strings"][f"passage {k}"] for k in "ab")
    assert a.n_chars == len(a.text) < 700 and b.n_chars == len(b.text) < 700
    assert set(kept["repeated strings"]) - set(kept["benchmark contamination"]) == {"leaked"}
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == len({r.doc_id for r in kept["benchmark contamination"].values()})


def test_wanted_languages(spark):
    texts = {"de": "der hund und die katze schlafen nicht", "en": "the dog and the cat are not asleep"}
    rows = [(i, texts[lang] + " x" * i, lang if i < 8 else None) for lang in texts for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs, docs.doc_id >= 0)
    assert {r.lang for r in language.keep_languages(docs, model, ["de"]).collect()} == {"de"}
    assert language.keep_languages(docs, model, ["de"]).count() == 10
    assert language.keep_languages(docs, model).groupBy("lang").count().collect()[0]["count"] == 10


def test_texts_without_letters_have_no_language(spark):
    texts = ["½", "12 ²", "①", "× ÷", "", None, "слово", "é", "a"]
    docs = spark.createDataFrame([*enumerate(texts), (99, "some words")], "doc_id long, text string").selectExpr("*", "'en' lang")
    found = language.identify(docs, language.train(docs, docs.doc_id == 99)).collect()
    assert [r.doc_id for r in found if r.lang_pred == "und"] == [0, 1, 2, 3, 4, 5]


def test_longest_match_follows_every_place_of_a_window(spark):
    quoted = [f"w{k}" for k in range(30)]
    items = spark.createDataFrame([("a", " ".join(["x", "y", *quoted[:13]])), ("b", " ".join(quoted))], "item_id string, text string")
    docs = spark.createDataFrame([(1, " ".join(["x", "y", *quoted, "end"]))], "doc_id long, text string")
    row = decontamination.find_matches(docs, items).first()
    assert (row.longest_match, row.longest_at, row.n_hit) == (30, 2, 32)


def test_languages_found_in_the_texts_are_packed_apart(spark, tmp_path):
    texts = {"de": "der hund und die katze schlafen nicht", "en": "the dog and the cat are not asleep"}
    docs = [(i, f"{texts[('de', 'en')[i % 2]]} {i}", ("de", "en")[i % 2], "web", 40) for i in range(40)]
    docs += [(i, f"{texts[('de', 'en')[i % 2]]} {i}", "de", "web", 40) for i in range(40, 44)]  # some state a wrong one
    found = corpus_pipeline.keep_known_languages(
        spark, spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"), ""
    )
    assert all(r.lang == ("de", "en")[r.doc_id % 2] for r in found.collect())
    packed = corpus_pipeline.pack_sequences(spark, found, "")
    assert packed.count() == 44
    assert packed.groupBy("sequence_id").agg({"lang": "min"}).count() == packed.select("sequence_id", "lang").distinct().count()


def test_saving_a_table_frees_what_it_shuffled(spark, tmp_path):
    tables = [saved(spark, spark.range(1000).repartition(3, "id"), "shuffled") for _ in range(2)]
    assert [t.count() for t in tables] == [1000, 1000]
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = manager.getAllFiles().size()
    saved(spark, spark.range(1000).repartition(3, "id"), "shuffled")
    assert manager.getAllFiles().size() <= before


def test_what_a_stage_stores_in_between_is_gone_when_its_result_is_due(spark):
    folder, passage = f"{shared_dir(spark)}/tradelane", " ".join(f"word{k}" for k in range(60))
    docs = spark.createDataFrame([(k, f"{k} {passage} {k * k}") for k in range(6)], "doc_id long, text string")
    before = set(child_names(spark, folder))
    kept = near_duplicates.keep_one_of_each(docs)
    assert set(child_names(spark, folder)) == before
    assert [r.doc_id for r in kept.collect()] == [0]
    cut = repeats.remove_repeats(docs)
    assert [name.rsplit("-", 1)[0] for name in set(child_names(spark, folder)) - before] == ["ranges"]
    assert max(len(r.text) for r in cut.collect()) < 10
