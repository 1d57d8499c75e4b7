"""Prepare a text corpus for training in five stages, each a job on all that the one before kept.

Every stage is a function of (spark, docs, folder) that returns a DataFrame. ``run``
writes each result as Parquet in the shared folder and gives it to the next stage.
All but the last return the columns of ``documents``, and any others as they are.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tradelane.llm import decontamination, language, near_duplicates, packing, repeats
from tradelane.llm.queries import fold, tokenizer_json
from tradelane.llm.repeats import saved
from tradelane.session import shared_dir
from tradelane.sources.feed import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, wanted: Collection[str] | None = None
) -> DataFrame:
    """Drop documents without letters or outside the ``wanted`` languages (default: all), and name each text's language.

    The languages are learned from the documents that state one. Packing keeps them apart.
    """
    return language.keep_languages(docs, language.train(docs, fold(3) != 1), wanted)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    shared_dir(spark)
    return near_duplicates.keep_one_of_each(docs, near_duplicates.Rule(words=5, percent=80))


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes that occur elsewhere out of every text."""
    return repeats.remove_repeats(docs)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with benchmark items."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of at most 1024, each of one language."""
    return packing.pack_documents(docs, tokenizer_json(), apart="lang")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated strings", remove_repeated_strings),
    ("benchmark contamination", remove_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
