"""Quality and toxicity of documents by hierarchical empirical Bayes.

A document's own evidence is the log likelihood ratio of its telling features (word
stems and pairs of character classes) learned from labelled documents. The expected
number of flagged documents per path, host and in total then gives each path a prior:
a path's rate is shrunk towards its host's, and a host's towards the global rate, the
more so the fewer documents it has. Evidence and prior make the posterior.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelane.llm.text import ALPHANUMERIC, Texts, hash_words, text_slices

PAIRS = 1 << 16
STEMS = 1 << 18
STEM_BYTES = 5
MIN_Z = 4.5
MIN_WEIGHT, MAX_WEIGHT = 2.5, 8.0
MAX_SUM = 40
#: Documents' worth of trust in the level above.
SHRINKAGE = 50.0

# Letters and digits are told apart by kind only; other bytes stand for themselves.
_KINDS = np.arange(256, dtype=np.int64)
_KINDS[0x41:0x5B], _KINDS[0x61:0x7B], _KINDS[0x30:0x3A], _KINDS[0x80:] = 0x41, 0x61, 0x30, 0x61
_KINDS[0x09:0x0E] = 0x20

COUNT_SCHEMA = "feature int, low_quality long, toxic long, total long"
EVIDENCE_SCHEMA = "doc_id long, host string, path string, low_quality double, toxic double"
TARGETS = ("low_quality", "toxic")


def _features(texts: Texts, telling: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, feature) pairs, as two arrays; only ``telling`` features if given."""
    words = hash_words(texts, ALPHANUMERIC, STEM_BYTES)
    document = np.repeat(np.arange(len(texts)), np.diff(words.first))
    stems = PAIRS + (words.hashes % np.uint64(STEMS)).astype(np.int64)
    kinds = _KINDS[texts.data]
    pairs = kinds[:-1] * 256 + kinds[1:]
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
    within = owner[:-1] == owner[1:]
    document = np.concatenate([document, owner[:-1][within]])
    features = np.concatenate([stems, pairs[within]])
    if telling is not None:
        chosen = telling[features]
        document, features = document[chosen], features[chosen]
    return np.divmod(np.unique(document * (PAIRS + STEMS) + features), PAIRS + STEMS)


def train(labelled: DataFrame) -> np.ndarray:
    """Feature weights, one column per target, from rows of (text, quality, toxic).

    Rows with a null label count as not flagged. Only features that are clearly, and
    not by chance, more frequent in flagged documents get a weight.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((3, PAIRS + STEMS + 1), np.int64)
        for batch in batches:
            flags = np.stack([batch[t].to_numpy(zero_copy_only=False) for t in TARGETS]).astype(np.int64)
            for texts in text_slices(batch["text"]):
                document, features = _features(texts)
                own = flags[:, texts.first : texts.first + len(texts)]
                for row, flag in zip(totals, own):
                    row[:-1] += np.bincount(features[flag[document] == 1], minlength=PAIRS + STEMS)
                totals[2, :-1] += np.bincount(features, minlength=PAIRS + STEMS)
                totals[:, -1] += [*own.sum(axis=1), len(texts)]
        seen = np.flatnonzero(totals[2])
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.astype(np.int32)), *(pa.array(row[seen]) for row in totals)],
            names=["feature", "low_quality", "toxic", "total"],
        )

    flags = labelled.select(
        "text",
        F.coalesce((F.col("quality") == 0).cast("long"), F.lit(0)).alias("low_quality"),
        F.coalesce((F.col("toxic") == 1).cast("long"), F.lit(0)).alias("toxic"),
    )
    sums = [F.sum(c).alias(c) for c in (*TARGETS, "total")]
    counts = np.zeros((PAIRS + STEMS + 1, 3))
    for feature, *n in flags.mapInArrow(count, COUNT_SCHEMA).groupBy("feature").agg(*sums).collect():
        counts[feature] = n
    weights = np.zeros((PAIRS + STEMS, 2), np.float32)
    for t in range(2):
        flagged, rest = counts[:, t] + 0.5, counts[:, 2] - counts[:, t] + 0.5
        ratio = np.log(flagged / (flagged[-1] + 0.5)) - np.log(rest / (rest[-1] + 0.5))
        clear = (ratio / np.sqrt(1 / flagged + 1 / rest) > MIN_Z) & (ratio > MIN_WEIGHT)
        weights[:, t] = np.where(clear, np.minimum(ratio, MAX_WEIGHT), 0)[:-1]
    return weights


def evidence(docs: DataFrame, weights: np.ndarray, host: Column, path: Column) -> DataFrame:
    """Sum of the weights found in every document row, for both targets; 0 for a null or empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        telling = shared.value.any(axis=1)
        for batch in batches:
            for texts in text_slices(batch["text"]):
                document, features = _features(texts, telling)
                sums = [np.bincount(document, shared.value[features, t], minlength=len(texts)) for t in range(2)]
                own = [batch[c].slice(texts.first, len(texts)) for c in ("doc_id", "host", "path")]
                yield pa.RecordBatch.from_arrays(
                    [*own, *(pa.array(s, pa.float64()) for s in sums)], names=["doc_id", "host", "path", *TARGETS]
                )

    keys = [F.coalesce(c.cast("string"), F.lit("")) for c in (host, path)]
    return docs.select("doc_id", "text", keys[0].alias("host"), keys[1].alias("path")).mapInArrow(weigh, EVIDENCE_SCHEMA)


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def calibrate(labelled: DataFrame, target: str) -> tuple[float, float]:
    """Intercept and slope that turn a target's sums into log odds, by logistic regression.

    The rows (target, flagged) are first counted by rounded sum, at most ``MAX_SUM``,
    so the fit needs a few dozen counts whatever the input. Two made-up observations,
    one clean without evidence and one flagged with much, keep it finite.
    """
    level = F.least(F.round(target), F.lit(MAX_SUM)).cast("int")
    counts = labelled.groupBy(level.alias("level")).agg(F.count(F.lit(1)), F.sum("flagged")).collect()
    x, n, y = np.array([*counts, (0, 1, 0), (MAX_SUM, 1, 1)], dtype=np.float64).T
    design, solution = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-(design @ solution)))
        gradient = design.T @ (y - n * p) - 0.01 * solution
        solution += np.linalg.solve((design.T * (n * p * (1 - p))) @ design + 0.01 * np.eye(2), gradient)
    return float(solution[0]), float(solution[1])


def posteriors(found: DataFrame, base_rates: dict[str, float]) -> DataFrame:
    """Combine each row's evidence with the shrunken rates of its path, host and the whole corpus.

    ``base_rates`` are the targets' rates among labelled documents; they turn evidence
    into expected counts. A row is kept when neither target is more likely than not.
    """
    expected = [_probability(F.col(t) + float(np.log(r / (1 - r)))).alias(f"{t}_n") for t, r in base_rates.items()]
    rows = found.select("*", *expected)

    def sums(suffix: str, source: str) -> list[Column]:
        return [F.sum(f"{t}{source}").alias(f"{t}{suffix}") for t in TARGETS]

    paths = rows.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n_path"), *sums("_path", "_n"))
    hosts = paths.groupBy("host").agg(F.sum("n_path").alias("n_host"), *sums("_host", "_path"))
    whole = hosts.agg(F.sum("n_host").alias("n_all"), *sums("_all", "_host"))
    priors = paths.join(hosts, "host").join(F.broadcast(whole))
    for t in TARGETS:
        top = (F.col(f"{t}_all") + base_rates[t]) / (F.col("n_all") + 1)
        middle = (F.col(f"{t}_host") + SHRINKAGE * top) / (F.col("n_host") + SHRINKAGE)
        priors = priors.withColumn(f"{t}_rate", (F.col(f"{t}_path") + SHRINKAGE * middle) / (F.col("n_path") + SHRINKAGE))
    rates = priors.select("host", "path", *(f"{t}_rate" for t in TARGETS))
    judged = found.join(rates, ["host", "path"])
    chance = {t: _probability(F.col(t) + _log_odds(F.col(f"{t}_rate"))) for t in TARGETS}
    return judged.select(
        "doc_id",
        (1 - chance["low_quality"]).alias("quality"),
        chance["toxic"].alias("toxicity"),
        ((chance["low_quality"] < 0.5) & (chance["toxic"] < 0.5)).alias("keep"),
        "host",
        "path",
        F.col("low_quality_rate").alias("site_low_quality"),
        F.col("toxic_rate").alias("site_toxic"),
    )


def classify(docs: DataFrame, labels: DataFrame, host: Column, path: Column, max_labels: int = 200_000) -> DataFrame:
    """Posterior quality and toxicity of every document row, learned from ``labels`` (doc_id, quality, toxic).

    The classifier is fitted on at most about ``max_labels`` labelled documents, drawn by a hash
    of their ids: four of five teach it, the others calibrate it. Null hosts and paths form
    groups of their own. Without labels every document is kept. Repeated rows are judged alike.
    """
    known = labels.select("doc_id", "quality", "toxic").where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    known = known.where(draw < min(1.0, max_labels / max(1, labels.count())) * 1_000_000)
    # Its size is bounded, so every task gets it and picks the texts where it reads them.
    known = F.broadcast(known.withColumn("teaches", draw % 5 != 0).checkpoint())
    n, low, toxic = known.agg(F.count(F.lit(1)), F.count_if(F.col("quality") == 0), F.count_if(F.col("toxic") == 1)).first()
    rates = {"low_quality": (low + 0.5) / (n + 10), "toxic": (toxic + 0.5) / (n + 10)}
    weights = train(docs.select("doc_id", "text").join(known.where("teaches"), "doc_id"))
    found = evidence(docs, weights, host, path).checkpoint()
    judged = found.select("doc_id", *(F.col(t).alias(f"{t}_sum") for t in TARGETS)).join(known.where("NOT teaches"), "doc_id")
    flags = {"low_quality": F.col("quality") == 0, "toxic": F.col("toxic") == 1}
    for t, flag in flags.items():
        flagged = F.coalesce(flag.cast("int"), F.lit(0)).alias("flagged")
        intercept, slope = calibrate(judged.select(F.col(f"{t}_sum").alias(t), flagged), t)
        base = float(np.log(rates[t] / (1 - rates[t])))
        found = found.withColumn(t, intercept - base + slope * F.least(t, F.lit(float(MAX_SUM))))
    return posteriors(found, rates)
