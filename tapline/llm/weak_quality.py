"""Text quality learned from weak labels.

Several rough heuristics each accuse a document of being bad, clear it, or abstain.
Expectation-maximisation over the counts of all vote patterns estimates how
often each heuristic is right, without any true labels, and so how probable it
is that a pattern belongs to a good document.  These posterior labels train a
linear scorer over hashed word features, which also judges documents on which
the heuristics are silent or wrong.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.common import corpus_table, stored
from tapline.session import ship_package

GOOD, BAD, SILENT = 2, 1, 0
#: At most so many documents train the scorer; every document counts for the vote patterns.
SAMPLE = 6_000
BUCKETS = 1 << 15
FEATURE_TASKS = 32
MAX_WORDS = 600_000
ASCII_FORMS = str.maketrans(dict.fromkeys(string.ascii_uppercase, "A")
                            | dict.fromkeys(string.ascii_lowercase, "a")
                            | dict.fromkeys(string.digits, "0"))


def votes(text: str | None) -> tuple[int, ...]:
    """The heuristics' votes on a text; null counts as empty."""
    text = text or ""
    words = text.split()
    n = len(words) or 1
    symbols = sum(map(text.count, "#*$%&<>")) / n
    marks = (text.count("!!") + text.count("??") + text.count("|")) / n
    fresh = len(set(words)) / n
    again = sum(map(str.__eq__, words, words[1:])) / n
    capitals = sum(map(str.isupper, words)) / n
    lines = text.count("\n") + 1
    ended = sum(map(text.count, (".\n", "!\n", "?\n"))) + text.rstrip().endswith((".", "!", "?"))
    long = len(words) >= 20
    choices = ((len(words) < 3, long), (symbols > 0.1, symbols < 0.02), (marks > 0.1, marks < 0.02),
               (long and fresh < 0.3, long and fresh > 0.4),
               (long and again > 0.1, long and again < 0.05),
               (long and capitals > 0.3, long and capitals < 0.1),
               (long and ended < 0.2 * lines, ended > 0.6 * lines))
    return tuple(BAD if bad else GOOD if good else SILENT for bad, good in choices)


def label_patterns(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that documents with each vote pattern are good.

    ``patterns`` has a row of votes per pattern.  Bad documents are bad in different
    ways, so there is a kind of bad document for each heuristic besides the good
    ones.  A heuristic is described by how often it accuses documents of each kind
    rather than clear them; these rates and the kinds of the documents are estimated
    in turn.  Where a heuristic abstains, it says nothing about the document.
    """
    accused, cleared = (patterns == BAD).astype(float), (patterns == GOOD).astype(float)
    kinds = np.c_[accused.sum(axis=1) == 0, accused]
    kinds = kinds / kinds.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        weight = kinds * counts[:, None]
        sizes = weight.sum(axis=0)
        against, total = weight.T @ accused, weight.T @ (accused + cleared)
        rates = (against + 0.01) / (total + 0.02)
        level = np.log((sizes + 0.01) / (counts.sum() + 0.1)) + (
            accused @ np.log(rates).T + cleared @ np.log(1 - rates).T)
        new = np.exp(level - level.max(axis=1, keepdims=True))
        new /= new.sum(axis=1, keepdims=True)
        change, kinds = np.abs(new - kinds).max(), new
        if change < 1e-6:
            break
    return kinds[:, 0]


def bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) % BUCKETS


@lru_cache(1 << 16)
def form_bucket(shape: str) -> int:
    """Bucket of a word's form, in which runs of a character count as one."""
    return bucket("f" + re.sub(r"(.)\1+", r"\1", shape))


ending_bucket = lru_cache(1 << 16)(bucket)


def word_features(word: str) -> tuple[int, ...]:
    """Hashed features of a word: its form, its last letters and itself.

    The form has A for capitals, a for other letters and 0 for digits.
    """
    if word.isascii():
        shape = word.translate(ASCII_FORMS)
    else:
        shape = re.sub(r"\d", "0", re.sub(
            r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", word))
    return form_bucket(shape), ending_bucket("e" + word[-2:]), bucket("w" + word)


def text_features(text: str, words: list[str]) -> tuple[int, ...]:
    """Hashed features of a whole text: its length, and how many of its words are new."""
    fresh = int(10 * len(set(words)) / (len(words) or 1))
    return tuple(zlib.crc32(f.encode()) % BUCKETS for f in (
        f"length {min(9, len(words).bit_length())}", f"fresh {fresh}"))


def fit_scorer(rows: list[dict[int, float]], labels: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Weights by bucket, the last one the bias, by logistic regression on soft labels."""
    sizes = [len(r) for r in rows]
    at = np.repeat(np.arange(len(rows)), sizes)
    bucket = np.fromiter((k for r in rows for k in r), np.int64, sum(sizes))
    value = np.fromiter((v for r in rows for v in r.values()), float, sum(sizes))
    balance = np.where(labels > 0.5, 0.5 / max(labels.mean(), 1e-3), 0.5 / max(1 - labels.mean(), 1e-3))
    weights, mean, square = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, rounds + 1):
        level = np.bincount(at, value * weights[bucket], len(rows)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(level, -50, 50))) - labels) * balance / len(rows)
        slope = np.r_[np.bincount(bucket, value * error[at], BUCKETS), error.sum()] + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


class Scorer:
    """Scores texts with fitted weights; a text's word features are averaged."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights, self.words = weights.tolist(), {}

    def __call__(self, text: str | None) -> float:
        words = (text or "").split()
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        known, total = self.words, 0.0
        for word in words:
            weight = known.get(word)
            if weight is None:
                weight = known[word] = sum(map(self.weights.__getitem__, word_features(word)))
            total += weight
        level = total / (len(words) or 1) + self.weights[-1] + sum(
            map(self.weights.__getitem__, text_features(text or "", words)))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, level))))


def with_quality(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with ``posterior`` (from the votes) and ``quality`` (the scorer's), each from 0 to 1.

    Null texts count as empty.  Columns with these names are replaced.  An empty
    table stays empty.
    """
    ship_package(df.sparkSession)

    @F.pandas_udf("string")
    def pattern(texts: pd.Series) -> pd.Series:
        return pd.Series(["".join(map(str, votes(t))) for t in texts], dtype=object)

    counted = df.groupBy(pattern(text).alias("pattern")).count().collect()  # 3 ** 7 rows at most
    names = [r["pattern"] for r in counted]
    labels: dict[str, float] = {}
    if names:
        labels = dict(zip(names, label_patterns(
            np.array([list(map(int, p)) for p in names]), np.array([r["count"] for r in counted])).tolist()))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for body in batch["text"]:
                words = (body or "").split()
                found = Counter(f for w in words for f in word_features(w))
                row = {k: n / len(words) for k, n in found.items()}
                for k in text_features(body or "", words):
                    row[k] = row.get(k, 0.0) + 1.0
                rows.append((list(row), list(row.values()), labels["".join(map(str, votes(body)))]))
            yield pd.DataFrame(rows, columns=["buckets", "shares", "label"])

    picked = stored(df.select(F.col(key).alias("key"), F.xxhash64(key, F.crc32(text)).alias("order")
                              ).orderBy("order").limit(SAMPLE).distinct(), "quality-sample")
    chosen = df.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        F.broadcast(picked.select("key").distinct()), "key").select("text").limit(2 * SAMPLE)
    # A limit leaves one partition; the features are worth several tasks.
    chosen = chosen.repartition(FEATURE_TASKS)
    sample = chosen.mapInPandas(features, "buckets array<int>, shares array<double>, label double").collect()
    weights = fit_scorer([dict(zip(r["buckets"], r["shares"])) for r in sample],
                         np.array([r["label"] for r in sample])) if sample else np.zeros(BUCKETS + 1)

    @F.pandas_udf("posterior double, quality double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(weights)
        for texts in batches:
            yield pd.DataFrame({"posterior": [labels["".join(map(str, votes(t)))] for t in texts],
                                "quality": [scorer(t) for t in texts]}, dtype="float64")

    judged = df.withColumn("quality", judge(text))
    return judged.withColumns({"posterior": F.col("quality.posterior"), "quality": F.col("quality.quality")})


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document and whether to keep it."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_quality(docs).select("doc_id", "posterior", F.col("quality").alias("score"),
                                     (F.col("quality") >= 0.5).alias("kept"))
