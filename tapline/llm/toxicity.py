"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton.

Text is folded first: case, accents, full-width and look-alike letters, and
digits that stand for letters all become plain letters; everything else becomes
a space.  One pass of the automaton then finds every lexicon entry that starts
a word, whatever the lexicon's size.  Matches inside an exception phrase don't
count.  The summed weights, alone and per hundred words, give the score.

The lexicon starts from common English insults.  Labelled documents add the
word stems that mark toxic ones, weight all entries and calibrate the score.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.common import corpus_table, free_name, stored
from tapline.session import ship_package

INSULTS = ("bastard", "clown", "disgusting", "idiot", "imbecile", "loser", "moron", "pathetic",
           "scum", "stupid", "trash", "worthless")
EXCEPTIONS = ("clown fish", "idiot proof", "pathetic fallacy", "trash bag", "trash bin",
              "trash can")
#: Digits that stand for letters, and Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("0134578", "oieastb")) | dict(zip(
    "авекмнорстухіјѕԁɡαβεικνορτυχ", "abekmhopctyxijsdgabeiknoptux"))

#: At most so many labelled documents of each kind are read to learn from.
TOXIC_SAMPLE, CLEAN_SAMPLE = 2_000, 4_000
#: Stems of these lengths are learned, and the so many most telling ones are considered; None considers all.
STEM_LETTERS = range(4, 11)
MAX_STEMS = 2_000
#: A stem has to be this telling (chance reaches it once in some ten million stems), and
#: this many times as frequent in toxic documents, as a logarithm.
MIN_EVIDENCE, MIN_WEIGHT = 16, 1.5
#: Summed weights from which a document needs no further stems.
SURE = 6.5
THRESHOLD = 0.7


class Folding(dict):
    """Translation table from code points to plain letters or a space, filled as needed."""

    def __missing__(self, point: int) -> str:
        char = chr(point)
        if unicodedata.category(char) in ("Mn", "Me", "Cf"):  # accents of their own, invisible signs
            self[point] = ""
            return ""
        plain = unicodedata.normalize("NFKD", char)[0].lower()
        plain = LOOKALIKES.get(plain, plain)
        self[point] = plain if plain.isalpha() and len(plain) == 1 else " "
        return self[point]


FOLDING = Folding()


def fold(text: str | None) -> str:
    """``text`` in plain lower-case letters and spaces."""
    return (text or "").lower().translate(FOLDING)


@dataclass(frozen=True)
class Lexicon:
    """Weights by word stem, phrases that don't count, and the score's coefficients.

    The score is the logistic function of ``bias`` + ``total`` x log(1 + summed
    weights) + ``density`` x log(1 + summed weights per hundred words).
    """

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    bias: float = -4.0
    total: float = 4.0
    density: float = 1.0


class Matcher:
    """Finds a lexicon's entries in folded texts."""

    def __init__(self, lexicon: Lexicon) -> None:
        import ahocorasick

        self.lexicon, self.automaton = lexicon, ahocorasick.Automaton()
        for stem, weight in lexicon.weights.items():
            self.automaton.add_word(" " + stem, (len(stem), weight))
        for phrase in lexicon.exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 1, None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def measures(self, text: str | None) -> tuple[float, float]:
        """log(1 + summed weights), and the same per hundred words."""
        folded = f" {fold(text)} "
        if not len(self.automaton):
            return 0.0, 0.0
        found = list(self.automaton.iter(folded))
        if not found:
            return 0.0, 0.0
        # In the order of their starts: what ends before the furthest exception so far is inside one.
        spans = sorted((end - size + (weight is not None), end, weight is None, weight or 0.0)
                       for end, (size, weight) in found)
        total, exempt = 0.0, -1
        for _, end, exception, weight in spans:
            if exception:
                exempt = max(exempt, end)
            elif end > exempt:
                total += weight
        return math.log1p(total), math.log1p(100 * total / len(folded.split()))

    def score(self, text: str | None) -> float:
        x, y = self.measures(text)
        level = self.lexicon.bias + self.lexicon.total * x + self.lexicon.density * y
        return 1 / (1 + math.exp(-max(-60.0, min(60.0, level))))


def base_lexicon() -> Lexicon:
    """The built-in insults with equal weights, for use without labels."""
    return Lexicon({word: 1.0 for word in INSULTS})


def _labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of at most TOXIC_SAMPLE and CLEAN_SAMPLE labelled documents."""
    order = F.xxhash64("doc_id")
    picked = None
    for toxic, most in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE)):
        part = labels.where((F.col("toxic") == toxic) & F.col("doc_id").isNotNull()).select(
            F.col("doc_id").alias("labelled"), "toxic").orderBy(order, "doc_id").limit(most)
        picked = part if picked is None else picked.unionByName(part)
    picked = F.broadcast(stored(picked, "toxicity-labels"))  # bounded by the two limits
    texts = docs.select("doc_id", "text")
    return stored(texts.join(picked, F.col("doc_id") == F.col("labelled")).select(
        "text", "toxic"), "toxicity-sample")


def _stem_counts(batches: Iterator[pa.RecordBatch], letters: range) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents of a task each word stem occurs."""
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            counts[toxic].update({w[:n] for w in set(fold(text).split())
                                  for n in letters if n <= len(w)})
    for toxic, stems in counts.items():
        yield pa.RecordBatch.from_arrays([
            pa.array(list(stems), pa.string()), pa.array([toxic] * len(stems), pa.int32()),
            pa.array(list(stems.values()), pa.int64())], ["stem", "toxic", "n"])


def learn_lexicon(docs: DataFrame, labels: DataFrame, letters: range = STEM_LETTERS,
                  most: int | None = MAX_STEMS) -> Lexicon:
    """Lexicon from labelled documents; without enough of them, the built-in one.

    A stem enters if it occurs more often in toxic documents than chance allows
    among all stems tried, and almost never in clean ones.  Its weight is the
    logarithm of the ratio of its frequencies.  ``letters`` are the lengths of
    stems tried, and the ``most`` telling ones are considered (None: all).
    """
    ship_package(docs.sparkSession)
    sample = _labelled_sample(docs, labels)
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return base_lexicon()
    stems = sample.mapInArrow(lambda batches: _stem_counts(batches, letters), "stem string, toxic int, n long").groupBy(
        "stem").agg(F.sum(F.expr("IF(toxic = 1, n, 0)")).alias("toxic"),
                    F.sum(F.expr("IF(toxic = 0, n, 0)")).alias("clean"))
    share = toxic / (toxic + clean)
    # Log-likelihood ratio of the stem's split over both kinds against an even spread.
    evidence = F.expr(f"""toxic * ln(toxic / (toxic + clean) / {share}D)
        + IF(clean = 0, 0, clean * ln(clean / (toxic + clean) / {1 - share}D))""")
    weight = F.expr(f"ln((toxic + 0.5D) / {toxic + 1}D * {clean + 1}D / (clean + 0.5D))")
    telling = stems.select("stem", weight.alias("weight"), F.round(evidence, 6).alias("evidence")
                         ).where(f"evidence > {MIN_EVIDENCE} AND weight > {MIN_WEIGHT}").orderBy(
        F.desc("evidence"), F.desc(F.length("stem")), "stem")
    found = (telling if most is None else telling.limit(most)).collect()
    weights = {word: 3.0 for word in INSULTS}
    weights |= _needed({r["stem"]: r["weight"] for r in found}, sample, share, letters)
    return _calibrated(Lexicon(weights), sample)


def _needed(stems: dict[str, float], sample: DataFrame, share: float, letters: range) -> dict[str, float]:
    """The stems that mark toxic documents which no insult or stronger stems mark well.

    Without this step, the rare words of a document that was copied many times
    would all enter.
    """
    columns = {s: i for i, s in enumerate([*INSULTS, *(s for s in stems if s not in INSULTS)])}

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                words = set(fold(text).split())
                heads = {w[:n] for w in words for n in letters if n <= len(w)}
                rows.append([columns[h] for h in heads & columns.keys()])
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32())),
                                              batch["toxic"]], ["stems", "toxic"])

    rows = sample.mapInArrow(present, "stems array<int>, toxic int").collect()
    marks = np.zeros((len(rows), len(columns)), np.int32)
    for i, row in enumerate(rows):
        marks[i, row["stems"]] = 1
    toxic = np.array([r["toxic"] for r in rows]) == 1
    clean = marks[~toxic].sum(axis=0)
    marks = marks[toxic]
    marks = marks[~marks[:, :len(INSULTS)].any(axis=1)]
    names, chosen, found = list(columns), {}, np.zeros(len(marks))
    while len(marks):
        new = marks.sum(axis=0)
        total = np.maximum(new + clean, 1)
        evidence = new * np.log(np.maximum(new, 0.5) / total / share) + clean * np.log(
            np.maximum(clean, 0.5) / total / (1 - share))
        evidence[new < share * total] = 0
        best = int(evidence.argmax())
        if evidence[best] < MIN_EVIDENCE / 2:
            break
        chosen[names[best]] = stems[names[best]]
        found += marks[:, best] * stems[names[best]]
        marks[:, best] = 0
        marks, found = marks[found < SURE], found[found < SURE]
    return chosen


def _calibrated(lexicon: Lexicon, sample: DataFrame) -> Lexicon:
    """The lexicon with coefficients fitted to the sample by penalised logistic regression."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(lexicon)
        for batch in batches:
            rows = [(*matcher.measures(t), int(k)) for t, k in zip(batch["text"], batch["toxic"])]
            yield pd.DataFrame(rows, columns=["total", "density", "toxic"])

    rows = sample.mapInPandas(measure, "total double, density double, toxic int").toPandas()
    x = np.c_[np.ones(len(rows)), rows["total"], rows["density"]]
    toxic = rows["toxic"].to_numpy()
    beta = np.zeros(3)

    def loss(b: np.ndarray) -> float:
        return np.logaddexp(0, np.where(toxic == 1, -1, 1) * (x @ b)).sum() + 0.05 * (b @ b)

    for _ in range(50):  # Newton steps, halved until the loss falls
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        step = np.linalg.solve(curve, x.T @ (toxic - p) - 0.1 * beta)
        while loss(beta + step) > loss(beta) and np.abs(step).max() > 1e-9:
            step /= 2
        beta = beta + step
    if not np.isfinite(beta).all() or beta[1] <= 0:
        return lexicon
    return Lexicon(lexicon.weights, lexicon.exceptions, *(float(b) for b in beta))


def with_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text",
                  name: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1; null and empty texts match nothing."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(lexicon)
        for texts in batches:
            yield pd.Series([matcher.score(t) for t in texts], dtype="float64")

    return docs.withColumn(name, score(F.col(text)))


def held_out(key: str = "doc_id"):
    """Whether a document's label is kept from learning: a third of them, by checksum."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more."""
    score = free_name(docs, "toxicity")
    lexicon = learn_lexicon(docs, labels.where(~held_out()))
    return with_toxicity(docs, lexicon, name=score).where(F.col(score) < threshold).drop(score)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and decision for every document, learned without the held-out labels."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = corpus_table(spark, tables_dir, "labels").where(~held_out())
    scored = with_toxicity(docs, learn_lexicon(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
