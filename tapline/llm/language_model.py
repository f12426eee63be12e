"""Language-model scores by deleted interpolation of word pairs.

The probability of a word after another mixes three estimates: how often it
followed that word, how often it occurs at all, and an even share for every
word.  How much each estimate counts depends on how frequent the word before is:
contexts are put in buckets by frequency, and each bucket has its own weights.
Expectation-maximisation learns them from held-out counts: a document's tokens
are predicted from the counts of all others, with its own taken away.

Counts cover every learning document and every word and pair in it.  Documents
are read in slices of about a million tokens.  A slice asks once for the count of
each distinct word and pair it holds; the questions are dealt by hash, so a word
that is everywhere costs one number per slice.  The answers return to the slice,
which then has all it needs to score its documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.common import corpus_table, stored
from tapline.session import ship_package

#: Tokens in a slice, unless one document has more, and texts taken from a batch at a time.
SLICE_TOKENS, TEXTS = 1 << 20, 500
#: Hashes of words and pairs have 56 bits; words are even, pairs odd.
HASH_BITS = 56
#: Bytes that a word's place in its slice, a hash within its part and a count take.
PLACE_BYTES, HASH_BYTES, COUNT_BYTES = 4, 6, 6
#: Distinct words and pairs that one part has to count, about, and the least parts for a task.
PART_TOKENS, TASK_PARTS = 4_000_000, 4
#: Tokens that the weights are learned from at a time, unless one document has more.
PORTION_TOKENS = 1 << 17
#: Steps per halving by which probabilities are told apart when weights are learned.
FINENESS = 4


def packed(numbers: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each number, all first bytes together, then all second ones."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    """The numbers in ``packed`` bytes."""
    numbers = np.zeros((len(data) // width, 8), np.uint8)
    numbers[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return numbers.view("<u8").ravel()


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Odd hashes of pairs of word hashes."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(factor)
    return (mixed ^ (mixed >> np.uint64(31))) >> np.uint64(64 - HASH_BITS) | np.uint64(1)


def token_slices(batches: Iterator[pa.RecordBatch], slice_tokens: int) -> Iterator[pa.RecordBatch]:
    """Documents (key, text, learns) as slices of numbered words.

    Every document ends with an end token, number 0 of each slice, which is also
    what its first word comes after.
    """
    task, number = TaskContext.get().partitionId(), 0

    def fresh() -> defaultdict:
        words = defaultdict()
        words.default_factory = words.__len__
        words[b""] = 0
        return words

    words, tokens, rows = fresh(), [], []

    def packed_slice() -> pa.RecordBatch:
        sizes = np.array([len(t) for t in tokens], np.int32)
        learns = np.array([r["learns"] for r in rows])
        hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))
        hashes = hashes >> np.uint64(64 - HASH_BITS) & ~np.uint64(1)
        keys = pa.array([[r["key"] for r in rows]], pa.list_(key_type))
        return pa.RecordBatch.from_arrays([
            pa.array([(task << 32) + number]), keys, pa.array([learns.tolist()]),
            pa.array([sizes]), pa.array([int(sizes[learns].sum())]), pa.array([packed(hashes, 8)]),
            pa.array([packed(np.concatenate(tokens), PLACE_BYTES)])],
            ["slice", "keys", "learns", "sizes", "learned", "words", "tokens"])

    size = 0
    for batch in batches:
        key_type = batch.schema.field("key").type
        for i in range(0, len(batch), TEXTS):
            for row in batch.slice(i, TEXTS).to_pylist():
                found = row.pop("text").encode("utf-8", "replace").lower().split()
                found.append(b"")
                tokens.append(np.fromiter(map(words.__getitem__, found), np.int32, len(found)))
                rows.append(row)
                size += len(found)
                if size >= slice_tokens:
                    yield packed_slice()
                    words, tokens, rows, size, number = fresh(), [], [], 0, number + 1
    if rows:
        yield packed_slice()


class Slice:
    """The tokens of a slice, and where their words and pairs are among its sorted hashes."""

    def __init__(self, row: pa.RecordBatch) -> None:
        self.row, self.sizes = row, np.array(row["sizes"][0].as_py(), np.int64)
        self.learns = np.array(row["learns"][0].as_py(), bool)
        self.tokens = unpacked(row["tokens"][0].as_py(), PLACE_BYTES).astype(np.int32)
        self.before = np.r_[np.int32(0), self.tokens[:-1]]
        words = unpacked(row["words"][0].as_py(), 8)
        pairs = pair_hashes(words[self.before], words[self.tokens])
        # Sorting and searching needs a fraction of the memory of a sort that keeps places.
        found = np.sort(np.r_[words, pairs])
        self.hashes = found[np.r_[True, found[1:] != found[:-1]]]
        self.word_at, self.pair_at = (np.searchsorted(self.hashes, h).astype(np.int32) for h in (words, pairs))

    def counts(self) -> np.ndarray:
        """How often the learning documents of the slice hold each word and pair."""
        used = np.repeat(self.learns, self.sizes)
        return np.bincount(np.r_[self.word_at[self.tokens[used]], self.pair_at[used]],
                           minlength=len(self.hashes))

    def answered(self) -> np.ndarray:
        """The count of each hash in all learning documents."""
        return np.concatenate([unpacked(c, COUNT_BYTES) for c in self.row["counts"][0].as_py()]).view(np.int64)

    def portions(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and document numbers of the learning documents' tokens, some whole documents at a time."""
        stops = np.cumsum(self.sizes)
        for some in np.split(np.arange(len(stops)), np.flatnonzero(np.diff(stops // PORTION_TOKENS)) + 1):
            document = np.repeat(some, self.sizes[some])
            used = self.learns[document]
            if used.any():
                yield np.flatnonzero(used) + stops[some[0]] - self.sizes[some[0]], document[used]


def own_counts(document: np.ndarray, items: np.ndarray) -> np.ndarray:
    """How often the document of each token holds the token's item."""
    _, at, counts = np.unique(document * (int(items.max()) + 1) + items, return_inverse=True, return_counts=True)
    return counts[at]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Slice]:
    for batch in batches:
        yield from (Slice(batch.slice(i, 1)) for i in range(len(batch)))


@dataclass(frozen=True)
class Mixture:
    """Weights of pair, word and even share by bucket, and the sizes they go with."""

    weights: np.ndarray
    tokens: int
    types: int

    def buckets(self, context: np.ndarray) -> np.ndarray:
        """The bucket of contexts with these counts: 0 if unseen, then one per doubling."""
        return np.minimum(np.frexp(context.astype(float))[1], len(self.weights) - 1)

    def estimates(self, pair: np.ndarray, context: np.ndarray, word: np.ndarray, tokens) -> np.ndarray:
        """The three estimates for tokens with these counts, a column each."""
        return np.c_[pair / np.maximum(context, 1), word / np.maximum(tokens, 1),
                     np.full(len(pair), 1 / (self.types + 1))]

    def log_probability(self, pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        parts = self.estimates(pair, context, word, self.tokens)
        parts *= self.weights[self.buckets(context)]
        return np.log10(parts.sum(axis=1))


def learn_weights(buckets: np.ndarray, estimates: np.ndarray, counts: np.ndarray, size: int,
                  rounds: int = 200) -> np.ndarray:
    """Weights by bucket that make the counted events most probable, by expectation-maximisation.

    One further event with the weights of all buckets together keeps buckets
    with few events close to them.  Unseen contexts have no estimate for pairs.
    """
    def fitted(bucket: np.ndarray, buckets: int, prior: np.ndarray) -> np.ndarray:
        weights = prior.copy()
        for _ in range(rounds):
            parts = estimates * weights[bucket]
            parts *= (counts / parts.sum(axis=1))[:, None]
            new = prior + np.stack([np.bincount(bucket, p, buckets) for p in parts.T], axis=1)
            new /= new.sum(axis=1, keepdims=True)
            change, weights = np.abs(new - weights).max(), new
            if change < 1e-7:
                break
        return weights

    together = fitted(np.zeros(len(buckets), np.int64), 1, np.full((1, 3), 1 / 3))
    prior = np.repeat(together, size, axis=0)
    prior[0, 0] = 0
    prior /= prior.sum(axis=1, keepdims=True)
    return fitted(buckets, size, prior)


def with_scores(df: DataFrame, learns: Column, key: str = "doc_id", text: str = "text",
                slice_tokens: int = SLICE_TOKENS) -> tuple[DataFrame, Mixture]:
    """(key, learns, n_tokens, n_known, base_score, score) of each row, and the model.

    Only rows where ``learns`` holds are counted.  Upper-case ASCII letters are
    lowered, words end at ASCII white space, and every text ends with one end
    token; a null text is empty.  ``score`` is the base-10 logarithm of the
    text's probability, ``base_score`` the same by word counts alone, with half
    a count added to every word and to the unknown one.  ``n_known`` counts the
    tokens that learning texts hold.  Repeated rows and null keys count like any
    other.  Without a row to learn from, every score is 0.
    """
    ship_package(df.sparkSession)
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                     F.coalesce(learns, F.lit(False)).alias("learns"))
    key_type = rows.schema["key"].dataType.simpleString()
    slices = stored(rows.mapInArrow(lambda batches: token_slices(batches, slice_tokens), f"""
        slice long, keys array<{key_type}>, learns array<boolean>, sizes array<int>,
        learned long, words binary, tokens binary"""), "model-slices")
    total = slices.agg(F.count("slice").alias("slices"), F.sum("learned").alias("learned"), F.sum(F.aggregate(
        "sizes", F.lit(0).cast("long"), lambda n, size: n + size)).alias("tokens")).first()
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(8, int(max(TASK_PARTS * tasks, (total["tokens"] or 0) // PART_TOKENS)).bit_length())
    inside = np.uint64(HASH_BITS - bits)

    def questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _slices(batches):
            part, counts = (found.hashes >> inside).astype(np.int64), found.counts()
            starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]).tolist()
            spans = list(zip(starts, [*starts[1:], len(part)]))
            yield pa.RecordBatch.from_arrays([
                pa.array(part[starts]), pa.array([found.row["slice"][0].as_py()] * len(starts)),
                # Sorted hashes differ by less than they are, which leaves high bytes empty.
                pa.array([packed(np.diff(found.hashes[a:b], prepend=base), HASH_BYTES)
                          for (a, b), base in zip(spans, part[starts].astype(np.uint64) << inside)]),
                pa.array([packed(counts[a:b], COUNT_BYTES) for a, b in spans])],
                ["part", "slice", "hashes", "counts"])

    def answers(table: pa.Table) -> pa.Table:
        asked = [np.cumsum(unpacked(h, HASH_BYTES)) for h in table["hashes"].to_pylist()]
        counts = np.concatenate([unpacked(c, COUNT_BYTES) for c in table["counts"].to_pylist()])
        hashes, at = np.unique(np.concatenate(asked), return_inverse=True)
        sums = np.bincount(at, counts).astype(np.int64)
        stops = np.cumsum([0, *map(len, asked)]).tolist()
        types = [int(((hashes % 2 == 0) & (sums > 0)).sum())] + [0] * (len(asked) - 1)
        return pa.table({"slice": table["slice"], "part": table["part"], "types": types, "counts": pa.array(
            [packed(sums[at[a:b]], COUNT_BYTES) for a, b in zip(stops, stops[1:])])})

    counted = stored(slices.mapInArrow(
        questions, "part long, slice long, hashes binary, counts binary").groupBy("part").applyInArrow(
        answers, "slice long, part long, types long, counts binary"), "model-counts")
    tokens, types = total["learned"] or 0, counted.agg(F.sum("types")).first()[0] or 0

    def answered() -> DataFrame:
        """Slices with the counts of their hashes, in order; a task gets few, since it holds them all."""
        width = max(total["slices"], 1)
        parts = counted.repartition(width, "slice").groupBy("slice").agg(F.transform(F.sort_array(F.collect_list(
            F.struct("part", "counts"))), lambda p: p["counts"]).alias("counts"))
        return slices.repartition(width, "slice").join(parts, "slice")

    def events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _slices(batches):
            counts = found.answered()
            words = counts[found.word_at]
            for at, document in found.portions():
                pair, word, before = found.pair_at[at], found.tokens[at], found.before[at]
                context = words[before] - own_counts(document, before)
                estimates = model.estimates(
                    counts[pair] - own_counts(document, pair), context,
                    words[word] - own_counts(document, word), tokens - found.sizes[document])[:, :2]
                # Level 0 is an estimate of zero, higher ones are smaller by steps.
                level = np.where(estimates > 0, 1 + np.rint(-FINENESS * np.log2(np.maximum(
                    estimates, 2.0 ** -60))), 0).astype(np.int64)
                place, n = np.unique((model.buckets(context) * 256 + level[:, 0]) * 256 + level[:, 1],
                                     return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(n)], ["place", "n"])

    model = Mixture(np.full((64, 3), 1 / 3), tokens, types)
    # As many rows as there are buckets and levels of both estimates, at most.
    seen = answered().mapInArrow(
        events, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).orderBy("place").collect()
    place, n = (np.array([r[c] for r in seen], np.int64) for c in ("place", "n"))
    level = np.c_[place // 256 % 256, place % 256]
    estimates = np.c_[np.where(level > 0, 2.0 ** ((1 - level) / FINENESS), 0),
                      np.full(len(place), 1 / (types + 1))]
    model = Mixture(learn_weights(place // 65536, estimates, n, 64), tokens, types)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _slices(batches):
            counts = found.answered()
            words = counts[found.word_at]
            word, starts = words[found.tokens], np.cumsum(found.sizes) - found.sizes
            score = model.log_probability(counts[found.pair_at], words[found.before], word)
            base = np.log10((word + 0.5) / (tokens + 0.5 * (types + 1)))
            if not tokens:
                score, base = np.zeros((2, len(word)))
            sums = [np.add.reduceat(x, starts) for x in ((word > 0).astype(np.int64), base, score)]
            yield pa.RecordBatch.from_arrays(
                [found.row["keys"].flatten(), pa.array(found.learns), pa.array(found.sizes), *map(pa.array, sums)],
                ["key", "learns", "n_tokens", "n_known", "base_score", "score"])

    result = answered().mapInArrow(scored, f"""key {key_type}, learns boolean, n_tokens long,
        n_known long, base_score double, score double""")
    return result.withColumnRenamed("key", key), model


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document by a model of four fifths of them, chosen by checksum."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored, model = with_scores(docs, F.crc32(F.col("doc_id").cast("string")) % 5 != 1)
    return scored.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
