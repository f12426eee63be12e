"""Approximate nearest neighbours with learned partitions.

A bounded sample of the vectors gives a graph of nearest neighbours.  The graph
is cut into parts of equal size with few neighbours apart, and a small neural
network learns to tell a vector's part.  A task learns from the sample, so only
the network reaches the driver.  Every vector is indexed under its most probable
part; a query visits several, and what it finds there is ranked by exact distance.

How many parts a query visits is measured on the sample, so that the share of
true neighbours found reaches a target.  Parts of any size are searched in
blocks of rows, so no part has to fit in one task.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.llm.common import corpus_table, stored
from tapline.session import ship_package

#: The number of parts grows with the square root of the number of vectors, so that both the
#: parts to choose from and the vectors in one part stay few; one task can learn MAX_PARTS.
PART_GROWTH, MAX_PARTS = 30, 1024
#: Vectors fitted on: so many, and more for many parts.  Every vector is indexed.
SAMPLE, SAMPLE_PER_PART = 8192, 64
GRAPH_NEIGHBOURS = 10
#: Share of the sample's true neighbours that the visited parts have to hold.
TARGET = 0.94
HIDDEN = 128
BLOCK = 4096
#: Numbers in one table of distances or votes while learning, which bounds its memory.
CELLS = 2 ** 23


def slices(rows: int, width: int) -> Iterator[slice]:
    """Slices of ``rows`` rows whose tables of ``width`` columns hold at most CELLS numbers."""
    step = max(1, CELLS // width)
    return (slice(i, min(i + step, rows)) for i in range(0, rows, step))


def graph(vectors: np.ndarray, count: int) -> np.ndarray:
    """Indices of the ``count`` nearest other rows of each row."""
    squares = (vectors ** 2).sum(axis=1)
    found = []
    for rows in slices(len(vectors), len(vectors)):
        apart = squares - 2 * vectors[rows] @ vectors.T
        apart[np.arange(len(apart)), rows.start + np.arange(len(apart))] = np.inf
        # A copy, since a view would keep the whole table.
        found.append(np.argpartition(apart, count - 1, axis=1)[:, :count].copy())
    return np.concatenate(found)


def votes(part: np.ndarray, parts: int, share: float = 1, dtype: type = np.int32) -> np.ndarray:
    """For each row of part numbers, ``share`` times how often each part occurs in it."""
    table = np.zeros((len(part), parts), dtype)
    np.add.at(table, (np.repeat(np.arange(len(part)), part.shape[1]), part.ravel()), share)
    return table


def balanced_parts(vectors: np.ndarray, near: np.ndarray, parts: int) -> np.ndarray:
    """Cut the graph into ``parts`` parts of nearly equal size with few links between.

    Starts from halves along the main direction, then moves rows to the part
    most of their neighbours are in, as far as its size allows.
    """
    part = np.zeros(len(vectors), np.int64)
    todo = [(np.arange(len(vectors)), 0, parts)]
    while todo:
        rows, first, count = todo.pop()
        if count == 1:
            part[rows] = first
            continue
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        main = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        rows = rows[np.argsort(centred @ main, kind="stable")]
        left = count // 2
        cut = len(rows) * left // count
        todo += [(rows[:cut], first, left), (rows[cut:], first + left, count - left)]
    most = int(np.ceil(1.1 * len(vectors) / parts))
    for _ in range(15):
        better, gain = np.empty_like(part), np.empty_like(part)
        for rows in slices(len(part), parts):
            links = votes(part[near[rows]], parts)
            each, better[rows] = np.arange(len(links)), links.argmax(axis=1)
            gain[rows] = links[each, better[rows]] - links[each, part[rows]]
        sizes = np.bincount(part, minlength=parts)
        moved = 0
        for row in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            if sizes[better[row]] < most:
                sizes[part[row]] -= 1
                sizes[better[row]] += 1
                part[row], moved = better[row], moved + 1
        if not moved:
            break
    return part


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that ranks the parts for a vector."""

    centre: np.ndarray
    scale: float
    layers: tuple[np.ndarray, ...]
    visits: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each row, the most probable first."""
        w1, b1, w2, b2 = self.layers
        hidden = np.maximum((vectors - self.centre) / self.scale @ w1 + b1, 0)
        return np.argsort(-(hidden @ w2 + b2), axis=1, kind="stable")


def fit_router(vectors: np.ndarray, parts: int, epochs: int = 40, seed: int = 3) -> Router:
    """Learn to tell the parts of a balanced neighbour graph over ``vectors``."""
    rng = np.random.default_rng(seed)
    size = vectors.shape[1]
    centre, scale = vectors.mean(axis=0), float(vectors.std()) or 1.0
    if parts < 2:
        return Router(centre, scale, (np.zeros((size, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)), 1)
    near = graph(vectors, min(GRAPH_NEIGHBOURS, len(vectors) - 1))
    part = balanced_parts(vectors, near, parts)
    both = part[np.c_[np.arange(len(near)), near]]
    x = (vectors - centre) / scale
    held = rng.permutation(len(x)) < len(x) // 5
    layers = [rng.normal(0, size ** -0.5, (size, HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN ** -0.5, (HIDDEN, parts)), np.zeros(parts)]
    mean, square, step = [0 * w for w in layers], [0 * w for w in layers], 0
    rows = np.flatnonzero(~held)
    for epoch in range(epochs):
        rng.shuffle(rows)
        for i in range(0, len(rows), 256):
            batch = rows[i:i + 256]
            hidden = np.maximum(x[batch] @ layers[0] + layers[1], 0)
            logits = hidden @ layers[2] + layers[3]
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            # The target of a row is where it and its neighbours are.
            target = votes(both[batch], parts, 1 / both.shape[1], np.float32)
            error = (odds / odds.sum(axis=1, keepdims=True) - target) / len(batch)
            back = error @ layers[2].T * (hidden > 0)
            slopes = [x[batch].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            rate = 3e-3 * (1 - epoch / epochs) + 1e-4
            for k, slope in enumerate(slopes):  # Adam
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope ** 2
                layers[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    router = Router(centre, scale, tuple(layers), parts)
    home = np.concatenate([router.ranked(vectors[rows])[:, 0] for rows in slices(len(vectors), parts)])
    asking, found = np.flatnonzero(held), np.zeros(parts, np.int64)
    for rows in slices(len(asking), parts * near.shape[1]):
        order = router.ranked(vectors[asking[rows]])
        found += (order[:, :, None] == home[near[asking[rows]]][:, None, :]).sum(axis=(0, 2))
    visits = 1 + int((found.cumsum() / found.sum() < TARGET).sum())
    return Router(centre, scale, tuple(layers), min(visits, parts))


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
            count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, distance) of the ``count`` nearest rows with another id, ties to smaller ids."""
    squares = (vectors ** 2).sum(axis=1)
    rows = []
    for query, own in zip(queries, query_ids):
        rough = squares - 2 * (vectors @ query) + query @ query
        rough[ids == own] = np.inf
        bound = np.partition(rough, min(count, len(rough)) - 1)[min(count, len(rough)) - 1]
        slack = 1e-9 * (squares.max() + query @ query)
        close = np.flatnonzero((rough <= bound + slack) & (rough < np.inf))
        exact = np.sqrt(((vectors[close] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[close], exact))[:count]
        rows.append((np.full(len(best), own), ids[close][best], exact[best]))
    return tuple(np.concatenate(part) for part in zip(*rows))


def learned_router(vectors: DataFrame, rows: int, parts: int) -> Router:
    """A router fitted by one task to a sample of the ``rows`` rows (id, vector)."""
    size = max(SAMPLE, SAMPLE_PER_PART * parts)
    # The rows with the smallest hashes; a bound on the hash leaves few more than those to order.
    last = int(min(1.0, 1.5 * size / rows) * 2 ** 64) - 2 ** 63 - 1
    sample = vectors.where(F.xxhash64("id") <= F.lit(last)).orderBy(F.xxhash64("id"), "id").limit(size)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [np.stack(batch["vector"]) for batch in batches if len(batch)]
        if held:
            yield pd.DataFrame({"router": [pickle.dumps(fit_router(np.concatenate(held), parts))]})

    fitted = sample.select(F.col("vector").cast("array<float>").alias("vector")).coalesce(1)
    return pickle.loads(fitted.mapInPandas(learn, "router binary").first()["router"])


def nearest_neighbours(vectors: DataFrame, is_query: Column, key: str = "vec_id",
                       vector: str = "embedding", count: int = 10) -> DataFrame:
    """The ``count`` nearest neighbours found for each row where ``is_query`` holds.

    Returns query_id, rank (from 1), the neighbour's key and score, the Euclidean
    distance in double precision.  Vectors that are null, zero, of another
    length than most, or hold a null or non-finite component take no part; of
    rows that repeat a key the least vector counts.
    """
    ship_package(vectors.sparkSession)
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(vector).isNotNull() & F.col(key).isNotNull() & sound
                           & F.exists(vector, lambda x: x != 0))
    usable = stored(usable.select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
        is_query.alias("asks")).groupBy("id").agg(
        F.min("vector").alias("vector"), F.max("asks").alias("asks")), "vectors")
    shape = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, rank int, {0} long, score double".format(key)
    if shape is None:
        return vectors.sparkSession.createDataFrame([], result)
    usable = usable.where(F.size("vector") == shape["size"])
    parts = max(1, min(MAX_PARTS, int((shape["count"] / PART_GROWTH) ** 0.5)))
    router = learned_router(usable, shape["count"], parts)

    @F.pandas_udf("array<int>")
    def route(batch: pd.Series) -> pd.Series:
        return pd.Series(list(router.ranked(np.stack(batch))[:, :router.visits].astype(np.int32)))

    routed = stored(usable.withColumn("parts", route("vector")), "vectors-routed")
    # One row per part, of which there are MAX_PARTS at most.
    home = {r["part"]: r["n"] for r in routed.groupBy(
        F.element_at("parts", 1).alias("part")).agg(F.count("*").alias("n")).collect()}
    asked = {r["part"]: r["n"] for r in routed.where("asks").select(
        F.explode("parts").alias("part")).groupBy("part").agg(F.count("*").alias("n")).collect()}
    blocks = lambda sizes: F.array(*(F.lit(-(-sizes.get(p, 0) // BLOCK)) for p in range(parts)))
    block = lambda sizes: F.pmod(F.xxhash64("id"), F.greatest(
        F.get(blocks(sizes), F.col("part")), F.lit(1))).cast("int")
    each = lambda sizes: F.explode(F.filter(F.sequence(F.lit(0), F.get(
        blocks(sizes), F.col("part"))), lambda i: i < F.get(blocks(sizes), F.col("part"))))
    held = routed.select("id", "vector", F.element_at("parts", 1).alias("part")).select(
        F.col("id").alias("row"), F.col("vector").alias("place"), "part", block(home).alias("held"),
        each(asked).alias("asking"))
    asking = routed.where("asks").select("id", "vector", F.explode("parts").alias("part")).select(
        "id", "vector", "part", each(home).alias("held"), block(asked).alias("asking"))

    def search(asks: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(asks) or not len(rows):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        found = nearest(np.stack(asks["vector"]), asks["id"].to_numpy(), np.stack(rows["place"]),
                        rows["row"].to_numpy(), count)
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), found)))

    group = ["part", "held", "asking"]
    found = asking.groupBy(*group).cogroup(held.groupBy(*group)).applyInPandas(
        search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.select("query_id", rank.alias("rank"), F.col("id").alias(key), "score").where(
        F.col("rank") <= count)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(corpus_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
