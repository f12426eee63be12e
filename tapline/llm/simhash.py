"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Every document gets a 64-bit fingerprint of its word shingles; fingerprints
that differ in few bits are linked, and linked documents form a component.

Equal fingerprints are first merged into one.  Two fingerprints that differ in
at most ``max_bits`` bits agree on two or more of ``max_bits + 2`` blocks of
bits, so those that share two blocks are compared.  Each fingerprint carries
its distances to a set of reference fingerprints, the pivots.  By the triangle
inequality two fingerprints are at least as far apart as their distances to
any one pivot differ, which discards most pairs; the rest are verified bit by
bit.  A task returns only links that connect something new, never all pairs of
a large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.common import corpus_table, free_name, stored
from tapline.operators.components import components
from tapline.session import ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
PIVOTS = 16
HASH_SEED = 42
#: Groups up to this size are compared together, larger ones one by one.
SMALL_GROUP = 32


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of the shingles of ``width`` words, as a signed 64-bit number.

    Upper-case ASCII letters are lowered and words end at ASCII white space.
    A bit is set if it is set in over half the shingle hashes.  A text of fewer
    words is one shingle; no words, or null, give 0.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(width, len(words)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(first, last)], "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16), None].view(np.uint8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def blocks(max_bits: int) -> list[int]:
    """Masks of every two of ``max_bits + 2`` blocks, as signed 64-bit numbers."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(masks, 2)]


def pivot_distances(prints: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Differing bits between each fingerprint and each of ``pivots`` fixed references."""
    references = np.random.default_rng(7).integers(0, 1 << 64, pivots, np.uint64, endpoint=False)
    return np.bitwise_count(prints.view(np.uint64)[:, None] ^ references).astype(np.int8)


def _near(prints, table, i, j, max_bits: int) -> np.ndarray:
    """Which pairs (i, j) are near: pivot distances discard, differing bits decide."""
    open_pairs = np.flatnonzero(np.abs(table[i] - table[j]).max(axis=1) <= max_bits)
    i, j = np.broadcast_arrays(i, j)
    apart = np.bitwise_count((prints[i[open_pairs]] ^ prints[j[open_pairs]]).view(np.uint64))
    return open_pairs[apart <= max_bits]


def group_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple]:
    """Index pairs that connect the near fingerprints of each run of equal ``keys``."""
    table = pivot_distances(prints)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    left = np.repeat(starts + sizes, sizes) - np.arange(len(keys)) - 1  # rows after this one
    left[np.repeat(sizes > SMALL_GROUP, sizes)] = 0
    found, step, i = [], 1, np.flatnonzero(left)
    while len(i):
        near = i[_near(prints, table, i, i + step, max_bits)]
        found.append((near, near + step))
        step += 1
        i = i[left[i] >= step]
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        joined = np.arange(size)  # the cluster each row belongs to so far
        for row in range(size - 1):
            rest = row + 1 + np.flatnonzero(joined[row + 1:] != joined[row])
            if len(rest):
                near = rest[_near(prints, table, np.array([start + row]), start + rest, max_bits)]
                clusters, first = np.unique(joined[near], return_index=True)
                if len(clusters):
                    found.append((np.full(len(first), start + row), start + near[first]))
                    joined[np.isin(joined, clusters)] = joined[row]
    return found


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the ids of near fingerprints; ``prints`` has distinct (print, id)."""
    ship_package(prints.sparkSession)
    masks = F.array(*[F.lit(m) for m in blocks(max_bits)])
    dealt = prints.select("print", "id", F.posexplode(masks).alias("block", "mask")).select(
        F.xxhash64("block", F.col("print").bitwiseAND(F.col("mask"))).alias("key"), "print", "id")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []

        def links() -> pd.DataFrame:
            rows = pd.concat(waiting)
            ids = rows["id"].to_numpy()
            found = group_links(rows["key"].to_numpy(), rows["print"].to_numpy(), max_bits)
            a, b = (np.concatenate([ids[:0], *(ids[p[k]] for p in found)]) for k in (0, 1))
            return pd.DataFrame({"a": a, "b": b}).drop_duplicates()

        for batch in batches:
            if not len(batch):
                continue
            # The last group of the batch may go on in the next one.
            whole = int(batch["key"].searchsorted(batch["key"].iloc[-1]))
            if whole or (waiting and waiting[-1]["key"].iloc[-1] != batch["key"].iloc[0]):
                waiting.append(batch.iloc[:whole])
                yield links()
                waiting = []
            waiting.append(batch.iloc[whole:])
        if waiting:
            yield links()

    return dealt.repartition("key").sortWithinPartitions("key").mapInPandas(
        search, "a long, b long")


def with_components(df: DataFrame, key: str = "doc_id", text: str = "text",
                    width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(key, fingerprint, component_id) for each row of ``df``.

    component_id is the smallest key among the documents that can be reached
    over links.  Documents without words have fingerprint 0 and are linked like
    any other.  Repeated rows give repeated results; a null key joins the
    component of its fingerprint but never names it.
    """
    ship_package(df.sparkSession)

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    marked = stored(df.select(F.col(key).alias("id"), prints(text).alias("print")), "simhash")
    distinct = stored(marked.groupBy("print").agg(F.min("id").alias("id")), "simhash-distinct")
    found = components(near_links(distinct.where("id IS NOT NULL"), max_bits))
    named = stored(distinct.join(found, F.col("id") == F.col("node"), "left").select(
        "print", F.coalesce("component", "id").alias("component_id")), "simhash-components")
    return marked.join(named, "print").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest key.

    Rows may repeat a key or lack one; a row without a key stays only if its
    component has no key.
    """
    row = free_name(docs, "row")
    # Numbers of rows hold only once they are written.
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "simhash-rows")
    keys = rows.select(F.col(row).alias("at"), F.col(key).alias("id"))
    first = with_components(rows, row).join(keys, F.col(row) == F.col("at")).groupBy("component_id").agg(
        F.min(F.struct(F.isnull("id"), "id", "at"))["at"].alias("kept")).select("kept")
    return rows.join(first, rows[row] == first["kept"], "left_semi").drop(row)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return with_components(corpus_table(spark, tables_dir, "documents"))
