"""Vector compression by product quantisation, with pivots that save distance evaluations.

Vectors are scaled to integers and cut into parts.  Each part position has a
codebook, improved in rounds: every part goes to its nearest entry, and each
entry moves to the mean of its parts.  A vector is then stored as one entry
index per part.

The distances of all parts to a few fixed pivots are computed once.  In each
round only the entries' distances to the pivots are new.  How much both differ
is, by the triangle inequality, a lower bound of the distance between part and
entry.  Entries are tried in the order of their bounds, until the bound exceeds
the best distance so far; what is evaluated is evaluated exactly, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tapline.llm.common import corpus_table, free_name, stored
from tapline.session import ship_package

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
PIVOTS = 4
#: Vectors compared at a time.
ROWS = 2048
#: Share of two distances by which rounding may change their difference.
SLACK = 1e-6


def pick_pivots(entries: np.ndarray) -> np.ndarray:
    """Up to PIVOTS entries of a codebook that lie far from each other."""
    chosen = [int(((entries - entries.mean(axis=0)) ** 2).sum(axis=1).argmax())]
    while len(chosen) < min(PIVOTS, len(entries)):
        chosen.append(int(distances(entries, entries[chosen]).min(axis=1).argmax()))
    return entries[chosen]


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of ``points`` to each pivot."""
    return np.sqrt(((points[:, None] - pivots) ** 2).sum(axis=2))


def nearest_entries(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of the entry nearest to each point, ties to the lower index."""
    from_pivots = distances(entries, pivots)
    least = np.zeros((len(points), len(entries)))
    for pivot in range(len(pivots)):
        a, b = to_pivots[:, pivot, None], from_pivots[:, pivot]
        np.maximum(least, np.abs(a - b) - SLACK * (a + b), out=least)
    order = np.argsort(least, axis=1, kind="stable")
    least = np.take_along_axis(least, order, axis=1) * (1 - SLACK)
    best, error = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
    open_rows = np.arange(len(points))
    for turn in range(len(entries)):
        open_rows = open_rows[least[open_rows, turn] <= np.sqrt(error[open_rows])]
        if not len(open_rows):
            break
        entry = order[open_rows, turn]
        apart = ((points[open_rows] - entries[entry]) ** 2).sum(axis=1)
        better = (apart < error[open_rows]) | ((apart == error[open_rows]) & (entry < best[open_rows]))
        best[open_rows[better]], error[open_rows[better]] = entry[better], apart[better]
    return best, error


@dataclass(frozen=True)
class Codebooks:
    """``entries`` by part position, entry and component, and the ``pivots`` of each position."""

    entries: np.ndarray
    pivots: tuple[np.ndarray, ...]

    def cut(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors of integers as (row, part, component); a last part that is short ends in zeros."""
        parts, _, size = self.entries.shape
        return np.pad(vectors, ((0, 0), (0, parts * size - vectors.shape[1]))).reshape(-1, parts, size)

    def assign(self, points: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entries and squared distances, each by row and part."""
        found = [nearest_entries(points[:, p], to_pivots[:, p], self.entries[p], pivots)
                 for p, pivots in enumerate(self.pivots)]
        return tuple(np.stack(columns, axis=1) for columns in zip(*found))

    def moved(self, totals: np.ndarray) -> Codebooks:
        """Codebooks with every used entry at the floored mean of its parts.

        ``totals`` has the summed components of each entry's parts, and their number last.
        """
        count = totals[..., -1:]
        return Codebooks(np.where(count > 0, totals[..., :-1] // np.maximum(count, 1), self.entries),
                         self.pivots)

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers with commas between."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def with_codes(df: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
               entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
               ) -> tuple[DataFrame, Codebooks]:
    """``df`` with ``code`` and ``error`` in place of its vectors, and the codebooks.

    The codebooks start as the parts of the vectors with the smallest keys.
    ``code`` has two hexadecimal digits per part, ``error`` is the squared
    distance between the scaled vector and what its code stands for.

    Vectors that are null or hold a null or non-finite component are left out.
    The first vector sets the length; one of another length, or too large for
    exact 64-bit distances, keeps its row with a null code and error.  Columns
    called code or error are replaced.  An empty table gives empty codebooks.
    """
    if entries > 256:
        raise ValueError("a code has room for 256 entries")
    ship_package(df.sparkSession)
    whole, error = free_name(df, "whole"), "error"
    names = [c for c in df.columns if c != vector and c.lower() not in ("code", error)]
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = df.where(F.col(vector).isNotNull() & finite).withColumn(
        whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))
    first = kept.orderBy(F.col(key).asc_nulls_last(), whole).select(F.size(whole).alias("size")).first()
    size = first["size"] if first else 0
    # The sum of that many squared differences fits 64 bits.
    most = int((2 ** 61 / max(size, 1)) ** 0.5)
    fits = (F.size(whole) == size) & F.forall(whole, lambda x: x.between(-most, most))
    start = [r[0] for r in kept.where(fits).orderBy(F.col(key).asc_nulls_last(), whole).limit(
        entries).select(whole).collect()]
    width = -(-size // parts)
    empty = Codebooks(np.zeros((parts, 0, width), np.int64), ())
    plain = kept.select(*(F.col(f"`{c}`") for c in names))
    if not start or not size:
        none = F.lit(None)
        return plain.withColumns({"code": none.cast("string"), error: none.cast("long")}), empty
    books = empty.cut(np.array(start, np.int64)).transpose(1, 0, 2)
    books = Codebooks(books, tuple(pick_pivots(b) for b in books))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.flatnonzero(batch["fits"].to_numpy(zero_copy_only=False))
            points = books.cut(_matrix(batch["whole"].take(pa.array(rows)), size))
            apart = np.concatenate([np.zeros((len(rows), 0))] + [
                distances(points[:, p], pivots) for p, pivots in enumerate(books.pivots)], axis=1)
            stops = np.zeros(len(batch) + 1, np.int32)
            stops[rows + 1] = apart.shape[1]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["whole"], pa.ListArray.from_arrays(
                stops.cumsum(dtype=np.int32), apart.astype(np.float32).ravel())], ["row", "whole", "apart"])

    packed = kept.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"),
                         F.col(whole).alias("whole"), F.coalesce(fits, F.lit(False)).alias("fits"))
    row_type = packed.schema["row"].dataType
    schema = packed.select("row", "whole", F.array(F.lit(0.0).cast("float")).alias("apart")).schema
    table = stored(packed.mapInArrow(measured, schema), "vector-parts")

    def pieces(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        for i in range(0, len(batch), ROWS):
            part = batch.slice(i, ROWS)
            points = books.cut(_matrix(part["whole"], size))
            apart = _matrix(part["apart"], parts * len(books.pivots[0])).astype(float)
            apart = apart.reshape(len(part), parts, -1)
            yield part, points, apart

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.entries.shape[:2], width + 1), np.int64)
        for batch in batches:
            for _, points, apart in pieces(batch):
                codes, _ = books.assign(points, apart)
                counted = np.concatenate([points, np.ones((*points.shape[:2], 1), np.int64)], axis=2)
                np.add.at(total, (np.arange(parts), codes), counted)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, points, apart in pieces(batch):
                codes, errors = books.assign(points, apart)
                text = [bytes(c).hex() for c in codes.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pa.array(text), pa.array(errors.sum(axis=1))], ["row", "code", error])

    usable = table.where(F.size("apart") > 0)
    for _ in range(rounds):
        moved = np.zeros((*books.entries.shape[:2], width + 1), np.int64)
        for r in usable.mapInArrow(totals, "place long, total long").groupBy("place").agg(
                F.sum("total").alias("total")).collect():  # as many rows as the codebooks have numbers
            moved.flat[r["place"]] = r["total"]
        books = books.moved(moved)
    none = F.lit(None)
    result = usable.mapInArrow(coded, packed.select("row").schema.add("code", StringType()).add(
        error, LongType())).unionByName(table.where(F.size("apart") == 0).select(
            "row", none.cast("string").alias("code"), none.cast("long").alias(error)))
    return result.select(*(F.col("row")[c].alias(c) for c in row_type.names), "code", error), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, with the summed error of its label."""
    coded, books = with_codes(corpus_table(spark, tables_dir, "embeddings"))
    coded = stored(coded.select("vec_id", "label", "code", "error"), "vector-codes")
    by_label = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "vector-labels")
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
