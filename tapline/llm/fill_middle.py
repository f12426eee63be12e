"""Fill-in-the-middle training examples, cut with an indexable skip list.

A text is cut at two places drawn from its key, and its three pieces are put in
an order that has the middle last, so that a model learns to fill gaps.

The places are ranks among the text's units, which are code points or what a
pattern matches.  Runs of units are the nodes of a skip list's lowest lane, and
every further lane joins several nodes of the lane below.  A node carries how
many units and how many code points it spans; going down the lanes by the
summed units leads to a rank, and the summed code points tell where it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tapline.llm.common import corpus_table, let
from tapline.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of texts that are cut, and percent of those whose suffix comes first.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
#: Units in a node of the lowest lane, and nodes that the next lane joins.
FAN = 32
#: Texts handed on at a time, which bounds the memory that long ones take.
TEXTS = 500
ADDED = StructType().add("n", LongType()).add("form", StringType()).add("prefix_chars", LongType()).add(
    "middle_chars", LongType()).add("example", StringType())


class SkipList:
    """The units of a text, found by rank.

    A unit ends where a match of ``unit`` ends, and the last one takes what
    follows the last match.  Without a pattern every code point is a unit.
    """

    def __init__(self, text: str, unit: re.Pattern[str] | None = None) -> None:
        self.text, self.unit = text, unit
        if unit is None:
            whole, rest = divmod(len(text), FAN)
            units = np.array([FAN] * whole + [rest] * (rest > 0), np.int64)
            lane = np.c_[units, units]
        else:
            counts, ends = [], [0]
            found = self._ends(0)
            while run := list(islice(found, FAN)):
                counts.append(len(run))
                ends.append(run[-1])
            lane = np.c_[np.array(counts, np.int64), np.diff(ends)]
        self.units = int(lane[:, 0].sum())
        self.lanes = [lane]
        while len(lane) > FAN:
            lane = np.add.reduceat(lane, np.arange(0, len(lane), FAN))
            self.lanes.append(lane)

    def _ends(self, start: int) -> Iterator[int]:
        """Where the units from ``start`` on end."""
        last = start
        for match in self.unit.finditer(self.text, start):
            if last < match.end() < len(self.text):
                last = match.end()
                yield last
        if start < len(self.text):
            yield len(self.text)

    def place(self, rank: int) -> int:
        """The code point after the first ``rank`` units."""
        node = units = points = 0
        for lane in reversed(self.lanes):
            node *= FAN
            while node < len(lane) and units + lane[node, 0] <= rank:
                units, points = units + int(lane[node, 0]), points + int(lane[node, 1])
                node += 1
        left = rank - units  # less than a node of the lowest lane
        if self.unit is None or not left:
            return points + left
        return next(islice(self._ends(points), left - 1, None))


def example(key: str, text: str, unit: re.Pattern[str] | None = None, seed: str = "1"
            ) -> tuple[int, str, int | None, int | None, str]:
    """(units, form, code points of prefix and of middle, training text) of one text."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    first, second, cut, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    units = SkipList(text, unit)
    if not text or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)) or cut % 100 >= CUT_PERCENT:
        return units.units, "plain", None, None, text
    a, b = (units.place(rank) for rank in sorted(h % (units.units + 1) for h in (first, second)))
    prefix, middle, suffix = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        return units.units, "spm", a, b - a, suffix + prefix + middle
    return units.units, "psm", a, b - a, prefix + suffix + middle


def with_examples(df: DataFrame, key: str = "doc_id", text: str = "text", unit: str | None = None,
                  seed: str = "1") -> DataFrame:
    """``df`` with a training text in column ``example`` and how it was made.

    Adds n (units in the text), form (plain: the text as it is; psm: prefix,
    suffix, middle; spm: suffix, prefix, middle), prefix_chars and middle_chars
    (code points; null if plain) and example, replacing columns with these
    names.  ``unit`` is a regular expression for what must not be cut apart.  A
    null text counts as empty and a null key as an empty one; rows with equal
    keys and texts are cut alike.  Texts that hold one of the marks stay plain.
    """
    ship_package(df.sparkSession)
    kept = [c for c in df.columns if c.lower() not in ADDED.names]
    rows = df.select(*(F.col(f"`{c}`") for c in kept), F.struct(
        F.coalesce(F.col(f"`{key}`").cast("string"), F.lit("")).alias("key"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).alias("example"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = re.compile(unit) if unit else None
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            for i in range(0, len(batch), TEXTS):
                part = batch.slice(i, TEXTS)
                made = [example(r["key"], r["text"], pattern, seed) for r in part.columns[-1].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *(pa.array(c, t) for c, t in zip(zip(*made), types))],
                    [*kept, *ADDED.names])

    return rows.mapInArrow(cut, StructType([*rows.schema.fields[:-1], *ADDED.fields]))


def restored(text: Column, form: Column) -> Column:
    """The original of a training text."""
    after = lambda mark, rest: F.substr(rest, F.locate(mark, rest) + F.lit(len(mark)))
    until = lambda mark, rest: F.substring_index(rest, mark, 1)
    middle = after(MIDDLE, text)
    return (F.when(form == "psm", F.concat(until(SUFFIX, after(PREFIX, text)), middle,
                                           until(MIDDLE, after(SUFFIX, text))))
            .when(form == "spm", F.concat(until(MIDDLE, after(PREFIX, text)), middle,
                                          until(PREFIX, after(SUFFIX, text)))).otherwise(text))


def document_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was cut, with digests of its training text and of what that restores."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_examples(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("example", 256).alias("output_sha256"),
        F.sha2(restored(F.col("example"), F.col("form")), 256).alias("restored_sha256"))
