"""Ranks, running sums and last values over a whole table in order, computed by many tasks.

A window over an unpartitioned table runs in one task, and one over a hot key
nearly so.  Here the table is sorted by ranges, every range handles its own rows,
and what follows from all earlier ranges, one row each, is added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapline.sources.staging import staged

# Rows of a range.  Their number follows the table, so that a task's memory doesn't.
ROWS_PER_RANGE = 50_000


def _ordered(df: DataFrame, order: Sequence[Column], columns: dict[str, Column]) -> DataFrame:
    """``df`` sorted by ranges, with ``columns``, its range (_part) and its place in the order."""
    rows = staged(df, "rows")
    ranges = rows.count() // ROWS_PER_RANGE + 1
    placed = staged(rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                    .withColumn("_place", F.monotonically_increasing_id()), "ordered", replaces=rows)
    # A given number of partitions keeps small ranges from being merged into large tasks.
    return placed.withColumns({"_part": F.shiftright("_place", 33),
                               **{f"_value_{n}": c for n, c in columns.items()}}).repartition(ranges, "_part")


def _earlier_ranges() -> WindowSpec:
    """All ranges before this one; with one row per range, a single task may order them."""
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)


def _so_far() -> WindowSpec:
    """The rows of this range up to this one."""
    return Window.partitionBy("_part").orderBy("_place")


def with_running(df: DataFrame, order: Sequence[Column], **sums: Column) -> DataFrame:
    """``df`` with the sum of each of ``sums`` over all rows up to this one in ``order``.

    A sum of ones is the row's rank.  Rows that ``order`` leaves equal are taken
    in any order, and counted apart.
    """
    rows = _ordered(df, order, sums)
    earlier = rows.groupBy("_part").agg(*(F.sum(f"_value_{n}").alias(n) for n in sums)).select(
        "_part", *(F.coalesce(F.sum(n).over(_earlier_ranges()), F.lit(0)).alias(f"_before_{n}") for n in sums))
    return rows.join(earlier, "_part").select(*df.columns, *(
        (F.sum(f"_value_{n}").over(_so_far()) + F.col(f"_before_{n}")).alias(n) for n in sums))


def with_latest(df: DataFrame, order: Sequence[Column], **values: Column) -> DataFrame:
    """``df`` with the last of each of ``values`` that isn't NULL, up to this row in ``order``."""
    rows = _ordered(df, order, values)
    last = {n: F.max_by(f"_value_{n}", F.when(F.col(f"_value_{n}").isNotNull(), F.col("_place"))) for n in values}
    earlier = rows.groupBy("_part").agg(*(c.alias(n) for n, c in last.items())).select(
        "_part", *(F.last(n, ignorenulls=True).over(_earlier_ranges()).alias(f"_before_{n}") for n in values))
    return rows.join(earlier, "_part").select(*df.columns, *(F.coalesce(
        F.last(f"_value_{n}", ignorenulls=True).over(_so_far()), f"_before_{n}").alias(n) for n in values))


def with_previous(df: DataFrame, order: Sequence[Column], **values: Column) -> DataFrame:
    """``df`` with each of ``values`` as it is in the row before this one in ``order``, NULL in the first."""
    rows = _ordered(df, order, values)
    # Inside a struct, a NULL of the row before isn't mistaken for the lack of such a row.
    last = F.max_by(F.struct(*(f"_value_{n}" for n in values)), "_place").alias("_last")
    earlier = rows.groupBy("_part").agg(last).select("_part", F.lag("_last").over(
        Window.orderBy("_part")).alias("_before"))
    within = Window.partitionBy("_part").orderBy("_place")
    row = F.coalesce(F.lag(F.struct(*(f"_value_{n}" for n in values))).over(within), "_before")
    return rows.join(earlier, "_part").withColumn("_row", row).select(
        *df.columns, *(F.col(f"_row._value_{n}").alias(n) for n in values))
