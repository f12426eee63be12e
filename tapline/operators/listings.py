"""Listing-id operators over the bronze log: duplicates, distinct counts, latest version.

One listing id can hold a large share of all rows (it is always first on page
1), so nothing here partitions rows by id alone before reducing them: every
per-id result is an aggregate with a map-side partial step, which collapses
a hot id to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tapline.schemas import LISTING_COLUMNS
from tapline.sources.layers import read_current, write_next_version

# log2 of the number of HLL buckets for approximate distinct counts: about
# 0.8% relative standard error, and exact while a group is in list mode.
HLL_LG_K = 14


def duplicate_ids(log: DataFrame, columns: Sequence[str] = LISTING_COLUMNS) -> DataFrame:
    """Non-NULL ids on two or more rows: rows, distinct runs, distinct versions.

    A version is a distinct combination of the listing columns, NULL equal to
    NULL (struct grouping is null-safe).  Equal rows of a run are counted first,
    so the distinct counts copy one row per version and run, not every row.
    """
    version = F.struct(*[F.col(c) for c in columns])
    counted = (log.where(F.col("id").isNotNull())
               .groupBy(*dict.fromkeys(["id", *columns, "run_id"])).agg(F.count(F.lit(1)).alias("n")))
    return (counted.groupBy("id")
            .agg(F.sum("n").alias("rows"),
                 F.count_distinct("run_id").alias("runs"),
                 F.count_distinct(version).alias("versions"))
            .where(F.col("rows") >= 2))


def distinct_ids_by(log: DataFrame, key: str = "country") -> DataFrame:
    """Exact number of distinct non-NULL ids per key value (NULL key is a group)."""
    return log.groupBy(key).agg(F.count_distinct("id").alias("listings"))


def approx_distinct_ids_by(log: DataFrame, key: str = "country", lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct non-NULL ids per key value, from mergeable HLL sketches.

    Each task builds one sketch per key value and the shuffle merges sketches,
    so the cost does not grow with the number of distinct ids.  Sketches of
    small groups hold their values as a list and are exact.  Every sketch is
    estimated through a union (with itself), which uses the register-based
    estimator: a sketch built in one task would otherwise be estimated from
    its insertion history, and the result would depend on partitioning.
    """
    sketch = F.hll_sketch_agg(F.col("id"), lg_k)
    return (log.groupBy(key)
            .agg(F.hll_sketch_estimate(F.hll_union(sketch, sketch)).alias("listings")))


def latest_per_id(log: DataFrame, columns: Sequence[str] = LISTING_COLUMNS) -> DataFrame:
    """For each non-NULL id, its row with the greatest (ingest_ts, run_id).

    Remaining ties are broken by the listing values themselves, so the result
    is deterministic.  ``max`` over a struct is a partial aggregate.
    """
    others = [c for c in columns if c != "id"]
    newest = F.max(F.struct("ingest_ts", "run_id", *others)).alias("v")
    return (log.where(F.col("id").isNotNull()).groupBy("id").agg(newest)
            .select("id", *[F.col(f"v.{c}").alias(c) for c in others], "v.run_id", "v.ingest_ts")
            .select(*columns, "run_id", "ingest_ts"))


def merge_latest(current: DataFrame | None, batch: DataFrame,
                 columns: Sequence[str] = LISTING_COLUMNS) -> DataFrame:
    """Upsert a batch into a latest-version table keyed by id.

    Newer versions replace older ones, new ids are inserted, and re-applying
    an older batch changes nothing, so batches may be merged in any order.
    """
    cols = [*columns, "run_id", "ingest_ts"]
    rows = batch.select(*cols) if current is None else current.select(*cols).unionByName(
        batch.select(*cols))
    return latest_per_id(rows, columns)


def merge_into(spark: SparkSession, path: str, batch: DataFrame,
               columns: Sequence[str] = LISTING_COLUMNS) -> int:
    """Upsert ``batch`` into the latest-version table at ``path``; returns the new version.

    The current version and the batch are merged with ``merge_latest`` and
    written as the table's next version, so re-applying an older batch
    yields the same rows and readers never see a half-written table.
    """
    schema = StructType([*[StructField(c, StringType(), True) for c in columns],
                         StructField("run_id", LongType(), True),
                         StructField("ingest_ts", TimestampType(), True)])
    current = read_current(spark, path, schema)
    return write_next_version(merge_latest(current, batch, columns), path)
