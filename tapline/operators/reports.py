"""Layer reports: row counts, value frequencies, previews and seeded samples.

Previews and samples are top-k queries (``orderBy().limit()``), which Spark
plans as a per-task top-k followed by a merge of k rows per task, so no layer
is ever sorted or collected in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.operators.ordering import with_running

SILVER_LAYER = "prata"
GOLD_LAYER = "ouro"


def layer_row_count(df: DataFrame, layer: str = SILVER_LAYER) -> DataFrame:
    """One row: the layer name and its number of rows (0 when empty)."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(layer).alias("layer"), "rows")


def value_counts(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Frequency of each non-NULL value, with its 1-based rank.

    Ranked by count descending, then value ascending by code point.  Only the
    aggregated values are sorted, one row per distinct value, and every task
    ranks a range of them.  ``weight`` sums a column instead of counting rows.
    """
    measure = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(measure.alias("count"))
    ranked = with_running(counts, [F.col("count").desc(), F.col(column).asc()], rank=F.lit(1))
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def compare_layers(silver_rows: DataFrame, gold_rows: DataFrame) -> DataFrame:
    """Union of two one-row (layer, rows) frames, silver first."""
    return silver_rows.unionByName(gold_rows)


def preview(df: DataFrame, order: Sequence[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order, so the preview is repeatable."""
    return df.orderBy(*order).limit(n)


def sample_rows(df: DataFrame, n: int = 20, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement, repeatable per seed.

    Each row gets a pseudo-random key of its own, and the ``n`` smallest keys are
    kept by a top-k.  For rows of a table the key is hashed from the seed, the
    file with its partition folders and the row's place in it, so the draw does
    not depend on partitioning; other rows get Spark's seeded random numbers.
    """
    # Files of different partition folders may share their name.
    file = F.regexp_extract(F.col("_metadata.file_path"), r"(?:/[^/=]+=[^/]*)*/[^/]+$", 0)
    place = F.xxhash64(F.lit(seed), file, F.col("_metadata.row_index"))
    try:
        keyed = df.withColumn("_draw", place)
        keyed.schema  # resolves the columns, which only table scans have
    except AnalysisException:
        keyed = df.withColumn("_draw", F.rand(seed))
    return keyed.orderBy("_draw").limit(n).drop("_draw")
