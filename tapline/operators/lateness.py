"""Lateness kept as small sketches per day, which answer for any span of days.

Quantiles of two days can't be combined to that of both, but their sketches
can: a report over a year merges a few kilobytes per day and reads no events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Accuracy of a sketch.  At 400 a quantile's true rank is within 0.7 percent of the rank asked for,
#: in 99 of 100 cases; groups of fewer rows are exact.
SKETCH_SIZE = 400
QUANTILES = {"median_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}


def daily_lateness(arrivals: DataFrame) -> DataFrame:
    """One row per job and day of ``arrivals`` with a sketch of ``late_s`` (bigint).

    Rows without ``late_s`` are not counted.
    """
    return arrivals.where("late_s IS NOT NULL").groupBy("job", "day").agg(
        F.count("late_s").alias("events"), F.max("late_s").alias("max_s"),
        F.kll_sketch_agg_bigint("late_s", F.lit(SKETCH_SIZE)).alias("sketch"))


def lateness_quantiles(daily: DataFrame, *by: str) -> DataFrame:
    """Events, QUANTILES and the maximum of lateness per ``by``, from any selection of daily rows."""
    merged = daily.groupBy(*by).agg(F.sum("events").alias("events"), F.max("max_s").alias("max_s"),
                                    F.kll_merge_agg_bigint("sketch").alias("sketch"))
    return merged.select(*by, "events", *(F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name)
                                          for name, q in QUANTILES.items()), "max_s")
