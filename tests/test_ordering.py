"""Running sums and last values over many ranges equal a plain loop."""

import random

import pytest
from pyspark.sql import functions as F

from tapline.operators import ordering
from tapline.operators.ordering import with_latest, with_previous, with_running


@pytest.fixture(autouse=True)
def short_ranges(monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 100)


def test_ranges_grow_in_number_not_in_size(spark):
    found = with_previous(spark.range(3000), [F.col("id")], above=F.col("id"))
    sizes = ordering._ordered(spark.range(3000), [F.col("id")], {}).groupBy("_part").count().collect()
    assert len(sizes) > 20 and max(r["count"] for r in sizes) < 500
    assert found.where("above = id - 1").count() == 2999


def test_running_sums(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice("abc"), draw.randrange(9)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, g string, v long").repartition(7)
    found = with_running(df, [F.col("g").desc(), F.col("k")], rank=F.lit(1), total=F.col("v"))
    assert found.columns == ["k", "g", "v", "rank", "total"]
    total, expected = 0, []
    for rank, (k, g, v) in enumerate(sorted(rows, key=lambda r: (-ord(r[1]), r[0])), 1):
        total += v
        expected.append((k, g, v, rank, total))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert with_running(df.where("k < 0"), [F.col("k")], rank=F.lit(1)).count() == 0


def test_latest_values(spark):
    draw = random.Random(2)
    # Long stretches without a value reach across whole ranges.
    rows = [(i, i if draw.random() < 0.002 else None) for i in range(5000)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(7)
    found = with_latest(df, [F.col("k")], seen=F.col("v"))
    assert found.columns == ["k", "v", "seen"]
    seen, expected = None, []
    for k, v in rows:
        seen = seen if v is None else v
        expected.append((k, v, seen))
    assert sorted(map(tuple, found.collect())) == expected
    assert with_latest(df.where("k < 0"), [F.col("k")], seen=F.col("v")).count() == 0


def test_previous_values(spark):
    draw = random.Random(3)
    rows = [(i, draw.choice([None, "a", "b"])) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, v string").repartition(7)
    found = with_previous(df, [F.col("k").desc()], above=F.col("v"), place=F.col("k"))
    expected = [(k, v, *((rows[k + 1][1], k + 1) if k + 1 < len(rows) else (None, None))) for k, v in rows]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == expected
    assert with_previous(df.where("k < 0"), [F.col("k")], above=F.col("v")).count() == 0
