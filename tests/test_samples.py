"""Random samples: every row of a table is equally likely, repeated rows included."""

from tapline.operators import reports


def test_common_value_fills_its_share_of_samples(spark, scratch):
    spark.range(2000).selectExpr("IF(id % 10 = 0, 'common', CAST(id AS string)) AS v").write.parquet(
        f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    drawn = [r.v for seed in range(40) for r in reports.sample_rows(rows, 20, seed).collect()]
    assert len(drawn) == 800 and 45 <= drawn.count("common") <= 120


def test_rows_that_are_no_table_can_be_sampled(spark):
    counts = spark.range(50).groupBy("id").count()
    assert len(set(reports.sample_rows(counts, 20, 1).collect())) == 20


def test_partitioned_layers_are_sampled_evenly(spark, scratch):
    rows = spark.range(4000).selectExpr("id", "IF(id % 4 = 0, 'small', 'large') AS part").coalesce(1)
    rows.write.partitionBy("part").parquet(f"{scratch}/layer")
    layer = spark.read.parquet(f"{scratch}/layer")
    drawn = [r for seed in range(40) for r in reports.sample_rows(layer, 20, seed).collect()]
    assert 140 <= sum(r.part == "small" for r in drawn) <= 260
    assert len({r.id for r in drawn}) > 700  # from all over the files, not one place in each
